"""The retail load by plain Python rules, for comparison with the jobs."""

import decimal

from pyspark.sql import functions as F

from dimvault.operators.spec import RETAIL_CUSTOMER, RETAIL_PRODUCT, RETAIL_STORE
from dimvault.sources.staging import read_declared
from tests import brute_force


def rows(spark, folder, table):
    frame = read_declared(spark, folder, table)
    instants = [f.name for f in frame.schema if f.dataType.typeName() == "timestamp"]
    return [r.asDict() for r in frame.withColumns({c: F.unix_micros(c) for c in instants}).collect()]


def staged_tables(spark, folder):
    return {t: rows(spark, folder, f"stg_{t}") for t in ("customers", "products", "stores", "sales")}


def retail_story(staged):
    """(versions by table, and for each batch its dimensions: customer_sk by id, price by id, store_sk by id)."""
    versions = {t: brute_force.type2(s, [], staged[t]) for t, s in (("customers", RETAIL_CUSTOMER), ("stores", RETAIL_STORE))}
    return versions, dimensions_by_batch(staged, versions)


def dimensions_by_batch(staged, versions):
    prices, after = {}, {}
    for d in sorted({r["load_date"] for t in staged.values() for r in t}):
        prices = prices | {k: r["price"] for k, r in brute_force.prepared(staged["products"], RETAIL_PRODUCT, d).items()}
        current = lambda t, key, sk: {v[key]: v[sk] for v in versions[t] if v["start_date"] <= d < v["end_date"]}
        after[d] = current("customers", "customer_id", "customer_sk"), prices, current("stores", "store_id", "store_sk")
    return after


def amount(quantity, price):
    return None if quantity is None or price is None else quantity * price.quantize(decimal.Decimal("0.01"))


def loaded(sale, state):
    c, p, s = state
    if sale["customer_id"] in c and sale["product_id"] in p and sale["store_id"] in s:
        return c[sale["customer_id"]], s[sale["store_id"]], amount(sale["quantity"], p[sale["product_id"]])
