"""Sales that the fact load couldn't place when they were staged, and sales staged long after they happened."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimvault.functions.amounts import line_amount
from dimvault.functions.dates import OPEN_END
from dimvault.operators.facts import SALE_COLUMNS, resolve_sales, with_row_of
from dimvault.operators.joins import broadcast_if_small
from dimvault.plans.dimensions import published_products
from dimvault.plans.retail import retail
from dimvault.plans.warehouse import (
    ACCEPTED_SCHEMA,
    DROPPED_SCHEMA,
    FACT_SCHEMA,
    RECOVERED,
    RetailWarehouse,
    product_prices,
    run_retail,
)
from dimvault.sources.staging import read_declared

RECOVERED_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()), T.StructField("recovered_on", T.DateType()),
    *(f for f in FACT_SCHEMA.fields if f.name not in ("load_date", "sale_id")),
])


def _first_known(rw: RetailWarehouse) -> dict[str, DataFrame]:
    """For each dimension, the batch that brought a key; no batch takes a key away again."""
    products = rw.wh.read_output("products", "accepted", ACCEPTED_SCHEMA)
    sources = {"customer": (rw.customers(), "start_date"), "product": (products, "load_date"), "store": (rw.stores(), "start_date")}
    return {name: rows.groupBy(f"{name}_id").agg(F.min(on).alias(f"{name}_on")) for name, (rows, on) in sources.items()}


def recover_dropped_sales(rw: RetailWarehouse) -> None:
    """Try all waiting sales again: those dropped since the last attempt, and those that it left waiting.

    A sale is recovered with the first batch after which all its keys are
    known. It gets the versions and the price of that batch and joins the table
    of recovered facts; the others wait on, with the first dimension that still
    lacks their key. Both tables appear with one commit, so a sale is recovered
    once, however often the job runs or stops.
    """
    wh = rw.wh
    last, facts = wh.latest(RECOVERED), wh.latest("facts")
    done = last.load_date if last else dt.date.min
    if facts.load_date is None or done >= facts.load_date:
        return
    paths = [c.outputs["dropped"] for c in wh.history("facts") if c.load_date and c.load_date > done]
    waiting = wh.read_many([*paths, *([last.outputs["waiting"]] if last else [])], DROPPED_SCHEMA)
    for name, known in _first_known(rw).items():
        waiting = waiting.join(broadcast_if_small(known), f"{name}_id", "left")
    missing = [F.when(F.col(f"{name}_on").isNull(), F.lit(name)) for name in ("customer", "product", "store")]
    tried = wh.stored(
        waiting.withColumn("reason", F.coalesce(*missing))
        .withColumn("recovered_on", F.when(F.col("reason").isNull(), F.greatest("customer_on", "product_on", "store_on")))
        .select(*SALE_COLUMNS, "reason", "recovered_on"), RECOVERED, "tried",
    )
    found = resolve_sales(tried.where("reason is null").drop("reason"), rw.customers(), product_prices(wh), rw.stores(), on="recovered_on")
    outputs = {"facts": wh.write(found.select(RECOVERED_SCHEMA.names), RECOVERED, f"facts-{facts.load_date}"),
               "waiting": wh.write(tried.where("reason is not null").select(*SALE_COLUMNS, "reason"), RECOVERED, f"waiting-{facts.load_date}")}
    wh.commit(RECOVERED, facts.load_date, outputs, {})


def waiting_sales(rw: RetailWarehouse) -> DataFrame:
    """Dropped sales that no batch has made loadable so far, and which dimension lacks their key."""
    return rw.wh.read_latest(RECOVERED, "waiting", DROPPED_SCHEMA)


def recovered_sales(rw: RetailWarehouse) -> DataFrame:
    return rw.wh.read_output(RECOVERED, "facts", RECOVERED_SCHEMA)


def retail_dropped_sales_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Sales dropped for an unknown key and loaded once a later batch brought it."""
    rw = run_retail(spark, folder)
    recover_dropped_sales(rw)
    return recovered_sales(rw)


# -- restatement ------------------------------------------------------------------------
#: Days between a sale and its batch from which the sale counts as late.
LATE_DAYS = 8


def version_spans(versions: DataFrame, key: str, sk: str) -> DataFrame:
    """Versions by the days for which they are the latest one started; the first one also covers all days before."""
    order = Window.partitionBy(key).orderBy("start_date", sk)
    start = F.when(F.lag(sk).over(order).isNull(), F.lit("0001-01-01").cast("date")).otherwise(F.col("start_date"))
    end = F.coalesce(F.lead("start_date").over(order), F.lit(OPEN_END))
    return versions.where(F.col(key).isNotNull()).withColumn("_start", start).withColumn("end_date", end).withColumn(
        "start_date", F.col("_start")).drop("_start")


def restated_sales(sales: DataFrame, rw: RetailWarehouse, products: DataFrame) -> DataFrame:
    """Late sales with the versions and amount of their load, and those valid on the day of the sale."""
    late = sales.where(F.date_add("sale_date", LATE_DAYS) <= F.col("load_date")).select(SALE_COLUMNS)
    loaded = resolve_sales(late, rw.customers(), product_prices(rw.wh), rw.stores())
    kept = lambda c: F.when(F.col("reason").isNull(), F.col(c))
    loaded = loaded.select(*SALE_COLUMNS, kept("customer_sk").alias("loaded_customer_sk"), kept("store_sk").alias("loaded_store_sk"),
                           kept("total_amount").alias("loaded_amount"))
    valid = with_row_of(loaded, version_spans(rw.customers(), "customer_id", "customer_sk"), "customer_id", "sale_date", "customer_sk")
    valid = with_row_of(valid, version_spans(rw.stores(), "store_id", "store_sk"), "store_id", "sale_date", "store_sk")
    valid = with_row_of(valid, version_spans(products, "product_id", "product_sk"), "product_id", "sale_date", "price")
    return valid.select(
        *SALE_COLUMNS, "loaded_customer_sk", F.col("customer_sk").alias("valid_customer_sk"), "loaded_store_sk",
        F.col("store_sk").alias("valid_store_sk"), "loaded_amount", line_amount(F.col("quantity"), F.col("price")).alias("restated_amount"),
    )


def fact_late_sales_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale staged eight or more days after it happened, as loaded and as valid on its day."""
    return restated_sales(read_declared(spark, folder, "stg_sales"), retail(spark, folder), published_products(spark, folder))
