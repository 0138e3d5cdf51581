"""Analytics checked against brute force: identity clusters, the forecast's quality law, sketches."""

import datetime as dt

from pyspark.sql import functions as F

from dimvault.plans import forecast, identity, staging
from dimvault.sources.staging import read_declared


def test_identity_clusters_match_union_find(fresh, odd):
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in identity.customer_identity_clusters(fresh, odd).collect()}
    rows = [(r[0], r[1]) for t in ("stg_customers", "dim_customers_seed")
            for r in read_declared(fresh, odd, t).select("customer_id", "email").collect() if r[0] is not None]
    parent = {k: k for k, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    first = {}
    for k, e in rows:
        e = (e or "").strip().lower()
        if e:
            if e in first:
                a, b = find(k), find(first[e])
                parent[max(a, b)] = min(a, b)
            else:
                first[e] = k
    members = {}
    for k in parent:
        members.setdefault(find(k), []).append(k)
    want = {k: (min(ms), len(ms)) for ms in members.values() for k in ms}
    assert got == want


def test_forecast_beats_last_week(fresh, sf01):
    fc = forecast.store_sales_forecast(fresh, sf01)
    sales = read_declared(fresh, sf01, "stg_sales").where(F.col("store_id").isNotNull())
    actual = sales.groupBy("store_id", "sale_date").agg(F.sum("quantity").alias("qty"))
    last = {r["sale_date"] for r in fc.select("sale_date").distinct().collect()}
    assert len(last) == 7
    week_before = actual.select("store_id", F.date_add("sale_date", 7).alias("sale_date"), F.col("qty").alias("naive"))
    j = (fc.join(actual, ["store_id", "sale_date"], "left").join(week_before, ["store_id", "sale_date"], "left")
         .select(F.coalesce("qty", F.lit(0)).alias("qty"), F.coalesce("naive", F.lit(0)).alias("naive"),
                 "forecast_quantity"))
    err = j.agg(F.sum(F.abs(F.col("forecast_quantity") - F.col("qty"))).alias("f"),
                F.sum(F.abs(F.col("naive") - F.col("qty"))).alias("n")).first()
    assert err["f"] <= err["n"] + 1e-6
    assert fc.where(F.col("forecast_quantity") < 0).count() == 0


def test_distinct_customer_estimates_within_five_percent(fresh, sf01):
    est = staging.approx_distinct_customers_by_store_month(fresh, sf01)
    sales = read_declared(fresh, sf01, "stg_sales").where(
        F.col("store_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    exact = sales.groupBy("store_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.countDistinct("customer_id").alias("n"))
    j = est.join(exact, ["store_id", "month"], "full").collect()
    assert all(r["n"] is not None and r["approx_customers"] is not None for r in j)
    assert all(abs(r["approx_customers"] - r["n"]) <= 0.05 * r["n"] for r in j)


def test_top_products_hold_their_share(fresh, sf01):
    top = {r["product_id"]: r["approx_rows"] for r in staging.approx_top_products(fresh, sf01).collect()}
    sales = read_declared(fresh, sf01, "stg_sales").where(F.col("product_id").isNotNull())
    n = sales.count()
    exact = {r[0]: r[1] for r in sales.groupBy("product_id").count().collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(top)
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in top.items())
