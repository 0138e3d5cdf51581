"""Retail star jobs and reports.

All reports read the published warehouse. Aggregates over facts are taken
per surrogate or business key first, so the shuffle carries one partial row
per key rather than every sale, and only then joined to the (smaller)
dimension rows they are labelled with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimvault.functions.dates import month_start
from dimvault.operators.facts import FACT_COLUMNS
from dimvault.operators.joins import broadcast_if_small
from dimvault.plans.publish import StopRequested, Warehouse
from dimvault.plans.warehouse import TABLES, RetailWarehouse, StopAfter, batch_report, run_retail
from dimvault.session import warehouse_root

VERSION_COLUMNS_CUSTOMER = ["customer_sk", "customer_id", "full_name", "city", "email", "start_date", "end_date",
                            "is_current"]
VERSION_COLUMNS_STORE = ["store_sk", "store_id", "store_name", "city", "start_date", "end_date", "is_current"]


def retail(spark: SparkSession, folder: str) -> RetailWarehouse:
    """The warehouse as last published, for reports; it is loaded only if it never was."""
    published = RetailWarehouse(Warehouse(spark, warehouse_root(spark, "retail", folder)))
    return published if published.loaded() else run_retail(spark, folder)


def retail_customer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the retail Type 2 customer dimension (closed on the load date)."""
    return run_retail(spark, folder).customers().select(VERSION_COLUMNS_CUSTOMER)


def retail_product_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """The retail product dimension: each staged product overwrites its row, new keys inserted."""
    return run_retail(spark, folder).products()


def retail_store_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the retail Type 2 store dimension, built from distinct staged rows."""
    return run_retail(spark, folder).stores().select(VERSION_COLUMNS_STORE)


def retail_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """All sales facts after the last batch, each resolved against the dimensions of its batch."""
    return run_retail(spark, folder).facts().select(FACT_COLUMNS)


def retail_dropped_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sales the fact load left out, with the first dimension that failed to match."""
    return run_retail(spark, folder).dropped()


def retail_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """The whole warehouse load, and what each batch did to each table."""
    rw = run_retail(spark, folder)
    dates = sorted({d for table in TABLES for d in rw.wh.applied(table)})
    return batch_report(rw, dates)


def retail_warehouse_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse load stopped between a batch's dimensions and its facts, then resumed."""
    try:
        run_retail(spark, folder, job="retail_restart", stop=StopAfter("stores", 3))
    except StopRequested:
        pass
    return run_retail(spark, folder, job="retail_restart").facts().select(FACT_COLUMNS)


def sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Staged, loaded and dropped sales per batch; staged, as counted before the load, always equals loaded plus dropped."""
    rw = retail(spark, folder)
    counted = [(d, batch.rows) for d, batch in rw.wh.applied("facts").items()]
    staged = spark.createDataFrame(counted, "load_date date, staged_rows long")
    loaded = rw.facts().groupBy("load_date").agg(F.count(F.lit(1)).alias("loaded_rows"))
    dropped = rw.dropped().groupBy("load_date").agg(F.count(F.lit(1)).alias("dropped_rows"))
    return staged.join(loaded, "load_date", "left").join(dropped, "load_date", "left").select(
        "load_date", "staged_rows",
        F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"),
        F.coalesce("dropped_rows", F.lit(0)).alias("dropped_rows"),
    )


def sales_star_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale with the customer and store versions it points to and the product's final name."""
    rw = retail(spark, folder)
    # The names are hashed, so that no task sorts the sales of a very frequent customer.
    return (
        rw.facts()
        .join(broadcast_if_small(rw.customers().select("customer_sk", "full_name")), "customer_sk", "left")
        .join(broadcast_if_small(rw.products().select("product_id", "product_name")), "product_id", "left")
        .join(broadcast_if_small(rw.stores().select("store_sk", "store_name")), "store_sk", "left")
        .select("sale_id", "full_name", "product_name", "store_name", "quantity", "total_amount")
    )


def _sums(prefix: str = ""):
    return [F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("quantity"),
            F.sum("total_amount").alias("revenue")]


def customer_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: first and last sale, number of sales, quantity and revenue over all its versions."""
    rw = retail(spark, folder)
    per_sk = rw.facts().groupBy("customer_sk").agg(
        F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"), *_sums())
    return (
        per_sk.join(rw.customers().select("customer_sk", "customer_id"), "customer_sk")
        .groupBy("customer_id")
        .agg(F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale"),
             F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"),
             F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    )


def daily_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, quantity and revenue per store and day, all versions of a store counted as one."""
    rw = retail(spark, folder)
    per_sk = rw.facts().groupBy("store_sk", "sale_date").agg(*_sums())
    return (
        per_sk.join(rw.stores().select("store_sk", "store_id"), "store_sk")
        .groupBy("store_id", "sale_date")
        .agg(F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"),
             F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    )


def monthly_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, quantity and revenue per month and current product category."""
    rw = retail(spark, folder)
    per_product = rw.facts().groupBy("product_id", month_start(F.col("sale_date")).alias("month")).agg(*_sums())
    return (
        per_product.join(rw.products().select("product_id", "category"), "product_id")
        .groupBy("month", "category")
        .agg(F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"),
             F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    )


def customer_revenue(rw: RetailWarehouse) -> DataFrame:
    per_sk = rw.facts().groupBy("customer_sk").agg(F.count(F.lit(1)).alias("sales"),
                                                   F.sum("total_amount").alias("revenue"))
    return (
        per_sk.join(rw.customers().select("customer_sk", "customer_id"), "customer_sk")
        .groupBy("customer_id")
        .agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"), F.sum("sales").alias("sales"))
    )


def top_customers_by_revenue(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The hundred customers with the most revenue, ranked; NULL revenue last, ties by customer_id."""
    ranked = customer_revenue(retail(spark, folder)).orderBy(
        F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()).limit(top)
    # The top-k rows are at most ``top``: numbering them in one partition is bounded.
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id").asc())
    return ranked.select(F.row_number().over(w).alias("rank"), "customer_id", "revenue", "sales")


def _city_attribution(facts_by_sk: DataFrame, versions: DataFrame, sk: str, key: str) -> DataFrame:
    then = versions.select(sk, key, F.col("city").alias("city_then"))
    now = versions.where(F.col("is_current")).select(key, F.col("city").alias("city_now"))
    return (
        facts_by_sk.join(then, sk).join(now, key, "left")
        .groupBy("city_then", "city_now")
        .agg(F.sum("sales").alias("sales"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    )


def store_city_sales_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by the store's city at load time against its city now."""
    rw = retail(spark, folder)
    per_sk = rw.facts().groupBy("store_sk").agg(F.count(F.lit(1)).alias("sales"),
                                                F.sum("total_amount").alias("revenue"))
    return _city_attribution(per_sk, rw.stores(), "store_sk", "store_id")


def sales_by_customer_city_history(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by the customer's city at load time against the customer's city now."""
    rw = retail(spark, folder)
    per_sk = rw.facts().groupBy("customer_sk").agg(F.count(F.lit(1)).alias("sales"),
                                                   F.sum("total_amount").alias("revenue"))
    return _city_attribution(per_sk, rw.customers(), "customer_sk", "customer_id")


def approx_amount_percentiles_by_category(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale amounts per current product category.

    ``percentile_approx`` keeps a bounded sketch per group, so a category
    holding most sales costs no more memory than a small one; its rank error
    is at most rows / accuracy.
    """
    rw = retail(spark, folder)
    facts = rw.facts().where(F.col("total_amount").isNotNull()).select("product_id", "total_amount")
    labelled = facts.join(rw.products().select("product_id", "category"), "product_id")
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return labelled.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "category", "rows",
        F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
    )
