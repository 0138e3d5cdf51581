"""Integrity checks over staging and seed tables.

Each check returns the violating rows (empty when the rule holds); a load
that must not proceed raises on a non-empty result. All are distributed
aggregations or anti-joins: no key set is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimvault.functions.amounts import AMOUNT_LIMIT
from dimvault.functions.dates import OPEN_END
from dimvault.operators.joins import broadcast_if_small
from dimvault.plans.staging import DIMENSION_STAGING
from dimvault.sources.staging import BUSINESS_KEYS, read_declared, width_violations


def check_not_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Staged dimension rows whose business key is NULL, repeats kept."""
    out = None
    for table in DIMENSION_STAGING:
        staged = read_declared(spark, folder, table)
        loaded_at = F.col("loaded_at") if "loaded_at" in staged.columns else F.lit(None).cast("timestamp")
        part = staged.where(F.col(BUSINESS_KEYS[table]).isNull()).select(
            F.lit(table).alias("table_name"), "load_date", loaded_at.alias("loaded_at"))
        out = part if out is None else out.unionByName(part)
    return out


def _repeated(df: DataFrame, col: str, rule: str) -> DataFrame:
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(rule).alias("rule"), F.col(col).alias("key_value"), "occurrences"))


def check_dimension_keys_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Violated uniqueness rules of the seed dimensions, one row per rule and key value."""
    products = read_declared(spark, folder, "dim_products_seed")
    customers = read_declared(spark, folder, "dim_customers_seed")
    current = customers.where(F.col("is_current").eqNullSafe(F.lit(True)))
    return (_repeated(products, "product_sk", "product_sk")
            .unionByName(_repeated(products, "product_id", "product_id"))
            .unionByName(_repeated(customers, "customer_sk", "customer_sk"))
            .unionByName(_repeated(current, "customer_id", "current_customer")))


def check_sales_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sales pointing to a customer, product or store that no staging or seed table knows."""
    sales = read_declared(spark, folder, "stg_sales")
    known = {
        "customer": ("customer_id", read_declared(spark, folder, "stg_customers").select("customer_id")
                     .unionByName(read_declared(spark, folder, "dim_customers_seed").select("customer_id"))),
        "product": ("product_id", read_declared(spark, folder, "stg_products").select("product_id")
                    .unionByName(read_declared(spark, folder, "dim_products_seed").select("product_id"))),
        "store": ("store_id", read_declared(spark, folder, "stg_stores").select("store_id")),
    }
    out = None
    for missing, (key, keys) in known.items():
        ids = keys.where(F.col(key).isNotNull()).distinct()
        part = (sales.where(F.col(key).isNotNull()).join(broadcast_if_small(ids), key, "left_anti")
                .select("load_date", F.lit(missing).alias("missing"), F.col(key).alias("key_value"), "sale_date"))
        out = part if out is None else out.unionByName(part)
    return out


def check_column_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose values break their declared width, and sale amounts beyond decimal(10,2)."""
    out = None
    for table in DIMENSION_STAGING:
        staged = read_declared(spark, folder, table)
        for column, _, bad in width_violations(table):
            part = staged.where(bad).groupBy().agg(
                F.count(F.lit(1)).alias("violations"), F.max(F.char_length(column)).alias("max_length")
            ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violations",
                     F.col("max_length").cast("int").alias("max_length"))
            out = part if out is None else out.unionByName(part)
    top_price = (read_declared(spark, folder, "stg_products").where(F.col("price").isNotNull())
                 .groupBy("product_id").agg(F.max("price").alias("top_price")))
    amount = F.col("quantity").cast("decimal(10,0)") * F.col("top_price")
    sales = read_declared(spark, folder, "stg_sales").join(top_price, "product_id")
    over = sales.where(F.abs(amount) >= F.lit(AMOUNT_LIMIT)).groupBy().agg(F.count(F.lit(1)).alias("violations"))
    out = out.unionByName(over.select(F.lit("stg_sales").alias("table_name"), F.lit("total_amount").alias("column_name"),
                                      "violations", F.lit(None).cast("int").alias("max_length")))
    return out.where(F.col("violations") > 0)


def check_merge_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of a batch left with two or more different staged rows after collapsing identical ones."""
    out = None
    for table in DIMENSION_STAGING:
        staged = read_declared(spark, folder, table)
        key = BUSINESS_KEYS[table]
        rows = staged.select([c for c in staged.columns if c != "loaded_at"]).distinct()
        part = (rows.where(F.col(key).isNotNull()).groupBy("load_date", key)
                .agg(F.count(F.lit(1)).alias("distinct_rows")).where(F.col("distinct_rows") > 1)
                .select(F.lit(table).alias("table_name"), "load_date", F.col(key).alias("business_key"),
                        "distinct_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def check_scd2_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Broken validity in the seeded Type 2 customer history, one row per key and issue."""
    seed = read_declared(spark, folder, "dim_customers_seed").where(F.col("customer_id").isNotNull())
    order = Window.partitionBy("customer_id").orderBy("start_date", "customer_sk")
    valid = F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date"))
    marked = seed.withColumn(
        "_prev_end", F.max(F.when(valid, F.col("end_date"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("_overlap", valid & F.col("_prev_end").isNotNull() & (F.col("start_date") <= F.col("_prev_end")))
    per_key = marked.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("is_current").eqNullSafe(F.lit(True)), 1).otherwise(0)).alias("_current"),
        F.max(F.when(F.col("end_date") < F.col("start_date"), 1).otherwise(0)).alias("_inverted"),
        F.max(F.when(F.col("_overlap"), 1).otherwise(0)).alias("_overlaps"),
        F.max(F.when(F.col("is_current").isNull(), 1).otherwise(0)).alias("_null_flag"),
        F.max(F.when((F.col("end_date") == F.lit(OPEN_END)) & (F.col("is_current") == F.lit(False)), 1)
              .otherwise(0)).alias("_open"),
    )
    issues = F.array(
        F.when(F.col("_current") == 0, F.lit("no_current")),
        F.when(F.col("_current") >= 2, F.lit("many_current")),
        F.when(F.col("_inverted") == 1, F.lit("inverted")),
        F.when(F.col("_overlaps") == 1, F.lit("overlap")),
        F.when(F.col("_null_flag") == 1, F.lit("null_flag")),
        F.when(F.col("_open") == 1, F.lit("open_not_current")),
    )
    return per_key.select("customer_id", F.explode(F.filter(issues, lambda i: i.isNotNull())).alias("issue"), "rows")
