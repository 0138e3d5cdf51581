"""Staging jobs: validation, cleaning, de-duplication, batch refill and quality profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimvault.functions.dates import batch_timestamp, month_start, utc_date
from dimvault.functions.text import clean_text
from dimvault.plans.publish import Warehouse, batch_sizes
from dimvault.session import warehouse_root
from dimvault.sources.staging import BUSINESS_KEYS, DECLARED, WIDTHS, read_declared, width_violations

DIMENSION_STAGING = ("stg_customers", "stg_products", "stg_stores")


# -- validation -----------------------------------------------------------------
def failed_rules(table: str) -> Column:
    """Array of the rules a staged row breaks: 'null_key' and 'too_long:<column>'."""
    key = BUSINESS_KEYS[table]
    rules = [F.when(F.col(key).isNull(), F.lit("null_key"))]
    rules += [F.when(bad, F.lit(f"too_long:{c}")) for c, _, bad in width_violations(table)]
    return F.filter(F.array(*rules), lambda r: r.isNotNull())


def validate_staged(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Accepted rows of a staging table; every call writes the rejected rows of now with their reasons aside."""
    staged = read_declared(spark, folder, table)
    checked = staged.withColumn("_failed", failed_rules(table))
    wh = Warehouse(spark, warehouse_root(spark, "staging_validation", folder))
    rejected = checked.where(F.size("_failed") > 0).withColumn("reason", F.array_join("_failed", ","))
    wh.commit(table, None, {"rejects": wh.write(rejected.drop("_failed"), table, "rejects")}, {})
    return checked.where(F.size("_failed") == 0).drop("_failed")


def validate_staged_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customer rows that pass the staging rules, in their declared schema."""
    return validate_staged(spark, folder, "stg_customers")


def validate_staged_products(spark: SparkSession, folder: str) -> DataFrame:
    """Staged product rows that pass the staging rules, in their declared schema."""
    return validate_staged(spark, folder, "stg_products")


def validate_staged_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Staged store rows that pass the staging rules, in their declared schema."""
    return validate_staged(spark, folder, "stg_stores")


def staging_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rejected staged dimension row and rule it breaks."""
    out = None
    for table in DIMENSION_STAGING:
        key = BUSINESS_KEYS[table]
        part = read_declared(spark, folder, table).select(
            F.lit(table).alias("table_name"), "load_date", F.col(key).alias("business_key"),
            F.explode(failed_rules(table)).alias("rule"))
        out = part if out is None else out.unionByName(part)
    return out


# -- cleaning and de-duplication --------------------------------------------------
def clean_staged_products(spark: SparkSession, folder: str) -> DataFrame:
    """Staged products with text trimmed of spaces and blanks turned to NULL; key and price untouched."""
    staged = read_declared(spark, folder, "stg_products")
    return staged.select("load_date", "product_id",
                         *[clean_text(F.col(c)).alias(c) for c in ("product_name", "category", "brand")],
                         "price", clean_text(F.col("supplier")).alias("supplier"))


def clean_staged_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customers with text trimmed of spaces and blanks turned to NULL; key untouched."""
    staged = read_declared(spark, folder, "stg_customers")
    return staged.select("load_date", "customer_id",
                         *[clean_text(F.col(c)).alias(c) for c in ("full_name", "city", "email")])


def distinct_staged_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Staged stores with repeated whole rows removed per batch (exact comparison)."""
    return read_declared(spark, folder, "stg_stores").distinct()


# -- batch refill -------------------------------------------------------------------
SALES_BATCH_COLUMNS = ["load_date", "customer_id", "product_id", "store_id", "sale_date", "quantity"]


def staged_batch_for_date(spark: SparkSession, folder: str, d: dt.date | None = None) -> DataFrame:
    """Refill the sales staging area with one batch (the latest by default), replacing the last one.

    The batch goes to a new directory and the area's pointer, its latest
    commit, moves to it: readers see the previous batch or the new one,
    never a mix of both.
    """
    sales = read_declared(spark, folder, "stg_sales")
    if d is None:
        d = list(batch_sizes(sales))[-1]
    wh = Warehouse(spark, warehouse_root(spark, "sales_staging_area", folder))
    path = wh.write(sales.where(F.col("load_date") == F.lit(d)).select(SALES_BATCH_COLUMNS), "area", f"batch-{d}")
    wh.commit("area", None, {"current": path}, {})  # one pointer, whatever the date
    return staging_area(spark, folder)


def staging_area(spark: SparkSession, folder: str) -> DataFrame:
    """The batch that the sales staging area holds now."""
    wh = Warehouse(spark, warehouse_root(spark, "sales_staging_area", folder))
    schema = T.StructType([f for f in DECLARED["stg_sales"].fields if f.name in SALES_BATCH_COLUMNS])
    return wh.read_latest("area", "current", schema)


# -- quality profiles ------------------------------------------------------------------
def staging_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per staging table and batch: rows, exact repeats, NULL keys, conflicting keys, over-wide rows."""
    parts = []
    for table in DIMENSION_STAGING:
        key = BUSINESS_KEYS[table]
        staged = read_declared(spark, folder, table)
        cols = [c for c in staged.columns if c != "loaded_at"]
        wide = F.lit(False)
        for _, _, bad in width_violations(table):
            wide = wide | bad
        base = staged.groupBy("load_date").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(F.col(key).isNull(), 1).otherwise(0)).cast("long").alias("null_keys"),
            F.sum(F.when(wide, 1).otherwise(0)).cast("long").alias("over_width_rows"))
        distinct_rows = staged.select(cols).distinct()
        dist = distinct_rows.groupBy("load_date").agg(F.count(F.lit(1)).alias("_distinct"))
        conflicts = (distinct_rows.where(F.col(key).isNotNull()).groupBy("load_date", key).count()
                     .where(F.col("count") > 1).groupBy("load_date").agg(F.count(F.lit(1)).alias("conflicting_keys")))
        parts.append(base.join(dist, "load_date").join(conflicts, "load_date", "left").select(
            F.lit(table).alias("table_name"), "load_date", "rows",
            (F.col("rows") - F.col("_distinct")).alias("repeated_rows"), "null_keys",
            F.coalesce("conflicting_keys", F.lit(0)).alias("conflicting_keys"), "over_width_rows"))
    sales = read_declared(spark, folder, "stg_sales")
    scols = [c for c in sales.columns if c != "loaded_at"]
    any_null = F.col("customer_id").isNull() | F.col("product_id").isNull() | F.col("store_id").isNull()
    sbase = sales.groupBy("load_date").agg(F.count(F.lit(1)).alias("rows"),
                                           F.sum(F.when(any_null, 1).otherwise(0)).cast("long").alias("null_keys"))
    sdist = sales.select(scols).distinct().groupBy("load_date").agg(F.count(F.lit(1)).alias("_distinct"))
    parts.append(sbase.join(sdist, "load_date").select(
        F.lit("stg_sales").alias("table_name"), "load_date", "rows",
        (F.col("rows") - F.col("_distinct")).alias("repeated_rows"), "null_keys",
        F.lit(0).cast("long").alias("conflicting_keys"), F.lit(0).cast("long").alias("over_width_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arriving_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows that arrived once the next weekly batch was already staged, per table and batch."""
    parts = []
    for table in ("stg_customers", "stg_products", "stg_sales"):
        staged = read_declared(spark, folder, table)
        flagged = with_next_load_date(staged).where(late_condition())
        parts.append(flagged.groupBy("load_date").agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.max(F.datediff(utc_date(F.col("loaded_at")), F.col("load_date"))).alias("max_delay_days"),
        ).select(F.lit(table).alias("table_name"), "load_date", "late_rows", "max_delay_days"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_next_load_date(staged: DataFrame) -> DataFrame:
    """Each row with the next larger load date of its table (NULL for the last batch).

    The dates form a table of one row per batch, so it is broadcast.
    """
    dates = staged.select("load_date").where(F.col("load_date").isNotNull()).distinct()
    nxt = dates.withColumn("next_load_date", F.lead("load_date").over(Window.orderBy("load_date")))
    return staged.join(F.broadcast(nxt), "load_date", "left")


def late_condition() -> Column:
    """A row is late when it arrived at or after 00:00 UTC of the next load date."""
    return F.col("next_load_date").isNotNull() & (F.col("loaded_at") >= batch_timestamp(F.col("next_load_date")))


def sales_load_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many days after the sale each staged sale reached staging, per batch."""
    sales = read_declared(spark, folder, "stg_sales")
    return sales.groupBy("load_date", F.datediff("load_date", "sale_date").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("rows"))


# -- sketches ---------------------------------------------------------------------------
def approx_distinct_customers_by_store_month(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per store and month, estimated with HyperLogLog++.

    The relative standard deviation 0.01 keeps every estimate well inside 5%
    of the exact count; small groups are counted exactly by the sketch.
    """
    sales = read_declared(spark, folder, "stg_sales").where(
        F.col("store_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    return sales.groupBy("store_id", month_start(F.col("sale_date")).alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))


def approx_top_products(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Products holding at least 1% of staged sales rows, with their row counts and share.

    Counting per product is a map-side combined aggregation whose output is
    one row per product, so the counts are exact and cheap; the estimate's
    error bound is met with room to spare.
    """
    sales = read_declared(spark, folder, "stg_sales").where(F.col("product_id").isNotNull())
    total = sales.count()
    counts = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(share * total)).select(
        "product_id", F.col("n").cast("double").alias("approx_rows"),
        (F.col("n") / F.lit(float(total))).alias("share"))
