"""History analytics over the Type 2 dimensions, and views of the customer seed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimvault.functions.amounts import line_amount
from dimvault.functions.text import text_equal
from dimvault.operators.asof import pick_versions
from dimvault.operators.spec import CUSTOMER_SCD2
from dimvault.plans.dimensions import published_customers, published_products, warehouse
from dimvault.plans.publish import Commit
from dimvault.plans.retail import retail
from dimvault.plans.runner import type2_closed, versions_schema
from dimvault.sources.staging import read_declared

CUSTOMER_ATTRS = ("full_name", "city", "email")


def _current(df: DataFrame) -> DataFrame:
    return df.where(F.col("is_current").eqNullSafe(F.lit(True)))


# -- views over the seed -----------------------------------------------------------
def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded customer versions flagged current; nothing deduplicated or repaired."""
    return _current(read_declared(spark, folder, "dim_customers_seed"))


def all_customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every seeded customer version, unfiltered: the pass-through view."""
    return read_declared(spark, folder, "dim_customers_seed")


def customer_version_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each seeded version labelled Current (flag true) or Historical (false or NULL)."""
    seed = read_declared(spark, folder, "dim_customers_seed")
    return seed.withColumn("status", F.when(F.col("is_current").eqNullSafe(F.lit(True)), "Current")
                           .otherwise("Historical"))


def customers_without_current_version(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customer keys with no current seeded version: a load would insert them."""
    staged = read_declared(spark, folder, "stg_customers").where(F.col("customer_id").isNotNull())
    seed = read_declared(spark, folder, "dim_customers_seed")
    keys = staged.groupBy("customer_id").agg(F.min("load_date").alias("first_load_date"))
    flags = seed.groupBy("customer_id").agg(
        F.max(F.col("is_current").eqNullSafe(F.lit(True)).cast("int")).alias("_has_current"))
    return (keys.join(flags, "customer_id", "left").where(F.coalesce("_has_current", F.lit(0)) == 0)
            .select("customer_id", F.col("_has_current").isNotNull().alias("has_history"), "first_load_date"))


def new_product_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Staged product keys the seeded Type 1 product dimension does not hold yet."""
    staged = read_declared(spark, folder, "stg_products").where(F.col("product_id").isNotNull())
    seed = read_declared(spark, folder, "dim_products_seed").select("product_id")
    return (staged.join(seed, "product_id", "left_anti").groupBy("product_id")
            .agg(F.min("load_date").alias("first_load_date"), F.countDistinct("load_date").alias("batches")))


# -- change detection against the seed ----------------------------------------------------
def _latest_per_key(df: DataFrame, key: str, sk: str, order: list[Column]) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _changed_list(pairs: list[tuple[str, Column]]) -> Column:
    return F.concat_ws(",", *[F.when(~eq, F.lit(name)) for name, eq in pairs])


def customer_change_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct staged customer row classified new, changed or unchanged against the seed."""
    cols = ["load_date", "customer_id", *CUSTOMER_ATTRS]
    staged = read_declared(spark, folder, "stg_customers").where(F.col("customer_id").isNotNull()).select(cols).distinct()
    current = _current(read_declared(spark, folder, "dim_customers_seed")).select(
        "customer_id", "customer_sk", "start_date", *[F.col(a).alias("_c_" + a) for a in CUSTOMER_ATTRS])
    eq_all = CUSTOMER_SCD2.rows_equal({a: F.col(a) for a in CUSTOMER_ATTRS},
                                      {a: F.col("_c_" + a) for a in CUSTOMER_ATTRS})
    pairs = staged.join(current, "customer_id", "left")
    latest_first = F.struct(F.col("start_date"), F.col("customer_sk"))
    summary = pairs.groupBy(cols).agg(
        F.count("customer_sk").alias("_n"),
        F.max(F.when(F.col("customer_sk").isNotNull(), eq_all)).alias("_any_equal"),
        F.max_by(F.struct(*[F.col("_c_" + a).alias(a) for a in CUSTOMER_ATTRS]), latest_first).alias("_latest"),
    )
    status = F.when(F.col("_n") == 0, "new").when(F.col("_any_equal"), "unchanged").otherwise("changed")
    diffs = _changed_list([(a, text_equal(F.col(a), F.col("_latest." + a))) for a in CUSTOMER_ATTRS])
    return summary.select(*cols, status.alias("status"),
                          F.when(status == "changed", diffs).otherwise(F.lit("")).alias("changed_columns"))


def product_change_detection_null_aware(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct staged product row against the seeded product; a NULL price differs from 0.00."""
    attrs = ("product_name", "category", "price", "supplier")
    cols = ["load_date", "product_id", *attrs]
    staged = read_declared(spark, folder, "stg_products").where(F.col("product_id").isNotNull()).select(cols).distinct()
    seed = read_declared(spark, folder, "dim_products_seed").select(
        "product_id", F.lit(True).alias("_seeded"), *[F.col(a).alias("_c_" + a) for a in attrs])
    joined = staged.join(seed, "product_id", "left")
    text_eq = (text_equal(F.col("product_name"), F.col("_c_product_name"))
               & text_equal(F.col("category"), F.col("_c_category"))
               & text_equal(F.col("supplier"), F.col("_c_supplier")))
    price_eq = F.col("price").eqNullSafe(F.col("_c_price"))
    seeded = F.col("_seeded").isNotNull()
    status = F.when(~seeded, "new").when(text_eq & price_eq, "unchanged").otherwise("changed")
    return joined.select(*cols, status.alias("status"), (seeded & ~price_eq).alias("price_changed"))


# -- history of the Type 2 customer load ------------------------------------------------------
def customer_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's versions in order, numbered from the oldest."""
    versions = published_customers(spark, folder)
    w = Window.partitionBy("customer_id").orderBy("start_date", "customer_sk")
    return (versions.withColumn("version_no", F.row_number().over(w))
            .select("customer_id", "version_no", "customer_sk", *CUSTOMER_ATTRS, "start_date", "end_date",
                    "is_current")
            .orderBy(F.col("customer_id").asc_nulls_first(), "start_date", "customer_sk"))


def store_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's versions in order after the retail store load, numbered from the oldest."""
    versions = retail(spark, folder).stores()
    w = Window.partitionBy("store_id").orderBy("start_date", "store_sk")
    return (versions.withColumn("version_no", F.row_number().over(w))
            .select("store_id", "version_no", "store_sk", "store_name", "city", "start_date", "end_date",
                    "is_current")
            .orderBy("store_id", "start_date", "store_sk"))


DEFAULT_AS_OF = dt.date(2025, 3, 31)


def versions_as_of(versions: DataFrame, day: dt.date) -> DataFrame:
    return versions.where((F.col("start_date") <= F.lit(day)) & (F.lit(day) <= F.col("end_date")))


def customers_as_of(spark: SparkSession, folder: str, day: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The customer dimension as it stood on ``day``: every version valid then, whatever its flag."""
    return versions_as_of(published_customers(spark, folder), day).select(
        "customer_sk", "customer_id", *CUSTOMER_ATTRS, "start_date", "end_date")


def customer_changes_between(spark: SparkSession, folder: str, d1: dt.date = dt.date(2025, 2, 1),
                             d2: dt.date = dt.date(2025, 4, 30)) -> DataFrame:
    """Customers that appeared, or whose name, city or email changed, between two days."""
    versions = published_customers(spark, folder)

    def state(day, prefix):
        snap = _latest_per_key(versions_as_of(versions, day).where(F.col("customer_id").isNotNull()),
                               "customer_id", "customer_sk",
                               [F.col("start_date").desc(), F.col("customer_sk").desc()])
        return snap.select("customer_id", F.lit(True).alias(prefix + "present"),
                           *[F.col(a).alias(prefix + a) for a in CUSTOMER_ATTRS])

    j = state(d2, "new_").join(state(d1, "old_"), "customer_id", "left")
    same = F.lit(True)
    for a in CUSTOMER_ATTRS:
        same = same & text_equal(F.col("old_" + a), F.col("new_" + a))
    change = F.when(F.col("old_present").isNull(), "new").when(~same, "changed")
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "customer_id", "change", "old_city", "new_city", "old_email", "new_email", "old_full_name", "new_full_name")


def _closed_by_batch(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, Commit]:
    """(versions closed by batches, with their load_date; all versions; the state before the first batch)."""
    versions = published_customers(spark, folder)
    wh = warehouse(spark, "customer_scd2", folder)
    return type2_closed(wh, "customers", CUSTOMER_SCD2), versions, wh.find("customers", None)


def customer_changes_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, the customers whose version it closed and replaced, and which columns changed."""
    closed, versions, seed = _closed_by_batch(spark, folder)
    last_closed = closed.groupBy("load_date", "customer_id").agg(
        F.max_by(F.struct(*CUSTOMER_ATTRS), F.struct("start_date", "customer_sk")).alias("_old"))
    opened = versions.where(F.col("customer_sk") > F.lit(seed.stats["max_sk"])).select(
        F.col("start_date").alias("load_date"), "customer_id", *CUSTOMER_ATTRS)
    j = last_closed.join(opened, ["load_date", "customer_id"])
    return j.select("load_date", "customer_id",
                    *[(~text_equal(F.col(a), F.col("_old." + a))).alias(f"{a.split('_')[-1]}_changed")
                      for a in CUSTOMER_ATTRS])


def customer_city_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between cities over the whole customer history: consecutive versions whose city differs."""
    versions = published_customers(spark, folder)
    w = Window.partitionBy("customer_id").orderBy("start_date", "customer_sk")
    moves = versions.select("customer_id", F.lag("city").over(w).alias("from_city"), F.col("city").alias("to_city"),
                            F.lag("customer_sk").over(w).alias("_prev"))
    return (moves.where(F.col("_prev").isNotNull() & ~text_equal(F.col("from_city"), F.col("to_city")))
            .groupBy("from_city", "to_city").agg(F.count(F.lit(1)).alias("moves")))


def dimension_growth_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension's size after each batch: versions opened, closed, total and current."""
    closed, versions, seed = _closed_by_batch(spark, folder)
    wh = warehouse(spark, "customer_scd2", folder)
    closed_before = wh.read(seed.outputs["history"], versions_schema(CUSTOMER_SCD2)).count()
    dates = spark.createDataFrame([(d,) for d in wh.applied("customers")], "load_date date")
    opened = (versions.where(F.col("customer_sk") > F.lit(seed.stats["max_sk"])).groupBy(F.col("start_date").alias("load_date"))
              .agg(F.count(F.lit(1)).alias("opened")))
    closed_n = closed.groupBy("load_date").agg(F.count(F.lit(1)).alias("closed"))
    per = (dates.join(opened, "load_date", "left").join(closed_n, "load_date", "left")
           .select("load_date", F.coalesce("opened", F.lit(0)).alias("opened"),
                   F.coalesce("closed", F.lit(0)).alias("closed")))
    # One row per batch: a running sum over this table is bounded by the number of batches.
    run = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return per.select(
        "load_date", "opened", "closed",
        (F.lit(seed.stats["rows"] + closed_before) + F.sum("opened").over(run)).alias("total_versions"),
        (F.lit(seed.stats["rows"]) + F.sum("opened").over(run) - F.sum("closed").over(run)).alias("current_rows"),
    )


# -- price periods of the Type 2 product load ----------------------------------------------
def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Price periods per product: consecutive versions with the same price merged into one."""
    versions = published_products(spark, folder)
    w = Window.partitionBy("product_id").orderBy("start_date", "product_sk")
    starts = versions.withColumn(
        "_new", F.when(F.lag("product_sk").over(w).isNull(), 1)
        .when(~F.lag("price").over(w).eqNullSafe(F.col("price")), 1).otherwise(0))
    runs = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("product_id", "_run").agg(
        F.first("price").alias("price"),
        F.min("start_date").alias("valid_from"),
        F.max_by("end_date", F.struct("start_date", "product_sk")).alias("valid_to"),
    ).select("product_id", "price", "valid_from", "valid_to")


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every price change: the period's start, old and new price, and relative change in percent."""
    periods = product_price_history(spark, folder)
    w = Window.partitionBy("product_id").orderBy("valid_from")
    j = periods.select("product_id", F.col("valid_from").alias("changed_on"),
                       F.lag("price").over(w).alias("old_price"), F.col("price").alias("new_price"),
                       F.lag("valid_from").over(w).alias("_prev"))
    pct = F.when(F.col("old_price").isNull() | F.col("new_price").isNull() | (F.col("old_price") == 0), None).otherwise(
        F.lit(100.0) * (F.col("new_price") - F.col("old_price")).cast("double") / F.col("old_price").cast("double"))
    return j.where(F.col("_prev").isNotNull()).select("product_id", "changed_on", "old_price", "new_price",
                                                      pct.alias("pct_change"))


# -- as-of fact load -----------------------------------------------------------------------
def asof_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sales resolved to the customer, product and store versions valid on each sale date."""
    sales = read_declared(spark, folder, "stg_sales").where(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("store_id").isNotNull()
        & F.col("sale_date").isNotNull())
    customers = published_customers(spark, folder)
    products = published_products(spark, folder)
    stores = retail(spark, folder).stores()
    c = pick_versions(sales, customers, "customer_id", "sale_date", "customer_sk")
    p = pick_versions(sales, products, "product_id", "sale_date", "product_sk", carry=["price"])
    s = pick_versions(sales, stores, "store_id", "sale_date", "store_sk", end_exclusive=True)
    j = (sales.join(c, ["customer_id", "sale_date"]).join(p, ["product_id", "sale_date"])
         .join(s, ["store_id", "sale_date"]))
    return j.select("load_date", "customer_sk", "product_sk", "store_sk", "sale_date", "quantity",
                    line_amount(F.col("quantity"), F.col("price")).alias("total_amount"))
