"""Dimension load jobs over a staging folder, and the views over their results.

Each job function takes a session and the folder holding the staging and
seed tables, runs (or resumes) the load into its warehouse under the shared
folder, and returns the published result as a DataFrame. Running a job again
applies only batches staged since its last commit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimvault.functions.dates import batch_timestamp
from dimvault.functions.text import clean_text
from dimvault.operators.keys import assign_sequence
from dimvault.operators.scd1 import Audit, action_summary
from dimvault.operators.spec import CUSTOMER_SCD1, CUSTOMER_SCD2, PRODUCT_SCD1, PRODUCT_SCD2, RETAIL_STORE
from dimvault.plans.publish import StopRequested, Warehouse, batch_sizes
from dimvault.plans.runner import log_schema, rejects_schema, run_type1, run_type2, type2_versions
from dimvault.session import warehouse_root
from dimvault.sources.staging import DECLARED, read_declared


def warehouse(spark: SparkSession, job: str, folder: str) -> Warehouse:
    return Warehouse(spark, warehouse_root(spark, job, folder))


def stop_after(batches: int):
    """A stop hook that ends the job once ``batches`` batches are done, as a crash would."""
    seen: set = set()

    def hook(table: str, d: dt.date) -> bool:
        seen.add(d)
        return len(seen) >= batches
    return hook


def resume_after_stop(job, spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """Run ``job`` until it stops after some batches, then run it again to the end."""
    try:
        job(spark, folder, stop=stop_after(batches))
    except StopRequested:
        pass
    return job(spark, folder)


# -- Type 2 customers (seeded) ------------------------------------------------
def customer_history(spark: SparkSession, folder: str, stop=None, job: str = "customer_scd2") -> DataFrame:
    """Seeded Type 2 customers after every staged batch, closing changed versions the day before."""
    wh = warehouse(spark, job, folder)
    run_type2(wh, "customers", CUSTOMER_SCD2, read_declared(spark, folder, "stg_customers"),
              seed=read_declared(spark, folder, "dim_customers_seed"), stop=stop)
    return type2_versions(wh, "customers", CUSTOMER_SCD2)


def scd2_customer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the seeded Type 2 customer dimension after all staged batches."""
    return customer_history(spark, folder)


def scd2_customer_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded Type 2 customer load stopped part way and resumed; equal to an uninterrupted run."""
    return resume_after_stop(lambda s, f, stop=None: customer_history(s, f, stop, job="customer_scd2_restart"),
                             spark, folder)


def customer_backfill_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded Type 2 customers brought up to date in one run with every batch that is waiting.

    The result doesn't depend on how the batches are divided into runs.
    """
    return customer_history(spark, folder, job="customer_backfill")


def scd2_customer_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """First load of an empty Type 2 customer dimension from the earliest staged batch."""
    staged = read_declared(spark, folder, "stg_customers")
    first = list(batch_sizes(staged))[:1]
    wh = warehouse(spark, "customer_initial", folder)
    run_type2(wh, "customers", CUSTOMER_SCD2, staged, dates=first)
    return type2_versions(wh, "customers", CUSTOMER_SCD2)


def published_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded Type 2 customers as last published, for reports; they are loaded only if they never were."""
    wh = warehouse(spark, "customer_scd2", folder)
    return type2_versions(wh, "customers", CUSTOMER_SCD2) if wh.applied("customers") else customer_history(spark, folder)


# -- Type 2 products (empty start) ----------------------------------------------
def product_history(spark: SparkSession, folder: str, stop=None) -> DataFrame:
    """Type 2 products from all staged batches, starting empty; a NULL price differs from 0.00."""
    wh = warehouse(spark, "product_scd2", folder)
    run_type2(wh, "products", PRODUCT_SCD2, read_declared(spark, folder, "stg_products"), stop=stop)
    return type2_versions(wh, "products", PRODUCT_SCD2)


def scd2_product_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the Type 2 product dimension after all staged batches."""
    return product_history(spark, folder)


def published_products(spark: SparkSession, folder: str) -> DataFrame:
    """The Type 2 products as last published, for reports; they are loaded only if they never were."""
    wh = warehouse(spark, "product_scd2", folder)
    return type2_versions(wh, "products", PRODUCT_SCD2) if wh.applied("products") else product_history(spark, folder)


def current_products(spark: SparkSession, folder: str) -> DataFrame:
    """The active version of each product in the Type 2 product history."""
    return published_products(spark, folder).where(F.col("is_current"))


# -- Type 1 products (seeded, audited) ------------------------------------------
PRODUCT_DIM_SCHEMA = DECLARED["dim_products_seed"]
PRODUCT_AUDIT = Audit("created_at", "modified_at")


def clean_products(staged: DataFrame) -> DataFrame:
    """Staged products with name, category and supplier trimmed of spaces, blanks as NULL."""
    return staged.withColumns({c: clean_text(F.col(c)) for c in ("product_name", "category", "supplier")})


def product_scd1_warehouse(spark: SparkSession, folder: str, stop=None, cleaned: bool = False,
                           job: str | None = None) -> Warehouse:
    """Run the audited Type 1 product load; every batch stamps 00:00 UTC of its load date."""
    job = job or ("product_scd1_cleaned" if cleaned else "product_scd1")
    wh = warehouse(spark, job, folder)
    staged = read_declared(spark, folder, "stg_products")
    if cleaned:
        staged = clean_products(staged)
    run_type1(wh, "products", PRODUCT_SCD1, PRODUCT_DIM_SCHEMA, staged,
              base=read_declared(spark, folder, "dim_products_seed"),
              stamp=batch_timestamp, audit=PRODUCT_AUDIT,
              validate=True, stop=stop)
    return wh


def scd1_product_load(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded Type 1 product dimension after every staged batch."""
    return product_scd1_warehouse(spark, folder).read_latest("products", "current", PRODUCT_DIM_SCHEMA)


def scd1_product_load_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The Type 1 product load run on staged rows cleaned first."""
    wh = product_scd1_warehouse(spark, folder, cleaned=True)
    return wh.read_latest("products", "current", PRODUCT_DIM_SCHEMA)


def scd1_product_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The Type 1 product load stopped part way and resumed; equal to an uninterrupted run."""
    def job(s, f, stop=None):
        wh = product_scd1_warehouse(s, f, stop=stop, job="product_scd1_restart")
        return wh.read_latest("products", "current", PRODUCT_DIM_SCHEMA)
    return resume_after_stop(job, spark, folder)


def published_product_scd1(spark: SparkSession, folder: str) -> Warehouse:
    """The audited Type 1 products as last published, for reports; they are loaded only if they never were."""
    wh = warehouse(spark, "product_scd1", folder)
    return wh if wh.applied("products") else product_scd1_warehouse(spark, folder)


def scd1_product_action_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, each product inserted or updated by the Type 1 load and which action it was."""
    wh = published_product_scd1(spark, folder)
    return wh.read_output("products", "log", log_schema(PRODUCT_SCD1))


def scd1_product_action_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows affected per action and batch of the Type 1 product load; no rows for a no-op batch."""
    return action_summary(scd1_product_action_log(spark, folder), by=["load_date"])


def scd1_product_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Staged product rows the Type 1 load set aside, with the reason."""
    wh = published_product_scd1(spark, folder)
    return wh.read_output("products", "rejects", rejects_schema(PRODUCT_SCD1))


def product_dimension_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The Type 1 product dimension by ascending business key, with each row's position."""
    dim = published_product_scd1(spark, folder).read_latest("products", "current", PRODUCT_DIM_SCHEMA)
    numbered = assign_sequence(dim, ["product_id"], 0, "position")
    return numbered.select("position", *PRODUCT_DIM_SCHEMA.fieldNames()).orderBy("product_id")


# -- Type 1 customers -------------------------------------------------------------
CUSTOMER_SCD1_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("full_name", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("created_on", T.DateType()), T.StructField("modified_on", T.DateType()),
])


def scd1_customer_load(spark: SparkSession, folder: str) -> DataFrame:
    """A Type 1 customer dimension kept from all staged batches: overwrite on change, no history."""
    wh = warehouse(spark, "customer_scd1", folder)
    run_type1(wh, "customers", CUSTOMER_SCD1, CUSTOMER_SCD1_SCHEMA, read_declared(spark, folder, "stg_customers"),
              stamp=lambda d: d, audit=Audit("created_on", "modified_on"))
    return wh.read_latest("customers", "current", CUSTOMER_SCD1_SCHEMA)


# -- stores as full snapshots -------------------------------------------------------
def store_snapshot_close_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 stores where each batch is a full snapshot: stores absent from a batch close."""
    wh = warehouse(spark, "store_snapshots", folder)
    run_type2(wh, "stores", RETAIL_STORE, read_declared(spark, folder, "stg_stores"), close_missing=True)
    return type2_versions(wh, "stores", RETAIL_STORE)
