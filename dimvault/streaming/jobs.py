"""Streaming loads.

Staging tables are read as file streams with their declared schemas. Each
micro-batch is landed exactly once in a landing area. When a run has drained
its streams, the batch loads are applied to the landed rows that were on time:
those that arrived (``loaded_at``) before 00:00 UTC of the next load date. Late
rows go to a late-rows table instead. The loads find out themselves which load
dates are new or have gained rows since the last run, so a stream may stop,
restart and go on for as long as it likes. Spark's streaming checkpoint and the
warehouse commit log keep anything from being applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimvault.functions.dates import batch_timestamp
from dimvault.operators.late import is_late
from dimvault.operators.scd1 import Audit
from dimvault.operators.spec import CUSTOMER_SCD2, PRODUCT_SCD1
from dimvault.plans.dimensions import PRODUCT_DIM_SCHEMA
from dimvault.plans.publish import Warehouse, load_dates
from dimvault.plans.runner import run_type1, run_type2, type2_versions
from dimvault.plans.warehouse import RetailInputs, RetailWarehouse, run_retail_inputs
from dimvault.session import shared_folder, warehouse_root
from dimvault.sources.staging import DECLARED, read_declared

Apply = Callable[[dict[str, DataFrame]], None]


def staging_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A staging table read as a file stream with its declared schema."""
    # A file stream watches a path pattern; the pattern matches exactly the table's file.
    return spark.readStream.schema(DECLARED[table]).parquet(f"{folder.rstrip('/')}/{table}.parque[t]")


class LandingArea:
    """Micro-batches of staging streams, landed once each, and which of their rows were late."""

    def __init__(self, wh: Warehouse, tables: list[str]):
        self.wh = wh
        self.tables = tables

    def land(self, table: str, df: DataFrame, epoch: int) -> None:
        key = f"landing:{table}:{epoch}"
        if any(c.table == key for c in self.wh.commits()):
            return
        self.wh.commit(key, None, {"rows": self.wh.write(df, f"landing-{table}", f"epoch-{epoch}")}, {})

    def landed(self, table: str) -> DataFrame:
        paths = [c.outputs["rows"] for c in self.wh.commits() if c.table.startswith(f"landing:{table}:")]
        return self.wh.read_many(paths, DECLARED[table])

    def classify(self, table: str) -> DataFrame:
        """Landed rows with ``late``: whether they arrived at or after the next load date."""
        rows = self.landed(table)
        dates = load_dates(rows) if "loaded_at" in rows.columns else []
        return rows.withColumn("late", is_late(dates))

    def apply_landed(self, apply: Apply) -> None:
        """Write the late rows aside and apply the load to all others."""
        classified = {t: self.classify(t) for t in self.tables}
        late = {t: self.wh.write(rows.where("late").select(DECLARED[t].names), f"late-{t}", "rows")
                for t, rows in classified.items()}
        apply({t: rows.where(~F.col("late")).select(DECLARED[t].names) for t, rows in classified.items()})
        self.wh.commit("late", None, late, {})

    def late_rows(self, table: str) -> DataFrame:
        """All late rows of the runs so far, each once."""
        paths = [c.outputs[table] for c in self.wh.commits() if c.table == "late"]
        return self.wh.read_many(paths[-1:], DECLARED[table])


def drain(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Pass everything new in the stream to ``handle``, in micro-batches."""
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(handle).trigger(availableNow=True).start())
    query.awaitTermination()


def run_stream(spark: SparkSession, folder: str, job: str, tables: list[str], apply: Apply) -> LandingArea:
    """Land what is new in the staging streams of ``tables`` and bring the load up to date with it."""
    shared_folder(spark)
    root = warehouse_root(spark, job, folder)
    area = LandingArea(Warehouse(spark, root), tables)
    for table in tables:
        drain(staging_stream(spark, folder, table), f"{root}/_streams/{table}",
              lambda df, epoch, table=table: area.land(table, df, epoch))
    area.apply_landed(apply)
    return area


def streaming_customer_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded Type 2 customer dimension maintained from the staged customer stream."""
    seed = read_declared(spark, folder, "dim_customers_seed")
    wh = Warehouse(spark, warehouse_root(spark, "stream_customer_scd2", folder) + "/dimension")

    def apply(on_time):
        run_type2(wh, "customers", CUSTOMER_SCD2, on_time["stg_customers"], seed=seed)

    run_stream(spark, folder, "stream_customer_scd2", ["stg_customers"], apply)
    return type2_versions(wh, "customers", CUSTOMER_SCD2)


def streaming_product_scd1(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded Type 1 product dimension maintained from the staged product stream."""
    seed = read_declared(spark, folder, "dim_products_seed")
    root = warehouse_root(spark, "stream_product_scd1", folder)
    wh = Warehouse(spark, root + "/dimension")

    def apply(on_time):
        run_type1(wh, "products", PRODUCT_SCD1, PRODUCT_DIM_SCHEMA, on_time["stg_products"], base=seed,
                  stamp=batch_timestamp, audit=Audit("created_at", "modified_at"),
                  validate=True)

    run_stream(spark, folder, "stream_product_scd1", ["stg_products"], apply)
    return wh.read_latest("products", "current", PRODUCT_DIM_SCHEMA)


def streaming_sales_fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Sales facts appended from the four staging streams, each sale exactly once."""
    root = warehouse_root(spark, "stream_sales", folder)

    def apply(on_time):
        inputs = RetailInputs(on_time["stg_customers"], on_time["stg_products"], on_time["stg_stores"],
                              on_time["stg_sales"])
        run_retail_inputs(spark, inputs, root + "/warehouse")

    run_stream(spark, folder, "stream_sales", ["stg_stores", "stg_customers", "stg_products", "stg_sales"], apply)
    return RetailWarehouse(Warehouse(spark, root + "/warehouse")).facts().drop("load_date")


# Days after which a day's running totals are closed.
LATENESS_DAYS = 7


def streaming_store_sales_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales totals per store from the sales stream, for the days that the watermark has closed.

    Each micro-batch adds its own sums to the table of running totals. A day is
    closed once a sale dated more than ``LATENESS_DAYS`` after it has been seen.
    A sale that arrives later still is not lost: the closed day is restated.
    """
    shared_folder(spark)
    root = warehouse_root(spark, "stream_store_sales", folder)
    wh = Warehouse(spark, root)

    def add(sales: DataFrame, epoch: int) -> None:
        if wh.find(f"sums:{epoch}", None) is None:
            known = sales.where(F.col("store_id").isNotNull() & F.col("sale_date").isNotNull())
            sums = known.groupBy("store_id", "sale_date").agg(F.count("*").alias("sales"), F.sum("quantity").alias("quantity"))
            wh.commit(f"sums:{epoch}", None, {"sums": wh.write(sums, "sums", f"epoch-{epoch}")}, {})

    drain(staging_stream(spark, folder, "stg_sales"), f"{root}/_streams/daily", add)
    paths = [c.outputs["sums"] for c in wh.commits() if c.table.startswith("sums:")]
    schema = T.StructType.fromDDL("store_id bigint, sale_date date, sales bigint, quantity bigint")
    sums = wh.read_many(paths, schema)
    newest = sums.agg(F.max("sale_date")).first()[0]
    return (sums.where(F.date_add("sale_date", LATENESS_DAYS) < F.lit(newest)).groupBy("store_id", "sale_date")
            .agg(F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity")))
