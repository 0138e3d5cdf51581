"""Correcting published dimensions: rows of applied batches that arrive late, and a broken seed history.

A late row replaces the key's other rows in the batch that it belongs to. The
dimension is then computed anew from its seed over the corrected batches, in
one pass, so the order in which late rows arrive doesn't matter. Rows keep the
surrogate keys that the first load gave them, because facts point to them; a
key whose version is gone is mapped to the version now valid on its start date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimvault.functions.dates import OPEN_END, batch_timestamp
from dimvault.operators.asof import pick_versions
from dimvault.operators.batches import CONFLICTING_KEY
from dimvault.operators.late import conflicting_late_rows, is_late, with_late_rows_applied
from dimvault.operators.replay import changes, rejected_rows, replay_type1, replay_type2
from dimvault.operators.spec import CUSTOMER_SCD2, PRODUCT_SCD1, DimensionSpec
from dimvault.plans.dimensions import PRODUCT_AUDIT, PRODUCT_DIM_SCHEMA, warehouse
from dimvault.plans.publish import Warehouse, batch_stats, staged_batches
from dimvault.plans.runner import run_type1, run_type2, type2_current, type2_versions, versions_schema
from dimvault.sources.staging import read_declared

CORRECTED = "corrected"


def _publish_corrected(wh: Warehouse, staged: DataFrame, spec: DimensionSpec, first_load: Callable[[DataFrame], None],
                       correct: Callable[[DataFrame], dict[str, DataFrame]]) -> dict[str, str]:
    """Run the first load on the rows that were on time, then publish the corrected tables with one commit.

    Nothing is computed again while the staged rows stay as they are.
    """
    batches = staged_batches(staged, [spec.key, *spec.attrs, "loaded_at"])
    last = wh.latest(CORRECTED)
    if last is None or last.batches != batches:
        marked = staged.withColumn("late", is_late(list(batches)))
        first_load(marked.where("not late").drop("late"))
        changed = wh.stored(changes(with_late_rows_applied(marked, spec.key, spec.attrs), spec), CORRECTED, "changes")
        set_aside = conflicting_late_rows(marked, spec.key, spec.attrs).withColumn("reason", F.lit(CONFLICTING_KEY))
        tables = {"rejects": rejected_rows(staged, changed, spec).unionByName(set_aside).distinct(), **correct(changed)}
        outputs = {name: wh.write(df, CORRECTED, name) for name, df in tables.items()}
        last = wh.commit(CORRECTED, max(batches, default=None), outputs, batch_stats(batches))
    return last.outputs


def corrected_customers(wh: Warehouse, staged: DataFrame, seed: DataFrame) -> DataFrame:
    """The Type 2 customers after their late rows; the replaced keys are published beside them."""
    spec, schema = CUSTOMER_SCD2, versions_schema(CUSTOMER_SCD2)

    def correct(changed: DataFrame) -> dict[str, DataFrame]:
        before = wh.find("customers", None)
        opened = type2_versions(wh, "customers", spec).where(F.col(spec.sk) > before.stats["max_sk"])
        given = opened.select(spec.key, F.col("start_date").alias("load_date"), spec.sk)
        step = replay_type2(type2_current(wh, "customers", spec, before), changed, spec, wh.latest("customers").stats["max_sk"], given)
        seeded = wh.read(before.outputs["history"], schema)
        versions = wh.stored(seeded.unionByName(step.closed).unionByName(step.current), CORRECTED, "draft")
        gone = opened.join(versions.select(spec.sk), spec.sk, "left_anti")
        now = pick_versions(gone.select(spec.key, "start_date").withColumnRenamed("start_date", "valid_on"), versions, spec.key, "valid_on", spec.sk)
        replaced = gone.select(F.col(spec.sk).alias("old_sk"), spec.key, F.col("start_date").alias("valid_on")).join(
            now.withColumnRenamed(spec.sk, "new_sk"), [spec.key, "valid_on"], "left")
        return {"versions": versions, "replaced": replaced.select("old_sk", "new_sk", spec.key, "valid_on")}

    outputs = _publish_corrected(wh, staged, spec, lambda rows: run_type2(wh, "customers", spec, rows, seed=seed), correct)
    return wh.read(outputs["versions"], schema)


def replaced_customer_keys(wh: Warehouse) -> DataFrame:
    """(old_sk, new_sk, customer_id, valid_on): which version stands for each one that a correction removed."""
    return wh.read_latest(CORRECTED, "replaced", "old_sk long, new_sk long, customer_id long, valid_on date")


def customer_late_row_correction(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded Type 2 customers, corrected by the rows that arrived after the next batch was staged."""
    return corrected_customers(warehouse(spark, "customer_corrections", folder), read_declared(spark, folder, "stg_customers"),
                               read_declared(spark, folder, "dim_customers_seed"))


def corrected_products(wh: Warehouse, staged: DataFrame, seed: DataFrame) -> DataFrame:
    """The Type 1 products after their late rows: a late row for an old batch never hides a newer value."""
    spec = PRODUCT_SCD1

    def first_load(rows: DataFrame) -> None:
        run_type1(wh, "products", spec, PRODUCT_DIM_SCHEMA, rows, base=seed, stamp=batch_timestamp, audit=PRODUCT_AUDIT, validate=True)

    def correct(changed: DataFrame) -> dict[str, DataFrame]:
        held = wh.latest("products")
        given = wh.read(held.outputs["current"], PRODUCT_DIM_SCHEMA).select(spec.key, spec.sk)
        step = replay_type1(seed, changed, spec, batch_timestamp, PRODUCT_AUDIT, held.stats["max_sk"], given=given)
        return {"products": step.dimension}

    outputs = _publish_corrected(wh, staged, spec, first_load, correct)
    return wh.read(outputs["products"], PRODUCT_DIM_SCHEMA)


def product_late_row_correction(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded Type 1 products, corrected by the rows that arrived after the next batch was staged."""
    return corrected_products(warehouse(spark, "product_corrections", folder), read_declared(spark, folder, "stg_products"),
                              read_declared(spark, folder, "dim_products_seed"))


# -- repair ---------------------------------------------------------------------------
def repaired_history(versions: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Each version valid until the day before the next one starts, and the last one current and open.

    ``repaired`` marks the rows that this changes. Of versions that start on the
    same day the one with the largest surrogate key counts; the others end the
    day before they start. Rows without a key or start date are left out.
    """
    following = F.lead("start_date").over(Window.partitionBy(spec.key).orderBy("start_date", spec.sk))
    placed = versions.where(F.col(spec.key).isNotNull() & F.col("start_date").isNotNull()).withColumn("_next", following)
    end, current = F.coalesce(F.date_sub("_next", 1), F.lit(OPEN_END)), F.col("_next").isNull()
    as_it_was = F.col("end_date").eqNullSafe(end) & F.col("is_current").eqNullSafe(current)
    return placed.select(spec.sk, spec.key, *spec.attrs, "start_date", end.alias("end_date"), current.alias("is_current"),
                         (~as_it_was).alias("repaired"))


def customer_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded customer history with one current version and unbroken validity for each customer."""
    wh = warehouse(spark, "customer_repair", folder)
    seed = read_declared(spark, folder, "dim_customers_seed")
    repaired = repaired_history(seed, CUSTOMER_SCD2)
    outputs = {"versions": wh.write(repaired, "customers", "versions"),
               "rejects": wh.write(seed.where("customer_id is null or start_date is null"), "customers", "rejects")}
    wh.commit("customers", None, outputs, {})
    return wh.read(outputs["versions"], repaired.schema)

