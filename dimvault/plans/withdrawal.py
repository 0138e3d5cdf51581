"""Taking a faulty batch back out of the loaded retail warehouse.

The dimensions are replayed without the batch, in one pass each; versions that
the original load also opened keep their surrogate keys. The loaded facts are
then resolved again, each against the dimensions as its own batch would have
left them. The original warehouse stays as it is: the corrected tables are
published beside it, all with one commit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimvault.operators.facts import FACT_COLUMNS, resolve_sales
from dimvault.operators.replay import changes, replay_type2, spans
from dimvault.operators.spec import RETAIL_CUSTOMER, RETAIL_STORE, DimensionSpec
from dimvault.plans.dimensions import warehouse
from dimvault.plans.publish import Warehouse
from dimvault.plans.runner import versions_schema
from dimvault.plans.warehouse import ACCEPTED_SCHEMA, FACT_SCHEMA, RetailWarehouse, run_retail
from dimvault.sources.staging import read_declared


def _versions_without(wh: Warehouse, staged: DataFrame, original: DataFrame, spec: DimensionSpec, top: int, name: str) -> str:
    """The path of all versions that ``staged`` gives; new ones are numbered after ``top``."""
    given = original.select(spec.key, F.col("start_date").alias("load_date"), spec.sk)
    nothing = wh.spark.createDataFrame([], versions_schema(spec))
    step = replay_type2(nothing, wh.stored(changes(staged, spec), name, "changes"), spec, top, given)
    return wh.write(step.closed.unionByName(step.current), name, "versions")


def _by_original_key(versions: DataFrame, original: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Corrected versions, each under every surrogate key that the original load gave to its business key.

    The loaded facts hold those keys, so one join finds their new versions. The
    original surrogate key stands in the column of the business key.
    """
    keys = original.select(spec.key, F.col(spec.sk).alias("_original"))
    return versions.join(keys, spec.key).drop(spec.key).withColumnRenamed("_original", spec.key)


def withdraw_batch(rw: RetailWarehouse, customers: DataFrame, stores: DataFrame, wh: Warehouse, day: dt.date) -> dict[str, str]:
    """Publish the warehouse in ``wh`` as if no batch of ``day`` had ever been staged; returns the tables' paths.

    Facts keep their ids. Those of ``day`` go, and so do those whose customer,
    product or store only that batch had brought; the latter are listed with
    the reason. A sale that hadn't loaded before doesn't load now.
    """
    others = F.col("load_date") != F.lit(day)
    top = {table: rw.wh.latest(table).stats["max_sk"] for table in ("customers", "stores")}
    outputs = {"customers": _versions_without(wh, customers.where(others), rw.customers(), RETAIL_CUSTOMER, top["customers"], "customers"),
               "stores": _versions_without(wh, stores.where(others), rw.stores(), RETAIL_STORE, top["stores"], "stores")}
    new_customers = _by_original_key(wh.read(outputs["customers"], versions_schema(RETAIL_CUSTOMER)), rw.customers(), RETAIL_CUSTOMER)
    new_stores = _by_original_key(wh.read(outputs["stores"], versions_schema(RETAIL_STORE)), rw.stores(), RETAIL_STORE)
    accepted = rw.wh.read_output("products", "accepted", ACCEPTED_SCHEMA).where(others)
    last = F.max_by(F.struct("product_name", "category", "price"), "load_date").alias("last")
    products = accepted.groupBy("product_id").agg(last).select("product_id", "last.*")

    sales = rw.facts().where(others).drop("total_amount").withColumnsRenamed({"customer_sk": "customer_id", "store_sk": "store_id"})
    resolved = wh.stored(resolve_sales(sales, new_customers, spans(accepted, "product_id", ["price"]), new_stores), "facts", "resolved")
    gone = (
        resolved.where("reason is not null").select("sale_id", "load_date", F.col("customer_id").alias("customer_sk"), "product_id",
                                                    F.col("store_id").alias("store_sk"), "sale_date", "quantity", "reason")
        .join(rw.customers().select("customer_sk", "customer_id"), "customer_sk")
        .join(rw.stores().select("store_sk", "store_id"), "store_sk")
    ).select("sale_id", "load_date", "customer_id", "product_id", "store_id", "sale_date", "quantity", "reason")
    tables = {"products": products, "dropped": gone,
              "facts": resolved.where("reason is null").select(FACT_SCHEMA.names)}
    outputs |= {name: wh.write(df, name, f"without-{day}") for name, df in tables.items()}
    wh.commit("warehouse", day, outputs, {})
    return outputs


def retail_batch_withdrawal(spark: SparkSession, folder: str, day: dt.date = dt.date(2025, 3, 24)) -> DataFrame:
    """The retail facts as if the batch of ``day`` had never been staged."""
    wh = warehouse(spark, "retail_withdrawal", folder)
    outputs = withdraw_batch(run_retail(spark, folder), read_declared(spark, folder, "stg_customers"),
                             read_declared(spark, folder, "stg_stores"), wh, day)
    return wh.read(outputs["facts"], FACT_SCHEMA).select(FACT_COLUMNS)
