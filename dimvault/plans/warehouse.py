"""The retail warehouse: three dimensions and the sales fact, brought up to date with all pending batches.

First the batches' customers (Type 2, closed on the load date), products
(Type 1 overwrite without a change test) and stores (Type 2 from distinct rows,
closed on the load date) are published; then the sales are resolved, each
against the dimensions as its own batch left them, and appended. Each table is
committed on its own, so a stop between the dimensions and the facts resumes
with the facts, and a batch's facts are never appended twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimvault.operators.facts import FACT_COLUMNS, FACT_ORDER, SALE_COLUMNS, resolve_sales
from dimvault.operators.keys import assign_sequence
from dimvault.operators.replay import spans
from dimvault.operators.spec import RETAIL_CUSTOMER, RETAIL_PRODUCT, RETAIL_STORE
from dimvault.plans.publish import StagedBatch, StopRequested, Warehouse, batch_stats, staged_batches
from dimvault.plans.runner import (
    go_back,
    init_type1,
    init_type2,
    log_schema,
    pending,
    rejects_schema,
    rows_of,
    stale_from,
    type1_run,
    type2_run,
    type2_versions,
)
from dimvault.session import warehouse_root
from dimvault.sources.staging import read_declared

PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("price", T.DecimalType(10, 2)),
])
ACCEPTED_SCHEMA = T.StructType([T.StructField("load_date", T.DateType()), *PRODUCT_SCHEMA.fields])
FACT_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()), T.StructField("sale_id", T.LongType()),
    T.StructField("customer_sk", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("store_sk", T.LongType()), T.StructField("sale_date", T.DateType()),
    T.StructField("quantity", T.IntegerType()), T.StructField("total_amount", T.DecimalType(10, 2)),
])
DROPPED_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()), T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()), T.StructField("store_id", T.LongType()),
    T.StructField("sale_date", T.DateType()), T.StructField("quantity", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])
TABLES = ("customers", "products", "stores", "facts")
#: Sales that were dropped first and loaded later; the table goes back with the facts.
RECOVERED = "recovered"


class RetailWarehouse:
    """Published state of one retail warehouse job."""

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def loaded(self) -> bool:
        """Whether the facts of any batch are published."""
        return bool(self.wh.applied("facts"))

    def customers(self) -> DataFrame:
        return type2_versions(self.wh, "customers", RETAIL_CUSTOMER)

    def stores(self) -> DataFrame:
        return type2_versions(self.wh, "stores", RETAIL_STORE)

    def products(self) -> DataFrame:
        return self.wh.read_latest("products", "current", PRODUCT_SCHEMA)

    def facts(self) -> DataFrame:
        return self.wh.read_output("facts", "facts", FACT_SCHEMA)

    def dropped(self) -> DataFrame:
        return self.wh.read_output("facts", "dropped", DROPPED_SCHEMA)


@dataclass(frozen=True)
class StopAfter:
    """Ends a load, as a crash would, once ``table`` has its ``batch``-th batch (from 1); the batches before it are whole."""

    table: str
    batch: int


def product_prices(wh: Warehouse) -> DataFrame:
    """Each product's price by spans of load dates, from every accepted product row."""
    return spans(wh.read_output("products", "accepted", ACCEPTED_SCHEMA), "product_id", ["price"])


def facts_run(wh: Warehouse, sales: DataFrame, batches: dict[dt.date, StagedBatch]) -> None:
    """Resolve and append the sales of some batches, each against the dimensions as of its own batch."""
    rw, state, d = RetailWarehouse(wh), wh.latest("facts"), max(batches)
    needed = F.col("end_date") > F.lit(min(batches))
    found = resolve_sales(rows_of(sales, batches).select(SALE_COLUMNS), rw.customers().where(needed), product_prices(wh).where(needed), rw.stores().where(needed))
    # A loaded sale is known by its surrogate keys, so these business keys are stored for dropped ones only.
    dropped_only = {c: F.when(F.col("reason").isNotNull(), F.col(c)) for c in ("customer_id", "store_id")}
    resolved = wh.stored(found.withColumns(dropped_only), "facts", "resolved")
    # The batch and the customer in one number: the sort then rarely has to look at the other columns.
    first = F.unix_date("load_date").cast("long") * F.lit(2**40) + F.col("customer_sk")
    numbered = assign_sequence(resolved.where("reason is null").select("load_date", *FACT_ORDER), [first, *FACT_ORDER[1:]],
                               state.stats["max_sale_id"], "sale_id", sum(batch.rows for batch in batches.values()),
                               store=lambda rows: wh.stored(rows, "facts", "sorted"))
    outputs = {"facts": wh.write(numbered.select("load_date", *FACT_COLUMNS), "facts", f"facts-{d}"),
               "dropped": wh.write(resolved.where("reason is not null").select(*SALE_COLUMNS, "reason"), "facts", f"dropped-{d}")}
    loaded = wh.read(outputs["facts"], FACT_SCHEMA).count()
    wh.commit("facts", d, outputs, {"max_sale_id": state.stats["max_sale_id"] + loaded, "loaded": loaded} | batch_stats(batches))


@dataclass
class RetailInputs:
    """The four staged inputs of the warehouse, each with a ``load_date`` column.

    ``sales_batches`` is for sales that are costly to build: their batches, with
    a digest of what they are built from and the most rows that they can have.
    The sales are then built only to be loaded, not to see whether they changed.
    """

    customers: DataFrame
    products: DataFrame
    stores: DataFrame
    sales: DataFrame
    sales_batches: dict[dt.date, StagedBatch] | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RetailInputs":
        return cls(*(read_declared(spark, folder, t) for t in ("stg_customers", "stg_products", "stg_stores",
                                                                "stg_sales")))


def run_retail(spark: SparkSession, folder: str, job: str = "retail", stop: StopAfter | None = None) -> RetailWarehouse:
    """Run (or resume) the retail warehouse load over every batch staged in ``folder``."""
    return run_retail_inputs(spark, RetailInputs.from_folder(spark, folder), warehouse_root(spark, job, folder), stop)


def run_retail_inputs(spark: SparkSession, inputs: RetailInputs, root: str, stop: StopAfter | None = None) -> RetailWarehouse:
    """Run (or resume) the retail warehouse load of the given staged inputs into ``root``."""
    wh = Warehouse(spark, root)
    customers, products, stores, sales = inputs.customers, inputs.products, inputs.stores, inputs.sales
    init_type2(wh, "customers", RETAIL_CUSTOMER, None)
    init_type2(wh, "stores", RETAIL_STORE, None)
    init_type1(wh, "products", RETAIL_PRODUCT, spark.createDataFrame([], PRODUCT_SCHEMA))
    if wh.find("facts", None) is None:
        wh.commit("facts", None, {}, {"max_sale_id": 0})
    sizes = {"customers": staged_batches(customers, [RETAIL_CUSTOMER.key, *RETAIL_CUSTOMER.attrs]),
             "products": staged_batches(products, [RETAIL_PRODUCT.key, *RETAIL_PRODUCT.attrs]),
             "stores": staged_batches(stores, [RETAIL_STORE.key, *RETAIL_STORE.attrs]),
             "facts": staged_batches(sales, SALE_COLUMNS[1:]) if inputs.sales_batches is None else inputs.sales_batches}
    facts = wh.latest("facts").load_date
    stale = [d for t, s in sizes.items() if (d := stale_from(wh, t, s, None if t == "facts" else facts))]
    if stale:  # facts hold keys of all dimensions, so the tables go back together
        go_back(wh, sizes, min(stale))
        if wh.latest(RECOVERED):
            wh.rewind(RECOVERED, min(stale))
    apply = {
        "customers": lambda batches: type2_run(wh, "customers", RETAIL_CUSTOMER, customers, batches),
        "products": lambda batches: type1_run(wh, "products", RETAIL_PRODUCT, PRODUCT_SCHEMA, products, batches, compare=False),
        "stores": lambda batches: type2_run(wh, "stores", RETAIL_STORE, stores, batches),
        "facts": lambda batches: facts_run(wh, sales, batches),
    }
    dates = sorted(set().union(*sizes.values()))
    last = dates[stop.batch - 1:stop.batch] if stop else []
    for run in filter(None, (dates[:stop.batch - 1], last) if last else (dates,)):
        for table, load in apply.items():
            if batches := pending(wh, table, sizes[table], run):
                load(batches)
            if run == last and table == stop.table:
                raise StopRequested(f"stopped after {table} {run[-1]}")
    return RetailWarehouse(wh)


def batch_report(rw: RetailWarehouse, dates: list[dt.date]) -> DataFrame:
    """What each batch did to each table: rows inserted, changed and set aside."""
    wh = rw.wh
    spark = wh.spark

    def dim2(table, spec):
        versions = type2_versions(wh, table, spec)
        opened = versions.groupBy(F.col("start_date").alias("load_date")).agg(F.count(F.lit(1)).alias("ins"))
        closed = (versions.where(~F.col("is_current")).groupBy(F.col("end_date").alias("load_date"))
                  .agg(F.count(F.lit(1)).alias("chg")))
        rej = (wh.read_output(table, "rejects", rejects_schema(spec)).groupBy("load_date")
               .agg(F.count(F.lit(1)).alias("rej")))
        return opened.join(closed, "load_date", "full").join(rej, "load_date", "full")

    log = wh.read_output("products", "log", log_schema(RETAIL_PRODUCT))
    prod = (log.groupBy("load_date").agg(F.sum(F.when(F.col("action") == "INSERT", 1).otherwise(0)).alias("ins"),
                                        F.sum(F.when(F.col("action") == "UPDATE", 1).otherwise(0)).alias("chg"))
            .join(wh.read_output("products", "rejects", rejects_schema(RETAIL_PRODUCT)).groupBy("load_date")
                  .agg(F.count(F.lit(1)).alias("rej")), "load_date", "full"))
    facts = (rw.facts().groupBy("load_date").agg(F.count(F.lit(1)).alias("ins"))
             .join(rw.dropped().groupBy("load_date").agg(F.count(F.lit(1)).alias("rej")), "load_date", "full")
             .withColumn("chg", F.lit(0).cast("long")))
    parts = {"customers": dim2("customers", RETAIL_CUSTOMER), "products": prod,
             "stores": dim2("stores", RETAIL_STORE), "facts": facts}
    grid = spark.createDataFrame([(d, t) for d in dates for t in TABLES], "load_date date, table_name string")
    tagged = None
    for t, df in parts.items():
        part = df.select("load_date", F.lit(t).alias("table_name"), "ins", "chg", "rej")
        tagged = part if tagged is None else tagged.unionByName(part)
    return grid.join(tagged, ["load_date", "table_name"], "left").select(
        "load_date", "table_name",
        F.coalesce(F.col("ins").cast("long"), F.lit(0)).alias("rows_inserted"),
        F.coalesce(F.col("chg").cast("long"), F.lit(0)).alias("rows_changed"),
        F.coalesce(F.col("rej").cast("long"), F.lit(0)).alias("rows_rejected"),
    )
