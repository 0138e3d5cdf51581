"""Streaming loads equal the batch loads run on the on-time rows only."""

import datetime as dt

from pyspark.sql import functions as F

from dimvault.operators.spec import CUSTOMER_SCD2
from dimvault.plans.publish import Warehouse
from dimvault.plans.runner import run_type2, type2_versions
from dimvault.plans.staging import late_condition, with_next_load_date
from dimvault.session import shared_folder, warehouse_root
from dimvault.sources.staging import DECLARED, read_declared
from dimvault.streaming import jobs


def test_streaming_customers_equal_batch_load_of_on_time_rows(fresh, sf001):
    streamed = sorted(tuple(r) for r in jobs.streaming_customer_scd2(fresh, sf001).collect())
    again = sorted(tuple(r) for r in jobs.streaming_customer_scd2(fresh, sf001).collect())
    assert streamed == again
    staged = read_declared(fresh, sf001, "stg_customers")
    on_time = with_next_load_date(staged).where(~late_condition()).drop("next_load_date")
    wh = Warehouse(fresh, shared_folder(fresh) + "/on-time")
    run_type2(wh, "customers", CUSTOMER_SCD2, on_time, seed=read_declared(fresh, sf001, "dim_customers_seed"))
    batch = sorted(tuple(r) for r in type2_versions(wh, "customers", CUSTOMER_SCD2).collect())
    assert streamed == batch


def test_watermarked_daily_totals_never_exceed_the_staged_totals(fresh, sf001):
    daily = jobs.streaming_store_sales_watermark(fresh, sf001)
    staged = (read_declared(fresh, sf001, "stg_sales").where(F.col("store_id").isNotNull() & F.col("sale_date").isNotNull())
              .groupBy("store_id", "sale_date").agg(F.count(F.lit(1)).alias("all_sales")))
    j = daily.join(staged, ["store_id", "sale_date"], "left").collect()
    assert j and all(r["all_sales"] is not None and r["sales"] <= r["all_sales"] for r in j)


def test_daily_totals_do_not_depend_on_the_session_time_zone(fresh, sf001):
    fresh.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {(r["store_id"], r["sale_date"]): r["sales"] for r in jobs.streaming_store_sales_watermark(fresh, sf001).collect()}
        sales = fresh.read.parquet(f"{sf001}/stg_sales.parquet").groupBy("store_id", "sale_date").count().collect()
    finally:
        fresh.conf.set("spark.sql.session.timeZone", "UTC")
    expected = {(r["store_id"], r["sale_date"]): r["count"] for r in sales}
    assert got and all(expected[key] == number for key, number in got.items())


def test_a_stream_that_goes_on_applies_new_rows_and_sets_late_ones_aside(fresh, tmp_path):
    """Made-up customers in three files: the second run brings a row for the newest load date and a late one for the first."""
    first, second = dt.date(2031, 3, 3), dt.date(2031, 3, 10)
    noon = lambda day: dt.datetime.combine(day, dt.time(12), dt.timezone.utc)

    def stage(*rows):
        schema = DECLARED["stg_customers"]
        values = [dict(zip(["load_date", "customer_id", "full_name", "loaded_at"], row)) for row in rows]
        frame = fresh.createDataFrame([tuple(v.get(name) for name in schema.names) for v in values], schema)
        frame.coalesce(1).write.mode("append").parquet(str(tmp_path / "stg_customers.parquet"))

    fresh.createDataFrame([], DECLARED["dim_customers_seed"]).write.parquet(str(tmp_path / "dim_customers_seed.parquet"))
    stage((first, 1, "Ada Moss", noon(first)), (second, 2, "Ben Rook", noon(second)))
    assert {r["customer_id"] for r in jobs.streaming_customer_scd2(fresh, str(tmp_path)).collect()} == {1, 2}
    stage((second, 3, "Cleo Hart", noon(second)), (first, 4, "Dan Frost", noon(second)))
    assert {r["customer_id"] for r in jobs.streaming_customer_scd2(fresh, str(tmp_path)).collect()} == {1, 2, 3}
    area = jobs.LandingArea(Warehouse(fresh, warehouse_root(fresh, "stream_customer_scd2", str(tmp_path))), ["stg_customers"])
    assert [r["customer_id"] for r in area.late_rows("stg_customers").collect()] == [4]
