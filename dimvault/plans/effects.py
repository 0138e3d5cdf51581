"""What changes did: demand around price changes, and revenue that reads differently than when it was published."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimvault.functions.dates import month_start
from dimvault.operators.joins import broadcast_if_small
from dimvault.plans.history import product_price_history
from dimvault.plans.retail import retail
from dimvault.plans.warehouse import ACCEPTED_SCHEMA, RetailWarehouse
from dimvault.sources.staging import read_declared


def demand_by_period(periods: DataFrame, sales: DataFrame, last_day: dt.date) -> DataFrame:
    """``periods`` with the product's ``daily`` quantity and its ``share`` of all sales, up to ``last_day``.

    Both are NULL for a period without days; the share is NULL when nothing was
    sold at all. Sales are summed for each product and day before they meet
    the periods, and all sales of a span of days come from running totals.
    """
    until = F.least("valid_to", F.lit(last_day))
    periods = periods.withColumn("until", until).withColumn("days", F.greatest(F.date_diff(until, "valid_from") + 1, F.lit(0)))
    per_day = sales.where(F.col("sale_date") <= F.lit(last_day)).groupBy("product_id", "sale_date").agg(F.sum("quantity").alias("sold"))
    spans = periods.select(F.col("product_id").alias("_product"), "valid_from", "until")
    inside = (F.col("product_id") == F.col("_product")) & F.col("sale_date").between(F.col("valid_from"), F.col("until"))
    sold = per_day.join(broadcast_if_small(spans), inside).groupBy("product_id", "valid_from").agg(F.sum("sold").alias("sold"))

    # One row for each day: running totals over this table are bounded by the length of the calendar.
    first = periods.agg(F.min("valid_from")).first()[0] or last_day
    calendar = sales.sparkSession.range(1).select(F.explode(F.sequence(F.lit(min(first, last_day)), F.lit(last_day))).alias("sale_date"))
    totals = calendar.join(per_day.groupBy("sale_date").agg(F.sum("sold").alias("all")), "sale_date", "left")
    running = F.sum(F.coalesce("all", F.lit(0))).over(Window.orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0))
    totals = totals.select("sale_date", running.alias("total"))
    upto = F.broadcast(totals.select(F.col("sale_date").alias("until"), F.col("total").alias("_upto")))
    before = F.broadcast(totals.select(F.date_add("sale_date", 1).alias("valid_from"), F.col("total").alias("_before")))
    joined = periods.join(sold, ["product_id", "valid_from"], "left").join(upto, "until", "left").join(before, "valid_from", "left")
    quantity = F.coalesce("sold", F.lit(0)).cast("double")
    everything = F.coalesce("_upto", F.lit(0)) - F.coalesce("_before", F.lit(0))
    return joined.select(
        *[c for c in periods.columns if c not in ("until", "days")],
        F.when(F.col("days") > 0, quantity / F.col("days")).alias("daily"),
        F.when((F.col("days") > 0) & (everything != 0), quantity / everything).alias("share"),
    )


def price_change_demand_effect(spark: SparkSession, folder: str) -> DataFrame:
    """For every price change, the product's daily quantity and share of all sales under the old and the new price."""
    sales = read_declared(spark, folder, "stg_sales")
    newest = sales.agg(F.max("load_date")).first()[0] or dt.date(1970, 1, 2)
    # Days from the newest load date on are not fully staged yet.
    demand = demand_by_period(product_price_history(spark, folder), sales, newest - dt.timedelta(days=1))
    in_order = Window.partitionBy("product_id").orderBy("valid_from")
    old = lambda c: F.lag(c).over(in_order)
    return demand.select(
        "product_id", F.col("valid_from").alias("changed_on"), old("price").alias("old_price"), F.col("price").alias("new_price"),
        old("daily").alias("old_daily_quantity"), F.col("daily").alias("new_daily_quantity"),
        old("share").alias("old_share"), F.col("share").alias("new_share"), old("valid_from").alias("_before"),
    ).where(F.col("_before").isNotNull()).drop("_before")


# -- revenue then and now -----------------------------------------------------------------
def revenue_audit(rw: RetailWarehouse, published_on: dt.date) -> DataFrame:
    """Monthly revenue by category as published after the batches up to a day and as it reads now, and why they differ."""
    early = F.col("load_date") <= F.lit(published_on)
    amount = lambda kept: F.coalesce(F.sum(F.when(kept, F.col("total_amount"))), F.lit(0)).cast("decimal(20,2)")
    sums = rw.facts().groupBy("product_id", month_start(F.col("sale_date")).alias("month")).agg(
        F.max(early).alias("was_there"), amount(early).alias("early"), amount(~early).alias("later"))
    accepted = rw.wh.read_output("products", "accepted", ACCEPTED_SCHEMA).where(early)
    then = accepted.groupBy("product_id").agg(F.max_by(F.struct("category"), "load_date").alias("then"))
    labelled = sums.join(rw.products().select("product_id", F.struct("category").alias("now")), "product_id").join(then, "product_id", "left")

    def part(category: str, published: Column, later: Column, moved: Column, current: Column) -> DataFrame:
        return labelled.where("was_there" if category == "then" else "true").select(
            "month", f"{category}.category", published.alias("published_revenue"), later.alias("later_sales"),
            moved.alias("reclassified"), current.alias("current_revenue"))
    none, was, new = F.lit(0).cast("decimal(20,2)"), F.col("early"), F.col("later")
    both = part("then", was, none, -was, none).union(part("now", none, new, was, was + new))
    names = ("published_revenue", "later_sales", "reclassified", "current_revenue")
    return both.groupBy("month", "category").agg(*(F.sum(c).cast("decimal(20,2)").alias(c) for c in names))


def published_revenue_audit(spark: SparkSession, folder: str, published_on: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """Why monthly revenue by category reads differently now than on the day it was published."""
    return revenue_audit(retail(spark, folder), published_on)
