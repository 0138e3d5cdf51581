"""How likely each customer is to buy in the last staged week, learnt from the weeks before it.

Customers are grouped by how long ago they last bought and on how many days
they did. The share of each group that came back in the latest complete week
is the forecast for those who are in the group now. Small groups lean towards
the share of all customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimvault.sources.staging import read_declared

#: Weeks since the last purchase and days with purchases that are told apart; beyond them, groups are open.
WEEKS, DAYS = 5, 12
#: Customers' worth of the common share that is mixed into a group's own.
PRIOR = 20


def habits(sales: DataFrame, before: dt.date) -> DataFrame:
    """(customer_id, weeks, days): each customer's group, from the sales dated before a day."""
    weeks = F.floor((F.date_diff(F.lit(before), F.max("sale_date")) - 1) / 7)
    return sales.where(F.col("sale_date") < F.lit(before)).groupBy("customer_id").agg(
        F.least(weeks, F.lit(WEEKS)).alias("weeks"), F.least(F.count_distinct("sale_date"), F.lit(DAYS)).alias("days")
    )


def return_probabilities(sales: DataFrame, target: dt.date) -> DataFrame:
    """(customer_id, return_probability) for the seven days from ``target`` on, from sales dated before it."""
    week = dt.timedelta(days=7)
    came = sales.where(F.col("sale_date").between(F.lit(target - week), F.lit(target - dt.timedelta(days=1)))).select("customer_id")
    seen = habits(sales, target - week).join(came.distinct().withColumn("came", F.lit(1)), "customer_id", "left")
    groups = seen.groupBy("weeks", "days").agg(F.count(F.lit(1)).alias("n"), F.count("came").alias("came"))
    n, returned = groups.agg(F.sum("n"), F.sum("came")).first()
    common = F.lit((returned or 0) / n if n else 0.0)
    share: Column = (F.col("came") + PRIOR * common) / (F.col("n") + PRIOR)
    shares = F.broadcast(groups.select("weeks", "days", share.alias("share")))  # at most (WEEKS + 1) * DAYS rows
    return habits(sales, target).join(shares, ["weeks", "days"], "left").select(
        "customer_id", F.coalesce("share", common).alias("return_probability"))


def customer_return_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """For each known customer the chance of a purchase in the last staged week."""
    sales = read_declared(spark, folder, "stg_sales")
    newest = sales.agg(F.max("load_date")).first()[0] or dt.date(1970, 1, 8)
    known = sales.where((F.col("load_date") < F.lit(newest)) & F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    return return_probabilities(known.select("customer_id", "sale_date"), newest - dt.timedelta(days=7))
