"""Fact load: resolve business keys to the dimension rows of a sale's batch, and price the sale.

A staged sale loads when, once the dimensions of its batch are applied, its
customer has a current version, its product a row and its store a current
version; otherwise it is set aside with the first dimension that failed (a NULL
key never matches). As each version and price holds for a span of load dates,
the sales of any number of batches are resolved in one pass. Identical staged
rows are separate sales. The dimensions are looked up with broadcast joins when
their size is within the checked limit; beyond it the join shuffles and adaptive
execution splits skewed keys (one customer may hold a large share of sales).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimvault.functions.amounts import line_amount
from dimvault.operators.joins import broadcast_if_small

FACT_COLUMNS = ["sale_id", "customer_sk", "product_id", "store_sk", "sale_date", "quantity", "total_amount"]
FACT_ORDER = ["customer_sk", "product_id", "store_sk", "sale_date", "quantity", "total_amount"]
SALE_COLUMNS = ["load_date", "customer_id", "product_id", "store_id", "sale_date", "quantity"]


def with_row_of(sales: DataFrame, rows: DataFrame, key: str, on: str, found: str) -> DataFrame:
    """Add the columns of the dimension row whose span (start_date up to, but not on, end_date) holds ``on``.

    The spans of a key don't overlap, so no sale is doubled. ``found`` names
    the columns to add, separated by spaces; they are NULL where none holds.
    """
    names = found.split()
    side = rows.select(F.col(key).alias("_key"), F.col("start_date").alias("_from"), F.col("end_date").alias("_to"), *names)
    holds = (F.col(key) == F.col("_key")) & (F.col("_from") <= F.col(on)) & (F.col(on) < F.col("_to"))
    return sales.join(broadcast_if_small(side), holds, "left").drop("_key", "_from", "_to")


def resolve_sales(sales: DataFrame, customers: DataFrame, prices: DataFrame, stores: DataFrame, on: str = "load_date") -> DataFrame:
    """Sales with customer_sk, price and store_sk as of the date ``on``, the amount, and why a sale can't load.

    ``prices`` holds each product's price by spans, like the versions of the others.
    """
    known = prices.withColumn("_product", F.lit(True))
    found = with_row_of(sales, customers, "customer_id", on, "customer_sk")
    found = with_row_of(found, known, "product_id", on, "price _product")
    found = with_row_of(found, stores, "store_id", on, "store_sk").withColumn("reason", drop_reason())
    # Only what loads must fit: an amount too large for its column fails the load.
    amount = F.when(F.col("reason").isNull(), line_amount(F.col("quantity"), F.col("price")))
    return found.withColumn("total_amount", amount).drop("price", "_product")


def drop_reason() -> Column:
    return (
        F.when(F.col("customer_sk").isNull(), F.lit("customer"))
        .when(F.col("_product").isNull(), F.lit("product"))
        .when(F.col("store_sk").isNull(), F.lit("store"))
    )
