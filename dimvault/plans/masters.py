"""Persons behind customer keys: one master record for all keys of a person, and erasing a person who asks for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimvault.functions.text import normalised_email, trim_spaces
from dimvault.operators.spec import CUSTOMER_SCD2
from dimvault.plans.dimensions import published_customers, warehouse
from dimvault.plans.identity import customer_identity_clusters
from dimvault.plans.retail import retail
from dimvault.plans.runner import rejects_schema
from dimvault.sources.staging import read_declared


def newest_value(column: str) -> Column:
    """The value of the newest version that has one; blank text is none. Of equally new ones the smallest key's counts."""
    has_value = trim_spaces(F.col(column)) != ""
    return F.max_by(column, F.when(has_value, F.struct("start_date", -F.col("customer_id")))).alias(column)


def master_records(versions: DataFrame, facts: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per cluster with a current version: the newest values, and the sales of all versions of all keys."""
    master = clusters.select("customer_id", F.col("cluster_id").alias("master_id"))
    records = versions.where("is_current").join(master, "customer_id").groupBy("master_id").agg(
        *(newest_value(c) for c in ("full_name", "city", "email")), F.count(F.lit(1)).alias("merged_keys")
    )
    # Sales are summed for each version first, so a very frequent customer is one row from there on.
    per_version = facts.groupBy("customer_sk").agg(F.count(F.lit(1)).alias("sales"), F.sum("total_amount").alias("revenue"))
    bought = per_version.join(versions.select("customer_sk", "customer_id"), "customer_sk").join(master, "customer_id")
    bought = bought.groupBy("master_id").agg(F.sum("sales").alias("sales"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    return records.join(bought, "master_id", "left").select(
        "master_id", "full_name", "city", "email", "merged_keys", F.coalesce("sales", F.lit(0)).alias("sales"), "revenue"
    )


def customer_master_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Master records of all customers; the map from each key to its master is published beside them."""
    rw, wh = retail(spark, folder), warehouse(spark, "customer_masters", folder)
    clusters = wh.stored(customer_identity_clusters(spark, folder), "masters", "keys")
    records = master_records(rw.customers(), rw.facts(), clusters)
    outputs = {"map": wh.write(clusters.select("customer_id", F.col("cluster_id").alias("master_id")), "masters", "map"),
               "records": wh.write(records, "masters", "records")}
    wh.commit("masters", None, outputs, {})
    return wh.read(outputs["records"], records.schema)


# -- erasure ------------------------------------------------------------------------------
ASKED = (1007, 1042, 1350)


def erase_persons(rows: DataFrame, erased: DataFrame, emails: DataFrame) -> DataFrame:
    """``rows`` without name and e-mail address where the key is erased, or where no key but such an address is given."""
    marked = (
        rows.withColumn("_email", normalised_email(F.col("email")))
        .join(erased.select("customer_id", F.lit(True).alias("_erased")), "customer_id", "left")
        .join(emails.select(F.col("email").alias("_email"), F.lit(True).alias("_known")), "_email", "left")
    )
    gone = F.col("_erased").isNotNull() | (F.col("customer_id").isNull() & F.col("_known").isNotNull())
    return marked.withColumns({c: F.when(~gone, F.col(c)) for c in ("full_name", "email")}).select(rows.columns)


def customer_erasure(spark: SparkSession, folder: str, asked: tuple[int, ...] = ASKED) -> DataFrame:
    """The Type 2 customer history without the persons who asked to be forgotten, under any of their keys.

    The history and the rows that the load had set aside are published anew,
    with one commit, in a folder of their own. Whoever owns the folder of the
    original load deletes it; this job removes no files.
    """
    versions, source = published_customers(spark, folder), warehouse(spark, "customer_scd2", folder)
    wh = warehouse(spark, "customer_erasure", folder)
    clusters = wh.stored(customer_identity_clusters(spark, folder), "customers", "keys")
    persons = clusters.where(F.col("customer_id").isin(list(asked))).select("cluster_id").distinct()
    erased = clusters.join(F.broadcast(persons), "cluster_id", "left_semi").select("customer_id")  # at most one row for each id asked
    given = read_declared(spark, folder, "stg_customers").select("customer_id", "email").union(
        read_declared(spark, folder, "dim_customers_seed").select("customer_id", "email"))
    emails = given.join(erased, "customer_id", "left_semi").select(normalised_email(F.col("email")).alias("email"))
    emails = wh.stored(emails.where(F.col("email").isNotNull()).distinct(), "customers", "addresses")
    rejects = source.read_output("customers", "rejects", rejects_schema(CUSTOMER_SCD2))
    outputs = {name: wh.write(erase_persons(rows, erased, emails), "customers", name)
               for name, rows in (("versions", versions), ("rejects", rejects))}
    wh.commit("customers", None, outputs, {})
    return wh.read(outputs["versions"], versions.schema)
