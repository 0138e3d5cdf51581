"""Customer identity clusters: keys that share an e-mail address, directly or through a chain.

The clusters are the connected components of the bipartite graph between
customer keys and normalised e-mail addresses, found by iterated minimum-label
propagation with pointer jumping (each key also takes the label of its
label), which halves the remaining distance per round. Every round is a pair
of aggregations and joins over the edge list; labels are checkpointed between
rounds so the plan stays short, and the loop ends when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimvault.functions.text import normalised_email
from dimvault.session import shared_folder
from dimvault.sources.staging import read_declared


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label) with label the smallest node of its component.

    ``nodes`` has column ``node``; ``edges`` has ``node`` and ``via``, the
    shared value linking every node that carries it.
    """
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    edges = edges.checkpoint()
    while True:
        via_min = edges.join(labels, "node").groupBy("via").agg(F.min("label").alias("via_label"))
        reached = edges.join(via_min, "via").groupBy("node").agg(F.min("via_label").alias("reached"))
        step = (labels.join(reached, "node", "left")
                .select("node", F.least("label", F.coalesce("reached", "label")).alias("label")))
        jumped = (step.join(step.select(F.col("node").alias("label"), F.col("label").alias("hop")), "label", "left")
                  .select("node", F.least("label", F.coalesce("hop", "label")).alias("label")))
        new = jumped.checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        labels = new
        if changed.limit(1).count() == 0:
            return labels


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer key with its cluster (smallest key of its component) and the cluster's size."""
    shared_folder(spark)
    rows = (read_declared(spark, folder, "stg_customers").select("customer_id", "email")
            .unionByName(read_declared(spark, folder, "dim_customers_seed").select("customer_id", "email"))
            .where(F.col("customer_id").isNotNull()))
    nodes = rows.select(F.col("customer_id").alias("node")).distinct()
    edges = (rows.select(F.col("customer_id").alias("node"), normalised_email(F.col("email")).alias("via"))
             .where(F.col("via").isNotNull()).distinct())
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("customer_id"), F.col("label").alias("cluster_id"),
                                              "cluster_size")
