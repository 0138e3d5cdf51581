"""Preparing one staged batch for a merge.

A merge may not update one dimension row from two staged rows. Identical
staged rows are collapsed first (exact equality: case and spaces matter, NULL
equals NULL and differs from ''); then rows with a NULL business key and every
key still holding two or more rows are set aside with a reason. What remains
holds one row per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NULL_KEY = "null_key"
CONFLICTING_KEY = "conflicting_key"


@dataclass
class PreparedBatch:
    accepted: DataFrame  # one row per key: key + attrs
    rejected: DataFrame  # key + attrs + reason
    rows: DataFrame      # both, persisted

    def release(self) -> None:
        self.rows.unpersist()


def collapse_identical(rows: DataFrame) -> DataFrame:
    """Distinct whole rows; the partial aggregation runs before the shuffle."""
    return rows.distinct()


def prepare_batch(staged: DataFrame, key: str, attrs: tuple[str, ...] | list[str]) -> PreparedBatch:
    """Split a staged batch into accepted rows (one per key) and quarantined rows.

    The distinct rows are persisted for the batch, so the accepted and
    rejected halves and every later join read them once; if an executor is
    lost they are recomputed from the staging scan. Call ``release`` when the
    batch is published.
    """
    rows = collapse_identical(staged.select(key, *attrs))
    # NULL keys are tagged without a window, so however many there are they
    # never gather in one window group.
    keyed = rows.where(F.col(key).isNotNull()).withColumn(
        "reason",
        F.when(F.count(F.lit(1)).over(Window.partitionBy(key)) > 1, F.lit(CONFLICTING_KEY)),
    )
    unkeyed = rows.where(F.col(key).isNull()).withColumn("reason", F.lit(NULL_KEY))
    tagged = keyed.unionByName(unkeyed).persist(StorageLevel.MEMORY_AND_DISK)
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return PreparedBatch(accepted, rejected, tagged)
