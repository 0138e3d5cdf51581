"""Type 1 loads: what they stamp on rows, and what they report of their actions.

A Type 1 load overwrites a row in place and inserts new keys; it keeps no history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT = "INSERT"
UPDATE = "UPDATE"


@dataclass(frozen=True)
class Audit:
    """Audit columns stamped on inserts (both) and updates (modified only)."""

    created: str
    modified: str


def action_summary(log: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows affected per action; an action that did not occur has no row."""
    by = by or []
    return log.groupBy(*by, F.col("action").alias("action_taken")).agg(
        F.count(F.lit(1)).alias("rows_affected")
    )
