"""Type 2 merge of one batch: close changed versions, open successors and new keys.

Every current version (``is_current`` true; NULL is not current) of a staged
key that is not equal to the staged row is closed, with ``end_date`` the day
before the load or the load date itself, depending on the dimension. If no
current version of the key is then equal to the staged row, a version opens
with the raw staged values from the load date to the open end. Closed
versions never change again, so the merge reads and rewrites only the
current versions; the closed ones are returned separately for appending to
the history.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimvault.functions.dates import OPEN_END
from dimvault.operators.joins import broadcast_if_small
from dimvault.operators.keys import assign_sequence
from dimvault.operators.spec import NEW, DimensionSpec

_STAGED = "_staged"


def version_columns(spec: DimensionSpec) -> list[str]:
    return [spec.sk, spec.key, *spec.attrs, "start_date", "end_date", "is_current"]


@dataclass
class Scd2Step:
    current: DataFrame  # current versions after the batch
    closed: DataFrame   # versions this batch closed
    opened: DataFrame   # versions this batch opened


def close_date(spec: DimensionSpec, d: dt.date):
    return F.date_sub(F.lit(d), 1) if spec.close == "previous_day" else F.lit(d)


def refuse_early_load(current: DataFrame, accepted: DataFrame, spec: DimensionSpec, d: dt.date) -> None:
    """Fail when a current version of a staged key starts after ``d``; versions of other keys don't matter."""
    later = current.where(F.col("start_date") > F.lit(d)).select(spec.key)
    if not later.join(accepted.select(spec.key), spec.key, "left_semi").isEmpty():
        raise ValueError(f"load date {d} is earlier than the start of a current version")


def scd2_merge(current: DataFrame, accepted: DataFrame, spec: DimensionSpec, d: dt.date,
               max_sk: int, accepted_rows: int | None = None, present: DataFrame | None = None) -> Scd2Step:
    """Apply one prepared batch (one row per key) to the current versions.

    With ``present`` (the keys of a batch that is a full snapshot), current
    versions of keys absent from it close as well.
    """
    refuse_early_load(current, accepted, spec, d)
    cols = version_columns(spec)
    staged = accepted.select(spec.key, *spec.staged_columns(), F.lit(True).alias(_STAGED))
    joined = current.join(broadcast_if_small(staged, accepted_rows), spec.key, "left")
    matched = F.coalesce(F.col(_STAGED), F.lit(False))
    equal = spec.equal_to_staged()
    closing = matched & ~equal
    if present is not None:
        marked = present.select(spec.key, F.lit(True).alias("_present"))
        joined = joined.join(marked, spec.key, "left")
        closing = closing | F.col("_present").isNull()

    closed = joined.where(closing).select(
        *[c for c in cols if c not in ("end_date", "is_current")],
        close_date(spec, d).alias("end_date"),
        F.lit(False).alias("is_current"),
    ).select(cols)
    kept = joined.where(~closing).select(cols)

    equal_keys = joined.where(matched & equal).select(spec.key)
    opens = accepted.join(equal_keys, spec.key, "left_anti")
    opened = assign_sequence(opens, [spec.key], max_sk, spec.sk).select(
        spec.sk, spec.key, *spec.attrs,
        F.lit(d).alias("start_date"),
        F.lit(OPEN_END).alias("end_date"),
        F.lit(True).alias("is_current"),
    )
    return Scd2Step(current=kept.unionByName(opened), closed=closed, opened=opened)


def split_versions(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current, history) halves of a Type 2 table; a NULL flag counts as history."""
    is_current = F.col("is_current").eqNullSafe(F.lit(True))
    return versions.where(is_current), versions.where(~is_current)


__all__ = ["NEW", "Scd2Step", "refuse_early_load", "scd2_merge", "split_versions", "version_columns"]
