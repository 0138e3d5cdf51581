"""All pending batches of a dimension in one pass per key.

Applying batches one after another compares each accepted row with what the
row before it left behind. Equality is a matter of the values alone, so that is
the same as comparing each accepted row with the accepted row before it, and
only a key's first row with the stored dimension. ``changes`` does the former
with windows over a key's few rows; the two ``replay`` functions then join the
first rows to the dimension and derive every open, close, insert and update,
with the surrogate keys that the batches would have given one by one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimvault.functions.dates import OPEN_END
from dimvault.operators.batches import CONFLICTING_KEY, NULL_KEY
from dimvault.operators.joins import broadcast_if_small
from dimvault.operators.keys import assign_sequence
from dimvault.operators.scd1 import INSERT, UPDATE, Audit
from dimvault.operators.scd2 import Scd2Step, version_columns
from dimvault.operators.spec import DimensionSpec


def changes(staged: DataFrame, spec: DimensionSpec, compare: bool = True) -> DataFrame:
    """The staged rows that change something, and the keys set aside: one row per key and load date at most.

    Columns: load_date, key, attributes, ``conflict`` (the key has different
    rows in that batch; the attributes are those of one of them), ``first``
    (the key's first accepted row), ``next_on`` (when the next change of the
    key follows), ``last`` and ``last_on`` (its last change). Rows equal to the
    accepted row before them are left out, unless ``compare`` is false.
    """
    whole = F.struct(*spec.attrs)
    # Repeated rows collapse before the shuffle: a key's rows are all the same if the least and the greatest are.
    rows = staged.where(F.col("load_date").isNotNull() & F.col(spec.key).isNotNull()).groupBy("load_date", spec.key).agg(
        F.min(whole).alias("row"), F.max(whole).alias("other")
    )
    in_order = Window.partitionBy(spec.key).orderBy("load_date")
    before, after = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(1, Window.unboundedFollowing)
    conflict = ~F.col("row").eqNullSafe(F.col("other"))
    rows = rows.withColumn("conflict", conflict).withColumn(
        "previous", F.last(F.when(~F.col("conflict"), F.col("row")), ignorenulls=True).over(before)
    )
    same = spec.rows_equal({a: F.col(f"row.{a}") for a in spec.attrs}, {a: F.col(f"previous.{a}") for a in spec.attrs})
    first = ~F.col("conflict") & F.col("previous").isNull()
    changed = ~F.col("conflict") & (first | ~same) if compare else ~F.col("conflict")
    on = F.when(F.col("changed"), F.col("load_date"))
    return (
        rows.withColumn("first", first).withColumn("changed", changed)
        .withColumn("next_on", F.min(on).over(after))
        .withColumn("last", F.max_by("row", on).over(Window.partitionBy(spec.key)))
        .withColumn("last_on", F.max(on).over(Window.partitionBy(spec.key)))
        .where("changed or conflict")
        .select("load_date", spec.key, "row.*", "conflict", "first", "next_on", "last", "last_on")
    )


def rejected_rows(staged: DataFrame, changed: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Every different staged row without a key, or with a key set aside, and the reason."""
    rows = staged.where(F.col("load_date").isNotNull()).select("load_date", spec.key, *spec.attrs)
    conflicts = changed.where("conflict").select("load_date", spec.key)
    unkeyed = rows.where(F.col(spec.key).isNull()).distinct().withColumn("reason", F.lit(NULL_KEY))
    conflicting = rows.join(broadcast_if_small(conflicts), ["load_date", spec.key], "left_semi").distinct()
    return unkeyed.unionByName(conflicting.withColumn("reason", F.lit(CONFLICTING_KEY)))


def _first_rows(changed: DataFrame, spec: DimensionSpec, rows: int) -> DataFrame:
    columns = [F.col("load_date").alias("_on"), "next_on", "last", "last_on"]
    return broadcast_if_small(changed.where("first").select(spec.key, *spec.staged_columns(), *columns), rows)


def _numbered(rows: DataFrame, given: DataFrame | None, order: list[str], max_sk: int, sk: str, size: int) -> DataFrame:
    """``rows``, ``size`` at most, with surrogate keys: those ``given`` (joined by their other columns), and new ones after ``max_sk``."""
    if given is None:
        return assign_sequence(rows, order, max_sk, sk, size)
    rows = rows.join(broadcast_if_small(given), [c for c in given.columns if c != sk], "left").checkpoint()
    new = assign_sequence(rows.where(F.col(sk).isNull()).drop(sk), order, max_sk, sk)
    return rows.where(F.col(sk).isNotNull()).unionByName(new)


def replay_type2(current: DataFrame, changed: DataFrame, spec: DimensionSpec, max_sk: int, given: DataFrame | None = None) -> Scd2Step:
    """The current versions after all batches, and the versions closed by them, opened ones included.

    ``given`` (key, load_date, surrogate key) names versions that keep the key of an earlier load.
    """
    cols = version_columns(spec)
    rows = changed.count()
    equal = F.col("_on").isNotNull() & spec.equal_to_staged()
    closed_on = F.when(equal, F.col("next_on")).otherwise(F.col("_on"))
    # Several steps read this join, so it is made once; of the staged rows it keeps only what they mean for a version.
    joined = current.join(_first_rows(changed, spec, rows), spec.key, "left").select(
        *cols, "_on", equal.alias("_equal"), closed_on.alias("_closed")).checkpoint()
    if not joined.where(F.col("start_date") > F.col("_on")).isEmpty():
        raise ValueError("a load date is earlier than the start of a current version")
    ended = F.date_sub(F.col("_closed"), 1) if spec.close == "previous_day" else F.col("_closed")
    closed = joined.where(F.col("_closed").isNotNull()).withColumn("end_date", ended).withColumn("is_current", F.lit(False))

    held = joined.where("_equal").select(spec.key, F.lit(True).alias("_held"), F.lit(True).alias("first")).distinct()
    opens = changed.where("not conflict").join(broadcast_if_small(held), [spec.key, "first"], "left").where(F.col("_held").isNull())
    opened = (
        _numbered(opens.select("load_date", spec.key, *spec.attrs, F.col("next_on").alias("_closed")), given,
                  ["load_date", spec.key], max_sk, spec.sk, rows)
        .withColumn("start_date", F.col("load_date")).withColumn("end_date", F.coalesce(ended, F.lit(OPEN_END)))
        .withColumn("is_current", F.col("_closed").isNull()).select(cols)
    )
    return Scd2Step(
        current=joined.where(F.col("_closed").isNull()).select(cols).unionByName(opened.where("is_current")),
        closed=closed.select(cols).unionByName(opened.where("not is_current")),
        opened=opened,
    )


@dataclass
class Scd1Replay:
    dimension: DataFrame  # the dimension after all batches
    log: DataFrame        # load_date, key, action: one row per row that a batch inserted or updated
    inserted: DataFrame   # the rows of new keys, as in the dimension


def replay_type1(dim: DataFrame, changed: DataFrame, spec: DimensionSpec, stamp: Callable[[Column], Column] | None = None,
                 audit: Audit | None = None, max_sk: int = 0, compare: bool = True, given: DataFrame | None = None) -> Scd1Replay:
    """The Type 1 dimension after all batches; ``stamp`` makes an audit value from a load date column.

    ``given`` (key, surrogate key) names rows that keep the key of an earlier
    load; the others are then numbered by business key alone.
    """
    rows = changed.count()
    joined = dim.join(_first_rows(changed, spec, rows), spec.key, "left")
    matched = F.col("_on").isNotNull()
    equal = matched & spec.equal_to_staged() if compare else F.lit(False)
    update = matched & ~(equal & (F.col("_on") == F.col("last_on")))

    def after(c: str) -> Column:
        if c in spec.attrs:
            return F.when(update, F.col(f"last.{c}")).otherwise(F.col(c)).alias(c)
        if audit is not None and c == audit.modified:
            return F.when(update, stamp(F.col("last_on"))).otherwise(F.col(c)).alias(c)
        return F.col(c)

    known = joined.where(matched).select(spec.key, equal.alias("_equal"))
    new = changed.where("first").join(known, spec.key, "left_anti").select("load_date", spec.key, "last.*", "last_on")
    if spec.sk is not None:
        new = _numbered(new, given, ["load_date", spec.key] if given is None else [spec.key], max_sk, spec.sk, rows)
    if audit is not None:
        new = new.withColumn(audit.created, stamp(F.col("load_date"))).withColumn(audit.modified, stamp(F.col("last_on")))
    inserted = new.select(dim.columns)

    log = changed.where("not conflict").select("load_date", spec.key, "first").join(broadcast_if_small(known, rows), spec.key, "left")
    log = log.where(~(F.col("first") & F.coalesce("_equal", F.lit(False)))).select(
        "load_date", spec.key, F.when(F.col("first") & F.col("_equal").isNull(), INSERT).otherwise(UPDATE).alias("action")
    )
    return Scd1Replay(joined.select([after(c) for c in dim.columns]).unionByName(inserted), log, inserted)


def spans(rows: DataFrame, key: str, carry: list[str]) -> DataFrame:
    """(key, *carry, start_date, end_date) of rows that each hold from their load_date to the key's next one."""
    following = F.lead("load_date").over(Window.partitionBy(key).orderBy("load_date"))
    return rows.select(key, *carry, F.col("load_date").alias("start_date"), F.coalesce(following, F.lit(OPEN_END)).alias("end_date"))
