"""Runners: bring a dimension up to date with every staged batch that it hasn't applied yet.

A runner starts from the last committed state of its table and applies all
pending batches in one pass, so the dimension is rewritten once, however many
batches were waiting. Calling it again does nothing until new batches are
staged. A run writes the new state, the rows set aside and its log to fresh
directories, then commits. A batch staged after later ones were applied, or
whose rows have changed since, makes the runner go back and apply it and all
later ones again, so the result is always that of the staged batches in order.
With a stop hook, each batch is applied and published by itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimvault.operators.batches import prepare_batch
from dimvault.operators.replay import changes, rejected_rows, replay_type1, replay_type2
from dimvault.operators.scd1 import Audit
from dimvault.operators.scd2 import scd2_merge, split_versions, version_columns
from dimvault.operators.spec import DimensionSpec
from dimvault.plans.publish import StagedBatch, StopRequested, Warehouse, batch_stats, staged_batches

StopHook = Callable[[str, dt.date], bool]


_TYPES = {"price": T.DecimalType(10, 2)}


def attr_type(name: str) -> T.DataType:
    return _TYPES.get(name, T.StringType())


def versions_schema(spec: DimensionSpec) -> T.StructType:
    return T.StructType(
        [T.StructField(spec.sk, T.LongType()), T.StructField(spec.key, T.LongType())]
        + [T.StructField(a, attr_type(a)) for a in spec.attrs]
        + [T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType()),
           T.StructField("is_current", T.BooleanType())]
    )


def rejects_schema(spec: DimensionSpec) -> T.StructType:
    return T.StructType(
        [T.StructField("load_date", T.DateType()), T.StructField(spec.key, T.LongType())]
        + [T.StructField(a, attr_type(a)) for a in spec.attrs]
        + [T.StructField("reason", T.StringType())]
    )


def log_schema(spec: DimensionSpec) -> T.StructType:
    return T.StructType([T.StructField("load_date", T.DateType()), T.StructField(spec.key, T.LongType()),
                         T.StructField("action", T.StringType())])


def _stop(stop: StopHook | None, table: str, d: dt.date) -> None:
    if stop is not None and stop(table, d):
        raise StopRequested(f"stopped after {table} {d}")


def _max_key(df: DataFrame, col: str) -> int:
    return int(df.agg(F.coalesce(F.max(col), F.lit(0))).first()[0])


def _rows_and_new(current: DataFrame, sk: str | None, max_sk: int) -> tuple[int, int]:
    """Rows of a published current set, and how many carry a key above ``max_sk``, in one scan."""
    fresh = F.sum(F.when(F.col(sk) > F.lit(max_sk), 1).otherwise(0)) if sk else F.lit(0)
    row = current.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(fresh, F.lit(0)).alias("new")).first()
    return int(row["rows"]), int(row["new"])


def stale_from(wh: Warehouse, table: str, batches: dict[dt.date, StagedBatch], used_until: dt.date | None = None) -> dt.date | None:
    """The first load date of ``batches`` that came late or has changed since it was applied.

    ``used_until``: the last load date for which another table has already read this one.
    """
    applied = wh.applied(table)
    newest = max([*applied, *([used_until] if used_until else [])], default=dt.date.min)
    return min((d for d, batch in batches.items() if (applied[d] != batch if d in applied else d <= newest)), default=None)


def go_back(wh: Warehouse, sizes: dict[str, dict[dt.date, StagedBatch]], d: dt.date) -> None:
    """Rewind the tables of ``sizes`` to before ``d``; refused if a batch to apply again is no longer staged.

    Batches that were applied in one run are taken back together.
    """
    undone = {t: [c for c in wh.history(t) if c.load_date and c.load_date >= d] for t in sizes}
    for table, commits in undone.items():
        if gone := [x for c in commits for x in c.batches if x not in sizes[table]]:
            raise ValueError(f"{table}: the batch of {d} came late or has changed, but that of {gone[0]} is no longer staged")
    for table in (t for t, commits in undone.items() if commits):
        wh.rewind(table, d)


def runs(dates: list[dt.date], one_by_one: bool) -> list[list[dt.date]]:
    """The load dates of each run: all at once, or one after another."""
    return [[d] for d in dates] if one_by_one else [dates] if dates else []


def pending(wh: Warehouse, table: str, batches: dict[dt.date, StagedBatch], dates: list[dt.date]) -> dict[dt.date, StagedBatch]:
    applied = wh.applied(table)
    return {d: batches[d] for d in dates if d in batches and d not in applied}


def rows_of(staged: DataFrame, batches: dict[dt.date, StagedBatch]) -> DataFrame:
    """The staged rows of some batches; the filter reaches the scan."""
    return staged.where(F.col("load_date").isin(list(batches)))


# -- Type 2 -----------------------------------------------------------------
def init_type2(wh: Warehouse, table: str, spec: DimensionSpec, seed: DataFrame | None) -> None:
    """Commit the state before the first batch: the seed split into current and history."""
    if wh.find(table, None) is not None:
        return
    schema = versions_schema(spec)
    base = seed.select(version_columns(spec)) if seed is not None else wh.spark.createDataFrame([], schema)
    current, history = split_versions(base)
    outputs = {"current": wh.write(current, table, "current-seed"),
               "history": wh.write(history, table, "history-seed")}
    rows, _ = _rows_and_new(wh.read(outputs["current"], schema), None, 0)
    wh.commit(table, None, outputs, {"max_sk": _max_key(base, spec.sk), "rows": rows})


def snapshot_batch(wh: Warehouse, table: str, spec: DimensionSpec, staged: DataFrame, d: dt.date, size: StagedBatch) -> None:
    """Apply and publish one batch that is a full snapshot: versions of keys absent from it close as well."""
    state = wh.latest(table)
    batch_rows = rows_of(staged, {d: size})
    batch = prepare_batch(batch_rows, spec.key, spec.attrs)
    present = batch_rows.select(spec.key).where(F.col(spec.key).isNotNull()).distinct()
    step = scd2_merge(type2_current(wh, table, spec, state), batch.accepted, spec, d, state.stats["max_sk"], size.rows, present=present)
    rejects = batch.rejected.select(F.lit(d).alias("load_date"), spec.key, *spec.attrs, "reason")
    publish_type2(wh, table, spec, {d: size}, {"rejects": rejects, "history": step.closed, "current": step.current}, step.opened)
    batch.release()


def type2_run(wh: Warehouse, table: str, spec: DimensionSpec, staged: DataFrame, batches: dict[dt.date, StagedBatch]) -> None:
    """Apply and publish some batches of a Type 2 dimension in one pass."""
    state = wh.latest(table)
    rows = rows_of(staged, batches)
    changed = wh.stored(changes(rows, spec), table, "changes")
    step = replay_type2(type2_current(wh, table, spec, state), changed, spec, state.stats["max_sk"])
    publish_type2(wh, table, spec, batches,
                  {"rejects": rejected_rows(rows, changed, spec), "history": step.closed, "current": step.current}, step.opened)


def publish_type2(wh: Warehouse, table: str, spec: DimensionSpec, batches: dict[dt.date, StagedBatch],
                  tables: dict[str, DataFrame], opened: DataFrame) -> None:
    # Closed versions never change: they are appended as this run's history
    # part, and only the current set is rewritten.
    d, before = max(batches), wh.latest(table).stats
    outputs = {name: wh.write(df, table, f"{name}-{d}") for name, df in tables.items()}
    rows, _ = _rows_and_new(wh.read(outputs["current"], versions_schema(spec)), None, 0)
    new = opened.count()
    wh.commit(table, d, outputs, {"max_sk": before["max_sk"] + new, "opened": new, "rows": rows} | batch_stats(batches))


def run_type2(wh: Warehouse, table: str, spec: DimensionSpec, staged: DataFrame,
              seed: DataFrame | None = None, close_missing: bool = False,
              stop: StopHook | None = None, dates: list[dt.date] | None = None) -> None:
    init_type2(wh, table, spec, seed)
    sizes = staged_batches(staged, [spec.key, *spec.attrs])
    if stale := stale_from(wh, table, sizes):
        go_back(wh, {table: sizes}, stale)
    for run in runs(list(dates if dates is not None else sizes), close_missing or stop is not None):
        if batches := pending(wh, table, sizes, run):
            if close_missing:
                snapshot_batch(wh, table, spec, staged, *batches.popitem())
            else:
                type2_run(wh, table, spec, staged, batches)
        _stop(stop, table, run[-1])


def type2_current(wh: Warehouse, table: str, spec: DimensionSpec, commit=None) -> DataFrame:
    """Current versions as of a commit (the latest by default)."""
    c = commit or wh.latest(table)
    return wh.read(c.outputs["current"], versions_schema(spec))


def type2_closed(wh: Warehouse, table: str, spec: DimensionSpec) -> DataFrame:
    """The versions that batches closed, with the load date of the one that did."""
    paths = [c.outputs["history"] for c in wh.history(table) if c.load_date]
    closed_on = F.date_add("end_date", 1) if spec.close == "previous_day" else F.col("end_date")
    return wh.read_many(paths, versions_schema(spec)).withColumn("load_date", closed_on)


def type2_versions(wh: Warehouse, table: str, spec: DimensionSpec) -> DataFrame:
    """Every version: the committed history parts plus the current set."""
    return wh.read_output(table, "history", versions_schema(spec)).unionByName(type2_current(wh, table, spec))


# -- Type 1 -----------------------------------------------------------------
def init_type1(wh: Warehouse, table: str, spec: DimensionSpec, base: DataFrame) -> None:
    if wh.find(table, None) is not None:
        return
    max_sk = _max_key(base, spec.sk) if spec.sk else 0
    path = wh.write(base, table, "current-seed")
    rows, _ = _rows_and_new(wh.read(path, base.schema), None, 0)
    wh.commit(table, None, {"current": path}, {"max_sk": max_sk, "rows": rows})


def check_key(df: DataFrame, key: str) -> None:
    """Fail when a key is NULL or occurs twice; the published table must not break its primary key."""
    bad = df.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1)).limit(1).count()
    if bad:
        raise ValueError(f"{key} is NULL or not unique; the batch is not published")


def type1_run(wh: Warehouse, table: str, spec: DimensionSpec, schema: T.StructType, staged: DataFrame,
              batches: dict[dt.date, StagedBatch], stamp: Callable[[Column], Column] | None = None,
              audit: Audit | None = None, compare: bool = True, validate: bool = False) -> None:
    """Apply and publish some batches of a Type 1 dimension in one pass."""
    state, d = wh.latest(table), max(batches)
    rows = rows_of(staged, batches)
    changed = wh.stored(changes(rows, spec, compare), table, "changes")
    step = replay_type1(wh.read(state.outputs["current"], schema), changed, spec, stamp, audit, state.stats["max_sk"], compare)
    tables = {"rejects": rejected_rows(rows, changed, spec), "log": step.log, "current": step.dimension,
              "accepted": changed.where("not conflict").select("load_date", spec.key, *spec.attrs)}
    outputs = {name: wh.write(df, table, f"{name}-{d}") for name, df in tables.items()}
    if validate:
        check_key(wh.read(outputs["current"], schema), spec.key)
    n, inserted = _rows_and_new(wh.read(outputs["current"], schema), spec.sk, state.stats["max_sk"])
    wh.commit(table, d, outputs, {"max_sk": state.stats["max_sk"] + inserted, "inserted": inserted, "rows": n} | batch_stats(batches))


def run_type1(wh: Warehouse, table: str, spec: DimensionSpec, schema: T.StructType, staged: DataFrame,
              base: DataFrame | None = None, stamp: Callable[[Column], Column] | None = None,
              audit: Audit | None = None, compare: bool = True, stop: StopHook | None = None,
              dates: list[dt.date] | None = None, validate: bool = False) -> None:
    """Apply every batch to a Type 1 dimension of the given schema, from ``base`` (or empty)."""
    init_type1(wh, table, spec, base if base is not None else wh.spark.createDataFrame([], schema))
    sizes = staged_batches(staged, [spec.key, *spec.attrs])
    if stale := stale_from(wh, table, sizes):
        go_back(wh, {table: sizes}, stale)
    for run in runs(list(dates if dates is not None else sizes), stop is not None):
        if batches := pending(wh, table, sizes, run):
            type1_run(wh, table, spec, schema, staged, batches, stamp, audit, compare, validate)
        _stop(stop, table, run[-1])
