"""Publishing tables all or nothing, with a durable commit log.

A run applies one or more batches. Every output of it is written to a directory of its own that no other
write touches; only then is one commit record appended to ``_commits``. A
reader follows the commit records, so a run that failed or was stopped
half way is simply not there, and a rerun finds the committed batches and
skips them. Nothing is ever overwritten or removed: a stopped attempt leaves
only unreferenced directories behind. A rewind record takes the batches from
one load date on out of the table, so that they can be applied again.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("outputs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("stats", T.MapType(T.StringType(), T.LongType())),
    T.StructField("committed_at", T.TimestampType()),
])

#: Files in a segment of the commit log; opening a warehouse reads no more of them.
SEGMENT_FILES = 32

#: Version of the load rules, kept with every commit.
RULES = 3


@dataclass(frozen=True)
class StagedBatch:
    """How many rows a batch has, and a digest of their values that doesn't depend on their order."""

    rows: int = 0
    digest: int = 0


@dataclass(frozen=True)
class Commit:
    table: str
    load_date: dt.date | None  # of the last batch applied; None for the state before the first one
    outputs: dict[str, str]
    stats: dict[str, int]
    committed_at: dt.datetime = field(compare=False)

    @property
    def batches(self) -> dict[dt.date, StagedBatch]:
        """The batches that this commit applied, by load date."""
        dates = [key.removeprefix("staged ") for key in self.stats if key.startswith("staged ")]
        return {dt.date.fromisoformat(d): StagedBatch(self.stats[f"staged {d}"], self.stats[f"digest {d}"]) for d in sorted(dates)}


def batch_stats(batches: dict[dt.date, StagedBatch]) -> dict[str, int]:
    """What a commit records of the batches that it applied."""
    return {f"staged {d}": b.rows for d, b in batches.items()} | {f"digest {d}": b.digest for d, b in batches.items()}


class Warehouse:
    """The published tables of one job under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: list[Commit] | None = None
        self._segment = self._files = 0  # the segment of the log that is written to, and the files in it

    # -- commit log -------------------------------------------------------
    def commits(self) -> list[Commit]:
        """The commits on record, in order. Only the newest segment of the log is read: it begins with what stood before."""
        if self._commits is None:
            log = self.spark.read.schema(COMMIT_SCHEMA)
            try:
                files = log.json(f"{self.root}/_commits").inputFiles()
            except AnalysisException:
                files = []
            segments = [int(re.search(r"/segment=(\d+)/", file)[1]) for file in files]
            self._segment = max(segments, default=0)
            self._files = segments.count(self._segment)
            rows = log.json(f"{self.root}/_commits/segment={self._segment}").collect() if files else []
            self._commits = [
                Commit(r["table"], r["load_date"], dict(r["outputs"] or {}), dict(r["stats"] or {}), r["committed_at"])
                for r in sorted(rows, key=lambda r: r["committed_at"])
            ]
        return self._commits

    def _standing(self, table: str) -> dict[dt.date | None, Commit]:
        """The batches that make up ``table``, by load date: what was committed and not rewound since."""
        found: dict[dt.date | None, Commit] = {}
        for c in self.commits():
            if c.table == f"{table}:rewind":
                found = {d: kept for d, kept in found.items() if d is None or d < c.load_date}
            elif c.table == table:
                found[c.load_date] = c
        return found

    def find(self, table: str, load_date: dt.date | None) -> Commit | None:
        """The commit that ends with ``load_date`` or applied its batch among others."""
        standing = self._standing(table)
        return standing.get(load_date) or next((c for c in standing.values() if load_date in c.batches), None)

    def applied(self, table: str) -> dict[dt.date, StagedBatch]:
        """The batches that make up ``table``, as they were when they were applied."""
        return {d: batch for c in self.history(table) for d, batch in c.batches.items()}

    def rewind(self, table: str, load_date: dt.date) -> None:
        """Take the batches from ``load_date`` on out of ``table``; their files stay."""
        self.commit(f"{table}:rewind", load_date, {}, {})

    def history(self, table: str) -> list[Commit]:
        """Commits of ``table`` in load order, the initial state first."""
        return sorted(self._standing(table).values(), key=lambda c: (c.load_date is not None, c.load_date or dt.date.min))

    def latest(self, table: str) -> Commit | None:
        found = self.history(table)
        return found[-1] if found else None

    def commit(self, table: str, load_date: dt.date | None, outputs: dict[str, str], stats: dict[str, int]) -> Commit:
        """Append one record to the log. One job at a time may write under a root folder."""
        done = Commit(table, load_date, outputs, {k: int(v) for k, v in stats.items()} | {"rules": RULES}, dt.datetime.now())
        self.commits().append(done)
        new = [done]
        if self._files >= SEGMENT_FILES:
            # The next segment begins with one file of all that still stands, this commit included.
            tables = {c.table.removesuffix(":rewind") for c in self.commits()}
            new = self._commits = sorted((c for t in tables for c in self._standing(t).values()), key=lambda c: c.committed_at)
            self._segment, self._files = self._segment + 1, 0
        rows = [(c.table, c.load_date, c.outputs, c.stats, c.committed_at) for c in new]
        (self.spark.createDataFrame(rows, COMMIT_SCHEMA)
         .coalesce(1).write.mode("append").json(f"{self.root}/_commits/segment={self._segment}"))
        self._files += 1
        return done

    # -- data -------------------------------------------------------------
    def write(self, df: DataFrame, table: str, part: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a fresh directory and return its path."""
        path = f"{self.root}/{table}/{part}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def stored(self, df: DataFrame, table: str, part: str) -> DataFrame:
        """``df`` written to a fresh directory and read back, for steps that use it more than once."""
        return self.read(self.write(df, table, part), df.schema)

    def read(self, path: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    def read_many(self, paths: list[str], schema: T.StructType) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_output(self, table: str, output: str, schema: T.StructType, upto: dt.date | None = None) -> DataFrame:
        """Union of one output over all committed batches of a table (up to a load date)."""
        paths = [c.outputs[output] for c in self.history(table)
                 if output in c.outputs and (upto is None or c.load_date is None or c.load_date <= upto)]
        return self.read_many(paths, schema)

    def read_latest(self, table: str, output: str, schema: T.StructType) -> DataFrame:
        last = self.latest(table)
        if last is None or output not in last.outputs:
            return self.spark.createDataFrame([], schema)
        return self.read(last.outputs[output], schema)


def batch_sizes(staged: DataFrame) -> dict[dt.date, int]:
    """Staged rows per load date, ascending by date: one small row per batch.

    The count of a batch bounds everything derived from it (accepted rows,
    inserts), which is what the size checks of the merges rely on.
    """
    rows = staged.where(F.col("load_date").isNotNull()).groupBy("load_date").count().collect()
    return dict(sorted((r[0], int(r[1])) for r in rows))


def staged_batches(staged: DataFrame, columns: Iterable[str]) -> dict[dt.date, StagedBatch]:
    """Size and digest, over the columns that a load uses, of each staged batch, ascending by date."""
    # The hash passes over NULLs, so where they stand is hashed too.
    value = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))
    # Its halves are summed apart: their sums fit a long for two thousand million rows, and longs add up faster than decimals.
    high, low = F.shiftright(value, 32), value.bitwiseAND(F.lit(2**32 - 1))
    rows = (staged.where(F.col("load_date").isNotNull()).groupBy("load_date")
            .agg(F.count(F.lit(1)), F.sum(high), F.sum(low)).collect())
    return {d: StagedBatch(int(n), (upper * 2**32 + lower) % 2**63) for d, n, upper, lower in sorted(rows, key=lambda r: r[0])}


def load_dates(staged: DataFrame) -> list[dt.date]:
    """Distinct load dates of a staging table, ascending (one value per batch)."""
    return list(batch_sizes(staged))


class StopRequested(Exception):
    """Raised by a stop hook to end a job at a chosen point, as a crash would."""
