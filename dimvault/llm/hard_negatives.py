"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

Scores are inner products. Each vector is stored with the mean and the
deviation (the length of what the mean leaves over) of its segments: two
vectors' means multiplied, plus and minus their deviations multiplied, bound
the segment's share of the score. The search starts with the whole vector as
one segment, goes on to finer ones with the rows that can still be among the
best, and computes exact scores for what remains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimvault.llm.store import stored
from dimvault.llm.vectors import comparable, matrix

#: Segments of a vector at each step of the refinement.
LEVELS = (1, 4, 16)
#: Rows and requests that one task compares, and those of them compared at once.
BLOCK_ROWS, BLOCK_REQUESTS, ROWS_AT_ONCE, REQUESTS_AT_ONCE = 8192, 16384, 1024, 64
#: Scaled components must stay below this size, so that scores fit 64-bit integers.
LARGEST = 1 << 27
#: The summaries are single-precision numbers, so bounds are widened by this share of the vectors' lengths.
SLACK = 1e-5
FOUND = pa.schema([(name, pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "id", "score")])


def _edges(width: int, segments: int) -> np.ndarray:
    return np.unique(np.linspace(0, width, min(segments, width) + 1).astype(int))


def _summaries(values: np.ndarray) -> np.ndarray:
    """For each level, the means of a row's segments (times the root of their size), then their deviations."""
    out = []
    for segments in LEVELS:
        edges = _edges(values.shape[1], segments)
        sizes = np.diff(edges)
        sums = np.add.reduceat(values, edges[:-1], axis=1)
        rest = values - np.repeat(sums / sizes, sizes, axis=1)
        out += [sums / np.sqrt(sizes), np.sqrt(np.add.reduceat(rest**2, edges[:-1], axis=1))]
    return np.concatenate(out, axis=1)


def _summarise(width: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(matrix(batch["vector"], width) * scale)
            fits = (np.abs(values) < LARGEST).all(axis=1)
            values = values[fits]
            lists = lambda x, kind: pa.ListArray.from_arrays(
                pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel().astype(kind))
            )
            kept = batch.filter(pa.array(fits))
            yield pa.RecordBatch.from_arrays(
                [kept["id"], kept["label"], kept["anchor"], lists(values, np.int32), lists(_summaries(values), np.float32)],
                ["id", "label", "anchor", "vector", "summary"],
            )

    return run


def _bounds(width: int) -> Iterator[tuple[slice, slice]]:
    """Where the means and the deviations of each level stand in a summary."""
    at = 0
    for segments in LEVELS:
        n = len(_edges(width, segments)) - 1
        yield slice(at, at + n), slice(at + n, at + 2 * n)
        at += 2 * n


def _best(count: int, band: tuple[int, int]):
    """The ``count`` best rows of a block for each request, by score, then by id."""

    def run(rows: pa.Table, requests: pa.Table) -> pa.Table:
        rows, requests = rows.sort_by("id"), requests.sort_by([("own", "ascending"), ("anchor_id", "ascending")])
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        values, facts = matrix(rows["vector"]), matrix(rows["summary"])
        asked, asked_facts = matrix(requests["asked"]), matrix(requests["asked_summary"])
        anchors, own = requests["anchor_id"].to_numpy(), requests["own"].to_numpy()
        positive = requests["positive_id"].is_valid().to_numpy()
        known = requests["positive_score"].fill_null(0).to_numpy()
        low = np.where(positive, -((-band[0] * known) // 100), np.iinfo(np.int64).min)
        high = np.where(positive, band[1] * known // 100, np.iinfo(np.int64).max)
        width = values.shape[1] if len(values) else 1
        exact = width * np.abs(values).max(initial=0) * np.abs(asked).max(initial=0) < 2**53
        kind = np.float64 if exact else np.int64
        length = np.sqrt((facts[:, :2] ** 2).sum(axis=1))
        found = []
        for one in range(0, len(asked), REQUESTS_AT_ONCE):
            mine = slice(one, one + REQUESTS_AT_ONCE)
            n = len(anchors[mine])
            reach = SLACK * np.sqrt((asked_facts[mine, :2] ** 2).sum(axis=1))[:, None]
            top = np.full((n, count), np.iinfo(np.int64).min)
            top_row = np.full((n, count), -1)
            for start in range(0, len(ids), ROWS_AT_ONCE):
                part = np.arange(start, min(start + ROWS_AT_ONCE, len(ids)))
                # A positive shares the anchor's label, a negative doesn't.
                alive = ((labels[part] == own[mine, None]) != positive[mine, None]) & (ids[part] != anchors[mine, None])
                least = np.maximum(low[mine], np.where(top_row[:, -1] >= 0, top[:, -1] + 1, low[mine]))[:, None].astype(float)
                for means, rest in _bounds(width):
                    some = alive.any(axis=0)
                    part, alive = part[some], alive[:, some]
                    middle = asked_facts[mine, means] @ facts[part, means].T
                    spread = asked_facts[mine, rest] @ facts[part, rest].T + reach * length[part] + 1
                    alive &= (middle + spread >= least) & (middle - spread <= high[mine, None].astype(float))
                some, wanted = alive.any(axis=0), np.flatnonzero(alive.any(axis=1))
                part, alive = part[some], alive[wanted][:, some]
                if not len(part):
                    continue
                score = (asked[mine][wanted].astype(kind) @ values[part].astype(kind).T).astype(np.int64)
                alive &= (score >= low[mine][wanted, None]) & (score <= high[mine][wanted, None])
                score = np.concatenate([top[wanted], np.where(alive, score, np.iinfo(np.int64).min)], axis=1)
                row = np.concatenate([top_row[wanted], np.where(alive, part, -1)], axis=1)
                # Rows come in the order of their ids, so a stable sort ranks ties by id.
                order = np.argsort(~score, axis=1, kind="stable")[:, :count]
                top[wanted], top_row[wanted] = np.take_along_axis(score, order, 1), np.take_along_axis(row, order, 1)
            request, place = np.nonzero(top_row >= 0)
            whole = requests.slice(one, n).select(["anchor_id", "positive_id", "positive_score"]).take(pa.array(request))
            found.append(whole.append_column("id", pa.array(ids[top_row[request, place]], pa.int64()))
                         .append_column("score", pa.array(top[request, place], pa.int64())))
        return pa.concat_tables(found) if found else FOUND.empty_table()

    return run


def _best_rows(rows: DataFrame, requests: DataFrame, count: int, band: tuple[int, int]) -> DataFrame:
    """For each request its ``count`` best rows, ranked; every row is looked at, in blocks."""
    blocks = lambda df, size: max(1, -(-df.count() // size))
    row_blocks, request_blocks = blocks(rows, BLOCK_ROWS), blocks(requests, BLOCK_REQUESTS)
    dealt = lambda n, *by: F.pmod(F.xxhash64(*by), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    left = rows.drop("anchor").withColumn("block", dealt(row_blocks, "id")).withColumn("asks", every(request_blocks))
    right = requests.withColumn("asks", dealt(request_blocks, "anchor_id", "positive_id")).withColumn("block", every(row_blocks))
    found = left.groupBy("block", "asks").cogroup(right.groupBy("block", "asks")).applyInArrow(
        _best(count, band), ", ".join(f"{name} long" for name in FOUND.names)
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    rows: DataFrame, id_column: str, vector: str, label: str, anchors: Column,
    positives: int = 5, negatives: int = 5, band: tuple[int, int] = (80, 100), scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are inner products of the components times ``scale``, rounded down.
    An anchor's positives are its best other rows of the same label; for each
    of them come the best rows of other labels whose score lies within
    ``band``, in percent of the positive's score. Ties go to the smaller id.

    Rows without an id or label take no part, nor do vectors that are null or
    empty, hold a null or non-finite component, or one of 2**27 or more after
    scaling. A vector shorter than others is filled up with zeros. Of rows with
    the same id the one with the least label and vector counts. An empty table
    gives an empty result, and so does one in which all labels are equal.
    """
    usable = rows.where(comparable(vector) & F.col(id_column).isNotNull() & F.col(label).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"), F.col(vector).cast("array<double>").alias("vector"),
    )
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    one = F.min(F.struct("label", "vector", "anchor")).alias("one")
    facts = stored(
        usable.groupBy("id").agg(one).select("id", "one.*").select("id", "label", "anchor", "vector")
        .mapInArrow(_summarise(width, scale), "id long, label long, anchor boolean, vector array<int>, summary array<float>")
    )
    asking = facts.where("anchor").select(
        F.col("id").alias("anchor_id"), F.col("label").alias("own"), F.col("vector").alias("asked"), F.col("summary").alias("asked_summary")
    )
    none = F.lit(None).cast("long")
    nearest = stored(
        _best_rows(facts, asking.withColumns({"positive_id": none, "positive_score": none}), positives, band)
        .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    )
    return _best_rows(facts, asking.join(nearest, "anchor_id"), negatives, band).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
