"""Packing of tokenised documents into training sequences of a fixed length.

Documents of one length are interchangeable, so the packing is planned on the
number of documents of each length, which is at most one row for each possible
length whatever the corpus. The plan follows linear grouping: the large
lengths, in descending order, are cut into groups of equal cardinality and
rounded up to the longest of their group; for these few sizes the best mix of
sequence layouts is a small linear program; the actual documents take the
rounded places; and what is small or left over goes, longest first, into the
tightest gap that holds it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimvault.llm.store import stored
from dimvault.llm.tokens import encoder, tokenizer_folder

SEQUENCE_LENGTH = 2048
#: Id that ends every document.
SEPARATOR = b"\0\0\0\0"
#: Plans that are tried: groups, and the share of a sequence above which lengths are
#: grouped and rounded. The plan with the fewest sequences is taken.
GROUPINGS = ((48, 0.25), (48, 0.34), (48, 0.5))
#: How far above the least number of sequences the linear program may stop.
TOLERANCE = 0.002
#: Documents of one length that are numbered together.
NUMBERED_TOGETHER = 2_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _best_layout(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The layout (a number for each size) of the greatest value that fits."""
    best, steps = np.zeros(capacity + 1), []
    room = np.arange(capacity + 1) - sizes[:, None]
    while True:
        worth = np.where(room >= 0, best[room] + values[:, None], -1.0)
        pick = worth.argmax(0)
        better = worth[pick, np.arange(capacity + 1)] > best + 1e-12
        if not better.any():
            break
        steps.append(np.where(better, pick, -1))
        best = np.where(better, worth[pick, np.arange(capacity + 1)], best)
    layout, left = np.zeros(len(sizes)), capacity
    for pick in reversed(steps):
        if pick[left] >= 0:
            layout[pick[left]] += 1
            left -= sizes[pick[left]]
    return float(best[capacity]), layout


def _layouts(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Layouts (columns) and how often to use each, so that their number is least: a linear program by column generation."""
    basis = np.diag((capacity // sizes).astype(float))
    amounts = demand / np.diag(basis)
    for _ in range(2_000):
        value, layout = _best_layout(sizes, np.linalg.solve(basis.T, np.ones(len(sizes))), capacity)
        if value <= 1 + TOLERANCE:
            break
        change = np.linalg.solve(basis, layout)
        ratios = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        step = ratios[out]
        amounts = np.maximum(amounts - step * change, 0)
        amounts[out] = step
        basis[:, out] = layout
    return basis, amounts


class _Plan:
    """Runs of alike sequences: how many, and (length, first rank, number in each sequence) of what they hold."""

    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.left, self.next_rank = counts.copy(), np.zeros(len(counts), np.int64)
        self.runs: list[tuple[int, list[tuple[int, int, int]]]] = []
        self.by_gap: dict[int, list[int]] = {}
        self.gaps = 0  # one bit for each gap that some run has

    def take(self, length: int, number: int) -> int:
        rank = int(self.next_rank[length])
        self.next_rank[length] += number
        self.left[length] -= number
        return rank

    def add(self, number: int, items: list[tuple[int, int, int]]) -> None:
        if number:
            gap = self.capacity - sum(length * each for length, _, each in items)
            self.runs.append((number, items))
            self.by_gap.setdefault(gap, []).append(len(self.runs) - 1)
            self.gaps |= 1 << gap

    def substitute(self, slots: list[np.ndarray]) -> None:
        """Fill one slot of each of many alike sequences with the documents of each array of lengths."""
        cuts = np.unique(np.concatenate([[0, len(slots[0])], *(np.flatnonzero(np.diff(s)) + 1 for s in slots)]))
        for start, end in zip(cuts[:-1], cuts[1:]):
            lengths = [int(s[start]) for s in slots]
            self.add(int(end - start), [(x, self.take(x, int(end - start)), 1) for x in lengths])

    def best_fit(self, length: int) -> None:
        while number := int(self.left[length]):
            fitting = self.gaps >> length
            if fitting:
                gap = length + (fitting & -fitting).bit_length() - 1
                sequences, items = self.runs[at := self.by_gap[gap].pop()]
                self.runs[at] = (0, [])
                if not self.by_gap[gap]:
                    self.gaps ^= 1 << gap
            else:
                gap, sequences, items = self.capacity, number, []
            each = gap // length
            full = min(sequences, number // each)
            part = number - full * each if full < sequences else 0
            after = lambda n: [(x, rank + n * k, k) for x, rank, k in items]
            self.add(full, [*items, (length, self.take(length, full * each), each)])
            if part:
                self.add(1, [*after(full), (length, self.take(length, part), part)])
            if items:
                self.add(sequences - full - bool(part), after(full + bool(part)))

    def places(self) -> pd.DataFrame:
        rows, sequence = [], 0
        for number, items in self.runs:
            offset = 0
            for length, rank, each in items:
                rows.append((length, rank, each, sequence, offset))
                offset += length * each
            sequence += number
        return pd.DataFrame(rows, columns=["length", "rank", "each", "sequence", "offset"]).sort_values(["length", "rank"])


def plan_sequences(counts: np.ndarray, n_groups: int, large_from: float) -> tuple[int, pd.DataFrame]:
    """The number of sequences for ``counts[length]`` documents, and where each document goes.

    Documents ``rank`` to ``rank + each - 1`` of a length lie in ``sequence``
    from ``offset`` on, the next ``each`` in the next sequence, and so on.
    """
    capacity = len(counts) - 1
    plan = _Plan(counts)
    plan.best_fit(capacity)
    large = np.arange(capacity - 1, int(capacity * large_from), -1)
    queue = np.repeat(large, counts[large])
    if len(queue):
        groups = np.array_split(queue, min(n_groups, len(queue)))
        sizes = np.array([g[0] for g in groups])
        basis, amounts = _layouts(sizes, np.array([len(g) for g in groups], float), capacity)
        used = np.zeros(len(groups), np.int64)
        for layout, amount in zip(basis.T.astype(int), np.floor(amounts + 1e-6).astype(int)):
            amount = min([amount, *((len(groups[k]) - used[k]) // layout[k] for k in np.flatnonzero(layout))])
            slots = []
            for k in np.flatnonzero(layout):
                for _ in range(layout[k]):
                    slots.append(groups[k][used[k] : used[k] + amount])
                    used[k] += amount
            if amount:
                plan.substitute(slots)
    for length in range(capacity, 0, -1):
        plan.best_fit(length)
    return sum(number for number, _ in plan.runs), plan.places()


def _token_pieces(folder: str, sequence_length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(folder).encode
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"])):
                ids += SEPARATOR
                start, end = 0, (len(ids) // 4 - 1) % sequence_length + 1
                while start < len(ids) // 4:
                    rows.append((doc_id, len(rows), start, end - start, zlib.crc32(memoryview(ids)[4 * start : 4 * end])))
                    start, end = end, end + sequence_length
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            out["piece"] -= out.groupby("doc_id")["piece"].transform("min")
            yield out

    return run


def _placed(places: pd.DataFrame):
    columns = {name: places[name].to_numpy() for name in places}
    keys = columns["length"] * 2**48 + columns["rank"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.searchsorted(keys, batch["length"].to_numpy() * 2**48 + batch["rank"].to_numpy(), "right") - 1
            further = batch["rank"].to_numpy() - columns["rank"][at]
            batch["sequence_id"] = columns["sequence"][at] + further // columns["each"][at]
            batch["offset"] = columns["offset"][at] + further % columns["each"][at] * batch["length"].to_numpy()
            yield batch.drop(columns="rank")

    return run


def pack_documents(docs: DataFrame, tokenizer: str, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Where each document's tokens go: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    A document is its token ids and a separator, id 0; a null text is empty.
    Only documents longer than a sequence are cut, into pieces of a whole
    sequence each but for the first. ``start`` counts the document's ids before
    the piece, ``offset`` the sequence's ids before it. ``doc_id`` must be
    unique; further columns are ignored. An empty table gives no rows.
    """
    pieces = stored(docs.select("doc_id", "text").mapInPandas(_token_pieces(tokenizer, sequence_length), PIECES))
    counts = np.zeros(sequence_length + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # one row for each length at most
        counts[length] = count
    _, places = min((plan_sequences(counts, *grouping) for grouping in GROUPINGS), key=lambda plan: plan[0])
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(int(counts.max()) // NUMBERED_TOGETHER + 1))
    pieces = pieces.withColumn("salt", salt)
    before = pieces.groupBy("length", "salt").count().select(
        "length", "salt",
        (F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col("count")).alias("before"),
    )
    rank = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("rank", rank.cast("long")).join(before, ["length", "salt"])
    return ranked.select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank")
    ).mapInPandas(_placed(places), f"{PIECES}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_folder())
