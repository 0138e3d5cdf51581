"""Byte strings that occur more than once in a corpus, found by suffix arrays and cut out.

A suffix array of a whole corpus fits no machine, so the corpus is first cut
into stretches that may repeat. Every string of the given length has
an anchor, its position with the least hash; equal strings have equal anchors.
The strings with one anchor form a stretch. Stretches with equal anchors meet in one task, which builds their suffix
array in two stages: only suffixes smaller than their successors are sorted
directly, all others are induced by a scan over buckets. Neighbours with a long
enough common prefix are the repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimvault.llm import textscan
from dimvault.llm.store import stored

LENGTH = 400
#: Bytes of an anchor.
ANCHOR = 32
#: Stretches in one suffix array. Anchors with more of them are split by the bytes around the anchor.
STRETCHES = 20_000
#: Separates stretches; it never occurs in UTF-8.
GAP = 0xFF

SPANS = "anchor long, stretch long, from long, until long"


def _anchors(length: int):
    """Each text's anchors: the anchor's hash, and the hash of the stretch in which a repeat could lie."""
    reach = length - ANCHOR + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in textscan.slices(whole)):
            data, offsets = textscan.text_bytes(batch["text"])
            ends = np.repeat(offsets[1:], np.diff(offsets))
            if len(data) < length or not (starts := np.flatnonzero(ends - np.arange(len(data)) >= length)).size:
                continue
            rolling = textscan.RollingHash(data)
            at = np.arange(len(data) - ANCHOR + 1)
            hashes = rolling(at, at + ANCHOR)
            low = np.uint64((1 << int(len(data)).bit_length()) - 1)
            keys = np.append((hashes & ~low) | at.astype(np.uint64), np.full(-len(at) % reach, ~np.uint64(0)))
            blocks = keys.reshape(-1, reach)
            ahead = np.minimum.accumulate(blocks, 1).ravel()
            behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
            chosen = (np.minimum(behind[starts], ahead[starts + reach - 1]) & low).astype(np.int64)
            # Strings that start one after another share an anchor; their stretch holds them all.
            first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
            anchor = chosen[first]
            owner = np.searchsorted(offsets, anchor, "right") - 1
            before = anchor - starts[first]
            after = starts[np.append(first[1:], len(starts)) - 1] + length - anchor
            stretch = textscan.mix(rolling(anchor - before, anchor + after) + (before * 65536 + after).astype(np.uint64))
            columns = [hashes[anchor].view(np.int64), stretch.view(np.int64), anchor - offsets[owner], before, after]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(owner)).cast(pa.int64()), *map(pa.array, columns)],
                ["doc_id", "anchor", "stretch", "at", "before", "after"],
            )

    return run


def suffix_array(data: np.ndarray, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """The ``wanted`` positions of ``data`` in the order of the ``depth`` bytes from each, with some others among them.

    Stage one sorts the suffixes smaller than their successors. Stage two goes
    through the buckets of first bytes in order: the position before each
    suffix, if its byte is larger, comes next in the bucket of that byte.
    """
    n = len(data)
    # A suffix is smaller than its successor if the first other byte after a run of equal ones is larger.
    change = np.flatnonzero(data[1:] != data[:-1])
    next_change = np.searchsorted(change, np.arange(n))
    known = next_change < len(change)
    smaller = np.zeros(n, bool)
    smaller[known] = (data[np.minimum(change + 1, n - 1)] > data[change])[next_change[known]]
    if wanted is None:
        wanted = np.ones(n, bool)
    else:  # a position is induced from those after it, up to the next that is sorted
        last = np.flatnonzero(wanted & ~np.append(wanted[1:], False))
        direct = np.append(np.flatnonzero(smaller), n - 1)
        more = np.zeros(n + 1, np.int64)
        np.add.at(more, last, 1)
        np.add.at(more, direct[np.searchsorted(direct, last)] + 1, -1)
        wanted = wanted | (np.cumsum(more[:-1]) > 0)
    order = np.flatnonzero(smaller & wanted)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    word = np.zeros(len(order), np.uint64)
    for k in range(8):
        word = (word << np.uint64(8)) | padded[order + k]
    by_word = np.argsort(word, kind="stable")
    order, word = order[by_word], word[by_word]
    text = data.tobytes()
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(order) else np.zeros(0, np.int64)
    size = np.diff(np.append(first, len(order)))
    for start, end in zip(first[size > 1].tolist(), (first + size)[size > 1].tolist()):
        order[start:end] = sorted(order[start:end].tolist(), key=lambda at: text[at + 8 : at + depth])
    skipped = smaller | ~wanted
    firsts = data[order]
    sorted_part = [order[a:b] for a, b in zip(np.searchsorted(firsts, np.arange(256)), np.searchsorted(firsts, np.arange(256), "right"))]
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    last = n - 1
    if not skipped[last]:
        induced[data[last]].append(np.array([last]))
    out = []
    for byte in range(256):
        scan = [*induced[byte]]
        while scan:
            now = np.concatenate(scan)
            out.append(now)
            scan = _induce(data, skipped, now, byte, induced)
        out.append(sorted_part[byte])
        _induce(data, skipped, sorted_part[byte], byte, induced)
    return np.concatenate(out)


def _induce(data: np.ndarray, skipped: np.ndarray, suffixes: np.ndarray, byte: int, induced: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Put the positions before ``suffixes`` into their buckets; those of the same bucket are returned."""
    before = suffixes[suffixes > 0] - 1
    before = before[~skipped[before]]
    if not len(before):
        return []
    first = data[before]
    before = before[np.argsort(first, kind="stable")]
    values, at = np.unique(data[before], return_index=True)
    parts = dict(zip(values.tolist(), np.split(before, at[1:])))
    for value, part in parts.items():
        if value > byte:
            induced[value].append(part)
    return [parts[byte]] if byte in parts else []


def _common_prefixes(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix but the first in order: whether it shares ``length`` bytes with the one before, by their hashes."""
    hashes = textscan.RollingHash(data)(order, order + length)
    return hashes[1:] == hashes[:-1]


def _runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Stretches covered by strings of ``length`` bytes from ascending starts."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length) + 1
    return [(int(part[0]), int(part[-1]) + length) for part in np.split(starts, cut)]


def _repeated(length: int):
    def run(unit: pd.DataFrame) -> pd.DataFrame:
        pieces = [np.frombuffer(x, np.uint8) for x in unit["bytes"]]
        sizes = np.array([len(x) + 1 for x in pieces])
        begins = np.concatenate([[0], np.cumsum(sizes)])
        data = np.full(begins[-1], GAP, np.uint8)
        owner = np.repeat(np.arange(len(pieces)), sizes)
        inside = np.arange(len(data)) - begins[owner]
        data[inside < sizes[owner] - 1] = np.concatenate(pieces)
        wanted = inside + length < sizes[owner]
        order = suffix_array(data, length, wanted)
        order = order[wanted[order]]
        shared = _common_prefixes(data, order, length)
        # A string repeats if it starts at two places of the corpus; stretches of one text may overlap.
        group = np.concatenate([[0], np.cumsum(~shared)])
        doc = unit["doc_id"].to_numpy()[owner[order]]
        place = (unit["at"] - unit["before"]).to_numpy()[owner[order]] + inside[order]
        differs = np.zeros(len(order), bool)
        differs[1:] = shared & ((doc[1:] != doc[:-1]) | (place[1:] != place[:-1]))
        twice = np.bincount(group, differs) > 0 if len(group) > 0 and len(order) else np.zeros(1, bool)
        found = np.sort(order[twice[group[: len(order)]]])
        rows = []
        for piece, starts in zip(*_split(owner[found], inside[found])):
            before = int(unit["before"].iat[piece])
            rows += [(unit["anchor"].iat[piece], unit["stretch"].iat[piece], a - before, b - before) for a, b in _runs(starts, length)]
        return pd.DataFrame(rows, columns=["anchor", "stretch", "from", "until"], dtype="int64")

    return run


def _split(owner: np.ndarray, values: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    owners, at = np.unique(owner, return_index=True)
    return owners.tolist(), np.split(values, at[1:]) if len(owners) else []


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes around each chosen anchor of each text."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            text = row.text.encode()
            part = pd.DataFrame(list(row.chosen), columns=["anchor", "stretch", "at", "before", "after", "unit"])
            part["doc_id"] = row.doc_id
            part["bytes"] = [text[at - before : at + after] for at, before, after in zip(part["at"], part["before"], part["after"])]
            yield part


def _unit(stretches: int, units: int) -> Column:
    """The suffix array that compares a stretch: -1 for anchors with too many, one of its own for large ones, else a shared one."""
    own = F.col("anchor").bitwiseOR(F.lit(2**62)).bitwiseAND(F.lit(2**63 - 1))
    shared = F.pmod(F.xxhash64("anchor"), F.lit(units))
    return F.when(F.col("kinds") > stretches, F.lit(-1).cast("long")).when(F.col("kinds") > STRETCHES // 8, own).otherwise(shared)


def _several(kinds: DataFrame) -> DataFrame:
    """The rows whose anchor has more than one different stretch, with their number in ``kinds``."""
    return kinds.join(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "anchor")


def _compare(windows: DataFrame, length: int, stretches: int) -> DataFrame:
    """(anchor, stretch, from, until): the repeats among stretches with equal anchors, counted from the anchor.

    Strings begin ``low`` to ``high`` bytes before their anchor. An anchor with
    more than ``stretches`` stretches is split: strings that begin in the nearer
    half of that range share more bytes after the anchor, those in the farther
    half more bytes before it. Each half is compared among stretches that agree
    on these bytes too. With one place left, all strings of a group are equal,
    so the splits end after as many steps as ``length`` has binary digits.
    """
    found = windows.where("unit >= 0").groupBy("unit").applyInPandas(_repeated(length), SPANS)
    hot = windows.where("unit < 0")
    if hot.isEmpty():
        return found
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.array(F.struct(F.col("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high")))
    part = hot.withColumn("half", F.explode(halves)).withColumns({
        "low": F.col("half.low"), "high": F.col("half.high"), "skipped": F.greatest(F.col("before") - F.col("half.high"), F.lit(0)),
        "before": F.least("before", "half.high"), "after": F.least("after", length - F.col("half.low")),
    }).where(F.col("before") + F.col("after") >= length)
    part = part.withColumn("bytes", F.substring("bytes", (F.col("skipped") + 1).cast("int"), (F.col("before") + F.col("after")).cast("int")))
    common = F.substring("bytes", (F.col("before") - F.col("low") + 1).cast("int"), F.col("low") + length - F.col("high"))
    part = stored(part.select(
        F.col("anchor").alias("whole_anchor"), F.col("stretch").alias("whole_stretch"),
        F.xxhash64("anchor", "low", "high", common).alias("anchor"), F.xxhash64("before", "after", "bytes").alias("stretch"),
        "doc_id", "at", "before", "after", "low", "high", "bytes",
    ))
    place, same = F.struct("doc_id", "at"), ["before", "after", "low", "high", "bytes"]
    kinds = stored(part.groupBy("anchor", "stretch").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), *(F.any_value(name).alias(name) for name in same)
    ))
    several = _several(kinds).select("anchor", "stretch", "first.*", *same, "kinds")
    several = stored(several.withColumn("unit", _unit(stretches, kinds.count() * 4 // STRETCHES + 1)))
    whole = kinds.where("first < last").select("anchor", "stretch", (-F.col("before")).alias("from"), F.col("after").alias("until"))
    spans = _compare(several, length, stretches).union(whole)
    return found.union(part.join(spans, ["anchor", "stretch"]).select(
        F.col("whole_anchor").alias("anchor"), F.col("whole_stretch").alias("stretch"), "from", "until"
    ))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
            data, kept, removed, until, n_spans = (text or "").encode(), hashlib.sha256(), 0, 0, 0
            merged: list[list[int]] = []
            for span in spans if spans is not None else []:
                if merged and span["from"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span["until"])
                else:
                    merged.append([span["from"], span["until"]])
            for start, end in merged:
                kept.update(data[until:start])
                removed, until, n_spans = removed + end - start, end, n_spans + 1
            kept.update(data[until:])
            rows.append((doc_id, len(data), removed, n_spans, kept.hexdigest(), merged))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])


def find_repeats(docs: DataFrame, length: int = LENGTH, stretches: int = STRETCHES) -> DataFrame:
    """(doc_id, from, until): parts of each text covered by strings of ``length`` bytes that start at another place too.

    Positions count UTF-8 bytes. Parts of one text may overlap. A text that is
    null or shorter than ``length`` has none. ``doc_id`` must be unique.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    names = ["anchor", "stretch", "at", "before", "after"]
    anchors = stored(texts.mapInArrow(_anchors(length), "doc_id long, anchor long, stretch long, at long, before long, after long"))
    kinds = anchors.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at", "before", "after")).alias("first"))
    kinds = stored(kinds)
    compared = stored(_several(kinds).select("anchor", "stretch", "first.*", "kinds"))
    compared = compared.withColumn("unit", _unit(stretches, compared.count() * 4 // STRETCHES + 1))
    chosen = compared.groupBy("doc_id").agg(F.collect_list(F.struct(*names, "unit")).alias("chosen"))
    layout = "anchor long, stretch long, at long, before long, after long, unit long, doc_id long, bytes binary"
    windows = stored(texts.join(chosen, "doc_id").mapInPandas(_stretches, layout))
    found = _compare(windows.withColumns({"low": F.lit(0), "high": F.lit(length - ANCHOR)}), length, stretches)
    # A whole stretch that occurs twice repeats from end to end.
    whole = kinds.where("n > 1").select("anchor", "stretch", (-F.col("first.before")).alias("from"), F.col("first.after").alias("until"))
    spans = stored(found.union(whole).groupBy("anchor", "stretch").agg(F.collect_set(F.struct("from", "until")).alias("spans")))
    return anchors.join(spans, ["anchor", "stretch"]).select("doc_id", "at", F.explode("spans").alias("span")).select(
        "doc_id", (F.col("at") + F.col("span.from")).alias("from"), (F.col("at") + F.col("span.until")).alias("until")
    )


def cut_repeats(docs: DataFrame, length: int = LENGTH, stretches: int = STRETCHES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans) for every document, repeats cut out.

    ``spans`` are the removed parts, in order and apart from one another. Every
    copy of a repeated string goes, also where copies overlap.
    """
    spans = find_repeats(docs, length, stretches).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("from", "until"))).alias("spans"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(spans, "doc_id", "left").mapInPandas(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<array<long>>"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without strings of 400 bytes that occur elsewhere."""
    return cut_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
