"""Documents that hold benchmark questions, also with other numbers, names or units.

Texts are canonicalised into templates: numbers, names and units become typed
placeholders, one for several names or numbers in a row. Windows of template
words are hash-joined between benchmark and documents, and matches in the same
order on nearby lines of positions are added up. The values behind the
placeholders must then correspond: wherever the question repeats a value, the
document must repeat one too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimvault.llm import textscan
from dimvault.llm.store import stored

WINDOW = 8
#: Words of a window that must be literal, so that lists of numbers are no match.
LITERAL = 4
#: Share of a question's windows that a document must hold.
SHARE = 0.4
#: Words by which a document's positions may shift between two matches, against the question's.
SHIFT = 16
#: Bits of the filter that documents' windows pass before the join; its size doesn't depend on the data.
FILTER_BITS = 1 << 22

UNITS = (
    "mm cm m km kg g mg lb lbs oz l ml s sec second seconds min minute minutes h hr hour hours day days week weeks month "
    "months year years inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers gram grams "
    "kilogram kilograms pound pounds ounce ounces liter liters litre litres dollar dollars euro euros cent cents percent"
).split()

#: Words that are no names at the beginning of a sentence, besides those that the benchmark has in lower case.
ORDINARY = (
    "a an the this that these those there here it its he she they we you i his her their our your my if when while after before "
    "then now how what which who whom whose where why is are was were do does did has have had can could will would should may "
    "in on at of for from to by with without and or but so because since each every all both some one two three no not "
    "find calculate compute determine explain describe give name list write choose select suppose assume let show prove solve"
).split()

_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (11, 12, 13))
_SENTENCE_END = np.isin(np.arange(256), list(b".!?:"))
_EDGE = np.isin(np.arange(256), list(b".,;:!?()[]{}\"'"))
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))


def _hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return np.unique(textscan.words(data, np.array([0, len(data)]))[0])


class _Words:
    """All words of some texts without the punctuation around them, and what can be told from their letters."""

    def __init__(self, texts: pa.Array):
        data, offsets = textscan.text_bytes(texts)
        _, first, last, self.bounds = textscan.words(data, offsets)
        self.begins_sentence = np.ones(len(first), bool)
        self.begins_sentence[1:] = _SENTENCE_END[data[last[:-1] - 1]]
        self.begins_text = np.zeros(len(first) + 1, bool)
        self.begins_text[self.bounds] = True
        self.begins_text = self.begins_text[:-1]
        self.begins_sentence |= self.begins_text
        start, end = first, last
        for _ in range(3):
            start = start + (_EDGE[data[start]] & (start < end - 1))
            end = end - (_EDGE[data[end - 1]] & (start < end - 1))
        self.follows_directly = np.zeros(len(first), bool)
        self.follows_directly[1:] = (start == first)[1:] & (end == last)[:-1] & ~self.begins_text[1:]
        self.values = textscan.RollingHash(textscan.LOWER[data])(start, end)
        digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
        self.number = digits[end] > digits[start]
        head, second = (data[start], data[np.minimum(start + 1, len(data) - 1)]) if len(start) else (data[:0], data[:0])
        self.capital = ((head >= 65) & (head <= 90)) | ((head == 0xC3) & (second >= 0x80) & (second <= 0x9E))


def _lower_case(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in textscan.slices(whole)):
        words = _Words(batch["text"])
        found = np.unique(words.values[~words.capital & ~words.number])
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["word"])


def _templates(texts: pa.Array, ordinary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template words of all texts, whether each is a placeholder, the values' hashes, and each text's bounds.

    A capitalised word is a name, but at the beginning of a sentence only if it isn't an ``ordinary`` one.
    """
    words = _Words(texts)
    out, values = words.values.copy(), words.values
    if not len(out):
        return out, np.zeros(0, bool), values, words.bounds
    name, unit = words.capital.copy(), np.isin(values, _hashes(UNITS))
    unsure = np.flatnonzero(words.capital & words.begins_sentence)
    name[unsure] = ~np.isin(values[unsure], ordinary)
    out[name], out[unit], out[words.number] = _NAME, _UNIT, _NUMBER
    slot = name | unit | words.number
    # Names, or numbers, with nothing but spaces between them are one value.
    further = words.follows_directly & slot & (out != _UNIT)
    further[1:] &= out[1:] == out[:-1]
    head = np.flatnonzero(~further)
    size = np.diff(np.append(head, len(out)))
    place = (np.arange(len(out)) - np.repeat(head, size)).astype(np.uint64)
    values = np.where(size > 1, np.add.reduceat(textscan.mix(values + place), head), values[head])
    return out[head], slot[head], values, np.searchsorted(head, words.bounds)


def _windows(ordinary: np.ndarray, wanted: list[tuple[int, bool]] | None = None, passing: np.ndarray | None = None):
    """Rows for the windows of texts: of benchmark items, or of documents, those ``wanted`` whose hash passes the filter.

    Windows have ``size`` words. Those with too few literal words are ``exact``: their hash is that of the values.
    An item shorter than ``WINDOW`` is one window, and an item has exact windows only if it has no others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in textscan.slices(whole)):
            template, slot, values, bounds = _templates(batch["text"], ordinary)
            slots, n_words = np.concatenate([[0], np.cumsum(slot)]), np.diff(bounds)
            held = values[slot].view(np.int64)
            for size, exact in wanted or [(size, exact) for size in range(1, WINDOW + 1) for exact in (False, True)]:
                hashes, at = textscan.shingles(values if exact else template, bounds, size)
                owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
                position = np.arange(len(hashes)) - at[owner]
                word = bounds[owner] + position
                until = np.minimum(word + size, len(template))
                literal = size - (slots[until] - slots[word]) >= min(LITERAL, size)
                chosen = (n_words[owner] >= size) & (literal != exact)
                if passing is not None:
                    chosen &= passing[(hashes % np.uint64(FILTER_BITS)).astype(np.int64)]
                else:
                    chosen &= (n_words[owner] == size) | (size == WINDOW)
                    if exact:
                        chosen &= np.bincount(owner[literal], minlength=len(n_words))[owner] == 0
                chosen = np.flatnonzero(chosen)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].take(pa.array(owner[chosen])).cast(pa.int64()), pa.array(position[chosen], pa.int64()),
                        pa.array(hashes[chosen].view(np.int64)), pa.array(np.full(len(chosen), size), pa.int64()),
                        pa.array(np.full(len(chosen), exact)),
                        pa.array([held[slots[word[k]] : slots[until[k]]].tolist() for k in chosen], pa.list_(pa.int64())),
                    ],
                    ["id", "position", "window", "size", "exact", "values"],
                )

    return run


_SCHEMA = "id long, position long, window long, size long, exact boolean, values array<long>"


def _held(matches: list[dict], least: float) -> int:
    """The most item windows that a document holds in order with corresponding values, if ``least`` or more; else 0.

    Matches are chained over lines (differences of position) at most ``SHIFT`` apart; each change of line costs one window.
    """
    matches = sorted(matches, key=lambda m: (m["position"], m["item_position"]))
    lines: dict[int, list[int]] = {}
    score, before, first, ends = [], [], [], {}
    for k, match in enumerate(matches):
        line = match["position"] - match["item_position"]
        best = (1, 0, None)
        for other in range(line - SHIFT, line + SHIFT + 1):
            j = lines[other][-1] if other in lines else None
            if j is not None and matches[j]["position"] < match["position"] and matches[j]["item_position"] < match["item_position"]:
                best = max(best, (score[j] + (other == line), -abs(other - line), j), key=lambda option: option[:2])
        score.append(best[0])
        before.append(best[2])
        first.append(k if best[2] is None else first[best[2]])
        if score[k] >= score[ends.get(first[k], first[k])]:
            ends[first[k]] = k
        lines.setdefault(line, []).append(k)
    chains = [(len(line), line) for line in lines.values()]
    for end in ends.values():
        chain, k = [], end
        while k is not None:
            chain.append(k)
            k = before[k]
        chains.append((score[end], chain))
    for held, chain in sorted(chains, reverse=True):
        if held < least:
            break
        pairs = {pair for k in chain for pair in zip(matches[k]["item_values"], matches[k]["values"])}
        if len(pairs) == len({value for value, _ in pairs}):
            return held
    return 0


def _shares(share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_windows = batch["item_windows"].to_numpy()
            held = np.array([_held(m.as_py(), share * n) for m, n in zip(batch["matches"], n_windows)], float)
            found = pa.array(np.flatnonzero(held))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(found), batch["item_id"].take(found), pa.array(held / n_windows).take(found)], ["doc_id", "item_id", "share"]
            )

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """(doc_id, item_id, share, item_ids): the documents that hold a benchmark item, and how much of it.

    Benchmark items with the same template are reported together: ``item_ids``
    has all of them, ``item_id`` the least. An item of a few words is held by every document that has
    them in a row. Null or empty texts, on either side, match nothing.
    ``doc_id`` and ``item_id`` must be unique; further columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text")
    known = items.select("text").mapInArrow(_lower_case, "word long").distinct().collect()  # the benchmark's vocabulary
    ordinary = np.union1d(_hashes(ORDINARY), np.array([row[0] for row in known], np.int64).view(np.uint64))
    items = items.mapInArrow(_windows(ordinary), _SCHEMA)
    # One item stands for all of the same template and the same repetitions among its values.
    places = F.transform("values", lambda v: F.array_position("values", v))
    same = items.groupBy("id").agg(F.sum(F.xxhash64("position", "window", places).cast("decimal(38,0)")).alias("template"), F.count("*").alias("n"))
    same = stored(same.groupBy("template", "n").agg(F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("item_ids")))
    items = stored(items.join(same.select("id", F.col("n").alias("item_windows")), "id").select(
        F.col("id").alias("item_id"), F.col("position").alias("item_position"), "window", "item_windows",
        F.col("values").alias("item_values"), "size", "exact",
    ))
    bit = F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1))
    passing = np.zeros(FILTER_BITS, bool)
    words = items.withColumn("bit", bit).select(F.expr("bit div 64").alias("word"), F.expr("shiftleft(1L, int(bit % 64))").alias("bits"))
    for word, bits in words.groupBy("word").agg(F.bit_or("bits")).collect():  # FILTER_BITS / 64 rows at most
        passing[64 * word : 64 * word + 64] = np.unpackbits(np.array([bits], "<i8").view(np.uint8), bitorder="little").astype(bool)
    wanted = [tuple(row) for row in items.select("size", "exact").distinct().collect()] or [(WINDOW, False)]  # two for each size at most
    found = docs.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(_windows(ordinary, wanted, passing), _SCHEMA)
    matches = found.drop("size", "exact").join(items.drop("size", "exact"), "window").groupBy(F.col("id").alias("doc_id"), "item_id").agg(
        F.first("item_windows").alias("item_windows"), F.collect_list(F.struct("position", "item_position", "item_values", "values")).alias("matches")
    )
    enough = F.size(F.array_distinct("matches.item_position")) >= F.lit(share) * F.col("item_windows")
    held = matches.where(enough).mapInArrow(_shares(share), "doc_id long, item_id long, share double")
    return held.join(same.select(F.col("id").alias("item_id"), "item_ids"), "item_id").select("doc_id", "item_id", "share", "item_ids")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
