"""Spelling variants: words that differ by one edit, each led to its most usual form.

Two words that differ by one inserted, deleted or replaced letter share a
beginning and an end that together reach all but one letter of the longer one.
Padded matrices of code points are compared row by row for the length of both.
Only words that are equal outside one short part meet in such a comparison:
the edit lies in that part. As a part has two letters, few words can share the
rest, however large the vocabulary is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimvault.llm import textscan
from dimvault.llm.store import stored

#: Letters of a part, and parts of a longer word at most; the parts of words over 32 letters grow.
PART, PARTS = 2, 16
#: Words' places in groups that one task compares, and code points compared at once.
UNIT_PLACES, TILE_POINTS = 400_000, 1 << 22
#: Latin letters, with the accented ones.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")


def _count_words(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in textscan.slices(whole)):
            found = Counter()
            for text in batch["text"].to_pylist():
                found.update(LETTERS.findall((text or "").encode().lower().decode()))  # bytes: A-Z only
            long = [word for word in found if len(word) >= min_length]
            yield pa.RecordBatch.from_arrays([pa.array(long, pa.string()), pa.array([found[w] for w in long], pa.int64())], ["word", "n"])

    return run


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): runs of Latin letters of all texts, A-Z in lower case, that are long and frequent enough."""
    counted = docs.select("text").mapInArrow(_count_words(min_length), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _part_size(longer: int) -> int:
    return max(PART, -(-longer // PARTS))


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The groups in which a word can meet others, as the longer word of a pair and as the shorter one."""
    for batch in batches:
        row, longer, part, key = [], [], [], []
        for i, word in enumerate(batch["word"].to_pylist()):
            for size in (len(word), len(word) + 1):
                step = _part_size(size)
                for start in range(0, size, step):
                    end = min(start + step, size)
                    row.append(i)
                    longer.append(size)
                    part.append(start)
                    key.append(f"{size} {start} {word[:start]} {word[len(word) - size + end:] if end < size else ''}")
        places = batch.take(pa.array(row, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(key, pa.string()), pa.array(longer, pa.int32()), pa.array(part, pa.int32()), places["word"], places["n"]],
            ["key", "longer", "part", "word", "n"],
        )


def _shared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many code points each row of ``left`` has in common with that of ``right`` before they first differ."""
    differ = left != right
    return np.where(differ.any(axis=1), differ.argmax(axis=1), left.shape[1])


def _one_edit(points: np.ndarray, starts: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray,
              longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of words differ by one edit, and how many letters they share at the beginning."""
    at = np.arange(longer)

    def tile(words: np.ndarray, pad: int, from_end: bool) -> np.ndarray:
        place = (sizes[words, None] - 1 - at) if from_end else np.broadcast_to(at, (len(words), longer))
        there = (place >= 0) & (place < sizes[words, None])
        return np.where(there, points[np.where(there, starts[words, None] + place, 0)], pad)

    # Different fillings on either side never match.
    before = _shared(tile(a, -1, False), tile(b, -2, False))
    after = _shared(tile(a, -1, True), tile(b, -2, True))
    most = np.maximum(sizes[a], sizes[b])
    return (before < most) & (before + after >= most - 1) & (most == longer), before


def _near_words(unit: pa.Table) -> pa.Table:
    """For each word of a unit the number of its near words found here, and the most frequent one."""
    unit = unit.sort_by([("longer", "ascending"), ("key", "ascending"), ("word", "ascending")])
    words, n = unit["word"].combine_chunks(), unit["n"].to_numpy()
    letters = "".join(words.to_pylist())
    points = np.frombuffer(letters.encode("utf-32-le"), np.uint32).astype(np.int32)
    sizes = np.array([len(w) for w in words.to_pylist()], np.int64)
    starts = np.cumsum(sizes) - sizes
    longer, part = unit["longer"].to_numpy(), unit["part"].to_numpy()
    group = unit["key"].combine_chunks().dictionary_encode().indices.to_numpy()
    found_a, found_b = [], []
    active, shift = np.arange(len(words)), 0
    while len(active):
        # Each row is set beside the one ``shift`` rows further on, as long as that is in its group.
        shift += 1
        active = active[active + shift < len(words)]
        active = active[group[active] == group[active + shift]]
        for size in np.unique(longer[active]):
            same = active[longer[active] == size]
            step = max(1, TILE_POINTS // int(size))
            for cut in range(0, len(same), step):
                a = same[cut : cut + step]
                near, before = _one_edit(points, starts, sizes, a, a + shift, int(size))
                # A pair that meets in several groups counts in that of the first difference.
                near &= np.minimum(before, size - 1) // _part_size(int(size)) * _part_size(int(size)) == part[a]
                found_a.append(a[near])
                found_b.append(a[near] + shift)
    a, b = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (found_a + found_b, found_b + found_a))
    code = words.dictionary_encode()
    rank = np.empty(len(code.dictionary), np.int64)
    rank[np.array(sorted(range(len(rank)), key=code.dictionary.to_pylist().__getitem__), np.int64)] = np.arange(len(rank))
    mine, other = code.indices.to_numpy()[a], rank[code.indices.to_numpy()[b]]
    order = np.lexsort((other, -n[b], mine))
    mine, best = mine[order], b[order]
    first = np.flatnonzero(np.concatenate([[True], mine[1:] != mine[:-1]])) if len(mine) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(mine)))
    return pa.table({
        "word": code.dictionary.take(pa.array(mine[first])), "n_near": pa.array(counts, pa.int64()),
        "near": words.take(pa.array(best[first])), "near_n": pa.array(n[best[first]], pa.int64()),
    })


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each of the ``words`` (word, n).

    ``n_near`` counts the words that differ by exactly one inserted, deleted
    or replaced code point. ``form`` is the most frequent of them (ties: the
    first in code-point order) if it occurs at least ``times`` as often as the
    word, else null. ``root`` is where the forms lead in the end; a word
    without a form is its own. Words must be unique and not null; an empty
    table gives an empty result.
    """
    words = stored(words.select("word", "n"))
    places = words.mapInArrow(_places, "key string, longer int, part int, word string, n long")
    places = stored(places)
    units = max(1, -(-places.count() // UNIT_PLACES))
    near = places.groupBy(F.pmod(F.xxhash64("key"), F.lit(units)).alias("unit")).applyInArrow(
        lambda _, unit: _near_words(unit), "word string, n_near long, near string, near_n long"
    )
    first = Window.partitionBy("word").orderBy(F.desc("near_n"), "near")
    whole = Window.partitionBy("word")
    near = near.select("word", "near", "near_n", F.sum("n_near").over(whole).alias("n_near"), F.row_number().over(first).alias("place"))
    usual = F.col("near_n") >= times * F.col("n")
    variants = stored(
        words.join(near.where("place = 1"), "word", "left").select(
            "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("near_n")).alias("form_n"),
        )
    )
    # Each form is more frequent than its word, so the paths end; every round doubles the steps taken.
    roots = stored(variants.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            break
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
