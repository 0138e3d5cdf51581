"""Near-duplicate documents by MinHash with tensored banding.

Two texts are linked when their sets of word shingles overlap by a given
percentage. Candidates come from hash tables whose keys *pair* the values of
two small collections of MinHash groups: ``2 * GROUPS`` groups give
``GROUPS ** 2`` tables, so the hashes to compute grow with the square root of
the tables. All candidates are then confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimvault.llm import textscan
from dimvault.llm.graph import components
from dimvault.llm.store import stored

#: Independent collections, groups on each side of one, and hashes in a group.
#: A pair at a similarity of 0.8 shares no key with a probability below 2 in 10,000.
COLLECTIONS, GROUPS, HASHES = 3, 5, 3
#: Shingles that one task compares at once.
UNIT_SHINGLES = 600_000

_SEEDS = np.random.default_rng(7).integers(1, 2**32, (2, COLLECTIONS * 2 * GROUPS * HASHES)).astype(np.uint32)


def _sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text of a batch, ascending, and each set's bounds."""
    hashes, _, _, bounds = textscan.words(*textscan.text_bytes(batch["text"]))
    found, at = textscan.shingles(hashes, bounds, size)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = np.argsort(found, kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[new], owner[new]
    return found, np.searchsorted(owner, np.arange(len(at)))


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in textscan.slices(whole)):
            found, at = _sets(batch, size)
            n, full = np.diff(at), np.diff(at) > 0
            starts = at[:-1][full]
            prints = np.zeros((2, len(n)), np.uint64)
            groups = np.zeros((len(n), COLLECTIONS * 2 * GROUPS), np.uint64)
            if len(starts):
                prints[0, full] = np.add.reduceat(found, starts)
                prints[1, full] = np.bitwise_xor.reduceat(textscan.mix(found), starts)
                short = (found >> np.uint64(32)).astype(np.uint32)
                for k, (flip, factor) in enumerate(_SEEDS.T):
                    least = np.minimum.reduceat((short ^ flip) * (factor | np.uint32(1)), starts).astype(np.uint64)
                    groups[full, k // HASHES] = textscan.mix(groups[full, k // HASHES] + least + np.uint64(k))
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(n) + 1, dtype=np.int32) * groups.shape[1]), pa.array(groups.ravel().view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(n, pa.int64()), *(pa.array(p.view(np.int64)) for p in prints), lists],
                ["doc_id", "n_shingles", "set_sum", "set_xor", "groups"],
            )

    return run


def _shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in textscan.slices(whole)):
            found, at = _sets(batch, size)
            sets = pa.Array.from_buffers(
                pa.binary(), len(at) - 1, [None, pa.py_buffer((at * 8).astype(np.int32)), pa.py_buffer(found)]
            )
            yield pa.RecordBatch.from_arrays(
                [batch["unit"], batch["cluster"], batch["doc_id"], batch["asks"], sets],
                ["unit", "cluster", "doc_id", "asks", "shingles"],
            )

    return run


def _links(percent: int):
    """Within each cluster of a unit, compare the rows that ask with all rows; return links enough to join what they join."""

    def run(unit: pd.DataFrame) -> pd.DataFrame:
        unit = unit.sort_values(["doc_id", "asks"], ascending=[True, False]).drop_duplicates(["cluster", "doc_id"])
        ids, n_rows = unit["doc_id"].to_numpy(), len(unit)
        sets = [np.frombuffer(x, np.uint64) for x in unit["shingles"]]
        sizes = np.array([len(x) for x in sets])
        keys = np.concatenate(sets) ^ textscan.mix(np.repeat(unit["cluster"].to_numpy().astype(np.uint64), sizes))
        owner = np.repeat(np.arange(n_rows), sizes)
        order = np.argsort(keys, kind="stable")
        keys, posting = keys[order], owner[order]
        first = np.searchsorted(keys, keys, "left")
        length = np.searchsorted(keys, keys, "right") - first
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        at = np.concatenate([[0], np.cumsum(sizes)])
        label, found = np.arange(n_rows), []
        for row in np.flatnonzero(unit["asks"].to_numpy()):
            mine = place[at[row] : at[row + 1]]
            mine = mine[length[mine] > 1]
            runs = length[mine]
            into = np.repeat(first[mine] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
            shared = np.bincount(posting[into], minlength=n_rows)
            linked = np.flatnonzero((shared > 0) & (100 * shared >= percent * (sizes[row] + sizes - shared)))
            labels, one_of = np.unique(label[linked], return_index=True)
            other = labels != label[row]
            if other.any():
                found += [(ids[row], ids[x]) for x in linked[one_of[other]]]
                label[np.isin(label, labels)] = label[row]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def _confirmed(docs: DataFrame, members: DataFrame, size: int, percent: int, unit_shingles: int) -> DataFrame:
    """Links (a, b) between the members of each cluster that ask and all its other members.

    ``members`` holds (cluster, doc_id, n_shingles, asks). Small clusters are
    compared whole, several to a task. A large one is cut into blocks, and
    every block with asking members is compared with every block.
    """
    sizes = members.groupBy("cluster").agg(F.sum("n_shingles").alias("total"))
    members = members.join(sizes, "cluster").withColumn("blocks", F.ceil(F.col("total") * 2 / unit_shingles))
    members = members.withColumn("blocks", F.when(F.col("total") <= unit_shingles, 1).otherwise(F.col("blocks")))
    members = stored(members.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")))
    bins = (members.where("blocks = 1").agg(F.sum("n_shingles")).first()[0] or 0) // unit_shingles + 1
    of_block = F.xxhash64("cluster", "ask", "block").bitwiseOR(F.lit(-(2**63)))
    unit = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(of_block).alias("unit")
    asking = members.where("asks").withColumn("ask", F.col("block")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1))
    )
    asked = members.join(members.where("asks").select("cluster", F.col("block").alias("ask")).distinct(), "cluster")
    units = asking.select(unit, "cluster", "doc_id", F.lit(True).alias("asks")).union(
        asked.select(unit, "cluster", "doc_id", F.lit(False))
    )
    return stored(
        docs.select("doc_id", "text").join(units.hint("merge"), "doc_id")
        .mapInArrow(_shingle_sets(size), "unit long, cluster long, doc_id long, asks boolean, shingles binary")
        .groupBy("unit").applyInPandas(_links(percent), "a long, b long")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, unit_shingles: int = UNIT_SHINGLES
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): each document's group of linked near-duplicates.

    Words are runs of anything but ASCII spaces, with A-Z in lower case. A text
    with fewer words than a shingle counts as one shingle of all its words.
    ``component_id`` is the least doc_id that a document reaches over links,
    and ``kept`` marks the one document of each group that has it. Documents
    without words, or with a null text, are linked with nothing and kept.
    ``doc_id`` must be unique and not null; further columns are ignored.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(
        _signatures(shingle_words), "doc_id long, n_shingles long, set_sum long, set_xor long, groups array<long>"
    ))
    same = ["n_shingles", "set_sum", "set_xor"]
    classes = stored(
        signed.where("n_shingles > 0").groupBy(*same)
        .agg(F.min("doc_id").alias("first_id"), F.first("groups").alias("groups"))
    )
    at = lambda c, side, k: F.col("groups")[(c * 2 + side) * GROUPS + k]
    keys = classes.select("first_id", F.explode(F.array(*(
        F.xxhash64(F.lit((c * GROUPS + i) * GROUPS + j), at(c, 0, i), at(c, 1, j))
        for c in range(COLLECTIONS) for i in range(GROUPS) for j in range(GROUPS)
    ))).alias("key"))
    tables = keys.groupBy("key").agg(F.min("first_id").alias("least"), F.max("first_id").alias("last")).where("least < last")
    met = stored(keys.join(tables.hint("merge"), "key").select("key", F.col("first_id").alias("doc_id"), "least"))
    sizes = classes.select(F.col("first_id").alias("doc_id"), "n_shingles")
    # First the least document of each key is compared with the others: that joins most groups of copies.
    pairs = met.where("doc_id <> least").select(F.col("least").alias("cluster"), "doc_id", F.lit(False).alias("asks")).distinct()
    hubs = pairs.select("cluster", F.col("cluster").alias("doc_id"), F.lit(True).alias("asks")).distinct()
    compare = lambda members: _confirmed(docs, members.join(sizes, "doc_id"), shingle_words, percent, unit_shingles)
    links = compare(pairs.union(hubs))
    # Where a key's documents are not yet in one group, those outside its largest group are compared with all of them.
    # Keys with the same documents count once; two documents have been compared already.
    joined = stored(
        met.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    )
    open_keys = (
        joined.groupBy("key", "component").agg(F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("docs"))
        .groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("n"), F.count("*").alias("parts"), F.sum("docs").alias("docs"))
        .where("parts > 1 and n > 2").groupBy("docs", "n").agg(F.min(F.struct("key", "top.component")).alias("one")).select("one.*")
    )
    rest = joined.join(open_keys.withColumnRenamed("component", "largest"), "key").select(
        F.col("key").alias("cluster"), "doc_id", (F.col("component") != F.col("largest")).alias("asks")
    )
    groups = components(links.union(compare(rest)))
    named = classes.join(groups, classes["first_id"] == groups["node"], "left").select(
        *same, F.coalesce("component", "first_id").alias("component_id")
    )
    return signed.join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=2)
