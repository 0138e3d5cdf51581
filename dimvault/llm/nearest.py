"""Approximate nearest neighbours by sharded, robustly pruned graphs.

The vectors are dealt into shards of bounded size. Each shard gets a directed
graph: a greedy search from a few entry nodes proposes the neighbours of every
new node, and pruning keeps a proposed edge only if no kept neighbour lies
clearly nearer to its end, so that edges lead in different directions. A beam
search then walks each shard's graph for each query, and the best finds of all
shards are merged. Distances in the result are computed from the original
vectors in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimvault.llm.store import stored
from dimvault.llm.vectors import comparable, matrix

#: Values (rows times dimensions) in a shard, and queries that a task searches for at once.
SHARD_VALUES, QUERY_ROWS = 1 << 19, 8192
#: Edges kept of each node, nodes held by a search while building, and how much nearer a kept neighbour must be.
EDGES, BUILD_BEAM, RELAXED = 32, 48, 1.2
#: Nodes that each search starts from, nodes joined to the graph at once, and queries walked at once.
ENTRIES, BATCH, WALK = 32, 1024, 512
#: Distances between proposed ends held at once while pruning.
PRUNE_PAIRS = 1 << 22
NODE = "shard long, node int, ids array<long>, vector array<double>, edges array<int>"
FOUND = "query_id long, id long, distance double"


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between each row of ``x`` (n, d) and its own rows of ``y`` (n, m, d)."""
    apart = (y @ x[:, :, None])[:, :, 0]
    return np.maximum(np.einsum("nmd,nmd->nm", y, y) - 2 * apart + np.einsum("nd,nd->n", x, x)[:, None], 0)


def _beam(points: np.ndarray, edges: np.ndarray, entries: np.ndarray, asked: np.ndarray, width: int) -> np.ndarray:
    """For each asked vector the ``width`` nearest nodes that a greedy walk meets, nearest first (-1: none)."""
    met = np.zeros((len(asked), len(points)), bool)
    met[:, entries] = True
    nodes = np.full((len(asked), max(width, len(entries))), -1)
    far = np.full(nodes.shape, np.inf, np.float32)
    nodes[:, : len(entries)] = entries
    far[:, : len(entries)] = _squares(asked, np.broadcast_to(points[entries], (len(asked), *points[entries].shape)))
    order = np.argsort(far, axis=1, kind="stable")[:, :width]
    nodes, far = np.take_along_axis(nodes, order, 1), np.take_along_axis(far, order, 1)
    done = nodes < 0
    while len(rows := np.flatnonzero(~done.all(axis=1))):
        at = np.argmin(done[rows], axis=1)
        done[rows, at] = True
        near = edges[nodes[rows, at]]
        fresh = (near >= 0) & ~met[rows[:, None], near]
        some = fresh.any(axis=1)
        rows, near, fresh = rows[some], near[some], fresh[some]
        owner, column = np.nonzero(fresh)
        met[rows[owner], near[owner, column]] = True
        new = np.full(near.shape, np.inf, np.float32)
        gap = points[near[owner, column]] - asked[rows[owner]]
        new[owner, column] = np.einsum("nd,nd->n", gap, gap)
        far_all = np.concatenate([far[rows], new], axis=1)
        order = np.argsort(far_all, axis=1, kind="stable")[:, :width]
        far[rows] = np.take_along_axis(far_all, order, 1)
        nodes[rows] = np.take_along_axis(np.concatenate([nodes[rows], np.where(fresh, near, -1)], axis=1), order, 1)
        done[rows] = np.take_along_axis(np.concatenate([done[rows], ~fresh], axis=1), order, 1)
    return nodes


def _prune(points: np.ndarray, owners: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """The edges to keep of each owner among its proposed ones (-1: none)."""
    kept = np.full((len(owners), EDGES), -1)
    step = max(1, PRUNE_PAIRS // proposed.shape[1] ** 2)
    for part in range(0, len(owners), step):
        mine, ends = owners[part : part + step], proposed[part : part + step]
        there = points[ends]
        far = np.where((ends < 0) | (ends == mine[:, None]), np.inf, _squares(points[mine], there))
        order = np.argsort(far, axis=1, kind="stable")
        ends, far = np.take_along_axis(ends, order, 1), np.take_along_axis(far, order, 1)
        there = np.take_along_axis(there, order[:, :, None], 1)
        size = np.einsum("nmd,nmd->nm", there, there)
        between = size[:, :, None] + size[:, None, :] - 2 * there @ there.transpose(0, 2, 1)
        open_ = np.isfinite(far)
        for k in range(EDGES):
            rows = np.flatnonzero(open_.any(axis=1))
            if not len(rows):
                break
            pick = np.argmax(open_[rows], axis=1)
            kept[part + rows, k] = ends[rows, pick]
            open_[rows] &= RELAXED**2 * between[rows, pick] > far[rows]
            open_[rows, pick] = False
    return kept


def _graph(points: np.ndarray) -> np.ndarray:
    """Edges of every node (-1: none). The rows of ``points`` must differ and be in random order."""
    n = len(points)
    edges = np.full((n, 2 * EDGES), -1)
    first = min(n, 4 * EDGES)
    everyone = np.broadcast_to(np.arange(first), (first, first))
    edges[:first, :EDGES] = _prune(points, np.arange(first), everyone)
    ready = first
    while ready < n:
        new = np.arange(ready, min(n, ready + min(ready, BATCH)))
        entries = np.arange(min(ready, ENTRIES))
        proposed = np.concatenate(
            [_beam(points[:ready], edges[:ready], entries, points[new[i : i + WALK]], BUILD_BEAM) for i in range(0, len(new), WALK)]
        )
        edges[new, :EDGES] = _prune(points, new, proposed)
        # Every edge is offered to its end as well; a full node is pruned anew.
        row, column = np.nonzero(edges[new, :EDGES] >= 0)
        start, end = new[row], edges[new[row], column]
        order = np.argsort(end, kind="stable")
        start, end = start[order], end[order]
        place = np.arange(len(end)) - np.searchsorted(end, end)
        ends, used = np.unique(end), (edges >= 0).sum(axis=1)
        offered = np.full((len(ends), place.max(initial=0) + 1), -1)
        offered[np.searchsorted(ends, end), place] = start
        full = used[ends] + (offered >= 0).sum(axis=1) > 2 * EDGES
        fits = ~full[np.searchsorted(ends, end)]
        edges[end[fits], used[end[fits]] + place[fits]] = start[fits]
        full = np.flatnonzero(full)
        kept = _prune(points, ends[full], np.concatenate([edges[ends[full]], offered[full]], axis=1))
        edges[ends[full]] = -1
        edges[ends[full], :EDGES] = kept
        ready = new[-1] + 1
    wide = np.flatnonzero((edges >= 0).sum(axis=1) > EDGES)
    edges[wide, :EDGES] = _prune(points, wide, edges[wide])
    return edges[:, :EDGES]


def _build(shard: pa.Table) -> pa.Table:
    vectors = matrix(shard["vector"])
    order = np.random.default_rng(len(vectors)).permutation(len(vectors))
    edges = _graph(vectors[order].astype(np.float32))
    some = edges >= 0
    lists = lambda values, sizes: pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)
    shard = shard.take(pa.array(order))
    return pa.table({
        "shard": shard["shard"], "node": pa.array(np.arange(len(order)), pa.int32()), "ids": shard["ids"],
        "vector": shard["vector"], "edges": lists(pa.array(edges[some], pa.int32()), some.sum(axis=1)),
    })


def _search(count: int, width: int):
    def run(nodes: pa.Table, asked: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node")
        vectors, queries = matrix(nodes["vector"]), matrix(asked["vector"])
        dims = max(vectors.shape[1], queries.shape[1])
        vectors, queries = (np.pad(x, ((0, 0), (0, dims - x.shape[1]))) for x in (vectors, queries))
        ids, query_ids = nodes["ids"].combine_chunks(), asked["query_id"].to_numpy()
        at, ids = ids.offsets.to_numpy() - ids.offsets[0].as_py(), ids.flatten().to_numpy()
        edges = np.full((len(vectors), EDGES), -1)
        lists = nodes["edges"].combine_chunks()
        edges[np.arange(EDGES) < np.diff(lists.offsets.to_numpy())[:, None]] = lists.flatten().to_numpy()
        points, found = vectors.astype(np.float32), []
        entries = np.arange(min(len(points), ENTRIES))
        for part in range(0, len(queries), WALK):
            own, mine = query_ids[part : part + WALK], queries[part : part + WALK]
            near = _beam(points, edges, entries, mine.astype(np.float32), width)
            row, column = np.nonzero(near >= 0)
            node = near[row, column]
            far = np.sqrt(((vectors[node] - mine[row]) ** 2).sum(axis=1))
            copies = at[node + 1] - at[node]
            row, far = np.repeat(row, copies), np.repeat(far, copies)
            one = ids[np.repeat(at[node] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())]
            other = one != own[row]
            row, far, one = row[other], far[other], one[other]
            order = np.lexsort((one, far, row))
            row, far, one = row[order], far[order], one[order]
            top = np.arange(len(row)) - np.searchsorted(row, row) < count
            found.append(pa.table({"query_id": own[row[top]], "id": one[top], "distance": far[top]}))
        return pa.concat_tables(found) if found else pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "distance": pa.array([], pa.float64())})

    return run


def graph_index(rows: DataFrame, id_column: str, vector: str, count: int, shard_values: int = SHARD_VALUES) -> DataFrame:
    """Graph nodes (shard, node, ids, vector, edges) of all usable vectors, stored in the shared folder.

    Equal vectors form one node. It names the ``count + 1`` smallest of their
    ids: no list of the ``count`` nearest neighbours can hold more of them.
    """
    equal = Window.partitionBy("vector").orderBy("id")
    nodes = (
        rows.where(comparable(vector) & F.exists(vector, lambda x: x != 0) & F.col(id_column).isNotNull())
        .select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        .withColumn("place", F.dense_rank().over(equal)).where(F.col("place") <= count + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    )
    nodes = stored(nodes)
    total, dims = nodes.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    shards = max(1, -(-total * (dims or 1) // shard_values))
    dealt = nodes.select(F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).alias("shard"), "ids", "vector")
    return stored(dealt.groupBy("shard").applyInArrow(_build, NODE))


def nearest_neighbours(index: DataFrame, queries: DataFrame, id_column: str, vector: str, count: int, width: int = 128) -> DataFrame:
    """(query_id, rank, id, distance): the ``count`` nearest rows of an index found for each query.

    ``rank`` begins at 1; equal distances are ranked by id. A query's own id is
    no neighbour of it. ``width`` nodes are held by the search in each shard:
    more of them find more of the true neighbours. Vectors that are null, empty
    or zero, or hold a null or non-finite value, take no part on either side;
    a vector shorter than others is filled up with zeros; repeated rows count
    once. An empty table gives an empty result.
    """
    asked = queries.where(comparable(vector) & F.exists(vector, lambda x: x != 0) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("query_id"), F.col(vector).cast("array<double>").alias("vector")
    ).distinct()
    asked = stored(asked)
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    of_shard = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"))
    )
    of_block = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    found = of_block.groupBy("shard", "block").cogroup(of_shard.groupBy("shard", "block")).applyInArrow(
        _search(count, max(width, 2 * count)), FOUND
    )
    best = Window.partitionBy("query_id").orderBy("distance", "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select(
        "query_id", "rank", "id", "distance"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by Euclidean distance."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    index = graph_index(rows, "vec_id", "embedding", 10)
    found = nearest_neighbours(index, rows.where("vec_id % 100 = 0"), "vec_id", "embedding", 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
