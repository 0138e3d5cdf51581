"""Nearest neighbours and hard negatives against a look at every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimvault.llm import hard_negatives
from dimvault.llm.hard_negatives import mine_hard_negatives
from dimvault.llm.nearest import graph_index, nearest_neighbours

SCHEMA = "key long, vec array<float>, label int, id long, rank int, shard string, summary string"


def clustered_rows(n: int, dims: int = 16) -> list[tuple]:
    """Made-up vectors around a few centres, with copies, odd values and columns named as the operators' own."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, dims))
    labels = draw.integers(0, 6, n)
    vectors = (centres[labels] + draw.normal(size=(n, dims)) * 0.6).astype(np.float32)
    vectors[n // 2 : n // 2 + n // 5] = vectors[3]
    rows = [(i, [float(x) for x in v], int(c), 1, 2, "s", None) for i, (v, c) in enumerate(zip(vectors, labels))]
    rows[10] = (10, None, 1, 1, 2, "s", None)
    rows[20] = (20, [float("nan")] * dims, 1, 1, 2, "s", None)
    rows[30] = (30, [float("inf")] * dims, 1, 1, 2, "s", None)
    rows[40] = (40, [None] * dims, 1, 1, 2, "s", None)
    rows[50] = (50, [0.0] * dims, 1, 1, 2, "s", None)
    rows[60] = (60, rows[60][1], None, 1, 2, "s", None)
    return rows + rows[:5]


def usable(rows):
    fit = {r[0]: r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all()}
    return [fit[k] for k in sorted(fit)]


def test_neighbours_against_all_distances(spark):
    rows = clustered_rows(1500)
    table = spark.createDataFrame(rows, SCHEMA)
    index = graph_index(table, "key", "vec", 5, shard_values=400 * 16)
    assert index.select("shard").distinct().count() > 2
    found = nearest_neighbours(index, table.where("key % 10 = 0"), "key", "vec", 5).collect()
    fit = [r for r in usable(rows) if any(r[1])]
    keys, points = np.array([r[0] for r in fit]), np.array([r[1] for r in fit])
    best, far = {}, {}
    for key, point in zip(keys, points):
        if key % 10 == 0:
            away = np.sqrt(((points - point) ** 2).sum(axis=1))
            order = [i for i in np.lexsort((keys, away)) if keys[i] != key][:5]
            best[key], far[key] = [keys[i] for i in order], dict(zip(keys, away))
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        assert r["distance"] == pytest.approx(far[r["query_id"]][r["id"]])
        got.setdefault(r["query_id"], []).append(r["id"])
    assert got.keys() == best.keys() and all(len(x) == 5 for x in got.values())
    assert np.mean([len(set(got[k]) & set(best[k])) / 5 for k in best]) >= 0.9
    in_group = [k for k in best if far[k][751] == 0]
    assert in_group and all(got[k] == best[k] for k in in_group)  # copies: the smallest ids, in order


def test_neighbours_of_few_or_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0, 2.0])], "key long, vec array<double>")
    found = nearest_neighbours(graph_index(few, "key", "vec", 3), few, "key", "vec", 3)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, pytest.approx(6**0.5)), (1, 1, 0, pytest.approx(6**0.5))]
    none = few.limit(0)
    assert nearest_neighbours(graph_index(none, "key", "vec", 3), few, "key", "vec", 3).collect() == []


def test_hard_negatives_against_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "BLOCK_REQUESTS", 70)
    rows = clustered_rows(900)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), "key", "vec", "label", F.col("key") % 20 == 0, 4, 3, (70, 100))
    fit = [r for r in usable(rows) if r[2] is not None]
    keys, labels = np.array([r[0] for r in fit]), np.array([r[2] for r in fit])
    values = np.floor(np.array([r[1] for r in fit]) * 256).astype(np.int64)
    want = []
    for key, label, value in zip(keys, labels, values):
        if key % 20:
            continue
        score = values @ value
        order = [i for i in np.lexsort((keys, -score)) if keys[i] != key]
        for p in [i for i in order if labels[i] == label][:4]:
            near = [i for i in order if labels[i] != label and 70 * score[p] <= 100 * score[i] <= 100 * score[p]]
            want += [(key, keys[p], k, keys[i], score[p], score[i]) for k, i in enumerate(near[:3], 1)]
    assert len(want) > 50 and sorted(map(tuple, got.collect())) == sorted(want)


def test_hard_negatives_of_an_empty_table_and_of_one_label(spark):
    rows = spark.createDataFrame([(0, [1.0], 1), (1, [2.0], 1)], "key long, vec array<double>, label int")
    every = F.lit(True)
    assert mine_hard_negatives(rows, "key", "vec", "label", every).collect() == []
    assert mine_hard_negatives(rows.limit(0), "key", "vec", "label", every).collect() == []
