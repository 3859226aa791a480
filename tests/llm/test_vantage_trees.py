"""Nearest vectors by vantage-point trees against brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelstar.llm import vantage_trees
from parcelstar.llm.vantage_trees import VantageTree, distances, nearest_by_cosine, unit


def brute_force(vectors: list[tuple[int, np.ndarray]], queries: list[int], k: int) -> dict[int, list[int]]:
    ids = np.array([i for i, _ in vectors])
    x = unit(np.array([v for _, v in vectors], float))
    found = {}
    for q in queries:
        cosine = np.round(x @ x[ids == q][0], 12)
        order = [i for i in np.lexsort((ids, -cosine)) if ids[i] != q]
        found[q] = ids[order[:k]].tolist()
    return found


def clustered(rng, n: int, width: int) -> np.ndarray:
    return rng.normal(size=(20, width))[rng.integers(0, 20, n)] + rng.normal(size=(n, width)) * 0.2


def test_bounds_hold():
    rng = np.random.default_rng(5)
    x = unit(np.vstack([clustered(rng, 700, 9), np.ones((90, 9))]))
    tree = VantageTree.over(x, 40)
    home, bounds = tree.home(x), tree.bounds(x)
    assert len(tree.leaves) > 10
    assert (bounds[:, home] <= distances(x, x) + 1e-7).all()


@pytest.fixture
def small_shards(monkeypatch):
    """Many shards and query groups from few rows."""
    for name, value in (("_SHARD", 150), ("_QUERIES", 7), ("_LEAF", 20), ("_CELLS", 4)):
        monkeypatch.setattr(vantage_trees, name, value)


def test_exact_with_factor_one(spark, small_shards):
    rng = np.random.default_rng(3)
    vectors = [*enumerate(clustered(rng, 900, 8).round(2)), *((i, np.ones(8)) for i in range(900, 1400))]
    odd = [(2000, None), (2050, [1.0, None]), (2100, [float("nan")] * 8), (2150, [float("inf")] * 8), (2200, [0.0] * 8), (2250, []), (None, [1.0] * 8)]
    table = spark.createDataFrame([(i, None if v is None else [x if x is None else float(x) for x in v], "x") for i, v in [*vectors, *odd]],
                                  "vec_id long, embedding array<double>, rank string").repartition(7)
    rows = nearest_by_cosine(table, F.col("vec_id") % 50 == 0, relax=1.0).orderBy("query_id", "rank").collect()
    found: dict[int, list[int]] = {}
    for r in rows:
        found.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["rank"] == len(found[r["query_id"]])
    assert found == brute_force(vectors, [i for i, _ in vectors if i % 50 == 0], 5)
    assert nearest_by_cosine(table.limit(0), F.lit(True)).count() == 0
    few = table.where("vec_id < 3")
    assert nearest_by_cosine(few, F.lit(True)).count() == 6


def recall(spark, vectors: list[tuple[int, np.ndarray]]) -> float:
    table = spark.createDataFrame([(i, [*map(float, v)]) for i, v in vectors], "vec_id long, embedding array<double>")
    expected = brute_force(vectors, [i for i, _ in vectors if i % 50 == 0], 5)
    rows = nearest_by_cosine(table, F.col("vec_id") % 50 == 0).collect()
    return sum(r["vec_id"] in expected[r["query_id"]] for r in rows) / sum(map(len, expected.values()))


def test_recall_with_default_factor(spark, small_shards):
    rng = np.random.default_rng(9)
    assert recall(spark, [*enumerate(clustered(rng, 3000, 32))]) >= 0.9
    rows = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet")).collect()
    assert recall(spark, [(r["vec_id"], np.array(r["embedding"])) for r in rows]) >= 0.9
