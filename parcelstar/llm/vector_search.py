"""Exact nearest vectors by inner product, with bounds from coarse to fine.

A vector is cut into segments, and each keeps two numbers: its mean and how far
its components deviate from it. For two vectors these give an upper bound of
their product (with their lengths, a lower bound of their distance). The bounds
decide three times what a query is multiplied with:

1. *Cells.* Vectors with similar statistics of a few long segments share a cell, and
   the ranges of these statistics bound the products with all of them. A query first searches
   its most promising cell. Its k-th best product there is a floor, and only cells
   whose bound reaches it are searched next.
2. *Long segments* of the single vectors in those cells.
3. *Short segments* of the vectors that remain, which bound more tightly.

Nothing that belongs to the result is ever lost. Vectors stay in their cells;
queries travel to them. How many cells remain depends on the vectors: few where
they form clusters, nearly all where they point anywhere at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelstar.llm.storage import settled

_LEVELS = (4, 16)  # segments of a vector, coarse and fine
_CELL_ROWS, _MOST_CELLS = 4_096, 4_096
#: Numbers that a task holds at once, of a cell's vectors and of their products with queries. Larger cells are split.
_HELD = 1 << 22


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that the product of two rows of
    statistics is an upper bound of the product of their vectors."""
    width = -(-vectors.shape[1] // segments)
    padded = np.zeros((len(vectors), width * segments))
    padded[:, :vectors.shape[1]] = vectors
    parts = padded.reshape(len(vectors), segments, width)
    means = parts.mean(2)
    deviations = np.sqrt(((parts - means[:, :, None]) ** 2).sum(2))
    return np.hstack([means * np.sqrt(width), deviations])


def range_bounds(statistics: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Upper bounds of the products of queries with any vector whose statistics lie between ``low`` and ``high``."""
    return np.maximum(statistics, 0) @ high.T + np.minimum(statistics, 0) @ low.T


def _reaches(bound: np.ndarray, floors: np.ndarray) -> np.ndarray:
    """Whether bounds reach the floor of their query, with room for rounding."""
    return bound + 1e-6 * np.abs(bound) + 1e-6 >= floors[:, None]


class Cell:
    """Vectors that are searched together."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.levels = [segment_statistics(vectors, n) for n in _LEVELS]
        self.multiplied = 0

    def products(self, queries: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """Products of queries and vectors; minus infinity where a bound shows that the floor isn't reached."""
        out = np.full((len(queries), len(self.vectors)), -np.inf)
        rows, open_ = np.arange(len(self.vectors)), None
        for n, statistics in zip(_LEVELS, self.levels):
            open_ = _reaches(segment_statistics(queries, n) @ statistics[rows].T, floors)
            some = open_.any(0)
            rows, open_ = rows[some], open_[:, some]
        if 8 * np.count_nonzero(open_) > open_.size:  # multiplying whole blocks is then faster than picking pairs
            out[:, rows] = queries @ self.vectors[rows].T
            self.multiplied += open_.size
            return out
        q, v = np.nonzero(open_)
        step = max(1, _HELD // max(1, queries.shape[1]))
        for at in range(0, len(q), step):
            a, b = q[at:at + step], rows[v[at:at + step]]
            out[a, b] = np.einsum("ij,ij->i", queries[a], self.vectors[b])
        self.multiplied += len(q)
        return out

    def best(self, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of queries and vectors and their products: for each query the ``k`` largest that reach its
        floor, those of its own id left out; of equal products the smaller ids."""
        products = self.products(queries, floors)
        products[query_ids[:, None] == self.ids[None]] = -np.inf
        hits = (products >= floors[:, None]) & (products > -np.inf)
        many = np.flatnonzero(np.count_nonzero(hits, axis=1) > k)
        if len(many):
            hits[many] &= products[many] >= np.partition(products[many], -k, axis=1)[:, -k, None]
        q, v = np.nonzero(hits)
        order = np.lexsort((self.ids[v], -products[q, v], q))
        q, v = q[order], v[order]
        first = np.arange(len(q)) - np.searchsorted(q, q) < k
        return q[first], v[first], products[q[first], v[first]]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _place(centres: np.ndarray, width: int):
    """Add each vector's coarse statistics and the cell whose centre has the most similar ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            statistics = segment_statistics(_matrix(batch.column("vector"), width), _LEVELS[0])
            cell = ((centres ** 2).sum(1) - 2 * statistics @ centres.T).argmin(1)
            yield pa.record_batch({
                **{name: batch.column(name) for name in ("vec_id", "vector", "is_query", "query")}, "cell": pa.array(cell, pa.int32()),
                "statistics": pa.FixedSizeListArray.from_arrays(pa.array(statistics.ravel()), statistics.shape[1]).cast(pa.list_(pa.float64()))})
    return run


def _choose(cells: np.ndarray, low: np.ndarray, high: np.ndarray, first: bool):
    """The cells that each query searches: the most promising one first, then all whose bound reaches the floor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = low.shape[1] // 2
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, len(batch), 1000)):
                statistics = _matrix(part.column("statistics"), low.shape[1])
                if first:
                    chosen = cells[(statistics[:, :half] @ (low + high)[:, :half].T).argmax(1)][:, None].tolist()
                else:
                    open_ = _reaches(range_bounds(statistics, low, high), part.column("floor").to_numpy(zero_copy_only=False))
                    chosen = [cells[row].tolist() for row in open_]
                yield pa.record_batch({**{name: part.column(name) for name in ("vec_id", "vector", "query", "floor")},
                                       "cells": pa.array(chosen, pa.list_(pa.int32()))})
    return run


def _search(k: int, width: int):
    """Search rows that come cell by cell, in each the vectors before the queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, offered, cell = None, [], None
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cell", "part", "asks")])
            cuts = [0, *(np.flatnonzero((np.diff(keys) != 0).any(0)) + 1).tolist(), len(batch)]
            for start, end in zip(cuts, cuts[1:]):
                rows, key = batch.slice(start, end - start), keys[:, start].tolist()
                if key[:2] != at:
                    at, offered, cell = key[:2], [], None
                vectors, ids = _matrix(rows.column("vector"), width), rows.column("vec_id").to_numpy()
                if not key[2]:
                    offered.append((vectors, ids))
                    continue
                if not offered:
                    continue
                cell = cell or Cell(*map(np.concatenate, zip(*offered)))
                step = max(1, _HELD // len(cell.ids))
                floors = rows.column("floor").to_numpy(zero_copy_only=False)
                for a in range(0, len(rows), step):
                    q, v, score = cell.best(vectors[a:a + step], ids[a:a + step], floors[a:a + step], k)
                    yield pa.record_batch({"query": rows.column("query").take(pa.array(a + q)), "query_id": pa.array(ids[a + q]),
                                           "vec_id": pa.array(cell.ids[v]), "score": pa.array(score.astype(np.int64))})
    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` best matches of each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers); other
    columns are ignored. Components are multiplied by ``scale`` and rounded down,
    and the score is the inner product of these whole numbers; a shorter vector
    counts as filled up with zeros. Equal scores are ranked by ``vec_id``. Every row is
    a candidate, except for queries of the same id. Rows without an id, without a
    vector or with a component that is null or not finite take no part. Rows that
    repeat both id and vector count once; different vectors of one id are so many
    candidates and queries. An empty table gives an empty result.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    usable = (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound)
              .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
              .withColumn("query", F.xxhash64("vec_id", "vector")))
    size = usable.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    width = max(1, size["width"] or 0)
    centres = min(_MOST_CELLS, -(-size["rows"] // _CELL_ROWS))
    sample = usable.where(F.pmod("query", F.lit(max(1, size["rows"]))) < centres).select("vector").limit(2 * _MOST_CELLS).toArrow()
    sample = sample.column("vector").combine_chunks()
    starts = segment_statistics(_matrix(sample, width) if len(sample) else np.zeros((1, width)), _LEVELS[0])
    placed = settled(usable.dropDuplicates(["vec_id", "vector"]).mapInArrow(
        _place(starts, width), "vec_id long, vector array<double>, is_query boolean, query long, cell int, statistics array<double>"))

    ends = [f(F.col("statistics")[i]) for f in (F.min, F.max) for i in range(2 * _LEVELS[0])]
    cells = settled(placed.groupBy("cell").agg(
        F.ceil(F.count("*") * width / _HELD).cast("int").alias("parts"), F.array(*ends).alias("ends")))
    known = cells.orderBy("cell").collect()  # one row per centre
    low, high = np.hsplit(np.array([r["ends"] for r in known], float).reshape(-1, 4 * _LEVELS[0]), 2)
    names, parts = np.array([r["cell"] for r in known], np.int32), F.broadcast(cells.select("cell", "parts"))
    offered = placed.join(parts, "cell").select(
        "cell", F.pmod(F.xxhash64("query"), "parts").cast("int").alias("part"), F.lit(False).alias("asks"), "query", "vec_id", "vector",
        F.lit(None).cast("double").alias("floor"))

    def search(queries: DataFrame, first: bool) -> DataFrame:
        asked = (queries.mapInArrow(_choose(names, low, high, first), "vec_id long, vector array<double>, query long, floor double, cells array<int>")
                 .withColumn("cell", F.explode("cells")).join(parts, "cell")
                 .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(0) if first else F.col("parts") - 1)))
                 .select("cell", "part", F.lit(True).alias("asks"), "query", "vec_id", "vector", "floor"))
        return (offered.union(asked).repartition("cell", "part").sortWithinPartitions("cell", "part", "asks")
                .mapInArrow(_search(k, width), "query long, query_id long, vec_id long, score long"))

    queries = placed.where("is_query").select("vec_id", "vector", "query", "statistics")
    if not known:
        return queries.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    lowest = F.lit(float("-inf"))
    floors = search(queries.withColumn("floor", lowest), True).groupBy("query").agg(
        F.when(F.count("*") >= k, F.min("score").cast("double")).alias("floor"))
    found = search(queries.join(floors, "query", "left").withColumn("floor", F.coalesce("floor", lowest)), False)
    best = Window.partitionBy("query", "query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
