"""Approximate nearest vectors by cosine, with vantage-point trees.

A vantage-point tree halves a set of vectors again and again, by their distance
from one of them: near ones inside a ball, the others outside. By the triangle
inequality a query's distance from the surface of a ball is a lower bound of its
distance from everything on the other side, so a leaf is passed over when that
bound exceeds the distance of the k-th best vector found so far.

In high dimensions the bound is far too careful: hardly any vector comes as near
as it allows. So it is multiplied by ``relax`` first. With 1 the search is
exact; larger values visit fewer leaves and may miss a neighbour.

Distances are those of vectors of length one, which order as cosines do. One
tree over a sample deals all vectors into cells, and each cell, or part of a large one,
is a shard with a tree of its own. A query first visits its own cell, and then
only those that the bound doesn't rule out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelstar.llm.storage import settled

_SHARD = 16_384  # vectors in a shard, on average
_CELLS = 1_024  # at most; beyond that, cells are dealt into more parts
_PER_CELL = 32  # sampled vectors by which a cell is cut off
_QUERIES = 4_096  # queries answered together
_LEAF = 256
_SLACK = 1e-7  # for rounding


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1))[:, None]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all rows of ``a`` and ``b``, each of length one."""
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


@dataclass
class VantageTree:
    """``points`` and ``radii`` of the balls; for each leaf, the balls that it lies in and out of."""

    points: np.ndarray
    radii: np.ndarray
    leaves: list[tuple[list[int], list[int]]] = field(default_factory=list)

    @classmethod
    def over(cls, vectors: np.ndarray, leaf: int) -> VantageTree:
        """A tree whose leaves hold at most ``leaf`` of ``vectors``, unless these are all equal."""
        points, radii, leaves = [], [], []

        def split(rows: np.ndarray, inside: list[int], outside: list[int]) -> None:
            if len(rows) > leaf:
                # A point at the edge of the set tells its members apart best.
                start = distances(vectors[rows[:1]], vectors[rows])[0]
                point = vectors[rows[np.argmax(start)]]
                away = distances(point[None], vectors[rows])[0]
                radius = np.median(away)
                near = away <= radius
                if near.all():  # more than half of them lie at the same distance
                    radius = away[away < radius].max(initial=0.0)
                    near = away <= radius
                if near.any() and not near.all():
                    ball = len(points)
                    points.append(point)
                    radii.append(radius)
                    split(rows[near], [*inside, ball], outside)
                    split(rows[~near], inside, [*outside, ball])
                    return
            leaves.append((inside, outside))

        split(np.arange(len(vectors)), [], [])
        return cls(np.array(points).reshape(-1, vectors.shape[1]), np.array(radii), leaves)

    def bounds(self, vectors: np.ndarray) -> np.ndarray:
        """Lower bound of each vector's distance from what lies in each leaf; 0 for its own."""
        beyond = distances(vectors, self.points) - self.radii
        out = np.zeros((len(vectors), len(self.leaves)))
        for i, (inside, outside) in enumerate(self.leaves):
            if inside:
                out[:, i] = beyond[:, inside].max(1)
            if outside:
                out[:, i] = np.maximum(out[:, i], -beyond[:, outside].min(1))
        return np.maximum(out, 0)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        return self.bounds(vectors).argmin(1)


def nearest(queries: np.ndarray, own: np.ndarray, limit: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
            relax: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, place among ``vectors``, cosine) of each query's ``k`` nearest by a tree over ``vectors``.

    Rows with the query's ``own`` id are left out, and so may be those farther away than its ``limit``.
    """
    order = np.argsort(ids, kind="stable")
    q, v = unit(queries), unit(vectors[order])
    tree = VantageTree.over(v, _LEAF)
    home, bounds = tree.home(v), tree.bounds(q)
    first = bounds.argmin(1)
    members = [np.flatnonzero(home == leaf) for leaf in range(len(tree.leaves))]
    kept = 2 * k + 2  # more than k, as these products are rounded
    best = np.full((len(q), kept), -np.inf)
    place = np.full((len(q), kept), -1)

    def visit(leaf: int, live: np.ndarray) -> None:
        rows = members[leaf]
        if not len(live) or not len(rows):
            return
        found = q[live] @ v[rows].T
        found[own[live][:, None] == ids[order][rows][None]] = -np.inf
        found = np.hstack([best[live], found])
        places = np.hstack([place[live], np.broadcast_to(rows, (len(live), len(rows)))])
        top = np.argsort(-found, axis=1, kind="stable")[:, :kept]
        best[live], place[live] = np.take_along_axis(found, top, 1), np.take_along_axis(places, top, 1)

    for leaf in range(len(members)):
        visit(leaf, np.flatnonzero(first == leaf))
    for leaf in range(len(members)):
        reach = np.minimum(limit, np.sqrt(np.maximum(0, 2 - 2 * np.maximum(best[:, k - 1], -1.5))))
        visit(leaf, np.flatnonzero((first != leaf) & (bounds[:, leaf] * relax <= reach + _SLACK)))

    query, column = np.nonzero(best > -np.inf)
    place = order[place[query, column]]
    a, b = queries[query], vectors[place]
    cosine = (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))
    ranked = np.lexsort((ids[place], -cosine, query))
    rank = np.arange(len(ranked)) - np.searchsorted(query[ranked], query[ranked])
    chosen = ranked[rank < k]
    return query[chosen], place[chosen], cosine[chosen]


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = vectors.flatten().to_numpy()
    return out


def _with_cells(tree: VantageTree, width: int):
    """Adds the cell of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = tree.home(unit(_matrix(batch.column("vector"), width)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.astype(np.int32))],
                                             names=[*batch.schema.names, "cell"])
    return run


def _other_cells(tree: VantageTree, width: int, relax: float):
    """Replaces each query's own cell by the others that may hold something nearer than its ``reach``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = tree.bounds(unit(_matrix(batch.column("vector"), width)))
            bounds[np.arange(len(batch)), batch.column("cell").to_numpy()] = np.inf
            rows, cells = np.nonzero(bounds * relax <= batch.column("reach").to_numpy()[:, None] + _SLACK)
            taken = batch.take(pa.array(rows))
            yield taken.set_column(taken.schema.get_field_index("cell"), "cell", pa.array(cells.astype(np.int32)))
    return run


def _search(k: int, relax: float, width: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        if len(queries) and len(candidates):
            ids = candidates["vec_id"].to_numpy()
            found = nearest(_matrix(queries["vector"], width), queries["vec_id"].to_numpy(), queries["reach"].to_numpy(),
                            _matrix(candidates["vector"], width), ids, k, relax)
            found = [found[0], ids[found[1]], found[2]]
        asked = found[0] if len(found[0]) else np.empty(0, np.int64)
        return pa.table({"query_row": queries["row"].take(pa.array(asked)), "query_id": queries["vec_id"].take(pa.array(asked)),
                         "vec_id": pa.array(found[1]), "score": pa.array(found[2])})
    return run


def _visit(queries: DataFrame, candidates: DataFrame, sizes: DataFrame, search) -> DataFrame:
    """Search the cells that ``queries`` name. Cells of many vectors are dealt into parts, and many queries into groups."""
    groups = queries.groupBy("cell").agg(F.ceil(F.count("*") / _QUERIES).cast("int").alias("groups"))
    plan = F.broadcast(settled(sizes.join(groups, "cell")))  # one row per cell

    def dealt(df: DataFrame, own: str, n: str, other: str, m: str) -> DataFrame:
        return df.join(plan, "cell").withColumn(own, F.pmod(F.xxhash64("row"), F.col(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(m) - 1))).drop("groups", "parts")

    keys = ["cell", "part", "group"]
    return (dealt(queries, "group", "groups", "part", "parts").groupBy(*keys)
            .cogroup(dealt(candidates, "part", "parts", "group", "groups").groupBy(*keys))
            .applyInArrow(search, "query_row long, query_id long, vec_id long, score double"))


def nearest_by_cosine(vectors: DataFrame, is_query: Column, k: int = 5, relax: float = 2.0) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers); other
    columns are ignored. The score is the cosine in double precision; a shorter
    vector counts as filled up with zeros, and equal scores are ranked by
    ``vec_id``. Every row is a candidate, except for queries of the same id. With
    ``relax`` 1 nothing is missed. Rows without an id, without a vector, with
    zeros only or with a component that is null or not finite take no part. Rows
    that repeat an id each count, as queries and as candidates. An empty table
    gives an empty result.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = settled(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
                                    is_query.alias("is_query"))
                     .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
                     .withColumn("row", F.monotonically_increasing_id()))
    count, width = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], result)
    cells = min(_CELLS, -(-count // _SHARD))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vector").limit(cells * _PER_CELL).select("vector").toArrow()
    tree = VantageTree.over(unit(_matrix(sample["vector"], width)), _PER_CELL)

    placed = settled(usable.mapInArrow(_with_cells(tree, width), "vec_id long, vector array<double>, is_query boolean, row long, cell int"))
    # Of equal vectors only the first can be among the nearest, since smaller ids win ties.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    candidates = settled(placed.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1)
                         .select("vec_id", "vector", "row", "cell"))
    sizes = settled(candidates.groupBy("cell").agg(F.ceil(F.count("*") / _SHARD).cast("int").alias("parts")))
    # Renamed to themselves, the columns differ from those of the candidates that they are grouped with.
    queries = placed.where("is_query").select(*(F.col(c).alias(c) for c in ("vec_id", "vector", "row", "cell")))

    search = _search(k, relax, width)
    near = settled(_visit(queries.withColumn("reach", F.lit(2.0)), candidates, sizes, search))
    by_score = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    last = (near.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") == k)
            .select(F.col("query_row").alias("row"), F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * F.col("score"))).alias("reach")))
    rest = settled(queries.join(last, "row", "left").withColumn("reach", F.coalesce("reach", F.lit(2.0)))
                   .select("vec_id", "vector", "row", "cell", "reach")
                   .mapInArrow(_other_cells(tree, width, relax), "vec_id long, vector array<double>, row long, cell int, reach double"))
    return (near.union(_visit(rest, candidates, sizes, search))
            .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
