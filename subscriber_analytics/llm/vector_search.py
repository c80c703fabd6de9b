"""Nearest neighbours by inner product through a few random projections."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.llm.tables import written
from subscriber_analytics.llm.vectors import for_each_length, matrix, usable_vectors

LEAF = 64


def chi_square_quantile(share: float, degrees: int) -> float:
    """Value below which ``share`` of a chi-square distribution with an even
    number of ``degrees`` lies."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if below < share else (low, x)
    return high


@dataclass
class Projection:
    """A few random directions.  An extra component gives all vectors the
    length ``longest``, so that a larger inner product means a smaller
    distance."""

    length: int
    longest: float
    dimensions: int

    def directions(self) -> np.ndarray:
        return np.random.default_rng(5).standard_normal((self.length + 1, self.dimensions))

    def points(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
        return np.column_stack([vectors, rest]) @ self.directions()

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.directions()[:-1]

    def square_distance(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Square of the true distance at which a vector has such a score."""
        return self.longest**2 + np.einsum("ij,ij->i", queries, queries) - 2 * scores


def _box_distance(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    return (np.maximum(np.maximum(low - at[:, None, :], at[:, None, :] - high), 0) ** 2).sum(axis=2)


@dataclass
class Cells:
    """A kd-tree over a sample of projected points, that deals all points to
    cells of about equal size: at every inner node a dimension and a value."""

    dimension: np.ndarray
    value: np.ndarray

    @staticmethod
    def of(sample: np.ndarray, depth: int) -> Cells:
        cells = Cells(np.zeros(2**depth - 1, np.int64), np.zeros(2**depth - 1))
        parts = [sample]
        for node in range(len(cells.value)):
            points = parts[node]
            if len(points):
                cells.dimension[node] = widest = int(np.argmax(np.ptp(points, axis=0)))
                cells.value[node] = np.median(points[:, widest])
            right = points[:, cells.dimension[node]] >= cells.value[node]
            parts += [points[~right], points[right]]
        return cells

    def find(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        while len(node) and node[0] < len(self.value):
            right = points[np.arange(len(points)), self.dimension[node]] >= self.value[node]
            node = 2 * node + 1 + right
        return node - len(self.value)


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree, split at the median of the
    widest dimension until at most LEAF points are left."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        some = points[rows]
        order = np.argpartition(some[:, np.argmax(np.ptp(some, axis=0))], len(rows) // 2)
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest scores of each row, ties to the smaller id."""
    if scores.shape[1] > k:
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
        order = np.argsort(scores < least, axis=1, kind="stable")[:, :k]
        tied = np.flatnonzero((scores >= least).sum(axis=1) > k)
        if len(tied):
            order[tied] = np.lexsort((ids[tied], -scores[tied]), axis=1)[:, :k]
        scores, ids = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
    return scores, ids


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 space: Projection, certainty: float, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best rows of one block.

    Distances in the projected space, divided by the true ones, follow a
    chi-square distribution.  The leaves of a kd-tree are opened in the order
    of their projected distance, and their vectors compared exactly, until a
    vector as near as the k-th best so far would have been projected nearer
    with probability ``certainty``.  ``known`` is the k-th best score that
    each query has from elsewhere.
    """
    points = space.points(vectors)
    leaves = kd_leaves(points)
    low, high = (np.stack([f(points[x], axis=0) for x in leaves]) for f in (np.min, np.max))
    member = np.full((len(leaves), LEAF), -1)
    for i, rows in enumerate(leaves):
        member[i, :len(rows)] = rows
    padded, names = np.vstack([vectors, np.zeros(vectors.shape[1])]), np.r_[ids, -1]
    limit = chi_square_quantile(certainty, space.dimensions)
    known = np.full(len(queries), -np.inf) if known is None else known

    best, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
    for part in np.array_split(np.arange(len(queries)), -(-len(queries) // 128)):
        q = queries[part]
        near = _box_distance(space.queries(q), low, high)
        order = np.argsort(near, axis=1)
        near = np.take_along_axis(near, order, 1)
        active = np.arange(len(part))
        for step in range(0, len(leaves), 4):
            least = np.maximum(best[part[active], -1], known[part[active]])
            active = active[~(near[active, step] >= limit * space.square_distance(q[active], least))]
            if not len(active):
                break
            rows = member[order[active, step:step + 4]].reshape(len(active), -1)
            scores = (padded[rows] @ q[active][:, :, None])[:, :, 0]
            name = names[rows]
            scores[(name == query_ids[part[active]][:, None]) | (rows < 0)] = -np.inf
            scores, name = _best(np.hstack([best[part[active]], scores]), np.hstack([found[part[active]], name]), k)
            last = np.argsort(-scores, axis=1, kind="stable")
            best[part[active]] = np.take_along_axis(scores, last, 1)
            found[part[active]] = np.take_along_axis(name, last, 1)
    return best, found


def _search_cells(rows: DataFrame, is_query: Column, k: int, dimensions: int, certainty: float, cell_rows: int,
                  sample_rows: int) -> DataFrame:
    """``nearest_neighbours`` of vectors of one length: query_id, vec_id and
    score of at least the k best."""
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("length"), F.max(
        F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)).alias("square")).first()
    space = Projection(size.length or 0, math.sqrt(size.square or 0.0), dimensions)
    chosen = rows.where(F.shiftrightunsigned(F.xxhash64("id"), 11) / 2.0**53 < sample_rows / max(1, size.n)).select("vector").toArrow()
    sample = space.points(matrix(chosen.column("vector"))) if chosen.num_rows else np.zeros((0, dimensions))
    cells = Cells.of(sample, max(0, math.ceil(math.log2(max(1, size.n) / cell_rows))))
    kind = dict(rows.dtypes)["vector"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = space.points(matrix(batch.column("vector"))) if batch.num_rows else np.zeros((0, dimensions))
            columns = [pa.array(cells.find(points)), *map(pa.array, points.T)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "cell", *axes])

    axes = [f"p{i}" for i in range(dimensions)]
    dealt = written(rows.select("id", "vector", is_query.alias("is_query")).mapInArrow(
        deal, f"id long, vector {kind}, is_query boolean, cell long, " + ", ".join(f"{p} double" for p in axes)), "cells")
    # A cell is larger than planned where many vectors are equal; it is then searched in parts.
    parts = dealt.groupBy("cell").agg(F.ceil(F.count("*") / (2 * cell_rows)).cast("int").alias("parts"))
    dealt = dealt.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    boxes = dealt.groupBy("cell", "part").agg(*(f(p).alias(f"{name}_{p}") for name, f in (("low", F.min), ("high", F.max))
                                               for p in axes)).toArrow()
    cell, part = (boxes.column(c).to_numpy() for c in ("cell", "part"))
    low, high = (np.column_stack([boxes.column(f"{name}_{p}").to_numpy() for p in axes]) for name in ("low", "high"))

    def result(queries: pa.Table, best: np.ndarray, found: np.ndarray) -> pa.Table:
        hits = np.isfinite(best)
        offsets = pa.array(np.r_[0, np.cumsum(hits.sum(axis=1))].astype(np.int32))
        return pa.table({"query_id": queries.column("id"), "query": queries.column("vector"),
                         "vec_id": pa.ListArray.from_arrays(offsets, pa.array(found[hits].astype(np.int64))),
                         "score": pa.ListArray.from_arrays(offsets, pa.array(best[hits]))})

    def search_own(table: pa.Table) -> pa.Table:
        queries = table.filter(table.column("is_query"))
        if not queries.num_rows:
            return result(queries, np.zeros((0, k)), np.zeros((0, k)))
        return result(queries, *search_block(table.column("id").to_numpy(), matrix(table.column("vector")), queries.column("id").to_numpy(),
                                             matrix(queries.column("vector")), k, space, certainty))

    schema = f"query_id long, query {kind}, vec_id array<long>, score array<double>"
    vectors = dealt.select("cell", "part", "id", "vector", "is_query")
    own = vectors.groupBy("cell", "part").applyInArrow(search_own, schema)
    if len(cell) > 1:
        own = written(own.join(dealt.select(F.col("id").alias("query_id"), "cell", "part"), "query_id"), "nearest-in-cell")
        limit = chi_square_quantile(certainty, dimensions)

        def open_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for start, batch in ((i, b) for b in batches for i in range(0, b.num_rows, 256)):
                some = batch.slice(start, 256)
                queries, known = matrix(some.column("query")), some.column("known").to_numpy()
                near = _box_distance(space.queries(queries), low, high) < limit * space.square_distance(queries, known)[:, None]
                near &= (some.column("cell").to_numpy()[:, None] != cell) | (some.column("part").to_numpy()[:, None] != part)
                row, box = np.nonzero(near)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell[box]), pa.array(part[box]), *(some.column(c).take(pa.array(row)) for c in ("query_id", "query", "known"))],
                    ["cell", "part", "id", "vector", "known"])

        def search_other(queries: pa.Table, table: pa.Table) -> pa.Table:
            if not queries.num_rows or not table.num_rows:
                return result(queries.slice(0, 0), np.zeros((0, k)), np.zeros((0, k)))
            return result(queries, *search_block(table.column("id").to_numpy(), matrix(table.column("vector")), queries.column("id").to_numpy(),
                                                 matrix(queries.column("vector")), k, space, certainty, queries.column("known").to_numpy()))

        known = F.when(F.size("score") == k, F.array_min("score")).otherwise(float("-inf")).alias("known")
        others = own.select("cell", "part", "query_id", "query", known).mapInArrow(
            open_cells, f"cell long, part int, id long, vector {kind}, known double")
        own = own.select("query_id", "query", "vec_id", "score").union(
            others.groupBy("cell", "part").cogroup(vectors.groupBy("cell", "part")).applyInArrow(search_other, schema))
    return own.select("query_id", F.inline(F.arrays_zip("vec_id", "score")))


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id",
                       vector: str = "embedding", dimensions: int = 8, certainty: float = 0.98,
                       cell_rows: int = 8192, sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``is_query`` is a condition on ``id``, the key as a long.  Every other
    vector of the same length is a candidate, the query itself is not.

    Vectors are projected and dealt to cells of about ``cell_rows`` neighbours;
    a sample of ``sample_rows`` says where the cells end.  A query searches
    its own cell first, then those that may still hold a better vector (see
    ``search_block``), so vectors move twice however many queries there are,
    and a query only goes where it has to.  A true neighbour is missed with a
    probability of at most about 1 - ``certainty``.

    Returns query_id, rank (from 1), vec_id and score (inner product in
    double precision), nearest first with ties to the smaller vec_id.  For the
    rows that take no part see ``usable_vectors``; an empty table gives none.
    """
    near = for_each_length(usable_vectors(table, key, vector), lambda rows: _search_cells(
        rows, is_query, k, dimensions, certainty, cell_rows, sample_rows))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
