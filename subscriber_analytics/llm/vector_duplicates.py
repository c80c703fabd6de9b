"""Near-duplicate vectors through an index of pivot permutations."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.llm.tables import connected_components, written
from subscriber_analytics.llm.vectors import for_each_length, matrix, usable_vectors


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1.  They are divided by their largest component first,
    whose square could be too small or too large for a number."""
    largest = np.abs(vectors).max(axis=1, initial=0)[:, None]
    vectors = vectors / np.where(largest > 0, largest, 1)
    length = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return vectors / np.where(length > 0, length, 1)


def _apart(vectors: np.ndarray, similarity: float) -> np.ndarray:
    """Leave out vectors within twice the angle of ``similarity`` of an earlier one.

    A group of near copies then has one pivot in its middle, or few, which all
    its members list.  With many, members would list different ones.
    """
    kept = np.ones(len(vectors), bool)
    limit = max(2 * similarity ** 2 - 1, 0)
    for i in range(len(vectors)):
        if kept[i]:
            kept[i + 1:] &= vectors[i + 1:] @ vectors[i] < limit
    return vectors[kept]


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups of a[i] and b[i] the same smallest member, in place."""
    while (root[a] != root[b]).any():
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root[:] = root[root]


def _compare(similarity: float, shared_pivots: int):
    """Links between the vectors listed first under a pivot (home) and all
    that list it."""
    def run(table: pa.Table) -> pa.Table:
        home = table.column("home").to_numpy(zero_copy_only=False)
        sides = [table.filter(pa.array(x)) for x in (home, ~home)]
        if not all(x.num_rows for x in sides):
            return pa.table([pa.array([], pa.int64())] * 3, ["id", "links", "root"])
        near = [matrix(x.column("near")).astype(np.int64) for x in sides]
        ids, copies = ([x.column(c).to_numpy() for x in sides] for c in ("id", "copies"))
        unit = [_unit(matrix(x.column("vector"))) for x in sides]
        pivots = np.unique(near[0])
        places = [np.minimum(np.searchsorted(pivots, x), len(pivots) - 1) for x in near]
        places = [np.where(pivots[at] == x, at, len(pivots)) for at, x in zip(places, near)]
        marks = [np.zeros((len(x), len(pivots) + 1), np.float32) for x in near]
        for mark, at in zip(marks, places):
            mark[np.arange(len(at))[:, None], at] = 1
        pivot, other = near[0][0, 0], near[1][:, 0]
        names, place = np.unique(np.r_[ids[0], ids[1]], return_inverse=True)
        x, y = place[:len(ids[0])], place[len(ids[0]):]
        links, root = np.zeros(len(names), np.int64), np.arange(len(names))
        for start in range(0, len(x), 128):
            rows = slice(start, start + 128)
            alike = marks[0][rows, :-1] @ marks[1][:, :-1].T >= shared_pivots
            alike &= unit[0][rows] @ unit[1].T >= similarity
            # Each pair once: it is also found under the other's first pivot if that is listed here.
            alike &= np.where(other == pivot, ids[0][rows, None] < ids[1],
                              (marks[0][rows][:, places[1][:, 0]] == 0) | (pivot < other))
            links[x[rows]] += alike @ copies[1]
            links[y] += copies[0][rows] @ alike
            some = np.flatnonzero(alike.any(axis=1))
            _join(root, x[rows][some], y[alike[some].argmax(axis=1)])
            a, b = np.nonzero(alike & (root[x[rows], None] != root[y]))
            _join(root, x[rows][a], y[b])
        linked = links > 0
        return pa.table({"id": names[linked], "links": links[linked], "root": names[root[linked]]})
    return run


def _grouped(usable: DataFrame, similarity: float, pivots: int | None, listed: int, shared_pivots: int,
             block_rows: int) -> DataFrame:
    """id, links and component of every vector; all have one length."""
    same = usable.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    distinct = written(same.select(F.col("first").alias("id"), "copies", "vector"), "vectors")
    count = distinct.count()
    wanted = pivots or max(16, 2 * math.isqrt(count))
    chosen = distinct.select("vector", F.xxhash64("vector").alias("order")).orderBy("order").limit(wanted).toArrow()
    drawn = _unit(matrix(chosen.column("vector"))) if chosen.num_rows else np.zeros((0, 0))
    centre = drawn.mean(axis=0) if len(drawn) else 0.0
    shared = usable.sparkSession.sparkContext.broadcast((centre, _apart(_unit(drawn - centre), similarity)))
    kept = min(listed, len(shared.value[1]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, reference = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                order = np.argsort(-(_unit(_unit(matrix(part.column("vector"))) - centre) @ reference.T), axis=1)[:, :kept]
                near = pa.ListArray.from_arrays(np.arange(0, order.size + 1, kept, dtype=np.int32),
                                                pa.array(order.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, near], [*part.schema.names, "near"])

    kind = dict(distinct.dtypes)["vector"]
    listing = written(distinct.mapInArrow(describe, f"id long, copies long, vector {kind}, near array<int>"), "permutations")
    entries = listing.select("*", F.explode("near").alias("pivot"))
    lengths = (entries.groupBy("pivot").agg(F.count("*").alias("all"), F.count(F.when(F.col("pivot") == F.col("near")[0], 1))
                                            .alias("homes")).where("homes > 0")
               .select("pivot", F.ceil(F.col("homes") / block_rows).cast("int").alias("home_blocks"),
                       F.ceil(F.col("all") / (4 * block_rows)).cast("int").alias("blocks")))
    entries = entries.join(F.broadcast(lengths), "pivot")  # one row per pivot

    def side(rows: DataFrame, home: bool) -> DataFrame:
        own, other = ("home_blocks", "blocks") if home else ("blocks", "home_blocks")
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own)
        all_of = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return rows.select("pivot", "id", "copies", "vector", "near", F.lit(home).alias("home"), mine, all_of).select(
            "pivot", "home_blocks", "blocks", "id", "copies", "vector", "near", "home")

    both = side(entries.where(F.col("pivot") == F.col("near")[0]), True).union(side(entries, False))
    found = written(both.groupBy("pivot", "home_blocks", "blocks").applyInArrow(
        _compare(similarity, min(shared_pivots, kept)), "id long, links long, root long"), "links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    per_vector = (same.drop("vector").withColumnRenamed("first", "id").join(links, "id", "left")
                  .join(groups, "id", "left"))
    return usable.join(same.select("vector", "first"), "vector").select("id", "first").join(
        per_vector.withColumnRenamed("id", "first"), "first").select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))


def near_duplicate_vectors(table: DataFrame, similarity: float = 0.95, key: str = "vec_id", vector: str = "embedding",
                           pivots: int | None = None, listed: int = 16, shared_pivots: int = 3,
                           block_rows: int = 1024) -> DataFrame:
    """Link vectors whose cosine is at least ``similarity`` and group them.

    Equal vectors are compared as one.  ``pivots`` reference vectors (twice
    the root of the number of vectors unless given) are drawn from the data,
    without those close to another one.  Each vector lists its ``listed``
    nearest ones in order, as seen from the mean of all, so that lists differ
    even where all vectors point to one side.  Candidates are vectors that
    list another's first pivot and share at least ``shared_pivots`` with it;
    the cosine of the original vectors is then computed.  Long pivot lists are
    compared block by block.  Only vectors of equal length are compared.

    Returns vec_id, n_links (other vectors linked to it), component_id
    (smallest vec_id reachable) and kept (vec_id = component_id) for every
    distinct key.  Vectors that take no part (see ``usable_vectors``) have no
    links.
    """
    groups = for_each_length(usable_vectors(table, key, vector), lambda usable: _grouped(
        usable, similarity, pivots, listed, shared_pivots, block_rows))
    ids = table.select(F.col(key).cast("long").alias("id")).where("id is not null").distinct()
    return (ids.join(groups, "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
