"""Hard negatives for contrastive training: vectors of another label that score
almost as high as a true match."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.llm.tables import written
from subscriber_analytics.llm.vectors import matrix

SEGMENT_LENGTHS = (16, 4, 2)
NONE = -2 ** 63  # stands for the score of a positive that an anchor lacks


class Summaries:
    """Mean and deviation of the segments of some vectors, for shorter and
    shorter segments.

    The inner product of two segments is the length times the product of their
    means, give or take at most the product of their deviations.  Summed over
    the segments this bounds the vectors' inner product, and the shorter the
    segments, the closer.
    """

    def __init__(self, vectors: np.ndarray):
        self.levels = []
        for length in SEGMENT_LENGTHS:
            short = -vectors.shape[1] % length  # zeros fill up the last segment of either side
            parts = np.pad(vectors, ((0, 0), (0, short))).reshape(len(vectors), -1, length)
            mean = parts.mean(axis=2)
            self.levels.append((mean * np.sqrt(length), np.sqrt(((parts - mean[:, :, None]) ** 2).sum(axis=2))))

    def bounds(self, other: Summaries, level: int, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        (mean, spread), (means, spreads) = self.levels[level], other.levels[level]
        middle, radius = mean[rows] @ means[columns].T, spread[rows] @ spreads[columns].T
        radius = radius * (1 + 1e-9) + np.abs(middle) * 1e-9 + 1e-6  # rounding never excludes a score
        return middle - radius, middle + radius


def _first(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``most`` largest allowed scores, ties to
    the smaller id."""
    scores = np.where(allowed, scores, -np.inf)
    if scores.shape[1] > most:
        least = np.partition(scores, -most, axis=1)[:, -most][:, None]
        allowed = allowed & (scores >= least)
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < most], column[rank < most]


class Block:
    """Quantised vectors of one block, with their ids, labels and summaries."""

    def __init__(self, table: pa.Table, scale: int):
        self.ids, self.labels = (table.column(name).to_numpy() for name in ("id", "label"))
        self.vectors = np.floor(matrix(table.column("vector")) * scale)
        self.summaries = Summaries(self.vectors)

    def candidates(self, anchors: Block, rows: np.ndarray, allowed: np.ndarray, low: float | np.ndarray = -np.inf,
                   high: float | np.ndarray = np.inf, most: int | None = None) -> tuple[np.ndarray, ...]:
        """Vectors that may score from ``low`` to ``high`` with some anchors
        and, with ``most``, be among each one's ``most`` best: their numbers,
        the pairs still allowed and the exact scores."""
        columns = np.flatnonzero(allowed.any(axis=0))
        allowed = allowed[:, columns]
        for level in range(len(SEGMENT_LENGTHS)):
            least, greatest = anchors.summaries.bounds(self.summaries, level, rows, columns)
            allowed = allowed & (greatest >= low) & (least <= high)
            if most and len(columns) > most:
                sure = np.partition(np.where(allowed, least, -np.inf), -most, axis=1)[:, -most]
                allowed &= greatest >= sure[:, None]
            some = allowed.any(axis=0)
            columns, allowed = columns[some], allowed[:, some]
        return columns, allowed, anchors.vectors[rows] @ self.vectors[columns].T


def _positives(anchors: Block, block: Block, rows: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The best vectors of the anchors' own labels: anchor, vector, score."""
    allowed = (anchors.labels[rows, None] == block.labels) & (anchors.ids[rows, None] != block.ids)
    columns, allowed, scores = block.candidates(anchors, rows, allowed, most=most)
    row, column = _first(scores, allowed, block.ids[columns], most)
    return anchors.ids[rows][row], block.ids[columns][column], scores[row, column]


def _negatives(anchors: Block, block: Block, rows: np.ndarray, names: np.ndarray, scored: np.ndarray, most: int,
               least_percent: int) -> tuple[np.ndarray, ...]:
    """The best vectors of other labels below each positive (its id in
    ``names``, its score in ``scored``, a missing one not a number): anchor,
    positive, its score, vector, score."""
    low, high = np.nanmin(scored, axis=1)[:, None] * least_percent / 100, np.nanmax(scored, axis=1)[:, None]
    columns, allowed, scores = block.candidates(anchors, rows, anchors.labels[rows, None] != block.labels, low, high)
    found = []
    for name, match in zip(names.T, scored.T):
        band = (100 * scores >= least_percent * match[:, None]) & (scores <= match[:, None])
        row, column = _first(scores, allowed & band, block.ids[columns], most)
        found.append((anchors.ids[rows][row], name[row], match[row], block.ids[columns][column], scores[row, column]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _usable(table: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (table.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
            .where("id is not null and label is not null and vector is not null").where(finite))
    repeated = rows.groupBy("id").count().where("count > 1").limit(1)
    if not repeated.isEmpty():
        rows = rows.groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    return rows.withColumn("size", F.size("vector"))


def hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   block_rows: int = 32_768, block_anchors: int = 8_192) -> DataFrame:
    """Hard negatives of every anchor and positive.

    Components are multiplied by ``scale`` and rounded down; a score is the
    inner product of these whole numbers.  ``is_anchor`` is a condition on
    ``id``, the key as a long.  An anchor's positives are the ``positives``
    best scored other rows of its label.  Their negatives are the
    ``negatives`` best scored rows of other labels with a score from
    ``least_percent`` percent of the positive's up to the positive's own.
    Ties go to the smaller id.

    Anchors and vectors are dealt evenly into blocks, whatever their labels,
    and every pair of blocks is searched by itself.  Summaries of ever shorter
    segments (see ``Summaries``) rule vectors out before exact scoring, and
    never one that belongs to the result.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Rows without a key or label, and vectors that are null or
    hold null, infinite or not-a-number components, take no part.  Only
    vectors of equal length are compared.  Of rows with equal keys the
    greatest label and vector counts.  An empty table gives no rows.
    """
    rows = written(_usable(table, key, vector, label), "labelled-vectors")
    sizes = rows.groupBy("size").agg(
        F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"),
        F.ceil(F.count(F.when(is_anchor, 1)) / block_anchors).cast("int").alias("anchor_blocks")).where("anchor_blocks > 0")
    keys = ["size", "block", "anchor_block"]

    def deal(side: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        side = side.select(*(F.col(c).alias(c) for c in side.columns))  # both sides come from the same rows
        return (side.join(sizes, "size").withColumn(own, F.pmod(F.xxhash64("id"), own_blocks).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1))).drop("blocks", "anchor_blocks"))

    vectors = deal(rows, "block", "blocks", "anchor_block", "anchor_blocks").groupBy(*keys)

    def search(anchors: DataFrame, columns: list[str], pick: Callable[..., tuple[np.ndarray, ...]]) -> DataFrame:
        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            found = [[np.zeros(0)] * len(columns)]
            if left.num_rows and right.num_rows:
                some, block = Block(left, scale), Block(right, scale)
                for start in range(0, left.num_rows, 64):
                    found.append(pick(left, some, block, np.arange(start, min(start + 64, left.num_rows))))
            return pa.table([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)], columns)

        return (deal(anchors, "anchor_block", "anchor_blocks", "block", "blocks").groupBy(*keys).cogroup(vectors)
                .applyInArrow(run, ", ".join(f"{name} long" for name in columns)))

    def pick_positives(left: pa.Table, some: Block, block: Block, part: np.ndarray) -> tuple[np.ndarray, ...]:
        return _positives(some, block, part, positives)

    def pick_negatives(left: pa.Table, some: Block, block: Block, part: np.ndarray) -> tuple[np.ndarray, ...]:
        names, scored = (np.column_stack([pc.fill_null(left.column(f"{kind}{i}"), missing).to_numpy()[part]
                                          for i in range(positives)]) for kind, missing in (("positive", 0), ("score", NONE)))
        return _negatives(some, block, part, names, np.where(scored == NONE, np.nan, scored), negatives, least_percent)

    def best(found: DataFrame, by: list[str], score: str, other: str, most: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    anchors = rows.where(is_anchor)
    matches = best(search(anchors, ["id", "positive_id", "positive_score"], pick_positives),
                   ["id"], "positive_score", "positive_id", positives)
    wide = written(matches.groupBy("id").agg(*(
        F.max(F.when(F.col("rank") == i + 1, F.col(f"positive_{kind}"))).alias(f"{name}{i}")
        for i in range(positives) for kind, name in (("id", "positive"), ("score", "score")))), "positives")
    columns = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = search(anchors.join(wide, "id"), columns, pick_negatives)
    return best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
