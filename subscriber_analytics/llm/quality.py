"""Text quality from a generalised additive model with pairwise interactions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_analytics.llm import scan

FEATURES = ("words", "word_length", "longest_word", "upper_case", "letters", "digits", "symbols", "exclamations",
            "distinct_words", "repeated_next", "short_words", "wordless", "capitalised", "line_words",
            "repeated_lines", "sentence_ends")

_UPPER, _LOWER, _DIGIT, _SYMBOL, _EXCLAIM, _STOP = (np.isin(np.arange(256), list(x)) for x in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"#$%&*+/<=>@[\\]^_`{|}~", b"!?", b".!?"))
_LETTER = _UPPER | _LOWER | (np.arange(256) >= 128)


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def text_features(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of FEATURES for each text; a null text counts as empty."""
    data, bounds = scan.text_bytes(column)
    starts, ends, words = scan.split_words(data, bounds)
    count = np.diff(words)
    owner = np.repeat(np.arange(len(count)), count)

    def in_text(flags: np.ndarray, limits: np.ndarray = bounds) -> np.ndarray:
        total = np.r_[0, np.cumsum(flags, dtype=np.int64)]
        return total[limits[1:]] - total[limits[:-1]]

    def distinct(hashes: np.ndarray, of: np.ndarray) -> np.ndarray:
        first = np.unique(scan.mix(hashes + of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
        return np.bincount(of[first], minlength=len(count))

    hashes, length = scan.word_hashes(data, starts, ends), ends - starts
    letters = np.r_[0, np.cumsum(_LETTER[data])]
    wordless = letters[ends] == letters[starts]
    same = np.r_[False, (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])] if len(hashes) else wordless
    longest = np.zeros(len(count))
    np.maximum.at(longest, owner, length)

    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    cut[1:] |= np.r_[data == 10]
    edge = np.flatnonzero(cut)
    line_start, line_end = edge[:-1], edge[1:]
    full = line_end - line_start > 1
    line_start, line_end = line_start[full], line_end[full]
    line_owner = np.searchsorted(bounds, line_start, "right") - 1
    lines = np.bincount(line_owner, minlength=len(count))
    line_hashes = scan.word_hashes(data, line_start, line_end - (data[line_end - 1] == 10)) if len(line_start) else hashes[:0]

    solid, upper, letter = in_text(~np.isin(data, [32, 9, 10, 11, 12, 13])), in_text(_UPPER[data]), in_text(_LETTER[data])
    return np.column_stack([
        np.log1p(count), _share(solid, count), np.log1p(longest), _share(upper, upper + in_text(_LOWER[data])),
        _share(letter, solid), _share(in_text(_DIGIT[data]), solid), _share(in_text(_SYMBOL[data]), solid),
        _share(in_text(_EXCLAIM[data]), count), _share(distinct(hashes, owner), count), _share(in_text(same, words), count),
        _share(in_text(length <= 3, words), count), _share(in_text(wordless, words), count),
        _share(in_text(_UPPER[data[starts]], words), count), np.log1p(_share(count, lines)),
        1 - _share(distinct(line_hashes, line_owner), lines) * (lines > 0) - (lines == 0),
        _share(in_text(_STOP[data[ends - 1]], words), count)])


def _grow(g: np.ndarray, h: np.ndarray, depth: int, penalty: float = 1.0) -> np.ndarray:
    """A shallow tree over ordered bins: the step of every bin, from its
    gradients ``g`` and curvatures ``h``."""
    if depth and len(g) > 1:
        left, weight = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = left ** 2 / (weight + penalty) + (g.sum() - left) ** 2 / (h.sum() - weight + penalty)
        cut = int(np.argmax(gain)) + 1
        return np.r_[_grow(g[:cut], h[:cut], depth - 1), _grow(g[cut:], h[cut:], depth - 1)]
    return np.full(len(g), g.sum() / (h.sum() + penalty))


def _grow_pair(g: np.ndarray, h: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """The same for two features: one cut of the first, then one of the second
    on either side.  Also returns the gain."""
    best, chosen = -1.0, None
    for cut in range(1, len(g)):
        sides = [_grow(g[part].sum(axis=0), h[part].sum(axis=0), 1) for part in (slice(cut), slice(cut, None))]
        steps = np.vstack([np.tile(sides[0], (cut, 1)), np.tile(sides[1], (len(g) - cut, 1))])
        gain = float((steps * g).sum() - 0.5 * (steps ** 2 * h).sum())
        if gain > best:
            best, chosen = gain, steps
    return chosen if chosen is not None else np.zeros_like(g), best


@dataclass
class QualityModel:
    """Lookup tables: for each feature the bin edges and a value per bin, and
    for some pairs of features coarser edges and a value per pair of bins."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        total = np.full(len(features), self.base)
        for i, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[i], features[:, i], "right")]
        for i, j, table in self.pairs:
            total += table[tuple(np.searchsorted(self.pair_edges[k], features[:, k], "right") for k in (i, j))]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(features: np.ndarray, good: np.ndarray, bins: int = 48, pair_bins: int = 8, rounds: int = 150,
        pair_rounds: int = 40, most_pairs: int = 6, rate: float = 0.15) -> QualityModel:
    """Boost one shallow tree per feature in turn, round after round, so that
    related features share what they explain.  Then do the same for the pairs
    of features that explain most of what is left."""
    share = (good.sum() + 1) / (len(good) + 2)
    base, width = float(np.log(share / (1 - share))), features.shape[1]

    def edges_of(count: int) -> list[np.ndarray]:
        at = np.linspace(0, 1, count + 1)[1:-1]
        return [np.unique(np.quantile(features[:, i], at)) if len(features) else np.zeros(0) for i in range(width)]

    edges, pair_edges = edges_of(bins), edges_of(pair_bins)
    bin_of, pair_bin = ([np.searchsorted(e[i], features[:, i], "right") for i in range(width)] for e in (edges, pair_edges))
    model = QualityModel(base, edges, [np.zeros(len(e) + 1) for e in edges], pair_edges, [])
    if good.all() or not good.any():
        return model
    total = np.full(len(good), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            step = rate * _grow(*(np.bincount(bin_of[i], x, len(table)) for x in slopes()), depth=2)
            table += step
            total += step[bin_of[i]]

    def cells(i: int, j: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(pair_edges[i]) + 1, len(pair_edges[j]) + 1)
        return pair_bin[i] * shape[1] + pair_bin[j], shape

    def pair_step(i: int, j: int) -> tuple[np.ndarray, float]:
        at, shape = cells(i, j)
        return _grow_pair(*(np.bincount(at, x, shape[0] * shape[1]).reshape(shape) for x in slopes()))

    gains = sorted(((pair_step(i, j)[1], i, j) for i in range(width) for j in range(i + 1, width)), reverse=True)
    model.pairs = [(i, j, np.zeros(cells(i, j)[1])) for gain, i, j in gains[:most_pairs] if gain > 0]
    for _ in range(pair_rounds):
        for i, j, table in model.pairs:
            step = rate * pair_step(i, j)[0]
            table += step
            total += step.ravel()[cells(i, j)[0]]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, key: str = "doc_id",
                  label: str = "quality") -> QualityModel:
    """Learn from the texts of ``docs`` what ``labels`` marks 1 and 0.

    The model is fitted on the driver, on about ``sample_rows`` labelled rows
    chosen by a hash of their key, of which only the features are collected.
    Rows without a key or label are ignored.  Without both kinds of label
    every text gets the same score.
    """
    known = labels.select(key, F.col(label).cast("int").alias("good")).where(F.col(key).isNotNull() & F.col(label).isNotNull())
    place = F.shiftrightunsigned(F.xxhash64(F.col(key).cast("long")), 11) / 2.0 ** 53
    sample = known.where(place < sample_rows / max(1, known.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in scan.pieces(batches, "text"):
            rows = text_features(piece.column("text"))
            values = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([piece.column("good"), values], ["good", "features"])

    found = (docs.select(key, "text").join(F.broadcast(sample), key).select("good", "text")
             .mapInArrow(run, "good int, features array<double>").orderBy("good", "features").toArrow())
    features = found.column("features").combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return fit(features, found.column("good").to_numpy() == 1)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of good quality, to every row of
    ``docs``.

    Null and empty texts are scored as texts without words.  A column named
    score is replaced."""
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in scan.pieces(batches, "text"):
            score = shared.value.score(text_features(piece.column("text")))
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(score)], [*piece.schema.names, "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
