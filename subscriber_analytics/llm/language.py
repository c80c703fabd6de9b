"""Language identification: known words first, then shorter and shorter
character n-grams."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_analytics.llm import scan

UNDETERMINED = "und"


@functools.cache
def _alphabet() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it is none."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 32 for c in range(0x110000)], np.uint32)


@dataclass
class _Words:
    """All words of some texts, as hashes of their lower-case letters."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    total: np.ndarray
    down: np.ndarray

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scan.mix((self.total[ends] - self.total[starts]) * self.down[starts])


def _words(texts: list[str | None]) -> _Words:
    joined = " " + " ".join(t or "" for t in texts) + " "
    codes = _alphabet()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    letter = codes != 32
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    ends = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    lengths = np.array([len(t or "") + 1 for t in texts])
    total, down = scan._prefix(scan.mix(codes.astype(np.uint64) + np.uint64(7)))
    return _Words(np.searchsorted(starts, np.r_[0, np.cumsum(lengths)] + 1), starts, ends, total, down)


@dataclass
class LanguageModel:
    """For every feature level (whole words, then n-grams from long to short)
    the sorted feature hashes and, per language, the log share of the
    feature's frequency."""

    languages: list[str]
    levels: list[tuple[int, np.ndarray, np.ndarray]]

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Summed log shares per text and language, and words per text."""
        words = _words(texts)
        scores = np.zeros((len(words.starts), len(self.languages)), np.float32)
        open_words = np.arange(len(scores))
        for size, known, shares in self.levels:
            if not len(open_words) or not len(known):
                continue
            starts, ends, owner = _features(words, open_words, size)
            hashes = words.hashes(starts, ends)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[at] == hashes
            owner, at = owner[hit], at[hit]
            found = np.bincount(owner, minlength=len(open_words))
            seen = found > 0
            for i in range(len(self.languages)):
                sums = np.bincount(owner, weights=shares[at, i], minlength=len(open_words))
                scores[open_words[seen], i] = sums[seen] / found[seen]
            open_words = open_words[~seen]
        totals = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(scores, axis=0, dtype=np.float64)])
        return totals[words.bounds[1:]] - totals[words.bounds[:-1]], np.diff(words.bounds)


def _features(words: _Words, chosen: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and owner of the features of some words: the words (size 0)
    or their n-grams, which include the space on either side."""
    starts, ends = words.starts[chosen], words.ends[chosen]
    if not size:
        return starts, ends, np.arange(len(chosen))
    counts = np.maximum(ends - starts + 3 - size, 0)
    at = scan.ranges(starts - 1, counts)
    return at, at + size, np.repeat(np.arange(len(chosen)), counts)


def learn_languages(labelled: DataFrame, sample_rows: int = 10_000, longest: int = 5,
                    least_count: int = 3, language_rows: int = 2_500) -> LanguageModel:
    """Learn word and n-gram frequencies per language from ``text`` and
    ``lang``.

    The model is fitted on about ``sample_rows`` labelled rows, chosen by a
    hash of the text, and on more of the rare languages: about
    ``language_rows`` rows of each, or all it has.  This bounds the model's
    size.  Features seen fewer than ``least_count`` times are left out.  Rows without text or language are
    ignored; without any, the model knows no language.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    shares = labelled.sparkSession.createDataFrame(
        [(lang, max(sample_rows / sum(sizes.values()), language_rows / size)) for lang, size in sizes.items()],
        "lang string, share double")
    place = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0 ** 53  # evenly spread from 0 to 1
    chosen = labelled.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("text", "lang")
    levels = [0, *range(longest, 0, -1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in scan.pieces(batches, "text", scan.PIECE_BYTES // 4):
            words = _words(piece.column("text").to_pylist())
            languages = piece.column("lang").dictionary_encode()
            owner = np.repeat(languages.indices.to_numpy(), np.diff(words.bounds))
            for level in levels:
                starts, ends, word = _features(words, np.arange(len(words.starts)), level)
                hashes = words.hashes(starts, ends)
                for code, name in enumerate(languages.dictionary.to_pylist()):
                    feature, count = np.unique(hashes[owner[word] == code], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(feature), pa.string()), pa.array(np.full(len(feature), level, np.int32)),
                         pa.array(feature.view(np.int64)), pa.array(count.astype(np.int64))],
                        ["lang", "level", "feature", "n"])

    counts = (chosen.mapInArrow(run, "lang string, level int, feature long, n long")
              .groupBy("level", "feature", "lang").agg(F.sum("n").alias("n"))
              .groupBy("level", "feature").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"),
                                               F.sum("n").alias("n")).where(F.col("n") >= least_count))
    languages = sorted(r.lang for r in chosen.select("lang").distinct().collect())
    table = counts.select("level", "feature", *(F.coalesce(F.col("by")[name], F.lit(0)).alias(f"n{i}")
                                                for i, name in enumerate(languages))).toArrow()
    level, feature = table.column("level").to_numpy(), table.column("feature").to_numpy().view(np.uint64)
    n = (np.stack([table.column(f"n{i}").to_numpy() for i in range(len(languages))], axis=1).astype(float)
         if languages else np.zeros((0, 0)))
    model = []
    for size in levels if languages else []:
        rows = np.flatnonzero(level == size)
        rows = rows[np.argsort(feature[rows])]
        frequency = (n[rows] + 0.1) / (n[rows].sum(axis=0) + 0.1 * max(1, len(rows)))
        model.append((size, feature[rows], np.log(frequency / frequency.sum(axis=1, keepdims=True)).astype(np.float32)))
    return LanguageModel(languages, model)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``.

    Each word is scored by its frequency in every language.  A word that the
    model does not know is scored by its longest known character n-grams.
    Texts that are null or hold no letter are ``und`` with score 0, as are all
    texts if the model knows no language.  Ties go to the first language in
    code-point order.  Columns named lang_pred or score are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        for piece in scan.pieces(batches, "text", scan.PIECE_BYTES // 2):
            best, score = np.full(piece.num_rows, len(names) - 1), np.zeros(piece.num_rows)
            if len(names) > 1:
                totals, words = shared.value.score(piece.column("text").to_pylist())
                best = np.where(words > 0, totals.argmax(axis=1), best)
                score = np.where(words > 0, 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(names[best], pa.string()), pa.array(score)],
                [*piece.schema.names, "lang_pred", "score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(run, schema)
