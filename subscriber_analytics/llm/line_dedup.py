"""Delete later copies of repeated runs of lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_analytics.llm import scan
from subscriber_analytics.llm.tables import set_aside


def _runs(min_words: int):
    """For each non-blank line the names of the shortest runs of lines that
    begin and that end with it and hold ``min_words`` words.

    Every line of a longer run lies in one of these that is part of the run,
    so whatever repeats, however long, is covered to its first and last line.

    Names of 1, 2, 4, ... lines are built by prefix doubling: the name of 2d
    lines combines those of d lines at the start and d lines further on.  Two
    overlapping names cover any length between.  Being hashes, equal runs get
    equal names on every machine without exchanging ranks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in scan.pieces(batches, "text"):
            data, bounds = scan.text_bytes(piece.column("text"))
            starts, ends, _ = scan.split_words(data, bounds)
            breaks = np.unique(np.r_[bounds, np.flatnonzero(data == 10)])
            first = np.unique(np.searchsorted(starts, breaks))  # first word of each non-blank line
            first, last = first[:-1], first[1:]
            if not len(first):
                continue
            total, down = scan._prefix(scan.word_hashes(data, starts, ends))
            names = [scan.mix((total[last] - total[first]) * down[first])]
            doc = np.searchsorted(bounds, starts[first], side="right") - 1
            begin = np.searchsorted(doc, np.arange(len(bounds)))
            line = np.arange(len(first))
            until = np.searchsorted(last, first + min_words) + 1  # end of the shortest long enough run from each line
            since = np.searchsorted(first, last - min_words, side="right") - 1  # start of the one that ends with it
            ahead = np.flatnonzero(until <= begin[doc + 1])  # runs inside the document
            back = np.flatnonzero((since >= begin[doc]) & (until[since] != line + 1))  # those not among them yet
            at = np.r_[ahead, since[back]]
            size = np.r_[until[ahead], back + 1] - at
            if not len(at):
                continue
            while (1 << len(names)) <= size.max():
                names.append(scan.mix(names[-1] * np.uint64(31) + np.roll(names[-1], -(1 << len(names) - 1))))
            level = np.frexp(size)[1] - 1
            table = np.stack(names)
            name = scan.mix(table[level, at] * np.uint64(31) + table[level, at + size - (1 << level)]
                            + size.astype(np.uint64))
            doc = doc[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(name.view(np.int64)), piece.column("doc_id").take(pa.array(doc)),
                 piece.column("version").take(pa.array(doc)), pa.array((at - begin[doc]).astype(np.int32)),
                 pa.array(size.astype(np.int32))], ["name", "doc_id", "version", "at", "size"])
    return run


def drop_repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """Delete every line that lies in a run of lines which also occurs
    earlier: in a document with a smaller id, or before it in the same one.

    A run counts from ``min_words`` words on, so that short lines such as
    headings stay unless they repeat together with their surroundings.  Lines
    are compared by their words; blank lines are skipped in the comparison and
    never deleted.  The first of several equal runs stays.

    Returns the rows and columns of ``docs`` with ``text`` shortened, plus
    n_lines (non-blank lines) and n_removed.  Columns of these names are
    replaced.  A null text stays null with 0 lines.  Rows without a doc_id are
    returned unchanged.  Rows equal in id and text count as one document.
    """
    docs, back = set_aside(docs, ["doc_id", "text"])
    docs = docs.withColumn("version", F.xxhash64("text"))
    runs = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "version", "text").where("doc_id is not null")
            .mapInArrow(_runs(min_words), "name long, doc_id long, version long, at int, size int"))
    place = F.struct("doc_id", "version", "at")
    repeated = (runs.groupBy("name").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1"))
    gone = (runs.join(repeated, "name").where(place > F.col("earliest"))
            .groupBy("doc_id", "version").agg(F.collect_set(F.struct("at", "size")).alias("_gone")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in scan.pieces(batches, "text"):
            texts, counts, removed = piece.column("text").to_pylist(), [], []
            for i, spans in enumerate(piece.column("_gone")):
                lines = (texts[i] or "").encode().split(b"\n")
                filled = [j for j, line in enumerate(lines) if line.split()]
                cut: set[int] = set()
                if spans.values is not None:
                    at, size = (x.to_numpy() for x in spans.values.flatten())
                    cut = {filled[j] for j in scan.ranges(at.astype(np.int64), size.astype(np.int64)).tolist()}
                    texts[i] = b"\n".join(line for j, line in enumerate(lines) if j not in cut).decode()
                counts.append(len(filled))
                removed.append(len(cut))
            columns = {name: piece.column(name) for name in kept_columns} | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_pydict(columns | {"n_lines": pa.array(counts, pa.int64()),
                                                        "n_removed": pa.array(removed, pa.int64())})

    kept_columns = [c for c in docs.columns if c != "version"]
    joined = docs.join(gone, ["doc_id", "version"], "left").select(*kept_columns, "_gone")
    counts = [T.StructField(name, T.LongType()) for name in ("n_lines", "n_removed")]
    return back(joined.mapInArrow(run, T.StructType([*joined.drop("_gone").schema, *counts])), "n_lines", "n_removed")
