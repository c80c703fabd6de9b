"""Find every window of text that also occurs elsewhere, without moving all
windows through a shuffle.

A window is ``width`` consecutive symbols (words or bytes) of one document.
Each window is represented by its anchor, the run of ``gram`` symbols in it
with the smallest hash.  Equal windows have equal anchors, and neighbouring
windows mostly share one, so anchors are few.  The steps are:

1. list each document's anchors with the stretch of text whose windows they
   represent, and count equal anchors;
2. cut out the stretches whose anchor occurs more than once and bring those
   with equal anchors together;
3. compare all windows of such stretches and return the covered spans.

Anchors that occur very often (a passage in a large share of all documents)
are not brought together: their windows are compared one by one through a
grouped count, which Spark aggregates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.llm import scan
from subscriber_analytics.llm.tables import written

#: Occurrences from which an anchor's windows are compared one by one.
FREQUENT_ANCHOR = 50_000
#: Bytes of text hashed at a time; every byte takes about a hundred in working arrays.
SMALL_PIECE = scan.PIECE_BYTES // 4


@dataclass(frozen=True)
class Symbols:
    """What a window consists of: ``width`` words or bytes, with anchors of
    ``gram`` of them."""

    words: bool
    width: int
    gram: int

    def read(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first byte and end byte of each symbol, and the symbol
        bounds between texts; bytes count from the start of the column."""
        data, bounds = scan.text_bytes(column)
        if not self.words:
            return scan.byte_values(data), None, None, bounds
        starts, ends, word_bounds = scan.split_words(data, bounds)
        return scan.word_hashes(data, starts, ends), starts, ends, word_bounds


def repeated_spans(docs: DataFrame, symbols: Symbols, later_only: bool,
                   frequent: int = FREQUENT_ANCHOR) -> DataFrame:
    """Spans of symbols covered by repeated windows.

    ``docs`` has unique ``doc_id`` and ``text``.  Returns ``doc_id`` and
    ``spans``, an array of (start, end) symbol positions that may overlap,
    for each document that has any.  With ``later_only`` a window counts if
    an equal one starts earlier (smaller doc_id, or earlier in the same
    document), otherwise if an equal one starts anywhere else.
    """
    stretches = docs.mapInArrow(_stretches(symbols), "anchor long, doc_id long, at int, head int, tail int")
    # Counts come from a table of their own, so that adaptive execution can split a frequent anchor in the join.
    counts = written(stretches.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "anchor-counts")
    shared = written(stretches.join(counts, "anchor"), "anchors")
    spans = _spans_of_rare_anchors(docs, shared.where(F.col("n") < frequent), symbols, later_only)
    often = shared.where(F.col("n") >= frequent)
    if not often.isEmpty():
        spans = spans.union(_spans_of_frequent_anchors(docs, often, symbols, later_only))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _stretches(symbols: Symbols) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in scan.pieces(batches, "text", SMALL_PIECE):
            values, starts, ends, bounds = symbols.read(piece.column("text"))
            count = len(values) - symbols.width + 1
            if count <= 0:
                continue
            grams = scan.rolling(values, symbols.gram)
            place = np.uint64((1 << len(grams).bit_length()) - 1)
            least = scan.sliding_min((grams & ~place) | np.arange(len(grams), dtype=np.uint64),
                                     symbols.width - symbols.gram + 1)
            whole = np.zeros(count + 2, bool)  # windows inside one text, with an end mark on both sides
            for a, b in zip(bounds, bounds[1:]):
                whole[a + 1:max(a, b - symbols.width + 1) + 1] = True
            anchor = (least & place).astype(np.int64)
            moved = np.r_[True, anchor[1:] != anchor[:-1], True]
            first = np.flatnonzero(whole[1:-1] & (~whole[:-2] | moved[:-1]))
            last = np.flatnonzero(whole[1:-1] & (~whole[2:] | moved[1:]))
            doc = np.searchsorted(bounds, first, side="right") - 1
            head, tail = first, last + symbols.width
            if symbols.words:
                _, byte_bounds = scan.text_bytes(piece.column("text"))
                head, tail = starts[first] - byte_bounds[doc], ends[last + symbols.width - 1] - byte_bounds[doc]
            else:
                head, tail = head - bounds[doc], tail - bounds[doc]
            ids = piece.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[anchor[first]].view(np.int64)), pa.array(ids[doc]),
                 *(pa.array(x.astype(np.int32)) for x in (first - bounds[doc], head, tail))],
                ["anchor", "doc_id", "at", "head", "tail"])
    return run


def _cut(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """The text of each stretch: doc_id, anchor, at, text."""
    wanted = shared.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "at", "head", "tail")).alias("cuts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in scan.pieces(batches, "text"):
            cuts = piece.column("cuts")
            data, bounds = scan.text_bytes(piece.column("text"))
            lengths = pa.compute.fill_null(pa.compute.list_value_length(cuts), 0).to_numpy(zero_copy_only=False)
            anchor, at, head, tail = (x.to_numpy(zero_copy_only=False) for x in cuts.flatten().flatten())
            doc = np.repeat(np.arange(len(lengths)), lengths)
            if not len(doc):
                continue
            sizes = (tail - head).astype(np.int64)
            for some in np.array_split(np.arange(len(doc)), max(1, int(sizes.sum()) // scan.PIECE_BYTES)):
                body = data[scan.ranges(bounds[doc[some]] + head[some], sizes[some])]
                offsets = np.r_[0, np.cumsum(sizes[some])].astype(np.int32)
                text = pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(offsets), pa.py_buffer(body)])
                ids = piece.column("doc_id").to_numpy(zero_copy_only=False)[doc[some]]
                yield pa.RecordBatch.from_arrays([pa.array(anchor[some]), pa.array(ids), pa.array(at[some]), text],
                                                 ["anchor", "doc_id", "at", "text"])

    # A left join, so that this and the caller's join read the texts through the same exchange.
    return (docs.join(wanted, "doc_id", "left")
            .mapInArrow(run, "anchor long, doc_id long, at int, text binary"))


def _windows(column: pa.Array, symbols: Symbols) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every window in each text, its text and its place there."""
    values, _, _, bounds = symbols.read(column)
    counts = np.maximum(np.diff(bounds) - symbols.width + 1, 0)
    hashes = scan.rolling(values, symbols.width)[scan.ranges(bounds[:-1], counts)]
    return hashes, np.repeat(np.arange(len(counts)), counts), scan.ranges(np.zeros(len(counts), np.int64), counts)


def _repeated_windows(table: pa.Table, symbols: Symbols, later_only: bool,
                      limit: int = 3 * scan.PIECE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of the rows of ``table`` repeat another one with the same
    anchor, and the bounds between the rows' windows.

    A window's hash takes many times the memory of its text.  Where the texts
    hold more than ``limit`` bytes, their windows are therefore compared in
    several passes, each with a share of all hashes.
    """
    batches = table.select(["text", "anchor"]).to_batches()
    passes = 1 + sum(pa.compute.binary_length(table.column("text")).to_numpy()) // limit
    hits, counts = [], []
    for share in range(passes):
        hashes, places, anchors, before = [], [], [], 0
        for piece in scan.pieces(iter(batches), "text", min(limit, SMALL_PIECE)):
            found, row, _ = _windows(piece.column("text"), symbols)
            mine = np.flatnonzero(found % np.uint64(passes) == share)
            hashes.append(found[mine])
            places.append(before + mine)
            anchors.append(piece.column("anchor").to_numpy()[row[mine]])
            before += len(found)
            if share == 0:
                counts.append(np.bincount(row, minlength=piece.num_rows))
        hashes, places, anchors = map(np.concatenate, (hashes, places, anchors))
        order = np.argsort(hashes, kind="stable")
        same = (hashes[order[1:]] == hashes[order[:-1]]) & (anchors[order[1:]] == anchors[order[:-1]])
        hits += [places[order[1:][same]]] if later_only else [places[order[1:][same]], places[order[:-1][same]]]
    repeated = np.zeros(before, bool)
    repeated[np.concatenate(hits)] = True
    return repeated, np.r_[0, np.cumsum(np.concatenate(counts))]


def _spans_of_rare_anchors(docs: DataFrame, shared: DataFrame, symbols: Symbols, later_only: bool) -> DataFrame:
    def compare(table: pa.Table) -> pa.RecordBatch:
        repeated, bounds = _repeated_windows(table, symbols, later_only)
        edge = np.zeros(len(repeated) + 1, bool)
        edge[bounds] = True
        hit = np.r_[False, repeated, False]
        first = np.flatnonzero(hit[1:-1] & (~hit[:-2] | edge[:-1]))
        last = np.flatnonzero(hit[1:-1] & (~hit[2:] | edge[1:]))
        row = np.searchsorted(bounds, first, side="right") - 1
        start = table.column("at").to_numpy()[row] + first - bounds[row]
        return pa.RecordBatch.from_arrays(
            [pa.array(table.column("doc_id").to_numpy()[row]), pa.array(start.astype(np.int32)),
             pa.array((start + last - first + symbols.width).astype(np.int32))], ["doc_id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows of the anchor that the next batch may continue
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
            if cut == 0 and held and len(anchor) and held[-1].column("anchor")[-1].as_py() == anchor[0]:
                held.append(batch)
                continue
            done = [*held, batch.slice(0, cut)]
            if sum(x.num_rows for x in done):
                yield compare(pa.Table.from_batches(done))
            held = [batch.slice(cut)]
        if sum(x.num_rows for x in held):
            yield compare(pa.Table.from_batches(held))

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (_cut(docs, shared).repartition(partitions, "anchor").sortWithinPartitions("anchor", "doc_id", "at")
            .mapInArrow(run, "doc_id long, start int, end int"))


def _spans_of_frequent_anchors(docs: DataFrame, shared: DataFrame, symbols: Symbols, later_only: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in scan.pieces(batches, "text", SMALL_PIECE):
            hashes, row, place = _windows(piece.column("text"), symbols)
            start = piece.column("at").to_numpy()[row] + place
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece.column("anchor").to_numpy()[row]), pa.array(hashes.view(np.int64)),
                 pa.array(piece.column("doc_id").to_numpy()[row]), pa.array(start.astype(np.int32))],
                ["anchor", "hash", "doc_id", "start"])

    windows = _cut(docs, shared).mapInArrow(run, "anchor long, hash long, doc_id long, start int")
    where = F.struct("doc_id", "start")
    known = (windows.groupBy("anchor", "hash").agg(F.count("*").alias("n"), F.min(where).alias("earliest"))
             .where("n > 1"))
    repeated = windows.join(known, ["anchor", "hash"])
    if later_only:
        repeated = repeated.where(where > F.col("earliest"))
    return repeated.select("doc_id", "start", (F.col("start") + symbols.width).alias("end"))
