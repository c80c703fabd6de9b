"""Remove passages that repeat earlier text, by words or by bytes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from subscriber_analytics.llm import scan
from subscriber_analytics.llm.repeated_text import FREQUENT_ANCHOR, Symbols, repeated_spans
from subscriber_analytics.llm.tables import one_row_per_id


def _covered(spans: pa.ListScalar | None, size: int) -> np.ndarray:
    """Which of ``size`` symbols any of the spans covers."""
    depth = np.zeros(size + 1, np.int64)
    if spans is not None:
        start, end = (x.to_numpy() for x in spans.flatten())
        np.add.at(depth, start, 1)
        np.add.at(depth, end, -1)
    return np.cumsum(depth[:-1]) > 0


def _per_document(docs: DataFrame, spans: DataFrame, cut, keep_text: bool) -> DataFrame:
    """Apply ``cut(text, spans)`` -> (size, removed, runs, kept bytes)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in scan.pieces(batches, "text"):
            data, bounds = scan.text_bytes(piece.column("text"))
            data, rows = data.tobytes(), []
            for i, found in enumerate(piece.column("spans")):
                size, removed, runs, kept = cut(data[bounds[i]:bounds[i + 1]], found.values)
                rows.append((size, removed, runs, hashlib.sha256(kept).hexdigest(), kept if keep_text else None))
            size, removed, runs, digest, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), *(pa.array(x, pa.int64()) for x in (size, removed, runs)),
                 pa.array(digest, pa.string()), pa.array(kept, pa.binary())],
                ["doc_id", "size", "removed", "runs", "kept_sha256", "kept"])

    return docs.join(spans, "doc_id", "left").mapInArrow(
        run, "doc_id long, size long, removed long, runs long, kept_sha256 string, kept binary")


def _runs(covered: np.ndarray) -> int:
    return int(covered[:1].sum() + np.count_nonzero(covered[1:] & ~covered[:-1]))


def _cut_words(text: bytes, spans) -> tuple[int, int, int, bytes]:
    words = text.split()
    if spans is None:
        return len(words), 0, 0, b" ".join(words)
    covered = _covered(spans, len(words))
    kept = b" ".join(w for w, c in zip(words, covered.tolist()) if not c)
    return len(words), int(covered.sum()), _runs(covered), kept


def _cut_bytes(text: bytes, spans) -> tuple[int, int, int, bytes]:
    if spans is None:
        return len(text), 0, 0, text
    covered = _covered(spans, len(text))
    return len(text), int(covered.sum()), _runs(covered), np.frombuffer(text, np.uint8)[~covered].tobytes()


def drop_repeated_phrases(docs: DataFrame, words: int = 20, keep_text: bool = True,
                          frequent: int = FREQUENT_ANCHOR) -> DataFrame:
    """Remove every word that lies in a run of ``words`` words which also
    starts earlier (in a document with a smaller id, or before it in the same
    document).

    Runs are gathered by their anchor, a shorter run in them that is chosen by
    its hash, and compared there by 64-bit hashes.  Neighbouring repeated runs
    become one span, and spans are joined per document.

    Returns doc_id, size (words), removed, runs (removed stretches),
    kept_sha256 and kept (remaining words joined by one space, UTF-8; null
    unless ``keep_text``).  A null or empty text has no words.  Rows without
    an id are left out; of rows with the same id the greatest text counts.
    """
    docs = one_row_per_id(docs, "doc_id", "text")
    spans = repeated_spans(docs, Symbols(words=True, width=words, gram=max(1, words * 3 // 10)), True, frequent)
    return _per_document(docs, spans, _cut_words, keep_text)


def drop_repeated_bytes(docs: DataFrame, length: int = 200, keep_text: bool = True,
                        frequent: int = FREQUENT_ANCHOR) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also
    starts anywhere else, in the same document or another.

    Returns doc_id, size (bytes), removed, runs (maximal removed stretches),
    kept_sha256 and kept (remaining bytes; null unless ``keep_text``).  A
    null text is empty.  Rows without an id are left out; of rows with the
    same id the greatest text counts.
    """
    docs = one_row_per_id(docs, "doc_id", "text")
    spans = repeated_spans(docs, Symbols(words=False, width=length, gram=max(1, length // 3)), False, frequent)
    return _per_document(docs, spans, _cut_bytes, keep_text)
