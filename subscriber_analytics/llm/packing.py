"""Pack documents into training sequences of fixed length."""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.llm.tables import written


def best_fit(pieces: list[tuple[int, int, int]], capacity: int) -> list[int]:
    """Bin number of each (size, source bit, cluster bit) piece.

    Pieces go in order of falling size.  Bins are kept in order of free room
    and carry the sources and clusters they hold as bit sets.  The search
    starts at the tightest bin with room and moves to the next larger until
    one holds neither the piece's source nor its cluster.
    """
    bins: list[tuple[int, int]] = []  # (free room, bin number), sorted
    held: list[int] = []
    chosen = [0] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: (-pieces[i][0], i)):
        size, *bits = pieces[i]
        mark = sum(1 << b for b in bits)
        at = bisect_left(bins, (size, -1))
        while at < len(bins) and held[bins[at][1]] & mark:
            at += 1
        if at < len(bins):
            room, number = bins.pop(at)
        else:
            room, number = capacity, len(held)
            held.append(0)
        held[number] |= mark
        insort(bins, (room - size, number))
        chosen[i] = number
    return chosen


def pack_documents(sized: DataFrame, capacity: int = 2048, group_rows: int = 4000) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` words.

    ``sized`` has doc_id, size, source and cluster (equal for copies).  No
    sequence holds two documents of one source or of one cluster.  A longer
    document first fills whole sequences of its own; its rest is packed like a
    document.  Documents are dealt at random into groups of about
    ``group_rows``, and each group is packed by itself, so no group grows with
    the input.

    Returns doc_id, start (first word of the piece), words, sequence (number)
    and free (words left in that sequence).  Documents of size 0 or null get
    one row with null sequence.  Null sources count as one source; a null
    cluster is the document's own.  Every row counts as a document, also
    without an id or with one that repeats.
    """
    sized = written(sized.select("doc_id", "size", "source", "cluster", F.monotonically_increasing_id().alias("row")), "sizes")
    sized = sized.select("doc_id", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                         F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("")).alias("source"),
                         F.coalesce(F.xxhash64("cluster") + F.when(F.col("cluster").isNotNull(), 0),
                                    F.xxhash64(F.lit("own"), "row")).alias("cluster"), "row")
    groups = max(1, -(-sized.count() // group_rows))

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("size", "ascending"), ("row", "ascending")])
        source, cluster = (table.column(c).combine_chunks().dictionary_encode().indices.to_pylist()
                           for c in ("source", "cluster"))
        sources = max(source, default=0) + 1
        sizes, ids = table.column("size").to_pylist(), table.column("doc_id").to_pylist()
        some = [i for i, size in enumerate(sizes) if size % capacity]
        numbers = best_fit([(sizes[i] % capacity, source[i], sources + cluster[i]) for i in some], capacity)
        free, base = [capacity] * (max(numbers, default=-1) + 1), key[0].as_py() << 32
        for i, number in zip(some, numbers):
            free[number] -= sizes[i] % capacity
        rows = [(ids[i], sizes[i] - sizes[i] % capacity, sizes[i] % capacity, base + n, free[n])
                for i, n in zip(some, numbers)]
        last = len(free)
        for doc_id, size in zip(ids, sizes):
            for start in range(0, size - capacity + 1, capacity):
                rows.append((doc_id, start, capacity, base + last, 0))
                last += 1
            if not size:
                rows.append((doc_id, 0, 0, None, None))
        return pa.table([pa.array(x, pa.int64()) for x in zip(*rows)], ["doc_id", "start", "words", "sequence", "free"])

    return (sized.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
            .groupBy("group").applyInArrow(pack, "doc_id long, start long, words long, sequence long, free long"))
