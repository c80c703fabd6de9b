"""Near-duplicate documents by min-max hashing of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.llm import scan
from subscriber_analytics.llm.tables import connected_components, one_row_per_id, written

#: Values in a band and number of bands.  Two texts of similarity s share a
#: band with probability 1 - (1 - s^6)^40: 0.999995 at 0.8, 0.00004 at 0.1.
BAND_VALUES, BANDS = 6, 40

#: Shingles that one side of a block comparison holds at most, on average.
BLOCK_SHINGLES = 500_000


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, bounds = scan.text_bytes(column)
    data = scan.lower_ascii(data)
    starts, ends, at = scan.split_words(data, bounds)
    hashes = scan.word_hashes(data, starts, ends)
    shingles = scan.rolling(hashes, words)
    return [np.unique(shingles[a:b - words + 1]) if b - a >= words else scan.rolling(hashes[a:b], max(b - a, 1))
            for a, b in zip(at.tolist(), at[1:].tolist())]


def _signatures(words: int):
    factors = np.random.default_rng(77).integers(0, 2**63, BANDS * BAND_VALUES // 2, dtype=np.uint64) * 2 + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in scan.pieces(batches, "text"):
            sets = shingle_sets(piece.column("text"), words)
            sizes = np.array([len(x) for x in sets])
            some = np.flatnonzero(sizes)
            digests, bands = np.zeros((2, len(sets)), np.uint64), np.zeros((len(sets), BANDS), np.uint64)
            if len(some):
                shingles = np.concatenate(sets)
                first = np.r_[0, np.cumsum(sizes[some])[:-1]]
                digests[0, some] = np.add.reduceat(shingles, first)
                digests[1, some] = np.add.reduceat(scan.mix(shingles + np.uint64(1)), first)
                for i, factor in enumerate(factors):  # one hash evaluation gives two values
                    hashed = shingles * factor
                    band = i // (BAND_VALUES // 2)
                    for end in (np.minimum, np.maximum):
                        bands[some, band] = scan.mix(bands[some, band] * np.uint64(31) + end.reduceat(hashed, first)
                                                     + np.uint64(band))
            lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32),
                                             pa.array(bands.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(sizes), *(pa.array(x.view(np.int64)) for x in digests), lists],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in scan.pieces([batch], "text_a", scan.PIECE_BYTES // 2):
                keep = []
                for x, y in zip(shingle_sets(piece.column("text_a"), words), shingle_sets(piece.column("text_b"), words)):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
                yield piece.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(docs.toDF("a", "text_a"), "a").join(docs.toDF("b", "text_b"), "b")
            .mapInArrow(run, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` per cent, directly or through others.

    Words are lower-cased in A-Z.  A text with fewer words is one shingle; one
    without words (or null) has none and is in no group but its own.  Each
    permutation contributes its smallest and its largest value to the bands.
    Within a band's bucket every document is compared with the first one;
    documents that are then still outside the first one's group are compared
    with the rest, block by block and without listing the pairs.  Links are
    confirmed on the full sets.

    Returns doc_id, n_shingles, component_id (smallest doc_id of the group)
    and kept (doc_id = component_id).  Rows without an id are left out; of
    rows with the same id the greatest text counts.
    """
    docs = one_row_per_id(docs, "doc_id", "text")
    signed = written(docs.mapInArrow(
        _signatures(words), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "signatures")
    same = ["set_a", "set_b", "n_shingles"]
    first = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    members = signed.select("doc_id", *same).join(first, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first"))
    members = written(members, "copies")

    entries = (signed.join(members.where("doc_id = first and n_shingles > 0").select("doc_id"), "doc_id", "left_semi")
               .select("doc_id", F.col("n_shingles").alias("n"), F.explode("bands").alias("band")))
    leaders = (entries.groupBy("band").agg(F.min(F.struct("doc_id", "n")).alias("leader"), F.count("*").alias("size"))
               .where("size > 1").select("band", "leader"))
    shared = written(entries.join(leaders, "band").where("doc_id <> leader.doc_id"), "buckets")
    wanted = shared.select("doc_id").union(shared.select("leader.doc_id")).distinct()
    docs = written(docs.join(wanted, "doc_id", "left_semi"), "candidates")  # all later steps read only these texts
    alike = f"100 * least({{0}}, {{1}}) >= {percent} * greatest({{0}}, {{1}})"  # sizes that allow the similarity
    pairs = shared.where(alike.format("n", "leader.n")).select(F.col("leader.doc_id").alias("a"), F.col("doc_id").alias("b"))
    links = written(_confirmed(pairs.distinct(), docs, words, percent), "links")
    groups = connected_components(links)

    more = written(_links_between_groups(shared, groups, docs, words, percent), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    return _with_group(members, groups, "first", "component_id").select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def _links_between_groups(shared: DataFrame, groups: DataFrame, docs: DataFrame, words: int,
                          percent: int) -> DataFrame:
    """Links (a, b) that the comparison with each bucket's first document
    left out.

    Only documents outside that document's group can still join something.
    They are compared with all documents that share a bucket led by the same
    group.  Both sides are dealt into blocks of bounded size.
    """
    placed = _with_group(_with_group(shared, groups, "doc_id", "group"), groups, "leader.doc_id", "leading")
    placed = written(placed.select("leading", "doc_id", "n", "group").distinct(), "placed")
    apart = F.col("group") != F.col("leading")
    blocks = (placed.groupBy("leading").agg(F.sum(F.when(apart, F.col("n"))).alias("apart"), F.sum("n").alias("all"))
              .where("apart is not null")
              .select("leading", F.ceil(F.col("apart") / BLOCK_SHINGLES).cast("int").alias("apart"),
                      F.ceil(F.col("all") / BLOCK_SHINGLES).cast("int").alias("all")))
    rows = placed.join(blocks, "leading")

    def side(probe: bool) -> DataFrame:
        own, other = ("apart", "all") if probe else ("all", "apart")
        return (rows.where(apart) if probe else rows).select(
            "leading", "doc_id", "group", F.lit(probe).alias("probe"),
            F.pmod(F.xxhash64("doc_id"), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)).select(
            "leading", "apart", "all", "doc_id", "group", "probe")

    def compare(table: pa.Table) -> pa.Table:
        probe = table.column("probe").to_numpy(zero_copy_only=False)
        ids, group = table.column("doc_id").to_numpy(), table.column("group").to_numpy()
        sets = shingle_sets(table.column("text"), words)
        sizes = np.array([len(x) for x in sets])
        others = np.flatnonzero(~probe)
        others = others[np.argsort(sizes[others], kind="stable")]
        found: list[tuple[int, int]] = []
        if probe.any() and len(others):
            known, place = np.unique(np.concatenate([sets[i] for i in others]), return_inverse=True)
            first = np.r_[0, np.cumsum(sizes[others])]
            for i in np.flatnonzero(probe):
                low = np.searchsorted(100 * sizes[others], percent * sizes[i])
                high = np.searchsorted(percent * sizes[others], 100 * sizes[i], side="right")
                if low >= high:
                    continue
                at = np.minimum(np.searchsorted(known, sets[i]), len(known) - 1)
                mine = np.zeros(len(known), np.int32)
                mine[at[known[at] == sets[i]]] = 1
                common = np.add.reduceat(mine[place[first[low]:first[high]]], first[low:high] - first[low])
                near = others[low:high]
                near = near[(100 * common >= percent * (sizes[i] + sizes[near] - common)) & (group[near] != group[i])]
                found += [(ids[i], ids[near[j]]) for j in np.unique(group[near], return_index=True)[1]]
        return pa.table([pa.array(x, pa.int64()) for x in (zip(*found) if found else ([], []))], ["a", "b"])

    return (side(True).union(side(False)).join(docs, "doc_id").groupBy("leading", "apart", "all")
            .applyInArrow(compare, "a long, b long"))


def _with_group(rows: DataFrame, groups: DataFrame, key: str, name: str) -> DataFrame:
    """Add the group of the document in column ``key``; without links, itself."""
    return (rows.join(groups.toDF("_id", "_group"), F.col(key) == F.col("_id"), "left")
            .withColumn(name, F.coalesce("_group", key)).drop("_id", "_group"))
