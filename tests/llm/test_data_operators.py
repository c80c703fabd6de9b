"""Mixing, packing, archives and vector operators on small made-up rows."""

import hashlib
import struct

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from subscriber_analytics.llm import web_archive
from subscriber_analytics.llm.packing import pack_documents
from subscriber_analytics.llm.queries import mixed_documents, packed_documents
from subscriber_analytics.llm.source_mix import mix_sources, shuffled_shards, split_blocks, target_sizes
from subscriber_analytics.llm.vector_duplicates import near_duplicate_vectors
from subscriber_analytics.llm.vector_search import nearest_neighbours


def test_targets_share_what_full_sources_cannot_take():
    assert target_sizes([10, 100, 100], [3, 1, 2], 150, 2) == pytest.approx([20, 130 / 3, 260 / 3])
    assert target_sizes([0, 10], [1, 1], 15, 2) == [0, 15]


def test_splitting_meets_every_quota():
    quotas = np.array([1000, 0, 17, 3])
    table = split_blocks(quotas, 7, np.random.default_rng(1))
    assert (table.sum(axis=1) == quotas).all() and (table >= 0).all()
    assert table.sum(axis=0).max() - table.sum(axis=0).min() <= 3


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (1 + i % 9), ["a", "b", "c", None][min(i % 7, 3)]) for i in range(3000)] + [(5000, None, "a"), (5001, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {name: F.lit(name) for name in ("size", "order", "block", "source_key", "unit")})
    weights = lambda names: [1.0 for _ in names]
    mix = mix_sources(docs, weights, share=1.0, block_rows=50).cache()
    drawn = mix.where("shard is not null")
    taken = {r.source: r for r in drawn.groupBy("source").agg(F.sum("size").alias("n"), F.max("target").alias("t")).collect()}
    assert set(taken) == {"a", "b", "c", None}
    assert {s: r.n for s, r in taken.items()} == pytest.approx({s: r.t for s, r in taken.items()}, abs=9)  # less than the longest document
    assert drawn.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2
    assert mix.select("doc_id").distinct().count() == len(rows)
    again = mix_sources(docs, weights, share=1.0, block_rows=50)
    assert sorted(map(str, again.collect())) == sorted(map(str, mix.collect()))
    assert mix.select("order", "block", "source_key", "unit").distinct().collect() == [("order", "block", "source_key", "unit")]
    shards = shuffled_shards(mix).collect()
    assert len(shards) == drawn.count() and len({r.shard for r in shards}) > 5
    for shard in {r.shard for r in shards}:  # together, in random order, from all sources
        at = [i for i, r in enumerate(shards) if r.shard == shard]
        ids = [shards[i].doc_id for i in at]
        assert at == list(range(at[0], at[0] + len(at))) and ids != sorted(ids)
    assert mix_sources(docs.limit(0), weights).collect() == []


def test_no_document_is_mixed_more_than_twice(spark, tmp_path):
    # Made-up texts; one document is delivered twice, some have no id.
    rows = [(i, "a b c", "x") for i in range(20)] + [(500, "w " * 10, "x")] * 2 + [(None, "one two", "y")] * 2 + [(600, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = mixed_documents(spark, str(tmp_path)).collect()
    assert len(got) == 23 and all(r.taken in (0, r["size"], 2 * r["size"]) for r in got)
    assert mixed_documents(spark, str(tmp_path)).columns == ["doc_id", "size", "source_size", "target", "taken"]


def test_documents_without_an_id_are_packed_apart(spark):
    rows = [(None, 10, f"s{i}", None) for i in range(300)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, size long, source string, cluster long"), 100, group_rows=30)
    assert packed.groupBy("sequence").count().agg(F.sum("count"), F.max("count")).first() == (300, 10)


def test_packing_keeps_conflicts_apart(spark):
    rows = [(i, (i * 37) % 250, f"s{i % 5}" if i % 11 else None, i // 3 if i % 4 else None) for i in range(1500)]
    rows += [(2000, None, "s", None), (2001, 0, None, 1)]
    schema = "doc_id long, size long, source string, cluster long"
    packed = pack_documents(spark.createDataFrame(rows, schema), capacity=100, group_rows=400).collect()
    info, bins, words = {r[0]: r for r in rows}, {}, {}
    for r in packed:
        words[r.doc_id] = words.get(r.doc_id, 0) + r.words
        if r.sequence is not None:
            bins.setdefault(r.sequence, []).append(r)
    assert words == {r[0]: r[1] or 0 for r in rows}
    for held in bins.values():
        assert sum(r.words for r in held) + held[0].free == 100
        assert len({info[r.doc_id][2] for r in held}) == len(held)
        clusters = [info[r.doc_id][3] for r in held if info[r.doc_id][3] is not None]
        assert len(set(clusters)) == len(clusters)
    assert pack_documents(spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("copies", [1, 60])
def test_archives_return_what_was_written(spark, copies):
    # Invented pages; with 60 copies there are enough records for a dictionary.
    html = [("long page é " * 200), "short", None, "", "\r\n\r\nodd", "x" * 200_000]
    rows = [(i * 10 + j, f"http://example.org/{i} {j}\né", h) for i in range(copies) for j, h in enumerate(html)]
    folder = web_archive.archive_folder(spark)
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in web_archive.read_archives(spark, folder).collect()}
    assert len(got) == len(rows)
    for page_id, _, text in rows:
        r, last = got[page_id], (copies - 1) * 10 + page_id % 10
        if len(text or "") >= 1000 and page_id != last:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", last, None)
            assert r.payload_digest == got[last].payload_digest
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, (text or "").encode())
        assert r.payload_bytes == len((text or "").encode())


def test_damaged_records_are_reported():
    data = web_archive.record(1, "u", b"abc", "a9993e364706816aba3e25717850c26c9cd0d89d", 3, None, "2026-01-01T00:00:00Z")
    assert web_archive.parse_record(data)["payload"] == b"abc"
    for bad in (data[:-1], data.replace(b"abc", b"abd"), data.replace(b"WARC-Date", b"X-Date")):
        with pytest.raises(ValueError):
            web_archive.parse_record(bad)


@pytest.mark.parametrize("packed", [False, True])
def test_archives_of_other_writers_may_compress_their_dictionary(packed):
    pages = [f"made-up page {i}, {i * i} ".encode() * 20 for i in range(300)]
    records = [web_archive.record(i, "u", x, hashlib.sha1(x).hexdigest(), len(x), None, "2026-01-01T00:00:00Z")
               for i, x in enumerate(pages)]
    learned = zstandard.train_dictionary(8 << 10, records)
    stored = zstandard.ZstdCompressor().compress(learned.as_bytes()) if packed else learned.as_bytes()
    head = struct.pack("<II", web_archive.DICTIONARY_FRAME, len(stored)) + stored
    body = b"".join(map(zstandard.ZstdCompressor(dict_data=learned).compress, records))
    assert [r["payload"] for r in web_archive.read_records(head + body)] == pages
    if packed:
        cut = struct.pack("<II", web_archive.DICTIONARY_FRAME, len(stored) - 9) + stored[:-9]
        with pytest.raises(ValueError):
            next(web_archive.read_records(cut + body))


def made_up_vectors():
    rng = np.random.default_rng(4)
    base = rng.standard_normal((400, 16))
    near = base[:80] + rng.standard_normal((80, 16)) * 0.15
    rows = [(i, v.tolist()) for i, v in enumerate([*base, *near, *[base[7]] * 30])]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], []]
    return rows, [(1000 + i, v) for i, v in enumerate(odd)]


@pytest.mark.parametrize("cell_rows", [8192, 40])
def test_nearest_neighbours(spark, cell_rows):
    rows, odd = made_up_vectors()
    short = [(2000 + i, [float(i % 7), 1.0, -1.0]) for i in range(50)]
    table = spark.createDataFrame(rows + short + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(table, F.col("id") % 20 == 0, 10, cell_rows=cell_rows).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    hits = 0
    for side in (rows, short):
        ids, vectors = np.array([r[0] for r in side]), np.array([r[1] for r in side])
        for q in np.flatnonzero(ids % 20 == 0):
            exact = vectors @ vectors[q]
            found, scores = got.pop(ids[q]), dict(zip(ids.tolist(), exact))
            assert [r.rank for r in found] == list(range(1, 11))
            assert [r.score for r in found] == pytest.approx([scores[r.vec_id] for r in found], rel=1e-12)
            order = [(-r.score, r.vec_id) for r in found]
            assert order == sorted(order) and ids[q] not in {r.vec_id for r in found}
            exact[q] = -np.inf
            hits += len(set(ids[np.lexsort((ids, -exact.round(9)))[:10]].tolist()) & {r.vec_id for r in found})
    assert not got and hits >= 0.9 * 10 * (len(rows) / 20 + 3)
    assert nearest_neighbours(table.limit(0), F.col("id") % 20 == 0).collect() == []


def test_near_duplicate_vectors(spark):
    rows, odd = made_up_vectors()
    got = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), block_rows=32).collect()}
    vectors = np.array([r[1] for r in rows])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    assert len(got) == len(rows) + len(odd)
    found, real = sum(r.n_links for r in got.values()), int(linked.sum()) - len(rows)
    assert 0.95 * real <= found <= real
    assert all(got[i].n_links <= linked[i].sum() - 1 for i in range(len(rows)))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)
    assert got[509].component_id == 7
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).collect() == []


def test_near_copies_are_packed_apart(spark, tmp_path):
    # Made-up texts from two sources that differ in one word.
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, "a", text), (2, "b", text.replace("word30", "other"))]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert len({r.sequence for r in packed_documents(spark, str(tmp_path)).collect()}) == 2


@pytest.mark.parametrize("cosine", [0.93, 0.97])
def test_large_group_of_distinct_near_copies(spark, cosine):
    # Made-up vectors: a third of them lie around one, at this cosine to each other on average.
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6000, 64))
    vectors[::3] = vectors[0] / np.linalg.norm(vectors[0]) + vectors[::3] * np.sqrt((1 / cosine - 1) / 64)
    vectors[0] = vectors[3]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    expected = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in near_duplicate_vectors(rows).collect()}
    assert sum(got.values()) >= 0.99 * expected.sum()
    assert all(got[i] <= n for i, n in enumerate(expected))


def test_two_near_copies_alone(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.1])], "vec_id long, embedding array<double>")
    assert {(r.vec_id, r.n_links, r.component_id) for r in near_duplicate_vectors(rows).collect()} == {(1, 1, 1), (2, 1, 1)}


def test_links_among_vectors_that_lie_close_together(spark):
    # Made-up vectors with a mean cosine of 0.85, a few of them near copies of another one.
    rng = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=1)[:, None]
    vectors = unit(np.sqrt(0.85) * np.eye(64)[0] + np.sqrt(0.15) * unit(rng.normal(size=(5000, 64))))
    vectors = np.vstack([vectors, unit(vectors[:300] + rng.normal(size=(300, 64)) * 0.02)])
    expected = int((vectors @ vectors.T >= 0.95).sum()) - len(vectors)
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = sum(r.n_links for r in near_duplicate_vectors(rows).collect())
    assert 0.9 * expected <= found <= expected


def test_vectors_of_any_length_and_size_are_linked(spark):
    rows = [(1, [1e-200, 0.0]), (2, [1e-200, 1e-203]), (3, [1e200, 1e199]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 0.1, 0.0]), (6, [2.0])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (1, 4), 5: (1, 4), 6: (0, 6)}
