"""The queries over whole tables: their columns, and their rows against plain
recomputation."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from subscriber_analytics.llm import queries
from tests.llm.test_text_operators import expected_bytes, expected_phrases


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def documents(spark, tables):
    return {r.doc_id: r for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def vectors(spark, tables):
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    usable = {r.vec_id: np.array(r.embedding, float) for r in rows if r.embedding and None not in r.embedding}
    return {i: v for i, v in usable.items() if np.isfinite(v).all() and v.any()}


def answer(result, columns, key):
    """Rows by ``key``, each of which must be there once, after a look at the columns."""
    assert ", ".join(f"{n} {t}" for n, t in result.dtypes) == columns
    rows = result.collect()
    by_key = {r[key]: r for r in rows}
    assert len(by_key) == len(rows)
    return by_key


def components(ids, links):
    """Smallest id that each id reaches."""
    smallest = {i: i for i in ids}
    while True:
        before = dict(smallest)
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        if smallest == before:
            return smallest


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_near_duplicate_documents(spark, tables, documents):
    got = answer(queries.near_duplicate_documents(spark, tables),
                 "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean", "doc_id")
    sets = {}
    for i, r in documents.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or ""))
        sets[i] = set(zip(words, words[1:])) or ({tuple(words)} if words else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    first = components(sets, links)
    assert links and {i: tuple(r) for i, r in got.items()} == {i: (i, len(s), first[i], first[i] == i) for i, s in sets.items()}


def test_documents_without_repeated_passages(spark, tables, documents):
    texts = [(i, documents[i].text) for i in sorted(documents)]
    got = answer(queries.documents_without_repeated_phrases(spark, tables),
                 "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string", "doc_id")
    assert {i: tuple(r)[1:] for i, r in got.items()} == {
        i: (n, removed, hashlib.sha256(kept).hexdigest()) for i, (n, removed, kept) in expected_phrases(texts, 20).items()}
    got = answer(queries.documents_without_repeated_bytes(spark, tables),
                 "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string", "doc_id")
    assert {i: tuple(r)[1:] for i, r in got.items()} == {
        i: (*counts, hashlib.sha256(kept).hexdigest()) for i, (*counts, kept) in expected_bytes(texts, 200).items()}


def test_document_languages(spark, tables, documents):
    got = answer(queries.document_languages(spark, tables), "doc_id bigint, held_out boolean, lang_pred string, score double", "doc_id")
    assert {i: r.held_out for i, r in got.items()} == {i: is_held_out(i) for i in documents}
    known = {r.lang for r in documents.values()} - {None}
    for i, r in got.items():
        letters = any(c.isalpha() for c in documents[i].text or "")
        assert 0 <= r.score <= 1 and (r.lang_pred in known if letters else r.lang_pred == "und")
    unseen = [r.lang_pred == documents[i].lang for i, r in got.items() if r.held_out and documents[i].lang and r.lang_pred != "und"]
    assert len(unseen) > 20 and np.mean(unseen) > 0.9


def test_nearest_vectors(spark, tables, vectors):
    result = queries.nearest_vectors(spark, tables)
    assert result.dtypes[:4] == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    got = defaultdict(list)
    for r in result.orderBy("query_id", "rank").collect():
        got[r.query_id].append(r)
    assert got.keys() == {i for i in vectors if i % 20 == 0}
    found = 0
    for query, rows in got.items():
        scores = {i: float(vectors[query] @ v) for i, v in vectors.items() if i != query}
        assert [r["rank"] for r in rows] == list(range(1, 21))
        assert [r.score for r in rows] == pytest.approx([scores[r.vec_id] for r in rows], abs=1e-12)
        assert [r.vec_id for r in rows] == [r.vec_id for r in sorted(rows, key=lambda r: (-r.score, r.vec_id))]
        found += len({r.vec_id for r in rows} & set(sorted(scores, key=lambda i: (-scores[i], i))[:20]))
    assert found >= 0.9 * 20 * len(got)


def test_near_duplicate_vectors(spark, tables, vectors):
    got = answer(queries.near_duplicate_vectors(spark, tables),
                 "vec_id bigint, n_links bigint, component_id bigint, kept boolean", "vec_id")
    unit = {i: v / np.linalg.norm(v) for i, v in vectors.items()}
    links = [(a, b) for a in unit for b in unit if a < b and unit[a] @ unit[b] >= 0.95]
    first = components(got, links)
    assert {i: tuple(r) for i, r in got.items()} == {
        i: (i, sum(i in link for link in links), first[i], first[i] == i) for i in got}


def test_archived_pages(spark, tables):
    got = answer(queries.archived_pages(spark, tables),
                 "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint", "page_id")
    payloads = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    last = {x: max(i for i, y in payloads.items() if x == y) for x in payloads.values()}
    for i, x in payloads.items():
        revisit = len(x) >= 1000 and last[x] != i
        assert tuple(got.pop(i)) == (i, len(x), hashlib.sha1(x).hexdigest(), *(("revisit", last[x]) if revisit else ("response", None)))
    assert not got


def test_filled_in_documents(spark, tables, documents):
    got = answer(queries.filled_in_documents(spark, tables),
                 "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output_sha256 string, "
                 "restored_sha256 string", "doc_id")
    digests = {i: hashlib.sha256((r.text or "").encode()).hexdigest() for i, r in documents.items()}
    assert {i: r.restored_sha256 for i, r in got.items()} == digests
    assert all((r.form == "plain") == (r.output_sha256 == digests[i]) == (r.prefix_chars is None) for i, r in got.items())


def test_document_quality(spark, tables, documents):
    got = answer(queries.document_quality(spark, tables), "doc_id bigint, held_out boolean, score double, predicted int", "doc_id")
    assert {i: r.held_out for i, r in got.items()} == {i: is_held_out(i) for i in documents}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())


def test_documents_without_repeated_lines(spark, tables, documents):
    got = {r.doc_id: r for r in queries.documents_without_repeated_lines(spark, tables).collect()}
    assert got.keys() == documents.keys()
    seen = set()
    for i in sorted(documents):
        text, r = documents[i].text or "", got[i]
        if len(text.split()) >= 10 and text in seen:
            assert r.n_removed == r.n_lines  # nothing of a later copy stays
        seen.add(text)
        lines = iter(text.split("\n"))
        assert all(line in lines for line in (r.text or "").split("\n") if r.text)  # what stays is in order
