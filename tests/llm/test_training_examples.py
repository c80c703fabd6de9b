"""Hard negatives, fill-in-the-middle documents and quality scores on small
made-up rows."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from subscriber_analytics.llm.fill_middle import TokenList, fill_in_middle, restored
from subscriber_analytics.llm.hard_negatives import Summaries, hard_negatives
from subscriber_analytics.llm.quality import fit, learn_quality, score_quality

VECTORS = "vec_id long, embedding array<float>, label int"


def plain_negatives(rows):
    """Every score of every anchor, compared one by one."""
    found = set()
    for anchor, a, mine in (r for r in rows if r[0] % 10 == 0):
        scored = sorted((-sum(int(np.floor(256 * x)) * int(np.floor(256 * y)) for x, y in zip(a, b)), name, label)
                        for name, b, label in rows if name != anchor and len(a) == len(b))
        for match, positive, _ in [s for s in scored if s[2] == mine][:5]:
            near = [s for s in scored if s[2] != mine and 80 * -match <= 100 * -s[0] <= 100 * -match][:5]
            found |= {(anchor, positive, rank, s[1], -match, -s[0]) for rank, s in enumerate(near, 1)}
    return found


def test_hard_negatives_equal_scoring_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 7))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 4] + rng.normal(size=7) * 0.6], i // 3 % 3) for i in range(300)]
    rows += [(1000 + i, rows[20][1], i % 2) for i in range(60)]  # one very common vector
    rows += [(2000, [0.0] * 7, 1), (2010, [1.0, 2.0], 0), (2011, [1.0, 2.0], 0), (2012, [1.0, 1.9], 1)]
    odd = [(3000, None, 1), (3010, [float("nan")] * 7, 1), (3020, [1.0, None], 1), (3030, [1.0] * 7, None), (None, [1.0] * 7, 1)]
    table = spark.createDataFrame(rows + odd + rows[:5], VECTORS).withColumn("size", F.lit("other"))
    for blocks in ({}, {"block_rows": 70, "block_anchors": 9}):
        got = [tuple(r) for r in hard_negatives(table, F.col("id") % 10 == 0, **blocks).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_negatives(rows)
    assert hard_negatives(table.limit(0), F.col("id") % 10 == 0).collect() == []


def test_segment_bounds_hold_every_score():
    rng = np.random.default_rng(4)
    a, b = rng.integers(-300, 300, (20, 37)), rng.integers(-300, 300, (50, 37))
    widths = []
    for level in range(3):
        low, high = Summaries(a).bounds(Summaries(b), level, np.arange(20), np.arange(50))
        assert (low <= a @ b.T).all() and (a @ b.T <= high).all()
        widths.append((high - low).mean())
    assert widths == sorted(widths, reverse=True)


def test_token_list_reaches_every_rank():
    for n in (0, 1, 16, 17, 300, 5000):
        widths = np.random.default_rng(n).integers(1, 9, n)
        tokens = TokenList(widths)
        assert [tokens.characters_before(rank) for rank in range(n + 1)] == [0, *np.cumsum(widths)]


def test_middle_is_cut_at_the_drawn_tokens(spark):
    # Invented texts, some of them deliberately strange.
    texts = [None, "", " ", "one", " one  two\n", "ñandú — 漢字 🙂 end", "has <S> inside", "a\x0bb\x1fc d", "< P> <", "w " * 9000]
    rows = [(i, texts[i % len(texts)], "kept") for i in range(400)] + [(None, "no key here", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").withColumn("n", F.lit("other"))
    got = fill_in_middle(docs).withColumn("again", restored()).collect()
    token = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "spm", "psm"}
    for r in got:
        text = r.text or ""
        ends = [0, *(m.end() for m in token.finditer(text))]
        n = len(ends) - 1
        digest = hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
        first, second = sorted(ends[x % (n + 1)] for x in h[:2])
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        plain = not text or "<S>" in text or h[2] % 100 >= 50
        form = "plain" if plain else "spm" if h[3] % 100 < 80 else "psm"
        output = {"plain": text, "spm": f"<S>{suffix}<P>{prefix}<M>{middle}", "psm": f"<P>{prefix}<S>{suffix}<M>{middle}"}[form]
        assert (r.n, r.form, r.output, r.again) == (n, form, output, text)
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if plain else (len(prefix), len(middle)))
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(5).random((4000, 3))
    good = (x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)
    score = fit(x[:3000], good[:3000]).score(x[3000:])
    assert ((score > 0.5) == good[3000:]).mean() > 0.9


def test_quality_is_learned_from_labelled_texts(spark):
    # Made-up texts: sentences are good, shouting and strings of symbols are not.
    rng = np.random.default_rng(6)
    words = [" ".join("".join(rng.choice(list("abcdefgh"), rng.integers(1, 9))) for _ in range(rng.integers(5, 200)))
             for _ in range(600)]
    texts = [(i, w.capitalize() + "." if i % 4 else w.upper() + "!!" if i % 8 else w.replace(" ", " ### "))
             for i, w in enumerate(words)]
    docs = spark.createDataFrame(texts + [(1000, None), (1001, ""), (1002, "x" * 300_000), (None, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(5, 1), (None, 1), (6, None), (9999, 0)],
                                   "doc_id long, quality int")
    scored = score_quality(docs.withColumn("score", F.lit("other")), learn_quality(docs, labels)).collect()
    assert len(scored) == 604 and all(0 <= r.score <= 1 for r in scored)
    held_out = [r for r in scored if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert np.mean([(r.score > 0.5) == (r.doc_id % 4 > 0) for r in held_out]) > 0.95
    blind = learn_quality(docs, labels.limit(0))
    assert all(r.score == pytest.approx(0.5) for r in score_quality(docs, blind).collect())
    assert score_quality(docs.limit(0), blind).collect() == []
