"""Text operators against plain recomputation on small rows made for the tests."""

import hashlib
import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from subscriber_analytics.llm.language import UNDETERMINED, identify_languages, learn_languages
from subscriber_analytics.llm.line_dedup import drop_repeated_lines
from subscriber_analytics.llm.near_duplicates import near_duplicate_groups
from subscriber_analytics.llm.passage_dedup import drop_repeated_bytes, drop_repeated_phrases
from subscriber_analytics.llm.repeated_text import FREQUENT_ANCHOR, Symbols, _repeated_windows, _stretches

SCHEMA = "doc_id long, text string, n long, start long, version string"


def made_up_texts():
    """Invented word salad with shared passages, copies, odd spacing, and
    empty, missing and long texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    some = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = some(60)
    texts = [f"{some(rng.randint(0, 80))} {passage} {some(rng.randint(0, 80))}" for _ in range(12)]
    texts += [some(150) for _ in range(6)]
    texts += [texts[12], texts[12].upper(), texts[13].replace(" ", "\n\t", 5) + " more", texts[14] + " end"]
    texts += [None, "", "  \n ", "one", "one", "x " * 300, some(20_000), passage]
    return list(enumerate(texts))


def frame(spark, rows):
    """The rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, 2, "v") for i, t in rows], SCHEMA)


def covered(symbols, found, width):
    gone = [False] * len(symbols)
    for start in found:
        gone[start:start + width] = [True] * width
    return gone


def expected_phrases(rows, width):
    seen, result = set(), {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        later = []
        for i in range(len(words) - width + 1):
            key = tuple(words[i:i + width])
            later += [i] if key in seen else []
            seen.add(key)
        gone = covered(words, later, width)
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        result[doc_id] = (len(words), sum(gone), kept)
    return result


def expected_bytes(rows, width):
    places = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - width + 1):
            places.setdefault(data[i:i + width], []).append((doc_id, i))
    result = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = covered(data, [i for i in range(len(data) - width + 1) if len(places[data[i:i + width]]) > 1], width)
        runs = sum(1 for k, _ in itertools.groupby(gone) if k)
        result[doc_id] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return result


@pytest.mark.parametrize("frequent", [FREQUENT_ANCHOR, 3])
@pytest.mark.parametrize("width", [1, 7, 20])
def test_repeated_phrases(spark, width, frequent):
    rows = made_up_texts()
    got = {r.doc_id: r for r in drop_repeated_phrases(frame(spark, rows), width, frequent=frequent).collect()}
    for doc_id, (size, removed, kept) in expected_phrases(rows, width).items():
        assert (got[doc_id]["size"], got[doc_id].removed, bytes(got[doc_id].kept)) == (size, removed, kept)
        assert got[doc_id].kept_sha256 == hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("frequent", [FREQUENT_ANCHOR, 3])
@pytest.mark.parametrize("width", [30, 200])
def test_repeated_bytes(spark, width, frequent):
    rows = made_up_texts()
    got = {r.doc_id: (r["size"], r.removed, r.runs, bytes(r.kept))
           for r in drop_repeated_bytes(frame(spark, rows), width, frequent=frequent).collect()}
    assert got == expected_bytes(rows, width)


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicate_groups(spark, words):
    rows = made_up_texts()
    base = rows[-2][1].split()[:200]
    rng = random.Random(8)
    for i in range(40):  # a family of edited copies, some of them too far apart to be linked directly
        copy = list(base)
        for _ in range(rng.randint(0, 12)):
            copy[rng.randrange(200)] = "edit%d" % rng.randrange(1000)
        rows.append((100 + i, " ".join(copy)))
    sets = {}
    for doc_id, text in rows:
        parts = [w.decode().lower() if w.isascii() else w.decode().translate({c: c + 32 for c in range(65, 91)})
                 for w in (text or "").encode().split()]
        sets[doc_id] = {tuple(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicate_groups(frame(spark, rows), words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_repeated_lines(spark):
    # Invented page furniture: a long line, and short lines that only count together.
    notice = "this made up notice has more than ten words in one line"
    menu = "home\nnews today\n\nshop and cart\nabout us\nwrite to us"
    rows = [(1, f"first text\n{notice}\n{menu}"), (2, f"{notice}\nsecond text\nhome"), (3, f"third text\n{menu}\nend"),
            (4, f"fourth\n{notice}\nin between\n{notice}"), (5, None), (6, ""), (7, "home\nhome"), (None, notice)]
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in drop_repeated_lines(frame(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 7, 0), 2: ("second text\nhome", 3, 1), 3: ("third text\n\nend", 7, 5),
                   4: ("fourth\nin between", 4, 2), 5: (None, 0, 0), 6: ("", 0, 0), 7: ("home\nhome", 2, 0),
                   None: (notice, 1, 0)}


def test_repeated_runs_go_to_their_last_line(spark):
    # Invented word salad: lines of 10, 22, 93 and 2 words with a copy, and texts dealt from a few lines of any length.
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choices("abcdefghij", k=n))
    article = "\n".join(some(n) for n in (10, 22, 93, 2))
    lines = [some(n) for n in (1, 1, 2, 3, 4, 6, 9, 10, 14)]
    texts = [article, article, *("\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(60))]
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        parts, gone = text.split("\n"), set()
        for end in range(1, len(parts) + 1):
            for start in range(end):
                run = tuple(parts[start:end])
                if len(" ".join(run).split()) >= 10:
                    gone |= set(range(start, end)) if run in seen else set()
                    seen.add(run)
        expected[doc_id] = ("\n".join(x for i, x in enumerate(parts) if i not in gone), len(gone))
    got = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_lines(frame(spark, list(enumerate(texts)))).collect()}
    assert got == expected
    assert got[1] == ("", 4)


def test_languages(spark):
    # Invented sentences in two made-up languages.
    rng = random.Random(1)
    words = {"aa": ["kato", "mila", "sonto", "ravo", "tolami"], "bb": ["brück", "schlen", "gruft", "zwirn", "pflek"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    model = learn_languages(spark.createDataFrame([*rows, (90, None, "aa"), (91, "x", None)], "doc_id long, text string, lang string"))
    tests = [(1, "KATO mila!", "aa"), (2, "schlengruft pflekzwirn", "bb"), (3, "milasonto", "aa"), (4, None, UNDETERMINED),
             (5, "12 34 ...", UNDETERMINED), (6, "", UNDETERMINED), (7, "brück " * 50_000, "bb")]
    got = identify_languages(frame(spark, [t[:2] for t in tests]), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {t[0]: t[2] for t in tests}
    assert all(0 <= r.score <= 1 for r in got)
    nothing = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify_languages(frame(spark, [(1, "kato")]), nothing).collect()} == {UNDETERMINED}


def test_rare_languages_are_learnt(spark):
    # Invented sentences; one of the made-up languages has 5 of 3005 rows.
    rows = [(f"kato mila {i}" if i % 2 else f"schlen gruft {i}", "ab"[i % 2]) for i in range(3000)]
    rows += [(f"oyuu wexo {i}", "rare") for i in range(5)]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"), sample_rows=100)
    assert [r.lang_pred for r in identify_languages(frame(spark, [(1, "wexo oyuu")]), model).collect()] == ["rare"]


@pytest.mark.parametrize("operator", [drop_repeated_phrases, drop_repeated_bytes, near_duplicate_groups, drop_repeated_lines])
def test_empty_tables_and_repeated_rows(spark, operator):
    assert operator(frame(spark, [])).collect() == []
    rows = [(1, "a b c d e f g h i j k l m n o p q r s t u v " * 12), (2, "other"), (None, "nobody")]
    once, twice = (sorted(map(str, operator(frame(spark, r)).distinct().collect())) for r in (rows, rows * 2))
    assert once == twice


@pytest.mark.parametrize("later_only", [True, False])
def test_windows_compared_in_passes_equal_one_comparison(later_only):
    # Made-up words; the same few passages come again and again.
    rng = np.random.default_rng(8)
    passages = [" ".join(rng.choice(list("abcd"), 30)) for _ in range(12)]
    texts = [" ".join(rng.choice(passages, rng.integers(0, 4))).encode() for _ in range(200)]
    table = pa.table({"text": pa.array(texts, pa.binary()), "anchor": rng.integers(0, 2, 200)})
    symbols = Symbols(words=True, width=20, gram=6)
    whole, split = (_repeated_windows(table, symbols, later_only, limit) for limit in (1 << 20, 700))
    assert whole[0].any() and not whole[0].all()
    assert all((a == b).all() for a, b in zip(whole, split))


def test_listing_anchors_takes_little_memory():
    texts = np.random.default_rng(1).integers(97, 123, (400, 5000), np.uint8)
    batch = pa.RecordBatch.from_arrays([pa.array(range(400)), pa.array([t.tobytes().decode() for t in texts])], ["doc_id", "text"])
    tracemalloc.start()
    try:
        assert sum(x.num_rows for x in _stretches(Symbols(words=False, width=200, gram=66))(iter([batch]))) > 400
        assert tracemalloc.get_traced_memory()[1] < 70e6
    finally:
        tracemalloc.stop()
