"""Stages of the corpus pipeline on small made-up rows."""

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, keep_one_near_duplicate, run


def test_near_duplicates_are_decided_per_row(spark):
    # Invented texts: a row delivered twice, two texts under one id, and rows without an id.
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(5, one), (5, one), (3, one + " end"), (7, two), (7, three), (None, four), (None, four), (None, two)]
    kept = keep_one_near_duplicate(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame(
        [(3, one + " end"), (7, two), (7, three), (None, four)], "doc_id long, text string").collect()))


def made_up_documents(spark):
    """Invented English and German texts with repeats, missing values, and extra
    columns named like those that the stages add."""
    english, german = "the house of the king and the old tree by the river", "das haus und der alte baum an dem breiten fluss"
    text = lambda i: "\n".join(f"{(english, german)[i % 2]} {i * 7 + j} number{i}x{j}" for j in range(12))
    rows = [(i, text(i), ("en", "de")[i % 2], f"s{i % 3}", 0) for i in range(80)]
    rows += [rows[3], (100, text(5) + " end", "de", "s1", 0), (None, text(90), None, None, None), (101, None, "en", "s1", 0),
             (102, "", None, "s1", 0), (103, "123 456", None, "s2", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    names = ("version", "order", "block", "source_key", "size", "target", "score", "lang_pred", "n_lines", "row", "_others", "draw")
    return docs.withColumns({name: F.concat(F.lit(name), F.coalesce("doc_id", F.lit(-1))) for name in names}), names


def test_every_stage_keeps_clean_documents_and_extra_columns(spark):
    docs, names = made_up_documents(spark)
    kept = {}
    for name, stage in STAGES[:-1]:
        before, docs = docs, stage(spark, docs, "").cache()
        rows = docs.collect()
        assert docs.columns == before.columns and docs.schema.simpleString() == before.schema.simpleString()
        assert all(r[c] == f"{c}{-1 if r.doc_id is None else r.doc_id}" for r in rows for c in names)
        kept[name] = [r.doc_id for r in rows]
    assert set(range(80)) | {100, None} == set(kept["language"])
    assert kept["lines"].count(3) == 2 and {*range(80), None} <= set(kept["lines"])
    assert sorted(kept["near duplicates"], key=str) == sorted([*range(80), 100, None], key=str)
    assert len(kept["mix"]) > 80 and max(map(kept["mix"].count, kept["mix"])) == 2
    packed = STAGES[-1][1](spark, docs, "").collect()
    assert {r.doc_id for r in packed} == set(kept["mix"])


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    docs, _ = made_up_documents(spark)
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).collect() == []
