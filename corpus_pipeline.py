"""Turn raw documents into packed training sequences.

Each stage is a function of the session, the documents that the stage before
it kept and the folder of the tables.  ``run`` applies them in order and
writes every stage's result, which the next one reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.llm import language, line_dedup, near_duplicates, packing, source_mix
from subscriber_analytics.llm.queries import repeating_weights, sized_documents
from subscriber_analytics.llm.tables import set_aside, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is unclear.

    The languages are learned from the documents that name theirs.  Null and
    empty texts have no letters and go; if no document names a language, all
    do.  Every row is judged by itself, and all columns stay as they are.
    """
    rows, back = set_aside(docs, ["text", "lang"])
    judged = language.identify_languages(rows, language.learn_languages(rows))
    return back(judged.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= 0.5)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated runs of lines, and documents of which
    nothing is left.

    ``n_chars`` follows the text; other columns stay as they are.  Null and
    empty texts go.  Documents without an id stay whole, and rows equal in id
    and text share their fate.
    """
    rows, back = set_aside(docs, ["doc_id", "text", "n_chars"])
    cut = line_dedup.drop_repeated_lines(rows).where("n_lines > n_removed")
    return back(cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest
    doc_id.

    Rows are told apart by a key of their own, since a doc_id can be missing
    or repeated; one with an id stays rather than one without.  Null and empty
    texts are like no other and stay.  All columns stay as they are.
    """
    rows, back = set_aside(docs, ["doc_id", "text"])
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "text"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    kept = (rows.select("row", "doc_id").join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
            .groupBy("component_id").agg(F.min(order).alias("first")).select("first.row"))
    return back(rows.join(kept, "row", "left_semi"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that the sources reach their target weights, and
    store them shard by shard in random order.

    A document that is drawn twice has two rows.  Documents without a source
    are a source of their own.  Null and empty texts have no words and are
    seldom drawn.  All columns stay as they are.
    """
    rows, back = set_aside(docs, ["doc_id", "text", "source"])
    return back(source_mix.shuffled_shards(source_mix.mix_sources(rows, repeating_weights)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 words: one row per document
    and sequence (see ``packing.pack_documents``).

    Null and empty texts get a row without a sequence.  Other columns than
    doc_id, text and source play no part.
    """
    return packing.pack_documents(sized_documents(docs))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir`` and return the
    packed sequences.  Each stage's result is stored in the session's
    checkpoint folder.  Without documents there are no sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
