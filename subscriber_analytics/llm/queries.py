"""The operators of this package applied to the text, page and vector tables.

Every function takes the session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.llm import (
    fill_middle,
    language,
    line_dedup,
    near_duplicates,
    packing,
    passage_dedup,
    quality,
    source_mix,
    vector_duplicates,
    vector_search,
    web_archive,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"), words=2)


def documents_without_repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without runs of 20 words that occur earlier."""
    cut = passage_dedup.drop_repeated_phrases(_table(spark, tables_dir, "documents"), words=20, keep_text=False)
    return cut.select("doc_id", F.col("size").alias("n_words"), F.col("removed").alias("n_removed"), "kept_sha256")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from
    learning."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.learn_languages(docs.where(~held_out))
    return (language.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur elsewhere."""
    cut = passage_dedup.drop_repeated_bytes(_table(spark, tables_dir, "documents"), length=200, keep_text=False)
    return cut.select("doc_id", F.col("size").alias("n_bytes"), F.col("removed").alias("n_removed"),
                      F.col("runs").alias("n_spans"), "kept_sha256")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its later copies of repeated runs of lines."""
    return line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.95."""
    return vector_duplicates.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def repeating_weights(sources: list[str | None]) -> list[float]:
    """Weights 3, 1, 2, 3, 1, 2, ... for the sources in their order."""
    return [(3.0, 1.0, 2.0)[i % 3] for i in range(len(sources))]


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mix = source_mix.mix_sources(docs, repeating_weights)
    return mix.groupBy("doc_id", "size", "source_size", "target").agg(
        (F.col("size") * F.coalesce(F.max("draw") + 1, F.lit(0))).alias("taken"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """Words of each document and a key that copies share."""
    return docs.select("doc_id", "source", F.regexp_count("text", F.lit(source_mix.WORD)).alias("size"),
                       F.xxhash64(F.lower("text")).alias("cluster"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 words, near duplicates apart."""
    sized = sized_documents(_table(spark, tables_dir, "documents"))
    groups = near_duplicate_documents(spark, tables_dir).select("doc_id", "component_id")
    return packing.pack_documents(sized.join(groups, "doc_id", "left")
                                  .withColumn("cluster", F.coalesce("component_id", "cluster")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page written to compressed archives and read back."""
    folder = web_archive.archive_folder(spark)
    web_archive.write_archives(_table(spark, tables_dir, "pages"), folder)
    return web_archive.read_archives(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def filled_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document prepared for filling in the middle, with digests of the
    result and of the text restored from it."""
    cut = fill_middle.fill_in_middle(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(fill_middle.restored(), 256).alias("restored_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out from
    learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.learn_quality(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return (quality.score_quality(docs.withColumn("held_out", held_out), model)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))
