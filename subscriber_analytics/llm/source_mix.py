"""Mix documents from several sources to target weights."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.llm.tables import set_aside, written

WORD = r"[^\x20\x09-\x0D]+"


def target_sizes(sizes: list[float], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, none above ``most`` times its size; what is
    cut off is shared again by weight among the others."""
    targets, free, left = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s > 0}, total
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > most * sizes[i]}
        for i in full or free:
            targets[i] = most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def split_blocks(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard, as a (source, shard) table.

    The shards are halved again and again.  At each halving the left half's
    blocks are drawn from the sources' remaining blocks without replacement,
    so every shard is a fair sample and the quotas are met exactly.
    """
    if shards == 1:
        return quotas[:, None]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.hstack([split_blocks(drawn, left, rng), split_blocks(quotas - drawn, shards - left, rng)])


def _fill(table: pa.Table) -> pa.Table:
    """Documents of one source's last block, in random order, as they fit into
    what the source still needs."""
    table = table.sort_by("order")
    left, keep = table.column("need")[0].as_py() if table.num_rows else 0, []
    for words in table.column("words").to_pylist():
        keep.append(0 < words <= left)
        left -= words if keep[-1] else 0
    return table.filter(pa.array(keep, pa.bool_())).select(["source_key", "order"])


def mix_sources(docs: DataFrame, weigh: Callable[[list[str | None]], list[float]], share: float = 1.5,
                most: int = 2, block_rows: int = 1000, most_blocks: int = 100_000, shard_blocks: int = 4,
                seed: int = 1) -> DataFrame:
    """Draw documents so that each source supplies its share of words.

    ``weigh`` gives the weights of the sources, which it gets in code-point
    order with null last.  Together they supply ``share`` times the words of
    all documents, and none more than ``most`` times its own.  A source's
    documents are dealt at random into blocks of ``block_rows`` (more if that
    made over ``most_blocks``).  It supplies all its blocks as often as they
    fit, then blocks of one more pass, and of the last of them the documents
    that still fit.  A splitting tree deals the blocks to output shards of
    about ``shard_blocks`` blocks, each of them a fair sample of the mix.
    ``shuffled_shards`` brings the documents of each shard together.

    Returns the columns of ``docs`` (doc_id, text and source among them) with
    size (words), source_size, target, draw (0 the first time a document is
    drawn), shard and position (random order within the shard): one row for
    each time a document is drawn, and one with null draw and shard for a
    document that is not.  Columns of these names are replaced.  Sources are
    listed on the driver, one row for each.  A null text has no words and is
    not drawn unless its source is taken whole.  Rows equal in id and text are
    drawn equally often.  The same rows give the same mix on every run.
    """
    extra = ("size", "source_size", "target", "draw", "shard", "position")
    docs, back = set_aside(docs, ["doc_id", "text", "source"])
    rows = docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "source_key": F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")),
        "order": F.xxhash64(F.lit(seed), "doc_id", "text")})
    spark = docs.sparkSession
    slim = written(rows.select("source_key", "order", "size"), "sizes")
    found = slim.groupBy("source_key").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (not r.source_key, r.source_key))
    if not found:
        return back(rows.select("*", *(F.lit(None).cast(t).alias(c) for c, t in zip(
            extra[1:], ("long", "double", "int", "int", "long")))), *extra)
    sizes = [r["size"] for r in found]
    targets = target_sizes(sizes, weigh([r.source_key[1:] if r.source_key else None for r in found]),
                           share * sum(sizes), most)
    passes = [int(t // s) if s else 0 for t, s in zip(targets, sizes)]
    block_rows = max(block_rows, -(-sum(r.n for r in found) // most_blocks))
    blocks = [-(-r.n // block_rows) for r in found]
    plan = F.broadcast(spark.createDataFrame(  # one row per source
        [(r.source_key, r["size"], float(t), b, p, float(t - p * r["size"]))
         for r, t, b, p in zip(found, targets, blocks, passes)],
        "source_key string, source_size long, target double, blocks long, passes long, need double"))

    block = F.pmod("order", "blocks").alias("block")
    dealt = slim.join(plan, "source_key").select("*", block)
    per_block = dealt.groupBy("source_key", "block", "need").agg(F.sum("size").alias("words")).withColumn(
        "after", F.expr("sum(words) over (partition by source_key order by block)"))
    drawn = written(per_block.where("after - words < need").select(
        "source_key", "block", (F.col("after") <= F.col("need")).alias("whole"),
        (F.col("need") - F.col("after") + F.col("words")).alias("need")), "blocks")
    last = written(dealt.drop("need").join(drawn.where("not whole"), ["source_key", "block"])
                   .groupBy("source_key", "order", "need").agg(F.sum("size").alias("words"))
                   .groupBy("source_key").applyInArrow(_fill, "source_key string, order long"), "last-blocks")

    partial = {r.source_key: r.last + 1 for r in drawn.groupBy("source_key").agg(F.max("block").alias("last")).collect()}
    quotas = np.array([p * b + partial.get(r.source_key, 0) for r, b, p in zip(found, blocks, passes)])
    shards = max(1, int(quotas.sum()) // shard_blocks)
    table = split_blocks(quotas, shards, np.random.default_rng(seed))
    ends = np.cumsum(table, axis=1)
    units = spark.createDataFrame(
        [(found[i].source_key, int(k), int(ends[i, k] - table[i, k]), int(ends[i, k]) - 1) for i, k in zip(*np.nonzero(table))]
        or [("", 0, 1, 0)], "source_key string, shard int, first long, last long").where("first <= last")
    units = units.select("source_key", "shard", F.explode(F.sequence("first", "last")).alias("unit"))

    # Blocks are few whatever the input, so the texts stay where they are in these joins.
    times = (F.col("passes") + F.when(F.col("whole") | F.col("fits"), 1).otherwise(0)).cast("int")
    draws = (rows.join(plan, "source_key").select("*", block)
             .join(F.broadcast(drawn.select("source_key", "block", "whole")), ["source_key", "block"], "left")
             .join(last.withColumn("fits", F.lit(True)), ["source_key", "order"], "left")
             .withColumn("draw", F.explode_outer(F.when(times > 0, F.sequence(F.lit(0), times - 1))))
             .withColumn("unit", F.col("draw") * F.col("blocks") + F.col("block")))
    return back(draws.join(F.broadcast(units), ["source_key", "unit"], "left").withColumn(
        "position", F.xxhash64(F.lit(seed), "order", "draw")), *extra)


def shuffled_shards(mix: DataFrame) -> DataFrame:
    """The drawn documents of a mix, shard by shard in random order."""
    return mix.where("shard is not null").repartition("shard").sortWithinPartitions("shard", "position")
