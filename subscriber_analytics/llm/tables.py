"""Steps that several operators share: written intermediate tables, one row
per identifier, and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.session import checkpoint_dir

OTHERS = "_others"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it
    back, so that later steps survive lost executors and nothing is computed
    twice."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def set_aside(docs: DataFrame, used: Sequence[str]) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """``docs`` with the columns ``used``, and all others in one column, where
    their names clash with nothing.

    Also returns a function that turns a result made from these rows back into
    the columns of ``docs``, followed by those ``added``, which replace
    columns of the same name.
    """
    def quoted(name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    columns = docs.columns
    others = [c for c in columns if c not in used]
    rows = docs.select(*used, *([F.struct(*[F.col(quoted(c)) for c in others]).alias(OTHERS)] if others else []))

    def back(result: DataFrame, *added: str) -> DataFrame:
        return result.select(*[F.col(c) if c in used else F.col(OTHERS)[c].alias(c) for c in columns if c not in added], *added)

    return rows, back


def one_row_per_id(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` (long) and ``value`` of ``df``, one row for each key.

    Rows without a key are left out.  Where a key is repeated, the greatest
    value stands for it; texts are shuffled for this only if keys repeat.
    """
    df = df.select(F.col(key).cast("long").alias(key), value).where(F.col(key).isNotNull())
    repeated = df.groupBy(key).count().where("count > 1").limit(1)
    return df if repeated.isEmpty() else df.groupBy(key).agg(F.max(value).alias(value))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest identifier reachable from each linked one.

    ``links`` has columns ``a`` and ``b``.  Returns ``id`` and ``component``
    for every identifier that has a link.  Alternates the large-star and
    small-star steps, which keep the components and turn each into a star
    around its smallest member in a logarithmic number of steps; each step
    writes one row per edge at most.
    """
    edges = written(_downward(links.select("a", "b")), "links")
    stable = False
    while not stable:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = _downward(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = written(_downward(small.union(least.select("a", F.col("m").alias("b")))), "links")
        stable = after.count() == edges.count() and after.join(edges, ["a", "b"], "left_anti").isEmpty()
        edges = after
    found = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
    return written(found.union(edges.select("b", "b").distinct().toDF("id", "component")), "components")


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller end."""
    return (edges.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
