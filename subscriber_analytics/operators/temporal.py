"""Calendars and joins in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions.expressions import month_start

START = "0001-01-01"


def calendar_months(spark: SparkSession, first: str, last: str) -> DataFrame:
    """The first day (``month``) of every month from ``first`` to ``last``."""
    days = F.sequence(F.lit(month_start(first)), F.lit(month_start(last)), F.expr("interval 1 month"))
    return spark.range(1).select(F.explode(days).alias("month"))


def join_as_of(facts: DataFrame, versions: DataFrame, key: str, at: str, since: str, order: str,
               columns: Sequence[str]) -> DataFrame:
    """Every row of ``facts`` with ``columns`` of the version of its ``key``
    that was current at the time ``at``.

    That is the version with the latest ``since`` up to then, of several at
    once the one with the greatest ``order``.  A version without ``since``
    was there from the start.  Without such a version the columns are null.

    Rows meet per key and calendar day, so that a key with very many rows is
    spread over its days.  Days hand on their last version to the next ones
    through a window over one row per key and day.
    """
    state = F.struct(*[F.col(c).alias(c) for c in columns])
    dated = versions.select(F.col(key), F.coalesce(F.to_date(since), F.lit(START).cast("date")).alias("_day"),
                            F.col(since).alias("_time"), F.col(order).alias("_order"), state.alias("_state"))
    known = facts.select("*", F.to_date(at).alias("_day"), F.col(at).alias("_time"))

    last = F.max(F.struct("_time", "_order", "_state")).alias("_last")
    days = known.select(key, "_day").distinct().withColumn("_last", F.lit(None)).unionByName(
        dated.groupBy(key, "_day").agg(last)).groupBy(key, "_day").agg(F.max("_last").alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select(key, "_day", F.last("_last._state", ignorenulls=True).over(earlier).alias("_opening"))

    row = F.struct(*[F.col(c).alias(c) for c in facts.columns])
    events = known.select(key, "_day", "_time", row.alias("_row"), F.lit(None).alias("_order"), F.lit(None).alias("_state")).unionByName(
        dated.withColumn("_row", F.lit(None)))
    # At the same instant the version comes first: it applies from then on.
    so_far = Window.partitionBy(key, "_day").orderBy("_time", F.col("_row").isNotNull(), "_order").rowsBetween(
        Window.unboundedPreceding, 0)
    current = events.withColumn("_current", F.last("_state", ignorenulls=True).over(so_far)).where("_row is not null")
    found = current.join(opening, [key, "_day"], "left").withColumn("_found", F.coalesce("_current", "_opening"))
    return found.select("_row.*", *[F.col(f"_found.{c}").alias(c) for c in columns])
