"""Active customers of any period, answered from one stored summary per day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.session import checkpointed
from subscriber_analytics.sources import catalog

# The sketches have 2^14 registers: a standard error of about 0.7% in 16 KB a day.
PRECISION = 14


def daily_summaries(usage: DataFrame) -> DataFrame:
    """Per usage date a sketch of the customers with a usage record."""
    return usage.groupBy("usage_date").agg(F.hll_sketch_agg("customer_id", F.lit(PRECISION)).alias("customers"))


def store_summaries(usage: DataFrame, name: str, location: str, database: str | None = None) -> DataFrame:
    """Add the usage records to the summaries in table ``name`` and return the
    table.

    A day that is stored already is merged with the new records.  Records
    that were added before change nothing, so a batch can be repeated.
    """
    spark, full = usage.sparkSession, catalog.qualified(name, database)
    new = daily_summaries(usage)
    if not spark.catalog.tableExists(full):
        return catalog.table_overwrite(new, name, location, database)
    merged = spark.read.table(full).unionByName(new).groupBy("usage_date").agg(
        F.hll_union_agg("customers").alias("customers"))
    catalog.replace_contents(checkpointed(merged), name, database)
    return spark.read.table(full)


def customers_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """About how many customers were active from ``first`` to ``last``."""
    union = F.hll_union_agg("customers")
    return summaries.where(F.col("usage_date").between(first, last)).agg(
        F.coalesce(F.hll_sketch_estimate(union), F.lit(0)).cast("double").alias("customers"))


def trailing_active_customers(summaries: DataFrame, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per stored day, about how many customers were active in the periods of
    so many calendar days that end with it.

    Every day's sketch goes to each later day whose longest period holds it.
    """
    later = F.posexplode(F.sequence("usage_date", F.date_add("usage_date", max(periods) - 1))).alias("age", "day")
    spread = summaries.select("customers", later)
    days = summaries.select(F.col("usage_date").alias("day"))
    return spread.join(days, "day").groupBy(F.col("day").alias("usage_date")).agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("customers")))).cast("double").alias(f"customers_{n}d")
        for n in periods])


TRAILING_ACTIVE_CUSTOMERS_SQL = """
WITH a AS (SELECT DISTINCT usage_date, customer_id FROM usage_daily), d AS (SELECT DISTINCT usage_date FROM a)
SELECT d.usage_date, count(DISTINCT a.customer_id) FILTER (WHERE a.usage_date = d.usage_date) AS customers_1d,
       count(DISTINCT a.customer_id) FILTER (WHERE a.usage_date > d.usage_date - 7) AS customers_7d,
       count(DISTINCT a.customer_id) AS customers_30d
FROM d JOIN a ON a.usage_date BETWEEN d.usage_date - 29 AND d.usage_date GROUP BY 1
"""
