"""How the data use of each customer develops from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions.expressions import zero_if_null
from subscriber_analytics.plans.ingest import INGEST_USAGE_DAILY_SQL, clean_usage


def customer_daily_data(usage: DataFrame) -> DataFrame:
    """Data per customer and day over all lines, from the latest record of
    each line and day."""
    return clean_usage(usage).groupBy("customer_id", "usage_date").agg(F.sum(zero_if_null("data_mb")).alias("data_mb"))


def rolling_data(usage: DataFrame, days: int = 30) -> DataFrame:
    """Per customer and day of use: data over the ``days`` calendar days that
    end with it.  Days without use count as zero.  Windows hold one row for
    each of a customer's days at most, however many lines it has."""
    period = Window.partitionBy("customer_id").orderBy(F.unix_date("usage_date")).rangeBetween(1 - days, 0)
    return customer_daily_data(usage).select("customer_id", "usage_date", F.sum("data_mb").over(period).alias(f"data_{days}d_mb"))


def usage_level_shifts(usage: DataFrame, least_days: int = 30, factor: int = 2) -> DataFrame:
    """Customers whose daily data changed its level for good, with the first
    day of the new level and the means before and after.

    A customer's days with records are split in two parts of at least
    ``least_days`` so that their data lies closest to the part's own mean (the
    earliest such split).  The level shifted if one mean is at least
    ``factor`` times the other.

    The best split is where the earlier part's total is farthest from its
    share of the whole.  Running sums give this for all splits at once, in
    whole numbers, so equally good splits compare as equal.
    """
    so_far = Window.partitionBy("customer_id").orderBy("usage_date").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("customer_id")
    splits = customer_daily_data(usage).select(
        "customer_id", "usage_date", F.count("data_mb").over(so_far).alias("n1"), F.sum("data_mb").over(so_far).alias("sum1"),
        F.count("data_mb").over(whole).alias("n"), F.sum("data_mb").over(whole).alias("sum"))
    splits = splits.withColumns({"n2": F.col("n") - F.col("n1"), "sum2": F.col("sum") - F.col("sum1")}).where(
        (F.col("n1") >= least_days) & (F.col("n2") >= least_days))
    distance = (F.col("n") * F.col("sum1") - F.col("n1") * F.col("sum")).cast("double")
    parts = F.struct((distance * distance / (F.col("n1") * F.col("n2"))).alias("gain"), (-F.col("n1")).alias("earliest"),
                     "usage_date", "n1", "sum1", "n2", "sum2")
    best = splits.groupBy("customer_id").agg(F.max(parts).alias("best")).select("customer_id", "best.*")
    before, after = F.col("sum1") * F.col("n2"), F.col("sum2") * F.col("n1")  # the means times n1 * n2
    return best.where((before != after) & (F.greatest(before, after) >= factor * F.least(before, after))).select(
        "customer_id", F.col("usage_date").alias("shift_date"), (F.col("sum1") / F.col("n1")).alias("mean_before"),
        (F.col("sum2") / F.col("n2")).alias("mean_after"))


_DAILY = f"SELECT customer_id, usage_date, CAST(sum(coalesce(data_mb, 0)) AS BIGINT) AS data_mb FROM ({INGEST_USAGE_DAILY_SQL}) GROUP BY ALL"

ROLLING_30_DAY_DATA_SQL = f"""
WITH d AS ({_DAILY})
SELECT customer_id, usage_date, CAST(sum(data_mb) OVER (PARTITION BY customer_id ORDER BY usage_date
       RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS data_30d_mb FROM d
"""

USAGE_LEVEL_SHIFTS_SQL = f"""
WITH d AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY usage_date) AS i FROM ({_DAILY})),
s AS (SELECT a.customer_id, a.usage_date AS shift_date, a.i,
             avg(b.data_mb) FILTER (WHERE b.i < a.i) AS mean_before, avg(b.data_mb) FILTER (WHERE b.i >= a.i) AS mean_after,
             round(count(*) FILTER (WHERE b.i < a.i) * var_pop(b.data_mb) FILTER (WHERE b.i < a.i)
                   + count(*) FILTER (WHERE b.i >= a.i) * var_pop(b.data_mb) FILTER (WHERE b.i >= a.i), 3) AS rest
      FROM d a JOIN d b USING (customer_id) GROUP BY ALL
      HAVING count(*) FILTER (WHERE b.i < a.i) >= 30 AND count(*) FILTER (WHERE b.i >= a.i) >= 30)
SELECT customer_id, shift_date, mean_before, mean_after
FROM (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY rest, i) = 1)
WHERE mean_before <> mean_after AND greatest(mean_before, mean_after) >= 2 * least(mean_before, mean_after)
"""
