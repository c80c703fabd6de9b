"""Validation and approximate reports for dashboards and data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions.expressions import in_month
from subscriber_analytics.plans.usage import CURRENT_MONTH, subscriber_bands

# Relative standard deviation asked of HyperLogLog++ for distinct counts.
DISTINCT_RSD = 0.01


def subscriber_field_issues(subscribers: DataFrame) -> DataFrame:
    """One row per subscriber and problem found in its fields.

    All checks run in one pass: each row builds the array of its issues,
    which is then exploded, so the table is scanned once whatever the number
    of checks.
    """
    name, age, sex, province = (F.col(c) for c in ("name", "age", "sex", "province"))
    stripped = F.regexp_replace(name, r"^\s+|\s+$", "")
    checks = [
        ("null_name", name.isNull(), name),
        ("padded_name", name != stripped, name),
        ("null_age", age.isNull(), age.cast("string")),
        ("minor", age < 18, age.cast("string")),
        ("bad_sex", sex.isNull() | ~sex.isin("M", "F"), sex),
        ("null_province", province.isNull(), province),
    ]
    issues = F.array(*[F.when(cond, F.struct(F.lit(issue).alias("issue"), value.alias("value")))
                       for issue, cond, value in checks])
    found = subscribers.select("customer_id", F.filter(issues, lambda x: x.isNotNull()).alias("issues"))
    return found.select("customer_id", F.inline("issues"))


def approx_distinct_lines_per_day(usage: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct active lines per day (HyperLogLog++ sketches merged
    across tasks, so no line list is ever shuffled)."""
    return usage.groupBy("usage_date").agg(
        F.approx_count_distinct("line_id", rsd).cast("double").alias("approx_lines"))


def approx_distinct_customers_per_offer(invoices: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers ever billed per offer."""
    return invoices.groupBy("offer_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))


def data_quantiles_by_band(usage: DataFrame, subscribers: DataFrame, month: str = CURRENT_MONTH,
                           quantiles: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Median and 90th percentile of daily data per age band.

    Usage is reduced to a histogram (customer, value, count) before it meets
    the customer master, and then to (band, value, count); the quantiles are
    read off the cumulative counts of that histogram.  The histogram is
    bounded by the number of distinct data values, not by rows, and the
    answer is the exact value of rank ceil(q n).
    """
    rows = usage.filter(in_month("usage_date", month) & F.col("data_mb").isNotNull())
    per_customer = rows.groupBy("customer_id", "data_mb").agg(F.count(F.lit(1)).alias("n"))
    per_band = (per_customer.join(subscriber_bands(subscribers), "customer_id")
                .groupBy("age_band", "data_mb").agg(F.sum("n").alias("n")))
    w = Window.partitionBy("age_band").orderBy("data_mb").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_band.withColumn("cum", F.sum("n").over(w)).withColumn(
        "total", F.sum("n").over(Window.partitionBy("age_band")))
    picks = [F.min(F.when(F.col("cum") >= F.ceil(F.col("total") * F.lit(q)), F.col("data_mb"))).alias(
        f"p{int(round(q * 100))}_data_mb") for q in quantiles]
    return cum.groupBy("age_band").agg(F.max("total").alias("readings"), *picks)


SUBSCRIBER_FIELD_ISSUES_SQL = """
SELECT customer_id, 'null_name' AS issue, name AS value FROM subscribers WHERE name IS NULL
UNION ALL SELECT customer_id, 'padded_name', name FROM subscribers WHERE name <> regexp_replace(name, '^\\s+|\\s+$', '', 'g')
UNION ALL SELECT customer_id, 'null_age', NULL FROM subscribers WHERE age IS NULL
UNION ALL SELECT customer_id, 'minor', CAST(age AS VARCHAR) FROM subscribers WHERE age < 18
UNION ALL SELECT customer_id, 'bad_sex', sex FROM subscribers WHERE sex IS NULL OR sex NOT IN ('M', 'F')
UNION ALL SELECT customer_id, 'null_province', NULL FROM subscribers WHERE province IS NULL
"""
