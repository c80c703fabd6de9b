"""Usage reports over daily per-line usage.

Plan shape shared by all of them: usage is first reduced to the customer (or
customer-day) grain with map-side partial aggregation, and only then joined
to the customer master.  A customer that owns a third of all usage rows thus
costs one row per task in the join instead of a third of the table in one
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions.expressions import (
    age_band,
    in_days,
    in_month,
    iso_weekday,
    midnight_after_days,
    month_text,
    round_half_up_div,
    zero_if_null,
)
from subscriber_analytics.operators.relational import argmax_rows, avg_by, measure_sums, top_k_per_group
from subscriber_analytics.operators.windows import first_crossing, running_sum
from subscriber_analytics.schemas import USAGE_MEASURES
from subscriber_analytics.session import shuffle_partitions

CURRENT_MONTH = "2026-06"
# 20 GB expressed in MB, the data volume the threshold reports look for.
THRESHOLD_MB = 1024 * 20
WEEKEND_DAYS = (5, 6, 7)


def subscriber_bands(subscribers: DataFrame, *cols: str) -> DataFrame:
    """``customer_id``, ``age_band`` and any other requested columns."""
    return subscribers.select("customer_id", *cols, age_band("age").alias("age_band"))


def subscriber_age_bands(subscribers: DataFrame) -> DataFrame:
    """Age band of every subscriber."""
    return subscribers.select("customer_id", "age", age_band("age").alias("age_band"))


def with_month(usage: DataFrame) -> DataFrame:
    """Adds ``month``, the first day of the usage date's month.

    Grouping on a date is cheaper than on formatted text; reports turn it
    into ``yyyy-MM`` text only after aggregating (:func:`month_as_text`).
    """
    return usage.withColumn("month", F.trunc("usage_date", "month"))


def month_as_text(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_text("month"))


def counted(usage: DataFrame) -> DataFrame:
    """Usage with the row counts and the highest SMS count of each row; what
    :func:`customer_days` returns has them already."""
    if "usage_rows" in usage.columns:
        return usage
    return usage.withColumns({"usage_rows": F.lit(1), "max_sms": F.col("sms"),
                              "rows_without_sms": F.coalesce((F.col("sms") == 0).cast("int"), F.lit(0))})


def customer_days(usage: DataFrame, month: str = CURRENT_MONTH) -> DataFrame:
    """The month's usage per customer and day.

    Every report of one month gives the same result from this table as from
    the usage rows, so a run of several reports reads the rows once.
    ``n_<measure>`` counts the readings behind a total, which is NULL
    without any.
    """
    return counted(usage.filter(in_month("usage_date", month))).groupBy("customer_id", "usage_date").agg(
        F.sum("usage_rows").alias("usage_rows"), F.sum("rows_without_sms").alias("rows_without_sms"),
        F.max("max_sms").alias("max_sms"), *[F.sum(m).alias(m) for m in USAGE_MEASURES],
        *[F.count(m).alias(f"n_{m}") for m in USAGE_MEASURES])


def _band_means(rows: DataFrame, subscribers: DataFrame, keys: list[str]) -> DataFrame:
    return avg_by(rows, [*keys, "age_band"], USAGE_MEASURES, lookup=subscriber_bands(subscribers), on="customer_id")


def usage_by_age_band(usage: DataFrame, subscribers: DataFrame, month: str = CURRENT_MONTH) -> DataFrame:
    """Mean daily data, SMS, mobile and landline minutes per age band.

    Means are over usage rows (not per customer), ignore NULL readings and
    are exact, rounded half up to cents.
    """
    return _band_means(usage.filter(in_month("usage_date", month)), subscribers, [])


def monthly_usage_by_age_band(usage: DataFrame, subscribers: DataFrame) -> DataFrame:
    """:func:`usage_by_age_band` for every month of the usage history."""
    return month_as_text(_band_means(with_month(usage), subscribers, ["month"]))


def weekend_usage_by_sex(usage: DataFrame, subscribers: DataFrame, month: str = CURRENT_MONTH,
                         days: tuple[int, ...] = WEEKEND_DAYS) -> DataFrame:
    """Weekend (Friday to Sunday) data and mobile minutes per sex as stored."""
    rows = usage.filter(in_month("usage_date", month) & iso_weekday("usage_date").isin(list(days)))
    per_customer = rows.groupBy("customer_id").agg(*measure_sums(["data_mb", "mobile_min"]))
    return (per_customer.join(subscribers.select("customer_id", "sex"), "customer_id")
            .groupBy("sex")
            .agg(F.sum("data_mb").alias("weekend_data_mb"), F.sum("mobile_min").alias("weekend_mobile_min")))


def _top_data_users(rows: DataFrame, subscribers: DataFrame, keys: list[str]) -> DataFrame:
    per_customer = counted(rows).groupBy(*keys, "customer_id").agg(
        F.sum(zero_if_null("data_mb")).alias("total_data_mb"),
        F.max("max_sms").alias("max_daily_sms"),
    )
    named = per_customer.join(subscriber_bands(subscribers, "name", "age"), "customer_id")
    best = argmax_rows(named, [*keys, "age_band"], "total_data_mb")
    return best.select(*keys, "customer_id", "name", "age", "age_band", "total_data_mb", "max_daily_sms")


def top_data_user_by_age_band(usage: DataFrame, subscribers: DataFrame, month: str = CURRENT_MONTH,
                              through_day: int = 15) -> DataFrame:
    """Heaviest data user of each age band over days 1..``through_day``,
    with their highest single-row SMS count; ties are all kept."""
    return _top_data_users(usage.filter(in_days("usage_date", month, 1, through_day)), subscribers, [])


def monthly_top_data_user_by_band(usage: DataFrame, subscribers: DataFrame, through_day: int = 15) -> DataFrame:
    """:func:`top_data_user_by_age_band` for every month of the history."""
    rows = with_month(usage.filter(F.dayofmonth("usage_date") <= through_day))
    return month_as_text(_top_data_users(rows, subscribers, ["month"]))


def _threshold_dates(rows: DataFrame, subscribers: DataFrame, keys: list[str], k: int,
                     threshold_mb: int) -> DataFrame:
    # Both branches below read ``daily``; stating the null filters here keeps
    # the two plans identical, so Spark computes the aggregation once and
    # reuses its shuffle.
    present = F.col("customer_id").isNotNull()
    for key in keys:
        present = present & F.col(key).isNotNull()
    daily = (rows.filter(present).groupBy(*keys, "customer_id", "usage_date")
             .agg(F.sum(zero_if_null("data_mb")).alias("day_mb")))
    totals = daily.groupBy(*keys, "customer_id").agg(F.sum("day_mb").alias("total_mb"))
    banded = totals.join(subscriber_bands(subscribers), "customer_id")
    picked = top_k_per_group(banded, [*keys, "age_band"], [F.desc("total_mb"), F.asc("customer_id")], k)
    # At most k customers per band and period: a bounded side, safe to broadcast.
    picked = F.broadcast(picked.select(*keys, "customer_id", "age_band"))
    pooled = (daily.join(picked, [*keys, "customer_id"])
              .groupBy(*keys, "age_band", "usage_date").agg(F.sum("day_mb").alias("day_mb")))
    return first_crossing(pooled, [*keys, "age_band"], "usage_date", "day_mb", threshold_mb,
                          "threshold_date", "top_k_total_mb")


def data_threshold_date(usage: DataFrame, subscribers: DataFrame, month: str = CURRENT_MONTH, k: int = 3,
                        threshold_mb: int = THRESHOLD_MB) -> DataFrame:
    """Date on which each band's ``k`` heaviest users of the month jointly
    reach ``threshold_mb``, NULL if they never do, with their month total.

    Usage is summed per band and day before the running total, which gives
    the same date as a row-level running sum because usage is never negative.
    """
    return _threshold_dates(usage.filter(in_month("usage_date", month)), subscribers, [], k, threshold_mb)


def monthly_data_threshold_date(usage: DataFrame, subscribers: DataFrame, k: int = 3,
                                threshold_mb: int = THRESHOLD_MB) -> DataFrame:
    """:func:`data_threshold_date` for every month of the history."""
    return month_as_text(_threshold_dates(with_month(usage), subscribers, ["month"], k, threshold_mb))


def distinct_usage(usage: DataFrame) -> DataFrame:
    """Usage with exact repeats removed.

    Rows equal in line, date and arrival time are copies of each other, so
    deduplicating on those three columns removes exactly the repeats while
    hashing less than the whole row; re-issued rows, which arrive at another
    time, stay.
    """
    return usage.dropDuplicates(["line_id", "usage_date", "received_at"])


def customer_daily_data(usage: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Data per customer and day (NULL as 0), summed over lines and rows."""
    return usage.groupBy(*keys, "customer_id", "usage_date").agg(F.sum(zero_if_null("data_mb")).alias("day_data_mb"))


def data_threshold_crossings(usage: DataFrame, threshold_mb: int = THRESHOLD_MB) -> DataFrame:
    """Per customer and month, the first day their running data total
    reaches ``threshold_mb``, and that total.  Exact repeats count once."""
    return threshold_crossings(customer_daily_data(with_month(distinct_usage(usage)), ("month",)), threshold_mb)


def threshold_crossings(daily: DataFrame, threshold_mb: int = THRESHOLD_MB) -> DataFrame:
    """The same from the data per customer, month and day."""
    cum = running_sum(daily, ["customer_id", "month"], "usage_date", "day_data_mb", "cumulative_data_mb")
    return month_as_text(cum.filter(F.col("cumulative_data_mb") >= threshold_mb)
                         .groupBy("customer_id", "month")
                         .agg(F.min("usage_date").alias("crossing_date"),
                              F.min_by("cumulative_data_mb", "usage_date").alias("cumulative_data_mb")))


def customer_peak_data_days(usage: DataFrame) -> DataFrame:
    """Each customer's day or days of highest data use; ties kept."""
    return argmax_rows(customer_daily_data(usage), ["customer_id"], "day_data_mb")


def customer_running_data(usage: DataFrame) -> DataFrame:
    """Cumulative data per customer, day by day."""
    return running_sum(customer_daily_data(usage), ["customer_id"], "usage_date", "day_data_mb",
                       "cumulative_data_mb")


def customer_share_of_band_data(usage: DataFrame, subscribers: DataFrame, month: str = CURRENT_MONTH) -> DataFrame:
    """Each customer's month data total, their band's total and their share."""
    totals = (usage.filter(in_month("usage_date", month)).groupBy("customer_id")
              .agg(F.sum(zero_if_null("data_mb")).alias("total_data_mb")))
    banded = totals.join(subscriber_bands(subscribers), "customer_id")
    # Four bands at most: the band totals are a bounded side.
    band_totals = F.broadcast(banded.groupBy("age_band").agg(F.sum("total_data_mb").alias("band_total_mb")))
    return (banded.join(band_totals, "age_band")
            .select("customer_id", "age_band", "total_data_mb", "band_total_mb",
                    F.when(F.col("band_total_mb") != 0,
                           F.col("total_data_mb").cast("double") / F.col("band_total_mb")).alias("share")))


def top_data_customers(usage: DataFrame, subscribers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest data users over the whole history, ranked.

    The global order runs as a per-partition top-k merged on the driver side
    of the plan (``TakeOrderedAndProject``), never as a one-partition sort.
    """
    totals = usage.groupBy("customer_id").agg(F.sum(zero_if_null("data_mb")).alias("total_data_mb"))
    order = [F.desc("total_data_mb"), F.asc("customer_id")]
    top = (totals.join(subscribers.select("customer_id", "name"), "customer_id")
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "customer_id", "name", "total_data_mb")


def top_data_customers_per_province(usage: DataFrame, subscribers: DataFrame, month: str = CURRENT_MONTH,
                                    k: int = 3) -> DataFrame:
    """The ``k`` heaviest data users of the month in each province as stored."""
    totals = (usage.filter(in_month("usage_date", month)).groupBy("customer_id")
              .agg(F.sum(zero_if_null("data_mb")).alias("total_data_mb")))
    located = totals.join(subscribers.select("customer_id", "province"), "customer_id")
    ranked = top_k_per_group(located, ["province"], [F.desc("total_data_mb"), F.asc("customer_id")], k,
                             rank_col="rank")
    return ranked.select("province", F.col("rank").cast("int").alias("rank"), "customer_id", "total_data_mb")


def usage_by_iso_weekday(usage: DataFrame) -> DataFrame:
    """Usage totals by ISO day of the week over the whole history."""
    return (usage.groupBy(iso_weekday("usage_date").alias("iso_weekday"))
            .agg(F.count(F.lit(1)).alias("row_count"), *measure_sums(USAGE_MEASURES)))


def usage_by_province_month(usage: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Monthly usage totals per province as stored."""
    per_customer = (with_month(usage).groupBy("customer_id", "month")
                    .agg(F.count(F.lit(1)).alias("row_count"), *measure_sums(USAGE_MEASURES)))
    located = per_customer.join(subscribers.select("customer_id", "province"), "customer_id")
    return month_as_text(located.groupBy("province", "month")
                         .agg(F.count(F.lit(1)).alias("customers"), F.sum("row_count").alias("row_count"),
                              *[F.sum(m).alias(m) for m in USAGE_MEASURES]))


def customer_usage_profile(usage: DataFrame) -> DataFrame:
    """Per customer: lines, active days, rows, totals and mean data per
    active day, rounded half up to cents.

    Usage is totalled per customer and day, and lines are listed once each,
    before anything is counted, so no row is copied for a distinct count.
    """
    days = usage.groupBy("customer_id", "usage_date").agg(F.count(F.lit(1)).alias("usage_rows"), *measure_sums(USAGE_MEASURES))
    totals = days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("active_days"), F.sum("usage_rows").alias("usage_rows"), *[F.sum(m).alias(m) for m in USAGE_MEASURES])
    lines = usage.select("customer_id", "line_id").distinct().groupBy("customer_id").agg(F.count("line_id").alias("lines"))
    return lines.join(totals, "customer_id").select(
        "customer_id", "lines", "active_days", "usage_rows", *USAGE_MEASURES,
        round_half_up_div("data_mb", "active_days", 2).alias("avg_daily_data_mb"))


def line_activity_gaps(usage: DataFrame) -> DataFrame:
    """Per line and owner: reporting span and days inside it with no row."""
    spans = usage.groupBy("line_id", "customer_id").agg(
        F.min("usage_date").alias("first_date"),
        F.max("usage_date").alias("last_date"),
        F.countDistinct("usage_date").alias("active_days"),
    )
    span_days = F.datediff("last_date", "first_date") + 1
    return spans.withColumn("missing_days", (span_days - F.col("active_days")).cast("bigint"))


def late_arrival(usage_date: str = "usage_date", received_at: str = "received_at", grace_days: int = 7):
    """True when a row arrives at or after the midnight that starts
    ``usage_date + grace_days + 1``, that is after the grace period."""
    return F.col(received_at) >= midnight_after_days(usage_date, grace_days + 1)


def usage_quality_by_day(usage: DataFrame, grace_days: int = 7) -> DataFrame:
    """Daily data-quality profile: rows, exact repeats, re-issued lines,
    rows with a missing reading and rows arriving after the grace period.

    Rows are hash-partitioned once by (date, line), with their flags instead
    of their measures; the per-copy and per-line aggregations then need no
    further exchange.  These hold a partition's lines in memory, so small
    partitions are not merged.
    """
    has_null = F.greatest(*[F.col(m).isNull().cast("int") for m in USAGE_MEASURES])
    flagged = usage.select("usage_date", "line_id", "received_at", has_null.alias("has_null"),
                           late_arrival(grace_days=grace_days).cast("int").alias("late"))
    copies = (flagged.repartition(shuffle_partitions(usage.sparkSession), "usage_date", "line_id")
              .groupBy("usage_date", "line_id", "received_at")
              .agg(F.count(F.lit(1)).alias("copies"), F.max("has_null").alias("has_null"),
                   F.max("late").alias("late")))
    lines = copies.groupBy("usage_date", "line_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.col("copies") * F.col("has_null")).alias("null_rows"),
        F.sum(F.col("copies") * F.col("late")).alias("late_rows"),
    )
    return lines.groupBy("usage_date").agg(
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("versions")).alias("repeated_rows"),
        F.count_if(F.col("versions") > 1).alias("reissued_lines"),
        F.sum("null_rows").alias("null_readings"),
        F.sum("late_rows").alias("late_rows"),
    )


def orphan_usage_rows(usage: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Usage of customer ids the customer master does not know."""
    per_customer = usage.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("line_id").alias("lines"),
        F.min("usage_date").alias("first_date"),
        F.max("usage_date").alias("last_date"),
    )
    return per_customer.join(subscribers.select("customer_id"), "customer_id", "left_anti")


# Reference SQL (DuckDB, tables registered under their names) for the
# usage reports above, used by the tests to check the Spark plans.
_BAND = "CASE WHEN age <= 25 THEN 1 WHEN age <= 40 THEN 2 WHEN age <= 65 THEN 3 ELSE 4 END"
_JUNE = "usage_date >= DATE '2026-06-01' AND usage_date < DATE '2026-07-01'"


def _mean_sql(m: str) -> str:
    return (f"CASE WHEN count({m}) > 0 THEN CAST(((200 * sum({m}) + count({m})) // (2 * count({m}))) / 100.0 "
            f"AS DECIMAL(17,2)) END AS avg_{m}")


USAGE_BY_AGE_BAND_SQL = f"""
SELECT {_BAND} AS age_band, {', '.join(_mean_sql(m) for m in USAGE_MEASURES)}
FROM usage_daily JOIN subscribers USING (customer_id)
WHERE {_JUNE}
GROUP BY 1
"""

MONTHLY_USAGE_BY_AGE_BAND_SQL = f"""
SELECT strftime(usage_date, '%Y-%m') AS month, {_BAND} AS age_band, {', '.join(_mean_sql(m) for m in USAGE_MEASURES)}
FROM usage_daily JOIN subscribers USING (customer_id)
GROUP BY 1, 2
"""

SUBSCRIBER_AGE_BANDS_SQL = f"SELECT customer_id, age, {_BAND} AS age_band FROM subscribers"

WEEKEND_USAGE_BY_SEX_SQL = f"""
SELECT sex, CAST(sum(coalesce(data_mb, 0)) AS BIGINT) AS weekend_data_mb,
       CAST(sum(coalesce(mobile_min, 0)) AS BIGINT) AS weekend_mobile_min
FROM usage_daily JOIN subscribers USING (customer_id)
WHERE {_JUNE} AND isodow(usage_date) IN (5, 6, 7)
GROUP BY sex
"""

_TOP_USER_SQL = """
WITH per AS (
  SELECT {keys} customer_id, CAST(sum(coalesce(data_mb, 0)) AS BIGINT) AS total_data_mb, max(sms) AS max_daily_sms
  FROM usage_daily WHERE {where} GROUP BY ALL),
named AS (SELECT per.*, name, age, {band} AS age_band FROM per JOIN subscribers USING (customer_id)),
ranked AS (SELECT *, max(total_data_mb) OVER (PARTITION BY {keys} age_band) AS best FROM named)
SELECT {keys} customer_id, name, age, age_band, total_data_mb, max_daily_sms FROM ranked WHERE total_data_mb = best
"""

TOP_DATA_USER_BY_AGE_BAND_SQL = _TOP_USER_SQL.format(
    keys="", band=_BAND, where="usage_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-15'")
MONTHLY_TOP_DATA_USER_BY_BAND_SQL = f"""
WITH per AS (
  SELECT strftime(usage_date, '%Y-%m') AS month, customer_id, CAST(sum(coalesce(data_mb, 0)) AS BIGINT) AS total_data_mb,
         max(sms) AS max_daily_sms
  FROM usage_daily WHERE day(usage_date) <= 15 GROUP BY ALL),
named AS (SELECT per.*, name, age, {_BAND} AS age_band FROM per JOIN subscribers USING (customer_id))
SELECT month, customer_id, name, age, age_band, total_data_mb, max_daily_sms FROM named
QUALIFY total_data_mb = max(total_data_mb) OVER (PARTITION BY month, age_band)
"""

_THRESHOLD_SQL = """
WITH daily AS (
  SELECT {keys} customer_id, usage_date, sum(coalesce(data_mb, 0)) AS day_mb
  FROM usage_daily JOIN subscribers USING (customer_id) WHERE {where} GROUP BY ALL),
totals AS (SELECT {k} customer_id, sum(day_mb) AS total FROM daily GROUP BY ALL),
banded AS (SELECT totals.*, {band} AS age_band FROM totals JOIN subscribers USING (customer_id)),
picked AS (SELECT * FROM banded QUALIFY row_number() OVER (PARTITION BY {k} age_band ORDER BY total DESC, customer_id) <= 3),
pooled AS (SELECT {pk} p.age_band, d.usage_date, sum(d.day_mb) AS day_mb
           FROM daily d JOIN picked p ON d.customer_id = p.customer_id {on} GROUP BY ALL),
cum AS (SELECT *, sum(day_mb) OVER (PARTITION BY {k} age_band ORDER BY usage_date) AS c FROM pooled)
SELECT {k} age_band, min(CASE WHEN c >= 20480 THEN usage_date END) AS threshold_date,
       CAST(sum(day_mb) AS BIGINT) AS top_k_total_mb
FROM cum GROUP BY ALL
"""

DATA_THRESHOLD_DATE_SQL = _THRESHOLD_SQL.format(keys="", k="", pk="", on="", band=_BAND, where=_JUNE)
MONTHLY_DATA_THRESHOLD_DATE_SQL = _THRESHOLD_SQL.format(
    keys="strftime(usage_date, '%Y-%m') AS month,", k="month,", pk="p.month,", on="AND d.month = p.month",
    band=_BAND, where="TRUE")

DATA_THRESHOLD_CROSSINGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM usage_daily),
daily AS (SELECT customer_id, strftime(usage_date, '%Y-%m') AS month, usage_date, sum(coalesce(data_mb, 0)) AS mb
          FROM d GROUP BY ALL),
cum AS (SELECT *, sum(mb) OVER (PARTITION BY customer_id, month ORDER BY usage_date) AS c FROM daily)
SELECT customer_id, month, min(usage_date) AS crossing_date, CAST(arg_min(c, usage_date) AS BIGINT) AS cumulative_data_mb
FROM cum WHERE c >= 20480 GROUP BY ALL
"""

CUSTOMER_PEAK_DATA_DAYS_SQL = """
WITH daily AS (SELECT customer_id, usage_date, CAST(sum(coalesce(data_mb, 0)) AS BIGINT) AS day_data_mb
               FROM usage_daily GROUP BY ALL)
SELECT * FROM daily QUALIFY day_data_mb = max(day_data_mb) OVER (PARTITION BY customer_id)
"""

CUSTOMER_RUNNING_DATA_SQL = """
WITH daily AS (SELECT customer_id, usage_date, CAST(sum(coalesce(data_mb, 0)) AS BIGINT) AS day_data_mb
               FROM usage_daily GROUP BY ALL)
SELECT *, CAST(sum(day_data_mb) OVER (PARTITION BY customer_id ORDER BY usage_date) AS BIGINT) AS cumulative_data_mb
FROM daily
"""

CUSTOMER_SHARE_OF_BAND_DATA_SQL = f"""
WITH t AS (SELECT customer_id, CAST(sum(coalesce(data_mb, 0)) AS BIGINT) AS total_data_mb FROM usage_daily
           WHERE {_JUNE} GROUP BY ALL),
b AS (SELECT t.*, {_BAND} AS age_band FROM t JOIN subscribers USING (customer_id)),
s AS (SELECT *, CAST(sum(total_data_mb) OVER (PARTITION BY age_band) AS BIGINT) AS band_total_mb FROM b)
SELECT customer_id, age_band, total_data_mb, band_total_mb,
       CASE WHEN band_total_mb <> 0 THEN total_data_mb / band_total_mb END AS share FROM s
"""

TOP_DATA_CUSTOMERS_SQL = """
WITH t AS (SELECT customer_id, CAST(sum(coalesce(data_mb, 0)) AS BIGINT) AS total_data_mb FROM usage_daily GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY total_data_mb DESC, customer_id) AS INTEGER) AS rank, customer_id, name, total_data_mb
FROM t JOIN subscribers USING (customer_id)
QUALIFY rank <= 10
"""

TOP_DATA_CUSTOMERS_PER_PROVINCE_SQL = f"""
WITH t AS (SELECT customer_id, CAST(sum(coalesce(data_mb, 0)) AS BIGINT) AS total_data_mb FROM usage_daily
           WHERE {_JUNE} GROUP BY ALL)
SELECT province, CAST(row_number() OVER (PARTITION BY province ORDER BY total_data_mb DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total_data_mb
FROM t JOIN subscribers USING (customer_id)
QUALIFY rank <= 3
"""

_SUMS_SQL = ", ".join(f"CAST(sum(coalesce({m}, 0)) AS BIGINT) AS {m}" for m in USAGE_MEASURES)

USAGE_BY_ISO_WEEKDAY_SQL = f"""
SELECT CAST(isodow(usage_date) AS INTEGER) AS iso_weekday, count(*) AS row_count, {_SUMS_SQL}
FROM usage_daily GROUP BY 1
"""

USAGE_BY_PROVINCE_MONTH_SQL = f"""
SELECT province, strftime(usage_date, '%Y-%m') AS month, count(DISTINCT customer_id) AS customers,
       count(*) AS row_count, {_SUMS_SQL}
FROM usage_daily JOIN subscribers USING (customer_id) GROUP BY 1, 2
"""

CUSTOMER_USAGE_PROFILE_SQL = f"""
WITH p AS (SELECT customer_id, count(DISTINCT line_id) AS lines, count(DISTINCT usage_date) AS active_days,
                  count(*) AS usage_rows, {_SUMS_SQL}
           FROM usage_daily GROUP BY 1)
SELECT *, CAST(((200 * data_mb + active_days) // (2 * active_days)) / 100.0 AS DECIMAL(17,2)) AS avg_daily_data_mb FROM p
"""

LINE_ACTIVITY_GAPS_SQL = """
SELECT line_id, customer_id, min(usage_date) AS first_date, max(usage_date) AS last_date,
       count(DISTINCT usage_date) AS active_days,
       CAST(date_diff('day', min(usage_date), max(usage_date)) + 1 - count(DISTINCT usage_date) AS BIGINT) AS missing_days
FROM usage_daily GROUP BY 1, 2
"""

USAGE_QUALITY_BY_DAY_SQL = """
WITH r AS (SELECT usage_date, count(*) AS row_count,
                  count(*) FILTER (WHERE data_mb IS NULL OR sms IS NULL OR mobile_min IS NULL OR landline_min IS NULL) AS null_readings,
                  count(*) FILTER (WHERE received_at >= CAST(usage_date + INTERVAL 8 DAY AS TIMESTAMP)) AS late_rows
           FROM usage_daily GROUP BY usage_date),
d AS (SELECT usage_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM usage_daily) GROUP BY 1),
l AS (SELECT usage_date, count(*) FILTER (WHERE n > 1) AS reissued_lines
      FROM (SELECT usage_date, line_id, count(DISTINCT received_at) AS n FROM usage_daily GROUP BY ALL) GROUP BY 1)
SELECT usage_date, row_count, row_count - distinct_rows AS repeated_rows, reissued_lines, null_readings, late_rows
FROM r JOIN d USING (usage_date) JOIN l USING (usage_date)
"""

ORPHAN_USAGE_ROWS_SQL = """
SELECT customer_id, count(*) AS row_count, count(DISTINCT line_id) AS lines,
       min(usage_date) AS first_date, max(usage_date) AS last_date
FROM usage_daily WHERE customer_id NOT IN (SELECT customer_id FROM subscribers WHERE customer_id IS NOT NULL)
GROUP BY 1
"""
