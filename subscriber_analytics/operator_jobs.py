"""Each building block of the reports run on its own over the input
tables, with the parameters of the report that uses it.

These jobs let a user (or a test) look at one operator's output at full
scale, for instance the carried-over flags before any discount is applied,
or the band maxima before the heaviest users are kept.  Like the report
jobs, each takes a session and the folder of input tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.functions import expressions as fx
from subscriber_analytics.operators import relational as rel
from subscriber_analytics.operators import windows as win
from subscriber_analytics.plans import billing, cohorts, usage
from subscriber_analytics.schemas import SUBSCRIBERS, USAGE_MEASURES
from subscriber_analytics.session import run_location
from subscriber_analytics.sources import catalog
from subscriber_analytics.sources.tables import Tables, ingest_typed as _ingest_typed, table_scan as _table_scan

MAY, JUNE = billing.PREVIOUS_MONTH, billing.CURRENT_MONTH
LINES = ["customer_id", "offer_id", "amount", "invoice_date"]


def _june_usage(t: Tables) -> DataFrame:
    return t.usage_daily.filter(fx.in_month("usage_date", JUNE))


def _june_totals(t: Tables) -> DataFrame:
    return _june_usage(t).groupBy("customer_id").agg(*rel.measure_sums(USAGE_MEASURES))


def _early_june_totals(t: Tables) -> DataFrame:
    rows = t.usage_daily.filter(fx.in_days("usage_date", JUNE, 1, 15))
    totals = rows.groupBy("customer_id").agg(F.sum(fx.zero_if_null("data_mb")).alias("total_data_mb"))
    return totals.join(usage.subscriber_bands(t.subscribers), "customer_id")


# Sources and sinks

def ingest_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer master read as delivered, then typed by its schema."""
    raw = spark.read.parquet(f"{tables_dir.rstrip('/')}/subscribers.parquet")
    return _ingest_typed(raw, SUBSCRIBERS)


def table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines written to a catalog table (replacing it) and read back."""
    return catalog.table_overwrite(Tables(spark, tables_dir).invoices, "invoice_lines_copy",
                                   run_location(spark, "invoice_lines_copy"), "default")


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offer catalogue published, then read by database-qualified name."""
    catalog.table_overwrite(Tables(spark, tables_dir).offers, "offer_catalogue",
                            run_location(spark, "offer_catalogue"), "default")
    return _table_scan(spark, "offer_catalogue", "default")


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 40 discounted lines in report order."""
    lines = billing.loyalty_discount(Tables(spark, tables_dir).invoices)
    return rel.preview(lines, [F.asc("customer_id"), F.desc("amount"), F.asc_nulls_last("offer_id")], 40)


# Projections and filters

def project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber names and ids, in that order."""
    return Tables(spark, tables_dir).subscribers.select("name", "customer_id")


def derive_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines with their billing month and amount in cents added."""
    lines = billing.month_lines(Tables(spark, tables_dir).invoices, JUNE)
    return lines.withColumns({"billing_month": fx.month_text("invoice_date"),
                              "amount_cents": (F.col("amount") * 100).cast("bigint")})


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band means under display names (names may hold spaces)."""
    t = Tables(spark, tables_dir)
    return usage.usage_by_age_band(t.usage_daily, t.subscribers).withColumnsRenamed({
        "age_band": "age band", "avg_data_mb": "mean data MB", "avg_sms": "mean SMS",
        "avg_mobile_min": "mean mobile minutes", "avg_landline_min": "mean landline minutes"})


def constant_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines tagged with their report month."""
    lines = billing.month_lines(Tables(spark, tables_dir).invoices, JUNE)
    return lines.withColumn("report_month", F.lit(JUNE))


def filter_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-month usage rows without any SMS."""
    return rel.filter_compare(_june_usage(Tables(spark, tables_dir)), "sms", "==", 0)


def in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers aged 26 to 40 inclusive."""
    return Tables(spark, tables_dir).subscribers.filter(fx.in_range("age", 26, 40))


def filter_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-month usage rows on Friday, Saturday or Sunday."""
    rows = _june_usage(Tables(spark, tables_dir)).withColumn("iso_weekday", fx.iso_weekday("usage_date"))
    return rel.filter_in(rows, "iso_weekday", usage.WEEKEND_DAYS)


def filter_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage rows with at least one missing meter reading."""
    return rel.filter_any(Tables(spark, tables_dir).usage_daily, *[F.col(m).isNull() for m in USAGE_MEASURES])


def filter_having(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose current lines hold exactly one non-null offer."""
    lines = billing.month_lines(Tables(spark, tables_dir).invoices, JUNE)
    return rel.filter_having(lines, ["customer_id"], F.count("offer_id"), lambda v: v == 1)


# Joins

def join_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-month usage totals with each customer's name and age."""
    t = Tables(spark, tables_dir)
    return rel.join_enrich(_june_totals(t), t.subscribers, ["customer_id"], ["name", "age"])


def join_match_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines flagged when the same contract existed last month."""
    inv = Tables(spark, tables_dir).invoices
    prior = billing.month_lines(inv, MAY).filter(F.col("offer_id").isNotNull())
    return rel.join_match_flag(billing.month_lines(inv, JUNE), prior, ["customer_id", "offer_id", "amount"],
                               "carried_over").select(*LINES, "carried_over")


def join_lookup_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines flagged when their offer mentions unlimited data."""
    t = Tables(spark, tables_dir)
    return rel.join_lookup_flag(billing.month_lines(t.invoices, JUNE), t.offers, ["offer_id"],
                                fx.text_contains("description", billing.UNLIMITED_DATA), "surcharged").select(
        *LINES, "surcharged")


def join_anti(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines of customers without a line last month."""
    inv = Tables(spark, tables_dir).invoices
    return rel.join_anti(billing.month_lines(inv, JUNE), billing.month_lines(inv, MAY), ["customer_id"]).select(*LINES)


def join_semi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-month usage rows of retained customers."""
    t = Tables(spark, tables_dir)
    return rel.join_semi(_june_usage(t), cohorts.retained_customers(t.invoices), ["customer_id"])


# Aggregations

def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last month's contract lines per customer."""
    return rel.count_rows(billing.month_lines(Tables(spark, tables_dir).invoices, MAY), ["customer_id"], "contracts")


def count_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-month SMS readings per customer."""
    return rel.count_values(_june_usage(Tables(spark, tables_dir)), ["customer_id"], "sms", "sms_readings")


def sum_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-month usage totals per customer (NULL when all are NULL)."""
    return rel.sum_by(_june_usage(Tables(spark, tables_dir)), ["customer_id"], USAGE_MEASURES)


def avg_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean usage per age band over current-month rows."""
    t = Tables(spark, tables_dir)
    return rel.avg_by(_june_usage(t), ["age_band"], USAGE_MEASURES,
                      lookup=usage.subscriber_bands(t.subscribers), on="customer_id")


def max_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest single-row data and SMS per customer over days 1-15."""
    rows = Tables(spark, tables_dir).usage_daily.filter(fx.in_days("usage_date", JUNE, 1, 15))
    return rel.max_by_group(rows, ["customer_id"], ["data_mb", "sms"])


def combined_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mobile plus landline minutes per customer this month."""
    return rel.combined_total(_june_usage(Tables(spark, tables_dir)), ["customer_id"], ["mobile_min", "landline_min"],
                              "total_minutes")


def count_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-month rows without any SMS per customer."""
    return rel.count_where(_june_usage(Tables(spark, tables_dir)), ["customer_id"], F.col("sms") == 0,
                           "days_without_sms")


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers billed last month."""
    return rel.distinct_rows(billing.month_lines(Tables(spark, tables_dir).invoices, MAY), ["customer_id"])


def aggregate_then_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's bill beside their call minutes, each totalled once."""
    t = Tables(spark, tables_dir)
    return rel.aggregate_then_join(
        billing.month_lines(t.invoices, JUNE), _june_usage(t), ["customer_id"],
        [F.sum("amount").cast(fx.MONEY).alias("total_amount")],
        [(F.sum(fx.zero_if_null("mobile_min")) + F.sum(fx.zero_if_null("landline_min"))).alias("total_minutes")])


# Windows

def partition_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early-month data totals beside their band's maximum."""
    return win.partition_max(_early_june_totals(Tables(spark, tables_dir)), ["age_band"], "total_data_mb",
                             "band_max_mb")


def argmax_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customers with their band's largest early-month total."""
    return rel.argmax_rows(_early_june_totals(Tables(spark, tables_dir)), ["age_band"], "total_data_mb")


def global_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-month totals beside the table-wide maximum of each."""
    return win.global_max(_june_totals(Tables(spark, tables_dir)), USAGE_MEASURES)


def running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-month data per customer and day with its running total."""
    daily = usage.customer_daily_data(_june_usage(Tables(spark, tables_dir)))
    return win.running_sum(daily, ["customer_id"], "usage_date", "day_data_mb", "cumulative_data_mb")


def partition_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-month customer data totals beside their band's total."""
    t = Tables(spark, tables_dir)
    totals = (_june_usage(t).groupBy("customer_id").agg(F.sum(fx.zero_if_null("data_mb")).alias("total_data_mb"))
              .join(usage.subscriber_bands(t.subscribers), "customer_id"))
    return win.partition_total(totals, ["age_band"], "total_data_mb", "band_total_mb")


def first_crossing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, the first current-month day their data reaches 20 GB
    (NULL if never) and their month total."""
    daily = usage.customer_daily_data(_june_usage(Tables(spark, tables_dir)))
    return win.first_crossing(daily, ["customer_id"], "usage_date", "day_data_mb", usage.THRESHOLD_MB,
                              "threshold_date", "total_data_mb")


# Sorts and limits

def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines sorted by customer, then amount from highest."""
    lines = billing.month_lines(Tables(spark, tables_dir).invoices, JUNE)
    return rel.sort_rows(lines, F.asc("customer_id"), F.desc("amount"))


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three heaviest data users of the month."""
    totals = _june_usage(Tables(spark, tables_dir)).groupBy("customer_id").agg(
        F.sum(fx.zero_if_null("data_mb")).alias("total_data_mb"))
    return rel.top_k(totals, [F.desc("total_data_mb"), F.asc("customer_id")], 3)


def top_k_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three heaviest data users of the month in each age band."""
    t = Tables(spark, tables_dir)
    totals = (_june_usage(t).groupBy("customer_id").agg(F.sum(fx.zero_if_null("data_mb")).alias("total_data_mb"))
              .join(usage.subscriber_bands(t.subscribers), "customer_id"))
    return rel.top_k_per_group(totals, ["age_band"], [F.desc("total_data_mb"), F.asc("customer_id")], 3, "rank")


# Set operations

def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last month's and this month's lines together, repeats kept."""
    inv = Tables(spark, tables_dir).invoices
    return rel.union_all(billing.month_lines(inv, MAY), billing.month_lines(inv, JUNE))


def intersect_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers billed in both months."""
    inv = Tables(spark, tables_dir).invoices
    return rel.intersect_keys(billing.month_lines(inv, JUNE), billing.month_lines(inv, MAY), ["customer_id"])


# Scalar functions

def case_when(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers flagged 1 when they mention unlimited data, else NULL."""
    offers = Tables(spark, tables_dir).offers
    return offers.select("offer_id", fx.case_when([(fx.text_contains("description", billing.UNLIMITED_DATA), 1)])
                         .alias("surcharge_flag"))


def age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age band of every subscriber."""
    return usage.subscriber_age_bands(Tables(spark, tables_dir).subscribers)


def text_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers whose description contains the unlimited-data phrase."""
    return billing.offers_matching_keyword(Tables(spark, tables_dir).offers)


def day_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day of the month of every usage row."""
    rows = Tables(spark, tables_dir).usage_daily
    return rows.select("customer_id", "line_id", "usage_date", fx.day_of_month("usage_date").alias("day_of_month"))


def iso_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO day of the week of every usage row."""
    rows = Tables(spark, tables_dir).usage_daily
    return rows.select("customer_id", "line_id", "usage_date", fx.iso_weekday("usage_date").alias("iso_weekday"))


def round_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines with the surcharged price, rounded half up to cents."""
    lines = billing.month_lines(Tables(spark, tables_dir).invoices, JUNE)
    return lines.withColumn("surcharged_amount", fx.round_decimal(F.col("amount") * F.lit(Decimal("1.15")), 2))


def adjust_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loyalty discount: 7% off carried-over contracts."""
    return billing.loyalty_discount(Tables(spark, tables_dir).invoices)


def scale_by_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-contract customers' usage totals divided by the maxima."""
    t = Tables(spark, tables_dir)
    totals = _june_totals(t).join(cohorts.single_contract_customers(t.invoices), "customer_id", "left_semi")
    return win.scale_by_max(totals, USAGE_MEASURES)


def weighted_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unrounded value score: weighted sum of the scaled totals."""
    ratios = scale_by_max(spark, tables_dir)
    score = fx.weighted_sum([(F.col(f"{m}_ratio"), w) for m, w in cohorts.SCORE_WEIGHTS])
    return ratios.select("customer_id", score.alias("raw_score"))


# Reference SQL (DuckDB) for the jobs above.
_MAY = "invoice_date >= DATE '2026-05-01' AND invoice_date < DATE '2026-06-01'"
_JUNE = "invoice_date >= DATE '2026-06-01' AND invoice_date < DATE '2026-07-01'"
_UJUNE = "usage_date >= DATE '2026-06-01' AND usage_date < DATE '2026-07-01'"
_EARLY = "usage_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-15'"
_BAND = "CASE WHEN age <= 25 THEN 1 WHEN age <= 40 THEN 2 WHEN age <= 65 THEN 3 ELSE 4 END"
_SUMS0 = ", ".join(f"CAST(sum(coalesce({m}, 0)) AS BIGINT) AS {m}" for m in USAGE_MEASURES)
_SUMS = ", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in USAGE_MEASURES)
_EARLY_TOTALS = f"""(SELECT customer_id, {_BAND} AS age_band, total_data_mb FROM
  (SELECT customer_id, CAST(sum(coalesce(data_mb, 0)) AS BIGINT) AS total_data_mb FROM usage_daily WHERE {_EARLY} GROUP BY 1)
  JOIN subscribers USING (customer_id))"""
_JUNE_BAND_TOTALS = f"""(SELECT customer_id, total_data_mb, {_BAND} AS age_band FROM
  (SELECT customer_id, CAST(sum(coalesce(data_mb, 0)) AS BIGINT) AS total_data_mb FROM usage_daily WHERE {_UJUNE} GROUP BY 1)
  JOIN subscribers USING (customer_id))"""
_SINGLE = f"(SELECT customer_id FROM invoices WHERE {_JUNE} GROUP BY 1 HAVING count(offer_id) = 1)"
_SCALED = f"""(SELECT customer_id, {', '.join(m for m in USAGE_MEASURES)},
  {', '.join(f"CASE WHEN max({m}) OVER () = 0 THEN 0.0 ELSE {m}::DOUBLE / max({m}) OVER () END AS {m}_ratio" for m in USAGE_MEASURES)}
  FROM (SELECT customer_id, {_SUMS0} FROM usage_daily WHERE {_UJUNE} AND customer_id IN {_SINGLE} GROUP BY 1))"""

OPERATOR_SQL = {
    "ingest_typed": "SELECT * FROM subscribers",
    "table_overwrite": "SELECT * FROM invoices",
    "table_scan": "SELECT * FROM offers",
    "preview": f"SELECT * FROM ({billing.LOYALTY_DISCOUNT_SQL}) ORDER BY customer_id, amount DESC, offer_id NULLS LAST LIMIT 40",
    "project": "SELECT name, customer_id FROM subscribers",
    "derive_columns": f"""SELECT *, strftime(invoice_date, '%Y-%m') AS billing_month, CAST(amount * 100 AS BIGINT) AS amount_cents
                          FROM invoices WHERE {_JUNE}""",
    "rename_columns": f"""SELECT {_BAND} AS "age band",
        {', '.join(f'{usage._mean_sql(m).rsplit(" AS ", 1)[0]} AS "{label}"' for m, label in
                   zip(USAGE_MEASURES, ["mean data MB", "mean SMS", "mean mobile minutes", "mean landline minutes"]))}
        FROM usage_daily JOIN subscribers USING (customer_id) WHERE {_UJUNE} GROUP BY 1""",
    "constant_column": f"SELECT *, '2026-06' AS report_month FROM invoices WHERE {_JUNE}",
    "filter_compare": f"SELECT * FROM usage_daily WHERE {_UJUNE} AND sms = 0",
    "in_range": "SELECT * FROM subscribers WHERE age BETWEEN 26 AND 40",
    "filter_in": f"SELECT *, CAST(isodow(usage_date) AS INTEGER) AS iso_weekday FROM usage_daily WHERE {_UJUNE} AND isodow(usage_date) IN (5, 6, 7)",
    "filter_any": "SELECT * FROM usage_daily WHERE data_mb IS NULL OR sms IS NULL OR mobile_min IS NULL OR landline_min IS NULL",
    "filter_having": f"SELECT customer_id, count(offer_id) AS value FROM invoices WHERE {_JUNE} GROUP BY 1 HAVING count(offer_id) = 1",
    "join_enrich": f"""SELECT customer_id, data_mb, sms, mobile_min, landline_min, name, age FROM
                       (SELECT customer_id, {_SUMS0} FROM usage_daily WHERE {_UJUNE} GROUP BY 1) JOIN subscribers USING (customer_id)""",
    "join_match_flag": f"""SELECT customer_id, offer_id, amount, invoice_date,
        EXISTS (SELECT 1 FROM invoices p WHERE {_MAY.replace('invoice_date', 'p.invoice_date')} AND p.customer_id = c.customer_id
                AND p.offer_id = c.offer_id AND p.amount = c.amount) AS carried_over FROM invoices c WHERE {_JUNE}""",
    "join_lookup_flag": f"""SELECT customer_id, offer_id, amount, invoice_date,
        coalesce(offer_id IN (SELECT offer_id FROM offers WHERE contains(description, 'datos ilimitados')), FALSE) AS surcharged
        FROM invoices WHERE {_JUNE}""",
    "join_anti": f"SELECT customer_id, offer_id, amount, invoice_date FROM invoices WHERE {_JUNE} AND customer_id NOT IN (SELECT customer_id FROM invoices WHERE {_MAY})",
    "join_semi": f"SELECT * FROM usage_daily WHERE {_UJUNE} AND customer_id IN ({cohorts.RETAINED_CUSTOMERS_SQL})",
    "count_rows": f"SELECT customer_id, count(*) AS contracts FROM invoices WHERE {_MAY} GROUP BY 1",
    "count_values": f"SELECT customer_id, count(sms) AS sms_readings FROM usage_daily WHERE {_UJUNE} GROUP BY 1",
    "sum_by": f"SELECT customer_id, {_SUMS} FROM usage_daily WHERE {_UJUNE} GROUP BY 1",
    "avg_by": usage.USAGE_BY_AGE_BAND_SQL,
    "max_by_group": f"SELECT customer_id, max(data_mb) AS data_mb, max(sms) AS sms FROM usage_daily WHERE {_EARLY} GROUP BY 1",
    "combined_total": f"SELECT customer_id, CAST(sum(coalesce(mobile_min, 0)) + sum(coalesce(landline_min, 0)) AS BIGINT) AS total_minutes FROM usage_daily WHERE {_UJUNE} GROUP BY 1",
    "count_where": f"SELECT customer_id, count(*) FILTER (WHERE sms = 0) AS days_without_sms FROM usage_daily WHERE {_UJUNE} GROUP BY 1 HAVING count(*) FILTER (WHERE sms = 0) > 0",
    "distinct_rows": f"SELECT DISTINCT customer_id FROM invoices WHERE {_MAY}",
    "aggregate_then_join": f"""SELECT customer_id, total_amount, total_minutes FROM
        (SELECT customer_id, CAST(sum(amount) AS DECIMAL(17,2)) AS total_amount FROM invoices WHERE {_JUNE} GROUP BY 1)
        JOIN (SELECT customer_id, CAST(sum(coalesce(mobile_min, 0)) + sum(coalesce(landline_min, 0)) AS BIGINT) AS total_minutes
              FROM usage_daily WHERE {_UJUNE} GROUP BY 1) USING (customer_id)""",
    "partition_max": f"SELECT age_band, customer_id, total_data_mb, max(total_data_mb) OVER (PARTITION BY age_band) AS band_max_mb FROM {_EARLY_TOTALS}",
    "argmax_rows": f"SELECT customer_id, total_data_mb, age_band FROM {_EARLY_TOTALS} QUALIFY total_data_mb = max(total_data_mb) OVER (PARTITION BY age_band)",
    "global_max": f"""SELECT *, {', '.join(f'max({m}) OVER () AS {m}_max' for m in USAGE_MEASURES)}
                      FROM (SELECT customer_id, {_SUMS0} FROM usage_daily WHERE {_UJUNE} GROUP BY 1)""",
    "running_sum": f"""SELECT *, CAST(sum(day_data_mb) OVER (PARTITION BY customer_id ORDER BY usage_date) AS BIGINT) AS cumulative_data_mb
        FROM (SELECT customer_id, usage_date, CAST(sum(coalesce(data_mb, 0)) AS BIGINT) AS day_data_mb FROM usage_daily WHERE {_UJUNE} GROUP BY ALL)""",
    "partition_total": f"SELECT age_band, customer_id, total_data_mb, CAST(sum(total_data_mb) OVER (PARTITION BY age_band) AS BIGINT) AS band_total_mb FROM {_JUNE_BAND_TOTALS}",
    "first_crossing": f"""SELECT customer_id, min(CASE WHEN c >= 20480 THEN usage_date END) AS threshold_date, CAST(sum(mb) AS BIGINT) AS total_data_mb FROM
        (SELECT *, sum(mb) OVER (PARTITION BY customer_id ORDER BY usage_date) AS c FROM
          (SELECT customer_id, usage_date, sum(coalesce(data_mb, 0)) AS mb FROM usage_daily WHERE {_UJUNE} GROUP BY ALL)) GROUP BY 1""",
    "sort_rows": f"SELECT * FROM invoices WHERE {_JUNE}",
    "top_k": f"SELECT customer_id, CAST(sum(coalesce(data_mb, 0)) AS BIGINT) AS total_data_mb FROM usage_daily WHERE {_UJUNE} GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 3",
    "top_k_per_group": f"""SELECT customer_id, total_data_mb, age_band, CAST(row_number() OVER (PARTITION BY age_band ORDER BY total_data_mb DESC, customer_id) AS INTEGER) AS rank
        FROM {_JUNE_BAND_TOTALS} QUALIFY rank <= 3""",
    "union_all": f"SELECT * FROM invoices WHERE {_MAY} UNION ALL SELECT * FROM invoices WHERE {_JUNE}",
    "intersect_keys": cohorts.RETAINED_CUSTOMERS_SQL,
    "case_when": "SELECT offer_id, CASE WHEN contains(description, 'datos ilimitados') THEN 1 END AS surcharge_flag FROM offers",
    "age_band": usage.SUBSCRIBER_AGE_BANDS_SQL,
    "text_contains": billing.OFFERS_MATCHING_KEYWORD_SQL,
    "day_of_month": "SELECT customer_id, line_id, usage_date, CAST(day(usage_date) AS INTEGER) AS day_of_month FROM usage_daily",
    "iso_weekday": "SELECT customer_id, line_id, usage_date, CAST(isodow(usage_date) AS INTEGER) AS iso_weekday FROM usage_daily",
    "round_decimal": f"SELECT *, CAST(amount * 1.15 AS DECIMAL(17,2)) AS surcharged_amount FROM invoices WHERE {_JUNE}",
    "adjust_price": billing.LOYALTY_DISCOUNT_SQL,
    "scale_by_max": f"SELECT * FROM {_SCALED}",
    "weighted_sum": f"""SELECT customer_id, data_mb_ratio * 0.3 + sms_ratio * 0.1 + mobile_min_ratio * 0.4 + landline_min_ratio * 0.2 AS raw_score
                        FROM {_SCALED}""",
}
