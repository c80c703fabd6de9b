"""Customer cohorts between billing months, and reports joining a cohort's
bills with its usage.

A customer's presence in the two months comes from one aggregation over both
months' lines (a flag per month), not from joining the months to each other.
Bills and usage are totalled per customer separately and only then joined,
so neither grain multiplies the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions.expressions import age_band, in_month, month_start, month_text, weighted_sum, zero_if_null
from subscriber_analytics.operators.relational import measure_sums
from subscriber_analytics.operators.temporal import calendar_months
from subscriber_analytics.operators.windows import scale_by_max
from subscriber_analytics.plans.billing import CURRENT_MONTH, LINE_COLUMNS, PREVIOUS_MONTH, month_lines
from subscriber_analytics.plans.usage import counted
from subscriber_analytics.schemas import MONEY, USAGE_MEASURES

# Weights of the value score, in the order they are added.
SCORE_WEIGHTS = (("data_mb", 0.3), ("sms", 0.1), ("mobile_min", 0.4), ("landline_min", 0.2))


def month_presence(invoices: DataFrame, current: str = CURRENT_MONTH, previous: str = PREVIOUS_MONTH) -> DataFrame:
    """Per customer billed in either month: lines and amounts of each month."""
    in_prev = in_month("invoice_date", previous)
    in_cur = in_month("invoice_date", current)
    return (invoices.filter(in_prev | in_cur).groupBy("customer_id").agg(
        F.count_if(in_prev).alias("prev_lines"),
        F.sum(F.when(in_prev, F.col("amount"))).cast(MONEY).alias("prev_amount"),
        F.count_if(in_cur).alias("cur_lines"),
        F.sum(F.when(in_cur, F.col("amount"))).cast(MONEY).alias("cur_amount"),
    ))


def retained_customers(invoices: DataFrame, current: str = CURRENT_MONTH, previous: str = PREVIOUS_MONTH) -> DataFrame:
    """Customers billed in both months."""
    p = month_presence(invoices, current, previous)
    return p.filter((F.col("prev_lines") > 0) & (F.col("cur_lines") > 0)).select("customer_id")


def churned_customers(invoices: DataFrame, current: str = CURRENT_MONTH, previous: str = PREVIOUS_MONTH) -> DataFrame:
    """Customers billed in the previous month but not the current one."""
    p = month_presence(invoices, current, previous)
    return (p.filter((F.col("prev_lines") > 0) & (F.col("cur_lines") == 0))
            .select("customer_id", F.col("prev_lines").alias("may_lines"), F.col("prev_amount").alias("may_amount")))


def new_customer_invoices(invoices: DataFrame, current: str = CURRENT_MONTH, previous: str = PREVIOUS_MONTH) -> DataFrame:
    """Current lines of customers without any line the month before."""
    prior = month_lines(invoices, previous).select("customer_id").distinct()
    return month_lines(invoices, current).join(prior, "customer_id", "left_anti").select(*LINE_COLUMNS)


def month_usage(usage: DataFrame, month: str = CURRENT_MONTH) -> DataFrame:
    """Per customer usage of a month: rows, SMS-free rows and totals."""
    return (counted(usage.filter(in_month("usage_date", month))).groupBy("customer_id").agg(
        F.sum("usage_rows").alias("usage_rows"),
        F.sum("rows_without_sms").alias("days_without_sms"),
        *measure_sums(USAGE_MEASURES),
    ))


def new_customer_minutes(invoices: DataFrame, usage: DataFrame, subscribers: DataFrame,
                         current: str = CURRENT_MONTH, previous: str = PREVIOUS_MONTH) -> DataFrame:
    """Bill and call minutes (mobile plus landline) of each new customer
    that has usage in the month."""
    new = (month_presence(invoices, current, previous)
           .filter((F.col("prev_lines") == 0) & (F.col("cur_lines") > 0))
           .select("customer_id", F.col("cur_amount").alias("total_amount")))
    minutes = month_usage(usage, current).select(
        "customer_id", (F.col("mobile_min") + F.col("landline_min")).alias("total_minutes"))
    return (new.join(minutes, "customer_id").join(subscribers.select("customer_id", "name", "age"), "customer_id")
            .select("customer_id", "name", "total_amount", "age", "total_minutes"))


def retained_days_without_sms(invoices: DataFrame, usage: DataFrame, subscribers: DataFrame,
                              current: str = CURRENT_MONTH, previous: str = PREVIOUS_MONTH,
                              include_zero: bool = False) -> DataFrame:
    """Usage rows without an SMS in the month for each retained customer.

    Rows are counted, not dates, and a NULL reading is not 0.  With
    ``include_zero`` customers who texted on every row appear with 0.
    """
    counts = retained_customers(invoices, current, previous).join(month_usage(usage, current), "customer_id")
    if not include_zero:
        counts = counts.filter(F.col("days_without_sms") > 0)
    return (counts.join(subscribers.select("customer_id", "name", "age"), "customer_id")
            .select("customer_id", "name", "age", "days_without_sms"))


def single_contract_customers(invoices: DataFrame, month: str = CURRENT_MONTH) -> DataFrame:
    """Customers whose lines of the month hold exactly one non-null offer."""
    return (month_lines(invoices, month).groupBy("customer_id").agg(F.count("offer_id").alias("offers"))
            .filter(F.col("offers") == 1).select("customer_id"))


def customer_value_score(invoices: DataFrame, usage: DataFrame, subscribers: DataFrame,
                         month: str = CURRENT_MONTH, scale: int = 2,
                         weights: tuple[tuple[str, float], ...] = SCORE_WEIGHTS) -> DataFrame:
    """Weighted usage score in [0, 1] of single-contract customers.

    Each measure is divided by its maximum among the cohort customers with
    usage (a measure whose maximum is 0 contributes 0), weighted and added
    in order, then rounded half up to ``scale`` decimals.
    """
    totals = month_usage(usage, month).join(single_contract_customers(invoices, month), "customer_id", "left_semi")
    measures = [m for m, _ in weights]
    ratios = scale_by_max(totals.select("customer_id", *measures), measures)
    score = weighted_sum([(F.col(f"{m}_ratio"), w) for m, w in weights])
    scored = ratios.select("customer_id", F.round(score, scale).cast(f"decimal(17,{scale})").alias("score"))
    return scored.join(subscribers.select("customer_id", "name", "age"), "customer_id").select(
        "customer_id", "name", "age", "score")


def customer_month_summary(invoices: DataFrame, usage: DataFrame, month: str = CURRENT_MONTH) -> DataFrame:
    """Per billed customer, bill totals beside usage totals of the month."""
    bills = month_lines(invoices, month).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoice_lines"), F.sum("amount").cast(MONEY).alias("invoice_total"))
    used = month_usage(usage, month).drop("days_without_sms")
    return (bills.join(used, "customer_id", "left")
            .select("customer_id", "invoice_lines", "invoice_total",
                    zero_if_null("usage_rows").cast("bigint").alias("usage_rows"), *USAGE_MEASURES))


def monthly_cohort_counts(invoices: DataFrame, first: str = "2026-01", last: str = "2026-06") -> DataFrame:
    """Per month from ``first`` to ``last``: new, retained and churned
    customers against the month before.

    Each line contributes its customer to its own month and, shifted one
    month on, to the next month's "previous" set; one aggregation per
    (customer, month) then classifies every customer.
    """
    billed = F.trunc("invoice_date", "month")
    marks = F.array(F.struct(billed.alias("month"), F.lit(True).alias("now"), F.lit(False).alias("before")),
                    F.struct(F.add_months(billed, 1).alias("month"), F.lit(False).alias("now"), F.lit(True).alias("before")))
    status = invoices.select("customer_id", F.inline(marks)).groupBy("customer_id", "month").agg(
        F.max("now").alias("now"), F.max("before").alias("before"))
    counts = status.groupBy("month").agg(
        F.count_if(F.expr("now and not before")).alias("new_customers"), F.count_if(F.expr("now and before")).alias("retained_customers"),
        F.count_if(F.expr("before and not now")).alias("churned_customers"))
    return calendar_months(invoices.sparkSession, first, last).join(counts, "month", "left").select(
        month_text("month").alias("month"), *[zero_if_null(c).alias(c) for c in counts.columns if c != "month"])


def customer_tenure(invoices: DataFrame) -> DataFrame:
    """Per customer ever billed: first and last billed month, months
    billed, months without a bill in between, and whether the customer is
    billed in the last month of the history."""
    months = invoices.select("customer_id", F.trunc("invoice_date", "month").alias("m")).distinct()
    latest = invoices.agg(F.max(F.trunc("invoice_date", "month"))).scalar()
    per_customer = months.groupBy("customer_id").agg(
        F.min("m").alias("first"), F.max("m").alias("last"), F.count(F.lit(1)).alias("months_billed"))
    span = F.months_between("last", "first").cast("bigint") + 1
    return per_customer.select(
        "customer_id", month_text("first").alias("first_month"), month_text("last").alias("last_month"),
        "months_billed", (span - F.col("months_billed")).alias("gap_months"),
        (F.col("last") == latest).alias("billed_last_month"))


def customer_survival(invoices: DataFrame, subscribers: DataFrame, first: str = "2026-01", last: str = "2026-06") -> DataFrame:
    """Share of customers still billed some months after their first bill, by
    age band (the Kaplan-Meier estimate).

    Customers billed in ``last`` have not left.  Whoever could not be watched
    for so many months drops out of ``at_risk`` instead of counting as loyal
    or lost.
    """
    start, end = month_start(first), month_start(last)
    span = (end.year - start.year) * 12 + end.month - start.month
    index = F.months_between(F.trunc("invoice_date", "month"), F.lit(start)).cast("int")
    spans = invoices.withColumn("i", index).where(F.col("i").between(0, span)).groupBy("customer_id").agg(
        F.min("i").alias("first"), F.max("i").alias("last"))
    banded = spans.join(subscribers.select("customer_id", "age"), "customer_id", "left").select(
        age_band().alias("age_band"), "first", (F.col("last") - F.col("first")).alias("stayed"))
    # Per band there are few ways to start and stay, so only these are repeated per month.
    ways = banded.groupBy("age_band", "first", "stayed").agg(F.count(F.lit(1)).alias("n"))
    months = F.explode(F.sequence(F.lit(1), F.lit(span))).alias("months")
    watched = ways.select("*", months).where((F.col("stayed") >= F.col("months") - 1) & (F.col("first") + F.col("months") <= span))
    risk = watched.groupBy("age_band", "months").agg(
        F.sum("n").alias("at_risk"), F.sum(F.when(F.col("stayed") == F.col("months") - 1, F.col("n")).otherwise(0)).alias("departed"))
    so_far = Window.partitionBy("age_band").orderBy("months")
    return risk.withColumn("survival", F.product(1 - F.col("departed") / F.col("at_risk")).over(so_far))


# Reference SQL (DuckDB) for the cohort reports.
_MAY = "invoice_date >= DATE '2026-05-01' AND invoice_date < DATE '2026-06-01'"
_JUNE = "invoice_date >= DATE '2026-06-01' AND invoice_date < DATE '2026-07-01'"
_UJUNE = "usage_date >= DATE '2026-06-01' AND usage_date < DATE '2026-07-01'"

RETAINED_CUSTOMERS_SQL = f"""
SELECT DISTINCT customer_id FROM invoices WHERE {_JUNE}
INTERSECT SELECT DISTINCT customer_id FROM invoices WHERE {_MAY}
"""

CHURNED_CUSTOMERS_SQL = f"""
SELECT customer_id, count(*) AS may_lines, CAST(sum(amount) AS DECIMAL(17,2)) AS may_amount
FROM invoices WHERE {_MAY} AND customer_id NOT IN (SELECT customer_id FROM invoices WHERE {_JUNE})
GROUP BY 1
"""

NEW_CUSTOMER_INVOICES_SQL = f"""
SELECT customer_id, offer_id, amount, invoice_date FROM invoices
WHERE {_JUNE} AND customer_id NOT IN (SELECT customer_id FROM invoices WHERE {_MAY})
"""

NEW_CUSTOMER_MINUTES_SQL = f"""
WITH n AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(17,2)) AS total_amount FROM invoices
           WHERE {_JUNE} AND customer_id NOT IN (SELECT customer_id FROM invoices WHERE {_MAY}) GROUP BY 1),
m AS (SELECT customer_id, CAST(sum(coalesce(mobile_min, 0)) + sum(coalesce(landline_min, 0)) AS BIGINT) AS total_minutes
      FROM usage_daily WHERE {_UJUNE} GROUP BY 1)
SELECT customer_id, name, total_amount, age, total_minutes FROM n JOIN m USING (customer_id) JOIN subscribers USING (customer_id)
"""

_RETAINED_SMS_SQL = f"""
WITH r AS ({RETAINED_CUSTOMERS_SQL}),
c AS (SELECT customer_id, count(*) FILTER (WHERE sms = 0) AS days_without_sms FROM usage_daily WHERE {_UJUNE} GROUP BY 1)
SELECT customer_id, name, age, days_without_sms FROM r JOIN c USING (customer_id) JOIN subscribers USING (customer_id)
"""

RETAINED_DAYS_WITHOUT_SMS_SQL = f"SELECT * FROM ({_RETAINED_SMS_SQL}) WHERE days_without_sms > 0"
RETAINED_DAYS_WITHOUT_SMS_ALL_SQL = _RETAINED_SMS_SQL

_SCORE_SQL = f"""
WITH cohort AS (SELECT customer_id FROM invoices WHERE {_JUNE} GROUP BY 1 HAVING count(offer_id) = 1),
t AS (SELECT customer_id, sum(coalesce(data_mb, 0)) AS d, sum(coalesce(sms, 0)) AS s, sum(coalesce(mobile_min, 0)) AS m,
             sum(coalesce(landline_min, 0)) AS l
      FROM usage_daily WHERE {_UJUNE} AND customer_id IN (SELECT customer_id FROM cohort) GROUP BY 1),
x AS (SELECT max(d) AS md, max(s) AS ms, max(m) AS mm, max(l) AS ml FROM t),
r AS (SELECT customer_id,
             (CASE WHEN md = 0 THEN 0 ELSE d::DOUBLE / md END) * 0.3 + (CASE WHEN ms = 0 THEN 0 ELSE s::DOUBLE / ms END) * 0.1
           + (CASE WHEN mm = 0 THEN 0 ELSE m::DOUBLE / mm END) * 0.4 + (CASE WHEN ml = 0 THEN 0 ELSE l::DOUBLE / ml END) * 0.2 AS raw
      FROM t, x)
SELECT customer_id, name, age, CAST(round(raw, {{scale}}) AS DECIMAL(17,{{scale}})) AS score FROM r JOIN subscribers USING (customer_id)
"""

CUSTOMER_VALUE_SCORE_SQL = _SCORE_SQL.format(scale=2)
CUSTOMER_VALUE_SCORE_3DP_SQL = _SCORE_SQL.format(scale=3)

CUSTOMER_MONTH_SUMMARY_SQL = f"""
WITH b AS (SELECT customer_id, count(*) AS invoice_lines, CAST(sum(amount) AS DECIMAL(17,2)) AS invoice_total
           FROM invoices WHERE {_JUNE} GROUP BY 1),
u AS (SELECT customer_id, count(*) AS usage_rows, CAST(sum(coalesce(data_mb, 0)) AS BIGINT) AS data_mb,
             CAST(sum(coalesce(sms, 0)) AS BIGINT) AS sms, CAST(sum(coalesce(mobile_min, 0)) AS BIGINT) AS mobile_min,
             CAST(sum(coalesce(landline_min, 0)) AS BIGINT) AS landline_min
      FROM usage_daily WHERE {_UJUNE} GROUP BY 1)
SELECT customer_id, invoice_lines, invoice_total, coalesce(usage_rows, 0) AS usage_rows, data_mb, sms, mobile_min, landline_min
FROM b LEFT JOIN u USING (customer_id)
"""

MONTHLY_COHORT_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS m FROM invoices),
months AS (SELECT DISTINCT m FROM p)
SELECT strftime(months.m, '%Y-%m') AS month,
       (SELECT count(*) FROM p c WHERE c.m = months.m AND NOT EXISTS (SELECT 1 FROM p q WHERE q.customer_id = c.customer_id AND q.m = months.m - INTERVAL 1 MONTH)) AS new_customers,
       (SELECT count(*) FROM p c WHERE c.m = months.m AND EXISTS (SELECT 1 FROM p q WHERE q.customer_id = c.customer_id AND q.m = months.m - INTERVAL 1 MONTH)) AS retained_customers,
       (SELECT count(*) FROM p q WHERE q.m = months.m - INTERVAL 1 MONTH AND NOT EXISTS (SELECT 1 FROM p c WHERE c.customer_id = q.customer_id AND c.m = months.m)) AS churned_customers
FROM months
"""

CUSTOMER_TENURE_SQL = """
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS m FROM invoices),
p AS (SELECT customer_id, min(m) AS f, max(m) AS l, count(*) AS months_billed FROM m GROUP BY 1)
SELECT customer_id, strftime(f, '%Y-%m') AS first_month, strftime(l, '%Y-%m') AS last_month, months_billed,
       CAST(date_diff('month', f, l) + 1 - months_billed AS BIGINT) AS gap_months,
       l = (SELECT max(m) FROM m) AS billed_last_month
FROM p
"""

CUSTOMER_SURVIVAL_SQL = """
WITH c AS (SELECT customer_id, min(month(invoice_date)) AS f, max(month(invoice_date)) AS l FROM invoices
           WHERE invoice_date >= DATE '2026-01-01' AND invoice_date < DATE '2026-07-01' GROUP BY 1),
b AS (SELECT CASE WHEN age <= 25 THEN 1 WHEN age <= 40 THEN 2 WHEN age <= 65 THEN 3 ELSE 4 END AS age_band, f, l
      FROM c LEFT JOIN subscribers USING (customer_id)),
r AS (SELECT age_band, m AS months, count(*) AS at_risk, count(*) FILTER (WHERE l = f + m - 1) AS departed
      FROM b, generate_series(1, 5) t(m) WHERE l >= f + m - 1 AND f + m <= 6 GROUP BY ALL)
SELECT age_band, CAST(months AS INTEGER) AS months, at_risk, departed,
       product(1 - departed / at_risk) OVER (PARTITION BY age_band ORDER BY months) AS survival FROM r
"""
