"""Billing reports over monthly invoice lines and the tariff catalogue.

A contract is one invoice line; lines have no key and may repeat.  Money
stays ``decimal(17,2)`` throughout and rates are decimal literals, so every
discount and surcharge is exact to the cent.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions.expressions import (
    adjust_price,
    age_band,
    in_month,
    month_text,
    round_half_up_div,
    text_contains,
)
from subscriber_analytics.operators.relational import join_lookup_flag, join_match_flag
from subscriber_analytics.schemas import MONEY

CURRENT_MONTH = "2026-06"
PREVIOUS_MONTH = "2026-05"
LOYALTY_RATE = "0.07"
SURCHARGE_RATE = "0.15"
# The literal phrase that marks an offer with unlimited data.
UNLIMITED_DATA = "datos ilimitados"

LINE_COLUMNS = ["customer_id", "offer_id", "amount", "invoice_date"]
DISCOUNT_COLUMNS = ["customer_id", "offer_id", "amount", "discounted_amount", "invoice_date"]


def month_lines(invoices: DataFrame, month: str) -> DataFrame:
    """Invoice lines of one ``yyyy-MM`` billing month."""
    return invoices.filter(in_month("invoice_date", month))


def _keep_factor(rate: str) -> str:
    return str(Decimal(1) - Decimal(rate))


def multi_contract_customers(invoices: DataFrame, subscribers: DataFrame, month: str = PREVIOUS_MONTH,
                             min_contracts: int = 2) -> DataFrame:
    """Customers with at least ``min_contracts`` lines in ``month``."""
    counts = (month_lines(invoices, month).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("contracts"))
              .filter(F.col("contracts") >= min_contracts))
    return counts.join(subscribers.select("customer_id", "name"), "customer_id").select(
        "customer_id", "name", "contracts")


def multi_contract_customer_count(invoices: DataFrame, subscribers: DataFrame, month: str = PREVIOUS_MONTH,
                                  min_contracts: int = 2) -> DataFrame:
    """One row: how many customers :func:`multi_contract_customers` finds."""
    return multi_contract_customers(invoices, subscribers, month, min_contracts).agg(
        F.count(F.lit(1)).alias("customers"))


def _carried_over(invoices: DataFrame, current: str, previous: str) -> DataFrame:
    prior = month_lines(invoices, previous).filter(F.col("offer_id").isNotNull())
    return join_match_flag(month_lines(invoices, current), prior, ["customer_id", "offer_id", "amount"], "carried_over")


def loyalty_discount(invoices: DataFrame, current: str = CURRENT_MONTH, previous: str = PREVIOUS_MONTH,
                     rate: str = LOYALTY_RATE) -> DataFrame:
    """Current lines; those whose contract (customer, offer and amount)
    already existed the month before get ``rate`` off, rounded half up.

    The prior month is reduced to distinct contracts before the join, so
    output rows always equal current rows.
    """
    flagged = _carried_over(invoices, current, previous)
    return flagged.select(*LINE_COLUMNS[:3],
                          adjust_price("amount", F.col("carried_over"), _keep_factor(rate)).alias("discounted_amount"),
                          "invoice_date")


def loyalty_discount_by_customer(invoices: DataFrame, current: str = CURRENT_MONTH,
                                 previous: str = PREVIOUS_MONTH, rate: str = LOYALTY_RATE) -> DataFrame:
    """Current lines with ``rate`` off every line of customers already
    invoiced the month before, whatever the offer or amount."""
    flagged = join_match_flag(month_lines(invoices, current), month_lines(invoices, previous), ["customer_id"],
                          "returning")
    return flagged.select(*LINE_COLUMNS[:3],
                          adjust_price("amount", F.col("returning"), _keep_factor(rate)).alias("discounted_amount"),
                          "invoice_date")


def _all_months_flagged(invoices: DataFrame) -> DataFrame:
    month = F.trunc("invoice_date", "month")
    lines = invoices.withColumn("_month", month)
    prior = (invoices.filter(F.col("offer_id").isNotNull())
             .select("customer_id", "offer_id", "amount", F.add_months(month, 1).alias("_month")))
    return join_match_flag(lines, prior, ["customer_id", "offer_id", "amount", "_month"], "carried_over")


def loyalty_discount_all_months(invoices: DataFrame, rate: str = LOYALTY_RATE) -> DataFrame:
    """The carried-over discount for every line against its preceding month,
    in one join of lines to the previous month's contracts shifted forward."""
    flagged = _all_months_flagged(invoices)
    return flagged.select(*LINE_COLUMNS[:3],
                          adjust_price("amount", F.col("carried_over"), _keep_factor(rate)).alias("discounted_amount"),
                          "invoice_date")


def loyalty_discount_totals(invoices: DataFrame, rate: str = LOYALTY_RATE) -> DataFrame:
    """Per month: lines, discounted lines, billed and discounted totals."""
    flagged = _all_months_flagged(invoices).withColumn(
        "discounted_amount", adjust_price("amount", F.col("carried_over"), _keep_factor(rate)))
    return flagged.groupBy(month_text("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("carried_over").alias("carried_over_lines"),
        F.sum("amount").cast(MONEY).alias("amount_total"),
        F.sum("discounted_amount").cast(MONEY).alias("discounted_total"),
    )


def offers_matching_keyword(offers: DataFrame, keyword: str = UNLIMITED_DATA) -> DataFrame:
    """Offers whose description contains ``keyword`` literally (case,
    accents and spacing must match)."""
    return offers.filter(text_contains("description", keyword)).select("offer_id", "description", "list_price")


def offer_surcharge(discounted: DataFrame, offers: DataFrame, keyword: str = UNLIMITED_DATA,
                    rate: str = SURCHARGE_RATE) -> DataFrame:
    """Raise ``amount`` and ``discounted_amount`` by ``rate`` on lines whose
    offer mentions ``keyword``; the discount is already rounded, so the
    surcharge applies to the rounded value."""
    flagged = join_lookup_flag(discounted, offers, ["offer_id"], text_contains("description", keyword), "surcharged")
    factor = str(Decimal(1) + Decimal(rate))
    return flagged.select(
        "customer_id", "offer_id",
        adjust_price("amount", F.col("surcharged"), factor).alias("amount"),
        adjust_price("discounted_amount", F.col("surcharged"), factor).alias("discounted_amount"),
        "invoice_date",
    )


def offer_surcharge_all_months(invoices: DataFrame, offers: DataFrame, keyword: str = UNLIMITED_DATA,
                               rate: str = SURCHARGE_RATE, loyalty_rate: str = LOYALTY_RATE) -> DataFrame:
    """:func:`offer_surcharge` over every billing month: each month's lines,
    discounted against the month before, then surcharged."""
    return offer_surcharge(loyalty_discount_all_months(invoices, loyalty_rate), offers, keyword, rate)


def repriced_contract_lines(invoices: DataFrame, current: str = CURRENT_MONTH,
                            previous: str = PREVIOUS_MONTH) -> DataFrame:
    """Current lines of offers the customer held last month, but never at
    this amount: the lines the loyalty discount skips for a price change."""
    prior = month_lines(invoices, previous).filter(F.col("offer_id").isNotNull())
    held = prior.select("customer_id", "offer_id").distinct()
    same_price = prior.select("customer_id", "offer_id", "amount").distinct()
    return (month_lines(invoices, current).filter(F.col("offer_id").isNotNull())
            .join(held, ["customer_id", "offer_id"], "left_semi")
            .join(same_price, ["customer_id", "offer_id", "amount"], "left_anti")
            .select(*LINE_COLUMNS))


def invoice_preview(invoices: DataFrame, month: str = CURRENT_MONTH, n: int = 20) -> DataFrame:
    """The first ``n`` lines of a month in report order, numbered."""
    order = [F.asc("customer_id"), F.desc("amount"), F.asc_nulls_last("offer_id")]
    first = month_lines(invoices, month).orderBy(*order).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *LINE_COLUMNS)


def duplicate_invoice_lines(invoices: DataFrame) -> DataFrame:
    """Lines occurring more than once identically, with their copy count."""
    return (invoices.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def invoice_offer_exceptions(invoices: DataFrame, offers: DataFrame) -> DataFrame:
    """Lines whose offer is missing or not in the catalogue."""
    flagged = join_match_flag(invoices, offers, ["offer_id"], "known_offer")
    return (flagged.filter(~F.col("known_offer"))
            .select(*LINE_COLUMNS,
                    F.when(F.col("offer_id").isNull(), "missing_offer").otherwise("unknown_offer").alias("issue")))


def invoice_price_vs_list(invoices: DataFrame, offers: DataFrame) -> DataFrame:
    """Lines billed at another price than their offer's list price."""
    priced = invoices.join(offers.select("offer_id", "list_price"), "offer_id")
    return (priced.filter(F.col("amount") != F.col("list_price"))
            .select(*LINE_COLUMNS, "list_price",
                    (F.col("amount") - F.col("list_price")).cast(MONEY).alias("difference")))


def invoice_month_totals(invoices: DataFrame) -> DataFrame:
    """Lines, distinct customers, revenue and offer-less lines per month."""
    return invoices.groupBy(month_text("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("amount").cast(MONEY).alias("revenue"),
        F.count_if(F.col("offer_id").isNull()).alias("null_offer_lines"),
    )


def offer_revenue_by_month(invoices: DataFrame) -> DataFrame:
    """Revenue, lines and customers per month and offer."""
    return invoices.groupBy(month_text("invoice_date").alias("month"), "offer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("amount").cast(MONEY).alias("revenue"),
    )


def arpu_by_age_band(invoices: DataFrame, subscribers: DataFrame, month: str = CURRENT_MONTH) -> DataFrame:
    """Revenue and average revenue per billed customer for each age band.

    Lines are totalled per customer before the join, so a customer with
    thousands of lines reaches the join as one row.
    """
    per_customer = month_lines(invoices, month).groupBy("customer_id").agg(F.sum("amount").alias("revenue"))
    banded = per_customer.join(subscribers.select("customer_id", age_band("age").alias("age_band")), "customer_id")
    per_band = banded.groupBy("age_band").agg(F.count(F.lit(1)).alias("customers"),
                                              F.sum("revenue").cast(MONEY).alias("revenue"))
    return per_band.withColumn("arpu", round_half_up_div("revenue", "customers", 2))


def monthly_arpu_by_age_band(invoices: DataFrame, subscribers: DataFrame) -> DataFrame:
    """:func:`arpu_by_age_band` for every billing month."""
    per_customer = (invoices.groupBy("customer_id", F.trunc("invoice_date", "month").alias("m"))
                    .agg(F.sum("amount").alias("revenue")))
    banded = per_customer.join(subscribers.select("customer_id", age_band("age").alias("age_band")), "customer_id")
    per_band = banded.groupBy("m", "age_band").agg(F.count(F.lit(1)).alias("customers"),
                                                   F.sum("revenue").cast(MONEY).alias("revenue"))
    return per_band.select(month_text("m").alias("month"), "age_band", "customers", "revenue",
                           round_half_up_div("revenue", "customers", 2).alias("arpu"))


def offer_mix_by_age_band(invoices: DataFrame, subscribers: DataFrame, month: str = CURRENT_MONTH) -> DataFrame:
    """Lines and customers per age band and offer in the month."""
    per_contract = (month_lines(invoices, month).groupBy("customer_id", "offer_id")
                    .agg(F.count(F.lit(1)).alias("lines")))
    banded = per_contract.join(subscribers.select("customer_id", age_band("age").alias("age_band")), "customer_id")
    return banded.groupBy("age_band", "offer_id").agg(F.sum("lines").alias("lines"),
                                                      F.count(F.lit(1)).alias("customers"))


# Reference SQL (DuckDB) for the billing reports.
_BAND = "CASE WHEN age <= 25 THEN 1 WHEN age <= 40 THEN 2 WHEN age <= 65 THEN 3 ELSE 4 END"
_MAY = "invoice_date >= DATE '2026-05-01' AND invoice_date < DATE '2026-06-01'"
_JUNE = "invoice_date >= DATE '2026-06-01' AND invoice_date < DATE '2026-07-01'"

MULTI_CONTRACT_CUSTOMERS_SQL = f"""
SELECT customer_id, name, contracts FROM
  (SELECT customer_id, count(*) AS contracts FROM invoices WHERE {_MAY} GROUP BY 1 HAVING count(*) >= 2)
JOIN subscribers USING (customer_id)
"""

MULTI_CONTRACT_CUSTOMER_COUNT_SQL = f"SELECT count(*) AS customers FROM ({MULTI_CONTRACT_CUSTOMERS_SQL})"

LOYALTY_DISCOUNT_SQL = f"""
SELECT customer_id, offer_id, amount,
       CASE WHEN EXISTS (SELECT 1 FROM invoices p WHERE p.invoice_date >= DATE '2026-05-01' AND p.invoice_date < DATE '2026-06-01'
                         AND p.customer_id = c.customer_id AND p.offer_id = c.offer_id AND p.amount = c.amount)
            THEN CAST(amount * 0.93 AS DECIMAL(17,2)) ELSE amount END AS discounted_amount,
       invoice_date
FROM invoices c WHERE {_JUNE}
"""

LOYALTY_DISCOUNT_BY_CUSTOMER_SQL = f"""
SELECT customer_id, offer_id, amount,
       CASE WHEN customer_id IN (SELECT customer_id FROM invoices WHERE {_MAY})
            THEN CAST(amount * 0.93 AS DECIMAL(17,2)) ELSE amount END AS discounted_amount,
       invoice_date
FROM invoices WHERE {_JUNE}
"""

_CARRIED_ALL_MONTHS_SQL = """
SELECT c.*, EXISTS (SELECT 1 FROM invoices p WHERE date_trunc('month', p.invoice_date) = date_trunc('month', c.invoice_date) - INTERVAL 1 MONTH
                    AND p.customer_id = c.customer_id AND p.offer_id = c.offer_id AND p.amount = c.amount) AS carried
FROM invoices c
"""

LOYALTY_DISCOUNT_ALL_MONTHS_SQL = f"""
SELECT customer_id, offer_id, amount,
       CASE WHEN carried THEN CAST(amount * 0.93 AS DECIMAL(17,2)) ELSE amount END AS discounted_amount, invoice_date
FROM ({_CARRIED_ALL_MONTHS_SQL})
"""

LOYALTY_DISCOUNT_TOTALS_SQL = f"""
SELECT strftime(invoice_date, '%Y-%m') AS month, count(*) AS lines, count(*) FILTER (WHERE carried) AS carried_over_lines,
       CAST(sum(amount) AS DECIMAL(17,2)) AS amount_total,
       CAST(sum(CASE WHEN carried THEN CAST(amount * 0.93 AS DECIMAL(17,2)) ELSE amount END) AS DECIMAL(17,2)) AS discounted_total
FROM ({_CARRIED_ALL_MONTHS_SQL}) GROUP BY 1
"""

OFFERS_MATCHING_KEYWORD_SQL = """
SELECT offer_id, description, list_price FROM offers WHERE contains(description, 'datos ilimitados')
"""

OFFER_SURCHARGE_SQL = f"""
WITH d AS ({LOYALTY_DISCOUNT_SQL})
SELECT customer_id, offer_id,
       CASE WHEN s THEN CAST(amount * 1.15 AS DECIMAL(17,2)) ELSE amount END AS amount,
       CASE WHEN s THEN CAST(discounted_amount * 1.15 AS DECIMAL(17,2)) ELSE discounted_amount END AS discounted_amount,
       invoice_date
FROM (SELECT d.*, offer_id IN (SELECT offer_id FROM offers WHERE contains(description, 'datos ilimitados')) IS TRUE AS s FROM d)
"""

OFFER_SURCHARGE_ALL_MONTHS_SQL = f"""
WITH d AS ({LOYALTY_DISCOUNT_ALL_MONTHS_SQL})
SELECT customer_id, offer_id,
       CASE WHEN s THEN CAST(amount * 1.15 AS DECIMAL(17,2)) ELSE amount END AS amount,
       CASE WHEN s THEN CAST(discounted_amount * 1.15 AS DECIMAL(17,2)) ELSE discounted_amount END AS discounted_amount,
       invoice_date
FROM (SELECT d.*, offer_id IN (SELECT offer_id FROM offers WHERE contains(description, 'datos ilimitados')) IS TRUE AS s FROM d)
"""

REPRICED_CONTRACT_LINES_SQL = f"""
SELECT customer_id, offer_id, amount, invoice_date FROM invoices c
WHERE {_JUNE} AND offer_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM invoices p WHERE p.invoice_date >= DATE '2026-05-01' AND p.invoice_date < DATE '2026-06-01'
              AND p.customer_id = c.customer_id AND p.offer_id = c.offer_id)
  AND NOT EXISTS (SELECT 1 FROM invoices p WHERE p.invoice_date >= DATE '2026-05-01' AND p.invoice_date < DATE '2026-06-01'
                  AND p.customer_id = c.customer_id AND p.offer_id = c.offer_id AND p.amount = c.amount)
"""

INVOICE_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id, amount DESC, offer_id NULLS LAST) AS INTEGER) AS position,
       customer_id, offer_id, amount, invoice_date
FROM invoices WHERE {_JUNE}
QUALIFY position <= 20
"""

DUPLICATE_INVOICE_LINES_SQL = """
SELECT customer_id, offer_id, amount, invoice_date, count(*) AS copies FROM invoices GROUP BY ALL HAVING count(*) > 1
"""

INVOICE_OFFER_EXCEPTIONS_SQL = """
SELECT customer_id, offer_id, amount, invoice_date,
       CASE WHEN offer_id IS NULL THEN 'missing_offer' ELSE 'unknown_offer' END AS issue
FROM invoices WHERE offer_id IS NULL OR offer_id NOT IN (SELECT offer_id FROM offers)
"""

INVOICE_PRICE_VS_LIST_SQL = """
SELECT customer_id, offer_id, amount, invoice_date, list_price, CAST(amount - list_price AS DECIMAL(17,2)) AS difference
FROM invoices JOIN offers USING (offer_id) WHERE amount <> list_price
"""

INVOICE_MONTH_TOTALS_SQL = """
SELECT strftime(invoice_date, '%Y-%m') AS month, count(*) AS lines, count(DISTINCT customer_id) AS customers,
       CAST(sum(amount) AS DECIMAL(17,2)) AS revenue, count(*) FILTER (WHERE offer_id IS NULL) AS null_offer_lines
FROM invoices GROUP BY 1
"""

OFFER_REVENUE_BY_MONTH_SQL = """
SELECT strftime(invoice_date, '%Y-%m') AS month, offer_id, count(*) AS lines, count(DISTINCT customer_id) AS customers,
       CAST(sum(amount) AS DECIMAL(17,2)) AS revenue
FROM invoices GROUP BY 1, 2
"""

ARPU_BY_AGE_BAND_SQL = f"""
WITH b AS (SELECT {_BAND} AS age_band, count(DISTINCT customer_id) AS customers, sum(amount) AS revenue
           FROM invoices JOIN subscribers USING (customer_id) WHERE {_JUNE} GROUP BY 1)
SELECT age_band, customers, CAST(revenue AS DECIMAL(17,2)) AS revenue,
       CAST(((CAST(revenue * 100 AS HUGEINT) * 2 + customers) // (2 * customers)) / 100.0 AS DECIMAL(17,2)) AS arpu
FROM b
"""

MONTHLY_ARPU_BY_AGE_BAND_SQL = f"""
WITH b AS (SELECT strftime(invoice_date, '%Y-%m') AS month, {_BAND} AS age_band, count(DISTINCT customer_id) AS customers,
                  sum(amount) AS revenue
           FROM invoices JOIN subscribers USING (customer_id) GROUP BY 1, 2)
SELECT month, age_band, customers, CAST(revenue AS DECIMAL(17,2)) AS revenue,
       CAST(((CAST(revenue * 100 AS HUGEINT) * 2 + customers) // (2 * customers)) / 100.0 AS DECIMAL(17,2)) AS arpu
FROM b
"""

OFFER_MIX_BY_AGE_BAND_SQL = f"""
SELECT {_BAND} AS age_band, offer_id, count(*) AS lines, count(DISTINCT customer_id) AS customers
FROM invoices JOIN subscribers USING (customer_id) WHERE {_JUNE} GROUP BY 1, 2
"""
