"""One record per customer with all that a service desk asks for: master data,
current offers, and bills and usage month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.functions.expressions import month_text, zero_if_null
from subscriber_analytics.plans.billing import CURRENT_MONTH, month_lines
from subscriber_analytics.plans.ingest import INGEST_USAGE_DAILY_SQL, clean_usage
from subscriber_analytics.schemas import MONEY
from subscriber_analytics.sources import catalog

CUSTOMERS_PER_FILE = 100_000


def current_offers(invoices: DataFrame, offers: DataFrame, month: str = CURRENT_MONTH) -> DataFrame:
    """Per customer billed in ``month``, the list of offers billed, repeats
    included, ordered by offer_id (nulls first) and amount.

    Repeated lines are counted before they are shuffled.  Lines then move to
    their customer before they get their offer's description, which can be
    long.
    """
    described = offers.groupBy("offer_id").agg(F.min("description").alias("description"))
    lines = (month_lines(invoices, month).groupBy("customer_id", "offer_id", "amount")
             .agg(F.count(F.lit(1)).cast("int").alias("lines")))
    element = F.struct("offer_id", "description", "amount")
    return (lines.repartition("customer_id").join(described, "offer_id", "left").groupBy("customer_id")
            .agg(F.sort_array(F.flatten(F.collect_list(F.array_repeat(element, F.col("lines"))))).alias("offers")))


def monthly_activity(invoices: DataFrame, usage: DataFrame) -> DataFrame:
    """Per customer, the list of months with a bill or with usage, and the
    totals of both; what a month lacks is 0.

    Bills and usage are added up side by side instead of joined, so that
    neither multiplies the other.
    """
    billed = invoices.select("customer_id", month_text("invoice_date").alias("month"), F.lit(1).alias("invoice_lines"), "amount")
    used = clean_usage(usage).select(
        "customer_id", F.col("usage_month").alias("month"), "data_mb", "sms",
        (zero_if_null("mobile_min") + zero_if_null("landline_min")).alias("call_min"))
    totals = billed.unionByName(used, allowMissingColumns=True).groupBy("customer_id", "month").agg(
        zero_if_null(F.sum("invoice_lines")).alias("invoice_lines"), zero_if_null(F.sum("amount")).cast(MONEY).alias("billed"),
        *[zero_if_null(F.sum(c)).alias(c) for c in ("data_mb", "sms", "call_min")])
    element = F.struct("month", "invoice_lines", "billed", "data_mb", "sms", "call_min")
    return totals.groupBy("customer_id").agg(F.sort_array(F.collect_list(element)).alias("months"))


def customer_records(subscribers: DataFrame, offers: DataFrame, invoices: DataFrame, usage: DataFrame,
                     month: str = CURRENT_MONTH) -> DataFrame:
    """Every subscriber with the lists of current offers and of active months,
    which are empty where there is nothing to list."""
    return (subscribers.join(current_offers(invoices, offers, month), "customer_id", "left")
            .join(monthly_activity(invoices, usage), "customer_id", "left")
            .select(*subscribers.columns, *[F.coalesce(c, F.array()).alias(c) for c in ("offers", "months")]))


def publish_customer_records(subscribers: DataFrame, offers: DataFrame, invoices: DataFrame, usage: DataFrame, name: str,
                             location: str, customers_per_file: int = CUSTOMERS_PER_FILE) -> DataFrame:
    """Store the records as table ``name``, where looking up one customer
    reads one file of about ``customers_per_file`` customers."""
    files = 1 + subscribers.count() // customers_per_file
    return catalog.lookup_table(customer_records(subscribers, offers, invoices, usage), name, location, "customer_id", files)


CUSTOMER_RECORDS_SQL = f"""
WITH d AS (SELECT offer_id, min(description) AS description FROM offers GROUP BY 1),
o AS (SELECT customer_id, list({{'offer_id': i.offer_id, 'description': description, 'amount': amount}}
                               ORDER BY i.offer_id NULLS FIRST, amount) AS offers
      FROM invoices i LEFT JOIN d ON i.offer_id = d.offer_id WHERE strftime(invoice_date, '%Y-%m') = '2026-06' GROUP BY 1),
b AS (SELECT customer_id, strftime(invoice_date, '%Y-%m') AS month, count(*) AS n, sum(amount) AS billed FROM invoices GROUP BY ALL),
u AS (SELECT customer_id, strftime(usage_date, '%Y-%m') AS month, sum(data_mb) AS data_mb, sum(sms) AS sms,
             sum(coalesce(mobile_min, 0) + coalesce(landline_min, 0)) AS call_min FROM ({INGEST_USAGE_DAILY_SQL}) GROUP BY ALL),
m AS (SELECT customer_id, list({{'month': month, 'invoice_lines': coalesce(n, 0), 'billed': coalesce(billed, 0),
                                 'data_mb': coalesce(data_mb, 0), 'sms': coalesce(sms, 0), 'call_min': coalesce(call_min, 0)}}
                               ORDER BY month) AS months
      FROM b FULL JOIN u USING (customer_id, month) GROUP BY 1)
SELECT s.*, coalesce(offers, []) AS offers, coalesce(months, []) AS months
FROM subscribers s LEFT JOIN o USING (customer_id) LEFT JOIN m USING (customer_id)
"""
