"""The scheduled monthly batch: the ten monthly reports for one month pair,
each written to its own table partitioned by report month.

The month's usage is read once, into a table of customers and days from which
all usage reports are made.  Rerunning a month replaces only that month's
partition in every table, so the job can be retried or re-run after late
corrections.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.functions.expressions import shift_month
from subscriber_analytics.plans import billing, cohorts, usage
from subscriber_analytics.sources import catalog
from subscriber_analytics.sources.tables import Tables


def monthly_reports(t: Tables, use: DataFrame, month: str) -> dict[str, Callable[[], DataFrame]]:
    """The ten reports of ``month`` against the month before, from usage rows
    or their :func:`~subscriber_analytics.plans.usage.customer_days`."""
    prev = shift_month(month, -1)
    inv, subs = t.invoices, t.subscribers
    return {
        "multi_contract_customers": lambda: billing.multi_contract_customers(inv, subs, prev),
        "loyalty_discount": lambda: billing.loyalty_discount(inv, month, prev),
        "offer_surcharge": lambda: billing.offer_surcharge(billing.loyalty_discount(inv, month, prev), t.offers),
        "usage_by_age_band": lambda: usage.usage_by_age_band(use, subs, month),
        "weekend_usage_by_sex": lambda: usage.weekend_usage_by_sex(use, subs, month),
        "top_data_user_by_age_band": lambda: usage.top_data_user_by_age_band(use, subs, month),
        "new_customer_minutes": lambda: cohorts.new_customer_minutes(inv, use, subs, month, prev),
        "retained_days_without_sms": lambda: cohorts.retained_days_without_sms(inv, use, subs, month, prev),
        "customer_value_score": lambda: cohorts.customer_value_score(inv, use, subs, month),
        "data_threshold_date": lambda: usage.data_threshold_date(use, subs, month),
    }


def run_monthly_batch(spark: SparkSession, tables_dir: str, location: str, month: str = "2026-06",
                      database: str | None = None, prefix: str = "report_") -> DataFrame:
    """Build and write every monthly report; return one row per report with
    its table and the rows written for the month."""
    t = Tables(spark, tables_dir)

    def written(name: str, rows: DataFrame) -> DataFrame:
        table = f"{prefix}{name}"
        catalog.write_partition(rows, table, f"{location}/{table}", "report_month", month, database)
        return spark.read.table(catalog.qualified(table, database)).filter(F.col("report_month") == month)

    days = written("customer_days", usage.customer_days(t.usage_daily, month)).drop("report_month")
    summaries = []
    for name, build in monthly_reports(t, days, month).items():
        full = catalog.qualified(f"{prefix}{name}", database)
        summaries.append(written(name, build()).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(full).alias("table_name"), F.lit(month).alias("month"), "rows"))
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result
