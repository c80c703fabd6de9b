"""Usage by what was on record about the customer when it arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.operators.relational import measure_sums
from subscriber_analytics.operators.temporal import join_as_of
from subscriber_analytics.plans.ingest import INGEST_USAGE_DAILY_SQL, clean_usage
from subscriber_analytics.plans.subscribers import SUBSCRIBER_HISTORY_SQL, subscriber_history
from subscriber_analytics.schemas import USAGE_MEASURES


def usage_by_customer_state(usage: DataFrame, subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """Usage totals per province and sex that the customer had on record when
    the usage record arrived, so that later moves do not rewrite past totals.

    The latest record of each line and day counts.  Customers who were unknown
    or deleted at the time count under null province and sex.
    """
    history = subscriber_history(subscribers, changes)
    readings = clean_usage(usage).select("customer_id", "received_at", *USAGE_MEASURES)
    located = join_as_of(readings, history, "customer_id", "received_at", "valid_from", "version", ["province", "sex"])
    per_customer = located.groupBy("province", "sex", "customer_id").agg(
        F.count(F.lit(1)).alias("line_days"), *measure_sums(USAGE_MEASURES))
    return per_customer.groupBy("province", "sex").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("line_days").alias("line_days"),
        *[F.sum(m).alias(m) for m in USAGE_MEASURES])


USAGE_BY_CUSTOMER_STATE_SQL = f"""
WITH u AS ({INGEST_USAGE_DAILY_SQL}), h AS ({SUBSCRIBER_HISTORY_SQL})
SELECT h.province, h.sex, count(DISTINCT u.customer_id) AS customers, count(*) AS line_days,
       CAST(sum(coalesce(data_mb, 0)) AS BIGINT) AS data_mb, CAST(sum(coalesce(sms, 0)) AS BIGINT) AS sms,
       CAST(sum(coalesce(mobile_min, 0)) AS BIGINT) AS mobile_min, CAST(sum(coalesce(landline_min, 0)) AS BIGINT) AS landline_min
FROM u LEFT JOIN h ON u.customer_id = h.customer_id AND (valid_from IS NULL OR valid_from <= received_at)
                   AND (valid_to IS NULL OR valid_to > received_at)
GROUP BY ALL
"""
