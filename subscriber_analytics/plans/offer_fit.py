"""Which offers customers combine, and whether they fit what they use."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.functions.expressions import month_text, zero_if_null
from subscriber_analytics.plans.billing import CURRENT_MONTH, month_lines
from subscriber_analytics.plans.ingest import INGEST_USAGE_DAILY_SQL
from subscriber_analytics.plans.usage_trends import customer_daily_data

MB_PER_GB = 1024


def offer_bundles(invoices: DataFrame, offers: DataFrame, month: str = CURRENT_MONTH, least_customers: int = 2,
                  one_in: int = 2000) -> DataFrame:
    """Sets of two or more offers that at least ``least_customers`` customers,
    and one in ``one_in`` of all holders of an offer, hold together.

    The sets come from frequent-pattern growth, which never lists the
    combinations of an account that nobody shares.
    """
    known = offers.select("offer_id").distinct()
    baskets = (month_lines(invoices, month).select("customer_id", "offer_id").distinct().join(known, "offer_id")
               .groupBy("customer_id").agg(F.collect_list("offer_id").alias("items")))
    holders = baskets.count()
    least = max(least_customers, -(-holders // one_in))
    # Half a customer less than wanted, so that rounding the share loses no set.
    growth = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(1, holders)))
    sets = growth.fit(baskets).freqItemsets.where((F.size("items") > 1) & (F.col("freq") >= least))
    return sets.select(F.array_join(F.array_sort("items"), ",").alias("offer_ids"), F.size("items").alias("offers"),
                       F.col("freq").alias("customers"), (F.col("freq") / holders).alias("share"))


def data_allowance_use(invoices: DataFrame, offers: DataFrame, usage: DataFrame) -> DataFrame:
    """Per customer and month: the data included in the offers billed, the
    data used, and the share used.

    An offer includes the gigabytes that its description names ('5GB', also
    several times).  Months with an unlimited offer are left out, and so are
    months whose offers include no data.
    """
    included = F.aggregate(F.regexp_extract_all("description", F.lit("([0-9]+)GB"), 1), F.lit(0).cast("long"),
                           lambda total, gb: total + gb.cast("long"))
    unlimited = F.coalesce(F.lower("description").rlike(r"datos\s+ilimitados"), F.lit(False))
    plans = offers.groupBy("offer_id").agg(F.max(included).alias("gb"), F.max(unlimited).alias("unlimited"))
    lines = invoices.groupBy("customer_id", month_text("invoice_date").alias("month"), "offer_id").agg(
        F.count(F.lit(1)).alias("lines"))
    allowed = lines.join(plans, "offer_id").groupBy("customer_id", "month").agg(
        F.sum(zero_if_null("gb") * F.col("lines") * MB_PER_GB).alias("allowance_mb"), F.max("unlimited").alias("unlimited"))
    used = customer_daily_data(usage).groupBy("customer_id", month_text("usage_date").alias("month")).agg(
        F.sum("data_mb").alias("data_mb"))
    return allowed.where("not unlimited and allowance_mb > 0").join(used, ["customer_id", "month"], "left").select(
        "customer_id", "month", "allowance_mb", zero_if_null("data_mb").alias("data_mb"),
        (zero_if_null("data_mb") / F.col("allowance_mb")).alias("used_share"))


DATA_ALLOWANCE_USE_SQL = f"""
WITH o AS (SELECT offer_id, list_sum(CAST(regexp_extract_all(description, '([0-9]+)GB', 1) AS BIGINT[])) AS gb,
                  regexp_matches(description, 'datos\\s+ilimitados', 'i') AS unlimited FROM offers),
a AS (SELECT customer_id, strftime(invoice_date, '%Y-%m') AS month, CAST(sum(coalesce(gb, 0)) * 1024 AS BIGINT) AS allowance_mb
      FROM invoices LEFT JOIN o USING (offer_id) GROUP BY ALL HAVING sum(gb) > 0 AND NOT coalesce(bool_or(unlimited), false)),
u AS (SELECT customer_id, strftime(usage_date, '%Y-%m') AS month, CAST(sum(coalesce(data_mb, 0)) AS BIGINT) AS mb
      FROM ({INGEST_USAGE_DAILY_SQL}) GROUP BY ALL)
SELECT customer_id, month, allowance_mb, coalesce(mb, 0) AS data_mb, coalesce(mb, 0) / allowance_mb AS used_share
FROM a LEFT JOIN u USING (customer_id, month)
"""
