"""Revenue reports that follow customers from month to month, and the billing
run that turns a delivered batch into one bill per customer."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions.expressions import (
    adjust_price,
    age_band,
    month_text,
    shift_month,
    text_contains,
    zero_if_null,
)
from subscriber_analytics.operators.relational import join_lookup_flag, join_match_flag
from subscriber_analytics.operators.temporal import calendar_months
from subscriber_analytics.plans import billing, ingest
from subscriber_analytics.plans.models import monthly_customer_usage
from subscriber_analytics.schemas import MONEY
from subscriber_analytics.sources import catalog


def monthly_revenue_bridge(invoices: DataFrame, first: str = "2026-01", last: str = "2026-06") -> DataFrame:
    """Per month from ``first`` to ``last``: what new, departed and staying
    customers added to or took from the revenue of the month before.

    Every line counts twice, in its own month and as the earlier revenue of
    the next one, so one aggregation per customer and month compares both.
    """
    month = F.trunc("invoice_date", "month")
    nothing = F.lit(None).cast(MONEY)
    sides = F.array(F.struct(month.alias("month"), F.col("amount").alias("now"), nothing.alias("before")),
                    F.struct(F.add_months(month, 1).alias("month"), nothing.alias("now"), F.col("amount").alias("before")))
    pairs = (invoices.select("customer_id", F.inline(sides))
             .groupBy("customer_id", "month").agg(F.sum("now").alias("now"), F.sum("before").alias("before")))
    change = F.col("now") - F.col("before")

    def total(value: Column, name: str) -> Column:
        return F.sum(value).alias(name)

    moves = pairs.groupBy("month").agg(
        total(F.col("before"), "opening_revenue"),
        total(F.when(F.col("before").isNull(), F.col("now")), "new_revenue"),
        total(F.when(F.col("now").isNull(), F.col("before")), "lost_revenue"),
        total(F.when(change > 0, change), "increases"),
        total(F.when(change < 0, -change), "decreases"),
        total(F.col("now"), "closing_revenue"))
    months = calendar_months(invoices.sparkSession, first, last)
    amounts = [c for c in moves.columns if c != "month"]
    return months.join(moves, "month", "left").select(
        month_text("month").alias("month"), *[zero_if_null(c).cast(MONEY).alias(c) for c in amounts])


def billing_usage_reconciliation(invoices: DataFrame, usage: DataFrame) -> DataFrame:
    """Customer-months with usage but no bill, or with a bill but no usage.

    Both tables are reduced to one row per customer and month before they
    meet.  A month counts as used when any reading is above zero.
    """
    billed = invoices.groupBy("customer_id", month_text("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("invoice_lines"), F.sum("amount").alias("invoice_total"))
    used = (monthly_customer_usage(usage).withColumnRenamed("usage_month", "month").where("used_days > 0")
            .select("customer_id", "month", "data_mb", "sms", (F.col("mobile_min") + F.col("landline_min")).alias("call_min")))
    both = billed.join(used, ["customer_id", "month"], "full_outer")
    is_billed, is_used = F.col("invoice_lines").isNotNull(), F.col("data_mb").isNotNull()
    return both.where(is_billed != is_used).select(
        "customer_id", "month", F.when(is_used, "unbilled_usage").otherwise("billed_without_usage").alias("issue"),
        zero_if_null("invoice_lines").alias("invoice_lines"), zero_if_null("invoice_total").cast(MONEY).alias("invoice_total"),
        *[zero_if_null(c).alias(c) for c in ("data_mb", "sms", "call_min")])


def customer_bills(accepted: DataFrame, invoices: DataFrame, offers: DataFrame, month: str) -> DataFrame:
    """One bill per customer for the accepted lines dated in ``month``.

    Lines carried over unchanged from the month before get the loyalty
    discount, then lines whose offer mentions unlimited data the surcharge,
    each rounded half up to cents.  Equal lines are priced once and counted,
    so an account with very many equal lines is no hot key in the joins.
    """
    contract = ["customer_id", "offer_id", "amount"]
    before = shift_month(month, -1)
    earlier = (billing.month_lines(invoices, before).select(*contract)
               .union(billing.month_lines(accepted, before).select(*contract)).where("offer_id is not null"))
    lines = billing.month_lines(accepted, month).groupBy(*contract).agg(F.count(F.lit(1)).alias("lines"))
    flagged = join_lookup_flag(join_match_flag(lines, earlier, contract, "carried_over"), offers, ["offer_id"],
                               text_contains("description", billing.UNLIMITED_DATA), "surcharged")
    priced = flagged.withColumn("net", adjust_price("amount", F.col("carried_over"), str(1 - Decimal(billing.LOYALTY_RATE)))).withColumn(
        "due", adjust_price("net", F.col("surcharged"), str(1 + Decimal(billing.SURCHARGE_RATE))))

    def total(value: Column, name: str) -> Column:
        return F.sum(value * F.col("lines")).cast(MONEY).alias(name)

    return priced.groupBy("customer_id").agg(
        F.sum("lines").alias("lines"), total(F.col("amount"), "amount"),
        total(F.col("amount") - F.col("net"), "discount"), total(F.col("due") - F.col("net"), "surcharge"),
        total(F.col("due"), "total_due"))


def billing_run(feed: DataFrame, invoices: DataFrame, offers: DataFrame, month: str, table: str, quarantine_table: str,
                location: str, quarantine_location: str, database: str | None = None) -> DataFrame:
    """Bill ``month`` from a delivered batch and return its bills as stored.

    Rejected records go to ``quarantine_table`` with their reason.  Bills are
    stored by billing month; a rerun replaces the bills of ``month`` and
    touches no other month, so nobody is billed twice.
    """
    checked = ingest.checked_feed(feed)
    catalog.table_overwrite(ingest.quarantined_invoices(checked), quarantine_table, quarantine_location, database)
    bills = customer_bills(ingest.accepted_invoices(checked), invoices, offers, month)
    catalog.write_partition(bills, table, location, "billing_month", month, database)
    stored = feed.sparkSession.read.table(catalog.qualified(table, database))
    return stored.where(F.col("billing_month") == month).select(*bills.columns)


def revenue_cube(invoices: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Revenue and customers by province, age band, offer and month, with the
    subtotals of every choice of these.

    ``grouped_by`` names the dimensions chosen, which tells a missing value
    from a subtotal.  Lines are totalled per customer, offer and month before
    they are copied to the 16 choices.
    """
    dimensions = ["province", "age_band", "offer_id", "month"]
    lines = invoices.groupBy("customer_id", "offer_id", month_text("invoice_date").alias("month")).agg(
        F.sum("amount").alias("amount"))
    known = subscribers.select("customer_id", "province", age_band().alias("age_band"))
    chosen = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in dimensions])
    return lines.join(known, "customer_id", "left").cube(*dimensions).agg(
        chosen.alias("grouped_by"), F.sum("amount").cast(MONEY).alias("revenue"),
        F.countDistinct("customer_id").alias("customers")).select("grouped_by", *dimensions, "revenue", "customers")


def next_best_offers(invoices: DataFrame, offers: DataFrame, month: str = "2026-06", k: int = 3,
                     prior_weight: float = 10.0, sets_per_part: int = 1_000) -> DataFrame:
    """The ``k`` offers that each customer billed in ``month`` is likeliest to
    take next, best first, ties to the smaller offer_id.

    The score is the mean, over the offers a customer holds, of the share of
    that offer's holders who also hold the candidate.  Shares are drawn
    towards the candidate's overall share with the weight of
    ``prior_weight`` holders; customers without a known offer get the overall
    share.  Customers with the same offers get the same answer, so each
    distinct set of offers is scored once.  Offers never held together with
    any of a set rank by overall share, so only the first few of them can
    win; the work stays far below customers times offers.

    A set has up to as many candidates as there are offers, so sets are
    scored in parts of about ``sets_per_part``; what is known per offer or
    pair of offers is as small as the catalogue and sent to all of them.
    """
    known = offers.select("offer_id").where("offer_id is not null").distinct()
    current = billing.month_lines(invoices, month).select("customer_id", "offer_id").distinct()
    held = current.join(known.withColumn("known", F.col("offer_id")), "offer_id", "left")
    customers = held.groupBy("customer_id").agg(F.sort_array(F.collect_set("known")).alias("basket"))
    baskets = customers.groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    parts = 1 + baskets.count() // sets_per_part
    baskets = baskets.repartition(parts, "basket")

    each = baskets.select("basket", "n", F.explode("basket").alias("held"))
    holders = each.groupBy("held").agg(F.sum("n").alias("holders"))
    together = (each.select("held", "n", F.explode("basket").alias("offer_id")).where("held != offer_id")
                .groupBy("held", "offer_id").agg(F.sum("n").alias("together")))
    everyone = baskets.agg(F.sum("n")).scalar()
    # One row per offer of the catalogue.
    popular = (known.join(holders.withColumnRenamed("held", "offer_id"), "offer_id", "left")
               .select("offer_id", (zero_if_null("holders") / everyone).alias("overall"))
               .withColumn("place", F.row_number().over(Window.orderBy(F.desc("overall"), "offer_id"))))

    weight = F.lit(prior_weight)
    size = F.greatest(F.size("basket"), F.lit(1))
    prior = (each.join(F.broadcast(holders), "held").groupBy("basket").agg(
        (F.sum(weight / (F.col("holders") + weight)) / F.first(size)).alias("prior")))
    linked = (each.join(F.broadcast(holders), "held").join(F.broadcast(together), "held").groupBy("basket", "offer_id").agg(
        (F.sum(F.col("together") / (F.col("holders") + weight)) / F.first(size)).alias("link")))
    first = baskets.select("basket", F.explode(F.sequence(F.lit(1), F.size("basket") + k)).alias("place")).join(
        F.broadcast(popular), "place").select("basket", "offer_id", F.lit(0.0).alias("link"))
    scored = (linked.unionByName(first).where(~F.array_contains("basket", F.col("offer_id"))).repartition(parts, "basket")
              .groupBy("basket", "offer_id").agg(F.max("link").alias("link"))
              .join(F.broadcast(popular.select("offer_id", "overall")), "offer_id").join(prior, "basket", "left")
              .withColumn("score", F.col("link") + F.coalesce("prior", F.lit(1.0)) * F.col("overall")))
    best = Window.partitionBy("basket").orderBy(F.desc("score"), "offer_id")
    top = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return customers.join(top, "basket").select("customer_id", "rank", "offer_id", "score")


MONTHLY_REVENUE_BRIDGE_SQL = """
WITH r AS (SELECT customer_id, date_trunc('month', invoice_date)::DATE AS m, sum(amount) AS v FROM invoices GROUP BY ALL),
months AS (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS m),
p AS (SELECT coalesce(a.m, (b.m + INTERVAL 1 MONTH)::DATE) AS m, a.v AS now, b.v AS before
      FROM r a FULL JOIN r b ON a.customer_id = b.customer_id AND a.m = (b.m + INTERVAL 1 MONTH)::DATE)
SELECT strftime(months.m, '%Y-%m') AS month, coalesce(sum(before), 0) AS opening_revenue,
       coalesce(sum(now) FILTER (WHERE before IS NULL), 0) AS new_revenue,
       coalesce(sum(before) FILTER (WHERE now IS NULL), 0) AS lost_revenue,
       coalesce(sum(now - before) FILTER (WHERE now > before), 0) AS increases,
       coalesce(sum(before - now) FILTER (WHERE now < before), 0) AS decreases,
       coalesce(sum(now), 0) AS closing_revenue
FROM months LEFT JOIN p ON p.m = months.m GROUP BY 1
"""

BILLING_USAGE_RECONCILIATION_SQL = """
WITH b AS (SELECT customer_id, strftime(invoice_date, '%Y-%m') AS month, count(*) AS n, sum(amount) AS total
           FROM invoices GROUP BY ALL),
c AS (SELECT * FROM usage_daily QUALIFY row_number() OVER (PARTITION BY line_id, usage_date ORDER BY received_at DESC) = 1),
u AS (SELECT customer_id, strftime(usage_date, '%Y-%m') AS month, sum(coalesce(data_mb, 0)) AS data_mb,
             sum(coalesce(sms, 0)) AS sms, sum(coalesce(mobile_min, 0) + coalesce(landline_min, 0)) AS call_min
      FROM c GROUP BY ALL HAVING bool_or(greatest(data_mb, sms, mobile_min, landline_min) > 0))
SELECT customer_id, month, CASE WHEN n IS NULL THEN 'unbilled_usage' ELSE 'billed_without_usage' END AS issue,
       coalesce(n, 0) AS invoice_lines, coalesce(total, 0) AS invoice_total,
       coalesce(data_mb, 0) AS data_mb, coalesce(sms, 0) AS sms, coalesce(call_min, 0) AS call_min
FROM b FULL JOIN u USING (customer_id, month) WHERE n IS NULL OR data_mb IS NULL
"""

JULY_BILLS_SQL = f"""
WITH a AS ({ingest.INGEST_INVOICE_FEED_SQL}),
before AS (SELECT customer_id, offer_id, amount FROM invoices WHERE strftime(invoice_date, '%Y-%m') = '2026-06'
           UNION SELECT customer_id, offer_id, amount FROM a WHERE strftime(invoice_date, '%Y-%m') = '2026-06'),
lines AS (SELECT a.*, b.customer_id IS NOT NULL AS carried, coalesce(contains(o.description, 'datos ilimitados'), false) AS unlimited
          FROM a LEFT JOIN before b ON (a.customer_id = b.customer_id AND a.offer_id = b.offer_id AND a.amount = b.amount)
                 LEFT JOIN (SELECT DISTINCT ON (offer_id) * FROM offers) o ON a.offer_id = o.offer_id
          WHERE strftime(a.invoice_date, '%Y-%m') = '2026-07'),
net AS (SELECT *, CASE WHEN carried THEN CAST(round(amount * 0.93, 2) AS DECIMAL(17,2)) ELSE amount END AS net FROM lines),
due AS (SELECT *, CASE WHEN unlimited THEN CAST(round(net * 1.15, 2) AS DECIMAL(17,2)) ELSE net END AS due FROM net)
SELECT customer_id, count(*) AS lines, sum(amount) AS amount, sum(amount - net) AS discount, sum(due - net) AS surcharge,
       sum(due) AS total_due
FROM due GROUP BY 1
"""

REVENUE_CUBE_SQL = """
WITH l AS (SELECT province, CASE WHEN s.customer_id IS NULL THEN NULL WHEN age <= 25 THEN 1 WHEN age <= 40 THEN 2 WHEN age <= 65 THEN 3 ELSE 4 END
                  AS age_band, offer_id, strftime(invoice_date, '%Y-%m') AS month, amount, i.customer_id
           FROM invoices i LEFT JOIN subscribers s ON i.customer_id = s.customer_id)
SELECT concat_ws(',', CASE WHEN grouping(province) = 0 THEN 'province' END, CASE WHEN grouping(age_band) = 0 THEN 'age_band' END,
                 CASE WHEN grouping(offer_id) = 0 THEN 'offer_id' END, CASE WHEN grouping(month) = 0 THEN 'month' END) AS grouped_by,
       province, age_band, offer_id, month, sum(amount) AS revenue, count(DISTINCT customer_id) AS customers
FROM l GROUP BY CUBE (province, age_band, offer_id, month)
"""
