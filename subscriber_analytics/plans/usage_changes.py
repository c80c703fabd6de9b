"""Changes to usage that was already reported or stored: corrections that
arrive after a month is closed, and the erasure of departed customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.functions.expressions import month_text, zero_if_null
from subscriber_analytics.operators.relational import copy_changes, join_anti, join_match_flag
from subscriber_analytics.plans.ingest import INGEST_USAGE_DAILY_SQL, clean_usage
from subscriber_analytics.plans.subscribers import latest_changes
from subscriber_analytics.schemas import USAGE_MEASURES
from subscriber_analytics.sources import catalog


def closed_month_corrections(usage: DataFrame, grace_days: int = 7) -> DataFrame:
    """What records received after a month's close change in its totals, per
    customer and month.

    A month closes ``grace_days`` full days into the next one.  The latest
    record of each line and day counts, once among those received by the
    close and once among all.  Only lines and days whose record changed after
    the close go on: the final record adds its readings and the closed one
    takes its own away, each for the customer it names.
    """
    close = F.date_add(F.add_months(F.trunc("usage_date", "month"), 1), grace_days)
    row = F.struct("received_at", "customer_id", *[zero_if_null(m).alias(m) for m in USAGE_MEASURES])
    latest = usage.groupBy("line_id", "usage_date").agg(
        F.max(row).alias("final"), F.max(F.when(F.to_date("received_at") < close, row)).alias("closed"))
    changed = latest.where("closed is null or final.received_at > closed.received_at")

    def side(name: str, sign: int):
        return F.struct(F.col(f"{name}.customer_id").alias("customer_id"),
                        *[(F.col(f"{name}.{m}") * sign).alias(m) for m in USAGE_MEASURES])

    sides = F.when(F.col("closed").isNull(), F.array(side("final", 1))).otherwise(
        F.array(side("final", 1), side("closed", -1)))
    totals = (changed.select(month_text("usage_date").alias("month"), F.inline(sides))
              .groupBy("customer_id", "month").agg(*[F.sum(m).alias(f"{m}_correction") for m in USAGE_MEASURES]))
    return totals.where(" or ".join(f"{m}_correction != 0" for m in USAGE_MEASURES))


def usage_snapshot_diff(usage: DataFrame, name: str, location: str, taken: str = "2026-07-01",
                        rows_per_file: int = 500_000) -> DataFrame:
    """Which rows the cleaned usage table has gained or lost against the usage
    as received before ``taken``.

    Both versions are stored first, as partitions ``received`` and ``cleaned``
    of table ``name``, and compared as stored.  Adding the added copies to the
    old version and taking the removed ones away gives the new one.

    The usage is shuffled once, by line and day.  It is cleaned and stored in
    that arrangement, so that the versions are compared file by file.  What
    arrived later is stored beside them: without it the old version would
    need a shuffle of its own.
    """
    columns, day = usage.columns, ["line_id", "usage_date"]
    files = 1 + usage.count() // rows_per_file
    dealt = usage.repartition(files, *day)
    early = F.col("received_at") < F.lit(taken).cast("timestamp_ntz")
    versions = dealt.withColumn("version", F.when(early, "received").otherwise("later")).unionByName(
        clean_usage(dealt).select(*columns, F.lit("cleaned").alias("version")))
    (versions.write.mode("errorifexists").format("parquet").option("path", location)
     .partitionBy("version").bucketBy(files, *day).sortBy(*day).saveAsTable(name))
    stored = usage.sparkSession.read.table(name).where("version in ('received', 'cleaned')")
    return copy_changes(stored.select(*columns, F.when(F.col("version") == "cleaned", 1).otherwise(-1).alias("sign")), "sign")


def deleted_customers(changes: DataFrame) -> DataFrame:
    """Customers whose latest change deletes them."""
    return latest_changes(changes).where("op = 'delete'").select("customer_id")


def erase_deleted_usage(usage: DataFrame, changes: DataFrame, name: str, location: str,
                        database: str | None = None) -> DataFrame:
    """Store ``usage`` without the rows of deleted customers as table
    ``name``, by month, and report per month what was removed and kept.

    The table is switched to the new files only when all of them are written,
    so a run that stops midway changes nothing and can be repeated.  The
    files that ``usage`` is read from stay as they are; removing them is up
    to their owner's retention rules.
    """
    gone = deleted_customers(changes)
    month = month_text("usage_date")
    kept = join_anti(usage, gone, ["customer_id"]).withColumn("usage_month", month)
    catalog.table_overwrite(kept, name, location, database, ("usage_month",))
    rows = usage.groupBy("customer_id", month.alias("month")).agg(F.count(F.lit(1)).alias("n"))
    erased = F.col("erased")
    return join_match_flag(rows, gone, ["customer_id"], "erased").groupBy("month").agg(
        F.count_if(erased).alias("erased_customers"), F.sum(F.when(erased, F.col("n")).otherwise(0)).alias("erased_rows"),
        F.sum(F.when(erased, 0).otherwise(F.col("n"))).alias("kept_rows"))


CLOSED_MONTH_CORRECTIONS_SQL = """
WITH r AS (SELECT *, received_at < date_trunc('month', usage_date) + INTERVAL 1 MONTH + INTERVAL 7 DAY AS in_time FROM usage_daily),
f AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY line_id, usage_date ORDER BY received_at DESC) = 1),
c AS (SELECT * FROM r WHERE in_time QUALIFY row_number() OVER (PARTITION BY line_id, usage_date ORDER BY received_at DESC) = 1),
s AS (SELECT 1 AS sign, * FROM f UNION ALL SELECT -1, * FROM c)
SELECT customer_id, strftime(usage_date, '%Y-%m') AS month, CAST(sum(sign * coalesce(data_mb, 0)) AS BIGINT) AS data_mb_correction,
       CAST(sum(sign * coalesce(sms, 0)) AS BIGINT) AS sms_correction,
       CAST(sum(sign * coalesce(mobile_min, 0)) AS BIGINT) AS mobile_min_correction,
       CAST(sum(sign * coalesce(landline_min, 0)) AS BIGINT) AS landline_min_correction
FROM s GROUP BY 1, 2
HAVING data_mb_correction <> 0 OR sms_correction <> 0 OR mobile_min_correction <> 0 OR landline_min_correction <> 0
"""

ERASE_DELETED_USAGE_SQL = """
WITH gone AS (SELECT customer_id FROM (SELECT * FROM subscriber_changes
              QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1) WHERE op = 'delete'),
u AS (SELECT strftime(usage_date, '%Y-%m') AS month, customer_id, customer_id IN (FROM gone) AS erased FROM usage_daily)
SELECT month, count(DISTINCT customer_id) FILTER (WHERE erased) AS erased_customers,
       count(*) FILTER (WHERE erased) AS erased_rows, count(*) FILTER (WHERE NOT erased) AS kept_rows
FROM u GROUP BY 1
"""

USAGE_SNAPSHOT_DIFF_SQL = f"""
WITH v AS (SELECT *, -1 AS sign FROM usage_daily WHERE received_at < TIMESTAMP '2026-07-01'
           UNION ALL SELECT * EXCLUDE (usage_month), 1 FROM ({INGEST_USAGE_DAILY_SQL}))
SELECT * EXCLUDE (sign), CASE WHEN sum(sign) > 0 THEN 'added' ELSE 'removed' END AS change, abs(sum(sign)) AS copies
FROM v GROUP BY ALL HAVING sum(sign) <> 0
"""
