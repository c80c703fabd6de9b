"""Phone lines that stop reporting, from the arriving usage feed.

The state is a table of each line's reporting periods: runs of dates without
a week's silence between them.  A micro-batch merges its dates into the
periods, so late records can close a silence, and a batch that is replayed
after a failure changes nothing.  A line keeps one row per period, not one
per day.  The alerts are the gaps between periods, and the time since the last
one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subscriber_analytics.plans.usage import late_arrival
from subscriber_analytics.session import checkpointed
from subscriber_analytics.sources import catalog
from subscriber_analytics.streaming.sinks import maintained_table
from subscriber_analytics.streaming.usage_feed import GRACE_DAYS

SILENT_DAYS = 7


@dataclass
class SilentLineTables:
    location: str
    periods: str = "line_reporting_periods"
    alerts: str = "silent_lines"

    def path(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}"


def merged_periods(periods: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """Periods of each line, joined where fewer than ``silent_days`` dates lie
    between them."""
    earlier = Window.partitionBy("line_id").orderBy("first_date", "last_date")
    reached = F.max("last_date").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = (reached.isNull() | (F.datediff("first_date", reached) > silent_days)).cast("int")
    return (periods.withColumn("_starts", starts).withColumn("_period", F.sum("_starts").over(earlier))
            .groupBy("line_id", "_period").agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
            .drop("_period"))


def silences(periods: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """Silences of at least ``silent_days`` dates after each period; one that
    lasts is counted up to the latest date of any line."""
    latest = periods.agg(F.max("last_date")).scalar()
    resumed = F.lead("first_date").over(Window.partitionBy("line_id").orderBy("first_date"))
    days = F.when(F.col("resumed_date").isNull(), F.datediff(latest, "last_date")).otherwise(
        F.datediff("resumed_date", "last_date") - 1)
    return periods.withColumn("resumed_date", resumed).withColumn("silent_days", days).where(
        F.col("silent_days") >= silent_days).select("line_id", "last_date", "resumed_date", "silent_days")


def process_usage_dates(batch: DataFrame, tables: SilentLineTables, silent_days: int = SILENT_DAYS) -> None:
    """Merge one micro-batch of usage records into periods and alerts."""
    spark = batch.sparkSession
    day = F.col("usage_date")
    periods = batch.where(~late_arrival(grace_days=GRACE_DAYS)).select(
        "line_id", day.alias("first_date"), day.alias("last_date")).distinct()
    if spark.catalog.tableExists(tables.periods):
        periods = periods.unionByName(spark.read.table(tables.periods))
    periods = checkpointed(merged_periods(periods, silent_days))
    for rows, name in ((periods, tables.periods), (silences(periods, silent_days), tables.alerts)):
        if spark.catalog.tableExists(name):
            catalog.replace_contents(rows, name)
        else:
            catalog.table_overwrite(rows, name, catalog.new_version(tables.path(name)))


def start_silent_line_stream(stream: DataFrame, tables: SilentLineTables, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Start the stream; a new application goes on with the tables of an
    earlier one."""
    for name in (tables.periods, tables.alerts):
        catalog.reattach(stream.sparkSession, name, tables.path(name))
    writer = (stream.writeStream.foreachBatch(lambda df, _id: process_usage_dates(df, tables))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def silent_lines(spark: SparkSession, tables: SilentLineTables) -> DataFrame:
    return maintained_table(spark, tables.alerts)


SILENT_LINES_SQL = """
WITH d AS (SELECT DISTINCT line_id, usage_date FROM usage_daily WHERE received_at < CAST(usage_date + INTERVAL 8 DAY AS TIMESTAMP)),
n AS (SELECT line_id, usage_date AS last_date, lead(usage_date) OVER (PARTITION BY line_id ORDER BY usage_date) AS resumed_date,
             (SELECT max(usage_date) FROM d) AS latest FROM d)
SELECT line_id, last_date, resumed_date,
       CAST(CASE WHEN resumed_date IS NULL THEN latest - last_date ELSE resumed_date - last_date - 1 END AS INTEGER) AS silent_days
FROM n WHERE CASE WHEN resumed_date IS NULL THEN latest - last_date ELSE resumed_date - last_date - 1 END >= 7
"""
