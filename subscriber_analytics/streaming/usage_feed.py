"""Streaming usage feed: land arriving records once, keep daily totals,
quarantine records past the grace period and keep threshold alerts.

Each micro-batch is handled in ``foreachBatch``, and every output is
updated idempotently, so a batch replayed after a failure changes nothing:

1. records not landed yet (by line, date and arrival time) are appended to
   the landed table, partitioned by usage month.  A redelivered copy has
   the same arrival time as the original and records land in arrival order,
   so the check reads only stored row groups within the batch's arrival
   range, however late its usage dates;
2. late records of the batch not quarantined yet are appended to the
   quarantine;
3. daily totals are recomputed, from the landed table, only for the usage
   dates that received on-time records (a record is on time for at most
   eight days after its date, so a batch touches a short window of dates)
   and merged into the totals table, which holds one row per date;
4. threshold alerts are recomputed for the customer-months the batch
   touched and merged into the alert table.

The landed table is the state shared across batches; nothing grows without
bound in the streaming state store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subscriber_analytics.functions.expressions import month_text
from subscriber_analytics.operators.relational import measure_sums
from subscriber_analytics.plans.usage import (
    THRESHOLD_MB,
    customer_daily_data,
    late_arrival,
    month_as_text,
    threshold_crossings,
    with_month,
)
from subscriber_analytics.schemas import USAGE_DAILY, USAGE_MEASURES
from subscriber_analytics.session import MAX_FILES_PER_TRIGGER
from subscriber_analytics.sources import catalog
from subscriber_analytics.streaming.sinks import append_unseen, maintained_table, replace_partitions, replace_rows

ROW_KEY = ["line_id", "usage_date", "received_at"]
USAGE_COLUMNS = [f.name for f in USAGE_DAILY.fields]
GRACE_DAYS = 7


@dataclass
class UsageFeedTables:
    """Names and storage root of the tables the usage stream maintains."""

    location: str
    landed: str = "usage_landed"
    daily_totals: str = "usage_daily_totals"
    late: str = "usage_late_quarantine"
    alerts: str = "data_threshold_alerts"
    # Which derived tables to maintain besides the landed records.
    outputs: tuple[str, ...] = ("daily_totals", "late", "alerts")

    def path(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}"


def read_usage_stream(spark: SparkSession, landing: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Usage records arriving as Parquet files in ``landing``, with the
    declared schema (no inference)."""
    reader = spark.readStream.schema(USAGE_DAILY)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def on_time_daily_totals(landed: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Per usage date: on-time record count and measure sums."""
    on_time = landed.filter(~late_arrival(grace_days=grace_days))
    return on_time.groupBy("usage_date").agg(F.count(F.lit(1)).alias("row_count"), *measure_sums(USAGE_MEASURES))


def late_records(landed: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Records past the grace period, with whole days from usage date to
    arrival."""
    # Whole days from usage-date midnight to arrival: the calendar-day
    # difference, since the arrival's time of day adds less than one day.
    days_late = F.datediff(F.to_date("received_at"), F.col("usage_date")).cast("int")
    return landed.filter(late_arrival(grace_days=grace_days)).select(*USAGE_COLUMNS, days_late.alias("days_late"),
                                                                     month_text("usage_date").alias("usage_month"))


def process_usage_batch(batch: DataFrame, tables: UsageFeedTables, grace_days: int = GRACE_DAYS,
                        threshold_mb: int = THRESHOLD_MB) -> None:
    """Apply one micro-batch of usage records to all usage tables.

    Each step reads the columns it needs from the batch's files again, which
    takes less than keeping a large batch in memory."""
    spark = batch.sparkSession
    rows = batch.select(*USAGE_COLUMNS).withColumn("usage_month", month_text("usage_date"))
    append_unseen(rows, tables.landed, ROW_KEY, tables.path(tables.landed), ["usage_month"], "received_at")
    late = late_arrival(grace_days=grace_days)
    if "late" in tables.outputs:
        append_unseen(late_records(rows.filter(late).drop("usage_month"), grace_days),
                      tables.late, ROW_KEY, tables.path(tables.late), ["usage_month"], "received_at")
    landed = spark.read.table(tables.landed)
    if "daily_totals" in tables.outputs:
        # One row per day, so the landed rows need not be shuffled to meet them.
        dates = F.broadcast(rows.filter(~late).select("usage_month", "usage_date").distinct())
        touched = landed.join(dates, ["usage_month", "usage_date"], "left_semi")
        replace_rows(on_time_daily_totals(touched, grace_days), tables.daily_totals,
                     tables.path(tables.daily_totals), ["usage_date"])
    if "alerts" in tables.outputs:
        _merge_alerts(spark, rows, landed, tables, threshold_mb)


def _merge_alerts(spark: SparkSession, rows: DataFrame, landed: DataFrame, tables: UsageFeedTables,
                  threshold_mb: int) -> None:
    pairs = with_month(rows).select("customer_id", "month").distinct()
    months = catalog.partitions_of(rows, ["usage_month"])
    # Landed records have no copies; they are added up per day before they meet the batch's customers.
    daily = customer_daily_data(with_month(landed.filter(months)), ("month",))
    affected = daily.join(pairs, ["customer_id", "month"], "left_semi")
    fresh = threshold_crossings(affected, threshold_mb).withColumnRenamed("month", "usage_month")
    merging = spark.catalog.tableExists(tables.alerts)
    if merging:
        kept = (spark.read.table(tables.alerts).filter(months)
                .join(month_as_text(pairs).withColumnRenamed("month", "usage_month"), ["customer_id", "usage_month"], "left_anti"))
        fresh = kept.unionByName(fresh)
    replace_partitions(fresh.select("customer_id", "crossing_date", "cumulative_data_mb", "usage_month"),
                       tables.alerts, tables.path(tables.alerts), ["usage_month"], reads_target=merging)


def start_usage_stream(stream: DataFrame, tables: UsageFeedTables, checkpoint: str,
                       available_now: bool = True, grace_days: int = GRACE_DAYS,
                       threshold_mb: int = THRESHOLD_MB) -> StreamingQuery:
    """Start the usage stream; progress is checkpointed at ``checkpoint``.
    A new application goes on with the tables of an earlier one."""
    for name in (tables.landed, tables.late, tables.alerts):
        catalog.reattach(stream.sparkSession, name, tables.path(name), {"usage_month": "string"})
    catalog.reattach(stream.sparkSession, tables.daily_totals, tables.path(tables.daily_totals))
    writer = (stream.writeStream
              .foreachBatch(lambda df, _id: process_usage_batch(df, tables, grace_days, threshold_mb))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_usage(spark: SparkSession, tables: UsageFeedTables) -> DataFrame:
    return maintained_table(spark, tables.landed).select(*USAGE_COLUMNS)


def daily_usage_totals(spark: SparkSession, tables: UsageFeedTables) -> DataFrame:
    return maintained_table(spark, tables.daily_totals).select("usage_date", "row_count", *USAGE_MEASURES)


def late_usage(spark: SparkSession, tables: UsageFeedTables) -> DataFrame:
    return maintained_table(spark, tables.late).select(*USAGE_COLUMNS, "days_late")


def threshold_alerts(spark: SparkSession, tables: UsageFeedTables) -> DataFrame:
    return maintained_table(spark, tables.alerts).select(
        "customer_id", F.col("usage_month").alias("month"), "crossing_date", "cumulative_data_mb")


STREAM_USAGE_INGEST_SQL = "SELECT DISTINCT * FROM usage_daily"

STREAM_DAILY_USAGE_TOTALS_SQL = """
SELECT usage_date, count(*) AS row_count,
       CAST(sum(coalesce(data_mb, 0)) AS BIGINT) AS data_mb, CAST(sum(coalesce(sms, 0)) AS BIGINT) AS sms,
       CAST(sum(coalesce(mobile_min, 0)) AS BIGINT) AS mobile_min, CAST(sum(coalesce(landline_min, 0)) AS BIGINT) AS landline_min
FROM (SELECT DISTINCT * FROM usage_daily) WHERE received_at < CAST(usage_date + INTERVAL 8 DAY AS TIMESTAMP)
GROUP BY 1
"""

STREAM_LATE_USAGE_QUARANTINE_SQL = """
SELECT *, CAST(floor(epoch_us(received_at) - epoch_us(CAST(usage_date AS TIMESTAMP))) // 86400000000 AS INTEGER) AS days_late
FROM (SELECT DISTINCT * FROM usage_daily) WHERE received_at >= CAST(usage_date + INTERVAL 8 DAY AS TIMESTAMP)
"""
