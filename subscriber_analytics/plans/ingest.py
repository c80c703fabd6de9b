"""Batch ingestion: typing and validating the raw billing batch, cleaning
daily usage, and loading tables partitioned by month.

Validation is a set of built-in regular-expression and date checks, so it
runs inside generated code on the executors; nothing is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.functions.expressions import month_text
from subscriber_analytics.operators.relational import latest_per_key
from subscriber_analytics.schemas import MONEY
from subscriber_analytics.session import checkpointed
from subscriber_analytics.sources import catalog

# Accepted forms of the delivered text fields, after trimming ASCII spaces.
ID_PATTERN = r"^[0-9]{1,18}\z"
AMOUNT_PATTERN = r"^[0-9]{1,15}(\.[0-9]{1,2})?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
FEED_FIELDS = ("customer_id", "offer_id", "amount", "invoice_date")


def _trimmed(c: str) -> Column:
    return F.trim(F.col(c))


def feed_rejection_reason() -> Column:
    """The first rule a feed record breaks, or NULL when it is valid.

    Checked in order: customer id, offer id (NULL or empty is allowed),
    amount, and a real ``yyyy-MM-dd`` calendar date.
    """
    cust, offer, amount, day = (_trimmed(c) for c in FEED_FIELDS)
    real_date = day.rlike(DATE_PATTERN) & F.try_to_date(day, "yyyy-MM-dd").isNotNull()
    return (F.when(cust.isNull() | ~cust.rlike(ID_PATTERN), "bad_customer_id")
            .when(offer.isNotNull() & (offer != "") & ~offer.rlike(ID_PATTERN), "bad_offer_id")
            .when(amount.isNull() | ~amount.rlike(AMOUNT_PATTERN), "bad_amount")
            .when(day.isNull() | ~real_date, "bad_invoice_date"))


def checked_feed(feed: DataFrame) -> DataFrame:
    """The feed with one row per record id and its rejection reason.

    Re-sent records repeat the whole row, so any copy stands for the record.
    """
    return feed.dropDuplicates(["record_id"]).withColumn("reason", feed_rejection_reason())


def accepted_invoices(checked: DataFrame) -> DataFrame:
    """Valid records, typed: ids as bigint, exact amounts, real dates."""
    offer = _trimmed("offer_id")
    return checked.filter(F.col("reason").isNull()).select(
        "record_id",
        _trimmed("customer_id").cast("bigint").alias("customer_id"),
        F.when(offer != "", offer).cast("bigint").alias("offer_id"),
        _trimmed("amount").cast(MONEY).alias("amount"),
        F.to_date(_trimmed("invoice_date"), "yyyy-MM-dd").alias("invoice_date"),
        "source_file",
    )


def quarantined_invoices(checked: DataFrame) -> DataFrame:
    """Rejected records with their raw text and the first broken rule."""
    return checked.filter(F.col("reason").isNotNull()).select(
        "record_id", "source_file", *FEED_FIELDS, "reason")


REJECTION_REASONS = ("bad_customer_id", "bad_offer_id", "bad_amount", "bad_invoice_date")


def invoice_feed_file_summary(feed: DataFrame) -> DataFrame:
    """Per delivered file: records, accepted and rejected records, and the
    rejections by first broken rule; what an operator checks before
    signing off a batch."""
    checked = checked_feed(feed)
    return checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REJECTION_REASONS])


def append_new_invoices(accepted: DataFrame, name: str, location: str, database: str | None = None) -> None:
    """Append accepted records to the month-partitioned invoice table once.

    Records already in the table (by ``record_id``) are skipped, so running
    the same batch again, or again after a failed run, adds nothing twice.
    The lookup touches only the months the batch brings, through partition
    pruning on ``billing_month``.
    """
    spark = accepted.sparkSession
    rows = accepted.withColumn("billing_month", month_text("invoice_date"))
    full = catalog.qualified(name, database)
    if spark.catalog.tableExists(full):
        months = catalog.partitions_of(rows, ["billing_month"])
        existing = spark.read.table(full).filter(months).select("record_id", "billing_month")
        fresh = rows.join(existing, ["billing_month", "record_id"], "left_anti")
        fresh.select(*spark.read.table(full).columns).write.insertInto(full)
    else:
        catalog.table_overwrite(rows, name, catalog.new_version(location), database, ("billing_month",))


def ingest_invoice_feed(feed: DataFrame, table: str, quarantine_table: str, location: str,
                        database: str | None = None) -> DataFrame:
    """Validate a billing batch, write the quarantine next to the accepted
    rows and append the accepted rows once; return this batch's accepted
    rows as read back from the invoice table."""
    checked = checked_feed(feed)
    catalog.table_overwrite(quarantined_invoices(checked), quarantine_table, f"{location}/{quarantine_table}",
                            database)
    accepted = accepted_invoices(checked)
    append_new_invoices(accepted, table, f"{location}/{table}", database)
    stored = feed.sparkSession.read.table(catalog.qualified(table, database))
    batch_ids = checked.filter(F.col("reason").isNull()).select("record_id")
    return stored.join(batch_ids, "record_id", "left_semi").select(
        "record_id", "customer_id", "offer_id", "amount", "invoice_date", "source_file")


def clean_usage(usage: DataFrame) -> DataFrame:
    """One row per line and day, the latest arrival winning; exact repeats
    collapse and late rows are kept however late."""
    latest = latest_per_key(usage, ["line_id", "usage_date"], ["received_at"])
    return latest.select(*usage.columns, month_text("usage_date").alias("usage_month"))


def merge_usage(spark, cleaned_new: DataFrame, name: str, location: str, database: str | None = None) -> DataFrame:
    """Merge cleaned usage into the month-partitioned usage table.

    Only the months present in the new rows are rewritten: their stored
    rows and the new ones are reduced again to the latest version per line
    and day, checkpointed to cut the lineage back to the table, and swapped
    in for just those partitions (written to new folders, the catalog
    re-pointed).  Rerunning with the same input gives the same rows.
    """
    full = catalog.qualified(name, database)
    if not spark.catalog.tableExists(full):
        return catalog.table_overwrite(cleaned_new, name, location, database, ("usage_month",))
    stored = spark.read.table(full)
    touched = stored.filter(catalog.partitions_of(cleaned_new, ["usage_month"])).select(*cleaned_new.columns)
    merged = clean_usage(touched.drop("usage_month").unionByName(cleaned_new.drop("usage_month")))
    merged = checkpointed(merged)
    catalog.overwrite_partitions(merged.select(*stored.columns), name, database)
    return spark.read.table(full)


def load_invoice_months(invoices: DataFrame, name: str, location: str, database: str | None = None) -> DataFrame:
    """Write invoice lines to a table partitioned by ``billing_month`` and
    return it as read back; every line, repeats included, is kept."""
    rows = invoices.withColumn("billing_month", month_text("invoice_date"))
    return catalog.table_overwrite(rows, name, location, database, ("billing_month",))


def replace_invoice_months(invoices: DataFrame, name: str, database: str | None = None) -> None:
    """Overwrite only the billing months present in ``invoices``."""
    spark = invoices.sparkSession
    rows = invoices.withColumn("billing_month", month_text("invoice_date"))
    columns = spark.read.table(catalog.qualified(name, database)).columns
    catalog.overwrite_partitions(rows.select(*columns), name, database)


INGEST_INVOICE_FEED_SQL = """
WITH f AS (SELECT DISTINCT ON (record_id) * FROM invoice_feed),
t AS (SELECT record_id, source_file, trim(customer_id, ' ') AS c, trim(offer_id, ' ') AS o, trim(amount, ' ') AS a,
             trim(invoice_date, ' ') AS d FROM f)
SELECT record_id, CAST(c AS BIGINT) AS customer_id, CAST(nullif(o, '') AS BIGINT) AS offer_id,
       CAST(a AS DECIMAL(17,2)) AS amount, CAST(d AS DATE) AS invoice_date, source_file
FROM t
WHERE regexp_full_match(coalesce(c, 'x'), '[0-9]{1,18}')
  AND (o IS NULL OR o = '' OR regexp_full_match(o, '[0-9]{1,18}'))
  AND regexp_full_match(coalesce(a, 'x'), '[0-9]{1,15}(\\.[0-9]{1,2})?')
  AND regexp_full_match(coalesce(d, 'x'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(d AS DATE) IS NOT NULL
"""

INVOICE_FEED_QUARANTINE_SQL = """
WITH f AS (SELECT DISTINCT ON (record_id) * FROM invoice_feed),
t AS (SELECT f.*, trim(customer_id, ' ') AS c, trim(offer_id, ' ') AS o, trim(amount, ' ') AS a, trim(invoice_date, ' ') AS d FROM f),
r AS (SELECT record_id, source_file, customer_id, offer_id, amount, invoice_date,
        CASE WHEN NOT regexp_full_match(coalesce(c, 'x'), '[0-9]{1,18}') THEN 'bad_customer_id'
             WHEN o IS NOT NULL AND o <> '' AND NOT regexp_full_match(o, '[0-9]{1,18}') THEN 'bad_offer_id'
             WHEN NOT regexp_full_match(coalesce(a, 'x'), '[0-9]{1,15}(\\.[0-9]{1,2})?') THEN 'bad_amount'
             WHEN NOT regexp_full_match(coalesce(d, 'x'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_cast(d AS DATE) IS NULL
               THEN 'bad_invoice_date' END AS reason
      FROM t)
SELECT * FROM r WHERE reason IS NOT NULL
"""

INVOICE_FEED_FILE_SUMMARY_SQL = f"""
WITH q AS ({INVOICE_FEED_QUARANTINE_SQL}),
f AS (SELECT DISTINCT ON (record_id) record_id, source_file FROM invoice_feed)
SELECT f.source_file, count(*) AS records, count(*) FILTER (WHERE q.reason IS NULL) AS accepted,
       count(*) FILTER (WHERE q.reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE q.reason = 'bad_customer_id') AS bad_customer_id,
       count(*) FILTER (WHERE q.reason = 'bad_offer_id') AS bad_offer_id,
       count(*) FILTER (WHERE q.reason = 'bad_amount') AS bad_amount,
       count(*) FILTER (WHERE q.reason = 'bad_invoice_date') AS bad_invoice_date
FROM f LEFT JOIN q USING (record_id) GROUP BY 1
"""

INGEST_USAGE_DAILY_SQL = """
SELECT customer_id, line_id, usage_date, data_mb, sms, mobile_min, landline_min, received_at,
       strftime(usage_date, '%Y-%m') AS usage_month
FROM usage_daily QUALIFY row_number() OVER (PARTITION BY line_id, usage_date ORDER BY received_at DESC) = 1
"""

LOAD_INVOICE_MONTHS_SQL = """
SELECT customer_id, offer_id, amount, invoice_date, strftime(invoice_date, '%Y-%m') AS billing_month FROM invoices
"""

PUBLISH_SUBSCRIBERS_TABLE_SQL = "SELECT * FROM subscribers"
