"""Streaming ingest of billing files: the batch validation rules applied to
each micro-batch, with once-only appends to the invoice table and the
quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from subscriber_analytics.plans.ingest import (
    accepted_invoices,
    append_new_invoices,
    checked_feed,
    quarantined_invoices,
)
from subscriber_analytics.schemas import INVOICE_FEED
from subscriber_analytics.session import MAX_FILES_PER_TRIGGER
from subscriber_analytics.sources import catalog
from subscriber_analytics.streaming.sinks import append_unseen, maintained_table


@dataclass
class InvoiceFeedTables:
    location: str
    invoices: str = "invoice_lines"
    quarantine: str = "invoice_feed_quarantine"

    def path(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}"


def read_invoice_stream(spark: SparkSession, landing: str, file_format: str = "parquet",
                        file_glob: str | None = None, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Billing files landing in ``landing``, read with the declared all-text
    schema (CSV files need a header row)."""
    reader = spark.readStream.schema(INVOICE_FEED).format(file_format)
    if file_format == "csv":
        reader = reader.option("header", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing)


def process_invoice_batch(batch: DataFrame, tables: InvoiceFeedTables) -> None:
    """Validate one micro-batch; quarantine and accept each record once."""
    checked = checked_feed(batch)
    append_unseen(quarantined_invoices(checked), tables.quarantine, ["record_id"], tables.path(tables.quarantine))
    append_new_invoices(accepted_invoices(checked), tables.invoices, tables.path(tables.invoices))


def start_invoice_stream(stream: DataFrame, tables: InvoiceFeedTables, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the invoice stream; a new application goes on with the tables of
    an earlier one."""
    catalog.reattach(stream.sparkSession, tables.invoices, tables.path(tables.invoices), {"billing_month": "string"})
    catalog.reattach(stream.sparkSession, tables.quarantine, tables.path(tables.quarantine))
    writer = (stream.writeStream.foreachBatch(lambda df, _id: process_invoice_batch(df, tables))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def accepted_records(spark: SparkSession, tables: InvoiceFeedTables) -> DataFrame:
    return maintained_table(spark, tables.invoices).select(
        "record_id", "customer_id", "offer_id", "amount", "invoice_date", "source_file")
