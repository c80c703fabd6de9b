"""Jobs that keep their tables go on with them: a second run with new files
gives what one run over all files gives, without repeats."""

import shutil

import pytest

from subscriber_analytics import jobs
from subscriber_analytics.plans import active_customers, cohorts, ingest, revenue, subscribers, usage
from subscriber_analytics.streaming import silent_lines, usage_feed
from tests.compare import assert_same, duck

CASES = {
    "stream_usage_ingest": usage_feed.STREAM_USAGE_INGEST_SQL,
    "stream_daily_usage_totals": usage_feed.STREAM_DAILY_USAGE_TOTALS_SQL,
    "stream_late_usage_quarantine": usage_feed.STREAM_LATE_USAGE_QUARANTINE_SQL,
    "stream_data_threshold_alerts": usage.DATA_THRESHOLD_CROSSINGS_SQL,
    "stream_silent_lines": silent_lines.SILENT_LINES_SQL,
    "stream_invoice_feed_ingest": ingest.INGEST_INVOICE_FEED_SQL,
    "stream_subscriber_upserts": subscribers.UPSERT_SUBSCRIBERS_SQL,
    "upsert_subscribers": subscribers.UPSERT_SUBSCRIBERS_SQL,
    "july_billing_run": revenue.JULY_BILLS_SQL,
}
GROWING = {"usage_daily": "received_at", "invoice_feed": "record_id", "subscriber_changes": "change_id"}


@pytest.fixture(scope="module")
def halves(data_root, tmp_path_factory):
    """The tables in folders, the growing ones in two files each."""
    source, folder = f"{data_root}/sf0.001", tmp_path_factory.mktemp("halves")
    con = duck(source)
    for table, order in GROWING.items():
        for i, part in enumerate(("ntile = 1", "ntile = 2")):
            con.execute(f"""COPY (SELECT * EXCLUDE (ntile) FROM (SELECT *, ntile(2) OVER (ORDER BY {order}) AS ntile FROM {table})
                            WHERE {part}) TO '{folder}/{table}-{i}.parquet' (FORMAT parquet)""")
    return folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_second_run_continues(spark, data_root, halves, tmp_path, name):
    source, tables = f"{data_root}/sf0.001", tmp_path / "tables"
    tables.mkdir()
    for table in ("subscribers", "offers", "invoices"):
        shutil.copy(f"{source}/{table}.parquet", tables)
    job, keep = getattr(jobs, name), str(tmp_path / "kept")
    for i in range(2):
        for table in GROWING:
            (tables / f"{table}.parquet").mkdir(exist_ok=True)
            shutil.copy(halves / f"{table}-{i}.parquet", tables / f"{table}.parquet" / f"part-{i}.parquet")
        result = job(spark, str(tables), keep=keep)
    assert_same(result, duck(source), CASES[name])
    assert_same(job(spark, str(tables), keep=keep), duck(source), CASES[name])  # nothing new


def test_summaries_are_kept(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    runs = [sorted(map(str, jobs.distinct_customers_any_period(spark, source, keep=str(tmp_path)).collect())) for _ in range(2)]
    exact = duck(source).sql(active_customers.TRAILING_ACTIVE_CUSTOMERS_SQL).fetchall()
    assert runs[0] == runs[1] and len(runs[0]) == len(exact)


def test_cohorts_list_every_month(spark):
    invoices = spark.sql("SELECT 1L AS customer_id, explode(array(date'2026-01-31', date'2026-07-31')) AS invoice_date")
    got = {r.month: tuple(r)[1:] for r in cohorts.monthly_cohort_counts(invoices).collect()}
    assert got == {"2026-01": (1, 0, 0), "2026-02": (0, 0, 1), **{f"2026-0{m}": (0, 0, 0) for m in range(3, 7)}}
