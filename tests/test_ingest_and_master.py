"""Ingest, customer-master and approximate reports."""

import math

import pytest
from pyspark.sql import functions as F

from subscriber_analytics import jobs
from subscriber_analytics.plans import ingest, quality, subscribers
from tests.compare import assert_same, duck

CASES = {
    "subscriber_field_issues": quality.SUBSCRIBER_FIELD_ISSUES_SQL,
    "upsert_subscribers": subscribers.UPSERT_SUBSCRIBERS_SQL,
    "subscriber_history": subscribers.SUBSCRIBER_HISTORY_SQL,
    "ingest_invoice_feed": ingest.INGEST_INVOICE_FEED_SQL,
    "invoice_feed_quarantine": ingest.INVOICE_FEED_QUARANTINE_SQL,
    "ingest_usage_daily": ingest.INGEST_USAGE_DAILY_SQL,
    "load_invoice_months": ingest.LOAD_INVOICE_MONTHS_SQL,
    "publish_subscribers_table": ingest.PUBLISH_SUBSCRIBERS_TABLE_SQL,
    "invoice_feed_file_summary": ingest.INVOICE_FEED_FILE_SUMMARY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, d), duck(d), CASES[name])


def test_publish_twice_reads_back_by_both_names(spark, sf001):
    first = jobs.publish_subscribers_table(spark, sf001).count()
    again = jobs.publish_subscribers_table(spark, sf001).count()
    assert first == again == spark.read.table("default.subscribers").count() == spark.read.table("subscribers").count()


def test_ingest_rerun_appends_nothing_twice(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/invoice_feed.parquet")
    first = ingest.ingest_invoice_feed(feed, "ledger_rerun", "ledger_rerun_q", str(tmp_path / "a")).count()
    second = ingest.ingest_invoice_feed(feed, "ledger_rerun", "ledger_rerun_q", str(tmp_path / "b")).count()
    stored = spark.read.table("ledger_rerun")
    assert first == second == stored.count() == stored.select("record_id").distinct().count()
    assert spark.read.table("ledger_rerun_q").count() + stored.count() == feed.select("record_id").distinct().count()


def test_overwriting_one_month_keeps_the_others(spark, sf001, tmp_path):
    invoices = spark.read.parquet(f"{sf001}/invoices.parquet")
    ingest.load_invoice_months(invoices, "months_overwrite", str(tmp_path / "months"))
    before = {r["billing_month"]: r["count"] for r in spark.read.table("months_overwrite").groupBy("billing_month").count().collect()}
    june = invoices.filter("invoice_date >= '2026-06-01'").orderBy("customer_id", "amount", "offer_id").limit(5)
    ingest.replace_invoice_months(june, "months_overwrite")
    after = {r["billing_month"]: r["count"] for r in spark.read.table("months_overwrite").groupBy("billing_month").count().collect()}
    assert after["2026-06"] == 5
    assert {k: v for k, v in after.items() if k != "2026-06"} == {k: v for k, v in before.items() if k != "2026-06"}


def test_usage_merge_is_idempotent_and_takes_newer_versions(spark, sf001, tmp_path):
    usage = spark.read.parquet(f"{sf001}/usage_daily.parquet")
    cutoff = "2026-04-15 00:00:00"
    early = ingest.clean_usage(usage.filter(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")))
    ingest.merge_usage(spark, early, "usage_incremental", str(tmp_path / "u"))
    ingest.merge_usage(spark, ingest.clean_usage(usage), "usage_incremental", str(tmp_path / "u"))
    once = ingest.merge_usage(spark, ingest.clean_usage(usage), "usage_incremental", str(tmp_path / "u"))
    expected = ingest.clean_usage(usage)
    assert once.exceptAll(expected).count() == 0 and expected.exceptAll(once).count() == 0


def _exact(con, sql):
    return dict(con.sql(sql).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distincts_within_five_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    con = duck(d)
    exact_lines = _exact(con, "SELECT usage_date, count(DISTINCT line_id) FROM usage_daily GROUP BY 1")
    got = {r[0]: r[1] for r in jobs.approx_distinct_lines_per_day(spark, d).collect()}
    assert set(got) == set(exact_lines)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact_lines.items())
    exact_cust = _exact(con, "SELECT offer_id, count(DISTINCT customer_id) FROM invoices GROUP BY 1")
    got = {r[0]: r[1] for r in jobs.approx_distinct_customers_per_offer(spark, d).collect()}
    assert set(got) == set(exact_cust)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact_cust.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_are_values_of_the_right_rank(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    con = duck(d)
    rows = con.sql("""
        SELECT CASE WHEN age <= 25 THEN 1 WHEN age <= 40 THEN 2 WHEN age <= 65 THEN 3 ELSE 4 END AS b, data_mb
        FROM usage_daily JOIN subscribers USING (customer_id)
        WHERE usage_date >= DATE '2026-06-01' AND usage_date < DATE '2026-07-01' AND data_mb IS NOT NULL""").fetchall()
    by_band = {}
    for b, v in rows:
        by_band.setdefault(b, []).append(v)
    got = {r["age_band"]: r for r in jobs.approx_data_quantiles_by_band(spark, d).collect()}
    assert set(got) == set(by_band)
    for b, values in by_band.items():
        values.sort()
        n = len(values)
        assert got[b]["readings"] == n
        for q, col in ((0.5, "p50_data_mb"), (0.9, "p90_data_mb")):
            v = got[b][col]
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_applying_changes_twice_leaves_the_master_unchanged(spark, sf001, tmp_path):
    master = spark.read.parquet(f"{sf001}/subscribers.parquet")
    changes = spark.read.parquet(f"{sf001}/subscriber_changes.parquet")
    once, twice = (sorted(map(repr, subscribers.merge_changes(master, changes, "master_twice", str(tmp_path / "m")).collect()))
                   for _ in range(2))
    assert once == twice
    assert_same(spark.read.table("master_twice"), duck(sf001), subscribers.UPSERT_SUBSCRIBERS_SQL)


def test_feeds_may_be_merged_in_any_order(spark, sf001, tmp_path):
    master = spark.read.parquet(f"{sf001}/subscribers.parquet")
    changes = spark.read.parquet(f"{sf001}/subscriber_changes.parquet")
    for part in ("changed_at >= '2026-07-20'", "changed_at < '2026-07-10'", "changed_at between '2026-07-05' and '2026-07-20'"):
        subscribers.merge_changes(master, changes.where(part), "master_any_order", str(tmp_path / "m"))
    assert_same(spark.read.table("master_any_order"), duck(sf001), subscribers.UPSERT_SUBSCRIBERS_SQL)


def test_field_issues_leave_the_master_unchanged(spark, sf001):
    before = spark.read.parquet(f"{sf001}/subscribers.parquet").count()
    issues = jobs.subscriber_field_issues(spark, sf001)
    assert issues.count() > 0 and spark.read.table("default.subscriber_field_issues").count() == issues.count()
    assert spark.read.parquet(f"{sf001}/subscribers.parquet").count() == before


def test_history_of_a_customer_with_many_changes_matches_brute_force(spark):
    import datetime as dt
    from subscriber_analytics.schemas import SUBSCRIBER_CHANGES, SUBSCRIBERS
    start = dt.datetime(2026, 7, 1, 8)
    # Made-up changes: 60 for one customer over several hours, some at the same instant, one re-sent.
    rows = []
    for i in range(60):
        at = start + dt.timedelta(minutes=(i // 2) * 17)
        op = "delete" if i % 11 == 5 else "upsert"
        rows.append((1000 + i, 7, at, op, None if op == "delete" else f"NAME {i}", 30 + i % 5, "F", "P", "Land"))
    rows.append(rows[10])
    rows.append((5000, 8, start, "upsert", "OTHER", 40, "M", "P", "Land"))
    changes = spark.createDataFrame(rows, SUBSCRIBER_CHANGES)
    master = spark.createDataFrame([(7, "BASE", 29, "F", "P", "Land", dt.date(2020, 1, 1))], SUBSCRIBERS)
    got = {(r.customer_id, r.version): (r.valid_from, r.valid_to, r.deleted, r.name)
           for r in subscribers.subscriber_history(master, changes).collect()}

    expected = {}
    for customer, has_base in ((7, True), (8, False)):
        mine = sorted({r for r in rows if r[1] == customer}, key=lambda r: (r[2], r[0]))
        starts = ([None] if has_base else []) + [r[2] for r in mine]
        names = (["BASE"] if has_base else []) + [r[4] for r in mine]
        deletes = ([False] if has_base else []) + [r[3] == "delete" for r in mine]
        first = 0 if has_base else 1
        for i, s in enumerate(starts):
            expected[(customer, first + i)] = (s, starts[i + 1] if i + 1 < len(starts) else None, deletes[i], names[i])
    assert got == expected


def test_csv_delivery_gives_the_same_accepted_records(spark, sf001, tmp_path):
    from subscriber_analytics.sources.tables import read_feed_files
    feed = spark.read.parquet(f"{sf001}/invoice_feed.parquet")
    landing = str(tmp_path / "csv")
    feed.repartition(3).write.option("header", "true").csv(landing)
    from_csv = ingest.accepted_invoices(ingest.checked_feed(read_feed_files(spark, landing)))
    from_parquet = ingest.accepted_invoices(ingest.checked_feed(feed))
    assert sorted(map(repr, from_csv.collect())) == sorted(map(repr, from_parquet.collect()))
    rejected_csv = ingest.quarantined_invoices(ingest.checked_feed(read_feed_files(spark, landing)))
    rejected = ingest.quarantined_invoices(ingest.checked_feed(feed))
    assert rejected_csv.count() == rejected.count()
