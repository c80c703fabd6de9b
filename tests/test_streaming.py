"""Streaming jobs over landing folders fed in several files, with a stop and
restart on the same checkpoint and a redelivered file: the final tables
equal the batch answers over all rows."""

import os
import re
import shutil

import duckdb
import pytest
from pyspark.sql import DataFrame

from subscriber_analytics.plans import ingest, subscribers, usage
from subscriber_analytics.sources import catalog
from subscriber_analytics.streaming import invoice_feed, sinks, subscriber_changes, usage_feed
from tests.compare import assert_same, duck


def _split(table_path, out_dir, order, parts):
    """Write the table as ``parts`` files in ``order`` order (file i holds
    the i-th slice), returning the file paths."""
    os.makedirs(out_dir, exist_ok=True)
    con = duckdb.connect()
    n = con.sql(f"SELECT count(*) FROM read_parquet('{table_path}')").fetchall()[0][0]
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:02d}.parquet")
        con.execute(f"""COPY (SELECT * FROM read_parquet('{table_path}') ORDER BY {order}
                        LIMIT {n // parts + 1} OFFSET {i * (n // parts + 1)}) TO '{path}' (FORMAT parquet)""")
        paths.append(path)
    return paths


def _run_in_two_phases(spark, files, landing, start, tables, redeliver=True):
    """Half of the files, then the others with the catalog forgotten, as in a
    new application whose catalog lives in memory."""
    os.makedirs(landing, exist_ok=True)
    half = len(files) // 2
    for f in files[:half]:
        shutil.copy(f, landing)
    start().awaitTermination()
    for name in tables:
        spark.sql(f"DROP TABLE {name}")
    for f in files[half:]:
        shutil.copy(f, landing)
    if redeliver:
        shutil.copy(files[0], os.path.join(landing, "redelivered.parquet"))
    start().awaitTermination()


def test_usage_stream_restart(spark, sf001, tmp_path):
    files = _split(f"{sf001}/usage_daily.parquet", str(tmp_path / "parts"), "received_at, line_id", 4)
    tables = usage_feed.UsageFeedTables(str(tmp_path / "tables"), landed="t_landed", daily_totals="t_totals",
                                        late="t_late", alerts="t_alerts")
    landing = str(tmp_path / "landing")
    checkpoint = str(tmp_path / "checkpoint")

    def start():
        stream = usage_feed.read_usage_stream(spark, landing, max_files_per_trigger=1)
        return usage_feed.start_usage_stream(stream, tables, checkpoint)

    _run_in_two_phases(spark, files, landing, start, ["t_landed", "t_totals", "t_late", "t_alerts"])
    con = duck(sf001)
    assert_same(usage_feed.landed_usage(spark, tables), con, usage_feed.STREAM_USAGE_INGEST_SQL)
    assert_same(usage_feed.daily_usage_totals(spark, tables), con, usage_feed.STREAM_DAILY_USAGE_TOTALS_SQL)
    assert_same(usage_feed.late_usage(spark, tables), con, usage_feed.STREAM_LATE_USAGE_QUARANTINE_SQL)
    assert_same(usage_feed.threshold_alerts(spark, tables), con, usage.DATA_THRESHOLD_CROSSINGS_SQL)


def test_invoice_stream_restart(spark, sf001, tmp_path):
    files = _split(f"{sf001}/invoice_feed.parquet", str(tmp_path / "parts"), "loaded_at, record_id", 3)
    tables = invoice_feed.InvoiceFeedTables(str(tmp_path / "tables"), invoices="t_inv", quarantine="t_quar")
    landing = str(tmp_path / "landing")
    checkpoint = str(tmp_path / "checkpoint")

    def start():
        stream = invoice_feed.read_invoice_stream(spark, landing, max_files_per_trigger=1)
        return invoice_feed.start_invoice_stream(stream, tables, checkpoint)

    _run_in_two_phases(spark, files, landing, start, ["t_inv", "t_quar"])
    con = duck(sf001)
    assert_same(invoice_feed.accepted_records(spark, tables), con, ingest.INGEST_INVOICE_FEED_SQL)
    assert_same(spark.read.table("t_quar"), con, ingest.INVOICE_FEED_QUARANTINE_SQL)


def test_change_stream_out_of_order_restart(spark, sf001, tmp_path):
    # Newest changes first, so older changes arrive after the ones that beat them.
    files = _split(f"{sf001}/subscriber_changes.parquet", str(tmp_path / "parts"), "changed_at DESC, change_id", 3)
    tables = subscriber_changes.MasterTables(str(tmp_path / "tables"), base="t_base", winners="t_win",
                                             master="t_master", shards=4)
    subscriber_changes.initialise_master(spark.read.parquet(f"{sf001}/subscribers.parquet"), tables)
    landing = str(tmp_path / "landing")
    checkpoint = str(tmp_path / "checkpoint")

    def start():
        stream = subscriber_changes.read_change_stream(spark, landing, max_files_per_trigger=1)
        return subscriber_changes.start_change_stream(stream, tables, checkpoint)

    _run_in_two_phases(spark, files, landing, start, ["t_base", "t_win", "t_master"])
    assert_same(subscriber_changes.current_master(spark, tables), duck(sf001), subscribers.UPSERT_SUBSCRIBERS_SQL)


def test_an_interrupted_first_write_is_passed_over(spark, tmp_path):
    root = tmp_path / "t"
    catalog.table_overwrite(spark.range(3), "t_first", catalog.new_version(str(root)))
    spark.sql("DROP TABLE t_first")
    spark.range(9).write.parquet(catalog.new_version(str(root)))
    last = max(root.iterdir())
    os.rename(last / "_SUCCESS", tmp_path / "marker")
    catalog.reattach(spark, "t_first", str(root))
    assert spark.read.table("t_first").count() == 3


@pytest.fixture
def written_plans(spark, sf001, tmp_path, monkeypatch):
    """Plans of what a first batch of usage writes, by table; Spark
    broadcasts only what it is told to."""
    plans = {}

    write = catalog.table_overwrite

    def noted(rows, name, *args, **kwargs):
        plans[name.removeprefix("t_plan_")] = rows._jdf.queryExecution().executedPlan().toString(), kwargs
        return write(rows, name, *args, **kwargs)

    monkeypatch.setattr(catalog, "table_overwrite", noted)
    names = {k: f"t_plan_{k}" for k in ("landed", "daily_totals", "late", "alerts")}
    for name in names.values():
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        usage_feed.process_usage_batch(spark.read.parquet(f"{sf001}/usage_daily.parquet"),
                                       usage_feed.UsageFeedTables(str(tmp_path / "tables"), **names))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return plans


def _shuffles(plan):
    return plan.count("Exchange rangepartitioning") + plan.count("Exchange hashpartitioning")


def test_first_records_are_shuffled_once(written_plans):
    plan, options = written_plans["landed"]
    assert _shuffles(plan) == 1 and options["arranged"]


def test_a_large_first_batch_is_sorted_in_parts_of_bounded_size(monkeypatch, request):
    monkeypatch.setattr(sinks, "ROWS_PER_PART", 1000)
    plan, _ = request.getfixturevalue("written_plans")["landed"]
    rows = request.getfixturevalue("spark").read.parquet(f"{request.getfixturevalue('sf001')}/usage_daily.parquet").count()
    assert re.search(rf"Exchange rangepartitioning\(.*, {rows // 1000}\), REPARTITION_BY_NUM", plan)


def test_days_to_total_are_sent_to_the_landed_records(written_plans):
    assert "BroadcastHashJoin" in written_plans["daily_totals"][0]


def test_landed_records_are_not_searched_for_copies_again(written_plans):
    assert "received_at" not in written_plans["alerts"][0]


def test_a_batch_is_not_kept_in_memory(monkeypatch, request):
    monkeypatch.setattr(DataFrame, "persist", lambda *_: pytest.fail("the batch was kept"))
    assert _shuffles(request.getfixturevalue("written_plans")["late"][0]) == 1
