"""Group values joined back to rows, and streams over tables stored as folders."""

import os

from subscriber_analytics import jobs
from subscriber_analytics.operators.windows import partition_max, partition_total


def test_rows_with_null_keys_keep_their_group_value(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), (None, 5), (None, 7)], "province string, n int")
    assert sorted(r.m for r in partition_max(df, ["province"], "n", "m").collect()) == [3, 3, 7, 7]
    assert sorted(r.t for r in partition_total(df, ["province"], "n", "t").collect()) == [4, 4, 12, 12]


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    single = os.path.join(data_root, "sf0.001")
    for table in ("subscribers", "subscriber_changes", "usage_daily", "invoice_feed"):
        spark.read.parquet(f"{single}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (jobs.stream_subscriber_upserts, jobs.stream_usage_ingest, jobs.stream_invoice_feed_ingest):
        both = [sorted(map(str, job(spark, d).collect())) for d in (single, str(tmp_path))]
        assert both[0] == both[1] and both[0]
