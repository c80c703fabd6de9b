"""Catalog writes: replacing a table or some of its partitions writes new
folders and re-points the catalog; earlier files are never deleted."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from subscriber_analytics.sources import catalog


def _files(root):
    return {p for p in glob.glob(os.path.join(root, "**", "*.parquet"), recursive=True)}


def test_partition_replacement_keeps_earlier_files(spark, tmp_path):
    root = str(tmp_path / "t")
    first = spark.range(6).withColumn("m", F.when(F.col("id") < 3, "a").otherwise("b"))
    catalog.table_overwrite(first, "keep_files", root, partition_by=("m",))
    before = _files(root)
    catalog.overwrite_partitions(spark.createDataFrame([(100, "a"), (200, "c")], "id long, m string"), "keep_files")
    rows = sorted((r.id, r.m) for r in spark.read.table("keep_files").collect())
    assert rows == [(3, "b"), (4, "b"), (5, "b"), (100, "a"), (200, "c")]
    assert before <= _files(root)


def test_table_replacement_keeps_earlier_files_and_refuses_used_locations(spark, tmp_path):
    root = str(tmp_path / "u")
    catalog.table_overwrite(spark.range(3), "keep_table", root)
    before = _files(root)
    catalog.replace_contents(spark.range(10, 12), "keep_table")
    assert sorted(r.id for r in spark.read.table("keep_table").collect()) == [10, 11]
    assert before <= _files(root)
    with pytest.raises(Exception):
        catalog.table_overwrite(spark.range(1), "other_table", root)


def test_failed_overwrite_keeps_the_old_table(spark, tmp_path):
    name = "kept_after_failure"
    catalog.table_overwrite(spark.range(3), name, str(tmp_path / "a"))
    with pytest.raises(Exception, match="broken"):
        catalog.table_overwrite(spark.range(3).selectExpr("raise_error('broken') AS id"), name, str(tmp_path / "b"))
    assert spark.read.table(name).count() == 3


def test_partition_values_with_accents_spaces_and_null_are_replaced(spark, tmp_path):
    # Made-up region names that need care in folder names.
    regions = ["León sur", "a/b=c", "100%", None]
    rows = lambda n: spark.createDataFrame([(n, r) for r in regions], "n int, region string")
    name = "odd_regions"
    catalog.table_overwrite(rows(1), name, str(tmp_path / "t"), partition_by=("region",))
    catalog.overwrite_partitions(rows(2), name)
    catalog.overwrite_partitions(rows(3).limit(0), name)
    assert {(r.n, r.region) for r in spark.read.table(name).collect()} == {(2, r) for r in regions}
