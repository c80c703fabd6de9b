"""Idempotent table writes for micro-batches.

Every write here can be repeated with the same input without changing the
result, so a micro-batch that is replayed after a failure (Structured
Streaming re-runs the last uncommitted batch with the same data) never
duplicates or loses rows.  A new table's files go to a folder of their own
below the table's location, so an interrupted first write is in nobody's way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.session import checkpointed
from subscriber_analytics.sources import catalog

# About how many rows one task sorts when a large batch is stored.
ROWS_PER_PART = 500_000


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def maintained_table(spark: SparkSession, name: str) -> DataFrame:
    """A table as its stream last left it.  Streams run in sessions of their
    own, so this session may still remember the table's earlier files."""
    spark.sql(f"REFRESH TABLE {name}")
    return spark.read.table(name)


def append_unseen(rows: DataFrame, name: str, keys: Sequence[str], location: str,
                  partition_by: Sequence[str] = (), range_col: str | None = None) -> None:
    """Append the rows of ``rows`` whose ``keys`` the table does not hold yet.

    Rows are first deduplicated on ``keys``.  The stored table is read
    only in the partitions the new rows fall into (a static partition
    filter from the batch's distinct partition values, a set bounded by the
    partitions one batch touches), so a batch reads only what it could
    collide with.  With ``range_col`` (a key column that stored files are
    clustered by, such as an arrival time) the stored side is further
    limited to the batch's range of that column, which Parquet row-group
    statistics skip on.

    The first rows of a partitioned table are sorted into ranges of all these
    columns.  That brings copies together and rows of one partition into few
    files, so they are shuffled only once.

    Rows take far more memory while they are sorted than in a shuffle, so the
    number of parts a large batch is dealt into follows its rows.
    """
    spark = rows.sparkSession
    join_keys = [*partition_by, *keys]
    parts = parts_for(rows) if partition_by else []
    if not table_exists(spark, name):
        if partition_by:
            rows = rows.repartitionByRange(*parts, *dict.fromkeys([*partition_by, *([range_col] if range_col else []), *keys]))
        catalog.table_overwrite(rows.dropDuplicates(join_keys), name, catalog.new_version(location),
                                partition_by=tuple(partition_by), arranged=True)
        return
    distinct = (rows.repartition(*parts, *join_keys) if parts else rows).dropDuplicates(join_keys)
    stored = spark.read.table(name)
    columns = stored.columns
    if partition_by:
        stored = stored.filter(catalog.partitions_of(rows, partition_by))
    if range_col:
        low, high = rows.agg(F.min(range_col), F.max(range_col)).collect()[0]
        stored = stored.filter(F.col(range_col).between(low, high)) if low is not None else stored
    unseen = distinct.join(stored.select(*join_keys), join_keys, "left_anti")
    balanced(unseen.select(*columns), partition_by).write.insertInto(name)


def parts_for(rows: DataFrame) -> list[int]:
    """The number of parts to deal ``rows`` into so that each can be sorted in
    memory, or none for a batch so small that Spark may choose it."""
    parts = rows.count() // ROWS_PER_PART
    return [parts] if parts > rows.sparkSession.sparkContext.defaultParallelism else []


def balanced(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows rebalanced by the table's partition columns before a write, so
    each partition gets few files; adaptive execution splits a partition
    value that holds too many rows instead of sending it to one task."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def replace_partitions(rows: DataFrame, name: str, location: str, partition_by: Sequence[str],
                       reads_target: bool = False) -> None:
    """Write ``rows`` over exactly the partitions they cover.

    With ``reads_target`` (``rows`` is computed from the table it replaces)
    ``rows`` is checkpointed first, which cuts the lineage back to the old
    files before they are replaced.
    """
    spark = rows.sparkSession
    if not table_exists(spark, name):
        catalog.table_overwrite(rows, name, catalog.new_version(location), partition_by=tuple(partition_by))
        return
    frozen = checkpointed(rows) if reads_target else rows
    catalog.overwrite_partitions(frozen, name)


def replace_rows(rows: DataFrame, name: str, location: str, keys: Sequence[str]) -> None:
    """Replace the rows of a small table whose ``keys`` appear in ``rows``
    and keep the others.  The whole table is rewritten, so this is for
    tables that stay small whatever the input (one row per day, say)."""
    spark = rows.sparkSession
    if not table_exists(spark, name):
        catalog.table_overwrite(rows, name, catalog.new_version(location))
        return
    stored = spark.read.table(name)
    kept = stored.join(rows.select(*keys), list(keys), "left_anti")
    merged = checkpointed(kept.unionByName(rows.select(*stored.columns)))
    catalog.replace_contents(merged.coalesce(1), name)
