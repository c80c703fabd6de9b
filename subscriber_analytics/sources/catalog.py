"""Writing reports and tables to the catalog.

Tables are external: their files live at a location the caller chooses and
the catalog entry points there.  Replacing a table writes the new rows to a
new location and re-points the entry, so no earlier files are deleted and a
rerun never trips over a leftover directory; the table reads back by bare or
database-qualified name.  Partition replacement swaps in only the partitions
of a table the library maintains.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType


#: What Spark calls the folder of rows whose partition value is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def qualified(name: str, database: str | None) -> str:
    return f"{database}.{name}" if database else name


def table_overwrite(df: DataFrame, name: str, location: str, database: str | None = None,
                    partition_by: tuple[str, ...] = (), arranged: bool = False) -> DataFrame:
    """Create or wholly replace table ``name`` with ``df`` stored at
    ``location``, and return the table as read back by name.

    Rows are dealt out by ``partition_by`` before they are written, so that
    each partition gets few files, unless they come ``arranged`` like that.

    ``location`` must be new or empty: the write refuses to touch existing
    files there.  Only when all rows are written is an earlier table of the
    same name unregistered, so a failed write leaves it readable.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    full = qualified(name, database)
    rows = df.hint("rebalance", *partition_by) if partition_by and not arranged else df
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    _register(spark, full, df.schema, location, partition_by)
    return spark.read.table(full)


def lookup_table(df: DataFrame, name: str, location: str, key: str, files: int) -> DataFrame:
    """Create or wholly replace table ``name`` with ``df``, stored at the new
    folder ``location`` in ``files`` files by ``key``, and return it.

    The catalog knows which file holds which keys (buckets), so a filter
    ``key = value`` reads only one, and in it only the row groups around the
    value.  An earlier table of the same name stays readable until all rows
    are written.
    """
    spark = df.sparkSession
    fresh = f"{name}_{uuid.uuid4().hex[:10]}"
    (df.repartition(files, key).write.mode("errorifexists").format("parquet").option("path", location)
     .bucketBy(files, key).sortBy(key).saveAsTable(fresh))
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {name}")
    return spark.read.table(name)


def table_layout(spark: SparkSession, full: str) -> tuple[str, list[str]]:
    """The storage location and the partition columns the catalog records
    for a table, from one ``DESCRIBE``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect()
    location, parts, in_parts = None, [], False
    for r in rows:
        name = (r["col_name"] or "").strip()
        if name == "# Partition Information":
            in_parts = True
        elif in_parts and name.startswith("#") and name != "# col_name":
            in_parts = False
        elif in_parts and name and name != "# col_name":
            parts.append(name)
        if name == "Location":
            location = r["data_type"].rstrip("/")
    return location, parts


def table_location(spark: SparkSession, full: str) -> str:
    """The storage location the catalog records for a table."""
    return table_layout(spark, full)[0]


def _version_root(location: str) -> str:
    # New versions of a table's files go in hidden ``_v...`` folders under
    # the table's first location, so locations never nest deeper.
    head, _, tail = location.rpartition("/")
    return head if tail.startswith("_v") else location


def new_version(root: str) -> str:
    """A new folder for files of the table kept below ``root``.  Names sort
    by the time they were given."""
    return f"{root.rstrip('/')}/_v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _names_in(spark: SparkSession, folder: str) -> set[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return {x.getPath().getName() for x in files.listStatus(path)} if files.exists(path) else set()


def reattach(spark: SparkSession, name: str, root: str, partition_by: dict[str, str] | None = None) -> None:
    """Register table ``name`` again from the versions of its files below
    ``root`` if the catalog does not know it.

    A catalog that lives in memory forgets its tables with the application,
    and an application can be lost between writing files and registering
    them.  Only completely written versions count; where several hold the
    same partition, the latest does.  ``partition_by`` names the partition
    columns and their types.  Without files nothing is registered.
    """
    if spark.catalog.tableExists(name):
        return
    versions = []
    for version in sorted(x for x in _names_in(spark, root) if x.startswith("_v")):
        names = _names_in(spark, f"{root}/{version}")
        if "_SUCCESS" in names and any(not x.startswith(("_", ".")) for x in names):
            versions.append(f"{root}/{version}")
    if not versions:
        return
    parts = partition_by or {}
    data = [f for f in spark.read.parquet(versions[-1]).schema if f.name not in parts]
    schema = StructType(data + [StructField(c, DataType.fromDDL(t)) for c, t in parts.items()])
    _register(spark, name, schema, versions[0] if parts else versions[-1], tuple(parts))
    for folder in versions[1:] if parts else []:
        existing = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
        _point_partitions(spark, name, list(parts), folder, _written_partitions(spark, schema, folder), existing)
    spark.sql(f"REFRESH TABLE {name}")


def _register(spark: SparkSession, full: str, schema: StructType, location: str, partition_by: Sequence[str]) -> None:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet {parts} LOCATION {_sql_value(location)}")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {full}")


def _sql_value(v) -> str:
    return "'" + str(v).replace("'", "\\'") + "'"


def overwrite_partitions(df: DataFrame, name: str, database: str | None = None,
                         replaced: dict[str, str] | None = None) -> None:
    """Replace only the partitions of table ``name`` that ``df`` has rows for,
    and the one named by ``replaced`` even if ``df`` has none for it.

    The new rows are written to a new folder beside the table's files and
    each touched partition is pointed there (added if new); other
    partitions, and the files the replaced partitions used to hold, are
    left untouched, so nothing is deleted.  Only the distinct partition
    values (a set bounded by the partitions touched) reach the driver.
    """
    spark = df.sparkSession
    full = qualified(name, database)
    stored = spark.read.table(full)
    location, parts = table_layout(spark, full)
    folder = new_version(_version_root(location))
    rows = df.select(*stored.columns)
    rows.hint("rebalance", *parts).write.mode("errorifexists").partitionBy(*parts).parquet(folder)
    existing = {r[0] for r in spark.sql(f"SHOW PARTITIONS {full}").collect()}
    written = _written_partitions(spark, rows.schema, folder)
    if replaced and "/".join(f"{c}={replaced[c]}" for c in parts) in existing - written:
        spark.sql(f"ALTER TABLE {full} DROP PARTITION ({', '.join(f'`{c}` = {_sql_value(v)}' for c, v in replaced.items())})")
    _point_partitions(spark, full, parts, folder, written, existing)
    spark.sql(f"REFRESH TABLE {full}")


def _point_partitions(spark: SparkSession, full: str, parts: list[str], folder: str, written: set[str],
                      existing: set[str]) -> None:
    for path in written:
        values = [unquote(part.split("=", 1)[1]) for part in path.split("/")]
        spec = ", ".join(f"`{c}` = {'NULL' if v == NULL_PARTITION else _sql_value(v)}" for c, v in zip(parts, values))
        at = _sql_value(f"{folder}/{path}")
        if path in existing:
            spark.sql(f"ALTER TABLE {full} PARTITION ({spec}) SET LOCATION {at}")
        else:
            spark.sql(f"ALTER TABLE {full} ADD PARTITION ({spec}) LOCATION {at}")


def _written_partitions(spark: SparkSession, schema: StructType, folder: str) -> set[str]:
    """Partition folders, as Spark named them, below a freshly written one.
    They are read from a file listing; without rows there are none."""
    files = spark.read.schema(schema).parquet(folder).inputFiles()
    return {unquote(f.split(f"/{folder.rpartition('/')[2]}/", 1)[1]).rpartition("/")[0] for f in files}


def write_partition(df: DataFrame, name: str, location: str, column: str, value: str,
                    database: str | None = None) -> None:
    """Make ``df`` the whole content of one partition of table ``name``.

    The table, partitioned by ``column``, is created at ``location`` if it
    does not exist.  Without rows the partition is removed from the table;
    its files stay.
    """
    spark = df.sparkSession
    full = qualified(name, database)
    rows = df.withColumn(column, F.lit(value))
    if not spark.catalog.tableExists(full):
        table_overwrite(rows, name, location, database, (column,))
        return
    overwrite_partitions(rows.select(*spark.read.table(full).columns), name, database, replaced={column: value})


def partitions_of(rows: DataFrame, partition_by: Sequence[str]) -> Column:
    """A filter on the partition columns that keeps the partitions ``rows``
    has values for, applied by Spark to the partition listing.  Only the
    distinct partition values reach the driver, never the rows."""
    condition = F.lit(True)
    for c in partition_by:
        values = [r[0] for r in rows.select(c).distinct().collect()]
        condition = condition & (F.col(c).isin(values) if values else F.lit(False))
    return condition


def replace_contents(df: DataFrame, name: str, database: str | None = None) -> None:
    """Replace all rows of an unpartitioned table: the rows are written to a
    new folder and the table is pointed there; earlier files stay."""
    spark = df.sparkSession
    full = qualified(name, database)
    folder = new_version(_version_root(table_location(spark, full)))
    df.select(*spark.read.table(full).columns).write.mode("errorifexists").parquet(folder)
    spark.sql(f"ALTER TABLE {full} SET LOCATION '{folder}'")
    spark.sql(f"REFRESH TABLE {full}")


def ensure_database(spark: SparkSession, database: str | None) -> None:
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
