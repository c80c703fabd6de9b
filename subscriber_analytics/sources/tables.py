"""Reading the input tables from a folder of Parquet files or the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subscriber_analytics.schemas import INVOICE_FEED, TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet`` with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    reports only ever select and filter declaratively on the result.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def ingest_typed(raw: DataFrame, schema: StructType, names: dict[str, str] | None = None) -> DataFrame:
    """A typed table from raw records: each field of ``schema`` is taken
    from the raw column of the same name (or ``names[field]``) and cast to
    the field's type."""
    names = names or {}
    return raw.select(*[F.col(names.get(f.name, f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed_files(spark: SparkSession, path: str, file_format: str = "csv") -> DataFrame:
    """The raw billing batch as delivered: CSV files with a header row (or
    Parquet), read with the declared all-text schema so nothing is inferred
    or coerced before validation.  An empty CSV field reads as NULL."""
    reader = spark.read.schema(INVOICE_FEED).format(file_format)
    if file_format == "csv":
        reader = reader.option("header", "true").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
    return reader.load(path)


def table_scan(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read a catalog table by bare or database-qualified name."""
    return spark.read.table(f"{database}.{name}" if database else name)


class Tables:
    """The seven input tables of one folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
