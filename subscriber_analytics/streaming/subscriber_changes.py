"""Streaming application of the subscriber change feed to the customer
master.

State across batches is the table of each customer's winning change so far.
A micro-batch merges its changes into that table (latest ``changed_at``,
then highest ``change_id``, wins), so an older change arriving late cannot
overwrite a newer one, and a replayed batch changes nothing.  The master is
then rebuilt only for the shards (hash buckets of ``customer_id``) that the
batch touched, from the base snapshot and the winning changes.  A deleted
customer stays in its shard as a tombstone row, so a shard whose customers
were all deleted is still rewritten; readers see only live rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subscriber_analytics.plans.subscribers import MASTER_COLUMNS, apply_winners, latest_changes
from subscriber_analytics.schemas import SUBSCRIBER_CHANGES
from subscriber_analytics.session import MAX_FILES_PER_TRIGGER
from subscriber_analytics.sources import catalog
from subscriber_analytics.streaming.sinks import maintained_table, replace_partitions

# A master is split so that a few changes touch a small part of it.
ROWS_PER_SHARD = 50_000


def shard_of(customer_id: str | Column, shards: int) -> Column:
    c = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    return F.pmod(F.xxhash64(c), F.lit(shards)).cast("int")


@dataclass
class MasterTables:
    location: str
    base: str = "subscribers_base"
    winners: str = "subscriber_winning_changes"
    master: str = "subscribers_current"
    shards: int = 1

    def path(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}"


def open_master(subscribers: DataFrame, tables: MasterTables) -> MasterTables:
    """The tables of an earlier run, or new ones that start from
    ``subscribers``, with as many shards as their size asks for."""
    spark = subscribers.sparkSession
    _attach(spark, tables)
    if spark.catalog.tableExists(tables.master):
        return replace(tables, shards=max(1, spark.sql(f"SHOW PARTITIONS {tables.base}").count()))
    tables = replace(tables, shards=max(1, subscribers.count() // ROWS_PER_SHARD))
    initialise_master(subscribers, tables)
    return tables


def _attach(spark: SparkSession, tables: MasterTables) -> None:
    for name in (tables.base, tables.winners, tables.master):
        catalog.reattach(spark, name, tables.path(name), {"shard": "int"})


def initialise_master(subscribers: DataFrame, tables: MasterTables) -> None:
    """Store the base snapshot and start the master as a copy of it."""
    sharded = subscribers.select(*MASTER_COLUMNS, shard_of("customer_id", tables.shards).alias("shard"))
    catalog.table_overwrite(sharded, tables.base, catalog.new_version(tables.path(tables.base)), partition_by=("shard",))
    live = sharded.select(*MASTER_COLUMNS, F.lit(False).alias("deleted"), "shard")
    catalog.table_overwrite(live, tables.master, catalog.new_version(tables.path(tables.master)), partition_by=("shard",))


def read_change_stream(spark: SparkSession, landing: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    reader = spark.readStream.schema(SUBSCRIBER_CHANGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def process_change_batch(batch: DataFrame, tables: MasterTables) -> None:
    spark = batch.sparkSession
    incoming = batch.withColumn("shard", shard_of("customer_id", tables.shards))
    shards = catalog.partitions_of(incoming, ["shard"])
    candidates = incoming.drop("shard")
    if spark.catalog.tableExists(tables.winners):
        stored = spark.read.table(tables.winners).filter(shards).drop("shard")
        candidates = stored.unionByName(candidates)
    winners = latest_changes(candidates).withColumn("shard", shard_of("customer_id", tables.shards))
    replace_partitions(winners, tables.winners, tables.path(tables.winners), ["shard"], reads_target=True)

    base = spark.read.table(tables.base).filter(shards).drop("shard")
    current = spark.read.table(tables.winners).filter(shards).drop("shard")
    live = apply_winners(base, current).withColumn("deleted", F.lit(False))
    tombstones = current.filter(F.col("op") == "delete").select(
        "customer_id", *[F.lit(None).cast(live.schema[c].dataType).alias(c) for c in MASTER_COLUMNS[1:]],
        F.lit(True).alias("deleted"))
    rebuilt = live.unionByName(tombstones).withColumn("shard", shard_of("customer_id", tables.shards))
    replace_partitions(rebuilt, tables.master, tables.path(tables.master), ["shard"])


def start_change_stream(stream: DataFrame, tables: MasterTables, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the change stream on a master that :func:`initialise_master` has
    set up; a new application goes on with the tables of an earlier one."""
    _attach(stream.sparkSession, tables)
    writer = (stream.writeStream.foreachBatch(lambda df, _id: process_change_batch(df, tables))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_master(spark: SparkSession, tables: MasterTables) -> DataFrame:
    return maintained_table(spark, tables.master).filter(~F.col("deleted")).select(*MASTER_COLUMNS)
