"""The customer master and its change feed: applying changes (latest change
wins, deletes remove) and keeping a type-2 history of every version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.schemas import SUBSCRIBER_ATTRIBUTES
from subscriber_analytics.sources import catalog

MASTER_COLUMNS = ["customer_id", *SUBSCRIBER_ATTRIBUTES, "signup_date"]
BASE_BUCKET = "0001-01-01 00:00:00"
_CHANGE_FIELDS = ["op", *SUBSCRIBER_ATTRIBUTES]


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning change per customer: latest ``changed_at``, then highest
    ``change_id``.  Re-sent copies of a change are identical, so they cannot
    change the winner and need no separate deduplication."""
    packed = F.max(F.struct("changed_at", "change_id", *_CHANGE_FIELDS)).alias("w")
    return changes.groupBy("customer_id").agg(packed).select(
        "customer_id", *[F.col(f"w.{c}").alias(c) for c in ["changed_at", "change_id", *_CHANGE_FIELDS]])


def apply_winners(subscribers: DataFrame, winners: DataFrame) -> DataFrame:
    """Master rows after applying one winning change per customer.

    A full outer join on ``customer_id``: customers without a change pass
    through, a winning delete removes the customer, and a winning upsert
    takes every attribute from the change.  ``signup_date`` stays, or is
    the change date for a customer new to the master.
    """
    base = subscribers.select(*MASTER_COLUMNS).withColumn("_in_master", F.lit(True))
    w = winners.select("customer_id", "changed_at", *[F.col(c).alias(f"new_{c}") for c in _CHANGE_FIELDS])
    joined = base.join(w, "customer_id", "full_outer")
    upserted = F.col("new_op") == "upsert"
    kept = joined.filter(F.col("new_op").isNull() | upserted)
    return kept.select(
        "customer_id",
        *[F.when(upserted, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in SUBSCRIBER_ATTRIBUTES],
        F.when(F.col("_in_master"), F.col("signup_date")).otherwise(F.to_date("changed_at")).alias("signup_date"),
    )


def upsert_subscribers(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """The customer master after a change feed: per customer the latest
    change wins whatever the feed order; deletes remove the customer."""
    return apply_winners(subscribers, latest_changes(changes))


def merge_changes(subscribers: DataFrame, changes: DataFrame, name: str, root: str) -> DataFrame:
    """Merge a change feed into the customer-master table ``name``, kept in
    the folder ``root``, and return the table.

    The first feed is merged into ``subscribers``.  Beside the master, table
    ``<name>_base`` keeps the records as they were before any change, and
    ``<name>_changes`` the latest change of each customer.  The master is
    built from these two, so feeds may overlap, arrive in any order or be
    applied again after a failure.
    """
    spark = subscribers.sparkSession
    base, applied = f"{name}_base", f"{name}_changes"
    for table, folder in ((name, root), (base, f"{root}_base"), (applied, f"{root}_changes")):
        catalog.reattach(spark, table, folder)
    if not spark.catalog.tableExists(base):
        catalog.table_overwrite(subscribers.select(*MASTER_COLUMNS), base, catalog.new_version(f"{root}_base"))
    if spark.catalog.tableExists(applied):
        earlier = spark.read.table(applied)
        changes = earlier.unionByName(changes.select(*earlier.columns))
    winners = catalog.table_overwrite(latest_changes(changes), applied, catalog.new_version(f"{root}_changes"))
    return catalog.table_overwrite(apply_winners(spark.read.table(base), winners), name, catalog.new_version(root))


def subscriber_history(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """Type-2 history: version 0 is the stored record (``valid_from`` NULL),
    then one version per distinct change in (``changed_at``, ``change_id``)
    order; each version is valid until the next one starts.

    Versions are numbered in two levels so that no customer's whole history
    has to sit in one task: within (customer, hour of the change) buckets a
    window numbers and links versions, and a per-customer window over the
    bucket summaries (one row per bucket, bounded by the calendar) gives
    each bucket its version offset and the start of the next bucket.
    """
    base = subscribers.select(
        "customer_id", F.lit(0).alias("_kind"), F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("bigint").alias("change_id"), F.lit(False).alias("deleted"), *SUBSCRIBER_ATTRIBUTES)
    distinct_changes = changes.dropDuplicates(["change_id"])
    is_delete = F.col("op") == "delete"
    versions = distinct_changes.select(
        "customer_id", F.lit(1).alias("_kind"), F.col("changed_at").alias("valid_from"), "change_id",
        is_delete.alias("deleted"),
        *[F.when(~is_delete, F.col(c)).alias(c) for c in SUBSCRIBER_ATTRIBUTES])
    # The stored record has no start time; its bucket sorts before any change.
    everything = base.unionByName(versions).withColumn(
        "_bucket", F.coalesce(F.date_trunc("hour", "valid_from"), F.lit(BASE_BUCKET).cast("timestamp")))

    order = ["_kind", "valid_from", "change_id"]
    within = Window.partitionBy("customer_id", "_bucket").orderBy(*order)
    linked = (everything.withColumn("_rn", F.row_number().over(within))
              .withColumn("_next", F.lead("valid_from").over(within)))

    buckets = everything.groupBy("customer_id", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.min("valid_from").alias("_first"))
    across = Window.partitionBy("customer_id").orderBy("_bucket")
    has_base = F.max((F.col("_bucket") == F.lit(BASE_BUCKET).cast("timestamp")).cast("int")).over(
        Window.partitionBy("customer_id"))
    buckets = (buckets
               .withColumn("_offset", F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                                                 F.lit(0)))
               .withColumn("_next_bucket", F.lead("_first").over(across))
               .withColumn("_has_base", has_base))

    numbered = linked.join(buckets, ["customer_id", "_bucket"], "inner")
    return numbered.select(
        "customer_id",
        (F.col("_offset") + F.col("_rn") - F.col("_has_base")).cast("int").alias("version"),
        "valid_from",
        F.coalesce("_next", "_next_bucket").alias("valid_to"),
        "deleted", *SUBSCRIBER_ATTRIBUTES)


UPSERT_SUBSCRIBERS_SQL = """
WITH w AS (SELECT * FROM subscriber_changes
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT s.customer_id, s.name, s.age, s.sex, s.province, s.country, s.signup_date
FROM subscribers s WHERE s.customer_id NOT IN (SELECT customer_id FROM w)
UNION ALL
SELECT w.customer_id, w.name, w.age, w.sex, w.province, w.country, coalesce(s.signup_date, CAST(w.changed_at AS DATE))
FROM w LEFT JOIN subscribers s USING (customer_id) WHERE w.op = 'upsert'
"""

SUBSCRIBER_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM subscriber_changes),
v AS (
  SELECT customer_id, 0 AS kind, CAST(NULL AS TIMESTAMP) AS valid_from, CAST(NULL AS BIGINT) AS change_id, FALSE AS deleted,
         name, age, sex, province, country FROM subscribers
  UNION ALL
  SELECT customer_id, 1, changed_at, change_id, op = 'delete',
         CASE WHEN op <> 'delete' THEN name END, CASE WHEN op <> 'delete' THEN age END, CASE WHEN op <> 'delete' THEN sex END,
         CASE WHEN op <> 'delete' THEN province END, CASE WHEN op <> 'delete' THEN country END FROM c),
n AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY kind, valid_from, change_id)
                - max(1 - kind) OVER (PARTITION BY customer_id) AS version,
             lead(valid_from) OVER (PARTITION BY customer_id ORDER BY kind, valid_from, change_id) AS valid_to FROM v)
SELECT customer_id, CAST(version AS INTEGER) AS version, valid_from, valid_to, deleted, name, age, sex, province, country FROM n
"""
