"""Session helpers: a tuned SparkSession for running the jobs and locations
for checkpoints and written tables taken from the session's own settings."""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# shuffle sizes at run time, splits skewed join partitions, and the UI stays
# off for batch runs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


MIB = 1024 * 1024

# Files that a stream reads into one micro-batch at most, so that a backlog is
# worked off in steps.
MAX_FILES_PER_TRIGGER = 1000


def sizing_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 * MIB) -> dict[str, str]:
    """Shuffle and scan sizing for a run over ``input_bytes`` of Parquet.

    Scan splits are capped at ``target_partition_bytes``.  The initial
    shuffle partition count starts from input size over twice that target
    (the reports aggregate map-side, so shuffles carry far less than the
    input) and is at least two waves of the cluster's cores;
    adaptive execution then coalesces small partitions towards the advisory
    size and splits skewed ones.
    """
    partitions = max(2 * total_cores, input_bytes // (2 * target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
    }


def build_session(app_name: str = "subscriber-analytics", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``
    (for example :func:`sizing_conf` for the input at hand)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    It is read from the SparkContext or from ``spark.checkpoint.dir``.  Only
    when neither is set is a folder under the warehouse directory chosen and
    registered, so that reliable checkpoints always have a home.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, which
    is chosen first if the session names none."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def warehouse_dir(spark: SparkSession) -> str:
    """The catalog's warehouse folder, where managed and job tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def run_location(spark: SparkSession, purpose: str) -> str:
    """A new folder under the warehouse for one run of a writing job.

    Each call returns a fresh path, so a rerun never meets files left by an
    earlier run and nothing has to be deleted first.
    """
    return f"{warehouse_dir(spark)}/_runs/{purpose}-{uuid.uuid4().hex[:12]}"


def run_name(base: str) -> str:
    """A catalog table name unique to one run (``base`` plus a short id), so
    that runs in the same session never replace each other's tables."""
    return f"{base}_{uuid.uuid4().hex[:10]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """Partitions of a shuffle as the session sets them.

    Naming the number in a ``repartition`` keeps adaptive execution from
    merging partitions that look small but need much memory later.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class JobHome:
    """Where a job keeps its tables and its progress."""

    location: str
    checkpoint: str
    suffix: str

    def name(self, base: str) -> str:
        """Catalog name of one of the job's tables."""
        return f"{base}_{self.suffix}"

    def path(self, base: str) -> str:
        """Folder of the files of one of the job's tables."""
        return f"{self.location}/{self.name(base)}"


def job_home(spark: SparkSession, purpose: str, keep: str | None = None) -> JobHome:
    """The home of a job's tables.

    With a folder to ``keep`` them in, every run goes on where the last one
    stopped: table names and progress belong to that folder.  Without one,
    each run has a home of its own.
    """
    if keep:
        location = f"{keep.rstrip('/')}/{purpose}"
        return JobHome(location, f"{location}/_progress", hashlib.sha256(location.encode()).hexdigest()[:10])
    suffix = uuid.uuid4().hex[:10]
    return JobHome(run_location(spark, purpose), f"{checkpoint_dir(spark).rstrip('/')}/streams/{purpose}-{suffix}", suffix)
