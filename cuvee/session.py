"""Session-level helpers: shared scratch storage and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

# Largest row count a per-file or per-model side table may have to be broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    A cluster names shared storage there. Only a local session without the
    setting gets a fresh local folder, since all its tasks share one machine.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current is None:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            spark.sparkContext.setCheckpointDir(current)
    if current is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        current = tempfile.mkdtemp(prefix="cuvee-")
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, for models and written tables."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    Beyond the bound the frame is returned unmarked, so the join shuffles both
    sides on the key instead (and adaptive execution may still pick a broadcast
    from measured sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame with fewer partitions than the session has cores over all of them.

    Heavy per-row work (parsing, tree building) on an input stored in one or
    two large row groups would otherwise run on one or two cores. An input
    that already has at least as many partitions as cores, as any large table
    on a cluster does, is returned untouched, with no shuffle.

    Use it on scans and their filters: counting the partitions of a plan that
    contains a shuffle would run the stages before it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a large intermediate table once to shared storage and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate table once and cut its lineage.

    The rows are written under the shared checkpoint folder, so later uses
    (a size check, a broadcast, several joins) read them back instead of
    recomputing the plan, and a lost executor never sends Spark back to the
    source tables for them.
    """
    shared_dir(df.sparkSession)
    # Without a cached copy, writing the checkpoint would compute the plan a second time.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
