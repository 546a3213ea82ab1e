"""Spark session settings, shared scratch space and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Performance tuning only: job results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A single load generates more classes than the default cache holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("salesmart")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_PARTITIONS_SETTING))


def with_shuffle_partition_limit(df: DataFrame, limit: int) -> DataFrame:
    """Move a batch or streaming DataFrame to a new session with at most `limit` shuffle partitions."""
    return _transfer_to_session(
        df, _clone_session_with_limit(df.sparkSession, _PARTITIONS_SETTING, limit)
    )


def read_with_listing_limit(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Open a batch or streaming source with `read_fn`, limiting file listing to one task per core.

    Given a list of files, as in every micro-batch of a file stream, Spark would launch one task per
    file, and each task result is several times the size of the file's metadata. A source retains the
    session that opened it, so the DataFrame is returned in `spark` without changing its config.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return _transfer_to_session(
        read_fn(_clone_session_with_limit(spark, _LISTING_TASKS_SETTING, num_cores)),
        spark,
    )


def _clone_session_with_limit(
    spark: SparkSession, setting: str, limit: int
) -> SparkSession:
    """Clone `spark`, including its file system options, and cap `setting` at `limit`."""
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        if cloned_session.conf.isModifiable(key) or not key.startswith("spark."):
            cloned_session.conf.set(key, value)
    cloned_session.conf.set(setting, min(int(spark.conf.get(setting)), limit))
    return cloned_session


def _transfer_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder, under `spark.checkpoint.dir`, that every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that the cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/salesmart-{sc.applicationId}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared scratch space and read it back.

    The result is computed once, survives executor loss and has a known size.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, label)
    df.write.parquet(scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path)


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
