"""Spark session configuration, shared scratch storage and execution utilities."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Static configuration that cannot be changed after the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Micro-batches rerun dozens of identical stages, so keep all their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The logs are 20x larger in memory than on disk. Keep the file-size broadcast threshold low
    # and leave larger tables to adaptive query execution, which uses runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    # Rows compress 10x, so even a small file split or shuffle partition justifies its own task.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A response body can reach 500 KB, so the default batch of 4,096 rows could reach 2 GB.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def create_session_builder(app_name: str = "ticketgrid") -> SparkSession.Builder:
    """Create a session builder with the project defaults. The caller sets master and resources."""
    return SparkSession.builder.appName(app_name).config(
        map=_STARTUP_SETTINGS | _DEFAULT_SPARK_CONF
    )


def get_spark_submit_session(app_name: str) -> SparkSession:
    """Return a session with the project defaults, preserving ``spark-submit`` tuning overrides."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_STARTUP_SETTINGS)
        .getOrCreate()
    )
    apply_conf_defaults(spark, _DEFAULT_SPARK_CONF)
    return spark


def apply_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are unset in the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors for checkpoints and intermediate tables.

    It is configured by ``spark.checkpoint.dir``, which is optional only in local mode. There it
    defaults to a temporary directory that is removed when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ticketgrid-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def has_enough_partitions(df: DataFrame) -> bool:
    """Return whether a file scan has at least one partition per core."""
    return df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
