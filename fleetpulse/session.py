"""Spark session configuration and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.sources.files import FileSystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Performance-only settings. Whole-stage codegen for dozens of metrics emits one large method, which
# the JVM JIT-compiles late, or never above 8000 bytes. These limits make Spark generate many small
# methods for wide stages instead, which ran twice as fast on a million snapshots.
# The last setting avoids one listing task per directory for tables with many daily partitions.
_TUNING_CONFIG = {
    "spark.sql.codegen.maxFields": "24",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "fleetpulse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session for this library's jobs. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return apply_tuning((builder.master(master) if master else builder).getOrCreate())


def apply_tuning(spark: SparkSession) -> SparkSession:
    """Apply performance settings for wide rows without overriding values already set."""
    for key, value in _TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by `spark.checkpoint.dir`.

    Only a local session may leave it unset, in which case a temporary directory is created.
    """
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if shared_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="fleetpulse-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory under the shared directory, deleted on application exit."""
    scratch_dir = (
        f"{get_shared_dir(spark).rstrip('/')}/fleetpulse-{purpose}-{uuid.uuid4().hex}"
    )
    FileSystem(spark, scratch_dir).create_for_this_run()
    return scratch_dir


def materialized(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, **options: str) -> DataFrame:
    """Stage a large DataFrame as Parquet to allow column pruning and predicate pushdown on reads.

    The files are kept until the application exits, so do not use this for streaming micro-batches.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'staged')}/rows"
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
