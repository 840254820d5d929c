"""Helpers for the Spark session and the shared folder where jobs store intermediate tables."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger methods, which whole-stage codegen produces for wide tables without this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every column expression takes several extra calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "neurotab", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving the master and resources to `spark-submit` unless set in `settings`."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can access and that survives executor loss.

    Configured by `spark.checkpoint.dir`. Only a local session may leave it unset, falling back to a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = _local_temp_dir().name
    return checkpoint_dir.rstrip("/")


def run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under `shared_folder` without creating it."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def broadcast_limit(spark: SparkSession) -> int:
    """The bytes of `spark.sql.autoBroadcastJoinThreshold`; negative if the session wants no broadcasts."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def materialize(
    rows: DataFrame,
    prefix: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    """Write `rows` to the shared folder and read them back, truncating lineage so values are never recomputed."""
    folder = run_folder(rows.sparkSession, prefix)
    rows.write.partitionBy(*partition_by).parquet(folder, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lineage is preserved, so a lost executor's partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[T](
    spark: SparkSession, tasks: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent tasks in a thread pool, so that each uses the cores the others leave idle between Spark jobs.

    All tasks run to completion even if one fails; the first exception in submission order is then raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="neurotab-", ignore_cleanup_errors=True)
