"""Spark session setup, DataFrame materialization, and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from rosterlake.sources.files import HadoopDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CLEANUP_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_CONCURRENT_JOBS = 8

StagingLocation = tuple[HadoopDirectory, str]
_active_staging_locations: ContextVar[list[StagingLocation] | None] = ContextVar(
    "open_stages", default=None
)


def get_session(app_name: str = "rosterlake") -> SparkSession:
    """Get or create a session for the CLI. Master, memory and partitions come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config(CLEANUP_SETTING, "true")
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterlake-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and return a DataFrame that reads it back.

    The result survives executor loss and has no lineage, so upstream shuffle files are released
    immediately. Parquet also provides accurate size statistics, so in a join Spark broadcasts the
    result if it is small and otherwise can split skewed partitions.

    Inside ``temporary_stages``, the files are deleted when the block exits. Otherwise, like Spark's
    own checkpoints, they are deleted on application exit if checkpoint cleanup is enabled.
    """
    return _write_to_staging(df, _active_staging_locations.get())


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count, which is observed during the write."""
    observation = Observation()
    return (
        materialize(df.observe(observation, count("*").alias("rows"))),
        observation.get["rows"],
    )


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Track the staging data that ``materialize`` writes inside the block and delete it on exit."""
    locations: list[StagingLocation] = []
    token = _active_staging_locations.set(locations)
    try:
        yield
    finally:
        _active_staging_locations.reset(token)
        for directory, name in locations:
            directory.discard(name)


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate results it materialized."""
    outer_locations = _active_staging_locations.get()
    with temporary_stages():
        return _write_to_staging(compute(), outer_locations)


def _write_to_staging(
    df: DataFrame, locations: list[StagingLocation] | None
) -> DataFrame:
    spark = df.sparkSession
    shared_dir = HadoopDirectory(spark, get_shared_dir(spark))
    name = shared_dir.new_name("stages")
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(shared_dir.locate(name))
    if locations is not None:
        locations.append((shared_dir, name))
    elif spark.conf.get(CLEANUP_SETTING, "false").lower() == "true":
        shared_dir.discard(name, on_exit=True)
    return spark.read.schema(df.schema).parquet(shared_dir.locate(name))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless it is already configured."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in submission order.

    This keeps one job's straggler tasks from leaving the cluster idle. If any job fails, the first
    error is raised only after all jobs have finished.
    """
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(min(len(jobs), _MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
