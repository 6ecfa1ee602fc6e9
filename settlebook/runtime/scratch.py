"""Materialize intermediate results on shared storage so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from settlebook.runtime.files import TemporaryFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application."""
    return TemporaryFolder(spark, _get_scratch_root(spark), label).path


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back to truncate lineage and expose its size."""
    return _write_and_read_back(df, _new_path(df.sparkSession))


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete its intermediate scratch data.

    Each step's shuffle files are cleaned up as soon as its result is written.
    """
    path = _new_path(spark)
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark):
            return _write_and_read_back(build_df(), path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit. Intended for long-running applications."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark), "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _new_path(spark: SparkSession) -> str:
    scope = _scope.get()
    return (
        f"{scope}/{uuid.uuid4().hex}"
        if scope
        else f"{create_scratch_folder(spark, 'step')}/rows"
    )


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the SparkFiles root in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{SparkFiles.getRootDirectory()}"
