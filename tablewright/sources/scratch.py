"""Materialize intermediate results in a scratch directory shared by all executors."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tablewright.session import is_local
from tablewright.sources.filesystem import TemporaryFolder

# Parquet codec for full copies of an input, where storage size matters more than speed.
HIGH_COMPRESSION_CODEC = "zstd"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder] = ContextVar("block_folder")


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), required except in local mode."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the application or ``short_lived`` block ends."""
    root = shared_root(spark)
    cache_key = (spark.conf.get("spark.app.id"), root)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(spark, root)
    return f"{_scoped_folder.get(_application_folders[cache_key]).location}/{prefix}-{uuid4().hex}"


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete a ``with`` block's intermediate results on exit, as long-running streams require."""
    folder = TemporaryFolder(spark, shared_root(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, spark: SparkSession | None = None, codec: str | None = None
) -> DataFrame:
    """Compute ``df`` once, write it to the scratch directory and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the Parquet copy
    supports column pruning and gives Spark an accurate size for broadcast decisions. The result
    is bound to ``spark``, which defaults to the session of ``df``. ``codec`` overrides the
    session's compression codec.
    """
    spark = spark or df.sparkSession
    location = scratch_folder(spark, "step")
    writer = df.write.option("compression", codec) if codec else df.write
    writer.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def materialize_with_metrics(
    df: DataFrame,
    spark: SparkSession | None = None,
    codec: str | None = None,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return (
        materialize(df.observe(observation, *metric_exprs), spark, codec),
        observation.get,
    )


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate results it wrote."""
    location = scratch_folder(spark, "step")
    with short_lived(spark):
        df = build_df()
        df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


class RollingCheckpoint:
    """A checkpoint for an iteratively computed table that retains only the latest version."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = scratch_folder(spark, "versions")
        self._current: TemporaryFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as the next version, then delete the previous version."""
        folder = TemporaryFolder(self._spark, self._parent)
        location = f"{folder.location}/rows"
        df.write.parquet(location)
        if self._current:
            self._current.remove()
        self._current = folder
        return self._spark.read.schema(df.schema).parquet(location)
