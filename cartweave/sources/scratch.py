"""Materialization of intermediate results on shared storage, so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartweave.session import is_local, overriding
from cartweave.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Shuffle files are never reread once a result is materialized, so free their disk space right away.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_materialized_paths: ContextVar[list[str]] = ContextVar("own_copies")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/cartweave/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that it is computed only once.

    Besides truncating the lineage, a Parquet copy lets each reader prune columns and gives the
    optimizer accurate size statistics, so that a small result is broadcast and a large one is not.
    """
    return _write_and_reload(df, _materialized_paths.get([]))


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the copies that :func:`materialize` wrote inside the block.

    Yields a function that materializes a result in the enclosing scope, so it outlives the block.
    """
    outer_paths = _materialized_paths.get([])
    token = _materialized_paths.set([])
    try:
        yield lambda df: _write_and_reload(df, outer_paths)
    finally:
        temp_paths = _materialized_paths.get()
        _materialized_paths.reset(token)
        for path in temp_paths:
            file_system, hadoop_path = files.resolve(spark, path)
            file_system.delete(hadoop_path, True)


def _write_and_reload(df: DataFrame, tracked_paths: list[str]) -> DataFrame:
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    with overriding(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.option(_SUCCESS_MARKER_KEY, False).parquet(path)
    tracked_paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured_dir:
        return f"{configured_dir.rstrip('/')}/{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartweave-"))
    return sc.getCheckpointDir()
