"""Replaying stored tables through a streaming job, for backfills and dry runs."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartweave.session import SHUFFLE_PARTITIONS_SETTING, overriding
from cartweave.sources.files import estimate_size_bytes
from cartweave.sources.scratch import scratch_path
from cartweave.sources.tables import Tables
from cartweave.sources.warehouse import Warehouse
from cartweave.streaming.sinks import await_all
from cartweave.streaming.sources import read_landing_folder

_MIN_BATCHES = 3
_BYTES_PER_BATCH = 256 * 1024**3
_BYTES_PER_STATE_PARTITION = 16 * 1024**2


def replay_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a stored table as a stream of several micro-batches.

    A table that is a single folder with enough files is streamed in place. Any other is first
    copied to a scratch folder.
    """
    tables = Tables.from_folder(spark, data_dir)
    df = tables[table_name]
    folder = tables.sources[table_name]
    num_batches = max(_MIN_BATCHES, ceil(estimate_size_bytes(df) / _BYTES_PER_BATCH))
    if not isinstance(folder, str) or _count_input_files(df) < num_batches:
        folder = scratch_path(spark, table_name)
        df.write.option("maxRecordsPerFile", ceil(df.count() / num_batches)).parquet(
            folder
        )
        df = spark.read.schema(df.schema).parquet(folder)
    return read_landing_folder(
        spark, table_name, folder, max(1, _count_input_files(df) // num_batches)
    )


def replay(
    warehouse: Warehouse,
    start_job: Callable[..., list[StreamingQuery]],
    data_dir: str,
    table_names: Sequence[str],
) -> Tables:
    """Run a streaming job over stored tables to completion and return the published tables."""
    spark = warehouse.spark
    source_tables = Tables.from_folder(spark, data_dir)
    # Each state store partition writes files in every micro-batch, and AQE never coalesces them.
    partitions_by_size = (
        sum(estimate_size_bytes(source_tables[name]) for name in table_names)
        // _BYTES_PER_STATE_PARTITION
    )
    target_partitions = max(partitions_by_size, spark.sparkContext.defaultParallelism)
    streams = [replay_table(spark, data_dir, name) for name in table_names]
    num_partitions = min(
        target_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    )
    with overriding(spark, {SHUFFLE_PARTITIONS_SETTING: str(num_partitions)}):
        queries = start_job(warehouse, *streams)
    await_all(queries)
    return warehouse.tables()


def _count_input_files(df: DataFrame) -> int:
    """Count input files in the JVM, which avoids copying the file names to Python."""
    return len(df._jdf.inputFiles())
