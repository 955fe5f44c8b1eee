"""Streaming sources for the base tables, with watermarking and deduplication helpers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.functions.times import as_utc_timestamp
from cartweave.sources.schemas import SCHEMAS


def read_landing_folder(
    spark: SparkSession,
    table: str,
    landing_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def with_event_time(
    rows: DataFrame, time: str, name: str, max_lateness: timedelta | None
) -> DataFrame:
    """Add the UTC timestamp that watermarks require, and a watermark if ``max_lateness`` is set."""
    timestamped_df = rows.withColumn(name, as_utc_timestamp(time))
    if max_lateness is None:
        return timestamped_df
    return timestamped_df.withWatermark(
        name, f"{max_lateness.total_seconds():.3f} seconds"
    )


def without_repeats(rows: DataFrame, origin: str, salts: int = 64) -> DataFrame:
    """Deduplicate a stream, dropping the ``origin`` column, in which duplicates may differ.

    Streaming deduplication shuffles all duplicates of a row to one task. To limit skew, a first
    pass salted by ``origin`` spreads them across tasks and leaves at most ``salts`` for the second.
    """
    salted_df = rows.withColumn(origin, F.pmod(F.hash(origin), salts))
    return salted_df.dropDuplicates().drop(origin).dropDuplicates()
