"""Exactly-once micro-batch sinks. Each stream writes to its own warehouse directory."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartweave.operators.relational.ordering import get_latest_per_key
from cartweave.session import overriding
from cartweave.sources import files
from cartweave.sources.scratch import temporary_copies
from cartweave.sources.tables import (
    STREAMS_DIR,
    Tables,
    stream_data_path,
    load_stream_table,
)
from cartweave.sources.warehouse import Warehouse

# A change with this column set to true deletes its key.
TOMBSTONE_COLUMN = "_removed"

_BATCH_COLUMN = "batch"
# Use RocksDB because the jobs keep state for every key ever seen, which would not fit on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read Parquet table with one partition of changed rows per micro-batch.

    After ``compact_after`` batches, the next batch writes a full snapshot to a new directory and
    the log continues there. This bounds the number of batches a reader has to merge.
    """

    name: str
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    compact_after: int = 100

    def read(self, tables: Tables) -> DataFrame:
        """Return the current snapshot of the table."""
        return self.resolve(tables[self.name])

    def resolve(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change for each key, excluding deleted keys."""
        return self._latest(changes_df).drop(TOMBSTONE_COLUMN, *self.partition_by)

    def changes(self, warehouse: Warehouse) -> DataFrame | None:
        """Return the changes committed so far, without loading other warehouse tables."""
        table = load_stream_table(warehouse.spark, _stream_path(warehouse, self.name))
        return table and table.rows

    def publish(
        self, warehouse: Warehouse, batch_id: int, get_changes: Callable[[], DataFrame]
    ) -> bool:
        """Commit a batch atomically. Return False if it was already committed before a restart."""
        spark = warehouse.spark
        stream_dir = _stream_path(warehouse, self.name)
        data_dir = stream_data_path(spark, stream_dir)
        batch_partition = f"{_BATCH_COLUMN}={batch_id}"
        if batch_partition in (committed_batches := files.list_names(spark, data_dir)):
            return False
        changes_df = get_changes()
        staging_dir = f"{stream_dir}/drafts/{uuid4()}"
        versioned_df = changes_df.withColumn(
            _BATCH_COLUMN, F.lit(batch_id).cast("long")
        )
        rename_paths = (
            f"{staging_dir}/{batch_partition}",
            f"{data_dir}/{batch_partition}",
        )
        if len(committed_batches) >= self.compact_after:
            changes_df = self._latest(self.changes(warehouse).unionByName(versioned_df))
            changes_df = changes_df.hint("rebalance", *self.partition_by)
            rename_paths = staging_dir, f"{stream_dir}/rows-{batch_id:020d}"
        changes_df.write.partitionBy(*self.partition_by).parquet(
            f"{staging_dir}/{batch_partition}"
        )
        _initialize_table(stream_dir, versioned_df)
        files.rename(spark, *rename_paths)
        return True

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        latest_df = get_latest_per_key(changes_df, self.keys, _BATCH_COLUMN).drop(
            _BATCH_COLUMN
        )
        return (
            latest_df.where(~F.col(TOMBSTONE_COLUMN))
            if TOMBSTONE_COLUMN in latest_df.columns
            else latest_df
        )


def start_upsert_stream(
    df: DataFrame,
    warehouse: Warehouse,
    change_log: ChangeLog,
    every: timedelta | None = None,
    transform_batch: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, batch_id: batch_df,
) -> StreamingQuery:
    """Upsert a streaming aggregate, or changes derived from each micro-batch, into a change log.

    ``every`` is the trigger interval. By default, the query processes all available data and stops.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_copies(warehouse.spark):
            if not change_log.publish(
                warehouse, batch_id, lambda: transform_batch(batch_df, batch_id)
            ):
                # Spark must still execute a replayed batch to commit its state store.
                batch_df.write.format("noop").mode("append").save()

    writer = df.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start_query(writer, warehouse, change_log.name, every)


def start_append_stream(
    df: DataFrame, warehouse: Warehouse, name: str, every: timedelta | None = None
) -> StreamingQuery:
    """Append a stream to a table using Spark's file sink."""
    stream_dir = _stream_path(warehouse, name)
    _initialize_table(stream_dir, df)
    writer = df.writeStream.format("parquet").option("path", f"{stream_dir}/rows")
    return _start_query(writer, warehouse, name, every)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


def _stream_path(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/{STREAMS_DIR}/{name}"


def _initialize_table(stream_dir: str, df: DataFrame) -> None:
    """Create the data directory and schema file so the table is readable even when empty."""
    spark = df.sparkSession
    if not files.exists(spark, f"{stream_dir}/schema.json"):
        files.make_folder(spark, f"{stream_dir}/rows")
        files.create(spark, f"{stream_dir}/schema.json", df.schema.json().encode())


def _start_query(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: timedelta | None
) -> StreamingQuery:
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every.total_seconds():.3f} seconds")
    with overriding(warehouse.spark, _ROCKSDB_STATE_CONF):
        return writer.start(
            checkpointLocation=f"{_stream_path(warehouse, name)}/checkpoint"
        )
