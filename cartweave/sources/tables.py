"""Named tables, read from Parquet with their declared schemas."""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartweave.sources import files
from cartweave.sources.history import History, Write
from cartweave.sources.intake import InputBatch, ledger_table_name, read_pending_batch
from cartweave.sources.schemas import PARTITION_COLUMNS, SCHEMAS
from cartweave.sources.stored import StoredTable

# The warehouse subfolder where each stream stores its data and ``schema.json``.
STREAMS_DIR = "streams"


@dataclass(frozen=True)
class Tables:
    """An immutable set of tables, accessed as ``tables.bundles`` or ``tables["bundles"]``.

    Each source is a DataFrame, a Parquet path, or a warehouse table.
    """

    spark: SparkSession
    sources: dict[str, DataFrame | str | StoredTable]
    filters: dict[str, Column] = field(default_factory=dict)
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Tables:
        """Load a folder's ``<table>.parquet`` base tables, or its tables if it is a warehouse."""
        folder = files.qualify_path(spark, folder)
        if not files.exists(spark, folder):
            raise FileNotFoundError(f"there is no folder {folder}")
        history = History(spark, folder)
        if history.version or files.exists(spark, f"{folder}/{STREAMS_DIR}"):
            return cls.published(history, history.inputs)
        return cls(spark, _find_base_table_paths(spark, folder))

    @classmethod
    def published(cls, history: History, input_dir: str | None) -> Tables:
        """Load a warehouse's batch and streaming tables, plus pending files under ``input_dir``."""
        spark = history.spark
        tables = cls(history.spark, {})
        for write in history.current_writes():
            tables = tables.after(write)
        sources = dict(tables.sources)
        for name, input_path in _find_base_table_paths(spark, input_dir).items():
            get_pending_batch = cache(partial(tables._waiting, name, input_path))
            sources[name] = replace(
                tables.stored(name), inbox=input_path, waiting=get_pending_batch
            )
        for name in files.list_names(spark, f"{history.root}/{STREAMS_DIR}"):
            if table := load_stream_table(
                spark, f"{history.root}/{STREAMS_DIR}/{name}"
            ):
                sources[name] = table
        return cls(spark, sources)

    def after(self, write: Write) -> Tables:
        """Return a copy with ``write`` applied to its target table."""
        return self.replacing(**{write.table: self.stored(write.table).after(write)})

    def replacing(self, **sources: DataFrame | StoredTable) -> Tables:
        """Return a copy with the given tables replaced or added."""
        return replace(self, sources=self.sources | sources)

    def filtering(self, **filters: Column) -> Tables:
        """Return a copy with extra filters, which may use a warehouse table's partition columns."""
        combined_filters = {
            name: self.filter_of(name) & condition
            for name, condition in filters.items()
        }
        return replace(self, filters=self.filters | combined_filters)

    def filter_of(self, name: str) -> Column:
        """Return the filter condition applied to a table."""
        return self.filters.get(name, F.lit(True))

    def stored(self, name: str) -> StoredTable:
        """Return a table's warehouse snapshot, or an empty one if it is not a warehouse table."""
        if isinstance(source := self.sources.get(name), StoredTable):
            return source
        return StoredTable(
            self.spark, SCHEMAS.get(name), PARTITION_COLUMNS.get(name, ())
        )

    def paths(self, name: str) -> list[str]:
        """Return a table's storage paths, which may also contain logically deleted rows."""
        if isinstance(source := self.sources[name], str):
            return [source]
        return [
            path
            for path in (*self.stored(name).folders, self.stored(name).inbox)
            if path
        ]

    def __contains__(self, name: str) -> bool:
        return name in self.sources

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self:
            raise AttributeError(f"there is no table {name!r}")
        return self[name]

    def _open(self, name: str) -> DataFrame:
        df = source = self.sources[name]
        if isinstance(source, str):
            df = self.spark.read.schema(SCHEMAS[name]).parquet(source)
        elif isinstance(source, StoredTable):
            df = source.rows
        if name in self.filters:
            df = df.where(self.filters[name])
        return df.drop(*source.layout) if isinstance(source, StoredTable) else df

    def _waiting(self, name: str, input_path: str) -> InputBatch | None:
        ledger_df = (
            self[ledger_table_name(name)] if ledger_table_name(name) in self else None
        )
        return read_pending_batch(self.spark, input_path, SCHEMAS[name], ledger_df)


def load_stream_table(spark: SparkSession, folder: str) -> StoredTable | None:
    """Load a stream's output table, or return None if its schema has not been written yet."""
    if not files.exists(spark, f"{folder}/schema.json"):
        return None
    schema = StructType.fromJson(
        json.loads(files.read_text(spark, f"{folder}/schema.json"))
    )
    return StoredTable(
        spark, schema, whole=[stream_data_path(spark, folder)], is_streamed=True
    )


def stream_data_path(spark: SparkSession, folder: str) -> str:
    """Return a stream's output path: ``rows``, or ``rows-<batch>`` from its latest compaction."""
    names = (
        name for name in files.list_names(spark, folder) if name.startswith("rows")
    )
    return f"{folder}/{max(names, default='rows')}"


def _find_base_table_paths(spark: SparkSession, folder: str | None) -> dict[str, str]:
    entries = set(files.list_names(spark, folder) if folder else ())
    return {
        name: f"{folder}/{name}.parquet"
        for name in SCHEMAS
        if f"{name}.parquet" in entries
    }
