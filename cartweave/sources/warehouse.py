"""Atomic, exactly-once commits of the tables that a job writes.

Parquet has no transactions, and jobs change several tables that reference each other. A run
therefore writes only to new folders and then commits once. A failed run leaves no changes visible
to readers, and a committed run is not repeated. Nothing is overwritten or deleted.

A pending input file is read as part of its table from the moment it lands until a run ingests it.
"""

from __future__ import annotations

import inspect
import json
import logging
from collections.abc import Callable
from dataclasses import is_dataclass, replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartweave.session import overriding
from cartweave.sources import files
from cartweave.sources.history import APPEND, KEEP, REPLACE, History, Write
from cartweave.sources.intake import ledger_table_name
from cartweave.sources.layouts import with_partition_columns
from cartweave.sources.schemas import (
    PARTITION_COLUMNS,
    SCHEMAS,
    conform_to_schema,
    with_partition_fields,
)
from cartweave.sources.scratch import scratch_path, temporary_copies
from cartweave.sources.stored import list_partition_folders
from cartweave.sources.tables import Tables

# File creation is slow regardless of size, so spread many small partitions over several tasks.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}

_log = logging.getLogger(__name__)


class Run:
    """A single job attempt. Its ``tables`` include its uncommitted writes, which others cannot see.

    ``version`` is higher than that of every run whose writes are visible to this one.
    """

    def __init__(self, root: str, tables: Tables, version: int):
        self.tables, self.version = tables, version
        self.writes: list[Write] = []
        self._root = root

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table without reading or rewriting its existing data."""
        self._write(name, APPEND, df)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's entire contents and return the updated table."""
        self._write(name, REPLACE, df)
        if self.tables.stored(name).waiting():
            self.claim_inputs(name)
        return self.tables[name]

    def drop_partitions(self, name: str, partitions_df: DataFrame) -> None:
        """Logically delete the rows written so far to each listed ``partition``."""
        table = self.tables.stored(name)
        is_dropped = F.regexp_replace("place", "^[^/]*/", "") == F.col("partition")
        retained_df = table.places().join(partitions_df, is_dropped, "left_anti")
        retained_df.write.parquet(self._new_folder(name, KEEP, table.schema))

    def claim_inputs(self, name: str) -> DataFrame:
        """Record a table's pending files in its ledger. Returns their rows for the caller to write."""
        table = self.tables.stored(name)
        pending_batch = table.waiting()
        self.append(ledger_table_name(name), pending_batch.files)
        self.tables = self.tables.replacing(
            **{name: replace(table, waiting=lambda: None)}
        )
        return pending_batch.rows

    def last_written(self, name: str) -> DataFrame:
        """Return the rows of this run's latest write to a table, including partition columns."""
        *_, last_write = (write for write in self.writes if write.table == name)
        return Tables(self.tables.spark, {}).after(last_write).stored(name).written

    def _write(self, name: str, mode: str, df: DataFrame) -> None:
        partition_cols = PARTITION_COLUMNS.get(name, ())
        schema = (
            SCHEMAS[name]
            if name in SCHEMAS
            else df.drop(*partition_cols).schema.toNullable()
        )
        if not partition_cols:
            output_df = conform_to_schema(df, schema) if name in SCHEMAS else df
            output_df.write.parquet(self._new_folder(name, mode, schema))
            return
        partitioned_df = conform_to_schema(
            with_partition_columns(self.tables, name, df),
            with_partition_fields(schema, partition_cols),
        )
        # Rebalancing writes one file per small partition and still splits large ones across tasks.
        with overriding(self.tables.spark, _PARALLEL_WRITE_CONF):
            writer = partitioned_df.hint(
                "rebalance", *partition_cols
            ).write.partitionBy(*partition_cols)
            writer.parquet(self._new_folder(name, mode, schema))

    def _new_folder(self, name: str, mode: str, schema: StructType) -> str:
        write = Write(
            name, mode, f"{self._root}/data/{name}/write={uuid4()}", schema.json()
        )
        self.writes.append(write)
        self.tables = self.tables.after(write)
        return write.folder


class Warehouse:
    """The tables under ``root``, which jobs read and modify one job at a time.

    External data lands as files under ``inputs``, which is treated as read-only. The first run
    that is given this folder binds the warehouse to it.
    """

    def __init__(self, spark: SparkSession, root: str, inputs: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._inputs = inputs and files.qualify_path(spark, inputs)
        if inputs and not files.exists(spark, inputs):
            raise FileNotFoundError(f"there is no folder {self._inputs}")

    @classmethod
    def scratch(cls, spark: SparkSession, inputs: str | None = None) -> Warehouse:
        """Create a temporary warehouse in the checkpoint directory, for dry runs.

        If ``inputs`` is another warehouse, the new one starts as a shallow clone of it.
        """
        root = scratch_path(spark, "warehouse")
        if inputs and (source_history := History(spark, inputs)).version:
            source_history.runs.write.parquet(f"{root}/runs")
            return cls(spark, root)
        return cls(spark, root, inputs)

    def tables(self) -> Tables:
        """Return the tables as of the latest commit."""
        return self._tables(History(self.spark, self.root))

    def unused_folders(self) -> DataFrame:
        """List each ``folder`` of replaced data or a failed run. Delete only while no job runs."""
        data_dir = f"{self.root}/data"
        tables = self.tables().sources.values()
        folders_df = list_partition_folders(
            self.spark, [data_dir] if files.exists(self.spark, data_dir) else []
        )
        manifests_df = list_partition_folders(
            self.spark, [table.kept for table in tables if table.kept]
        )
        referenced_df = reduce(
            DataFrame.union,
            (table.places() for table in tables),
            manifests_df.select("place"),
        )
        return folders_df.join(referenced_df, "place", "left_anti").select("folder")

    def execute(self, job: Callable[..., object], run_id: str, **parameters) -> Tables:
        """Call ``job(run, **parameters)`` unless it has already succeeded under this run id.

        Returns the resulting tables. If the job raises, nothing is committed. Reusing a run id
        with different parameters is an error, since skipping that run would silently lose work.
        """
        run_name = f"{job.__name__} {run_id}"
        params_json = _serialize_parameters(job, parameters)
        history = History(self.spark, self.root)
        run = Run(self.root, self._tables(history), history.version + 1)
        if (previous_params := history.parameters_of(run_name)) == params_json:
            _log.info("%s is published already", run_name)
            return run.tables
        if previous_params:
            raise ValueError(f"{run_name} was run with {previous_params}")
        with temporary_copies(self.spark):
            job(run, **parameters)
        if not history.add(
            run_name, params_json, history.inputs or self._inputs, run.writes
        ):
            raise RuntimeError(
                f"another run was published while {run_name} ran; submit it again"
            )
        _log.info(
            "%s published %s",
            run_name,
            ", ".join(sorted({w.table for w in run.writes})),
        )
        return run.tables

    def _tables(self, history: History) -> Tables:
        if history.inputs and self._inputs not in (None, history.inputs):
            raise ValueError(f"this warehouse takes its inputs from {history.inputs}")
        return Tables.published(history, history.inputs or self._inputs)


def dry_run(
    spark: SparkSession, inputs: str, job: Callable[..., object], **parameters
) -> Tables:
    """Run a job over the input tables in a scratch warehouse and return the resulting tables."""
    return Warehouse.scratch(spark, inputs).execute(job, "rehearsal", **parameters)


def _serialize_parameters(job: Callable, parameters: dict) -> str:
    """Serialize a job's parameters, including defaults, to JSON that is stable across processes."""

    def to_serializable(value: object) -> object:
        return (
            vars(value)
            if is_dataclass(value)
            else "function" if callable(value) else str(value)
        )

    bound_args = inspect.signature(job).bind_partial(**parameters)
    bound_args.apply_defaults()
    return json.dumps(bound_args.arguments, default=to_serializable, sort_keys=True)
