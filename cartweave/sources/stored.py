"""Reading a warehouse table from its partitioned Parquet data and pending input files."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartweave.operators.relational.joins import filter_to_partitions
from cartweave.sources import files
from cartweave.sources.history import APPEND, KEEP, Write
from cartweave.sources.intake import InputBatch
from cartweave.sources.schemas import conform_to_schema, with_partition_fields


@dataclass(frozen=True)
class StoredTable:
    """A snapshot of a warehouse table.

    Folders in ``whole`` are read in full. Folders in ``partial`` are filtered to the partitions
    listed in the manifest at ``kept``. ``layout`` holds the partition column names.
    """

    spark: SparkSession
    schema: StructType | None
    layout: Sequence[str] = ()
    whole: Sequence[str] = ()
    partial: Sequence[str] = ()
    kept: str | None = None
    inbox: str | None = None
    waiting: Callable[[], InputBatch | None] = lambda: None
    is_streamed: bool = False

    def after(self, write: Write) -> StoredTable:
        """Return a new snapshot with ``write`` applied."""
        if write.mode == KEEP:
            return replace(self, whole=(), partial=self.folders, kept=write.folder)
        if write.mode == APPEND and self.schema is not None:
            return replace(self, whole=[*self.whole, write.folder])
        schema = StructType.fromJson(json.loads(write.schema))
        return replace(self, schema=schema, whole=[write.folder], partial=(), kept=None)

    @property
    def folders(self) -> list[str]:
        """The data folders that may contain current rows of the table."""
        return [*self.partial, *self.whole]

    @cached_property
    def written(self) -> DataFrame:
        """The rows written by job runs, including the partition columns."""
        scans = self._scans(self.whole)
        for scan in self._scans(self.partial) if self.kept else ():
            with_path_df = scan.withColumn(
                "place", F.concat_ws("/", "write", self.partition())
            )
            scans.append(
                filter_to_partitions(with_path_df, self._kept_places()).drop("place")
            )
        return reduce(DataFrame.unionByName, scans).select(
            *self.schema.names, *self.layout
        )

    @cached_property
    def rows(self) -> DataFrame:
        """All written and pending rows. Pending rows have null partition columns."""
        if not (pending_batch := self.waiting()):
            return self.written
        pending_df = conform_to_schema(
            pending_batch.rows, with_partition_fields(self.schema, self.layout)
        )
        return self.written.union(pending_df) if self.folders else pending_df

    def partition(self) -> Column:
        """Return each row's Hive-style partition path, as Spark writes it."""
        default_partition = F.lit("__HIVE_DEFAULT_PARTITION__")
        values = (
            F.coalesce(F.col(name).cast("string"), default_partition)
            for name in self.layout
        )
        return F.concat_ws(
            "/", *map(F.concat, (F.lit(f"{c}=") for c in self.layout), values)
        )

    def places(self) -> DataFrame:
        """Return the ``place`` (write id and partition path) of every active partition."""
        partitions_df = list_partition_folders(self.spark, self.whole).select("place")
        return partitions_df.union(self._kept_places()) if self.kept else partitions_df

    def _kept_places(self) -> DataFrame:
        return self.spark.read.schema("place string").parquet(self.kept)

    def _scans(self, folders: Sequence[str]) -> list[DataFrame]:
        if not self.layout:
            return [files.scan(self.spark, folders, schema=self.schema)]
        schema = with_partition_fields(self.schema, self.layout).add("write", "string")
        # Derive client_id or config_id from the partition column, so that any filter or join on
        # the id gets partition pruning.
        id_cols = {
            f"{c}_id": F.col(c) for c in self.layout if f"{c}_id" in self.schema.names
        }
        return [
            files.scan(
                self.spark, list(paths), schema=schema, basePath=base_path
            ).withColumns(id_cols)
            for base_path, paths in groupby(
                folders, lambda folder: folder.rpartition("/")[0]
            )
        ]


def list_partition_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """List each ``folder`` that has data files, with its ``place`` (write id and partition path)."""
    files_df = files.listing(spark, folders, recursiveFileLookup=True)
    folders_df = files_df.select(
        F.regexp_replace("file", "/[^/]*$", "").alias("folder")
    ).distinct()
    return folders_df.withColumn("place", F.substring_index("folder", "/write=", -1))
