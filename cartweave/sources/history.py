"""The ``runs`` Parquet commit log. A run commits by appending a row that lists its writes."""

from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from cartweave.sources import files

RUNS_SCHEMA = (
    "version long, run_id string, parameters string, inputs string,"
    " writes array<struct<table: string, mode: string, folder: string, schema: string>>"
)
# Write modes: append rows, overwrite the table, or list the existing partitions to retain.
APPEND = "append"
REPLACE = "replace"
KEEP = "keep"


class Write(NamedTuple):
    """A write of a new ``folder`` to a ``table``. ``schema`` is in Spark's JSON format."""

    table: str
    mode: str
    folder: str
    schema: str


class History:
    """A snapshot of the runs committed to a warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.version, self.inputs = 0, None
        if files.exists(spark, f"{root}/runs"):
            self.runs = spark.read.schema(RUNS_SCHEMA).parquet(f"{root}/runs")
            latest_run = (
                self.runs.select("version", "inputs").orderBy(F.desc("version")).first()
            )
            self.version, self.inputs = latest_run or (0, None)

    def parameters_of(self, run_id: str) -> str | None:
        """Return a run's parameters, or None if it has not been committed."""
        matching_runs = (
            self.version and self.runs.where(F.col("run_id") == run_id).collect()
        )
        return matching_runs[0].parameters if matching_runs else None

    def current_writes(self) -> list[Write]:
        """Return each table's writes from its latest overwrite onward, oldest first."""
        if not self.version:
            return []
        writes = self.runs.select(
            "version", F.posexplode("writes").alias("step", "write")
        )
        newest_first = Window.partitionBy("write.table").orderBy(
            F.desc("version"), F.desc("step")
        )
        later_writes = newest_first.rowsBetween(Window.unboundedPreceding, -1)
        with_age = writes.withColumn(
            "age", F.count_if(F.col("write.mode") == REPLACE).over(later_writes)
        )
        return [
            Write(*row.write)
            for row in sorted(with_age.where(F.col("age") == 0).collect())
        ]

    def add(
        self, run_id: str, parameters: str, inputs: str | None, writes: list[Write]
    ) -> bool:
        """Commit a run as the next version. Return False if another run committed it first."""
        version = self.version + 1
        sink = pa.BufferOutputStream()
        write_type = pa.struct(dict.fromkeys(Write._fields, pa.string()))
        row = {
            "version": [version],
            "run_id": [run_id],
            "parameters": [parameters],
            "inputs": pa.array([inputs], pa.string()),
            "writes": pa.array([writes], pa.list_(write_type)),
        }
        pq.write_table(pa.table(row), sink)
        path = f"{self.root}/runs/{version:010d}.parquet"
        return files.create(self.spark, path, sink.getvalue().to_pybytes())
