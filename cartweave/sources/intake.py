"""Incremental discovery of new input files, using an anti join to a ledger of ingested files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartweave.operators.relational.joins import skew_join
from cartweave.sources import files


class InputBatch(NamedTuple):
    """The pending ``rows`` of an input directory and their source ``files`` as ledger entries."""

    rows: DataFrame
    files: DataFrame


def ledger_table_name(table_name: str) -> str:
    """Return the name of a table's ledger, which has one row per ingested input file."""
    return f"{table_name}_files"


def read_pending_batch(
    spark: SparkSession, input_dir: str, schema: StructType, ledger: DataFrame | None
) -> InputBatch | None:
    """Read the files in ``input_dir`` that are not in the ledger. Older files are never opened."""
    files_df = files.listing(spark, [input_dir])
    rows_df = files.scan(spark, [input_dir], schema=schema)
    lineage_df = rows_df.select("*", *files.source_file_columns())
    if ledger is not None:
        joined_df = files_df.join(
            ledger.withColumnRenamed("modified", "taken"), "file", "left"
        )
        new_or_changed_df = joined_df.where(
            ~F.col("taken").eqNullSafe(F.col("modified"))
        )
        if not (
            oldest_file := new_or_changed_df.orderBy(
                F.asc_nulls_last("taken"), "modified"
            ).first()
        ):
            return None
        if oldest_file.taken is not None:
            raise ValueError(
                f"{oldest_file.file} changed after it was taken in; use a new name"
            )
        is_recent = F.col("modified") >= oldest_file.modified
        files_df, lineage_df, ingested_df = (
            df.where(is_recent) for df in (files_df, lineage_df, ledger)
        )
        files_df, lineage_df = (
            skew_join(df, ingested_df, "file", "left_anti")
            for df in (files_df, lineage_df)
        )
        rows_df = lineage_df.select(schema.names)
    # The listing covers empty files, and the data scan covers files that arrived after the listing.
    return InputBatch(
        rows_df, files_df.union(lineage_df.select(files_df.columns)).distinct()
    )
