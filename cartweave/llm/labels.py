"""Label preparation and holdout fold assignment for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(fold: int, folds: int) -> Column:
    """Test whether CRC32 of the ``doc_id`` string modulo ``folds`` is ``fold``. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def get_binary_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping other values. Conflicts resolve to 1."""
    cast_df = labels_df.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_df = cast_df.where(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))
