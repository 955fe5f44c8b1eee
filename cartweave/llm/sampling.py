"""Deterministic, size-bounded sampling for model fitting."""

from pyspark.sql import DataFrame

from cartweave.llm.columns import hash_uniform


def hash_sample(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Return the ``size`` rows whose unique keys have the lowest hashes, regardless of partitioning.

    A pre-filter leaves only about twice that many rows to sort, so no single task has to merge a
    full set of top rows from every partition.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.where(hash_uniform(key, seed) < fraction)
        .orderBy(hash_uniform(key, seed), key)
        .limit(size)
    )
