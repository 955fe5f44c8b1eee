"""Compare each document with the next one in id order and with a variant of itself.

Adjacent ids often come from the same crawl, so their similarity indicates how repetitive a corpus
is. Similarity to a variant measures how much a rewrite changes a text. Only built-in Spark
functions are used.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartweave.llm.columns import text_or_empty
from cartweave.llm.fingerprints import (
    estimate_jaccard_similarity,
    compute_weighted_fingerprints,
)
from cartweave.session import SHUFFLE_PARTITIONS_SETTING

# Id ranges are hash-partitioned across tasks, so using several per task reduces skew.
_RANGES_PER_TASK = 8
_POSITION_KEYS = ["range", "place"]


def compare_with_next(
    docs: DataFrame, variant: Callable[[Column, Column], Column]
) -> DataFrame:
    """Fingerprint each full text and its ``variant(text, next_text)``, and compare them.

    The next document is the one with the next smaller ``doc_id``, wrapping around from the smallest
    to the largest. The result has ``doc_id``, ``n_chars``, ``variant_sha256``, ``fingerprint``,
    ``variant_fingerprint`` and the estimated Jaccard similarities to the variant (``near_variant``)
    and to the next document (``near_next``).

    Null text is treated as empty. Rows with the same id are ordered by text, and each produces an
    output row, including exact duplicates. Rows with a null id are dropped. Other columns are
    ignored, and empty input produces empty output.
    """
    docs_with_ranges = _assign_id_ranges(
        docs.select("doc_id", text_or_empty().alias("text")).dropna()
    )
    desc_id_window = Window.partitionBy("range").orderBy(
        "is_guest", F.desc("doc_id"), "text"
    )
    texts = docs_with_ranges.select(
        "*",
        F.row_number().over(desc_id_window).alias("place"),
        variant(F.col("text"), F.lead("text").over(desc_id_window)).alias("variant"),
    )
    text_versions = texts.select(
        *_POSITION_KEYS,
        F.posexplode(F.array("text", "variant")).alias("version", "text"),
    )
    original_fingerprint, variant_fingerprint = (
        F.when(F.col("version") == n, F.col("fingerprint")) for n in (0, 1)
    )
    next_fingerprint = F.lead("fingerprint").over(
        Window.partitionBy("range").orderBy("place")
    )
    fingerprints = (
        compute_weighted_fingerprints(text_versions, [*_POSITION_KEYS, "version"])
        .groupBy(_POSITION_KEYS)
        .agg(
            F.max(original_fingerprint).alias("fingerprint"),
            F.max(variant_fingerprint).alias("variant_fingerprint"),
        )
        .withColumn("next_fingerprint", next_fingerprint)
    )
    digests = texts.where(~F.col("is_guest")).select(
        *_POSITION_KEYS,
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("variant", 256).alias("variant_sha256"),
    )
    return (
        digests.join(fingerprints, _POSITION_KEYS)
        .withColumn(
            "near_variant",
            estimate_jaccard_similarity("fingerprint", "variant_fingerprint"),
        )
        .withColumn(
            "near_next", estimate_jaccard_similarity("fingerprint", "next_fingerprint")
        )
        .drop(*_POSITION_KEYS, "next_fingerprint")
    )


def _assign_id_ranges(docs: DataFrame) -> DataFrame:
    """Range-partition the ids, replicating boundary rows so that ``lead`` works across ranges.

    Rows with a range's largest id are copied to the next higher range, wrapping around at the end,
    and the copies are flagged with ``is_guest``.
    """
    num_ranges = _RANGES_PER_TASK * int(
        docs.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING)
    )
    quantiles = F.percentile_approx(
        "doc_id", F.lit(np.arange(1, num_ranges) / num_ranges), 10 * num_ranges
    )
    split_points, max_id = docs.agg(quantiles, F.max("doc_id")).first()
    upper_bounds = np.unique(np.array([*(split_points or []), max_id or 0], np.int64))
    docs_with_ranges = docs.withColumn(
        "home", _count_below(upper_bounds, F.col("doc_id"))
    )
    is_upper_bound = F.lit(upper_bounds)[F.col("home")] == F.col("doc_id")
    replica_flags = F.when(
        is_upper_bound, F.array(F.lit(False), F.lit(True))
    ).otherwise(F.array(F.lit(False)))
    return (
        docs_with_ranges.select("*", F.explode_outer(replica_flags).alias("is_guest"))
        .withColumn(
            "range", (F.col("home") + F.col("is_guest").cast("int")) % len(upper_bounds)
        )
        .drop("home")
    )


def _count_below(sorted_values: np.ndarray, value: Column) -> Column:
    """Count the elements of ``sorted_values`` that are less than ``value``, using binary search."""
    strides = F.lit(
        2 ** np.arange(len(sorted_values).bit_length(), dtype=np.int32)[::-1]
    )

    def advance(count: Column, stride: Column) -> Column:
        is_below = F.get(F.lit(sorted_values), count + stride - 1) < value
        return F.when(is_below, count + stride).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)
