"""Audit what each document filter removes and how that depends on filter order.

Each filter is evaluated once per document, and the failures are encoded as a bitmask. Metrics for
every ordering are derived from the counts per bitmask, so no ordering has to be executed.

Most filters are row-level predicates. The duplicate filter checks whether an earlier document has
the same text, using a self semi-join that never enumerates the duplicate pairs.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartweave.functions.logic import null_as_false
from cartweave.llm.columns import text_or_empty, extract_words
from cartweave.operators.relational.joins import broadcast_if_small, skew_join
from cartweave.session import SHUFFLE_PARTITIONS_SETTING
from cartweave.sources.scratch import materialize

# Seven filters already have 5,040 permutations.
MAX_FILTERS = 7

_SALTED_HASH_KEYS = ["digest", "salt"]


def standard_filters() -> dict[str, Column]:
    """Return failure conditions: too short (A), repetitive (B), excess uppercase (C), markup (D)."""
    text, words = text_or_empty(), extract_words()
    return {
        "A": F.size(words) < 200,
        "B": _is_scaled_less_than(
            F.size(F.array_distinct(words)), 100, F.size(words), 50
        ),
        "C": _is_scaled_less_than(
            F.length(text), 3, F.regexp_count(text, F.lit("[A-Z]")), 100
        ),
        "D": text.rlike("[#$%&*|]"),
    }


def compute_filter_failures(
    docs: DataFrame, conditions: Sequence[Column], group_col: str = "lang"
) -> DataFrame:
    """Return each ``doc_id`` with its group (``part``), ``failures`` bitmask and count of ``rows``.

    Bit i is set if condition i is true. The bit after the last condition is set if a smaller id
    anywhere in the table has exactly the same text. A null text or group is treated as an empty
    string. Rows with the same id are not duplicates of each other, and a null id is neither smaller
    nor larger than any other id.
    """
    text = F.coalesce("text", F.lit(""))
    num_salts = int(docs.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    failure_bits = (
        null_as_false(condition).cast("int") * (1 << i)
        for i, condition in enumerate(conditions)
    )
    hashed_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col(group_col).cast("string"), F.lit("")).alias("part"),
        text.alias("text"),
        F.xxhash64(text).alias("digest"),
        F.pmod(F.xxhash64("doc_id"), num_salts).alias("salt"),
        sum(failure_bits, F.lit(0)).alias("failures"),
    )
    doc_metadata = materialize(hashed_docs.drop("text"))
    duplicates = _find_exact_duplicates(hashed_docs.drop("failures"), doc_metadata)
    doc_keys = ["doc_id", "part", "digest"]
    return (
        doc_metadata.select(*doc_keys, "failures", F.lit(1).alias("rows"))
        .union(duplicates.select(*doc_keys, F.lit(1 << len(conditions)), F.lit(0)))
        .groupBy(doc_keys)
        .agg(F.bit_or("failures").alias("failures"), F.sum("rows").alias("rows"))
        .drop("digest")
    )


def audit_filter_orders(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column],
    copy_filter: str = "E",
    group_col: str = "lang",
) -> DataFrame:
    """Count documents per group (``part``), ``filter_order`` and ``step``, including zero counts.

    ``filters`` maps filter names to failure conditions. ``copy_filter`` names an additional filter
    that removes later duplicates. ``filter_order`` is the concatenation of the filter names, and
    each step reports these metrics for its ``filter``:

    - ``kept`` and ``removed``: documents remaining after this step and removed by it;
    - ``redundant``: documents that fail this filter but were removed by an earlier step;
    - ``unique_fails``: documents that fail only this filter;
    - ``good_lost`` and ``toxic_lost``: removed, with a ``quality`` or ``toxic`` of 1 in ``labels``;
    - ``shapley``: the filter's removals summed over all orderings. Divide by the number of
      orderings to get its Shapley value.

    Texts are not truncated, and every row is counted, including duplicates; see
    :func:`compute_filter_failures` for null and tie handling. A label applies if any of the
    document's label rows sets it. Other columns are ignored; empty input yields empty output.
    """
    filter_names = [*filters, copy_filter]
    if copy_filter in filters or len(filter_names) > MAX_FILTERS:
        raise ValueError(
            f"give at most {MAX_FILTERS} filters in all, with different names"
        )
    label_flags = {
        "good": null_as_false(F.col("quality") == 1),
        "toxic": null_as_false(F.col("toxic") == 1),
    }
    doc_labels = labels.groupBy("doc_id").agg(
        *(F.bool_or(flag).alias(name) for name, flag in label_flags.items())
    )
    doc_failures = compute_filter_failures(docs, list(filters.values()), group_col)
    label_counts = (
        F.sum(F.when(F.col(name), F.col("rows"))).alias(name) for name in label_flags
    )
    bitmask_counts = (
        skew_join(doc_failures, doc_labels, "doc_id", "left")
        .groupBy("part", "failures")
        .agg(F.sum("rows").alias("rows"), *label_counts)
    )

    def count_where(condition: Column, count_col: str = "rows") -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(count_col))))

    failures = F.col("failures")
    fails_filter, already_removed = (
        failures.bitwiseAND(F.col(mask_col)) != 0 for mask_col in ("bit", "earlier")
    )
    is_removed = fails_filter & ~already_removed
    return (
        bitmask_counts.select("*", F.inline(_build_filter_steps(filter_names)))
        .groupBy("part", "filter_order", "step", "filter")
        .agg(
            count_where(~fails_filter & ~already_removed).alias("kept"),
            count_where(is_removed).alias("removed"),
            count_where(fails_filter & already_removed).alias("redundant"),
            count_where(failures == F.col("bit")).alias("unique_fails"),
            count_where(is_removed, "good").alias("good_lost"),
            count_where(is_removed, "toxic").alias("toxic_lost"),
        )
        .withColumn(
            "shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))
        )
    )


def _find_exact_duplicates(
    hashed_docs: DataFrame, doc_metadata: DataFrame
) -> DataFrame:
    """Return the rows whose hash and text also occur under a smaller id.

    Only texts with a repeated hash enter the join, and each is compared only with its first
    occurrence. That row is replicated to every salt of its group, so a heavily duplicated text is
    spread across all tasks instead of causing skew.
    """
    salt_counts = doc_metadata.groupBy(_SALTED_HASH_KEYS).count()
    digest_counts = salt_counts.withColumn(
        "count", F.sum("count").over(Window.partitionBy("digest"))
    )
    duplicate_keys = broadcast_if_small(
        materialize(digest_counts.where(F.col("count") > 1).select(_SALTED_HASH_KEYS))
    )
    candidates = materialize(
        hashed_docs.join(duplicate_keys, _SALTED_HASH_KEYS, "left_semi")
    )
    first_occurrences = candidates.groupBy("digest", "text").agg(
        F.min("doc_id").alias("doc_id")
    )
    left = candidates.alias("own")
    right = first_occurrences.join(duplicate_keys, "digest").alias("other")
    same_text = [
        F.col(f"own.{name}") == F.col(f"other.{name}")
        for name in [*_SALTED_HASH_KEYS, "text"]
    ]
    return left.join(
        right, [*same_text, F.col("other.doc_id") < F.col("own.doc_id")], "left_semi"
    )


def _build_filter_steps(filter_names: Sequence[str]) -> Column:
    """Build an array of all steps of all orderings, with the filter's ``bit`` and ``earlier`` mask."""
    steps = [
        {
            "filter_order": "".join(filter_names[i] for i in order),
            "step": position + 1,
            "filter": filter_names[filter_idx],
            "bit": 1 << filter_idx,
            "earlier": sum(1 << i for i in order[:position]),
        }
        for order in permutations(range(len(filter_names)))
        for position, filter_idx in enumerate(order)
    ]
    fields = "filter_order: string, step: int, filter: string, bit: int, earlier: int"
    return F.from_json(F.lit(json.dumps(steps)), f"array<struct<{fields}>>")


def _is_scaled_less_than(
    left: Column, left_factor: int, right: Column, right_factor: int
) -> Column:
    return left.cast("long") * left_factor < right.cast("long") * right_factor
