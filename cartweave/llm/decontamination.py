"""Detect benchmark contamination in training documents using a positional inverted index.

Each sliding window of a benchmark item is a phrase query, routed only to the segments that contain
its rarest term. Within a segment, the terms' posting lists are shifted by their offsets in the
window and intersected, rarest first, so the texts are never rescanned. Terms are compared by value
rather than by hash, so every match is exact.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartweave.llm.columns import extract_terms
from cartweave.llm.inverted_index import InvertedIndex
from cartweave.llm.kernels.postings import Segment, find_phrases
from cartweave.operators.relational.joins import broadcast_if_small, skew_join
from cartweave.sources.scratch import materialize

_MATCHES_SCHEMA = "doc_id long, start long, length long, segment long, slot int"
_COGROUP_KEYS = ["segment", "bundle"]
_DOCUMENT_KEYS = ["segment", "slot"]


def find_benchmark_matches(
    index: InvertedIndex,
    items: DataFrame,
    window: int = 10,
    slack: int = 0,
    bundle_items: int = 1024,
) -> DataFrame:
    """Find document spans that match ``window`` consecutive words of a benchmark item's ``text``.

    A non-empty item shorter than ``window`` is treated as a single window. ``slack`` allows that
    many intervening words, but the matched words must still be in order. Overlapping matches of the
    same item are merged.

    Each match has ``item_id``, ``doc_id``, a zero-based ``start`` and a ``length`` in words, plus
    ``segment`` and ``slot`` to distinguish duplicate rows. Null and empty texts never match, and
    long texts are not truncated. Rows with the same ``item_id``, including null, form one item with
    the union of their windows. Other columns are ignored; empty input yields empty output.
    """
    if min(window, bundle_items) < 1 or slack < 0:
        raise ValueError(
            "window and bundle_items must be at least 1, and slack at least 0"
        )
    num_bundles = items.count() // bundle_items + 1
    windows = _build_item_windows(items, window).withColumn(
        "bundle", F.pmod(F.hash("item_id"), num_bundles)
    )
    terms = materialize(windows).withColumn("term", F.explode("words"))
    bundle_terms = materialize(terms.select("term", "bundle").distinct())
    postings = index.lists_of(bundle_terms)

    frequencies = postings.groupBy("term").agg(
        F.sum("occurrences").alias("occurrences")
    )
    frequency_key = F.struct(F.zeroifnull("occurrences"), "term")
    rarest_terms = materialize(
        skew_join(terms, frequencies, "term", "left")
        .groupBy(windows.columns)
        .agg(F.min(frequency_key)["term"].alias("term"))
    )
    routed_windows = skew_join(
        postings.select("term", "segment"), broadcast_if_small(rarest_terms), "term"
    )

    def search_segment(queries: pa.Table, segment_rows: pa.Table) -> pa.Table:
        return _search_segment(queries, segment_rows, slack)

    # Re-alias the columns to avoid ambiguous references: both sides derive from the postings.
    queries_df = routed_windows.select(
        *(F.col(name).alias(name) for name in [*_COGROUP_KEYS, "item_id", "words"])
    )
    cogrouped = queries_df.groupBy(_COGROUP_KEYS).cogroup(
        index.dealt(postings, bundle_terms, num_bundles).groupBy(_COGROUP_KEYS)
    )
    schema = StructType(
        [rarest_terms.schema["item_id"], *StructType.fromDDL(_MATCHES_SCHEMA)]
    )
    return cogrouped.applyInArrow(search_segment, schema)


def compute_contamination(index: InvertedIndex, matches: DataFrame) -> DataFrame:
    """Return ``n_words``, ``n_hit`` (matched words) and ``item_ids`` for each indexed ``doc_id``.

    A word covered by several matches is counted once. ``item_ids`` is deduplicated and sorted in
    ascending order; a null id is omitted, but its matched words still count. An uncontaminated
    document has zero hits and an empty array. The output has one row per corpus row, even when ids
    are duplicated.
    """
    doc_window = Window.partitionBy(_DOCUMENT_KEYS).orderBy("start", "length")
    stop = F.col("start") + F.col("length")
    prev_max_stop = F.max(stop).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = F.greatest(F.lit(0), stop - F.greatest("start", prev_max_stop))
    hits = (
        matches.withColumn("new_words", new_words)
        .groupBy(_DOCUMENT_KEYS)
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    return (
        index.documents()
        .join(hits, _DOCUMENT_KEYS, "left")
        .select(
            "doc_id",
            F.col("length").alias("n_words"),
            F.zeroifnull("n_hit").alias("n_hit"),
            F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
        )
    )


def _build_item_windows(items: DataFrame, window: int) -> DataFrame:
    """Return one row per ``item_id`` and distinct sliding window of ``words``."""
    tokenized = items.select("item_id", extract_terms().alias("words")).where(
        F.size("words") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1))
    exploded = tokenized.withColumn("start", F.explode(starts))
    return exploded.select(
        "item_id", F.slice("words", "start", window).alias("words")
    ).distinct()


def _search_segment(queries: pa.Table, segment_rows: pa.Table, slack: int) -> pa.Table:
    query_terms = pc.list_flatten(queries["words"]).combine_chunks()
    segment = Segment.of(
        segment_rows.filter(
            pc.or_(
                segment_rows["term"].is_null(),
                pc.is_in(segment_rows["term"], query_terms),
            )
        )
    )
    items = (
        queries["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    # Pack the item index into the high bits of each position so different items never overlap.
    item_offsets = items.indices.to_numpy().astype(np.int64) << 32
    spans = [np.zeros((2, 0), np.int64)]
    for query_idx, start, stop in find_phrases(segment, queries["words"], slack):
        spans.append(
            _merge_overlapping_spans(
                item_offsets[query_idx] + start, item_offsets[query_idx] + stop
            )
        )
    merged_starts, merged_stops = _merge_overlapping_spans(*np.hstack(spans))
    start = merged_starts & 0xFFFFFFFF
    slot = np.searchsorted(segment.bounds, start, side="right") - 1
    return pa.table(
        {
            "item_id": items.dictionary.take(merged_starts >> 32),
            "doc_id": segment.doc_ids.take(slot),
            "start": start - segment.bounds[slot],
            "length": merged_stops - merged_starts,
            "segment": np.full(len(slot), segment_rows["segment"][0].as_py()),
            "slot": slot.astype(np.int32),
        }
    )


def _merge_overlapping_spans(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Merge overlapping half-open spans and return their starts and stops."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] >= stops[:-1]
    return np.array([starts[is_gap[:-1]], stops[is_gap[1:]]])
