"""Pipelined BM25 search over a term-partitioned index (Moffat et al., 2007).

Each term partition (``owner``) is one pipeline stage. Query batches (``bundle``) pass through the
stages in order, from the rarest terms to the most common, with sparse score accumulators for the
documents each query has matched so far. Each stage is a cogroup that adds its terms' score
contributions, and the final stage selects the top k.

Posting lists stay partitioned by segment, so no task holds the full list of a frequent term. Scores
are integers, so they do not depend on summation order.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartweave.llm.columns import extract_terms
from cartweave.llm.inverted_index import InvertedIndex
from cartweave.llm.kernels.arrays import concat_ranges
from cartweave.llm.kernels.postings import Segment
from cartweave.operators.relational.joins import skew_join
from cartweave.operators.relational.ordering import top_k_per_group
from cartweave.sources.scratch import materialize

# Document frequency grows by this factor from one term partition to the next.
_OWNER_STEP = 8.0
# Upper bound on a unit-weight term's score contribution, approached as its term frequency grows.
_SATURATION_FREQUENCY = 1_000_000
_ACCUMULATOR_SCHEMA = "segment long, bundle int, slots array<int>, scores array<long>"
_TOP_K_SCHEMA = "doc_ids array<long>, scores array<long>"
_COGROUP_KEYS = ["segment", "bundle"]


class Bm25Params(NamedTuple):
    """BM25 parameters for term frequency saturation (k1) and document length normalisation (b)."""

    k1_tenths: int = 12
    b_percent: int = 25


class _ScoringContext(NamedTuple):
    """Search parameters and corpus statistics needed by each pipeline stage."""

    k: int
    bm25: Bm25Params
    documents: int
    terms: int

    def impacts(
        self, frequencies: np.ndarray, slots: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Compute each posting's score contribution for a term of weight 1."""
        k1, b = self.bm25
        # Use Python integers because the product can overflow 64 bits.
        lengths = np.diff(bounds).astype(object)
        norms = (100 - b + b * lengths * self.documents // (self.terms or 1)).astype(
            np.int64
        )
        return (
            1000
            * _SATURATION_FREQUENCY
            * frequencies
            // (1000 * frequencies + k1 * norms[slots])
        )


def rank_documents(
    index: InvertedIndex,
    items: DataFrame,
    k: int = 20,
    bm25: Bm25Params = Bm25Params(),
    owners: int = 4,
    batch_size: int = 256,
) -> DataFrame:
    """Return the exact top ``k`` documents for the ``text`` of each ``item_id``.

    The result has ``item_id``, a 1-based ``rank``, ``doc_id`` and a positive ``score``. Ties are
    broken by ascending ``doc_id``, nulls last. A term's weight is 1000 times its inverse document
    frequency, rounded down, multiplied by its number of occurrences in the item.

    Null and empty texts never match, as queries or as documents, and long texts are not truncated.
    A duplicated document can occupy several ranks. Rows with the same ``item_id``, including null,
    are merged into one query with all their terms. Other columns are ignored. The result is empty
    if there are no items or no documents.
    """
    if min(k, owners, batch_size) < 1:
        raise ValueError("k, owners and bundle_items must be at least 1")
    corpus_stats = index.documents().agg(
        F.count_if(F.col("length") > 0), F.zeroifnull(F.sum("length"))
    )
    scoring = _ScoringContext(k, bm25, *corpus_stats.first())
    num_batches = items.count() // batch_size + 1
    terms = items.select("item_id", F.explode(extract_terms()).alias("term"))
    postings = index.lists_of(terms)
    routes = _build_term_routes(terms, postings, scoring.documents, owners, num_batches)

    item_id_type = terms.schema["item_id"].dataType
    acc_schema, top_k_schema = (
        StructType.fromDDL(s).add("item_id", item_id_type)
        for s in (_ACCUMULATOR_SCHEMA, _TOP_K_SCHEMA)
    )
    null_cols = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in acc_schema
    )
    accumulators = items.sparkSession.range(0).select(*null_cols)
    for stage in range(owners):
        stage_postings = index.dealt(
            postings, routes.where(F.col("owner") == stage), num_batches
        )
        accumulators = _visit(
            accumulators,
            stage_postings,
            scoring,
            acc_schema if stage < owners - 1 else top_k_schema,
        )

    candidates = accumulators.select(
        "item_id", F.inline(F.arrays_zip("doc_ids", "scores"))
    )
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = top_k_per_group(
        candidates.toDF("item_id", "doc_id", "score"), "item_id", order, k
    )
    return ranked.select("item_id", "rank", "doc_id", "score")


def _build_term_routes(
    terms: DataFrame, postings: DataFrame, num_docs: int, owners: int, num_batches: int
) -> DataFrame:
    """Map each ``term`` and ``bundle`` to its stage (``owner``) and its queries (``askers``).

    Each query entry has its ``weight`` for the term and ``ahead``, the total weight of its terms in
    later stages.
    """
    doc_freq = F.sum("documents")
    term_stats = postings.groupBy("term").agg(
        F.floor(1000 * F.ln((2 * num_docs + 2) / (2 * doc_freq + 1))).alias("unit"),
        F.floor(F.log(_OWNER_STEP, num_docs / doc_freq)).alias("rarity"),
    )
    query_terms = skew_join(
        terms.groupBy("item_id", "term").count(), term_stats, "term"
    ).select(
        "item_id",
        "term",
        (F.col("unit") * F.col("count")).alias("weight"),
        F.greatest(F.lit(0), owners - 1 - F.col("rarity")).alias("owner"),
        F.pmod(F.hash("item_id"), num_batches).alias("bundle"),
    )
    stage_window = Window.partitionBy("item_id").orderBy(F.desc("owner"))
    remaining_weight = F.zeroifnull(
        F.sum("weight").over(stage_window.rangeBetween(Window.unboundedPreceding, -1))
    )
    return materialize(
        query_terms.where(F.col("weight") > 0)
        .withColumn("ahead", remaining_weight)
        .groupBy("owner", "term", "bundle")
        .agg(F.collect_list(F.struct("item_id", "weight", "ahead")).alias("askers"))
    )


def _visit(
    accumulators_df: DataFrame,
    postings_df: DataFrame,
    scoring: _ScoringContext,
    schema: StructType,
) -> DataFrame:
    """Run one pipeline stage, emitting accumulators or top-k results depending on ``schema``."""
    is_final_stage = "doc_ids" in schema.names
    arrow_schema = to_arrow_schema(schema)

    def add_contributions(accumulators: pa.Table, postings: pa.Table) -> pa.Table:
        segment = Segment.of(postings)
        group_key = {key: postings[key][0].as_py() for key in _COGROUP_KEYS}
        doc_id_ranks = np.argsort(pc.sort_indices(segment.doc_ids).to_numpy())
        rows = []
        for item_id, slots, scores in _accumulate_scores(
            accumulators, segment, scoring
        ):
            row = {
                **group_key,
                "item_id": item_id,
                "slots": slots.astype(np.int32),
                "scores": scores,
            }
            if is_final_stage:
                top_k = np.lexsort((doc_id_ranks[slots], -scores))[: scoring.k]
                row |= {
                    "doc_ids": segment.doc_ids.take(slots[top_k]),
                    "scores": scores[top_k],
                }
            rows.append(row)
        return pa.Table.from_pylist(rows, arrow_schema)

    cogrouped = accumulators_df.groupBy(_COGROUP_KEYS).cogroup(
        postings_df.groupBy(_COGROUP_KEYS)
    )
    return cogrouped.applyInArrow(add_contributions, schema)


def _accumulate_scores(
    accumulators: pa.Table, segment: Segment, scoring: _ScoringContext
) -> Iterator[tuple[object, np.ndarray, np.ndarray]]:
    """Add the segment's score contributions and yield each item with its slots and scores.

    An accumulator is pruned if the remaining terms cannot raise it to the k-th score. If the
    document matches again later, it still stays below that score, so the top k remain exact.
    """
    accumulators_by_item = {
        item.as_py(): (slots.values.to_numpy(), scores.values.to_numpy())
        for item, slots, scores in zip(
            *accumulators.select(["item_id", "slots", "scores"])
        )
    }
    terms_by_query = {}
    for term_idx, queries in enumerate(segment.lists["askers"].to_pylist()):
        for query in queries:
            terms_by_query.setdefault((query["item_id"], query["ahead"]), []).append(
                (term_idx, query["weight"])
            )
    doc_slots, frequencies, offsets = segment.frequencies()
    impacts = scoring.impacts(frequencies, doc_slots, segment.bounds)
    counts = np.diff(offsets)
    for (item_id, remaining_weight), query_terms in terms_by_query.items():
        totals = np.zeros(len(segment.doc_ids), np.int64)
        if item_id in accumulators_by_item:
            np.put(totals, *accumulators_by_item.pop(item_id))
        terms, weights = np.transpose(query_terms)
        posting_idx = concat_ranges(offsets[terms], counts[terms])
        np.add.at(
            totals,
            doc_slots[posting_idx],
            np.repeat(weights, counts[terms]) * impacts[posting_idx],
        )
        kth_score = (
            int(np.partition(totals, -scoring.k)[-scoring.k])
            if len(totals) > scoring.k
            else 0
        )
        slots = np.flatnonzero(
            totals >= max(kth_score - remaining_weight * _SATURATION_FREQUENCY, 1)
        )
        yield item_id, slots, totals[slots]
    yield from (
        (item_id, *unchanged) for item_id, unchanged in accumulators_by_item.items()
    )
