"""Tests for term-partitioned BM25 search, checked against brute-force scoring of all pairs."""

import math
from collections import Counter, defaultdict

import pytest

from cartweave.llm.inverted_index import InvertedIndex
from cartweave.llm.ranked_search import Bm25Params, rank_documents
from tests.llm.corpus import documents, edge_case_rows, random_text, terms
from tests.support.results import sort_rows, rows

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_bm25(docs, items, k=20, k1=12, b=25):
    doc_term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    num_docs = len(doc_term_freqs)
    total_terms = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    terms_by_item = defaultdict(list)
    for item_id, text in items:
        terms_by_item[item_id] += terms(text)

    def score(tf, query_terms):
        length_norm = 100 - b + b * tf.total() * num_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in query_terms
            if term in tf
        )

    for item_id, query_terms in terms_by_item.items():
        ranked = sorted(
            (-score(tf, query_terms), doc_id is None, doc_id or 0)
            for doc_id, tf in doc_term_freqs
        )
        for rank, (negated_score, is_null, doc_id) in enumerate(ranked[:k], 1):
            if negated_score:
                yield item_id, rank, None if is_null else doc_id, -negated_score


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and their index. A third share one text, and IDs are not in row order."""
    docs = [
        (n * 37 % 601, random_text(n, 5 + n % 90) if n % 3 else random_text(0, 40))
        for n in range(600)
    ]
    return docs, InvertedIndex.build(documents(spark, docs), segment_bytes=9000)


@pytest.mark.parametrize(
    ("k", "bm25", "owners", "bundle_items"),
    [(20, Bm25Params(), 4, 256), (3, Bm25Params(20, 100), 2, 7)],
)
def test_ranking_matches_brute_force_regardless_of_partitioning(
    spark, corpus, k, bm25, owners, bundle_items
):
    docs, index = corpus
    items = [(n, random_text(n * 5, 1 + n % 30)) for n in range(30)] + [
        (30, random_text(0, 40))
    ]
    ranked_df = rank_documents(
        index, documents(spark, items, ITEMS_SCHEMA), k, bm25, owners, bundle_items
    )
    assert rows(ranked_df) == sort_rows(brute_force_bm25(docs, items, k, *bm25))
    plan = ranked_df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FlatMapCoGroupsInArrow") == owners


def test_handles_edge_case_documents_and_items(spark):
    docs = [*edge_case_rows(), (1, "It's A-1_b; ÉMILE"), (2, "w1 " * 400_000)]
    items = [(1, None), (2, "?!"), (3, "unknown"), (4, "émile Émile it S a 1 B")]
    items += [
        (5, "y" * 100_000),
        (6, random_text(906, 60)),
        (6, "w1"),
        (None, random_text(903, 3000)),
    ]
    index = InvertedIndex.build(documents(spark, docs), segment_bytes=50_000)
    ranked_df = rank_documents(index, documents(spark, items, ITEMS_SCHEMA), owners=2)
    assert rows(ranked_df) == sort_rows(brute_force_bm25(docs, items))


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [("q", "a")]), ([(1, "a")], []), ([(1, None)], [("q", "a")])],
)
def test_returns_no_rows_when_documents_or_items_have_no_terms(spark, docs, items):
    index = InvertedIndex.build(documents(spark, docs))
    items_df = documents(spark, items, "item_id string, text string")
    assert rows(rank_documents(index, items_df, owners=2)) == []
