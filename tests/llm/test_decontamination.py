"""Test index-based phrase and proximity matching against a brute-force sliding window."""

from collections import defaultdict

import pytest

from cartweave.llm.decontamination import find_benchmark_matches, compute_contamination
from cartweave.llm.inverted_index import InvertedIndex
from tests.llm.corpus import documents, edge_case_rows, random_text, terms
from tests.support.results import sort_rows, rows

ITEMS_SCHEMA = "item_id long, text string"


def find_matching_spans(tokens, windows, slack):
    """Return the merged spans in which the tokens contain any window's terms in order."""
    spans = []
    for start, token in enumerate(tokens):
        for window in windows.get(token, ()):
            candidates = iter(
                enumerate(tokens[start : start + len(window) + slack], start + 1)
            )
            stops = [
                next((n for n, candidate in candidates if candidate == term), None)
                for term in window
            ]
            if all(stops) and spans and start < spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], stops[-1])
            elif all(stops):
                spans.append([start, stops[-1]])
    return spans


def assert_matches_brute_force(spark, index, docs, items, size=10, slack=0, **options):
    windows = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        tokens = tuple(terms(text))
        for start in range(max(len(tokens) - size + 1, bool(tokens))):
            windows[item_id][tokens[start]].add(tokens[start : start + size])
    expected_matches, expected_report = [], []
    for doc_id, text in docs:
        tokens = terms(text)
        spans = [
            (item, *span)
            for item in windows
            for span in find_matching_spans(tokens, windows[item], slack)
        ]
        expected_matches += [
            (item, doc_id, start, stop - start) for item, start, stop in spans
        ]
        matched_positions = {n for _, start, stop in spans for n in range(start, stop)}
        expected_report.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                sorted({span[0] for span in spans} - {None}),
            )
        )
    matches_df = find_benchmark_matches(
        index, documents(spark, items, ITEMS_SCHEMA), size, slack, **options
    )
    assert rows(matches_df, "item_id", "doc_id", "start", "length") == sort_rows(
        expected_matches
    )
    assert rows(compute_contamination(index, matches_df)) == sort_rows(expected_report)
    return len(expected_matches)


@pytest.mark.parametrize(("size", "slack", "bundle_items"), [(4, 0, 1024), (5, 2, 4)])
def test_matches_brute_force_with_small_vocabulary(spark, size, slack, bundle_items):
    docs = [
        (n, random_text(n, n % 70, 9) if n % 3 else random_text(1000, 30, 9))
        for n in range(150)
    ]
    items = [(n, random_text(1000 + n, 30 - 2 * n, 9)) for n in range(15)]
    index = InvertedIndex.build(documents(spark, docs), segment_bytes=2000)
    options = {"bundle_items": bundle_items}
    assert (
        assert_matches_brute_force(spark, index, docs, items, size, slack, **options)
        > 500
    )


def test_saved_index_matches_gapped_phrase_only_with_slack(spark, tmp_path):
    docs = [(1, "x A b, (um) c d!"), (2, "x a b"), (3, "c d b a")]
    InvertedIndex.build(documents(spark, docs).coalesce(1)).rows.write.parquet(
        f"{tmp_path}/index"
    )
    index = InvertedIndex(spark.read.parquet(f"{tmp_path}/index"))
    items_df = documents(spark, [("q", "a b c d")], "item_id string, text string")
    assert rows(find_benchmark_matches(index, items_df)) == []
    assert [
        row[:4] for row in rows(find_benchmark_matches(index, items_df, slack=1))
    ] == [("q", 1, 1, 5)]


def test_handles_edge_case_documents_and_items(spark):
    docs = [*edge_case_rows(), (1, "pad " * 300_000 + random_text(906, 60))]
    items = [
        (1, None),
        (2, "?!"),
        (3, "unknown w1"),
        (4, "Émile ÉMILE"),
        (5, "y" * 100_000),
    ]
    items += [
        (6, random_text(906, 60)),
        (6, random_text(906, 60)),
        (6, "😀"),
        (None, random_text(903, 500)),
    ]
    index = InvertedIndex.build(documents(spark, docs), segment_bytes=50_000)
    assert assert_matches_brute_force(spark, index, docs, items) == 8


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_no_matches_when_either_side_has_no_terms(spark, docs, items):
    index = InvertedIndex.build(documents(spark, docs))
    assert assert_matches_brute_force(spark, index, docs, items) == 0
