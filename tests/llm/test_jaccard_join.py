"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartweave.llm import jaccard_join, queries
from cartweave.llm.blocks import BlockSizes
from cartweave.llm.jaccard_join import RegionLimits, find_jaccard_components
from tests.llm.corpus import (
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
    words,
)
from tests.support.results import column, sort_rows, rows


def brute_force_clusters(records, shingle_size, min_similarity):
    tokenized = [words(text, lower=True) for _, text in records]
    shingle_sets = [
        set(zip(*(tokens[n:] for n in range(min(shingle_size, len(tokens))))))
        for tokens in tokenized
    ]
    threshold = Fraction(str(min_similarity))
    neighbors = [
        {
            m
            for m, b in enumerate(shingle_sets)
            if a and len(a & b) >= threshold * len(a | b)
        }
        for a in shingle_sets
    ]
    for n, (doc_id, _) in enumerate(records):
        visited, frontier = set(), {n}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[m] for m in frontier)) - visited
        member_ids = [records[m][0] for m in visited if records[m][0] is not None]
        yield doc_id, len(shingle_sets[n]), min(member_ids, default=None), len(
            neighbors[n] - {n}
        )


def test_matches_brute_force_on_clusters_chains_ties_and_edge_cases(spark):
    chain_words = [f"c{n}" for n in range(200)]
    texts = [replace_random_words(random_text(n % 6, 120), n, n % 4) for n in range(60)]
    texts += [" ".join(chain_words[n : n + 60]) for n in range(0, 120, 3)]
    # Sharing 9 of 10 shingles meets the threshold; sharing 8 of 9 does not.
    texts += [" ".join("abcdefghijkl"), " ".join("ABCDEFGHIJK"), " ".join("abcdefghij")]
    texts += ["two words", "Two\twords", "two", "é", "É"]
    records = list(enumerate(reversed(texts))) + edge_case_rows()
    result_df = find_jaccard_components(
        documents(spark, records), 3, 0.9, blocks=BlockSizes(4000, 9000)
    )
    assert rows(result_df) == sort_rows(brute_force_clusters(records, 3, 0.9))


def test_splits_large_cluster_across_tasks_without_missing_or_duplicate_edges(
    spark, monkeypatch
):
    variants = [
        replace_random_words(random_text(0, 100), 1000 + n, 5) for n in range(3)
    ]
    records = [(n, replace_random_words(variants[n % 3], n, 1)) for n in range(240)]
    records += [(n, variants[0]) for n in range(240, 360)]
    region_sizes = []
    original_split = jaccard_join._split_across_tasks

    def spy_split(*args):
        members_df = original_split(*args)
        region_sizes.extend(
            column(members_df.where("outer").groupBy("region").count(), "count")
        )
        return members_df

    monkeypatch.setattr(jaccard_join, "_split_across_tasks", spy_split)
    result_df = find_jaccard_components(
        documents(spark, records), regions=RegionLimits(sets=30)
    )
    assert rows(result_df) == sort_rows(brute_force_clusters(records, 5, 0.8))
    assert max(region_sizes) <= 45


def test_pivots_split_cluster_without_rare_shingles_at_default_sizes(
    spark, tmp_path, monkeypatch
):
    # Generate eight types of filled-in forms. Each answer occurs in half of them, so none is rare.
    def build_form(form_type, flipped_questions):
        answers = (
            (form_type & (n % 7 + 1)).bit_count() + (n in flipped_questions)
            for n in range(28)
        )
        return " ".join(
            f"q{n} is a{n}-{answer % 2} for q{n}" for n, answer in enumerate(answers)
        )

    def count_candidate_pairs(members_df):
        counts_df = members_df.groupBy("region").agg(
            F.count_if("inner"), F.count_if("outer")
        )
        return sum(inner * outer for _, inner, outer in rows(counts_df))

    pair_ratios = []
    original_split = jaccard_join._around_pivots

    def spy_split(members_df, threshold):
        split_df = original_split(members_df, threshold)
        pair_ratios.append(
            count_candidate_pairs(split_df) / count_candidate_pairs(members_df)
        )
        return split_df

    flips = list(combinations_with_replacement(range(28), 2))
    texts = [
        build_form(form_type, flipped_questions)
        for form_type in range(8)
        for flipped_questions in flips
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(jaccard_join, "_around_pivots", spy_split)
    _, sizes, components, degrees = zip(
        *rows(queries.near_duplicate_components(spark, tmp_path))
    )

    shingle_sets = [
        set(zip(tokens, tokens[1:], tokens[2:])) for tokens in map(words, texts)
    ]
    incidence = np.array(
        [
            [shingle in shingles for shingles in shingle_sets]
            for shingle in set().union(*shingle_sets)
        ],
        float,
    )
    overlap = incidence.T @ incidence
    set_sizes = incidence.sum(axis=0)
    adjacency = 100 * overlap >= 90 * (set_sizes[:, None] + set_sizes - overlap)
    assert (sizes, degrees) == (tuple(set_sizes), tuple(adjacency.sum(axis=0) - 1))
    assert components == tuple(n - n % len(flips) for n in range(len(texts)))
    assert pair_ratios[0] < 0.8


def test_collapses_templated_pages_into_one_set_per_template(spark, monkeypatch):
    def build_page(template_seed, page_id, n_unique_words):
        return " ".join(
            [
                random_text(template_seed, 84),
                *(f"own{page_id}-{n}" for n in range(n_unique_words)),
            ]
        )

    # Pages with ten unique words barely match each other. With eleven, they match only the template.
    records = [(n, build_page(n % 3, n, 10 + (n % 3 > 0))) for n in range(600)] + [
        (600, build_page(1, 0, 0))
    ]
    set_counts = []
    original_first_regions = jaccard_join._first_regions

    def spy_first_regions(sets_df):
        set_counts.append(sets_df.count())
        return original_first_regions(sets_df)

    monkeypatch.setattr(jaccard_join, "_first_regions", spy_first_regions)
    assert rows(find_jaccard_components(documents(spark, records))) == list(
        brute_force_clusters(records, 5, 0.8)
    )
    assert set_counts == [4]


@pytest.mark.parametrize("values", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, values):
    assert rows(find_jaccard_components(documents(spark, values))) == list(
        brute_force_clusters(values, 5, 0.8)
    )
