"""Test corpus-wide counts against a local Counter, with single-hop and multi-hop shuffles."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartweave.llm.blocks import Blocks, BlockSizes
from cartweave.llm.exchange import Exchange, ShardRequest, plan_shard_route
from cartweave.llm.jaccard_join import find_jaccard_components
from cartweave.llm.kernels.arrays import mix64
from cartweave.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
)
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.support.results import column, sort_rows, rows


@given(st.integers(1, 10**8), st.integers(2, 20_000))
def test_route_covers_all_shards_in_fewest_hops_within_fan_out(n_shards, fan_out):
    route = plan_shard_route(n_shards, fan_out)
    assert route[0] <= fan_out and route[-1] >= n_shards
    assert all(
        next_width == width * route[0] for width, next_width in zip(route, route[1:])
    )
    assert len(route) == 1 or fan_out ** (len(route) - 1) < n_shards


def count_block_numbers(blocks):
    """Return each block's distinct numbers with their global count and a first-sender flag."""

    def count_locally(block):
        numbers = np.array(" ".join(block["text"].to_pylist()).split(), np.uint64)
        hashes, first_indices, counts = np.unique(
            mix64(numbers), return_index=True, return_counts=True
        )
        return numbers[first_indices].astype(np.int64), ShardRequest(hashes, [counts])

    def build_result(block, responses):
        columns = [count_locally(block)[0], *responses.reshape(-1, 2).T]
        return pa.table(columns, ["number", "count", "is_first"])

    counts = blocks.combine(lambda block: count_locally(block)[1])
    return rows(
        blocks.map(build_result, "number long, count long, is_first long", [counts])
    )


@pytest.mark.parametrize(("n_texts", "hops"), [(4, 1), (24, 2), (120, 3)])
def test_rows_per_sender_and_shard_stay_bounded_as_corpus_grows(
    spark, monkeypatch, n_texts, hops
):
    # Add a hot key that accounts for a third of all words.
    texts = [random_text(n, 60, stem="") + " 7" * 30 for n in range(n_texts)] + [
        " " * 300
    ]
    max_rows_per_hop = []
    original_answer = Exchange.answer

    def spy_answer(exchange, requests_df):
        count_dfs = (requests_df.groupBy(key).count() for key in ("block", "shard"))
        max_rows_per_hop.append(
            [max(column(count_df, "count")) for count_df in count_dfs]
        )
        return original_answer(exchange, requests_df)

    monkeypatch.setattr(Exchange, "answer", spy_answer)
    actual = count_block_numbers(
        Blocks.of(documents(spark, enumerate(texts)), BlockSizes(100, 90, 5))
    )
    expected = Counter(int(word) for text in texts for word in text.split())
    assert {(number, count) for number, count, _ in actual} == set(expected.items())
    assert [number for number, _, is_first in actual if is_first] == sorted(expected)
    sent, received = zip(*max_rows_per_hop)
    assert len(sent) == hops and max(sent) <= 5 and received[-1] <= 5


def test_multi_hop_shuffle_preserves_distinct_keys_and_minimum_values(spark):
    records = [
        (n, f"{random_text(n, 30)} {random_text(1000 + n % 4, 70)}") for n in range(40)
    ] + edge_case_rows()
    docs_df = documents(spark, records).select("doc_id", "text")
    multi_hop_df = remove_repeated_passages(
        docs_df, sizes=BlockSizes(1000, 3000, fan_out=4)
    )
    assert rows(multi_hop_df) == rows(remove_repeated_passages(docs_df))
    assert multi_hop_df.where("n_removed >= 70").count() == 36


def test_multi_hop_shuffle_preserves_similarity_join_edges(spark):
    records = [
        (n, replace_random_words(random_text(n % 6, 120), n, n % 4)) for n in range(60)
    ] + edge_case_rows()
    result_df = find_jaccard_components(
        documents(spark, records), blocks=BlockSizes(2000, 3000, fan_out=4)
    )
    assert rows(result_df) == sort_rows(brute_force_clusters(records, 5, 0.8))
