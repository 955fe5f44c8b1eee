"""Tests that sequence packing preserves each document's tokens exactly."""

import math
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartweave.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support.results import column, sort_rows, rows

PIECES_SCHEMA = "doc_id long, piece int, length long"


def tokenizer_path(name="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_round_trip(spark, name):
    edge_case_texts = ["a " * 63, "a " * 64, "it's <|endoftext|>'s ΟΔΟΣ é ́e\x85x"]
    values = [
        *enumerate([*edge_case_texts, *(random_text(n, n % 25) for n in range(100))]),
        *edge_case_rows(),
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    expected = []
    for doc_id, text in values:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 64):
            expected.append(
                (doc_id, start // 64, start, ids[start : start + 64].tobytes())
            )

    pieces_df = tokenize_into_pieces(
        documents(spark, values), tokenizer_path(name), 1, capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64)
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    unpacked = [
        (
            *row[:3],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    ]
    assert sort_rows(unpacked) == sort_rows(expected)
    sizes = [len(ids) // 4 for ids in sequences.values()]
    assert max(sizes) == 64 and len(sizes) <= math.ceil(sum(sizes) / 64) + 2


def test_sharded_packing_is_near_optimal_and_independent_of_partitioning(spark):
    lengths = (
        np.random.default_rng(0).exponential(25, 3000).clip(1, 100).astype(int).tolist()
    )
    pieces_df = documents(
        spark, [(n, 0, length) for n, length in enumerate(lengths)], PIECES_SCHEMA
    )
    packed_df = pack_pieces(pieces_df, 100, shard_pieces=800)
    assert len(set(column(packed_df, "sequence_id"))) <= sum(lengths) / 100 + 4
    assert rows(packed_df) == rows(
        pack_pieces(pieces_df.repartition(5), 100, shard_pieces=800)
    )
    assert set(rows(packed_df, "row", "shard")) == {("extra", "extra")}


def test_duplicate_rows_do_not_skew_shards(spark):
    packed_df = pack_pieces(
        documents(spark, [(7, 0, 10)] * 2000, PIECES_SCHEMA), 100, shard_pieces=300
    )
    assert (
        max(
            Counter(
                sequence_id >> 32 for sequence_id in column(packed_df, "sequence_id")
            ).values()
        )
        < 400
    )


def test_empty_input_returns_no_rows(spark):
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, []), tokenizer_path(), 1)
    )
    assert rows(assemble_sequences(packed_df)) == []
