"""Pack tokenized documents into training sequences with minimal splitting and padding.

Only documents longer than one sequence are split. The pieces are hash-partitioned into shards large
enough to cover the full range of lengths, and each shard is bin-packed with best-fit decreasing.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.llm.columns import select_id_and_text, text_or_empty
from cartweave.llm.kernels.arrays import (
    to_binary_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from cartweave.llm.kernels.best_fit import best_fit_decreasing
from cartweave.llm.kernels.tokens import TokenEncoder
from cartweave.llm.kernels.words import SLICE_BYTES, iter_text_slices
from cartweave.operators.relational.ordering import has_skewed_group
from cartweave.sources.scratch import materialize

SEQUENCE_TOKENS = 4096

_PIECE_KEYS = ["doc_id", "piece"]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_token_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text in full, append ``eos_token_id`` and split every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). The tokenizer JSON file is read
    on the driver and shipped to executors in the task closure.

    Null or empty text produces only the EOS token. Every row is tokenized, including those with
    null or duplicate ids. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in batches:
            encoder = encoder or TokenEncoder(tokenizer_json)
            for row_slice in iter_text_slices(batch["text"], 2 * SLICE_BYTES):
                token_ids, token_counts = encoder.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(
                    token_ids, np.cumsum(token_counts), eos_token_id
                ).astype("<u4", copy=False)
                yield _split_into_pieces(
                    batch["doc_id"][row_slice], ids_with_eos, token_counts + 1, capacity
                )

    texts = select_id_and_text(docs).withColumn("text", text_or_empty())
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each (``doc_id``, ``piece``, ``length``) row.

    Sequences are filled contiguously from offset 0. Pieces of equal length are placed in id order,
    so the result is independent of input partitioning. Duplicate rows are packed once per
    occurrence. Other columns are preserved but not sent to the packing tasks. Existing
    ``sequence_id`` and ``offset`` columns are overwritten.
    """
    pieces_with_row_id = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("given")
    )
    materialized_pieces = materialize(pieces_with_row_id)
    piece_lengths = materialized_pieces.select(
        "row", *(f"given.{name}" for name in [*_PIECE_KEYS, "length"])
    )
    # Salt skewed keys with the row id. It depends on physical layout, but nothing else
    # distinguishes rows that share a key.
    shard_keys = (
        [*_PIECE_KEYS, "row"]
        if has_skewed_group(piece_lengths, _PIECE_KEYS, shard_pieces)
        else _PIECE_KEYS
    )
    shard_id = F.pmod(
        F.xxhash64(*shard_keys), F.lit(piece_lengths.count() // shard_pieces + 1)
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in [*_PIECE_KEYS, "row"]])
        bins, offsets = best_fit_decreasing(shard["length"].to_numpy(), capacity)
        sequence_ids = shard["shard"].to_numpy() << 32 | bins
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    shards = piece_lengths.withColumn("shard", shard_id).groupBy("shard")
    assignments = shards.applyInArrow(
        pack_shard, "row long, sequence_id long, offset long"
    )
    return materialized_pieces.join(assignments, "row").select(
        "given.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        concatenated_ids.alias("ids"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    pieces_per_doc = -(-token_counts // capacity)
    doc_indices = owners(pieces_per_doc)
    piece_indices = concat_ranges(0, pieces_per_doc)
    lengths = np.minimum(token_counts[doc_indices] - piece_indices * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
        }
    )
