"""Compact profiles of document shingle sets for prefix-filtered similarity joins."""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.llm.blocks import Blocks, BlockSizes
from cartweave.llm.columns import select_id_and_text
from cartweave.llm.exchange import ShardRequest
from cartweave.llm.kernels.arrays import (
    to_binary_array,
    distinct_pairs,
    to_list_array,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    segmented_sum,
)
from cartweave.llm.kernels.words import RollingHash, split_words
from cartweave.sources.scratch import temporary_copies

# Equal-sized sets that differ only in shingles found in no other set are interchangeable. They
# share a key made of the set size and a 128-bit hash of their remaining shingles.
SET_KEY_COLUMNS = ["n_shingles", "set_high", "set_low"]

_PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, set_high long, set_low long, may_link boolean,"
    " rarest array<long>, n_shared long, shared binary"
)


def build_shingle_profiles(
    docs: DataFrame, shingle_words: int, least: Fraction, sizes: BlockSizes
) -> DataFrame:
    """Materialize a profile per document with a unique ``row`` id and its set's size and key.

    This uses prefix filtering: with shingles sorted by corpus frequency, two sets with similarity
    of ``least`` or more must overlap in their first ``n - ceil(least * n) + 1`` shingles.
    ``rarest`` lists the prefix shingles that also occur in another document, and ``may_link`` is
    true if there are any. Only then does ``shared`` hold the 64-bit hashes of the set's
    ``n_shared`` shingles that occur in other documents.
    """
    with temporary_copies(docs.sparkSession) as persist:
        blocks = Blocks.of(select_id_and_text(docs), sizes)
        # Key collisions only inflate a shingle's frequency consistently, so no matches are lost.
        frequencies = blocks.combine(
            partial(_count_shingles, shingle_words), key_bytes=4
        )
        profiles = blocks.map(
            partial(_profile_block, shingle_words, least),
            _PROFILE_SCHEMA,
            [frequencies],
        )
        return persist(profiles.withColumn("row", F.monotonically_increasing_id()))


def _extract_shingles(
    rows: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, ...]:
    """Return the block's distinct shingle hashes and distinct (text, shingle) index pairs."""
    words = split_words(pc.ascii_lower(rows["text"]))
    shingle_lengths = np.clip(words.counts, 1, shingle_words)
    shingle_counts = words.counts - shingle_lengths + 1
    text_idx = owners(shingle_counts)
    hashes = RollingHash(words.hashes()).of(
        concat_ranges(words.bounds[:-1], shingle_counts), shingle_lengths[text_idx]
    )
    distinct_hashes, shingle_idx = np.unique(hashes, return_inverse=True)
    return distinct_hashes, *distinct_pairs(text_idx, shingle_idx)


def _count_shingles(shingle_words: int, rows: pa.RecordBatch) -> ShardRequest:
    hashes, _, shingle_idx = _extract_shingles(rows, shingle_words)
    return ShardRequest(hashes, [np.bincount(shingle_idx, minlength=len(hashes))])


def _profile_block(
    shingle_words: int, least: Fraction, rows: pa.RecordBatch, frequencies: np.ndarray
) -> pa.Table:
    distinct_hashes, text_idx, shingle_idx = _extract_shingles(rows, shingle_words)
    hashes = distinct_hashes[shingle_idx]
    doc_freq = frequencies[shingle_idx, 0]
    set_sizes = np.bincount(text_idx, minlength=len(rows))
    n_singletons = np.bincount(text_idx[doc_freq == 1], minlength=len(rows))
    min_overlap = -(-set_sizes * least.numerator // least.denominator)
    prefix_lengths = np.clip(set_sizes - min_overlap + 1 - n_singletons, 0, set_sizes)
    is_candidate = prefix_lengths > 0

    shared = np.flatnonzero(is_candidate[text_idx] & (doc_freq > 1))
    shared = hashes[shared[np.lexsort((doc_freq[shared], text_idx[shared]))]]
    offsets = lengths_to_offsets((set_sizes - n_singletons) * is_candidate)
    prefix_hashes = shared[concat_ranges(offsets[:-1], prefix_lengths)].view(np.int64)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_shingles": set_sizes,
            "set_high": segmented_sum(shared, offsets).view(np.int64),
            "set_low": segmented_sum(mix64(shared), offsets).view(np.int64),
            "may_link": is_candidate,
            "rarest": to_list_array(prefix_hashes, lengths_to_offsets(prefix_lengths)),
            "n_shared": set_sizes - n_singletons,
            "shared": to_binary_array(shared, offsets),
        }
    )
