"""Substring deduplication: remove long passages that also occur in an earlier document.

Each document is split into non-overlapping anchors of half a window, so every repeated window
contains a full anchor of its source document. The anchors are probed with a rolling hash at every
position in the corpus. Matches are extended only around the hits, in both documents: word by word
to the left and right, for as long as full windows are equal. Extensions are compared by hash and
reduced to the earliest document, so even a passage in a million documents generates no pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartweave.llm.blocks import Blocks, BlockSizes
from cartweave.llm.columns import struct_without_text, select_id_and_text
from cartweave.llm.exchange import ShardRequest
from cartweave.llm.kernels.arrays import (
    to_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    find_run_starts,
)
from cartweave.llm.kernels.words import RollingHash, WordSpans, split_words

_RESULT_SCHEMA = (
    "text string, n_words long, n_removed long,"
    " repeats array<struct<start: long, length: long, source_id: long>>"
)
_MAX_DOC_ID = 2**63 - 1


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, sizes: BlockSizes = BlockSizes()
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Words are compared without normalisation, and always against the original input. Each row is
    returned with all its columns and the deduplicated ``text``. Each removed word's trailing
    whitespace is removed too; everything else is preserved. The columns ``n_words``, ``n_removed``
    and ``repeats`` are added, or replaced if present. ``repeats`` lists the maximal runs of
    repeated windows, with their ``start`` and ``length`` in words and a ``source_id``, the largest
    id among the first occurrences of the run's windows.

    Null, empty and short texts are unchanged, and long texts are searched in full. Repeats within
    a text or between rows with the same id are not removed. A null id sorts after all others.
    Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    rows = select_id_and_text(docs, struct_without_text().alias("others"))
    blocks = Blocks.of(rows, sizes)
    # Short keys are enough because a false positive only costs an extension that finds no match.
    hits = blocks.combine(partial(_build_probe_request, window), key_bytes=4)
    sources = blocks.combine(
        partial(_build_window_request, window), [hits], how=np.minimum
    )
    schema = StructType.fromDDL(_RESULT_SCHEMA).add(
        "others", rows.schema["others"].dataType
    )
    deduplicated = blocks.map(partial(_remove_repeats, window), schema, [hits, sources])
    added_cols = ["n_words", "n_removed", "repeats"]
    original_cols = (
        F.col("text") if name == "text" else F.col("others")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    )
    return deduplicated.select(*original_cols, *added_cols)


class _Probes:
    """Hashed anchor-length spans at every position of each text that is at least a window long."""

    def __init__(self, rows: pa.RecordBatch, window: int):
        self.window = window
        self.anchor = (window + 1) // 2
        self.ids = rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        self.words = split_words(rows["text"])
        self.symbols = self.words.hashes()
        self.rolling = RollingHash(self.symbols)
        word_counts = self.words.counts
        probe_counts = np.where(word_counts >= window, word_counts - self.anchor + 1, 0)
        self.text = owners(probe_counts)
        self.position = concat_ranges(0, probe_counts)
        hashes = self.rolling.of(
            self.words.bounds[self.text] + self.position, self.anchor
        )
        self.hashes, self.number = np.unique(hashes, return_inverse=True)

    def windows_around(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word and text index of each window whose first anchor may be a hit."""
        anchor_counts, occurrences, _ = hits.reshape(-1, 3).T
        is_hit = ((anchor_counts > 0) & (occurrences > 1))[self.number]
        text_idx = self.text[is_hit]
        position = self.position[is_hit]
        bounds = self.words.bounds
        min_start = np.maximum(position - self.anchor + 1, 0)
        max_start = np.minimum(position, self.words.counts[text_idx] - self.window)
        range_starts, range_stops = _trim_overlaps(
            bounds[text_idx] + min_start, bounds[text_idx] + max_start + 1
        )
        starts = concat_ranges(range_starts, range_stops - range_starts)
        return starts, np.searchsorted(bounds, starts, side="right") - 1


def _build_probe_request(window: int, rows: pa.RecordBatch) -> ShardRequest:
    """Build a request with each distinct span's anchor flag and occurrence count, capped at 2."""
    probes = _Probes(rows, window)
    count_per_hash = partial(np.bincount, minlength=len(probes.hashes))
    anchor_counts = count_per_hash(probes.number[probes.position % probes.anchor == 0])
    return ShardRequest(
        probes.hashes,
        [np.minimum(anchor_counts, 1), np.minimum(count_per_hash(probes.number), 2)],
    )


def _build_window_request(
    window: int, rows: pa.RecordBatch, hits: np.ndarray
) -> ShardRequest:
    """Build a request with each window around the hits and its minimum doc id in the block."""
    probes = _Probes(rows, window)
    starts, text_idx = probes.windows_around(hits)
    hashes, hash_idx = np.unique(probes.rolling.of(starts, window), return_inverse=True)
    min_doc_ids = np.full(len(hashes), _MAX_DOC_ID)
    keys = np.empty_like(hashes)
    np.minimum.at(min_doc_ids, hash_idx, probes.ids[text_idx])
    # A key that is independent of the shard hash gives fewer collisions than a single hash.
    keys[hash_idx] = RollingHash(mix64(probes.symbols)).of(starts, window)
    return ShardRequest(hashes, [min_doc_ids], keys)


def _remove_repeats(
    window: int, rows: pa.RecordBatch, hits: np.ndarray, sources: np.ndarray
) -> pa.Table:
    probes = _Probes(rows, window)
    words = probes.words
    starts, text_idx = probes.windows_around(hits)
    source_ids = sources[
        np.unique(probes.rolling.of(starts, window), return_inverse=True)[1], 0
    ]
    is_repeat = source_ids < probes.ids[text_idx]
    starts = starts[is_repeat]
    text_idx = text_idx[is_repeat]
    source_ids = source_ids[is_repeat]

    run_starts = find_run_starts(starts - np.arange(len(starts)), text_idx)
    repeats = {
        "start": starts[run_starts] - words.bounds[text_idx[run_starts]],
        "length": np.diff(run_starts, append=len(starts)) + window - 1,
        "source_id": np.maximum.reduceat(source_ids, run_starts),
    }
    repeat_offsets = lengths_to_offsets(
        np.bincount(text_idx[run_starts], minlength=len(rows))
    )
    range_starts, range_stops = _trim_overlaps(starts, starts + window)
    removed_idx = concat_ranges(range_starts, range_stops - range_starts)
    return pa.table(
        {
            "text": pc.if_else(
                rows["text"].is_valid(), _remove_words(words, removed_idx), None
            ),
            "n_words": words.counts,
            "n_removed": np.diff(np.searchsorted(removed_idx, words.bounds)),
            "repeats": to_list_array(
                pa.record_batch(repeats).to_struct_array(), repeat_offsets
            ),
            "others": rows["others"],
        }
    )


def _trim_overlaps(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Trim half-open ranges so that none overlap. Both starts and stops must be ascending."""
    return np.maximum(starts, np.append(0, stops)[:-1]), stops


def _remove_words(words: WordSpans, removed_idx: np.ndarray) -> pa.Array:
    """Return the texts with the given words and their trailing whitespace removed."""
    text_end = words.offsets[np.searchsorted(words.bounds, removed_idx, side="right")]
    stops = np.minimum(
        np.append(words.starts, len(words.data))[removed_idx + 1], text_end
    )
    lengths = stops - words.starts[removed_idx]
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(words.starts[removed_idx], lengths)] = False
    bytes_removed_before = lengths_to_offsets(lengths)[
        np.searchsorted(removed_idx, words.bounds)
    ]
    return to_binary_array(
        words.data[keep_mask], words.offsets - bytes_removed_before
    ).view(pa.string())
