"""Positional posting lists for an index segment, which covers a few megabytes of whole documents.

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Documents
are identified by their slot in the segment, and positions are numbered across the whole segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartweave.llm.kernels.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    distinct_pairs,
    decode_varints,
    lengths_to_offsets,
    owners,
    concat_ranges,
    find_run_starts,
    encode_varints,
)

# Maps each byte to its normalized form, or to 0 if it is a term separator.
_TERM_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_CANDIDATE_BATCH_SIZE = 500_000


class Segment(NamedTuple):
    """A decoded subset of a segment's posting lists.

    Term ``i`` occurs at ``positions[offsets[i]:offsets[i + 1]]``, and the document in slot ``j``
    covers the positions from ``bounds[j]`` up to, but not including, ``bounds[j + 1]``.
    """

    doc_ids: pa.Array
    bounds: np.ndarray
    lists: pa.Table
    offsets: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Segment:
        """Decode index rows: one header row of document metadata, plus any posting list rows."""
        (header_index,) = np.flatnonzero(rows["term"].is_null())
        postings = rows.filter(rows["term"].is_valid())
        counts = postings["occurrences"].to_numpy()
        offsets = lengths_to_offsets(counts)
        prefix_sums = lengths_to_offsets(
            decode_varints(get_bytes_and_offsets(postings["positions"])[0])
        )
        positions = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], counts)
        bounds = lengths_to_offsets(rows["lengths"][header_index].values.to_numpy())
        return cls(
            rows["doc_ids"][header_index].values, bounds, postings, offsets, positions
        )

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return document slots and term frequencies grouped by term, and each term's offsets."""
        term = owners(np.diff(self.offsets))
        slot = owners(np.diff(self.bounds))[self.positions]
        run_starts = find_run_starts(term, slot)
        offsets = np.searchsorted(run_starts, self.offsets)
        return slot[run_starts], np.diff(run_starts, append=len(slot)), offsets


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts and return the flattened terms and the term count of each text."""
    data, offsets = get_bytes_and_offsets(texts)
    normalized = np.frombuffer(data.tobytes().translate(_TERM_BYTE_TABLE), np.uint8)
    is_term_byte = normalized != 0
    continues_term = np.append(is_term_byte, False)
    continues_term[offsets] = False
    is_term_end = is_term_byte & ~continues_term[1:]
    term_offsets = np.append(0, np.flatnonzero(is_term_end[is_term_byte]) + 1)
    lengths = np.diff(np.searchsorted(np.flatnonzero(is_term_end), offsets))
    return (
        to_binary_array(normalized[is_term_byte], term_offsets).view(pa.string()),
        lengths,
    )


def build_postings(terms: pa.Array, lengths: np.ndarray) -> dict[str, object]:
    """Build each term's document count, occurrence count and delta-encoded varint positions."""
    encoded = terms.dictionary_encode()
    posting_keys = np.sort(
        encoded.indices.to_numpy().astype(np.int64) << 32 | np.arange(len(terms))
    )
    term = posting_keys >> 32
    positions = posting_keys & 0xFFFFFFFF
    offsets = np.append(find_run_starts(term), len(term))
    deltas = np.diff(positions, prepend=0)
    deltas[offsets[:-1]] = positions[offsets[:-1]]
    data, byte_offsets = encode_varints(deltas)
    doc_run_starts = find_run_starts(term, owners(lengths)[positions])
    return {
        "term": encoded.dictionary,
        "documents": np.diff(np.searchsorted(doc_run_starts, offsets)),
        "occurrences": np.diff(offsets),
        "positions": to_binary_array(data, byte_offsets[offsets]),
    }


def find_phrases(
    segment: Segment, phrases: pa.ChunkedArray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (phrase index, start, stop) for matches that lie within one document.

    A match starts at the phrase's first term and greedily takes the next occurrence of each
    subsequent term. It may skip up to ``slop`` other terms in total.
    """
    # Terms missing from the segment map to an empty posting list appended at the end.
    counts = np.append(np.diff(segment.offsets), 0)
    vocabulary = segment.lists["term"].combine_chunks()
    term_ids = pc.index_in(pc.list_flatten(phrases), vocabulary).fill_null(
        len(vocabulary)
    )
    term_ids = term_ids.to_numpy().astype(np.int64)
    posting_keys = np.append(owners(counts) << 32 | segment.positions, 2**62)
    phrase_lengths = pc.list_value_length(phrases).to_numpy()
    for length in np.unique(phrase_lengths):
        phrase_ids = np.flatnonzero(phrase_lengths == length)
        terms = term_ids[
            lengths_to_offsets(phrase_lengths)[phrase_ids, None] + np.arange(length)
        ]
        candidate_offsets = lengths_to_offsets(counts[terms].min(axis=1) * (slop + 1))[
            :-1
        ]
        for batch in np.split(
            np.arange(len(phrase_ids)),
            find_run_starts(candidate_offsets // _CANDIDATE_BATCH_SIZE)[1:],
        ):
            candidates = _intersect_postings(
                segment, posting_keys, counts, terms[batch], slop
            )
            phrase, start, stop = _verify_term_order(
                posting_keys, terms[batch], slop, *candidates
            )
            within_doc = (
                stop
                <= segment.bounds[np.searchsorted(segment.bounds, start, side="right")]
            )
            yield phrase_ids[batch[phrase[within_doc]]], start[within_doc], stop[
                within_doc
            ]


def _intersect_postings(
    segment: Segment,
    posting_keys: np.ndarray,
    counts: np.ndarray,
    terms: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find candidate starts by intersecting offset-shifted posting lists, rarest term first."""
    by_rarity = np.argsort(counts[terms], axis=1)
    rarest = terms[np.arange(len(terms)), by_rarity[:, 0]]
    phrase = owners(counts[rarest])
    rarest_positions = segment.positions[
        concat_ranges(segment.offsets[rarest], counts[rarest])
    ]
    starts = (rarest_positions - by_rarity[phrase, 0])[:, None] - np.arange(slop + 1)
    phrase, start = distinct_pairs(
        np.repeat(phrase, slop + 1), np.maximum(starts, 0).ravel()
    )
    for offsets in by_rarity.T[1:]:
        expected = start + offsets[phrase]
        within_slop = (
            _next(posting_keys, terms[phrase, offsets[phrase]], expected)
            <= expected + slop
        )
        phrase = phrase[within_slop]
        start = start[within_slop]
    return phrase, start


def _verify_term_order(
    posting_keys: np.ndarray,
    terms: np.ndarray,
    slop: int,
    phrase: np.ndarray,
    start: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidates whose terms occur in phrase order, with their stop positions."""
    stop = start
    for offset, term in enumerate(terms.T):
        next_position = _next(posting_keys, term[phrase], stop)
        within_slop = next_position <= start + (offset + slop if offset else 0)
        phrase = phrase[within_slop]
        start = start[within_slop]
        stop = next_position[within_slop] + 1
    return phrase, start, stop


def _next(
    posting_keys: np.ndarray, term: np.ndarray, position: np.ndarray
) -> np.ndarray:
    """Return each term's first occurrence at or after ``position``, or a value past the end."""
    return posting_keys[np.searchsorted(posting_keys, term << 32 | position)] - (
        term << 32
    )
