"""Text scoring with a corpus-wide Kneser-Ney n-gram model, evaluated as a backoff automaton.

The model is never pruned or collected on a single node. Counts are aggregated in shards, one order
at a time from highest to lowest. Each block of documents then receives the statistics for its own
n-grams, builds the part of the automaton reachable from its texts, and traverses it.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.llm.blocks import Blocks, BlockSizes, sum_over_distinct_keys
from cartweave.llm.columns import select_id_and_text
from cartweave.llm.exchange import ShardRequest
from cartweave.llm.kernels.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segmented_sum,
)
from cartweave.llm.kernels.automaton import ROOT_STATE, Arcs, BackoffAutomaton
from cartweave.llm.kernels.words import split_words
from cartweave.sources.scratch import temporary_copies

_SCORES_SCHEMA = (
    "doc_id long, in_training boolean, n_tokens long, n_known long, train_tokens long,"
    " unigram_score double, score double"
)
# Hashes of the start and end markers. They sort first, so they also serve as the markers' ids.
_START, _END = 0, 1
# Column indices of the n-gram statistics. _COUNT is the raw frequency at the highest order, and the
# continuation count (distinct preceding tokens) otherwise. _TOTAL and _FOLLOWERS are the summed
# counts and the number of the n-grams that extend it as a history. Unigrams also have _FREQUENCY.
_COUNT, _TOTAL, _FOLLOWERS, _FREQUENCY = range(4)


class _OrderStats(NamedTuple):
    """Corpus-wide statistics for one n-gram order."""

    discount: float
    types: int
    total: int
    tokens: int


class _BlockNgrams(NamedTuple):
    """A block's distinct n-grams.

    ``at`` maps each position to the n-gram ending there, and ``place`` maps each n-gram to one of
    its end positions.
    """

    hashes: np.ndarray
    at: np.ndarray
    place: np.ndarray


def score_with_ngram_model(
    docs: DataFrame,
    training: Column | bool = True,
    order: int = 3,
    sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Train an n-gram model on the rows where ``training`` is true, and score every row.

    A text is tokenized into its words, with A-Z lowercased, plus one end marker. The result has
    ``doc_id``, ``in_training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``score`` (the text's log10 probability) and ``unigram_score`` (a baseline
    from a unigram model with add-one smoothing). Out-of-vocabulary words share one probability.

    A null or empty text consists of only the end marker, and long texts are not truncated. A null
    ``training`` is treated as false. Rows with null or duplicate ids are still counted and
    returned. With no training rows, all scores are 0. Other columns are ignored, and empty input
    produces empty output.
    """
    if order < 2:
        raise ValueError("the order of a backoff model is at least 2")
    in_training = F.coalesce(F.lit(training), F.lit(False)).alias("in_training")
    with temporary_copies(docs.sparkSession) as materialize:
        blocks = Blocks.of(select_id_and_text(docs, in_training), sizes)
        count_dfs: list[DataFrame] = []
        for length in range(order, 0, -1):
            build_request, key_bytes = partial(_count_ngrams, length), (
                8 if length == 1 else 6
            )
            count_dfs.insert(
                0, blocks.combine(build_request, count_dfs[:1], key_bytes=key_bytes)
            )
        orders = [
            _compute_order_stats(count_df, length)
            for length, count_df in enumerate(count_dfs, 1)
        ]
        return materialize(
            blocks.map(partial(_score, orders), _SCORES_SCHEMA, count_dfs)
        )


def _compute_order_stats(count_df: DataFrame, length: int) -> _OrderStats:
    sums = sum_over_distinct_keys(
        count_df,
        once=lambda stats: stats[:, _COUNT] == 1,
        twice=lambda stats: stats[:, _COUNT] == 2,
        types=lambda stats: stats[:, _COUNT] > 0,
        total=lambda stats: stats[:, _COUNT],
        tokens=lambda stats: stats[:, _FREQUENCY if length == 1 else _COUNT],
    )
    # Ney's leave-one-out discount. Adding 1 to both counts keeps it strictly between 0 and 1.
    n1 = sums.pop("once") + 1
    n2 = sums.pop("twice") + 1
    return _OrderStats(n1 / (n1 + 2 * n2), **sums)


def _build_token_stream(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes, with a start marker before each text, and per-text token counts."""
    words = split_words(pc.ascii_lower(rows["text"]))
    offsets = lengths_to_offsets(words.counts + 2)
    stream = np.full(offsets[-1], _END, np.uint64)
    stream[offsets[:-1]] = _START
    stream[concat_ranges(offsets[:-1] + 1, words.counts)] = words.hashes()
    return stream, words.counts + 1


def _extract_ngrams(stream: np.ndarray, length: int) -> _BlockNgrams:
    """Extract distinct n-grams, left-padded with start markers. N-gram 0 is all start markers."""
    hashes = stream
    for _ in range(length - 1):
        hashes = mix64(mix64(np.roll(hashes, 1) + 1) + stream)
        hashes[stream == _START] = _START
    distinct_hashes, ngram_ids = np.unique(hashes, return_inverse=True)
    positions = np.empty(len(distinct_hashes), np.int64)
    positions[ngram_ids] = np.arange(len(ngram_ids))
    return _BlockNgrams(distinct_hashes, ngram_ids, positions)


def _count_ngrams(
    length: int, rows: pa.RecordBatch, longer: np.ndarray | None = None
) -> ShardRequest:
    """Compute a block's partial counts for one order, given the next order's in ``longer``."""
    stream, n_tokens = _build_token_stream(rows)
    ngrams = _extract_ngrams(stream, length)
    count_by_ngram = partial(np.bincount, minlength=len(ngrams.hashes))
    in_training = rows["in_training"].to_numpy(zero_copy_only=False)
    frequency = count_by_ngram(
        ngrams.at[np.repeat(in_training, n_tokens + 1) & (stream != _START)]
    )
    if longer is None:
        return ShardRequest(ngrams.hashes, [frequency])
    # Exactly one block owns each longer n-gram, so distinct-neighbor counts can be summed safely.
    is_owned = (longer[:, -1] == 1) & (longer[:, _COUNT] > 0)
    positions = _extract_ngrams(stream, length + 1).place[is_owned]
    history = ngrams.at[positions - 1]
    suffix = ngrams.at[positions]
    total = count_by_ngram(history, longer[is_owned, _COUNT]).astype(np.int64)
    columns = [count_by_ngram(suffix), total, count_by_ngram(history)]
    return ShardRequest(
        ngrams.hashes, [*columns, frequency] if length == 1 else columns
    )


def _build_backoff_automaton(
    orders: list[_OrderStats],
    ngrams: list[_BlockNgrams],
    statistics: tuple[np.ndarray, ...],
) -> BackoffAutomaton:
    """Build an automaton with a state per history and an interpolated arc per observed n-gram."""
    max_history = len(orders) - 1
    labels = ngrams[0].at
    # States for n-grams of length k start at state_offsets[k]. The empty history is the root.
    state_offsets = lengths_to_offsets(
        [1, *(len(lower_order.hashes) for lower_order in ngrams[:-1])]
    )

    discount, types, total, _ = orders[0]
    oov_probability = (discount * types / total if total else 1) / (types + 1)
    probability = (
        np.maximum(statistics[0][:, _COUNT] - discount, 0) / max(total, 1)
        + oov_probability
    )
    tokens = np.arange(len(probability))
    roots = np.full_like(tokens, ROOT_STATE)
    arcs = [Arcs(roots, tokens, np.log10(probability), state_offsets[1] + tokens)]
    failure = [[ROOT_STATE], roots]
    failure_weight = [[0.0]]

    for k in range(1, max_history + 1):
        count = statistics[k][:, _COUNT]
        total = statistics[k - 1][:, _TOTAL]
        discount_mass = orders[k].discount * statistics[k - 1][:, _FOLLOWERS]
        backoff = np.divide(
            discount_mass, total, out=np.ones(len(total)), where=total > 0
        )
        suffix = ngrams[k - 1].at[ngrams[k].place]
        observed = np.flatnonzero(count)
        positions = ngrams[k].place[observed]
        history = ngrams[k - 1].at[positions - 1]
        discounted = (count[observed] - orders[k].discount) / np.maximum(
            total[history], count[observed]
        )
        interpolated = discounted + backoff[history] * probability[suffix[observed]]
        target = (
            state_offsets[k + 1] + observed
            if k < max_history
            else state_offsets[k] + suffix[observed]
        )
        arcs.append(
            Arcs(
                state_offsets[k] + history,
                labels[positions],
                np.log10(interpolated),
                target,
            )
        )
        failure_weight.append(np.log10(backoff))
        if k < max_history:
            failure.append(state_offsets[k] + suffix)
            probability = np.bincount(observed, interpolated, len(count))

    all_arcs = Arcs(*map(np.concatenate, zip(*arcs)))
    all_arcs.target[all_arcs.label == _END] = state_offsets[max_history] + _START
    return BackoffAutomaton(
        all_arcs, *map(np.concatenate, (failure, failure_weight)), max_history
    )


def _score(
    orders: list[_OrderStats], rows: pa.RecordBatch, *statistics: np.ndarray
) -> pa.Table:
    stream, n_tokens = _build_token_stream(rows)
    ngrams = [_extract_ngrams(stream, length) for length in range(1, len(orders) + 1)]
    labels = ngrams[0].at[stream != _START]
    offsets = lengths_to_offsets(n_tokens)
    log_probs = _build_backoff_automaton(orders, ngrams, statistics).traverse(
        labels, boundary=_END
    )
    frequency = statistics[0][:, _FREQUENCY]
    unigram_stats = orders[0]
    unigram_log_probs = np.log10(
        (frequency + 1) / (unigram_stats.tokens + unigram_stats.types + 1)
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "in_training": rows["in_training"],
            "n_tokens": n_tokens,
            "n_known": segmented_sum(np.sign(frequency)[labels], offsets),
            "train_tokens": np.full(len(rows), unigram_stats.tokens),
            "unigram_score": segmented_sum(unigram_log_probs[labels], offsets),
            "score": segmented_sum(log_probs, offsets),
        }
    )
