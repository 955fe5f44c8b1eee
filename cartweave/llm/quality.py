"""A quality classifier: a linear support vector machine over Naive Bayes features (NBSVM).

Each text is represented as a set of word and word-shape n-grams. Each binary feature is scaled by
its log-count ratio between good and bad texts (Wang and Manning, 2012), and the hinge loss is
minimised by dual coordinate descent (Hsieh et al., 2008). The model is fitted on a bounded sample
and has a fixed size; scoring takes one pass over the corpus with no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartweave.llm.columns import (
    hash_uniform,
    apply_text_udf,
    select_id_and_text,
    text_or_empty,
)
from cartweave.llm.kernels.arrays import (
    distinct_pairs,
    to_list_array,
    mix64,
    owners,
    concat_ranges,
    segmented_sum,
)
from cartweave.llm.kernels.words import RollingHash, WordSpans, split_words
from cartweave.llm.labels import get_binary_labels
from cartweave.llm.sampling import hash_sample
from cartweave.sources.scratch import materialize, temporary_copies

_FEATURE_BITS = 20
_WORD_GRAMS, _SHAPE_GRAMS = (1, 2), (1, 2, 3, 4)
_MAX_EPOCHS = 50
# Training stops once every example's projected gradient is below this tolerance.
_TOLERANCE = 0.05
# Sigmoid slope, chosen so that a text on its class margin scores about 0.95 or 0.05.
_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM model with a log-count ``ratio`` and linear ``weight`` per hashed n-gram."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Score each full text from 0 to 1, where a score above 0.5 predicts good quality.

        A null or empty text has no features and is scored from the bias alone. The score depends
        only on the text, so identical texts get identical scores.
        """
        return apply_text_udf(self._score_texts, "double", text)

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        features, offsets = _extract_features(texts)
        scaled = self.ratio[features].astype(np.float64)
        norm = np.sqrt(segmented_sum(scaled**2, offsets))
        margin = segmented_sum(scaled * self.weight[features], offsets) / np.where(
            norm > 0, norm, 1
        )
        return pa.array((1 + np.tanh(_SLOPE * (margin + self.bias) / 2)) / 2)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    cost: float = 10.0,
    max_examples: int = 10_000,
    max_text_bytes: int = 32 * 1024 * 1024,
) -> QualityModel:
    """Fit the classifier on the documents that ``labels`` marks as 1 (good) or 0 (bad).

    Whole documents are sampled in id-hash order until ``max_examples`` or ``max_text_bytes`` is
    reached. ``cost`` is the SVM's C parameter, which trades hinge loss against regularisation.
    Null ids and labels are skipped, and conflicting labels resolve to 1. With no training
    examples, every text scores 0.5. Other columns are ignored.
    """
    texts = select_id_and_text(docs).withColumn("text", text_or_empty())
    matched_labels = get_binary_labels(labels, label_col).join(
        texts.select("doc_id").distinct(), "doc_id"
    )
    with temporary_copies(docs.sparkSession):
        sampled_labels = hash_sample(
            materialize(matched_labels), "doc_id", max_examples
        )
        sample = _limit_by_bytes(
            texts.join(F.broadcast(sampled_labels), "doc_id").distinct(), max_text_bytes
        )
        features_col = apply_text_udf(
            _extract_feature_lists, "array<int>", "text"
        ).alias("features")
        # Duplicate ids could push the sample over max_examples.
        capped_sample = sample.where(F.col("turn") <= max_examples)
        examples = capped_sample.select("turn", "label", features_col).toArrow()
    order = np.argsort(examples["turn"].to_numpy())
    features = [examples["features"][int(i)].values.to_numpy() for i in order]
    return _fit_linear_model(features, examples["label"].to_numpy()[order] == 1, cost)


def _limit_by_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Number rows in id-hash order as ``turn`` and keep those starting within ``max_bytes``."""
    join_keys = ["doc_id", "version"]
    materialized = materialize(sample.withColumn("version", F.xxhash64("text")))
    hash_order_window = Window.orderBy(hash_uniform("doc_id"), *join_keys)
    byte_offsets = materialized.select(
        *join_keys, F.octet_length("text").alias("bytes")
    ).select(
        *join_keys,
        F.row_number().over(hash_order_window).alias("turn"),
        (F.sum("bytes").over(hash_order_window) - F.col("bytes")).alias("bytes_before"),
    )
    return materialized.join(
        byte_offsets.where(F.col("bytes_before") < max_bytes), join_keys
    )


def _compute_word_shapes(words: WordSpans, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first and last character classes and whether it repeats the prior word."""
    char_class = np.arange(256, dtype=np.uint64)
    char_class[128:] = ord("a")
    for characters in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        char_class[list(characters.encode())] = ord(characters[0])
    is_repeat = hashes == np.roll(hashes, 1)
    is_repeat[words.bounds[:-1][words.counts > 0]] = False
    return mix64(
        char_class[words.data[words.starts]] << 9
        | char_class[words.data[words.ends - 1]] << 1
        | is_repeat
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as a flat array, plus per-text offsets."""
    words = split_words(texts)
    hashes = words.hashes()
    text_feature_pairs = []
    for symbols, lengths in (
        (hashes, _WORD_GRAMS),
        (_compute_word_shapes(words, hashes), _SHAPE_GRAMS),
    ):
        rolling_hash = RollingHash(symbols)
        for length in lengths:
            ngram_counts = np.maximum(words.counts - length + 1, 0)
            ngram_hashes = rolling_hash.of(
                concat_ranges(words.bounds[:-1], ngram_counts), length
            )
            text_feature_pairs.append(
                (
                    owners(ngram_counts),
                    (ngram_hashes >> 64 - _FEATURE_BITS).view(np.int64),
                )
            )
    text_idx, features = distinct_pairs(*map(np.concatenate, zip(*text_feature_pairs)))
    return features, np.searchsorted(text_idx, np.arange(len(texts) + 1))


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features, offsets = _extract_features(texts)
    return to_list_array(features.astype(np.int32), offsets)


def _log_count_ratio(features: list[np.ndarray], is_good: np.ndarray) -> np.ndarray:
    """Compute log-count ratios, smoothed by class size so that an unseen n-gram has ratio 0."""
    counts = np.zeros((2, 2**_FEATURE_BITS))
    for feature_indices, label in zip(features, is_good):
        counts[int(label), feature_indices] += 1
    class_sizes = np.bincount(is_good, minlength=2)[:, None] + 1
    log_bad, log_good = np.log(counts / class_sizes + 1 / class_sizes.min())
    return log_good - log_bad


def _fit_linear_model(
    features: list[np.ndarray], is_good: np.ndarray, cost: float
) -> QualityModel:
    """Fit the SVM on L2-normalised examples, learning the bias as a constant feature."""
    ratio = _log_count_ratio(features, is_good)
    weight, bias = np.zeros_like(ratio), 0.0
    sign = np.where(is_good, 1.0, -1.0)
    dual = np.zeros(len(features))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(features)):
            scaled = ratio[features[i]]
            scaled /= np.sqrt(scaled @ scaled) or 1
            gradient = sign[i] * (weight[features[i]] @ scaled + bias) - 1
            step = (
                min(max(dual[i] - gradient / (scaled @ scaled + 1), 0), cost) - dual[i]
            )
            if step:
                dual[i] += step
                weight[features[i]] += step * sign[i] * scaled
                bias += step * sign[i]
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return QualityModel(
        ratio.astype(np.float32), weight.astype(np.float32), float(bias)
    )
