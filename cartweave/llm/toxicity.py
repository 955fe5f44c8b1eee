"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text.

A lexicon can be written by hand or learned from labelled documents, in any language. Scoring is one
pass over the corpus without a shuffle.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.llm.columns import apply_text_udf, select_id_and_text, text_or_empty
from cartweave.llm.kernels.folding import TextNormalizer
from cartweave.llm.kernels.words import SLICE_BYTES, iter_text_slices
from cartweave.llm.labels import get_binary_labels
from cartweave.operators.relational.joins import broadcast_if_small, skew_join
from cartweave.operators.relational.ordering import top_k_per_group
from cartweave.sources.scratch import materialize, temporary_copies

# Harmless English phrases containing a word that is an insult in other contexts.
COMMON_EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage can",
    "garbage collection",
    "idiot proof",
    "pathetic fallacy",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)

_ASSESSMENT_DDL = (
    "struct<score: double, density: double, n_matches: long, terms: array<string>>"
)
_ASSESSMENT_ARROW_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "density": pa.float64(),
        "n_matches": pa.int64(),
        "terms": pa.list_(pa.string()),
    }
)
# Smoothing added to the word count, so that one match does not dominate a very short text's score.
_PRIOR_WORDS = 50
_MIN_STEM, _MAX_STEM = 4, 8
# Number of top-weighted terms that each toxic document votes for.
_VOTES_PER_EXAMPLE = 3
_BINS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Lexicon:
    """A weighted term list. A term is a word, a phrase, or a stem ending in ``*``.

    The wildcard matches one or more letters. Matches inside one of the ``exceptions`` are ignored.
    A text whose match density (weight per word) equals ``threshold`` scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = COMMON_EXCEPTIONS
    threshold: float = 0.002

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of ``score`` (0 to 1), ``density``, ``n_matches`` and ``terms``.

        ``terms`` is sorted by descending weight. The whole text is searched. If several terms start
        at the same word, only the highest-weighted one counts, with ties going to the alphabetically
        last. A null or empty text scores 0. Only the text column is read.
        """
        return apply_text_udf(_make_assessor(self), _ASSESSMENT_DDL, text)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    exceptions: Sequence[str] = COMMON_EXCEPTIONS,
    min_documents: int = 3,
    min_precision: float = 0.6,
) -> Lexicon:
    """Learn terms, weights and the threshold from all documents that ``labels`` marks 0 or 1.

    A word or stem is a candidate if it occurs in at least ``min_documents`` toxic documents with a
    precision of at least ``min_precision``. Its weight is a lower confidence bound on that
    precision, squared so that one high-confidence term outweighs many low-confidence ones. Only
    candidates among the top-weighted terms of some toxic document are kept and collected to the
    driver. This prunes incidental terms from texts with many near-duplicates.

    Null ids and labels are skipped, and conflicting labels resolve to 1. Duplicate texts with the
    same label count once for term selection, but individually for threshold tuning.
    Without toxic examples the lexicon is empty. Other columns are ignored.
    """
    with temporary_copies(docs.sparkSession):
        binary_labels = broadcast_if_small(
            materialize(get_binary_labels(labels, label))
        )
        labelled_docs = select_id_and_text(docs).join(binary_labels, "doc_id")
        example_id = F.monotonically_increasing_id().alias("example")
        examples = materialize(
            labelled_docs.select(example_id, text_or_empty().alias("text"), "label")
        )
        first_ids = examples.groupBy(F.sha2("text", 256), "label").agg(
            F.min("example").alias("first")
        )
        first_ids = broadcast_if_small(
            materialize(first_ids.select(F.col("first").alias("example")))
        )
        deduplicated = examples.join(first_ids, "example", "left_semi")
        toxic_count = F.col("toxic")
        doc_count = F.col("documents")
        candidates = materialize(
            deduplicated.mapInArrow(
                _count_terms, "term string, toxic long, documents long"
            )
            .groupBy("term")
            .agg(F.sum(toxic_count).alias("toxic"), F.sum(doc_count).alias("documents"))
            .where(
                (toxic_count >= min_documents)
                & (toxic_count >= min_precision * doc_count)
            )
            .select(
                "term",
                (_wilson_lower_bound(toxic_count, doc_count) ** 2).alias("weight"),
            )
        )
        selected_terms = _select_terms_by_vote(
            deduplicated.where(F.col("label") == 1), candidates, exceptions
        )
        return _tune_threshold(
            Lexicon(dict(sorted(selected_terms.collect())), exceptions), examples
        )


def _select_terms_by_vote(
    toxic_examples: DataFrame, candidates: DataFrame, exceptions: Sequence[str]
) -> DataFrame:
    """Return the candidates among any example's top matches when scored with all candidates."""
    terms_per_word = apply_text_udf(
        _make_term_extractor(exceptions), "array<array<string>>", "text"
    )
    terms = toxic_examples.select(
        "example", F.posexplode_outer(terms_per_word).alias("word", "terms")
    )
    terms = terms.select("example", "word", F.explode("terms").alias("term"))
    best_match = F.max(F.struct("weight", "term")).alias("match")
    matches = (
        skew_join(terms, candidates, "term").groupBy("example", "word").agg(best_match)
    )
    matches = matches.select("example", "match.*").distinct()
    votes = top_k_per_group(
        matches, "example", [F.desc("weight"), F.desc("term")], _VOTES_PER_EXAMPLE
    )
    return votes.select("term", "weight").distinct()


def _make_term_extractor(exceptions: Sequence[str]) -> Callable[[pa.Array], pa.Array]:
    """Build a function listing each text's distinct words and their stems, skipping exceptions."""
    normalizer = TextNormalizer()
    automaton = _build_automaton(Lexicon({}, exceptions), normalizer)

    def extract_word_terms(text: str) -> list[tuple[str, ...]]:
        words = normalizer.words(text)
        excluded_offsets = set()
        included_words = set()
        start = 0
        for end, (length, _, _) in automaton.iter(f" {' '.join(words)} "):
            excluded_offsets.update(range(end + 1 - length, end))
        for word in words:
            if start not in excluded_offsets:
                included_words.add(word)
            start += len(word) + 1
        return [_expand_with_stems(word) for word in sorted(included_words)]

    return lambda texts: pa.array(
        map(extract_word_terms, texts.to_pylist()), pa.list_(pa.list_(pa.string()))
    )


def _build_automaton(
    lexicon: Lexicon, normalizer: TextNormalizer
) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    terms_by_weight = sorted(lexicon.weights.items(), key=lambda entry: entry[::-1])
    # Spaces anchor patterns to word boundaries. The final "" entry keeps the automaton non-empty.
    for term, weight in [
        *terms_by_weight,
        *dict.fromkeys([*lexicon.exceptions, ""]).items(),
    ]:
        pattern = (
            f" {' '.join(normalizer.words(term))}{'' if term.endswith('*') else ' '}"
        )
        automaton.add_word(pattern, (len(pattern), weight, term))
    automaton.make_automaton()
    return automaton


def _make_assessor(lexicon: Lexicon) -> Callable[[pa.Array], pa.Array]:
    normalizer = TextNormalizer()
    automaton = _build_automaton(lexicon, normalizer)
    threshold = lexicon.threshold

    def assess_text(text: str) -> tuple:
        words = normalizer.words(text)
        padded_text = f" {' '.join(words)} "
        matches = {}
        excluded_offsets = set()
        for end, (length, weight, term) in automaton.iter(padded_text):
            start = end + 1 - length
            if weight is None:
                excluded_offsets.update(range(start, end))
            elif padded_text[end] == " " or padded_text[end + 1] != " ":
                matches[start] = max(matches.get(start, ()), (weight, term))
        valid_matches = [
            match for start, match in matches.items() if start not in excluded_offsets
        ]
        density = math.fsum(weight for weight, _ in valid_matches) / (
            len(words) + _PRIOR_WORDS
        )
        terms = [term for _, term in sorted(set(valid_matches), reverse=True)]
        return density / (density + threshold), density, len(valid_matches), terms

    return lambda texts: pa.array(
        [assess_text(text) for text in texts.to_pylist()], _ASSESSMENT_ARROW_TYPE
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the total and toxic document frequency of each word and stem, per batch slice."""
    normalizer = TextNormalizer()
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], 4 * SLICE_BYTES):
            toxic_counts, doc_counts, expand_cached = (
                Counter(),
                Counter(),
                cache(_expand_with_stems),
            )
            for text, label in zip(batch["text"][row_slice], batch["label"][row_slice]):
                terms = set().union(
                    *map(expand_cached, set(normalizer.words(text.as_py())))
                )
                doc_counts.update(terms)
                if label.as_py():
                    toxic_counts.update(terms)
            if doc_counts:
                counts = [toxic_counts.get(term, 0) for term in doc_counts], list(
                    doc_counts.values()
                )
                yield pa.record_batch(
                    [list(doc_counts), *counts], ["term", "toxic", "documents"]
                )


def _expand_with_stems(word: str) -> tuple[str, ...]:
    return word, *(
        f"{word[:n]}*" for n in range(_MIN_STEM, min(len(word), _MAX_STEM + 1))
    )


def _wilson_lower_bound(successes: Column, trials: Column, z: float = 2.0) -> Column:
    margin = z * F.sqrt(successes * (1 - successes / trials) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)


def _tune_threshold(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Choose the threshold that minimizes misclassifications, using a histogram of densities."""
    density_bin = F.floor(
        F.log2(lexicon.assess()["density"]) * _BINS_PER_DOUBLING
    ).alias("level")
    net_toxic_count = F.sum(2 * F.col("label") - 1)
    histogram = (
        examples.select(density_bin, "label")
        .groupBy("level")
        .agg(net_toxic_count)
        .collect()
    )
    bins_descending = sorted(
        (row for row in histogram if row.level is not None), reverse=True
    )
    if not bins_descending:
        return lexicon
    levels, net_toxic_counts = np.array(bins_descending).T
    densities = np.append(2.0 ** (levels / _BINS_PER_DOUBLING), 0)
    cutoff_index = np.cumsum(net_toxic_counts).argmax()
    return replace(
        lexicon, threshold=float(densities[cutoff_index : cutoff_index + 2].mean())
    )
