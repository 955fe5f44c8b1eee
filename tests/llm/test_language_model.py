"""Tests for the backoff automaton, checked against a recursive interpolated Kneser-Ney model."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartweave.llm.blocks import BlockSizes
from cartweave.llm.language_model import score_with_ngram_model
from tests.llm.corpus import documents, edge_case_rows, random_text, words
from tests.support.results import sort_rows, rows

START, END = " start", " end"


class KneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        self.frequency = Counter(ngram[-1] for ngram in self.counts[order].elements())
        self.totals = Counter()
        self.followers = Counter()
        self.discount = {}
        for length in range(order, 0, -1):
            self.counts[length - 1] = Counter(
                ngram[1:] for ngram in self.counts[length]
            )
            for ngram, count in self.counts[length].items():
                self.totals[ngram[:-1]] += count
                self.followers[ngram[:-1]] += 1
            count_of_counts = Counter(self.counts[length].values())
            self.discount[length] = (count_of_counts[1] + 1) / (
                count_of_counts[1] + 2 * count_of_counts[2] + 3
            )

    def grams(self, text):
        tokens = [*[START] * (self.order - 1), *words(text, lower=True), END]
        return list(zip(*(tokens[n:] for n in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.frequency) + 1)
        backoff_prob = self.probability(ngram[1:])
        discount = self.discount[len(ngram)]
        if not self.totals[ngram[:-1]]:
            return backoff_prob
        discounted_count = max(self.counts[len(ngram)][ngram] - discount, 0)
        return (
            discounted_count + discount * self.followers[ngram[:-1]] * backoff_prob
        ) / self.totals[ngram[:-1]]

    def row(self, text):
        counts = [self.frequency[ngram[-1]] for ngram in self.grams(text)]
        total_tokens = self.frequency.total()
        add_one_score = sum(
            math.log10((c + 1) / (total_tokens + len(self.frequency) + 1))
            for c in counts
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
        return len(counts), sum(map(bool, counts)), total_tokens, add_one_score, score


@pytest.mark.parametrize(
    "order, sizes",
    [
        (2, BlockSizes()),
        (3, BlockSizes(1000, 5000)),
        (3, BlockSizes(1000, 5000, fan_out=4)),
        (4, BlockSizes(5000, 20_000)),
    ],
)
def test_scores_match_reference_model(spark, order, sizes):
    values = [
        (n, random_text(n % 35, 10 * n, 50).title()) for n in range(40)
    ] + edge_case_rows()
    is_training = {
        doc_id: doc_id is not None and doc_id % 4 != 0 for doc_id, _ in values
    }
    model = KneserNey([text for doc_id, text in values if is_training[doc_id]], order)
    docs = documents(spark, values)
    scored_df = score_with_ngram_model(docs, F.col("doc_id") % 4 != 0, order, sizes)
    expected = sort_rows(
        (doc_id, is_training[doc_id], *model.row(text)) for doc_id, text in values
    )
    expected_approx = [
        (*row[:-2], *(pytest.approx(x, rel=1e-9) for x in row[-2:])) for row in expected
    ]
    assert rows(scored_df) == expected_approx


def test_reference_probabilities_sum_to_one_for_any_context():
    model = KneserNey([random_text(n, 40, 12) for n in range(9)], 3)
    for context in [(START, START), ("w1", "w2"), ("new", "w1"), ("new", "new")]:
        total = sum(
            model.probability((*context, token)) for token in [*model.frequency, "new"]
        )
        assert total == pytest.approx(1)


def test_scores_are_zero_without_training_rows(spark):
    scored_df = score_with_ngram_model(
        documents(spark, [(1, "a b"), (2, None)]), False, order=2
    )
    assert rows(scored_df) == [(1, False, 3, 0, 0, 0, 0), (2, False, 1, 0, 0, 0, 0)]


def test_empty_input_returns_no_rows(spark):
    assert rows(score_with_ngram_model(documents(spark, []))) == []
