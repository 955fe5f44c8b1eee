"""Tests for the quality classifier on held-out texts. The low-quality examples are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from cartweave.llm import quality
from cartweave.llm.quality import fit_quality_model
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support.results import frame, rows

LABELS_SCHEMA = "doc_id long, quality int"


def example(n):
    tokens = random_text(n, 30 + n % 90).split()
    low_quality_texts = {
        0: " | ".join(tokens),
        1: "!! ".join(tokens).upper(),
        2: " ".join(word for word in tokens[:4] for _ in range(20)),
    }
    return (
        n,
        low_quality_texts.get(n % 10, " ".join(tokens)),
        int(n % 10 not in low_quality_texts),
    )


@pytest.fixture(scope="module")
def training(spark):
    examples = [example(n) for n in range(300)]
    edge_case_labels = [
        (900, 1),
        (903, 1),
        (906, 1),
        (906, 0),
        (None, 0),
        (905, None),
        (12345, 0),
    ]
    labels = frame(
        spark,
        [(n, label) for n, _, label in examples] + edge_case_labels,
        LABELS_SCHEMA,
    )
    return documents(spark, [row[:2] for row in examples] + edge_case_rows()), labels


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def scores(spark, model, values):
    return rows(documents(spark, values).select("doc_id", model.score()))


def test_classifies_held_out_texts_correctly(spark, model):
    held_out = [example(n) for n in range(1000, 1200)]
    actual = scores(spark, model, [row[:2] for row in held_out])
    assert [int(score >= 0.5) for _, score in actual] == [
        label for *_, label in held_out
    ]


def test_scores_match_reference_svm_solver(spark):
    examples = [
        (n, text, label ^ (n % 13 == 5)) for n, text, label in map(example, range(90))
    ]
    features, offsets = quality._extract_features(
        pa.array([text for _, text, _ in examples])
    )
    feature_indices = np.unique(features, return_inverse=True)[1]
    feature_matrix = np.zeros((90, feature_indices.max() + 1))
    feature_matrix[np.repeat(np.arange(90), np.diff(offsets)), feature_indices] = 1
    signs = np.array([2 * label - 1 for *_, label in examples[:60]])
    positives = feature_matrix[:60][signs > 0]
    negatives = feature_matrix[:60][signs < 0]
    doc_freqs = [
        group.sum(axis=0) / (len(group) + 1) + 1 / (len(negatives) + 1)
        for group in (positives, negatives)
    ]
    scaled = feature_matrix * np.log(doc_freqs[0] / doc_freqs[1])
    design_matrix = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1)[:, None], np.ones(90)]
    )
    signed_features = design_matrix[:60] * signs[:, None]
    dual_coefs = np.zeros(60)
    gram_matrix = signed_features @ signed_features.T
    step_size = 1 / np.linalg.norm(gram_matrix, 2)
    for _ in range(20_000):
        dual_coefs = np.clip(
            dual_coefs - step_size * (gram_matrix @ dual_coefs - 1), 0, 10
        )
    expected = 1 / (1 + np.exp(-3 * design_matrix @ (dual_coefs @ signed_features)))

    docs = [row[:2] for row in examples]
    labels = frame(spark, [(n, label) for n, _, label in examples[:60]], LABELS_SCHEMA)
    actual = scores(spark, fit_quality_model(documents(spark, docs), labels), docs)
    assert [score for _, score in actual] == pytest.approx(expected, abs=0.03)


def test_training_converges_with_support_vectors_on_margin(spark, model):
    examples = [example(n) for n in range(300)]
    probs = np.array(scores(spark, model, [row[:2] for row in examples]))[:, 1]
    margins = (
        np.log(probs / (1 - probs)) / 3 * [2 * label - 1 for *_, label in examples]
    )
    assert margins.min() == pytest.approx(1, abs=0.15)


def test_scores_edge_case_rows(spark, model):
    actual = scores(spark, model, edge_case_rows())
    assert len(actual) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in actual
    )
    score_by_id = dict(actual)
    bias_only_score = pytest.approx(1 / (1 + np.exp(-3 * model.bias)))
    assert score_by_id[900] == score_by_id[901] == score_by_id[902] == bias_only_score
    assert score_by_id[903] > 0.5 and score_by_id[None] == score_by_id[906]


def test_training_sample_is_bounded_and_independent_of_partitioning(training, model):
    docs, labels = training
    small_model = fit_quality_model(docs, labels, max_examples=40)
    repartitioned_model = fit_quality_model(
        docs.repartition(3), labels, max_examples=40
    )
    assert (repartitioned_model.weight == small_model.weight).all()
    tiny_model = fit_quality_model(docs, labels, max_text_bytes=1000)
    assert (
        0
        < (tiny_model.ratio != 0).sum()
        < (small_model.ratio != 0).sum()
        < (model.ratio != 0).sum()
    )


def test_empty_training_set_yields_neutral_scores(spark):
    untrained_model = fit_quality_model(
        documents(spark, []), frame(spark, [], LABELS_SCHEMA)
    )
    assert scores(spark, untrained_model, [(1, "some text"), (2, None)]) == [
        (1, 0.5),
        (2, 0.5),
    ]
    assert scores(spark, untrained_model, []) == []
