"""Tests for domain posteriors, sampling rate fitting and mixture sampling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartweave.llm.mixing import (
    compute_achieved_shares,
    sample_mixture,
    fit_domain_classifier,
    fit_sampling_rates,
    build_mixing_plan,
    compute_tempered_targets,
)
from tests.llm.corpus import documents, edge_case_rows, random_text, uses_python_worker
from tests.support.results import column, frame, rows

DOCS_SCHEMA = "doc_id long, text string, source string"
MEMBERSHIPS_SCHEMA = "doc_id long, n_tokens long, posteriors array<double>"


def expected_totals(rates_df):
    return sum(
        row.rate * row.n_tokens * np.array(row.posteriors) for row in rates_df.collect()
    )


@pytest.fixture(scope="module")
def lopsided(spark):
    sources = ["web"] * 1600 + ["code"] * 300 + ["law"] * 100
    return documents(
        spark,
        [(n, random_text(n, 20, 40, s[0]), s) for n, s in enumerate(sources)],
        DOCS_SCHEMA,
    )


def test_classifier_predicts_domain_from_text_with_source_as_prior(spark, lopsided):
    classifier = fit_domain_classifier(lopsided, ["web", "code", "law"])
    unseen_rows = [
        (1, random_text(5000, 40, 40, "c"), None),
        (2, random_text(5001, 40, 40, "l"), "web"),
    ]
    posteriors_df = classifier.posteriors(
        documents(spark, [*unseen_rows, (3, None, "law")], DOCS_SCHEMA)
    )
    code_probs, law_probs, null_text_probs = (
        row[1] for row in rows(posteriors_df, "doc_id", "posteriors")
    )
    assert code_probs[1] > 0.9 and np.argmax(law_probs) == 2
    assert null_text_probs == pytest.approx([0.2 / 3, 0.2 / 3, 0.8 + 0.2 / 3])
    assert not uses_python_worker(posteriors_df)


def random_source_text(seed, length, source):
    """Generate text from a shared vocabulary, with 5% of the words specific to the source."""
    return f"{random_text(seed, length - length // 20, 300)} {random_text(seed, length // 20, 9, source)}"


@pytest.fixture(scope="module")
def subtle():
    sources = ["web"] * 90 + ["law"] * 30
    return [
        (n, random_source_text(n, 20 + 4 * (n % 50), s), s)
        for n, s in enumerate(sources)
    ]


def test_long_text_overrides_source_prior(spark, subtle):
    labelled_df = documents(spark, subtle, DOCS_SCHEMA)
    docs = documents(
        spark,
        [*subtle, (1000, random_source_text(1000, 20_000, "law"), "web")],
        DOCS_SCHEMA,
    )
    plan = build_mixing_plan(
        docs, {"web": 1, "law": 3}, labelled=labelled_df.drop("doc_id")
    )
    assert plan.where("doc_id = 1000").first().posteriors[1] > 0.99


def test_zero_trust_plan_matches_naive_bayes_and_least_squares_reference(spark, subtle):
    def compute_hash_buckets(values, num_buckets):
        values_df = frame(spark, zip(values), "value string")
        return dict(
            rows(values_df.select("value", F.pmod(F.hash("value"), num_buckets)))
        )

    texts = [text for _, text, _ in subtle]
    bucket_by_word = compute_hash_buckets(
        {word for text in texts for word in text.split()}, 16_384
    )
    folds = np.array([*map(compute_hash_buckets(texts, 2).get, texts)])
    counts = np.array(
        [
            np.bincount([*map(bucket_by_word.get, t.split())], minlength=16_384)
            for t in texts
        ]
    )
    one_hot_labels = np.eye(2)[[int(source == "law") for *_, source in subtle]]
    log_likelihoods = np.zeros((120, 2))
    for in_fold in (folds == 0, folds == 1):
        train_counts = one_hot_labels[~in_fold].T @ counts[~in_fold]
        is_seen = train_counts.any(axis=0)
        pooled_probs = train_counts.sum(axis=0) / train_counts.sum()
        likelihood = (train_counts + 16_384 * pooled_probs) / (
            train_counts.sum(axis=1, keepdims=True) + 16_384
        )
        log_likelihoods[in_fold] = (
            counts[in_fold][:, is_seen] @ np.log(likelihood[:, is_seen]).T
        )
    tempered_odds = [
        np.exp((log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)) / 4**n)
        for n in range(6)
    ]
    candidates = [odds / odds.sum(axis=1, keepdims=True) for odds in tempered_odds]
    posteriors = min(
        candidates, key=lambda probs: ((probs - one_hot_labels) ** 2).mean()
    )
    token_counts = counts.sum(axis=1)
    residual = token_counts.sum() * np.array([0.7, 0.3]) - token_counts @ posteriors
    rates = 1 + posteriors @ np.linalg.solve(
        (posteriors.T * token_counts) @ posteriors, residual
    )

    plan = build_mixing_plan(
        documents(spark, subtle, DOCS_SCHEMA), {"web": 0.7, "law": 0.3}, trust=0
    )
    _, actual_posteriors, actual_rates = zip(
        *rows(plan, "doc_id", "posteriors", "rate")
    )
    assert np.array(actual_posteriors) == pytest.approx(
        posteriors
    ) and actual_rates == pytest.approx(rates, abs=0.01)


def test_ties_resolve_to_first_target(spark):
    docs = documents(spark, [(1, None, None), (2, "only once", "b")], DOCS_SCHEMA)
    assert column(build_mixing_plan(docs, {"c": 1, "b": 1}, trust=0), "domain") == [
        "c",
        "c",
    ]


def test_rates_meet_targets_with_soft_memberships(spark):
    posteriors = np.random.default_rng(0).dirichlet([0.9, 0.3, 0.2], 300)
    memberships_df = frame(
        spark,
        [(n, 1 + n % 9, list(p)) for n, p in enumerate(posteriors)],
        MEMBERSHIPS_SCHEMA,
    )
    rates_df = fit_sampling_rates(memberships_df, [1, 1, 2], budget=0.5, tolerance=1e-4)
    total_tokens = sum(column(rates_df, "n_tokens"))
    assert expected_totals(rates_df) / total_tokens == pytest.approx(
        [0.125, 0.125, 0.25], abs=0.002
    )
    assert column(rates_df, "rate")[0] == 0 and not uses_python_worker(rates_df)


def test_infeasible_target_yields_closest_mixture(spark):
    memberships_df = frame(
        spark, [(1, 90, [1.0, 0.0, 0.0]), (2, 10, [0.0, 1.0, 0.0])], MEMBERSHIPS_SCHEMA
    )
    rates_df = fit_sampling_rates(memberships_df, [0.45, 0.45, 0.1], max_rate=3)
    assert rows(rates_df, "doc_id", "rate") == [(1, pytest.approx(0.5)), (2, 3)]


def test_small_source_is_upsampled_to_meet_target(lopsided):
    targets = {"web": 0.3, "code": 0.2, "law": 0.5}
    plan = build_mixing_plan(lopsided, targets)
    totals = expected_totals(plan)
    assert totals / totals.sum() == pytest.approx(list(targets.values()), abs=0.002)
    assert max(column(plan, "rate")) > 9


def test_reports_targets_missed_due_to_max_rate(lopsided, caplog):
    targets = {"code": 2, "law": 5, "web": 3}
    plan = build_mixing_plan(lopsided, targets, max_rate=2)
    assert max(column(plan, "rate")) == 2 and "misses its targets" in caplog.text
    domains, target_shares, achieved_shares = zip(
        *rows(compute_achieved_shares(plan, targets))
    )
    totals = expected_totals(plan)
    assert (domains, target_shares) == (("code", "law", "web"), (0.2, 0.5, 0.3))
    assert (
        achieved_shares == pytest.approx(totals / totals.sum())
        and achieved_shares[1] < 0.25
    )


def test_sampled_mixture_matches_target_weights(lopsided):
    targets = {"web": 0.5, "code": 0.35, "law": 0.15}
    sampled_df = sample_mixture(lopsided, build_mixing_plan(lopsided, targets))
    shares = {
        name: count / 2000
        for name, count in Counter(column(sampled_df, "source")).items()
    }
    assert shares == pytest.approx(targets, abs=0.03)
    assert sampled_df.columns == lopsided.columns


def test_targets_are_tempered_and_cover_every_source(spark):
    values = [
        (1, "a" * 900, "big"),
        (2, "a" * 100, "small"),
        (3, "a", None),
        (4, None, "blank"),
    ]
    assert compute_tempered_targets(documents(spark, values, DOCS_SCHEMA)) == {
        "big": 0.75,
        "small": 0.25,
    }
    many_sources_df = documents(
        spark, [(n, "a", f"s{n:03}") for n in range(100)], DOCS_SCHEMA
    )
    assert list(compute_tempered_targets(many_sources_df)) == [
        f"s{n:03}" for n in range(100)
    ]


def test_plan_meets_targets_for_200_sources(spark):
    sources = [0] * 99 + list(range(200))
    values = [
        (n, random_text(n, 200, 5, f"s{s}w"), f"s{s:03}") for n, s in enumerate(sources)
    ]
    docs = documents(spark, [*values, (None, None, "s199")], DOCS_SCHEMA)
    targets = compute_tempered_targets(docs)
    assert len(targets) == 200
    plan = build_mixing_plan(docs, targets)
    assert dict(rows(plan, "doc_id", "domain")) == {n: s for n, _, s in values} | {
        None: "s199"
    }
    totals = expected_totals(plan)
    assert totals / totals.sum() == pytest.approx(list(targets.values()), rel=0.01)


def test_plans_and_samples_edge_case_rows(spark):
    values = [(*row, ["a", "b", None][n % 3]) for n, row in enumerate(edge_case_rows())]
    docs = documents(spark, values, DOCS_SCHEMA)
    plan = build_mixing_plan(docs, {"a": 0.9, "b": 0.1})
    token_counts = dict(rows(plan, "doc_id", "n_tokens"))
    assert [token_counts[n] for n in (900, 901, 902, 903, 906, None)] == [
        0,
        0,
        0,
        30_000,
        120,
        60,
    ]
    copies = dict(rows(plan, "doc_id", "copies"))
    expected_counts = Counter(
        doc_id for doc_id, *_ in values for _ in range(copies[doc_id])
    )
    assert Counter(column(sample_mixture(docs, plan), "doc_id")) == expected_counts


@pytest.mark.parametrize("values", [[], [(1, "no source", None)]])
def test_plan_is_noop_without_domains(spark, values):
    docs = documents(spark, values, DOCS_SCHEMA)
    assert rows(build_mixing_plan(docs, compute_tempered_targets(docs))) == [
        (1, 2, None, [], 1, 1)
    ] * len(values)
