"""Resample a corpus to target domain weights using soft domain assignments.

A classifier assigns document i a posterior distribution p[i] over the domains. At sampling rate
r[i], its n[i] tokens contribute r[i] n[i] p[i] to the expected per-domain totals. The rates are
fitted to the targets by projected gradient descent, with one distributed aggregation per step.
Only built-in Spark functions are used, and only per-domain aggregates are collected to the driver.
"""

import json
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add, mul

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.llm.columns import hash_uniform, text_or_empty, extract_words
from cartweave.sources.scratch import materialize

# Number of feature hashing buckets. Must be a power of two.
_NUM_BUCKETS = 16_384
# Number of domains scored per pass over the texts. Caps the broadcast size at 8 MB.
_DOMAINS_PER_PASS = 32
# Candidates for temperature scaling. Words are far from independent, so the log-odds are divided
# by the temperature that fits best.
_TEMPERATURES = (1.0, 4.0, 16.0, 64.0, 256.0, 1024.0)
# Checkpoint the rates at this interval to limit the number of steps each pass recomputes.
_STEPS_PER_CHECKPOINT = 10

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial Naive Bayes classifier with out-of-fold scoring, for any number of domains.

    Texts are hashed into two folds (the ``half`` column) and scored with the other fold's word
    counts, so no text contributes to its own score. ``counts`` has the word ``count`` per
    ``bucket`` and 0-based ``domain``; the second fold's buckets are numbered after the first's.
    ``sizes`` has the total word count per fold and domain.
    """

    domains: Sequence[str]
    counts: DataFrame
    sizes: np.ndarray
    temperature: float = 1.0

    def posteriors(
        self, docs: DataFrame, domain_col: str = "source", trust: float = 0.8
    ) -> DataFrame:
        """Return ``n_tokens`` (word count) and ``posteriors`` (in domain order) per ``doc_id``.

        The prior assigns weight ``trust`` to the domain declared in ``domain_col`` and distributes
        the rest uniformly. Every word adds evidence, so a long enough text outweighs any prior. If
        ``trust`` is 0 or the declared domain is null or unknown, only the text is used. Null or
        empty text yields the prior. Rows with the same id, including null, form one document.
        """
        return self.weigh(self.evidence(docs, domain_col), trust)

    def evidence(self, docs: DataFrame, domain_col: str = "source") -> DataFrame:
        """Return ``n_tokens``, the declared ``domain`` and log-odds (``logs``) per ``doc_id``.

        Log-odds are shifted so that the maximum is 0. ``is_known`` indicates whether the declared
        domain has training examples in the other fold.
        """
        words = _hash_words_to_buckets(docs, domain_col, self.domains, "doc_id")
        domain_offsets = range(0, len(self.domains), _DOMAINS_PER_PASS)
        if len(domain_offsets) <= 1:
            scores = self._score_pass(words, 0)
        else:
            pass_scores = (
                materialize(self._score_pass(words, offset))
                for offset in domain_offsets
            )
            sorted_passes = F.sort_array(F.collect_list(F.struct("first", "logs")))
            scores = (
                reduce(DataFrame.union, pass_scores)
                .groupBy("doc_id", "n_tokens", "domain", "half")
                .agg(F.flatten(sorted_passes["logs"]).alias("logs"))
            )
        has_examples = _array_literal(
            (self.sizes[::-1] > 0).tolist(), "array<array<boolean>>"
        )
        return scores.withColumn("best", _evaluate_once(F.array_max("logs"))).select(
            "doc_id",
            "n_tokens",
            "domain",
            F.get(F.get(has_examples, "half"), "domain").alias("is_known"),
            F.transform("logs", lambda log_odds: log_odds - F.col("best")).alias(
                "logs"
            ),
        )

    def calibrated(self, evidence: DataFrame) -> "DomainClassifier":
        """Return a classifier with the temperature that minimizes the Brier score on labelled rows.

        The Brier score is bounded, so a few long mislabelled texts cannot flatten all posteriors.
        """
        known_rows = evidence.where("is_known")
        temperature_grid = known_rows.withColumn(
            "temperature", F.explode(F.lit(list(_TEMPERATURES)))
        )
        odds = F.transform(
            "logs", lambda log_odds: F.exp(log_odds / F.col("temperature"))
        )
        sum_of_squares = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x * x)
        brier = (sum_of_squares / F.col("sum") - 2 * F.get("odds", "domain")) / F.col(
            "sum"
        )
        is_correct = (F.array_position("logs", 0.0) == F.col("domain") + 1).cast("int")
        scores = (
            temperature_grid.withColumn("odds", _evaluate_once(odds))
            .withColumn("sum", _evaluate_once(F.aggregate("odds", F.lit(0.0), add)))
            .groupBy("temperature")
            .agg(
                F.round(F.avg(brier), 9).alias("brier"),
                F.avg(is_correct).alias("accuracy"),
            )
        )
        if not (best := scores.orderBy("brier", "temperature").first()):
            return self
        _log.info(
            "Held-out accuracy %.3f, temperature %g", best.accuracy, best.temperature
        )
        return replace(self, temperature=best.temperature)

    def weigh(self, evidence: DataFrame, trust: float) -> DataFrame:
        """Apply the temperature and prior to :meth:`evidence` to produce :meth:`posteriors`."""
        if not 0 <= trust < 1:
            raise ValueError("trust must be at least 0 and below 1")
        prior_log_odds = math.log1p(len(self.domains) * trust / (1 - trust))

        def compute_odds(log_odds: Column, domain_index: Column) -> Column:
            scaled = log_odds / self.temperature
            # If a trusted domain has no out-of-fold examples, the text must not count against it.
            declared_log_odds = (
                F.when(F.col("is_known") | (trust == 0), scaled).otherwise(0)
                + prior_log_odds
            )
            return F.exp(
                F.when(domain_index == F.col("domain"), declared_log_odds).otherwise(
                    scaled
                )
            )

        return (
            evidence.select(
                "doc_id", "n_tokens", F.transform("logs", compute_odds).alias("odds")
            )
            .withColumn("sum", _evaluate_once(F.aggregate("odds", F.lit(0.0), add)))
            .withColumn("posteriors", F.transform("odds", lambda x: x / F.col("sum")))
            .select("doc_id", "n_tokens", "posteriors")
        )

    def _score_pass(self, words: DataFrame, domain_offset: int) -> DataFrame:
        """Compute per-document log-odds for the batch of domains starting at ``domain_offset``."""

        def get_fold_size(sizes: np.ndarray) -> Column:
            return F.when(F.col("bucket") < _NUM_BUCKETS, float(sizes[0])).otherwise(
                float(sizes[1])
            )

        pooled_freq = F.sum("count") / get_fold_size(self.sizes.sum(axis=1))
        log_odds_cols = {}
        for i, sizes in enumerate(
            self.sizes.T[domain_offset : domain_offset + _DOMAINS_PER_PASS]
        ):
            domain_count = F.sum(
                F.when(F.col("domain") == domain_offset + i, F.col("count")).otherwise(
                    0
                )
            )
            smoothed_ratio = (
                domain_count / pooled_freq + _NUM_BUCKETS
            ) / get_fold_size(sizes + _NUM_BUCKETS)
            log_odds_cols[f"in{i}"] = F.ln(smoothed_ratio).alias(f"in{i}")
        log_odds = self.counts.groupBy("bucket").agg(
            pooled_freq, *log_odds_cols.values()
        )
        out_of_fold_log_odds = log_odds.withColumn(
            "bucket", F.col("bucket").bitwiseXOR(_NUM_BUCKETS)
        )
        doc_log_odds = F.array(
            *(F.zeroifnull(F.sum(name)) for name in log_odds_cols)
        ).cast("array<double>")
        return (
            words.join(F.broadcast(out_of_fold_log_odds), "bucket", "left")
            .groupBy("doc_id")
            .agg(
                F.count("bucket").alias("n_tokens"),
                F.min("domain").alias("domain"),
                F.min("half").alias("half"),
                doc_log_odds.alias("logs"),
            )
            .withColumn("first", F.lit(domain_offset))
        )


def compute_tempered_targets(
    docs: DataFrame, domain_col: str = "source", power: float = 0.5
) -> dict:
    """Return target weights proportional to each domain's size in bytes raised to ``power``.

    A power of 1 keeps the current mix and 0 makes it uniform. Every non-null domain with any text
    gets a weight. Documents with a null domain are classified by their text during mixing.
    """
    sizes = docs.select(F.col(domain_col).cast("string"), F.octet_length("text")).toDF(
        "name", "size"
    )
    totals = (
        sizes.dropna()
        .groupBy("name")
        .agg(F.sum("size").alias("size"))
        .where("size > 0")
    )
    weights = {name: size**power for name, size in sorted(totals.collect())}
    total_weight = math.fsum(weights.values())
    return {name: weight / total_weight for name, weight in weights.items()}


def fit_domain_classifier(
    labelled: DataFrame, domains: Sequence[str], label_col: str = "source"
) -> DomainClassifier:
    """Fit a classifier on the word counts of rows whose ``label_col`` is in ``domains``.

    Per-domain word frequencies are smoothed towards the pooled frequencies, so scores are not
    biased for or against small domains, and a domain with no rows is neutral.
    """
    words = _hash_words_to_buckets(labelled, label_col, domains).dropna()
    counts = materialize(words.groupBy("bucket", "domain").count())
    sizes = np.zeros((2, len(domains)))
    totals = counts.groupBy(F.floor(F.col("bucket") / _NUM_BUCKETS), "domain").sum(
        "count"
    )
    for fold, domain, size in totals.collect():
        sizes[fold, domain] = size
    return DomainClassifier(list(domains), counts, sizes)


def fit_sampling_rates(
    memberships: DataFrame,
    weights: Sequence[float],
    budget: float = 1.0,
    max_rate: float = math.inf,
    tolerance: float = 1e-3,
    max_steps: int = 200,
) -> DataFrame:
    """Add a sampling ``rate`` in [0, ``max_rate``] to rows with ``n_tokens`` and ``posteriors``.

    The targets split ``budget`` times the corpus token count in proportion to ``weights``. The loss
    is the sum of squared errors, each divided by its domain's size, so a step size of 1 is always
    stable. Descent starts from rate 1 and stops when the total absolute error, or the total change
    in one step, is within ``tolerance`` as a fraction of the token budget. Infeasible targets
    therefore yield the closest achievable mix. A warning is logged if the final error exceeds the
    tolerance, whether due to infeasible targets or to reaching ``max_steps``.
    """
    if any(weight < 0 for weight in weights) or (len(weights) and not sum(weights)):
        raise ValueError("weights must not be negative, nor all 0")
    num_domains = len(weights)
    rates = checkpoint = materialize(memberships.withColumn("rate", F.lit(1.0)))
    sizes = _compute_expected_totals(checkpoint, num_domains)
    targets = budget * sizes.sum() * np.divide(weights, sum(weights) or 1)
    totals, steps = sizes, []
    for _ in range(max_steps):
        steps.append(
            np.divide(
                totals - targets, sizes, out=np.zeros(num_domains), where=sizes > 0
            )
        )
        rates = checkpoint.withColumn("rate", _apply_gradient_steps(steps, max_rate))
        if len(steps) == _STEPS_PER_CHECKPOINT:
            rates = checkpoint = materialize(rates)
            steps = []
        prev_totals = totals
        totals = _compute_expected_totals(rates, num_domains)
        error = abs(totals - targets).sum()
        delta = abs(totals - prev_totals).sum()
        if min(error, delta) <= tolerance * targets.sum():
            break
    if (error := abs(totals - targets).sum()) > tolerance * targets.sum():
        _log.warning(
            "The mix misses its targets by %.0f of %.0f tokens", error, targets.sum()
        )
    return rates


def build_mixing_plan(
    docs: DataFrame,
    targets: Mapping[str, float],
    domain_col: str = "source",
    labelled: DataFrame | None = None,
    budget: float = 1.0,
    seed: int = 0,
    max_rate: float = math.inf,
    trust: float = 0.8,
) -> DataFrame:
    """Compute how many times to sample each document to reach the target domain weights.

    A classifier for ``domain_col`` is trained and calibrated on ``labelled`` (default: ``docs``).
    ``trust`` is the prior weight of a document's declared domain; 0 ignores the declared value.

    Returns one row per ``doc_id`` with ``n_tokens``, the predicted ``domain`` (ties go to the first
    in ``targets``), ``posteriors`` in the order of ``targets``, ``rate`` and ``copies``. ``copies``
    is the rate stochastically rounded using a hash of the id, so it is unbiased. Rates have no
    upper bound unless ``max_rate`` is set. Use :func:`compute_achieved_shares` to compare the plan
    with the targets.

    Null or empty text has no tokens and falls back to its declared domain. Long texts are not
    truncated. Rows with the same id, including null, form one document. If ``targets`` is empty,
    all rates are 1. Other columns are ignored, and empty input produces empty output.
    """
    training_docs = docs if labelled is None else labelled
    classifier = fit_domain_classifier(training_docs, list(targets), domain_col)
    held_out = evidence = materialize(classifier.evidence(docs, domain_col))
    if labelled is not None:
        held_out = classifier.evidence(
            labelled.withColumn("doc_id", F.xxhash64("text")), domain_col
        )
    posteriors = classifier.calibrated(held_out).weigh(evidence, trust)
    rates = fit_sampling_rates(posteriors, list(targets.values()), budget, max_rate)
    predicted_index = (
        F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    )
    return rates.select(
        "doc_id",
        "n_tokens",
        F.get(_domain_names_literal(targets), predicted_index).alias("domain"),
        "posteriors",
        "rate",
        F.floor(F.col("rate") + hash_uniform("doc_id", seed))
        .cast("int")
        .alias("copies"),
    )


def compute_achieved_shares(plan: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """Return the ``target`` and ``achieved`` token share for each ``domain``.

    ``targets`` must be those used to build the plan. Tokens are weighted by rate and posterior.
    """
    totals = _compute_expected_totals(plan, len(targets))
    target_shares = np.divide(list(targets.values()), sum(targets.values()) or 1)
    shares = F.arrays_zip(
        _domain_names_literal(targets),
        _array_literal(target_shares.tolist(), "array<double>"),
        _array_literal((totals / (totals.sum() or 1)).tolist(), "array<double>"),
    )
    return (
        plan.sparkSession.range(1)
        .select(F.inline(shares))
        .toDF("domain", "target", "achieved")
    )


def sample_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times according to the plan, preserving all columns."""
    copy_counts = plan.where(F.col("copies") > 0).select("doc_id", "copies")
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(
        copy_counts, rows["row.doc_id"].eqNullSafe(copy_counts["doc_id"])
    )
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _array_literal(values: list, ddl: str) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), ddl)


def _domain_names_literal(domains: Sequence[str]) -> Column:
    return _array_literal(list(domains), "array<string>")


def _evaluate_once(value: Column) -> Column:
    """Wrap a value in an explode so Spark cannot inline it and re-evaluate it per array element."""
    return F.explode(F.array(value))


def _hash_words_to_buckets(
    docs: DataFrame, label_col: str, domains: Sequence[str], *key_cols: str
) -> DataFrame:
    """Return one row per word with its hash ``bucket``, 0-based ``domain`` and fold (``half``).

    A text with no words produces a single row with a null bucket.
    """
    domain_index = (
        F.nullif(
            F.array_position(
                _domain_names_literal(domains), F.col(label_col).cast("string")
            ),
            F.lit(0),
        )
        - 1
    )
    fold = F.pmod(F.hash(text_or_empty()), 2).alias("half")
    bucket = F.pmod(F.hash("word"), _NUM_BUCKETS) + F.col("half") * _NUM_BUCKETS
    return (
        docs.select(*key_cols, domain_index.cast("int").alias("domain"), fold, "text")
        .select(
            *key_cols, "domain", "half", F.explode_outer(extract_words()).alias("word")
        )
        .withColumn("bucket", F.when(F.isnotnull("word"), bucket))
        .drop("word")
    )


def _sum_by_domain(df: DataFrame, value: Column, num_domains: int) -> np.ndarray:
    sums = dict(df.groupBy("domain").agg(F.zeroifnull(F.sum(value))).collect())
    return np.array([sums.get(d, 0) for d in range(num_domains)], float)


def _compute_expected_totals(rates: DataFrame, num_domains: int) -> np.ndarray:
    tokens = rates.select(
        "posteriors", (F.col("rate") * F.col("n_tokens")).alias("tokens")
    )
    shares = tokens.select(
        "tokens", F.posexplode_outer("posteriors").alias("domain", "share")
    )
    return _sum_by_domain(shares, F.col("tokens") * F.col("share"), num_domains)


def _apply_gradient_steps(steps: list[np.ndarray], max_rate: float) -> Column:
    """Apply gradient steps to the checkpointed rate, clipping to [0, ``max_rate``] after each."""

    def apply_step(rate: Column, step: Column) -> Column:
        updated_rate = rate - F.aggregate(
            F.zip_with("posteriors", step, mul), F.lit(0.0), add
        )
        return F.greatest(F.lit(0.0), F.least(F.lit(float(max_rate)), updated_rate))

    steps_literal = _array_literal(
        [step.tolist() for step in steps], "array<array<double>>"
    )
    return F.aggregate(steps_literal, F.col("rate"), apply_step)
