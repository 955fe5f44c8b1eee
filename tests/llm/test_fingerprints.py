"""Test consistent weighted sampling against a reference implementation and its collision rate."""

import math
import struct
from collections import Counter
from hashlib import sha256

import pytest
import xxhash
from pyspark.sql import functions as F

from cartweave.llm import fingerprints
from cartweave.llm.fingerprints import (
    estimate_jaccard_similarity,
    compute_weighted_fingerprints,
)
from cartweave.llm.succession import compare_with_next
from tests.llm.corpus import (
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
    uses_python_worker,
)
from tests.support.results import frame, rows


def reference_sample(text, sample_index):
    """Return the sampled term and its ``t``, computed without pruning or algebraic rewrites."""

    def draw_sample(word, weight):
        term_hash = xxhash.xxh64_intdigest(word.encode(), 42)
        seeds = (
            struct.pack("<Q", term_hash ^ (sample_index << 2 | n)) for n in range(4)
        )
        u, v, w, x = (
            ((xxhash.xxh64_intdigest(s, 42) >> 12) + 0.5) / 2**52 for s in seeds
        )
        r, c = -math.log(u * v), -math.log(w * x)
        beta = -math.log(v) / r
        t = math.floor(math.log(weight) / r + beta)
        return c / (math.exp(r * (t - beta)) * math.exp(r)), word, t

    return min(draw_sample(*entry) for entry in Counter(text.split()).items())[1:]


def estimate_similarities(spark, texts, n_samples):
    signatures = rows(
        compute_weighted_fingerprints(
            documents(spark, enumerate(texts)), samples=n_samples
        )
    )
    pairs_df = frame(
        spark,
        [(n, signatures[0][1], signature) for n, signature in signatures],
        "n int, a string, b string",
    )
    return [
        similarity
        for _, similarity in rows(
            pairs_df.select("n", estimate_jaccard_similarity("a", "b"))
        )
    ]


def test_collisions_match_reference_implementation(spark):
    texts = [
        replace_random_words(random_text(0, 900), n, 150 * n) for n in range(5)
    ] + [random_text(1, 300)]
    signatures = [[reference_sample(text, n) for n in range(1, 65)] for text in texts]
    expected = [
        sum(a == b for a, b in zip(signatures[0], signature)) / 64
        for signature in signatures
    ]
    assert estimate_similarities(spark, texts, 64) == expected


def test_collision_rate_approximates_weighted_jaccard_similarity(spark):
    texts = [
        "a " * 30 + "b c d",
        "a b c d",
        "a " * 60 + "b c d",
        "A " * 25 + "e f",
        "x y",
    ]
    bags = [Counter(text.lower().split()) for text in texts]
    expected = [(bags[0] & bag).total() / (bags[0] | bag).total() for bag in bags]
    assert estimate_similarities(spark, texts, 4000) == pytest.approx(
        expected, abs=0.025
    )


def test_handles_edge_case_rows(spark):
    actual = rows(compute_weighted_fingerprints(documents(spark, edge_case_rows())))
    by_id = dict(actual)
    assert len(actual) == len(edge_case_rows()) - 1 and {
        len(value) for value in by_id.values()
    } == {512}
    assert by_id[900] == by_id[901] == by_id[902] != by_id[904]
    assert by_id[None] == by_id[906]


def test_fingerprint_is_complete_with_zero_pruning_threshold(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "_HOPELESS", 0.0)
    ((_, fingerprint),) = rows(
        compute_weighted_fingerprints(documents(spark, [(1, random_text(1, 50))]))
    )
    assert len(fingerprint) == 512


def test_compares_each_row_with_next_row_and_variant(spark):
    records = [
        *edge_case_rows(),
        (906, "an earlier text"),
        *((n, random_text(n % 9, 20)) for n in range(60)),
    ]
    ordered = sorted(
        (-doc_id, text or "") for doc_id, text in records if doc_id is not None
    )
    pairs = [
        (-row[0], row[1], next_row[1])
        for row, next_row in zip(ordered, ordered[1:] + ordered[:1])
    ]
    texts = list(
        {
            text
            for _, doc_text, next_text in pairs
            for text in (doc_text, doc_text + next_text)
        }
    )
    texts_df = documents(spark, enumerate(texts))
    signatures = {
        texts[n]: signature
        for n, signature in rows(compute_weighted_fingerprints(texts_df))
    }

    def count_collisions(*text_pair):
        return sum(
            len({signatures[text][n : n + 8] for text in text_pair}) == 1
            for n in range(0, 512, 8)
        )

    def build_expected_row(doc_id, doc_text, next_text):
        digest = sha256((doc_text + next_text).encode()).hexdigest()
        similarities = (
            count_collisions(doc_text, doc_text + next_text) / 64,
            count_collisions(doc_text, next_text) / 64,
        )
        return (
            doc_id,
            len(doc_text),
            digest,
            signatures[doc_text],
            signatures[doc_text + next_text],
            *similarities,
        )

    result_df = compare_with_next(documents(spark, records), F.concat)
    assert rows(result_df) == sorted(
        build_expected_row(*pair) for pair in pairs
    ) and not uses_python_worker(result_df)
    assert rows(compare_with_next(documents(spark, []), F.concat)) == []


def test_handles_empty_input_and_uses_no_python_worker(spark):
    assert rows(compute_weighted_fingerprints(documents(spark, []))) == []
    assert not uses_python_worker(
        compute_weighted_fingerprints(documents(spark, [(1, "a")]))
    )
