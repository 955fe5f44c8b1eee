"""Tests for substring deduplication, checked against a brute-force index of all word windows."""

import math
import random

import pytest

from cartweave.llm.blocks import BlockSizes
from cartweave.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_rows,
    random_text,
    words,
)
from tests.support.results import sort_rows, rows


def brute_force_dedup(values, window):
    tokenized_docs = [
        (math.inf if doc_id is None else doc_id, words(text)) for doc_id, text in values
    ]
    first_seen = {}
    for sort_key, tokens in sorted(tokenized_docs):
        for n in range(len(tokens) - window + 1):
            first_seen.setdefault(tuple(tokens[n : n + window]), sort_key)
    for (doc_id, _), (sort_key, tokens) in zip(values, tokenized_docs):
        ngrams = enumerate(zip(*(tokens[n:] for n in range(window))))
        repeat_starts = (n for n, ngram in ngrams if first_seen[ngram] < sort_key)
        removed = {m for n in repeat_starts for m in range(n, n + window)}
        yield doc_id, len(tokens), len(removed), [
            w for n, w in enumerate(tokens) if n not in removed
        ]


@pytest.mark.parametrize("window", [1, 7, 50])
def test_detects_repeats_at_every_alignment(spark, window):
    rng = random.Random(window)
    passage = random_text(0, 3 * window + 5).split()
    values = edge_case_rows()
    for n in range(150):
        start = rng.randrange(2 * window)
        length = window + rng.randrange(-1, 4)
        padding = (
            random_text(rng.random(), rng.randrange(window + 1)) for _ in range(2)
        )
        values.append(
            (
                n,
                " ".join(
                    [next(padding), *passage[start : start + length], next(padding)]
                ),
            )
        )
    values += [(200 + n, "again " * (window + n - 1)) for n in range(4)]
    for n in range(60):
        shared_window = random_text(2000 + n, window, stem="lone")
        values += [
            (300 + n, f"{random_text(n, n)} {shared_window}"),
            (400 + n, f"{shared_window} {random_text(n + 60, 3)}"),
        ]
    deduped_df = remove_repeated_passages(
        documents(spark, values), window, BlockSizes(3000, 9000)
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words(row.text))
        for row in deduped_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(values, window))


def test_preserves_whitespace_and_columns_and_reports_repeat_source(spark):
    values = [(1, "a b c d  e\n"), (2, "é\n\nb c\td e  z\nv w x y"), (0, "v w x y")]
    deduped_df = remove_repeated_passages(
        documents(spark, [*values, (3, None), (4, "")]), window=3
    )
    assert rows(deduped_df, "doc_id", "text", "repeats") == [
        (0, "v w x y", []),
        (1, "a b c d  e\n", []),
        (2, "é\n\nz\n", [(1, 4, 1), (6, 4, 0)]),
        (3, None, []),
        (4, "", []),
    ]
    passthrough_cols = [name for name in CONFLICTING_COLUMNS if name != "n_words"]
    assert set(rows(deduped_df, *passthrough_cols)) == {
        ("extra",) * len(passthrough_cols)
    }


def test_exact_duplicate_is_single_repeat_despite_earlier_partial_match(spark):
    text = random_text(0, 200)
    values = [(1, " ".join(text.split()[70:130])), (2, text), (3, text)]
    deduped_df = remove_repeated_passages(documents(spark, values))
    assert rows(deduped_df, "doc_id", "repeats") == [
        (1, []),
        (2, [(70, 60, 1)]),
        (3, [(0, 200, 2)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_passages(documents(spark, []))) == []
