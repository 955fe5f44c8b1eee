"""Test the filter order audit against a brute-force run of every filter permutation."""

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from cartweave.llm.filter_audit import (
    audit_filter_orders,
    compute_filter_failures,
    standard_filters,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    uses_python_worker,
    words,
)
from tests.support.results import sort_rows, rows

DOCS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def failed_filters(doc_id, text, docs):
    tokens = words(text)
    earlier_texts = [
        row[1] or "" for row in docs if None not in (row[0], doc_id) and row[0] < doc_id
    ]
    failures = {
        "A": len(tokens) < 200,
        "B": 100 * len(set(tokens)) < 50 * len(tokens),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": text in earlier_texts,
    }
    return {name for name, fails in failures.items() if fails}


def brute_force_audit(docs, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[n] == 1} - {None} for n in (1, 2)
    )
    doc_failures = [
        (lang or "", n, failed_filters(n, text or "", docs)) for n, text, lang in docs
    ]
    steps, shapley = [], Counter()
    for language in {row[0] for row in doc_failures}:
        language_docs = [row[1:] for row in doc_failures if row[0] == language]
        for order in permutations("ABCDE"):
            remaining = language_docs
            for step, name in enumerate(order, 1):
                removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [row for row in remaining if name not in row[1]]
                failure_sets = [failed for _, failed in language_docs if name in failed]
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failure_sets) - len(removed_ids),
                    failure_sets.count({name}),
                )
                removed_per_label = (
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (language, "".join(order), step, name, *counts, *removed_per_label)
                )
                shapley[language, name] += len(removed_ids)
    return sort_rows((*row, shapley[row[0], row[3]]) for row in steps)


def test_matches_brute_force_on_boundary_and_edge_cases(spark):
    unique_words = [f"v{n}" for n in range(200)]
    texts = [
        " ".join(tokens)
        for tokens in (
            unique_words,
            unique_words[1:],
            unique_words[:100] * 2,
            unique_words[:99] * 3,
        )
    ]
    texts += [
        "AAA" + "😀" * 97,
        "AAA" + "😀" * 96,
        "É" * 9,
        "a|b",
        random_text(0, 300).upper() + " #",
    ]
    records = [(n, texts[n % 9] if n % 3 else texts[0]) for n in range(40)]
    records += [
        *enumerate(texts, 100),
        *edge_case_rows(),
        (7, "another text"),
        (8000, "ab " * 400_000),
    ]
    docs = [(*row, ["en", "fr", None, ""][n % 4]) for n, row in enumerate(records)]
    labels = [(n, n % 2, [1, 0, None][n % 3]) for n in range(30)] + [
        (2, 1, 1),
        (None, 1, 1),
    ]
    input_dfs = documents(spark, docs, DOCS_SCHEMA), documents(
        spark, labels * 2, LABELS_SCHEMA
    )
    audit_df = audit_filter_orders(*input_dfs, standard_filters())
    assert rows(audit_df) == brute_force_audit(docs, labels) and not uses_python_worker(
        audit_df
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda _: F.lit(0).cast("long"))
    docs_df = documents(
        spark, [(1, "a", "en"), (2, "b", "en"), (3, "b", "fr")], DOCS_SCHEMA
    )
    assert rows(compute_filter_failures(docs_df, []), "doc_id", "failures") == [
        (1, 0),
        (2, 0),
        (3, 1),
    ]


def test_skewed_duplicates_use_salted_semi_join(spark, many_tasks):
    docs_df = documents(spark, [(n, "same", "en") for n in range(3000)], DOCS_SCHEMA)
    failures_df = compute_filter_failures(docs_df, [])
    assert rows(failures_df.groupBy("failures").count()) == [(0, 1), (1, 2999)]
    plan = failures_df._jdf.queryExecution().sparkPlan().toString()
    assert re.search(
        r"Join \[digest.*salt.*text.*LeftSemi, \(doc_id#\d+L < doc_id", plan
    )


def test_handles_empty_input_and_rejects_duplicate_filter_names(spark):
    input_dfs = documents(spark, [], DOCS_SCHEMA), documents(spark, [], LABELS_SCHEMA)
    assert rows(audit_filter_orders(*input_dfs, standard_filters())) == []
    with pytest.raises(ValueError, match="different names"):
        audit_filter_orders(*input_dfs, standard_filters(), copy_filter="A")
