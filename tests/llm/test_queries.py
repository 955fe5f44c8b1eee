"""Tests for the built-in corpus queries, run on the sample tables."""

import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartweave.llm import queries
from cartweave.llm.licenses import NOTICES
from tests.llm.test_language_model import KneserNey
from tests.llm.test_neighbors import brute_force_neighbors
from tests.support.results import rows


def held_out_positive_rates(spark, data_dir, query, label_col):
    """Return the fraction of held-out documents predicted positive for each label value."""
    predictions_df = query(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    return dict(
        rows(
            predictions_df.where("held_out").groupBy(label_col).agg(F.avg("predicted"))
        )
    )


@pytest.fixture(scope="module")
def called_toxic(spark, samples):
    return held_out_positive_rates(
        spark, samples / "sf0.1", queries.toxicity_scores, "toxic"
    )


def test_quality_scores_separate_held_out_classes(spark, samples):
    positive_rates = held_out_positive_rates(
        spark, samples / "sf0.1", queries.quality_scores, "quality"
    )
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.95


def test_toxicity_has_low_false_positive_rate_and_high_recall(called_toxic):
    assert called_toxic[0] < 0.02 and called_toxic[1] > 0.9


@pytest.mark.xfail(
    strict=True, reason="93%: the rarer languages have too few labelled insults"
)
def test_toxicity_recall_exceeds_95_percent(called_toxic):
    assert called_toxic[1] > 0.95


def test_embedding_neighbors_have_high_recall(spark, samples):
    data_dir = samples / "sf0.1"
    embeddings = rows(
        queries.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = np.array([vector for _, vector in embeddings])
    exact_pairs = {
        (query_id, n)
        for query_id, _, n, _ in brute_force_neighbors(
            vectors, range(0, len(vectors), 100)
        )
    }
    actual = rows(queries.embedding_neighbors(spark, data_dir), "query_id", "vec_id")
    assert len(actual) == len(exact_pairs) and len(
        exact_pairs & set(actual)
    ) >= 0.9 * len(exact_pairs)


def test_license_report_locates_base_notices(spark, samples):
    data_dir, expected = samples / "sf0.01", []
    for doc_id, text in rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        tokens = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
        positions = [
            n
            for phrase in (notice.encode().split() for notice in queries.BASE_NOTICES)
            for n in range(len(tokens))
            if tokens[n : n + len(phrase)] == phrase
        ]
        position_range = min(positions, default=None), max(positions, default=None)
        normalized_text = f" {b' '.join(tokens).decode()} "
        base_labels, labels = (
            ",".join(
                sorted(
                    {
                        NOTICES[phrase]
                        for phrase in phrases
                        if f" {phrase} " in normalized_text
                    }
                )
            )
            for phrases in (queries.BASE_NOTICES, NOTICES)
        )
        expected.append(
            (doc_id, len(tokens), len(positions), *position_range, base_labels, labels)
        )
    actual = rows(queries.license_report(spark, data_dir))
    assert [row[:7] for row in actual] == expected
    assert all(0 <= score <= bool(labels) for *_, labels, score, _ in actual)


def read_document_texts(spark, data_dir):
    return rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")


def assign_fold(doc_id, num_folds):
    return crc32(str(doc_id).encode()) % num_folds


def test_language_model_trains_on_all_but_held_out_fold(spark, samples):
    texts = read_document_texts(spark, samples / "sf0.001")
    model = KneserNey(
        [text for doc_id, text in texts if assign_fold(doc_id, 7) != 2], order=3
    )
    expected = [
        (doc_id, assign_fold(doc_id, 7) == 2, *model.row(text))
        for doc_id, text in texts
    ]
    actual = rows(
        queries.language_model_scores(spark, samples / "sf0.001").drop("perplexity")
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-9)


@pytest.mark.parametrize(
    ("query", "threshold"),
    [(queries.quality_scores, 0.3), (queries.toxicity_scores, 0.5)],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, samples, tmp_path, query, threshold
):
    data_dir = samples / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    labels = queries.read_table(spark, data_dir, "labels")
    is_held_out = F.col("doc_id").isin(
        [n for (n,) in rows(labels, "doc_id") if not assign_fold(n, 5)]
    )
    flipped_cols = {
        name: F.abs(F.col(name) - is_held_out.cast("int"))
        for name in ("quality", "toxic")
    }
    labels.withColumns(flipped_cols).write.parquet(f"{tmp_path}/labels.parquet")
    baseline = rows(query(spark, data_dir))
    assert rows(query(spark, tmp_path)) == baseline
    for doc_id, held_out, score, predicted, *_ in baseline:
        assert (held_out, predicted) == (
            assign_fold(doc_id, 5) == 0,
            score >= threshold,
        )


def test_packed_pieces_match_tokenizer_output_and_are_contiguous(spark, samples):
    data_dir = samples / "sf0.01"
    expected = []
    next_offsets = Counter()
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILENAME}"
    )
    for doc_id, text in read_document_texts(spark, data_dir):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), crc32(piece_tokens.tobytes()))
            )
    columns = "sequence_id", "offset", "doc_id", "piece", "start", "length", "ids_crc32"
    actual = rows(queries.packing_layout(spark, data_dir), *columns)
    assert sorted(row[2:] for row in actual) == expected
    for sequence_id, offset, *_, length, _ in actual:
        assert offset == next_offsets[sequence_id] <= 4096 - length
        next_offsets[sequence_id] += length
