"""Tests for the corpus pipeline stages, using synthetic documents with known defects."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
)
from tests.support.results import column, frame, sort_rows, rows

DUPLICATE_PASSAGE = random_text(5000, 70)
INJECTED_DOCS = {
    100: random_text(1, 200),
    101: replace_random_words(random_text(2, 200), 0, 2),
    102: f"{random_text(102, 90)}\n{DUPLICATE_PASSAGE}",
    103: f"{DUPLICATE_PASSAGE}\n{random_text(103, 90)}",
    104: DUPLICATE_PASSAGE,
    105: random_text(105, 80).replace(" ", " | "),
}
CLEAN_IDS = [n for n in range(100) if n % 5]
EDGE_CASE_IDS = [doc_id for doc_id, _ in edge_case_rows()]


def corpus(spark, values):
    source = F.when(F.col("doc_id") != 901, "web")
    return documents(spark, values).withColumns(
        {"source": source, "n_chars": F.length("text").cast("long")}
    )


def ids(values):
    return [doc_id for (doc_id,) in sort_rows(zip(values))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = [
        (
            random_text(n, 200)
            if n in CLEAN_IDS
            else random_text(n, 80).replace(" ", " | ")
        )
        for n in range(100)
    ]
    corpus(spark, [*enumerate(texts), *INJECTED_DOCS.items()]).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [(n, int(n in CLEAN_IDS)) for n in range(100)]
    frame(spark, labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_pipeline_removes_low_quality_docs_duplicates_and_repeated_passages(
    spark, folder
):
    lengths = dict(rows(corpus_pipeline.run(spark, folder), "doc_id", "length"))
    assert list(lengths) == [*CLEAN_IDS, 102, 103]
    assert lengths[103] < 0.7 * lengths[102]


def test_quality_filter_scores_rows_independently(spark, folder):
    docs = corpus(spark, [*edge_case_rows(), *INJECTED_DOCS.items()])
    filtered_df = corpus_pipeline.drop_low_quality(spark, docs, folder)
    assert column(filtered_df, "doc_id") == ids([*EDGE_CASE_IDS, *range(100, 105)])
    assert filtered_df.dtypes == docs.dtypes


def test_dedup_keeps_one_row_per_duplicate_group(spark, folder):
    docs = corpus(
        spark, [*edge_case_rows(), (2, random_text(2, 200)), *INJECTED_DOCS.items()]
    )
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert (
        rows(deduped_df) == rows(docs.where("doc_id <> 101").distinct())
        and deduped_df.dtypes == docs.dtypes
    )


def test_dedup_keeps_last_text_per_id_and_drops_null_ids(spark, folder):
    docs = corpus(
        spark, [(1, "a text"), (1, "the last text"), (None, "a text of its own")]
    )
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert rows(deduped_df, "doc_id", "text") == [(1, "the last text")]


def test_texts_over_one_megabyte_are_compared_without_truncation(spark, folder):
    long_text = random_text(1, 280_000)
    other_text = random_text(2, 280_000)
    docs = corpus(
        spark,
        [
            (1, f"{long_text} {DUPLICATE_PASSAGE}"),
            (2, long_text),
            (3, f"{other_text} {DUPLICATE_PASSAGE}"),
        ],
    )
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    trimmed_df = corpus_pipeline.cut_repeated_passages(spark, deduped_df, folder)
    assert rows(trimmed_df, "doc_id", "n_chars") == [
        (1, len(f"{long_text} {DUPLICATE_PASSAGE}")),
        (3, len(other_text) + 1),
    ]


def test_passage_removal_updates_n_chars_and_leaves_other_rows_unchanged(spark, folder):
    docs = corpus(spark, [*edge_case_rows(), *INJECTED_DOCS.items()])
    trimmed_df = corpus_pipeline.cut_repeated_passages(spark, docs, folder)
    expected_df = corpus(
        spark,
        [*edge_case_rows(), *(INJECTED_DOCS | {103: random_text(103, 90)}).items()],
    )
    assert (
        rows(trimmed_df) == rows(expected_df.where("doc_id <> 104"))
        and trimmed_df.dtypes == docs.dtypes
    )


def test_mixing_and_packing_preserve_single_source_corpus(spark, folder):
    docs = corpus(spark, edge_case_rows())
    assert rows(corpus_pipeline.mix_sources(spark, docs, folder)) == rows(docs)
    packed_df = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert column(packed_df.where("piece = 0"), "doc_id") == ids(EDGE_CASE_IDS)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, folder, name, stage):
    assert rows(stage(spark, corpus(spark, []), folder)) == []
