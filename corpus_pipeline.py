"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve their input columns,
regardless of column names. Texts are never truncated, and empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave import build_session
from cartweave.llm.columns import struct_without_text
from cartweave.llm.jaccard_join import find_jaccard_components
from cartweave.llm.mixing import (
    sample_mixture,
    build_mixing_plan,
    compute_tempered_targets,
)
from cartweave.llm.packing import assemble_sequences, pack_pieces
from cartweave.llm.queries import (
    MIN_QUALITY,
    read_table,
    build_standard_pieces,
    fit_standard_quality_model,
)
from cartweave.llm.substring_dedup import remove_repeated_passages
from cartweave.operators.relational.ordering import top_k_per_group
from cartweave.sources.scratch import temporary_copies


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    Each row is scored on its full text only. Null and empty texts are scored by the bias term.
    """
    return docs.where(fit_standard_quality_model(spark, sf_dir).score() >= MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Null and empty texts match nothing and are kept. Among rows sharing an ID, the one whose text
    sorts last is kept. Rows with a null ID cannot represent a cluster and are dropped.
    """
    representatives_df = find_jaccard_components(docs).where(
        F.col("doc_id") == F.col("component_id")
    )
    retained_df = _pack_metadata(docs).join(representatives_df, "doc_id", "left_semi")
    return _unpack_metadata(
        top_k_per_group(retained_df, "doc_id", [F.desc("text")], 1), docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words that also occur under a lower ID, and update ``n_chars``.

    Documents that lose all their words are dropped. Null, empty and unaffected texts are unchanged,
    and rows sharing an ID are not deduplicated against each other.
    """
    has_removals = F.col("n_removed") > 0
    deduped_df = remove_repeated_passages(_pack_metadata(docs))
    deduped_df = deduped_df.where(
        ~has_removals | (F.col("n_removed") < F.col("n_words"))
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(has_removals, F.length("text")).otherwise(F.col("row.n_chars"))
        deduped_df = deduped_df.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return _unpack_metadata(deduped_df, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so that each source's weight is proportional to the square root of its size.

    The total token count is roughly preserved. Rows without a source are assigned by their text,
    and rows without text by their source. Rows sharing an ID are sampled equally often.
    """
    return sample_mixture(docs, build_mixing_plan(docs, compute_tempered_targets(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a sequence.

    A null or empty text becomes a single EOS token. Duplicate rows are packed once per occurrence.
    """
    return pack_pieces(build_standard_pieces(docs))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Results are written to the checkpoint directory. Only the final one remains after the run.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temporary_copies(spark) as materialize_result:
        for _, stage in filter_stages:
            with temporary_copies(spark) as materialize:
                docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--inputs", required=True, help="folder of the documents and labels"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args, spark = parser.parse_args(), build_session()
    with temporary_copies(spark):
        assemble_sequences(run(spark, args.inputs)).write.parquet(args.output)


def _pack_metadata(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", struct_without_text().alias("row"))


def _unpack_metadata(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    metadata = F.col("row")
    return packed_df.select(
        *(c if c == "text" else metadata[c].alias(c) for c in original_df.columns)
    )


if __name__ == "__main__":
    main()
