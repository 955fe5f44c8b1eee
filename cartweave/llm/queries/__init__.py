"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.llm.columns import extract_words
from cartweave.llm.decontamination import find_benchmark_matches, compute_contamination
from cartweave.llm.filter_audit import audit_filter_orders, standard_filters
from cartweave.llm.inverted_index import InvertedIndex
from cartweave.llm.jaccard_join import find_jaccard_components
from cartweave.llm.labels import in_fold
from cartweave.llm.language_model import score_with_ngram_model
from cartweave.llm.licenses import scan_licenses
from cartweave.llm.mixing import build_mixing_plan, compute_tempered_targets
from cartweave.llm.neighbors import find_nearest_neighbors
from cartweave.llm.packing import pack_pieces, tokenize_into_pieces
from cartweave.llm.quality import QualityModel, fit_quality_model
from cartweave.llm.ranked_search import rank_documents
from cartweave.llm.substring_dedup import remove_repeated_passages
from cartweave.llm.toxicity import learn_lexicon

# Inclusive score thresholds for keeping a document and for flagging it as toxic.
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
# The notices that the licence report counts and locates.
BASE_NOTICES = ("all rights reserved", "cc by", "general public license")
TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table from a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_label_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from classifier training."""
    return in_fold(0, folds=5)


def fit_standard_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Fit the quality classifier on a folder's documents, excluding held-out labels."""
    labels = read_table(spark, folder, "labels").where(~is_label_held_out())
    return fit_quality_model(read_table(spark, folder, "documents"), labels)


def build_standard_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add ``ids_crc32``, a checksum of each piece's ids."""
    tokenizer_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )
    pieces = tokenize_into_pieces(docs, tokenizer_path, END_OF_DOCUMENT_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each text's likelihood under a trigram model trained on six of seven corpus folds."""
    docs = read_table(spark, sf_dir, "documents")
    return score_with_ngram_model(docs, training=~in_fold(2, folds=7)).select(
        "doc_id",
        (~F.col("in_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``MIN_QUALITY``."""
    score = fit_standard_quality_model(spark, sf_dir).score().alias("score")
    docs = read_table(spark, sf_dir, "documents")
    scored = docs.select("doc_id", is_label_held_out().alias("held_out"), score)
    return scored.select("*", _predicted_label(MIN_QUALITY))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of near-duplicates (Jaccard >= 0.9 on three-word shingles)."""
    docs = read_table(spark, sf_dir, "documents")
    return find_jaccard_components(docs, shingle_words=3, similarity=0.9)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned from the labels."""
    docs = read_table(spark, sf_dir, "documents")
    lexicon = learn_lexicon(
        docs, read_table(spark, sf_dir, "labels").where(~is_label_held_out())
    )
    scored = docs.select("doc_id", lexicon.assess().alias("found")).select(
        "doc_id", "found.*"
    )
    held_out = is_label_held_out().alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", _predicted_label(MIN_TOXICITY), "n_matches"
    )


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's licence labels and a score for how restrictive they are."""
    docs = read_table(spark, sf_dir, "documents")
    scanned = docs.select("doc_id", scan_licenses().alias("scan")).select(
        "doc_id", "scan.*"
    )
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_NOTICES)
    )

    def format_labels(findings: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(findings["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_findings).cast("long").alias("n_base"),
        F.array_min(base_findings["word"]).alias("first_word"),
        F.array_max(base_findings["word"]).alias("last_word"),
        format_labels(base_findings).alias("base_labels"),
        format_labels(F.col("findings")).alias("labels"),
        F.col("restriction").alias("score"),
        "expression",
    )


def source_mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute document sampling rates that weight each source by the square root of its size."""
    docs = read_table(spark, sf_dir, "documents")
    return build_mixing_plan(docs, compute_tempered_targets(docs))


def embedding_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    neighbors = find_nearest_neighbors(embeddings, is_query=F.col("vec_id") % 100 == 0)
    return neighbors.select(
        "query_id", "rank", "vec_id", F.col("distance").alias("score")
    )


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count words removed per document by 50-word substring deduplication and hash the rest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.array_join(extract_words(), " "), 256).alias("kept_sha256")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", digest
    )


def packing_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_pieces(
        build_standard_pieces(read_table(spark, sf_dir, "documents")).drop("ids")
    )


def filter_order_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report what each of the five standard filters removes, per language and filter ordering."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    return audit_filter_orders(docs, labels, standard_filters()).drop("filter")


def benchmark_search_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    index = InvertedIndex.build(read_table(spark, sf_dir, "documents"))
    return rank_documents(index, read_table(spark, sf_dir, "benchmark"))


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's words covered by benchmark 10-grams, and the items matched."""
    index = InvertedIndex.build(read_table(spark, sf_dir, "documents"))
    matches = find_benchmark_matches(index, read_table(spark, sf_dir, "benchmark"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return compute_contamination(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
