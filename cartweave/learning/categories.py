"""Predict product categories from product names with a naive Bayes classifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.functions.text import words
from cartweave.learning.features import main_category
from cartweave.operators.entities import PRODUCT_ID_COL
from cartweave.operators.relational.joins import skew_join
from cartweave.sources.scratch import materialize

# Labelled products whose id is divisible by this value are held out to measure accuracy.
HOLDOUT_MODULUS = 5
# Smoothing pseudo-count per word, distributed across categories in proportion to their size.
SMOOTHING = 10.0

# Sentinel token added to every name so that the majority category is always a candidate.
_DEFAULT_WORD = ""


def fit_word_weights(train_df: DataFrame) -> DataFrame:
    """Fit a ``weight`` and log ``prior`` for each observed (``word``, ``category``) pair.

    Unobserved pairs are not stored, because a word contributes the same score to every category
    it never occurs in.
    """
    labelled_df = train_df.select(F.col("label").alias("category"), "product_name")
    prior = F.col("count") / labelled_df.agg(F.count("*")).scalar()
    priors_df = (
        labelled_df.groupBy("category").count().select("category", prior.alias("share"))
    )
    tokens_df = labelled_df.select(
        "category", F.explode(words("product_name")).alias("word")
    )
    word_counts_df = skew_join(
        tokens_df.groupBy("category", "word").count(), priors_df, "category"
    )
    majority_df = priors_df.orderBy(F.desc("share"), "category").limit(1)
    fallback_df = majority_df.withColumns(
        {"word": F.lit(_DEFAULT_WORD), "count": F.lit(0)}
    )
    return word_counts_df.unionByName(fallback_df).select(
        "word",
        "category",
        F.log1p(F.col("count") / (SMOOTHING * F.col("share"))).alias("weight"),
        F.log("share").alias("prior"),
    )


def predict_categories(products: DataFrame) -> DataFrame:
    """Return the ``split``, ``label`` and ``predicted_category`` of each product with a name."""
    split = (
        F.when(F.isnull("label"), "unlabelled")
        .when(F.col(PRODUCT_ID_COL) % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    dataset_df = products.where(F.isnotnull("product_name")).withColumn(
        "label", main_category()
    )
    dataset_df = dataset_df.withColumn("split", split)
    model_df = materialize(
        fit_word_weights(dataset_df.where(F.col("split") == "train"))
    )

    names = dataset_df.select(
        PRODUCT_ID_COL, "split", "label", F.lower("product_name").alias("name")
    )
    predictions_df = classify_names(names.select("name").distinct(), model_df)
    return skew_join(names, predictions_df, "name", "left").drop("name")


def classify_names(names: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return the ``predicted_category`` for each distinct ``name``.

    Each word's category scores are stored as one sparse vector, so the join produces a row per
    word in a name rather than a row per (name, category) pair.
    """
    entries = F.collect_list(F.struct("category", F.struct("weight", "prior")))
    word_scores_df = model_df.groupBy("word").agg(
        F.map_from_entries(entries).alias("scores")
    )
    word = F.explode(F.array_append(words("name"), _DEFAULT_WORD)).alias("word")

    def merge_scores(_: Column, left: Column, right: Column) -> Column:
        weight = F.zeroifnull(left["weight"]) + F.zeroifnull(right["weight"])
        return F.struct(
            weight.alias("weight"), F.coalesce(left, right)["prior"].alias("prior")
        )

    def to_sort_key(entry: Column) -> Column:
        # Round so that floating-point summation order does not affect the result.
        score = F.round(entry["value"]["weight"] + entry["value"]["prior"], 9)
        return F.struct(score, entry["key"].alias("category"))

    scores = F.col("scores")
    remaining_scores = F.slice(scores, 2, F.size(scores))
    total_scores = F.aggregate(
        remaining_scores, scores[0], lambda acc, x: F.map_zip_with(acc, x, merge_scores)
    )
    best_category = F.array_max(F.transform(F.map_entries(total_scores), to_sort_key))[
        "category"
    ]
    return (
        skew_join(names.select("name", word), word_scores_df, "word")
        .groupBy("name")
        .agg(F.collect_list("scores").alias("scores"))
        .select("name", best_category.alias("predicted_category"))
    )
