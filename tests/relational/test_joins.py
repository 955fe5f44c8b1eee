import random

import pytest
from pyspark.sql import functions as F

from cartweave.operators.relational import joins
from cartweave.sources.scratch import materialize
from tests.support.results import column, frame, rows


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def left(spark):
    return frame(spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k long, l string")


@pytest.fixture
def right(spark):
    return frame(spark, [(1, "x"), (1, "y"), (3, "z"), (None, "n")], "k long, r string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "full"])
def test_skew_join_matches_plain_join(left, right, how):
    assert rows(joins.skew_join(left, right, "k", how)) == rows(
        left.join(right, "k", how)
    )


def test_skew_join_matches_int_and_long_keys(left, right):
    int_key_df = right.withColumn("k", F.col("k").cast("int"))
    assert joins.skew_join(left, int_key_df, "k").count() == 4


def test_skew_join_triggers_aqe_skew_handling_unlike_plain_join(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    facts_df = spark.range(0, 60_000, 1, 8).withColumn(
        "k", F.expr("if(id % 2 = 0, 0, id)")
    )
    counts_df = facts_df.groupBy("k").count()
    checksum = F.sum(F.col("id") * F.col("count"))
    assert "skew=true" not in get_executed_plan(
        facts_df.join(counts_df, "k").agg(checksum)
    )
    assert "skew=true" in get_executed_plan(
        joins.skew_join(facts_df, counts_df, "k").agg(checksum)
    )


def test_null_keys_never_match_or_affect_other_rows(left, right):
    assert column(joins.semi_join(left, right, "k"), "l") == ["a", "b"]
    assert column(joins.anti_join(left, right, "k"), "l") == ["c", "d"]
    flagged_df = joins.flag_matches(left, right, "k", "found")
    assert rows(flagged_df, "l", "found") == [
        ("a", True),
        ("b", True),
        ("c", False),
        ("d", False),
    ]


@pytest.mark.parametrize(
    ("candidates", "expected"),
    [
        ([], [True, True, True]),
        ([1], [False, True, None]),
        ([1, None], [False, None, None]),
    ],
)
def test_sql_not_in_follows_three_valued_logic(spark, left, candidates, expected):
    candidates_df = frame(spark, zip(candidates), "k long")
    flagged_df = joins.flag_matches(left.where("l <> 'a'"), candidates_df, "k", "found")
    result_df = flagged_df.select(
        "l", joins.sql_not_in(F.col("k"), F.col("found"), candidates_df)
    )
    assert [not_in for _, not_in in rows(result_df)] == expected


def test_tiled_join_distributes_large_group_across_partitions(spark):
    left_df = spark.range(100).select(
        F.greatest(F.col("id"), F.lit(89)).alias("g"), "id"
    )
    right_df = left_df.withColumnRenamed("id", "other")
    pairs_df = joins.tiled_join(left_df, right_df, "g", spread_by="id", tile_rows=5)
    assert rows(pairs_df) == rows(left_df.join(right_df, "g"))
    partition_sizes = column(pairs_df.groupBy(F.spark_partition_id()).count(), "count")
    assert max(partition_sizes) < sum(partition_sizes) / 2


@pytest.mark.parametrize("max_fan_out", [100, 2])
def test_join_with_fan_out_limit_keeps_all_pairs_matching_a_target(spark, max_fan_out):
    rng = random.Random(1)

    def create_random_df(ddl):
        keys = [0, 0, 0, 1, 2, 3, 4, 5, None]
        return frame(
            spark, {(rng.choice(keys), rng.choice(keys)) for _ in range(40)}, ddl
        )

    orders = create_random_df("n long, v long")
    links = create_random_df("n long, b long")
    offers = create_random_df("v long, b long")
    actual_df = joins.join_with_fan_out_limit(
        orders, links, "n", offers, max_fan_out
    ).join(offers, ["v", "b"])
    expected_df = orders.join(links, "n").join(offers, ["v", "b"])
    assert rows(actual_df, *expected_df.columns) == rows(expected_df) != []


def test_join_with_fan_out_limit_avoids_row_explosion_when_both_sides_are_skewed(spark):
    ids_df = spark.range(5000)
    orders = ids_df.selectExpr("0 n", "id v")
    links = ids_df.selectExpr("0 n", "id b")
    offers = ids_df.selectExpr("id v", "id b")
    assert joins.join_with_fan_out_limit(orders, links, "n", offers).count() == 5000


def test_broadcasts_only_tables_below_size_limit(left, right):
    materialized_df = materialize(right)
    assert "BroadcastHashJoin" in get_executed_plan(
        left.join(joins.broadcast_if_small(materialized_df), "k")
    )
    oversized_df = joins.broadcast_if_small(materialized_df, limit_bytes=10)
    assert "Broadcast" not in get_executed_plan(left.join(oversized_df, "k"))
