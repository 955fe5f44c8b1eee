import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartweave.operators.relational import ordering
from tests.support.results import frame, rows

SORT_COLUMNS = ["value", "id"]


@pytest.fixture
def records():
    rng = random.Random(1)
    groups = ["hot"] * 5 + ["a", "b", None]
    return [(id_, rng.choice(groups), rng.randint(0, 5)) for id_ in range(400)]


@pytest.fixture
def table(spark, records):
    return frame(spark, records, "id long, g string, value long")


def expected_ranks(records):
    group_counts, ranks = Counter(), []
    for id_, group, _ in sorted(records, key=lambda record: (record[2], record[0])):
        group_counts[group] += 1
        ranks.append((id_, group_counts[group]))
    return sorted(ranks)


def test_ranks_are_consecutive_across_slices_for_skewed_and_null_groups(table, records):
    assert rows(
        ordering.rank_within_group(table, "g", SORT_COLUMNS, "n"), "id", "n"
    ) == expected_ranks(records)


@pytest.mark.parametrize("k", [3, 150, 5000])
def test_top_k_is_exact_for_small_and_large_k(table, records, k):
    top_k = rows(ordering.top_k_per_group(table, "g", SORT_COLUMNS, k), "id", "rank")
    assert top_k == [(id_, rank) for id_, rank in expected_ranks(records) if rank <= k]


def test_skew_detection_respects_row_threshold(table):
    assert ordering.has_skewed_group(table, ["g"], max_rows=200)
    assert not ordering.has_skewed_group(table, ["g"], max_rows=300)
    assert not ordering.has_skewed_group(table, ["id"], max_rows=10)
    assert not ordering.has_skewed_group(table.where("id < 0"), ["g"], max_rows=0)


@pytest.mark.parametrize("partitions", [1, 5])
def test_surrogate_keys_are_gapless_and_independent_of_partitioning(
    table, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    keyed_df = ordering.assign_surrogate_keys(
        table.repartition(partitions), "key", 1000, [F.desc("id")]
    )
    assert rows(keyed_df, "key", "id") == [
        (1001 + index, 399 - index) for index in range(400)
    ]


@pytest.mark.parametrize(("count", "first"), [(1, 11), (2, 15), (3, 18), (4, 22)])
def test_ids_are_allocated_from_first_large_enough_gap(spark, count, first):
    used_ids_df = frame(spark, zip([3, 12, 14, 17, 21, None, 2**63 - 1]), "id long")
    assert ordering.AvailableIds(10, used_ids_df).first_of(count) == first


def test_empty_input_yields_no_surrogate_keys_and_zero_max_id(table):
    empty_df = table.where("id < 0")
    assert ordering.assign_surrogate_keys(empty_df, "key", 0, ["id"]).count() == 0
    assert ordering.get_max_id(empty_df.select("id")) == 0
    assert ordering.get_max_id(table.select("value"), table.select("id")) == 399


def test_running_total_accumulates_across_slices(table, records):
    totals_df = ordering.running_total(
        table.dropna(), "g", "id", "value", rows_per_slice=7
    )
    group_totals, expected = defaultdict(int), []
    for id_, group, value in records:
        group_totals[group] += value
        expected.append((id_, group_totals[group], group))
    assert rows(totals_df, "id", "running_total", "group_total") == [
        (id_, running_total, group_totals[group])
        for id_, running_total, group in expected
        if group
    ]


def test_get_latest_per_key_returns_entire_row_including_nulls(spark):
    versions = [(1, "a", "old"), (2, "a", None), (3, None, "x")]
    versions_df = frame(spark, versions, "id long, k string, v string")
    latest_df = ordering.get_latest_per_key(versions_df, "k", "id")
    assert rows(latest_df) == [(2, "a", None), (3, None, "x")]
