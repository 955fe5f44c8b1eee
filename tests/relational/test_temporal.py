import random
from datetime import timedelta

import pytest

from cartweave.operators.relational import ordering, temporal
from tests.support.results import frame, sort_rows, rows
from tests.support.shop import at

EVENTS_SCHEMA = "id long, k string, t timestamp_ntz"
SKEWED_KEYS = ["hot", "hot", "hot", "a", "b"]


def random_events(seed, count):
    """Generate events on ten-minute boundaries so that ties and exact gaps are common."""
    rng = random.Random(seed)
    return [
        (id_, rng.choice(SKEWED_KEYS), at(minutes=10 * rng.randint(0, 150)))
        for id_ in range(count)
    ]


@pytest.mark.parametrize("rows_per_slice", [1000, 7])
def test_as_of_join_matches_latest_event_within_max_age(spark, rows_per_slice):
    null_rows = [(900, None, at()), (901, "hot", None)]
    probes = random_events(1, 150) + null_rows + [(902, "new", at())]
    events = random_events(2, 60) + null_rows
    max_age = timedelta(hours=3)

    def get_latest_event_id(key, time):
        candidates = [
            (t, id_)
            for id_, k, t in events
            if key and time and t and k == key and time - max_age <= t <= time
        ]
        return max(candidates, default=(None, None))[1]

    left_df = frame(spark, probes, EVENTS_SCHEMA)
    right_df = frame(spark, events, EVENTS_SCHEMA).toDF("id", "k", "seen")
    joined_df = temporal.as_of_join(
        left_df, right_df, "k", "t", "seen", max_age, rows_per_slice
    )
    assert rows(joined_df, "id", "event.id") == [
        (id_, get_latest_event_id(k, t)) for id_, k, t in probes
    ]


def test_as_of_join_slices_only_skewed_keys(spark, monkeypatch):
    keys = ["hot"] * 100 + [f"quiet{n}" for n in range(200)]
    probes = [(id_, key, at(minutes=id_ + 0.5)) for id_, key in enumerate(keys)]
    events = [(id_, key, at(minutes=id_)) for id_, key in enumerate(keys)]
    original_sort = ordering._sort_into_slices
    sliced_keys = []

    def sort_spy(timeline, *args):
        sliced_keys.extend(rows(timeline, "k"))
        return original_sort(timeline, *args)

    monkeypatch.setattr(ordering, "_sort_into_slices", sort_spy)
    left_df = frame(spark, probes, EVENTS_SCHEMA)
    right_df = frame(spark, events, EVENTS_SCHEMA).toDF("id", "k", "seen")
    joined_df = temporal.as_of_join(
        left_df, right_df, "k", "t", "seen", timedelta(hours=1), 50
    )
    assert rows(joined_df, "id", "event.id") == [(id_, id_) for id_ in range(300)]
    assert sliced_keys == [("hot",)] * 200


@pytest.mark.parametrize(
    ("depth", "rows_per_slice"), [(1, 1000), (3, 1000), (3, 7), (3, 2)]
)
def test_with_predecessors_matches_across_slice_boundaries(
    spark, depth, rows_per_slice
):
    events = random_events(3, 250)
    max_gap = timedelta(minutes=30)
    timeline = sorted((key, time, id_) for id_, key, time in events)
    expected = sort_rows(
        (id_, prev_id)
        for index, (key, time, id_) in enumerate(timeline)
        for prev_key, prev_time, prev_id in timeline[max(0, index - depth) : index]
        if prev_key == key and time - prev_time <= max_gap
    )
    pairs_df = temporal.with_predecessors(
        frame(spark, events, EVENTS_SCHEMA),
        "k",
        "t",
        "id",
        "id",
        max_gap,
        depth,
        rows_per_slice,
    )
    assert rows(pairs_df, "id", "previous") == expected
