"""Test streaming jobs across micro-batches, late data, failures and restarts."""

from datetime import datetime, timedelta
from functools import partial
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from cartweave.sources import files
from cartweave.streaming import sales, sessions, traffic, uploads
from cartweave.streaming.replay import replay_table
from cartweave.streaming.sinks import TOMBSTONE_COLUMN, ChangeLog, await_all
from cartweave.streaming.sources import read_landing_folder
from tests.support.results import column, corrupt_files, frame, rows
from tests.support.shop import CONTROLLED, NOON, at, line, write_table

DISTANT_BUNDLE_ID = 2**20


@pytest.fixture
def warehouse(shop):
    shop.bundle(1, [1, 2])
    shop.bundle(DISTANT_BUNDLE_ID, [1, 2])
    return shop.warehouse()


@pytest.fixture
def deliver(spark, shop, warehouse, tmp_path, configure):
    """Return a function that lands rows added since its last call and runs a job until caught up."""
    configure({"spark.sql.shuffle.partitions": "2"})
    offsets = {}

    def run_job(start_job, *table_names, **kwargs):
        for table_name in table_names:
            new_rows = shop.rows[table_name][offsets.get(table_name, 0) :]
            offsets[table_name] = len(shop.rows[table_name])
            write_table(
                tmp_path / table_name / f"{uuid4().hex}.parquet", table_name, new_rows
            )
        streams = [
            read_landing_folder(spark, table_name, str(tmp_path / table_name))
            for table_name in table_names
        ]
        await_all(start_job(warehouse, *streams, **kwargs))
        return warehouse.tables()

    return run_job


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_failed_batch_is_counted_exactly_once_after_restart(
    shop, deliver, monkeypatch, published
):
    original_rename = files.rename

    def failing_rename(*args):
        if published:
            original_rename(*args)
        raise RuntimeError("stopped for the test")

    job = traffic.start_product_impressions, "bundle_requests"
    shop.view(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(files, "rename", failing_rename)
        deliver(*job)
    shop.view(1, time=at(days=-30))
    impressions_df = traffic.IMPRESSIONS.read(deliver(*job))
    assert rows(impressions_df, "impression_count", "first_seen") == [(2, at(days=-30))]


@pytest.mark.parametrize("max_lateness", [None, timedelta(days=60)])
def test_exposures_deduplicate_requests_across_batches(shop, deliver, max_lateness):
    job = traffic.start_cohort_exposures, "bundle_requests"
    shop.view(1, CONTROLLED)
    deliver(*job, max_lateness=max_lateness)
    shop.view(1, CONTROLLED)
    shop.view(1, CONTROLLED, at(days=-30))
    shop.view(1, CONTROLLED, at(days=1), bundle_id_list="1")
    exposures_df = traffic.EXPOSURES.read(deliver(*job, max_lateness=max_lateness))
    assert rows(exposures_df, "cohort", "first_exposed", "exposures") == [
        ("control", at(days=-30), 2)
    ]


@pytest.mark.parametrize(
    ("max_lateness", "fill_rate"), [(None, 0.5), (timedelta(days=1), 1.0)]
)
def test_late_requests_are_counted_unless_behind_watermark(
    shop, deliver, max_lateness, fill_rate
):
    job = traffic.start_hourly_fill_rate, "bundle_requests"
    shop.view(1)
    shop.view(1, time=at(days=10))
    deliver(*job, max_lateness=max_lateness)
    shop.view(1, time=at(minutes=59), bundle_id_list=None)
    fill_rates_df = traffic.FILL_RATES.read(deliver(*job, max_lateness=max_lateness))
    assert rows(fill_rates_df, "hour_start", "fill_rate") == [
        (NOON, fill_rate),
        (at(days=10), 1.0),
    ]


def test_late_requests_merge_and_extend_sessions(shop, deliver):
    def sessionize_requests(*minutes):
        for minute in minutes:
            shop.view(1, time=at(minutes=minute))
        sessions_df = sessions.SESSIONS.read(
            deliver(sessions.start_visitor_sessions, "bundle_requests")
        )
        minute = timedelta(minutes=1)
        session_rows = rows(sessions_df, "session_start", "session_end", "requests")
        return [
            ((start - NOON) / minute, (end - NOON) / minute, n)
            for start, end, n in session_rows
        ]

    assert sessionize_requests(0, 60, 91) == [(0, 0, 1), (60, 60, 1), (91, 91, 1)]
    assert sessionize_requests(30) == [(0, 60, 3), (91, 91, 1)]
    assert sessionize_requests(-30, 91, 75) == [(-30, 91, 7)]
    assert sessionize_requests(121, 200) == [(-30, 121, 8), (200, 200, 1)]


def test_batch_does_not_read_old_sessions_or_stored_totals(shop, deliver, tmp_path):
    def process_day(day):
        shop.view(1, time=at(days=day))
        shop.checkout(day, 1)
        deliver(sessions.start_visitor_sessions, "bundle_requests")
        deliver(sales.start_bundle_sales, "bundle_orders")
        return set(tmp_path.glob("*/streams/live_*/rows/**/*.parquet"))

    existing_files = process_day(0)
    # Corrupt the existing files so that any attempt to read them fails.
    for path in existing_files:
        path.write_bytes(b"corrupted")
    assert set() < existing_files < process_day(2)


def test_uses_rocksdb_state_store_when_spark_session_does_not_configure_it(
    spark, shop, warehouse
):
    shop.view(1)
    stream = replay_table(spark, shop.folder(), "bundle_requests")
    (query,) = traffic.start_product_impressions(warehouse, stream)
    await_all([query])
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics


def test_upsert_does_not_overwrite_order_with_late_older_version(shop, deliver):
    shop.upload("N1", id=9, order_status="closed")
    shop.upload("", id=10)
    deliver(uploads.start_order_upsert, "staged_orders")
    shop.upload("N1", id=1, order_status="pending")
    shop.upload("N2", id=11, client_id=None)
    after = deliver(uploads.start_order_upsert, "staged_orders")
    assert rows(uploads.ORDER_STATES.read(after), "order_status", "versions") == [
        ("closed", 2)
    ]
    assert column(after.rejected_orders, "id") == [10, 11]


def test_line_items_are_deduplicated_and_pending_until_header_arrives(shop, deliver):
    job = uploads.start_upload_assembly, "staged_orders", "staged_items"
    columns = ["state", "line_count", "basket_total"]
    shop.add("staged_items", client_id=1, client_order_id="N1", **line(1))
    pending_df = uploads.ASSEMBLED_UPLOADS.read(deliver(*job))
    assert rows(pending_df, *columns) == [("awaiting_header", 1, 10)]
    shop.upload("N1", line(1), line(2, price=None))
    assert rows(uploads.ASSEMBLED_UPLOADS.read(deliver(*job)), *columns) == [
        ("assembled", 2, 10)
    ]


@pytest.mark.parametrize("max_lateness", [None, timedelta(days=5)])
def test_offers_join_orders_regardless_of_arrival_order(shop, deliver, max_lateness):
    job = sales.start_offer_attribution, "bundle_requests", "sale_orders"
    dst_change_noon = datetime(2017, 3, 12, 12)
    shop.order(1, order_time=dst_change_noon)
    shop.view(1, time=dst_change_noon + timedelta(seconds=1))
    deliver(*job, max_lateness=max_lateness)
    shop.order(2, order_time=dst_change_noon + timedelta(seconds=2.9))
    shop.view(1, time=dst_change_noon - timedelta(days=1))
    shop.view(1, time=dst_change_noon - timedelta(days=1, microseconds=1))
    matches_df = deliver(*job, max_lateness=max_lateness)[sales.OFFER_MATCHES]
    assert rows(matches_df.drop("client_id")) == [(1, 2, 86400), (2, 1, 1)]


def test_duplicate_checkouts_count_as_one_sale_with_max_discount(shop, deliver):
    shop.checkout(1, 1, discount=2)
    shop.checkout(2, 1, discount=None)
    shop.checkout(3, 99)
    deliver(sales.start_bundle_sales, "bundle_orders")
    shop.checkout(1, 1, discount=3)
    shop.add("bundle_orders", bundle_id=1)
    after = deliver(sales.start_bundle_sales, "bundle_orders")
    assert rows(sales.BUNDLE_TOTALS.read(after), "sale_count", "discount_total") == [
        (2, 3)
    ]
    assert column(after.rejected_checkouts, "bundle_id") == [1, 99]


def test_batch_prunes_revised_sales_partitions_of_other_bundles(
    shop, deliver, tmp_path
):
    def process_checkouts(*checkouts):
        for checkout in checkouts:
            shop.checkout(*checkout)
        after = deliver(sales.start_bundle_sales, "bundle_orders")
        return rows(sales.BUNDLE_TOTALS.read(after), "sale_count", "discount_total")

    first_batch = [
        (1, 1, None),
        (1, 1, -4),
        (2, 1, 5),
        (1, DISTANT_BUNDLE_ID, 1),
        (1, DISTANT_BUNDLE_ID, 2),
    ]
    assert process_checkouts(*first_batch) == [(1, 2), (2, 1)]
    corrupt_files(
        tmp_path.glob("*/streams/live_revised_sales/rows/*/bundle_range=256/*.parquet")
    )
    assert process_checkouts((2, 1, 3), (2, 1, 5), (3, 1, 7)) == [(1, 2), (3, 8)]


def test_bundle_sales_are_aggregated_without_python_udfs(
    spark, shop, warehouse, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})
    shop.checkout(1, 1)
    checkouts_stream = replay_table(spark, shop.folder(), "bundle_orders")
    queries = sales.start_bundle_sales(warehouse, checkouts_stream)
    await_all(queries)
    plan = queries[0]._jsq.explainInternal(False)
    assert "StateStoreSave" in plan and "Pandas" not in plan and "Python" not in plan


def test_change_log_compaction_preserves_current_rows(spark, warehouse):
    change_log = ChangeLog("live_numbers", ["key"], ["side"], compact_after=2)
    batches = [[(1, 10), (2, 20), (3, 30)], [(1, 11), (2, None)], [(3, 32)], [(4, 43)]]
    for batch_id, batch in enumerate(batches):
        records = [(key, value, value is None, key % 2) for key, value in batch]
        schema = f"key int, value int, {TOMBSTONE_COLUMN} boolean, side int"
        publish = partial(
            change_log.publish,
            warehouse,
            batch_id,
            partial(frame, spark, records, schema),
        )
        assert publish() and not publish()
    assert rows(change_log.read(warehouse.tables())) == [(1, 11), (3, 32), (4, 43)]
    assert column(warehouse.tables().live_numbers, "batch") == [2, 2, 3]


def test_replay_emits_all_rows_across_multiple_batches(spark, shop):
    for product_id in range(9):
        shop.view(product_id)
    stream = replay_table(spark, shop.folder(), "bundle_requests")
    query = stream.writeStream.format("noop").trigger(availableNow=True).start()
    await_all([query])
    assert [progress.numInputRows for progress in query.recentProgress] == [3, 3, 3]
