"""Test purging and archiving the request log, and seeding the color dimension."""

from pathlib import Path
from urllib.parse import urlparse

from cartweave.plans import maintenance
from tests.support.results import column, corrupt_files, get_writes_by_partition, rows
from tests.support.shop import CLIENT, NOON, at


def test_purge_deletes_latest_requests_with_empty_visitor_id_for_one_client(shop):
    for visitor_id in ("", "", "", None, " "):
        shop.view(1, visitor_id)
    shop.view(1, "", client_id=2)
    after = shop.run(maintenance.purge_anonymous_requests, client_id=CLIENT, limit=2)
    assert column(after.bundle_requests, "id") == [1, 4, 5, 6]
    assert rows(after.purged_batch) == [(CLIENT, 2, 2, 3)]


def test_second_purge_reads_one_client_and_rewrites_only_affected_partition(
    shop, tmp_path
):
    for client_id, days in [(1, -30), (1, 0), (2, 0), (None, 0)]:
        for visitor_id in ("a0", "", ""):
            shop.view(1, visitor_id, at(days=days), client_id=client_id)
    warehouse = shop.warehouse()
    job = maintenance.purge_anonymous_requests
    before = get_writes_by_partition(
        warehouse.execute(job, "first", limit=1), "bundle_requests"
    )
    corrupt_files(tmp_path.glob("*/data/bundle_requests/*/client=2/*/*.parquet"))
    warehouse.execute(job, "second", limit=1, client_id=1)
    after = get_writes_by_partition(warehouse.tables(), "bundle_requests")
    assert [
        partition for partition in before if after[partition] != before[partition]
    ] == ["client=1/month=2016-12-01"]

    (replaced_folder,) = column(
        warehouse.unused_folders().where("folder LIKE '%month=%'"), "folder"
    )
    corrupt_files(Path(urlparse(replaced_folder).path).glob("*.parquet"))
    assert column(warehouse.tables().bundle_requests.where("client_id = 1"), "id") == [
        1,
        2,
        3,
        4,
    ]


def test_repeated_purges_match_backlog_purge(shop):
    for client_id, visitor_id in [
        (1, ""),
        (1, ""),
        (2, ""),
        (None, ""),
        (1, None),
        (1, "a0"),
    ]:
        shop.view(1, visitor_id, client_id=client_id)
    warehouse = shop.warehouse()
    for run_id in ("first", "second"):
        after = warehouse.execute(maintenance.purge_anonymous_requests, run_id, limit=1)
    backlog_purged_df = shop.run(maintenance.purge_anonymous_backlog).bundle_requests
    assert rows(after.bundle_requests) == rows(backlog_purged_df)
    assert column(backlog_purged_df, "id") == [4, 5, 6]


def test_archiving_twice_moves_each_row_once_and_unchanged(shop):
    shop.view(1, time=at(days=-30))
    shop.view(2, time=at(days=-1), client_id=None)
    shop.view(3, time=NOON)
    shop.view(4, time=None)
    warehouse = shop.warehouse()
    requests_df = warehouse.tables().bundle_requests
    warehouse.execute(maintenance.archive_request_log, "first", before=at(days=-5))
    after = warehouse.execute(maintenance.archive_request_log, "second", before=NOON)
    assert rows(after.archived_requests, *requests_df.columns) == rows(requests_df)[:2]
    assert rows(after.bundle_requests) == rows(requests_df)[2:]
    root = Path(urlparse(warehouse.root).path)
    assert list(root.glob("data/archived_requests/*/client=1/month=2016-11-01/*"))


def test_reseeding_appends_colors_without_deduplicating(shop):
    warehouse = shop.warehouse()
    assert (
        warehouse.execute(maintenance.seed_colors, "first").colors.distinct().count()
        == 27
    )
    after = warehouse.execute(
        maintenance.seed_colors, "second", names=["Black", "Teal"]
    )
    expected = [*maintenance.STANDARD_COLORS, "Black", "Teal"]
    assert column(after.colors, "option_text") == sorted(expected)
