"""Test that jobs publish their tables atomically and exactly once."""

from types import SimpleNamespace

import pytest

from cartweave import Tables, Warehouse
from cartweave.plans import bundles, maintenance, orders
from cartweave.sources import files
from cartweave.sources.history import History
from cartweave.sources.schemas import SCHEMAS
from cartweave.sources.scratch import materialize, scratch_path
from cartweave.sources.warehouse import dry_run
from tests.support.results import column, collect_tables
from tests.support.shop import CONFIG, NOON, at, line

MONITORED_TABLES = [*SCHEMAS, "archived_requests"]


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def crash_before_publishing(patch, spared=0):
    """Let ``spared`` runs publish, then crash the next one after it has written all its files."""
    original_add = History.add
    allowed_runs = iter(range(spared))

    def publish_or_crash(*args):
        if next(allowed_runs, None) is None:
            raise SimulatedCrash
        return original_add(*args)

    patch.setattr(History, "add", publish_or_crash)


@pytest.fixture
def busy_shop(shop):
    shop.config(101, source_config_id=CONFIG)
    shop.products(1, 2, 3)
    shop.bundle(1, [1, 2])
    shop.itemset(1, "1,2")
    shop.itemset(2, "1,3", existing_bundle_id=1)
    shop.itemset(3, "2,3")
    for order_id in (1, 2):
        shop.order(order_id, line(1), line(3), client_order_id="O1")
        shop.view(1, visitor="")
    shop.upload("N1", line(1), email="made-up@example.com")
    return shop


@pytest.mark.parametrize(
    ("job", "parameters", "growth"),
    [
        (
            orders.ingest_bulk_orders,
            {},
            {"sale_orders": 1, "order_items": 1, "staged_items": -1},
        ),
        (orders.merge_staged_orders, {}, {"sale_orders": 1}),
        (orders.remove_reloaded_orders, {}, {"sale_orders": -1, "order_items": -2}),
        (
            bundles.generate_bundles,
            {},
            {"bundles": 2, "bundle_items": 4, "itemsets": -3},
        ),
        (bundles.clone_bundles, {}, {"bundles": 1, "bundle_items": 2}),
        (maintenance.purge_anonymous_requests, {"limit": 1}, {"bundle_requests": -1}),
        (
            maintenance.archive_request_log,
            {"before": at(days=1)},
            {"bundle_requests": -2},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_crashed_job_changes_nothing_and_retries_are_idempotent(
    spark, busy_shop, monkeypatch, job, parameters, growth
):
    input_dir = busy_shop.folder()
    root = scratch_path(spark, "warehouse")
    before = collect_tables(Tables.from_folder(spark, input_dir), growth)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_publishing(patch)
        Warehouse(spark, root, input_dir).execute(job, "tonight", **parameters)
    assert collect_tables(Warehouse(spark, root, input_dir).tables(), growth) == before

    for _ in range(2):
        after = Warehouse(spark, root, input_dir).execute(job, "tonight", **parameters)
        assert {
            name: after[name].count() - before[name].total() for name in growth
        } == growth


def test_refresh_resumed_between_stages_matches_uninterrupted_run(
    busy_shop, monkeypatch
):
    expected = bundles.refresh_bundle_catalog(busy_shop.warehouse(), "tonight", NOON)
    warehouse = busy_shop.warehouse()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_publishing(patch, spared=1)
        bundles.refresh_bundle_catalog(warehouse, "tonight", NOON)
    assert column(warehouse.tables().itemsets, "existing_bundle_id") == [None, 1, 1]
    resumed = bundles.refresh_bundle_catalog(warehouse, "tonight", NOON)
    assert collect_tables(resumed, MONITORED_TABLES) == collect_tables(
        expected, MONITORED_TABLES
    )


def test_run_id_cannot_be_reused_for_another_client(busy_shop):
    warehouse = busy_shop.warehouse()
    job = maintenance.purge_anonymous_requests
    warehouse.execute(job, "tonight", client_id=2)
    warehouse.execute(job, "tonight", limit=1000, client_id=2)
    with pytest.raises(ValueError, match='"client_id": 2'):
        warehouse.execute(job, "tonight", client_id=1)


def test_run_is_rejected_if_input_table_is_modified_concurrently(busy_shop):
    warehouse = busy_shop.warehouse()

    def count_uploads(run):
        run.replace(
            "upload_counts", run.tables.staged_orders.groupBy("client_id").count()
        )
        warehouse.execute(maintenance.clear_staging, "meanwhile")

    with pytest.raises(RuntimeError, match="another run was published"):
        warehouse.execute(count_uploads, "test")
    assert "upload_counts" not in warehouse.tables()


def test_run_can_be_resubmitted_after_publish_conflict(busy_shop):
    warehouse = busy_shop.warehouse()

    def seed_with_concurrent_run(run):
        maintenance.seed_colors(run, ["Teal"])
        warehouse.execute(maintenance.clear_staging, "meanwhile")

    with pytest.raises(RuntimeError, match="submit it again"):
        warehouse.execute(seed_with_concurrent_run, "test")
    after = warehouse.execute(seed_with_concurrent_run, "test")
    assert (after.colors.count(), after.staged_orders.count()) == (1, 0)


def test_from_folder_reads_latest_warehouse_version(spark, busy_shop):
    warehouse = busy_shop.warehouse()
    for version in range(1, 7):
        warehouse.execute(maintenance.seed_colors, str(version), names=["Teal"])
        assert Tables.from_folder(spark, warehouse.root).colors.count() == version
    assert Tables.from_folder(spark, warehouse.root).products.count() == 3


def test_dry_run_reads_warehouse_without_modifying_it(spark, busy_shop):
    warehouse = busy_shop.warehouse()
    job = maintenance.purge_anonymous_requests
    warehouse.execute(job, "tonight", limit=1)
    assert dry_run(spark, warehouse.root, job, limit=1).bundle_requests.isEmpty()
    assert column(warehouse.tables().bundle_requests, "id") == [1]


def test_compaction_preserves_rows_and_leaves_appended_folders_unreferenced(busy_shop):
    warehouse = busy_shop.warehouse()
    for name in ("Teal", "Umber"):
        warehouse.execute(maintenance.seed_colors, name, names=[name])
    assert warehouse.unused_folders().isEmpty()
    colors_df = warehouse.execute(
        maintenance.compact_table, "test", table="colors"
    ).colors
    assert (column(colors_df, "option_text"), len(colors_df.inputFiles())) == (
        ["Teal", "Umber"],
        1,
    )
    assert warehouse.unused_folders().count() == 2


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (checkpoint_file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in checkpoint_file


def test_run_cleans_up_only_its_own_intermediate_results(spark, shop):
    checkpoint_files = materialize(spark.range(1).coalesce(1)).inputFiles()

    def write_numbers(run):
        numbers_df = materialize(spark.range(3).coalesce(1))
        checkpoint_files.extend(numbers_df.inputFiles())
        run.replace("numbers", numbers_df)

    assert shop.run(write_numbers).numbers.count() == 3
    assert [files.exists(spark, path) for path in checkpoint_files] == [True, False]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "step")
