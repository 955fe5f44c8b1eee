"""Derived tables respect client scoping, client offboarding and customer erasure."""

import pytest

from cartweave.plans import clients, maintenance, orders, predictions
from cartweave.sources.schemas import SCHEMAS
from cartweave.sources.tables import STREAMS_DIR
from tests.support.results import column, corrupt_files, rows
from tests.support.shop import CLIENT, CONFIG, NOON, TREATED, at, line
from tests.test_clients import get_rewritten_partitions

OTHER_CLIENT, OTHER_CONFIG = 2, 101


def publish(run, **tables):
    """Overwrite each named table from its ``(schema, rows)`` pair, as a warehouse job."""
    for name, (schema, records) in tables.items():
        run.replace(name, run.tables.spark.createDataFrame(records, schema).coalesce(1))


@pytest.fixture
def two_shops(shop):
    shop.config(OTHER_CONFIG, client_id=OTHER_CLIENT)
    for client, config in ((CLIENT, CONFIG), (OTHER_CLIENT, OTHER_CONFIG)):
        shop.products(client, client_id=client)
        shop.bundle(client, [client], config_id=config)
        shop.add("shop_customers", id=client)
        order_fields = {
            "client_id": client,
            "customer_id": client,
            "order_time": at(days=client),
        }
        shop.order(client, line(client), **order_fields)
        shop.view(client, client_id=client, bundle_id_list=str(client))
    return shop


def test_client_scoped_model_reads_and_overwrites_only_its_partitions(
    two_shops, tmp_path
):
    warehouse = two_shops.warehouse()
    job = predictions.publish_demand_forecast
    warehouse.execute(maintenance.store_facts_by_client, "once")
    before = warehouse.execute(job, "all", week=at(days=3))
    assert rows(before.demand_forecast, "client_id", "last_week_orders") == [
        (1, 1),
        (2, 1),
    ]
    corrupt_files(tmp_path.glob(f"*/data/*/*/client={OTHER_CLIENT}/**/*.parquet"))

    def retrain(run):
        job(run, at(days=9), CLIENT)
        predictions.publish_customer_segments(run, at(days=9), client_id=CLIENT)
        predictions.publish_bundle_uptake(run, NOON, CLIENT)

    after = warehouse.execute(retrain, "one")
    assert get_rewritten_partitions(before, after, ["demand_forecast"]) == {
        "demand_forecast/client=1"
    }
    client_forecast_df = after.demand_forecast.where(f"client_id = {CLIENT}")
    assert rows(client_forecast_df, "product_id", "last_week_orders") == [("P1", 0)]
    assert rows(after.customer_segments, "client_id", "recency_days") == [(CLIENT, 8)]
    assert rows(after.bundle_uptake, "client_id", "visitor_id") == [(CLIENT, TREATED)]


def test_recommenders_train_only_on_requested_client(shop, tmp_path):
    for client in (CLIENT, OTHER_CLIENT):
        shop.order(10 * client, line(1), line(2), client_id=client, customer_id=1)
        shop.order(10 * client + 1, line(1), client_id=client, customer_id=2)
        for view in range(10):
            shop.view(1 + view % 2, f"a{view // 2}", client_id=client)
    warehouse = shop.warehouse()
    warehouse.execute(maintenance.store_facts_by_client, "once")
    corrupt_files(tmp_path.glob(f"*/data/*/*/client={OTHER_CLIENT}/**/*.parquet"))

    def train(run):
        predictions.publish_customer_recommendations(run, at(days=1), client_id=CLIENT)
        predictions.publish_product_neighbors(run, at(days=1), client_id=CLIENT)

    after = warehouse.execute(train, "one")
    recommendations = rows(
        after.customer_recommendations, "client_id", "customer_id", "product_id"
    )
    assert recommendations == [(CLIENT, 2, "P2")]
    neighbors = rows(after.product_neighbors, "client_id", "product_id", "neighbor_id")
    assert neighbors == [(CLIENT, "P1", "P2"), (CLIENT, "P2", "P1")]


def test_offboarding_exports_and_deletes_client_rows_from_published_tables(
    spark, two_shops, tmp_path
):
    # The first row of each table belongs to the client being offboarded.
    tables = {
        "customer_segments": (
            "client_id long, segment int",
            [(1, 0), (2, 0), (None, 0)],
        ),
        "quarantined_orders": ("id long, client_id long", [(2, 1), (1, 2)]),
        "retired_bundles": (
            "bundle_id long, config_id long",
            [(9, CONFIG), (1, OTHER_CONFIG)],
        ),
        "recounted_bundles": ("bundle_id long", [(1,), (2,), (9,)]),
        "predicted_categories": ("internal_product_id long", [(1,), (2,)]),
    }
    proposals = ("config_id long, partner_id long", [(CONFIG, 1), (OTHER_CONFIG, 2)])
    warehouse = two_shops.warehouse()
    before = warehouse.execute(publish, "once", cold_start_bundles=proposals, **tables)
    stream_dir = tmp_path / "shop-0" / STREAMS_DIR / "current_orders"
    before.sale_orders.write.parquet(f"{stream_dir}/rows")
    (stream_dir / "schema.json").write_text(SCHEMAS["sale_orders"].json())
    corrupt_files(tmp_path.glob(f"*/data/*/*/config={OTHER_CONFIG}/*.parquet"))

    after = warehouse.execute(clients.offboard_client, "once", client_id=CLIENT)
    for name, (_, (client_row, *other_rows)) in tables.items():
        assert rows(after[clients.get_export_table_name(CLIENT, name)]) == [client_row]
        assert set(rows(after[name])) == set(other_rows)
    assert rows(after[clients.get_export_table_name(CLIENT, "cold_start_bundles")]) == [
        (CONFIG, 1)
    ]
    rewritten = get_rewritten_partitions(
        before, after, ["customer_segments", "cold_start_bundles"]
    )
    assert rewritten == {
        "customer_segments/client=1",
        f"cold_start_bundles/config={CONFIG}",
    }
    assert after.current_orders.count() == 2
    assert clients.get_export_table_name(CLIENT, "current_orders") not in after


def test_customer_erasure_deletes_predictions_and_merged_orders(two_shops):
    customer_table = ("client_id long, customer_id long", [(1, 1), (1, 2), (2, 2)])
    offers = [(1, TREATED), (1, "b0"), (2, TREATED)]
    tables = {
        "customer_recommendations": customer_table,
        "customer_segments": customer_table,
        "bundle_uptake": ("client_id long, visitor_id string", offers),
    }
    for client in (CLIENT, OTHER_CLIENT):
        two_shops.upload(
            f"O{client}", client_id=client, order_time=at(days=client), order_amount=9
        )
    warehouse = two_shops.warehouse()
    warehouse.execute(orders.merge_staged_orders, "once")
    before = warehouse.execute(publish, "once", **tables)
    assert column(before.merged_orders, "unique_order_id") == [1, 2]

    after = warehouse.execute(
        maintenance.erase_lapsed_customers, "once", before=at(days=2)
    )
    assert (
        rows(after.customer_recommendations)
        == rows(after.customer_segments)
        == [(1, 2), (2, 2)]
    )
    assert rows(after.bundle_uptake) == offers[1:]
    assert column(after.merged_orders, "unique_order_id") == [2]
    assert get_rewritten_partitions(before, after, tables) == {
        f"{name}/client=1" for name in tables
    }
