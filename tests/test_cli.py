"""End-to-end CLI tests, from argument parsing to published tables."""

import pytest

from cartweave import Tables
from cartweave.cli import commands, main
from cartweave.streaming.traffic import IMPRESSIONS
from tests.support.results import column, rows
from tests.support.shop import CONTROLLED, line, write_table


@pytest.fixture
def published(spark, tmp_path):
    """Return a function that runs a CLI command on the test warehouse and returns its tables."""
    warehouse_dir = str(tmp_path / "warehouse")

    def run_command(command: str) -> Tables:
        main([*command.split(), "--warehouse", warehouse_dir])
        return Tables.from_folder(spark, warehouse_dir)

    return run_command


def test_job_accepts_settings_fields_as_cli_options(shop, published):
    shop.products(1)
    shop.bundle(1, [1])
    shop.view(1, CONTROLLED)
    shop.order(
        1, line(1, product_name="Velmo"), visitor_id=CONTROLLED, order_status="paid"
    )
    tables = published(
        f"job publish-control-report --inputs {shop.folder()} --run-id today --config-id 100 "
        "--brand velmo --statuses paid shipped --day-offset 43200 "
        "--requests-from 2016-12-01 --requests-until 2017-01-01 "
        "--orders-from 2016-12-10T12:00 --orders-until 2017-01-01"
    )
    report = rows(tables.daily_control_report, "day_label", "total_order_amount")
    assert report == [("11 Dec 16", 10)]


def test_query_reads_tables_published_by_staged_job(spark, shop, published, tmp_path):
    shop.itemset(1, "1,2")
    shop.itemset(2, "1,2,3", item_count=3)
    published(
        f"job refresh-bundle-catalog --inputs {shop.folder()} --run-id 1 --max-items 100=2"
    )
    path_args = ["--inputs", f"{tmp_path}/warehouse", "--output", f"{tmp_path}/report"]
    main(["query", "bundle-signatures", *path_args])
    assert column(spark.read.parquet(f"{tmp_path}/report"), "signature") == ["1,2"]


def test_stream_processes_available_files_in_landing_directory(
    shop, published, tmp_path
):
    shop.view(1)
    write_table(
        tmp_path / "landing" / "1.parquet",
        "bundle_requests",
        shop.rows["bundle_requests"],
    )
    tables = published(
        f"stream product-impressions --bundle-requests {tmp_path}/landing"
    )
    assert rows(IMPRESSIONS.read(tables), "product_id", "impression_count") == [
        ("P1", 1)
    ]


@pytest.mark.parametrize(
    ("table", "options"),
    [
        ("customer_recommendations", "--learn-before 2017-01-01 --count 1"),
        ("product_neighbors", "--learn-before 2017-01-01"),
        ("bundle_uptake", "--predict-from 2016-12-01"),
        ("predicted_categories", ""),
        ("customer_segments", "--as-of 2017-01-01 --count 2"),
        ("demand_forecast", "--week 2016-12-12"),
        ("cold_start_bundles", "--created-since 2016-12-01"),
    ],
)
def test_each_model_publishes_predictions_for_minimal_dataset(
    shop, published, table, options
):
    shop.products(1, 2, 3)
    shop.bundle(1, [1, 2])
    for product in (1, 2):
        shop.order(product, line(product), customer_id=product, order_amount=product)
        for visitor in "abcde":
            shop.view(product, visitor)
    job_name = f"publish-{table}".replace("_", "-")
    tables = published(f"job {job_name} --inputs {shop.folder()} --run-id 1 {options}")
    assert not tables[table].isEmpty()


def test_parameter_without_default_is_required(capsys):
    with pytest.raises(SystemExit):
        main("job archive-request-log --warehouse unused --run-id today".split())
    assert "--before" in capsys.readouterr().err


@pytest.mark.parametrize(
    "functions", [commands.JOBS, commands.STREAMS, commands.QUERIES]
)
def test_command_names_are_unique(functions):
    assert len({function.__name__ for function in functions}) == len(functions) > 0
