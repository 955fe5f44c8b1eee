"""Test data builder for small base tables. All names and visitor ids are synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cartweave import Tables, Warehouse
from cartweave.sources.schemas import SCHEMAS

CLIENT, FEED, CONFIG = 1, 10, 100
NOON = datetime(2016, 12, 10, 12)
TREATED, CONTROLLED = "a0", "a7"


def at(**offset) -> datetime:
    """Return a timestamp offset from noon on a regular day of the experiment."""
    return NOON + timedelta(**offset)


def line(product: int | None, price=10, quantity=1, **values) -> dict:
    """Build an order line record for a product of the brand under test."""
    product_id = None if product is None else f"P{product}"
    defaults = {"product_id": product_id, "product_name": f"Zelquora {product}"}
    return defaults | {"product_price": price, "quantity": quantity} | values


def write_table(path: Path, table: str, records: list[dict]) -> None:
    """Write records to Parquet using a base table's schema. Missing columns default to null."""
    schema = to_arrow_schema(SCHEMAS[table])
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]

    def cast_decimals(record: dict) -> dict:
        assert set(record) <= set(schema.names)
        return record | {
            c: Decimal(str(record[c]))
            for c in decimal_columns
            if record.get(c) is not None
        }

    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([cast_decimals(record) for record in records], schema),
        path,
    )


class ShopBuilder:
    """Builds base tables seeded with one client, config and feed. Tests add the rows they need."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.rows: dict[str, list[dict]] = {name: [] for name in SCHEMAS}
        self._folders = (folder / f"shop-{index}" for index in count())
        self.config(CONFIG)

    def add(self, table: str, **values) -> None:
        if "id" in SCHEMAS[table].names:
            values.setdefault("id", len(self.rows[table]) + 1)
        self.rows[table].append(values)

    def config(self, config_id: int, **values) -> None:
        """Add a config, replacing any existing one with the same id."""
        self.rows["configs"] = [
            c for c in self.rows["configs"] if c["config_id"] != config_id
        ]
        defaults = {
            "client_id": CLIENT,
            "feed_id": FEED,
            "configurable_product_bundles_allowed": 0,
        }
        self.add("configs", config_id=config_id, **defaults | values)

    def products(self, *internal_ids: int, **values) -> None:
        for internal_id in internal_ids:
            defaults = {
                "feed_id": FEED,
                "client_id": CLIENT,
                "product_id": f"P{internal_id}",
                "product_sku": f"S{internal_id}",
                "product_name": f"N{internal_id}",
                "product_url": f"/{internal_id}",
                "product_type": "simple",
                "visibility": "Catalog",
                "price": 10,
                "product_status": 1,
                "client_product_status": 1,
                "created_date": NOON,
                "category_ids": [1],
            }
            self.add("products", internal_product_id=internal_id, **defaults | values)

    def bundle(self, bundle_id: int, member_ids: list, **values) -> None:
        defaults = {
            "config_id": CONFIG,
            "bundle_type_id": 1,
            "product_count": len(member_ids),
            "purchase_count": 1,
            "status_code": 1,
        }
        self.add("bundles", bundle_id=bundle_id, **defaults | values)
        for member_id in member_ids:
            self.add("bundle_items", bundle_id=bundle_id, internal_product_id=member_id)

    def itemset(self, fbp_id: int, signature: str | None, **values) -> None:
        defaults = {"config_id": CONFIG, "purchase_count": 2, "item_count": 2}
        self.add(
            "itemsets", fbp_id=fbp_id, frequent_item_set=signature, **defaults | values
        )

    def order(self, order_id: int, *lines: dict, **values) -> None:
        self.add(
            "sale_orders",
            unique_order_id=order_id,
            **_make_order_header(f"O{order_id}") | values,
        )
        for order_line in lines:
            self.add("order_items", unique_order_id=order_id, **order_line)

    def upload(self, order_number: str | None, *lines: dict, **values) -> None:
        header = _make_order_header(order_number) | values
        self.add("staged_orders", **header)
        for order_line in lines:
            order_key = {
                "client_id": header["client_id"],
                "client_order_id": order_number,
            }
            self.add("staged_items", **order_key, **order_line)

    def checkout(self, order_id: int, bundle_id: int, discount=0) -> None:
        order_number = f"O{order_id}"
        self.add(
            "bundle_orders",
            client_order_id=order_number,
            bundle_id=bundle_id,
            discount_amount=discount,
        )

    def view(
        self, product: int, visitor: str | None = TREATED, time=NOON, **values
    ) -> None:
        defaults = {
            "client_id": CLIENT,
            "product_ids": f"P{product}",
            "bundle_id_list": "" if visitor == CONTROLLED else "1",
            "page_type": "catalog_product_view",
        }
        visit_fields = {"client_visitor_id": visitor, "search_date": time}
        self.add("bundle_requests", **defaults | visit_fields | values)

    def folder(self) -> str:
        """Write a snapshot of the tables to a new directory and return its path."""
        folder = next(self._folders)
        for name, records in self.rows.items():
            write_table(folder / f"{name}.parquet", name, records)
        return str(folder)

    def tables(self) -> Tables:
        return Tables.from_folder(self.spark, self.folder())

    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, str(next(self._folders)), self.folder())

    def ask(self, query):
        return query(self.spark, self.folder())

    def run(self, job, **parameters) -> Tables:
        return self.warehouse().execute(job, "test", **parameters)


def _make_order_header(order_number: str | None) -> dict:
    return {
        "client_id": CLIENT,
        "client_order_id": order_number,
        "order_status": "complete",
        "order_amount": 10,
        "order_time": NOON,
        "visitor_id": TREATED,
    }
