"""Generate copies of the sample tables with synthetic data quality issues."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from cartweave.sources.schemas import SCHEMAS, primary_key
from tests.support.shop import write_table

NULL_FRACTION = 0.03
TABLES_WITHOUT_PRIMARY_KEY = {"bundle_items", "staged_items", "bundle_orders"}
EXTRA_REQUIRED_COLUMNS = {
    "bundles": "config_id",
    "bundle_items": "bundle_id",
    "sale_orders": "client_id",
    "order_items": "unique_order_id",
}
# To simulate skew, each column group is set to a single value in a large fraction of rows.
SKEWED_COLUMNS = {
    "products": [("product_name", "product_url")],
    "bundle_items": [("bundle_id",), ("internal_product_id",)],
    "itemsets": [("config_id", "frequent_item_set")],
    "sale_orders": [
        ("client_id", "client_order_id", "order_time"),
        ("customer_id", "visitor_id"),
    ],
    "order_items": [("unique_order_id",)],
    "staged_orders": [("email",), ("client_id", "client_order_id")],
    "bundle_requests": [("client_id", "client_visitor_id"), ("search_date",)],
}


def write_dirty_copy(
    source_dir: Path, target_dir: Path, seed: int = 1, skew_fraction: float = 0.2
) -> None:
    """Copy the tables, injecting nulls in nullable columns, duplicate rows and skewed keys."""
    rng = random.Random(seed)
    for name in sorted(SCHEMAS.keys() & {path.stem for path in source_dir.iterdir()}):
        records = pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        for columns in SKEWED_COLUMNS.get(name, []):
            template_record = dict(rng.choice(records))
            for record in rng.sample(records, int(len(records) * skew_fraction)):
                record.update({column: template_record[column] for column in columns})
        required_columns = {
            EXTRA_REQUIRED_COLUMNS.get(name),
            None if name in TABLES_WITHOUT_PRIMARY_KEY else primary_key(name),
        }
        for record in records:
            for column in record:
                if column not in required_columns and rng.random() < NULL_FRACTION:
                    record[column] = None
                elif isinstance(record[column], list) and rng.random() < NULL_FRACTION:
                    record[column].append(None)
        if name in TABLES_WITHOUT_PRIMARY_KEY:
            records += rng.sample(records, len(records) // 10)
        rng.shuffle(records)
        write_table(target_dir / f"{name}.parquet", name, records)
