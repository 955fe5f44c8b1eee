"""Explicit schemas for the base tables. Schema inference is never used."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_INT = IntegerType()
_STRING = StringType()
_MONEY = DecimalType(12, 4)
_TIMESTAMP = TimestampNTZType()
_ID_ARRAY = ArrayType(_LONG)

_ORDER_FIELDS = {
    "client_id": _LONG,
    "platform_id": _INT,
    "client_order_id": _STRING,
    "order_status": _STRING,
    "order_amount": _MONEY,
    "order_time": _TIMESTAMP,
    "coupon_code": _STRING,
    "discount_amount": _MONEY,
    "tax_amount": _MONEY,
    "shipping_amount": _MONEY,
    "shipping_method": _STRING,
    "currency_code": _STRING,
    "payment_method": _STRING,
    "user_ip": _STRING,
    "integration_version": _STRING,
    "user_agent": _STRING,
    "visitor_id": _STRING,
}
_LINE_ITEM_FIELDS = {
    "product_id": _STRING,
    "product_name": _STRING,
    "product_price": _MONEY,
    "product_url": _STRING,
    "product_sku": _STRING,
    "product_type": _STRING,
    "quantity": _INT,
}
_PERSON_FIELDS = {
    "email": _STRING,
    "name": _STRING,
    "first_name": _STRING,
    "last_name": _STRING,
}

ORDER_COLUMNS = list(_ORDER_FIELDS)
LINE_ITEM_COLUMNS = list(_LINE_ITEM_FIELDS)
# Order numbers and product ids are only unique within a client, so the keys are composite.
CLIENT_ORDER_KEY = ["client_id", "client_order_id"]
CLIENT_PRODUCT_KEY = ["client_id", "product_id"]
STAGING_TABLES = ("staged_orders", "staged_items")
FACT_TABLES = (
    "sale_orders",
    "order_items",
    "bundle_requests",
    "bundles",
    "bundle_items",
    "bundle_orders",
)


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SCHEMAS = {
    "configs": _build_schema(
        config_id=_LONG,
        client_id=_LONG,
        feed_id=_LONG,
        affordability_upsell_price_limit=_MONEY,
        configurable_product_bundles_allowed=_INT,
        excluded_category_ids=_ID_ARRAY,
        source_config_id=_LONG,
    ),
    "products": _build_schema(
        internal_product_id=_LONG,
        feed_id=_LONG,
        client_id=_LONG,
        product_id=_STRING,
        product_sku=_STRING,
        product_name=_STRING,
        product_url=_STRING,
        product_type=_STRING,
        visibility=_STRING,
        price=_MONEY,
        special_price=_MONEY,
        product_status=_INT,
        client_product_status=_INT,
        created_date=_TIMESTAMP,
        category_ids=_ID_ARRAY,
        excluded_config_ids=_ID_ARRAY,
    ),
    "colors": _build_schema(option_text=_STRING),
    "bundles": _build_schema(
        bundle_id=_LONG,
        config_id=_LONG,
        bundle_type_id=_INT,
        product_count=_LONG,
        purchase_count=_LONG,
        status_code=_INT,
        last_action_date=_TIMESTAMP,
    ),
    "bundle_items": _build_schema(bundle_id=_LONG, internal_product_id=_LONG),
    "itemsets": _build_schema(
        fbp_id=_LONG,
        config_id=_LONG,
        frequent_item_set=_STRING,
        purchase_count=_LONG,
        item_count=_LONG,
        existing_bundle_id=_LONG,
    ),
    "shop_customers": _build_schema(id=_LONG, **_PERSON_FIELDS),
    "sale_orders": _build_schema(
        unique_order_id=_LONG, customer_id=_LONG, **_ORDER_FIELDS
    ),
    "order_items": _build_schema(id=_LONG, unique_order_id=_LONG, **_LINE_ITEM_FIELDS),
    "staged_orders": _build_schema(id=_LONG, **_PERSON_FIELDS, **_ORDER_FIELDS),
    "staged_items": _build_schema(
        client_id=_LONG, client_order_id=_STRING, **_LINE_ITEM_FIELDS
    ),
    "bundle_requests": _build_schema(
        id=_LONG,
        client_id=_LONG,
        search_date=_TIMESTAMP,
        client_visitor_id=_STRING,
        product_ids=_STRING,
        bundle_id_list=_STRING,
        page_type=_STRING,
    ),
    "bundle_orders": _build_schema(
        client_order_id=_STRING, bundle_id=_LONG, discount_amount=_MONEY
    ),
}

# Reports whose row count per config scales with catalog size or order volume.
LARGE_REPORTS = (
    "top_recommendations",
    "recommendation_changes",
    "recommendation_url_report",
    "recommendation_name_report",
    "revenue_coverage_report",
    "member_substitutes",
    "attributed_baskets",
    "cold_start_bundles",
)
# Prediction tables with rows for each of a client's customers, visitors or products.
CLIENT_PREDICTION_TABLES = (
    "customer_recommendations",
    "product_neighbors",
    "bundle_uptake",
    "customer_segments",
    "demand_forecast",
)

# Partition columns of the warehouse tables. Tables not listed here are unpartitioned.
PARTITION_COLUMN_TYPES = {"client": _LONG, "config": _LONG, "month": DateType()}
PARTITION_COLUMNS = {
    "sale_orders": ["client", "month"],
    "order_items": ["client", "month"],
    "bundle_requests": ["client", "month"],
    "archived_requests": ["client", "month"],
    "bundles": ["client"],
    "bundle_items": ["client"],
    "bundle_orders": ["client"],
    "products": ["client"],
    "staged_orders": ["client"],
    "staged_items": ["client"],
    "itemsets": ["config"],
    **dict.fromkeys(LARGE_REPORTS, ["config"]),
    **dict.fromkeys(CLIENT_PREDICTION_TABLES, ["client"]),
}


def with_partition_fields(
    schema: StructType, partition_cols: Sequence[str]
) -> StructType:
    """Return the schema with the partition columns appended."""
    return StructType(
        [
            *schema,
            *(
                StructField(name, PARTITION_COLUMN_TYPES[name])
                for name in partition_cols
            ),
        ]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to the schema, filling missing columns with null and dropping extra ones."""
    source_types = {field.name: field.dataType for field in df.schema}
    cast_cols = {
        field.name: (
            F.col(field.name) if field.name in source_types else F.lit(None)
        ).cast(field.dataType)
        for field in schema
        if source_types.get(field.name) != field.dataType
    }
    return df.withColumns(cast_cols).select(schema.names)


def primary_key(table: str) -> str:
    """Return the primary key column of a table that other tables can reference."""
    return SCHEMAS[table].names[0]


@dataclass(frozen=True)
class ForeignKey:
    """A column that references a parent table. If it is optional, 0 means no reference."""

    child: str
    column: str
    parent: str
    optional: bool = False


FOREIGN_KEYS = (
    ForeignKey("bundles", "config_id", "configs"),
    ForeignKey("bundle_items", "bundle_id", "bundles"),
    ForeignKey("bundle_items", "internal_product_id", "products"),
    ForeignKey("bundle_orders", "bundle_id", "bundles"),
    ForeignKey("itemsets", "existing_bundle_id", "bundles", optional=True),
    ForeignKey("order_items", "unique_order_id", "sale_orders"),
    ForeignKey("sale_orders", "customer_id", "shop_customers", optional=True),
)
