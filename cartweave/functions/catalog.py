"""Column expressions for product eligibility, pricing and bundle status."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartweave.functions.logic import null_as_false
from cartweave.functions.money import coalesce_zero

# Status codes for bundles and products.
ACTIVE = 1
INACTIVE = 0
# Visibility value for products without their own product page.
HIDDEN_VISIBILITY = "Not Visible Individually"
# Column in ``configs``: the maximum percentage by which a recommendation may exceed its anchor's price.
PRICE_LIMIT = "affordability_upsell_price_limit"


def is_active() -> Column:
    """Check whether a bundle is active."""
    return F.col("status_code") == ACTIVE


def is_enabled() -> Column:
    """Check whether a product is enabled by both the service and the client."""
    return (F.col("product_status") == ACTIVE) & (
        F.col("client_product_status") == ACTIVE
    )


def has_list_price() -> Column:
    """Check whether a product has a positive list price. A special price alone is not enough."""
    return F.col("price") > 0


def is_excluded() -> Column:
    """Check whether the product is excluded for the row's config. Never null."""
    return null_as_false(F.array_contains("excluded_config_ids", F.col("config_id")))


def is_sellable() -> Column:
    """Check whether the product is enabled, priced and not excluded for the row's config."""
    return is_enabled() & has_list_price() & ~is_excluded()


def is_visible() -> Column:
    """Check whether a product has its own product page. Null if its visibility is unknown."""
    return F.lower("visibility") != HIDDEN_VISIBILITY.lower()


def has_product_type(*product_types: str) -> Column:
    """Check whether the product type is one of ``product_types``, which must be lowercase."""
    return F.lower("product_type").isin(*product_types)


def effective_price() -> Column:
    """Return the special price if positive, falling back to the list price and then to 0."""
    special_price = F.col("special_price")
    return F.when(special_price > 0, special_price).otherwise(coalesce_zero("price"))


def price_ceiling(price: Column, limit_percent: Column) -> Column:
    """Return the maximum recommendation price for an anchor price. A null limit is treated as 0.

    The result is floored to four decimals. Prices have the same scale, so comparisons stay exact.
    """
    scaled_ceiling = price * (100 + coalesce_zero(limit_percent))
    return F.floor(scaled_ceiling / 100, 4)
