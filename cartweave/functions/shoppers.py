"""Column expressions that classify requests and orders by page type, cohort and order status."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartweave.functions.text import parse_canonical_ids, is_non_empty
from cartweave.settings import ACCEPTED_STATUSES, CONTROL_SUFFIXES

CONTROL = "control"
TREATMENT = "treatment"
# Page types in the request log.
PRODUCT_PAGE = "catalog_product_view"
CART_PAGE = "checkout_cart"


def is_page_type(page_type: str) -> Column:
    """Check whether a request came from the given page type."""
    return F.lower("page_type") == page_type


def bundles_shown() -> Column:
    """Check whether a request returned at least one bundle. Never null."""
    return is_non_empty("bundle_id_list")


def offered_bundle_ids() -> Column:
    """Return the distinct bundle ids served for a request, in their original order."""
    return F.array_distinct(parse_canonical_ids("bundle_id_list"))


def normalize_visitor_id(col_name: str) -> Column:
    """Lowercase a visitor id for comparison. Returns null for anonymous visitors."""
    return F.when(is_non_empty(col_name), F.lower(col_name))


def assign_cohort(
    col_name: str, control_suffixes: Sequence[str] = CONTROL_SUFFIXES
) -> Column:
    """Assign an A/B test cohort from the last character of the visitor id. Null if anonymous."""
    in_control = F.lower(F.substring(col_name, -1, 1)).isin(
        [s.lower() for s in control_suffixes]
    )
    return F.when(in_control, CONTROL).when(is_non_empty(col_name), TREATMENT)


def in_cohort(cohort: str) -> Column:
    """Check whether the row belongs to the given cohort."""
    return F.col("cohort") == cohort


def is_accepted_order(statuses: Sequence[str] = ACCEPTED_STATUSES) -> Column:
    """Check whether an order's status counts as a sale, ignoring case."""
    return F.lower("order_status").isin([status.lower() for status in statuses])


def has_customer() -> Column:
    """Check whether an order belongs to a known customer rather than a guest."""
    return F.col("customer_id") > 0
