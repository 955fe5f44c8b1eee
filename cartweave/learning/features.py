"""Feature expressions shared across models."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_scale(value: Column | str) -> Column:
    """Apply ``ln(1 + value)`` to compress long-tailed counts. Nulls and negatives map to 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def main_category() -> Column:
    """Return a product's lowest category id, or null if it has none."""
    return F.array_min("category_ids")
