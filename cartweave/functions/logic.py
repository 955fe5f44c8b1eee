"""Null-safe boolean logic for conditions on nullable columns."""

from pyspark.sql import Column


def null_as_false(condition: Column) -> Column:
    """Treat a null condition as false, so that negating it selects all remaining rows."""
    return condition.eqNullSafe(True)
