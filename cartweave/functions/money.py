"""Exact decimal arithmetic on prices, totals and discounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

TOTAL_TYPE = DecimalType(28, 4)

_AMOUNT_QUANTUM = Decimal("0.0001")
_INTEGRAL_DECIMAL_TYPE = DecimalType(38, 0)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0. Uses a tinyint literal to avoid widening the column type."""
    return F.coalesce(value, F.lit(0).cast("tinyint"))


def line_total() -> Column:
    """Return unit price times quantity for an order line, or null if either is null."""
    return multiply_amount(F.col("product_price"), F.col("quantity"))


def multiply_amount(amount: Column, quantity: Column) -> Column:
    """Multiply an amount by a quantity and cast the result to ``TOTAL_TYPE``."""
    return (amount * quantity).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Aggregate: sum the amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Aggregate: sum the amounts, returning 0 if there are none."""
    return coalesce_zero(total(amount))


def order_discount() -> Column:
    """Return the absolute order discount, or 0 if missing. Clients send it with either sign."""
    return F.abs(coalesce_zero("discount_amount"))


def prorate(amount: Column, part: Column, whole: Column) -> Column:
    """Compute ``amount * part / whole`` to four decimals, or null if ``whole`` is 0.

    Ties round away from zero. Spark reduces the scale of high-precision decimal products and
    quotients, and double rounding can be off by one in the last digit. Using integer
    ten-thousandths keeps every step exact.
    """
    numerator = _units(amount) * _units(part)
    denominator = _units(whole)
    # Adding the remainder before truncating rounds up exactly when it is at least half the divisor.
    adjusted = numerator + F.try_mod(numerator, denominator)
    units = F.try_divide(adjusted - F.try_mod(adjusted, denominator), denominator)
    return (units.cast(DecimalType(28, 0)) * F.lit(_AMOUNT_QUANTUM)).cast(TOTAL_TYPE)


def percentage(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole`` to four decimals, or null if ``whole`` is 0."""
    return prorate(F.lit(100), part, whole)


def apply_percentage(amount: Column, percent: Column) -> Column:
    """Return the given percentage of an amount, rounded to four decimals."""
    return prorate(amount, percent, F.lit(100))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _units(amount: Column) -> Column:
    return (amount.cast(TOTAL_TYPE) * 10_000).cast(_INTEGRAL_DECIMAL_TYPE)
