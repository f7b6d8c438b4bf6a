"""Exact monetary arithmetic. Amounts are always decimals and are never converted to floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def _cast_or_raise(value: Column | str, decimal_type: str) -> Column:
    value = F.coalesce(value, F.lit(0))
    return F.coalesce(
        value.try_cast(decimal_type),
        F.raise_error(f"An amount is too large for {decimal_type}"),
    )


def amount(value: Column | str) -> Column:
    """Cast to the mart amount type, replacing null with 0.00. Overflow fails the job regardless of ANSI mode."""
    return _cast_or_raise(value, AMOUNT_TYPE)


def total(value: Column | str) -> Column:
    """Like `amount`, but cast to the wider decimal type used for sums over a mart."""
    return _cast_or_raise(value, TOTAL_TYPE)


def line_revenue() -> Column:
    """Return an order item's revenue: quantity times the price paid, not the list price."""
    return F.expr("quantity * unit_price")


def avg_order_value(revenue_col: str, order_count_col: str) -> Column:
    """Return the average order value, rounded half up to the cent, or null if there are no orders."""
    return F.round(F.try_divide(revenue_col, order_count_col), 2).cast(AMOUNT_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid the precision loss of decimal division. Return null if `denominator` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
