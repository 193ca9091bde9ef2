"""Exact decimal arithmetic on prices and revenue."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import TOTAL_TYPE

EXACT_PRICE_TYPE = "decimal(38,18)"
"""Wide enough for any unit price within the range of ``TOTAL_TYPE``."""


def coalesce_zero(amount: Column, decimal_type: str) -> Column:
    """Replace a null amount with zero without widening its decimal type."""
    return F.coalesce(amount, F.expr(f"CAST(0 AS {decimal_type})"))


def cast_decimal_or_fail(
    amount: str, decimal_type: str, product_col: str = "product_id"
) -> Column:
    """Cast the SQL expression ``amount`` to ``decimal_type``, rounding half away from zero.

    Overflow fails the job with an error identifying the product, regardless of ANSI mode.
    """
    error_message = (
        f"concat('amount too large for {decimal_type}, product ', {product_col})"
    )
    return F.expr(
        f"coalesce(try_cast({amount} AS {decimal_type}), raise_error({error_message}))"
    )


def revenue(quantity: str, exact_price: str, decimal_type: str) -> Column:
    """Multiply quantity by the full-precision price and round to cents. Fail only if the result overflows.

    Spark's decimal multiplication is exact up to 38 digits. Wider prices are split into integer and fractional
    parts and multiplied separately. Both parts have the same sign, so splitting does not affect rounding.
    """
    units = f"CAST({quantity} AS decimal(9,0))"
    direct_expr = (
        f"try_cast({units} * try_cast({exact_price} AS decimal(28,18)) AS {TOTAL_TYPE})"
    )
    integer_part = f"IF({exact_price} < 0, ceil({exact_price}), floor({exact_price}))"
    split_expr = f"{units} * {integer_part} + round({units} * CAST({exact_price} % 1 AS decimal(18,18)), 2)"
    return cast_decimal_or_fail(
        f"IF({quantity} = 0, 0, coalesce({direct_expr}, {split_expr}))", decimal_type
    )


def total(column: str) -> Column:
    """Sum a column and cast the result to ``TOTAL_TYPE``. Return 0 for empty input."""
    return F.expr(f"CAST(coalesce(sum({column}), 0) AS {TOTAL_TYPE})")


def percent_change(current: str, previous: str) -> Column:
    """Return the signed percentage change from ``previous``, or null if ``previous`` is 0."""
    return F.expr(
        f"try_divide(100 * CAST({current} - {previous} AS double), CAST({previous} AS double))"
    )


def exceeds_mean(amount: str, factor: float, total_amount: str, count: str) -> Column:
    """Check whether ``amount > factor * total_amount / count``, cross-multiplying to keep the comparison exact."""
    return F.expr(f"{amount} * {count} > {Decimal(str(factor)):f}BD * {total_amount}")
