"""Column expressions for monetary amounts, counts and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def sum_money(amount: str, where: str = "true") -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 if there are none.

    A plain sum of doubles depends on row order, so equal revenues could rank differently between
    runs. Amounts are therefore summed as integer ten-thousandths, which doubles represent exactly,
    and the remainder (smaller fractions, NaN, infinities) is summed separately. Unlike a decimal
    sum, this keeps the speed of doubles, does not overflow and propagates NaN.
    """
    filtered_amount = f"if({where}, {amount}, NULL)"
    scaled_amount = (
        f"if(abs({filtered_amount}) < 1e11, rint({filtered_amount} * 1e4), 0D)"
    )
    return expr(
        f"coalesce(sum({scaled_amount}) / 1e4 + sum({filtered_amount} - {scaled_amount} / 1e4), 0D)"
    )


def paid_revenue() -> Column:
    """Sum order totals, excluding failed payments."""
    return sum_money("total_amount", where="NOT is_failed")


def round_to_cents(amount: Column | str) -> Column:
    """Round to two decimal places, with ties rounded away from zero."""
    return F.round(expr(amount) if isinstance(amount, str) else amount, 2)


def line_total(quantity: str = "quantity", price: str = "price") -> str:
    """Return the SQL expression for quantity times price, rounded to cents with ties away from zero.

    In double precision, 3 * 1.005 falls just below the half cent, so the price is cast to decimal first.
    NaN, infinities and prices that overflow the decimal type fall back to double arithmetic.
    """
    decimal_total = f"round(cast({quantity} AS decimal(10, 0)) * try_cast({price} AS decimal(27, 17)), 2)"
    return f"coalesce(double({decimal_total}), round({quantity} * {price}, 2))"


def count_where(condition: str) -> Column:
    """Count the rows for which ``condition`` is true."""
    return expr(f"count(if({condition}, 1, NULL))")


def sum_or_zero(column: str) -> Column:
    """Sum an integer column, returning 0 if it has no non-null values."""
    return expr(f"coalesce(sum({column}), 0L)")


def percent(numerator: str, denominator: str) -> Column:
    """Return the ratio as an uncapped percentage rounded to two decimal places, or null if ``denominator`` is 0."""
    return expr(f"round(try_divide(({numerator}) * 100D, {denominator}), 2)")


def is_finite(amount: str) -> Column:
    """Return whether ``amount`` is neither NaN nor infinite, or null for null input."""
    return expr(f"abs({amount}) < double('Infinity')")
