"""Sums, ratios and rounding. Money stays decimal throughout, and division by zero returns null.

String arguments are SQL expressions, usually just column names.
"""

from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,2)"


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.zeroifnull(F.sum(_to_column(value)))


def sum_preceding(value: str, order: str, *partition_cols: str) -> Column:
    """Return the running total per partition, sorted by ``order``, excluding the current row."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window) - F.col(value)


def to_money(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TYPE``, the type used for all monetary totals."""
    return _to_column(amount).cast(MONEY_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum an amount exactly, returning 0 for empty or all-null input."""
    return to_money(total(amount))


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents."""
    return (to_money(amount) * 100).cast("bigint")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null if the denominator is zero or null."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def ceiling_div(count: Column, divisor: int) -> Column:
    """Divide an integer by a positive divisor and round up, using only integer arithmetic."""
    return F.call_function(
        "div", count + F.pmod(-count, F.lit(divisor)), F.lit(divisor)
    )


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the inclusive bounds."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def log_bucket(value: Column | str, buckets_per_log_unit: int) -> Column:
    """Return a value's log-scale bucket index. Buckets preserve order and widen away from zero."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * buckets_per_log_unit)


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities. Spark sorts NaN above infinity, so one test suffices."""
    return F.abs(value) < float("inf")


def rounded_ratio(
    numerator: str, denominator: str, places: int = 2, *, half_even: bool = False
) -> Column:
    """Divide two counts or amounts as decimals, rounding half away from zero or half to even.

    Spark already rounds decimal division, so double rounding would treat 0.00499999996 as a tie.
    Instead, truncate at one extra decimal place and append a sticky digit for any remainder.
    """
    dividend = f"CAST({numerator} AS {MONEY_TYPE}) * {10 ** (places + 1)}"
    divisor = f"nullif(CAST({denominator} AS {MONEY_TYPE}), 0)"
    truncated = (
        f"CAST(({dividend} - {dividend} % {divisor}) / {divisor} AS decimal(30,0))"
    )
    sticky_digit = f"CAST(sign({dividend} % {divisor}) * sign({divisor}) AS int)"
    quotient = F.expr(
        f"({truncated} * 10 + {sticky_digit}) * {Decimal(10) ** -(places + 2):f}"
    )
    return (F.bround if half_even else F.round)(quotient, places)


def percent(
    part: str, whole: str, places: int = 2, *, half_even: bool = False
) -> Column:
    """Return ``part`` as an exactly rounded percentage of ``whole``."""
    percentage = rounded_ratio(f"100.0 * ({part})", whole, places, half_even=half_even)
    return percentage.cast(f"decimal(18,{places})")


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation aggregate, or null (never NaN or an error) if undefined."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(both_vary & F.bool_and(is_finite(x) & is_finite(y)), coefficient)
