"""Column expressions for exact, engine-independent arithmetic.

Money stays in decimals and durations in integer microseconds for as long as
possible; a double is produced by exactly one division at the end.  That keeps
results identical whatever the partitioning or summation order, which a plain
``avg`` over doubles does not guarantee.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

MONEY = "decimal(18,2)"
MEASURE = "decimal(18,4)"
COORDINATE = "decimal(18,15)"


def elapsed_micros(start: Column, end: Column) -> Column:
    """Signed wall-clock time from ``start`` to ``end`` in microseconds; NULL if either is NULL."""
    # The difference of zone-less timestamps is exact, and its decimal form counts seconds with all six places.
    return ((end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast("decimal(18,6)") * F.lit(1_000_000)).cast("bigint")


def elapsed_hours(start: Column, end: Column) -> Column:
    """Signed fractional hours from ``start`` to ``end``."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_HOUR))


def elapsed_days(start: Column, end: Column) -> Column:
    """Signed fractional days from ``start`` to ``end``."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_DAY))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def money_cents(amount: Column) -> Column:
    """A two-decimal amount as whole cents (bigint)."""
    return (amount * F.lit(100)).cast("bigint")


def mean_money(total: Column, count: Column) -> Column:
    """Mean of money values from their exact decimal total and count.

    The total is turned into cents and divided once by ``100 * count``; a zero
    count gives NULL.
    """
    return F.try_divide(money_cents(total).cast("double"), (count * F.lit(100)).cast("double"))


def mean_of_micros(total_micros: Column, count: Column, unit_micros: int) -> Column:
    """Mean duration in ``unit_micros`` units from a microsecond total and a count."""
    return F.try_divide(total_micros.cast("double"), count.cast("double") * F.lit(float(unit_micros)))


def rounded_mean_of_micros(total_micros: Column, count: Column, unit_micros: int) -> Column:
    """Mean duration rounded to 2 decimals, halves away from zero, computed exactly.

    With ``n`` the microsecond total and ``d = count * unit``, the rounded
    hundredths are ``(200|n| + d) div 2d`` with the sign of ``n``.  Decimal
    arithmetic keeps the intermediate products from overflowing.
    """
    d = count.cast("decimal(38,0)") * F.lit(unit_micros).cast("decimal(20,0)")
    n = total_micros.cast("decimal(38,0)")
    hundredths = F.call_function("div", F.abs(n) * F.lit(200) + d, d * F.lit(2))
    signed = F.when(n < 0, -hundredths).otherwise(hundredths)
    return F.when(count > 0, signed.cast("double") / F.lit(100.0))


def round_half_away(value: Column, scale: int = 2) -> Column:
    """Round a decimal to ``scale`` places, halves away from zero."""
    return F.round(value, scale)
