"""Column expressions for money, intervals, tenure and pricing.

Money stays decimal and rounds half-up (Spark's ``round`` on decimals); durations are computed
from whole seconds between timestamps without time zone, so they do not depend on the session zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidelake.functions.text import col_of

SECONDS_PER_DAY = 86400


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end (negative when end is earlier); NULL if either is."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))


def days_between(start: Column | str, end: Column | str, scale: int = 2, precision: int = 10) -> Column:
    """Seconds / 86,400 rounded half-up, as a decimal."""
    secs = seconds_between(start, end).cast("decimal(20,0)")
    return F.round(secs / F.lit(SECONDS_PER_DAY), scale).cast(f"decimal({precision},{scale})")


def add_duration(start: Column | str, end: Column | str) -> tuple[Column, Column]:
    """(duration in days at 2 places, NULL while open; 0/1 returned flag)."""
    return days_between(start, end), F.when(col_of(end).isNotNull(), 1).otherwise(0)


def clip_days(start: Column | str, end: Column | str, lo: str, hi: str) -> Column:
    """Days of overlap of [start, end) with [lo, hi), at least 0, rounded to 2 places.

    An open interval (NULL end) runs to ``hi``; a NULL start counts from ``lo``.
    """
    lo_c = F.lit(lo).cast("timestamp_ntz")
    hi_c = F.lit(hi).cast("timestamp_ntz")
    clipped_end = F.least(F.coalesce(col_of(end), hi_c), hi_c)
    clipped_start = F.greatest(F.coalesce(col_of(start), lo_c), lo_c)
    secs = F.greatest(seconds_between(clipped_start, clipped_end), F.lit(0)).cast("decimal(20,0)")
    return F.round(secs / F.lit(SECONDS_PER_DAY), 2).cast("decimal(10,2)")


def whole_years(since: Column | str, as_of: str) -> Column:
    """Whole calendar years from ``since`` to ``as_of``, at least 0; 0 when since is NULL."""
    years = F.floor(F.months_between(F.lit(as_of).cast("date"), col_of(since)) / 12).cast("int")
    return F.greatest(F.coalesce(years, F.lit(0)), F.lit(0))


def band(value: Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """First match wins: ``labels[i]`` when value < bounds[i]; the last label otherwise (and for NULL)."""
    expr = F.lit(labels[-1])
    for bound, label in reversed(list(zip(bounds, labels[:-1]))):
        expr = F.when(value < F.lit(bound), F.lit(label)).otherwise(expr)
    return expr


def band_from(value: Column, floors: Sequence[float], labels: Sequence[str], default: str) -> Column:
    """First match wins on descending floors: label i when value >= floors[i]; default otherwise."""
    expr = F.lit(default)
    for floor_, label in reversed(list(zip(floors, labels))):
        expr = F.when(value >= F.lit(floor_), F.lit(label)).otherwise(expr)
    return expr


def money(c: Column | str, precision: int = 18) -> Column:
    """A double or text amount as an exact 2-place decimal (half-up)."""
    return F.round(col_of(c).cast("decimal(38,6)"), 2).cast(f"decimal({precision},2)")


def add_tax(amount: Column | str, rate_pct: float, round_to: int | None = 2) -> Column:
    """Tax-inclusive amount: amount * (100 + rate) / 100, rounded half-up when asked."""
    taxed = col_of(amount) * F.lit(100 + rate_pct).cast("decimal(10,4)") / F.lit(100)
    return F.round(taxed, round_to) if round_to is not None else taxed


def member_price(amount: Column | str, discount_pct: float) -> Column:
    return F.round(col_of(amount) * F.lit(100 - discount_pct).cast("decimal(10,4)") / F.lit(100), 2)


def taxed_price(amount: Column | str, tax_pct: float) -> Column:
    return F.round(col_of(amount) * F.lit(100 + tax_pct).cast("decimal(10,4)") / F.lit(100), 2)


def delivery_fee(amount: Column | str, free_above: float, flat: float) -> Column:
    """0 at or above the free-delivery threshold, the flat fee below it."""
    return F.when(col_of(amount) >= F.lit(free_above), F.lit(0)).otherwise(F.lit(flat))


def loyalty_points(amount: Column | str, per: int = 100) -> Column:
    """Floor of amount / per (a true floor, also for negative amounts)."""
    return F.floor(col_of(amount) / F.lit(per)).cast("bigint")


def half_up_quotient(total: Column, divisor: Column, scale: int) -> Column:
    """total / divisor rounded once, half-up, to ``scale`` places; NULL for a NULL or zero divisor.

    Spark's decimal division cuts the quotient to a few places first, so rounding it again can turn
    0.00499 into 0.01. Here the quotient is a whole number of units of the last place, found by
    integer division of exact decimals.
    """
    count = F.nullif(divisor, F.lit(0))
    twice, double = total * F.lit(2 * 10 ** scale), count * F.lit(2)
    units = F.call_function("div", F.abs(twice) + F.abs(count), F.abs(double))
    sign = F.when((total < 0) != (count < 0), -1).otherwise(1)
    return (units * sign).cast("decimal(30,0)") / F.lit(10 ** scale).cast(f"decimal({scale + 1},0)")


def half_up_mean(value: Column | str, scale: int) -> Column:
    """The mean of the non-NULL values of a group, rounded once."""
    return half_up_quotient(F.sum(value), F.count(value), scale)
