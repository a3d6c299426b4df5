"""Month arithmetic. Tables store months as ``YYYY-MM``; calculations use the month's start date.

Dates are fixed-width, so ``max`` over them uses Spark's hash aggregation, whereas ``max`` over
strings falls back to sort aggregation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    datediff,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    substring,
    year,
    zeroifnull,
)

MONTH_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"

# Recency bucket for each gap from -1 to 7 months; out-of-range gaps are clamped.
_BUCKET_BY_GAP = [1, 0, 1, 2, 3, 3, 4, 4, 5]
RECENCY_BUCKETS = sorted(set(_BUCKET_BY_GAP))


def period_start_date(period: Column) -> Column:
    """Return the first day of a ``YYYY-MM`` period."""
    return period.cast("date")


def date_to_period(date: Column) -> Column:
    """Format a date as a ``YYYY-MM`` period."""
    return substring(date.cast("string"), 1, 7)


def shift_period(period: Column, months: int) -> Column:
    """Shift a period by ``months`` calendar months; negative values shift backwards."""
    return date_to_period(add_months(period_start_date(period), months))


def months_after(month: Column, end_month: Column) -> Column:
    """Return the month start dates after ``month`` through ``end_month``, which must be later."""
    return sequence(add_months(month, 1), end_month, expr("INTERVAL 1 MONTH"))


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``."""
    return (year(end) - year(start)) * 12 + F.month(end) - F.month(start)


def months_since(month: Column, cutoff: str, slack_days: int = 2) -> Column:
    """Count the full 30-day intervals from ``month`` to the first day of ``cutoff``.

    The default slack of two days lets February count as a full month.
    """
    days = datediff(period_start_date(lit(cutoff)), month)
    return floor((days + slack_days) / 30).cast("int")


def recency_bucket(gap: Column) -> Column:
    """Bucket a gap in months: 1, 2, 3-4, 5-6 and 7+ map to buckets 1 to 5; 0 or null maps to 0."""
    index = least(greatest(zeroifnull(gap) + 1, lit(0)), lit(len(_BUCKET_BY_GAP) - 1))
    return get(lit(_BUCKET_BY_GAP), index)
