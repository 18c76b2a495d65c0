"""Sums, ratios and rounding for stable comparisons."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, log10, nanvl, rint, try_divide

# Number of reliable digits in a sum of doubles. The remaining digits depend on summation order.
SIGNIFICANT_DIGITS = 12


def total(value: Column | str) -> Column:
    """Aggregate: sum the non-null values, returning 0 instead of null if there are none."""
    return coalesce(F.sum(value), lit(0))


def percent_change(new: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``new``, or null if either is null or ``base`` is 0."""
    return try_divide(new - base, base) * 100


def settled(value: Column) -> Column:
    """Round ``value`` to ``SIGNIFICANT_DIGITS`` so that equal totals compare equal regardless of partitioning."""
    scale = F.pow(10.0, SIGNIFICANT_DIGITS - 1 - floor(log10(F.abs(value))))
    return coalesce(nanvl(try_divide(rint(value * scale), scale), value), value)
