"""Date parts of the ``date`` column, and day and month filters that support predicate pushdown."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, month, unix_date, weekday, year

YEAR_MONTH = ("year", "month")

Month = tuple[int, int]


def year_and_month() -> list[Column]:
    """Return the ``year`` and ``month`` (1 to 12) columns."""
    return [year("date").alias("year"), month("date").alias("month")]


def iso_weekday() -> Column:
    """Return the ISO weekday, from 1 for Monday to 7 for Sunday."""
    return weekday("date") + 1


def day_number() -> Column:
    """Return days since the Unix epoch, for window frames measured in calendar days."""
    return unix_date("date")


def month_number() -> Column:
    """Return a sequential month index from ``year`` and ``month``, for window frames measured in months."""
    return col("year") * 12 + col("month")


def months_of(days: Iterable[date]) -> set[Month]:
    """Return the distinct (year, month) pairs in ``days``."""
    return {(day.year, day.month) for day in days}


def in_years(start_year: int, end_year: int) -> Column:
    """Check whether the date is in the inclusive year range. Unlike ``year(date)``, this pushes down to Parquet."""
    return col("date").between(date(start_year, 1, 1), date(end_year, 12, 31))


def on_days(days: Collection[date]) -> Column:
    """Check whether the date is one of ``days``."""
    # Build a single SQL expression to avoid one JVM call per date, as there may be thousands.
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return expr(f"date IN ({date_literals})") if days else lit(False)
