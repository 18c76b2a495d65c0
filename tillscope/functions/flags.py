"""Business rules for holidays and promotions. String comparisons are case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

# Geographic scopes of a calendar event, from widest to narrowest.
NATIONAL = "National"
REGIONAL = "Regional"
LOCAL = "Local"

# Event type for a working day that would normally be a day off.
WORK_DAY = "Work Day"


def is_observed(event_type_col: str = "type") -> Column:
    """Check whether an event is observed on its date: neither a work day nor transferred. Null becomes false."""
    return coalesce((col(event_type_col) != WORK_DAY) & ~col("transferred"), lit(False))


def is_national_holiday(event_type_col: str = "type") -> Column:
    """Check whether an event is observed nationwide. Never null, so rows without an event are non-holidays."""
    return is_observed(event_type_col) & col("locale").eqNullSafe(NATIONAL)


def has_promotion(count_col: str = "onpromotion") -> Column:
    """Check whether any item in the family was on promotion; null if the count is null."""
    return col(count_col) > 0
