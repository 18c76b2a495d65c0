"""The wide table: sales records enriched with store attributes, transaction counts, oil prices and holiday events.

All lookups are left joins against cleaned tables, so unmatched sales get nulls and are never dropped. No join hints
are used: stores and transactions grow with the store count, so Spark broadcasts them only while they are small.
"""

from collections.abc import Callable, Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame

from tillscope.functions.calendar import on_days
from tillscope.operators.joins import look_up
from tillscope.operators.slices import Slices
from tillscope.sources.tables import (
    HOLIDAY_EVENTS,
    OIL_PRICES,
    STORE_TRANSACTIONS,
    STORES,
)

LOOKUP_TABLES = (STORES, STORE_TRANSACTIONS, OIL_PRICES, HOLIDAY_EVENTS)
STORE_DAY = ("store_nbr", "date")

# Name of the event type column in the wide table, where ``type`` is the store type.
EVENT_TYPE = "type_right"


def join_stores(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the store's city, state, type and cluster. For sales records, call this via ``enrich_by_store_day``."""
    return look_up(df, stores, ["store_nbr"])


def join_transactions(df: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add the store-day's transaction count, which is repeated on every row of that store-day."""
    return look_up(df, transactions, STORE_DAY)


def join_oil(df: DataFrame, oil: DataFrame) -> DataFrame:
    """Add the oil price for the exact date. Non-trading days stay null."""
    return look_up(df, oil, ["date"])


def join_holidays(df: DataFrame, events: DataFrame) -> DataFrame:
    """Join each row to every event on its date, regardless of the event's location.

    The join fans out: two events on a date produce two rows, and every total over the wide table counts both.
    """
    return look_up(df, events.withColumnRenamed("type", EVENT_TYPE), ["date"])


def enrich_by_store_day(
    data: DataFrame | Slices, enrich: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``enrich`` to the distinct store-days of ``data`` and join the result back. ``data`` is read twice.

    Store-day lookups have no hot keys, as each store has at most one key per day. Regardless of the number or size
    of the lookup tables, ``data`` is shuffled at most once, and each store's rows are distributed by date.
    ``Slices`` input keeps its partitioning.
    """
    if isinstance(data, Slices):
        return data.described(("date", "store_nbr"), enrich)
    return look_up(data, enrich(data.select(*STORE_DAY).distinct()), STORE_DAY)


def consolidate(
    sales: DataFrame | Slices,
    lookups: Mapping[str, DataFrame],
    days: Collection[date] | None = None,
) -> DataFrame:
    """Build the wide table from sales records and the cleaned lookup tables.

    If the records are known to fall on certain ``days``, pass them to read only those days' transactions.
    """
    transactions = lookups[STORE_TRANSACTIONS.name]

    def join_lookups(store_days: DataFrame) -> DataFrame:
        wide = join_stores(store_days, lookups[STORES.name])
        wide = join_transactions(
            wide, transactions if days is None else transactions.filter(on_days(days))
        )
        return join_holidays(
            join_oil(wide, lookups[OIL_PRICES.name]), lookups[HOLIDAY_EVENTS.name]
        )

    return enrich_by_store_day(sales, join_lookups)
