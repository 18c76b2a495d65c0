"""Audits for consistency between source tables and for violations of their intended grain."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lag,
    lit,
    row_number,
    when,
)

from tillscope.functions.arithmetic import total
from tillscope.functions.calendar import year_and_month
from tillscope.operators.joins import broadcast_daily_aggregates
from tillscope.plans.inputs import (
    SERIES_KEYS,
    load_clean_lookups,
    load_clean_table,
    load_grouped_records,
    store_days,
)
from tillscope.sources.parquet import read_table
from tillscope.sources.tables import (
    DAILY_SALES,
    HOLIDAY_EVENTS,
    OIL_PRICES,
    STORE_TRANSACTIONS,
    STORES,
)

# Maps each unmatched-record metric to its lookup table and join keys.
_EXPECTED_MATCHES = {
    "n_no_transactions": (STORE_TRANSACTIONS, ["store_nbr", "date"]),
    "n_no_store": (STORES, ["store_nbr"]),
    "n_no_oil": (OIL_PRICES, ["date"]),
}


def audit_joins(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Return monthly row counts and sales before and after the holiday join, and unmatched counts per lookup.

    Takes store-day aggregates, so the wide table is never built. A lookup row with null values still counts as a match.
    """
    for metric, (table, join_keys) in _EXPECTED_MATCHES.items():
        df = df.join(
            lookups[table.name].select(*join_keys, lit(True).alias(metric)),
            join_keys,
            "left",
        )
    df = df.join(
        broadcast_daily_aggregates(
            lookups[HOLIDAY_EVENTS.name], count("*").alias("_events")
        ),
        "date",
        "left",
    )
    fanout = coalesce("_events", lit(1))
    n_records = col("n_records")
    return df.groupBy(*year_and_month()).agg(
        total(n_records).alias("n_records"),
        total(n_records * fanout).alias("n_wide_rows"),
        total("sales").alias("sales_before"),
        total(col("sales") * fanout).alias("sales_after"),
        *(
            total(when(col(metric).isNull(), n_records)).alias(metric)
            for metric in ("n_no_store", "n_no_transactions", "n_no_oil")
        ),
    )


def grain_conflicts(records: DataFrame) -> DataFrame:
    """Return the (date, store, family) keys that have more than one distinct record."""
    key_stats = records.groupBy("date", *SERIES_KEYS).agg(
        count("*").alias("n_records"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.min("sales").alias("min_sales"),
        F.max("sales").alias("max_sales"),
    )
    return key_stats.filter(col("n_records") > 1)


def find_unmatched_days(daily_totals: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the store-days present in only one of the two tables; ``missing_from`` names the other."""
    has_sales = col("n_records").isNotNull()
    has_transactions = col("_counted").isNotNull()
    return (
        daily_totals.join(
            transactions.withColumn("_counted", lit(True)),
            ["store_nbr", "date"],
            "full",
        )
        .filter(has_sales != has_transactions)
        .select(
            "store_nbr",
            "date",
            when(has_sales, STORE_TRANSACTIONS.name)
            .otherwise(DAILY_SALES.name)
            .alias("missing_from"),
            when(has_sales, coalesce("sales", lit(0.0))).alias("total_sales"),
            "transactions",
        )
    )


def find_reporting_gaps(sales: DataFrame) -> DataFrame:
    """Return the ranges of missing dates between each store's consecutive reporting dates.

    ``n_trading_days`` counts the missing dates on which another store reported. It is derived from row numbers in the
    chain-wide calendar, so gaps are never exploded into days. Both windows have at most one row per date per partition.
    """
    reports = sales.select("store_nbr", "date").distinct()
    calendar = (
        reports.select("date")
        .distinct()
        .withColumn("_place", row_number().over(Window.orderBy("date")))
    )
    store_window = Window.partitionBy("store_nbr").orderBy("date")
    previous_date = lag("date").over(store_window)
    previous_index = lag("_place").over(store_window)
    gaps = reports.join(
        broadcast_daily_aggregates(calendar, F.max("_place").alias("_place")), "date"
    ).select(
        "store_nbr",
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("date", 1).alias("gap_end"),
        (datediff("date", previous_date) - 1).alias("n_days"),
        (col("_place") - previous_index - 1).alias("n_trading_days"),
    )
    return gaps.filter(col("n_days") > 0)


def consolidation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per month how much join fan-out inflates the wide table and how many records have no lookup match."""
    return audit_joins(store_days(spark, data_dir), load_clean_lookups(spark, data_dir))


def sales_grain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales recorded under more than one id, which dropping exact duplicates does not catch."""
    return (
        load_grouped_records(spark, data_dir, SERIES_KEYS, "date", "sales")
        .map(grain_conflicts)
        .union()
    )


def unmatched_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store-days with sales but no transaction count, or vice versa."""
    return find_unmatched_days(
        store_days(spark, data_dir),
        load_clean_table(spark, data_dir, STORE_TRANSACTIONS),
    )


def store_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's reporting gaps, with their length and the number of days on which other stores traded."""
    return find_reporting_gaps(read_table(spark, data_dir, DAILY_SALES))
