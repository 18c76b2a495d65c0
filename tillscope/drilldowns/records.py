"""Record-level sales reports with a single enrichment each, for when the full wide table is not needed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_divide

from tillscope.functions.calendar import in_years, iso_weekday, year_and_month
from tillscope.functions.flags import has_promotion, is_national_holiday
from tillscope.operators.joins import join_day_offsets, expand_day_offsets
from tillscope.plans.consolidation import (
    EVENT_TYPE,
    STORE_DAY,
    enrich_by_store_day,
    join_holidays,
    join_oil,
    join_stores,
    join_transactions,
)
from tillscope.plans.facts import HOLIDAY_FLAG, rows_to_facts, roll_up, weight_by_events
from tillscope.plans.holidays import DAYS_AROUND, get_holiday_dates
from tillscope.plans.inputs import (
    RECORD_COLUMNS,
    load_clean_table,
    load_grouped_records,
    load_sales_records,
    load_wide_sales,
)
from tillscope.plans.oil import SLUMP_YEARS
from tillscope.sources.parquet import read_table
from tillscope.sources.tables import (
    DAILY_SALES,
    HOLIDAY_EVENTS,
    OIL_PRICES,
    STORE_TRANSACTIONS,
    STORES,
)

# Descriptive aliases for wide table columns that inherit cryptic or conflicting names from their sources.
_READABLE_NAMES = {
    "onpromotion": "items_on_promotion",
    "type": "store_type",
    "cluster": "store_cluster",
    "dcoilwtico": "oil_price",
    EVENT_TYPE: "event_type",
}

# Default values that replace nulls in charts.
_CHART_DEFAULTS = {"family": "UNKNOWN", "sales": 0.0, "onpromotion": 0}


def sales_with_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sales record with its store's location and format."""
    stores_df = load_clean_table(spark, data_dir, STORES)
    return enrich_by_store_day(
        load_sales_records(spark, data_dir), lambda df: join_stores(df, stores_df)
    )


def sales_with_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales records to transaction counts on store and date."""
    transactions_df = load_clean_table(spark, data_dir, STORE_TRANSACTIONS)
    return (
        load_grouped_records(spark, data_dir, STORE_DAY)
        .map(lambda df: join_transactions(df, transactions_df))
        .union()
    )


def sales_with_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales records to cleaned oil prices on exact date."""
    return join_oil(
        load_sales_records(spark, data_dir),
        load_clean_table(spark, data_dir, OIL_PRICES),
    )


def sales_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales records to events on date, showing the fan-out that adds rows to the wide table."""
    return join_holidays(
        load_sales_records(spark, data_dir),
        load_clean_table(spark, data_dir, HOLIDAY_EVENTS),
    )


def sales_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add year, month and ISO weekday columns to the sales records."""
    return load_sales_records(spark, data_dir).select(
        "*", *year_and_month(), iso_weekday().alias("weekday")
    )


def sales_with_promotion_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the promotion flag to sales records; it is null for those excluded from promotion comparisons."""
    return load_sales_records(spark, data_dir).withColumn(
        "has_promotion", has_promotion()
    )


def sales_with_holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales records to events and add the national holiday flag used in holiday comparisons."""
    return sales_with_events(spark, data_dir).withColumn(
        HOLIDAY_FLAG, is_national_holiday(EVENT_TYPE)
    )


def sales_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in sales records with default values, so that charts do not drop those rows."""
    return load_sales_records(spark, data_dir).fillna(_CHART_DEFAULTS)


def sales_per_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with its sales divided by the transaction count for its store and date."""
    per_receipt = try_divide("sales", "transactions").alias("per_receipt")
    return sales_with_transactions(spark, data_dir).select(*RECORD_COLUMNS, per_receipt)


def readable_wide_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table with descriptive column names."""
    return load_wide_sales(spark, data_dir).withColumnsRenamed(_READABLE_NAMES)


def slump_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales records from the oil slump years, which are the input to the lagged correlations."""
    return load_sales_records(spark, data_dir).filter(in_years(*SLUMP_YEARS))


def national_holiday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales records used in the national holiday means, each with its matching event."""
    return sales_with_events(spark, data_dir).filter(is_national_holiday(EVENT_TYPE))


def national_holiday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national holiday dates that have sales records."""
    sales_df = read_table(spark, data_dir, DAILY_SALES)
    events_df = read_table(spark, data_dir, HOLIDAY_EVENTS)
    return get_holiday_dates(
        weight_by_events(roll_up(rows_to_facts(sales_df), "date"), events_df)
    )


def days_near_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three days before and after each national holiday that has sales, with their day offsets."""
    return expand_day_offsets(national_holiday_dates(spark, data_dir), DAYS_AROUND)


def sales_near_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales records from the three days before and after national holidays, once per matching holiday."""
    return join_day_offsets(
        load_sales_records(spark, data_dir),
        national_holiday_dates(spark, data_dir),
        DAYS_AROUND,
    )
