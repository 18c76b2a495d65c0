"""Holiday effects on sales: national holidays over the wide table, and store-level holidays over sales records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit, when

from tillscope.functions.flags import LOCAL, NATIONAL, REGIONAL, is_observed
from tillscope.operators.joins import join_day_offsets
from tillscope.operators.ranking import sort_rows
from tillscope.operators.slices import Slices
from tillscope.plans.consolidation import enrich_by_store_day, join_stores
from tillscope.plans.facts import (
    HOLIDAY_FLAG,
    compare_means,
    mean_sales,
    rows_to_facts,
    roll_up,
)
from tillscope.plans.inputs import (
    RECORD_COLUMNS,
    load_clean_table,
    load_daily_facts,
    load_sales_records,
)
from tillscope.sources.scratch import materialize
from tillscope.sources.tables import HOLIDAY_EVENTS, STORES

# Day offsets to compare, relative to a holiday.
DAYS_AROUND = (-3, -2, -1, 1, 2, 3)

# Store columns that locale_name must match for each event scope, ordered from broadest to narrowest scope.
_SCOPE_PLACES = {NATIONAL: [], REGIONAL: ["state"], LOCAL: ["city"]}


def holiday_and_normal_means(facts: DataFrame) -> DataFrame:
    """Compute mean sales for national-holiday rows and for all other rows."""
    return facts.groupBy(HOLIDAY_FLAG).agg(mean_sales().alias("avg_sales"))


def get_holiday_dates(facts: DataFrame) -> DataFrame:
    """Return the distinct national holiday dates that have sales rows."""
    return facts.filter(HOLIDAY_FLAG).select("date").distinct()


def means_around_holidays(
    facts: DataFrame, offsets: Sequence[int] = DAYS_AROUND
) -> DataFrame:
    """Compute mean sales per family at each day offset from a national holiday.

    A day near several holidays counts once for each, even if it is a holiday itself. ``facts`` is scanned twice.
    """
    return (
        join_day_offsets(
            roll_up(facts, "date", "family"), get_holiday_dates(facts), offsets
        )
        .groupBy("family", "day_offset")
        .agg(mean_sales().alias("avg_sales"))
        .orderBy(asc_nulls_last("family"), "day_offset")
    )


def family_holiday_effects(facts: DataFrame) -> DataFrame:
    """Compute each family's percent change from non-holiday to national-holiday mean sales, sorted descending."""
    effects = compare_means(
        facts, ["family"], col(HOLIDAY_FLAG), "avg_holiday", "avg_normal"
    )
    return sort_rows(effects, "pct_change", "family")


def with_applicable_events(df: DataFrame, events: DataFrame) -> DataFrame:
    """Enrich rows with the observed events matching their date, city and state, preserving the row count.

    ``n_events`` is the number of matches and ``holiday_scope`` is their broadest scope, or null if there are none.
    Events are pre-aggregated by date and location, which turns the lookup into three many-to-one equi-joins.
    """
    joined = df
    for scope, location_cols in _SCOPE_PLACES.items():
        event_counts = (
            events.filter(is_observed() & (col("locale") == scope))
            .groupBy(
                "date", *(col("locale_name").alias(name) for name in location_cols)
            )
            .agg(count("*").alias(f"_{scope}"))
        )
        joined = joined.join(event_counts, ["date", *location_cols], "left")
    n_events = sum(coalesce(f"_{scope}", lit(0)) for scope in _SCOPE_PLACES)
    broadest_scope = coalesce(
        *(when(col(f"_{scope}") > 0, scope) for scope in _SCOPE_PLACES)
    )
    return joined.select(
        *df.columns,
        n_events.cast("int").alias("n_events"),
        broadest_scope.alias("holiday_scope"),
    )


def compute_city_holiday_effects(scoped_facts: DataFrame) -> DataFrame:
    """Compute local and regional holiday uplift per city, excluding national holidays and null cities."""
    scope = col("holiday_scope")
    facts = scoped_facts.filter(col("city").isNotNull() & ~scope.eqNullSafe(NATIONAL))
    return compare_means(
        facts, ["city"], scope.isNotNull(), "avg_holiday", "avg_normal"
    )


def with_store_holidays(
    spark: SparkSession, data_dir: str, rows: DataFrame | Slices
) -> DataFrame:
    """Enrich rows with their store's attributes and the events that the store observes on their date."""
    stores = load_clean_table(spark, data_dir, STORES)
    events = load_clean_table(spark, data_dir, HOLIDAY_EVENTS)
    return enrich_by_store_day(
        rows,
        lambda store_days: with_applicable_events(
            join_stores(store_days, stores), events
        ),
    )


def holiday_vs_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare chain-wide mean sales on national holidays and on other days."""
    return holiday_and_normal_means(load_daily_facts(spark, data_dir))


def holiday_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean sales per family on the days before and after national holidays."""
    return means_around_holidays(
        materialize(load_daily_facts(spark, data_dir, "family"), "family-days")
    )


def holiday_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product families by sales uplift on national holidays."""
    return family_holiday_effects(load_daily_facts(spark, data_dir, "family"))


def scoped_holiday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated sales records with the count and scope of the holidays observed by their store."""
    records = load_sales_records(spark, data_dir, *RECORD_COLUMNS)
    return with_store_holidays(spark, data_dir, records).select(
        *RECORD_COLUMNS, "n_events", "holiday_scope"
    )


def local_holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's sales uplift on its local and regional holidays."""
    facts = rows_to_facts(
        load_sales_records(spark, data_dir, "date", "store_nbr", "sales")
    )
    return compute_city_holiday_effects(
        with_store_holidays(spark, data_dir, roll_up(facts, "store_nbr", "date"))
    )
