"""Materialized tables that the dashboard and analysts can query without rereading the sources."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, grouping, lit, trunc, when

from tillscope.functions.calendar import YEAR_MONTH, year_and_month
from tillscope.functions.flags import has_promotion, is_national_holiday
from tillscope.plans.consolidation import EVENT_TYPE, join_stores
from tillscope.plans.facts import HOLIDAY_FLAG, mean_sales, roll_up, total_sales
from tillscope.plans.inputs import (
    SERIES_KEYS,
    load_clean_table,
    load_sales_facts,
    load_wide_sales_by_date,
)
from tillscope.plans.oil import SLUMP_YEARS
from tillscope.sources.monthly import MonthlyTable
from tillscope.sources.parquet import write_table
from tillscope.sources.scratch import output_folder
from tillscope.sources.tables import STORES

# The dashboard's drill-down hierarchies, each from coarse to fine. A level is named after its finest column.
_DRILL_PATHS = {
    "place_level": ("state", "city"),
    "time_level": YEAR_MONTH,
    "family_level": ("family",),
}


def _level_name(hierarchy: tuple[str, ...]) -> Column:
    return coalesce(
        *(when(grouping(name) == 0, name) for name in reversed(hierarchy)), lit("all")
    )


def sales_cube(facts: DataFrame) -> DataFrame:
    """Compute row counts, total sales and average sales for every combination of drill-down levels.

    Rolled-up columns are null, and the level columns distinguish these from nulls in the data. Facts are
    pre-aggregated to the finest grain, so only those few rows are replicated for the 18 grouping sets.
    """
    levels = [
        [hierarchy[:depth] for depth in range(len(hierarchy) + 1)]
        for hierarchy in _DRILL_PATHS.values()
    ]
    grouping_sets = [
        [name for level in combination for name in level]
        for combination in product(*levels)
    ]
    dimensions = grouping_sets[-1]
    return (
        roll_up(facts, "state", "city", *year_and_month(), "family")
        .groupingSets(grouping_sets, *dimensions)
        .agg(
            *(
                _level_name(hierarchy).alias(name)
                for name, hierarchy in _DRILL_PATHS.items()
            ),
            F.sum("n_rows").alias("n_rows"),
            total_sales(),
            mean_sales().alias("avg_sales"),
        )
        .select(*_DRILL_PATHS, *dimensions, "n_rows", "total_sales", "avg_sales")
    )


def select_years_with_flags(
    wide: MonthlyTable, start_year: int, end_year: int
) -> DataFrame:
    """Read an inclusive year range and add holiday and promotion flags. Other years' partitions are not scanned."""
    return wide.read(
        list(product(range(start_year, end_year + 1), range(1, 13)))
    ).select(
        "id",
        "date",
        *year_and_month(),
        "store_nbr",
        "family",
        "sales",
        is_national_holiday(EVENT_TYPE).alias(HOLIDAY_FLAG),
        has_promotion().alias("has_promotion"),
    )


def dashboard_sales_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sales cube for the dashboard's drill-downs by location, time and product family."""
    monthly = roll_up(
        load_sales_facts(spark, data_dir, *SERIES_KEYS),
        *SERIES_KEYS,
        trunc("date", "month").alias("date"),
    )
    facts = join_stores(monthly, load_clean_table(spark, data_dir, STORES))
    return write_table(sales_cube(facts), f"{output_folder(spark, out_dir)}/sales_cube")


def extract_wide_years(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: tuple[int, int] = SLUMP_YEARS,
) -> DataFrame:
    """Write the wide table partitioned by month and return the ``years`` range with holiday and promotion flags."""
    path = f"{output_folder(spark, out_dir)}/wide_by_month"
    wide = MonthlyTable.create(
        load_wide_sales_by_date(spark, data_dir), path, gathered=True
    )
    return select_years_with_flags(wide, *years)
