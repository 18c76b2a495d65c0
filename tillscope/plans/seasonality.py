"""Weekly and annual sales seasonality, and year-over-year growth."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, when

from tillscope.functions.arithmetic import percent_change
from tillscope.functions.calendar import iso_weekday, month_number, year_and_month
from tillscope.plans.facts import roll_up, total_sales
from tillscope.plans.inputs import (
    load_daily_facts,
    load_sales_facts,
    load_sales_records,
)


def compute_weekday_profiles(facts: DataFrame) -> DataFrame:
    """Compute mean sales per family and weekday, and their ratio to the family's mean over all its rows."""
    family_window = Window.partitionBy("family")
    weekday_mean = try_divide("sales", "n_sales")
    family_mean = try_divide(
        F.sum("sales").over(family_window), F.sum("n_sales").over(family_window)
    )
    return roll_up(facts, "family", iso_weekday().alias("weekday")).select(
        "family",
        "weekday",
        weekday_mean.alias("avg_sales"),
        try_divide(weekday_mean, family_mean).alias("weekday_index"),
    )


def _aggregate_by_store_month(df: DataFrame) -> DataFrame:
    return df.groupBy("store_nbr", *year_and_month()).agg(total_sales())


def _over_month_window(agg_expr: Column, start: int, end: int) -> Column:
    """Evaluate ``agg_expr`` per store over a range frame from calendar month offset ``start`` to ``end``."""
    return agg_expr.over(
        Window.partitionBy("store_nbr").orderBy(month_number()).rangeBetween(start, end)
    )


def compute_yearly_growth(facts: DataFrame) -> DataFrame:
    """Compute year-over-year growth in each store's monthly sales; null if the prior-year month has no rows."""
    return (
        _aggregate_by_store_month(facts)
        .withColumn("prior_sales", _over_month_window(F.max("total_sales"), -12, -12))
        .withColumn(
            "pct_change", percent_change(col("total_sales"), col("prior_sales"))
        )
    )


def decompose_trend_and_seasonality(records: DataFrame) -> DataFrame:
    """Apply classical multiplicative decomposition to each store's monthly totals.

    ``trend`` is the centred 12-month moving average, which spans 13 months with the endpoints at half weight, and is
    null unless all 13 have rows. ``seasonal_index`` is the mean ratio of total to trend for that month of the year.
    """
    sales = F.sum("total_sales")
    has_full_window = _over_month_window(count("*"), -6, 6) == 13
    trend = when(
        has_full_window,
        (_over_month_window(sales, -6, 6) + _over_month_window(sales, -5, 5)) / 24,
    )
    seasonal_index = avg(try_divide("total_sales", "trend")).over(
        Window.partitionBy("store_nbr", "month")
    )
    return (
        _aggregate_by_store_month(records)
        .withColumn("trend", trend)
        .withColumn("seasonal_index", seasonal_index)
    )


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each family's day-of-week sales profile."""
    return compute_weekday_profiles(load_daily_facts(spark, data_dir, "family"))


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's monthly year-over-year sales growth, which controls for seasonality."""
    return compute_yearly_growth(load_sales_facts(spark, data_dir, "store_nbr"))


def decompose_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each store's monthly sales into a trend and a multiplicative seasonal index."""
    return decompose_trend_and_seasonality(
        load_sales_records(spark, data_dir, "store_nbr", "date", "sales")
    )
