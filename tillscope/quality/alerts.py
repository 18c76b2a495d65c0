"""Outlier and anomaly detection for sales data."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, when

from tillscope.functions.calendar import day_number, iso_weekday
from tillscope.operators.joins import join_null_safe
from tillscope.operators.quantiles import exact_quantiles
from tillscope.plans.inputs import RECORD_COLUMNS, store_days
from tillscope.sources.parquet import read_table
from tillscope.sources.scratch import materialize
from tillscope.sources.tables import DAILY_SALES

# A record is an outlier if it is more than this many interquartile ranges (IQR) below Q1 or above Q3.
IQR_MULTIPLIER = 3

# Lookback for the same-weekday baseline, and the minimum number of those weeks that must have non-null sales.
BASELINE_WEEKS = 4
MIN_BASELINE_WEEKS = 3
ALERT_FACTOR = 2


def find_outlier_records(sales: DataFrame) -> DataFrame:
    """Return the distinct records outside their family's IQR bounds, with its exact quartiles ``q1`` and ``q3``."""
    values = sales.select("id", "family", "sales").distinct()
    quartiles = exact_quantiles(
        values, ["family"], "sales", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    q1 = col("q1")
    q3 = col("q3")
    value = col("sales")
    margin = IQR_MULTIPLIER * (q3 - q1)
    # Materialize the quartiles so Spark can size them for a broadcast join. Deduplicate last, when few rows remain.
    with_quartiles = join_null_safe(
        sales, materialize(quartiles, "quartiles"), ["family"]
    )
    return with_quartiles.filter(
        (value > q3 + margin) | (value < q1 - margin)
    ).distinct()


def find_weekday_anomalies(daily_totals: DataFrame) -> DataFrame:
    """Return the store-days whose total is over twice, or under half, the trailing mean for the same weekday.

    The baseline uses only earlier dates, so sales on later dates never invalidate an alert.
    """
    baseline_window = (
        Window.partitionBy("store_nbr", iso_weekday())
        .orderBy(day_number())
        .rangeBetween(-7 * BASELINE_WEEKS, -7)
    )
    totals = daily_totals.filter(col("sales").isNotNull()).select(
        "store_nbr",
        "date",
        col("sales").alias("total_sales"),
        avg("sales").over(baseline_window).alias("baseline"),
        count("sales").over(baseline_window).alias("_weeks"),
    )
    sales = col("total_sales")
    baseline = col("baseline")
    direction = when(sales > baseline * ALERT_FACTOR, "high").when(
        sales < baseline / ALERT_FACTOR, "low"
    )
    eligible = totals.filter(
        (col("_weeks") >= MIN_BASELINE_WEEKS) & (baseline > 0)
    ).drop("_weeks")
    return eligible.withColumn("direction", direction).filter(
        col("direction").isNotNull()
    )


def family_sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales records that are outliers within their product family."""
    return find_outlier_records(
        read_table(spark, data_dir, DAILY_SALES).select(*RECORD_COLUMNS)
    )


def sales_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store-days with sales far above or below the store's recent average for that weekday."""
    return find_weekday_anomalies(store_days(spark, data_dir))
