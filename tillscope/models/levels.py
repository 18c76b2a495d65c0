"""Per-series sales statistics: smoothed level, sigma-clipped mean and linear trend. Null sales are ignored."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    max_by,
    when,
)

from tillscope.functions.calendar import day_number
from tillscope.functions.statistics import (
    exceeds_with_tolerance,
    regression_slope,
    regression_prediction,
)
from tillscope.operators.groups import Groups
from tillscope.operators.joins import join_null_safe
from tillscope.operators.series import POSITION, Series
from tillscope.plans.inputs import SERIES_KEYS, load_grouped_records
from tillscope.sources.scratch import materialize

SMOOTHING_WEIGHT = 0.3
CLIP_DEVIATIONS = 3
CLIP_PASSES = 5


def compute_smoothed_levels(
    series: Groups, alpha: float = SMOOTHING_WEIGHT
) -> DataFrame:
    """Compute each series' final level under simple exponential smoothing, initialized with its first value.

    The recurrence is unrolled into a weighted sum, so a series of any length is aggregated in parallel: the p-th
    value from the end has weight ``alpha * (1 - alpha) ** (p - 1)``, and the first also gets the remaining weight.
    """
    newest_first = Series.ordered(series, desc("date"), desc("id")).rows()
    sales, decay = col("sales"), lit(1 - alpha)
    level = F.sum(sales * alpha * decay ** (col(POSITION) - 1)) + max_by(
        sales, POSITION
    ) * decay ** count("*")
    return newest_first.groupBy(*series.by).agg(
        count("*").alias("n_values"),
        F.max("date").alias("last_date"),
        least(greatest(level, F.min(sales)), F.max(sales)).alias("level"),
    )


def compute_clipped_means(
    series: Groups, n_sigma: float = CLIP_DEVIATIONS, n_passes: int = CLIP_PASSES
) -> DataFrame:
    """Compute each series' sigma-clipped mean, with its value counts before and after clipping.

    Each pass permanently removes values more than ``n_sigma`` sample standard deviations from the mean of the
    remaining values. Once a pass removes nothing, all later passes are no-ops.
    """
    value = col("_kept")

    def mask_outliers(mean: Column, stddev: Column) -> Column:
        is_outlier = (stddev > 0) & exceeds_with_tolerance(
            n_sigma * stddev, F.abs(value - mean)
        )
        return when(is_outlier, None).otherwise(value)

    def clip_small_groups(df: DataFrame) -> DataFrame:
        series_window = Window.partitionBy(*series.by)
        for _ in range(n_passes):
            df = df.withColumns(
                {
                    "_mean": avg(value).over(series_window),
                    "_spread": F.stddev(value).over(series_window),
                }
            )
            df = df.withColumn(
                "_kept", mask_outliers(col("_mean"), col("_spread"))
            ).drop("_mean", "_spread")
        return df

    def clip_large_groups(df: DataFrame) -> DataFrame:
        df = materialize(df, "long-series")
        for _ in range(n_passes):
            moments = df.groupBy(*series.by).agg(
                avg(value).alias("_mean"), F.stddev(value).alias("_spread")
            )
            df = join_null_safe(df, materialize(moments, "moments"), series.by)
            df = df.withColumn(
                "_kept", mask_outliers(col("_mean"), col("_spread"))
            ).drop("_mean", "_spread")
        return df

    def summarize(df: DataFrame) -> DataFrame:
        return df.groupBy(*series.by).agg(
            count("*").alias("n_values"),
            count(value).alias("n_kept"),
            avg(value).alias("baseline"),
        )

    values = series.map(lambda df: df.select(*series.by, col("sales").alias("_kept")))
    return values.map(clip_small_groups, clip_large_groups).map(summarize).union()


def trend_lines(records: DataFrame) -> DataFrame:
    """Fit a linear trend per series. Return its slope and fitted value on the last date; null with a single date."""
    day, sales = day_number(), col("sales")
    return records.groupBy(*SERIES_KEYS).agg(
        count("*").alias("n_values"),
        regression_slope(day, sales).alias("slope_per_day"),
        regression_prediction(day, sales, at=F.max(day)).alias("fitted_last"),
    )


def _load_non_null_sales(spark: SparkSession, data_dir: str) -> Groups:
    series = load_grouped_records(spark, data_dir, SERIES_KEYS, "date", "sales")
    return series.map(lambda records: records.filter(col("sales").isNotNull()))


def smooth_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the current sales level per store and family using exponential smoothing."""
    return compute_smoothed_levels(_load_non_null_sales(spark, data_dir))


def clipped_sales_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline sales per store and family, excluding outliers such as spikes and data entry errors."""
    return compute_clipped_means(_load_non_null_sales(spark, data_dir))


def sales_trend_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear sales trend per store and family."""
    return _load_non_null_sales(spark, data_dir).map(trend_lines).union()
