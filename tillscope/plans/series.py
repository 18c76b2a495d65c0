"""Time series operations on sales. Each series is one product family in one store, ordered by date and then id."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, count, min_by, row_number, try_divide

from tillscope.functions.calendar import day_number
from tillscope.functions.flags import has_promotion
from tillscope.operators.groups import Groups
from tillscope.operators.joins import join_null_safe
from tillscope.operators.series import POSITION, Series
from tillscope.plans.inputs import RECORD_COLUMNS, SERIES_KEYS, load_grouped_records

LAG_ROWS = (1, 7)
ROLLING_DAYS = (7, 28)
DAYS_BEFORE_PROMOTION = 7


def _series_date_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEYS).orderBy(day_number())


def _aggregate_by_series_day(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per series and date, so series size is bounded by date range rather than record count."""
    sales_aggs = F.sum("sales").alias("_sum"), count("sales").alias("_n")
    return records.groupBy(*SERIES_KEYS, "date").agg(*sales_aggs, *extra_aggs)


def _rolling_mean(start: int, end: int) -> Column:
    window = _series_date_window().rangeBetween(start, end)
    return try_divide(F.sum("_sum").over(window), F.sum("_n").over(window))


def with_trailing_means(
    series: Groups, window_days: tuple[int, ...] = ROLLING_DAYS
) -> DataFrame:
    """Add ``avg_<n>d`` per window size: the series' mean sales over the n calendar days ending on the record's date.

    Null sales and missing days are ignored, not treated as zero. All records on a date count and get the same means.
    """

    def compute_from_records(records: DataFrame) -> DataFrame:
        return records.withColumns(
            {
                f"avg_{n}d": avg("sales").over(
                    _series_date_window().rangeBetween(1 - n, 0)
                )
                for n in window_days
            }
        )

    def compute_from_daily_totals(records: DataFrame) -> DataFrame:
        join_keys = [*SERIES_KEYS, "date"]
        means = _aggregate_by_series_day(records).select(
            *join_keys,
            *(_rolling_mean(1 - n, 0).alias(f"avg_{n}d") for n in window_days),
        )
        return join_null_safe(records, means, join_keys)

    return series.map(compute_from_records, compute_from_daily_totals).union()


def promotion_runs(
    records: DataFrame, days_before: int = DAYS_BEFORE_PROMOTION
) -> DataFrame:
    """Return one row per run of consecutive promoted days in a series, with mean sales during and before the run.

    A day is promoted if any of its records is. A day with no records, or only null promotion counts, ends a run.
    """
    daily_totals = _aggregate_by_series_day(
        records, bool_or(has_promotion()).alias("_promoted")
    )
    promoted_days = daily_totals.withColumn(
        "_before", _rolling_mean(-days_before, -1)
    ).filter("_promoted")
    # Gaps and islands: day number minus row number is constant across consecutive days, so it identifies the run.
    return (
        promoted_days.withColumn(
            "_run", day_number() - row_number().over(_series_date_window())
        )
        .groupBy(*SERIES_KEYS, "_run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("n_days"),
            try_divide(F.sum("_sum"), F.sum("_n")).alias("avg_during"),
            min_by("_before", "date").alias("avg_before"),
        )
        .drop("_run")
    )


def _load_sales_series(spark: SparkSession, data_dir: str) -> Series:
    return Series.ordered(
        load_grouped_records(spark, data_dir, SERIES_KEYS, *RECORD_COLUMNS),
        "date",
        "id",
    )


def interpolate_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales records, interpolating null sales from the surrounding non-null values in each series."""
    return _load_sales_series(spark, data_dir).interpolate("sales").drop(POSITION)


def fill_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales records with forward- and backward-filled sales per series, with no limit on gap length."""
    return _load_sales_series(spark, data_dir).fill("sales").drop(POSITION)


def lag_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales records with sales lagged by one and seven rows within each series."""
    return (
        _load_sales_series(spark, data_dir)
        .shift("sales", {f"lag_{n}": n for n in LAG_ROWS})
        .drop(POSITION)
    )


def rolling_sales_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales records with their series' trailing 7-day and 28-day mean sales."""
    return with_trailing_means(
        load_grouped_records(spark, data_dir, SERIES_KEYS, *RECORD_COLUMNS)
    )


def promotion_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each promotion's start and end dates, with mean sales during it and in the preceding week."""
    return (
        load_grouped_records(spark, data_dir, SERIES_KEYS).map(promotion_runs).union()
    )
