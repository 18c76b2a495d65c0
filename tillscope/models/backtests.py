"""Forecast backtesting: a seasonal naive baseline and per-family model selection."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    element_at,
    explode,
    greatest,
    least,
    lit,
    log1p,
    size,
    sqrt,
    struct,
    when,
)

from tillscope.functions.arithmetic import percent_change
from tillscope.functions.calendar import day_number, iso_weekday, year_and_month
from tillscope.models.demand import ORIGIN, DemandModel
from tillscope.models.forecasts import (
    HORIZON_DAYS,
    holdout_start,
    sales_spec,
    with_model_inputs,
)
from tillscope.operators.salting import SaltedGroups
from tillscope.plans.facts import mean_sales
from tillscope.plans.inputs import (
    SERIES_KEYS,
    load_grouped_records,
    load_records_by_store,
)
from tillscope.sources.scratch import materialize, output_folder

N_CUTOFFS = 3

# Candidate models and their hyperparameters, in days: lookback for the two means, level half-life for the demand model.
CANDIDATES = {
    "recent_mean": (28, 112),
    "weekday_mean": (28, 112),
    "demand_model": (7, 28, 112),
}


def last_week_forecasts(records: DataFrame) -> DataFrame:
    """Return daily ``actual`` sales per series with the seven-day lag as ``forecast``, where both are non-null."""
    daily_sales = (
        records.dropna(subset="sales")
        .groupBy(*SERIES_KEYS, "date")
        .agg(F.sum("sales").alias("actual"))
    )
    lag_window = (
        Window.partitionBy(*SERIES_KEYS).orderBy(day_number()).rangeBetween(-7, -7)
    )
    return daily_sales.withColumn("forecast", F.max("actual").over(lag_window)).dropna(
        subset="forecast"
    )


def compute_monthly_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error (MAE) and root mean squared logarithmic error (RMSLE) per family and month."""
    actual = col("actual")
    forecast = col("forecast")
    log_error = log1p(greatest(forecast, lit(0))) - log1p(greatest(actual, lit(0)))
    return forecasts.groupBy("family", *year_and_month()).agg(
        count("*").alias("n_scored"),
        avg(F.abs(forecast - actual)).alias("mae"),
        sqrt(avg(log_error * log_error)).alias("rmsle"),
    )


def _compact_old_history(df: DataFrame, first_cutoff: Column) -> DataFrame:
    """Aggregate sales older than the longest lookback into one row per series. ``n_sales`` counts records per row."""
    is_old = datediff(first_cutoff, "date") > max(
        *CANDIDATES["recent_mean"], *CANDIDATES["weekday_mean"]
    )
    recent = df.filter(~is_old).select(
        *SERIES_KEYS, "date", "sales", lit(1).alias("n_sales")
    )
    return recent.union(
        df.filter(is_old)
        .groupBy(*SERIES_KEYS)
        .agg(F.max("date"), F.sum("sales"), count("*"))
    )


def _with_mean_forecasts(test_df: DataFrame, history: DataFrame) -> DataFrame:
    """Add the mean-based forecasts and the series' overall mean as ``baseline``. Series without history are dropped."""
    keys = [ORIGIN, *SERIES_KEYS]
    age = datediff(ORIGIN, "date")

    def mean_where(condition: Column) -> Column:
        return coalesce(mean_sales(condition), mean_sales())

    recent_means = {
        f"recent_mean_{days}": mean_where(age <= days)
        for days in CANDIDATES["recent_mean"]
    }
    weekday_means = {
        f"weekday_mean_{days}": array(
            *(mean_where((age <= days) & (iso_weekday() == day)) for day in range(1, 8))
        )
        for days in CANDIDATES["weekday_mean"]
    }
    agg_exprs = {"baseline": mean_sales()} | recent_means | weekday_means
    means = history.groupBy(keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    with_means = SaltedGroups(test_df, keys, test_df.columns).look_up(means, "inner")
    return with_means.withColumns(
        {name: element_at(name, iso_weekday()) for name in weekday_means}
    )


def backtest_forecasts(
    df: DataFrame, path: str, n_cutoffs: int = N_CUTOFFS
) -> DataFrame:
    """Forecast the records in the four weeks after each cutoff with every candidate model, using only earlier data.

    Cutoffs are four weeks apart, and the last test period ends on the latest date. The cutoff is an extra grouping
    key, so all cutoffs are fitted in the same passes over ``df``. The fitted models are saved under ``path``.
    """
    last_cutoff = holdout_start(df)
    observed = df.dropna(subset="sales")
    cutoffs = [
        date_sub(last_cutoff, HORIZON_DAYS * offset)
        for offset in reversed(range(n_cutoffs))
    ]
    origins = array(*cutoffs)
    lead_days = datediff("date", ORIGIN)
    test_df = observed.filter(col("date") >= cutoffs[0]).withColumn(
        ORIGIN, explode(origins)
    )
    history = _compact_old_history(observed, cutoffs[0]).withColumn(
        ORIGIN, explode(origins)
    )
    test_df = _with_mean_forecasts(
        test_df.filter(lead_days.between(0, HORIZON_DAYS - 1)),
        history.filter(lead_days < 0),
    )
    half_lives = {f"demand_model_{days}": days for days in CANDIDATES["demand_model"]}
    spec = replace(
        sales_spec(),
        series=(ORIGIN, *SERIES_KEYS),
        pool=(ORIGIN, "family"),
        half_lives=half_lives,
    )
    next_cutoff = coalesce(*(when(col("date") < cutoff, cutoff) for cutoff in cutoffs))
    model = DemandModel.train(
        observed.withColumn(ORIGIN, next_cutoff), spec, path, origins
    )
    return model.predict(materialize(test_df, "tested-records"))


def select_best_model_per_family(forecasts: DataFrame) -> DataFrame:
    """Select the candidate with the lowest MAE per family and report its percent change from the baseline MAE."""

    def mae(forecast_col: str) -> Column:
        return avg(F.abs(col(forecast_col) - col("sales")))

    scores = [
        struct(
            mae(f"{model}_{days}").alias("mae"),
            lit(model).alias("model"),
            lit(days).alias("setting_days"),
        )
        for model, settings in CANDIDATES.items()
        for days in settings
    ]
    family_scores = forecasts.groupBy("family").agg(
        least(*scores).alias("_best"),
        size(collect_set(ORIGIN)).alias("n_cutoffs"),
        count("*").alias("n_scored"),
        mae("baseline").alias("baseline_mae"),
    )
    return family_scores.select(
        "family",
        "_best.model",
        "_best.setting_days",
        "n_cutoffs",
        "n_scored",
        "_best.mae",
        "baseline_mae",
    ).withColumn("pct_change", percent_change(col("mae"), col("baseline_mae")))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the weekly seasonal naive forecast, whose error is the benchmark for trained models."""
    series = load_grouped_records(spark, data_dir, SERIES_KEYS, "date", "sales")
    return compute_monthly_errors(series.map(last_week_forecasts).union())


def forecast_model_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the best model and hyperparameter for each family over the last three four-week periods."""
    path = f"{output_folder(spark, out_dir)}/backtest_models"
    inputs = with_model_inputs(spark, data_dir, load_records_by_store(spark, data_dir))
    return select_best_model_per_family(backtest_forecasts(inputs, path))
