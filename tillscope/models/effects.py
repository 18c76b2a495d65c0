"""Models that separate confounded sales effects: promotions, holidays and oil price; store and date fixed effects."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    element_at,
    exp,
    from_json,
    inline,
    lit,
    log,
    size,
    struct,
    when,
)

from tillscope.functions.calendar import day_number
from tillscope.functions.flags import has_promotion
from tillscope.functions.statistics import safe_determinant, solve_3x3, varies
from tillscope.plans.consolidation import join_holidays, join_oil
from tillscope.plans.facts import HOLIDAY_FLAG, wide_to_facts
from tillscope.plans.inputs import load_clean_table, load_sales_records, store_days
from tillscope.sources.scratch import materialize
from tillscope.sources.tables import HOLIDAY_EVENTS, OIL_PRICES

INDEX_ITERATIONS = 10


def fit_family_effects(wide_df: DataFrame) -> DataFrame:
    """Fit a per-family least-squares regression of sales on promotion, national holiday and oil price.

    Rows with a missing input are skipped, and the effects are null if the predictors are constant or collinear. A
    single aggregation computes means and covariances, then Cramer's rule solves each family's three normal equations.
    """
    predictors = {
        "promo_effect": has_promotion(),
        "holiday_effect": col(HOLIDAY_FLAG),
        "oil_effect": col("dcoilwtico"),
    }
    xs = [predictor.cast("double") for predictor in predictors.values()]
    y = col("sales")
    moments = (
        wide_to_facts(wide_df.dropna(subset=["sales", "onpromotion", "dcoilwtico"]))
        .groupBy("family")
        .agg(
            count("*").alias("n_rows"),
            array_min(array(*map(varies, xs))).alias("_all_vary"),
            array(*map(avg, [*xs, y])).alias("_means"),
            array(
                *(array(*(covar_pop(x, other) for x in xs)) for other in [*xs, y])
            ).alias("_covariances"),
        )
    )
    *cov_xx, cov_xy = [[col("_covariances")[i][j] for j in range(3)] for i in range(4)]
    with_det = moments.withColumn(
        "_determinant", when(col("_all_vary"), safe_determinant(cov_xx))
    )
    effects = dict(
        zip(predictors, solve_3x3(cov_xx, cov_xy, col("_determinant")), strict=True)
    )
    intercept = element_at("_means", -1) - sum(
        col(name) * col("_means")[i] for i, name in enumerate(predictors)
    )
    return with_det.withColumns(effects).select(
        "family", "n_rows", intercept.alias("intercept"), *predictors
    )


def _mean_residual(date_effects: Mapping[int, float]) -> Column:
    """Return the mean residual over a store's ``days`` after subtracting ``date_effects``, keyed by day number."""
    min_day = min(date_effects, default=0)
    max_day = max(date_effects, default=0)
    # Use a single JSON literal to avoid a JVM call for each of thousands of days.
    effects_json = json.dumps(
        [date_effects.get(day) for day in range(min_day, max_day + 1)]
    )
    effects = from_json(lit(effects_json), "array<double>")
    residual_sum = aggregate(
        "days",
        lit(0.0),
        lambda acc, entry: acc + entry.y - effects[entry.day - min_day],
    )
    return residual_sum / size("days")


def fit_store_indexes(df: DataFrame, n_iterations: int = INDEX_ITERATIONS) -> DataFrame:
    """Decompose log store-day totals into date and store effects, and return each store's as a multiplicative index.

    Store effects start at 0. Each iteration sets the date effects to the mean residual given the store effects, then
    vice versa. Only days with a positive total are used. Each store's days are collected into one row, bounded by
    the date range, so an iteration is a single scan that shuffles at most one row per date and task.
    """
    log_sales = df.filter(col("sales") > 0).select(
        "store_nbr", day_number().alias("day"), log("sales").alias("y")
    )
    stores = log_sales.groupBy("store_nbr").agg(
        collect_list(struct("day", "y")).alias("days")
    )
    stores = materialize(stores, "observations")
    store_effect = lit(0.0)
    for _ in range(n_iterations):
        observations = stores.withColumn("store_effect", store_effect).select(
            "store_effect", inline("days")
        )
        date_effects = observations.groupBy("day").agg(
            avg(col("y") - col("store_effect"))
        )
        store_effect = _mean_residual(dict(date_effects.collect()))
    n_days = size("days").cast("bigint").alias("n_days")
    return stores.select("store_nbr", n_days, exp(store_effect).alias("sales_index"))


def sales_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the marginal effects of promotions, national holidays and the oil price on each family's sales."""
    records = load_sales_records(
        spark, data_dir, "date", "family", "sales", "onpromotion"
    )
    with_oil = join_oil(records, load_clean_table(spark, data_dir, OIL_PRICES))
    return fit_family_effects(
        join_holidays(with_oil, load_clean_table(spark, data_dir, HOLIDAY_EVENTS))
    )


def calendar_adjusted_store_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's sales index relative to the chain, controlling for the dates on which it traded."""
    return fit_store_indexes(store_days(spark, data_dir))
