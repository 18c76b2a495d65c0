"""Four-week sales and transaction forecasts, for the holdout period and for the four weeks after it."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    date_add,
    date_sub,
    greatest,
    isnull,
    lit,
    log1p,
    sin,
    when,
)

from tillscope.functions.calendar import day_number, iso_weekday
from tillscope.functions.flags import NATIONAL, has_promotion
from tillscope.incremental.versions import newest_versions
from tillscope.models.demand import ORIGIN, DemandModel, DemandSpec
from tillscope.operators.joins import join_as_of, join_null_safe
from tillscope.operators.slices import Slices
from tillscope.plans.holidays import with_store_holidays
from tillscope.plans.inputs import (
    RECORD_COLUMNS,
    SERIES_KEYS,
    load_clean_table,
    load_records_by_store,
)
from tillscope.plans.promotion_plan import PLAN_KEYS, get_latest_plan_entries
from tillscope.sources.files import read_metadata, write_metadata
from tillscope.sources.parquet import read_table
from tillscope.sources.scratch import materialize, output_folder, scratch_scope
from tillscope.sources.tables import (
    DAILY_SALES,
    OIL_PRICES,
    PROMOTION_PLAN,
    SALES_FEED,
    STORE_TRANSACTIONS,
)

HORIZON_DAYS = 28
LEVEL_HALF_LIFE_DAYS = 28

_DAYS_PER_YEAR = 365.25

# Oil prices are divided by this many dollars to match the scale of the other features.
_OIL_PRICE_UNIT = 50


def _indicator(condition: Column) -> Column:
    return when(condition, 1.0).otherwise(0.0)


def _calendar_features() -> dict[str, Column]:
    years = day_number() / _DAYS_PER_YEAR
    scope = col("holiday_scope")
    return {
        **{f"weekday_{day}": _indicator(iso_weekday() == day) for day in range(1, 8)},
        "season_sine": sin(years * math.tau),
        "season_cosine": cos(years * math.tau),
        "trend": years,
        "national_holiday": _indicator(scope == NATIONAL),
        "local_holiday": _indicator(scope != NATIONAL),
    }


def transactions_spec() -> DemandSpec:
    """Return the spec for store transactions: weekday, season, trend and holiday features, pooled by store type."""
    return DemandSpec(
        target="transactions",
        series=("store_nbr", "type"),
        pool=("type",),
        inputs=("holiday_scope",),
        features=_calendar_features(),
        half_lives={"forecast": LEVEL_HALF_LIFE_DAYS},
    )


def sales_spec() -> DemandSpec:
    """Return the spec for series sales: calendar, promotion and oil price features, pooled by family across stores."""
    features = {
        **_calendar_features(),
        "promoted": _indicator(has_promotion()),
        "promotion_breadth": log1p(greatest("onpromotion", lit(0))),
        "oil_price": coalesce(col("dcoilwtico") / _OIL_PRICE_UNIT, lit(0.0)),
        "oil_unknown": _indicator(isnull("dcoilwtico")),
    }
    return DemandSpec(
        target="sales",
        series=SERIES_KEYS,
        pool=("family",),
        inputs=("holiday_scope", "onpromotion", "dcoilwtico"),
        features=features,
        half_lives={"forecast": LEVEL_HALF_LIFE_DAYS},
    )


def holdout_start(df: DataFrame) -> Column:
    """Return the start of the 28-day holdout ending on the latest date, as a literal; null if ``df`` is empty."""
    (first_day,) = df.agg(date_sub(F.max("date"), HORIZON_DAYS - 1)).first()
    return lit(first_day).cast("date")


def with_model_inputs(
    spark: SparkSession,
    data_dir: str,
    records: DataFrame | Slices,
    as_of: str | None = None,
) -> DataFrame:
    """Enrich historical or planned sales records with holidays and the latest oil price, materialized for reuse.

    If ``as_of`` (yyyy-MM-dd) is given, oil prices after that date are ignored.
    """
    enriched = with_store_holidays(spark, data_dir, records).select(
        *records.columns, "holiday_scope"
    )
    oil = read_table(spark, data_dir, OIL_PRICES).filter(
        col("date") <= as_of if as_of else lit(True)
    )
    return materialize(
        join_as_of(enriched, oil, "dcoilwtico", read_on="oil_date").drop("oil_date"),
        "model-inputs",
    )


def _forecast_holdout(df: DataFrame, spec: DemandSpec, path: str) -> DataFrame:
    df = df.withColumn(ORIGIN, holdout_start(df))
    return DemandModel.train(df, spec, path).predict(
        df.filter(col("date") >= col(ORIGIN))
    )


def forecast_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a sales model with the last four weeks held out, and return those records with forecasts."""
    path = f"{output_folder(spark, out_dir)}/sales_model"
    with scratch_scope() as persist:
        inputs = with_model_inputs(
            spark, data_dir, load_records_by_store(spark, data_dir)
        )
        return persist(
            _forecast_holdout(inputs, sales_spec(), path).select(
                *RECORD_COLUMNS, "forecast"
            ),
            "forecasts",
        )


def forecast_store_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a transactions model with the last four weeks held out, and return their forecasts and actuals."""
    counts = with_store_holidays(
        spark, data_dir, load_clean_table(spark, data_dir, STORE_TRANSACTIONS)
    )
    path = f"{output_folder(spark, out_dir)}/transactions_model"
    with scratch_scope() as persist:
        forecasts = _forecast_holdout(
            materialize(counts, "model-inputs"), transactions_spec(), path
        )
        return persist(
            forecasts.select("store_nbr", "date", "transactions", "forecast"),
            "forecasts",
        )


def _days_after(day: str | None, n_days: int) -> Column:
    return date_add(lit(day).cast("date"), n_days)


def train_planning_model(spark: SparkSession, data_dir: str, path: str) -> None:
    """Train a sales model on the full history and save it under ``path``, along with its last training date."""
    (last_day,) = (
        read_table(spark, data_dir, DAILY_SALES)
        .agg(F.max("date").cast("string"))
        .first()
    )
    with scratch_scope():
        history = with_model_inputs(
            spark, data_dir, load_records_by_store(spark, data_dir), last_day
        )
        DemandModel.train(
            history.withColumn(ORIGIN, _days_after(last_day, 1)), sales_spec(), path
        )
    write_metadata(spark, f"{path}/last_day", last_day)


def forecast_plan(
    spark: SparkSession, data_dir: str, path: str, plan_entries: DataFrame
) -> DataFrame:
    """Return the saved model's ``forecast`` for each date, store and family in the next four weeks of a plan.

    This does not retrain or read sales, so many plans can be evaluated quickly.
    """
    last_day = read_metadata(spark, f"{path}/last_day")
    in_horizon = col("date").between(
        _days_after(last_day, 1), _days_after(last_day, HORIZON_DAYS)
    )
    latest_entries = get_latest_plan_entries(plan_entries.filter(in_horizon))
    inputs = with_model_inputs(spark, data_dir, latest_entries, last_day)
    return (
        DemandModel.load(spark, sales_spec(), path)
        .predict(inputs)
        .select(*PLAN_KEYS, "onpromotion", "forecast")
    )


def forecast_planned_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast the four weeks after the last sale from the promotion plan, and join actuals from the sales feed."""
    path = f"{output_folder(spark, out_dir)}/planning_model"
    train_planning_model(spark, data_dir, path)
    forecasts = forecast_plan(
        spark, data_dir, path, read_table(spark, data_dir, PROMOTION_PLAN)
    )
    actuals = newest_versions(read_table(spark, data_dir, SALES_FEED)).groupBy(
        *PLAN_KEYS
    )
    return join_null_safe(
        forecasts, actuals.agg(F.sum("sales").alias("actual")), PLAN_KEYS, "left"
    )
