"""Regression of city-level oil price sensitivity on socioeconomic indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    max_by,
    stddev_samp,
    struct,
)

from tillscope.functions.statistics import pearson, safe_determinant, solve_3x3
from tillscope.plans.inputs import city_days
from tillscope.plans.oil import oil_correlation
from tillscope.sources.parquet import read_table
from tillscope.sources.tables import CITY_INDICATORS

INDICATORS = ("population", "income", "oil_job_share")


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the indicators from each city's latest report. Nulls are not filled from older reports."""
    return reports.groupBy("city").agg(
        *(max_by(name, "report_id").alias(name) for name in INDICATORS)
    )


def fit_indicator_effects(sensitivity: DataFrame, indicators: DataFrame) -> DataFrame:
    """Regress the cities' oil ``correlation`` on the three indicators, using cities where all four are non-null.

    Returns one row per ``indicator``. ``correlation`` is its pairwise correlation with the sensitivity, and ``effect``
    is the change in sensitivity per standard deviation, holding the other indicators fixed. ``r_squared`` is the share
    of between-city variance explained by the full model. The last two are null if the indicators are collinear.
    """
    cities = (
        sensitivity.join(indicators, "city").select(*INDICATORS, "correlation").dropna()
    )
    *xs, y = (col(name).cast("double") for name in cities.columns)
    moments = cities.agg(
        count("*").alias("n_cities"),
        stddev_samp(y).alias("_spread"),
        array(*(array(*(pearson(x, other) for x in xs)) for other in [*xs, y])).alias(
            "_correlations"
        ),
    )
    *corr_xx, corr_xy = [
        [col("_correlations")[i][j] for j in range(3)] for i in range(4)
    ]
    betas = solve_3x3(corr_xx, corr_xy, safe_determinant(corr_xx))
    r_squared = sum(beta * r for beta, r in zip(betas, corr_xy, strict=True)).alias(
        "r_squared"
    )
    structs = (
        struct(
            lit(name).alias("indicator"),
            r.alias("correlation"),
            (beta * col("_spread")).alias("effect"),
        )
        for name, r, beta in zip(INDICATORS, corr_xy, betas, strict=True)
    )
    results = moments.select("n_cities", r_squared, inline(array(*structs)))
    return results.select("indicator", "n_cities", "correlation", "effect", "r_squared")


def explain_city_oil_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how well population, income and oil job share explain the correlation of city sales with oil prices."""
    indicators = get_latest_reports(read_table(spark, data_dir, CITY_INDICATORS))
    return fit_indicator_effects(
        oil_correlation(city_days(spark, data_dir), ["city"]), indicators
    )
