"""Correlation between sales and the oil price, a key driver of the country's economy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tillscope.functions.calendar import YEAR_MONTH, in_years, year_and_month
from tillscope.functions.statistics import pearson
from tillscope.operators.joins import join_as_of
from tillscope.operators.ranking import sort_rows, top_k_per_group
from tillscope.plans.facts import total_sales
from tillscope.plans.inputs import (
    RECORD_COLUMNS,
    load_chain_daily_facts,
    city_days,
    load_sales_records,
)
from tillscope.sources.parquet import read_table
from tillscope.sources.tables import OIL_PRICES

# Years of the oil price slump, used to test for a lagged effect on sales.
SLUMP_YEARS = (2015, 2016)
MAX_LAG_MONTHS = 6

# Two pairs always correlate perfectly, so a lag needs at least three to be ranked.
_MIN_CORRELATION_PAIRS = 3


def aggregate_monthly_sales_and_oil(
    facts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute total sales and the mean oil price per group, year and month.

    The mean is weighted by wide-table row count, so days with more rows carry more weight.
    """
    price = col("dcoilwtico")
    n_rows = col("n_rows")
    avg_oil = try_divide(F.sum(price * n_rows), F.sum(when(price.isNotNull(), n_rows)))
    return facts.groupBy(*by, *year_and_month()).agg(
        total_sales(), avg_oil.alias("avg_oil")
    )


def chain_sales_and_oil(facts: DataFrame) -> DataFrame:
    """Compute chain-wide monthly sales and mean oil price, in chronological order."""
    return aggregate_monthly_sales_and_oil(facts).orderBy(*YEAR_MONTH)


def oil_correlation(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the Pearson correlation of monthly sales and oil price per group, weighting months equally."""
    correlation = pearson(col("total_sales"), col("avg_oil")).alias("correlation")
    return aggregate_monthly_sales_and_oil(facts, by).groupBy(*by).agg(correlation)


def city_oil_correlations(facts: DataFrame) -> DataFrame:
    """Compute the correlation of monthly sales and oil price per city, sorted ascending."""
    return sort_rows(
        oil_correlation(facts, ["city"]), "correlation", "city", descending=False
    )


def compute_lagged_oil_correlations(
    facts: DataFrame,
    by: Sequence[str] = (),
    years: tuple[int, int] = SLUMP_YEARS,
    max_lag: int = MAX_LAG_MONTHS,
) -> DataFrame:
    """Correlate monthly sales with the lagged oil price per group and ``lag_months``, with sample size ``n_pairs``.

    Lags are row offsets over the group's months with data within ``years``: a missing month shifts the pairing, and
    earlier years are never used. Window partitions hold at most twelve rows a year, and all lags share one aggregation.
    """
    lags = range(max_lag + 1)
    sales = col("total_sales")
    month_window = Window.partitionBy(*by).orderBy(*YEAR_MONTH)
    monthly = aggregate_monthly_sales_and_oil(facts.filter(in_years(*years)), by)
    lagged = monthly.withColumn(
        "_prices", array(*(F.lag("avg_oil", lag).over(month_window) for lag in lags))
    )
    lag_stats = [
        struct(
            lit(lag).alias("lag_months"),
            pearson(sales, col("_prices")[lag]).alias("correlation"),
            count(col("_prices")[lag]).cast("int").alias("n_pairs"),
        )
        for lag in lags
    ]
    return (
        lagged.groupBy(*by)
        .agg(array(*lag_stats).alias("_lags"))
        .select(*by, inline("_lags"))
    )


def chain_lag_correlations(facts: DataFrame) -> DataFrame:
    """Compute the chain-wide correlation at every lag. Lags with no data are still included."""
    return compute_lagged_oil_correlations(facts).drop("n_pairs")


def select_strongest_lags(facts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the lag with the largest absolute correlation per group, breaking ties by shortest lag."""
    lags = compute_lagged_oil_correlations(facts, by).withColumn(
        "_strength", F.abs("correlation")
    )
    eligible_lags = lags.filter(
        col("correlation").isNotNull() & (col("n_pairs") >= _MIN_CORRELATION_PAIRS)
    )
    return top_k_per_group(eligible_lags, by, "_strength", "lag_months", 1).drop(
        "position", "_strength"
    )


def oil_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total sales and the mean oil price by month."""
    return chain_sales_and_oil(load_chain_daily_facts(spark, data_dir))


def oil_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overall correlation between chain-wide monthly sales and the oil price."""
    return oil_correlation(load_chain_daily_facts(spark, data_dir))


def oil_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation between sales and the oil price in the 2015-2016 slump, at lags of up to six months."""
    return chain_lag_correlations(load_chain_daily_facts(spark, data_dir))


def oil_correlation_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation between each city's monthly sales and the oil price."""
    return city_oil_correlations(city_days(spark, data_dir))


def strongest_oil_lag_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag at which the oil price correlates most strongly with each city's sales."""
    return select_strongest_lags(city_days(spark, data_dir), ["city"])


def sales_with_latest_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sales record to the latest oil price as of its date, so that weekends also get a price.

    Prices are not interpolated, so a later price never changes an earlier record.
    """
    oil = read_table(spark, data_dir, OIL_PRICES)
    return join_as_of(
        load_sales_records(spark, data_dir, *RECORD_COLUMNS),
        oil,
        "dcoilwtico",
        read_on="oil_date",
    )
