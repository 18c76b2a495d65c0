"""Source table cleaning: impute missing oil prices, then drop duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillscope.operators.groups import single_small_group
from tillscope.operators.series import Series
from tillscope.operators.slices import Slices
from tillscope.sources.tables import DAILY_SALES, HOLIDAY_EVENTS, OIL_PRICES, Table

# These grow with the date range, not the store count. One partition lets them be cleaned and grouped without a shuffle.
_CALENDAR_TABLES = (OIL_PRICES, HOLIDAY_EVENTS)


def interpolate_oil_prices(oil: DataFrame) -> DataFrame:
    """Interpolate null prices by row position in date order. Leading and trailing nulls take the nearest price.

    Gaps between dates are ignored: Friday 50, Monday null and Tuesday 58 give 54, and no dates are added. The table
    has one row per trading day, so it is a short series at any sales volume.
    """
    series = Series.ordered(single_small_group(oil), "date", "dcoilwtico")
    return (
        series.interpolate("dcoilwtico")
        .withColumn("dcoilwtico", col("imputed"))
        .select(oil.columns)
    )


def impute_missing_values(table: Table, df: DataFrame) -> DataFrame:
    """Impute missing values in a source table. Only oil prices are imputed; all other nulls are preserved."""
    return interpolate_oil_prices(df) if table == OIL_PRICES else df


def clean(table: Table, df: DataFrame) -> DataFrame:
    """Impute and deduplicate a source table. Deduplication treats nulls as equal and compares strings exactly."""
    imputed = impute_missing_values(
        table, df.coalesce(1) if table in _CALENDAR_TABLES else df
    )
    return (
        Slices.by_date(imputed).map(DataFrame.distinct).rows()
        if table == DAILY_SALES
        else imputed.distinct()
    )
