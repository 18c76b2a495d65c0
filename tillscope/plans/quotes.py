"""Imputation of intraday oil prices, a single time series too large for one task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscope.operators.groups import MAX_GROUP_ROWS, split_by_size
from tillscope.operators.series import POSITION, Series
from tillscope.sources.parquet import read_table
from tillscope.sources.tables import OIL_QUOTES


def impute_quote_prices(
    quotes: DataFrame, *tie_breakers: str, chunk_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Number quotes chronologically and interpolate null prices by row position, flagging them with ``was_missing``.

    Duplicate quotes are kept, each with its own position. Columns in ``tie_breakers`` that distinguish duplicates let
    the sort distribute them across tasks; they do not change the result.
    """
    series = Series.ordered(
        split_by_size(quotes, (), chunk_rows), "quoted_at", "quote_id", *tie_breakers
    )
    return series.interpolate("dcoilwtico").select(
        POSITION,
        "quote_id",
        "quoted_at",
        col("imputed").alias("dcoilwtico"),
        col("dcoilwtico").isNull().alias("was_missing"),
    )


def impute_oil_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all missing intraday oil prices, including leading and trailing nulls."""
    quotes = read_table(spark, data_dir, OIL_QUOTES).withColumn(
        "_row_in_file", col("_metadata.row_index")
    )
    return impute_quote_prices(quotes, "_row_in_file")
