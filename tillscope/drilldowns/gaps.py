"""Gap-filling and lag reports for store transaction counts and intraday oil prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tillscope.operators.groups import split_by_size
from tillscope.operators.series import POSITION, Series
from tillscope.plans.inputs import load_clean_table
from tillscope.sources.parquet import read_table
from tillscope.sources.tables import OIL_QUOTES, STORE_TRANSACTIONS


def _transaction_series(spark: SparkSession, data_dir: str) -> Series:
    store_groups = split_by_size(
        read_table(spark, data_dir, STORE_TRANSACTIONS), ["store_nbr"]
    )
    return Series.ordered(store_groups.map(DataFrame.distinct), "date")


def _filled_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes = split_by_size(load_clean_table(spark, data_dir, OIL_QUOTES), by=())
    return Series.ordered(quotes, "quoted_at", "quote_id").fill("dcoilwtico")


def interpolate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing transaction counts per store, leaving leading and trailing nulls unfilled."""
    return (
        _transaction_series(spark, data_dir)
        .interpolate("transactions")
        .drop(POSITION, "imputed")
    )


def impute_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and flag missing transaction counts per store, including leading and trailing nulls."""
    interpolated_df = _transaction_series(spark, data_dir).interpolate("transactions")
    imputed = col("imputed").alias("transactions")
    was_missing = isnull("transactions").alias("was_missing")
    return interpolated_df.select("date", "store_nbr", imputed, was_missing)


def previous_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction count with the previous count for the same store."""
    return (
        _transaction_series(spark, data_dir)
        .shift("transactions", {"previous": 1})
        .drop(POSITION)
    )


def quotes_with_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated oil quotes with a forward-filled price."""
    return _filled_quotes(spark, data_dir).select(
        *OIL_QUOTES.columns, col("filled_forward").alias("last_price")
    )


def quotes_with_next_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated oil quotes with a backward-filled price."""
    return _filled_quotes(spark, data_dir).select(
        *OIL_QUOTES.columns, col("filled_backward").alias("next_price")
    )
