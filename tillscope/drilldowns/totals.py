"""The standard reports at other levels of aggregation: for all stores, per family or per day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, year

from tillscope.functions.arithmetic import percent_change, total
from tillscope.functions.calendar import month_number, year_and_month
from tillscope.functions.statistics import pearson
from tillscope.operators.groups import split_by_size
from tillscope.operators.ranking import ranking_order, tail_k, top_k
from tillscope.operators.reshape import to_matrix
from tillscope.operators.series import POSITION, Series
from tillscope.plans.consolidation import join_oil
from tillscope.plans.facts import HOLIDAY_FLAG, compare_means, roll_up, total_sales
from tillscope.plans.inputs import (
    city_days,
    load_clean_table,
    load_daily_facts,
    load_sales_facts,
    load_sales_records,
    load_store_day_facts,
    load_store_facts,
    load_store_receipt_facts,
)
from tillscope.plans.oil import aggregate_monthly_sales_and_oil, oil_correlation
from tillscope.plans.sales import RANKING_LENGTH, place_means
from tillscope.sources.scratch import materialize
from tillscope.sources.tables import OIL_PRICES, STORE_TRANSACTIONS


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per store, the basis of the top and bottom ten rankings."""
    return (
        load_sales_facts(spark, data_dir, "store_nbr")
        .groupBy("store_nbr")
        .agg(total_sales())
    )


def store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stores by total sales using a distributed sort."""
    store_totals = split_by_size(sales_by_store(spark, data_dir), by=())
    ranked_df = Series.ordered(
        store_totals, *ranking_order("total_sales", "store_nbr")
    ).rows()
    return ranked_df.select(POSITION, "store_nbr", "total_sales").orderBy(POSITION)


def avg_sales_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales per record for each store type (size class)."""
    return place_means(load_store_facts(spark, data_dir), "type")


def _daily_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        load_sales_records(spark, data_dir, "date", "sales")
        .groupBy("date")
        .agg(total_sales())
    )


def best_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten days by total sales. Each record counts once, so multiple events do not inflate a day."""
    return top_k(
        _daily_sales_totals(spark, data_dir), "total_sales", "date", RANKING_LENGTH
    )


def worst_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten days by total sales, lowest last. These often indicate an incomplete upload."""
    return tail_k(
        _daily_sales_totals(spark, data_dir), "total_sales", "date", RANKING_LENGTH
    )


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per family and the percent change from the previous calendar month."""
    monthly_df = (
        load_daily_facts(spark, data_dir, "family")
        .groupBy("family", *year_and_month())
        .agg(total_sales())
    )
    previous_sales = F.max("total_sales").over(
        Window.partitionBy("family").orderBy(month_number()).rangeBetween(-1, -1)
    )
    return monthly_df.withColumn(
        "pct_change", percent_change(col("total_sales"), previous_sales)
    )


def family_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot total sales to one row per family and one column per year in the data."""
    yearly_df = (
        load_daily_facts(spark, data_dir, "family")
        .groupBy("family", year("date").alias("year"))
        .agg(total_sales())
    )
    return to_matrix(materialize(yearly_df, "cells"), "family", "year", "total_sales")


def holiday_sensitivity_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's mean sales on national holidays and on other days."""
    facts_df = load_sales_facts(spark, data_dir, "store_nbr")
    return compare_means(
        facts_df, ["store_nbr"], col(HOLIDAY_FLAG), "avg_holiday", "avg_normal"
    )


def city_oil_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly sales and oil prices used to compute each city's correlation."""
    return aggregate_monthly_sales_and_oil(city_days(spark, data_dir), ["city"])


def daily_oil_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily sales with the oil price on oil trading days. Each record counts once, regardless of events."""
    daily_df = join_oil(
        _daily_sales_totals(spark, data_dir),
        load_clean_table(spark, data_dir, OIL_PRICES),
    )
    return daily_df.agg(
        pearson(col("total_sales"), col("dcoilwtico")).alias("correlation")
    )


def oil_correlation_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between monthly sales and the oil price for each family."""
    daily_df = roll_up(load_daily_facts(spark, data_dir, "family"), "family", "date")
    return oil_correlation(
        join_oil(daily_df, load_clean_table(spark, data_dir, OIL_PRICES)), ["family"]
    )


def transactions_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's average ticket denominator: transactions on days with sales, counting each day once."""
    return load_store_receipt_facts(spark, data_dir).select(
        "store_nbr", "total_transactions"
    )


def store_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and transactions for stores in both sources, summed before any join duplicates or drops days."""
    sales_df = (
        load_sales_records(spark, data_dir, "store_nbr", "sales")
        .groupBy("store_nbr")
        .agg(total_sales())
    )
    grouped_transactions = load_clean_table(
        spark, data_dir, STORE_TRANSACTIONS
    ).groupBy("store_nbr")
    return sales_df.join(
        grouped_transactions.agg(total("transactions").alias("total_transactions")),
        "store_nbr",
    )


def ticket_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly average ticket across all stores."""
    avg_ticket = try_divide(total("sales"), total("transactions")).alias("avg_ticket")
    return (
        load_store_day_facts(spark, data_dir).groupBy(*year_and_month()).agg(avg_ticket)
    )
