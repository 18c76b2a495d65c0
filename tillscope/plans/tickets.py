"""Average ticket (sales per transaction) by store, store format and store-day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from tillscope.functions.statistics import (
    regression_slope,
    regression_prediction,
    pearson,
)
from tillscope.operators.ranking import top_k
from tillscope.plans.consolidation import join_stores, join_transactions
from tillscope.plans.inputs import (
    load_clean_table,
    load_store_receipt_facts,
    store_days,
)
from tillscope.plans.sales import RANKING_LENGTH
from tillscope.sources.tables import STORE_TRANSACTIONS, STORES


def _sales_or_zero() -> Column:
    return coalesce("sales", lit(0.0)).alias("total_sales")


def _with_avg_ticket(
    totals: DataFrame, transactions_col: str = "total_transactions"
) -> DataFrame:
    return totals.withColumn("avg_ticket", try_divide("total_sales", transactions_col))


def store_tickets(stores: DataFrame) -> DataFrame:
    """Return sales, transactions and average ticket, given one fact per store with ``total_transactions``.

    Sales from all wide-table rows are included, even on days with no transaction count.
    """
    return _with_avg_ticket(
        stores.select("store_nbr", _sales_or_zero(), "total_transactions")
    )


def highest_tickets(stores: DataFrame, k: int = RANKING_LENGTH) -> DataFrame:
    """Return the top ``k`` stores by average ticket, highest first."""
    return top_k(store_tickets(stores), "avg_ticket", "store_nbr", k)


def lowest_tickets(stores: DataFrame, k: int = RANKING_LENGTH) -> DataFrame:
    """Return the bottom ``k`` stores by average ticket, lowest first."""
    return top_k(store_tickets(stores), "avg_ticket", "store_nbr", k, descending=False)


def compute_store_format_tickets(tickets: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the average ticket per store type and cluster as a ratio of totals, not a mean of per-store averages."""
    totals = (
        join_stores(tickets, stores)
        .groupBy("type", "cluster")
        .agg(
            count("*").alias("n_stores"),
            F.sum("total_sales").alias("total_sales"),
            F.sum("total_transactions").alias("total_transactions"),
        )
    )
    return _with_avg_ticket(totals)


def regress_sales_on_transactions(tickets: DataFrame) -> DataFrame:
    """Compute the correlation and least-squares fit of total sales on total transactions, with one point per store."""
    x = col("total_transactions").cast("double")
    y = col("total_sales")
    return tickets.agg(
        count("*").alias("n_stores"),
        pearson(x, y).alias("correlation"),
        regression_slope(x, y).alias("slope"),
        regression_prediction(x, y, at=lit(0)).alias("intercept"),
    )


def compute_daily_tickets(daily_totals: DataFrame) -> DataFrame:
    """Compute the average ticket per store-day from rows with ``n_records``, summed ``sales`` and ``transactions``."""
    return _with_avg_ticket(
        daily_totals.select(
            "store_nbr", "date", "n_records", _sales_or_zero(), "transactions"
        ),
        "transactions",
    )


def store_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total sales, total transactions and average ticket per store."""
    return store_tickets(load_store_receipt_facts(spark, data_dir))


def top_ticket_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten stores with the highest average ticket."""
    return highest_tickets(load_store_receipt_facts(spark, data_dir))


def bottom_ticket_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten stores with the lowest average ticket."""
    return lowest_tickets(load_store_receipt_facts(spark, data_dir))


def ticket_by_store_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average ticket by store type and cluster."""
    return compute_store_format_tickets(
        store_ticket(spark, data_dir), load_clean_table(spark, data_dir, STORES)
    )


def transactions_sales_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress store sales on transaction counts to get the trend line for the dashboard's scatter chart."""
    return regress_sales_on_transactions(store_ticket(spark, data_dir))


def store_day_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average ticket for each store and date with sales records."""
    transactions = load_clean_table(spark, data_dir, STORE_TRANSACTIONS)
    return compute_daily_tickets(
        join_transactions(store_days(spark, data_dir), transactions)
    )
