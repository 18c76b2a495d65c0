"""Sales aggregates by family, store, location and period. All metrics are computed over wide-table rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, month, row_number, try_divide, year

from tillscope.functions.arithmetic import percent_change
from tillscope.functions.calendar import YEAR_MONTH, year_and_month
from tillscope.operators.ranking import (
    ranking_order,
    sort_rows,
    tail_k,
    top_k,
    top_k_per_group,
)
from tillscope.plans.facts import mean_sales, total_sales
from tillscope.plans.inputs import load_daily_facts, load_sales_facts, load_store_facts

RANKING_LENGTH = 10


def family_totals(facts: DataFrame) -> DataFrame:
    """Compute total sales per family, sorted descending."""
    return sort_rows(
        facts.groupBy("family").agg(total_sales()), "total_sales", "family"
    )


def compute_family_shares(facts: DataFrame) -> DataFrame:
    """Rank families by sales, with each one's share, cumulative share and lead over the next, in percent."""
    # These unpartitioned windows hold only one row per family, regardless of sales volume.
    rank_window = Window.orderBy(*ranking_order("total_sales", "family"))
    sales = col("total_sales")
    running_total = F.sum(sales).over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    grand_total = F.sum(sales).over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        facts.groupBy("family")
        .agg(total_sales())
        .select(
            "family",
            row_number().over(rank_window).alias("position"),
            sales,
            (try_divide(sales, grand_total) * 100).alias("share_pct"),
            (try_divide(running_total, grand_total) * 100).alias("cumulative_pct"),
            percent_change(sales, lead(sales).over(rank_window)).alias("lead_pct"),
        )
    )


def best_selling_stores(facts: DataFrame, k: int = RANKING_LENGTH) -> DataFrame:
    """Return the top ``k`` stores by total sales, highest first."""
    return top_k(
        facts.groupBy("store_nbr").agg(total_sales()), "total_sales", "store_nbr", k
    )


def worst_selling_stores(facts: DataFrame, k: int = RANKING_LENGTH) -> DataFrame:
    """Return the last ``k`` stores in the total sales ranking, lowest last."""
    return tail_k(
        facts.groupBy("store_nbr").agg(total_sales()), "total_sales", "store_nbr", k
    )


def rank_stores_by_family_year(facts: DataFrame, k: int = RANKING_LENGTH) -> DataFrame:
    """Return the top ``k`` stores by total sales for each family and year."""
    totals = facts.groupBy("family", year("date").alias("year"), "store_nbr").agg(
        total_sales()
    )
    return top_k_per_group(totals, ["family", "year"], "total_sales", "store_nbr", k)


def place_means(facts: DataFrame, place: str) -> DataFrame:
    """Compute mean sales per wide-table row (not per store or day), grouped by ``place`` and sorted descending."""
    return sort_rows(
        facts.groupBy(place).agg(mean_sales().alias("avg_sales")), "avg_sales", place
    )


def yearly_totals(facts: DataFrame) -> DataFrame:
    """Compute total sales per calendar year, in chronological order."""
    return facts.groupBy(year("date").alias("year")).agg(total_sales()).orderBy("year")


def monthly_totals(facts: DataFrame) -> DataFrame:
    """Compute total sales per year and month, in chronological order. Months with no rows are omitted."""
    return facts.groupBy(*year_and_month()).agg(total_sales()).orderBy(*YEAR_MONTH)


def compute_calendar_month_totals(facts: DataFrame) -> DataFrame:
    """Compute total sales per month of the year, across all years."""
    return (
        facts.groupBy(month("date").alias("month")).agg(total_sales()).orderBy("month")
    )


def sales_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product families by total sales."""
    return family_totals(load_daily_facts(spark, data_dir, "family"))


def family_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the concentration of chain-wide sales in the top product families."""
    return compute_family_shares(load_daily_facts(spark, data_dir, "family"))


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stores that sell the most."""
    return best_selling_stores(load_sales_facts(spark, data_dir, "store_nbr"))


def bottom_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bottom ten stores by total sales, lowest last."""
    return worst_selling_stores(load_sales_facts(spark, data_dir, "store_nbr"))


def top_stores_per_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten stores by total sales for each family and year."""
    return rank_stores_by_family_year(
        load_sales_facts(spark, data_dir, "store_nbr", "family")
    )


def avg_sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean sales per record by city name; stores with a null city form one group."""
    return place_means(load_store_facts(spark, data_dir), "city")


def avg_sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean sales per record by state; stores with a null state form one group."""
    return place_means(load_store_facts(spark, data_dir), "state")


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report chain-wide total sales by year."""
    return yearly_totals(load_daily_facts(spark, data_dir))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report chain-wide total sales by year and month."""
    return monthly_totals(load_daily_facts(spark, data_dir))


def sales_by_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report chain-wide seasonality as total sales by month of the year."""
    return compute_calendar_month_totals(load_daily_facts(spark, data_dir))
