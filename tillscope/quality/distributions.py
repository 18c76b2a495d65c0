"""Sketch-based percentiles and distinct counts that avoid the sort or large shuffle an exact result would need."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    format_string,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
)

from tillscope.functions.calendar import YEAR_MONTH, year_and_month
from tillscope.functions.sketches import distinct_sketch
from tillscope.plans.inputs import SERIES_KEYS, load_sales_records
from tillscope.sources.parquet import read_table, write_table
from tillscope.sources.scratch import output_folder
from tillscope.sources.tables import DAILY_SALES

PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of an estimate is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def estimate_family_percentiles(
    records: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of non-null sales, one row per family and percentile. Each estimate is an observed value."""
    estimates = percentile_approx(
        "sales", [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    family_stats = (
        records.filter(col("sales").isNotNull())
        .groupBy("family")
        .agg(
            count("*").alias("n_values"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("_estimates"),
        )
    )
    exploded = family_stats.select(
        "*", explode("_estimates").alias("percentile", "approx_sales")
    )
    return exploded.select("family", "percentile", "n_values", "approx_sales")


def build_monthly_assortment_sketches(sales: DataFrame) -> DataFrame:
    """Build monthly HyperLogLog sketches of the stores and series with positive sales. Duplicates have no effect."""
    return (
        sales.filter(col("sales") > 0)
        .groupBy(*year_and_month())
        .agg(
            distinct_sketch(col("store_nbr")).alias("stores"),
            distinct_sketch(struct(*SERIES_KEYS)).alias("series"),
        )
    )


def estimate_assortment(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into monthly, yearly and all-time distinct count estimates without rereading sales."""
    estimates = sketches.rollup(*YEAR_MONTH).agg(
        hll_sketch_estimate(hll_union_agg("stores")).alias("approx_stores"),
        hll_sketch_estimate(hll_union_agg("series")).alias("approx_series"),
    )
    period = (
        when(col("year").isNull(), "all")
        .when(col("month").isNull(), format_string("%04d", "year"))
        .otherwise(format_string("%04d-%02d", *YEAR_MONTH))
    )
    return estimates.select(period.alias("period"), "approx_stores", "approx_series")


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate sales percentiles for each family, from the 25th to the 99th."""
    return estimate_family_percentiles(
        load_sales_records(spark, data_dir, "family", "sales")
    )


def approx_active_assortment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate the number of active stores and series in each period."""
    sketches = build_monthly_assortment_sketches(
        read_table(spark, data_dir, DAILY_SALES)
    )
    return estimate_assortment(
        write_table(sketches, f"{output_folder(spark, out_dir)}/assortment_sketches")
    )
