"""Table-level previews, profiling summaries and exports for other teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, when

from tillscope.functions.arithmetic import total
from tillscope.operators.profiling import null_counts, find_duplicate_rows, table_shape
from tillscope.operators.reshape import union_tables
from tillscope.plans.cleaning import clean, impute_missing_values
from tillscope.plans.inputs import (
    load_records_by_date,
    load_sales_records,
    load_wide_sales,
)
from tillscope.plans.tickets import store_day_ticket
from tillscope.quality.profiles import for_each_source
from tillscope.sources.json_files import read_json, write_json
from tillscope.sources.monthly import MonthlyTable
from tillscope.sources.parquet import read_sources, read_table
from tillscope.sources.scratch import output_folder
from tillscope.sources.tables import DAILY_SALES, Table


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales table, including duplicates."""
    return read_table(spark, data_dir, DAILY_SALES)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated sales table."""
    return load_sales_records(spark, data_dir)


def preview_wide_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wide table on the fly for ad hoc queries, without writing it first."""
    return load_wide_sales(spark, data_dir)


def source_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each source, using only file metadata."""
    return for_each_source(spark, data_dir, lambda _, df: table_shape(df))


def source_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of each source with a date column, to check that the lookup tables cover the sales."""
    date_aggs = F.min("date").cast("string").alias("min_date"), F.max("date").cast(
        "string"
    ).alias("max_date")
    sources = read_sources(spark, data_dir)
    return union_tables(
        {
            name: df.agg(*date_aggs)
            for name, df in sources.items()
            if "date" in df.columns
        },
        "table_name",
    )


def source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each source that have an exact duplicate."""
    n_duplicated = total("n_copies").alias("n_duplicated")
    return for_each_source(
        spark, data_dir, lambda _, df: find_duplicate_rows(df).agg(n_duplicated)
    )


def _compute_cleaning_stats(table: Table, raw: DataFrame) -> DataFrame:
    steps_df = union_tables(
        {
            "raw": raw,
            "filled": impute_missing_values(table, raw),
            "clean": clean(table, raw),
        },
        "_step",
    )
    step = col("_step")
    n_nulls = sum(isnull(name).cast("int") for name in raw.columns)
    return steps_df.agg(
        count_if(step == "raw").alias("n_raw"),
        count_if(step == "clean").alias("n_clean"),
        total(when(step == "raw", n_nulls).when(step == "filled", -n_nulls)).alias(
            "n_filled"
        ),
    )


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's row counts before and after cleaning, and the number of imputed values."""
    return for_each_source(spark, data_dir, _compute_cleaning_stats)


def wide_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of each wide table column, including nulls from unmatched lookups."""
    return null_counts(load_wide_sales(spark, data_dir))


def archive_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated sales records as Parquet partitioned by month, and return the written table."""
    path = f"{output_folder(spark, out_dir)}/sales_by_month"
    return MonthlyTable.create(
        load_records_by_date(spark, data_dir).rows(), path, gathered=True
    ).read()


def export_store_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write sales, transactions and average ticket per store-day as JSON Lines, and return the written table."""
    path = f"{output_folder(spark, out_dir)}/store_days"
    write_json(store_day_ticket(spark, data_dir), path)
    return read_json(spark, path)
