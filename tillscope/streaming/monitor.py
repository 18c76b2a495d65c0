"""Hourly data quality monitoring for the sales feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    day,
    isnull,
    lit,
    make_timestamp_ntz,
    month,
    year,
)

from tillscope.plans.inputs import load_clean_table
from tillscope.sources.monthly import distinct_days
from tillscope.sources.parquet import stream_table
from tillscope.sources.scratch import output_folder
from tillscope.sources.tables import SALES_FEED, STORES
from tillscope.streaming.job import DailyView, RecordLog, StreamJob

# A delivery is late if it arrives at least this many calendar days after its sales date.
LATE_AFTER_DAYS = 2

_QUALITY_CHECKS = ("incomplete", "late", "unknown_store")


def validate_deliveries(feed: DataFrame, stores: DataFrame) -> DataFrame:
    """Return one row per delivery with its arrival date, row count and quality flags. Expects cleaned ``stores``."""
    received_at = col("received_at")
    # Build the hour from its components, because date_trunc would convert through the session time zone.
    hour = make_timestamp_ntz(
        *(part(received_at) for part in (year, month, day, F.hour)), lit(0), lit(0)
    )
    known_stores = stores.select("store_nbr", lit(True).alias("_listed"))
    deliveries = feed.groupBy(feed.columns).agg(count("*").alias("n_copies"))
    return deliveries.join(known_stores, "store_nbr", "left").select(
        "feed_id",
        received_at.cast("date").alias("date"),
        hour.alias("hour_start"),
        "n_copies",
        (isnull("family") | isnull("sales") | isnull("onpromotion")).alias(
            "incomplete"
        ),
        (datediff(received_at.cast("date"), "date") >= LATE_AFTER_DAYS).alias("late"),
        isnull("_listed").alias("unknown_store"),
    )


def aggregate_hourly_quality_metrics(validated: DataFrame) -> DataFrame:
    """Count rows, distinct deliveries and distinct deliveries failing each quality check, per hour of arrival."""
    deliveries = validated.groupBy("date", "hour_start", "feed_id").agg(
        F.sum("n_copies").alias("n_copies"),
        *(bool_or(check).alias(check) for check in _QUALITY_CHECKS),
    )
    return deliveries.groupBy("date", "hour_start").agg(
        F.sum("n_copies").alias("n_rows"),
        count("*").alias("n_deliveries"),
        *(count_if(check).alias(f"n_{check}") for check in _QUALITY_CHECKS),
    )


def quality_monitor_job(feed: DataFrame, stores: DataFrame, out_dir: str) -> StreamJob:
    """Build a job that maintains ``hourly_report``. Each micro-batch logs all deliveries so duplicates are counted."""
    log = RecordLog(
        validate_deliveries(feed, stores), f"{out_dir}/deliveries", key=["feed_id"]
    )
    report = DailyView(
        f"{out_dir}/hourly_report",
        lambda dates: aggregate_hourly_quality_metrics(log.read(dates)),
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        log.append(validate_deliveries(batch, stores), batch_id)
        report.refresh(
            distinct_days(batch.select(col("received_at").cast("date").alias("date")))
        )

    return StreamJob(
        feed, out_dir, apply_batch, lambda: report.table.read().drop("date")
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Report hourly feed volume and the number of duplicate, incomplete, late and unknown-store deliveries."""
    feed = stream_table(spark, data_dir, SALES_FEED)
    stores = load_clean_table(spark, data_dir, STORES)
    return quality_monitor_job(feed, stores, output_folder(spark, out_dir)).run(
        interval
    )
