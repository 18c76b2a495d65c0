"""Streaming jobs on the sales change feed, where a later delivery may update an earlier record."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillscope.incremental.merge import merge_deliveries, pending_changes
from tillscope.plans.consolidation import consolidate
from tillscope.plans.facts import total_sales
from tillscope.plans.inputs import load_clean_lookups
from tillscope.sources.monthly import MonthlyTable, distinct_days
from tillscope.sources.parquet import stream_table
from tillscope.sources.scratch import cached, output_folder
from tillscope.sources.tables import DAILY_SALES, SALES_FEED
from tillscope.streaming.job import RecordLog, StreamJob


def consolidation_job(
    feed: DataFrame, lookups: Mapping[str, DataFrame], out_dir: str
) -> StreamJob:
    """Build a job that appends each delivery's wide rows to ``wide_deliveries`` once, retaining all record versions."""
    deliveries = feed.drop("received_at")
    wide_log = RecordLog(
        consolidate(deliveries, lookups), f"{out_dir}/wide_deliveries", key=["feed_id"]
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        affected_dates = distinct_days(batch)
        with cached(wide_log.unseen(batch, batch_id, affected_dates)) as new_deliveries:
            wide_log.append(
                consolidate(new_deliveries, lookups, affected_dates), batch_id
            )

    return StreamJob(deliveries, out_dir, apply_batch, wide_log.read)


def upsert_job(feed: DataFrame, out_dir: str) -> StreamJob:
    """Build a job that upserts the latest version of each record into ``current_sales``."""
    current_sales = MonthlyTable(
        feed.sparkSession, f"{out_dir}/current_sales", SALES_FEED.schema
    )
    return StreamJob(
        feed,
        out_dir,
        apply_batch=lambda batch, _: merge_deliveries(current_sales, batch),
        result=lambda: current_sales.read().select(
            *DAILY_SALES.columns, "feed_id", "received_at"
        ),
    )


def family_day_totals(records: DataFrame) -> DataFrame:
    """Return the record count and total sales per date and family."""
    return records.groupBy("date", "family").agg(
        count("*").alias("n_records"), total_sales()
    )


def family_totals_job(feed: DataFrame, out_dir: str) -> StreamJob:
    """Build a job that maintains ``family_day_totals`` from the latest record versions.

    A correction that moves a record to another date also updates the totals for its previous date.
    """
    current_sales = MonthlyTable(
        feed.sparkSession, f"{out_dir}/current_sales", SALES_FEED.schema
    )
    totals = MonthlyTable(
        feed.sparkSession,
        f"{out_dir}/family_day_totals",
        family_day_totals(feed).schema,
    )

    def apply_batch(batch: DataFrame, _: int) -> None:
        with pending_changes(current_sales, batch) as changes:
            # Write totals first: after the merge, a retried micro-batch cannot recover the records' previous dates.
            totals.replace_days(family_day_totals(changes.preview()), changes.days)
            changes.apply()

    return StreamJob(feed, out_dir, apply_batch, totals.read)


def stream_consolidate_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Denormalize each delivery into wide rows on arrival, without waiting for the batch job."""
    feed = stream_table(spark, data_dir, SALES_FEED)
    lookups = load_clean_lookups(spark, data_dir)
    return consolidation_job(feed, lookups, output_folder(spark, out_dir)).run(interval)


def stream_upsert_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert new and corrected records from the sales feed into the current sales table."""
    return upsert_job(
        stream_table(spark, data_dir, SALES_FEED), output_folder(spark, out_dir)
    ).run(interval)


def stream_family_daily_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily totals per family from the feed. A correction retracts the previous version's contribution."""
    return family_totals_job(
        stream_table(spark, data_dir, SALES_FEED), output_folder(spark, out_dir)
    ).run(interval)
