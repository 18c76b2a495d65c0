"""Reconciliation of actual store promotions against the promotion plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from tillscope.functions.flags import has_promotion
from tillscope.incremental.versions import newest_versions
from tillscope.operators.joins import look_up
from tillscope.sources.parquet import read_table
from tillscope.sources.tables import DAILY_SALES, PROMOTION_PLAN, SALES_FEED

PLAN_KEYS = ("date", "store_nbr", "family")


def get_latest_plan_entries(entries: DataFrame) -> DataFrame:
    """Return the latest plan entry (highest ``plan_id``) for each date, store and family."""
    latest_entry = F.max(struct("plan_id", "onpromotion")).alias("_newest")
    return entries.groupBy(*PLAN_KEYS).agg(latest_entry).select(*PLAN_KEYS, "_newest.*")


def compare_with_plan(records: DataFrame, plan: DataFrame) -> DataFrame:
    """Join records to the plan and add a ``status`` comparing the actual promotion with the planned one."""
    is_promoted = has_promotion()
    is_planned = has_promotion("onpromotion_right")
    status = (
        when(is_promoted == is_planned, "as_planned")
        .when(is_planned & ~is_promoted, "dropped")
        .when(is_promoted & ~is_planned, "unplanned")
    )
    return look_up(records, plan, PLAN_KEYS).withColumn(
        "status", status.otherwise("unknown")
    )


def reconcile_promotion_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest sales feed records with the plan to identify dropped and unplanned promotions."""
    records = newest_versions(read_table(spark, data_dir, SALES_FEED)).select(
        DAILY_SALES.columns
    )
    return compare_with_plan(
        records, get_latest_plan_entries(read_table(spark, data_dir, PROMOTION_PLAN))
    )
