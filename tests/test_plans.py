"""Tests for the physical plan properties that determine whether the reports scale on a large cluster."""

import re
from datetime import date

import pytest

from tests.support import get_physical_plan
from tillscope.catalog import reports
from tillscope.plans.consolidation import consolidate
from tillscope.plans.inputs import load_clean_lookups, load_sales_records
from tillscope.plans.suite import ANALYSES


def get_report_plan(spark, data_dir: str, name: str) -> str:
    return get_physical_plan(reports()[name](spark, data_dir))


@pytest.mark.parametrize(
    "name",
    [
        *ANALYSES,
        "scoped_holiday_sales",
        "sales_with_latest_oil",
        "validate_sales_files",
    ],
)
def test_reports_avoid_python_udfs_and_non_equi_joins(spark, sample_dir, name):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        get_report_plan(spark, sample_dir, name),
    )


def test_sales_scan_prunes_unused_columns(spark, sample_dir):
    read_schemas = set(
        re.findall(
            r"ReadSchema: struct<(id:.*)>",
            get_report_plan(spark, sample_dir, "sales_by_year"),
        )
    )
    assert read_schemas == {"id:bigint,date:date,sales:double"}


def test_year_filter_is_pushed_down_to_sales_scan(spark, sample_dir):
    filters = re.findall(
        r"PushedFilters: (.*)\nReadSchema: struct<id:",
        get_report_plan(spark, sample_dir, "oil_lag_correlation"),
    )
    assert filters and all(
        "GreaterThanOrEqual(date,2015-01-01)" in pushed for pushed in filters
    )


def test_extract_prunes_year_partitions(spark, sample_dir):
    input_files = reports()["extract_wide_years"](spark, sample_dir).inputFiles()
    assert {re.search(r"year=(\d+)", path)[1] for path in input_files} == {
        "2015",
        "2016",
    }


@pytest.mark.parametrize(
    "name",
    [
        "interpolate_sales_series",
        "rolling_sales_means",
        "promotion_spells",
        "smooth_sales_series",
        "clipped_sales_baseline",
    ],
)
def test_series_reports_shuffle_once(spark, sample_dir, name):
    assert (
        len(re.findall(r"\(\d+\) Exchange", get_report_plan(spark, sample_dir, name)))
        == 1
    )


def test_rankings_apply_limit_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_report_plan(spark, sample_dir, "top_stores")
    assert "row_number(), 10, Partial" in get_report_plan(
        spark, sample_dir, "top_stores_per_family"
    )


def test_deduplication_is_lazy_scans_once_and_aggregates_before_shuffle(
    spark, sample_dir
):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "only builds a plan")
    plan = get_report_plan(spark, sample_dir, "sales_by_family")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        not tracker.getJobIdsForGroup("planning")
        and plan.count("ReadSchema: struct<id:") == 1
    )
    assert re.search(
        r"Exchange \(3\)\n.*HashAggregate \(2\)\n.*Scan parquet +\(1\)", plan
    )


@pytest.mark.parametrize(
    "report", ["preview_wide_sales", "scoped_holiday_sales", "sales_with_stores"]
)
def test_lookup_joins_shuffle_sales_once_by_store_day_without_broadcast(
    spark, sample_dir, report
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = re.sub(r"#\d+L?", "", get_report_plan(session, sample_dir, report))
    shuffle_keys = re.findall(
        r"Exchange\nInput \[\d+\]: \[id,.*\nArguments: hashpartitioning\((.*), \d+\)",
        plan,
    )
    assert [key for key in shuffle_keys if not key.startswith("id,")] == [
        "store_nbr, date"
    ] and "Broadcast" not in plan


def test_skew_join_splits_hot_store_day(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    sales_df = session.range(0, 60_000, numPartitions=6).selectExpr(
        "xxhash64(id) AS id",
        "date_add(DATE '2015-01-01', int(id % 2)) AS date",
        "if(id % 2 = 0, 1, id) AS store_nbr",
    )
    wide_df = consolidate(sales_df, load_clean_lookups(session, sample_dir))
    wide_df.collect()
    assert "Join(skew=true)" in get_physical_plan(
        wide_df
    ) and "Broadcast" not in get_physical_plan(wide_df)


def test_load_dates_are_pushed_down_to_transactions_scan(spark, sample_dir):
    wide_df = consolidate(
        load_sales_records(spark, sample_dir),
        load_clean_lookups(spark, sample_dir),
        [date(2015, 3, 4)],
    )
    filters = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*transactions:", get_physical_plan(wide_df)
    )
    assert filters and all("2015-03-04" in pushed for pushed in filters)
