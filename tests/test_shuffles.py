"""Tests for the shuffle counts and partition sizes of the sales records."""

import re
import time
from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from tests.datasets import day
from tests.support import (
    assert_matches_definition,
    create_df,
    get_physical_plan,
    write_data_folder,
)
from tillscope.catalog import reports
from tillscope.models.forecasts import train_planning_model
from tillscope.operators import groups, slices
from tillscope.operators.profiling import column_profile
from tillscope.operators.slices import Slices
from tillscope.plans import inputs
from tillscope.plans.cleaning import clean
from tillscope.sources.scratch import release_shuffles
from tillscope.sources.tables import DAILY_SALES, SALES_FEED, STORE_TRANSACTIONS

RECORDS = [
    (
        n,
        day("2015-01-01") + timedelta(n // 20),
        n % 10,
        "AB"[n // 10 % 2],
        n % 7.0,
        n % 3,
    )
    for n in range(1200)
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tables = {
        DAILY_SALES: RECORDS + RECORDS[::50],
        STORE_TRANSACTIONS: [(*record[1:3], 5) for record in RECORDS[::3]],
        SALES_FEED: [(1, datetime(2015, 4, 1), 7, day("2015-02-03"), 1, "B", 9.0, 0)],
    }
    return write_data_folder(tmp_path_factory.mktemp("records"), tables)


@pytest.fixture(scope="module")
def session(spark) -> SparkSession:
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def writes(monkeypatch) -> list[tuple[str, str]]:
    """Capture the path and physical plan of each Parquet write in the test."""
    original_write = DataFrameWriter.parquet
    captured_writes = []

    def capture_write(writer: DataFrameWriter, path: str) -> None:
        captured_writes.append((path, get_physical_plan(writer._df)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return captured_writes


def count_record_shuffles(plan: str) -> int:
    return len(re.findall(r"\) Exchange\nInput \[\d+\]: \[.*\bid#", plan))


def shuffle_counts_per_write(
    writes: list[tuple[str, str]], path_pattern: str
) -> list[int]:
    return [
        count_record_shuffles(plan)
        for path, plan in writes
        if re.search(path_pattern, path)
    ]


@pytest.mark.parametrize(
    "cut", [Slices.by_date, lambda df: Slices.by_key(df, "store_nbr")]
)
def test_slices_limit_partition_size_under_skew_and_preserve_null_keys(
    session, monkeypatch, cut
):
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 200)
    rows = [record[:3] for record in RECORDS] + [
        (-n, day("2015-01-05"), 1) for n in range(1, 1200)
    ]
    rows += [(None, None, None), (1, None, 1), (1, day("2015-01-05"), None)]
    deduplicated = cut(
        create_df(session, rows + rows[::7], "id bigint, date date, store_nbr bigint")
    ).map(DataFrame.distinct)
    enriched_df = deduplicated.described(
        ["store_nbr"], lambda df: df.withColumn("twice", col("store_nbr") * 2)
    )
    actual = enriched_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:4] for row in actual) == Counter(
        (*row, row[2] and row[2] * 2) for row in rows
    )
    assert max(Counter(row.task for row in actual).values()) < 250


def test_clean_sales_are_range_partitioned_by_date(session):
    clean_df = clean(DAILY_SALES, create_df(session, RECORDS * 2, DAILY_SALES.schema))
    actual = clean_df.select("date", spark_partition_id().alias("task")).collect()
    partition_ids = [row.task for row in sorted(actual)]
    assert (
        len(actual) == len(RECORDS)
        and partition_ids == sorted(partition_ids)
        and len(set(partition_ids)) > 1
    )


def test_column_profile_counts_duplicates_within_slices(session):
    profile_df = column_profile(
        create_df(session, RECORDS + RECORDS[:5], DAILY_SALES.schema), "date"
    )
    assert count_record_shuffles(
        get_physical_plan(profile_df)
    ) == 1 and "hashpartitioning" not in get_physical_plan(profile_df)
    assert {(row.n_rows, row.n_duplicated) for row in profile_df.collect()} == {
        (1205, 10)
    }


@pytest.fixture
def small_tasks(monkeypatch) -> int:
    """Lower ``ROWS_PER_TASK`` and return the expected partition count for the sales in ``data_dir``."""
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 100)
    return 13


def shuffle_partition_counts(plan: str) -> list[int]:
    """Return the partition count of each hash shuffle of the sales records."""
    return [
        int(n)
        for n in re.findall(
            r"Exchange\nInput .*\bid#.*\nArguments: hashpartitioning\(.*, (\d+)\)", plan
        )
    ]


def test_backtest_partitions_scale_with_sales_rows(session, data_dir, small_tasks):
    errors_df = reports()["forecast_backtest"](session, data_dir)
    assert shuffle_partition_counts(get_physical_plan(errors_df)) == [small_tasks]
    assert_matches_definition(errors_df, "forecast_backtest", data_dir)


@pytest.mark.parametrize("name", ["sales_per_receipt", "sales_with_transactions"])
def test_deduplication_and_transactions_join_share_one_shuffle(
    session, data_dir, small_tasks, name
):
    result_df = reports()[name](session, data_dir)
    assert shuffle_partition_counts(get_physical_plan(result_df)) == [small_tasks]
    assert_matches_definition(result_df, name, data_dir)


def test_transactions_join_handles_oversized_store_days(session, data_dir, monkeypatch):
    monkeypatch.setattr(
        inputs, "split_by_size", partial(groups.split_by_size, max_rows=2)
    )
    name = "sales_with_transactions"
    assert_matches_definition(reports()[name](session, data_dir), name, data_dir)


def test_training_shuffles_sales_history_once(session, data_dir, writes, tmp_path):
    train_planning_model(session, data_dir, str(tmp_path))
    assert sum(count_record_shuffles(plan) for _, plan in writes) == 1
    assert session.read.parquet(str(tmp_path / "levels")).count() == 20


def test_promotion_spell_partitions_scale_with_sales_rows(
    session, data_dir, small_tasks
):
    spells_df = reports()["promotion_spells"](session, data_dir)
    assert shuffle_partition_counts(get_physical_plan(spells_df)) == [small_tasks]
    assert_matches_definition(spells_df, "promotion_spells", data_dir)


def test_basket_partitions_scale_with_sales_rows(
    session, data_dir, small_tasks, writes
):
    name = "family_pair_correlation"
    assert_matches_definition(reports()[name](session, data_dir), name, data_dir)
    assert [shuffle_partition_counts(plan) for _, plan in writes] == [[small_tasks]]


def test_basket_partitions_scale_for_oversized_stores(
    session, data_dir, small_tasks, writes, monkeypatch
):
    monkeypatch.setattr(
        inputs, "split_by_size", partial(groups.split_by_size, max_rows=50)
    )
    name = "family_pair_correlation"
    assert_matches_definition(reports()[name](session, data_dir), name, data_dir)
    assert [
        shuffle_partition_counts(plan)
        for path, plan in writes
        if "block-moments" in path
    ] == [[small_tasks]]


def test_store_day_aggregation_partitions_scale_with_sales_rows(
    session, data_dir, small_tasks
):
    assert shuffle_partition_counts(
        get_physical_plan(reports()["strongest_oil_lag_by_city"](session, data_dir))
    ) == [small_tasks]


def test_release_shuffles_deletes_files_of_unreferenced_dataframe(spark):
    local_dirs = [
        Path(folder.getPath())
        for folder in spark._jsc.env().blockManager().diskBlockManager().localDirs()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            path for folder in local_dirs for path in folder.rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    df = spark.range(100).repartition(2)
    df.collect()
    new_files = list_shuffle_files() - existing_files
    del df
    release_shuffles(spark)
    deadline = time.monotonic() + 20
    while new_files & list_shuffle_files() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert new_files and not new_files & list_shuffle_files()
