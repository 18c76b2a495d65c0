"""Tests that streaming jobs produce the same tables regardless of batching, row order or interruptions."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.datasets import edge_case_tables
from tests.support import (
    arrow_table,
    assert_matches_definition,
    assert_same_table,
    write_data_folder,
)
from tillscope.catalog import reports
from tillscope.ingest.sales_files import parse_sales_files, rejected_lines
from tillscope.sources.parquet import read_table, stream_table, table_path
from tillscope.sources.tables import (
    DAILY_SALES,
    OIL_QUOTES,
    SALES_FEED,
    SALES_FILES,
    STORE_TRANSACTIONS,
    Table,
)
from tillscope.streaming.monitor import stream_quality_monitor
from tillscope.streaming.oil import daily_price_job

# Maps each job to its streaming source tables and the number of table writes per micro-batch.
JOBS = {
    "stream_ingest_sales_files": ([SALES_FILES], 1),
    "stream_consolidate_sales": ([SALES_FEED], 1),
    "stream_upsert_sales": ([SALES_FEED], 2),
    "stream_family_daily_totals": ([SALES_FEED], 4),
    "stream_store_day_ticket": ([DAILY_SALES, STORE_TRANSACTIONS], 4),
    "stream_top_stores": ([DAILY_SALES], 5),
    "stream_quality_monitor": ([SALES_FEED], 3),
    "stream_daily_oil_price": ([OIL_QUOTES], 3),
}
N_PARTS = 3


def in_one_quarter(row: tuple) -> tuple:
    return tuple(
        (
            date(2016, value.month % 3 + 1, value.day % 28 + 1)
            if type(value) is date
            else value
        )
        for value in row
    )


@pytest.fixture(scope="module")
def tables() -> dict[Table, list[tuple]]:
    """Return the edge-case tables with sales dates mapped into one quarter, so that micro-batches overlap."""
    tables = edge_case_tables()
    transactions_by_key = {
        row[:2]: row for row in map(in_one_quarter, tables[STORE_TRANSACTIONS])
    }
    remapped_sales = {
        table: list(map(in_one_quarter, tables[table]))
        for table in (DAILY_SALES, SALES_FEED)
    }
    redelivered_files = [
        (file_id + 10 * n, *rest)
        for n in range(N_PARTS)
        for file_id, *rest in tables[SALES_FILES]
    ]
    duplicated_transactions = random.Random(1).choices(
        list(transactions_by_key.values()), k=400
    )
    return (
        tables
        | remapped_sales
        | {STORE_TRANSACTIONS: duplicated_transactions, SALES_FILES: redelivered_files}
    )


@pytest.fixture(scope="module")
def complete_dir(tables, tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("complete"), tables)


def write_input_file(data_dir: Path, table: Table, rows: list[tuple]) -> None:
    table_dir = Path(table_path(str(data_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, table.schema), table_dir / ".incoming")
    (table_dir / ".incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def test_rejected_lines_are_quarantined_once(spark, tables, complete_dir, tmp_path):
    for part in range(2):
        write_input_file(tmp_path / "in", SALES_FILES, tables[SALES_FILES][part::2])
        reports()["stream_ingest_sales_files"](
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    expected = rejected_lines(
        parse_sales_files(read_table(spark, complete_dir, SALES_FILES))
    )
    assert_same_table(
        spark.read.parquet(str(tmp_path / "out/quarantine")).drop("batch").toArrow(),
        expected.toArrow(),
    )


def test_running_job_processes_new_files(spark, tables, complete_dir, tmp_path):
    write_input_file(tmp_path / "in", OIL_QUOTES, tables[OIL_QUOTES][::2])
    job = daily_price_job(
        stream_table(spark, str(tmp_path / "in"), OIL_QUOTES), str(tmp_path / "out")
    )
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        write_input_file(tmp_path / "in", OIL_QUOTES, tables[OIL_QUOTES][1::2])
        # Wait twice: a file listing that started before the write can make the first call return early.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_definition(job.result(), "stream_daily_oil_price", complete_dir)


def test_quality_monitor_reports_hour_in_session_time_zone_dst_gap(spark, complete_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert_matches_definition(
        stream_quality_monitor(session, complete_dir),
        "stream_quality_monitor",
        complete_dir,
    )
