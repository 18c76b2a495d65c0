"""Streaming sales jobs: file ingestion, average ticket per store-day and monthly store ranking."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscope.functions.calendar import YEAR_MONTH, months_of, year_and_month
from tillscope.ingest.sales_files import (
    valid_records,
    parse_sales_files,
    rejected_lines,
)
from tillscope.operators.ranking import top_k_per_group
from tillscope.operators.reshape import union_tables
from tillscope.plans.facts import total_sales
from tillscope.plans.inputs import aggregate_by_store_day
from tillscope.plans.sales import RANKING_LENGTH
from tillscope.plans.tickets import compute_daily_tickets
from tillscope.sources.monthly import MonthlyTable
from tillscope.sources.parquet import write_table, stream_table
from tillscope.sources.scratch import cached, output_folder
from tillscope.sources.tables import DAILY_SALES, SALES_FILES, STORE_TRANSACTIONS
from tillscope.streaming.job import BATCH, DailyView, RecordLog, StreamJob

_STORE_DAY = ["store_nbr", "date"]
_QUANTITY_COLUMNS = ["id", *_STORE_DAY, "sales"]


def file_ingest_job(files: DataFrame, out_dir: str) -> StreamJob:
    """Build a job that appends new records from incoming exports to ``sales`` and rejected lines to ``quarantine``."""

    def select_valid_sales(parsed: DataFrame) -> DataFrame:
        return valid_records(parsed).select(DAILY_SALES.columns)

    log = RecordLog(
        select_valid_sales(parse_sales_files(files)),
        f"{out_dir}/sales",
        key=DAILY_SALES.columns,
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(parse_sales_files(batch)) as parsed:
            log.add_unseen(select_valid_sales(parsed), batch_id)
            write_table(
                rejected_lines(parsed), f"{out_dir}/quarantine/{BATCH}={batch_id}"
            )

    return StreamJob(files, out_dir, apply_batch, log.read)


def store_day_ticket_job(
    sales: DataFrame, transactions: DataFrame, out_dir: str
) -> StreamJob:
    """Build a job that maintains ``tickets`` for store-days present in both streams, regardless of arrival order."""
    streams = {"sales": sales.select(_QUANTITY_COLUMNS), "transactions": transactions}
    logs = {
        "sales": RecordLog(streams["sales"], f"{out_dir}/sales", key=["id"]),
        "transactions": RecordLog(
            transactions, f"{out_dir}/transactions", key=_STORE_DAY
        ),
    }

    def compute_tickets(dates: Collection[date]) -> DataFrame:
        joined = aggregate_by_store_day(logs["sales"].read(dates)).join(
            logs["transactions"].read(dates), _STORE_DAY
        )
        return compute_daily_tickets(joined).drop("n_records")

    tickets = DailyView(f"{out_dir}/tickets", compute_tickets)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        dates = set()
        for source, log in logs.items():
            dates |= log.add_unseen(
                batch.filter(col("_side") == source).select(streams[source].columns),
                batch_id,
            )
        tickets.refresh(dates)

    # Union both sources into one query so that a single checkpoint covers them.
    return StreamJob(
        union_tables(streams, "_side"), out_dir, apply_batch, tickets.table.read
    )


def top_stores_job(
    sales: DataFrame, out_dir: str, k: int = RANKING_LENGTH
) -> StreamJob:
    """Build a job that maintains ``ranking``, the top ``k`` stores by sales in each month.

    The ranking uses materialized store-day totals, so a micro-batch does not rescan a whole month of records.
    """
    quantities = sales.select(_QUANTITY_COLUMNS)
    log = RecordLog(quantities, f"{out_dir}/sales", key=["id"])
    store_days = DailyView(
        f"{out_dir}/store_days", lambda dates: aggregate_by_store_day(log.read(dates))
    )

    def compute_ranking(dates: Collection[date]) -> DataFrame:
        totals = (
            store_days.table.read(months_of(dates))
            .groupBy(*year_and_month(), "store_nbr")
            .agg(total_sales())
        )
        return top_k_per_group(totals, YEAR_MONTH, "total_sales", "store_nbr", k)

    ranking = MonthlyTable(
        sales.sparkSession, f"{out_dir}/ranking", compute_ranking(()).schema
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        dates = log.add_unseen(batch, batch_id)
        store_days.refresh(dates)
        ranking.rewrite(months_of(dates), lambda _: compute_ranking(dates))

    return StreamJob(quantities, out_dir, apply_batch, ranking.read)


def stream_ingest_sales_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest sales exports as they arrive, deduplicating records that are sent more than once."""
    return file_ingest_job(
        stream_table(spark, data_dir, SALES_FILES), output_folder(spark, out_dir)
    ).run(interval)


def stream_store_day_ticket(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the average ticket per store-day from the sales and transaction count streams."""
    sales = stream_table(spark, data_dir, DAILY_SALES)
    transactions = stream_table(spark, data_dir, STORE_TRANSACTIONS)
    return store_day_ticket_job(sales, transactions, output_folder(spark, out_dir)).run(
        interval
    )


def stream_top_stores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a ranking of each month's ten best-selling stores from the sales stream."""
    return top_stores_job(
        stream_table(spark, data_dir, DAILY_SALES), output_folder(spark, out_dir)
    ).run(interval)
