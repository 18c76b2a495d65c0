"""Shared components for the streaming jobs."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tillscope.operators.joins import join_null_safe
from tillscope.sources.monthly import MonthlyTable, distinct_days

BATCH = "batch"


@dataclass(frozen=True)
class StreamJob:
    """An input stream, a ``foreachBatch`` handler that updates the tables in ``out_dir``, and a result reader."""

    stream: DataFrame
    out_dir: str
    apply_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start from the checkpoint. Trigger every ``interval`` if given; otherwise process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.foreachBatch(self.apply_batch).trigger(
            **trigger
        )
        return writer.option("checkpointLocation", f"{self.out_dir}/checkpoint").start()

    def run(self, interval: str | None = None) -> DataFrame:
        """Start the job, wait for it to terminate and return the stored result."""
        self.start(interval).awaitTermination()
        return self.result()


class RecordLog:
    """An append-only table of dated records, each tagged with the id of the micro-batch that ingested it.

    ``template_df`` provides the schema. Rows with the same ``key`` are duplicates and therefore have the same date.
    """

    def __init__(self, template_df: DataFrame, path: str, key: Sequence[str]):
        self._table = MonthlyTable(
            template_df.sparkSession,
            path,
            StructType([*template_df.schema, StructField(BATCH, LongType())]),
        )
        self._key = key

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the records for the given dates, or all records if ``dates`` is None."""
        return (
            self._table.read() if dates is None else self._table.read_days(dates)
        ).drop(BATCH)

    def unseen(
        self, df: DataFrame, batch_id: int, dates: Collection[date]
    ) -> DataFrame:
        """Return the distinct rows of ``df`` not ingested by an earlier micro-batch. Retries get the same result."""
        existing_keys = (
            self._table.read_days(dates)
            .filter(col(BATCH) < batch_id)
            .select(*self._key)
        )
        return join_null_safe(df.distinct(), existing_keys, self._key, "anti")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's records, overwriting any output from an interrupted attempt."""
        self._table.write_slice(df.withColumn(BATCH, lit(batch_id)), BATCH)

    def add_unseen(self, df: DataFrame, batch_id: int) -> set[date]:
        """Deduplicate and append new records, and return all dates present in the micro-batch."""
        dates = distinct_days(df)
        if dates:
            self.append(self.unseen(df, batch_id, dates), batch_id)
        return dates


class DailyView:
    """A materialized view refreshed by date. ``compute`` returns the rows for a given set of dates."""

    def __init__(self, path: str, compute: Callable[[Collection[date]], DataFrame]):
        empty_df = compute(())
        self.table = MonthlyTable(empty_df.sparkSession, path, empty_df.schema)
        self._compute = compute

    def refresh(self, dates: Collection[date]) -> None:
        """Recompute the given dates and leave all others unchanged."""
        self.table.replace_days(self._compute(dates), dates)
