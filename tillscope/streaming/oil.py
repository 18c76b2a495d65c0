"""Streaming aggregation of intraday quotes into daily oil prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, max_by, struct, when

from tillscope.sources.parquet import stream_table
from tillscope.sources.scratch import output_folder
from tillscope.sources.tables import OIL_QUOTES
from tillscope.streaming.job import DailyView, RecordLog, StreamJob


def daily_prices(quotes: DataFrame) -> DataFrame:
    """Aggregate deduplicated quotes by date: quote count, null price count, and the last and mean non-null price."""
    price = col("dcoilwtico")
    return quotes.groupBy("date").agg(
        count("*").alias("n_quotes"),
        count_if(price.isNull()).alias("n_missing"),
        max_by(price, when(price.isNotNull(), struct("quoted_at", "quote_id"))).alias(
            "close_price"
        ),
        avg(price).alias("avg_price"),
    )


def daily_price_job(quotes: DataFrame, out_dir: str) -> StreamJob:
    """Build a job that maintains ``daily_prices``. A quote's date is recomputed no matter how late it arrives."""
    dated_quotes = quotes.withColumn("date", col("quoted_at").cast("date"))
    log = RecordLog(dated_quotes, f"{out_dir}/quotes", key=["quote_id"])
    prices = DailyView(
        f"{out_dir}/daily_prices", lambda dates: daily_prices(log.read(dates))
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        prices.refresh(log.add_unseen(batch, batch_id))

    return StreamJob(dated_quotes, out_dir, apply_batch, prices.table.read)


def stream_daily_oil_price(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the daily closing and mean oil price from the quote stream."""
    return daily_price_job(
        stream_table(spark, data_dir, OIL_QUOTES), output_folder(spark, out_dir)
    ).run(interval)
