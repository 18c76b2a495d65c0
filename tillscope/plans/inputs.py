"""Loaders that read and clean report inputs from a directory of raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillscope.operators.groups import Groups, split_by_size
from tillscope.operators.slices import Slices
from tillscope.plans.cleaning import clean
from tillscope.plans.consolidation import (
    LOOKUP_TABLES,
    STORE_DAY,
    consolidate,
    join_oil,
    join_stores,
    join_transactions,
)
from tillscope.plans.facts import (
    rows_to_facts,
    roll_up,
    roll_up_with_receipts,
    weight_by_events,
)
from tillscope.sources.parquet import read_table
from tillscope.sources.tables import (
    DAILY_SALES,
    HOLIDAY_EVENTS,
    OIL_PRICES,
    STORE_TRANSACTIONS,
    STORES,
    Table,
)

# A series is one product family in one store. A null family is treated as a separate family.
SERIES_KEYS = ("store_nbr", "family")

# Sales columns included in record-level reports.
RECORD_COLUMNS = ("id", "date", *SERIES_KEYS, "sales")


def load_clean_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read and clean a source table."""
    return clean(table, read_table(spark, data_dir, table))


def load_clean_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the four cleaned lookup tables used to build the wide table, keyed by name."""
    return {
        table.name: load_clean_table(spark, data_dir, table) for table in LOOKUP_TABLES
    }


def _load_raw_sales(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    # The id is enough to identify duplicates, so unused columns can be pruned at read time.
    required_cols = {"id", *columns}
    return read_table(spark, data_dir, DAILY_SALES).select(
        [name for name in DAILY_SALES.columns if name in required_cols]
    )


def load_sales_records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load deduplicated sales records with ``id`` and ``columns``, or all columns if none are given."""
    return _load_raw_sales(spark, data_dir, columns or DAILY_SALES.columns).distinct()


def load_grouped_records(
    spark: SparkSession, data_dir: str, by: Sequence[str], *columns: str
) -> Groups:
    """Load deduplicated sales records in groups. Deduplication and all per-group operations share one shuffle."""
    raw_sales = _load_raw_sales(
        spark, data_dir, [*by, *(columns or DAILY_SALES.columns)]
    )
    return split_by_size(raw_sales, by).map(DataFrame.distinct)


def load_records_by_date(spark: SparkSession, data_dir: str) -> Slices:
    """Load deduplicated sales records sliced by date range, for lookups and month-partitioned writes."""
    return Slices.by_date(read_table(spark, data_dir, DAILY_SALES)).map(
        DataFrame.distinct
    )


def load_records_by_store(spark: SparkSession, data_dir: str) -> Slices:
    """Load deduplicated sales records in slices of a few stores each, for lookups and per-series aggregation."""
    return Slices.by_key(read_table(spark, data_dir, DAILY_SALES), "store_nbr").map(
        DataFrame.distinct
    )


def _load_record_facts(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return rows_to_facts(load_sales_records(spark, data_dir, "date", "sales", *columns))


def load_sales_facts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load event-weighted facts with the date, the holiday flag and the given sales columns."""
    return weight_by_events(
        _load_record_facts(spark, data_dir, columns),
        load_clean_table(spark, data_dir, HOLIDAY_EVENTS),
    )


def load_daily_facts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load event-weighted facts pre-aggregated by date and ``columns``.

    This is faster than ``load_sales_facts`` when many records share those keys.
    """
    if "store_nbr" in columns:
        # Partition by store-day first. Otherwise, too few records per task share a key for partial aggregation to
        # reduce the data before a second shuffle.
        records = load_grouped_records(spark, data_dir, STORE_DAY, "sales", *columns)
        daily_facts = records.map(
            lambda df: roll_up(rows_to_facts(df), "date", *columns)
        ).union()
    else:
        daily_facts = roll_up(
            _load_record_facts(spark, data_dir, columns), "date", *columns
        )
    # With one row per date, the data fits in a single partition, so downstream steps need no shuffle.
    return weight_by_events(
        daily_facts if columns else daily_facts.coalesce(1),
        load_clean_table(spark, data_dir, HOLIDAY_EVENTS),
    )


def load_store_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one fact per store with its location. Pre-aggregation keeps the join small and free of hot keys."""
    facts = roll_up(load_sales_facts(spark, data_dir, "store_nbr"), "store_nbr")
    return join_stores(facts, load_clean_table(spark, data_dir, STORES))


def load_store_day_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one fact per store and date with its transaction count. Pre-aggregation makes the join one-to-one."""
    daily_facts = roll_up(
        load_daily_facts(spark, data_dir, "store_nbr"), "date", "store_nbr"
    )
    return join_transactions(
        daily_facts, load_clean_table(spark, data_dir, STORE_TRANSACTIONS)
    )


def load_store_receipt_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one fact per store, with total transactions over the days on which it has sales records."""
    return roll_up_with_receipts(load_store_day_facts(spark, data_dir), "store_nbr")


def load_chain_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one fact per date, joined with the daily oil price."""
    return join_oil(
        roll_up(load_daily_facts(spark, data_dir), "date"),
        load_clean_table(spark, data_dir, OIL_PRICES),
    )


def city_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one fact per city name and date, joined with the daily oil price."""
    facts_with_stores = join_stores(
        load_daily_facts(spark, data_dir, "store_nbr"),
        load_clean_table(spark, data_dir, STORES),
    )
    return join_oil(
        roll_up(facts_with_stores, "city", "date"),
        load_clean_table(spark, data_dir, OIL_PRICES),
    )


def load_wide_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full wide table from the sales records and lookup tables."""
    return consolidate(
        load_sales_records(spark, data_dir), load_clean_lookups(spark, data_dir)
    )


def load_wide_sales_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table clustered by date for writing. This requires an upfront count of the sales rows."""
    return consolidate(
        load_records_by_date(spark, data_dir), load_clean_lookups(spark, data_dir)
    )


def aggregate_by_store_day(records: DataFrame) -> DataFrame:
    """Compute ``n_records`` and total ``sales`` per store and date. The total is null if all values are null."""
    return records.groupBy("store_nbr", "date").agg(
        count("*").alias("n_records"), F.sum("sales").alias("sales")
    )


def store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated sales records aggregated by store and date, without event weighting."""
    return aggregate_by_store_day(
        load_sales_records(spark, data_dir, "store_nbr", "date", "sales")
    )
