"""The retail chain's source tables and their schemas."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Table:
    """A source table definition. ``csv_file`` is its file name in the batch job's raw folder, if it has one."""

    name: str
    schema: StructType = field(compare=False, repr=False)
    csv_file: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_SALES_RECORD = {
    "id": LongType(),
    "date": DateType(),
    "store_nbr": LongType(),
    "family": StringType(),
    "sales": DoubleType(),
    "onpromotion": LongType(),
}

# Sales per day, store and product family. Rows with the same id are exact duplicates.
DAILY_SALES = Table("daily_sales", _schema(**_SALES_RECORD), "train.csv")

# Location and format of each store. Rows with the same store_nbr are exact duplicates.
STORES = Table(
    "stores",
    _schema(
        store_nbr=LongType(),
        city=StringType(),
        state=StringType(),
        type=StringType(),
        cluster=LongType(),
    ),
    "stores.csv",
)

# Transaction counts per day and store. Rows with the same date and store_nbr are exact duplicates.
STORE_TRANSACTIONS = Table(
    "store_transactions",
    _schema(date=DateType(), store_nbr=LongType(), transactions=LongType()),
    "transactions.csv",
)

# The oil price per market day. Dates are unique.
OIL_PRICES = Table(
    "oil_prices", _schema(date=DateType(), dcoilwtico=DoubleType()), "oil.csv"
)

# Holidays and other calendar events. A date can have multiple events.
HOLIDAY_EVENTS = Table(
    "holiday_events",
    _schema(
        date=DateType(),
        type=StringType(),
        locale=StringType(),
        locale_name=StringType(),
        description=StringType(),
        transferred=BooleanType(),
    ),
    "holidays_events.csv",
)

# Change feed of new and updated sales records. Rows with the same feed_id are exact duplicates.
SALES_FEED = Table(
    "sales_feed",
    _schema(feed_id=LongType(), received_at=TimestampNTZType(), **_SALES_RECORD),
)

# Unparsed CSV exports of sales, one row per file.
SALES_FILES = Table(
    "sales_files",
    _schema(file_id=LongType(), file_name=StringType(), content=StringType()),
)

# Intraday oil price quotes. Rows with the same quote_id are exact duplicates.
OIL_QUOTES = Table(
    "oil_quotes",
    _schema(quote_id=LongType(), quoted_at=TimestampNTZType(), dcoilwtico=DoubleType()),
)

# Planned promotions per day, store and family. A higher plan_id supersedes earlier entries; equal ids are duplicates.
PROMOTION_PLAN = Table(
    "promotion_plan",
    _schema(
        plan_id=LongType(),
        date=DateType(),
        store_nbr=LongType(),
        family=StringType(),
        onpromotion=LongType(),
    ),
)

# Socioeconomic reports on cities. A higher report_id supersedes a city's earlier reports; equal ids are duplicates.
CITY_INDICATORS = Table(
    "city_indicators",
    _schema(
        report_id=LongType(),
        city=StringType(),
        population=LongType(),
        income=DoubleType(),
        oil_job_share=DoubleType(),
    ),
)

BATCH_SOURCES = (DAILY_SALES, STORES, STORE_TRANSACTIONS, OIL_PRICES, HOLIDAY_EVENTS)
