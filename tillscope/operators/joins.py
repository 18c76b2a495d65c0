"""Join helpers: null-safe joins, lookups that resolve column name collisions, and date-based joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    date_add,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def look_up(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], suffix: str = "_right"
) -> DataFrame:
    """Left join ``lookup`` on ``keys`` to add its non-key columns. Null keys never match.

    If an added column's name already exists in ``df``, ``suffix`` is appended until the name is unique.
    """
    left_names = {name.lower() for name in df.columns}
    used_names = left_names | {name.lower() for name in lookup.columns}
    new_names = {}
    for name in (name for name in lookup.columns if name not in keys):
        new_names[name] = name
        while name.lower() in left_names and new_names[name].lower() in used_names:
            new_names[name] += suffix
        used_names.add(new_names[name].lower())
    joined = df.join(lookup.withColumnsRenamed(new_names), list(keys), "left")
    return joined.select(
        *(f"`{name.replace('`', '``')}`" for name in [*df.columns, *new_names.values()])
    )


def broadcast_daily_aggregates(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate to one row per date and add a broadcast hint. ``agg_exprs`` must produce fixed-size values.

    Broadcasting is safe for any size of ``df``, because the result has at most 366 narrow rows per year.
    """
    return broadcast(df.groupBy("date").agg(*agg_exprs))


def join_as_of(
    df: DataFrame, observations: DataFrame, value_col: str, read_on: str
) -> DataFrame:
    """Add the latest non-null ``value_col`` on or before each row's date, with its observation date as ``read_on``.

    Only ``observations`` is expanded to a daily calendar, so ``df`` is scanned once with no sort or shuffle.
    """
    non_null = observations.filter(col(value_col).isNotNull())
    valid_until = greatest(
        "date", date_sub(lead("date").over(Window.orderBy("date")), 1)
    )
    calendar = non_null.withColumn("_until", valid_until).select(
        struct(col("date").alias(read_on), value_col).alias("_reading"),
        explode(sequence("date", "_until")).alias("date"),
    )
    latest = broadcast_daily_aggregates(
        calendar, F.max("_reading").alias("_reading")
    ).withColumnRenamed("date", "_day")
    clamped_date = least("date", non_null.select(F.max("date")).scalar())
    return (
        df.withColumn("_day", clamped_date)
        .join(latest, "_day", "left")
        .select(*df.columns, "_reading.*")
    )


def expand_day_offsets(anchors: DataFrame, offsets: Sequence[int]) -> DataFrame:
    """Return one row per anchor and ``day_offset`` in ``offsets``, with ``date`` shifted by that many days."""
    exploded = anchors.select(
        "date", explode(lit(list(offsets)).cast("array<int>")).alias("day_offset")
    )
    return exploded.withColumn("date", date_add("date", col("day_offset")))


def join_day_offsets(
    df: DataFrame, anchors: DataFrame, offsets: Sequence[int]
) -> DataFrame:
    """Emit each row once per ``day_offset`` in ``offsets`` that matches its offset from a date in ``anchors``.

    Negative offsets are before the anchor. Rows with no matching offset are dropped.
    """
    lookup = broadcast_daily_aggregates(
        expand_day_offsets(anchors, offsets),
        collect_set("day_offset").alias("_offsets"),
    )
    return df.join(lookup, "date").select(
        *df.columns, explode("_offsets").alias("day_offset")
    )
