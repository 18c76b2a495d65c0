"""Ranking by a measure. Ties are broken by ascending key, and null measures never displace non-null ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, row_number

from tillscope.functions.arithmetic import settled


def _sort_keys(value: Column, key: str, descending: bool) -> list[Column]:
    return [
        value.desc_nulls_last() if descending else value.asc_nulls_last(),
        asc_nulls_last(key),
    ]


def sort_rows(
    df: DataFrame, measure: str, key: str, descending: bool = True
) -> DataFrame:
    """Sort by ``measure``, breaking ties by ``key``."""
    return df.orderBy(*_sort_keys(col(measure), key, descending))


def ranking_order(measure: str, key: str, descending: bool = True) -> list[Column]:
    """Return sort keys for ranking. Measures that differ only by floating-point summation error are tied."""
    return _sort_keys(settled(col(measure)), key, descending)


def _with_position(
    df: DataFrame, order: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    position = (
        row_number().over(Window.partitionBy(*by).orderBy(*order)).alias("position")
    )
    return df.select(*by, position, *(name for name in df.columns if name not in by))


def top_k(
    df: DataFrame, measure: str, key: str, k: int, descending: bool = True
) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Each task emits only its local top ``k``."""
    order = ranking_order(measure, key, descending)
    return _with_position(df.orderBy(*order).limit(k), order)


def tail_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """Return the bottom ``k`` rows in descending order, with ``position`` starting at 1."""
    reverse_order = [settled(col(measure)).asc_nulls_last(), desc_nulls_first(key)]
    return _with_position(
        df.orderBy(*reverse_order).limit(k), ranking_order(measure, key)
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], measure: str, key: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group by descending ``measure``, with their ``position``.

    Spark applies the window group limit before and after the shuffle, so no task receives all of a large group.
    """
    return _with_position(df, ranking_order(measure, key), by).filter(
        col("position") <= k
    )
