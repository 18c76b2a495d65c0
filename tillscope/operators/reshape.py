"""Reshaping tables: union, pivot and unpivot."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    nullif,
)

NULL_COLUMN = "null"


def union_tables(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables by column name, recording the source table in ``label_col``. Missing columns become null."""
    labelled = (
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )


def to_matrix(df: DataFrame, index: str, on: str, value_col: str) -> DataFrame:
    """Pivot long-format data, with one row per ``index`` and ``on``, into a column per distinct value of ``on``.

    Columns are named after their values and sorted ascending, with ``null`` last. Collecting the values triggers a
    Spark job. Raises ``ValueError`` if there are more than ``spark.sql.pivotMaxValues``.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    pivot_key = coalesce(col(on).cast("string"), lit(NULL_COLUMN)).alias("_heading")
    distinct_values = (
        df.select(on).distinct().orderBy(asc_nulls_last(on)).limit(limit + 1)
    )
    pivot_values = [name for (name,) in distinct_values.select(pivot_key).collect()]
    if len(pivot_values) > limit:
        raise ValueError(
            f"{on} has more than {limit} values; raise spark.sql.pivotMaxValues or keep the cells"
        )
    return (
        df.select(index, pivot_key, value_col)
        .groupBy(index)
        .pivot("_heading", pivot_values)
        .agg(F.max(value_col))
    )


def to_cells(matrix: DataFrame, index: str, on: str, value_col: str) -> DataFrame:
    """Unpivot a numeric ``to_matrix`` result into one row per cell, including nulls. ``on`` becomes a string."""
    pivot_values = [name for name in matrix.columns if name != index]
    cells = map_from_arrays(
        lit(pivot_values), array(*(col(f"`{name}`") for name in pivot_values))
    )
    exploded = matrix.select(
        index, explode(cells.cast("map<string,double>")).alias(on, value_col)
    )
    return exploded.withColumn(on, nullif(col(on), lit(NULL_COLUMN)))
