"""Exact quantiles per group, for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillscope.operators.groups import MAX_GROUP_ROWS, split_by_size
from tillscope.operators.series import Series
from tillscope.sources.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return one row per group that has non-null values, with one column per entry in ``quantiles``.

    Uses the nearest-rank method, without interpolation: quantile q of n ascending values is the first whose rank is
    at least ``q * n``. Spark's built-in exact percentile holds a whole group in memory; this uses a cumulative count
    over the distinct values instead.
    """
    non_null = df.filter(col(value_col).isNotNull())
    counts = materialize(
        non_null.groupBy(*by, value_col).agg(count("*").alias("_count")), "value-counts"
    )
    cumulative_counts = Series.ordered(
        split_by_size(counts, by, max_rows), value_col
    ).accumulate("_count")

    def quantile(q: Fraction) -> Column:
        reaches_rank = (
            col("running_total") * q.denominator >= col("series_total") * q.numerator
        )
        return F.min(when(reaches_rank, col(value_col)))

    return cumulative_counts.groupBy(*by).agg(
        *(quantile(q).alias(name) for name, q in quantiles.items())
    )
