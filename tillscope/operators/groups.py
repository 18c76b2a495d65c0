"""Skew handling: separate groups that fit in a single task from those that must be distributed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from tillscope.functions.arithmetic import total
from tillscope.operators.joins import join_null_safe
from tillscope.sources.scratch import materialize

# Maximum number of rows from one group that a single task sorts or buffers.
MAX_GROUP_ROWS = 100_000

# Approximate number of narrow rows that one task can group, sort and join in a few hundred megabytes.
ROWS_PER_TASK = 1_000_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Groups:
    """Rows split into two DataFrames by group size. Either is None if it is known to be empty.

    ``small`` is already partitioned by group, so windows and aggregates within groups need no further shuffle.
    ``large`` holds the groups with more than ``max_rows`` rows and must never be partitioned by the group keys alone.
    """

    by: tuple[str, ...]
    max_rows: int
    small: DataFrame | None
    large: DataFrame | None

    def map(self, small_fn: Transform, large_fn: Transform | None = None) -> "Groups":
        """Transform both DataFrames. ``large_fn`` defaults to ``small_fn``, which must then handle large groups."""
        small = None if self.small is None else small_fn(self.small)
        large = None if self.large is None else (large_fn or small_fn)(self.large)
        return Groups(self.by, self.max_rows, small, large)

    def union(self) -> DataFrame:
        """Union the small and large groups into one DataFrame."""
        return reduce(
            DataFrame.unionByName,
            [df for df in (self.small, self.large) if df is not None],
        )


def _repartition_by_group(rows: DataFrame, by: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by the group keys, scaling the partition count with the row count.

    Spark sizes partitions by compressed bytes and caps their count at the session setting, which only suits small data.
    """
    spark = rows.sparkSession
    required_partitions = ceil(n_rows / ROWS_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return rows.repartition(*by)
    return rows.repartition(max(required_partitions, shuffle_partitions), *by)


def split_by_size(
    rows: DataFrame, by: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> Groups:
    """Split groups into small and large by row count. Counting reads only the key columns.

    Without keys, all rows are treated as a single large group.
    """
    if not by:
        return Groups((), max_rows, small=None, large=rows)
    sizes = rows.groupBy(*by).count()
    is_large = col("count") > max_rows
    n_large_groups, n_small_rows = sizes.agg(
        count_if(is_large), total(when(~is_large, col("count")))
    ).first()
    if not n_large_groups:
        return Groups(
            tuple(by),
            max_rows,
            small=_repartition_by_group(rows, by, n_small_rows),
            large=None,
        )
    large_keys = materialize(sizes.filter(is_large).select(*by), "large-groups")
    return Groups(
        tuple(by),
        max_rows,
        small=_repartition_by_group(
            join_null_safe(rows, large_keys, by, "anti"), by, n_small_rows
        ),
        large=join_null_safe(rows, large_keys, by, "semi"),
    )


def single_small_group(rows: DataFrame) -> Groups:
    """Treat all rows as one group that fits in a single task. Use only for bounded tables, such as one row per day."""
    return Groups((), MAX_GROUP_ROWS, small=rows, large=None)
