"""Partitioning into evenly sized slices, so that deduplication, lookups and writes share a single shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    pmod,
    unix_date,
    xxhash64,
)

from tillscope.operators.groups import ROWS_PER_TASK, Transform
from tillscope.operators.joins import look_up

# Number of hash buckets for keys of unbounded cardinality.
N_KEY_BANDS = 2**14

_BAND = "_band"
_START = "_band_start"
_SIZE = "_band_size"
_SLICE = "_slice"


@dataclass(frozen=True)
class Slices:
    """Rows partitioned into slices of up to about ``ROWS_PER_TASK``, with one task per slice.

    Rows are bucketed into bands, such as days, which are concatenated in order and split into equal ranges. A row's
    offset within its band is a hash of ``hash_cols``, so duplicates share a slice and a skewed band spans several.
    ``labelled`` holds the rows with their slice ids before the shuffle, and ``gathered`` holds them after it.
    """

    n_slices: int
    labelled: DataFrame
    gathered: DataFrame

    @classmethod
    def by_date(
        cls, df: DataFrame, hash_cols: Sequence[str] = ("id",), date: str = "date"
    ) -> "Slices":
        """Partition by date range. The slices compress well and can be written by month without repartitioning."""
        return cls._cut(df, unix_date(col(date).try_cast("date")), hash_cols)

    @classmethod
    def by_key(
        cls, df: DataFrame, key: str, hash_cols: Sequence[str] = ("id",)
    ) -> "Slices":
        """Partition into slices with few keys each, so partial aggregation by key shrinks the data before a shuffle."""
        return cls._cut(df, pmod(xxhash64(key), N_KEY_BANDS), hash_cols)

    @classmethod
    def _cut(cls, df: DataFrame, band: Column, hash_cols: Sequence[str]) -> "Slices":
        """Plan the shuffle from per-band row counts. Scans one column and collects one count per band."""
        spark = df.sparkSession
        banded = df.withColumn(_BAND, coalesce(band, lit(0)).cast("bigint"))
        sizes = dict(sorted(banded.groupBy(_BAND).count().collect()))
        *starts, n_rows = accumulate(sizes.values(), initial=0)
        parallelism = spark.sparkContext.defaultParallelism
        n_slices = parallelism * max(ceil(n_rows / ROWS_PER_TASK / parallelism), 1)

        ranges = {_BAND: list(sizes), _START: starts, _SIZE: list(sizes.values())}
        bands = spark.createDataFrame(
            pa.table(
                {name: pa.array(values, pa.int64()) for name, values in ranges.items()}
            )
        )
        row_offset = coalesce(
            col(_START) + pmod(xxhash64(*hash_cols), col(_SIZE)), lit(0)
        )
        slice_id = floor(row_offset / (n_rows // n_slices + 1)).cast("int")
        labelled = (
            look_up(banded, broadcast(bands), [_BAND])
            .withColumn(_SLICE, slice_id)
            .drop(*ranges)
        )
        return cls(n_slices, labelled, labelled.repartitionById(n_slices, _SLICE))

    @property
    def columns(self) -> list[str]:
        return self.rows().columns

    def rows(self) -> DataFrame:
        """Return the rows, with one slice per partition."""
        return self.gathered.drop(_SLICE)

    def map(self, transform: Transform) -> "Slices":
        """Apply a transform that groups by all columns, such as ``distinct``, without another shuffle."""
        return replace(self, gathered=transform(self.gathered))

    def with_value(self, name: str, agg_expr: Column, keys: Sequence[str]) -> DataFrame:
        """Add ``agg_expr`` as ``name``, windowed by ``keys`` within each slice. Slices end up sorted by ``keys``."""
        return self.gathered.withColumn(
            name, agg_expr.over(Window.partitionBy(*keys, _SLICE))
        ).drop(_SLICE)

    def described(self, keys: Sequence[str], enrich: Transform) -> DataFrame:
        """Apply ``enrich`` to the distinct ``keys`` and join the result back without reshuffling the rows."""
        keys = [_SLICE, *keys]
        lookup = enrich(self.labelled.select(keys).distinct())
        return look_up(
            self.gathered, lookup.repartitionById(self.n_slices, _SLICE), keys
        ).drop(_SLICE)
