"""Operators on ordered series: row numbering, gap filling, lags and running totals.

A short series is one window partition. A long one is range-sorted and split into chunks of bounded size; each chunk
is a window partition, and values needed from other chunks come from a summary with one row per chunk. Both paths
give identical, exact results, regardless of the length of the series or its gaps.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillscope.operators.groups import Groups, Transform
from tillscope.operators.joins import join_null_safe
from tillscope.sources.scratch import materialize

POSITION = "position"
_CHUNK, _CHUNK_ROWS = "_chunk", "_chunk_rows"


def _chunk_at(position: Column) -> Column:
    return floor((position - 1) / col(_CHUNK_ROWS))


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _previous_non_null(name: str, window: WindowSpec) -> Column:
    return expr(f"lag(`{name}`) IGNORE NULLS").over(window)


def _next_non_null(name: str, window: WindowSpec) -> Column:
    # An unbounded following frame would be re-evaluated for every row; lead needs only one pass.
    return expr(f"lead(`{name}`) IGNORE NULLS").over(window)


def _split_into_chunks(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], max_rows: int
) -> DataFrame:
    """Number the rows of long series with a distributed sort and split them into contiguous chunks.

    A row's position is its row number within its range partition, plus the series' row count in earlier partitions.
    Chunk size is the square root of the series length, capped at ``max_rows``, which keeps both the chunks and their
    summary small.
    """
    sorted_df = df.orderBy(*by, *order).withColumns(
        {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
    )
    # Range boundaries are sampled, so materialize the result before two branches of the plan depend on them.
    sorted_df = materialize(sorted_df, "long-series")
    n_rows = count("*")
    window = Window.partitionBy(*by).orderBy("_range")
    ranges = sorted_df.groupBy(*by, "_range").agg(
        (F.sum(n_rows).over(_cumulative_frame(window)) - F.max("_place")).alias(
            "_shift"
        ),
        least(
            ceil(sqrt(F.sum(n_rows).over(_unbounded_frame(window)))), lit(max_rows)
        ).alias(_CHUNK_ROWS),
    )
    return (
        join_null_safe(sorted_df, materialize(ranges, "ranges"), [*by, "_range"])
        .select(
            *df.columns, (col("_place") + col("_shift")).alias(POSITION), _CHUNK_ROWS
        )
        .withColumn(_CHUNK, _chunk_at(col(POSITION)))
    )


@dataclass(frozen=True)
class Series:
    """Ordered groups of rows. Every operator returns all rows, with a 1-based ``position``."""

    groups: Groups
    order: tuple[Column | str, ...]

    @classmethod
    def ordered(cls, groups: Groups, *order: Column | str) -> "Series":
        """Sort each group by ``order``. Ties are ordered arbitrarily, so tied rows should be identical."""
        window = Window.partitionBy(*groups.by).orderBy(*order)
        numbered = groups.map(
            lambda df: df.withColumn(
                POSITION, row_number().over(window).cast("bigint")
            ),
            lambda df: _split_into_chunks(df, groups.by, order, groups.max_rows),
        )
        return cls(numbered, order)

    def rows(self) -> DataFrame:
        """Return the rows with their positions."""
        return self._apply(lambda df: df, lambda df: df)

    def fill(self, value_col: str) -> DataFrame:
        """Forward-fill and backward-fill ``value_col`` into ``filled_forward`` and ``filled_backward``."""
        df = self._with_nearest_known(col(value_col))
        return df.withColumnsRenamed(
            {"_before": "filled_forward", "_after": "filled_backward"}
        )

    def interpolate(self, value_col: str) -> DataFrame:
        """Add ``interpolated`` and ``imputed``, which both equal ``value_col`` where it is not null.

        Gaps are linearly interpolated by row position, not by time. For leading and trailing nulls,
        ``interpolated`` stays null, while ``imputed`` takes the nearest non-null value.
        """
        point = when(
            col(value_col).isNotNull(),
            struct(col(POSITION).alias("x"), col(value_col).alias("y")),
        )
        before, after = col("_before"), col("_after")
        delta_y = try_divide(
            (after.y - before.y) * (col(POSITION) - before.x), after.x - before.x
        )
        return (
            self._with_nearest_known(point)
            .withColumn("interpolated", coalesce(value_col, before.y + delta_y))
            .withColumn("imputed", coalesce("interpolated", before.y, after.y))
            .drop("_before", "_after")
        )

    def shift(self, value_col: str, lags: Mapping[str, int]) -> DataFrame:
        """Add one column per entry in ``lags`` with ``value_col`` lagged by that many rows, or null if out of range."""
        max_lag = max(lags.values())
        if min(lags.values()) < 0 or max_lag > self.groups.max_rows:
            raise ValueError(f"Lags must lie between 0 and {self.groups.max_rows}")

        def add_lags(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumns(
                {name: F.lag(value_col, lag).over(window) for name, lag in lags.items()}
            )

        def add_lags_chunked(df: DataFrame) -> DataFrame:
            # Replicate each chunk's trailing rows into later chunks, where they are used only for lookback.
            target_chunks = sequence("_home", _chunk_at(col(POSITION) + max_lag))
            replicated = df.withColumnRenamed(_CHUNK, "_home").withColumn(
                _CHUNK, explode(target_chunks)
            )
            return (
                add_lags(replicated, self._within_chunk)
                .filter(col(_CHUNK) == col("_home"))
                .drop("_home")
            )

        return self._apply(
            lambda df: add_lags(df, self._within_series), add_lags_chunked
        )

    def accumulate(self, count_col: str) -> DataFrame:
        """Add the inclusive ``running_total`` and the ``series_total`` of ``count_col``, which must not be null."""

        def add_totals(df: DataFrame) -> DataFrame:
            window = self._within_series
            frames = {
                "running_total": _cumulative_frame(window),
                "series_total": _unbounded_frame(window),
            }
            return df.withColumns(
                {name: F.sum(count_col).over(frame) for name, frame in frames.items()}
            )

        def add_totals_chunked(df: DataFrame) -> DataFrame:
            chunk_total = F.sum(count_col)
            chunk_offsets = df.groupBy(*self._chunk_keys).agg(
                (
                    F.sum(chunk_total).over(_cumulative_frame(self._between_chunks))
                    - chunk_total
                ).alias("_carry"),
                F.sum(chunk_total)
                .over(_unbounded_frame(self._between_chunks))
                .alias("series_total"),
            )
            summed = df.withColumn(
                "running_total",
                F.sum(count_col).over(_cumulative_frame(self._within_chunk)),
            )
            joined = join_null_safe(summed, chunk_offsets, self._chunk_keys)
            return joined.withColumn(
                "running_total", col("running_total") + col("_carry")
            ).drop("_carry")

        return self._apply(add_totals, add_totals_chunked)

    def _with_nearest_known(self, value: Column) -> DataFrame:
        """Add ``_before`` and ``_after``: the nearest non-null ``value`` in each direction, current row included."""

        def add_nearest(df: DataFrame, window: WindowSpec) -> DataFrame:
            fill_exprs = {
                "_before": coalesce("_known", _previous_non_null("_known", window)),
                "_after": coalesce("_known", _next_non_null("_known", window)),
            }
            return df.withColumn("_known", value).withColumns(fill_exprs).drop("_known")

        def add_nearest_chunked(df: DataFrame) -> DataFrame:
            non_null_position = when(value.isNotNull(), col(POSITION))
            boundary_values = df.groupBy(*self._chunk_keys).agg(
                min_by(value, non_null_position).alias("_first"),
                max_by(value, non_null_position).alias("_last"),
            )
            fill_values = boundary_values.select(
                *self._chunk_keys,
                _previous_non_null("_last", self._between_chunks).alias("_earlier"),
                _next_non_null("_first", self._between_chunks).alias("_later"),
            )
            return (
                join_null_safe(
                    add_nearest(df, self._within_chunk), fill_values, self._chunk_keys
                )
                .withColumns(
                    {
                        "_before": coalesce("_before", "_earlier"),
                        "_after": coalesce("_after", "_later"),
                    }
                )
                .drop("_earlier", "_later")
            )

        return self._apply(
            lambda df: add_nearest(df, self._within_series), add_nearest_chunked
        )

    def _apply(
        self, transform_short: Transform, transform_long: Transform
    ) -> DataFrame:
        return self.groups.map(
            transform_short, lambda df: transform_long(df).drop(_CHUNK, _CHUNK_ROWS)
        ).union()

    @property
    def _chunk_keys(self) -> list[str]:
        return [*self.groups.by, _CHUNK]

    @property
    def _within_series(self) -> WindowSpec:
        return Window.partitionBy(*self.groups.by).orderBy(*self.order)

    @property
    def _within_chunk(self) -> WindowSpec:
        return Window.partitionBy(*self._chunk_keys).orderBy(POSITION)

    @property
    def _between_chunks(self) -> WindowSpec:
        return Window.partitionBy(*self.groups.by).orderBy(_CHUNK)
