"""Data profiling for any table: shape, null counts, duplicate rows and cardinality."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tillscope.functions.arithmetic import total
from tillscope.functions.sketches import distinct_sketch
from tillscope.operators.reshape import union_tables
from tillscope.operators.slices import Slices


def _per_column_stats(rows: DataFrame, **metrics: Callable[[str], Column]) -> Column:
    """Build an aggregate array with one struct per column of ``rows``, holding its name and metrics."""
    return array(
        *(
            struct(
                lit(name).alias("column_name"),
                *(metric(name).alias(key) for key, metric in metrics.items())
            )
            for name in rows.columns
        )
    )


def table_shape(rows: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_cols``."""
    return rows.agg(count("*").alias("n_rows"), lit(len(rows.columns)).alias("n_cols"))


def compute_table_totals(
    tables: Mapping[str, DataFrame], measure: Callable[[DataFrame], Column]
) -> DataFrame:
    """Return each table's ``name``, ``n_rows`` and ``total`` of the ``measure`` column, including empty tables.

    All tables share one aggregation, which matters when there are many small ones.
    """
    values = union_tables(
        {
            name: rows.select(measure(rows).alias("_value"))
            for name, rows in tables.items()
        },
        "name",
    )
    placeholders = values.sparkSession.range(1).select(
        explode(lit(list(tables))).alias("name")
    )
    return (
        values.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("name")
        .agg((count("*") - 1).alias("n_rows"), total("_value").alias("total"))
    )


def null_counts(rows: DataFrame) -> DataFrame:
    """Return each column's ``data_type`` and ``n_nulls``, in a single pass without shuffling the input rows."""
    dtypes = dict(rows.dtypes)
    column_stats = _per_column_stats(
        rows,
        data_type=lambda name: lit(dtypes[name]),
        n_nulls=lambda name: count_if(isnull(name)),
    )
    return rows.agg(column_stats.alias("_columns")).select(inline("_columns"))


def _count_row_occurrences(
    rows: DataFrame, date_column: str | None = None
) -> DataFrame:
    if date_column:
        return (
            Slices.by_date(rows, rows.columns, date_column)
            .map(_count_row_occurrences)
            .rows()
        )
    return rows.groupBy(rows.columns).agg(count("*").alias("n_copies"))


def find_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Return each duplicated row with its occurrence count, ``n_copies``. Nulls compare as equal."""
    return _count_row_occurrences(rows).filter(col("n_copies") > 1)


def column_profile(rows: DataFrame, date_column: str | None = None) -> DataFrame:
    """Return one row per column with its type and null count, plus table-level statistics.

    ``n_duplicated`` counts every occurrence of a duplicated row, so three identical rows count as three.
    ``min_date`` and ``max_date`` give the range of ``date_column`` as strings, or null if it is not provided.
    """
    n_copies = col("n_copies")
    dtypes = dict(rows.dtypes)
    dates = col(date_column) if date_column else lit(None).cast("date")
    column_stats = _per_column_stats(
        rows,
        data_type=lambda name: lit(dtypes[name]),
        n_nulls=lambda name: total(when(col(name).isNull(), n_copies)),
    )
    table_stats = {
        "n_rows": total(n_copies),
        "n_cols": lit(len(rows.columns)),
        "n_duplicated": total(when(n_copies > 1, n_copies)),
        "min_date": F.min(dates).cast("string"),
        "max_date": F.max(dates).cast("string"),
    }
    row_counts = _count_row_occurrences(rows, date_column)
    profile = row_counts.agg(
        column_stats.alias("_columns"),
        *(expr.alias(name) for name, expr in table_stats.items())
    )
    return profile.select(inline("_columns"), *table_stats)


def column_cardinality(rows: DataFrame) -> DataFrame:
    """Return each column's exact ``n_values`` and estimated ``approx_distinct``, both excluding nulls."""
    column_stats = _per_column_stats(
        rows,
        n_values=count,
        approx_distinct=lambda name: hll_sketch_estimate(distinct_sketch(col(name))),
    )
    return rows.agg(column_stats.alias("_columns")).select(inline("_columns"))
