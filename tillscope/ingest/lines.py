"""Explode file contents from one row per file to one row per line."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    transform,
)

from tillscope.functions.csv_text import split_lines

# Lines are repartitioned in blocks of this size so that multiple tasks can parse a large export in parallel.
BLOCK_LINES = 2000


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without re-evaluating it in downstream filters.

    Spark inlines a regular column's expression into each filter that uses it. Exploding an array prevents this.
    """
    return df.select("*", explode(array(expr)).alias(name))


def split_file_lines(
    files_df: DataFrame,
    block_lines: int = BLOCK_LINES,
    from_header: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per line: ``file_id``, the file's ``header`` and ``n_lines``, 1-based ``line_no`` and ``line``.

    Empty lines are counted and returned. A file without content yields one empty line. ``from_header`` defines extra
    columns derived from ``header``; they are evaluated once per block rather than once per line.
    """
    lines = col("_lines")
    block_starts = sequence(lit(1), size(lines), lit(block_lines))
    file_blocks_df = with_column_evaluated_once(
        files_df, "_lines", split_lines(coalesce("content", lit("")))
    ).select(
        "file_id",
        lines[0].alias("header"),
        size(lines).alias("n_lines"),
        transform(block_starts, lambda start: F.slice(lines, start, block_lines)).alias(
            "_blocks"
        ),
    )
    file_cols = ["file_id", "header", "n_lines"]
    derived_cols = dict(from_header or {})
    line_no = (col("_block") * block_lines + col("_offset") + 1).alias("line_no")
    return (
        file_blocks_df.select(
            *file_cols, posexplode_outer("_blocks").alias("_block", "_part")
        )
        .repartition("file_id", "_block")
        .select("*", *(expr.alias(name) for name, expr in derived_cols.items()))
        .select(
            *file_cols,
            *derived_cols,
            "_block",
            posexplode("_part").alias("_offset", "line")
        )
        .select(*file_cols, *derived_cols, line_no, "line")
    )
