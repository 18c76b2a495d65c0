"""Validate and load sales exports. Invalid lines are quarantined with a reason and never fail the rest of the file."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    count_if,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)

from tillscope.functions.csv_text import (
    field_value,
    names_once,
    parse_date,
    parse_decimal,
    parse_integer,
    split_fields,
)
from tillscope.ingest.lines import with_column_evaluated_once, split_file_lines
from tillscope.sources.parquet import read_table, write_table
from tillscope.sources.scratch import output_folder
from tillscope.sources.tables import DAILY_SALES, SALES_FILES

SALES_HEADER = ",".join(DAILY_SALES.columns)

_PARSERS = {
    "id": parse_integer,
    "date": parse_date,
    "store_nbr": parse_integer,
    "family": lambda text: text,
    "sales": parse_decimal,
    "onpromotion": parse_integer,
}
_REQUIRED_COLUMNS = ("id", "date", "store_nbr")

# File-level rejection reasons.
EMPTY, BAD_HEADER = "empty", "bad_header"


def _rejection_reason() -> Column:
    raw_record = col("_text")
    record = col("_record")
    return coalesce(
        when((col("n_lines") == 1) & (col("header") == ""), EMPTY),
        when(~col("_header_fits"), BAD_HEADER),
        when(col("_fields").isNull(), "broken_quoting"),
        when(size("_fields") != size("_names"), "wrong_field_count"),
        *(
            when(raw_record[name].isNull(), f"missing_{name}")
            for name in _REQUIRED_COLUMNS
        ),
        *(
            when(
                raw_record[name].isNotNull() & record[name].isNull(), f"invalid_{name}"
            )
            for name in _PARSERS
        ),
    )


def parse_sales_files(files_df: DataFrame, by_name: bool = False) -> DataFrame:
    """Parse each file into the six typed sales columns, with one row for the header and one per non-empty data line.

    The header must equal ``SALES_HEADER`` or, with ``by_name``, contain each of the six columns once, in any position.
    ``reason`` holds the rejection reason and is null for valid records and valid headers.
    """
    if by_name:
        column_names = transform(split_fields(col("header")), field_value)
        header_matches = coalesce(
            reduce(and_, (names_once(column_names, name) for name in _PARSERS)),
            lit(False),
        )
    else:
        column_names, header_matches = (
            lit(list(_PARSERS)),
            col("header") == SALES_HEADER,
        )
    lines_df = split_file_lines(
        files_df, from_header={"_names": column_names, "_header_fits": header_matches}
    )
    lines_df = lines_df.filter((col("line_no") == 1) | (col("line") != ""))
    lines_df = with_column_evaluated_once(
        lines_df, "_fields", split_fields(col("line"))
    )
    field_indices = {
        name: (array_position("_names", name) - 1).cast("int") for name in _PARSERS
    }
    raw_values = [
        field_value(get("_fields", index)).alias(name)
        for name, index in field_indices.items()
    ]
    lines_df = with_column_evaluated_once(lines_df, "_text", struct(*raw_values))
    parsed_values = [
        parse(col("_text")[name]).alias(name) for name, parse in _PARSERS.items()
    ]
    lines_df = with_column_evaluated_once(lines_df, "_record", struct(*parsed_values))
    is_valid_header = (col("line_no") == 1) & col("_header_fits")
    reason = when(~is_valid_header, _rejection_reason()).alias("reason")
    return lines_df.select("file_id", "line_no", "line", reason, "_record.*")


def _is_valid_record() -> Column:
    return col("reason").isNull() & (col("line_no") > 1)


def valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid typed records with their source file and line number."""
    return parsed_df.filter(_is_valid_record()).drop("line", "reason")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw text and rejection reason of each invalid line, including all lines of rejected files."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "file_id", "line_no", "reason", "line"
    )


def summarize_file_status(parsed_df: DataFrame) -> DataFrame:
    """Return each file's ``status`` and, if its header is valid, its valid and invalid line counts."""
    reason = col("reason")
    is_bad_line = ~reason.isin(EMPTY, BAD_HEADER)
    line_status = when(count_if(is_bad_line) > 0, "bad_lines").otherwise("ok")
    return parsed_df.groupBy("file_id").agg(
        when(bool_or(reason == EMPTY), EMPTY)
        .when(bool_or(reason == BAD_HEADER), BAD_HEADER)
        .otherwise(line_status)
        .alias("status"),
        count_if(_is_valid_record()).alias("n_good"),
        count_if(is_bad_line).alias("n_bad"),
        F.min(when(is_bad_line, col("line_no"))).alias("first_bad_line"),
    )


def validate_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load, reporting each export's status and its first invalid line, if any."""
    return summarize_file_status(
        parse_sales_files(read_table(spark, data_dir, SALES_FILES))
    )


def ingest_sales_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the exports into a typed table and quarantine rejected lines.

    Duplicate lines and files are retained, each with its own file ID and line number. The ``outcome=loaded`` and
    ``outcome=quarantined`` partitions of ``sales_lines`` are written in a single pass, so they are always consistent.
    """
    parsed_df = parse_sales_files(read_table(spark, data_dir, SALES_FILES))
    is_rejected = col("reason").isNotNull()
    lines_df = parsed_df.filter(is_rejected | _is_valid_record()).withColumns(
        {
            "line": when(is_rejected, col("line")),
            "outcome": when(is_rejected, "quarantined").otherwise("loaded"),
        }
    )
    written_df = write_table(
        lines_df,
        f"{output_folder(spark, out_dir)}/sales_lines",
        partition_by=["outcome"],
    )
    return valid_records(written_df.filter(col("outcome") == "loaded").drop("outcome"))


def load_sales_by_header(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the exports, resolving columns by header name to support reordered or extra columns."""
    parsed_df = parse_sales_files(
        read_table(spark, data_dir, SALES_FILES), by_name=True
    )
    return write_table(
        valid_records(parsed_df), f"{output_folder(spark, out_dir)}/sales_by_header"
    )
