"""Infer the schema of each CSV export separately to detect schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
    when,
)

from tillscope.functions.csv_text import (
    field_value,
    parse_boolean,
    parse_date,
    parse_integer,
    parse_scientific,
    split_fields,
)
from tillscope.ingest.lines import with_column_evaluated_once, split_file_lines
from tillscope.sources.parquet import read_table
from tillscope.sources.tables import SALES_FILES

# Candidate types in order of precedence. Columns that match none, or have no values, fall back to string.
_TYPE_PARSERS = {
    "boolean": parse_boolean,
    "bigint": parse_integer,
    "double": parse_scientific,
    "date": parse_date,
}


def inferred_schemas(files_df: DataFrame) -> DataFrame:
    """Return one row per file and header field, with the first type that parses all of the column's values.

    Scans every line whose field count matches the header, without sampling.
    """
    lines_df = split_file_lines(files_df).filter(col("header") != "")
    lines_df = with_column_evaluated_once(
        lines_df, "_names", split_fields(col("header"))
    )
    lines_df = with_column_evaluated_once(
        lines_df, "_fields", split_fields(col("line"))
    ).filter(size("_fields") == size("_names"))
    fields_df = lines_df.select(
        "*", posexplode("_fields").alias("_index", "_field")
    ).select(
        "file_id",
        (col("_index") + 1).alias("position"),
        field_value(get("_names", col("_index"))).alias("column_name"),
        when(col("line_no") > 1, field_value(col("_field"))).alias("_value"),
    )
    value = col("_value")
    matching_types = [
        when(bool_and(when(value.isNotNull(), parse(value).isNotNull())), type_name)
        for type_name, parse in _TYPE_PARSERS.items()
    ]
    data_type = coalesce(*matching_types, lit("string")).alias("data_type")
    return fields_df.groupBy("file_id", "position", "column_name").agg(data_type)


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's actual column names and types, regardless of the expected schema."""
    return inferred_schemas(read_table(spark, data_dir, SALES_FILES))
