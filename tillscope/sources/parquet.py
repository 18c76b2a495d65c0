"""Parquet I/O for source tables and job outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources.tables import BATCH_SOURCES, Table


def table_path(data_dir: str, table: Table) -> str:
    """Return the table's path under ``data_dir``, which may be a single file or a folder of files."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the batch job's five source tables, keyed by name."""
    return {table.name: read_table(spark, data_dir, table) for table in BATCH_SOURCES}


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    # The file source rejects a literal path to a single file, but accepts a glob that matches a file or a folder.
    pattern = f"{data_dir}/{{{table.name}}}.parquet"
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to ``path``, overwriting existing output, and return a DataFrame that reads it back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
