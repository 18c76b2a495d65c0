"""Tests for ingesting the synthetic, deliberately corrupted ``edge_case_exports``, with hand-written expectations."""

from tests.datasets import HEADER, day
from tests.support import assert_rows, create_df
from tillscope.ingest.lines import split_file_lines
from tillscope.ingest.sales_files import ingest_sales_files, validate_sales_files
from tillscope.ingest.schemas import infer_file_schemas
from tillscope.sources.tables import SALES_FILES


def test_loads_valid_lines_and_quarantines_invalid_lines_with_reason(
    spark, awkward_dir, tmp_path
):
    tea_record = (1, day("2014-04-01"), 7, "TEA", 2.5, 0)
    expected = [
        (1, 2, *tea_record),
        (1, 4, *tea_record),
        (1, 6, 2, day("2014-04-02"), 7, 'A, "B"', -3, None),
        (1, 7, -(2**63), day("2016-02-29"), 7, " padded ", None, None),
        (1, 24, 4, day("2014-05-01"), 7, 'long, "name" ' * 2000, 1, 0),
        (2, 2, *tea_record),
        (2, 4, 5, day("2014-06-01"), 8, None, 0, 1),
    ]
    ingest_sales_files(spark, awkward_dir, str(tmp_path))
    assert_rows(ingest_sales_files(spark, awkward_dir, str(tmp_path)), expected)

    quarantined_df = spark.read.parquet(
        str(tmp_path / "sales_lines/outcome=quarantined")
    )
    quarantined_rows = (
        quarantined_df.select("file_id", "line_no", "reason", "line")
        .orderBy("file_id", "line_no")
        .collect()
    )
    assert [row.reason for row in quarantined_rows if row.file_id == 1] == [
        *["invalid_id"] * 2,
        *["invalid_date"] * 3,
        "missing_store_nbr",
        *["invalid_id"] * 3,
        *["invalid_sales"] * 3,
        "invalid_onpromotion",
        *["wrong_field_count"] * 2,
        "broken_quoting",
        "wrong_field_count",
    ]
    assert [tuple(row) for row in quarantined_rows if row.file_id in (5, 8)] == [
        (5, 1, "empty", ""),
        (8, 1, "bad_header", ""),
        (8, 2, "bad_header", HEADER),
        (8, 3, "bad_header", "1,2014-04-01,7,TEA,2.5,0"),
    ]


def test_reports_validation_status_for_every_file(spark, awkward_dir):
    parsed_files = [
        (1, "bad_lines", 5, 17, 5),
        (2, "ok", 2, 0, None),
        (3, "bad_lines", 0, 1, 2),
        (4, "ok", 0, 0, None),
    ]
    rejected_files = [
        (file_id, "empty" if file_id < 8 else "bad_header", 0, 0, None)
        for file_id in range(5, 14)
    ]
    assert_rows(validate_sales_files(spark, awkward_dir), parsed_files + rejected_files)


def test_infers_first_compatible_type(spark, awkward_dir):
    columns_df = (
        infer_file_schemas(spark, awkward_dir)
        .filter("file_id IN (5, 6, 7, 8, 10)")
        .drop("file_id")
    )
    expected = {
        "flag": "boolean",
        "n, m": "bigint",
        None: "double",
        "x": "double",
        "day": "date",
        "none": "string",
    }
    assert_rows(
        columns_df,
        [
            (position, *column)
            for position, column in enumerate(expected.items(), start=1)
        ],
    )


def test_preserves_line_numbers_across_blocks_and_partitions(spark):
    files_df = create_df(
        spark, [(1, "long.csv", "\n".join(map(str, range(1, 101))))], SALES_FILES.schema
    )
    lines = (
        split_file_lines(files_df, block_lines=7)
        .selectExpr("line_no", "line", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted((row.line_no, row.line) for row in lines) == [
        (n, str(n)) for n in range(1, 101)
    ]
    assert len({row.task for row in lines}) > 1
