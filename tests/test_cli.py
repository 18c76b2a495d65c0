"""Tests for the CLI, run with the shared test SparkSession."""

import pytest

from tests.datasets import worked_example_tables
from tests.support import assert_rows, write_raw_folder
from tillscope import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_report_names_and_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions["top_stores"] == "The ten stores that sell the most."
        and "store_days" not in descriptions
    )


def test_report_runs_on_batch_job_output(spark, tmp_path):
    cli.main(
        [
            "batch",
            write_raw_folder(tmp_path, worked_example_tables()),
            str(tmp_path / "out"),
        ]
    )
    cli.main(
        [
            "report",
            "sales_by_family",
            str(tmp_path / "out/clean"),
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert_rows(spark.read.parquet(str(tmp_path / "result")), [("A", 100), ("B", 12)])


def test_rejects_unsupported_report_option(example_dir):
    with pytest.raises(SystemExit, match="takes no --interval"):
        cli.main(["report", "top_stores", example_dir, "--interval", "1 minute"])
