"""Tests for reading and writing Parquet tables, JSON metadata and intermediate tables."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.datasets import day
from tests.support import assert_rows
from tillscope.sources.files import VersionedMetadata, read_metadata, write_metadata
from tillscope.sources.parquet import write_table
from tillscope.sources.scratch import materialize, output_folder, scratch_scope

JAN = day("2015-01-31")
FEB = day("2015-02-01")
MAR = day("2015-03-15")


def test_write_table_removes_stale_partitions_despite_dynamic_overwrite_mode(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    df = session.range(2).selectExpr("id AS n", "id AS part")
    write_table(df, str(tmp_path), partition_by=["part"])
    assert_rows(
        write_table(df.filter("n = 1"), str(tmp_path), partition_by=["part"]), [(1, 1)]
    )


def test_read_metadata_returns_none_for_truncated_or_missing_file(spark, tmp_path):
    write_metadata(spark, str(tmp_path / "whole"), {"a": [1]})
    (tmp_path / "half").write_text('{"a": [')
    assert [
        read_metadata(spark, str(tmp_path / name))
        for name in ("whole", "half", "absent")
    ] == [{"a": [1]}, None, None]


@pytest.mark.parametrize("remains", [b"", b'[3, "th'])
def test_versioned_metadata_falls_back_to_last_valid_version(spark, tmp_path, remains):
    metadata = VersionedMetadata(spark, str(tmp_path))
    for value in ("first", "second", "third"):
        metadata.write(value)
    (tmp_path / "odd.json").write_bytes(remains)
    assert metadata.read() == "second"
    metadata.write("fourth")
    assert VersionedMetadata(spark, str(tmp_path)).read() == "fourth"


def test_scratch_scope_deletes_only_its_intermediate_tables(spark):
    existing_df = materialize(spark.range(3), "earlier")
    with scratch_scope() as retain:
        intermediate_df = materialize(existing_df, "step")
        result_df = retain(intermediate_df, "result")
    assert not any(
        Path(urlparse(uri).path).exists() for uri in intermediate_df.inputFiles()
    )
    assert existing_df.count() == result_df.count() == 3


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3), "t").inputFiles()
    assert files and all(urlparse(checkpoint_dir).path in uri for uri in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_output_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        output_folder(session)
