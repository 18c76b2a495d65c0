from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.datasets import edge_case_tables, worked_example_tables
from tests.support import sample_data_dir, write_data_folder
from tillscope.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            # AQE would otherwise coalesce small inputs into one partition, hiding bugs at partition boundaries.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("awkward"), edge_case_tables())


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("example"), worked_example_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})
