"""Temporary storage for intermediate results that tolerates executor loss."""

import gc
import tempfile
import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources.files import TemporaryFolder
from tillscope.sources.parquet import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Timeout for Py4J to release the JVM references of DataFrames that Python has garbage-collected.
_RELEASE_WAIT_SECONDS = 3.0

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise ValueError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def application_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a folder on shared storage that is deleted when the application exits."""
    return TemporaryFolder(spark, f"{_shared_folder(spark)}/tillscope", label)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder on shared storage that is deleted when the active ``scratch_scope`` or the application exits."""
    folder = application_folder(spark, label)
    if (scope := _active_scope.get()) is not None:
        scope.callback(folder.remove)
    return folder.path


def output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return a job's output path: ``out_dir`` if given, otherwise an unused path in a scratch folder."""
    return out_dir or f"{scratch_folder(spark, 'output')}/tables"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to a scratch table and reading it back."""
    return write_table(rows, scratch_folder(rows.sparkSession, label))


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of finished jobs' shuffle files instead of waiting for the next JVM garbage collection.

    Shuffle files remain while the JVM references their plan. Spark retains the latest query's plan, so run an empty
    query. Py4J releases unreferenced DataFrames from a finalizer thread that polls once a second, so wait for it.
    """
    spark.range(0).collect()
    gc.collect()
    finalizer_queue = getattr(
        spark.sparkContext._gateway._gateway_client, "finalizer_deque", None
    )
    deadline = time.monotonic() + _RELEASE_WAIT_SECONDS
    while finalizer_queue and time.monotonic() < deadline:
        time.sleep(0.02)
    spark._jvm.System.gc()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the scratch folders created inside the ``with`` block when it exits.

    Yields a function that materializes a DataFrame outside this scope. Use it for results that must remain readable
    after the block exits.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield materialize_in_outer_scope


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
