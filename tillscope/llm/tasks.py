"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.sources.files import write_bytes
from tillscope.sources.scratch import application_folder

# Target bytes of text per batch. Intermediate arrays use roughly 30 times as much memory.
BATCH_BYTES = 2**21

# Arrow batch size sent to Python workers, unless already set on the session. Both sides buffer it off-heap.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_SIZE = "8m"

Columns = Mapping[str, Any]

_contexts_with_library = WeakSet()


def _distribute_package(spark: SparkSession) -> None:
    """Ship the package to executors, which may not have it installed. If it was loaded from an archive, they have it."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = application_folder(spark, "library").path
    path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def _prepare_session(spark: SparkSession) -> None:
    _distribute_package(spark)
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_SIZE)


def _release_memory() -> None:
    """Return unused memory to the OS so that a reused worker does not retain each operator's peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _arrow_schema(schema: StructType | str) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def slices_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous slices. A slice may exceed ``target_size`` by less than the size of its last item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def text_slices(texts: pa.Array) -> list[slice]:
    """Split an array of non-null texts into slices of roughly ``BATCH_BYTES``."""
    return slices_by_size(pc.binary_length(texts).to_numpy(), BATCH_BYTES)


def text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to roughly ``BATCH_BYTES`` of ``text``, which must be non-null. Individual texts are never split."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields mappings of column name to values."""
    _prepare_session(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch from ``text_batches`` and return the resulting rows."""
    return map_partitions(df, lambda batches: map(func, text_batches(batches)), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each group and return the resulting rows. The caller must bound the group size."""
    _prepare_session(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        result = pa.Table.from_pydict(func(group), arrow_schema)
        _release_memory()
        return result

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF. Its first argument must be an array of non-null texts."""
    _prepare_session(SparkSession.active())

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[rows] for column in columns))
                for rows in text_slices(columns[0])
            ]
        )

    return arrow_udf(apply_in_slices, return_type)
