"""Read and write a corpus as compressed binary files of token ids, sorted by document id.

Spark range-partitions and sorts the documents, and each task encodes its partition and streams it to its own files.
All numbers are little-endian. The file layout is:

- the concatenated token ids of its documents, encoded as ``patched_blocks`` blocks;
- the start byte offset of each block and the end offset of the last block (8 bytes each);
- per document: its id (8 bytes), a null-id flag (1 byte) and its token count (4 bytes);
- the block count and document count (8 bytes each), followed by the magic bytes ``PFORTOK1``.

Each task attempt writes to unique file names, and only files listed in the adjacent ``manifest`` table are valid.
Spark commits that table, so a failed or duplicate attempt can at worst leave an orphaned file.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id

from tillscope.llm.arrays import lengths_to_bounds, to_binary
from tillscope.llm.patched_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from tillscope.llm.tasks import Columns, map_partitions, slices_by_size, text_batches
from tillscope.llm.tokens import TOKEN_TYPE, DocumentEncoder
from tillscope.llm.words import text_fingerprint, sanitize_text
from tillscope.sources.files import qualify_path
from tillscope.sources.parquet import write_table
from tillscope.sources.scratch import materialize, scratch_scope

# Percentage of a block's token ids that must fit in its bit width.
WIDTH_PERCENTILE = 80

# Roll over to a new file after the batch that brings it to this many tokens (about 250 MB).
FILE_TOKENS = 2**27

_READ_TOKENS = 2**19
_MAGIC_BYTES = b"PFORTOK1"
_FOOTER = struct.Struct("<qq8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and location. Paths without a scheme are local."""
    scheme, has_scheme, rest = path.partition(":/")
    if not has_scheme or scheme == "file":
        return fs.LocalFileSystem(), f"/{rest.lstrip('/')}" if has_scheme else path
    return fs.FileSystem.from_uri(f"s3:/{rest}" if scheme == "s3a" else path)


def _write_file(
    path: str,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    percentile: float,
    limit: int,
) -> Columns:
    """Write batches of document entries and token ids until ``limit`` tokens are reached, and return file statistics."""
    file_system, location = _resolve_filesystem(path)
    file_system.create_dir(location.rpartition("/")[0])
    documents = []
    block_sizes = []
    buffered_ids = np.empty(0, TOKEN_TYPE)
    n_tokens = 0
    with file_system.open_output_stream(location) as stream:

        def flush(ids: np.ndarray) -> None:
            if len(ids):
                data, sizes = encode_blocks(ids, percentile)
                stream.write(data)
                block_sizes.append(sizes)

        for entries, ids in batches:
            documents.append(entries)
            n_tokens += len(ids)
            buffered_ids = np.concatenate([buffered_ids, ids])
            full_blocks, buffered_ids = np.split(
                buffered_ids, [len(buffered_ids) - n_tokens % BLOCK_SIZE]
            )
            flush(full_blocks)
            if n_tokens >= limit:
                break
        flush(buffered_ids)
        offsets = lengths_to_bounds(np.concatenate(block_sizes)).astype("<i8")
        index = np.concatenate(documents)
        stream.write(
            offsets.tobytes()
            + index.tobytes()
            + _FOOTER.pack(len(offsets) - 1, len(index), _MAGIC_BYTES)
        )
        return {
            "n_documents": [len(index)],
            "n_tokens": [n_tokens],
            "n_bytes": [stream.tell()],
        }


class TokenFile:
    """Random-access token file reader that decodes only the blocks it needs. Use it as a context manager."""

    def __init__(self, path: str) -> None:
        file_system, location = _resolve_filesystem(path)
        self._file = file_system.open_input_file(location)
        footer_offset = max(self._file.size() - _FOOTER.size, 0)
        footer = self._file.read_at(_FOOTER.size, footer_offset)
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC_BYTES):
            self._file.close()
            raise ValueError(f"{path} is not a complete token file")
        n_blocks, n_documents, _ = _FOOTER.unpack(footer)
        index_bytes = 8 * (n_blocks + 1) + _DOCUMENT_DTYPE.itemsize * n_documents
        index = self._file.read_at(index_bytes, footer_offset - index_bytes)
        self._block_starts = np.frombuffer(index, "<i8", n_blocks + 1)
        self.documents = np.frombuffer(
            index, _DOCUMENT_DTYPE, offset=self._block_starts.nbytes
        )
        self.bounds = lengths_to_bounds(self.documents["n_tokens"])

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids from token offset ``start`` (inclusive) to ``end`` (exclusive)."""
        if not 0 <= start < end <= self.bounds[-1]:
            raise IndexError(
                f"A file of {self.bounds[-1]} tokens has no run from {start} to {end}"
            )
        offsets = self._block_starts[start // BLOCK_SIZE : (end - 1) // BLOCK_SIZE + 2]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        ids = decode_blocks(data, offsets[:-1] - offsets[0])
        return ids[start % BLOCK_SIZE :][: end - start].astype(TOKEN_TYPE, copy=False)


def write_token_files(
    docs: DataFrame,
    encoder: DocumentEncoder,
    folder: str,
    percentile: float = WIDTH_PERCENTILE,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenize each text in full and write the token ids to ``folder`` in ascending ``doc_id`` order.

    ``folder`` must be accessible from all executors. Returns the manifest: each ``file`` with its global token offset
    ``start``, ``n_documents``, ``n_tokens`` and ``n_bytes``. Writing to the same folder again overwrites the manifest
    and leaves the previous files orphaned.

    Null and empty texts are encoded as just the end-of-document token, and a document never spans files. All rows are
    written, including duplicates. Rows with the same id are ordered by text hash, and null ids sort last. Other columns
    are ignored. Empty input produces an empty manifest and no files.
    """
    folder = qualify_path(docs.sparkSession, folder)

    def encode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        (token_ids, bounds), doc_ids = encoder(batch["text"]), batch["doc_id"]
        fields = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            np.diff(bounds),
        ]
        return np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE), token_ids

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded = map(encode_batch, text_batches(batches))
        token_offset = 0
        for first_batch in encoded:
            file_name = f"tokens-{uuid.uuid4().hex}.pfor"
            file_stats = _write_file(
                f"{folder}/{file_name}",
                chain([first_batch], encoded),
                percentile,
                file_tokens,
            )
            yield {"file": [file_name], "start": [token_offset], **file_stats}
            token_offset += file_stats["n_tokens"][0]

    texts = docs.select(
        col("doc_id").cast("bigint"),
        sanitize_text().alias("text"),
        text_fingerprint().alias("version"),
    )
    sorted_texts = texts.orderBy(asc_nulls_last("doc_id"), "version")
    schema = (
        "file string, start bigint, n_documents bigint, n_tokens bigint, n_bytes bigint"
    )
    with scratch_scope():
        files = map_partitions(sorted_texts, write_partition, schema).withColumn(
            "range", spark_partition_id()
        )
        files = materialize(files, "token-files")
        # This unpartitioned window processes only one row per range partition.
        token_count = F.sum("n_tokens")
        offsets = files.groupBy("range").agg(
            (F.sum(token_count).over(Window.orderBy("range")) - token_count).alias(
                "base"
            )
        )
        manifest = files.join(offsets, "range").withColumn(
            "start", col("base") + col("start")
        )
        return write_table(manifest.drop("range", "base"), f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, global token offset ``start``, ``n_tokens`` and binary ``ids``."""
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{folder}/{entry['file']}") as file:
                for doc_slice in slices_by_size(np.diff(file.bounds), _READ_TOKENS):
                    documents, bounds = (
                        file.documents[doc_slice],
                        file.bounds[doc_slice.start : doc_slice.stop + 1],
                    )
                    yield {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=documents["is_null"].copy()
                        ),
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary(
                            file.read(bounds[0], bounds[-1]), bounds - bounds[0]
                        ),
                    }

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    partitioned_by_file = manifest.repartitionByRange(max(manifest.count(), 1), "start")
    return map_partitions(
        partitioned_by_file,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
