"""Prefilter a corpus for spans whose k-mers (sequences of ``k`` consecutive words) may occur more than once.

Most k-mers are unique, and one Spark row per k-mer would be several times the size of the corpus. They are therefore
shuffled as binary payloads: a batch of texts sends a shard a 32-bit fingerprint (``tags``) and a 32-bit position
(``places``) for each k-mer that hashes to it, and the shard returns the positions of duplicate fingerprints. There are
no false negatives, but there may be a few false positives.

Positions are word offsets within the source batch, identified by the payload's ``origin``. The batch's document index
(``contents``) is sent only once, so document ids are not replicated to every shard.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, octet_length

from tillscope.llm.arrays import to_byte_buffers, run_bounds, to_binary, to_lists
from tillscope.llm.tasks import Columns, map_groups, map_partitions, text_batches
from tillscope.llm.words import Words, hash_ngrams

# Bytes of input text per shard, which is about a million k-mers.
SHARD_TEXT_BYTES = 2**23

# Each shard gets its own task up to this limit. Beyond it, a task processes several shards sequentially.
MAX_SHARD_TASKS = 50_000

_PAYLOAD_SCHEMA = "origin bigint, contents binary, places binary"
_TAGGED_PAYLOAD_SCHEMA = f"shard int, {_PAYLOAD_SCHEMA}, tags binary"
_CANDIDATE_SPAN_SCHEMA = (
    "doc_id bigint, version bigint, starts array<bigint>, ends array<bigint>"
)

_UINT32_DTYPE = np.dtype("<u4")
_DOC_INDEX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("version", "<i8"), ("first_place", "<i8")]
)

# Sentinel fingerprint for a k-mer that is already known to be repeated.
_KNOWN = 0


def _assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    shards = (hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
    return shards.astype(np.min_scalar_type(n_shards))


def _find_representatives_and_repeats(
    kmers: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence per distinct k-mer, and the indices of all occurrences of repeated k-mers."""
    order = np.argsort(kmers)
    bounds = run_bounds(kmers[order])
    counts = np.diff(bounds)
    return order[bounds[:-1]], order[np.repeat(counts > 1, counts)]


def _build_batch_payloads(
    batch: pa.RecordBatch, origin: int, k: int, n_shards: int
) -> Columns:
    """Build a batch's payloads. Each k-mer is sent to its shard only once, so frequent k-mers cannot cause skew.

    K-mers repeated within the batch need no lookup. Their positions just pass through a shard chosen by ``origin``.
    """
    words = Words.split(batch["text"])
    _, positions = words.windows(k)
    kmers = hash_ngrams(words.hashes(), k)[positions]
    representatives, local_repeats = map(
        np.sort, _find_representatives_and_repeats(kmers)
    )
    origin_hash = hash_ngrams(np.array([origin], np.uint64), 1)
    shards = _assign_shards(
        np.concatenate(
            [kmers[representatives], origin_hash.repeat(len(local_repeats))]
        ),
        n_shards,
    )
    fingerprints = np.concatenate(
        [
            kmers[representatives].astype(_UINT32_DTYPE),
            np.full(len(local_repeats), _KNOWN, _UINT32_DTYPE),
        ]
    )
    positions = positions[np.concatenate([representatives, local_repeats])].astype(
        _UINT32_DTYPE
    )

    order = np.argsort(shards, kind="stable")
    bounds = run_bounds(shards[order])
    n_payloads = len(bounds) - 1
    doc_index = np.rec.fromarrays(
        [batch["doc_id"], batch["version"], words.bounds[:-1]], dtype=_DOC_INDEX_DTYPE
    )
    return {
        "shard": shards[order[bounds[:-1]]].astype(np.int32),
        "origin": np.full(n_payloads, origin),
        "contents": [None if i else doc_index.tobytes() for i in range(n_payloads)],
        "places": to_binary(positions[order], bounds),
        "tags": to_binary(fingerprints[order], bounds),
    }


def build_kmer_payloads(texts: DataFrame, k: int, n_shards: int) -> DataFrame:
    """Build the per-shard payloads for each batch of ``texts``, independent of row order within a partition.

    When a lost task is retried, some shards keep the payloads of its first attempt and others get those of the retry.
    Both attempts must therefore produce the same batches, even though row order after a shuffle is nondeterministic.
    """

    def build_partition_payloads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for origin, batch in enumerate(
            text_batches(batches), TaskContext.get().partitionId() << 32
        ):
            yield _build_batch_payloads(batch, origin, k, n_shards)

    sorted_df = texts.select("doc_id", "version", "text").sortWithinPartitions(
        "doc_id", "version"
    )
    return map_partitions(sorted_df, build_partition_payloads, _TAGGED_PAYLOAD_SCHEMA)


def _find_shard_repeats(parcels: pa.Table) -> Columns:
    fingerprints, (positions, bounds) = to_byte_buffers(parcels["tags"])[0].view(
        _UINT32_DTYPE
    ), to_byte_buffers(parcels["places"])
    is_repeated = fingerprints == _KNOWN
    is_repeated[_find_representatives_and_repeats(fingerprints)[1]] = True
    repeat_indices = np.flatnonzero(is_repeated)
    repeat_positions = to_binary(
        positions.view(_UINT32_DTYPE)[repeat_indices],
        np.searchsorted(repeat_indices, bounds // _UINT32_DTYPE.itemsize),
    )
    return {
        "origin": parcels["origin"],
        "contents": parcels["contents"],
        "places": repeat_positions,
    }


def _merge_into_spans(parcels: pa.Table, k: int) -> Columns:
    """Merge a batch's consecutive repeat positions into spans. None crosses texts: no k-mer starts at a text's end."""
    doc_index = np.frombuffer(
        parcels["contents"].drop_null()[0].as_py(), _DOC_INDEX_DTYPE
    )
    positions = np.flatnonzero(
        np.bincount(to_byte_buffers(parcels["places"])[0].view(_UINT32_DTYPE))
    )
    span_bounds = run_bounds(positions - np.arange(len(positions)))
    starts = positions[span_bounds[:-1]]
    ends = positions[span_bounds[1:] - 1] + k
    span_docs = doc_index[
        np.searchsorted(doc_index["first_place"], starts, side="right") - 1
    ]
    doc_bounds = run_bounds(span_docs["first_place"])
    return {
        name: span_docs[name][doc_bounds[:-1]] for name in ("doc_id", "version")
    } | {
        "starts": to_lists(starts - span_docs["first_place"], doc_bounds),
        "ends": to_lists(ends - span_docs["first_place"], doc_bounds),
    }


def find_candidate_spans(
    texts: DataFrame, k: int, shard_text_bytes: int = SHARD_TEXT_BYTES
) -> DataFrame:
    """Return word offsets (``starts``, ``ends``) of possibly repeated spans, for each distinct text that has any.

    ``texts`` must have a ``text`` column and the bigint key columns ``doc_id`` and ``version``, all non-null.
    """
    n_shards = max(
        ceil(
            (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) / shard_text_bytes
        ),
        1,
    )
    # Partition directly by shard id: hash partitioning would give some tasks several shards and others none.
    payloads = build_kmer_payloads(texts, k, n_shards).repartitionById(
        min(n_shards, MAX_SHARD_TASKS), "shard"
    )
    repeats = map_groups(payloads, ["shard"], _find_shard_repeats, _PAYLOAD_SCHEMA)
    repeats = repeats.filter((length("places") > 0) | col("contents").isNotNull())
    return map_groups(
        repeats, ["origin"], partial(_merge_into_spans, k=k), _CANDIDATE_SPAN_SCHEMA
    ).distinct()
