"""Near-duplicate document detection using SimHash fingerprints and pigeonhole blocking.

If two fingerprints differ in at most ``d`` bits and are split into ``d + 1`` blocks, at least one block must match.
Distinct fingerprints are therefore self-joined on their blocks, and candidate pairs are verified by Hamming distance.
Oversized buckets are split recursively in the same way, using the bits that still vary within the bucket.
This bounds the work per fingerprint without missing any near-duplicate pair.
"""

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    getbit,
    isnull,
    lit,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from tillscope.llm.arrays import lengths_to_bounds, parent_indices, ranges
from tillscope.llm.components import connected_components
from tillscope.llm.tasks import make_text_udf
from tillscope.llm.words import Words, text_fingerprint, sanitize_text
from tillscope.operators.salting import SaltedGroups
from tillscope.sources.scratch import materialize, scratch_scope

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Maximum number of fingerprints compared pairwise within a bucket.
MAX_BUCKET_SIZE = 256


def _shingle_hashes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle and each text's offsets into the hash array."""
    words = Words.split(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    starts = ranges(words.bounds[:-1], counts)
    bounds = lengths_to_bounds(counts)
    shingles = words.phrases(
        starts,
        np.minimum(starts + shingle_size, words.bounds[1:][parent_indices(bounds)]),
    )
    return (
        np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
        ),
        bounds,
    )


def _majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    counts = np.diff(bounds)
    votes = np.zeros((len(counts), FINGERPRINT_BITS), np.int64)
    if len(hashes):
        byte_planes = np.ascontiguousarray(
            hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
        )
        for bit in range(FINGERPRINT_BITS):
            is_set = (byte_planes[bit // 8] >> bit % 8) & 1
            votes[counts > 0, bit] = np.add.reduceat(
                is_set, bounds[:-1][counts > 0], dtype=np.uint32
            )
    return pa.array(
        np.packbits(2 * votes > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def simhash(text: Column | str, shingle_size: int = 3) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    ASCII letters are lowercased, and each shingle of ``shingle_size`` space-joined words is hashed with XXH64. A bit
    is set if it is set in more than half of the hashes, including duplicates, so ties give 0. A text with fewer words
    is treated as a single shingle. Null texts and texts without words have fingerprint 0.
    """
    simhash_udf = make_text_udf(
        lambda texts: _majority_bits(*_shingle_hashes(texts, shingle_size)), "bigint"
    )
    return simhash_udf(sanitize_text(text))


def _block_masks(bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``n_blocks`` masks."""
    positions = F.filter(
        sequence(lit(0), lit(FINGERPRINT_BITS - 1)), lambda pos: getbit(bits, pos) == 1
    )
    bit_masks = transform(
        positions, lambda pos: call_function("shiftleft", lit(1).cast("bigint"), pos)
    )

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(bit_masks, lambda _, index: index % n_blocks == block)
        return aggregate(
            block_bits,
            lit(0).cast("bigint"),
            lambda acc, bit_mask: acc.bitwiseOR(bit_mask),
        )

    return transform(sequence(lit(0), lit(n_blocks - 1)), build_mask)


def _bounded_buckets(nodes: DataFrame, n_blocks: int, max_size: int) -> DataFrame:
    """Build buckets of 2 to ``max_size`` nodes so that every near-duplicate pair shares at least one bucket."""
    bits = col("node.fingerprint")
    size = col("size")
    all_bits = lit(-1).cast("bigint")
    oversized = nodes.select(
        "node",
        all_bits.alias("bucket"),
        _block_masks(all_bits, n_blocks).alias("masks"),
    )
    levels = []
    while True:
        blocks = oversized.withColumn("mask", explode("masks"))
        entries = blocks.select(
            "node",
            xxhash64("bucket", "mask", bits.bitwiseAND(col("mask"))).alias("bucket"),
        )
        groups = SaltedGroups(entries, ["bucket"], ["node"])
        bucket_stats = groups.summarise(
            count("*").alias("size"),
            bit_or(bits).bitwiseXOR(bit_and(bits)).alias("varying"),
        ).filter(size > 1)
        next_masks = when(size > max_size, _block_masks(col("varying"), n_blocks))
        level = materialize(
            groups.join(bucket_stats.withColumn("masks", next_masks).drop("varying")),
            "buckets",
        )
        levels.append(level.filter(size <= max_size).select("bucket", "node"))
        oversized = level.filter(size > max_size)
        if oversized.count() == 0:
            return reduce(DataFrame.union, levels)


def find_near_duplicate_pairs(
    nodes: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose fingerprints are within Hamming distance ``max_distance``.

    ``other`` has the smaller fingerprint, and a pair may appear more than once. ``nodes`` must contain one ``node``
    struct per distinct ``node.fingerprint``.
    """
    # A bucket larger than 2**max_distance varies in more than max_distance bits, so every block is sure to split it.
    buckets = _bounded_buckets(
        nodes, max_distance + 1, max(max_bucket_size, 2**max_distance)
    )
    candidates = buckets.select(
        col("bucket").alias("other_bucket"), col("node").alias("other")
    )
    left = col("node.fingerprint")
    right = col("other.fingerprint")
    is_match = (right < left) & (bit_count(left.bitwiseXOR(right)) <= max_distance)
    return buckets.join(
        candidates, (col("bucket") == col("other_bucket")) & is_match
    ).select("node", "other")


def _with_group_representatives(
    docs: DataFrame, shingle_size: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, with the key of its group's first row as ``leader``."""
    hashed = docs.select(
        "doc_id",
        text_fingerprint().alias("version"),
        simhash("text", shingle_size).alias("fingerprint"),
    )
    fingerprint_groups = SaltedGroups(
        materialize(hashed, "fingerprints"), ["fingerprint"], ["doc_id", "version"]
    )
    sort_key = struct(
        isnull("doc_id").alias("is_nameless"), "doc_id", "version", "fingerprint"
    )
    nodes = materialize(
        fingerprint_groups.summarise(F.min(sort_key).alias("node")),
        "distinct-fingerprints",
    )
    components = connected_components(
        find_near_duplicate_pairs(nodes, max_distance, max_bucket_size)
    )
    representatives = nodes.join(components, "node", "left").withColumn(
        "leader", coalesce("component", "node")
    )
    return fingerprint_groups.join(representatives.drop("node", "component"))


def simhash_groups(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, the SimHash ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest
    ``doc_id`` in the row's connected component. Null and empty texts are matched normally, using fingerprint 0. Texts
    are never truncated. Duplicate rows are preserved, and rows that share an id are clustered by their own texts.
    Rows with a null id can connect other rows but never supply the component id, so ``component_id`` is null when all
    ids in a component are null. Other columns are ignored, and empty input produces an empty result.
    """
    with scratch_scope() as persist:
        clustered = _with_group_representatives(
            docs, shingle_size, max_distance, max_bucket_size
        )
        return persist(
            clustered.select(
                "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
            ),
            "groups",
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` cluster, preserving all columns regardless of their names.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by text hash and then by
    the other columns serialized as JSON, so the result is deterministic.
    """
    with scratch_scope() as persist:
        clustered = _with_group_representatives(
            docs, shingle_size, max_distance, MAX_BUCKET_SIZE
        )
        representatives = clustered.filter(
            col("doc_id").eqNullSafe(col("leader.doc_id"))
        )
        # Flat, non-null keys let the window and the join below share a single shuffle of the texts.
        id_cols = isnull("doc_id").alias("is_nameless"), zeroifnull("doc_id").alias(
            "id"
        )
        keep_keys = persist(
            representatives.select(*id_cols, "leader.version").distinct(), "leaders"
        )
    rows = docs.select(
        *id_cols, text_fingerprint().alias("version"), struct("*").alias("row")
    )
    tiebreaker = to_json(col("row").withField("text", isnull("row.text")))
    row_number = F.row_number().over(
        Window.partitionBy(keep_keys.columns).orderBy(tiebreaker)
    )
    return (
        rows.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(keep_keys, keep_keys.columns)
        .select("row.*")
    )
