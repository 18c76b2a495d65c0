"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import struct
from xxhash import xxh64_intdigest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, read_table_rows
from tests.support import create_df
from tillscope.llm.queries import near_duplicate_groups
from tillscope.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    simhash_groups,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    hashed_rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = {fingerprint: {fingerprint} for _, fingerprint in hashed_rows}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    rows_with_id = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in hashed_rows
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other_fingerprint in rows_with_id
                    if other_fingerprint in groups[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in hashed_rows
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    base_text = random_text(rng, 400)
    null_id_text = random_text(rng, 30)
    near_duplicates = [
        (doc_id, f"{random_text(rng, doc_id % 9)} {base_text}")
        for doc_id in range(10, 90)
    ]
    unrelated = [(doc_id, random_text(rng, doc_id % 7)) for doc_id in range(100, 140)]
    duplicates = [
        (200, base_text.upper()),
        (200, base_text.upper()),
        (200, "same id other text"),
        (None, base_text),
    ]
    return [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *unrelated,
        *duplicates,
        (None, null_id_text),
        (None, null_id_text),
        (300, random_text(rng, 30_000)),
    ]


def test_groups_match_brute_force_reference(spark, rows):
    actual = simhash_groups(documents(spark, rows), max_bucket_size=8).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == Counter(reference_groups(rows))
    assert (
        len({row.fingerprint for row in actual})
        > len({row.component_id for row in actual}) + 10
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, rows):
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and set(
        deduplicated_df.collect()
    ) <= set(docs.collect())
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, group_id in reference_groups(rows)
        if doc_id == group_id
    }
    assert Counter(
        (row.doc_id, reference_fingerprint(row.text))
        for row in deduplicated_df.collect()
    ) == Counter(representatives)


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_splitting_oversized_buckets_preserves_near_duplicate_pairs(spark, distance):
    rng = random.Random(distance)
    bit_masks = [-(2**63), *(1 << bit for bit in rng.sample(range(63), 13))]
    fingerprints = {sum(rng.sample(bit_masks, rng.randrange(15))) for _ in range(500)}
    nodes_df = create_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    ).select(struct("*").alias("node"))
    actual = (
        find_near_duplicate_pairs(nodes_df, distance, max_bucket_size=8)
        .select("other.fingerprint", "node.fingerprint")
        .collect()
    )
    expected = {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert set(map(tuple, actual)) == expected


def test_sample_document_groups_match_reference(spark, sample_dir):
    expected = reference_groups(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    actual = near_duplicate_groups(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    )


def test_handles_empty_input(spark):
    assert simhash_groups(documents(spark, [])).collect() == []
