"""Test that packing preserves all tokens, leaves no gaps and uses fewer sequences than best fit alone."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import chain, combinations, permutations
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
    read_table_rows,
    tokenizer_file,
)
from tests.support import create_df
from tillscope.llm.packing import (
    assemble_sequences,
    best_fit,
    chunk_documents,
    improve_packing,
    pack_pieces,
)
from tillscope.llm.queries import packed_documents
from tillscope.llm.tokens import DocumentEncoder


def reference_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    return [
        (
            doc_id,
            chunk_index,
            start,
            len(ids[start:][:capacity]),
            np.array(ids[start:][:capacity], "<u4").tobytes(),
        )
        for (doc_id, _), ids in zip(
            rows, reference_token_ids([text for _, text in rows], 0), strict=True
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity))
    ]


def sequence_lengths(packed: list, capacity: int) -> list[int]:
    lengths = defaultdict(int)
    for chunk in sorted(packed, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_swaps_use_fewer_bins_than_best_fit():
    bins = best_fit([4, 4, 3, 3, 3, 3], 10)
    assert bins == [(4, 4), (3, 3, 3), (3,)] and improve_packing(bins, 10) == [
        (3, 3, 4),
        (3, 3, 4),
    ]


@given(st.lists(st.integers(1, 60), max_size=25))
@settings(deadline=None, max_examples=300)
def test_local_search_runs_until_no_swap_increases_squared_fill(lengths):
    initial_bins = best_fit(lengths, 60)
    bins = improve_packing(initial_bins, 60)
    assert (
        sorted(chain(*bins)) == sorted(lengths)
        and len(bins) <= len(initial_bins)
        and all(sum(b) <= 60 for b in bins)
    )
    for target, source in permutations(bins, 2):
        for n_removed, n_added in [(0, 1), (1, 1), (1, 2), (2, 1)]:
            gains = {
                sum(added) - sum(removed)
                for removed in combinations(target, n_removed)
                for added in combinations(source, n_added)
            }
            assert not any(
                gain > 0 and sum(source) < sum(target) + gain <= 60 for gain in gains
            )


def test_sharded_packing_uses_fewer_sequences_than_global_best_fit(spark):
    rng = random.Random(2)
    lengths = [rng.randint(400, 1000) for _ in range(6000)]
    chunks_df = create_df(
        spark,
        [(length, -1, "kept") for length in lengths],
        "length int, offset int, ticket string",
    )
    packed = pack_pieces(chunks_df, 2048, shard_pieces=300).collect()
    assert sorted((chunk.length, chunk.ticket) for chunk in packed) == [
        (length, "kept") for length in sorted(lengths)
    ]
    assert len(sequence_lengths(packed, 2048)) < 0.97 * len(
        best_fit(sorted(lengths)[::-1], 2048)
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    rng = random.Random(4)
    boundary_rows = [(1, "a " * 63), (2, "a " * 64), (3, "a " * 127)]
    rows = [
        *EDGE_CASE_TEXTS,
        *boundary_rows,
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
        (5, random_text(rng, 20_000)),
    ]
    chunks_df = chunk_documents(
        documents(spark, rows),
        DocumentEncoder.from_file(spark, tokenizer_file(), 0),
        64,
    )
    packed_df = pack_pieces(chunks_df, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    unpacked = [
        (
            *chunk[:4],
            sequences[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length],
        )
        for chunk in packed_df.collect()
    ]
    assert Counter(unpacked) == Counter(reference_chunks(rows, 64))
    assert sorted(sequence_lengths(packed_df.collect(), 64)) == sorted(
        len(ids) // 4 for ids in sequences.values()
    )


def test_sample_packing_is_within_one_sequence_of_lower_bound(spark, sample_dir):
    expected = reference_chunks(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 2048
    )
    packed = packed_documents(spark, sample_dir).collect()
    assert sorted(chunk[:5] for chunk in packed) == sorted(
        (*chunk, zlib.crc32(ids)) for *chunk, ids in expected
    )
    lengths = sequence_lengths(packed, 2048)
    assert len(lengths) <= ceil(sum(lengths) / 2048) + 1


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(Exception, match="from 1 to 10"):
        pack_pieces(create_df(spark, [(length,)], "length int"), 10)


def test_handles_empty_input(spark):
    chunks_df = chunk_documents(
        documents(spark, []), DocumentEncoder.from_file(spark, tokenizer_file(), 0), 64
    )
    assert pack_pieces(chunks_df, 64).collect() == []
