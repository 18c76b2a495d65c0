"""Tests for token files: block layout, lossless round trips, random access and orphan files from failed tasks."""

import random
import zlib
from itertools import accumulate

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
from tillscope.llm.patched_blocks import decode_blocks, encode_blocks
from tillscope.llm.queries import stored_token_ids
from tillscope.llm.token_files import TokenFile, read_token_files, write_token_files
from tillscope.llm.tokens import DocumentEncoder


@pytest.fixture(scope="module")
def encoder(spark) -> DocumentEncoder:
    return DocumentEncoder.from_file(spark, tokenizer_file(), 1)


def test_block_layout_matches_documented_format():
    values = np.array([1000, 1001] * 128, np.uint32)
    values[9] = 1000 + 0b1011
    data, sizes = encode_blocks(values, 90)
    minimum = [0xE8, 3, 0, 0]
    widths = [1, 1, 3]
    low_bits = [0b01010101] * 32
    exception_positions = [9]
    high_bits = [128, 0, 128]
    assert (
        data.tolist() == minimum + widths + low_bits + exception_positions + high_bits
        and sizes.tolist() == [43]
    )


@given(
    st.integers(1, 900),
    st.integers(0, 32),
    st.integers(0, 32),
    st.sampled_from([0, 50, 80, 99, 100]),
)
@settings(deadline=None, max_examples=300)
def test_blocks_round_trip_at_every_bit_width(
    count, base_bits, outlier_bits, percentile
):
    rng = np.random.default_rng(count)
    numbers = rng.integers(
        2 ** np.where(rng.random(count) < 0.1, outlier_bits, base_bits)
    ).astype(np.uint32)
    for values in (numbers, ~numbers):
        data, sizes = encode_blocks(values, percentile)
        assert (
            decode_blocks(data, np.cumsum(sizes) - sizes)[:count].tolist()
            == values.tolist()
        )


def test_edge_case_documents_round_trip_in_id_order_across_files(
    spark, encoder, tmp_path
):
    rng = random.Random(6)
    rows = [(doc_id, random_text(rng, doc_id * 7 % 300)) for doc_id in range(40)] + [
        (50, "twice")
    ] * 2
    rows = [
        *sorted(
            [*EDGE_CASE_TEXTS, *rows, (45, "long " * 450_000)], key=lambda row: row[0]
        ),
        (None, "no id"),
    ]
    manifest_df = write_token_files(
        documents(spark, rng.sample(rows, len(rows))),
        encoder,
        str(tmp_path),
        file_tokens=999,
    )
    expected = reference_token_ids([text for _, text in rows], 1)
    actual = read_token_files(spark, f"file://{tmp_path}").orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )

    token_stream = np.concatenate(expected)
    entries = manifest_df.collect()
    assert len(entries) > 3 and sum(entry.n_bytes for entry in entries) < len(
        token_stream
    )
    for entry in entries:
        with TokenFile(str(tmp_path / entry.file)) as file:
            start = entry.n_tokens // 2
            assert (
                file.read(start, entry.n_tokens).tolist()
                == token_stream[entry.start :][start : entry.n_tokens].tolist()
            )


def test_reads_only_files_in_latest_committed_manifest(spark, encoder, tmp_path):
    write_token_files(documents(spark, [(1, "old")]), encoder, str(tmp_path))
    (tmp_path / "tokens-of-a-lost-task.pfor").write_bytes(b"cut off")
    write_token_files(documents(spark, [(2, "new")]), encoder, str(tmp_path))
    assert [row[:3] for row in read_token_files(spark, str(tmp_path)).collect()] == [
        (2, 0, 2)
    ]
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenFile(str(tmp_path / "tokens-of-a-lost-task.pfor"))


def test_sample_documents_match_reference(spark, sample_dir):
    rows = sorted(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    token_ids = reference_token_ids([text for _, text in rows], 1)
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], offset, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for row, offset, doc_tokens in zip(rows, offsets, token_ids)
    ]
    assert sorted(map(tuple, stored_token_ids(spark, sample_dir).collect())) == expected


def test_empty_input_writes_no_token_files(spark, encoder, tmp_path):
    assert (
        write_token_files(documents(spark, []), encoder, str(tmp_path)).collect() == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == [] and not list(
        tmp_path.glob("*.pfor")
    )
