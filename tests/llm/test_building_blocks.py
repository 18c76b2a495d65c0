"""Test word splitting, tokenization and connected components against reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
    split_words,
    read_table_rows,
    tokenizer_file,
)
from tests.support import create_df
from tillscope.llm import tokens
from tillscope.llm.components import connected_components
from tillscope.llm.tasks import slices_by_size
from tillscope.llm.tokens import DocumentEncoder
from tillscope.llm.words import Words, normalize_whitespace

# Inputs that a tokenizer fast path could mishandle: contractions, combining marks, case and special tokens.
EDGE_CASE_FRAGMENTS = [
    *"aJIsSt'!<|>=1.- \n\t\x0b\x1c\x85\xa0éİΣß\u030c\u0307\u0338\u2028漢🙂",
    *["'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"],
]


def encode_to_lists(encoder: DocumentEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@given(st.lists(st.text("ab \t\n\x0b\x0c\r\x1c\xa0é🙂", max_size=12), max_size=5))
@settings(deadline=None)
def test_words_split_on_ascii_whitespace_only(texts):
    words = Words.split(pa.array(["skipped", *texts])[1:])
    codes, vocabulary = words.coded()
    actual = vocabulary.take(codes).to_pylist()
    assert [
        actual[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == list(map(split_words, texts))


def test_normalize_whitespace_matches_word_splitting(spark):
    rows = [*EDGE_CASE_TEXTS, (1, " a \n b\t\tc  d\x0b")]
    normalized = dict(
        documents(spark, rows).select("doc_id", normalize_whitespace("text")).collect()
    )
    assert normalized == {doc_id: " ".join(split_words(text)) for doc_id, text in rows}


def test_slices_cover_all_items_and_split_after_oversized_item():
    assert slices_by_size(np.array([0, 4, 4, 50, 1, 0]), 10) == [
        slice(0, 4),
        slice(4, 6),
    ]
    assert slices_by_size(np.array([], int), 10) == []


def test_per_word_encoding_matches_reference_tokenizer(spark):
    encoder = DocumentEncoder.from_file(spark, tokenizer_file(), 7)
    tokenizer = Tokenizer.from_file(tokenizer_file())

    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    @settings(max_examples=500, deadline=None)
    def assert_encodings_match(texts):
        assert encode_to_lists(encoder, texts) == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]

    assert_encodings_match()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_reference_tokenizer_on_cache_overflow(
    spark, sample_dir, monkeypatch, name
):
    monkeypatch.setattr(tokens, "MAX_CACHE_BYTES", 100_000)
    texts = [text for (text,) in read_table_rows(sample_dir, "documents", "text")][
        :58
    ] + ["", random_text(random.Random(1), 9000)]
    encoder = DocumentEncoder.from_file(spark, tokenizer_file(name), 0)
    batched_ids = [
        ids
        for start in range(0, len(texts), 5)
        for ids in encode_to_lists(encoder, texts[start : start + 5])
    ]
    assert batched_ids == reference_token_ids(texts, 0, name)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [*zip(chain, chain[1:]), *((2999, leaf) for leaf in range(2000, 2400))]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] * 2
    components = {node: {node} for edge in edges if edge[0] != edge[1] for node in edge}
    for src, dst in edges:
        merged = components.get(src, set()) | components.get(dst, set())
        components.update(dict.fromkeys(merged, merged))
    actual = connected_components(
        create_df(spark, [*edges, (5000, 5000), (5001, None)], "a bigint, b bigint")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, min(component)) for node, component in components.items()
    )
