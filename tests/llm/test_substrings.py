"""Tests for substring deduplication, checked against a brute-force in-memory k-gram index."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    split_words,
    read_table_rows,
)
from tests.support import create_df
from tillscope.llm import repeat_sieve
from tillscope.llm.queries import repeated_passage_cuts
from tillscope.llm.repeat_sieve import build_kmer_payloads, find_candidate_spans
from tillscope.llm.substrings import remove_repeats, repeated_spans

VERSIONED_TEXT_SCHEMA = "doc_id bigint, version bigint, text string"


def reference_substring_dedup(rows: list[tuple], k: int) -> list[tuple]:
    """Return the document ID, word count, removed word count and remaining text for each row."""

    def kgrams(words: list[str]) -> list[tuple]:
        return [tuple(words[pos : pos + k]) for pos in range(len(words) - k + 1)]

    min_doc_ids, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(kgrams(split_words(text)), doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            pos
            for pos, kgram in enumerate(kgrams(words))
            if doc_id is not None and min_doc_ids[kgram] < doc_id
        ]
        removed = {pos + offset for pos in duplicate_starts for offset in range(k)}
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for pos, w in enumerate(words) if pos not in removed),
            )
        )
    return results


def assert_dedup_matches_reference(spark, rows: list[tuple], k: int, **options) -> None:
    actual = remove_repeats(documents(spark, rows), k, **options).collect()
    actual_counts = Counter(
        (r.row.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text)))
        for r in actual
    )
    assert actual_counts == Counter(reference_substring_dedup(rows, k))
    assert all(r.text == r.row.text for r in actual if not r.n_removed) and all(
        r.row.key == "key" for r in actual
    )


@pytest.mark.parametrize(
    ("k", "alphabet"), [(2, "abcdefghijklmnopqrstuvwxyz"), (5, "abcd"), (13, "ab")]
)
def test_dedup_handles_kmer_graph_with_branches_and_cycles(spark, k, alphabet):
    rng = random.Random(k)
    rows = [
        (rng.randrange(60), " ".join(rng.choices(alphabet, k=rng.randrange(70))))
        for _ in range(70)
    ]
    rows += [(70, "a " * 40), (71, "a " * 90), (72, "a b " * 30), (73, "b a " * 31)]
    assert_dedup_matches_reference(spark, rows, k, shard_text_bytes=600)


def test_dedup_handles_edge_cases_skew_and_long_texts(spark):
    rng = random.Random(1)
    hot_passage = random_text(rng, 60)
    long_text = random_text(rng, 450_000)
    rows = [
        (
            doc_id,
            f"{random_text(rng, doc_id % 20)}\n{hot_passage}\t{random_text(rng, doc_id % 3)}",
        )
        for doc_id in range(10, 110)
    ]
    rows += [
        (None, hot_passage),
        (10, hot_passage),
        (50, hot_passage),
        (50, hot_passage),
        (200, long_text),
        (201, f"{random_text(rng, 9)} {long_text[-500:]}"),
    ]
    assert_dedup_matches_reference(
        spark, [*EDGE_CASE_TEXTS, *rows], 13, shard_text_bytes=500_000
    )


def test_dedup_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c d"),
        (2, " x\ta b  c\ny\n"),
        (3, "b c y A b c"),
        (4, "p q r p q r"),
        (5, "a b c d\n"),
    ]
    deduplicated = {
        r.row.doc_id: r.text
        for r in remove_repeats(documents(spark, rows), 3).collect()
    }
    assert deduplicated == {
        1: "a b c d",
        2: " x\ty\n",
        3: "A b c",
        4: "p q r p q r",
        5: "",
    }


def test_duplicate_passage_is_single_span_despite_partial_overlaps(spark):
    words = [f"w{n}" for n in range(100)]
    rows = [(1, words), (2, ["x", "y", *words[10:90], "z"]), (3, words[40:60])]
    spans_df = repeated_spans(
        documents(spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows])
    ).drop("version")
    assert sorted(map(tuple, spans_df.collect())) == [
        (2, 2, 82, 1, 10),
        (3, 0, 20, 1, 40),
    ]


def test_payloads_are_deterministic_regardless_of_row_order(spark):
    rng = random.Random(2)
    shared_text = random_text(rng, 20)
    rows = [(n // 2, n % 2, f"{random_text(rng, n)} {shared_text}") for n in range(30)]
    first, second = (
        build_kmer_payloads(
            create_df(spark, ordered_rows, VERSIONED_TEXT_SCHEMA).coalesce(1), 13, 5
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert first == second and len(first) == 5


def test_total_payload_size_is_independent_of_shard_count(spark):
    rng = random.Random(3)
    texts_df = create_df(
        spark,
        [(doc_id, 0, random_text(rng, 112)) for doc_id in range(50)],
        VERSIONED_TEXT_SCHEMA,
    )
    for n_shards in (1, 100_000):
        payloads = build_kmer_payloads(texts_df, 13, n_shards).collect()
        assert sum(
            len(p.tags) + len(p.places) + len(p.contents or b"") for p in payloads
        ) == 50 * (100 * 8 + 24)


def test_candidate_spans_are_deduplicated_when_shards_share_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeat_sieve, "MAX_SHARD_TASKS", 2)
    rows = [(1, 0, "a b c d")] * 9 + [
        (1, 1, "x y b c d z"),
        (2, 0, ""),
        (3, 0, "p q r s"),
    ]
    candidates_df = find_candidate_spans(
        create_df(spark, rows, VERSIONED_TEXT_SCHEMA).repartition(3),
        3,
        shard_text_bytes=8,
    )
    assert sorted(map(tuple, candidates_df.collect())) == [
        (1, 0, [0], [4]),
        (1, 1, [2], [5]),
    ]


def test_sample_documents_match_reference(spark, larger_sample_dir):
    reference_rows = reference_substring_dedup(
        read_table_rows(larger_sample_dir, "documents", "doc_id", "text"), 13
    )
    expected = [
        (*fields, sha256(remaining_text.encode()).hexdigest())
        for *fields, remaining_text in reference_rows
    ]
    assert sorted(
        map(tuple, repeated_passage_cuts(spark, larger_sample_dir).collect())
    ) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
