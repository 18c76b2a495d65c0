"""Test that each corpus pipeline stage removes only the content it targets."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
    read_table_rows,
)
from tillscope.sources.scratch import materialize


def stage_outputs(spark, docs, data_dir: str) -> list[list]:
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_dtypes or stage is corpus_pipeline.packed
        outputs.append(docs.collect())
    return outputs


def test_injected_cases_are_removed_at_expected_stage(spark, larger_sample_dir):
    rng = random.Random(1)
    benchmark_item = read_table_rows(larger_sample_dir, "benchmark", "text")[0][0]
    shared_passage = random_text(rng, 60)
    unique_text = random_text(rng, 300)
    base_text = f"{random_text(rng, 3000)} {shared_passage}"
    # The insults are synthetic test data.
    rows = [
        (1, base_text),
        (2, f"{random_text(rng, 900)} you stupid idiot, pathetic loser and scum"),
        (3, base_text.upper()),
    ]
    rows += [
        (4, f"{base_text} end"),
        (5, f"{shared_passage}\n{unique_text}"),
        (6, f"{random_text(rng, 80)} {benchmark_item}"),
        (None, "no id"),
    ]
    rows += [(7, "sent twice"), (7, "sent twice"), *EDGE_CASE_TEXTS]
    docs = documents(spark, rows).withColumns(
        {"n_chars": length("text").cast("bigint"), "lang": lit("en")}
    )
    *filter_outputs, packed = stage_outputs(spark, docs, larger_sample_dir)

    id_counts = [
        Counter(row[0] for row in output) for output in [rows, *filter_outputs]
    ]
    assert [
        sorted((before - after).elements())
        for before, after in zip(id_counts, id_counts[1:])
    ] == [[2], [-7, -6, 3, 4, 7], [], [6]]
    expected = {
        doc_id: unique_text if doc_id == 5 else text
        for doc_id, text in rows
        if doc_id in id_counts[-1]
    }
    assert {row.doc_id: row.text for row in filter_outputs[-1]} == expected
    assert all(
        row.n_chars == (row.text and len(row.text)) for row in filter_outputs[-1]
    )
    assert sum(chunk.length for chunk in packed) == sum(
        map(len, reference_token_ids(expected.values(), 0))
    )


def test_all_stages_handle_empty_input(spark, sample_dir):
    assert stage_outputs(spark, documents(spark, []), sample_dir) == [[]] * 5


def test_run_packs_most_sample_documents_without_duplicates(spark, sample_dir):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    packed_ids = {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, sample_dir).collect()
    }
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        == pytest.approx(0.85 * len(texts), rel=0.1)
    )
