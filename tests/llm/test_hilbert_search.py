"""Test Hilbert curve properties and compare the nearest-neighbour search against brute force."""

import logging
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import read_table_rows, with_conflicting_columns
from tests.support import create_df, sample_data_dir
from tillscope.llm import hilbert_search
from tillscope.llm.hilbert_curves import hilbert_keys
from tillscope.llm.hilbert_search import nearest_neighbours
from tillscope.llm.queries import nearest_embeddings


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def validate_and_compute_recall(
    results: list, vectors: np.ndarray, query_stride: int, k: int
) -> float:
    """Validate the structure and scores of the results, and return recall@k against the exact neighbours."""
    rows_by_query = {query_id: [] for query_id in range(0, len(vectors), query_stride)}
    hits = 0
    for row in sorted(results):
        rows_by_query[row.query_id].append(row)
    for query_id, rows in rows_by_query.items():
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        retrieved_ids = {row.vec_id for row in rows}
        expected_order = (vec_id for vec_id in exact_ranking if vec_id in retrieved_ids)
        assert len(rows) == k and rows == [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(expected_order, 1)
        ]
        hits += len(retrieved_ids.intersection(exact_ranking[:k]))
    return hits / len(results)


def search(spark, vectors: np.ndarray, query_stride: int, k: int) -> list:
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    return nearest_neighbours(
        embeddings_df.filter(f"vec_id % {query_stride} = 0"), embeddings_df, k
    ).collect()


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2), (12, 1)])
def test_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)), np.uint8)
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[keys.argsort()].astype(int), axis=0)).sum(axis=1) == 1
    ).all()


def test_clustered_vectors_need_only_small_search_window(spark, caplog):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 32))[rng.integers(200, size=8000)] + rng.normal(
        0, 0.2, (8000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    with caplog.at_level(logging.INFO, hilbert_search.__name__):
        assert (
            validate_and_compute_recall(search(spark, vectors, 50, 10), vectors, 50, 10)
            >= 0.95
        )
    (log_record,) = caplog.records
    assert log_record.args[0] < 40


def test_recall_with_varying_norms_skew_and_multi_block_windows(spark, monkeypatch):
    monkeypatch.setattr(hilbert_search, "_MAX_BLOCK", 16)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 48)) * rng.lognormal(0, 0.7, (1500, 1))
    vectors[1::3] = vectors[1] * 3
    assert (
        validate_and_compute_recall(search(spark, vectors, 4, 10), vectors, 4, 10)
        >= 0.9
    )


def test_recall_on_sample_embeddings(spark):
    data_dir = sample_data_dir("sf0.1")
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_table_rows(data_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert (
        validate_and_compute_recall(
            nearest_embeddings(spark, data_dir).collect(), vectors, 20, 20
        )
        >= 0.9
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [1.0, 1.0]),
        (4, [0.0, -1.0]),
        (4, [-5.0, 0.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    actual = nearest_neighbours(
        embeddings_df.filter("vec_id = 1 OR vec_id >= 10"), embeddings_df, 20
    ).collect()
    assert sorted(actual) == [(1, 1, 2, 3.0), (1, 2, 3, 3.0), (1, 3, 4, -2.0)]


@pytest.mark.parametrize(("n_queries", "n_candidates"), [(0, 0), (0, 1), (1, 0)])
def test_handles_empty_inputs(spark, n_queries, n_candidates):
    queries_df = create_embeddings_df(spark, [(1, [1.0])] * n_queries)
    candidates_df = create_embeddings_df(spark, [(2, [1.0])] * n_candidates)
    assert nearest_neighbours(queries_df, candidates_df, 5).collect() == []
