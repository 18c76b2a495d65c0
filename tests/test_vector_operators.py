"""Compare the blockwise NumPy and MLlib operators with brute-force results."""

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_rows, create_df
from tillscope.operators import correlation
from tillscope.operators.clustering import k_means_segments
from tillscope.operators.neighbours import nearest_neighbours
from tillscope.operators.regression import ridge_by_group


def create_vector_df(spark, vectors):
    return create_df(
        spark,
        [(key, list(map(float, v))) for key, v in enumerate(vectors)],
        "key bigint, v array<double>",
    )


def random_skewed_vectors(n: int, dimensions: int = 6) -> np.ndarray:
    return np.random.default_rng(n).random((n, dimensions)) ** 3


@pytest.mark.parametrize(
    "vectors",
    [
        random_skewed_vectors(1),
        random_skewed_vectors(4),
        random_skewed_vectors(600),
        np.vstack(
            [
                random_skewed_vectors(200),
                np.outer(range(1, 101), random_skewed_vectors(1)),
            ]
        ),
    ],
    ids=["alone", "fewer than k", "many", "a third point the same way"],
)
def test_nearest_neighbours_match_brute_force(spark, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    sorted_similarities = -np.sort(-similarities)
    actual = nearest_neighbours(
        create_vector_df(spark, vectors), "key", "v", k=5, block_rows=20
    ).collect()
    assert (
        len({(row.key, row.neighbour) for row in actual})
        == len(actual)
        == len(vectors) * min(5, len(vectors) - 1)
    )
    for key, rank, neighbour, similarity in actual:
        assert similarity == pytest.approx(similarities[key, neighbour], abs=1e-12)
        assert similarity == pytest.approx(sorted_similarities[key, rank - 1], abs=1e-9)


def test_neighbour_search_is_subquadratic_with_high_recall_on_unclustered_data(spark):
    comparison_counts = []
    for n in (1500, 6000):
        vectors = np.random.default_rng(n).dirichlet(np.ones(40), n)
        comparisons = spark.sparkContext.accumulator(0)
        actual = nearest_neighbours(
            create_vector_df(spark, vectors), "key", "v", 5, comparisons=comparisons
        ).toPandas()
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        top_k_thresholds = np.partition(unit_vectors @ unit_vectors.T, -6, axis=1)[
            :, -6
        ]
        assert (
            len(actual) == 5 * n
            and (actual.similarity >= top_k_thresholds[actual.key] - 1e-9).mean()
            >= 0.95
        )
        comparison_counts.append(comparisons.value)
    assert comparison_counts[1] < 4**1.4 * comparison_counts[0]


def test_k_means_recovers_separated_clusters_and_numbers_them_by_lowest_key(spark):
    rng = np.random.default_rng(3)
    labels = np.concatenate([[0, 0, 1, 2], rng.integers(3, size=80)])
    vectors = np.eye(3)[labels] + rng.normal(scale=0.02, size=(len(labels), 3))
    vectors[1] = vectors[0]
    distances = [
        np.linalg.norm(v - vectors[labels == label].mean(axis=0))
        for v, label in zip(vectors, labels)
    ]
    expected = [
        (key, int(label) + 1, distances[key]) for key, label in enumerate(labels)
    ]
    assert_rows(
        k_means_segments(create_vector_df(spark, vectors), "key", "v", k=3), expected
    )


def test_k_means_assigns_one_segment_per_distinct_vector_when_fewer_than_k(spark):
    vectors = [[0.3, 0.7], [1, 0], [0.1 + 0.2, 0.7], [0, 1]]
    segments_df = k_means_segments(create_vector_df(spark, vectors), "key", "v", k=5)
    assert_rows(segments_df, [(0, 1, 0), (1, 2, 0), (2, 1, 0), (3, 3, 0)])


def test_no_segment_is_empty_when_most_vectors_are_equal(spark):
    segments = k_means_segments(
        create_vector_df(spark, [*[np.eye(6)[0]] * 200, *np.eye(6)]), "key", "v", k=5
    ).collect()
    assert {row.segment for row in segments} == {1, 2, 3, 4, 5}


def test_ridge_regression_fits_each_group_separately(spark):
    rng = np.random.default_rng(4)
    data = {key: rng.random((30, 4)) for key in (None, 2**62 + 1)}
    rows = [(key, *map(float, row)) for key, values in data.items() for row in values]
    df = create_df(
        spark, rows, "key bigint, a double, b double, y double, weight double"
    ).repartition(4)
    coefficients = dict(ridge_by_group(df, ["key"], ["a", "b"], penalty=0.5).collect())
    assert coefficients.keys() == data.keys()
    for key, values in data.items():
        scaled = values[:, :3] * np.sqrt(values[:, 3:])
        design = np.vstack([scaled[:, :2], np.sqrt(0.5) * np.eye(2)])
        target = np.append(scaled[:, 2], [0, 0])
        assert coefficients[key] == pytest.approx(
            np.linalg.lstsq(design, target, rcond=None)[0]
        )


def test_pairwise_correlation_is_numerically_stable_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(correlation, "_BLOCK_CELLS", 30)
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {"a": rng.random(90), "b": 1e7 + rng.random(90), "c": 0.1, "d": rng.random(90)}
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3)
    baskets = [(list(row.dropna().items()),) for _, row in pdf.iterrows()] + [
        ([("lonely", 1.0)],)
    ]
    expected = [
        (
            a,
            b,
            len(pdf[[a, b]].dropna()),
            None if "c" in (a, b) else pdf[a].corr(pdf[b]),
        )
        for a in pdf
        for b in pdf
        if a < b
    ]
    baskets_df = create_df(
        spark, baskets, "basket array<struct<item: string, value: double>>"
    )
    assert_rows(correlation.pairwise_correlation(baskets_df, "basket"), expected)
