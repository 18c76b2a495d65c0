"""Tests for the store and product family models, checked against NumPy reference computations."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.datasets import day
from tests.support import assert_rows, create_df, run_sql, write_data_folder
from tillscope.definitions import definition_sql
from tillscope.models.assortment import segment_stores, find_similar_stores
from tillscope.models.effects import sales_driver_regression
from tillscope.models.levels import clipped_sales_baseline
from tillscope.models.regions import (
    INDICATORS,
    explain_city_oil_sensitivity,
    fit_indicator_effects,
    get_latest_reports,
)
from tillscope.sources.tables import (
    CITY_INDICATORS,
    DAILY_SALES,
    HOLIDAY_EVENTS,
    OIL_PRICES,
)


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_sql_definition(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(definition_sql(name), data_dir).to_pandas()


def sales_share_profiles(data_dir: str) -> pd.DataFrame:
    positive_sales = run_sql_definition("clean_sales", data_dir).query("sales > 0")
    totals = positive_sales.pivot_table(
        "sales", "store_nbr", "family", aggfunc="sum", fill_value=0
    )
    return totals.div(totals.sum(axis=1), axis=0)


def test_peers_are_top_stores_by_cosine_similarity(spark, data_dir):
    shares = sales_share_profiles(data_dir)
    unit_vectors = shares.div(np.linalg.norm(shares, axis=1), axis=0)
    similarity_matrix = unit_vectors @ unit_vectors.T
    peers = find_similar_stores(spark, data_dir).collect()
    assert (
        len({(row.store_nbr, row.peer_store_nbr) for row in peers})
        == len(peers)
        == 5 * len(shares)
    )
    for store, rank, peer, similarity in peers:
        peer_similarities = similarity_matrix[store].drop(store)
        assert similarity == pytest.approx(peer_similarities[peer])
        assert similarity == pytest.approx(peer_similarities.nlargest(5).iloc[rank - 1])


def test_segments_are_compact_and_stores_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    shares = sales_share_profiles(data_dir)
    result = (
        segment_stores(spark, data_dir).toPandas().set_index("store_nbr").sort_index()
    )
    assert list(result.index) == list(shares.index) and list(
        result.segment.unique()
    ) == [1, 2, 3, 4, 5]
    centroids = shares.groupby(result.segment).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(distances.argmin(axis=1) + 1) == list(result.segment)
    assert list(result.distance) == pytest.approx(distances.min(axis=1))
    assert (result.distance**2).sum() <= 0.7 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


def test_effects_are_null_when_promotions_and_holidays_are_collinear(spark, tmp_path):
    days = [day("2015-01-01") + timedelta(n) for n in range(30)]
    tables = {
        DAILY_SALES: [
            (n, d, 1, "A", 1.1 * n * n, int(n % 7 == 0)) for n, d in enumerate(days)
        ],
        OIL_PRICES: [(d, 50.1 + n / 3) for n, d in enumerate(days)],
        HOLIDAY_EVENTS: [
            (d, "Holiday", "National", "Land", None, False) for d in days[::7]
        ],
    }
    assert_rows(
        sales_driver_regression(spark, write_data_folder(tmp_path, tables)),
        [("A", 30, *[None] * 4)],
    )


def test_sigma_clipping_keeps_boundary_and_constant_values_and_stops_after_five_iterations(
    spark, tmp_path
):
    series = {
        "exactly three deviations": [0.0] * 17 + [0.7, -0.7],
        "constant": [0.1] * 7,
        "one spike per pass": [0.0] * 30 + [100.0**n for n in range(1, 7)],
    }
    values = [(family, value) for family in series for value in series[family]]
    sales = [
        (n, day("2015-01-01"), 1, family, value, 0)
        for n, (family, value) in enumerate(values)
    ]
    expected = [
        (1, "exactly three deviations", 19, 19, 0),
        (1, "constant", 7, 7, 0.1),
        (1, "one spike per pass", 36, 31, 100 / 31),
    ]
    assert_rows(
        clipped_sales_baseline(
            spark, write_data_folder(tmp_path, {DAILY_SALES: sales})
        ),
        expected,
    )


def test_collinear_indicators_have_correlations_but_null_effects(spark):
    sensitivity_df = create_df(
        spark, [(str(n), n / 10) for n in range(6)], "city string, correlation double"
    )
    indicator_rows = [
        (n, str(n), 1000 * n, 7.0 - 2 * n, 0.5 * (n in (0, 4))) for n in range(6)
    ] + [(9, "5", 1, None, 0.1)]
    effects_df = fit_indicator_effects(
        sensitivity_df,
        get_latest_reports(create_df(spark, indicator_rows, CITY_INDICATORS.schema)),
    )
    assert_rows(
        effects_df,
        [(name, 5, r, None, None) for name, r in zip(INDICATORS, [1, -1, 0])],
    )
