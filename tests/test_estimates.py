"""Tests that sketch-based reports match the exact results within their error bounds."""

import numpy as np
import pytest

from tests.support import run_sql
from tillscope.definitions import with_definitions
from tillscope.quality.distributions import (
    approx_active_assortment,
    approx_sales_quantiles,
)


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_estimate(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    query = "SELECT family, list(sales ORDER BY sales) AS v FROM clean_sales WHERE sales IS NOT NULL GROUP BY 1"
    sales_by_family = {
        row["family"]: np.array(row["v"])
        for row in run_sql(with_definitions(query), data_dir).to_pylist()
    }
    estimates = approx_sales_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in estimates} == {
        (family, p) for family in sales_by_family for p in (25, 50, 75, 90, 99)
    }
    for family, percentile, n_values, estimate in estimates:
        ranks = np.flatnonzero(sales_by_family[family] == estimate) + 1
        assert n_values == len(sales_by_family[family])
        assert np.abs(ranks - percentile / 100 * n_values).min() <= 0.002 * n_values + 1


def test_approx_active_store_and_series_counts_are_within_tolerance(
    spark, data_dir, tmp_path
):
    query = """
        SELECT period, count(DISTINCT store_nbr) AS stores, count(DISTINCT (store_nbr, family)) AS series
        FROM (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period FROM daily_sales)
        WHERE sales > 0 GROUP BY period
    """
    exact_counts = run_sql(query, data_dir).to_pylist()
    expected = {
        row["period"]: (approx_estimate(row["stores"]), approx_estimate(row["series"]))
        for row in exact_counts
    }
    assert {
        row.period: row[1:]
        for row in approx_active_assortment(spark, data_dir, str(tmp_path)).collect()
    } == expected
    assert spark.read.parquet(str(tmp_path / "assortment_sketches")).count() == sum(
        "-" in period for period in expected
    )
