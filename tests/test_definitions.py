"""Tests that reports match their SQL definitions."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
import pytest

from tests.support import assert_matches_definition, assert_same_table
from tillscope.catalog import reports
from tillscope.definitions import has_definition
from tillscope.operators.groups import split_by_size
from tillscope.plans import inputs

REPORTS_WITH_SQL = [name for name in reports() if has_definition(name)]
REPORTS_WITHOUT_SQL = [name for name in reports() if not has_definition(name)]

SERIES_REPORTS = [
    "interpolate_sales_series",
    "fill_sales_series",
    "lag_sales_series",
    "rolling_sales_means",
    "promotion_spells",
    "sales_grain_conflicts",
    "smooth_sales_series",
    "clipped_sales_baseline",
    "sales_trend_by_series",
    "forecast_backtest",
    "family_pair_correlation",
]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Return a future per report with a SQL definition. Reports run concurrently, as each underutilizes the machine."""

    def run_report(name: str) -> pa.Table:
        return reports()[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_report, name) for name in REPORTS_WITH_SQL}


@pytest.mark.parametrize("name", SERIES_REPORTS)
def test_report_matches_definition_when_series_exceed_task_row_limit(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(inputs, "split_by_size", partial(split_by_size, max_rows=25))
    assert_matches_definition(reports()[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize(
    "wrong", [[1.0, 2.001], [1.0, None], [1.0, float("nan")], [1.0], [1, 2]]
)
def test_assert_same_table_detects_mismatches(wrong):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table({"x": wrong}), pa.table({"x": [1.0, 2.0]}))
