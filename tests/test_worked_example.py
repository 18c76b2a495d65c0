"""Check the standard reports against hand-calculated values for eight sales rows, and verify their sort order."""

from datetime import date

import pytest

from tests.datasets import worked_example_tables
from tests.support import assert_rows, write_data_folder
from tillscope.catalog import reports
from tillscope.drilldowns.totals import (
    daily_oil_correlation,
    family_year_matrix,
    store_source_totals,
)
from tillscope.plans.holidays import (
    holiday_sensitivity,
    holiday_vs_normal,
    holiday_window,
)
from tillscope.plans.inputs import load_clean_table, load_wide_sales
from tillscope.plans.oil import oil_lag_correlation, oil_sales_correlation
from tillscope.sources.tables import DAILY_SALES, HOLIDAY_EVENTS, OIL_PRICES


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("sales_by_year", lambda row: row.year),
        ("sales_by_month", lambda row: (row.year, row.month)),
        ("oil_sales_monthly", lambda row: (row.year, row.month)),
        (
            "oil_correlation_by_city",
            lambda row: (row.correlation is None, row.correlation),
        ),
    ],
)
def test_reports_are_sorted_on_multi_year_data(spark, awkward_dir, name, key):
    sort_keys = [key(row) for row in reports()[name](spark, awkward_dir).collect()]
    assert len(sort_keys) > 2 and sort_keys == sorted(sort_keys)


def test_oil_prices_are_interpolated_by_row_position_not_date(spark, example_dir):
    prices = load_clean_table(spark, example_dir, OIL_PRICES).orderBy("date").collect()
    assert [row.dcoilwtico for row in prices] == [50, 50, 54, 58, 58]


def test_wide_sales_fan_out_per_event_and_have_nulls_for_unmatched_lookups(
    spark, example_dir
):
    wide_rows = load_wide_sales(spark, example_dir).collect()
    assert sorted(row.id for row in wide_rows) == [1, 1, 2, 2, 3, 4, 5, 6, 7]
    assert [row.id for row in wide_rows if row.dcoilwtico is None] == [4]
    assert sorted(row.id for row in wide_rows if row.transactions is None) == [5, 6, 7]


def test_sale_with_national_and_local_events_counts_as_both_holiday_and_normal(
    spark, example_dir
):
    assert_rows(
        holiday_vs_normal(spark, example_dir), [(True, 56 / 3), (False, 56 / 6)]
    )


def test_family_year_matrix_has_one_column_per_year(spark, example_dir):
    matrix_df = family_year_matrix(spark, example_dir)
    assert matrix_df.columns == ["family", "2015"]
    assert_rows(matrix_df, [("A", 100), ("B", 12)])


def test_holiday_metrics_are_null_without_holidays(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, worked_example_tables() | {HOLIDAY_EVENTS: []}
    )
    assert_rows(holiday_window(spark, data_dir), [])
    assert_rows(
        holiday_sensitivity(spark, data_dir),
        [("A", None, 16, None), ("B", None, 3, None)],
    )


def test_lag_correlation_pairs_sales_with_earlier_prices(spark, tmp_path):
    months = [date(2015, month, 1) for month in range(1, 9)]
    sales = [
        (n, months[n], 1, "A", value, 0)
        for n, value in enumerate([60.0, 40, 50, 30, 80, 10, 90, 40])
    ]
    prices = zip(months, [5.0, 3, 8, 1, 9, 4, 7, 2], strict=True)
    actual = oil_lag_correlation(
        spark, write_data_folder(tmp_path, {DAILY_SALES: sales, OIL_PRICES: prices})
    ).collect()
    expected = [0.69601, -0.82522, 1, -0.837078, 0.769992, -0.524379, 1]
    assert [row.correlation for row in actual] == pytest.approx(expected, abs=1e-5)


def test_constant_price_has_null_correlation_despite_rounding_error_in_means(
    spark, tmp_path
):
    days = [date(2015, month, n) for month in range(1, 13) for n in range(1, 2 * month)]
    tables = {
        DAILY_SALES: [(n, d, 1, "A", 1.0, 0) for n, d in enumerate(days)],
        OIL_PRICES: [(d, 50.1) for d in days],
    }
    assert_rows(
        oil_sales_correlation(spark, write_data_folder(tmp_path, tables)), [(None,)]
    )


def test_daily_oil_correlation_counts_sales_once_on_multi_event_days(spark, tmp_path):
    days = [date(2015, 1, n) for n in (1, 2, 5)]
    sales = [(n, d, 1, "A", 10.0 + n, 0) for n, d in enumerate(days)]
    tables = worked_example_tables() | {
        DAILY_SALES: sales,
        OIL_PRICES: list(zip(days, [50.0, 52.0, 54.0])),
    }
    assert_rows(
        daily_oil_correlation(spark, write_data_folder(tmp_path, tables)), [(1,)]
    )


def test_store_source_totals_exclude_stores_without_transactions(spark, example_dir):
    assert_rows(store_source_totals(spark, example_dir), [(1, 36, 8), (2, 38, 10)])
