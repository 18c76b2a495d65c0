"""Compare the series operators with plain Python implementations, for both single-task and chunked series."""

from itertools import accumulate

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import assert_rows, create_df
from tillscope.operators.groups import split_by_size
from tillscope.operators.series import Series
from tillscope.sources.parquet import read_table

CHUNK_ROWS = 3
LONG_GAPS = {
    None: [None] * 4 + [1.0] + [None] * 10 + [12.0] + [None] * 7,
    "a": [None] * 8,
    "b": [5.0, None],
}

values = st.lists(st.none() | st.integers(-9, 9).map(float), min_size=1, max_size=14)
given_series_data = given(
    data=st.dictionaries(st.sampled_from([None, "a", "b"]), values, min_size=1)
)
fast_settings = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def build_series(spark, data, max_rows=CHUNK_ROWS) -> Series:
    rows = [
        (key, i * i, value)
        for key, series in data.items()
        for i, value in enumerate(series)
    ]
    df = create_df(spark, reversed(rows), "key string, time bigint, value double")
    return Series.ordered(split_by_size(df, ["key"], max_rows), "time")


def expected(data, reference_fn):
    return [
        (key, i * i, value, i + 1, *reference_fn(series, i))
        for key, series in data.items()
        for i, value in enumerate(series)
    ]


def nearest(series, indices):
    return next(
        ((i, series[i]) for i in indices if series[i] is not None), (None, None)
    )


def filled(series, i):
    return (
        nearest(series, range(i, -1, -1))[1],
        nearest(series, range(i, len(series)))[1],
    )


def interpolated(series, i):
    (i0, v0), (i1, v1) = nearest(series, range(i, -1, -1)), nearest(
        series, range(i, len(series))
    )
    if v0 is None or v1 is None:
        return None, v1 if v0 is None else v0
    value = v0 if i0 == i1 else v0 + (v1 - v0) * (i - i0) / (i1 - i0)
    return value, value


@fast_settings
@given_series_data
@example(data=LONG_GAPS)
def test_fill(spark, data):
    assert_rows(build_series(spark, data).fill("value"), expected(data, filled))


@fast_settings
@given_series_data
@example(data=LONG_GAPS)
def test_interpolate(spark, data):
    assert_rows(
        build_series(spark, data).interpolate("value"), expected(data, interpolated)
    )


@fast_settings
@given_series_data
@example(data={"a": [float(n) for n in range(11)]})
def test_shift(spark, data):
    shifted_df = build_series(spark, data).shift(
        "value", {"same": 0, "one": 1, "three": 3}
    )
    assert_rows(
        shifted_df,
        expected(
            data,
            lambda series, i: [series[i - n] if i >= n else None for n in (0, 1, 3)],
        ),
    )


def test_accumulate(spark):
    data = {None: [float(n) for n in range(10)], "a": [2.0, -1.0]}
    totals = expected(
        data, lambda series, i: (list(accumulate(series))[i], sum(series))
    )
    assert_rows(build_series(spark, data).accumulate("value"), totals)


@pytest.mark.parametrize("lag", [-1, CHUNK_ROWS + 1])
def test_shift_rejects_out_of_range_lag(spark, lag):
    with pytest.raises(ValueError, match="Lags"):
        build_series(spark, {"a": [1.0]}).shift("value", {"lag": lag})


def test_split_by_size_isolates_only_oversized_groups(spark):
    groups = split_by_size(
        create_df(spark, [(None,)] * 4 + [("a",)] * 3, "key string"),
        ["key"],
        max_rows=3,
    )
    assert_rows(groups.large, [(None,)] * 4)
    assert_rows(groups.small, [("a",)] * 3)
