"""Edge-case tests for the relational operators and column functions."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, count, isnull, lit, spark_partition_id

from tests.datasets import day
from tests.support import assert_rows, create_df
from tillscope.functions.arithmetic import percent_change, settled, total
from tillscope.functions.flags import has_promotion, is_national_holiday
from tillscope.functions.statistics import (
    regression_slope,
    regression_prediction,
    pearson,
)
from tillscope.operators.joins import (
    join_as_of,
    join_day_offsets,
    join_null_safe,
    look_up,
)
from tillscope.operators.profiling import (
    column_profile,
    find_duplicate_rows,
    compute_table_totals,
)
from tillscope.operators.quantiles import exact_quantiles
from tillscope.operators.ranking import tail_k, top_k, top_k_per_group
from tillscope.operators.reshape import to_cells, to_matrix
from tillscope.operators.salting import SaltedGroups


@pytest.mark.parametrize("hot_copies", [0, 5000])
def test_duplicate_row_counts_are_exact(spark, hot_copies):
    keys = [*range(-70, 300), -(2**63), 2**63 - 1, None]
    rows = [(key, "a") for key in keys]
    rows += [
        (63, "a"),
        (-1, "a"),
        (-1, "other"),
        (None, "a"),
        (None, None),
        (2**63 - 1, "a"),
        (-(2**63), "a"),
    ]
    rows += (
        [(130, "a")] * 2 + [(200, "a")] * 3 + [(201, "a")] + [(260, "a")] * hot_copies
    )
    df = create_df(
        spark, random.Random(1).sample(rows, len(rows)), "id bigint, text string"
    )
    assert_rows(
        find_duplicate_rows(df),
        [(*row, n) for row, n in Counter(rows).items() if n > 1],
    )


def test_lookup_suffixes_conflicting_column_names(spark):
    df = create_df(
        spark, [(1, 10, 20, 30), (None, 0, 0, 0)], "key int, a int, a_2 int, `b.c` int"
    )
    lookup_df = create_df(
        spark,
        [(11, 1, 21, 31, 41), (0, None, 0, 0, 0)],
        "A int, key int, `b.c` int, `b.c_2` int, d int",
    )
    joined_df = look_up(df, lookup_df, ["key"], suffix="_2")
    assert joined_df.columns == [
        "key",
        "a",
        "a_2",
        "b.c",
        "A_2_2",
        "b.c_2_2",
        "b.c_2",
        "d",
    ]
    assert_rows(
        joined_df,
        [(1, 10, 20, 30, 11, 21, 31, 41), (None, 0, 0, 0, None, None, None, None)],
    )


def test_rankings_break_ties_by_key_and_put_nulls_last(spark):
    df = create_df(
        spark,
        [(5, None), (3, 5.0), (1, 9.0), (4, 1.0), (2, 5.0)],
        "key int, value double",
    )
    assert_rows(top_k(df, "value", "key", 2), [(1, 1, 9), (2, 2, 5)], ordered=True)
    assert_rows(tail_k(df, "value", "key", 2), [(1, 3, 5), (2, 4, 1)], ordered=True)
    assert [
        row.key for row in top_k(df, "value", "key", 9, descending=False).collect()
    ] == [4, 2, 3, 1, 5]


def test_totals_differing_only_by_summation_order_rank_as_ties(spark):
    df = create_df(
        spark,
        [(None, 2, 0.1 + 0.2 + 0.3), (None, 1, 0.3 + 0.2 + 0.1)],
        "group string, key int, value double",
    )
    assert_rows(top_k_per_group(df, ["group"], "value", "key", 1), [(None, 1, 1, 0.6)])


def test_rounding_preserves_extreme_values(spark):
    values = [0.0, -2.5, 1e-320, 1e300]
    actual = (
        create_df(spark, [(value,) for value in [*values, None]], "x double")
        .select(settled(col("x")))
        .collect()
    )
    assert [value for (value,) in actual] == [
        *(pytest.approx(value, rel=1e-11, abs=0) for value in values),
        None,
    ]


@pytest.mark.parametrize("max_rows", [5, 1000])
def test_exact_quantiles_match_sort_based_reference(spark, max_rows):
    rng = random.Random(2)
    groups = {
        None: [rng.randrange(40) for _ in range(101)],
        "one": [7],
        "flat": [3] * 30 + [4],
        "four": [4, 3, 2, 1],
    }
    quantiles = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "top": Fraction(1)}
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("unknown", None)]
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(quantile * len(values)) - 1]
                for quantile in quantiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_rows(
        exact_quantiles(
            create_df(spark, rows, "key string, x int"),
            ["key"],
            "x",
            quantiles,
            max_rows,
        ),
        expected,
    )


def test_null_safe_join_matches_null_to_null_but_not_empty_string(spark):
    left_df = create_df(spark, [(None, 1), ("", 2)], "key string, x int")
    right_df = create_df(spark, [(None, 3)], "key string, y int")
    assert_rows(
        join_null_safe(left_df, right_df, ["key"], "left"),
        [(None, 1, 3), ("", 2, None)],
    )


def test_as_of_join_skips_null_values_and_never_looks_ahead(spark):
    first, second, third, later = map(
        day, ["2015-01-01", "2015-01-02", "2015-01-03", "2019-01-01"]
    )
    df = create_df(
        spark, [(first,), (second,), (third,), (later,), (later,)], "date date"
    )
    prices_df = create_df(
        spark, [(second, 5.0), (third, None)], "date date, price double"
    )
    expected = [(first, None, None)] + [
        (d, second, 5) for d in (second, third, later, later)
    ]
    assert_rows(join_as_of(df, prices_df, "price", "read_on"), expected)


def test_day_offset_join_matches_both_adjacent_anchor_dates(spark):
    df = create_df(spark, [(day("2015-01-02"),), (day("2015-03-01"),)], "date date")
    anchors_df = create_df(
        spark,
        [(day("2015-01-01"),), (day("2015-01-03"),), (day("2015-01-03"),)],
        "date date",
    )
    assert_rows(
        join_day_offsets(df, anchors_df, [-1, 1]),
        [(day("2015-01-02"), -1), (day("2015-01-02"), 1)],
    )


def test_pivot_orders_columns_numerically_and_unpivot_keeps_null_cells(spark):
    cells_df = create_df(
        spark,
        [("a", 10, 1.0), ("a", None, 2.0), (None, 9, 3.0)],
        "row string, level int, value double",
    )
    pivoted_df = to_matrix(cells_df, "row", "level", "value")
    assert pivoted_df.columns == ["row", "9", "10", "null"]
    expected = [("a", "9", None), ("a", "10", 1), ("a", None, 2)]
    expected += [(None, "9", 3), (None, "10", None), (None, None, None)]
    assert_rows(to_cells(pivoted_df, "row", "level", "value"), expected)


def test_pivot_exceeding_max_values_raises_instead_of_truncating(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.pivotMaxValues", "2")
    with pytest.raises(ValueError, match="more than 2"):
        to_matrix(
            session.range(3).selectExpr("'a' AS row", "id", "1.0 AS value"),
            "row",
            "id",
            "value",
        )


def test_profile_counts_all_identical_rows_with_nulls_as_duplicates(spark):
    df = create_df(
        spark, [(None, "a")] * 3 + [(float("nan"), "")], "x double, y string"
    )
    expected = [
        ("x", "double", 3, 4, 2, 3, None, None),
        ("y", "string", 0, 4, 2, 3, None, None),
    ]
    assert_rows(column_profile(df), expected)


def test_table_totals_include_empty_tables(spark):
    tables = {"none": spark.range(0), "some": spark.range(4)}
    assert_rows(
        compute_table_totals(tables, lambda df: df.id), [("none", 0, 0), ("some", 4, 6)]
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, None), (2, 1), (3, 2), (5, 3), (None, 9)], (0.9819805, 9 / 14, -1 / 7)),
        ([(1, 2), (2, 2), (3, 2)], (None, 0, 2)),
        ([(1, 1), (1, 2), (4, None)], (None, None, None)),
        ([(1, 1)], (None, None, None)),
        ([], (None, None, None)),
    ],
)
def test_correlation_and_regression_use_complete_pairs_and_are_null_when_undefined(
    spark, pairs, expected
):
    x, y = col("x"), col("y")
    stats_df = create_df(spark, pairs, "x double, y double").agg(
        pearson(x, y), regression_slope(x, y), regression_prediction(x, y, lit(0))
    )
    assert_rows(stats_df, [expected])


def test_undefined_percent_change_is_null_and_all_null_total_is_zero(spark):
    df = create_df(spark, [(5.0, 0.0), (5.0, None), (5.0, -10.0)], "x double, y double")
    assert_rows(
        df.select(percent_change(col("x"), col("y"))), [(None,), (None,), (-150,)]
    )
    assert_rows(df.filter(isnull("y")).agg(total("y")), [(0,)])


def test_null_inputs_give_false_holiday_flag_and_null_promotion_flag(spark):
    rows = [
        ("Bridge", "National", False, 2),
        ("Holiday", "National", None, None),
        (None, None, False, -1),
    ]
    df = create_df(
        spark,
        rows,
        "type string, locale string, transferred boolean, onpromotion bigint",
    )
    assert_rows(
        df.select(is_national_holiday(), has_promotion()),
        [(True, True), (False, None), (False, False)],
    )


def test_salting_attaches_group_aggregates_without_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    df = session.range(6000).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id div 10) AS group"
    )
    with_size_df = SaltedGroups(df, ["group"], ["id"]).with_values(
        count("*").alias("size")
    )
    actual = with_size_df.select(
        "group", "size", spark_partition_id().alias("task")
    ).collect()
    assert len(actual) == 6000 and all(
        row.size == (3000 if row.group is None else 5) for row in actual
    )
    assert max(Counter(row.task for row in actual).values()) < 1000
