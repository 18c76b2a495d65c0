"""Additive facts that allow the wide table to be pre-aggregated before joins and analyses.

Each fact represents ``n_rows`` wide-table rows, of which ``n_sales`` have non-null sales summing to ``sales``. These
measures are additive, so an analysis gives the same result on the wide table and on any roll-up that keeps its keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline_outer,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from tillscope.functions.arithmetic import percent_change, total
from tillscope.functions.flags import is_national_holiday
from tillscope.operators.joins import broadcast_daily_aggregates
from tillscope.plans.consolidation import EVENT_TYPE

HOLIDAY_FLAG = "is_national_holiday"
_MEASURES = ("sales", "n_sales", "n_rows")


def rows_to_facts(df: DataFrame) -> DataFrame:
    """Convert rows with a ``sales`` column to facts by adding the ``n_sales`` and ``n_rows`` counts."""
    return df.withColumns(
        {"n_sales": isnotnull("sales").cast("bigint"), "n_rows": lit(1).cast("bigint")}
    )


def wide_to_facts(wide_sales: DataFrame) -> DataFrame:
    """Convert each wide-table row to a fact and add the national holiday flag."""
    return rows_to_facts(wide_sales).withColumn(
        HOLIDAY_FLAG, is_national_holiday(EVENT_TYPE)
    )


def weight_by_events(facts: DataFrame, events: DataFrame) -> DataFrame:
    """Weight sales facts by daily event counts to match the wide table's join fan-out without duplicating rows.

    The holiday flag is set per wide-table row rather than per date, so a day with both a national and a local event
    yields one holiday fact and one non-holiday fact.
    """
    weights = events.groupBy("date", is_national_holiday().alias(HOLIDAY_FLAG)).agg(
        count("*").alias("_weight")
    )
    lookup = broadcast_daily_aggregates(
        weights, collect_list(struct(HOLIDAY_FLAG, "_weight")).alias("_sides")
    )
    return (
        facts.join(lookup, "date", "left")
        .select(*facts.columns, inline_outer("_sides"))
        .fillna({HOLIDAY_FLAG: False, "_weight": 1})
        .withColumns({name: col(name) * col("_weight") for name in _MEASURES})
        .drop("_weight")
    )


def _summed_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MEASURES]


def roll_up(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Group facts by ``keys`` and sum their measures."""
    return facts.groupBy(*keys).agg(*_summed_measures())


def roll_up_with_receipts(facts: DataFrame, *keys: str) -> DataFrame:
    """Roll up by ``keys`` and add ``total_transactions``, counting each store-day's repeated value only once."""
    daily_facts = roll_up(
        facts, *dict.fromkeys([*keys, "store_nbr", "date", "transactions"])
    )
    return roll_up_totals(
        daily_facts.withColumnRenamed("transactions", "total_transactions"), *keys
    )


def roll_up_totals(facts: DataFrame, *keys: str) -> DataFrame:
    """Roll up facts whose ``total_transactions`` already counts each transaction once."""
    return facts.groupBy(*keys).agg(
        *_summed_measures(), total("total_transactions").alias("total_transactions")
    )


def total_sales() -> Column:
    """Return the ``total_sales`` aggregate: the sum of non-null sales, including negatives, or 0 if there are none."""
    return total("sales").alias("total_sales")


def mean_sales(condition: Column | None = None) -> Column:
    """Return the mean of non-null sales over wide-table rows matching ``condition``, or null if there are none."""
    predicate = lit(True) if condition is None else condition
    return try_divide(
        F.sum(when(predicate, col("sales"))), F.sum(when(predicate, col("n_sales")))
    )


def compare_means(
    facts: DataFrame,
    keys: list[str],
    flag: Column,
    flagged_alias: str,
    baseline_alias: str,
) -> DataFrame:
    """Compute mean sales per group where ``flag`` is true and where it is false, and the ``pct_change`` between them.

    Rows with a null flag are excluded from both means. Both columns are always present; a mean with no values is null.
    """
    means = facts.groupBy(*keys).agg(
        mean_sales(flag).alias(flagged_alias), mean_sales(~flag).alias(baseline_alias)
    )
    return means.withColumn(
        "pct_change", percent_change(col(flagged_alias), col(baseline_alias))
    )
