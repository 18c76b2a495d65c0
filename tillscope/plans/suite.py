"""The 19 standard analyses run by the batch job.

They need only three scans of a few wide-table columns. Each scan aggregates the table into a much smaller summary, and
every result is computed from one of those summaries.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillscope.functions.calendar import YEAR_MONTH, year_and_month
from tillscope.plans import holidays, oil, promotions, sales, tickets
from tillscope.plans.facts import (
    HOLIDAY_FLAG,
    wide_to_facts,
    roll_up,
    roll_up_totals,
    roll_up_with_receipts,
)

SUMMARY_NAMES = FAMILY_DAYS, CITY_DAYS, STORE_TOTALS = (
    "family_days",
    "city_days",
    "store_totals",
)

_STORE_KEYS = ("store_nbr", "city", "state")


@dataclass(frozen=True)
class Analysis:
    """A query plan and the name of its input summary. A scalar result is a single value with no database table."""

    summary: str
    plan: Callable[[DataFrame], DataFrame]
    scalar: bool = False


ANALYSES = {
    "sales_by_family": Analysis(FAMILY_DAYS, sales.family_totals),
    "top_stores": Analysis(STORE_TOTALS, sales.best_selling_stores),
    "bottom_stores": Analysis(STORE_TOTALS, sales.worst_selling_stores),
    "avg_sales_by_city": Analysis(
        STORE_TOTALS, partial(sales.place_means, place="city")
    ),
    "avg_sales_by_state": Analysis(
        STORE_TOTALS, partial(sales.place_means, place="state")
    ),
    "sales_by_year": Analysis(CITY_DAYS, sales.yearly_totals),
    "sales_by_month": Analysis(CITY_DAYS, sales.monthly_totals),
    "holiday_vs_normal": Analysis(FAMILY_DAYS, holidays.holiday_and_normal_means),
    "holiday_window": Analysis(FAMILY_DAYS, holidays.means_around_holidays),
    "holiday_sensitivity": Analysis(FAMILY_DAYS, holidays.family_holiday_effects),
    "promotion_matrix": Analysis(FAMILY_DAYS, promotions.promotion_level_matrix),
    "promotion_uplift": Analysis(FAMILY_DAYS, promotions.family_promotion_effects),
    "oil_sales_correlation": Analysis(CITY_DAYS, oil.oil_correlation, scalar=True),
    "oil_sales_monthly": Analysis(CITY_DAYS, oil.chain_sales_and_oil),
    "oil_lag_correlation": Analysis(CITY_DAYS, oil.chain_lag_correlations),
    "oil_correlation_by_city": Analysis(CITY_DAYS, oil.city_oil_correlations),
    "store_ticket": Analysis(STORE_TOTALS, tickets.store_tickets),
    "top_ticket_stores": Analysis(STORE_TOTALS, tickets.highest_tickets),
    "bottom_ticket_stores": Analysis(STORE_TOTALS, tickets.lowest_tickets),
}


def build_summaries(wide_sales: DataFrame) -> dict[str, DataFrame]:
    """Build the three wide-table summaries, keyed by name. Materialize them before running multiple analyses."""
    facts = wide_to_facts(wide_sales)
    return {
        FAMILY_DAYS: roll_up(facts, "date", "family", "onpromotion", HOLIDAY_FLAG),
        CITY_DAYS: roll_up(facts, "date", "city", "dcoilwtico"),
        STORE_TOTALS: roll_up_with_receipts(facts, *_STORE_KEYS),
    }


def build_monthly_summaries(wide_sales: DataFrame) -> dict[str, DataFrame]:
    """Build the summaries with store totals at monthly grain, so all three can be written and overwritten by month."""
    facts = wide_to_facts(wide_sales).select("*", *year_and_month())
    return build_summaries(wide_sales) | {
        STORE_TOTALS: roll_up_with_receipts(facts, *YEAR_MONTH, *_STORE_KEYS)
    }


def roll_up_monthly_summaries(
    monthly_summaries: dict[str, DataFrame],
) -> dict[str, DataFrame]:
    """Roll up the output of ``build_monthly_summaries`` to match ``build_summaries`` on the same wide table."""
    return monthly_summaries | {
        STORE_TOTALS: roll_up_totals(monthly_summaries[STORE_TOTALS], *_STORE_KEYS)
    }
