"""Small test datasets. All rows, including the corrupted exports, are synthetic."""

import random
from datetime import date, datetime, timedelta

from tillscope.sources.tables import (
    CITY_INDICATORS,
    DAILY_SALES,
    HOLIDAY_EVENTS,
    OIL_PRICES,
    OIL_QUOTES,
    PROMOTION_PLAN,
    SALES_FEED,
    SALES_FILES,
    STORE_TRANSACTIONS,
    STORES,
    Table,
)

HEADER = "id,date,store_nbr,family,sales,onpromotion"

# Names that differ only in case, padding or Unicode normalization, plus two that sort differently in UTF-8 and UTF-16.
_FAMILIES = [
    "TEA",
    "tea",
    "TEA ",
    "CAFÉ",
    "CAFE\u0301",
    'A, "B"\r\n\\',
    "\uff21",
    "\U0001f34e",
    "null",
    None,
]

_STORES = [
    (1, "Ava", "North", "A", 1),
    (2, "Ava", "South", "A", 1),
    (3, "North", "North", "B", None),
    (-4, None, "South", None, 2),
    (2**62, " ava", None, "B", 2),
    (99, "Idle", "South", "C", 3),
]
_SALES_STORE_NUMBERS = [1, 1, 1, 2, 2, 3, -4, 2**62, 77]


def day(text: str) -> date:
    return date.fromisoformat(text)


def worked_example_tables() -> dict[Table, list[tuple]]:
    """Return a dataset with eight sales rows, small enough to verify results by hand."""
    jan = {n: date(2015, 1, n) for n in range(1, 8)}
    return {
        DAILY_SALES: [
            (1, jan[1], 1, "A", 20.0, 0),
            (2, jan[1], 1, "B", 6.0, 0),
            (3, jan[2], 1, "A", 10.0, 0),
            (4, jan[3], 2, "A", 30.0, 2),
            (5, jan[5], 2, "A", 8.0, 1),
            (6, jan[5], 2, "B", 0.0, 0),
            (7, jan[6], 3, "A", 12.0, 0),
            (7, jan[6], 3, "A", 12.0, 0),
        ],
        STORES: [(1, "Hillón", "Upland", "D", 13), (2, "Porto", "Coast", "A", 5)],
        STORE_TRANSACTIONS: [(jan[1], 1, 4), (jan[2], 1, 4), (jan[3], 2, 10)],
        OIL_PRICES: [
            (jan[1], None),
            (jan[2], 50.0),
            (jan[5], None),
            (jan[6], 58.0),
            (jan[7], None),
        ],
        HOLIDAY_EVENTS: [
            (jan[1], "Holiday", "National", "Land", "h1", False),
            (jan[1], "Holiday", "Local", "Elsewhere", "h2", False),
            (jan[2], "Holiday", "National", "Land", "h3", True),
            (jan[3], "Event", "National", "Land", "h4", False),
            (jan[5], "Work Day", "National", "Land", "h5", False),
        ],
    }


def edge_case_exports() -> list[tuple]:
    """Return CSV exports covering each file-level and line-level failure mode."""
    valid_line = "1,2014-04-01,7,TEA,2.5,0"
    edge_case_lines = [
        valid_line,
        "",
        valid_line,
        HEADER,
        '"2","2014-04-02","7","A, ""B""","-3",""',
        "-9223372036854775808,2016-02-29,007, padded ,,",
        "9223372036854775808,2014-04-01,7,TEA,1,0",
        "3,2015-02-29,7,TEA,1,0",
        "3,0000-01-01,7,TEA,1,0",
        "3,2014-4-1,7,TEA,1,0",
        "3,2014-04-01,,TEA,1,0",
        "+3,2014-04-01,7,TEA,1,0",
        " 3,2014-04-01,7,TEA,1,0",
        "\N{ARABIC-INDIC DIGIT THREE},2014-04-01,7,TEA,1,0",
        "3,2014-04-01,7,TEA,1e3,0",
        "3,2014-04-01,7,TEA,1.,0",
        '3,2014-04-01,7,TEA,"1,5",0',
        "3,2014-04-01,7,TEA,1,2.5",
        "3,2014-04-01,7,TEA,1",
        "3,2014-04-01,7,TEA,1,0,",
        '3,2014-04-01,7,"TEA,1,0',
        " ",
        '4,2014-05-01,7,"' + 'long, ""name"" ' * 2000 + '",1,0',
    ]
    contents = [
        "\n".join([HEADER, *edge_case_lines]),
        f"\N{BYTE ORDER MARK}{HEADER}\r\n{valid_line}\r\n\r\n5,2014-06-01,8,,0,1\r\n",
        f"{HEADER}\r\n{valid_line}\r",
        HEADER,
        None,
        "",
        "\N{BYTE ORDER MARK}",
        f"\n{HEADER}\n{valid_line}\n",
        f"{HEADER.replace(',', ';')}\n{valid_line.replace(',', ';')}\n",
        'flag,"n, m",,x,day,none\nTRUE,1,9223372036854775808,1.5E-3,2016-02-29,""\nfalse,-2,1,7,,\nshort,line\n',
        'onpromotion,,"sales",family,store_nbr,date,id\n0,x,2.5,TEA,7,2014-04-01,1\n0,2.5,TEA,7,2014-04-01,1\n',
        f"{HEADER},id\n{valid_line},1\n",
        f"{HEADER.upper()}\n{valid_line}\n",
    ]
    return [
        (file_id, "export.csv", content)
        for file_id, content in enumerate(contents, start=1)
    ]


def edge_case_tables(seed: int = 7) -> dict[Table, list[tuple]]:
    """Generate all tables with nulls, duplicates, ties, extreme key values and unmatched join keys.

    Quantities are multiples of 1/8 so that floating-point sums, and therefore ties, are exact.
    """
    rng = random.Random(seed)
    date_range = [day("2014-11-01") + timedelta(n) for n in range(800)]
    sales_dates = [
        d for d in date_range if d.weekday() == 4 and (d.year, d.month) != (2016, 9)
    ] + date_range[55:80] * 2

    def maybe_null(value):
        return None if rng.random() < 0.15 else value

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 5 + 1) + rows[:1] * 3
        return rng.sample(all_rows, len(all_rows))

    def make_sale(record_id: int) -> tuple:
        sales = rng.choice([0, -3, 4000] + [rng.randrange(800) / 8 for _ in range(40)])
        family = rng.choice(_FAMILIES + ["TEA", None] * 4)
        on_promotion = rng.choice([0, 0, 0, 1, 1, 3, 140, -1])
        return (
            record_id,
            rng.choice(sales_dates),
            rng.choice(_SALES_STORE_NUMBERS),
            family,
            maybe_null(float(sales)),
            maybe_null(on_promotion),
        )

    sales = [
        make_sale(record_id) for record_id in [*range(-50, 2400), -(2**63), 2**63 - 1]
    ]
    sales += [
        (3000 + n, date_range[n * 7], 5, "NEVER KNOWN", None, 0) for n in range(4)
    ]
    sales += [
        (3100 + n, date_range[n // 2 * 30], 6 + n % 2, "FLAT", 2.5, 0)
        for n in range(10)
    ]

    def make_feed_record(feed_id: int) -> tuple:
        existing_sale = rng.choice(sales[:40])
        payload = rng.choice(
            [
                existing_sale,
                make_sale(existing_sale[0]),
                make_sale(rng.randrange(5000, 5040)),
            ]
        )
        return (
            feed_id,
            datetime(2016, 3, 12, 23, 30) + timedelta(minutes=45 * rng.randrange(12)),
            *payload,
        )

    def make_holiday_event() -> tuple:
        event_type = rng.choice(["Holiday", "Holiday", "Event", "Work Day", "work day"])
        locale = rng.choice(
            [
                "National",
                "National",
                "Regional",
                "Local",
                "Local",
                "national",
                "National ",
            ]
        )
        locale_name = rng.choice(["Ava", "North", "South", "Land"])
        description = rng.choice(["fair", ' a "b",\nc\\ ', "día"])
        return (
            rng.choice(sales_dates + date_range[:20]),
            *map(maybe_null, [event_type, locale, locale_name, description]),
            maybe_null(rng.random() < 0.1),
        )

    def make_oil_price(price_date: date) -> tuple:
        return price_date, (
            maybe_null(rng.randrange(320, 720) / 8)
            if date_range[8] < price_date < date_range[-9]
            else None
        )

    def make_oil_quote(quote_id: int) -> tuple:
        interval_index = rng.randrange(60)
        price = (
            None
            if interval_index < 4 or 20 < interval_index < 35 or interval_index > 56
            else maybe_null(rng.randrange(320, 720) / 8)
        )
        return (
            quote_id,
            datetime(2016, 2, 25, 2, 30, 0, 1) + timedelta(hours=8 * interval_index),
            price,
        )

    def make_plan_entry(plan_id: int) -> tuple:
        _, sale_date, store, family, _, _ = rng.choice(sales[:40])
        future_date = max(sales_dates) + timedelta(rng.choice([0, 1, 2, 28, 29]))
        return (
            plan_id,
            rng.choice([sale_date, future_date]),
            store,
            family,
            maybe_null(rng.choice([0, 0, 2, -1])),
        )

    def make_city_report(report_id: int) -> tuple:
        indicators = (
            rng.randrange(10**6),
            rng.randrange(10**5) / 8,
            rng.randrange(8) / 8,
        )
        return (
            report_id,
            maybe_null(rng.choice(["Ava", " ava", "North", "Nowhere"])),
            *map(maybe_null, indicators),
        )

    transaction_keys = sorted(
        {
            (rng.choice(sales_dates + date_range[:9]), rng.choice([1, 2, 3, -4, 99]))
            for _ in range(500)
        }
    )
    return {
        DAILY_SALES: with_duplicates(sales),
        STORES: with_duplicates(_STORES),
        STORE_TRANSACTIONS: with_duplicates(
            [
                (*key, maybe_null(rng.choice([0, 5, 5, 40, 72])))
                for key in transaction_keys
            ]
        ),
        OIL_PRICES: [
            make_oil_price(price_date) for price_date in rng.sample(date_range, 600)
        ],
        HOLIDAY_EVENTS: with_duplicates([make_holiday_event() for _ in range(160)]),
        SALES_FEED: with_duplicates(
            [make_feed_record(feed_id) for feed_id in range(150)]
        ),
        SALES_FILES: edge_case_exports(),
        OIL_QUOTES: with_duplicates(
            [make_oil_quote(quote_id) for quote_id in range(200)]
        ),
        PROMOTION_PLAN: with_duplicates(
            [make_plan_entry(plan_id) for plan_id in range(150)]
        ),
        CITY_INDICATORS: with_duplicates(
            [make_city_report(report_id) for report_id in range(12)]
        ),
    }
