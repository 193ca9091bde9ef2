"""A small retail dataset covering edge cases in every table. All names and malformed values are synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from itertools import cycle
from random import Random

from tests.support import make_dim_date_row

MISSING_VALUES = [None, "", "NA", "N/A", "NaN", "NULL", "null"]

# U+FF5E sorts below U+1F9F8 by code point, but above it in UTF-16.
PRODUCT_IDS = [
    "bag",
    "c",
    "b_c",
    "p1",
    "P1",
    " p1",
    "～",
    "\U0001f9f8",
    "Unknown",
    "x" * 21,
]
CATALOGUE = [f"item{number:03}" for number in range(280)]
CUSTOMER_IDS = [
    "c1",
    "C1",
    "c1 ",
    "Zoë",
    "Unknown",
    "y" * 21,
    *(f"buyer{number}" for number in range(20)),
]
NAMES = [
    "North",
    "north",
    " North ",
    'The "Best", Ltd',
    "Two\nlines",
    "Süd",
    "All Stores",
    "n" * 256,
    "back\\slash",
]
CATEGORIES = ["Toys", "toys", "Toys ", "Café & Tea", "Garden"]

PRICES = [
    *(
        "2.675",
        "$3.50",
        " $ 4.20 ",
        "-2.505",
        "0.00495",
        "12.34565",
        ".5",
        "7.",
        "+1$0",
        "$$9",
    ),
    *("1,234", "€4.20", "ask staff", "1e3", "\t5", "1.2.3", ".", "-", "٣", "Infinity"),
]
NUMERIC_IDS = [
    "1",
    "2",
    "22",
    "22.0",
    "22.7",
    "022",
    " 5 ",
    "-3.9",
    "+6",
    ".9",
    "tbd",
    "1e2",
    "9" * 20,
    "5000000000",
]
GOOD_QUANTITIES = ["1", "2", "3", " 2 ", "+2", "02", "-1", "0", "-0", "000000007"]
BAD_QUANTITIES = [
    None,
    "",
    " ",
    "2.0",
    "x",
    "1,000",
    "1234567890",
    "\t1",
    "1\n",
    "٣",
    "+",
    "1 2",
    "NA",
]
DATES = [
    *(
        "2018-03-04",
        " 2018-03-10 ",
        "2018-03-04 10:20:30",
        "3/4/2018",
        "13/2/2018",
        "03/04/2019",
        "5-Mar-2018",
    ),
    *(
        "05-MAR-2018",
        "5-sep-2018",
        "2017-12-31",
        "2016-12-31",
        "2020-02-29",
        "1500-06-15",
        "9999-12-31",
    ),
    *(
        None,
        "",
        "2018-02-30",
        "2/30/2018",
        "13/13/2018",
        "2018-3-4",
        "2018-03-04T10:20:30",
        "2018-03-04 25:00:00",
    ),
    *(
        "5-March-2018",
        "3/4/18",
        "+12018-03-04",
        "2018-03-04\n",
        'ring back, "urgent"\r\n' * 200,
    ),
]
MARITAL_STATUSES = ["1", "0", "01", "2", "-1", "1.0", " 1", "yes", "1234567890"]


def _add_line_numbers(rows: list[tuple], rng: Random) -> list[tuple]:
    """Prepend increasing, non-contiguous line numbers that cross the 32-bit boundary, then shuffle the rows."""
    numbered_rows = [
        (3 * index + (2**32 if index > len(rows) // 3 else 1), *row)
        for index, row in enumerate(rows)
    ]
    return rng.sample(numbered_rows, len(numbered_rows))


def _make_product_rows(product_ids: list[str | None], rng: Random) -> list[tuple]:
    def sample_or_missing(values: list) -> str | None:
        return rng.choice(MISSING_VALUES if rng.random() < 0.1 else values)

    prices = cycle(PRICES + MISSING_VALUES)
    return _add_line_numbers(
        [
            (
                product_id,
                sample_or_missing(CATEGORIES),
                next(prices),
                sample_or_missing(NUMERIC_IDS),
                sample_or_missing(NAMES),
                sample_or_missing(NUMERIC_IDS),
                sample_or_missing(NAMES),
            )
            for product_id in product_ids
        ],
        rng,
    )


def _random_demographics(rng: Random, missing_values: list) -> list[str | None]:
    pools = (
        ["F", "M", "f", "Female"],
        ["20-29", "30-39"],
        list("abcdefgh"),
        list("ABCDEFG\U0001f9f8"),
        ["0", "5+"],
    )
    return [rng.choice(pool * 3 + missing_values) for pool in pools]


def _feed(rng: Random) -> list[tuple]:
    rows = [
        ("a_b", "c1", "c", "1", "2018-03-04"),
        ("a", "c1", "b_c", "1", "2018-03-04"),
        ("mended", "c1", "bag", "x", "2018-03-04"),
        ("loaded before", "c1", "bag", "1", "2017-12-31"),
        *(
            (f"date{index}", "c1", "bag", "3", raw_date)
            for index, raw_date in enumerate(DATES)
        ),
        *(
            (f"price{index}", None, product_id, "3", "2018-03-04")
            for index, product_id in enumerate(PRODUCT_IDS + CATALOGUE[:30])
        ),
    ]
    for _ in range(600):
        order_id = rng.choice(
            [None, "", "NA", "o" * 51, *(f"order{number}" for number in range(40))]
        )
        product_id = rng.choice(
            [
                *PRODUCT_IDS,
                *CATALOGUE[:10],
                None,
                "",
                "NA",
                "late1",
                "late2",
                "never listed",
            ]
        )
        customer_id = rng.choice([*CUSTOMER_IDS, None, "", "NA", "stranger"])
        quantity = rng.choice(GOOD_QUANTITIES * 6 + BAD_QUANTITIES)
        rows.append((order_id, customer_id, product_id, quantity, rng.choice(DATES)))
    rows += [
        ("mended", "C1", "bag", "4", "2018-03-05"),
        ("a", "only in a repeat", "b_c", "9", "2021-01-01"),
    ]
    return _add_line_numbers(rows, rng)


def _star(rng: Random) -> dict[str, list[tuple]]:
    days = [date(2016, 11, 26) + timedelta(11 * step) for step in range(40)] + [
        date(2017, 6, 29),
        date(2017, 6, 30),
    ]
    date_keys = rng.sample(range(1, len(days) + 1), len(days))
    # The product and customer dimensions each contain one duplicate natural key.
    product_ids = [*PRODUCT_IDS[:8], "retired", "bag", *CATALOGUE[5:]]
    customer_ids = [*CUSTOMER_IDS[:18], "moved away", "c1"]

    def make_sale_row(
        order_id: str, product_key: int, revenue: str | None = None
    ) -> tuple:
        """Build a sales fact row. Any of its foreign keys may be missing from the corresponding dimension."""
        foreign_keys = (
            rng.randint(1, 21),
            product_key,
            rng.randint(1, 5),
            rng.randint(1, 6),
            rng.randint(1, 43),
        )
        amount = revenue or rng.choice(
            ["5.00", "5.00", "5.00", "0.00", "-7.25", "19.99", "250.00"]
        )
        return *foreign_keys, order_id, rng.randint(-1, 4), Decimal(amount)

    order_ids = ["", "ORDER1", *(f"order{number}" for number in range(30, 130))]
    facts = [
        make_sale_row(
            rng.choice(order_ids), rng.choice([1, 1, 1, 2, 2, *range(3, 14), 9000])
        )
        for _ in range(600)
    ]
    facts += [
        make_sale_row(order_id, key, "5.00")
        for order_id in ("trade1", "trade2")
        for key in rng.sample(range(1, 286), 262)
    ]
    facts += [
        make_sale_row(f"set{number}", key)
        for number in range(10)
        for key in (7, 8, 20, 21)
    ]
    facts += [
        make_sale_row("loaded before", 1),
        make_sale_row("largest", 3, "9999999999.99"),
        make_sale_row("largest", 4, "9999999999.99"),
    ]
    return {
        "fact_sales": _add_line_numbers(facts, rng),
        "dim_date": [
            make_dim_date_row(key, day)
            for key, day in zip(date_keys, days, strict=True)
        ],
        "dim_supplier": [
            (1, 22, "North"),
            (2, 0, "North"),
            (3, 1, None),
            (4, 77, "north"),
        ],
        "dim_store": [
            (key, key, name, None)
            for key, name in enumerate(["Süd", "Süd", None, "All Stores", "süd"], 1)
        ],
        "dim_product": [
            (
                key,
                product_id,
                rng.choice([*CATEGORIES, None]),
                Decimal("2.68"),
                rng.randint(1, 5),
                rng.randint(1, 6),
            )
            for key, product_id in enumerate(product_ids, 1)
        ],
        "dim_customer": [
            (
                key,
                customer_id,
                *_random_demographics(rng, [None, "Unknown"]),
                rng.choice([0, 1, 1, 2, None]),
            )
            for key, customer_id in enumerate(customer_ids, 1)
        ],
    }


def tables() -> dict[str, list[tuple]]:
    rng = Random(7)
    customers = [
        (
            customer_id,
            *_random_demographics(rng, MISSING_VALUES),
            rng.choice(MARITAL_STATUSES + MISSING_VALUES[:3]),
        )
        for customer_id in [*CUSTOMER_IDS, *MISSING_VALUES, *CUSTOMER_IDS[:5]]
    ]
    return {
        "transaction_feed": _feed(rng),
        "product_master": _make_product_rows(
            [*PRODUCT_IDS[:8], *MISSING_VALUES, *CATALOGUE[:40], *PRODUCT_IDS], rng
        ),
        "product_additions": _make_product_rows(
            ["late1", "bag", "late1", "late2", None], rng
        ),
        "customer_master": _add_line_numbers(customers, rng),
        **_star(rng),
    }
