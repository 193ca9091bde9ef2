"""Tests for data cleansing and parsing. The malformed values are synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import assert_matches_sql, make_dim_date_row, settings
from tillhouse.functions import dates, money, parsing
from tillhouse.plans import cleansing
from tillhouse.plans import cleansing_sql as sql

JOBS = {
    cleansing.clean_product_master: sql.CLEAN_PRODUCT_MASTER,
    cleansing.clean_customer_master: sql.CLEAN_CUSTOMER_MASTER,
    cleansing.parse_feed_lines: sql.PARSE_FEED_LINES,
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Yield a function asserting that an expression on the ``text`` column maps each input to its expected value."""

    def assert_evaluates_to(expression, expected):
        input_df = spark.createDataFrame([(text,) for text in expected], "text string")
        assert dict(input_df.select("text", expression).collect()) == expected

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_evaluates_to


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, any_data, job):
    assert_matches_sql(job(spark, any_data), any_data, JOBS[job])


def test_parses_quantities(check):
    valid_cases = {"7": 7, " +2 ": 2, "02": 2, "-3": -3, "999999999": 999_999_999}
    invalid_cases = dict.fromkeys(
        [None, "", "2.0", "x", "1,000", "1234567890", "\t1", "1\n", "٣", "--1"]
    )
    check(parsing.quantity("text"), valid_cases | invalid_cases)


def test_parses_prices(check):
    valid_cases = {
        "$3.50": "3.5",
        " 1$2 ": "12",
        "-2.50505": "-2.5051",
        ".5": "0.5",
        "7.": "7",
        "0" * 50 + "1": "1",
    }
    invalid_cases = dict.fromkeys(
        [None, "1,234", "€4.20", "ask staff", "1e3", ".", "NaN", "5\n"], "0"
    )
    expected = {
        text: Decimal(price) for text, price in (valid_cases | invalid_cases).items()
    }
    check(parsing.price("text", "decimal(18,4)"), expected | {"1" * 15: None})


def test_parses_numeric_ids(check):
    expected = {
        "22": 22,
        "22.7": 22,
        " 022 ": 22,
        "-3.9": -3,
        ".9": 0,
        "tbd": 0,
        "1e2": 0,
        None: 0,
        "9" * 19: 0,
    }
    check(
        parsing.parse_numeric_id("text"),
        expected | {"9007199254740993.9": 9007199254740993},
    )


def test_parses_marital_status(check):
    check(
        parsing.parse_status_code("text"),
        {"1": 1, "01": 1, "2": 2, "1.0": 0, " 1": 0, "-1": 0, "yes": 0, None: 0},
    )


def test_fill_unknown_replaces_only_exact_null_markers(check):
    null_cases = dict.fromkeys(
        [None, "", "NA", "N/A", "NaN", "NULL", "null"], "Unknown"
    )
    check(
        parsing.fill_unknown("text"),
        null_cases | {text: text for text in ("na", " NA", "None", " ")},
    )


def test_parses_dates(check):
    valid_cases = dict.fromkeys(
        ["2018-03-04", " 2018-03-04 23:59:59 ", "3/4/2018", "04-MAR-2018"],
        date(2018, 3, 4),
    )
    invalid_dates = [
        "2018-02-30",
        "2/30/2018",
        "2018-03-04 24:00:00",
        "0000-01-01",
        "4-Mrz-2018",
    ]
    malformed_dates = [
        None,
        "",
        "2018-3-4",
        "4-March-2018",
        "3/4/18",
        "2018-03-04T10:20:30",
        "2018-03-04 x",
    ]
    check(
        dates.parse_date("text"),
        valid_cases
        | {"13/2/2018": date(2018, 2, 13)}
        | dict.fromkeys(invalid_dates + malformed_dates),
    )
    check(
        dates.matching_format_index("text"),
        {"2017-01-01": 1, "3/4/2018": 3, "13/2/2018": 4, "soon": 0, None: 0},
    )


def test_parses_custom_date_formats(check):
    expected = dict.fromkeys(
        ["04.03.2018", "March 4, 2018", "20180304", "2018-03-04T10:20"],
        date(2018, 3, 4),
    )
    expected["2018-03-04t10:20"] = None
    check(
        dates.parse_date(
            "text", ["dd.MM.yyyy", "MMMM d, yyyy", "yyyyMMdd", "yyyy-MM-dd'T'HH:mm"]
        ),
        expected,
    )


@pytest.mark.parametrize("zone", ["America/Sao_Paulo", "Pacific/Kiritimati"])
def test_date_parsing_is_independent_of_session_time_zone(spark, check, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        check(
            dates.parse_date("text"),
            dict.fromkeys(["2018-11-04", "2018-11-04 23:59:59"], date(2018, 11, 4)),
        )


def test_calendar_attributes_match_python_over_28_year_cycle(spark):
    days = [date(2000, 1, 1) + timedelta(offset) for offset in range(28 * 366)]
    dates_df = spark.createDataFrame([(day,) for day in days], "full_date date")
    actual = dates_df.withColumns(dates.calendar_attributes("full_date")).collect()
    assert [tuple(row) for row in actual] == [
        make_dim_date_row(0, day)[1:] for day in days
    ]


def test_revenue_uses_full_precision_price_and_rounds_half_away_from_zero(spark):
    cases = [
        (1, "2.675", "2.68"),
        (-1, "2.675", "-2.68"),
        (1000, "0.00495", "4.95"),
        (1, "0.00495", "0.00"),
    ]
    cases += [
        (1, "12345678901", "12345678901"),
        (-3, "-10000000000.995", "30000000002.99"),
        (0, "9" * 40, "0"),
    ]
    cases += [
        (1, "9" * 20 + ".004999999999999999", "9" * 20),
        (999_999_999, "99999999999.5", "99999999899500000000.5"),
    ]
    order_lines_df = spark.createDataFrame(
        cases, "quantity int, price string, product_id string"
    )
    priced_df = order_lines_df.withColumn(
        "exact", parsing.price("price", money.EXACT_PRICE_TYPE)
    )
    actual = priced_df.select(
        money.revenue("quantity", "exact", "decimal(22,2)")
    ).collect()
    assert [revenue for (revenue,) in actual] == [
        Decimal(expected) for *_, expected in cases
    ]
