from __future__ import annotations

import json
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    query_rows,
    assert_matches_sql,
    make_dim_date_row,
    make_fact_row,
    sort_rows,
    product_member,
    write_tables,
)
from tillhouse.plans import adhoc, adhoc_sql, library, reports
from tillhouse.plans import reports_sql as sql
from tillhouse.plans.star import Star
from tillhouse.sources.relational import read_relational_star

REPORTS = [
    (
        reports.top_products_by_day_type,
        sql.TOP_PRODUCTS_BY_DAY_TYPE,
        "month_name day_type total_revenue",
    ),
    (
        reports.top_products_by_day_type_unsorted,
        sql.TOP_PRODUCTS_BY_DAY_TYPE_UNSORTED,
        "",
    ),
    (
        reports.revenue_by_demographics,
        sql.REVENUE_BY_DEMOGRAPHICS,
        "city_category gender age_band",
    ),
    (
        reports.category_revenue_by_occupation,
        sql.CATEGORY_REVENUE_BY_OCCUPATION,
        "product_category total_revenue",
    ),
    (
        reports.quarterly_revenue_by_gender_age,
        sql.QUARTERLY_REVENUE_BY_GENDER_AGE,
        "quarter_no gender age_band",
    ),
    (
        reports.top_occupations_per_category,
        sql.TOP_OCCUPATIONS_PER_CATEGORY,
        "product_category total_revenue",
    ),
    (
        reports.top_cities_per_category,
        sql.TOP_CITIES_PER_CATEGORY,
        "product_category total_revenue",
    ),
    (
        reports.city_marital_monthly,
        sql.CITY_MARITAL_MONTHLY,
        "city_category year_no month_name",
    ),
    (
        reports.city_marital_last_six_months,
        sql.CITY_MARITAL_LAST_SIX_MONTHS,
        "city_category year_no month_name",
    ),
    (
        reports.average_purchase_by_stay,
        sql.AVERAGE_PURCHASE_BY_STAY,
        "stay_years gender",
    ),
    (reports.category_monthly_growth, sql.CATEGORY_MONTHLY_GROWTH, ""),
    (reports.weekend_revenue_by_age, sql.WEEKEND_REVENUE_BY_AGE, "age_band day_type"),
    (
        reports.store_quarterly_growth,
        sql.STORE_QUARTERLY_GROWTH,
        "store_name quarter_no",
    ),
    (
        reports.store_supplier_product_revenue,
        sql.STORE_SUPPLIER_PRODUCT_REVENUE,
        "store_name supplier_name total_revenue",
    ),
    (
        reports.category_revenue_by_season,
        sql.CATEGORY_REVENUE_BY_SEASON,
        "product_category season",
    ),
    (
        reports.store_supplier_volatility,
        sql.STORE_SUPPLIER_VOLATILITY,
        "store_name supplier_name year_no month_no",
    ),
    (reports.yearly_revenue_rollup, sql.YEARLY_REVENUE_ROLLUP, ""),
    (reports.product_half_year_sales, sql.PRODUCT_HALF_YEAR_SALES, "total_revenue"),
    (reports.product_revenue_spikes, sql.PRODUCT_REVENUE_SPIKES, "daily_revenue"),
    (
        reports.store_quarterly_sales_view,
        sql.STORE_QUARTERLY_SALES,
        "store_name year_no quarter_no",
    ),
    (
        reports.top_products_overall,
        sql.TOP_PRODUCTS_OVERALL,
        "total_revenue product_id",
    ),
    (reports.monthly_revenue, sql.MONTHLY_REVENUE, "year_no month_no"),
    (reports.kpi_snapshot, sql.HEADLINE_FIGURES, ""),
    (reports.recent_sales_snapshot, sql.RECENT_SALES, "sales_id"),
    (reports.feed_to_top_products, sql.FEED_TO_TOP_PRODUCTS, ""),
]
parametrize_reports = pytest.mark.parametrize(
    "report, statement, order", REPORTS, ids=[entry[0].__name__ for entry in REPORTS]
)


@parametrize_reports
def test_report_matches_reference_sql(spark, any_data, report, statement, order):
    assert_matches_sql(report(spark, any_data), any_data, statement, order)


@parametrize_reports
def test_report_matches_reference_sql_without_broadcasts(
    spark, awkward, no_broadcasts, report, statement, order
):
    assert_matches_sql(report(spark, awkward), awkward, statement, order)


def test_tie_at_rank_five_keeps_both_products(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        fact_sales=[
            make_fact_row(key, product=key, revenue=revenue)
            for key, revenue in enumerate("9876554", 1)
        ],
        dim_product=[product_member(key) for key in range(1, 8)],
        dim_date=[make_dim_date_row(1, date(2017, 3, 4))],
    )
    assert sorted(
        row.product_id
        for row in reports.top_products_by_day_type(spark, data_dir).collect()
    ) == [f"p{key}" for key in range(1, 7)]
    assert (
        reports.top_products_overall(spark, data_dir).collect()[-1].product_id == "p5"
    )


def test_growth_skips_empty_months_and_never_divides_by_zero(spark, tmp_path):
    revenue_by_month = {1: "100", 3: "150", 4: "0", 5: "80"}
    data_dir = write_tables(
        tmp_path,
        fact_sales=[
            make_fact_row(month, day=month, revenue=revenue)
            for month, revenue in revenue_by_month.items()
        ],
        dim_product=[product_member(1)],
        dim_date=[
            make_dim_date_row(month, date(2016, month, 1)) for month in range(1, 6)
        ],
    )
    growth_df = reports.category_monthly_growth(spark, data_dir, year=2016)
    assert sort_rows(growth_df.select("month_no", "growth_percent")) == [
        (3, 50.0),
        (4, -100.0),
    ]


def test_daily_revenue_at_exactly_twice_average_is_not_a_spike(spark, tmp_path):
    daily_sales = [
        (1, "0.40"),
        (1, "0.10"),
        (1, "0.10"),
        (2, "0.41"),
        (2, "0.10"),
        (2, "0.10"),
        (3, "99.00"),
    ]
    data_dir = write_tables(
        tmp_path,
        fact_sales=[
            make_fact_row(day, product=key, day=day, revenue=revenue)
            for day, (key, revenue) in enumerate(daily_sales)
        ],
        dim_product=[product_member(key) for key in (1, 2, 3)],
    )
    spikes_df = reports.product_revenue_spikes(spark, data_dir).drop(
        "average_daily_revenue"
    )
    assert sort_rows(spikes_df) == [("p2", 3, None, Decimal("0.41"))]


def test_all_rollup_levels_sum_to_same_total(spark, awkward):
    levels = (
        reports.yearly_revenue_rollup(spark, awkward)
        .groupBy("rollup_level")
        .sum("total_revenue")
        .collect()
    )
    assert len(levels) == 5 and len({total for _, total in levels}) == 1


@pytest.mark.parametrize(
    "day, months, expected",
    [
        (date(2017, 12, 31), 6, date(2017, 6, 30)),
        (date(2020, 8, 31), 6, date(2020, 2, 29)),
        (date(2018, 1, 15), 13, date(2016, 12, 15)),
    ],
)
def test_subtract_months_uses_calendar_months(day, months, expected):
    assert reports.subtract_months(day, months) == expected


def test_report_library_returns_all_twenty_reports_in_full(spark, awkward):
    row_counts = Counter(
        row.report_name for row in library.run_report_library(spark, awkward).collect()
    )
    assert len(row_counts) == 20
    for report, statement, _ in REPORTS:
        if report.__name__ in library.REPORTS:
            assert row_counts[report.__name__] == len(query_rows(awkward, statement))


def reads_fact_table(df) -> bool:
    return any("fact_sales" in file for file in df.inputFiles())


@pytest.mark.parametrize("grain", library.SHARED_AGGREGATES, ids="-".join)
def test_shared_aggregates_produce_same_reports_without_reading_facts(
    spark, awkward, grain
):
    star = Star.open(spark, awkward).summarized([grain])
    for report, statement, order in REPORTS:
        if report in library.SHARED_AGGREGATES[grain]:
            result_df = report(spark, star)
            assert not reads_fact_table(result_df)
            assert_matches_sql(result_df, awkward, statement, order)


def test_shared_aggregate_is_bypassed_when_totals_would_be_incorrect(spark, tmp_path):
    fact_rows = [make_fact_row(1), make_fact_row(2, product=9, revenue="4.00")]
    data_dir = write_tables(
        tmp_path, fact_sales=fact_rows, dim_product=[product_member(1)]
    )
    star = Star.open(spark, data_dir).summarized([("product_category", "date_key")])
    assert sort_rows(star.revenue("product_category")) == [("Toys", 1)]
    assert sort_rows(star.revenue("date_key")) == [(1, 5)]
    assert reads_fact_table(star.revenue("product_id"))
    assert (
        star.with_facts(star.facts.filter("sales_id = 2"))
        .revenue("product_category")
        .isEmpty()
    )


def test_report_library_rerun_overwrites_output_and_applies_parameters(
    spark, awkward, tmp_path
):
    report_names = [
        "quarterly_revenue_by_gender_age",
        "top_products_by_day_type_unsorted",
    ]
    library.run_report_library(spark, awkward, report_names, str(tmp_path))
    rows = library.run_report_library(
        spark, awkward, report_names, str(tmp_path), year=2016
    ).collect()
    assert {json.loads(row.report_row)["year_no"] for row in rows} == {2016}


def test_report_library_raises_on_unknown_or_failing_report(spark, awkward, tmp_path):
    with pytest.raises(ValueError, match="unknown reports: best_guess"):
        library.run_report_library(spark, awkward, ["best_guess"])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        library.run_report_library(spark, str(tmp_path), ["revenue_by_demographics"])


def test_adhoc_sql_supports_relational_schema_names(spark, awkward):
    statement = """
        SELECT Year AS year_no, Month AS month_no, sum(Revenue) AS total_revenue
        FROM FactSales JOIN DimDate USING (DateKey) GROUP BY ALL
    """
    assert_matches_sql(
        adhoc.run_sql(spark, awkward, statement), awkward, sql.MONTHLY_REVENUE
    )
    assert_matches_sql(
        spark.sql("SELECT * FROM STORE_QUARTERLY_SALES"),
        awkward,
        sql.STORE_QUARTERLY_SALES,
    )
    for table, df in read_relational_star(spark.table).items():
        assert_matches_sql(df, awkward, f"SELECT * FROM {table}")


def test_store_quarter_profile_matches_reference_sql(spark, any_data):
    assert_matches_sql(
        adhoc.store_quarter_profile(spark, any_data),
        any_data,
        adhoc_sql.STORE_QUARTER_PROFILE,
    )


@pytest.mark.parametrize(
    "statement",
    ["SELECT best_guess FROM fact_sales", "DROP VIEW fact_sales", "SET mode = lax"],
)
def test_adhoc_sql_rejects_invalid_or_non_query_statements(spark, awkward, statement):
    with pytest.raises(AnalysisException):
        adhoc.run_sql(spark, awkward, statement)
