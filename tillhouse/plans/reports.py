"""Revenue reports.

Each report takes the path to a warehouse or data directory. Duplicate facts and negative amounts are included,
strings are compared exactly, and nulls form their own group. Stores or suppliers with the same name are grouped together.
Reports that can use shared aggregates also accept a :class:`Star` instance.
"""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import dates, money
from tillhouse.operators.ranking import filter_top_ranked
from tillhouse.plans import cleansing
from tillhouse.plans.star import Star
from tillhouse.schemas import DATE, FACT_TABLE, STORE
from tillhouse.sources.tables import read_table
from tillhouse.warehouse.store import (
    STORE_QUARTERLY_SELECT,
    STORE_QUARTERLY_VIEW,
    Warehouse,
)

REPORT_YEAR = 2017
REPORT_DAY = date(2017, 12, 31)
TOP_N = 5
SPIKE_FACTOR = 2
RECENT_SALES_LIMIT = 100


def _get_top_by_revenue(
    totals_df: DataFrame, group_cols: Sequence[str], top: int
) -> DataFrame:
    return filter_top_ranked(totals_df, group_cols, "total_revenue", top).orderBy(
        *group_cols, F.desc("total_revenue")
    )


def _compute_growth(
    totals_df: DataFrame, partition_cols: Sequence[str], period_cols: Sequence[str]
) -> DataFrame:
    """Compute growth over each partition's previous period with sales, keeping rows whose previous revenue is positive."""
    previous_revenue = F.lag("total_revenue").over(
        Window.partitionBy(*partition_cols).orderBy(*period_cols)
    )
    return (
        totals_df.withColumn("previous_revenue", previous_revenue)
        .filter("previous_revenue > 0")
        .withColumn(
            "growth_percent", money.percent_change("total_revenue", "previous_revenue")
        )
    )


def subtract_months(day: date, months: int) -> date:
    """Subtract calendar months from a date, clamping to the last day of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(
        year,
        month_index + 1,
        min(day.day, calendar.monthrange(year, month_index + 1)[1]),
    )


def top_products_by_day_type(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, top: int = TOP_N
) -> DataFrame:
    """Return the top products by weekday and weekend revenue for each month of a year, including ties."""
    top_products_df = top_products_by_day_type_unsorted(spark, data_dir, year, top)
    return top_products_df.orderBy("month_name", "day_type", F.desc("total_revenue"))


def top_products_by_day_type_unsorted(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, top: int = TOP_N
) -> DataFrame:
    """Return the top products per month and day type, unsorted, for charts that apply their own ordering."""
    group_cols = ["year_no", "month_name", "day_type"]
    totals_df = (
        Star.open(spark, data_dir).in_year(year).revenue(*group_cols, "product_id")
    )
    return filter_top_ranked(totals_df, group_cols, "total_revenue", top)


def revenue_by_demographics(spark: SparkSession, data_dir: str | Star) -> DataFrame:
    """Aggregate revenue by customer gender, age band and city category."""
    totals_df = Star.open(spark, data_dir).revenue(
        "gender", "age_band", "city_category"
    )
    return totals_df.orderBy("city_category", "gender", "age_band")


def category_revenue_by_occupation(
    spark: SparkSession, data_dir: str | Star
) -> DataFrame:
    """Aggregate revenue by product category and customer occupation."""
    totals_df = Star.open(spark, data_dir).revenue("product_category", "occupation")
    return totals_df.orderBy("product_category", F.desc("total_revenue"))


def quarterly_revenue_by_gender_age(
    spark: SparkSession, data_dir: str | Star, year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate revenue by gender and age band for each quarter of a year."""
    totals_df = (
        Star.open(spark, data_dir)
        .in_year(year)
        .revenue("gender", "age_band", "year_no", "quarter_no")
    )
    return totals_df.orderBy("quarter_no", "gender", "age_band")


def top_occupations_per_category(
    spark: SparkSession, data_dir: str | Star, top: int = TOP_N
) -> DataFrame:
    """Return the top occupations by revenue for each product category, including ties."""
    return _get_top_by_revenue(
        Star.open(spark, data_dir).revenue("product_category", "occupation"),
        ["product_category"],
        top,
    )


def top_cities_per_category(
    spark: SparkSession, data_dir: str | Star, top: int = TOP_N
) -> DataFrame:
    """Return the top customer city categories by revenue for each product category, including ties."""
    return _get_top_by_revenue(
        Star.open(spark, data_dir).revenue("product_category", "city_category"),
        ["product_category"],
        top,
    )


def _aggregate_city_marital_monthly(star: Star) -> DataFrame:
    totals_df = star.revenue("city_category", "marital_label", "year_no", "month_name")
    return totals_df.orderBy("city_category", "year_no", "month_name")


def city_marital_monthly(spark: SparkSession, data_dir: str | Star) -> DataFrame:
    """Aggregate monthly revenue by city category and marital status; customers not marked married count as single."""
    return _aggregate_city_marital_monthly(Star.open(spark, data_dir))


def city_marital_last_six_months(
    spark: SparkSession, data_dir: str | Star, as_of: date = REPORT_DAY, months: int = 6
) -> DataFrame:
    """Aggregate monthly revenue by city category and marital status from ``months`` months before ``as_of`` onwards."""
    return _aggregate_city_marital_monthly(
        Star.open(spark, data_dir).since(subtract_months(as_of, months))
    )


def average_purchase_by_stay(spark: SparkSession, data_dir: str | Star) -> DataFrame:
    """Compute average revenue per order line by customer gender and years in their current city."""
    totals_df = Star.open(spark, data_dir).totals("stay_years", "gender")
    average_expr = "CAST(total_revenue AS double) / fact_count AS average_revenue"
    return totals_df.selectExpr("stay_years", "gender", average_expr).orderBy(
        "stay_years", "gender"
    )


def category_monthly_growth(
    spark: SparkSession, data_dir: str | Star, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute month-over-month revenue growth for each product category within a year."""
    totals_df = (
        Star.open(spark, data_dir)
        .in_year(year)
        .revenue("product_category", "year_no", "month_no")
    )
    growth_df = _compute_growth(
        totals_df, ["product_category"], ["year_no", "month_no"]
    )
    return growth_df.withColumnRenamed("total_revenue", "monthly_revenue")


def weekend_revenue_by_age(
    spark: SparkSession, data_dir: str | Star, year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate weekend and weekday revenue by age band within a year."""
    return (
        Star.open(spark, data_dir)
        .in_year(year)
        .revenue("age_band", "day_type")
        .orderBy("age_band", "day_type")
    )


def store_quarterly_growth(
    spark: SparkSession, data_dir: str | Star, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute quarter-over-quarter revenue growth for each store within a year."""
    totals_df = (
        Star.open(spark, data_dir).in_year(year).revenue("store_name", "quarter_no")
    )
    growth_df = _compute_growth(totals_df, ["store_name"], ["quarter_no"])
    return growth_df.withColumnRenamed("total_revenue", "quarterly_revenue").orderBy(
        "store_name", "quarter_no"
    )


def store_supplier_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by store, supplier and product, using the store and supplier at the time of sale."""
    totals_df = Star.open(spark, data_dir).revenue(
        "store_name", "supplier_name", "product_id"
    )
    return totals_df.orderBy("store_name", "supplier_name", F.desc("total_revenue"))


def category_revenue_by_season(spark: SparkSession, data_dir: str | Star) -> DataFrame:
    """Aggregate revenue by product category and season across all years."""
    return (
        Star.open(spark, data_dir)
        .revenue("product_category", "season")
        .orderBy("product_category", "season")
    )


def store_supplier_volatility(spark: SparkSession, data_dir: str | Star) -> DataFrame:
    """Compute the signed month-over-month percent change in revenue per store and supplier, across year boundaries."""
    partition_cols = ["store_name", "supplier_name"]
    period_cols = ["year_no", "month_no"]
    growth_df = _compute_growth(
        Star.open(spark, data_dir).revenue(*partition_cols, *period_cols),
        partition_cols,
        period_cols,
    )
    return growth_df.selectExpr(
        *partition_cols, *period_cols, "growth_percent AS volatility_percent"
    ).orderBy(*partition_cols, *period_cols)


def yearly_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly revenue by store, supplier and product, with subtotals at each level and a grand total.

    ``rollup_level`` is the number of rolled-up columns. Rolled-up store, supplier and product columns get an
    "All ..." label, while nulls in the source data are preserved.
    """
    subtotal_labels = {
        "store_name": "All Stores",
        "supplier_name": "All Suppliers",
        "product_id": "All Products",
    }
    detail_df = Star.open(spark, data_dir).revenue("year_no", *subtotal_labels)
    rollup_df = detail_df.rollup("year_no", *subtotal_labels).agg(
        F.expr("bit_count(grouping_id()) AS rollup_level"),
        money.total("total_revenue").alias("total_revenue"),
    )
    label_exprs = (
        f"IF(rollup_level >= {len(subtotal_labels) - index}, '{label}', {name}) AS {name}"
        for index, (name, label) in enumerate(subtotal_labels.items())
    )
    return rollup_df.selectExpr(
        "rollup_level", "year_no", *label_exprs, "total_revenue"
    )


def product_half_year_sales(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Aggregate H1, H2 and total revenue and quantity by product, for one year or across all years."""
    half_year_df = (
        Star.open(spark, data_dir).in_year(year).totals("product_id", "half_no")
    )
    agg_exprs = []
    for prefix, condition in (
        ("h1", "half_no = 1"),
        ("h2", "half_no = 2"),
        ("total", "true"),
    ):
        agg_exprs.append(
            money.total(f"IF({condition}, total_revenue, 0)").alias(f"{prefix}_revenue")
        )
        agg_exprs.append(
            F.expr(f"sum(IF({condition}, total_quantity, 0)) AS {prefix}_quantity")
        )
    return (
        half_year_df.groupBy("product_id")
        .agg(*agg_exprs)
        .orderBy(F.desc("total_revenue"))
    )


def product_revenue_spikes(
    spark: SparkSession, data_dir: str, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Find days when a product's revenue exceeded ``factor`` times its average over days with sales.

    Dates missing from the date dimension are included with a null ``full_date``.
    """
    star = Star.open(spark, data_dir)
    product_window = Window.partitionBy("product_id")
    spikes_df = (
        star.revenue("product_id", "date_key")
        .withColumns(
            {
                "all_revenue": F.sum("total_revenue").over(product_window),
                "days": F.count("*").over(product_window),
            }
        )
        .filter(money.exceeds_mean("total_revenue", factor, "all_revenue", "days"))
        # The final sort reads its input twice; this small shuffle avoids recomputing the window.
        .hint("rebalance")
    )
    return (
        spikes_df.join(
            star.members(DATE).select(DATE.key, "full_date"), DATE.key, "left"
        )
        .selectExpr(
            "product_id",
            "date_key",
            "full_date",
            "total_revenue AS daily_revenue",
            "CAST(all_revenue AS double) / days AS average_daily_revenue",
        )
        .orderBy(F.desc("daily_revenue"))
    )


def store_quarterly_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the session's view ``store_quarterly_sales`` and read revenue and quantity from it.

    The view of a warehouse follows whatever the session commits to it later.
    """
    if Warehouse.exists(spark, data_dir):
        table_names = Warehouse(spark, data_dir).session_names()
        spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {STORE_QUARTERLY_VIEW} AS {STORE_QUARTERLY_SELECT.format(**table_names)}"
        )
    else:
        tables = {
            name: read_table(spark, data_dir, name)
            for name in (FACT_TABLE, STORE.table, DATE.table)
        }
        spark.sql(STORE_QUARTERLY_SELECT, **tables).createOrReplaceTempView(
            STORE_QUARTERLY_VIEW
        )
    return spark.table(STORE_QUARTERLY_VIEW)


def top_products_overall(
    spark: SparkSession, data_dir: str, top: int = TOP_N
) -> DataFrame:
    """Return the top products by all-time revenue, breaking ties by ascending ``product_id``."""
    return (
        Star.open(spark, data_dir)
        .revenue("product_id")
        .orderBy(F.desc("total_revenue"), "product_id")
        .limit(top)
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by year and month."""
    return (
        Star.open(spark, data_dir)
        .revenue("year_no", "month_no")
        .orderBy("year_no", "month_no")
    )


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count, revenue and unique customers in a single scan of one fact table snapshot."""
    return Star.open(spark, data_dir).facts.agg(
        F.expr("count(*) AS transactions"),
        money.total("revenue").alias("total_revenue"),
        F.expr("count(DISTINCT customer_key) AS unique_customers"),
    )


def get_latest_sales(facts_df: DataFrame, count: int) -> DataFrame:
    return (
        facts_df.select("sales_id", "revenue").orderBy(F.desc("sales_id")).limit(count)
    )


def recent_sales_snapshot(
    spark: SparkSession, data_dir: str, count: int = RECENT_SALES_LIMIT
) -> DataFrame:
    """Return an on-demand snapshot of the most recently loaded facts, newest first."""
    return get_latest_sales(Star.open(spark, data_dir).facts, count)


def feed_to_top_products(
    spark: SparkSession,
    data_dir: str,
    top: int = TOP_N,
    date_formats: Sequence[str] = dates.DATE_FORMATS,
) -> DataFrame:
    """Compute the top products per month and day type directly from the raw feed, without a warehouse load."""
    date_attributes = dates.calendar_attributes("sale_date")
    group_cols = ["year_no", "month_no", "day_type"]
    feed_df = cleansing.read_feed(spark, data_dir)
    products_df = cleansing.read_products(spark, data_dir)
    totals_df = (
        cleansing.build_sales(feed_df, products_df, date_formats=date_formats)
        .withColumns(
            {
                name: date_attributes[name]
                for name in ("year_no", "month_no", "day_name")
            }
        )
        .withColumn("day_type", dates.day_type("day_name"))
        .groupBy(*group_cols, "product_id")
        .agg(money.total("revenue").alias("total_revenue"))
    )
    return filter_top_ranked(totals_df, group_cols, "total_revenue", top)
