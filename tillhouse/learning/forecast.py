"""Forecast daily demand per product category for replenishment.

A forecast is the chain-wide expected units for the day (from a regression on trend, weekday and month)
multiplied by the category's share for that calendar month. Shares are medians, because a few trade
orders would dominate a mean. Everything after the first aggregation has one row per category and day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.star import Star
from tillhouse.storage.scratch import checkpoint

FORECAST_START = date(2017, 12, 4)
FORECAST_DAYS = 28
BASELINE_DAYS = 28

HALF_LIFE_YEARS = 2
"""Half-life of the sample weights, so that old patterns count less and one misdated sale can't skew the trend."""

TREND_SCALE = 0.1
"""Scales down the trend feature so the ridge penalty keeps the trend near zero until a month is seen in two years."""

YEAR_ROUND_WEIGHT = 5
"""Weight, in days of observations, of a category's year-round share when smoothing its monthly share."""

_RIDGE_PENALTY = 0.0001
_ALL_MONTHS = 0


class ChainDemandModel:
    """Chain-wide trend and seasonality model, fitted to total ``units`` per ``full_date`` before ``start``."""

    def __init__(self, days: DataFrame, start: date):
        self._start = start
        monthly_day_counts = (
            F.expr(f"count_if(month(full_date) = {month})") for month in range(1, 13)
        )
        self._open_on, self._trading_days, last_sale_date = days.agg(
            F.collect_set(F.date_format("full_date", "MM-dd")),
            F.array(F.count("*"), *monthly_day_counts),
            F.expr("max(IF(units > 0, full_date, NULL))"),
        ).first()
        self._model = None
        if last_sale_date is not None:
            weight = F.pow(
                0.5,
                F.datediff(F.lit(last_sale_date), "full_date")
                / (365 * HALF_LIFE_YEARS),
            )
            training_df = days.filter("units > 0").select(
                self._features(), F.log("units"), weight
            )
            ridge = LinearRegression(
                solver="normal",
                regParam=_RIDGE_PENALTY,
                standardization=False,
                weightCol="weight",
            )
            self._model = ridge.fit(training_df.toDF("features", "label", "weight"))

    def _features(self) -> Column:
        trend = f"datediff(full_date, DATE '{self._start}') / 365 * {TREND_SCALE}D"
        weekdays = (
            f"double(dayofweek(full_date) = {weekday})" for weekday in range(1, 8)
        )
        months = (f"double(month(full_date) = {month})" for month in range(1, 13))
        return array_to_vector(
            F.expr(f"array({', '.join([trend, *weekdays, *months])})")
        )

    def with_expected_units(self, df: DataFrame) -> DataFrame:
        """Add chain-wide ``expected_units`` for each row's ``full_date``, assuming it is a trading day."""
        if self._model is None:
            return df.withColumn("expected_units", F.lit(1.0))
        predictions_df = self._model.transform(
            df.withColumn("features", self._features())
        )
        return predictions_df.select(
            *df.columns, F.exp("prediction").alias("expected_units")
        )

    def trading_days(self, month: Column) -> Column:
        """Return the number of historical trading days in a calendar month; month 0 means all months."""
        return F.lit(self._trading_days)[month]

    def is_holiday(self, day: date) -> bool:
        """Return whether this day of the year never had sales, despite sales within three days on both sides."""

        def was_open(*offsets: int) -> bool:
            return any(
                f"{day + timedelta(offset):%m-%d}" in self._open_on
                for offset in offsets
            )

        is_leap_day = (day.month, day.day) == (2, 29)
        return (
            not was_open(0)
            and was_open(-3, -2, -1)
            and was_open(1, 2, 3)
            and not is_leap_day
        )


def _build_category_profiles(
    daily_df: DataFrame, chain_model: ChainDemandModel, start: date
) -> DataFrame:
    """Compute each category's ``baseline_quantity`` and median ``shares`` by month; days without facts count as 0."""
    in_baseline_window = (F.col("month_no") == _ALL_MONTHS) & (
        F.col("full_date") >= start - timedelta(BASELINE_DAYS)
    )
    recent_units = F.when(in_baseline_window, F.col("units"))
    zero_padding = F.array_repeat(
        F.lit(0.0), chain_model.trading_days(F.col("month_no")) - F.size("shares")
    )
    median_expr = (
        "(shares[int((size(shares) - 1) DIV 2)] + shares[int(size(shares) DIV 2)]) / 2"
    )
    return (
        chain_model.with_expected_units(daily_df)
        .withColumn(
            "month_no", F.expr(f"explode(array({_ALL_MONTHS}, month(full_date)))")
        )
        .groupBy("product_category", "month_no")
        .agg(
            F.expr("collect_list(units / expected_units) AS shares"),
            F.sum(recent_units).alias("recent"),
        )
        .withColumn("shares", F.sort_array(F.concat("shares", zero_padding)))
        .groupBy("product_category")
        .agg(
            F.expr(
                f"map_from_entries(collect_list(struct(month_no, {median_expr}))) AS shares"
            ),
            F.expr(f"coalesce(sum(recent), 0) / {BASELINE_DAYS} AS baseline_quantity"),
        )
    )


def learn_category_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = FORECAST_START,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast each category's daily units for ``days`` days from ``start``, using only facts before that date.

    ``baseline_quantity``, the category's daily mean over the previous four weeks, is the benchmark for the forecast.
    """
    totals_df = (
        Star.open(spark, data_dir).before(start).totals("product_category", "full_date")
    )
    daily_df = checkpoint(
        totals_df.selectExpr("product_category", "full_date", "total_quantity AS units")
    )
    chain_model = ChainDemandModel(
        checkpoint(daily_df.groupBy("full_date").agg(F.expr("sum(units) AS units"))),
        start,
    )

    horizon = F.explode(F.sequence(F.lit(start), F.lit(start + timedelta(days - 1))))
    future_df = chain_model.with_expected_units(
        _build_category_profiles(daily_df, chain_model, start).withColumn(
            "full_date", horizon
        )
    )
    month = F.month("full_date")
    shares = F.col("shares")
    observed_days = chain_model.trading_days(month)
    weighted_sum = (
        F.coalesce(shares[month], F.lit(0.0)) * observed_days
        + shares[_ALL_MONTHS] * YEAR_ROUND_WEIGHT
    )
    units = F.greatest(
        F.col("expected_units") * weighted_sum / (observed_days + YEAR_ROUND_WEIGHT),
        F.lit(0.0),
    )
    holidays = [
        day
        for offset in range(days)
        if chain_model.is_holiday(day := start + timedelta(offset))
    ]
    return future_df.select(
        "product_category",
        F.col("full_date").alias("forecast_date"),
        "baseline_quantity",
        F.when(F.col("full_date").isin(holidays), 0.0)
        .otherwise(units)
        .alias("forecast_quantity"),
    )
