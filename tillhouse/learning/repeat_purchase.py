"""Predict each customer's repeat purchase probability with a model trained on the previous period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.star import Star
from tillhouse.storage.scratch import checkpoint

QUARTER_START = date(2017, 10, 1)
QUARTER_DAYS = 92

_RIDGE_PENALTY = 0.001


def build_customer_histories(
    star: Star, cutoffs: Sequence[date], days: int
) -> DataFrame:
    """Aggregate each existing customer's order history per ``cutoff`` and label whether they bought within ``days``.

    Facts are aggregated to order level in a single pass for all cutoffs.
    """

    def aggregate_as_of(cutoff: date) -> Column:
        age_days = F.datediff(F.lit(cutoff), "full_date")
        return F.struct(
            F.lit(cutoff).alias("cutoff"),
            F.min(F.when(age_days > 0, age_days)).alias("age"),
            F.bool_or(age_days.between(1 - days, 0)).alias("in_period"),
        )

    facts_df = star.joined("customer_id", "order_id", "full_date")
    orders_df = facts_df.groupBy("customer_id", "order_id").agg(
        F.array(*map(aggregate_as_of, cutoffs)).alias("views")
    )
    return (
        orders_df.select("customer_id", F.inline("views"))
        .groupBy("cutoff", "customer_id")
        .agg(
            F.expr("count(age) AS earlier_orders"),
            F.expr(f"count_if(age <= {days:d}) AS last_period_orders"),
            F.expr("count_if(age <= 365) AS last_year_orders"),
            F.expr("min(age) AS quiet_days"),
            F.expr("max(age) AS known_days"),
            F.expr("bool_or(in_period) AS bought_again"),
        )
        .filter("earlier_orders > 0")
    )


def _features(days: int) -> Column:
    """Build a log-scaled feature vector of order history and recency relative to the typical order interval."""
    order_interval = f"(known_days - quiet_days + {days:d}) / earlier_orders"
    feature_cols = (
        "earlier_orders",
        "last_period_orders",
        "last_year_orders",
        "quiet_days",
        "known_days",
    )
    return array_to_vector(
        F.array(
            *map(F.log1p, feature_cols),
            F.expr(f"log1p(quiet_days / ({order_interval}))"),
        )
    )


def _with_probability(customers: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``probability`` using logistic regression, or the smoothed base rate if either class has no training rows."""
    num_rows, num_positives = train_df.selectExpr(
        "count(*)", "count_if(bought_again)"
    ).first()
    if num_positives in (0, num_rows):
        return customers.withColumn(
            "probability", F.lit((num_positives + 1) / (num_rows + 2))
        )
    regression = GeneralizedLinearRegression(
        family="binomial",
        regParam=_RIDGE_PENALTY,
        labelCol="outcome",
        predictionCol="probability",
    )
    return regression.fit(
        train_df.selectExpr("features", "double(bought_again) AS outcome")
    ).transform(customers)


def learn_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    start: date = QUARTER_START,
    days: int = QUARTER_DAYS,
) -> DataFrame:
    """Predict which customers with orders before ``start`` will buy again in the next ``days`` days.

    The model is trained on the previous period, so no data on or after ``start`` leaks into
    ``probability``. ``bought_again`` is the actual outcome, based on the facts loaded so far.
    """
    train_cutoff = start - timedelta(days)
    histories_df = checkpoint(
        build_customer_histories(
            Star.open(spark, data_dir), [train_cutoff, start], days
        )
    )
    histories_df = histories_df.withColumn("features", _features(days))
    train_df, scoring_df = (
        histories_df.filter(F.col("cutoff") == cutoff)
        for cutoff in (train_cutoff, start)
    )
    return _with_probability(scoring_df, train_df).select(
        "customer_id", "earlier_orders", "bought_again", "probability"
    )
