"""Customer recency, frequency and monetary value (RFM) analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.operators.ranking import add_row_numbers
from tillhouse.plans.star import Star
from tillhouse.schemas import TOTAL_TYPE
from tillhouse.storage.scratch import checkpoint

RFM_SCORE_LEVELS = 5

# Maps each score to its measure. Recency is negated so that higher is always better.
_RFM_MEASURES = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "monetary_score": "total_revenue",
}


def compute_customer_activity(star: Star) -> DataFrame:
    """Compute ``recency_days``, ``order_count`` and ``total_revenue`` per customer.

    Recency is relative to the latest sale date across all customers.
    """
    customers = checkpoint(
        star.joined("customer_id", "order_id", "full_date", "revenue")
        .groupBy("customer_id")
        .agg(
            F.expr("max(full_date) AS last_day"),
            F.expr("count(DISTINCT order_id) AS order_count"),
            money.total("revenue").alias("total_revenue"),
        )
    )
    latest_epoch_day = customers.selectExpr(
        "coalesce(unix_date(max(last_day)), 0)"
    ).first()[0]
    recency_expr = f"{latest_epoch_day} - unix_date(last_day) AS recency_days"
    return customers.selectExpr(
        "customer_id", recency_expr, "order_count", "total_revenue"
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer quintile scores from 1 to 5 for recency, frequency and monetary value.

    Ties get the same score. A customer outranks at least ``k`` others if and only if their value exceeds
    the ``k``-th lowest, so one distributed sort finds four exact thresholds per measure, and only those
    twelve values are collected to the driver.
    """
    activity = compute_customer_activity(Star.open(spark, data_dir))
    customer_count = activity.count()
    measures_sql = ", ".join(
        f"CAST({measure} AS {TOTAL_TYPE})" for measure in _RFM_MEASURES.values()
    )
    unpivoted = activity.selectExpr(
        "customer_id", f"posexplode(array({measures_sql})) AS (measure, value)"
    )
    ranked = add_row_numbers(unpivoted, ["measure", "value", "customer_id"], "position")

    ranks = (
        [
            -(-level * customer_count // RFM_SCORE_LEVELS)
            for level in range(1, RFM_SCORE_LEVELS)
        ]
        if customer_count
        else []
    )
    threshold_positions = [
        [index * customer_count + rank for rank in ranks]
        for index in range(len(_RFM_MEASURES))
    ]
    is_threshold = F.col("position").isin(
        [position for positions in threshold_positions for position in positions]
    )
    thresholds = dict(ranked.filter(is_threshold).select("position", "value").collect())
    scores = {
        score: F.expr(
            " + ".join(
                [
                    "1",
                    *(
                        f"int({measure} > {thresholds[position]:f}BD)"
                        for position in positions
                    ),
                ]
            )
        )
        for (score, measure), positions in zip(
            _RFM_MEASURES.items(), threshold_positions, strict=True
        )
    }
    return activity.withColumns(scores)
