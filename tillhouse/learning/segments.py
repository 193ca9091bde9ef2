"""Customer segmentation by purchasing behaviour using k-means."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.customers import compute_customer_activity
from tillhouse.plans.star import Star
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import checkpoint

NUM_SEGMENTS = 6
NUM_RESTARTS = 4

CELLS_PER_STDDEV = 10
"""Grid resolution. Customers in a cell are fitted as one weighted point, losing under 0.1% of the variance."""

_FEATURE_EXPRS = (
    "double(recency_days)",
    "log1p(order_count)",
    "log1p(greatest(total_revenue, 0))",
)


def with_scaled_features(activity_df: DataFrame) -> DataFrame | None:
    """Add ``point``, the RFM features scaled to zero mean and unit variance. Return ``None`` if no feature varies."""
    feature_stats = activity_df.selectExpr(
        *(
            f"struct(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}) AS varies)"
            for expr in _FEATURE_EXPRS
        )
    ).first()
    if not any(stats.varies for stats in feature_stats):
        return None
    scaled_features = (
        (F.expr(expr) - mean) / stddev if varies else F.lit(0.0)
        for expr, (mean, stddev, varies) in zip(
            _FEATURE_EXPRS, feature_stats, strict=True
        )
    )
    return activity_df.withColumn("point", F.array(*scaled_features))


def fit_segments(scaled_df: DataFrame, segments: int) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the lowest training cost.

    Customers are pre-aggregated into grid cells in one pass. Iterations and restarts read only the cells, so
    their cost scales with the number of occupied cells rather than the number of customers.
    """
    feature_cols = [F.col("point")[index] for index in range(len(_FEATURE_EXPRS))]
    cells_df = checkpoint(
        scaled_df.groupBy(
            *(F.floor(feature * CELLS_PER_STDDEV) for feature in feature_cols)
        )
        .agg(
            array_to_vector(F.array(*map(F.avg, feature_cols))).alias("features"),
            F.count("*").alias("customers"),
        )
        .select("features", "customers")
    )
    estimators = (
        KMeans(k=segments, seed=seed, tol=0.01, maxIter=40, weightCol="customers")
        for seed in range(NUM_RESTARTS)
    )
    models = run_concurrently(
        scaled_df.sparkSession,
        *(partial(estimator.fit, cells_df) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def learn_customer_segments(
    spark: SparkSession, data_dir: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster customers by recency, order count and revenue for targeted campaigns.

    Segments are numbered from 0 in ascending order of revenue, so labels stay roughly stable across runs.
    """
    activity_df = compute_customer_activity(Star.open(spark, data_dir))
    scaled_df = with_scaled_features(activity_df)
    if scaled_df is None:
        return activity_df.withColumn("segment", F.lit(0))
    model = fit_segments(scaled_df, segments)
    centroids = [tuple(reversed(centroid)) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions_df = model.transform(
        scaled_df.withColumn("features", array_to_vector(F.col("point")))
    )
    return predictions_df.select(
        *activity_df.columns, segment_ids[F.col("prediction")].alias("segment")
    )
