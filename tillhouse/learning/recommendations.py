"""Top-N product recommendations per customer.

Products are scored by the customer's category preference times the product's popularity within that
category. Preferences are the customer's purchase counts per category, smoothed towards a chain-wide
prior whose weight is selected by leave-one-out likelihood.

Candidate generation avoids a cross join of customers and the catalogue. Products are ranked by popularity
both per category and globally; the ``shelf`` column identifies the ranking. A customer's top recommendations
are guaranteed to be among the highest-ranked unpurchased products in the rankings that contain their purchases.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, ensure_size_estimate
from tillhouse.operators.ranking import leading_rows, add_row_numbers
from tillhouse.plans.star import Star
from tillhouse.schemas import PRODUCT
from tillhouse.storage.scratch import materialize

RECOMMENDATION_CUTOFF = date(2017, 10, 1)
NUM_RECOMMENDATIONS = 10

PRIOR_WEIGHTS = (1, 2, 4, 8, 16, 32, 64)
"""Candidate weights for the chain-wide prior, expressed as purchase pseudo-counts."""

RANK_BUCKET_SIZE = 1024
"""Number of products per rank bucket. Bounds the number of purchases collected into a single row."""


def rank_products_by_popularity(
    purchases_df: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Rank each sold product within its category and globally, returning two rows per product.

    ``shelf`` is the ranking ID (0 for global) and ``place`` is the 0-based rank. ``popularity`` is the product's
    share of purchases within the ranking, and ``shelf_share`` is the ranking's share of all purchases.
    """
    categories_df = catalogue.groupBy("product_id").agg(
        F.expr("min(product_category) AS category")
    )
    products_df = (
        purchases_df.groupBy("product_id")
        .agg(F.expr("count(*) AS buyers"))
        .join(categories_df, "product_id")
    )
    group_keys = "array(struct(false AS special, string(NULL) AS category), struct(true AS special, category))"
    exploded_df = products_df.selectExpr(
        "product_id", "buyers", f"explode({group_keys}) AS name"
    )
    ranked_df = add_row_numbers(
        exploded_df, ["name", F.desc("buyers"), "product_id"], "position", after=-1
    )
    groups_df = materialize(
        ranked_df.groupBy("name").agg(
            F.expr("min(position) AS shelf"), F.expr("sum(buyers) AS sold")
        )
    )
    total_purchases = groups_df.selectExpr("coalesce(max(sold), 1)").first()[0]
    return lookup_join(ranked_df, groups_df, "name").selectExpr(
        "product_id",
        "shelf",
        "position - shelf AS place",
        "buyers / sold AS popularity",
        f"sold / {total_purchases}L AS shelf_share",
    )


def fit_prior_weight(preferences_df: DataFrame) -> int:
    """Select the prior weight that maximises the leave-one-out likelihood of each customer's purchase categories."""
    log_likelihoods = preferences_df.selectExpr(
        *(
            f"coalesce(sum(IF(shelf = 0, -bought, bought) * ln(bought - 1 + {weight} * shelf_share)), 0)"
            for weight in PRIOR_WEIGHTS
        )
    ).first()
    # Allow for floating-point error in the sums so the selection is deterministic across runs.
    threshold = max(log_likelihoods) - 1e-6 * (1 + abs(max(log_likelihoods)))
    return next(
        weight
        for weight, score in zip(PRIOR_WEIGHTS, log_likelihoods, strict=True)
        if score >= threshold
    )


def generate_candidates(
    preferences_df: DataFrame,
    ranked_purchases_df: DataFrame,
    count: int,
    bucket_size: int,
) -> DataFrame:
    """Explode preferences into one row per rank (``place``) that may be among the top ``count`` unpurchased products.

    Only the first ``bought + count`` ranks need searching, which fit in the first bucket for nearly all customers.
    """
    search_df = preferences_df.withColumn(
        "section",
        F.expr(f"explode(sequence(0, (bought + {count - 1}) DIV {bucket_size}))"),
    )
    purchased_df = ranked_purchases_df.selectExpr(
        "customer_id", "shelf", f"place DIV {bucket_size} AS section", "place"
    )
    buckets_df = (
        search_df.unionByName(purchased_df, allowMissingColumns=True)
        .repartition("customer_id", "section")
        .groupBy("customer_id", "section", "shelf")
        .agg(
            F.collect_list("place").alias("taken"),
            *(F.max(name).alias(name) for name in ("bought", "shelf_share")),
        )
        .filter("bought IS NOT NULL")
    )
    bucket_start = f"section * {bucket_size}"
    top_ranks = f"sequence({bucket_start}, {bucket_start} + least(size(taken) + {count}, {bucket_size}) - 1)"
    return buckets_df.selectExpr(
        *preferences_df.columns,
        f"explode(slice(array_except({top_ranks}, taken), 1, {count})) AS place",
    )


def recommend(
    purchases_df: DataFrame,
    catalogue: DataFrame,
    count: int,
    bucket_size: int = RANK_BUCKET_SIZE,
) -> DataFrame:
    """Return the top ``count`` unpurchased products for each customer.

    Args:
        purchases_df: distinct (``customer_id``, ``product_id``) purchase pairs.
        catalogue: lookup from ``product_id`` to ``product_category``.
    """
    rankings_df = materialize(rank_products_by_popularity(purchases_df, catalogue))
    joined_df = lookup_join(purchases_df, rankings_df.drop("popularity"), "product_id")
    preferences_df = materialize(
        joined_df.groupBy("customer_id", "shelf", "shelf_share").agg(
            F.expr("count(*) AS bought")
        )
    )
    prior_weight = fit_prior_weight(preferences_df)

    rank_limit = preferences_df.selectExpr(
        f"coalesce(max(bought), 0) + {count:d}"
    ).first()[0]
    top_df = ensure_size_estimate(
        rankings_df.filter(f"place < {rank_limit}").drop("shelf_share")
    )
    candidates_df = generate_candidates(
        preferences_df,
        lookup_join(purchases_df, top_df, "product_id"),
        count,
        bucket_size,
    )
    approx_keys_df = preferences_df.selectExpr(
        "shelf", f"explode(sequence(0L, {2 * count})) AS place"
    )
    scored_df = lookup_join(
        candidates_df, top_df, ["shelf", "place"], keys_like=approx_keys_df
    ).selectExpr(
        "customer_id",
        "product_id",
        f"(IF(shelf = 0, 0, bought) + {prior_weight} * shelf_share) * popularity AS score",
    )
    # A product can come from both rankings. Deduplicate by max score, since the global ranking understates it.
    order_by = [F.desc("score"), "product_id"]
    top_candidates_df = leading_rows(scored_df, ["customer_id"], order_by, 2 * count)
    deduplicated_df = top_candidates_df.groupBy("customer_id", "product_id").agg(
        F.expr("max(score) AS score")
    )
    return leading_rows(deduplicated_df, ["customer_id"], order_by, count).selectExpr(
        "customer_id", "position AS rank_no", "product_id", "score"
    )


def learn_product_recommendations(
    spark: SparkSession,
    data_dir: str,
    start: date = RECOMMENDATION_CUTOFF,
    count: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend products each customer has not yet bought, based on purchases before ``start``.

    Scores are comparable within a customer, but not across customers.
    """
    star = Star.open(spark, data_dir).before(start)
    return recommend(
        materialize(star.joined("customer_id", "product_id").distinct()),
        star.members(PRODUCT),
        count,
    )
