"""Market basket analysis of products that are bought together.

An order contains a product if it has any fact row for it, regardless of quantity. Duplicates count once,
and orders of all sizes are included. Fact rows with no match in the product dimension are excluded.
Within a pair or itemset, IDs are sorted by Unicode code point.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import pairs
from tillhouse.operators.graph import connected_components, page_rank
from tillhouse.operators.joins import lookup_join, ensure_size_estimate
from tillhouse.operators.pairs import MAX_SMALL_BASKET_SIZE, PAIR_COLUMNS, Baskets
from tillhouse.plans.star import Star
from tillhouse.schemas import PRODUCT
from tillhouse.session import size_partitions_for
from tillhouse.storage.scratch import checkpoint, materialize


class ProductIndex:
    """Maps each product with fact rows to a numeric ``item``, which is much cheaper to pair than its ID.

    A product's line count (``lines``) is an upper bound on the order count of any itemset containing it,
    so infrequent products are pruned before pairs are generated.
    """

    def __init__(self, star: Star):
        self._facts = star.facts.selectExpr("order_id AS basket", PRODUCT.key)
        product_ids = star.members(PRODUCT).select(PRODUCT.key, "product_id")
        line_counts = (
            self._facts.groupBy(PRODUCT.key).count().join(product_ids, PRODUCT.key)
        )
        items = line_counts.groupBy("product_id").agg(
            F.min(PRODUCT.key).alias("item"), F.expr("sum(count) AS lines")
        )
        self._members = materialize(product_ids.join(items, "product_id"))
        self.products = self._members.filter(f"{PRODUCT.key} = item").select(
            "item", "product_id", "lines"
        )

    def in_bounded_tasks(self) -> AbstractContextManager[None]:
        """Return a context manager that scales the partition count with the line count to bound task size."""
        return size_partitions_for(
            self.products.sparkSession,
            self.products.agg(F.sum("lines")).first()[0] or 0,
        )

    def lines(self, min_lines: int, every_order: bool = False) -> DataFrame:
        """Return ``(basket, item)`` rows for products with at least ``min_lines`` lines.

        If ``every_order`` is set, rows for the other products are retained with a null ``item``.
        """
        items = self._members.selectExpr(
            PRODUCT.key, f"IF(lines >= {min_lines:d}, item, NULL) AS item"
        )
        return lookup_join(
            self._facts, items if every_order else items.dropna(), PRODUCT.key
        ).select("basket", "item")

    def lines_of_best_sellers(self, min_lines: int) -> DataFrame:
        """Return the same rows as :meth:`lines`, using product IDs as items.

        Intended for high thresholds, where the product lookup may be small enough to broadcast.
        """
        best_sellers = self._members.filter(f"lines >= {min_lines:d}").selectExpr(
            PRODUCT.key, "product_id AS item"
        )
        return lookup_join(
            self._facts, ensure_size_estimate(best_sellers), PRODUCT.key
        ).select("basket", "item")

    def with_ids(self, df: DataFrame) -> DataFrame:
        """Add the ``product_id`` of each row's ``item``."""
        return lookup_join(df, self.products.drop("lines"), "item")


def _get_frequent_pairs_with_products(
    product_index: ProductIndex, baskets: Baskets, min_orders: int
) -> DataFrame:
    """Return frequent pairs with their order count (``together``) and each item's ``_id`` and ``_orders`` columns."""
    products = materialize(
        baskets.item_counts().join(product_index.products.drop("lines"), "item")
    )
    enriched = pair_counts = materialize(baskets.frequent_pairs(min_orders))
    for item in PAIR_COLUMNS:
        enriched = lookup_join(
            enriched,
            products.toDF(item, f"{item}_orders", f"{item}_id"),
            item,
            keys_like=pair_counts,
        )
    return enriched


def top_product_pairs(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the product pairs most often bought in the same order, breaking ties by ascending ID.

    Pairs of best sellers are counted first. Their ``top``-th highest count is a lower bound for the final
    result. If no other product has that many lines, those pairs are returned directly. Otherwise, the
    bound is used to prune products with fewer lines before a second pass.
    """
    product_index = ProductIndex(Star.open(spark, data_dir))

    def select_top_pairs(df: DataFrame) -> DataFrame:
        top_pairs = df.orderBy(F.desc("together"), *PAIR_COLUMNS).limit(top)
        return top_pairs.toDF("product1_id", "product2_id", "orders_together")

    top_excluded_product = (
        product_index.products.orderBy(F.desc("lines"))
        .offset(MAX_SMALL_BASKET_SIZE)
        .first()
    )
    min_lines = 1 if top_excluded_product is None else top_excluded_product.lines + 1
    candidates = checkpoint(
        select_top_pairs(
            pairs.count_low_cardinality_pairs(
                product_index.lines_of_best_sellers(min_lines)
            )
        )
    )
    counts = sorted(row.orders_together for row in candidates.collect())
    lower_bound = counts[0] if 0 < top == len(counts) else 1
    if lower_bound >= min_lines:
        return candidates
    lines = product_index.lines_of_best_sellers(lower_bound)
    pair_counts = Baskets(lines).frequent_pairs(max(lower_bound, 2))
    if lower_bound == 1:
        fallback_pairs = pairs.smallest_pairs(lines, top).withColumn(
            "together", F.lit(1)
        )
        pair_counts = (
            pair_counts.unionByName(fallback_pairs)
            .groupBy(*PAIR_COLUMNS)
            .agg(F.expr("max(together) AS together"))
        )
    return select_top_pairs(pair_counts)


def product_pair_rules(
    spark: SparkSession, data_dir: str, min_orders: int = 5
) -> DataFrame:
    """Compute association rules, in both directions, for pairs that appear in at least ``min_orders`` orders.

    ``support`` is the pair's share of all orders, ``confidence`` is its share of the first product's
    orders, and ``lift`` is the ratio of observed co-occurrence to that expected under independence.
    """
    product_index = ProductIndex(Star.open(spark, data_dir))
    with product_index.in_bounded_tasks():
        baskets = Baskets(product_index.lines(min_orders, every_order=True))
        frequent_pairs = _get_frequent_pairs_with_products(
            product_index, baskets, min_orders
        )
    item1_cols = "item1_id, item1_orders"
    item2_cols = "item2_id, item2_orders"
    rules = frequent_pairs.selectExpr(
        f"stack(2, {item1_cols}, {item2_cols}, {item2_cols}, {item1_cols}) AS (product_id, own_orders, other_product_id, other_orders)",
        "together",
    )
    return rules.selectExpr(
        "product_id",
        "other_product_id",
        "together AS orders_together",
        f"together / {baskets.count}L AS support",
        "together / own_orders AS confidence",
        f"(together / own_orders) / (other_orders / {baskets.count}L) AS lift",
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_orders: int = 10
) -> DataFrame:
    """Find all itemsets of two or more products that appear in at least ``min_orders`` orders."""
    product_index = ProductIndex(Star.open(spark, data_dir))
    with product_index.in_bounded_tasks():
        itemsets = pairs.find_frequent_itemsets(
            product_index.lines(min_orders), min_orders
        )
    return (
        product_index.with_ids(itemsets.withColumn("item", F.explode("items")))
        .groupBy("items", "together")
        .agg(F.expr("sort_array(collect_list(product_id)) AS product_ids"))
        .selectExpr(
            "product_ids", "size(product_ids) AS set_size", "together AS order_count"
        )
    )


def product_affinity_groups(
    spark: SparkSession, data_dir: str, min_orders: int = 3, min_percent: int = 5
) -> DataFrame:
    """Group products into connected components of the co-purchase graph, for shelf and bundle planning.

    Two products share an edge if they appear together in at least ``min_orders`` orders and in at least
    ``min_percent`` percent of each product's orders. A group's ID is its smallest product ID, and an
    isolated product forms its own group.
    """
    product_index = ProductIndex(Star.open(spark, data_dir))
    with product_index.in_bounded_tasks():
        frequent_pairs = _get_frequent_pairs_with_products(
            product_index, Baskets(product_index.lines(min_orders)), min_orders
        )
    strong_pairs = frequent_pairs.filter(
        f"100 * together >= {min_percent:d} * greatest(item1_orders, item2_orders)"
    )
    edges = strong_pairs.selectExpr("item1 AS node", "item2 AS other")
    nodes = product_index.products.selectExpr("item AS node", "product_id")
    components = materialize(connected_components(nodes, edges))
    groups = components.groupBy("component").agg(
        F.expr("min(product_id) AS group_id"), F.expr("count(*) AS group_size")
    )
    return lookup_join(components, groups, "component").select(
        "product_id", "group_id", "group_size"
    )


def product_affinity_rank(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = 2,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score each product's centrality in the co-purchase graph to identify anchor products.

    Runs PageRank over pairs that appear in at least ``min_orders`` orders, weighted by order count.
    The scores sum to 1.
    """
    product_index = ProductIndex(Star.open(spark, data_dir))
    edges = (
        Baskets(product_index.lines(min_orders))
        .frequent_pairs(min_orders)
        .toDF("node", "other", "weight")
    )
    ranked = page_rank(edges, iterations, damping).toDF("item", "link_count", "score")
    return ranked.join(product_index.products, "item").select(
        "product_id", "link_count", "score"
    )
