"""Market-basket analytics over the item fact.

A basket is the set of distinct products of one sale. Baskets are bounded by
the size of a cart, so per-basket work (pairs, itemset mining) is bounded per
row group; all counting across baskets is aggregation with partial combine.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.plans.star import Star


def _baskets(star: Star) -> DataFrame:
    # The item fact holds one row per (sale, product): already distinct.
    return star.fact_sales_items.select("sale_id", "product_id")


def product_pair_cooccurrence(star: Star, min_carts: int = 2) -> DataFrame:
    """Pairs of products bought in at least ``min_carts`` sales, with counts and lift.

    Only products sold in at least ``min_carts`` sales can form such a pair,
    so other lines are dropped before the pairs of each basket are formed
    (a self join on ``sale_id``, bounded by each cart's own lines).
    """
    b = _baskets(star)
    per_product = b.groupBy("product_id").agg(F.count(F.lit(1)).alias("carts"))
    sales_with_items = b.select("sale_id").distinct().agg(F.count(F.lit(1))).scalar()
    eligible = b.join(per_product.where(F.col("carts") >= min_carts).select("product_id"), "product_id", "left_semi")
    left = eligible.select("sale_id", F.col("product_id").alias("product_a"))
    right = eligible.select("sale_id", F.col("product_id").alias("product_b"))
    pairs = (
        left.join(right, "sale_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("carts"))
        .where(F.col("carts") >= min_carts)
    )
    ca = per_product.select(F.col("product_id").alias("product_a"), F.col("carts").alias("carts_a"))
    cb = per_product.select(F.col("product_id").alias("product_b"), F.col("carts").alias("carts_b"))
    lift = F.col("carts").cast("double") * sales_with_items / (F.col("carts_a").cast("double") * F.col("carts_b"))
    return (
        pairs.join(ca, "product_a")
        .join(cb, "product_b")
        .select("product_a", "product_b", F.col("carts").cast("long"), lift.alias("lift"))
        .orderBy(F.col("carts").desc(), "product_a", "product_b")
    )


def basket_association_rules(star: Star, min_support: float = 0.005, min_confidence: float = 0.05) -> DataFrame:
    """Association rules ``antecedent => consequent`` mined with distributed FP-growth.

    Transactions are the product sets of sales with at least one item.
    Support, confidence and lift follow the usual definitions over those
    transactions; the antecedent is returned sorted.
    """
    transactions = _baskets(star).groupBy("sale_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(transactions)
    rules = model.associationRules
    return rules.select(
        F.array_sort("antecedent").cast("array<bigint>").alias("antecedent"),
        F.col("consequent")[0].cast("long").alias("consequent"),
        F.col("support").cast("double"),
        F.col("confidence").cast("double"),
        F.col("lift").cast("double"),
    ).orderBy(F.col("confidence").desc(), "consequent")
