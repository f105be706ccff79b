"""Item-to-item product recommendations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    explode,
    lit,
    row_number,
    sequence,
)

from trailmart.reports.products import count_product_pairs, count_product_sets
from trailmart.runtime import materialize

# Pseudo-count of clients that shrinks the affinities of rarely viewed products towards popularity.
_SHRINKAGE = 20


def recommend_products(viewed_products: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank the top unviewed products for each client in the output of `collect_viewed_products`.

    A candidate is scored by the share of each viewed product's audience that also viewed it. Any
    remaining slots fall back to popular products. Recommendations are computed once per distinct
    set of viewed products. Array and window sizes are bounded by the product catalog.
    """
    viewed_products = materialize(viewed_products)
    product_sets = count_product_sets(viewed_products)
    set_items = product_sets.withColumn("seen", explode("products"))
    audience_sizes = set_items.groupBy("seen").agg(F.sum("clients").alias("audience"))
    pairs = count_product_pairs(product_sets).selectExpr(
        "stack(2, product_a, product_b, product_b, product_a) AS (seen, insurance_name)",
        "both_cnt",
    )
    affinity = col("both_cnt") / (col("audience") + _SHRINKAGE)
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    affinities = pairs.join(audience_sizes, "seen").withColumn(
        "score", affinity.cast("decimal(13, 12)")
    )
    related_candidates = set_items.join(affinities, "seen").select(
        "products", "insurance_name", "score"
    )

    popularity_rank = row_number().over(Window.orderBy(desc("audience"), "seen"))
    ranked_products = audience_sizes.select(
        col("seen").alias("insurance_name"), popularity_rank.alias("place")
    )
    fallback_ranks = sequence(lit(1), array_size("products") + top_n)
    popular_candidates = (
        product_sets.withColumn("place", explode(fallback_ranks))
        .join(ranked_products, "place")
        .select("products", "insurance_name", "place")
    )

    rank_window = Window.partitionBy("products").orderBy(
        desc_nulls_last("score"), asc_nulls_last("place"), "insurance_name"
    )
    recommendations = (
        related_candidates.unionByName(popular_candidates, allowMissingColumns=True)
        .filter(~array_contains("products", col("insurance_name")))
        .groupBy("products", "insurance_name")
        .agg(F.sum("score").alias("score"), F.min("place").alias("place"))
        .withColumn("recommendation_rank", row_number().over(rank_window))
        .filter(col("recommendation_rank") <= top_n)
    )
    # Materialize both sides so that AQE can split the join on a skewed product set.
    return viewed_products.join(materialize(recommendations), "products").select(
        "client_id", "recommendation_rank", "insurance_name"
    )
