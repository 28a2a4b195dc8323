"""Product affinity analysis. A basket is the set of distinct products purchased in one transaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, size

from tillhouse.functions.measures import safe_divide
from tillhouse.operators.cooccurrence import Baskets, find_frequent_pairs, frequent_sets
from tillhouse.operators.graphs import pagerank
from tillhouse.operators.joins import lookup
from tillhouse.reports.lines import filter_purchases
from tillhouse.sources.tables import read_sales


def build_baskets(sales: DataFrame) -> Baskets:
    """Group purchased products into one basket per transaction."""
    purchases = filter_purchases(sales, "transaction_id", "product_id")
    return Baskets.from_lines(
        purchases.select("transaction_id", "product_id").toDF("basket", "item")
    )


def compute_pair_affinities(sales: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute support, confidence in both directions and lift for product pairs in at least ``min_baskets`` baskets."""
    baskets = build_baskets(sales)
    total_baskets = lit(float(baskets.count()))
    item_counts = baskets.item_counts()
    pairs = find_frequent_pairs(baskets, min_baskets).toDF(
        "product_a", "product_b", "baskets_both"
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            item_counts.toDF(f"product_{side}", f"baskets_{side}"),
            f"product_{side}",
        )
    return pairs.withColumns(
        {
            "support": safe_divide("baskets_both", total_baskets),
            "confidence_a_to_b": safe_divide("baskets_both", "baskets_a"),
            "confidence_b_to_a": safe_divide("baskets_both", "baskets_b"),
            "lift": safe_divide(
                col("baskets_both") * total_baskets,
                col("baskets_a").cast("double") * col("baskets_b"),
            ),
        }
    )


def find_frequent_itemsets(
    sales: DataFrame, inverse_min_support: int = 2000, min_baskets: int = 5
) -> DataFrame:
    """Find itemsets of two or more products with support >= ``1 / inverse_min_support`` and count >= ``min_baskets``."""
    baskets = build_baskets(sales)
    total_baskets = baskets.count()
    return frequent_sets(
        baskets, max(min_baskets, -(-total_baskets // inverse_min_support))
    ).select(
        array_join("items", ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("shared").alias("basket_count"),
        safe_divide("shared", lit(total_baskets)).alias("support"),
    )


def compute_product_pagerank(sales: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Compute product PageRank with edges weighted by shared basket count, dropping edges below ``min_baskets``."""
    edges = find_frequent_pairs(build_baskets(sales), min_baskets).withColumnRenamed(
        "shared", "weight"
    )
    return pagerank(edges).toDF("product_id", "neighbours", "link_weight", "score")


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are bought together, for shelf placement and cross-selling.

    Returns one row per pair that shares at least five baskets. A ``lift`` above 1 means the products co-occur
    more often than expected by chance.
    """
    return compute_pair_affinities(read_sales(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of products that are frequently bought together, as candidates for bundles.

    Returns one row per itemset of two or more products with support of at least 1/2,000 and at least five baskets.
    Counts are exact, and there is no limit on itemset or basket size.
    """
    return find_frequent_itemsets(read_sales(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify anchor products by their centrality in the co-purchase graph.

    Returns one row per product that shares at least two baskets with another product. ``score`` is its weighted
    PageRank, accurate to within 0.1% and normalized to a mean of 1.
    """
    return compute_product_pagerank(read_sales(spark, data_dir))
