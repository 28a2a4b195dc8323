"""Recommend products that similar customers buy and that a customer has not purchased yet.

Scoring every product for every customer would require a cross join. Instead, customers are
embedded with implicit ALS and clustered into preference groups. Each group ranks all products its
members bought, and each customer gets the top-ranked products they have not purchased.
"""

from datetime import date
from functools import partial

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.defaults import CUSTOMER_CUTOFF
from tillhouse.learning.clusters import (
    FIT_TASKS,
    SEED,
    fit_clusters,
    repartition_deterministically,
)
from tillhouse.models.star import CUSTOMER, PRODUCT
from tillhouse.operators.joins import fits_broadcast, with_hash_join_hint, lookup
from tillhouse.operators.ordered import running_sums
from tillhouse.reports.lines import filter_identified_purchases
from tillhouse.session import run_concurrently, repartition_by_keys
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_sales

GLOBAL_GROUP = -1

# Group scores are smoothed toward the global average with this many pseudo-members, which stabilises small groups.
_PRIOR_MEMBERS = 10
_POSITIONS_PER_ROW = 10_000
_MAX_BUYERS_PER_ITEM = 100_000


def build_implicit_feedback(
    history: DataFrame, buyers_per_item: int = _MAX_BUYERS_PER_ITEM
) -> tuple[DataFrame, DataFrame]:
    """Return customers with their ``user`` index and ``owned`` product count, and ``user``/``item`` ratings.

    ALS requires integer IDs and processes all buyers of an item in one task. IDs are therefore indexed consecutively,
    and best sellers are salted across several item IDs to avoid skew. Only the user factors are used downstream.
    """
    customer_counts = history.groupBy(CUSTOMER).agg(
        count("*").alias("owned"), lit(1).alias("users")
    )
    salt_counts = history.groupBy(PRODUCT).agg(
        ceil(count("*") / buyers_per_item).alias("items")
    )
    customers, products = run_concurrently(
        history.sparkSession,
        [
            partial(running_sums, customer_counts, [CUSTOMER], ["users"]),
            partial(running_sums, salt_counts, [PRODUCT], ["items"]),
        ],
    )
    customers = materialize(
        customers.select(
            CUSTOMER, "owned", col("users_so_far").cast("int").alias("user")
        )
    )
    products = materialize(products.select(PRODUCT, "items", "items_so_far"))
    item_id = col("items_so_far") - pmod(xxhash64(CUSTOMER, PRODUCT), col("items"))
    indexed = lookup(
        lookup(history, with_hash_join_hint(products), PRODUCT),
        with_hash_join_hint(customers),
        CUSTOMER,
    )
    return customers, indexed.select(
        "user", item_id.cast("int").alias("item"), lit(1.0).alias("rating")
    )


def cluster_by_preference(history: DataFrame, num_groups: int, tasks: int) -> DataFrame:
    """Cluster customers by their distinct purchases and return each one's ``group`` and ``owned`` product count."""
    customers, ratings = build_implicit_feedback(history)
    als = ALS(
        implicitPrefs=True, rank=16, alpha=4.0, regParam=0.05, maxIter=5, seed=SEED
    ).setNumBlocks(tasks)
    # Materialize the ratings because ALS reads its input twice.
    factors = als.fit(
        repartition_deterministically(materialize(ratings), tasks, "user", "item")
    ).userFactors
    embeddings = Normalizer(inputCol="factors", outputCol="features").transform(
        factors.select(
            col("id").alias("user"), array_to_vector("features").alias("factors")
        )
    )
    clustered = fit_clusters(
        embeddings, "user", num_groups, max_steps=8, tasks=tasks
    ).transform(embeddings)
    return customers.join(clustered, "user").select(
        CUSTOMER, "owned", col("cluster").alias("group")
    )


def _rank_products_by_group(
    history: DataFrame, group_purchases: DataFrame, members: DataFrame
) -> DataFrame:
    """Rank products into a ``position`` by the share of customers who bought them, per group and :data:`GLOBAL_GROUP`."""
    # One row per group, so it is safe to broadcast.
    group_sizes = broadcast(members.groupBy("group").agg(count("*").alias("members")))
    global_scores = history.groupBy(PRODUCT).agg(
        (count("*") / members.count()).alias("score")
    )
    buyer_counts = group_purchases.groupBy("group", PRODUCT).agg(
        count("*").alias("buyers")
    )
    smoothed_score = (col("buyers") + _PRIOR_MEMBERS * col("score")) / (
        col("members") + _PRIOR_MEMBERS
    )
    group_scores = (
        lookup(buyer_counts, global_scores, PRODUCT)
        .join(group_sizes, "group")
        .select("group", PRODUCT, smoothed_score.alias("score"))
    )
    all_scores = group_scores.unionByName(
        global_scores.withColumn("group", lit(GLOBAL_GROUP))
    ).withColumn("entries", lit(1))
    ranked = running_sums(
        all_scores,
        order=[desc("score"), PRODUCT],
        amounts=["entries"],
        within=["group"],
    )
    return ranked.select(
        "group", col("entries_so_far").alias("position"), PRODUCT, "score"
    )


def _truncate_rankings(
    rankings: DataFrame, members: DataFrame, top_n: int
) -> DataFrame:
    """Truncate each ranking to a depth that leaves ``top_n`` unpurchased products for any customer who may use it."""
    depths = (
        _with_global_group(members)
        .groupBy("group")
        .agg((F.max("owned") + top_n).alias("depth"))
    )
    return (
        rankings.join(broadcast(depths), "group")
        .filter(col("position") <= col("depth"))
        .drop("depth")
    )


def _with_global_group(df: DataFrame) -> DataFrame:
    return df.withColumn("group", explode(array("group", lit(GLOBAL_GROUP))))


def _get_top_ranked_purchases(
    group_purchases: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Return the purchases ranked high enough that they may need excluding from their buyer's candidates. Most are not."""
    ranked_purchases = lookup(
        _with_global_group(group_purchases), rankings, ["group", PRODUCT]
    )
    return (
        ranked_purchases.filter(col("position") <= col("owned") + top_n)
        .select(CUSTOMER, PRODUCT)
        .distinct()
    )


def _get_candidate_positions(
    members: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Generate enough top ranking positions per customer to cover ``top_n`` unpurchased products.

    Customers who have bought nearly everything in their group's ranking also fall back to the global ranking.
    """
    ranking_lengths = broadcast(
        rankings.groupBy("group").agg(count("*").alias("length"))
    )
    depth = col("owned") + top_n
    start = col("start")
    candidate_groups = array_compact(
        array("group", when(col("length") < depth, GLOBAL_GROUP))
    )
    position_chunks = (
        members.join(ranking_lengths, "group")
        .withColumn("group", explode(candidate_groups))
        .withColumn("start", explode(sequence(lit(1), depth, lit(_POSITIONS_PER_ROW))))
    )
    positions = sequence(start, least(start + _POSITIONS_PER_ROW - 1, depth))
    return repartition_by_keys(position_chunks, CUSTOMER, start).select(
        CUSTOMER, "group", explode(positions).alias("position")
    )


def select_top_offers(history: DataFrame, members: DataFrame, top_n: int) -> DataFrame:
    """Select ``top_n`` unpurchased products per customer from their group's ranking, then from the global ranking."""
    group_purchases = materialize(
        lookup(history, with_hash_join_hint(members), CUSTOMER)
    )
    rankings = materialize(
        _truncate_rankings(
            _rank_products_by_group(history, group_purchases, members), members, top_n
        )
    )
    exclusions = materialize(
        _get_top_ranked_purchases(group_purchases, rankings, top_n)
    )
    exclusion_counts = exclusions.groupBy(CUSTOMER).agg(count("*").alias("owned"))
    members_with_counts = (
        members.drop("owned")
        .join(exclusion_counts, CUSTOMER, "left")
        .fillna({"owned": 0})
    )
    # Spark cannot estimate the row count after explode, and would treat the positions as the small side of the join.
    hinted_rankings = rankings.hint(
        "broadcast" if fits_broadcast(rankings) else "merge"
    )
    candidates = lookup(
        _get_candidate_positions(members_with_counts, rankings, top_n),
        hinted_rankings,
        ["group", "position"],
    )
    sort_key = struct(
        (col("group") == GLOBAL_GROUP).alias("fills_up"), "position", "score"
    )
    rank_window = Window.partitionBy(CUSTOMER).orderBy("place")
    return (
        candidates.join(exclusions, [CUSTOMER, PRODUCT], "left_anti")
        .groupBy(CUSTOMER, PRODUCT)
        .agg(F.min(sort_key).alias("place"))
        .withColumn("list_rank", row_number().over(rank_window))
        .filter(col("list_rank") <= top_n)
        .select(
            CUSTOMER,
            "list_rank",
            PRODUCT,
            F.min("place.score").over(rank_window).alias("score"),
        )
    )


def recommend(
    sales: DataFrame,
    cutoff: date,
    top_n: int = 10,
    num_groups: int = 48,
    tasks: int = FIT_TASKS,
) -> DataFrame:
    """Recommend up to ``top_n`` unpurchased products to each customer with a purchase before the cutoff."""
    purchases = filter_identified_purchases(sales, PRODUCT).filter(
        col("transaction_date") < cutoff
    )
    history = materialize(purchases.select(CUSTOMER, PRODUCT).distinct())
    if history.isEmpty():
        return history.select(
            CUSTOMER, lit(1).alias("list_rank"), PRODUCT, lit(0.0).alias("score")
        )
    return select_top_offers(
        history, materialize(cluster_by_preference(history, num_groups, tasks)), top_n
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUSTOMER_CUTOFF,
    tasks: int = FIT_TASKS,
) -> DataFrame:
    """Recommend ten new products to each customer, based on all purchases before the cutoff.

    Returns one row per identified customer and rank. ``score`` estimates the share of similar customers who bought
    the product. ``tasks`` sets the training parallelism; allow one task per few million purchases.
    """
    return recommend(read_sales(spark, data_dir), cutoff, tasks=tasks)
