"""Entity resolution for customers who signed up more than once."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    lower,
    regexp_replace,
    trim,
)

from tillhouse.functions.measures import line_gross, money_sum
from tillhouse.models.analytics import purchase_feature_columns, as_of_or_today
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.spelling import link_within_one_edit
from tillhouse.schemas import CUSTOMERS, WALK_IN_CUSTOMER
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_sales, read_table


def _normalize_text(column: str) -> Column:
    return trim(regexp_replace(lower(column), r"[ \t\r\n]+", " "))


def group_duplicates(customers: DataFrame) -> DataFrame:
    """Map each customer id to the smallest id in its duplicate group and the size of that group.

    Two rows match if they have the same city and their names are within edit distance 1, after normalizing case
    and whitespace. Groups are the connected components of these matches. A blank name or city never matches.
    """
    valid_customers = customers.filter(col("customer_id").isNotNull())
    normalized = valid_customers.select(
        "customer_id", _normalize_text("city"), _normalize_text("customer_name")
    ).toDF("id", "block", "text")
    components = connected_components(
        link_within_one_edit(
            normalized.filter((col("block") != "") & (col("text") != ""))
        )
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("master_id"), count("*").alias("group_size")
    )
    members = lookup(components, groups, "component").withColumnRenamed(
        "node", "customer_id"
    )
    return (
        valid_customers.select("customer_id")
        .distinct()
        .join(members, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("master_id", "customer_id").alias("master_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def compute_group_features(
    sales: DataFrame, groups: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute recency, frequency and spend for each group with sales, counting each line and transaction once."""
    transactions = (
        sales.filter(col("customer_id").isNotNull())
        .groupBy("customer_id", "transaction_id")
        .agg(
            money_sum(line_gross()).alias("spend"),
            F.max("transaction_date").alias("day"),
        )
    )
    totals = (
        lookup(transactions, groups, "customer_id")
        .groupBy("master_id", "group_size")
        .agg(
            count_distinct("transaction_id").alias("frequency"),
            money_sum("spend").alias("spend"),
            F.max("day").alias("last_transaction_date"),
            lit(1).alias("listed"),
        )
    )
    return totals.select(
        "master_id", "group_size", *purchase_feature_columns(as_of_or_today(as_of))
    )


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that likely belong to the same person, so that their features can be combined.

    Returns one row per customer id. Ids match if they share a city and their names are within edit distance 1.
    Each connected component of matches forms a group, whose smallest id is the ``master_id``.
    """
    return group_duplicates(read_table(spark, data_dir, CUSTOMERS))


def person_features(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute recency, frequency and spend per person, across all of their customer ids.

    Returns one row per group from :func:`duplicate_customer_groups` that has sales, excluding the walk-in customer.
    """
    customers = read_table(spark, data_dir, CUSTOMERS).filter(
        col("customer_id") != WALK_IN_CUSTOMER
    )
    return compute_group_features(
        read_sales(spark, data_dir), materialize(group_duplicates(customers)), as_of
    )
