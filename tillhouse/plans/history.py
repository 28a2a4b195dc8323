"""Historical backfills: SCD Type 2 product history from snapshots, and point-in-time monthly customer features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    trim,
)

from tillhouse.defaults import BACKFILL_START
from tillhouse.functions.measures import month_start
from tillhouse.models.analytics import purchase_feature_columns
from tillhouse.models.registry import read_star
from tillhouse.models.star import CUSTOMER, PRODUCT, STORE, StarSchema, fact_sales_sum
from tillhouse.schemas import PRODUCT_SNAPSHOTS
from tillhouse.session import get_session_date
from tillhouse.sources.stored import partition_by_month
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse

PRODUCT_HISTORY_TABLE = "mart.product_history"
FEATURES_BACKFILL_TABLE = "analytics.customer_features_backfill"


def get_product_states(snapshots_df: DataFrame) -> DataFrame:
    """Return each product's ``state`` (price and trimmed categories) in each snapshot.

    Duplicates within a snapshot are resolved by the highest price, then by the greatest category values.
    """
    state = struct(
        "price",
        trim("category").alias("category"),
        trim("sub_category").alias("sub_category"),
    )
    valid_df = snapshots_df.filter(col(PRODUCT).isNotNull())
    return valid_df.groupBy(PRODUCT, "snapshot_date").agg(F.max(state).alias("state"))


def build_product_history(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots in which a product has the same categories and price.

    A version ends at the first snapshot that no longer contains it, so a product that disappears and returns has a gap.
    """
    # The number of snapshot dates is bounded by the calendar, so they fit in one row and are safe to broadcast.
    snapshot_dates_df = (
        snapshots_df.select("snapshot_date")
        .distinct()
        .agg(sort_array(collect_list("snapshot_date")))
    )
    dates = col("dates")
    next_snapshots_df = (
        snapshot_dates_df.toDF("dates")
        .select(dates, posexplode(dates).alias("position", "snapshot_date"))
        .select("snapshot_date", get(dates, col("position") + 1).alias("next_copy"))
    )
    states_df = get_product_states(snapshots_df).join(
        broadcast(next_snapshots_df), "snapshot_date"
    )
    product_window = Window.partitionBy(PRODUCT).orderBy("snapshot_date")
    expected_if_unchanged = lag(
        struct(col("next_copy").alias("snapshot_date"), "state")
    ).over(product_window)
    versions_df = (
        states_df.withColumn(
            "goes_on",
            expected_if_unchanged.eqNullSafe(struct("snapshot_date", "state")),
        )
        .withColumn(
            "version", count_if(~col("goes_on")).over(product_window).cast("int")
        )
        .groupBy(
            PRODUCT, "version", "state.category", "state.sub_category", "state.price"
        )
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            max_by("next_copy", "snapshot_date").alias("valid_to"),
        )
    )
    return versions_df.withColumn("is_current", col("valid_to").isNull())


def month_starts(first: date, last: date) -> list[date]:
    """Return the first day of each month from ``first`` to ``last`` inclusive. Both must be month starts."""
    if first.day != 1 or last.day != 1 or last < first:
        raise ValueError(f"{first} to {last} is no span of month starts.")
    month_indexes = range(
        first.year * 12 + first.month - 1, last.year * 12 + last.month
    )
    return [date(index // 12, index % 12 + 1, 1) for index in month_indexes]


def compute_historical_features(star: StarSchema, first: date, last: date) -> DataFrame:
    """Compute point-in-time features at each month start from ``first`` to ``last``, using only earlier sales.

    Covers the customers in the dimension that have a purchase. The cost does not grow with the number of months:
    each sale is assigned once to the first month start after it, each transaction to the first month start after
    any of its lines, and running sums carry the totals forward.
    """
    transaction_date = col("transaction_date")

    def assign_first_as_of(lines_df: DataFrame) -> DataFrame:
        first_as_of = greatest(add_months(month_start(), 1), lit(first))
        return lines_df.filter(
            col(CUSTOMER).isNotNull() & (transaction_date < last)
        ).withColumn("seen_from", first_as_of)

    spend_df = (
        assign_first_as_of(star.lines(PRODUCT, STORE))
        .groupBy(CUSTOMER, "seen_from")
        .agg(fact_sales_sum().alias("spend"), F.max(transaction_date).alias("last_day"))
    )
    transaction_counts_df = (
        assign_first_as_of(star.sales)
        .groupBy(CUSTOMER, "transaction_id")
        .agg(F.min("seen_from").alias("seen_from"))
        .groupBy(CUSTOMER, "seen_from")
        .agg(count("transaction_id").alias("receipts"))
    )
    customer_window = Window.partitionBy(CUSTOMER).orderBy("seen_from")
    totals_df = (
        spend_df.join(transaction_counts_df, [CUSTOMER, "seen_from"], "left")
        .join(star.listings(CUSTOMER), CUSTOMER)
        .withColumns(
            {
                "frequency": F.sum("receipts").over(customer_window),
                "spend": F.sum("spend").over(customer_window),
                "last_transaction_date": col("last_day"),
                "seen_until": coalesce(
                    add_months(lead("seen_from").over(customer_window), -1), lit(last)
                ),
            }
        )
    )
    as_of = explode(sequence("seen_from", "seen_until", expr("INTERVAL 1 MONTH")))
    return totals_df.withColumn("as_of", as_of).select(
        "as_of", CUSTOMER, *purchase_feature_columns(col("as_of"))
    )


def product_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite and return ``mart.product_history``, the SCD Type 2 product dimension.

    One row per product and version. A price or category change starts a new version; a name change does not.
    ``valid_to`` is exclusive: it is the first snapshot date on which the version no longer applied.
    """
    versions_df = build_product_history(read_table(spark, data_dir, PRODUCT_SNAPSHOTS))
    return Warehouse(spark, location).replace_table(PRODUCT_HISTORY_TABLE, versions_df)


def customer_features_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = BACKFILL_START,
    last: date | None = None,
    location: str | None = None,
) -> DataFrame:
    """Backfill the feature partitions from ``first`` to ``last``, leave the others untouched, and return the table.

    One row per month start and customer in the dimension with an earlier sale. Each row uses only sales before its
    ``as_of``, so models can be trained without data leakage. ``last`` defaults to the start of the current month.
    """
    last = last or get_session_date(spark).replace(day=1)
    partition_values = [as_of.isoformat() for as_of in month_starts(first, last)]
    features_df = compute_historical_features(read_star(spark, data_dir), first, last)
    partitioning = partition_by_month("as_of")
    stored_df = Warehouse(spark, location).replace_partitions(
        FEATURES_BACKFILL_TABLE, features_df, partitioning, partition_values
    )
    return stored_df.drop(partitioning.name)
