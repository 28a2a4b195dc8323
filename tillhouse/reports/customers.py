"""Customer reports: RFM scores, cohort retention, lifecycle, purchase intervals, preferences and segments.

Lines are always pre-aggregated by customer and a second key, such as the day, before any aggregation or window
on the customer alone. This bounds skew from the walk-in customer by that key's cardinality, e.g. the number of days.
"""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    lag,
    lit,
    map_from_entries,
    median,
    months_between,
    sequence,
    struct,
    when,
)

from tillhouse.functions.measures import (
    TOTAL_MONEY,
    money_sum,
    month_start,
    safe_divide,
)
from tillhouse.models.analytics import compute_customer_features
from tillhouse.models.registry import read_star
from tillhouse.models.star import (
    CUSTOMER,
    PRODUCT,
    STORE,
    StarSchema,
    fact_sales_sum,
    join_multiplicity,
)
from tillhouse.operators.groups import estimate_task_count
from tillhouse.operators.joins import null_safe_join, lookup
from tillhouse.operators.levels import aggregate_levels
from tillhouse.operators.ordered import quantile, running_sums
from tillhouse.reports.lines import (
    filter_not_null,
    filter_identified_purchases,
    filter_purchases,
)
from tillhouse.schemas import CUSTOMERS, WALK_IN_CUSTOMER
from tillhouse.session import get_session_date
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_sales, read_table

RFM_COLUMNS = ("recency_days", "frequency", "monetary")
CUSTOMER_GROUPS = {
    "gender_city": ("customer_gender", "customer_city"),
    "gender": ("customer_gender",),
    "city": ("customer_city",),
    "all": (),
}


def compute_rfm_values(star: StarSchema, as_of: date | None) -> DataFrame:
    """Materialize recency, frequency and spend for customers with all three, excluding the walk-in customer."""
    customers = filter_not_null(
        compute_customer_features(star, as_of), *RFM_COLUMNS
    ).filter(col(CUSTOMER) != WALK_IN_CUSTOMER)
    return materialize(customers.select(CUSTOMER, *RFM_COLUMNS))


def score_rfm(customers: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each RFM metric by the exact share of customers with a strictly worse value.

    The score increases by one for each quantile boundary that the value exceeds. This avoids ranking all
    customers: only the distinct values are sorted to find the boundaries.
    """
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    value_counts = (
        customers.select(
            *(
                metric.cast(TOTAL_MONEY).alias(score)
                for score, metric in metrics.items()
            )
        )
        .unpivot([], None, "score", "merit")
        .groupBy("score", "merit")
        .agg(count("*").alias("customers"))
    )
    quantile_exprs = [
        quantile("merit", "customers", Fraction(i, num_buckets))
        for i in range(1, num_buckets)
    ]
    cumulative_counts = running_sums(
        value_counts, order=["merit"], amounts=["customers"], within=["score"]
    )
    quantiles = dict(
        cumulative_counts.groupBy("score").agg(array(*quantile_exprs)).collect()
    )

    def assign_bucket(score: str) -> Column:
        return sum(
            (
                (metrics[score] > bound).cast("int")
                for bound in quantiles.get(score, [])
            ),
            lit(1),
        )

    scored = customers.withColumns({score: assign_bucket(score) for score in metrics})
    return scored.withColumn("rfm_code", concat_ws("", *metrics))


def compute_cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active customers, retention and sales by signup cohort and months since signup."""
    members = (
        filter_not_null(customers, CUSTOMER, "signup_date")
        .groupBy(CUSTOMER)
        .agg(month_start(F.min("signup_date")).alias("cohort_month"))
    )
    cohort_sizes = members.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    activity = (
        filter_purchases(sales, CUSTOMER, "transaction_date")
        .groupBy(CUSTOMER, month_start().alias("month"))
        .agg(money_sum("amount").alias("spend"))
        .join(members, CUSTOMER)
        .filter(col("month") >= col("cohort_month"))
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            money_sum("spend").alias("total_sales"),
        )
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        safe_divide("active_customers", "cohort_size").alias("retention"),
        "total_sales",
    )


def compute_customer_lifecycle(sales: DataFrame) -> DataFrame:
    """Count active (new, retained or returning) and lapsed customers per month, including months with no purchases."""
    previous_month = lag("month").over(Window.partitionBy(CUSTOMER).orderBy("month"))
    monthly_counts = (
        filter_identified_purchases(sales)
        .select(CUSTOMER, month_start().alias("month"))
        .distinct()
        .withColumn("previous", previous_month)
        .groupBy("month")
        .agg(
            struct(
                count("*").alias("active"),
                count_if(col("previous").isNull()).alias("new"),
                count_if(add_months("previous", 1) == col("month")).alias("retained"),
            ).alias("counts")
        )
    )
    # With one entry per month, the counts fit in a single-row map, which is used to fill in missing months.
    date_spine = monthly_counts.agg(
        map_from_entries(collect_list(struct("month", "counts"))).alias("counts"),
        sequence(F.min("month"), F.max("month"), expr("INTERVAL 1 MONTH")).alias(
            "months"
        ),
    ).withColumn("month", explode("months"))

    def get_count(status: str, months_back: int = 0) -> Column:
        return coalesce(
            col("counts")[add_months("month", -months_back)][status], lit(0)
        )

    return date_spine.select(
        "month",
        get_count("active").alias("active_customers"),
        get_count("new").alias("new_customers"),
        get_count("retained").alias("retained_customers"),
        (get_count("active") - get_count("new") - get_count("retained")).alias(
            "returning_customers"
        ),
        (get_count("active", months_back=1) - get_count("retained")).alias(
            "lapsed_customers"
        ),
    )


def compute_purchase_intervals(sales: DataFrame, as_of: date) -> DataFrame:
    """Summarize each repeat customer's gaps between purchase days, flagging inactivity over twice the median gap."""
    purchase_days = filter_identified_purchases(sales).select(
        CUSTOMER, col("transaction_date").alias("day")
    )
    gap = datediff("day", lag("day").over(Window.partitionBy(CUSTOMER).orderBy("day")))
    gaps = filter_not_null(
        purchase_days.filter(col("day") < as_of).distinct().withColumn("gap", gap),
        "gap",
    )
    gap_stats = gaps.groupBy(CUSTOMER).agg(
        (count("*") + 1).alias("purchase_days"),
        avg("gap").alias("mean_gap_days"),
        median("gap").alias("median_gap_days"),
        F.max("gap").alias("max_gap_days"),
        datediff(lit(as_of), F.max("day")).alias("days_since_last"),
    )
    return gap_stats.withColumn(
        "overdue", col("days_since_last") > 2 * col("median_gap_days")
    )


def _find_top_choice(lines: DataFrame, key: str, weight: Column) -> DataFrame:
    """Return each customer's line count, distinct ``key`` count, and highest-weighted ``id`` with its ``weight``."""
    weights = lines.groupBy(CUSTOMER, col(key).alias("id")).agg(
        count("*").alias("lines"), weight.alias("weight")
    )
    top_choice = F.min(
        when(col("id").isNotNull(), struct((-col("weight")).alias("shortfall"), "id"))
    )
    summary = struct(
        F.sum("lines").alias("lines"),
        count("id").alias("choices"),
        top_choice["id"].alias("id"),
        (-top_choice["shortfall"]).alias("weight"),
    )
    return weights.groupBy(CUSTOMER).agg(summary.alias(key))


def compute_preferences(sales: DataFrame) -> DataFrame:
    """Return each customer's top store by line count and top product by quantity, breaking ties by smallest id."""
    lines = filter_purchases(sales, CUSTOMER)
    store, product = col(STORE), col(PRODUCT)
    joined = _find_top_choice(lines, STORE, count("*")).join(
        _find_top_choice(lines, PRODUCT, F.sum("quantity")), CUSTOMER
    )
    return joined.select(
        CUSTOMER,
        store["lines"].alias("line_count"),
        store["choices"].alias("store_count"),
        product["choices"].alias("product_count"),
        store["id"].alias("home_store_id"),
        safe_divide(store["weight"], store["lines"]).alias("home_store_share"),
        product["id"].alias("top_product_id"),
        product["weight"].alias("top_product_qty"),
    )


def sales_by_customer_group(star: StarSchema) -> DataFrame:
    """Aggregate sales, customers, transactions and order value by gender and city, with subtotals and a grand total.

    Rows are repartitioned by the id being counted before they are expanded into grouping sets. Each id is then
    counted in a single task of bounded size, and only the partial counts are shuffled.
    """
    num_partitions = estimate_task_count(star.sales)
    customer_groups = star.listings(CUSTOMER, *CUSTOMER_GROUPS["gender_city"])
    spend = (
        star.lines(PRODUCT, STORE)
        .groupBy(CUSTOMER)
        .agg(fact_sales_sum().alias("spend"))
    )
    transactions = (
        filter_not_null(star.sales, "transaction_id")
        .select(CUSTOMER, "transaction_id")
        .distinct()
    )
    totals = aggregate_levels(
        lookup(spend, customer_groups, CUSTOMER, "left").repartition(
            num_partitions, CUSTOMER
        ),
        CUSTOMER_GROUPS,
        money_sum(col("spend") * join_multiplicity()).alias("total_sales"),
        count_distinct(CUSTOMER).alias("unique_customers"),
    )
    transaction_counts = aggregate_levels(
        lookup(transactions, customer_groups, CUSTOMER, "left").repartition(
            num_partitions, "transaction_id"
        ),
        CUSTOMER_GROUPS,
        count_distinct("transaction_id").alias("transactions"),
    )
    joined = null_safe_join(
        totals, transaction_counts, ["level", *CUSTOMER_GROUPS["gender_city"]], "left"
    ).fillna({"transactions": 0})
    return joined.withColumn(
        "avg_order_value", safe_divide("total_sales", "transactions")
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Score every purchasing customer from 1 to 5 on recency, frequency and spend, relative to all others.

    Returns one row per scored customer in the dimension, excluding the walk-in customer. 5 is the top quintile,
    and equal values get equal scores. ``rfm_code`` concatenates the three scores.
    """
    return score_rfm(compute_rfm_values(read_star(spark, data_dir), as_of))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for each signup cohort.

    Returns one row per cohort and month since signup with at least one purchase. ``retention`` is active
    customers divided by the full cohort size, which includes customers who never purchased.
    """
    return compute_cohort_retention(
        read_sales(spark, data_dir), read_table(spark, data_dir, CUSTOMERS)
    )


def monthly_customer_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly customer acquisition, retention, reactivation and churn.

    Active customers are new, retained from the previous month, or returning after a gap. Customers who were
    active in the previous month but not in this one have lapsed. The walk-in customer is excluded.
    """
    return compute_customer_lifecycle(read_sales(spark, data_dir))


def purchase_intervals(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Measure each customer's typical time between purchases and flag those who are overdue.

    Returns one row per identified customer with two or more purchase days before ``as_of``. A customer is
    overdue when the time since their last purchase exceeds twice their median gap.
    """
    return compute_purchase_intervals(
        read_sales(spark, data_dir), as_of or get_session_date(spark)
    )


def customer_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's home store, top product and distinct store and product counts.

    Returns one row per customer id with a purchase. The home store has the highest line count and the top
    product has the highest total quantity.
    """
    return compute_preferences(read_sales(spark, data_dir))


def customer_group_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and order value by gender and city, with all subtotals.

    ``level`` is ``gender_city``, ``gender``, ``city`` or ``all``. Sales with no matching customer are grouped
    under a null gender and city, so every level sums to the fact table total.
    """
    return sales_by_customer_group(read_star(spark, data_dir))
