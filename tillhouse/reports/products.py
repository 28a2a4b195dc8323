"""Product reports: category sales, best sellers, ABC classification, discounts and price elasticity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    lit,
    log,
    max_by,
    min_by,
    regr_intercept,
    regr_slope,
    row_number,
    struct,
    unix_date,
    weekday,
    when,
)

from tillhouse.functions.measures import (
    TOTAL_MONEY,
    money_sum,
    month_start,
    safe_divide,
)
from tillhouse.models.registry import read_star
from tillhouse.models.star import (
    CUSTOMER,
    PRODUCT,
    STORE,
    StarSchema,
    fact_totals,
    join_multiplicity,
)
from tillhouse.operators.asof import asof_join
from tillhouse.operators.groups import repartition_and_group, estimate_task_count
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import running_sums
from tillhouse.plans.history import get_product_states
from tillhouse.reports.lines import (
    filter_gross_lines,
    filter_not_null,
    filter_purchases,
)
from tillhouse.schemas import PRODUCT_SNAPSHOTS
from tillhouse.sources.tables import read_sales, read_table


def aggregate_sales_by_category(star: StarSchema) -> DataFrame:
    """Aggregate sales, units, product count and share of monthly sales by month, category and sub-category."""
    product_monthly_df = (
        filter_not_null(star.lines(CUSTOMER, STORE), "transaction_date")
        .groupBy(month_start().alias("month"), PRODUCT)
        .agg(*fact_totals())
    )
    category_df = (
        lookup(
            product_monthly_df,
            star.listings(PRODUCT, "category", "sub_category"),
            PRODUCT,
            "left",
        )
        .groupBy("month", "category", "sub_category")
        .agg(
            money_sum(col("total_sales") * join_multiplicity()).alias("total_sales"),
            F.sum(col("total_qty") * join_multiplicity()).alias("total_qty"),
            count(PRODUCT).alias("product_count"),
        )
    )
    month_sales = F.sum("total_sales").over(Window.partitionBy("month"))
    return category_df.withColumn(
        "share_of_month", safe_divide("total_sales", month_sales)
    )


def aggregate_sales_by_historical_category(
    sales_df: DataFrame, snapshots_df: DataFrame
) -> DataFrame:
    """Aggregate monthly gross sales by category, using each product's latest snapshot as of the sale date.

    Each line item is counted once. Categories are null if the product has no snapshot on or before that date.
    """
    num_partitions = estimate_task_count(sales_df, snapshots_df)
    lines_df = filter_gross_lines(sales_df, "transaction_date").withColumnRenamed(
        "transaction_date", "day"
    )
    daily_sales_df = repartition_and_group(
        lines_df, num_partitions, PRODUCT, "day"
    ).agg(money_sum("amount").alias("sales"), F.sum("quantity").alias("units"))
    states_df = get_product_states(snapshots_df).withColumnRenamed(
        "snapshot_date", "day"
    )
    return (
        asof_join(daily_sales_df, states_df, PRODUCT, "day", num_partitions)
        .groupBy(
            month_start("day").alias("month"), "state.category", "state.sub_category"
        )
        .agg(
            money_sum("sales").alias("total_sales"),
            F.sum("units").alias("total_qty"),
            count_distinct(PRODUCT).alias("product_count"),
        )
    )


def find_best_sellers(sales_df: DataFrame, places: int = 5) -> DataFrame:
    """Return the top ``places`` products by sales per store and month, breaking ties by ascending product ID.

    Spark pushes the rank limit below the window's shuffle, so even a large store shuffles few rows.
    """
    lines_df = filter_gross_lines(
        sales_df, STORE, PRODUCT, "transaction_date"
    ).withColumn("month", month_start())
    totals_df = repartition_and_group(
        lines_df, estimate_task_count(sales_df), STORE, "month", PRODUCT
    ).agg(
        money_sum("amount").alias("total_sales"), F.sum("quantity").alias("total_qty")
    )
    rank = row_number().over(
        Window.partitionBy(STORE, "month").orderBy(desc("total_sales"), PRODUCT)
    )
    ranked_df = totals_df.select(
        STORE, "month", rank.alias("sales_rank"), PRODUCT, "total_sales", "total_qty"
    )
    return ranked_df.filter(col("sales_rank") <= places)


def classify_abc(
    sales_df: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive sales and classify each by the cumulative share of higher-ranked products."""
    totals_df = (
        filter_gross_lines(sales_df, PRODUCT)
        .groupBy(PRODUCT)
        .agg(money_sum("amount").alias("sales"))
    )
    totals_df = totals_df.filter(col("sales") > 0).withColumn("products", lit(1))
    ranked_df = running_sums(
        totals_df, order=[desc("sales"), PRODUCT], amounts=["sales", "products"]
    )

    preceding_sales_x100 = (col("sales_so_far") - col("sales")) * 100
    grand_total = col("sales_in_all")
    abc_class = (
        when(preceding_sales_x100 < grand_total * a_percent, "A")
        .when(preceding_sales_x100 < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        PRODUCT,
        col("sales").alias("total_sales"),
        col("products_so_far").alias("sales_rank"),
        safe_divide("sales_so_far", grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def _join_daily_list_prices(sales_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Aggregate purchases by product and ``day``, and as-of join the latest list ``price``, if any."""
    num_partitions = estimate_task_count(sales_df, snapshots_df)
    lines_df = filter_purchases(
        sales_df, PRODUCT, "transaction_date", "total_price"
    ).withColumnRenamed("transaction_date", "day")
    daily_sales_df = repartition_and_group(
        lines_df, num_partitions, PRODUCT, "day"
    ).agg(
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        money_sum("amount").alias("paid"),
    )
    prices_df = filter_not_null(snapshots_df, PRODUCT, "price").withColumnRenamed(
        "snapshot_date", "day"
    )
    daily_prices_df = repartition_and_group(
        prices_df, num_partitions, PRODUCT, "day"
    ).agg(F.round(F.max("price"), 2).alias("price"))
    return asof_join(daily_sales_df, daily_prices_df, PRODUCT, "day", num_partitions)


def compute_list_price_discounts(
    sales_df: DataFrame, snapshots_df: DataFrame
) -> DataFrame:
    """Compute discounts per product and month against the list price as of each sale date."""
    daily_df = _join_daily_list_prices(sales_df, snapshots_df)
    has_price = col("price").isNotNull()
    monthly_df = daily_df.groupBy(PRODUCT, month_start("day").alias("month")).agg(
        F.sum(when(has_price, col("lines")).otherwise(0)).alias("priced_lines"),
        F.sum(when(~has_price, col("lines")).otherwise(0)).alias("unpriced_lines"),
        money_sum(col("units") * col("price")).alias("list_value"),
        money_sum(when(has_price, col("paid"))).alias("paid"),
    )
    monthly_df = monthly_df.withColumn(
        "discount", (col("list_value") - col("paid")).cast(TOTAL_MONEY)
    )
    return monthly_df.withColumn("discount_rate", safe_divide("discount", "list_value"))


def find_promotion_weeks(
    sales_df: DataFrame,
    snapshots_df: DataFrame,
    paid_percent: int = 95,
    lookback: int = 8,
) -> DataFrame:
    """Find weeks in which a product sold for at most ``paid_percent`` of its list value, and compute the lift.

    The baseline is the non-promotion weeks with sales among the preceding ``lookback`` calendar weeks.
    """
    week_start = date_sub("day", weekday("day")).alias("week")
    daily_df = filter_not_null(_join_daily_list_prices(sales_df, snapshots_df), "price")
    weekly_df = daily_df.groupBy(PRODUCT, week_start).agg(
        F.sum("units").alias("units"),
        money_sum("paid").alias("paid"),
        money_sum(col("units") * col("price")).alias("list_value"),
    )

    is_promotion = (col("list_value") > 0) & (
        col("paid") * 100 <= col("list_value") * paid_percent
    )
    lookback_window = (
        Window.partitionBy(PRODUCT)
        .orderBy(unix_date("week"))
        .rangeBetween(-7 * lookback, -1)
    )
    baseline_weeks = count_if(~is_promotion).over(lookback_window).cast("int")

    def compute_lift(measure: str) -> Column:
        return safe_divide(
            col(measure) * baseline_weeks,
            F.sum(when(~is_promotion, col(measure))).over(lookback_window),
        )

    lift_columns = {
        "baseline_weeks": baseline_weeks,
        "unit_lift": compute_lift("units"),
        "sales_lift": compute_lift("paid"),
    }
    return weekly_df.withColumns(lift_columns).filter(is_promotion)


def fit_elasticities(
    sales_df: DataFrame, min_lines: int = 30, min_spread_percent: int = 5
) -> DataFrame:
    """Regress log quantity on log price (OLS) for each product with enough line items and price variation."""
    amount = col("amount")
    quantity = col("quantity")
    # 22 decimal places distinguish any two unit prices, so the min and max are exact. The integer and fractional
    # parts are separate struct fields because no decimal type has enough precision for both.
    remainder = amount % quantity
    exact_unit_price = struct(
        (amount - remainder) / quantity, remainder.cast("decimal(38,22)") / quantity
    )
    lines_df = filter_purchases(sales_df, PRODUCT).filter(amount > 0)
    lines_df = lines_df.withColumns(
        {"price": amount.cast("double") / quantity, "exact": exact_unit_price}
    )
    log_quantity = log(quantity)
    log_price = log("price")
    is_constant_quantity = F.min(quantity) == F.max(quantity)
    regression_df = lines_df.groupBy(PRODUCT).agg(
        count("*").alias("line_count"),
        F.min("price").alias("min_unit_price"),
        F.max("price").alias("max_unit_price"),
        when(is_constant_quantity, 0.0)
        .otherwise(regr_slope(log_quantity, log_price))
        .alias("elasticity"),
        when(is_constant_quantity, F.min(log_quantity))
        .otherwise(regr_intercept(log_quantity, log_price))
        .alias("intercept"),
        (max_by(amount, "exact") * min_by(quantity, "exact")).alias("highest"),
        (min_by(amount, "exact") * max_by(quantity, "exact")).alias("lowest"),
    )
    has_price_spread = col("highest") * 100 >= col("lowest") * (
        100 + min_spread_percent
    )
    return regression_df.filter(
        (col("line_count") >= min_lines) & has_price_spread
    ).drop("highest", "lowest")


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales by category and sub-category, which the fact table does not include.

    Uses current categories, which are null for unknown products. Monthly totals reconcile with the fact table.
    """
    return aggregate_sales_by_category(read_star(spark, data_dir))


def category_sales_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales by point-in-time category, so recategorizing a product does not restate history.

    Returns one row per month, category and sub-category, based on the product snapshots.
    """
    return aggregate_sales_by_historical_category(
        read_sales(spark, data_dir), read_table(spark, data_dir, PRODUCT_SNAPSHOTS)
    )


def top_products_per_store(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """List the best-selling products per store and month.

    Products are ranked by gross sales after returns. Ties are broken by ascending product ID, so ranks are unique.
    """
    return find_best_sellers(read_sales(spark, data_dir), places)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A (top 80% of sales), B (next 15%) or C (the rest).

    Returns one row per product with positive sales after returns, with its rank and cumulative share. A product
    that crosses a threshold is assigned to the higher class.
    """
    return classify_abc(read_sales(spark, data_dir))


def list_price_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each product's monthly discounts against the list price as of the sale date.

    Returns one row per product and month with purchases. The list price comes from the latest priced snapshot.
    Line items that predate the first priced snapshot are counted as unpriced and excluded from the amounts.
    """
    return compute_list_price_discounts(
        read_sales(spark, data_dir), read_table(spark, data_dir, PRODUCT_SNAPSHOTS)
    )


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each product's promotion weeks from the prices paid, and measure the sales uplift.

    Returns one row per product and week (keyed by its Monday) with a discount of at least 5%. A ``unit_lift`` of 2
    means twice the average units of the non-promotion weeks among the previous eight; it is null if there were none.
    """
    return find_promotion_weeks(
        read_sales(spark, data_dir), read_table(spark, data_dir, PRODUCT_SNAPSHOTS)
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand from the unit prices paid.

    Returns one row per product with at least 30 paid line items and a unit price spread of at least 5%. An
    ``elasticity`` of -2 means that a 1% higher price is associated with a 2% lower quantity.
    """
    return fit_elasticities(read_sales(spark, data_dir))
