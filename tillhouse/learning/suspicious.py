"""Anomaly scoring of receipts for loss prevention.

Each signal is a z-score for one aspect of a receipt, or 0 if that aspect is not unusual. The baselines
are means and standard deviations of log-transformed values, estimated from the same sales data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    rint,
    signum,
    sqrt,
    stddev_pop,
    struct,
    to_json,
    var_pop,
    when,
)

from tillhouse.functions.measures import line_amount, money_sum_or_zero
from tillhouse.models.star import CUSTOMER, PRODUCT, STORE
from tillhouse.operators.joins import with_hash_join_hint, lookup, with_known_size
from tillhouse.reports.lines import filter_not_null, filter_purchases
from tillhouse.schemas import PRODUCTS, WALK_IN_CUSTOMER
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_sales, read_table

RECEIPT_KEY = ("transaction_id", "transaction_date", STORE, CUSTOMER)
SIGNALS = ("quantity", "price", "mismatch", "store_value", "customer_value", "returns")

# Lower bounds on the standard deviation, so a short or constant history does not cause false positives.
_MIN_QUANTITY_SPREAD = 0.5
_MIN_PRICE_SPREAD = 0.15
_MIN_VALUE_SPREAD = 0.6
# Signal value for a line with a non-zero amount whose quantity is zero or has the opposite sign.
_MISMATCH_SCORE = 3.0
_MIN_OTHER_RECEIPTS = 3


def _log_units() -> Column:
    return log(F.abs(col("quantity").cast("double")))


def _log_unit_price() -> Column:
    """Return the log of the unit price, treating a zero amount as one cent."""
    return log(when(col("amount") == 0, 0.01).otherwise(F.abs("amount"))) - _log_units()


def _round_to_thousandths(value: Column) -> Column:
    """Round to three decimals, avoiding the string conversion that ``F.round`` performs on doubles."""
    return rint(value * 1000) / 1000


def _z_score(deviation: Column, stddev: Column | str, min_stddev: float) -> Column:
    return deviation / greatest(stddev, lit(min_stddev))


def compute_product_baselines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's baseline log quantity and log unit price. The list price counts as one extra sale."""
    observations = (
        filter_purchases(sales, PRODUCT)
        .filter(col("amount") > 0)
        .select(PRODUCT, _log_units(), _log_unit_price())
    )
    list_prices = products.filter(col("price") > 0).select(
        PRODUCT, lit(None), log("price")
    )
    return (
        observations.union(list_prices)
        .toDF(PRODUCT, "units", "price")
        .groupBy(PRODUCT)
        .agg(
            avg("units").alias("usual_units"),
            stddev_pop("units").alias("units_spread"),
            avg("price").alias("usual_price"),
            stddev_pop("price").alias("price_spread"),
        )
    )


def _aggregate_receipts(sales: DataFrame, baselines: DataFrame) -> DataFrame:
    """Aggregate to one row per receipt, with its totals and the maximum of each line-level signal.

    Line-level signals are shuffled, so they are encoded as integer thousandths, which compress far better than doubles.
    """
    amount = col("amount")
    quantity_z_score = _z_score(
        _log_units() - col("usual_units"), "units_spread", _MIN_QUANTITY_SPREAD
    )
    price_z_score = _z_score(
        F.abs(_log_unit_price() - col("usual_price")), "price_spread", _MIN_PRICE_SPREAD
    )
    lines = filter_not_null(sales, "transaction_id").withColumn("amount", line_amount())
    lines = lookup(lines, with_hash_join_hint(baselines), PRODUCT, "left").select(
        *RECEIPT_KEY,
        amount,
        rint(quantity_z_score * 1000).cast("long").alias("many"),
        rint(price_z_score * 1000).cast("long").alias("off_price"),
        ((amount != 0) & (signum(amount) != signum("quantity"))).alias("mismatched"),
        lit(True).alias("is_line"),
    )
    line_signals = lines.unionByName(
        _score_product_returns(sales), allowMissingColumns=True
    )
    return line_signals.groupBy(*RECEIPT_KEY).agg(
        F.count("is_line").alias("line_count"),
        money_sum_or_zero(amount).alias("receipt_value"),
        money_sum_or_zero(when(amount < 0, -amount)).alias("refunded"),
        (F.max("many") / 1000).alias("quantity"),
        (F.max("off_price") / 1000).alias("price"),
        F.max(when(col("mismatched"), _MISMATCH_SCORE)).alias("mismatch"),
        F.max("surplus").alias("product_returns"),
    )


def _poisson_z_score(observed: Column, expected: Column) -> Column:
    """Return the z-score of an observed count of rare events against its expected value."""
    return (observed - expected) / sqrt(expected + 1)


def _score_product_returns(sales: DataFrame) -> DataFrame:
    """Score each refund line by how far its store's refunds of the product exceed the chain-wide rate (``surplus``)."""
    is_refund = line_amount() < 0
    count_aggs = F.count("*").alias("lines"), count_if(is_refund).alias("refunds")
    valid_lines = filter_not_null(sales, STORE, PRODUCT)
    store_product_counts = (
        valid_lines.groupBy(STORE, PRODUCT).agg(*count_aggs).filter(col("refunds") > 0)
    )
    refund_rates = valid_lines.groupBy(PRODUCT).agg(
        (count_if(is_refund) / F.count("*")).alias("rate")
    )
    refund_z_score = _poisson_z_score(col("refunds"), col("lines") * col("rate")).alias(
        "surplus"
    )
    refund_scores = lookup(store_product_counts, refund_rates, PRODUCT).select(
        STORE, PRODUCT, refund_z_score
    )
    return lookup(
        filter_not_null(sales, "transaction_id").filter(is_refund),
        refund_scores,
        [STORE, PRODUCT],
    ).select(*RECEIPT_KEY, "surplus")


def _compute_receipt_stats(receipts: DataFrame, key: str, output_col: str) -> DataFrame:
    """Compute receipt and refund counts and the mean and variance of receipt size, per store or customer."""
    stats = struct(
        F.count("*").alias("receipts"),
        count_if(col("refunded") > 0).alias("refunds"),
        avg("size").alias("mean"),
        var_pop("size").alias("variance"),
    )
    return receipts.groupBy(key).agg(stats.alias(output_col))


def _leave_one_out_z_score(stats: Column) -> Column:
    """Return the z-score of a receipt's size against the other receipts, since an outlier skews a small sample."""
    count = stats["receipts"]
    deviation = col("size") - stats["mean"]
    scale = count / (count - 1)
    stddev = sqrt(
        greatest(
            scale * (stats["variance"] - deviation * deviation / (count - 1)), lit(0.0)
        )
    )
    return when(
        count > _MIN_OTHER_RECEIPTS,
        _z_score(deviation * scale, stddev, _MIN_VALUE_SPREAD),
    )


def score_receipts(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return each receipt with its signals, their Euclidean norm as ``score``, and the strongest as ``reason``.

    The signals are: a line with an unusual ``quantity`` or ``price`` for its product, or a sign ``mismatch`` between
    amount and quantity; a high value for the store or the customer; and unusually frequent ``returns`` for the
    customer, or for the product in that store. For returns, all anonymous receipts from one store and day count as
    one customer. A reused transaction ID is scored once per use.
    """
    receipts = materialize(
        _aggregate_receipts(
            sales, with_known_size(compute_product_baselines(sales, products))
        )
    )
    is_identified = col(CUSTOMER) != WALK_IN_CUSTOMER
    anonymous_key = to_json(struct(STORE, "transaction_date"))
    buyer_key = when(is_identified, col(CUSTOMER)).otherwise(anonymous_key)
    absolute_value = col("receipt_value") + 2 * col("refunded")
    log_size = log1p(absolute_value)
    stats_input = receipts.withColumns({"buyer": buyer_key, "size": log_size})
    # Joining on buyer shuffles the receipts, so add other columns afterwards to keep the shuffle small.
    enriched = lookup(
        receipts.withColumn("buyer", buyer_key),
        _compute_receipt_stats(stats_input, "buyer", "customer"),
        "buyer",
        "left",
    )
    enriched = lookup(
        enriched.withColumn("size", log_size),
        with_known_size(_compute_receipt_stats(stats_input, STORE, "store")),
        STORE,
        "left",
    )

    store_stats = col("store")
    customer_stats = col("customer")
    returns_z_score = _poisson_z_score(
        customer_stats["refunds"],
        customer_stats["receipts"] * store_stats["refunds"] / store_stats["receipts"],
    )
    raw_signals = {
        "store_value": _leave_one_out_z_score(store_stats),
        "customer_value": when(is_identified, _leave_one_out_z_score(customer_stats)),
        "returns": when(
            col("refunded") > 0, greatest(returns_z_score, "product_returns")
        ),
    }
    signals = {
        f"{name}_signal": _round_to_thousandths(greatest(name, lit(0.0)))
        for name in SIGNALS
    }
    top_signal = greatest(
        *(struct(col(f"{name}_signal").alias("value"), lit(name)) for name in SIGNALS)
    )
    score = _round_to_thousandths(sqrt(sum(col(name) * col(name) for name in signals)))
    return (
        enriched.withColumns(raw_signals)
        .withColumns(signals)
        .withColumns({"score": score, "reason": when(score > 0, top_signal["col2"])})
        .select(
            *RECEIPT_KEY,
            "line_count",
            "receipt_value",
            "refunded",
            *signals,
            "score",
            "reason",
        )
    )


def suspicious_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every receipt by how anomalous it is for its store, products and customer.

    Returns one row per receipt, with one column per signal. Review the highest ``score`` first; ``reason`` names
    the strongest signal. A high score warrants investigation but is not proof of fraud.
    """
    return score_receipts(
        read_sales(spark, data_dir), read_table(spark, data_dir, PRODUCTS)
    )
