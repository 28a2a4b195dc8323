"""One job per model. Each publishes the model and its dependencies from a raw data directory and returns it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tillhouse.models.registry import MODELS, get_catalog_name, get_upstream_names
from tillhouse.schemas import RAW_TABLES
from tillhouse.sources.warehouse import Warehouse


def publish_model(
    spark: SparkSession,
    data_dir: str,
    model_name: str,
    as_of: date | None = None,
    location: str | None = None,
) -> DataFrame:
    """Attach ``data_dir`` as the raw layer, publish a model and its upstream models, and return its rows."""
    upstream_names = get_upstream_names(model_name)
    warehouse = Warehouse(spark, location)
    warehouse.attach_raw(
        data_dir, [table for table in RAW_TABLES if table in upstream_names]
    )
    for model in MODELS.values():
        if model.name in upstream_names:
            model.publish(warehouse, as_of)
    return warehouse.table(get_catalog_name(model_name))


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``staging.stg_customers``: all raw customers, with city and gender trimmed and gender upper-cased."""
    return publish_model(spark, data_dir, "stg_customers")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``staging.stg_products``: all raw products, with trimmed categories and full-precision prices."""
    return publish_model(spark, data_dir, "stg_products")


def stg_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``staging.stg_stores``: all raw stores, with values unchanged."""
    return publish_model(spark, data_dir, "stg_stores")


def stg_sales_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``staging.stg_sales_transaction``: all sales lines, with unit prices and totals rounded to cents."""
    return publish_model(spark, data_dir, "stg_sales_transaction")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """``mart.dim_customer``: who buys."""
    return publish_model(spark, data_dir, "dim_customer")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``mart.dim_product``: the product dimension, with categories and list price."""
    return publish_model(spark, data_dir, "dim_product")


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``mart.dim_store``: the store dimension."""
    return publish_model(spark, data_dir, "dim_store")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """``mart.fact_sales``: every sales line with its gross sales, customer, product and store.

    A line gives one row per combination of dimension rows that have its ids, so a repeated id multiplies it.
    Where an id is null or unknown, the line stays and those attributes are null.
    """
    return publish_model(spark, data_dir, "fact_sales")


def customer_features(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    location: str | None = None,
) -> DataFrame:
    """``analytics.customer_features``: tenure, recency, frequency and spend; by default as of today.

    One row per row of the customer dimension. ``frequency`` counts distinct receipts and ``monetary`` sums the
    fact's gross sales. A customer without sales has nulls, not zeros.
    """
    return publish_model(spark, data_dir, "customer_features", as_of, location)


def daily_sales_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``analytics.daily_sales_kpi``: daily sales, units, customers and averages, with null dates last.

    Returns are netted against the day they occur. Customer and receipt counts are exact, and an average is
    null unless its denominator (units or receipts) is positive.
    """
    return publish_model(spark, data_dir, "daily_sales_kpi")


def daily_store_sales(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish ``analytics.daily_store_sales``: each store's daily sales and rank, ordered by date and rank.

    Ties share a rank and leave a gap, and null totals rank first. A store with two names in the dimension
    gets a row for each.
    """
    ranking = publish_model(spark, data_dir, "daily_store_sales", location=location)
    return ranking.orderBy(asc_nulls_last("date"), "sales_rank_in_day")
