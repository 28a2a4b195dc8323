"""Predict product categories from product names. The model is a DataFrame of words, so any vocabulary size works."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    log1p,
    lower,
    md5,
    nullif,
    regexp_extract_all,
    struct,
    trim,
)

from tillhouse.functions.cells import as_text
from tillhouse.ingest.datasets import PRODUCTS
from tillhouse.operators.joins import lookup
from tillhouse.reports.lines import filter_not_null
from tillhouse.sources.tables import read_table

# Pseudo-count of counterexamples added to each word, which down-weights rare words.
_VOTE_SMOOTHING = 2


def _clean_category(category: Column) -> Column:
    return nullif(trim(category), lit(""))


def _words() -> Column:
    return explode(
        array_distinct(
            regexp_extract_all(lower("product_name"), lit(r"([\p{L}\p{N}]+)"))
        )
    )


def _top_category(weight_col: str) -> Column:
    return F.max(struct(weight_col, "category"))["category"]


def fit_word_votes(train_df: DataFrame) -> DataFrame:
    """Return each ``word`` with its most frequent ``category`` and a ``vote`` weight that increases with confidence."""
    confidence = F.max("names") / (F.sum("names") + _VOTE_SMOOTHING)
    # Integer sums do not depend on row order, so ties between categories are broken deterministically.
    vote = F.round(1e6 * confidence * -log1p(-confidence)).cast("long")
    return (
        train_df.select("category", _words().alias("word"))
        .groupBy("word", "category")
        .agg(count("*").alias("names"))
        .groupBy("word")
        .agg(_top_category("names").alias("category"), vote.alias("vote"))
    )


def predict_categories(products: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Add ``predicted_category`` by weighted vote of each name's words, falling back to the most common category."""
    train_df = filter_not_null(
        products.withColumn("category", _clean_category(col("category"))),
        "product_name",
        "category",
    )
    words = (
        inference_df.select("product_name")
        .distinct()
        .select(md5("product_name").alias("name"), _words().alias("word"))
    )
    predictions = (
        lookup(words, fit_word_votes(train_df), "word")
        .groupBy("name", "category")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("name")
        .agg(_top_category("votes").alias("winner"))
    )
    most_common = (
        train_df.groupBy("category").count().agg(_top_category("count")).scalar()
    )
    joined = lookup(
        inference_df.withColumn("name", md5("product_name")),
        predictions,
        "name",
        "left",
    )
    return joined.select(
        *inference_df.columns,
        coalesce("winner", most_common).alias("predicted_category")
    )


def get_products_to_classify(products: DataFrame, file_cells: DataFrame) -> DataFrame:
    """Return the file's distinct products that have a name and either no category or a new ID."""
    incoming = file_cells.select(
        as_text(col("product_id")).alias("product_id"),
        as_text(col("product_name")).alias("product_name"),
        _clean_category(as_text(col("category"))).alias("given_category"),
    )
    existing_ids = products.select("product_id", lit(True).alias("known")).distinct()
    flagged = lookup(
        filter_not_null(incoming, "product_id", "product_name"),
        existing_ids,
        "product_id",
        "left",
    )
    return (
        flagged.filter(col("given_category").isNull() | col("known").isNull())
        .drop("known")
        .distinct()
    )


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing categories in the product file and cross-check the categories of its new products.

    Returns one row per named product in the file that is new or has no category. The model is trained on the
    stored products and uses only the product name.
    """
    products = read_table(spark, data_dir, PRODUCTS.table)
    return predict_categories(
        products,
        get_products_to_classify(products, read_table(spark, data_dir, PRODUCTS.cells)),
    )
