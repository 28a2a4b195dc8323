"""Aggregate the sales fact without materializing it.

A sales line produces one fact row per combination of matching dimension rows. Sums depend only on this
join multiplicity, which is 1 except for the few ids that are duplicated in a dimension. Aggregates
therefore join sales to the duplicate ids instead of the three full dimensions, and weight each line
by its multiplicity (``copies``). Distinct counts need no dimension join at all.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillhouse.functions.measures import LINE_MONEY, line_gross, money_sum
from tillhouse.operators.joins import lookup, salted_lookup, with_known_size

CUSTOMER, PRODUCT, STORE = DIMENSION_KEYS = ("customer_id", "product_id", "store_id")


@dataclass(frozen=True)
class StarSchema:
    """Sales lines (raw or staged, batch or streaming) and the three dimensions."""

    sales: DataFrame
    customers: DataFrame
    products: DataFrame
    stores: DataFrame

    def dimension(self, key: str) -> DataFrame:
        """Return the dimension referenced by the foreign key column ``key``."""
        return {CUSTOMER: self.customers, PRODUCT: self.products, STORE: self.stores}[
            key
        ]

    def listings(self, key: str, *attributes: str) -> DataFrame:
        """Count dimension rows per non-null id and any given ``attributes``, as ``listed``."""
        return _count_dimension_rows(self.dimension(key), key, *attributes)

    def lines(self, *keys: str) -> DataFrame:
        """Return sales lines with ``gross_sales`` and their join multiplicity (``copies``) over the given dimensions.

        Omit any dimension that is joined after aggregation, when there are far fewer rows.
        """
        join_fn: Callable[..., DataFrame] = (
            salted_lookup if self.sales.isStreaming else lookup
        )
        lines = self.sales.withColumns(
            {"gross_sales": line_gross(LINE_MONEY), "copies": lit(1).cast("long")}
        )
        for key in keys:
            lines = join_fn(
                lines,
                with_known_size(find_duplicate_ids(self.dimension(key), key)),
                key,
                "left",
            )
            lines = lines.withColumn(
                "copies", col("copies") * join_multiplicity()
            ).drop("listed")
        return lines


def _count_dimension_rows(
    dimension: DataFrame, key: str, *attributes: str
) -> DataFrame:
    return (
        dimension.filter(col(key).isNotNull())
        .groupBy(key, *attributes)
        .agg(count("*").alias("listed"))
    )


def find_duplicate_ids(dimension: DataFrame, key: str) -> DataFrame:
    """Return the ids that are duplicated in a dimension, with their row count as ``listed``."""
    return _count_dimension_rows(dimension, key).filter(col("listed") > 1)


def join_multiplicity() -> Column:
    """Return the number of fact rows per line after a left join to :meth:`StarSchema.listings`; 1 if unmatched."""
    return coalesce("listed", lit(1))


def fact_sales_sum() -> Column:
    """Return the fact's total gross sales as a weighted sum over :meth:`StarSchema.lines`."""
    gross = col("gross_sales")
    multiplicity = col("copies")
    return money_sum(when(multiplicity == 1, gross).otherwise(gross * multiplicity))


def fact_quantity_sum() -> Column:
    """Return the fact's total quantity as a weighted sum over :meth:`StarSchema.lines`."""
    return F.sum(col("quantity") * col("copies"))


def fact_totals() -> list[Column]:
    """Return the ``total_sales`` and ``total_qty`` aggregates over :meth:`StarSchema.lines`."""
    return [
        fact_sales_sum().alias("total_sales"),
        fact_quantity_sum().alias("total_qty"),
    ]
