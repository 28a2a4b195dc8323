"""Registry of the eleven models, with each one's layer, materialization (view or table) and dependencies."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import analytics, mart, staging
from tillhouse.models.star import StarSchema
from tillhouse.schemas import RAW_LAYER, RAW_TABLES, SALES
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse, qualify_name

DIMENSIONS = ("dim_customer", "dim_product", "dim_store")
_STAR_MODELS = ("stg_sales_transaction", *DIMENSIONS)


@dataclass(frozen=True)
class View:
    """A model that is computed on read. ``amount`` names its monetary column, if any.

    ``plan`` receives the query and a function that reads inputs by name, and may add hints to the query.
    """

    name: str
    layer: str | None
    query: str = field(repr=False)
    amount: str | None = None
    plan: Callable[[str, Callable[[str], DataFrame]], str] = lambda query, read: query

    @property
    def inputs(self) -> tuple[str, ...]:
        """The raw tables and models referenced by the query."""
        return tuple(
            dict.fromkeys(
                name for _, name, _, _ in Formatter().parse(self.query) if name
            )
        )

    def publish(self, warehouse: Warehouse, as_of: date | None = None) -> None:
        """Create or replace the view over its published inputs. Views ignore ``as_of``."""
        catalog_names = {name: get_catalog_name(name) for name in self.inputs}
        query = self.plan(self.query, lambda name: warehouse.table(catalog_names[name]))
        warehouse.replace_view(
            qualify_name(self.layer, self.name), query.format_map(catalog_names)
        )


@dataclass(frozen=True)
class Table:
    """A model that is materialized from the star schema once per build.

    It aggregates the fact without reading the fact view, but is only published if that view is.
    """

    name: str
    layer: str | None
    compute: Callable[[StarSchema, date | None], DataFrame]
    amount: str | None = None
    inputs: tuple[str, ...] = (*_STAR_MODELS, "fact_sales")

    def publish(self, warehouse: Warehouse, as_of: date | None = None) -> None:
        """Replace the table, preserving the existing data on failure."""
        df = self.compute(read_published_star(warehouse), as_of)
        warehouse.replace_table(qualify_name(self.layer, self.name), df)


Model = View | Table

# In topological order: every model comes after its dependencies.
MODELS: dict[str, Model] = {
    model.name: model
    for model in (
        View("stg_customers", "staging", staging.CUSTOMERS_VIEW),
        View("stg_products", "staging", staging.PRODUCTS_VIEW),
        View("stg_stores", "staging", staging.STORES_VIEW),
        View(
            "stg_sales_transaction", "staging", staging.SALES_VIEW, amount="total_price"
        ),
        View("dim_customer", "mart", mart.CUSTOMER_DIMENSION_VIEW),
        View("dim_product", "mart", mart.PRODUCT_DIMENSION_VIEW),
        View("dim_store", "mart", mart.STORE_DIMENSION_VIEW),
        View(
            "fact_sales",
            "mart",
            mart.SALES_FACT_VIEW,
            "gross_sales",
            mart.plan_fact_view,
        ),
        Table(
            "customer_features",
            "analytics",
            analytics.customer_feature_table,
            amount="monetary",
        ),
        View(
            "daily_sales_kpi",
            "analytics",
            analytics.DAILY_KPI_VIEW,
            "total_sales",
            analytics.plan_kpi_view,
        ),
        Table(
            "daily_store_sales",
            "analytics",
            lambda star, _: analytics.store_ranking(star),
            amount="total_sales",
        ),
    )
}


def get_catalog_name(name: str) -> str:
    """Return the catalog name of a raw table or model."""
    return qualify_name(RAW_LAYER if name in RAW_TABLES else MODELS[name].layer, name)


def get_upstream_names(name: str) -> set[str]:
    """Return ``name`` and the names of all models and raw tables it transitively depends on."""
    inputs = MODELS[name].inputs if name in MODELS else ()
    return {name}.union(*(get_upstream_names(source) for source in inputs))


def read_published_star(warehouse: Warehouse) -> StarSchema:
    """The star over the warehouse's published views."""
    return StarSchema(
        *(warehouse.table(get_catalog_name(name)) for name in _STAR_MODELS)
    )


def evaluate_view(name: str, overrides: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate a view without the catalog, substituting ``overrides`` for raw tables or other models."""
    if name in overrides:
        return overrides[name]
    view = MODELS[name]
    inputs = {source: evaluate_view(source, overrides) for source in view.inputs}
    return next(iter(inputs.values())).sparkSession.sql(
        view.plan(view.query, inputs.__getitem__), **inputs
    )


def evaluate_star_view(name: str, star: StarSchema) -> DataFrame:
    """Evaluate the fact or KPI view against the given star schema."""
    dimensions = dict(zip(DIMENSIONS, (star.customers, star.products, star.stores)))
    return evaluate_view(name, {SALES: star.sales, **dimensions})


def build_star(raw_tables: Mapping[str, DataFrame]) -> StarSchema:
    """Build the star schema from the four raw tables."""
    return StarSchema(
        raw_tables[SALES], *(evaluate_view(name, raw_tables) for name in DIMENSIONS)
    )


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Build the star schema from the raw tables in ``data_dir``."""
    return build_star(
        {table: read_table(spark, data_dir, table) for table in RAW_TABLES}
    )
