"""A star schema with sequential surrogate keys that are stable across reloads, and no orphaned or fanned-out sales.

Every id seen in a load, whether in a dimension or only in the sales, becomes a permanent dimension *member*. Sales
with a null id map to member 0. A member's ``status`` is ``listed`` while it is in the source dimension, ``retired``
once it has been removed, and ``inferred`` if it has never appeared there.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when, zeroifnull

from tillhouse.ingest.datasets import CUSTOMERS, PRODUCTS, STORES
from tillhouse.ingest.load import sound_rows
from tillhouse.operators.joins import with_hash_join_hint, lookup
from tillhouse.operators.ordered import running_sums
from tillhouse.plans.merges import sales_merge
from tillhouse.schemas import RAW_TABLES, SALES
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse

KEYED_FACT_TABLE = "keyed.fact_sales"
DIMENSIONS = {"customer": CUSTOMERS, "product": PRODUCTS, "store": STORES}


def _dimension_table_name(dimension: str) -> str:
    return f"keyed.dim_{dimension}"


def upsert_dimension(
    existing_df: DataFrame | None,
    source_df: DataFrame,
    sales_ids_df: DataFrame,
    load: int,
) -> DataFrame:
    """Return the dimension after upserting ``source_df``, whose first column is the id. New ids get keys in id order."""
    natural_key, *attributes = source_df.columns
    if existing_df is None:
        unknown_member = {
            "member_key": col("id"),
            "id": lit(None).cast("string"),
            "first_load": lit(load),
        }
        null_attributes = {
            name: lit(None).cast(source_df.schema[name].dataType) for name in attributes
        }
        existing_df = source_df.sparkSession.range(1, numPartitions=1).withColumns(
            unknown_member | {"status": lit("no_id")} | null_attributes
        )
    ids_df = (
        source_df.select(natural_key)
        .union(sales_ids_df)
        .toDF("id")
        .filter(isnotnull("id"))
        .distinct()
    )
    new_ids_df = materialize(
        ids_df.join(existing_df, "id", "left_anti").withColumn("members", lit(1))
    )
    next_key = col("members_so_far") + existing_df.agg(F.max("member_key")).scalar()
    new_members_df = running_sums(new_ids_df, ["id"], ["members"]).select(
        next_key, "id", lit(load), lit("inferred")
    )
    members_df = existing_df.unionByName(
        new_members_df.toDF("member_key", "id", "first_load", "status"),
        allowMissingColumns=True,
    )

    deduplicated_df = source_df.groupBy(col(natural_key).alias("id")).agg(
        F.max(struct(*attributes)).alias("listed")
    )
    is_listed = isnotnull("listed")
    status = col("status")
    return members_df.join(deduplicated_df, "id", "left").select(
        "member_key",
        "id",
        "first_load",
        when(is_listed, "listed")
        .when(status == "listed", "retired")
        .otherwise(status)
        .alias("status"),
        *(
            when(is_listed, col("listed")[name]).otherwise(col(name)).alias(name)
            for name in attributes
        ),
    )


def load_keyed_star(
    warehouse: Warehouse, raw: Mapping[str, DataFrame], load: int
) -> None:
    """Upsert the dimensions from the four raw tables, then overwrite the fact table with their sales.

    Members are never deleted and the dimensions are published first, so referential integrity always holds and an
    interrupted load can safely be rerun.
    """

    def update_dimension(dimension: str) -> DataFrame:
        dataset = DIMENSIONS[dimension]
        storage = warehouse.storage(_dimension_table_name(dimension))
        existing_df = storage.read() if storage.exists() else None
        members_df = upsert_dimension(
            existing_df, raw[dataset.table], raw[SALES].select(dataset.id_column), load
        )
        return warehouse.replace_table(_dimension_table_name(dimension), members_df)

    fact_df = raw[SALES]
    for dimension, members_df in zip(
        DIMENSIONS,
        run_concurrently(
            warehouse.spark, [partial(update_dimension, d) for d in DIMENSIONS]
        ),
    ):
        id_column = DIMENSIONS[dimension].id_column
        key_column = f"{dimension}_key"
        key_map_df = with_hash_join_hint(
            members_df.select("id", "member_key").toDF(id_column, key_column)
        )
        fact_df = lookup(fact_df, key_map_df, id_column, "left").fillna({key_column: 0})
    fact_columns = ["transaction_id", "transaction_date", "quantity", "total_price"]
    warehouse.replace_table(
        KEYED_FACT_TABLE,
        fact_df.select(*(f"{name}_key" for name in DIMENSIONS), *fact_columns),
    )


def count_member_usage(warehouse: Warehouse) -> DataFrame:
    """Return every member of the stored star schema with its ``dimension`` and fact row count."""

    def count_usage(dimension: str) -> DataFrame:
        line_counts_df = (
            warehouse.table(KEYED_FACT_TABLE)
            .groupBy(col(f"{dimension}_key").alias("member_key"))
            .count()
        )
        members_df = warehouse.table(_dimension_table_name(dimension)).join(
            line_counts_df, "member_key", "left"
        )
        usage_df = members_df.withColumns(
            {"dimension": lit(dimension), "line_count": zeroifnull("count")}
        )
        return usage_df.select(
            "dimension", "member_key", "id", "first_load", "status", "line_count"
        )

    return reduce(DataFrame.union, map(count_usage, DIMENSIONS))


def surrogate_key_star(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the raw tables and then the next files into a star schema with surrogate keys, and list its members.

    The dimension files replace their tables, and the sales file is merged into the sales. Returns one row per member,
    with the load that added it, its status and its row count in ``keyed.fact_sales``.
    """
    warehouse = Warehouse(spark, location)
    raw = {table: read_table(spark, data_dir, table) for table in RAW_TABLES}
    readers = {
        d.table: partial(sound_rows, spark, data_dir, d, otherwise=raw[d.table])
        for d in DIMENSIONS.values()
    }
    readers[SALES] = partial(sales_merge, spark, data_dir, warehouse.location)
    _, *refreshed_dfs = run_concurrently(
        spark, [partial(load_keyed_star, warehouse, raw, 1), *readers.values()]
    )
    load_keyed_star(warehouse, dict(zip(readers, refreshed_dfs)), 2)
    return count_member_usage(warehouse)
