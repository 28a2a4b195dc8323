"""Customer erasure requests: delete the customer rows and null the id on their sales, preserving revenue totals."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from tillhouse.models.registry import (
    MODELS,
    View,
    get_catalog_name,
    read_published_star,
)
from tillhouse.models.star import (
    CUSTOMER,
    PRODUCT,
    STORE,
    find_duplicate_ids,
    join_multiplicity,
)
from tillhouse.operators.joins import lookup, with_known_size
from tillhouse.plans.build import publish_models, published_models
from tillhouse.schemas import CUSTOMERS, RAW_TABLES, SALES
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.stored import read_parquet_recursive
from tillhouse.sources.warehouse import Warehouse

_STAGED_SALES = "stg_sales_transaction"
_FACT = "fact_sales"


class ErasureIncomplete(RuntimeError):
    """Raised when the raw tables and models are clean but files in ``folders`` still contain an erased id."""

    def __init__(self, folders: Sequence[str]):
        super().__init__(f"Erased customers are still named in {', '.join(folders)}")
        self.folders = list(folders)


def _list_customer_tables(warehouse: Warehouse) -> list[str]:
    """List the published raw tables and models that have a customer id column."""
    published_names = (
        name for name in (*RAW_TABLES, *MODELS) if warehouse.has(get_catalog_name(name))
    )
    return [
        name
        for name in published_names
        if CUSTOMER in warehouse.table(get_catalog_name(name)).columns
    ]


def _count_sales_rows(warehouse: Warehouse, erased_ids_df: DataFrame) -> DataFrame:
    """Compute row counts for the raw sales, their staging view and the fact in one scan of the raw sales.

    Staging has one row per sales line, while the fact fans out on duplicate dimension ids. Lines are aggregated
    by customer first, so the join never shuffles individual lines, however many ids are erased.
    """
    star = replace(
        read_published_star(warehouse), sales=warehouse.table(get_catalog_name(SALES))
    )
    customer_counts_df = (
        star.lines(PRODUCT, STORE)
        .groupBy(CUSTOMER)
        .agg(count("*").alias("lines"), F.sum("copies").alias("copies"))
    )
    customer_counts_df = lookup(
        customer_counts_df,
        with_known_size(find_duplicate_ids(star.customers, CUSTOMER)),
        CUSTOMER,
        "left",
    )
    row_counts = {
        SALES: col("lines"),
        _STAGED_SALES: col("lines"),
        _FACT: col("copies") * join_multiplicity(),
    }
    metric_filters = {
        "rows": lit(True),
        "hits": col("erased"),
        "null_ids": isnull(CUSTOMER),
    }

    def build_counts_struct(table: str) -> Column:
        sums = (
            zeroifnull(F.sum(when(condition, row_counts[table]))).alias(name)
            for name, condition in metric_filters.items()
        )
        return struct(*sums).alias(table)

    totals_df = lookup(customer_counts_df, erased_ids_df, CUSTOMER, "left").select(
        *map(build_counts_struct, row_counts)
    )
    return totals_df.unpivot([], totals_df.columns, "name", "counts").select(
        "name", "counts.*"
    )


def _count_customer_rows(
    warehouse: Warehouse, erased_ids_df: DataFrame, one_sales_pass: bool = False
) -> DataFrame:
    """Count the ``rows``, rows with an erased id (``hits``) and ``null_ids`` of each table with customer ids.

    Each table is read as published, unless ``one_sales_pass`` is set, which counts the sales views from their inputs.
    """

    def count_rows(name: str) -> DataFrame:
        flagged_df = lookup(
            warehouse.table(get_catalog_name(name)), erased_ids_df, CUSTOMER, "left"
        )
        return flagged_df.select(
            lit(name), count("*"), count("erased"), count_if(isnull(CUSTOMER))
        )

    names = _list_customer_tables(warehouse)
    if one_sales_pass and _FACT in names:
        other_names = [
            name for name in names if name not in (SALES, _STAGED_SALES, _FACT)
        ]
        count_dfs = [
            *map(count_rows, other_names),
            _count_sales_rows(warehouse, erased_ids_df),
        ]
    else:
        count_dfs = [*map(count_rows, names)]
    return materialize(
        reduce(DataFrame.union, count_dfs).toDF("name", "rows", "hits", "null_ids")
    )


def _erase_from_raw_tables(
    warehouse: Warehouse, erased_ids_df: DataFrame
) -> dict[str, DataFrame]:
    sales_df, customers_df = (
        warehouse.table(get_catalog_name(name)) for name in (SALES, CUSTOMERS)
    )
    masked_id = when(isnull("erased"), col(CUSTOMER))
    return {
        SALES: lookup(sales_df, erased_ids_df, CUSTOMER, "left")
        .withColumn(CUSTOMER, masked_id)
        .select(*sales_df.columns),
        CUSTOMERS: lookup(customers_df, erased_ids_df, CUSTOMER, "anti"),
    }


def _get_current_folders(warehouse: Warehouse, names: Iterable[str]) -> set[str]:
    """Return the current data folders of the tables in ``names``, formatted as in ``_metadata.file_path``."""
    tables = (
        warehouse.table(get_catalog_name(name))
        for name in names
        if not isinstance(MODELS.get(name), View)
    )
    return {
        file.replace(":///", ":/", 1).rpartition("/")[0]
        for table in tables
        for file in table.inputFiles()
    }


def _find_folders_with_erased_ids(
    warehouse: Warehouse, erased_ids_df: DataFrame, clean_tables: Iterable[str]
) -> list[str]:
    """Search the customer ids of every Parquet file in the warehouse, whichever job or run wrote it.

    The current files of the tables that a census has just found ``clean`` are not read a second time.
    """
    scanned_df = read_parquet_recursive(
        warehouse.spark, warehouse.location, f"{CUSTOMER} string"
    )
    for folder in _get_current_folders(warehouse, clean_tables):
        scanned_df = scanned_df.filter(
            col("_metadata.file_path")
            != concat(lit(f"{folder}/"), "_metadata.file_name")
        )
    id_locations_df = scanned_df.select(
        CUSTOMER, regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
    )
    folders_df = (
        lookup(id_locations_df, erased_ids_df, CUSTOMER, "semi")
        .select("folder")
        .distinct()
    )
    return sorted(unquote(folder) for (folder,) in folders_df.collect())


def erase_customers(
    warehouse: Warehouse, ids_df: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Erase each ``customer_id`` in ``ids_df`` from the raw layer and rebuild the models as of the given date.

    ``ids_df`` can be any size. Ids are matched exactly; null, unknown and duplicate ids are harmless. Returns the
    total and matching row counts, before and after, for each published table and view with customer ids. Each
    table is replaced atomically and raw tables without a match are not rewritten, so the operation is idempotent
    and a rerun completes an interrupted erasure.

    Superseded files are deleted if this application wrote them. All files are then scanned, and
    :class:`ErasureIncomplete` lists the folders that still contain an erased id: superseded writes from earlier
    runs, which your retention tool must delete, and other jobs' tables, which those jobs must rebuild. Only columns
    named ``customer_id`` are scanned, so the raw text of rejected records and streaming state are not covered.
    """
    if ids_df.select(CUSTOMER).dtypes != [(CUSTOMER, "string")]:
        raise ValueError(
            "The ids to erase must be text: as numbers, 7 and 007 would be one customer."
        )
    warehouse.attach_stored()
    scratch_folder = create_scratch_folder(warehouse.spark, "erased")
    try:
        erased_ids_df = materialize(
            ids_df.select(CUSTOMER, lit(True).alias("erased")).dropna().distinct(),
            scratch_folder,
        )
        cleaned_tables = _erase_from_raw_tables(warehouse, erased_ids_df)
        before_df = _count_customer_rows(warehouse, erased_ids_df, one_sales_pass=True)
        match_counts = dict(before_df.select("name", "hits").collect())
        for name, cleaned_df in cleaned_tables.items():
            if match_counts[name]:
                warehouse.replace_table(get_catalog_name(name), cleaned_df)
        published_models(publish_models(warehouse, as_of))
        for name in _list_customer_tables(warehouse):
            warehouse.storage(get_catalog_name(name)).expire_own_writes(commits_kept=1)
        after_df = _count_customer_rows(warehouse, erased_ids_df).toDF(
            "name", "rows_after", "hits_after", "null_ids_after"
        )
        clean_tables = [row.name for row in after_df.collect() if not row.hits_after]
        if folders := _find_folders_with_erased_ids(
            warehouse, erased_ids_df, clean_tables
        ):
            raise ErasureIncomplete(folders)
    finally:
        scratch_folder.remove()
    report_df = after_df.join(
        before_df.drop("null_ids").toDF("name", "rows_before", "hits_before"),
        "name",
        "left",
    ).fillna(0)
    return report_df.select(
        "name",
        "rows_before",
        "rows_after",
        "hits_before",
        "hits_after",
        "null_ids_after",
    )
