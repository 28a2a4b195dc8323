"""Load a folder of store exports in one pass. Each file is parsed using its own header and loaded all-or-nothing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    transform,
    translate,
    when,
)

from tillhouse.ingest.datasets import SALES
from tillhouse.ingest.deliveries import OK, validate_headers, parse_records
from tillhouse.ingest.typed import TOTAL_OVERFLOW, total_overflows
from tillhouse.operators.joins import lookup
from tillhouse.sources.chunks import list_files
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tsv import (
    BROKEN_QUOTING,
    EMPTY_FILE,
    INVALID_UTF8,
    first_record_error,
    parse_header,
    read_records,
)
from tillhouse.sources.warehouse import Warehouse

LANDED_SALES_TABLE = "raw.landed_sales"
REJECTED_EXPORTS_TABLE = "quarantine.refused_exports"


def _validate_headers(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    # A quoted column name may contain a tab. Replacing it with a space is safe: either is stripped or matches no column.
    names = transform(
        parse_header(col("text")), lambda name: translate(name, "\t", " ")
    )
    headers_df = records_df.filter("is_header").select(
        "file", "is_header", array_join(names, "\t").alias("header_text")
    )
    metadata_columns = {
        "file_id": col("file"),
        "dataset": lit(SALES.name),
        "delivered_at": col("modificationTime"),
    }
    verdict = when(isnull("is_header"), EMPTY_FILE).when(
        isnull("header_text"), BROKEN_QUOTING
    )
    validated_df = validate_headers(
        files_df.join(headers_df, "file", "left").withColumns(metadata_columns)
    )
    return validated_df.withColumn("verdict", verdict.otherwise(col("verdict")))


def load_landing_folder(
    warehouse: Warehouse, folder: str, note_columns: Sequence[str] = ("till_note",)
) -> DataFrame:
    """Overwrite ``raw.landed_sales`` with the lines of all valid sales files in a folder, and return it.

    Each row has its source ``file``, the raw sales columns and the free-text ``note_columns``. Files may differ in
    columns, line endings and compression. A file that the nightly load would reject contributes no rows, and is listed
    with a ``cause`` and an ``example`` in ``quarantine.refused_exports``. Zero-byte files are skipped.
    """
    records_df = read_records(warehouse.spark, folder)
    files_df = materialize(
        _validate_headers(list_files(warehouse.spark, folder), records_df)
    )

    data_df = records_df.filter(~col("is_header") | ~col("is_utf8"))
    data_df = data_df.withColumnsRenamed({"file": "file_id", "text": "record_text"})
    parsed_df = parse_records(
        files_df.filter(col("verdict") == OK),
        data_df,
        [*SALES.columns_read, *note_columns],
    )
    error = coalesce(
        when(~col("is_utf8"), INVALID_UTF8),
        "fault",
        when(total_overflows(), TOTAL_OVERFLOW),
    )
    error_columns = {
        "fault": error,
        "text": when(error.isNotNull(), col("record_text")),
        "file": col("file_id"),
    }
    sales_df = materialize(
        parsed_df.withColumns(error_columns).select(
            "file", *SALES.schema.names, *note_columns, "fault", "text"
        )
    )

    record_errors_df = (
        sales_df.filter(isnotnull("fault"))
        .groupBy("file")
        .agg(first_record_error().alias("first"))
    )
    header_errors_df = files_df.filter(col("verdict") != OK).select(
        "file", "verdict", "header_text"
    )
    errors_df = header_errors_df.union(
        record_errors_df.select("file", "first.fault", "first.example")
    ).toDF("file", "cause", "example")
    rejected_df = warehouse.replace_table(REJECTED_EXPORTS_TABLE, errors_df)
    accepted_df = lookup(
        sales_df.drop("fault", "text"), rejected_df.select("file"), "file", "left_anti"
    )
    return warehouse.replace_table(LANDED_SALES_TABLE, accepted_df)
