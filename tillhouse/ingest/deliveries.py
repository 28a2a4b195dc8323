"""Validate and load the many small files delivered by branches in a single pass.

``deliveries`` has one row per file with its header line, and ``delivery_records`` has one row per record.
Each file is parsed using its own header, and is accepted or rejected as a whole.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    explode,
    get,
    least,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    when,
)

from tillhouse.functions.records import split_record
from tillhouse.ingest.datasets import DATASETS, SALES, Dataset
from tillhouse.ingest.typed import (
    BAD_DATE,
    BAD_QUANTITY,
    DATE_COLUMNS,
    replace_null_tokens,
    extract_fields,
    cast_columns,
)
from tillhouse.operators.joins import lookup
from tillhouse.schemas import DELIVERIES, DELIVERY_RECORDS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_table
from tillhouse.sources.tsv import BROKEN_QUOTING, TOO_MANY_FIELDS, detect_format_error
from tillhouse.sources.warehouse import Warehouse

OK = "ok"
QUARANTINE_TABLE = "quarantine.delivery_bad_records"
REJECTED_FILES_TABLE = "quarantine.refused_sales_files"
DELIVERED_SALES_TABLE = "raw.delivered_sales"

# Match the whitespace that Python's str.strip removes, so headers are normalized as in the nightly load.
_SPACE = r"[\s\x1c-\x1f&&[^\t]]"
_HEADER_PADDING = (
    rf"(?U)(?={_SPACE})(?:(?<![^\t]){_SPACE}++|(?<!{_SPACE}){_SPACE}++(?![^\t]))"
)


def filter_by_dataset(files_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the files that belong to ``dataset``."""
    return files_df.filter(col("dataset") == dataset.name)


def _lookup_by_dataset(get_values: Callable[[Dataset], Sequence[str]]) -> Column:
    cases = [
        when(col("dataset") == d.name, lit(list(get_values(d))))
        for d in DATASETS
        if get_values(d)
    ]
    return coalesce(*cases, array().cast("array<string>"))


def validate_headers(deliveries_df: DataFrame) -> DataFrame:
    """Validate each file's header, adding ``names``, ``missing_columns``, ``price_source`` and ``verdict``."""
    dataset, names = col("dataset"), col("names")
    is_lenient = dataset.isin([d.name for d in DATASETS if d.lenient])
    raw_header = col("header_text")
    header = when(
        is_lenient, lower(regexp_replace(raw_header, _HEADER_PADDING, ""))
    ).otherwise(raw_header)

    missing = array_except(_lookup_by_dataset(lambda d: d.required), names)
    price_sources = _lookup_by_dataset(lambda d: d.price_sources)
    price_source = get(array_intersect(price_sources, names), 0)
    known_names = array_intersect(
        names, _lookup_by_dataset(lambda d: () if d.lenient else d.schema.names)
    )
    verdict = (
        when(~dataset.isin([d.name for d in DATASETS]), "unknown_dataset")
        .when(col("missing_columns") != "", "missing_columns")
        .when(
            (size(price_sources) > 0) & col("price_source").isNull(), "no_price_column"
        )
        .when(~is_lenient & (size(known_names) < size(names)), "unknown_columns")
        .otherwise(OK)
    )
    return (
        deliveries_df.withColumn("names", coalesce(split(header, "\t"), array()))
        .withColumns(
            {"missing_columns": array_join(missing, ","), "price_source": price_source}
        )
        .withColumn("verdict", verdict)
    )


def parse_records(
    files_df: DataFrame, records_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Parse the non-empty records of the given files into typed ``columns``, with any error in ``fault``.

    A column defined only by datasets other than the file's own is null. One defined by no dataset is read as a string.
    """

    def get_column_position(name: str) -> Column:
        dataset_names = [d.name for d in DATASETS if name in d.columns_read]
        is_applicable = (
            col("dataset").isin(dataset_names) if dataset_names else lit(True)
        )
        return when(is_applicable, array_position("names", name) - 1).cast("int")

    layouts_df = files_df.select(
        "file_id",
        "dataset",
        "delivered_at",
        (col("price_source") == "unit_price").alias("priced_by_unit"),
        size("names").alias("width"),
        *(get_column_position(name).alias(f"{name}_at") for name in columns),
    )
    text = col("record_text")
    split_df = lookup(records_df.filter(text != ""), layouts_df, "file_id").withColumn(
        "fields", split_record(text)
    )
    split_df = split_df.withColumn(
        "fault", detect_format_error(text, col("fields"), col("width"))
    )
    cells_df = extract_fields(split_df, {name: col(f"{name}_at") for name in columns})
    return cast_columns(replace_null_tokens(cells_df, columns), col("priced_by_unit"))


def _validate_records(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    return parse_records(files_df, records_df, [*DATE_COLUMNS, "quantity"])


def find_bad_records(deliveries_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return the invalid records in files with a valid header, each with the first applicable ``reason``."""
    validated_df = _validate_records(
        validate_headers(deliveries_df).filter(col("verdict") == OK), records_df
    )
    # Use explode instead of a filter: predicate pushdown would repeat the parsing for each condition.
    reason = explode(when(col("fault").isNotNull(), array("fault")))
    return validated_df.select(
        "file_id", "record_no", "dataset", reason.alias("reason"), "record_text"
    )


def validate_files(deliveries_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Add record counts to :func:`validate_headers`. A file's first bad record overrides an ``ok`` verdict."""
    files_df = validate_headers(deliveries_df)
    error = col("fault")
    first_by_reason = {
        reason: F.min(when(error == reason, col("record_no")))
        for reason in (BROKEN_QUOTING, TOO_MANY_FIELDS, BAD_DATE, BAD_QUANTITY)
    }
    first_bad_record = least(*first_by_reason.values())
    # Count records for all files in one pass; record errors in files with an invalid header are ignored below.
    counts_df = (
        _validate_records(files_df, records_df)
        .groupBy("file_id")
        .agg(
            count("*").alias("record_count"),
            count(error).alias("bad_records"),
            first_bad_record.alias("first_bad_record"),
            coalesce(
                *(
                    when(record_no == first_bad_record, reason)
                    for reason, record_no in first_by_reason.items()
                )
            ).alias("fault"),
        )
    )
    has_valid_header = col("verdict") == OK
    result_columns = {
        "record_count": coalesce("record_count", lit(0)),
        "bad_records": when(has_valid_header, coalesce("bad_records", lit(0))),
        "first_bad_record": when(has_valid_header, col("first_bad_record")),
        "verdict": coalesce(when(has_valid_header, error), "verdict"),
    }
    return (
        files_df.join(counts_df, "file_id", "left")
        .withColumns(result_columns)
        .drop("fault")
    )


def get_accepted_rows(
    validated_files_df: DataFrame, records_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return the typed records of a dataset's accepted files, with their delivery time, file ID and record number."""
    accepted_files_df = filter_by_dataset(validated_files_df, dataset).filter(
        col("verdict") == OK
    )
    parsed_df = parse_records(accepted_files_df, records_df, dataset.columns_read)
    return parsed_df.select(
        "delivered_at", "file_id", "record_no", *dataset.columns_read
    )


def get_accepted_sales(
    validated_files_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Return the sales lines of the accepted files. Totals are doubles so that derived totals cannot overflow."""
    fallback_total = col("quantity") * col("unit_price").cast("double")
    total = coalesce(col("total_price").cast("double"), fallback_total)
    sales_df = get_accepted_rows(validated_files_df, records_df, SALES).withColumn(
        "total_price", total
    )
    return sales_df.select("file_id", "record_no", *SALES.schema.names)


def load_delivered_sales(
    warehouse: Warehouse, deliveries_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Overwrite the delivered sales table with the lines of all accepted sales files, and record the rejected files."""
    validated_files_df = materialize(
        validate_files(filter_by_dataset(deliveries_df, SALES), records_df)
    )
    rejected_df = validated_files_df.filter(col("verdict") != OK)
    reason_columns = ["verdict", "missing_columns", "bad_records", "first_bad_record"]
    warehouse.replace_table(
        REJECTED_FILES_TABLE,
        rejected_df.select("file_id", "delivered_at", *reason_columns),
    )
    return warehouse.replace_table(
        DELIVERED_SALES_TABLE, get_accepted_sales(validated_files_df, records_df)
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the tables of delivered files and their records."""
    return read_table(spark, data_dir, DELIVERIES), read_table(
        spark, data_dir, DELIVERY_RECORDS
    )


def delivery_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header against its dataset's rules, without reading any records.

    Returns one row per file. The ``verdict`` is the first match among ``unknown_dataset``, ``missing_columns``,
    ``no_price_column``, ``unknown_columns`` and ``ok``.
    """
    files_df = validate_headers(read_table(spark, data_dir, DELIVERIES))
    return files_df.select(
        "file_id", "dataset", "verdict", "missing_columns", "price_source"
    )


def delivery_bad_records(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine the invalid records that senders need to fix, and return the quarantine table.

    Only files with a valid header are checked. The ``reason`` is the first match among ``broken_quoting``,
    ``too_many_fields``, ``bad_date`` and ``bad_quantity``. Empty records and missing trailing fields are not errors.
    """
    bad_records_df = find_bad_records(*read_deliveries(spark, data_dir))
    return Warehouse(spark, location).replace_table(QUARANTINE_TABLE, bad_records_df)


def delivery_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each delivered file based on its header and all its records.

    Returns one row per file. The verdict is the header error if there is one, otherwise the error of the first bad
    record. A file with a valid header and no records is accepted.
    """
    stat_columns = ["record_count", "bad_records", "first_bad_record"]
    is_accepted = (col("verdict") == OK).alias("accepted")
    return validate_files(*read_deliveries(spark, data_dir)).select(
        "file_id", "dataset", *stat_columns, "verdict", is_accepted
    )


def ingest_sales_deliveries(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load all valid sales files into one table, regardless of their column order and price column.

    Overwrites and returns ``raw.delivered_sales``, one row per record with its file ID and record number. Rejected
    files contribute no rows, and are listed with the rejection reason in ``quarantine.refused_sales_files``.
    """
    return load_delivered_sales(
        Warehouse(spark, location), *read_deliveries(spark, data_dir)
    )
