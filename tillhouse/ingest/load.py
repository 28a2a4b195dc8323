"""Full refreshes of the raw layer: each file atomically replaces its table.

Each file is read once. Its rows are validated as they are written to a new folder, and the table is
switched to that folder only if every row is valid.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat_ws, count, get, lit, when

from tillhouse.ingest.datasets import Dataset
from tillhouse.ingest.typed import (
    TOTAL_OVERFLOW,
    replace_null_tokens,
    extract_fields,
    total_overflows,
    cast_columns,
)
from tillhouse.schemas import RAW_LAYER, TEXT
from tillhouse.sources.scratch import materialize
from tillhouse.sources.stored import create_empty_df
from tillhouse.sources.tables import read_table
from tillhouse.sources.tsv import FileRefused, first_record_error, read_tsv
from tillhouse.sources.warehouse import Warehouse, qualify_name

log = logging.getLogger(__name__)


def _get_column_positions(dataset: Dataset, columns: list[str]) -> dict[str, int]:
    """Map each column the dataset reads to the index of its first occurrence in the header, or -1 if absent."""
    return {
        name: columns.index(name) if name in columns else -1
        for name in dataset.columns_read
    }


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load: the file's columns, its row count and the null count of each loaded column."""

    table: str
    columns: list[str]
    row_count: int
    null_counts: dict[str, int]


class ParsedFile:
    """A file's typed ``rows``, with row and error counts observed during the first Spark job that writes them."""

    def __init__(self, dataset: Dataset, columns: list[str], records_df: DataFrame):
        """``records_df`` must have the raw ``text``, any format error in ``fault``, and each column to read."""
        self.dataset, self.columns = dataset, columns
        normalized_df = replace_null_tokens(
            records_df, dataset.columns_read, dataset.null_tokens
        )
        error = col("fault")
        priced_by_unit = lit("total_price" not in columns)
        typed_df = cast_columns(normalized_df, priced_by_unit, dataset.date_format)
        if dataset.price_sources:
            typed_df = typed_df.withColumn(
                "fault", coalesce(error, when(total_overflows(), TOTAL_OVERFLOW))
            )
        self._seen = Observation()
        self.rows = typed_df.observe(
            self._seen,
            count("*").alias("rows"),
            count(error).alias("faults"),
            first_record_error().alias("first"),
            *(count(name).alias(name) for name in dataset.schema.names),
        ).select(*dataset.schema.names)

    @classmethod
    def from_path(
        cls, spark: SparkSession, dataset: Dataset, path: str
    ) -> "ParsedFile":
        """Read a tab-separated file. Raises :class:`FileRefused` if it is missing or has an invalid header."""
        tsv_file = read_tsv(spark, path)
        columns = dataset.check_header(tsv_file.header)
        return cls(
            dataset,
            columns,
            extract_fields(tsv_file.records, _get_column_positions(dataset, columns)),
        )

    @classmethod
    def from_cells(cls, dataset: Dataset, cells_df: DataFrame) -> "ParsedFile":
        """Parse a file that is already split into one string column per header name."""
        columns = dataset.check_header(cells_df.columns)
        aliases = [f"cell_{i}" for i in range(len(columns))]
        records_df = cells_df.toDF(*aliases).withColumns(
            {"text": concat_ws("\t", *aliases), "fault": lit(None).cast(TEXT)}
        )
        column_exprs = {
            name: get(array(*aliases), i)
            for name, i in _get_column_positions(dataset, columns).items()
        }
        return cls(dataset, columns, records_df.withColumns(column_exprs))

    def refuse_if_faulty(self) -> None:
        """Raise :class:`FileRefused` if any row is invalid. Call only after ``rows`` has been written."""
        metrics = self._seen.get
        if metrics["faults"]:
            cause = metrics["first"].fault
            example = metrics["first"].example
            raise FileRefused(
                cause,
                f"{metrics['faults']} of {metrics['rows']} records are bad, such as {example!r}",
            )

    def checked_rows(self) -> DataFrame:
        """Materialize the rows to a scratch table and validate them, for jobs that need valid input up front."""
        materialized_df = materialize(self.rows)
        self.refuse_if_faulty()
        return materialized_df

    def report(self) -> LoadReport:
        """Return the load summary. Call only after ``rows`` has been written."""
        metrics = self._seen.get
        null_counts = {
            name: metrics["rows"] - metrics[name] for name in self.dataset.schema.names
        }
        return LoadReport(
            self.dataset.table, self.columns, metrics["rows"], null_counts
        )


def refresh_raw_table(warehouse: Warehouse, dataset: Dataset, path: str) -> LoadReport:
    """Overwrite a raw table with the rows of a tab-separated file, creating the layer and table if needed.

    Raises :class:`FileRefused` with the cause for a missing file, an invalid header or any bad record.
    A rejected or interrupted load leaves the existing rows unchanged and is safe to retry.
    """
    table_name = qualify_name(RAW_LAYER, dataset.table)
    warehouse.ensure_table(table_name, dataset.schema)
    parsed_file = ParsedFile.from_path(warehouse.spark, dataset, path)
    warehouse.replace_table(
        table_name, parsed_file.rows, check=parsed_file.refuse_if_faulty
    )
    report = parsed_file.report()
    log.info(
        "Loaded %s: %d rows under the columns %s",
        table_name,
        report.row_count,
        ", ".join(report.columns),
    )
    return report


def sound_rows(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    file: str | None = None,
    otherwise: DataFrame | None = None,
) -> DataFrame:
    """Return the validated, typed rows of a tab-separated ``file``, or by default of the dataset's cells table.

    An invalid ``file`` raises :class:`FileRefused`. If the cells table in ``data_dir`` is invalid, the error is
    logged and ``otherwise`` is returned. It defaults to an empty DataFrame, so rejected input has no effect.
    """
    if file:
        return ParsedFile.from_path(spark, dataset, file).checked_rows()
    try:
        return ParsedFile.from_cells(
            dataset, read_table(spark, data_dir, dataset.cells)
        ).checked_rows()
    except FileRefused as error:
        log.error("The %s file is refused: %s", dataset.name, error)
        return (
            create_empty_df(spark, dataset.schema) if otherwise is None else otherwise
        )
