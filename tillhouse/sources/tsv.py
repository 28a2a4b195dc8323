"""Reader for tab-separated files whose quoted fields may contain line breaks.

Spark's CSV source reads such a file in a single task, regardless of size, and cannot distinguish a record
with an extra empty field from a valid one. This module parses the chunks from :mod:`tillhouse.sources.chunks`
instead, so that a large file is read in parallel across the cluster.

Outside quotes, LF, CR and CRLF all end a record. Empty records are skipped; the first non-empty one is the header.
"""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    is_valid_utf8,
    left,
    lit,
    make_valid_utf8,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from tillhouse.functions.records import (
    split_into_records,
    has_valid_quoting,
    split_record,
    unquote,
)
from tillhouse.sources.chunks import SMALL_FILE_BYTES, read_chunks

BROKEN_QUOTING = "broken_quoting"
EMPTY_FILE = "empty_file"
INVALID_UTF8 = "invalid_utf8"
TOO_MANY_FIELDS = "too_many_fields"
_MAX_EXAMPLE_LENGTH = 300


class FileRefused(Exception):
    """Raised when a file cannot be loaded. ``cause`` is a short error code; the message says what to fix."""

    def __init__(self, cause: str, detail: str):
        super().__init__(f"{cause}: {detail}")
        self.cause = cause


@dataclass(frozen=True)
class TsvFile:
    """A parsed header and its data records: raw ``text``, still-quoted ``fields`` and any error code in ``fault``."""

    header: list[str]
    records: DataFrame


def read_records(
    spark: SparkSession, path: str, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Read a file or folder into one row per record, with ``file``, ``text``, ``is_header`` and ``is_utf8``.

    ``is_utf8`` is false for a record with invalid bytes, and may also be false for other records in the same file.
    """
    try:
        chunks_df = read_chunks(spark, path, small_file_bytes)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileRefused("missing_file", path) from error
        raise
    chunks_df = chunks_df.withColumns(
        {"is_utf8": is_valid_utf8("text"), "text": make_valid_utf8("text")}
    )
    records_df = chunks_df.select(
        "file", "is_first", "is_utf8", posexplode(split_into_records(col("text")))
    )
    is_header = col("is_first") & (col("pos") == 0)
    return records_df.select(
        "file", col("col").alias("text"), is_header.alias("is_header"), "is_utf8"
    )


def parse_header(text: Column) -> Column:
    """Parse a header into an array of column names, or null if its quoting is malformed."""
    return when(has_valid_quoting(text), transform(split_record(text), unquote))


def read_tsv(
    spark: SparkSession, path: str, small_file_bytes: int = SMALL_FILE_BYTES
) -> TsvFile:
    """Read a UTF-8 file, or a folder of part files that all start with the same header. Files may be compressed."""
    records_df = read_records(spark, path, small_file_bytes)
    text = col("text")
    is_header = col("is_header")
    header_row = (
        records_df.filter(is_header)
        .select(parse_header(text), when(has_valid_quoting(text), text))
        .first()
    )
    if header_row is None:
        raise FileRefused(EMPTY_FILE, f"{path} has no header")
    header, header_text = header_row
    if header is None:
        raise FileRefused(
            BROKEN_QUOTING,
            f"a quoted name in the header of {path} is not closed properly",
        )

    error_code = (
        when(~col("is_utf8"), INVALID_UTF8)
        .when(is_header, "differing_header")
        .otherwise(detect_format_error(text, col("fields"), lit(len(header))))
    )
    body_df = records_df.filter(~is_header | (text != header_text) | ~col("is_utf8"))
    parsed_df = body_df.withColumn("fields", split_record(text))
    return TsvFile(
        header, parsed_df.select("text", "fields", error_code.alias("fault"))
    )


def detect_format_error(text: Column, fields: Column, num_columns: Column) -> Column:
    """Return a record's format error code, or null. Too few fields is not an error: missing fields are null."""
    return when(~has_valid_quoting(text), BROKEN_QUOTING).when(
        size(fields) > num_columns, TOO_MANY_FIELDS
    )


def first_record_error() -> Column:
    """Return an aggregate that selects the ``fault`` to report for a rejected file, with a truncated ``example``.

    Invalid UTF-8 takes priority because it can cause other errors. The rest are ordered by code, not by position.
    """
    error_code = col("fault")
    example = left("text", lit(_MAX_EXAMPLE_LENGTH)).alias("example")
    return F.min(
        when(
            error_code.isNotNull(),
            struct((error_code != INVALID_UTF8).alias("rank"), error_code, example),
        )
    )
