"""Split TSV files into *chunks*: blocks of text aligned to record boundaries.

Quoted fields may contain line breaks, so a task that starts mid-file cannot determine record boundaries on its
own. This module only resolves those boundaries. All chunks go to the same parser, so a file's size, line endings
and compression affect how the work is distributed, but not the parsed result.
"""

import re
from collections import defaultdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    is_valid_utf8,
    isnull,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    substr,
    when,
)

from tillhouse.functions.records import QUOTE, ends_inside_quotes, is_well_formed
from tillhouse.session import run_concurrently
from tillhouse.sources.files import read_first_bytes, escape_glob
from tillhouse.sources.scratch import materialize

# Files up to this size are read by a single task anyway, so each becomes one chunk. Compressed files are excluded
# because their uncompressed size is unknown.
SMALL_FILE_BYTES = 16 * 1024 * 1024
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
_SNIFF_BYTES = 64 * 1024
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files at ``path``, with columns ``file`` (matching their chunks), ``path`` and ``modificationTime``."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(_file_path_column(), "path", "modificationTime")
    )


def read_chunks(
    spark: SparkSession, path: str, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Read chunks with columns ``file``, ``text`` and ``is_first``, which marks a file's first non-blank chunk."""
    is_small = (col("_metadata.file_size") <= small_file_bytes) & ~col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_SUFFIX_PATTERN)
    large_files = [
        row.path for row in list_files(spark, path).filter(~is_small).collect()
    ]

    # Strip the byte order mark from whole-file reads; the line reader does this automatically.
    value = col("value")
    text = when(value.startswith(_BYTE_ORDER_MARK), substr(value, lit(2))).otherwise(
        value
    )
    small_files_df = spark.read.text(path, wholetext=True).filter(is_small)
    chunks_df = small_files_df.select(
        _file_path_column(), text.alias("text"), lit(True).alias("is_first")
    )

    headers_by_line_sep = defaultdict(dict)
    for file, (line_sep, header) in zip(
        large_files,
        run_concurrently(
            spark, [partial(_sniff_file, spark, file) for file in large_files]
        ),
    ):
        headers_by_line_sep[line_sep][file] = header
    for line_sep, headers_by_file in headers_by_line_sep.items():
        lines_df = spark.read.text(
            [escape_glob(file) for file in headers_by_file], lineSep=line_sep
        )
        chunks_df = chunks_df.union(
            _lines_to_chunks(lines_df, line_sep, set(headers_by_file.values()))
        )
    return chunks_df


def _file_path_column() -> Column:
    return col("_metadata.file_path").alias("file")


def _sniff_file(spark: SparkSession, file: str) -> tuple[str, str]:
    """Detect a file's dominant line separator and its header. A wrong guess affects performance, not correctness."""
    sample = read_first_bytes(spark, file, _SNIFF_BYTES).decode(
        "utf-8-sig", errors="replace"
    )
    line_sep = (
        "\r" if sample.count("\r") - sample.count("\r\n") > sample.count("\n") else "\n"
    )
    return line_sep, re.match(r"[\r\n]*([^\r\n]*)", sample)[1]


def _lines_to_chunks(raw_df: DataFrame, line_sep: str, headers: set[str]) -> DataFrame:
    """Group lines into chunks, shuffling only the few lines that may belong to a multiline record.

    A well-formed line with as many fields as a header is treated as its own chunk. In the rare case that such a line
    is inside a quoted field, or is actually the header, fall back to reassembling chunks from all lines.
    """
    value = col("value")
    split_offset = col("_metadata.file_block_start").alias("split")
    line_id = monotonically_increasing_id().alias("line")
    lines_df = raw_df.select(
        _file_path_column(), split_offset, line_id, value.alias("text")
    )
    num_fields = min(header.count("\t") for header in headers) + 1

    def strip_trailing_cr(text: Column) -> Column:
        return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)

    def is_complete_record(text: Column) -> Column:
        return (
            is_valid_utf8(text)
            & is_well_formed(strip_trailing_cr(text), num_fields)
            & ~strip_trailing_cr(text).isin("", *headers)
        )

    # Of the complete single-line records, keep only the first and last in each split, as markers with null text.
    sparse_lines_df = (
        lines_df.groupBy(
            "file",
            "split",
            when(~is_complete_record(col("text")), struct("line", "text")).alias(
                "kept"
            ),
        )
        .agg(array_distinct(array(F.min("line"), F.max("line"))).alias("ends"))
        .select("file", "split", explode("ends").alias("line"), "kept.text")
    )
    numbered_df = _assign_chunk_numbers(sparse_lines_df)
    if not numbered_df.filter(
        col("hides_lines") | (col("is_first") & isnull("text"))
    ).isEmpty():
        return _concat_chunk_lines(_assign_chunk_numbers(lines_df), line_sep)
    single_line_chunks_df = raw_df.filter(is_complete_record(value)).select(
        _file_path_column(), strip_trailing_cr(value), lit(False)
    )
    return _concat_chunk_lines(numbered_df, line_sep).union(single_line_chunks_df)


def _accumulate_quote_state(
    segments_df: DataFrame, ordered_window: WindowSpec
) -> DataFrame:
    """Compose per-segment quote state transitions into cumulative ones (a prefix scan).

    ``if_closed`` and ``if_open`` indicate whether a segment ends inside quotes, given that it starts outside
    or inside them respectively. Each segment therefore preserves the state, toggles it or resets it to a
    constant. The cumulative state is the value of the last reset, inverted once for each later toggle.
    """
    if_closed = col("if_closed")
    if_open = col("if_open")
    toggle_parity = col("flipped")
    segments_df = segments_df.withColumn(
        "flipped", count_if(if_closed & ~if_open).over(ordered_window) % 2 == 1
    )
    last_reset = last(
        when(if_closed == if_open, if_closed != toggle_parity), ignorenulls=True
    ).over(ordered_window)
    return segments_df.withColumn("fixed", last_reset).withColumns(
        {
            "if_closed": coalesce("fixed", lit(False)) != toggle_parity,
            "if_open": coalesce("fixed", lit(True)) != toggle_parity,
        }
    )


def _assign_chunk_numbers(lines_df: DataFrame) -> DataFrame:
    """Assign each line its ``chunk`` number within the file. No line-level window spans more than one split.

    Each split is first evaluated for both possible start states: outside and inside a quoted field. A second
    pass over one summary row per split then resolves the actual start state and the number of preceding chunks.
    """
    split_window = Window.partitionBy("file", "split").orderBy("line")
    file_window = Window.partitionBy("file")
    ordered_file_window = file_window.orderBy("split")

    text = coalesce("text", lit("marker"))
    quote_transitions = {
        "if_closed": ends_inside_quotes(text),
        "if_open": ends_inside_quotes(concat(lit(QUOTE), text)),
    }
    lines_df = materialize(
        _accumulate_quote_state(lines_df.withColumns(quote_transitions), split_window)
    )

    position = struct("split", "line")
    splits_df = lines_df.groupBy("file", "split").agg(
        max_by("if_closed", "line").alias("if_closed"),
        max_by("if_open", "line").alias("if_open"),
        count_if(~col("if_closed")).alias("ends_if_closed"),
        count_if(~col("if_open")).alias("ends_if_open"),
        F.min(when(text.rlike(r"[^\r\n]"), position)).alias("first"),
    )
    starts_in_quotes = col("starts_open")
    chunk_end_count = when(starts_in_quotes, col("ends_if_open")).otherwise(
        col("ends_if_closed")
    )
    splits_df = (
        _accumulate_quote_state(splits_df, ordered_file_window)
        .withColumn(
            "starts_open", lag("if_closed", default=False).over(ordered_file_window)
        )
        .select(
            *("file", "split", "starts_open"),
            (F.sum(chunk_end_count).over(ordered_file_window) - chunk_end_count).alias(
                "chunks_before"
            ),
            F.sum(chunk_end_count).over(file_window).alias("closed_chunks"),
            F.min("first").over(file_window).alias("first"),
        )
    )

    ends_in_quotes = when(starts_in_quotes, col("if_open")).otherwise(col("if_closed"))
    chunk_number = (
        col("chunks_before")
        + count_if(~ends_in_quotes).over(split_window)
        - (~ends_in_quotes).cast("int")
    )
    has_line_gap = lead("line").over(split_window) > col("line") + 1
    numbered_df = lines_df.join(splits_df, ["file", "split"]).select(
        *("file", "split", "line", "text"),
        chunk_number.alias("chunk"),
        (chunk_number == col("closed_chunks")).alias("never_closed"),
        (position == col("first")).alias("is_first"),
        (ends_in_quotes & (col("text").isNull() | has_line_gap)).alias("hides_lines"),
    )
    return materialize(numbered_df)


def _concat_chunk_lines(numbered_df: DataFrame, line_sep: str) -> DataFrame:
    """Concatenate the lines of each chunk in order.

    An unterminated quote turns the rest of the file into one malformed record. For that record, only the lines
    needed to classify the error are kept: those containing a quote or invalid UTF-8.
    """
    text = col("text")
    is_needed = ~col("never_closed") | text.contains(QUOTE) | ~is_valid_utf8(text)
    sorted_lines = sort_array(collect_list(struct("split", "line", "text")))
    return (
        numbered_df.filter(text.isNotNull() & is_needed)
        .groupBy("file", "chunk")
        .agg(
            array_join(sorted_lines["text"], line_sep).alias("text"),
            (count_if("is_first") > 0).alias("is_first"),
        )
        .drop("chunk")
    )
