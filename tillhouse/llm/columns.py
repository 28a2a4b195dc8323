"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import json
from collections.abc import Callable, Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    get,
    inline,
    lit,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null returns an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def document_key(id_col: str, text_col: str) -> Column:
    """Build a null-safe document join key that distinguishes different texts with the same id."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer inlines an aliased expression wherever it is referenced. Inside a higher-order array function
    it is then re-evaluated for every element, which takes quadratic time on long texts.
    """
    return transform(array(value), lambda x: func(x))[0]


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is a single node in the query plan, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame of literals. Unlike ``createDataFrame``, this starts no Python workers on executors."""
    return spark.range(1, numPartitions=1).select(
        inline(literal_array(rows, f"struct<{schema}>"))
    )


def find_interval_index(value: Column, starts: Column, length: int) -> Column:
    """Binary search ``length`` ascending ``starts`` for the index of the last one <= ``value``, or 0 if none is."""
    steps = literal_array(
        (1 << bit for bit in reversed(range(length.bit_length()))), "int"
    )
    return aggregate(
        steps,
        lit(0),
        lambda idx, step: when(get(starts, idx + step) <= value, idx + step).otherwise(
            idx
        ),
    )
