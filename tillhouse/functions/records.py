"""Column expressions for parsing tab-separated records.

A field that starts with a quote extends to its closing quote. Inside it, tabs and line breaks are literal
and a doubled quote is an escaped quote. Backslashes, and quotes anywhere else, have no special meaning.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

QUOTE = '"'

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
OPEN_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{OPEN_FIELD}"|(?!")[^\t]*+)'
# These also match malformed quoting: text after the closing quote, or an unterminated quote.
_LOOSE_FIELD = rf'(?:{OPEN_FIELD}"?+)?+[^\t\r\n]*+'
_RECORD = rf"(?=[^\r\n])(?:{_LOOSE_FIELD}\t)*+{_LOOSE_FIELD}"


def split_into_records(text: Column) -> Column:
    """Split text into an array of non-empty records. Any CR or LF outside a quoted field ends a record."""
    is_single_line = (text != "") & ~text.contains("\n") & ~text.contains("\r")
    return when(is_single_line, array(text)).otherwise(
        regexp_extract_all(text, lit(_RECORD), 0)
    )


def split_record(record: Column) -> Column:
    """Split a record into an array of fields, preserving quotes and empty fields."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit("\t")), lit(rf'({OPEN_FIELD}"|[^\t]*+)\t')
    )
    return when(record.contains(QUOTE), quote_aware_fields).otherwise(
        split(record, "\t")
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a :func:`split_record` field, if any, and unescape its doubled quotes."""
    content = substring(field, 2, length(field) - 2)
    return when(
        field.startswith(QUOTE), replace(content, lit(QUOTE * 2), lit(QUOTE))
    ).otherwise(field)


def has_valid_quoting(text: Column) -> Column:
    """Check that every quoted field is closed and followed by a tab or the end of the text."""
    return ~text.contains(QUOTE) | text.rlike(rf"\A(?:{_FIELD}\t)*+{_FIELD}\z")


def ends_inside_quotes(text: Column) -> Column:
    """Check whether the text ends inside a quoted field. The text must start at a record boundary."""
    return text.rlike(rf"\A(?:{_LOOSE_FIELD}[\t\r\n])*+{OPEN_FIELD}\z")


def is_well_formed(text: Column, min_fields: int) -> Column:
    """Check that the text has at least ``min_fields`` fields, each either fully quoted or free of quotes."""
    field_pattern = rf'(?:{OPEN_FIELD}"|[^\t"]*+)'
    return text.rlike(
        rf"\A{field_pattern}(?:\t{field_pattern}){{{min_fields - 1},}}+\z"
    )
