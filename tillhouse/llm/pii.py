"""Pseudonymize PII with surrogates that keep the text natural and entities distinguishable.

Each entity maps to one surrogate across the corpus, regardless of formatting. Surrogates are unique and never
match a real value in the corpus, except for common given names, which are swapped with each other. Only
documents that contain PII are materialized or shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from tillhouse.llm.columns import null_to_empty
from tillhouse.llm.entities import find_mentions
from tillhouse.llm.surrogates import generate_surrogate, match_original_format
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

MAX_ATTEMPTS = 64
_ENTITY_COLUMNS = ["kind", "value"]
_SPAN_SCHEMA = "start long, end long, kind string"
_ARROW_SPAN_FIELDS = [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (text.as_py().decode(errors="replace") for text in texts)


def _detect_pii(texts: pa.Array) -> pa.Array:
    mentions = [
        [tuple(mention) for mention in find_mentions(text)]
        for text in _decode_texts(texts)
    ]
    return pa.array(
        mentions, pa.list_(pa.struct([*_ARROW_SPAN_FIELDS, ("value", pa.string())]))
    )


def _generate_surrogate_batches(
    batches: Iterator[pa.RecordBatch], key: bytes, attempt: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        surrogates = [
            generate_surrogate(key, entity["kind"], entity["value"], attempt)
            for entity in batch.to_pylist()
        ]
        yield batch.append_column("surrogate", pa.array(surrogates, pa.string()))


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a unique ``surrogate`` that does not match a real value.

    Each attempt generates one candidate per pending entity. On a collision, the smallest value wins. The other
    entities are retried, as are those whose candidate is a real value or is already assigned.
    """
    pending_df = materialize(entities.select(*_ENTITY_COLUMNS).distinct())
    reserved_df = pending_df.filter(col("kind") != "listed_name").toDF(
        "kind", "surrogate"
    )
    assigned_dfs = []
    for attempt in range(MAX_ATTEMPTS):
        schema = "kind string, value string, surrogate string"
        candidates_df = pending_df.mapInArrow(
            partial(_generate_surrogate_batches, key=key, attempt=attempt), schema
        )
        deduplicated_df = candidates_df.groupBy("kind", "surrogate").agg(
            F.min("value").alias("value")
        )
        assigned_dfs.append(
            materialize(
                deduplicated_df.join(reserved_df, ["kind", "surrogate"], "anti")
            )
        )
        pending_df = materialize(
            pending_df.join(assigned_dfs[-1], _ENTITY_COLUMNS, "anti")
        )
        if pending_df.isEmpty():
            return reduce(DataFrame.union, assigned_dfs)
        reserved_df = reserved_df.union(assigned_dfs[-1].select("kind", "surrogate"))
    raise RuntimeError(
        f"Some entities found no free surrogate in {MAX_ATTEMPTS} attempts."
    )


def _apply_edits(texts: pa.Array, edits: pa.Array) -> pa.Array:
    def rewrite_text(text: str, text_edits: pa.ListScalar) -> tuple[str, list]:
        segments, spans, cursor, shift = [], [], 0, 0
        for start, end, kind, surrogate in map(dict.values, text_edits.as_py()):
            replacement = match_original_format(text[start:end], kind, surrogate)
            segments += [text[cursor:start], replacement]
            spans.append((start + shift, start + shift + len(replacement), kind))
            cursor = end
            shift = shift + len(replacement) - (end - start)
        return "".join(segments) + text[cursor:], spans

    result_type = pa.struct(
        [("text", pa.string()), ("replaced", pa.list_(pa.struct(_ARROW_SPAN_FIELDS)))]
    )
    return pa.array(list(map(rewrite_text, _decode_texts(texts), edits)), result_type)


def _as_bytes(text: Column) -> Column:
    return null_to_empty(text).cast("binary")


def replace_personal_data(
    docs: DataFrame, key: bytes, text_col: str = "text"
) -> DataFrame:
    """Replace PII in the text with surrogates, adding ``replaced`` with each span's ``start``, ``end`` and ``kind``.

    Keep ``key`` secret: anyone who has it can verify a guess at an original value. The same key produces the same
    surrogates in another corpus, except where they collide. Texts are scanned in full; those without PII, including
    null and empty ones, are unchanged. All rows and columns are preserved, including duplicates, and no id is
    required. Empty input returns no rows, and an existing ``replaced`` column is overwritten.
    """
    if not key:
        raise ValueError("Surrogates need a secret key.")
    # Mark as nondeterministic so the optimizer does not evaluate the UDF for both the filter and the projection.
    detect_udf = arrow_udf(
        _detect_pii, f"array<struct<{_SPAN_SCHEMA}, value string>>"
    ).asNondeterministic()
    scanned_df = docs.select(
        struct("*").alias("row"), detect_udf(_as_bytes(col(text_col))).alias("mentions")
    )
    pii_df = materialize(
        scanned_df.filter(size("mentions") > 0).withColumn(
            "number", monotonically_increasing_id()
        )
    )

    mentions_df = pii_df.select("number", inline("mentions"))
    edits_df = (
        lookup(mentions_df, assign_surrogates(mentions_df, key), _ENTITY_COLUMNS)
        .groupBy("number")
        .agg(
            sort_array(collect_list(struct("start", "end", "kind", "surrogate"))).alias(
                "edits"
            )
        )
    )
    rewrite_udf = arrow_udf(
        _apply_edits, f"text string, replaced array<struct<{_SPAN_SCHEMA}>>"
    )
    changed_df = (
        pii_df.join(edits_df, "number")
        .select(
            "row", rewrite_udf(_as_bytes(col("row")[text_col]), "edits").alias("new")
        )
        .select(
            col("row").withField(text_col, col("new.text")).alias("row"), "new.replaced"
        )
    )
    unchanged_df = scanned_df.filter(size("mentions") == 0).select(
        "row", array().alias("replaced")
    )
    output_row = col("row").withField("replaced", col("replaced"))
    return (
        changed_df.union(unchanged_df).select(output_row.alias("row")).select("row.*")
    )
