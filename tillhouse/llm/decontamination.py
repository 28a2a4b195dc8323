"""Benchmark decontamination: find documents that fuzzy-match benchmark passages to keep test data out of training.

Texts are lowercased and each run of punctuation and whitespace is collapsed to one space before matching. Benchmark
items are split into passages with 75% overlap and indexed in blocks of bounded size. Each block is broadcast, so
documents are searched without a shuffle (see :mod:`tillhouse.llm.qgrams`).
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type

from tillhouse.llm.batches import batch_by_weight, concat_ranges, broadcast_value
from tillhouse.llm.columns import document_key, null_to_empty
from tillhouse.llm.qgrams import PatternIndex
from tillhouse.sources.scratch import materialize

_SPACE = ord(" ")
_CHARS_PER_BATCH = 1 << 20
_MATCH_COLUMNS = ("edits", "start", "end")


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak search settings. An item leaks if a document matches a passage within ``error_rate`` edits per character.

    Passages are ``passage_chars`` long, so any copied span at least 25% longer (about 13 words by default) contains
    a full passage. Shorter items form a single passage, and items under ``min_chars`` are skipped because they match
    unrelated text by chance. ``q`` is the q-gram length; edits are capped at one less than the number of
    non-overlapping q-grams in a passage. The documents are scanned once per ``block_passages`` passages.
    """

    passage_chars: int = 64
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 24
    block_passages: int = 100_000

    def __post_init__(self):
        if (
            not 2 <= self.q <= self.min_chars <= self.passage_chars
            or not 0 <= self.error_rate * self.q < 1
        ):
            raise ValueError(
                "The filter needs 2 <= q <= min_chars <= passage_chars, and an error rate below 1 / q."
            )


def _build_normalization_table() -> np.ndarray:
    """Build a Unicode BMP lookup table that lowercases letters, keeps marks and digits, and maps the rest to spaces."""
    characters = map(chr, range(1 << 16))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else _SPACE
            for c in characters
        ],
        "u4",
    )


def _normalize_texts(
    texts: Sequence[str], norm_table: np.ndarray, gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return normalized code points with ``gap`` zeros after each text, their source offsets, and the text starts."""
    codes = np.frombuffer((" " * gap).join([*texts, ""]).encode("utf-32-le"), np.uint32)
    codes = np.where(
        codes < len(norm_table), norm_table.take(codes, mode="clip"), codes
    )
    starts = np.cumsum([0, *(len(text) + gap for text in texts)])
    codes[concat_ranges(starts[1:] - gap, np.full(len(texts), gap))] = 0
    is_extra_space = codes == _SPACE
    is_extra_space[1:] &= codes[:-1] == _SPACE
    source_offsets = np.flatnonzero(~is_extra_space)
    return codes.take(source_offsets), source_offsets, starts


def _iter_passages(
    items: DataFrame, config: LeakSearchConfig, norm_table: np.ndarray
) -> Iterator[tuple[object, np.ndarray]]:
    for item_id, text in items.toLocalIterator():
        codes = _normalize_texts([text + " "], norm_table, gap=0)[0][:-1]
        if len(codes) >= config.min_chars:
            last_start = max(0, len(codes) - config.passage_chars)
            for start in [
                *range(0, last_start, -(-config.passage_chars // 4)),
                last_start,
            ]:
                yield item_id, codes[start : start + config.passage_chars]


def _search_texts(
    texts: Sequence[str], index: PatternIndex, norm_table: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield arrays of text index, passage index, edits, start and end for the best match per text and passage."""
    # The gap exceeds the maximum edit distance, so a match cannot span two texts.
    gap = index.max_edits + 1
    codes, source_offsets, starts = _normalize_texts(texts, norm_table, gap)
    for matches in index.search(codes):
        passage_idx, end, edits = matches[np.argsort(matches[:, 2], kind="stable")].T
        length = index.lengths[passage_idx]
        first, middle, last = (
            source_offsets.take(pos, mode="clip")
            for pos in (end - length, end - length // 2, end - 1)
        )
        text_idx = np.searchsorted(starts, middle, "right") - 1
        span = (
            np.clip([first, last + 1], starts[text_idx], starts[text_idx + 1] - gap)
            - starts[text_idx]
        )
        best_idx = np.unique(
            text_idx * len(index.lengths) + passage_idx, return_index=True
        )[1]
        yield np.stack([text_idx, passage_idx, edits, *span])[:, best_idx]


def _search_rows(
    batches: Iterator[pa.RecordBatch], block: Broadcast
) -> Iterator[pa.RecordBatch]:
    item_ids, index, norm_table = block.value
    for batch in batches:
        row_offset = 0
        for texts in batch_by_weight(
            (text.as_py().decode(errors="replace") for text in batch["text"]),
            len,
            _CHARS_PER_BATCH,
        ):
            for text_idx, passage_idx, *match_cols in _search_texts(
                texts, index, norm_table
            ):
                key_cols = {
                    "doc": batch["doc"].take(row_offset + text_idx),
                    "item_id": item_ids.take(passage_idx),
                }
                yield pa.record_batch(key_cols | dict(zip(_MATCH_COLUMNS, match_cols)))
            row_offset += len(texts)


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return a materialized row for each ``doc`` key and matching passage."""
    texts_df = docs.select(
        document_key(id_col, text_col).alias("doc"),
        null_to_empty(text_col).cast("binary").alias("text"),
    )
    id_type = benchmark.schema["item_id"].dataType
    norm_table = _build_normalization_table()
    match_cols = (lit(None).cast("long").alias(name) for name in _MATCH_COLUMNS)
    match_dfs = [
        texts_df.select(
            "doc", lit(None).cast(id_type).alias("item_id"), *match_cols
        ).where(lit(False))
    ]
    passages = _iter_passages(
        benchmark.select("item_id", null_to_empty("text")), config, norm_table
    )
    for passage_batch in batch_by_weight(passages, lambda _: 1, config.block_passages):
        item_ids, patterns = zip(*passage_batch)
        index = PatternIndex(patterns, config.q, config.error_rate)
        block = broadcast_value(
            docs.sparkSession,
            (pa.array(item_ids, to_arrow_type(id_type)), index, norm_table),
        )
        match_dfs.append(
            materialize(
                texts_df.mapInArrow(
                    partial(_search_rows, block=block), match_dfs[0].schema
                )
            )
        )
        block.destroy()
    return reduce(DataFrame.union, match_dfs)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``contaminated`` flag and ``leaks`` against a benchmark of ``item_id`` and ``text``.

    Each leak has the ``item_id``, the minimum ``edits`` across its matched passages, and the ``start`` and ``end``
    code point offsets spanning them, accurate to within the edit distance. Texts are never truncated. Null and empty
    documents are never contaminated, and null and empty items never match. Duplicate rows and rows with null ids each
    produce an output row; items sharing an id, including null, count as one item. Empty input returns no rows, and an
    empty benchmark flags no documents. Other columns are dropped.
    """
    leaks_df = (
        _find_matches(docs, benchmark, config, id_col, text_col)
        .groupBy("doc", "item_id")
        .agg(
            F.min("edits").alias("edits"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .groupBy("doc")
        .agg(
            sort_array(collect_list(struct("item_id", *_MATCH_COLUMNS))).alias("leaks")
        )
    )
    joined_df = docs.select(document_key(id_col, text_col).alias("doc")).join(
        leaks_df, "doc", "left"
    )
    return joined_df.select(
        col("doc.id").alias(id_col),
        isnotnull("leaks").alias("contaminated"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, preserving all columns."""
    contaminated_df = materialize(
        _find_matches(docs, benchmark, config, id_col, text_col)
        .select("doc")
        .distinct()
    )
    keyed_df = docs.select(
        document_key(id_col, text_col).alias("doc"), struct("*").alias("row")
    )
    return keyed_df.join(contaminated_df, "doc", "anti").select("row.*")
