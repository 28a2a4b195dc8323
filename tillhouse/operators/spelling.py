"""Fuzzy matching of strings within edit distance 1, without pairwise comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    explode,
    greatest,
    left,
    lit,
    right,
    sequence,
    shiftright,
    substring,
    xxhash64,
)

from tillhouse.operators.joins import lookup
from tillhouse.session import repartition_by_keys
from tillhouse.sources.scratch import materialize

# Hashing a string at every edit position is quadratic in its length, so longer strings are segmented first.
MAX_SHORT_TEXT_LENGTH = 1000
_SEGMENT_COUNT = 16


def link_within_one_edit(
    df: DataFrame, max_short_length: int = MAX_SHORT_TEXT_LENGTH
) -> DataFrame:
    """Return id edges ``a``, ``b`` that connect exactly the rows with the same ``block`` and matching ``text``.

    Two strings match if they are equal or differ by inserting, deleting or replacing one code point, so they
    share the prefix and suffix around a gap of at most one code point. Each string is bucketed by every such
    prefix and suffix. All strings in a bucket match, so linking them to the bucket's minimum id gives the same
    connected components as linking all pairs. Bucket size is bounded by the alphabet, however skewed the block.
    """
    distinct_texts_df = materialize(
        df.groupBy("block", "text").agg(F.min("id").alias("first_id"))
    )
    exact_matches_df = lookup(df, distinct_texts_df, ["block", "text"]).select(
        "id", "first_id"
    )

    # Even slots are the positions between code points; odd slots are the code points themselves.
    slot, length = col("slot"), F.length("text")
    bucket_keys = _hash_prefix_suffix(
        shiftright(slot, 1), length - shiftright(slot + 1, 1)
    )
    short_texts_df = repartition_by_keys(
        distinct_texts_df.filter(length <= max_short_length), "block", "text"
    )
    bucketed_df = short_texts_df.withColumn(
        "slot", explode(sequence(lit(0), 2 * length))
    ).withColumns(bucket_keys)
    edges_df = exact_matches_df.union(
        bucketed_df.select(
            "first_id", F.min("first_id").over(Window.partitionBy(*bucket_keys))
        )
    )

    if not distinct_texts_df.filter(length > max_short_length).isEmpty():
        edges_df = edges_df.union(
            link_within_one_edit(
                _extract_differing_segments(
                    distinct_texts_df.filter(length >= max_short_length)
                ),
                max_short_length,
            )
        )
    return edges_df.toDF("a", "b")


def _hash_prefix_suffix(
    prefix_length: Column, suffix_length: Column
) -> dict[str, Column]:
    """Return a 128-bit hash, as two columns, of a string's block, prefix and suffix. Lengths are in code points."""
    hash_inputs = (
        col("block"),
        left("text", prefix_length),
        right("text", suffix_length),
    )
    return {f"around_{seed}": xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)}


def _extract_differing_segments(texts_df: DataFrame) -> DataFrame:
    """Reduce the problem to much shorter strings: the segments whose prefix and suffix another string shares.

    Each string is split for both its own length and its length plus one, so the segments of matching strings align.
    """
    length = F.length("text")
    span = col("span")
    segment_index = col("piece")
    segment_size = ceil(span / _SEGMENT_COUNT).cast("int")
    prefix_length = segment_index * segment_size
    suffix_length = greatest(span - (segment_index + 1) * segment_size, lit(0))
    segments_df = materialize(
        texts_df.withColumn("span", explode(array(length, length + 1)))
        .withColumn("piece", explode(sequence(lit(0), lit(_SEGMENT_COUNT - 1))))
        .filter(prefix_length < span)
        .select(
            col("first_id").alias("id"),
            concat_ws(
                ":", *_hash_prefix_suffix(prefix_length, suffix_length).values()
            ).alias("block"),
            substring(
                "text", prefix_length + 1, length - prefix_length - suffix_length
            ).alias("text"),
        )
    )
    shared_blocks_df = segments_df.groupBy("block").count().filter(col("count") > 1)
    return lookup(segments_df, shared_blocks_df, "block", "left_semi")
