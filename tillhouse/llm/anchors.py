"""Hamming-distance similarity join on 64-bit fingerprints, using anchor points (Afrati et al., ICDT 2014).

The anchors are the codewords of a covering code. A fingerprint's *home* is its nearest anchor, and it is replicated
to every anchor within the covering radius plus the distance threshold. By the triangle inequality this includes the
home of every fingerprint within the threshold, so comparing within each anchor produces no false negatives.

A code over all 64 bits would need about 10,000 replicas per fingerprint at a threshold of 3. However, one of the two
halves contains at most half of the differing bits, so each half is covered separately at half the threshold. The
code is the perfect 31-bit Hamming code with radius 1: 2**26 anchors per half, and 31 replicas on average.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillhouse.llm.batches import concat_ranges
from tillhouse.llm.columns import literal_array
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

CODE_BITS = 31
COVERING_RADIUS = 1
_COMPARISON_BATCH_SIZE = 1 << 20


def _build_flip_masks(max_flips: int) -> list[list[int]]:
    """For each syndrome, list the XOR masks of up to ``max_flips`` bits that map a word with it to an anchor."""
    masks = [[] for _ in range(CODE_BITS + 1)]
    for num_flips in range(max_flips + 1):
        for bits in combinations(range(CODE_BITS), num_flips):
            masks[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return masks


def _syndrome(word: Column) -> Column:
    """Return the Hamming syndrome: the XOR of the 1-based positions of the set bits. It is 0 for an anchor."""
    parity_masks = [
        sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> row & 1)
        for row in range(5)
    ]
    return sum(
        bit_count(word.bitwiseAND(mask)) % 2 * (1 << row)
        for row, mask in enumerate(parity_masks)
    )


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per ``fingerprint`` and ``anchor`` it is replicated to, with an ``is_home`` flag."""
    halves = [
        shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << CODE_BITS) - 1)
        for shift in (0, 32)
    ]
    flip_masks = literal_array(
        _build_flip_masks(COVERING_RADIUS + max_distance // 2), "array<bigint>"
    )
    anchor = shiftleft(col("word").bitwiseXOR(col("flip")), 1) + col("half")
    return (
        fingerprints.select(
            "fingerprint", posexplode(array(*halves)).alias("half", "word")
        )
        .select("*", explode(flip_masks[_syndrome(col("word"))]).alias("flip"))
        .select(
            "fingerprint",
            anchor.alias("anchor"),
            (bit_count("flip") <= COVERING_RADIUS).alias("is_home"),
        )
    )


def _split_into_tiles(assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Split skewed anchors into tiles, each pairing a slice of ``host`` (home) rows with a slice of guest (all) rows."""
    row_counts = {"host_slices": count_if("is_home"), "guest_slices": count("*")}
    skewed_anchors = materialize(
        assignments.groupBy("anchor")
        .agg(
            *(
                ceil(row_count / tile_rows).alias(name)
                for name, row_count in row_counts.items()
            )
        )
        .filter(col("guest_slices") > 1)
    )
    host_slices, guest_slices = (coalesce(name, lit(1)) for name in row_counts)
    host_salt, guest_salt = (
        pmod(xxhash64("fingerprint"), slices) for slices in (host_slices, guest_slices)
    )
    # Replicate each fingerprint down one column of the tile grid as a guest and, at its home, along one row as a host.
    step = col("step")
    grid_row = when(step < host_slices, step).otherwise(host_salt)
    grid_col = when(step < host_slices, guest_salt).otherwise(
        (guest_salt + step - host_slices + 1) % guest_slices
    )
    num_tiles = host_slices + when(col("is_home"), guest_slices - 1).otherwise(0)
    return (
        lookup(assignments, skewed_anchors, "anchor", "left")
        .filter(host_slices > 0)
        .withColumn("step", explode(sequence(lit(0), num_tiles - 1)))
        .withColumns(
            {
                "tile": grid_row * guest_slices + grid_col,
                "host": col("is_home") & (grid_row == host_salt),
            }
        )
        .select("anchor", "tile", "host", "fingerprint")
    )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield host flags, fingerprints and tile offsets from sorted batches, never splitting a tile across yields."""
    remainder = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                remainder,
                np.array(
                    [column.to_numpy(zero_copy_only=False) for column in batch.columns]
                ),
            ]
        )
        offsets = np.append(
            0, 1 + np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
        )
        remainder = rows[:, offsets[-1] :]
        yield rows[2, : offsets[-1]], rows[3, : offsets[-1]], offsets
    yield remainder[2], remainder[3], np.array([0, remainder.shape[1]])


def _union_pairs(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each pair in the union-find array ``parent`` in place, with full path compression."""
    while (unmerged := parent[a] != parent[b]).any():
        a, b = parent[a[unmerged]], parent[b[unmerged]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent[:] = grandparent


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for is_host, fingerprints, offsets in _iter_complete_tiles(batches):
        unique_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
        parent = np.arange(len(unique_fingerprints))
        host_indices = np.flatnonzero(is_host)
        tile_indices = np.searchsorted(offsets, host_indices, "right") - 1
        tile_starts = offsets[tile_indices]
        tile_sizes = np.diff(offsets)[tile_indices]
        split_points = 1 + np.flatnonzero(
            np.diff(np.cumsum(tile_sizes) // _COMPARISON_BATCH_SIZE)
        )
        for chunk in np.split(np.arange(len(host_indices)), split_points):
            a = np.repeat(host_indices[chunk], tile_sizes[chunk])
            b = concat_ranges(tile_starts[chunk], tile_sizes[chunk])
            is_match = (
                np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
                <= max_distance
            )
            _union_pairs(parent, node_ids[a[is_match]], node_ids[b[is_match]])
        non_roots = np.flatnonzero(parent != np.arange(len(parent)))
        yield pa.record_batch(
            {
                "a": unique_fingerprints[non_roots],
                "b": unique_fingerprints[parent[non_roots]],
            }
        )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 2048
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance`` bits.

    Fingerprints are deduplicated first. Each tile holds at most about twice ``tile_rows`` rows and emits a
    spanning forest of its matches, so a dense cluster's edge count scales with its size, not its number of pairs.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(
            "max_distance must be from 0 to 7; beyond that a fingerprint visits over 10,000 anchors."
        )
    return (
        _split_into_tiles(
            assign_anchors(fingerprints.select("fingerprint").distinct(), max_distance),
            tile_rows,
        )
        .repartition("anchor", "tile")
        .sortWithinPartitions("anchor", "tile")
        .mapInArrow(
            partial(_find_spanning_edges, max_distance=max_distance), "a long, b long"
        )
    )
