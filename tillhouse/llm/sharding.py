"""Split rows into shards of near-equal byte size using histogram sort (Kale and Krishnan, ICPP 1993).

Rows are ordered by a seeded hash of their text, then of their id. Each pass reads only keys and sizes, counts the
exact bytes between probe keys, and adds probes wherever a splitter is not yet within tolerance. The same histogram
divides each shard into range partitions small enough for one task to sort, and gives each partition its first
slot. As a result, full rows are shuffled only once and no task has to hold an entire shard.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    lpad,
    octet_length,
    row_number,
    xxhash64,
)

from tillhouse.llm.columns import (
    find_interval_index,
    eval_once,
    literal_array,
    null_to_empty,
)
from tillhouse.sources.scratch import materialize, create_scratch_folder

# The probes and the partition list are sent to every task, so their size must not grow with the data.
_LEAST_PARTS, _MOST_PARTS = 1 << 10, 1 << 16
_MIN_PROBES = 64


class _HistogramBin(NamedTuple):
    """Min key, max key, row count and total bytes of the rows between two adjacent probes."""

    low: str
    high: str
    rows: int
    size: int


def _shuffle_key(seed: int, id_col: str, text_col: str) -> Column:
    return concat(
        *(
            lpad(F.hex(xxhash64(lit(seed), name)), 16, "0")
            for name in (text_col, id_col)
        )
    )


def _find_bin(key: Column, probes: Sequence[str]) -> Column:
    return eval_once(
        key,
        lambda value: find_interval_index(
            value, literal_array(probes, "string"), len(probes)
        ),
    )


def _build_histogram(keys_df: DataFrame, probes: Sequence[str]) -> list[_HistogramBin]:
    grouped = keys_df.groupBy(_find_bin(col("key"), probes).alias("cell"))
    histogram_df = grouped.agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size")
    ).drop("cell")
    return sorted(_HistogramBin(*row) for row in histogram_df.collect())


def _generate_probes(hist_bin: _HistogramBin, count: int) -> Iterator[str]:
    low = int(hist_bin.low, 16)
    high = int(hist_bin.high, 16)
    return (f"{high - (high - low) * step // count:032X}" for step in range(count))


def _choose_splitters(
    bins: Sequence[_HistogramBin], shards: int, tolerance: float
) -> tuple[list[int], set[int]]:
    """Return the starting bin index of each shard after the first, and the bins to refine to meet the tolerance."""
    prefix_sums = list(accumulate((hist_bin.size for hist_bin in bins), initial=0))
    slack = tolerance * prefix_sums[-1] / shards / 2

    def splits_duplicates(i: int) -> bool:
        return 0 < i < len(bins) and bins[i - 1].high[:16] == bins[i].low[:16]

    splitters, bins_to_refine = [], set()
    for shard in range(1, shards):
        target = prefix_sums[-1] * shard / shards
        start = bisect_left(prefix_sums, target - slack)
        end = bisect_right(prefix_sums, target + slack)
        if start < end:
            splitters.append(
                min(
                    range(start, end),
                    key=lambda i: (splits_duplicates(i), abs(prefix_sums[i] - target)),
                )
            )
        else:
            splitters.append(
                min(start - 1, start, key=lambda i: abs(prefix_sums[i] - target))
            )
            bins_to_refine.add(start - 1)
    return splitters, bins_to_refine


def _plan_range_partitions(
    keys_df: DataFrame, shards: int, tolerance: float, part_bytes: int
) -> list[dict]:
    """Return the ``low`` key, ``shard`` and ``first_slot`` of each range partition, in key order."""
    bins = _build_histogram(keys_df, [])
    total_bytes = sum(hist_bin.size for hist_bin in bins)
    max_bytes = max(
        min(part_bytes, total_bytes // _LEAST_PARTS + 1), total_bytes // _MOST_PARTS
    )
    while True:
        splitters, bins_to_refine = _choose_splitters(bins, shards, tolerance)
        coarse_bins = [
            hist_bin
            for i, hist_bin in enumerate(bins)
            if i in bins_to_refine or hist_bin.size > max_bytes
        ]
        probes = {
            probe
            for hist_bin in coarse_bins
            if hist_bin.low < hist_bin.high
            for probe in _generate_probes(
                hist_bin, max(_MIN_PROBES, 4 * hist_bin.size // max_bytes)
            )
        }
        if not probes:
            break
        bins = _build_histogram(
            keys_df, sorted(probes.union(hist_bin.low for hist_bin in bins))
        )

    partitions = []
    for shard, (start, end) in enumerate(pairwise([0, *splitters, len(bins)])):
        slot, current_bytes = 0, max_bytes
        for hist_bin in bins[start:end]:
            if current_bytes + hist_bin.size > max_bytes:
                partitions.append(
                    {"low": hist_bin.low, "shard": shard, "first_slot": slot}
                )
                current_bytes = 0
            slot = slot + hist_bin.rows
            current_bytes = current_bytes + hist_bin.size
    return partitions


def assign_shards(
    docs: DataFrame,
    shards: int,
    tolerance: float = 0.002,
    seed: int = 0,
    part_bytes: int = 512 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (zero-based position in the shard) to every row.

    Each shard's size is within the relative ``tolerance`` of the mean, or as close as whole documents allow; a
    text larger than a shard may leave a shard empty. Duplicate texts are adjacent and are split across shards only
    when the tolerance requires it. Rows with the same id and text stay together in consecutive slots. Null text has
    size 1, and null is treated as a regular id. Empty input returns no rows. Existing columns with the three output
    names are overwritten. The result is deterministic for the same rows and arguments. Rows are sorted in
    partitions of up to ``part_bytes``, or 1/65,536 of the total size if that is larger.
    """
    if shards < 1 or not 0 <= tolerance < 1:
        raise ValueError(
            "There must be a shard at least, and the tolerance must be from 0 to below 1."
        )
    key = _shuffle_key(seed, id_col, text_col)
    size = octet_length(null_to_empty(text_col)).cast("long") + 1
    scratch_dir = create_scratch_folder(docs.sparkSession, "keys")
    keys_df = materialize(
        docs.select(key.alias("key"), size.alias("size")), scratch_dir
    )
    partitions = _plan_range_partitions(keys_df, shards, tolerance, part_bytes)
    scratch_dir.remove()

    # Make the two temporary column names longer than any input column name to avoid collisions.
    prefix = "_" * max(map(len, docs.columns))
    key_col = f"{prefix}key"
    partition_col = f"{prefix}part"
    partition = get(
        literal_array(partitions, "struct<shard int, first_slot long>"),
        col(partition_col),
    )
    row_index = (
        row_number().over(Window.partitionBy(partition_col).orderBy(key_col)) - 1
    )
    return (
        docs.withColumns({key_col: key, "size": size})
        .withColumn(
            partition_col,
            _find_bin(col(key_col), [entry["low"] for entry in partitions]),
        )
        .withColumns(
            {"shard": partition["shard"], "slot": partition["first_slot"] + row_index}
        )
        .drop(key_col, partition_col)
    )


def write_shards(docs: DataFrame, path: str, shards: int, **options) -> DataFrame:
    """Run :func:`assign_shards` with ``options`` and write the result as Parquet to the new directory ``path``.

    The output is partitioned into ``shard=<number>`` subdirectories, with each file sorted by slot. Returns the
    ``n_rows`` and ``size`` of every non-empty ``shard``, computed from the written files.
    """
    sharded_df = assign_shards(docs, shards, **options)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    written_df = docs.sparkSession.read.schema(sharded_df.schema).parquet(path)
    return written_df.groupBy("shard").agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("size")
    )
