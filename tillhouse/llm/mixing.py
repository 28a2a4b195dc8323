"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in seeded random order into a ring (a circular sequence) that is split
into blocks. Blocks are allocated to sources by highest quotient and fill the shards in allocation order, so
every shard has integer quotas close to the weights. Each source then fills its quotas by reading from its
ring, starting at a seeded random block. Only ids and sizes are shuffled.
"""

import heapq
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from tillhouse.llm.columns import (
    WORD_PATTERN,
    find_interval_index,
    literal_table,
    split_words,
)
from tillhouse.operators.ordered import running_sums
from tillhouse.sources.scratch import materialize

MAX_QUOTAS = 2_000_000
_MIN_BLOCKS = 1000

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class Mix:
    """Configuration for a weighted mix of corpus sources.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the corpus's sources, sorted
    by code point with null last. Sources without a weight are excluded. The mix targets ``budget`` times the total
    word count, but no source is read more than ``max_epochs`` times. Blocks have ``block_words`` words, or fewer if
    the smallest target would otherwise span under 1,000 blocks, which keeps quota rounding error within about 0.1%.
    """

    weights: Weights | Callable[[list[str | None]], Weights]
    budget: float = 1.0
    max_epochs: int = 2
    shards: int = 8
    block_words: int = 2048
    seed: int = 0


def allocate_capped_targets(
    weights: Sequence[Fraction], caps: Sequence[int], budget: Fraction
) -> list[Fraction]:
    """Allocate ``budget`` by weight, redistributing any excess over a cap proportionally among the rest."""
    targets = [Fraction(0)] * len(caps)
    remaining_weight = sum(weights)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        targets[i] = min(budget * weights[i] / remaining_weight, Fraction(caps[i]))
        budget = budget - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


def apportion_sainte_lague(votes: Sequence[Fraction], seats: int) -> list[int]:
    """Assign each seat to the highest quotient ``votes / (2 * seats won + 1)``, breaking ties by lowest index.

    Quotients above a conservative divisor are allocated in bulk, so runtime scales with parties rather than seats.
    """
    if not (total_votes := sum(votes)):
        return [0] * len(votes)
    bulk_seats = max(0, seats - Fraction(len(votes), 2))
    seats_won = [
        int(Fraction(vote) * bulk_seats / total_votes + Fraction(1, 2))
        for vote in votes
    ]
    quotients = [
        (-Fraction(vote) / (2 * seats_won[party] + 1), party)
        for party, vote in enumerate(votes)
    ]
    heapq.heapify(quotients)
    for _ in range(seats - sum(seats_won)):
        party = quotients[0][1]
        seats_won[party] += 1
        heapq.heapreplace(
            quotients, (-Fraction(votes[party]) / (2 * seats_won[party] + 1), party)
        )
    return seats_won


def compute_shard_quotas(
    targets: Sequence[Fraction], blocks: int, shards: int
) -> list[list[int]]:
    """Return each source's block count per shard. The apportionment is house-monotone, so no count is negative."""
    cumulative_quotas = [
        apportion_sainte_lague(targets, blocks * n_filled // shards)
        for n_filled in range(shards + 1)
    ]
    return [
        [after - before for before, after in pairwise(counts)]
        for counts in zip(*cumulative_quotas)
    ]


def _allocate_sources(sizes_df: DataFrame, mix: Mix) -> DataFrame:
    """Return one row per source, with ``bounds`` holding the ring offsets that delimit each shard's range."""
    totals = dict(
        sizes_df.groupBy("source").agg(F.sum("size")).take(MAX_QUOTAS // mix.shards + 1)
    )
    if len(totals) * mix.shards > MAX_QUOTAS:
        raise ValueError(
            f"Sources times shards exceed {MAX_QUOTAS}. Group the sources more coarsely."
        )
    sources = sorted(totals, key=lambda source: (source is None, source))
    weights_by_source = mix.weights(sources) if callable(mix.weights) else mix.weights
    weights = [Fraction(weights_by_source.get(source, 0)) for source in sources]
    if min([*weights, mix.budget, mix.max_epochs]) < 0:
        raise ValueError("Weights, budget and epochs must not be negative.")
    caps = [mix.max_epochs * totals[source] for source in sources]
    targets = allocate_capped_targets(
        weights, caps, Fraction(mix.budget) * sum(totals.values())
    )
    block_size = max(
        1,
        min(
            [mix.block_words, *(target // _MIN_BLOCKS for target in targets if target)]
        ),
    )
    all_quotas = compute_shard_quotas(
        targets, round(sum(targets) / block_size), mix.shards
    )

    def build_allocation(
        source: str | None, target: Fraction, cap: int, quotas: list[int]
    ) -> dict:
        start = block_size * Random(f"{mix.seed} {source!r}").randrange(
            totals[source] // block_size or 1
        )
        bounds = [
            start + min(block_size * blocks, cap)
            for blocks in accumulate(quotas, initial=0)
        ]
        return {
            "name": source,
            "source_size": totals[source],
            "target": float(target),
            "bounds": bounds,
        }

    schema = "name string, source_size long, target double, bounds array<long>"
    return literal_table(
        sizes_df.sparkSession,
        map(build_allocation, sources, targets, caps, all_quotas),
        schema,
    )


def _shuffle_key(mix: Mix, id_col: str) -> Column:
    return xxhash64(lit(mix.seed), id_col)


def _assign_ring_offsets(
    docs: DataFrame, mix: Mix, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    """Return each row's ``size`` and ``start`` offset in its source's ring, joined with the source's allocation."""
    size = F.size(split_words(text_col)).cast("long")
    source = col(source_col).cast("string")
    sizes_df = materialize(
        docs.select(id_col, source, size, _shuffle_key(mix, id_col)).toDF(
            "id", "source", "size", "draw"
        )
    )
    cumulative_df = running_sums(
        sizes_df, ["draw", "id", "size"], ["size"], within=["source"]
    )
    joined_df = cumulative_df.join(
        broadcast(_allocate_sources(sizes_df, mix)),
        col("source").eqNullSafe(col("name")),
    )
    return joined_df.withColumn("start", col("size_so_far") - col("size"))


def plan_mix(
    docs: DataFrame,
    mix: Mix,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row's id, ``source``, ``size`` in words, ``source_size``, ``target`` and sampled word ranges.

    ``pieces`` lists the ``shard``, ``first_word`` and ``n_words`` of each sampled range, and ``taken`` is their
    total word count. Null is treated as a regular source. Null and empty texts have size 0 and no pieces; very
    long texts span multiple blocks. Duplicate rows and null ids are counted and returned individually. Empty input
    returns no rows, and other columns are dropped. The result is deterministic for the same rows and seed.
    """
    bounds = col("bounds")

    def build_epoch_pieces(epoch: int) -> Column:
        start = col("start") + epoch * col("source_size")
        end = start + col("size")

        def build_piece(shard: Column) -> Column:
            piece_start = greatest(start, bounds[shard])
            length = least(end, bounds[shard + 1]) - piece_start
            return struct(
                shard.alias("shard"),
                (piece_start - start).alias("first_word"),
                length.alias("n_words"),
            )

        shards = sequence(
            find_interval_index(start, bounds, mix.shards),
            find_interval_index(end, bounds, mix.shards),
        )
        return transform(
            F.filter(shards, lambda shard: shard < mix.shards), build_piece
        )

    pieces = F.filter(
        concat(*map(build_epoch_pieces, range(mix.max_epochs + 1))),
        lambda piece: piece["n_words"] > 0,
    )
    sampled_words = aggregate(
        "pieces", lit(0).cast("long"), lambda acc, piece: acc + piece["n_words"]
    )
    return (
        _assign_ring_offsets(docs, mix, id_col, text_col, source_col)
        .withColumn("pieces", pieces)
        .select(
            col("id").alias(id_col),
            "source",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "pieces",
        )
    )


def mix_documents(
    docs: DataFrame,
    mix: Mix,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Apply :func:`plan_mix` to whole rows, emitting a row with all columns each time its middle word is sampled.

    Each source's quota is met to within one document. Rows without words are dropped, and rows with the same id and
    source get the same number of copies. The copy count changes at only two points on a ring, so a broadcast join
    against three rows per source filters the texts without shuffling them.
    """
    midpoint = col("start") + shiftright("size", 1)

    def count_epochs_before(position: Column) -> Column:
        return call_function(
            "div", position - midpoint + col("source_size") - 1, col("source_size")
        )

    start_epoch = count_epochs_before(col("bounds")[0])
    end_epoch = count_epochs_before(col("bounds")[mix.shards])
    ring_window = Window.partitionBy("name").orderBy(desc("first"), desc("last"))
    ranges_df = (
        _assign_ring_offsets(docs, mix, id_col, text_col, source_col)
        .filter(col("size") > 0)
        .groupBy("name", start_epoch.alias("first"), end_epoch.alias("last"))
        .agg(F.min("draw").alias("from_draw"))
        .withColumn("to_draw", lead("from_draw").over(ring_window))
    )
    keyed_df = docs.filter(col(text_col).rlike(WORD_PATTERN)).select(
        struct("*").alias("row"),
        col(source_col).cast("string").alias("source"),
        _shuffle_key(mix, id_col).alias("draw"),
    )
    in_range = (col("draw") >= col("from_draw")) & coalesce(
        col("draw") < col("to_draw"), lit(True)
    )
    return (
        keyed_df.join(
            broadcast(materialize(ranges_df)),
            col("source").eqNullSafe(col("name")) & in_range,
        )
        .select(
            "row",
            explode(array_repeat(lit(0), (col("last") - col("first")).cast("int"))),
        )
        .select("row.*")
    )
