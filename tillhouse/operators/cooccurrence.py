"""Exact frequent pair and itemset mining for baskets of any size."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    ceil,
    col,
    collect_set,
    desc,
    element_at,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    when,
)

from tillhouse.operators.joins import lookup
from tillhouse.operators.tiles import tiled_self_join
from tillhouse.sources.scratch import materialize

MAX_SMALL_BASKET_SIZE = 256
_SLICES_PER_ITEM = 32


@dataclass(frozen=True)
class Baskets:
    """Baskets of distinct items, materialized as scratch tables and split by size.

    ``small`` has one row per ``basket``, with a sorted array of at most ``limit`` ``items``. Other baskets are never
    collected into arrays: ``large`` has one row per ``basket`` and ``item``, or is None if there are none.
    """

    small: DataFrame
    large: DataFrame | None
    limit: int

    @classmethod
    def from_lines(
        cls, lines: DataFrame, limit: int = MAX_SMALL_BASKET_SIZE
    ) -> "Baskets":
        """Build baskets from ``basket`` and ``item`` rows, splitting by line count before deduplicating."""
        large_ids = materialize(
            lines.groupBy("basket").count().filter(col("count") > limit)
        )
        items = sort_array(collect_set("item")).alias("items")
        small = materialize(
            lookup(lines, large_ids, "basket", "left_anti").groupBy("basket").agg(items)
        )
        large = (
            None
            if large_ids.isEmpty()
            else materialize(lookup(lines, large_ids, "basket", "left_semi").distinct())
        )
        return cls(small, large, limit)

    def members(self) -> DataFrame:
        """Return one row per ``basket`` and ``item``."""
        small_members = self.small.select("basket", explode("items").alias("item"))
        return (
            small_members
            if self.large is None
            else small_members.unionByName(self.large)
        )

    def item_counts(self) -> DataFrame:
        """Return the number of ``baskets`` that contain each ``item``."""
        return self.members().groupBy("item").agg(F.count("*").alias("baskets"))

    def count(self) -> int:
        """Return the number of baskets."""
        return self.small.count() + (
            0 if self.large is None else self.large.select("basket").distinct().count()
        )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))


def find_frequent_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Return item pairs ``a`` < ``b`` that occur in at least ``min_support`` baskets, with that count as ``shared``.

    Small baskets generate a bounded number of pairs. Large baskets use prefix filtering (Chaudhuri,
    Ganti and Kaushik, ICDE 2006): each item defers its ``min_support - 1`` largest baskets. A frequent
    pair occurs in more baskets than that, so it is still generated from its smallest one. Deferred baskets
    are only probed for the resulting candidates, so the very largest baskets generate no pairs.
    """
    later_items = F.slice("items", col("position") + 2, F.size("items"))
    exploded = baskets.small.select("items", posexplode("items").alias("position", "a"))
    small_pairs = exploded.select("a", explode(later_items).alias("b"))
    if baskets.large is None:
        return _count_pairs(small_pairs).filter(col("shared") >= min_support)

    sized = lookup(
        baskets.large,
        baskets.large.groupBy("basket").agg(F.count("*").alias("size")),
        "basket",
    )
    # Two-stage top-k: rank within salted slices first, so that no task ranks all baskets of a hot item.
    deferred = sized
    for keys in (["item", pmod(F.hash("basket"), _SLICES_PER_ITEM)], ["item"]):
        size_rank = row_number().over(
            Window.partitionBy(*keys).orderBy(desc("size"), "basket")
        )
        deferred = deferred.withColumn("rank", size_rank).filter(
            col("rank") < min_support
        )
    deferred = materialize(deferred.select("basket", "item"))
    blocks = ceil(col("size") / baskets.limit).cast("int")
    tiled = tiled_self_join(
        lookup(sized, deferred, ["basket", "item"], "left_anti"),
        "item",
        blocks,
        within=["basket"],
    )
    counts = _count_pairs(small_pairs.union(tiled.select("a.item", "b.item")))
    return _add_deferred_counts(counts, deferred, baskets.large, min_support).filter(
        col("shared") >= min_support
    )


def _add_deferred_counts(
    counts: DataFrame, deferred: DataFrame, members: DataFrame, min_support: int
) -> DataFrame:
    """Add deferred baskets to the counts of the pairs that can still reach ``min_support``."""
    # A pair's uncounted baskets were all deferred by the same item, so the larger deferred count is an upper bound.
    deferred_counts = deferred.groupBy("item").count()
    for side in "ab":
        counts = lookup(
            counts, deferred_counts.toDF(side, f"deferred_{side}"), side, "left"
        )
    can_reach_support = (
        col("shared") + greatest("deferred_a", "deferred_b", lit(0)) >= min_support
    )
    candidates = materialize(
        counts.filter(can_reach_support).select("a", "b", "shared")
    )

    def build_probes(side: str, other_side: str) -> DataFrame:
        to_probe = lookup(candidates, deferred.withColumnRenamed("item", side), side)
        return to_probe.select("a", "b", "basket", col(other_side).alias("item"))

    matches = lookup(
        build_probes("a", "b").union(build_probes("b", "a")),
        members,
        ["basket", "item"],
        "left_semi",
    )
    increments = matches.select("a", "b", "basket").distinct().select("a", "b", lit(1))
    return (
        candidates.union(increments)
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )


def frequent_sets(baskets: Baskets, min_support: int) -> DataFrame:
    """Return sorted sets of two or more ``items`` in at least ``min_support`` baskets, with that count as ``shared``.

    Uses Apriori (Agrawal and Srikant, VLDB 1994), extending itemsets by one item per pass. A candidate is
    counted only if all its subsets are frequent, and only in baskets that contain its prefix (all but the
    last item). Items are added in ascending order of frequency to keep the number of those baskets small.
    """
    frequent_items = materialize(
        baskets.item_counts().filter(col("baskets") >= min_support)
    )
    baskets = Baskets.from_lines(
        lookup(baskets.members(), frequent_items, "item", "left_semi"), baskets.limit
    )
    pairs, members = find_frequent_pairs(baskets, min_support), baskets.members()
    for side in "ab":
        pairs = lookup(pairs, frequent_items.toDF(side, f"baskets_{side}"), side)
    rarer_first = when(col("baskets_a") <= col("baskets_b"), array("a", "b")).otherwise(
        array("b", "a")
    )
    pairs = materialize(pairs.select(rarer_first.alias("items"), "shared"))

    items = col("items")
    members = materialize(
        lookup(
            members,
            pairs.select(explode(items).alias("item")).distinct(),
            "item",
            "left_semi",
        )
    )
    successors = pairs.select(items[0].alias("last"), items[1].alias("next"))

    def find_occurrences(sets: DataFrame, prefix_occurrences: DataFrame) -> DataFrame:
        split = sets.select(
            F.slice(items, 1, F.size(items) - 1).alias("items"),
            element_at(items, -1).alias("item"),
        )
        matches = lookup(
            lookup(prefix_occurrences, split, "items"),
            members,
            ["basket", "item"],
            "left_semi",
        )
        return matches.select("basket", array_append(items, col("item")).alias("items"))

    levels = [pairs]
    occurrences = find_occurrences(
        pairs, members.select("basket", array("item").alias("items"))
    )
    while not (
        candidates := materialize(_generate_candidate_itemsets(levels[-1], successors))
    ).isEmpty():
        occurrences = materialize(find_occurrences(candidates, occurrences))
        support_counts = occurrences.groupBy("items").agg(F.count("*").alias("shared"))
        levels.append(materialize(support_counts.filter(col("shared") >= min_support)))
    return reduce(DataFrame.union, levels).withColumn("items", sort_array(items))


def _generate_candidate_itemsets(
    itemsets: DataFrame, successors: DataFrame
) -> DataFrame:
    """Generate the candidates of size k + 1 whose subsets of size k are all in ``itemsets``."""
    candidate, size = col("grown"), F.size("grown")
    return (
        lookup(itemsets.withColumn("last", element_at("items", -1)), successors, "last")
        .select(array_append("items", col("next")).alias("grown"))
        .withColumn("left_out", explode(candidate))
        .withColumn("items", array_remove(candidate, col("left_out")))
        .join(itemsets, "items", "left_semi")
        .groupBy(candidate)
        .count()
        .filter(col("count") == size)
        .select(candidate.alias("items"))
    )
