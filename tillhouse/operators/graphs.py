"""Algorithms on undirected graphs, represented as edge lists with node columns ``a`` and ``b``.

State is checkpointed to scratch tables, which truncates lineage and limits recomputation after executor loss.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup
from tillhouse.session import repartition_by_keys
from tillhouse.sources.scratch import materialize, create_scratch_folder

_HOPS_PER_PASS = 3
_STEPS_PER_TABLE = 4
_MAX_TABLES = 60
_LINKS_PER_SLICE = 100_000


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return edges.select(inline(both_directions), *edges.drop("a", "b").columns)


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``: the node with the lowest hash within ``_HOPS_PER_PASS`` hops."""

    def sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(seed)).alias("order"), col(node_col).alias("node")
        )

    min_keys = edges.groupBy("a").agg(
        least(sort_key("a"), F.min(sort_key("b"))).alias("first")
    )
    for _ in range(_HOPS_PER_PASS - 1):
        messages = lookup(edges, min_keys, "a").select(
            explode(array("a", "b")).alias("a"), "first"
        )
        min_keys = messages.groupBy("a").agg(F.min("first").alias("first"))
    return min_keys.select("a", "first.node").toDF("node", "leader")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another node with a ``component``: the id of some node in that component.

    Uses randomized contraction (Boegeholz, Brand and Todor, ICDE 2020): each pass reseeds the hash and merges
    every node into the nearby node with the lowest hash. This shrinks any graph by a constant factor, so
    even a long chain needs only a logarithmic number of progressively smaller passes.
    """
    leaders_by_pass: list[DataFrame] = []
    edges = materialize(
        _symmetrize_edges(edge_list.filter(col("a") != col("b"))).distinct()
    )
    while not edges.isEmpty():
        leaders = materialize(_find_leaders(edges, seed=len(leaders_by_pass)))
        leaders_by_pass.append(leaders)
        for side in "ab":
            edges = lookup(
                edges.withColumnRenamed(side, "node"),
                leaders.toDF("node", side),
                "node",
            ).drop("node")
        edges = materialize(edges.filter(col("a") != col("b")).distinct())

    labels = (leaders_by_pass.pop() if leaders_by_pass else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leaders_by_pass):
        joined = lookup(
            leaders, labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return materialize(labels)


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _slice_count() -> Column:
    return ceil(col("degree") / _LINKS_PER_SLICE)


def _partition_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pre-partition the edges by ``node`` and ``slice``, a salt that spreads high-degree nodes across partitions.

    A zero-weight self-loop passes each node its own state, so an iteration reads the previous state only once.
    """
    with_self_loops = edges.union(nodes.select("node", "node", lit(0)))
    hubs = materialize(nodes.filter(_slice_count() > 1).select("node", "degree"))
    salted = lookup(with_self_loops, hubs, "node", "left").withColumn(
        "slice", pmod(xxhash64("target"), _slice_count())
    )
    return repartition_by_keys(
        salted.fillna({"slice": 0}).drop("degree"), "node", "slice"
    )


def _run_pagerank_step(
    edges: DataFrame, state: DataFrame, damping: float, extrapolation: float
) -> DataFrame:
    """Run one power iteration on each node's ``guess``, returning its ``score`` and the extrapolated next guess.

    The join shuffles only the state. A broadcast join would send it through the driver on every iteration.
    """

    def self_loop_value(col_name: str) -> Column:
        return F.max(when(col("weight") == 0, col(col_name)))

    score = (
        1 - damping + damping * F.sum(col("guess") * col("weight") / col("strength"))
    )
    next_guess = extrapolation * score + (1 - extrapolation) * self_loop_value(
        "last_guess"
    )
    replicated_state = state.withColumn(
        "slice", explode(sequence(lit(0), _slice_count() - 1))
    )
    return (
        edges.join(replicated_state.hint("shuffle_hash"), ["node", "slice"])
        .groupBy("target")
        .agg(
            self_loop_value("degree"),
            self_loop_value("strength"),
            next_guess,
            self_loop_value("guess"),
            score,
        )
        .toDF("node", "degree", "strength", "guess", "last_guess", "score")
    )


def _has_converged(state: DataFrame, damping: float, tolerance: float) -> bool:
    """Return whether the last iteration guarantees that every score is within the relative ``tolerance``.

    The bound on a node's residual has two terms, each using just under half the tolerance. One is uniform
    across nodes and propagates like the scores themselves. The other is proportional to node strength, which is
    invariant under an iteration. That term lets hubs converge without reaching the absolute precision of leaves.
    """
    min_guess_per_strength = state.agg(
        F.min(col("last_guess") / col("strength"))
    ).scalar()
    max_residual = (
        tolerance
        / (2 + tolerance)
        * (1 - damping)
        * (1 + min_guess_per_strength * col("strength"))
    )
    return state.filter(
        F.abs(col("score") - col("last_guess")) > max_residual
    ).isEmpty()


def pagerank(
    edge_list: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return each ``node`` with its ``degree``, ``strength`` (total edge ``weight``) and PageRank ``score`` (mean 1).

    Weights must be positive. Every score is within the relative ``tolerance`` of the exact solution. The
    transition matrix of an undirected graph has real eigenvalues, so Chebyshev acceleration applies and
    converges in under a third of the iterations.
    """
    edges = materialize(
        _symmetrize_edges(edge_list).select(
            col("a").alias("node"), col("b").alias("target"), "weight"
        )
    )
    nodes = edges.groupBy("node").agg(
        count("*").alias("degree"), F.sum("weight").alias("strength")
    )
    initial_guess = (
        1 - damping + damping * col("strength") / nodes.agg(avg("strength")).scalar()
    )
    nodes = materialize(
        nodes.withColumns({"guess": initial_guess, "last_guess": initial_guess})
    )

    # Caching preserves the partitioning. Lost blocks are recomputed from the materialized edges.
    partitioned_edges = _partition_edges(edges, nodes).persist()
    try:
        partitioned_edges.count()
        state, checkpoint_dir, weights = nodes, None, _chebyshev_weights(damping)
        for _ in range(_MAX_TABLES):
            for weight in islice(weights, _STEPS_PER_TABLE):
                state = _run_pagerank_step(partitioned_edges, state, damping, weight)
            previous_dir, checkpoint_dir = checkpoint_dir, create_scratch_folder(
                edge_list.sparkSession, "scores"
            )
            state = materialize(state, checkpoint_dir)
            if previous_dir:
                previous_dir.remove()
            if _has_converged(state, damping, tolerance):
                return state.select("node", "degree", "strength", "score")
    finally:
        partitioned_edges.unpersist()
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}.")
