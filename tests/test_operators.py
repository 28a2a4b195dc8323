"""Check the distributed operators against brute-force reference implementations."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor, lit

from tests.support import assert_same_rows, get_executed_plan, make_df, query
from tillhouse.baskets.affinity import product_centrality
from tillhouse.operators import graphs
from tillhouse.operators.cooccurrence import (
    MAX_SMALL_BASKET_SIZE,
    Baskets,
    find_frequent_pairs,
    frequent_sets,
)
from tillhouse.operators.graphs import connected_components, pagerank
from tillhouse.operators.ordered import quantile, running_sums
from tillhouse.operators.spelling import MAX_SHORT_TEXT_LENGTH, link_within_one_edit
from tillhouse.operators.tiles import tiled_self_join
from tillhouse.quality.duplicates import duplicate_customer_groups
from tillhouse.session import overridden
from tillhouse.sources.scratch import materialize

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_components(edges):
    """Return the connected components of an edge list as node sets, excluding singletons."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        frozenset(members) for members in component_by_node.values() if len(members) > 1
    }


def is_one_edit_apart(x, y):
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) <= 1
    shorter, longer = sorted((x, y), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_pagerank(edges):
    """Return each node's degree, weighted degree and PageRank score, solving the linear system directly."""
    node_index = {
        node: i
        for i, node in enumerate(sorted({node for edge in edges for node in edge[:2]}))
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for a, b, weight in edges:
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = weight
    scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(node_index), 0.15),
    )
    return {
        node: (
            np.count_nonzero(weights[i]),
            weights[i].sum(),
            pytest.approx(scores[i], rel=0.001),
        )
        for node, i in node_index.items()
    }


def random_baskets(seed, sizes):
    rng = random.Random(seed)
    return [sorted(rng.sample(range(max(sizes)), size)) for size in sizes]


def make_baskets(spark, baskets, limit=MAX_SMALL_BASKET_SIZE):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return Baskets.from_lines(
        make_df(spark, rows + rows[::7], "basket int, item int"), limit
    )


@pytest.mark.parametrize("within", [[], ["shop"]])
def test_running_sums_across_partitions(spark, within):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), position, rng.randint(-5, 9))
        for position in range(400)
    ]
    expected = []
    for shop, position, amount in rows:
        group = [row for row in rows if not within or row[0] == shop]
        expected.append(
            (
                shop,
                position,
                amount,
                sum(row[2] for row in group if row[1] >= position),
                sum(row[2] for row in group),
            )
        )
    with overridden(spark, NO_COALESCE_CONF):
        sums_df = running_sums(
            make_df(spark, rows, "shop string, at int, amount int"),
            [desc("at")],
            ["amount"],
            within,
        )
        assert_same_rows(sums_df, expected)
        assert "SinglePartition" not in get_executed_plan(sums_df)


def test_quantile_returns_first_value_reaching_cumulative_fraction(spark):
    counts_df = running_sums(
        make_df(spark, [(10, 5), (20, 4), (30, 1)], "value int, n int"),
        ["value"],
        ["n"],
    )
    probabilities = [Fraction(percent, 100) for percent in (1, 50, 51, 90, 91, 100)]
    assert tuple(
        counts_df.agg(*(quantile("value", "n", p) for p in probabilities)).first()
    ) == (10, 10, 20, 20, 30, 30)


@pytest.mark.parametrize("blocks", [1, 4])
def test_tiled_self_join_emits_each_pair_once(spark, blocks):
    pairs_df = tiled_self_join(
        spark.range(24).withColumn("side", col("id") % 2), "id", lit(blocks), ["side"]
    )
    expected = [(a, b) for a, b in combinations(range(24), 2) if a % 2 == b % 2]
    assert_same_rows(pairs_df.select("a.id", "b.id"), expected)


@pytest.mark.parametrize(
    "min_shared, small_basket", [(1, 4), (2, 4), (3, 1), (5, 6), (5, 64)]
)
def test_frequent_pairs_count_baskets_of_every_size(spark, min_shared, small_basket):
    baskets = random_baskets(
        min_shared, [1, 2, 3, 4] * 15 + [5, 7, 7, 9, 9, 12, 15, 15, 20, 25]
    )
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = [
        (*pair, support) for pair, support in counts.items() if support >= min_shared
    ]
    assert_same_rows(
        find_frequent_pairs(make_baskets(spark, baskets, small_basket), min_shared),
        expected,
    )


def test_large_baskets_are_counted_without_enumerating_pairs(spark):
    # Enumerating every item pair in these baskets would produce 20 billion rows.
    large_baskets_df = spark.range(400_000).select(
        (col("id") % 4).alias("basket"), floor(col("id") / 4).alias("item")
    )
    baskets = Baskets.from_lines(
        large_baskets_df.union(
            make_df(spark, [(9, 1), (9, 2), (9, -1)], "basket long, item long")
        )
    )
    assert_same_rows(find_frequent_pairs(baskets, 5), [(1, 2, 5)])


def test_frequent_itemsets_of_every_size(spark):
    baskets = random_baskets(3, [1, 2, 3, 4] * 8 + [7, 12]) + [[1, 3, 5, 7, 9, 11]] * 3
    counts = Counter(
        itemset
        for items in baskets
        for size in range(2, 13)
        for itemset in combinations(items, size)
    )
    expected = [
        (list(items), support) for items, support in counts.items() if support >= 4
    ]
    assert max(len(items) for items, _ in expected) == 6
    assert_same_rows(frequent_sets(make_baskets(spark, baskets, limit=6), 4), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(5000, 5000)]
    )
    edges += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, edges * 2, "a int, b int")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, reference_components(edges))
    )


@pytest.mark.parametrize("short_text", [3, 900, MAX_SHORT_TEXT_LENGTH])
def test_one_edit_components_match_brute_force(spark, short_text):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("ab:1\U0001f600", k=rng.randint(1, 6))) for _ in range(250)
    ]
    texts += ["x" * 900, "x" * 450 + "y" + "x" * 450, "x" * 899 + "zz"] * 3
    rows = [(i, rng.choice(["a", "a:", "a:1"]), text) for i, text in enumerate(texts)]
    expected_edges = [
        (x[0], y[0])
        for x, y in combinations(rows, 2)
        if x[1] == y[1] and is_one_edit_apart(x[2], y[2])
    ]
    edges = link_within_one_edit(
        make_df(spark, rows, "id int, block string, text string"), short_text
    ).collect()
    assert reference_components(edges) == reference_components(expected_edges)


def test_very_long_texts_are_compared_without_truncation(spark):
    text = "".join(random.Random(6).choices("abcé", k=200_000))
    matches = [text, text[1:], text[:-1] + "x", text[:77_777] + "x" + text[77_777:]]
    non_matches = ["y" + text[1:-1] + "y", text[:150_000] + "zz" + text[150_002:]]
    rows = [(i, "city", variant) for i, variant in enumerate(matches + non_matches)]
    edges = link_within_one_edit(
        make_df(spark, rows, "id int, block string, text string")
    ).collect()
    assert reference_components(edges) == {frozenset(range(len(matches)))}


def test_duplicate_customer_groups_match_brute_force(spark, data_dir):
    def normalize(text):
        return re.sub("[ \t\r\n]+", " ", (text or "").lower()).strip(" ")

    customers = query(
        data_dir,
        "SELECT customer_id, customer_name, city FROM customers_raw WHERE customer_id NOTNULL",
    )
    customers_by_city = defaultdict(list)
    for customer_id, name, city in customers:
        if normalize(name) and normalize(city):
            customers_by_city[normalize(city)].append((customer_id, normalize(name)))
    edges = [
        (a, b)
        for rows in customers_by_city.values()
        for (a, x), (b, y) in combinations(rows, 2)
        if is_one_edit_apart(x, y)
    ]
    group_by_customer = {row[0]: {row[0]} for row in customers} | {
        member: ids for ids in reference_components(edges) for member in ids
    }
    expected = [
        (customer_id, min(ids), len(ids))
        for customer_id, ids in group_by_customer.items()
    ]
    assert_same_rows(duplicate_customer_groups(spark, data_dir), expected)


def test_pagerank_on_slow_converging_graphs(spark):
    edges = [(0, n, 1 + n % 7) for n in range(1, 600)] + [
        (n, n + 1, 2 ** (n % 9)) for n in range(599, 660)
    ]
    edges.append((900, 901, 3))
    scores_df = pagerank(make_df(spark, edges, "a int, b int, weight int"))
    assert {row[0]: row[1:] for row in scores_df.collect()} == reference_pagerank(edges)


def test_pagerank_splits_skewed_node_and_shuffles_only_scores(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df, folder=None):
        plans.extend([get_executed_plan(df)] if folder and not plans else [])
        return materialize(df, folder)

    monkeypatch.setattr(graphs, "_LINKS_PER_SLICE", 10)
    monkeypatch.setattr(graphs, "_STEPS_PER_TABLE", 1)
    monkeypatch.setattr(graphs, "materialize", capture_plan_and_materialize)
    edges = [(0, n, 1 + n % 3) for n in range(1, 50)] + [
        (n, n + 1, 1) for n in range(1, 49)
    ]
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scores = pagerank(make_df(spark, edges, "a int, b int, weight int")).collect()
    assert {row[0]: row[1:] for row in scores} == reference_pagerank(edges)
    join_to_edge_scan = (
        plans[0].split("ShuffledHashJoin", 1)[1].split("InMemoryTableScan", 1)
    )
    assert len(join_to_edge_scan) == 2 and "Exchange" not in join_to_edge_scan[0]


def test_pagerank_does_not_broadcast_scores_even_below_threshold(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df, folder=None):
        plans.extend([get_executed_plan(df)] if folder else [])
        return materialize(df, folder)

    monkeypatch.setattr(graphs, "materialize", capture_plan_and_materialize)
    edges = [(0, 1, 2), (1, 2, 1), (0, 2, 1), (2, 3, 5)]
    scores = pagerank(make_df(spark, edges, "a int, b int, weight int")).collect()
    assert {row[0]: row[1:] for row in scores} == reference_pagerank(edges)
    assert plans and not any(
        re.search(r"BroadcastHashJoin \[node#\d+, slice#", plan) for plan in plans
    )


def test_product_centrality_matches_exact_solution(spark, data_dir):
    edges = query(
        data_dir,
        """
        SELECT a.item, b.item, count(*) FROM $basket_members a JOIN $basket_members b USING (basket)
        WHERE a.item < b.item GROUP BY ALL HAVING count(*) >= 2
        """,
    )
    assert {
        row[0]: row[1:] for row in product_centrality(spark, data_dir).collect()
    } == reference_pagerank(edges)
