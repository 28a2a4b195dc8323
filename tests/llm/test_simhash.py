"""Test SimHash near-duplicate grouping against a brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct, count_if, xxhash64
from xxhash import xxh64

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, make_df, get_sample_dir
from tillhouse.llm.anchors import find_near_duplicate_edges, assign_anchors
from tillhouse.llm.jobs import simhash_groups
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicate_groups,
)
from tillhouse.session import overridden


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def test_fingerprints_match_reference_implementation():
    for text in [
        *(row[1] or "" for row in make_edge_case_documents()),
        "a b c d",
        "x y " * 70_000,
    ]:
        assert compute_simhash(text.encode(), 3) == to_signed_int64(
            reference_simhash(text)
        )


@pytest.mark.parametrize(
    "max_distance, tile_rows", [(0, 2048), (1, 2048), (3, 2048), (3, 7), (4, 40)]
)
def test_anchor_edges_produce_same_components_as_all_pairs(
    spark, max_distance, tile_rows
):
    rng = Random(max_distance)

    def flip_random_bits(fingerprint, count, high_bits=64):
        return fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(64 - high_bits, 64), count)
        )

    base_fingerprints = [rng.getrandbits(64) for _ in range(300)]
    variants = [
        flip_random_bits(base, rng.choice([max_distance, max_distance + 1]))
        for base in base_fingerprints
    ]
    dense_cluster = [
        flip_random_bits(base_fingerprints[0], rng.randint(3, 6), high_bits=40)
        for _ in range(300)
    ]
    fingerprints = {*base_fingerprints, *variants, *dense_cluster}
    expected_edges = [
        (to_signed_int64(a), to_signed_int64(b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]

    nodes = [to_signed_int64(fingerprint) for fingerprint in fingerprints]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = find_near_duplicate_edges(
            make_df(spark, zip(nodes * 2), "fingerprint long"), max_distance, tile_rows
        ).collect()
    assert reference_components(nodes, edges) == reference_components(
        nodes, expected_edges
    )


def test_fingerprint_has_one_home_anchor_per_half_and_bounded_fanout(spark):
    fingerprints_df = spark.range(500).select(xxhash64("id").alias("fingerprint"))
    counts_df = (
        assign_anchors(fingerprints_df, 3)
        .groupBy("fingerprint")
        .agg(count_if("is_home"), count_distinct("anchor"))
    )
    assert {tuple(row[1:]) for row in counts_df.collect()} <= {(2, 2), (2, 17), (2, 32)}


def test_dense_cluster_edge_count_is_linear_not_quadratic(spark):
    cluster_df = spark.range(2048).toDF("fingerprint")
    assert find_near_duplicate_edges(cluster_df, 3).count() < 20 * 2048


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text("near", 3000)
    near_duplicates = [
        (31, long_text + " more", "en", "web"),
        (30, long_text.replace("the", "THE"), "en", "web"),
    ]
    rows = make_edge_case_documents() + near_duplicates
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA),
        "fingerprint component_id component doc row",
    )
    canonical_ids = {1: 0, 2: 0, 31: 30}
    expected = [
        (doc_id, 0 if text is None else canonical_ids.get(doc_id, doc_id))
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(find_near_duplicate_groups(docs).drop("fingerprint"), expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), zip([0, 3, 4, 5, 6, 20, 21, 21, 30, None])
    )


def test_deduplication_shuffles_texts_once(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(drop_near_duplicates(documents(spark, ["a", "b"])))
    assert plan.partition("LocalTableScan")[0].count("Exchange ") == 1


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_all_pairs_on_sample_data(spark):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_sample_rows("documents", ["doc_id", "text"])
    }
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = reference_components(fingerprints, expected_edges)
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_same_rows(simhash_groups(spark, get_sample_dir("sf0.01")), expected)
