"""Test apportionment against sequential Sainte-Lague allocation, and source mixing against its targets."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_no_python_udfs,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, make_df, get_sample_dir
from tillhouse.llm.jobs import TRAINING_MIX, source_mix
from tillhouse.llm.mixing import (
    Mix,
    allocate_capped_targets,
    mix_documents,
    plan_mix,
    apportion_sainte_lague,
    compute_shard_quotas,
)


def make_three_source_corpus(spark):
    """Create a corpus of 20-word documents: 6,000 words from web, 3,000 from books and 1,000 with a null source."""
    sources = ["web"] * 300 + ["books"] * 150 + [None] * 50
    return make_df(
        spark,
        [(i, generate_text(i, 20), "en", source) for i, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )


def sum_by(rows, key, value):
    totals = Counter()
    for row in rows:
        totals[row[key]] += row[value]
    return totals


@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=7).filter(any), st.integers(0, 60)
)
def test_apportionment_matches_sequential_allocation(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats):
        expected[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * expected[party] + 1),
            )
        ] += 1
    assert apportion_sainte_lague(votes, seats) == expected


def test_shard_quotas_approximate_weights_and_sum_to_total():
    quotas = compute_shard_quotas([53, 24, 23], blocks=10**12 + 3, shards=4)
    for shard_quotas in zip(*quotas):
        assert all(
            abs(quota - weight * sum(shard_quotas) / 100) < 2
            for quota, weight in zip(shard_quotas, [53, 24, 23])
        )
    assert sum(map(sum, quotas)) == 10**12 + 3


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    weights = [Fraction(weight) for weight in (3, 1, 2, 0)]
    assert allocate_capped_targets(weights, [10, 1000, 50, 1000], Fraction(120)) == [
        10,
        60,
        50,
        0,
    ]
    assert allocate_capped_targets(weights, [1, 2, 3, 4], Fraction(120)) == [1, 2, 3, 0]


def test_plan_meets_targets_in_every_shard(spark):
    mix = Mix({"web": 1, "books": 1, None: 2}, budget=1.2, shards=4)
    plan = plan_mix(make_three_source_corpus(spark), mix).collect()
    targets = {"web": 5000, "books": 5000, None: 2000}
    assert (
        {row.source: row.target for row in plan}
        == sum_by(plan, "source", "taken")
        == targets
    )
    piece_sizes = [
        ((row.source, piece.shard), piece.n_words)
        for row in plan
        for piece in row.pieces
    ]
    assert sum_by(piece_sizes, 0, 1) == {
        (source, shard): targets[source] / 4 for source in targets for shard in range(4)
    }
    for row in plan:
        read_counts = Counter(
            word_idx
            for _, start, count in row.pieces
            for word_idx in range(start, start + count)
        )
        assert set(read_counts) <= set(range(20)) and max(
            read_counts.values(), default=0
        ) <= (1 if row.source == "web" else 2)


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = make_three_source_corpus(spark)
    weights = {"web": 1}
    baseline = (
        plan_mix(docs, Mix(weights, budget=0.3)).select("doc_id", "taken").collect()
    )
    assert_same_rows(
        plan_mix(docs.repartition(5), Mix(weights, budget=0.3)).select(
            "doc_id", "taken"
        ),
        baseline,
    )
    assert set(
        plan_mix(docs, Mix(weights, budget=0.3, seed=1))
        .select("doc_id", "taken")
        .collect()
    ) != set(baseline)


def test_mix_documents_follows_plan_without_shuffle(spark):
    docs = make_three_source_corpus(spark)
    mix = Mix({"web": 1, "books": 1, None: 2}, budget=1.2)
    mixed_df = mix_documents(docs, mix)
    assert "Exchange hashpartitioning" not in get_executed_plan(mixed_df)
    pieces = [
        (row.doc_id, piece)
        for row in plan_mix(docs, mix).collect()
        for piece in row.pieces
    ]
    ids_with_midpoint_sampled = [
        (doc_id,)
        for doc_id, piece in pieces
        if 0 <= 10 - piece.first_word < piece.n_words
    ]
    assert_same_rows(mixed_df.select("doc_id"), ids_with_midpoint_sampled)


def test_mix_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_df(spark, make_edge_case_documents(), DOCUMENTS_SCHEMA),
        "size draw name row target first",
    )
    two_epoch_mix = Mix(lambda sources: dict.fromkeys(sources, 1), budget=2)
    plan = plan_mix(docs, two_epoch_mix).collect()
    assert len(plan) == docs.count() and all(row.taken == 2 * row.size for row in plan)
    assert_same_rows(
        mix_documents(docs, two_epoch_mix),
        2 * docs.filter(r"text rlike '[a-z]'").collect(),
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    assert [
        row.taken for row in plan_mix(documents(spark, texts), TRAINING_MIX).collect()
    ] == [0] * len(texts)
    assert mix_documents(documents(spark, texts), TRAINING_MIX).collect() == []


def test_training_mix_assigns_source_weights_in_code_point_order(spark):
    docs = make_df(
        spark,
        [
            (i, generate_text(i, 80), "en", source)
            for i, source in enumerate([None, "é", "a", "Z"])
        ],
        DOCUMENTS_SCHEMA,
    )
    targets = dict(plan_mix(docs, TRAINING_MIX).select("source", "target").collect())
    assert targets == pytest.approx({"Z": 160, "a": 160 / 3, "é": 320 / 3, None: 160})


def test_job_meets_targets_within_tolerance_on_sample_data(spark):
    result = source_mix(spark, get_sample_dir("sf0.01"))
    assert_no_python_udfs(result)
    rows = result.collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert sum_by(rows, "source", "taken") == pytest.approx(targets, rel=0.001)
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
