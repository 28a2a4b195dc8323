"""Test q-gram search against full alignment, and detection of injected benchmark leaks. All texts are synthetic."""

from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, get_sample_dir
from tillhouse.llm import qgrams
from tillhouse.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from tillhouse.llm.jobs import benchmark_leaks

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    (item_id, generate_text(f"item {item_id}", 40)) for item_id in range(5)
]


def min_edit_distance(pattern, text):
    costs = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[i] + (pattern_char != text_char),
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return min(costs)


def get_leaked_item_ids(spark, texts, items=BENCHMARK_ITEMS, **options):
    leaks_df = find_leaks(
        documents(spark, texts),
        make_df(spark, items, BENCHMARK_SCHEMA),
        LeakSearchConfig(**options),
    )
    return [
        [leak.item_id for leak in row.leaks]
        for row in leaks_df.orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize("seed", range(25))
def test_qgram_search_matches_full_alignment(monkeypatch, seed):
    for limit_name, value in {
        "_TEXT_AT_ONCE": 150,
        "_HITS_AT_ONCE": 200,
        "_BANDS_AT_ONCE": 30,
    }.items():
        monkeypatch.setattr(qgrams, limit_name, value)
    rng, alphabet = Random(seed), range(1, 4 + seed)
    patterns = [rng.choices(alphabet, k=rng.randint(12, 40)) for _ in range(8)]
    text = []
    for pattern in patterns:
        mutated = list(pattern)
        for _ in range(rng.randint(0, 9)):
            pos = rng.randrange(len(mutated))
            mutated[pos : pos + rng.randint(0, 1)] = rng.choices(
                alphabet, k=rng.randint(0, 1)
            )
        text += mutated + rng.choices(alphabet, k=rng.choice([0, 30]))

    index = qgrams.PatternIndex(
        [np.array(pattern) for pattern in patterns], q=4, error_rate=0.2
    )
    min_edits = {}
    for matches in index.search(np.array(text, np.uint32)):
        for pattern, _, edits in matches:
            min_edits[pattern] = min(edits, min_edits.get(pattern, edits))
    distances = enumerate(min_edit_distance(pattern, text) for pattern in patterns)
    assert min_edits == {
        pattern: edits
        for pattern, edits in distances
        if edits <= index.budgets[pattern]
    }


@pytest.mark.parametrize("block_passages", [100_000, 15])
def test_detects_fuzzy_and_partial_matches(spark, block_passages):
    items = dict(BENCHMARK_ITEMS)
    with_typos = "".join(
        "q" if i % 15 == 0 else char for i, char in enumerate(items[2])
    )
    texts = [
        f"{generate_text(0)} {items[0]} {generate_text(1)} {items[4]}",
        items[1].upper().replace(" ", ",\n  "),
        f"{generate_text(2)} {with_typos}",
        f"{generate_text(3, 40_000)} {items[3][70:166]}",
        f"{generate_text(4)} {items[3][:40]} {generate_text(5)}",
    ]
    assert get_leaked_item_ids(spark, texts, block_passages=block_passages) == [
        [0, 4],
        [1],
        [2],
        [3],
        [],
    ]


def test_detects_every_80_character_substring(spark):
    item = BENCHMARK_ITEMS[0][1]
    texts = [
        f"{generate_text(start, 5)} {item[start : start + 80]}"
        for start in range(len(item) - 80)
    ]
    assert get_leaked_item_ids(spark, texts) == [[0]] * len(texts)


def test_leak_offsets_refer_to_original_text(spark):
    prefix = "😀 -- Quiz:   "
    item = BENCHMARK_ITEMS[0][1].removesuffix(".")
    (row,) = find_leaks(
        documents(spark, [f"{prefix}{item}!"]),
        make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    ).collect()
    assert [tuple(leak) for leak in row.leaks] == [
        (0, 0, len(prefix), len(prefix) + len(item))
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    item = generate_text("item")[:64]
    docs = documents(spark, [item[:32], item[32:]]).coalesce(1)
    assert not any(
        row.contaminated
        for row in find_leaks(
            docs, make_df(spark, [(0, item)], BENCHMARK_SCHEMA)
        ).collect()
    )


def test_short_items_match_in_full_unless_below_min_length(spark):
    items = [(0, "Yes"), (1, "Which planet has the longest day?")]
    assert get_leaked_item_ids(
        spark, ["Yes", "Quiz: which planet has the longest day"], items
    ) == [[], [1]]


def test_highly_repetitive_text_is_searched_in_bounded_batches(spark):
    assert get_leaked_item_ids(spark, ["ab" * 20_000], [(0, "ab" * 100)]) == [[0]]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    docs = with_conflicting_columns(
        make_df(spark, make_edge_case_documents(), DOCUMENTS_SCHEMA),
        "doc row leaks item_id contaminated",
    )
    items = [
        (None, generate_text(20)),
        (1, generate_text("second")),
        (1, generate_text("second")),
        (2, None),
        (3, ""),
        (4, generate_text("no id")),
    ]
    benchmark_df = with_conflicting_columns(
        make_df(spark, items, BENCHMARK_SCHEMA), "doc_id"
    )
    leaked_texts = {text for _, text in items if text}
    expected = [
        (doc_id, text in leaked_texts)
        for doc_id, text, *_ in make_edge_case_documents()
    ]
    assert_same_rows(find_leaks(docs, benchmark_df).drop("leaks"), expected)
    assert_same_rows(
        drop_contaminated(docs, benchmark_df),
        [row for row in docs.collect() if row.text not in leaked_texts],
    )


def test_empty_tables(spark):
    assert get_leaked_item_ids(spark, []) == []
    assert get_leaked_item_ids(spark, [generate_text(1)], items=[]) == [[]]
    assert (
        drop_contaminated(
            documents(spark, [generate_text(1)]), make_df(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )


def test_job_flags_only_sample_documents_containing_benchmark_items(spark):
    items = [text.lower() for (text,) in read_sample_rows("benchmark", ["text"])]
    docs = read_sample_rows("documents", ["doc_id", "text"])
    expected = [
        (doc_id, any(item in text.lower() for item in items)) for doc_id, text in docs
    ]
    assert_same_rows(
        benchmark_leaks(spark, get_sample_dir("sf0.01")).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
