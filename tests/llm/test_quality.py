"""Test quality rules against a reference implementation, hand-computed boundary cases and labelled samples."""

import re
from collections import Counter
from random import Random

import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_no_python_udfs,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, make_df, get_sample_dir
from tillhouse.llm.jobs import quality_rules
from tillhouse.llm.quality import Rule, assess_quality, drop_low_quality

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def expected_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def get_broken_rules(spark, texts, **options):
    return [
        row.broken_rules
        for row in assess_quality(documents(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    ]


def test_counts_match_reference_on_edge_case_rows(spark):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "\n", " \r\n"], k=size))
        for size in range(120)
    ]
    rows = make_edge_case_documents() + [
        (100, text, "en", "web") for text in [*random_texts, "x " * 50_000]
    ]
    assessed_df = assess_quality(
        with_conflicting_columns(
            make_df(spark, rows, DOCUMENTS_SCHEMA), "n_words kept _quality"
        ),
        lang_col="lang",
    )
    assert_same_rows(
        assessed_df.select("doc_id", *COUNT_COLUMNS),
        [(row[0], *expected_counts(row[1])) for row in rows],
    )


def test_base_rules_at_threshold_boundaries(spark):
    repeated_phrase_template = (
        "the one and two three " + "{} " + "the one and two three"
    )
    texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        repeated_phrase_template.format(generate_text(2, 40)),
        repeated_phrase_template.format(generate_text(2, 39)),
        None,
    ]
    assert get_broken_rules(spark, texts) == [
        ["too_short"],
        [],
        [],
        ["repetitive"],
        ["too_short"],
    ]


def test_each_rule_flags_matching_low_quality_text(spark):
    # One synthetic low-quality text per rule.
    texts_by_rule = {
        "odd_word_length": " ".join(f"{'long' * 5}{i}" for i in range(12)),
        "symbols": generate_text(1, 20).replace(" ", "# "),
        "shouting": generate_text(2).upper(),
        "no_stop_words": " ".join(f"word{i}" for i in range(50)),
        "repeated_lines": "\n".join(["Menu", "Menu", generate_text(3), "Menu", "Menu"]),
        "bullet_list": "\n".join(f"- {generate_text(i, 10)}" for i in range(6)),
        "teasers": "\n".join(f"{generate_text(i, 10)}.." for i in range(6)),
    }
    assert get_broken_rules(spark, texts_by_rule.values()) == [
        [name] for name in texts_by_rule
    ]


def test_stop_word_rule_applies_only_to_configured_languages(spark):
    text = " ".join(f"sana{i}" for i in range(60))
    docs = make_df(
        spark,
        [(i, text, lang, "web") for i, lang in enumerate(["en", "fi", None])],
        DOCUMENTS_SCHEMA,
    )
    assert_same_rows(
        drop_low_quality(docs, lang_col="lang").select("doc_id"), [(1,), (2,)]
    )


def test_rules_are_configurable(spark):
    assert get_broken_rules(
        spark, ["a\nb", "a b"], rules=[Rule("one_line", "n_lines", high=1)]
    ) == [["one_line"], []]
    assert get_broken_rules(spark, [None], rules=[]) == [[]]
    with pytest.raises(ValueError, match="unknown measure"):
        get_broken_rules(spark, [], rules=[Rule("typo", "n_wordz", low=1)])


def test_filter_returns_passing_rows_unchanged(spark):
    docs = with_conflicting_columns(
        make_df(spark, make_edge_case_documents(), DOCUMENTS_SCHEMA), "kept n_words"
    )
    assert_same_rows(drop_low_quality(docs), docs.filter("length(text) > 100"))
    assert (
        drop_low_quality(docs.limit(0)).collect()
        == assess_quality(docs.limit(0)).collect()
        == []
    )


def test_job_matches_labels_without_shuffle(spark):
    result = quality_rules(spark, get_sample_dir("sf0.01"))
    assert_no_python_udfs(result)
    assert "Exchange" not in get_executed_plan(result)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    for doc_id, text in read_sample_rows("documents", ["doc_id", "text"]):
        n_words, *_, n_repeat_words = counts = expected_counts(text)
        assert rows_by_id[doc_id][1:7] == (
            *counts,
            n_words < 10 or 100 * n_repeat_words > 20 * n_words,
        )
    labelled_rows = [
        (rows_by_id[doc_id], is_high_quality)
        for doc_id, is_high_quality in read_sample_rows("labels", ["doc_id", "quality"])
    ]
    assert all(
        row.kept == (is_high_quality and not row.base_failed)
        for row, is_high_quality in labelled_rows
    )
