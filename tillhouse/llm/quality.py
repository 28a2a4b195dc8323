"""Threshold-based text quality rules, compiled into a single projection with no shuffle or Python UDFs."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    left,
    length,
    lit,
    lower,
    ltrim,
    regexp_count,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.columns import WORD_PATTERN, eval_once, null_to_empty, split_words

REPEAT_WINDOW = 5

# The most frequent function words of each language.
STOP_WORDS = {
    "de": "als auch auf das dem den der des die ein eine es für im in ist mit nicht sich sie und von zu".split(),
    "en": "a and are as at be by for from have in is it not of on that the this to was with you".split(),
    "es": "al como con de del el en es la las lo los no para por que se su un una y".split(),
    "fr": "au avec dans de des du en est et il la le les par pas pour que qui sur un une".split(),
}

# Ratio metrics available to rules, as (numerator, denominator). Rules may also reference these counts directly.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "cut_off_line_share": ("n_cut_off_lines", "n_lines"),
}


class Rule(NamedTuple):
    """Threshold rule: a text of at least ``from_words`` words fails if ``measure`` is below ``low`` or above ``high``."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


BASE_RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repetitive", "repeat_word_share", high=0.2),
)
PROSE_RULES = (
    *BASE_RULES,
    Rule("odd_word_length", "mean_word_length", low=2.5, high=15),
    Rule("symbols", "symbols_per_word", high=0.2),
    Rule("shouting", "capital_share", high=0.5),
    Rule("no_stop_words", "stop_word_share", low=0.02, from_words=50),
    Rule("repeated_lines", "dup_line_share", high=0.5),
    Rule("bullet_list", "bullet_line_share", high=0.9, from_words=50),
    Rule("teasers", "cut_off_line_share", high=0.5, from_words=50),
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of ``REPEAT_WINDOW`` words that occur more than once in the text."""
    n_ngrams = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(0), n_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (get(sorted_ngrams, i - 1)["text"] == ngram["text"]) | (
                get(sorted_ngrams, i + 1)["text"] == ngram["text"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        new_word_counts = transform(
            dup_starts,
            lambda start, i: least(start - get(dup_starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

    # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        ),
    )
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            eval_once(
                eval_once(sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )


def _compute_text_stats(
    text: Column, has_stop_words: Column, stop_words: Sequence[str]
) -> Column:
    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": when(
                has_stop_words,
                size(F.filter(words, lambda w: lower(w).isin(stop_words))),
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: left(ltrim(line), lit(1)).isin(*"-*•"))
            ),
            "n_cut_off_lines": size(
                F.filter(
                    lines, lambda line: right(line, lit(8)).rlike(r"(\.{3}|…)\s*$")
                )
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return eval_once(
        split_words(text),
        lambda words: eval_once(
            non_blank_lines, lambda lines: build_stats(words, lines)
        ),
    )


def _violates_rule(rule: Rule, counts: Column) -> Column:
    if rule.measure in RATIOS:
        value = try_divide(*(counts[name] for name in RATIOS[rule.measure]))
    elif any(rule.measure in pair for pair in RATIOS.values()):
        value = counts[rule.measure]
    else:
        raise ValueError(f"Rule {rule.name} names the unknown measure {rule.measure}.")
    return (counts["n_words"] >= rule.from_words) & (
        (value < lit(rule.low)) | (value > lit(rule.high))
    )


def build_quality_assessment(
    rules: Sequence[Rule] = PROSE_RULES,
    text_col: str = "text",
    lang_col: str | None = None,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> Column:
    """Build a struct column with the text's counts, the names of its ``broken_rules`` and a ``kept`` flag.

    Null text is treated as empty. A null metric never violates a rule; this covers ratios with a zero denominator
    and the stop word count of rows whose ``lang_col`` is null or has no stop word list. Stop words from all
    configured languages are counted, so mixed-language or mislabelled texts are not dropped.
    """
    has_stop_words = col(lang_col).isin(list(stop_words)) if lang_col else lit(True)
    count_names = dict.fromkeys(
        name for pair in RATIOS.values() for name in reversed(pair)
    )

    def apply_rules(counts: Column) -> Column:
        rule_results = array(
            *(when(_violates_rule(rule, counts), rule.name) for rule in rules)
        ).cast("array<string>")
        violations = F.filter(rule_results, lambda name: name.isNotNull())
        fields = (counts[name].alias(name) for name in count_names)
        return struct(
            *fields,
            violations.alias("broken_rules"),
            (size(violations) == 0).alias("kept"),
        )

    return eval_once(
        _compute_text_stats(
            null_to_empty(text_col),
            has_stop_words,
            sorted(set().union(*stop_words.values())),
        ),
        apply_rules,
    )


def assess_quality(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Return each row's id and the fields of :func:`build_quality_assessment`, to which ``options`` are passed.

    Rows are evaluated independently on their full text, so duplicate rows and null ids each produce one row, and
    empty input returns no rows. All other columns are dropped, regardless of name.
    """
    return docs.select(
        id_col, build_quality_assessment(**options).alias("_quality")
    ).select(id_col, "_quality.*")


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass every rule, with all columns unchanged."""
    return docs.filter(build_quality_assessment(**options)["kept"])
