"""Heuristic quality rules: a table of thresholds compiled into a single projection.

Every metric is a row-level built-in expression, so the job is a single scan with no shuffle or
UDF. The rules follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wardlight.functions.arrays import let
from wardlight.llm.columns import WORD_PATTERN, text_or_empty

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*+\z"
REPEAT_WINDOW = 3

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the be to of and that have with a in is it for on was as are by this from".split(),
    *"der die das und den von zu mit sich des auf für ist im nicht ein eine".split(),
    *"le la les de et un une du que est pour qui dans au sur par".split(),
    *"el en y los las del se por con no una su para es al lo".split(),
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each ratio to its (numerator, denominator) counts. A zero denominator yields 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "alphabetic_word_ratio": ("n_alphabetic_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """A document passes if ``measure``, one of ``COUNTS`` or ``RATIOS``, is within the bounds."""

    name: str
    measure: str
    at_least: float = -math.inf
    at_most: float = math.inf


BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repetitive", "repeat_word_ratio", at_most=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("too_long", "n_words", at_most=100_000),
    Rule("odd_word_length", "mean_word_length", at_least=3, at_most=10),
    Rule("many_symbols", "symbol_ratio", at_most=0.1),
    Rule("few_stop_words", "stop_word_ratio", at_least=0.04),
    Rule("few_alphabetic_words", "alphabetic_word_ratio", at_least=0.8),
    Rule("mostly_capitals", "capital_ratio", at_most=0.5),
    Rule("repeated_lines", "dup_line_ratio", at_most=0.3),
    Rule("mostly_bullets", "bullet_line_ratio", at_most=0.9),
    Rule("many_ellipses", "ellipsis_line_ratio", at_most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each ``doc_id`` with its ``COUNTS``, ``RATIOS``, ``failed_rules`` and ``kept`` flag.

    Words are split on ASCII whitespace and lines on line feeds; lines without words are ignored.
    ``n_dup_lines`` counts lines that duplicate an earlier line, and ``n_repeat_words`` counts words
    covered by a repeated word trigram. All metrics are 0 for null or empty text. Rule bounds are
    inclusive.

    Long text is never truncated. Every row is evaluated, including duplicates and rows with a null
    id. Extra columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", inline(array(_quality_result_column(rules, stop_words)))
    )


def drop_rule_breakers(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass all ``rules``. The default rules reject null and empty text."""
    return docs.filter(_quality_result_column(rules, stop_words)["kept"])


def _quality_result_column(rules: Sequence[Rule], stop_words: Sequence[str]) -> Column:
    unknown = {rule.measure for rule in rules} - {*COUNTS, *RATIOS}
    if unknown:
        raise ValueError(f"Unknown measures: {sorted(unknown)}")
    return let(
        _compute_counts(text_or_empty(), stop_words),
        lambda counts: _evaluate_rules(counts, rules),
    )


def _evaluate_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    metrics = {name: counts[name] for name in COUNTS}
    for name, (numerator, denominator) in RATIOS.items():
        metrics[name] = coalesce(
            try_divide(counts[numerator], counts[denominator]), lit(0.0)
        )
    failures = [
        when(~metrics[rule.measure].between(rule.at_least, rule.at_most), rule.name)
        for rule in rules
    ]
    failed_rules = array_compact(array(*failures).cast("array<string>"))
    fields = {**metrics, "failed_rules": failed_rules, "kept": size(failed_rules) == 0}
    return struct(*[value.alias(name) for name, value in fields.items()])


def _compute_counts(text: Column, stop_words: Sequence[str]) -> Column:
    def count_if(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, predicate))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": count_if(
                words, lambda word: lower(word).isin(*set(stop_words))
            ),
            "n_alphabetic_words": count_if(words, lambda word: word.rlike(r"\p{L}")),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_if(
                lines, lambda line: line.rlike(BULLET_LINE_PATTERN)
            ),
            "n_ellipsis_lines": count_if(
                lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN)
            ),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once, in O(n log n) time.

    Sorting makes equal n-grams adjacent. The first pass sorts longs that pack each n-gram's hash
    (high bits) and start position (low bits). Only the few candidates that share a hash are then
    sorted and compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def encode_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32) + start

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def get_positions(ngram: Column) -> Column:
        return array(*[ngram["start"] + offset for offset in range(REPEAT_WINDOW)])

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    candidates = _entries_with_duplicate_keys(
        transform(starts, encode_ngram), lambda code: shiftright(code, 32)
    )
    repeats = _entries_with_duplicate_keys(
        transform(candidates, decode_ngram), lambda entry: entry["text"]
    )
    num_covered = size(array_distinct(flatten(transform(repeats, get_positions))))
    return when(size(words) > REPEAT_WINDOW, num_covered).otherwise(0)


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key is not unique. ``key`` must be their leading sort key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(get(sorted_entries, i - 1)))
            | (key(entry) == key(get(sorted_entries, i + 1))),
        )

    return let(sort_array(entries), keep_adjacent_duplicates)
