"""Rule-based quality filtering, with a table of thresholds compiled into a single projection.

The rules follow Rae et al., "Scaling Language Models" (2021), appendix A. All checks are row-level
built-in expressions, so no shuffle or UDF is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlift.llm.arrays import bind_once, sliding_windows
from orderlift.llm.documents import (
    WHITESPACE,
    WORD_PATTERN,
    PassthroughColumns,
    text_or_empty,
)

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that for it was on with as be by at this from are have not or
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un du une que est pour qui dans par sur au avec pas il
    el y los del se las por con una para al no es lo su como
    """.split())


@dataclass(frozen=True)
class Rule:
    """Thresholds on a count or, if ``per`` is set, on its percentage of another count.

    Bounds are inclusive, and a 0/0 ratio passes. Texts with fewer than ``from_words`` words also
    pass, because their ratios are unreliable.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def broken(self, counts: Column) -> Column:
        """Return whether ``counts`` violates the rule. Avoids division to keep bounds exact."""
        value = counts[self.count] * (100 if self.per else 1)
        denominator = counts[self.per] if self.per else F.lit(1)
        too_low = (
            F.lit(False)
            if self.at_least is None
            else value < denominator * self.at_least
        )
        too_high = (
            F.lit(False) if self.at_most is None else value > denominator * self.at_most
        )
        return (counts["n_words"] >= self.from_words) & (too_low | too_high)


BASE_RULES = (
    Rule("too_short", "n_words", at_least=10),
    Rule("repeated_passages", "n_repeat_words", per="n_words", at_most=20),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=250, at_most=1200),
    Rule("symbols", "n_symbols", per="n_words", at_most=10),
    Rule("few_letters", "n_non_letters", per="word_chars", at_most=50),
    Rule("shouting", "n_capitals", per="word_chars", at_most=50),
    Rule("stuttering", "n_stutters", per="n_words", at_most=30),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=4, from_words=50),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=50),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=90, from_words=50),
    Rule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=30, from_words=50),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate the quality rules and add ``counts``, ``failed_rules`` and ``kept`` columns.

    Each row is evaluated independently, including duplicates. Empty or null text has zero counts
    and fails as too short. Languages not covered by ``stop_words`` need their own list.
    """

    def evaluate_rules(counts: Column) -> Column:
        rule_names = F.array(
            *(F.when(rule.broken(counts), rule.name) for rule in rules)
        )
        failed = F.array_compact(rule_names.cast("array<string>"))
        return F.struct(counts.alias("counts"), failed.alias("failed"))

    passthrough = PassthroughColumns(docs)
    report = bind_once(compute_text_counts(text_or_empty(), stop_words), evaluate_rules)
    return passthrough.restore(
        passthrough.rows.withColumn("report", report),
        counts=F.col("report.counts"),
        failed_rules=F.col("report.failed"),
        kept=F.size("report.failed") == 0,
    )


def compute_text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts that rules can reference. Blank lines are not counted."""

    def is_stop_word(word: Column) -> Column:
        return F.lower(word).isin(*stop_words)

    def build_counts(full_text: Column, words: Column, lines: Column) -> Column:
        def count_matches(pattern: str) -> Column:
            return F.regexp_count(full_text, F.lit(pattern))

        def count_matching_lines(pattern: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_non_letters": count_matches(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_stop_words": F.size(F.filter(words, is_stop_word)),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count_matching_lines(r"\A[ \t]*[-*•‣◦] "),
            "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)[ \t\r]*\z"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def tokenize_and_count(full_text: Column) -> Column:
        all_words = F.regexp_extract_all(full_text, F.lit(WORD_PATTERN), 0)
        non_blank_lines = F.filter(
            F.split(full_text, "\n"), lambda x: F.btrim(x, F.lit(WHITESPACE)) != ""
        )
        return bind_once(
            all_words,
            lambda words: bind_once(
                non_blank_lines, lambda lines: build_counts(full_text, words, lines)
            ),
        )

    return bind_once(text, tokenize_and_count)


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once.

    Sorting makes duplicate windows adjacent. Most texts skip the sort, because there can be no
    duplicates when all window hashes are distinct.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            previous = F.get(sorted_windows, i - 1)
            following = F.get(sorted_windows, i + 1)
            return (window["text"] == previous["text"]) | (
                window["text"] == following["text"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    n_distinct_hashes = F.size(
        F.array_distinct(sliding_windows(words, REPEAT_WINDOW, F.xxhash64))
    )
    indexed_windows = F.transform(
        sliding_windows(words, REPEAT_WINDOW, lambda *parts: F.concat_ws(" ", *parts)),
        lambda window, i: F.struct(window.alias("text"), i.alias("start")),
    )
    exact_count = bind_once(
        bind_once(F.sort_array(indexed_windows), find_duplicate_starts),
        count_covered_words,
    )
    return F.when(n_distinct_hashes > F.size(words) - REPEAT_WINDOW, 0).otherwise(
        exact_count
    )
