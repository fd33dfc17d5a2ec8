"""Test quality rules against Python and SQL references. The low-quality texts are synthetic."""

from __future__ import annotations

import re
from collections import Counter

import duckdb

from orderlift.llm import queries
from orderlift.llm.quality_rules import Rule, apply_rules
from orderlift.llm.statements import QUALITY_VERDICTS_SQL
from tests.compare import assert_same_rows
from tests.llm import samples
from tests.llm.samples import create_documents_df, prose, split_words, write_corpus
from tests.support import get_physical_plan

REPETITIVE_ROWS = list(
    enumerate(["a b c d e x a b c d e f", "a " * 6, "a " * 5, "ab c " * 4], 2000)
)


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {i + j for i, x in enumerate(ngrams) if ngram_counts[x] > 1 for j in range(5)}
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 10 or 100 * n_repeated_words > 20 * len(words),
    )


def test_metrics_and_verdicts_match_references(spark, mixed_rows, tmp_path):
    rows = mixed_rows + REPETITIVE_ROWS
    corpus_dir = write_corpus(tmp_path, documents=rows)
    actual = queries.quality_rules(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:7] for row in actual],
        [(i, *reference_quality_metrics(text)) for i, text in rows],
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        assert_same_rows(actual, connection.sql(QUALITY_VERDICTS_SQL).fetchall())


def test_each_low_quality_sample_fails_only_its_rule(spark):
    words = prose(1).split()
    failing_text_by_rule = {
        "too_short": "Only a few words.",
        "repeated_passages": f"{prose(1)} {prose(1)}",
        "word_length": " ".join(word * 4 for word in words[:20]),
        "symbols": " # ".join(words),
        "few_letters": " ".join(str(7919 * number) for number in range(1, 20)),
        "shouting": prose(1).upper(),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "few_stop_words": " ".join(
            word for word in prose(1, 90).split() if len(word) > 3
        ),
        "repeated_lines": "\n".join([prose(1), *["Again"] * 5]),
        "bullet_lines": "\n".join(f"- {prose(seed, 10)}" for seed in range(8)),
        "cut_off_lines": "\n".join(f"{prose(seed, 10)}.." for seed in range(8)),
    }
    docs_df = create_documents_df(
        spark, enumerate([prose(1), *failing_text_by_rule.values()])
    )
    results = apply_rules(
        samples.with_conflicting_columns(docs_df, "Kept", "counts")
    ).collect()
    samples.assert_columns_preserved(results)
    assert_same_rows(
        [(row.doc_id, row.kept, row.failed_rules) for row in results],
        [
            (0, True, []),
            *(
                (doc_id, False, [name])
                for doc_id, name in enumerate(failing_text_by_rule, 1)
            ),
        ],
    )


def test_rule_bounds_are_inclusive(spark):
    docs_df = create_documents_df(
        spark, enumerate(["# a b c", "# # a b", "# # # a", "a b c d", None])
    )
    rule = Rule("symbols", "n_symbols", per="n_words", at_least=25, at_most=50)
    assert_same_rows(
        apply_rules(docs_df, [rule]).filter("kept").select("doc_id"), [(0,), (1,), (4,)]
    )


def test_rules_agree_with_quality_labels(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "labels")
    results = queries.quality_rules(spark, data_dir).join(labels_df, "doc_id").collect()
    base_passed = [row for row in results if not row.base_failed]
    assert {row.quality for row in base_passed} == {0, 1}
    assert sum(row.kept != bool(row.quality) for row in base_passed) <= 0.01 * len(
        base_passed
    )


def test_plan_is_projection_over_pruned_scan(spark, small_dir):
    plan = get_physical_plan(queries.quality_rules(spark, small_dir))
    assert not re.search("Exchange|Generate|Python|Arrow", plan)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
