"""Test substring deduplication against a reference that compares full word sequences, not hashes."""

from __future__ import annotations

import re
import string
import unicodedata

import pytest
from pyspark.sql import DataFrame

from orderlift.llm import queries
from orderlift.llm.substring_dedup import remove_repeated_substrings
from tests.compare import assert_same_rows
from tests.llm import samples
from tests.llm.samples import prose
from tests.support import get_physical_plan, settings, table


def reference_substring_dedup(rows: list[tuple]) -> list[tuple]:
    seen, results = set(), {}
    for row in samples.sort_distinct_rows(rows):
        text = row[1] or ""
        words = list(re.finditer(r"[^\x20\x09-\x0D]+", text))
        casefolded = (
            unicodedata.normalize("NFC", word[0]).casefold() for word in words
        )
        normalized = [word.strip(string.punctuation) for word in casefolded]
        word_ranges = {(i, i + 50) for i in range(len(words) - 49)}
        start_idx = 0
        for n_words in (len(samples.split_words(line)) for line in text.split("\n")):
            if n_words >= 20:
                word_ranges.add((start_idx, start_idx + n_words))
            start_idx += n_words
        removal_mask = bytearray(len(text))
        for start_idx, end_idx in sorted(word_ranges):
            start = words[start_idx].start()
            end = words[end_idx - 1].end()
            if tuple(normalized[start_idx:end_idx]) in seen:
                removal_mask[start:end] = b"x" * (end - start)
            seen.add(tuple(normalized[start_idx:end_idx]))
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        deduped_text = "".join(
            char for char, is_removed in zip(text, removal_mask) if not is_removed
        )
        results[row] = (
            row[0],
            deduped_text if spans else row[1],
            spans,
            len(text) - len(deduped_text),
        )
    return [results[row] for row in rows]


def collect_as_tuples(df: DataFrame) -> list[tuple]:
    return [(i, text, list(map(tuple, spans)), n) for i, text, spans, n in df.collect()]


@pytest.mark.usefixtures("as_if_large")
def test_matches_reference_on_standard_and_edge_case_rows(spark, mixed_rows, tmp_path):
    rows = [
        *mixed_rows,
        (2000, "again " * 120),
        (2001, f"{prose(20)} 😀 {prose(21)} {prose(20)}"),
    ]
    deduped_df = queries.substring_dedup(
        spark, samples.write_corpus(tmp_path, documents=rows)
    )
    assert_same_rows(collect_as_tuples(deduped_df), reference_substring_dedup(rows))


@pytest.mark.usefixtures("as_if_large")
def test_skips_text_hash_when_doc_ids_are_unique(spark, mixed_rows, tmp_path):
    texts = [*(text for _, text in mixed_rows), "again " * 120]
    rows = [(100 - i, text) for i, text in enumerate(texts)]
    deduped_df = queries.substring_dedup(
        spark, samples.write_corpus(tmp_path, documents=rows)
    )
    assert "text_hash" not in get_physical_plan(deduped_df)
    assert_same_rows(collect_as_tuples(deduped_df), reference_substring_dedup(rows))


@pytest.mark.parametrize("ids", [(3, 1, 2, 4), (3, 1, 2, 2), (3, 1, 2, None)], ids=str)
def test_text_column_is_shuffled_once(spark, tmp_path, ids):
    texts = [f"{prose(seed, 30)} {prose(40, 70)}" for seed in (41, 42, 43, 43)]
    rows = [*zip(ids, texts), (5, None), (6, "")]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = queries.substring_dedup(
            spark, samples.write_corpus(tmp_path, documents=rows)
        )
        assert_same_rows(collect_as_tuples(deduped_df), reference_substring_dedup(rows))
    assert re.search(r"ReusedExchange \[text#", get_physical_plan(deduped_df))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert not queries.substring_dedup(spark, samples.write_corpus(tmp_path)).collect()


def test_removes_exact_span_of_duplicate_passage_within_line(spark):
    passage = prose(30, 50)
    short_passage = prose(31, 49)
    rows = [
        (n, f"😀 {prose(n, 9)} {passage} {prose(n + 9, 9)} {short_passage}")
        for n in range(5)
    ]
    docs_df = samples.with_conflicting_columns(
        samples.create_documents_df(spark, rows), "removed_spans"
    )
    first, *others = remove_repeated_substrings(docs_df).orderBy("doc_id").collect()
    samples.assert_columns_preserved(others)
    assert (first.text, first.removed_spans) == (rows[0][1], [])
    for row, (_, original) in zip(others, rows[1:], strict=True):
        assert [original[start:end] for start, end in row.removed_spans] == [passage]
        assert row.text == original.replace(passage, "")


def test_normalizes_paragraphs_and_keeps_top_ranked_copy(spark):
    rows = [
        (1, "Café au lait,\nplease!\n\nFirst one here", None),
        (2, "CAFE\u0301  au lait please\n \nSecond one here", 2),
        (3, "café au\tlait, please.", 1),
    ]
    docs_df = table(spark, rows, "doc_id long, text string, priority int")
    options = {"min_words": 3, "passage_words": None, "rank_by": ["priority"]}
    assert_same_rows(
        remove_repeated_substrings(docs_df, "paragraph", **options).select(
            "doc_id", "text"
        ),
        [(1, "\n\nFirst one here"), (2, "\n \nSecond one here"), (3, rows[2][1])],
    )
