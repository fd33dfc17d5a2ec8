"""Test line deduplication against a brute-force, all-pairs edit distance reference."""

from __future__ import annotations

import random

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlift.llm import edit_join, line_dedup, queries
from orderlift.llm.documents import document_key
from orderlift.llm.execution import settle
from orderlift.llm.kernels.edit_distance import is_within_edit_distance
from orderlift.llm.line_dedup import remove_repeated_lines
from tests.compare import assert_same_rows
from tests.llm import samples
from tests.support import get_physical_plan, table


def is_close(left: str, right: str, max_edits: int) -> bool:
    """Check edit distance <= ``max_edits`` by recursively trying each edit at the first mismatch."""
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    mismatch = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    suffixes = (
        (left[mismatch + a :], right[mismatch + b :])
        for a, b in ((1, 1), (1, 0), (0, 1))
    )
    return mismatch is None or any(is_close(*pair, max_edits - 1) for pair in suffixes)


def reference_line_dedup(
    rows: list[tuple], max_edits: int = 3, chars_per_edit: int = 8
) -> list[tuple]:
    seen, results = {}, {}
    for row in samples.sort_distinct_rows(rows):
        kept_lines, removed_indices = [], []
        for i, line in enumerate((row[1] or "").split("\n")):
            stripped = line.strip(" \t\x0b\x0c\r")
            budget = min(len(stripped) // chars_per_edit, max_edits)
            matches = (
                is_close(other, stripped, min(budget, other_budget))
                for other, other_budget in seen.items()
            )
            if stripped and (stripped in seen or any(matches)):
                removed_indices.append(i)
            else:
                kept_lines.append(line)
            seen[stripped] = budget
        results[row] = (
            row[0],
            "\n".join(kept_lines) if removed_indices else row[1],
            removed_indices,
        )
    return [results[row] for row in rows]


def apply_random_edits(rng: random.Random, line: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        inserted, n_deleted = rng.choice([("😀", 0), ("", 1), ("z", 1)])
        line = line[:pos] + inserted + line[pos + n_deleted :]
    return line


def lines_to_rows(lines: list[str]) -> list[tuple]:
    return [(4000 + i, "\n".join(lines[i : i + 5])) for i in range(0, len(lines), 5)]


@settings(max_examples=500, deadline=None)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12), st.integers(0, 6))
def test_bit_parallel_edit_distance_matches_levenshtein(left, right, max_edits):
    distance = duckdb.execute("SELECT levenshtein(?, ?)", [left, right]).fetchone()[0]
    assert (
        is_within_edit_distance(left, right, max_edits)
        == is_close(left, right, max_edits)
        == (distance <= max_edits)
    )


def test_matches_reference_on_standard_and_edge_case_rows(spark, mixed_rows, tmp_path):
    cleaned = queries.line_dedup(
        spark, samples.write_corpus(tmp_path, documents=mixed_rows)
    )
    assert_same_rows(
        cleaned, [(*row, len(row[2])) for row in reference_line_dedup(mixed_rows)]
    )


def test_edit_budget_scales_with_line_length(spark):
    pairs = [
        ("Copyright 2024 Example Ltd.", "Copyright 2025 Example Ltd."),
        ("Sign up for our weekly letters.", "Sign up for our weekly letters..."),
        ("Page 1 of 9", "Page 2 of 9"),
        ("Read more", "Lead mare"),
        ("Yes", "Yet"),
    ]
    docs = samples.create_documents_df(spark, enumerate(map("\n".join, zip(*pairs))))
    removed = remove_repeated_lines(docs).select("doc_id", "removed_lines")
    assert_same_rows(removed, [(0, []), (1, [0, 1, 2])])


@pytest.mark.parametrize(
    ("edits", "chars_per_edit"), [(0, 1), (1, 1), (3, 1), (4, 1), (3, 8)]
)
def test_finds_all_near_duplicates_at_any_line_length(spark, edits, chars_per_edit):
    rng = random.Random(edits)
    lines = [
        "".join(rng.choices("abcdefgé", k=length))
        for length in range(1, 90)
        for _ in range(5)
    ]
    lines += [
        apply_random_edits(rng, line, rng.choice([edits, edits, edits + 1]))
        for line in lines
    ]
    rows = lines_to_rows(rng.sample(lines, len(lines)))
    docs = samples.with_conflicting_columns(
        samples.create_documents_df(spark, rows), "removed_lines"
    )
    cleaned = remove_repeated_lines(docs, edits, chars_per_edit).collect()
    samples.assert_columns_preserved(cleaned)
    actual = [(row.doc_id, row.text, row.removed_lines) for row in cleaned]
    assert_same_rows(actual, reference_line_dedup(rows, edits, chars_per_edit))


@pytest.mark.usefixtures("as_if_large")
def test_skewed_buckets_preserve_all_matches(spark, monkeypatch):
    monkeypatch.setattr(edit_join, "SLICE_LINES", 20)
    rng = random.Random(3)
    template = "Your request was filed under the number {:x}, thank you."
    lines = [
        template.format(rng.getrandbits(rng.choice([8, 24, 60]))) for _ in range(200)
    ]
    lines += [
        apply_random_edits(rng, samples.prose(7, 12), rng.randrange(5))
        for _ in range(200)
    ]
    rows = lines_to_rows(rng.sample(lines + lines[:1] * 200, 600))
    assert_same_rows(
        remove_repeated_lines(samples.create_documents_df(spark, rows)),
        reference_line_dedup(rows),
    )


def test_templated_lines_avoid_pairwise_comparison(spark):
    rng = random.Random(4)
    lines = [
        f"A session was opened with the key {rng.getrandbits(128):032x}."
        for _ in range(500)
    ]
    skewed_df = table(spark, enumerate(lines), "place long, line string")
    assert edit_join._split_skewed_buckets(
        skewed_df.withColumn("bucket", F.lit(1)), 3
    ).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_candidate_line_lookup_shuffles_text_once(spark, small_dir):
    keyed_docs = queries.read_table(spark, small_dir).withColumn("key", document_key())
    candidates = keyed_docs.selectExpr(
        "struct(key, 0 AS number) AS place", "1 bucket", "true indexed"
    )
    joined = line_dedup._with_line_text(settle(candidates), keyed_docs)
    assert get_physical_plan(joined).count("Exchange") == 2
    assert len(joined.collect()) == keyed_docs.count()
