"""Exact and near-duplicate line removal across a corpus."""

from __future__ import annotations

import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlift.llm import edit_join
from orderlift.llm.arrays import bind_once, array_indices, with_columns_evaluated_once
from orderlift.llm.documents import (
    WHITESPACE,
    PassthroughColumns,
    document_key,
    aggregate_per_document,
    text_or_empty,
)
from orderlift.llm.execution import settle, join_document_results
from orderlift.operators.reshape import union_with_label


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 3, chars_per_edit: int = 8
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add their zero-based indices as ``removed_lines``.

    Text is split on line feeds, and lines are trimmed for comparison. A line is removed if it is
    an exact or near duplicate of an earlier line in the same or an earlier document. Near
    duplicates differ by at most one insertion, deletion or substitution per ``chars_per_edit``
    characters of the shorter line, capped at ``max_edits``. A looser threshold would match short
    lines by chance. The earlier line counts even if it is itself removed, so no two remaining
    lines are near duplicates.

    Blank lines are preserved, as is every row, even if all its lines are removed. Text without
    duplicates, including null, is unchanged. Rows with the same id and text are treated as one
    document and get the same result.
    """
    passthrough = PassthroughColumns(docs)
    keyed_df = passthrough.rows.withColumn("key", document_key())
    first_occurrences_df = settle(
        _find_first_occurrences(keyed_df, max_edits, chars_per_edit)
    )
    candidates_df = settle(
        _with_line_text(
            settle(edit_join.find_candidate_buckets(first_occurrences_df)), keyed_df
        )
    )
    retained_df = _collect_retained_lines(
        first_occurrences_df,
        edit_join.find_near_duplicate_lines(candidates_df, max_edits, chars_per_edit),
    )

    lines = F.col("lines")
    split_df = with_columns_evaluated_once(
        join_document_results(keyed_df, settle(retained_df)), lines=_split_lines()
    )
    unretained_indices = F.array_except(
        array_indices(lines), F.coalesce("staying", F.array())
    )
    flagged_df = with_columns_evaluated_once(
        split_df,
        removed=F.filter(
            unretained_indices, lambda i: _trim_whitespace(lines[i]) != ""
        ),
    )
    remaining_lines = F.transform(
        F.array_except(array_indices(lines), "removed"), lambda i: lines[i]
    )
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(
        F.concat_ws("\n", remaining_lines)
    )
    return passthrough.restore(flagged_df, text=text, removed_lines=F.col("removed"))


def _find_first_occurrences(
    docs: DataFrame, max_edits: int, chars_per_edit: int
) -> DataFrame:
    """Return each distinct line's first location (``place``), ``postings`` and ``entry`` id.

    Only digests and keys are shuffled, and map-side aggregation merges duplicate lines first.
    """
    line = F.col("line")
    # Evaluate the key once per document; a plain column would rehash the full text for every line.
    keyed_df = with_columns_evaluated_once(
        docs.select("doc_id", "text"), key=document_key()
    )
    lines_df = keyed_df.select(
        "key", F.posexplode(_split_lines()).alias("number", "line")
    )
    non_blank_df = lines_df.withColumn("line", _trim_whitespace(line)).filter(
        line != ""
    )
    edit_threshold = partial(
        edit_join.allowed_edits, max_edits=max_edits, chars_per_edit=chars_per_edit
    )
    hashed_df = edit_join.with_postings(
        non_blank_df, "line", max_edits, edit_threshold
    ).select(
        F.xxhash64(line).alias("digest_high"),
        F.xxhash64(F.lit(1), line).alias("digest_low"),
        F.struct("key", "number").alias("place"),
        "postings",
    )
    first_occurrences_df = hashed_df.groupBy("digest_high", "digest_low").agg(
        F.min("place").alias("place"), F.any_value("postings").alias("postings")
    )
    return first_occurrences_df.select(
        "place", "postings", F.monotonically_increasing_id().alias("entry")
    )


def _with_line_text(candidates_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up the ``line`` text for each candidate, reading each document once."""
    lookups_df = candidates_df.groupBy(F.col("place.key").alias("key")).agg(
        F.collect_list(F.struct("place.number", "bucket", "indexed")).alias("wanted")
    )
    texts_df = (
        docs.select("key", "text").dropDuplicates(["key"]).join(lookups_df, "key")
    )

    def attach_lines(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda x: x.withField("line", _trim_whitespace(lines[x["number"]])),
        )

    lines_df = texts_df.select("key", F.inline(bind_once(_split_lines(), attach_lines)))
    return lines_df.select(
        F.struct("key", "number").alias("place"), "bucket", "indexed", "line"
    )


def _collect_retained_lines(
    first_occurrences_df: DataFrame, near_duplicates_df: DataFrame
) -> DataFrame:
    """Collect first-occurrence line indices per document ``key``, excluding near duplicates."""
    locations_df = union_with_label(
        "role",
        {"first": first_occurrences_df.select("place"), "copy": near_duplicates_df},
    )
    first_index, duplicate_index = (
        F.when(F.col("role") == role, F.col("number")) for role in ("first", "copy")
    )
    retained_indices = F.array_except(
        F.collect_list(first_index), F.collect_set(duplicate_index)
    ).alias("staying")
    return aggregate_per_document(
        locations_df.select("role", "place.*"), retained_indices
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _trim_whitespace(line: Column) -> Column:
    # Trimming scans the whole line and is rarely needed, so check both ends first.
    needs_trim = reduce(
        operator.or_, (line.startswith(x) | line.endswith(x) for x in WHITESPACE)
    )
    return F.when(needs_trim, F.btrim(line, F.lit(WHITESPACE))).otherwise(line)
