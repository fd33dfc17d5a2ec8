"""Substring deduplication by hashing normalised text units.

Units are grouped by hash across the corpus. The first occurrence of each is kept and the rest are
removed. Units are lines or paragraphs. These alone would miss a passage copied into the middle of a
line, so every fixed-length word window (a passage) is also treated as a unit.

Hashing every passage would shuffle one row per word. Instead, each passage is assigned an anchor by
winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003), and each run of about sixteen consecutive
passages with the same anchor is hashed as one unit. Identical passages have identical anchors, so a
run that is not itself a duplicate can contain one only if a different run shares its anchor. Only
these candidate runs are expanded into individual passages.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlift.llm.documents import (
    PassthroughColumns,
    document_key,
    has_unique_ids,
    aggregate_per_document,
    text_or_empty,
)
from orderlift.llm.execution import (
    make_batched_udf,
    skew_aware_join,
    settle,
    join_document_results,
)
from orderlift.llm.kernels.units import (
    REMOVAL_RESULT_TYPE,
    PASSAGES_TYPE,
    UNITS_TYPE,
    TextSegmenter,
    cut_units,
)
from orderlift.operators.skew import can_broadcast, get_shuffle_partitions

SEPARATORS = {"line": r"\n", "paragraph": r"\n[ \t\r]*\n"}


def remove_repeated_substrings(
    docs: DataFrame,
    unit: str = "line",
    *,
    min_words: int = 20,
    passage_words: int | None = 50,
    rank_by: Sequence[str] = (),
) -> DataFrame:
    """Remove duplicate substrings from ``text`` and add their original offsets as ``removed_spans``.

    A line or paragraph with at least ``min_words`` words is removed if an earlier unit has the same
    words. The same applies to any sequence of ``passage_words`` words, unless that is None. Words
    are compared after NFC normalisation, case folding and stripping leading and trailing ASCII
    punctuation. A span extends from its first word to its last, overlapping spans are merged, and
    all other text is preserved.

    Occurrences are ordered by the ``rank_by`` columns, then document id, then offset. No rows are
    dropped, and text without duplicates is unchanged, including nulls. Rows with the same rank, id
    and text are treated as one document and get the same result.
    """
    if min_words < 1 or (passage_words is not None and passage_words < 1):
        raise ValueError("a unit needs at least one word")
    segmenter = TextSegmenter(SEPARATORS[unit], min_words, passage_words)
    passthrough = PassthroughColumns(docs)
    use_id_as_key = not rank_by and has_unique_ids(passthrough.rows)
    key = document_key(*map(passthrough.column, rank_by), unique_ids=use_id_as_key)
    # The texts are joined twice, and Spark reuses the shuffle if both joins read the same rows and
    # columns. So apply the inner join's null filter to both, and recover the id from the key.
    keyed_docs = passthrough.rows.withColumn("key", key).filter(
        F.col("key").isNotNull()
    )
    doc_id = F.col("key" if use_id_as_key else "key.doc_id")
    text_units = make_batched_udf(segmenter.of_texts, UNITS_TYPE)(text_or_empty())
    units = settle(keyed_docs.select("key", text_units.alias("units")))
    first_occurrences = settle(_find_first_occurrences(units))
    duplicate_spans = settle(_find_duplicate_spans(first_occurrences, units))
    if passage_words is None:
        results = duplicate_spans.select("key", F.struct("spans").alias("found"))
    else:
        candidate_runs = settle(_find_candidate_runs(first_occurrences))
        passages = _extract_candidate_passages(
            candidate_runs, keyed_docs, segmenter, rows_repeat=not use_id_as_key
        )
        results = _merge_document_results(
            duplicate_spans, candidate_runs, _find_first_occurrences(passages)
        )

    # Only send texts that may contain duplicates to the Python UDF.
    candidate_text = F.when(F.col("found").isNotNull(), text_or_empty()).alias("text")
    remove_units_udf = make_batched_udf(
        partial(cut_units, passage_words=passage_words), REMOVAL_RESULT_TYPE
    )
    joined = join_document_results(keyed_docs, results)
    return passthrough.restore(
        joined.withColumns(
            {
                "doc_id": doc_id,
                "cut": remove_units_udf(F.struct(candidate_text, "found")),
            }
        ),
        text=F.coalesce("cut.text", "text"),
        removed_spans=F.coalesce("cut.spans", F.array()),
    )


def _find_first_occurrences(units: DataFrame) -> DataFrame:
    """Return the first unit per hash with its document ``key``. Duplicates combine map-side."""
    exploded = units.select("key", F.inline("units"))
    occurrence = F.struct(*exploded.drop("high", "low").columns)
    return (
        exploded.groupBy("high", "low")
        .agg(F.min(occurrence).alias("first"))
        .select("first.*")
    )


def _find_duplicate_spans(first_occurrences: DataFrame, units: DataFrame) -> DataFrame:
    """Return the ``spans`` of duplicate units for each document that has any.

    Only first occurrences are joined back to their documents, so frequently duplicated units
    cannot skew the join.
    """
    all_spans = units.select("key", F.col("units.span").alias("every")).dropDuplicates(
        ["key"]
    )
    retained_spans = F.coalesce("spans", F.array())
    joined = all_spans.join(
        _collect_spans_by_document(first_occurrences, "spans"), "key", "left"
    )
    docs_with_duplicates = joined.filter(F.size("every") > F.size(retained_spans))
    return docs_with_duplicates.select(
        "key", F.array_except("every", retained_spans).alias("spans")
    )


def _find_candidate_runs(first_occurrences: DataFrame) -> DataFrame:
    """Collect each document's spans of distinct runs with a repeated anchor as ``contested``."""
    runs = first_occurrences.filter(F.col("anchor_uses") > 0)
    anchor_counts = runs.groupBy("anchor").agg(F.sum("anchor_uses").alias("uses"))
    shared_anchors = anchor_counts.filter(F.col("uses") > 1).select("anchor")
    candidate_runs = skew_aware_join(
        runs, shared_anchors, ["anchor"], "left_semi", spread_by="key"
    )
    return _collect_spans_by_document(candidate_runs, "contested")


def _extract_candidate_passages(
    candidate_runs: DataFrame,
    keyed_docs: DataFrame,
    segmenter: TextSegmenter,
    *,
    rows_repeat: bool,
) -> DataFrame:
    """Expand candidate runs into passages, returned as ``units`` with one row per document."""
    if not can_broadcast(candidate_runs):
        # A partition's spans are much smaller than its texts; a hash join avoids sorting the texts.
        candidate_runs = candidate_runs.hint("shuffle_hash")
    candidate_docs = join_document_results(keyed_docs, candidate_runs).filter(
        F.col("contested").isNotNull()
    )
    if rows_repeat:
        candidate_docs = candidate_docs.select(
            "key", "text", "contested"
        ).dropDuplicates(["key"])
    passages_udf = make_batched_udf(segmenter.passages, PASSAGES_TYPE)
    units = passages_udf(F.struct(text_or_empty().alias("text"), "contested"))
    return candidate_docs.select("key", units.alias("units"))


def _merge_document_results(
    duplicate_spans: DataFrame, candidate_runs: DataFrame, retained_passages: DataFrame
) -> DataFrame:
    """Merge each document's results into the ``found`` struct that ``cut_units`` expects."""
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    result = F.struct(
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.flatten(F.collect_list("contested")).alias("contested"),
        F.collect_list("word").alias("staying"),
    )
    return _aggregate_by_document(
        reduce(union_by_name, (duplicate_spans, candidate_runs, retained_passages)),
        result.alias("found"),
    )


def _collect_spans_by_document(units: DataFrame, output_col: str) -> DataFrame:
    return _aggregate_by_document(
        units.select("key", "span"), F.collect_list("span").alias(output_col)
    )


def _aggregate_by_document(df: DataFrame, agg_expr: Column) -> DataFrame:
    """Repartition by ``key`` and aggregate, so a downstream join can reuse the partitioning.

    Each task has few rows per document, so map-side aggregation would only increase shuffle size.
    """
    return aggregate_per_document(
        df.repartition(get_shuffle_partitions(df), "key"), agg_expr
    )
