"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage and the data directory. All stages but
the last return the columns in ``DOCUMENT_COLUMNS`` and drop any other column, regardless of its
name. Nulls in ``doc_id``, ``lang`` and ``source`` are preserved, and stages that rewrite text
recompute ``n_chars``. Empty input produces empty output.

``run`` returns the packing plan. Run as a script, this module writes the sequences; see ``prepare``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlift.jobs.folder import JobFolder, compute_run_id
from orderlift.llm import queries
from orderlift.llm.documents import WORD_PATTERN
from orderlift.llm.execution import settle
from orderlift.llm.line_dedup import remove_repeated_lines
from orderlift.llm.packing import assemble_sequences, pack_chunks, tokenize_into_chunks
from orderlift.llm.pii import sanitize
from orderlift.llm.quality_rules import apply_rules
from orderlift.llm.simhash import drop_near_duplicates
from orderlift.operators.reshape import union_with_label
from orderlift.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass all quality rules. Drops empty and null texts; does not deduplicate."""
    return _select_document_columns(apply_rules(docs).filter("kept"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents that are left without words as a result.

    Texts that were already empty or null pass through, and duplicate rows get the same result.
    """
    cleaned = remove_repeated_lines(_select_document_columns(docs))
    has_content = (F.size("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    return _recompute_n_chars(cleaned.filter(has_content))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group. Texts without words form a single group."""
    return drop_near_duplicates(_select_document_columns(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the terms that reveal them. Keeps all rows; null texts stay null."""
    return _recompute_n_chars(sanitize(_select_document_columns(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's chunks to sequences. An empty or null text yields only the EOS token."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def prepare(
    spark: SparkSession, data_dir: str, out_dir: str, tokenizer_path: str
) -> DataFrame:
    """Write each cleaning stage under its name, and the packed token IDs as ``sequences``.

    Returns the saved report of document and character counts after each stage. A rerun with the same
    files and tokenizer reuses completed stages; changing either recomputes all of them. The stage
    outputs written before ``pii`` still contain personal data.
    """
    files = queries.list_table_files(spark, data_dir)
    store = JobFolder(
        spark, out_dir, compute_run_id(files, Path(tokenizer_path).read_bytes())
    )
    sizes = {"input": _summarize_size(queries.read_table(spark, data_dir), step=0)}
    docs = queries.read_documents(spark, data_dir)
    for step, (name, stage) in enumerate(STAGES[:-1], start=1):
        docs = store.table(name, partial(stage, spark, docs, data_dir))
        sizes[name] = _summarize_size(docs, step)
    store.table(
        "sequences",
        lambda: assemble_sequences(
            pack_chunks(tokenize_into_chunks(docs, tokenizer_path))
        ),
    )
    return store.report("stages", lambda: union_with_label("stage", sizes))


def main(argv: Sequence[str] | None = None) -> None:
    """Clean the documents in a data directory and pack them into training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="the folder of documents.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="the folder for the stages and sequences"
    )
    parser.add_argument(
        "--tokenizer", help="a tokenizers file (default: from TOKENIZER_DIR)"
    )
    args = parser.parse_args(argv)
    tokenizer_path = args.tokenizer or queries.resolve_tokenizer_path(
        queries.PACKING_TOKENIZER
    )
    report = prepare(
        build_session("corpus pipeline"), args.data_dir, args.out, tokenizer_path
    )
    report.orderBy("step").show()


def _summarize_size(docs: DataFrame, step: int) -> DataFrame:
    n_chars = F.zeroifnull(F.sum(F.length("text"))).alias("n_chars")
    return docs.agg(
        F.lit(step).alias("step"), F.count("*").alias("n_documents"), n_chars
    )


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(name for name in DOCUMENT_COLUMNS if name in docs.columns))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return _select_document_columns(
        docs.withColumn("n_chars", F.length("text").cast("long"))
    )


if __name__ == "__main__":
    main()
