"""Queries that run the corpus operators with default settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``. When an
operator's output is large, the query returns a hash of it that can be compared across runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlift import filesystem
from orderlift.llm import licenses, packing, pii
from orderlift.llm.bpe import BytePairEncoding
from orderlift.llm.identifiers import DETECTORS
from orderlift.llm.line_dedup import remove_repeated_lines
from orderlift.llm.neighbours import build_index
from orderlift.llm.quality_model import score_quality, train_quality_model
from orderlift.llm.quality_rules import BASE_RULES, apply_rules
from orderlift.llm.simhash import find_near_duplicate_groups
from orderlift.llm.substring_dedup import remove_repeated_substrings
from orderlift.operators.skew import repartition_if_skewed

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
QUERY_ID_STEP = 100
QUALITY_FOLDS = 5
MIN_QUALITY_SCORE = 0.3
# A single task processes this many documents in a few seconds.
DOCUMENTS_PER_TASK = 2_000


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(filesystem.join(data_dir, f"{name}.parquet"))


def list_table_files(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """List the path, modification time and size of a table's files without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(filesystem.join(data_dir, f"{name}.parquet")).drop("content")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if they span too few partitions to use all cores."""
    return repartition_if_skewed(
        read_table(spark, data_dir), "doc_id", DOCUMENTS_PER_TASK
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document chunk to a sequence, replacing its token ids with a checksum."""
    chunks = packing.tokenize_into_chunks(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per chunk."""
    return build_packing_plan(read_documents(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII identifier counts by kind and all spans that sanitising replaces.

    Spans are formatted as ``kind:start:end``. ``base_sha256`` is a hash of the identifier spans.
    """

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: list[str]) -> Column:
        ordered_spans = F.concat(*map(filter_spans, kinds))
        labels = F.transform(
            ordered_spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.concat_ws(",", labels)

    identifier_kinds = [detector.kind for detector in DETECTORS]
    return pii.sanitize(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifier_kinds
        ),
        F.sha2(format_spans(identifier_kinds), 256).alias("base_sha256"),
        format_spans([*identifier_kinds, pii.TERM_KIND]).alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected and confirmed licence families and matching paragraphs."""
    docs = read_documents(spark, data_dir)
    scanned = licenses.scan_licenses(docs, licenses.train_license_model(docs))
    return scanned.select("doc_id", "licenses", "findings")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, ``kept`` flag and failed rules.

    ``base_failed`` flags documents that are too short or too repetitive, regardless of other rules.
    """
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_rules = F.lit([rule.name for rule in BASE_RULES])
    return apply_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        *(f"counts.{name}" for name in count_fields),
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality. The 20% marked ``held_out`` are excluded from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % QUALITY_FOLDS == 0
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    train_labels = labels.select("doc_id", F.col("quality").alias("label"))
    return score_quality(
        docs, train_quality_model(docs, train_labels, metadata=["n_chars"])
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    encoding = BytePairEncoding.from_file(resolve_tokenizer_path(BYTE_RANKS))
    return encoding.round_trip(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    cleaned = remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed_lines", F.size("removed_lines").cast("long"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate long lines and passages from each document and report the removed spans."""
    cleaned = remove_repeated_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    zero = F.lit(0).cast("long")
    n_removed_chars = F.aggregate(
        "removed_spans", zero, lambda acc, x: acc + x["end"] - x["start"]
    )
    return cleaned.withColumn("n_removed_chars", n_removed_chars)
