"""Queries that read the source files and the raw feed, and load orders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlift.jobs import extract, ingest, load_check, upsert
from orderlift.operators import limits
from orderlift.plans import audience
from orderlift.queries.common import LOAD_DATE, new_job_folder, read_normalized_orders
from orderlift.schemas import RETAINED_ORDER_JSON_SCHEMA, PII_OR_UNUSED_FIELDS
from orderlift.sources import delivery, json_lines
from orderlift.sources.sinks import write_gzipped_lines
from orderlift.sources.tables import (
    Inputs,
    read_feed,
    read_files,
    read_inputs,
    read_table,
)
from orderlift.workspace import new_temp_path

# Maximum records scanned by a trial load, and the default sample size and seed.
SCAN_CAP = 5_000_000
SAMPLE_SIZE = 50_000
SAMPLE_SEED = 42


def source_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every source file with its format, validity and record count."""
    blocks = delivery.unpack_files(read_files(spark, data_dir))
    return delivery.build_manifest(delivery.parse_records(blocks))


def scan_consumer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from the valid consumer files, regardless of compression or archiving."""
    inputs = _open_dataset(spark, data_dir, "consumers", keep="customer_name")
    return inputs.consumers.drop("member_name")


def scan_assignment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from the valid assignment files, including their source archive member."""
    return _open_dataset(spark, data_dir, "assignments").assignments


def scan_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from the order files in which every line is one JSON object."""
    return _open_dataset(spark, data_dir, "orders").orders.drop("member_name")


def ingest_source_files(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Ingest the source files and return the saved join of audience and orders."""
    files = read_files(spark, data_dir)
    joined = ingest.ingest_delivery(files, new_job_folder(spark, "ingest"), load_date)
    order_fields = [
        name for name in RETAINED_ORDER_JSON_SCHEMA.names if name != "customer_id"
    ]
    return joined.select(*audience.AUDIENCE_COLUMNS, *order_fields, "ingestion_date")


def ingest_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the source records that fail a key check, with their file, row number and reason."""
    violations = ingest.audit_keys(
        read_files(spark, data_dir), new_job_folder(spark, "audit")
    )
    detail_cols = (
        "file_path",
        "row_no",
        "customer_id",
        "problem",
        "null_columns",
        "n_copies",
    )
    return violations.select(F.col("check_name").alias("dataset"), *detail_cols)


def build_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the audience: the full outer join of assignments and consumers."""
    inputs = read_inputs(spark, data_dir)
    store = new_job_folder(spark, "audience")
    return ingest.save_audience(inputs.consumers, inputs.assignments, store)


def audience_orders(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Ingest the decoded tables and return known customers' orders with arm and status."""
    joined = ingest.ingest(
        read_inputs(spark, data_dir), new_job_folder(spark, "ingest"), load_date
    )
    return audience.normalize_orders(joined).select(
        *audience.ORDER_COLUMNS, "arm", "active", "created_at", "ingestion_date"
    )


def parse_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid feed lines into typed orders."""
    return json_lines.parse_orders(read_feed(spark, data_dir))


def order_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed lines the parser skips, with the reason, so none are silently dropped."""
    feed = read_feed(spark, data_dir)
    return new_job_folder(spark, "feed").table(
        "quarantine", lambda: json_lines.find_bad_lines(feed)
    )


def order_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in the feed to detect schema drift."""
    return json_lines.profile_json_fields(read_feed(spark, data_dir))


def orders_etl(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Save an extract of the feed's first 50,000 orders from active customers."""
    feed = read_feed(spark, data_dir)
    active_consumers = read_table(spark, data_dir, "consumers").filter("active")
    saved = extract.extract_orders(
        feed, active_consumers, new_job_folder(spark, "extract"), load_date
    )
    return saved.select(
        "line_no", *RETAINED_ORDER_JSON_SCHEMA.names, extract.INGESTION_DATE_COLUMN
    )


def ingest_all_fields(
    spark: SparkSession,
    data_dir: str,
    drop: Sequence[str] = PII_OR_UNUSED_FIELDS,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Save known customers' feed orders without the ``drop`` fields; return one row per field."""
    feed = read_feed(spark, data_dir)
    consumers = read_table(spark, data_dir, "consumers")
    saved = extract.load_raw_orders(
        feed, consumers, new_job_folder(spark, "raw"), load_date, drop
    )
    json_type = F.col("value.json_type")
    text = F.col("value.text")
    return saved.select("*", F.explode("fields").alias("field_name", "value")).select(
        "line_no",
        "field_name",
        json_type,
        F.when(json_type.isin("string", "boolean"), text).alias("text_value"),
        F.when(json_type == "number", text.try_cast("double")).alias("number_value"),
        F.when(json_type.isin("array", "object"), text).alias("nested_json"),
        extract.INGESTION_DATE_COLUMN,
    )


def order_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as gzipped JSON Lines, read the files back, and count the loaded records."""
    lines = read_feed(spark, data_dir).select("line_text")
    path = write_gzipped_lines(lines, new_temp_path(spark, "load-check"), "lines")
    return load_check.check_load(spark, path)


def limit_scanned(
    spark: SparkSession, data_dir: str, cap: int | None = SCAN_CAP
) -> DataFrame:
    """Run a trial load that takes the first ``cap`` records, then filters to known customers."""
    scanned = limits.limit_scanned_rows(
        read_normalized_orders(spark, data_dir), "record_no", cap
    )
    matched = audience.known_orders(scanned, read_table(spark, data_dir, "consumers"))
    return matched.select("record_no", "scan_position", *audience.ORDER_COLUMNS[1:])


def limit_matched(
    spark: SparkSession, data_dir: str, cap: int | None = extract.DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Run a trial load that filters to known customers, then takes the first ``cap`` records."""
    filter_known = partial(
        audience.known_orders, customers=read_table(spark, data_dir, "consumers")
    )
    return limits.limit_matching_rows(
        read_normalized_orders(spark, data_dir), "record_no", cap, filter_known
    )


def sample_orders(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return a reproducible random sample of exactly ``size`` orders from known customers."""
    filter_known = partial(
        audience.known_orders, customers=read_table(spark, data_dir, "consumers")
    )
    return limits.sample_exact(
        read_normalized_orders(spark, data_dir), ["record_no"], size, seed, filter_known
    )


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the latest version of each order, upsert the feed, and report each row's outcome."""
    store = new_job_folder(spark, "upsert")
    upsert.initialize_orders_table(
        read_table(spark, data_dir, "delivery_orders"), store
    )
    return upsert.upsert_feed(read_feed(spark, data_dir), store)


def _open_dataset(
    spark: SparkSession, data_dir: str, dataset: str, keep: str | None = None
) -> Inputs:
    files = read_files(spark, data_dir).filter(F.col("dataset") == dataset)
    drop = set(PII_OR_UNUSED_FIELDS) - {keep}
    return ingest.read_delivery(files, new_job_folder(spark, dataset), drop)
