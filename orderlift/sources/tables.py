"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlift import filesystem, schemas
from orderlift.operators.skew import repartition_if_skewed

SCHEMAS = {
    "consumers": schemas.CONSUMERS_SCHEMA,
    "ab_assignments": schemas.ASSIGNMENTS_SCHEMA,
    "delivery_orders": schemas.ORDERS_SCHEMA,
    "order_feed": schemas.ORDER_FEED_SCHEMA,
    "source_files": schemas.SOURCE_FILES_SCHEMA,
}
# Number of raw lines or small files that one task processes in about a second.
LINES_PER_TASK = 20_000
FILES_PER_TASK = 1_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        filesystem.join(data_dir, f"{name}.parquet")
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order feed, repartitioning if skewed so that parsing uses all cores."""
    return repartition_if_skewed(
        read_table(spark, data_dir, "order_feed"), "line_no", LINES_PER_TASK
    )


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered files, repartitioning if skewed so that unpacking uses all cores."""
    files = read_table(spark, data_dir, "source_files")
    return repartition_if_skewed(files, "file_path", FILES_PER_TASK)


@dataclass(frozen=True)
class Inputs:
    """The customer, A/B assignment and order tables, parsed but not yet cleaned."""

    consumers: DataFrame
    assignments: DataFrame
    orders: DataFrame


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read the three input tables for the analysis."""
    table_names = ("consumers", "ab_assignments", "delivery_orders")
    return Inputs(*(read_table(spark, data_dir, name) for name in table_names))
