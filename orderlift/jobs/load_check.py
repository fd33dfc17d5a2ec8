"""Smoke test for a JSON Lines load: check that it is readable and count non-null fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlift.functions.strict_json import is_blank
from orderlift.schemas import DOUBLE, INT, STRING, struct
from orderlift.sources.json_lines import parse_lines, read_lines

# Legacy order schema, with a single product at the top level.
SINGLE_PRODUCT_ORDER = struct(
    order_id=STRING, product=STRING, quantity=INT, price=DOUBLE
)
DEFAULT_PARTITIONS = 200
PREVIEW_ROWS = 5


def load_records(
    spark: SparkSession,
    path: str,
    schema: StructType = SINGLE_PRODUCT_ORDER,
    partitions: int | None = None,
) -> DataFrame:
    """Parse one record per non-blank line, applying the schema as leniently as possible.

    A line that is not a JSON object yields null fields, an unquoted NaN is accepted, and string
    fields accept values of any type.
    """
    lines = read_lines(spark, path, partitions).filter(~is_blank(F.col("line_text")))
    return parse_lines(lines, schema, on_bad_line="null", lenient=True)


def check_load(
    spark: SparkSession,
    path: str,
    schema: StructType = SINGLE_PRODUCT_ORDER,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Show a few records and return one row with ``n_rows`` and each field's non-null count.

    A gzipped file is read by a single task, so the lines are repartitioned before parsing.
    """
    load_records(spark, path, schema).show(PREVIEW_ROWS, truncate=False)
    return load_records(spark, path, schema, partitions).agg(
        F.count("*").alias("n_rows"),
        *(F.count(name).alias(f"n_{name}") for name in schema.names),
    )
