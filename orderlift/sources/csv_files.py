"""Readers for CSV files with a header: plain, gzipped, or the single data file in a tar.gz.

These readers fail on an invalid file. To reject such files and continue, see ``sources.delivery``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from orderlift.functions.missing import named
from orderlift.functions.text import (
    NULL_TOKENS,
    parse_csv_header,
    try_cast_text,
    null_if_token,
)
from orderlift.operators.joins import join_lookup
from orderlift.schemas import DOUBLE, BOOLEAN, LONG, STRING, struct
from orderlift.sources import delivery
from orderlift.workspace import materialize

# Candidate types for schema inference, in priority order. The fallback is string.
_INFERRED_TYPES = (LONG, DOUBLE, BOOLEAN)
# Same limit as Spark's built-in CSV reader. Exceeding it means the first line is not a header.
_MAX_COLUMNS = 20_480


def read_any_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    line_breaks_in_fields: bool = True,
) -> DataFrame:
    """Read CSV files recursively, decompressing by file extension and matching columns by name.

    An archive must contain exactly one file, ignoring directories and ``._`` metadata files. One
    task finds each file's record boundaries, then parsing runs in parallel. If no field contains a
    line break, set ``line_breaks_in_fields=False`` to also read each plain file in parallel.
    """
    files = delivery.read_delivery(spark, csv=path)
    if line_breaks_in_fields:
        return _parse_blocks(materialize(delivery.unpack_files(files)), schema)
    blocks = materialize(
        delivery.unpack_files(files.filter(~F.col("file_path").endswith(".csv")))
    )
    return _parse_blocks(
        blocks.unionByName(_read_line_blocks(spark, path), allowMissingColumns=True),
        schema,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    line_breaks_in_fields: bool = False,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read plain or gzipped files with identical headers using Spark's built-in CSV reader.

    Schema columns are matched by name, and missing ones are null. Without a schema, an extra pass
    infers the types. With ``line_breaks_in_fields``, Spark cannot split a large plain file.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=line_breaks_in_fields,
        # Spark's default makes a quoted empty field indistinguishable from a missing one.
        nullValue="\0",
    )
    cleaned_cols = (
        null_if_token(named(name), null_tokens).alias(name) for name in raw_df.columns
    )
    return _cast_to_schema(raw_df.select(*cleaned_cols), schema)


def _read_line_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read plain CSV files as one block per line, using each file's first line as the header."""
    raw_df = spark.read.text(
        path, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    position = F.array(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")
    file_path = F.col("_metadata.file_path").alias("file_path", metadata={})
    lines = materialize(
        raw_df.select(file_path, position, "value").filter("value NOT IN ('', '\\r')")
    )
    headers = lines.groupBy("file_path").agg(
        F.min("place").alias("header_place"), F.min_by("value", "place").alias("header")
    )
    with_header = join_lookup(
        lines, materialize(headers), ["file_path"], spread_by=["place"]
    )
    return with_header.filter(F.col("place") != F.col("header_place")).select(
        "file_path",
        F.concat("header", F.lit("\n")).alias("header"),
        F.col("place")[1].alias("first_row_no"),
        F.array(F.concat("value", F.lit("\n"))).alias("records"),
    )


def _parse_blocks(blocks: DataFrame, schema: StructType | None) -> DataFrame:
    is_json = F.col("file_format") == delivery.JSON_FORMAT
    error = F.when(is_json, "not CSV").otherwise(F.col("fault"))
    first_error = blocks.select("file_path", error.alias("fault")).dropna().first()
    if first_error:
        raise ValueError(f"cannot read {first_error.file_path}: {first_error.fault}")
    names = schema.names if schema else _get_header_names(blocks)
    records = delivery.parse_records(blocks, names).filter(F.col("row_no").isNotNull())
    return _cast_to_schema(
        records.select(*(named(f"csv_{name}").alias(name) for name in names)), schema
    )


def infer_schema(df: DataFrame) -> StructType:
    """Infer each string column's type: the first of long, double and boolean to fit all values."""
    cast_counts = df.agg(
        *(
            F.array(
                *(
                    F.count(try_cast_text(named(name), dtype))
                    for dtype in (STRING, *_INFERRED_TYPES)
                )
            )
            for name in df.columns
        )
    ).first()
    column_types = {}
    for name, (n_values, *n_castable) in zip(df.columns, cast_counts):
        matching_types = (
            dtype for dtype, n in zip(_INFERRED_TYPES, n_castable) if n == n_values > 0
        )
        column_types[name] = next(matching_types, STRING)
    return struct(**column_types)


def _cast_to_schema(df: DataFrame, schema: StructType | None) -> DataFrame:
    def cast_column(field: StructField) -> Column:
        source_col = (
            named(field.name) if field.name in df.columns else F.lit(None).cast(STRING)
        )
        return try_cast_text(source_col, field.dataType).alias(field.name)

    if schema is None and not df.columns:
        return df
    return df.select(*map(cast_column, schema or infer_schema(df)))


def _get_header_names(blocks: DataFrame) -> list[str]:
    positions = blocks.select(
        F.posexplode(parse_csv_header(F.col("header"))).alias("place", "name")
    )
    ordered = (
        positions.groupBy("name")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "name")
    )
    names = [row.name for row in ordered.take(_MAX_COLUMNS + 1)]
    if len(names) > _MAX_COLUMNS:
        raise ValueError(f"the headers name more than {_MAX_COLUMNS} columns")
    return names
