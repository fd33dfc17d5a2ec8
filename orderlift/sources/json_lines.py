"""Parse JSON Lines from files or from a batch or streaming table with a ``line_text`` column."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from orderlift.functions import strict_json
from orderlift.functions.times import FEED_TIMESTAMP_PATTERN, try_parse_timestamp
from orderlift.operators.joins import join_lookup
from orderlift.operators.ordering import with_running_aggregates
from orderlift.schemas import (
    DOUBLE,
    BOOLEAN,
    RETAINED_ORDER_JSON_SCHEMA,
    LONG,
    STRING,
    drop_fields,
)
from orderlift.workspace import materialize

OnBadLine = Literal["fail", "skip", "null"]

# Map column for a record's undeclared fields, and the limit on how many are promoted to columns.
OTHER_FIELDS_COL = "other_fields"
MAX_UNDECLARED_COLUMNS = 500

_PARSED_COL = "_parsed"


def read_lines(
    spark: SparkSession, path: str, partitions: int | None = None
) -> DataFrame:
    """Read plain or compressed files into a ``line_text`` column, splitting only on line feeds.

    Each gzipped file is read by a single task. If a few files contain most of the lines, set
    ``partitions`` to repartition the lines before parsing.
    """
    lines = spark.read.text(path, lineSep="\n").toDF("line_text")
    return lines.repartition(partitions) if partitions else lines


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but add a 1-based ``line_no`` that runs across files in path order.

    The lines are materialized as Parquet, which unlike gzip lets many tasks parse one large file.
    Only the row counts per file split are sorted, which avoids a global sort of the lines.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.col("value").alias("line_text"),
            *(
                F.col(f"_metadata.{name}").alias(name, metadata={})
                for name in split_keys
            ),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    split_counts = lines.groupBy(*split_keys).agg(
        F.count("*").alias("n"), F.min("row").alias("first_row")
    )
    split_offsets = materialize(
        with_running_aggregates(split_counts, [], split_keys, {"n": F.sum})
    )
    line_no = F.coalesce("n_before", F.lit(0)) + F.col("row") - F.col("first_row") + 1
    with_offsets = join_lookup(lines, split_offsets, split_keys, spread_by=["row"])
    return with_offsets.select(line_no.alias("line_no"), "line_text")


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    on_bad_line: OnBadLine = "fail",
    partitions: int | None = None,
) -> DataFrame:
    """Read records from plain or gzipped JSON Lines files. See ``read_lines`` and ``parse_lines``.

    Without a schema, an extra pass infers one from the union of all keys. Fields with mixed types
    become strings.
    """
    lines = read_lines(spark, path, partitions)
    if schema is not None:
        return parse_lines(lines, schema, on_bad_line)
    inferred_schema = drop_fields(
        spark.read.json(path, lineSep="\n").schema, ["_corrupt_record"]
    )
    records = _parse_once(
        lines, strict_json.parse_record(F.col("line_text"), inferred_schema)
    )
    return _handle_bad_lines(records, on_bad_line, F.isnotnull).select(
        f"{_PARSED_COL}.*"
    )


def parse_lines(
    lines: DataFrame,
    schema: StructType,
    on_bad_line: OnBadLine = "skip",
    lenient: bool = False,
) -> DataFrame:
    """Replace ``line_text`` with the schema's fields. Missing or mistyped fields are null.

    ``on_bad_line`` controls whether a line that is not exactly one JSON object fails the job, is
    skipped or yields null fields. ``lenient`` accepts an unquoted NaN and keeps non-string values
    in string fields as JSON text.
    """
    parsed_df = _parse_json_fields(
        lines, schema.names, on_bad_line, allow_nan=lenient
    ).drop("line_text")
    columns = {
        field.name: _cast_field(_raw_field_if_valid(field.name), field, lenient)
        for field in schema
    }
    return parsed_df.withColumns(columns).drop(_PARSED_COL)


def parse_all_fields(
    lines: DataFrame,
    schema: StructType,
    excluded_fields: Collection[str],
    on_bad_line: OnBadLine = "skip",
    lenient: bool = False,
) -> DataFrame:
    """Like ``parse_lines``, but collect populated, undeclared fields in ``other_fields``.

    Fields in ``excluded_fields`` are omitted. The map holds each field's ``json_type`` and
    ``text``, which is the content of a string or the JSON of any other value.
    """
    parsed = F.col(_PARSED_COL)
    entries = strict_json.parse_entries(F.col("line_text"), allow_nan=lenient)
    entries_df = _handle_bad_lines(_parse_once(lines, entries), on_bad_line).drop(
        "line_text"
    )
    fields_df = _parse_once(entries_df, strict_json.entries_to_map(parsed))
    columns = {
        field.name: _cast_field(parsed[field.name], field, lenient) for field in schema
    }
    columns[OTHER_FIELDS_COL] = strict_json.extract_other_fields(
        parsed, [*schema.names, *excluded_fields]
    )
    return fields_df.withColumns(columns).drop(_PARSED_COL)


def with_undeclared_columns(
    records: DataFrame, reserved_names: Collection[str] = ()
) -> DataFrame:
    """Promote the ``other_fields`` of materialized records to columns, inferring their types.

    Inference uses all values, and fields with mixed or nested types become strings. The map is
    kept only for fields that cannot be promoted: those outside the ``MAX_UNDECLARED_COLUMNS`` most
    frequent, and those whose name is already used or reserved (case-insensitive).
    """
    json_type = F.col("value.json_type")
    text = F.col("value.text")
    type_checks = {
        LONG: (json_type == "number") & text.try_cast(LONG).isNotNull(),
        DOUBLE: json_type == "number",
        BOOLEAN: json_type == "boolean",
        STRING: F.lit(True),
    }
    by_field = records.select(F.explode(OTHER_FIELDS_COL)).groupBy("key")
    profile = by_field.agg(
        F.count("*").alias("n"), F.array(*map(F.bool_and, type_checks.values()))
    )
    top_fields = profile.orderBy(F.desc("n"), "key").take(MAX_UNDECLARED_COLUMNS + 1)
    used_names = {"", *(name.lower() for name in (*records.columns, *reserved_names))}
    columns = {}
    for name, _, type_matches in top_fields[:MAX_UNDECLARED_COLUMNS]:
        if name.lower() not in used_names:
            used_names.add(name.lower())
            columns[name] = F.col(OTHER_FIELDS_COL)[name]["text"].cast(
                list(type_checks)[type_matches.index(True)]
            )
    expanded_df = records.withColumns(dict(sorted(columns.items())))
    if len(columns) == len(top_fields):
        return expanded_df.drop(OTHER_FIELDS_COL)
    remaining_fields = F.map_filter(
        OTHER_FIELDS_COL, lambda key, _: ~key.isin(list(columns))
    )
    return expanded_df.withColumn(OTHER_FIELDS_COL, remaining_fields)


def parse_orders(feed: DataFrame) -> DataFrame:
    """Parse valid feed lines into typed orders. ``bad_time`` flags unparseable timestamps."""
    valid_df = _parse_json_fields(feed, RETAINED_ORDER_JSON_SCHEMA.names, "skip")
    return _with_order_fields(valid_df).drop("line_text", _PARSED_COL)


def find_bad_lines(feed: DataFrame) -> DataFrame:
    """Return the lines that parsing skips, with a ``reason``: blank, not_object or malformed."""
    invalid_df = _parse_json_fields(feed, [], "null").filter(
        ~strict_json.is_object(F.col(_PARSED_COL))
    )
    return invalid_df.select(
        "line_no", _rejection_reason().alias("reason"), "line_text"
    )


def parse_and_validate_orders(feed: DataFrame) -> DataFrame:
    """Combine ``parse_orders`` and ``find_bad_lines`` in a single parsing pass.

    Valid lines populate the order columns. Invalid lines populate ``reason`` and ``line_text``.
    """
    is_invalid = ~strict_json.is_object(F.col(_PARSED_COL))
    validated_df = _parse_json_fields(
        feed, RETAINED_ORDER_JSON_SCHEMA.names, "null"
    ).withColumns(
        {
            "reason": F.when(is_invalid, _rejection_reason()),
            "line_text": F.when(is_invalid, F.col("line_text")),
            _PARSED_COL: F.when(~is_invalid, F.col(_PARSED_COL)),
        }
    )
    return _with_order_fields(validated_df).drop(_PARSED_COL)


def profile_json_fields(feed: DataFrame) -> DataFrame:
    """Return the count and first line number for each top-level key and JSON type."""
    parsed = F.col(_PARSED_COL)
    return (
        _parse_once(feed, strict_json.parse_entries(F.col("line_text")))
        .filter(strict_json.is_object(parsed))
        .select(
            "line_no",
            F.inline(strict_json.entries(parsed)).alias("field_name", "value"),
        )
        .groupBy("field_name", strict_json.json_type(F.col("value")).alias("json_type"))
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
        .withColumn("field_name", strict_json.json_value_to_text(F.col("field_name")))
    )


def _with_order_fields(parsed_df: DataFrame) -> DataFrame:
    id_fields = ("order_id", "customer_id", "merchant_id")
    raw_ts = _raw_field("order_created_at")
    columns = {
        **{
            name: strict_json.cast_json_value(_raw_field(name), STRING)
            for name in id_fields
        },
        "order_ts": try_parse_timestamp(
            strict_json.cast_json_value(raw_ts, STRING), FEED_TIMESTAMP_PATTERN
        ),
        "amount": strict_json.cast_json_value(_raw_field("order_total_amount"), DOUBLE),
    }
    is_invalid_ts = raw_ts.isNotNull() & F.col("order_ts").isNull()
    return parsed_df.withColumns(columns).withColumn("bad_time", is_invalid_ts)


def _rejection_reason() -> Column:
    text = F.col("line_text")
    return (
        F.when(strict_json.is_blank(text), "blank")
        .when(strict_json.is_json(text), "not_object")
        .otherwise("malformed")
    )


def _raw_field(name: str) -> Column:
    return strict_json.raw(F.col(_PARSED_COL), name)


def _raw_field_if_valid(name: str) -> Column:
    return F.when(strict_json.is_object(F.col(_PARSED_COL)), _raw_field(name))


def _cast_field(
    raw_value: Column, field: StructField, coerce_to_string: bool
) -> Column:
    if coerce_to_string:
        return strict_json.cast_json_value_or_text(raw_value, field.dataType)
    return strict_json.cast_json_value(raw_value, field.dataType)


def _parse_json_fields(
    lines: DataFrame,
    names: Sequence[str],
    on_bad_line: OnBadLine,
    allow_nan: bool = False,
) -> DataFrame:
    fields = strict_json.parse_fields(F.col("line_text"), names, allow_nan)
    return _handle_bad_lines(_parse_once(lines, fields), on_bad_line)


def _handle_bad_lines(
    parsed_df: DataFrame,
    on_bad_line: OnBadLine,
    is_object: Callable[[Column], Column] = strict_json.is_object,
) -> DataFrame:
    is_valid = is_object(F.col(_PARSED_COL))
    if on_bad_line == "null":
        return parsed_df
    if on_bad_line == "skip":
        return parsed_df.filter(is_valid)
    if on_bad_line == "fail":
        return parsed_df.filter(
            F.assert_true(is_valid, "a line is not one JSON object").isNull()
        )
    raise ValueError(f"on_bad_line must be fail, skip or null, not {on_bad_line!r}")


def _parse_once(lines: DataFrame, parse_expr: Column) -> DataFrame:
    # The optimizer inlines a column's expression into every filter on it. Wrapping the expression
    # in a generator (explode) prevents that, so each line is parsed only once.
    return lines.withColumn(_PARSED_COL, F.explode(F.array(parse_expr)))
