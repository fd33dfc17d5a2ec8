"""Column expressions for parsing CSV fields into typed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from orderlift.functions.times import try_parse_timestamp
from orderlift.schemas import BOOLEAN, TIMESTAMP_NTZ

# Strings treated as null in delivered CSV files.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def split_csv_record(record: Column) -> Column:
    """Split a CSV record into fields, preserving quotes and dropping the line terminator."""
    text = F.regexp_replace(F.concat(F.lit(","), record), r"\r?\n\z", "")
    return F.regexp_extract_all(
        text, F.lit(rf',((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^,]*+)'), 1
    )


def csv_unquoted(field: Column) -> Column:
    """Unquote a CSV field, unescaping doubled quotes and keeping text after the closing quote."""
    content, suffix = (
        F.regexp_extract(field, rf'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)', n)
        for n in (1, 2)
    )
    value = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), value).otherwise(field)


def parse_csv_header(header: Column) -> Column:
    """Parse a header record into an array of column names."""
    return F.transform(split_csv_record(header), csv_unquoted)


def null_if_token(text: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace text that exactly matches one of the tokens with null."""
    return F.when(~text.isin(list(tokens)), text)


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast text to the given type, returning null if it cannot be parsed.

    Booleans must be ``true`` or ``false`` (case-insensitive), and timestamps ISO 8601 instants.
    """
    if data_type == BOOLEAN:
        return F.when(F.lower(text) == "true", True).when(
            F.lower(text) == "false", False
        )
    if data_type == TIMESTAMP_NTZ:
        return try_parse_timestamp(text)
    return text.try_cast(data_type)
