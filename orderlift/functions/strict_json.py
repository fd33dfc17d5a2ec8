"""Strict parsing of one JSON value per line, built on ``from_json``.

By default ``from_json`` ignores trailing text and coerces the number 7 to the string "7", while
the variant type rejects duplicate keys. Two cheap rewrites of the line work around these
limitations in a single parse:

* A space is inserted after every unescaped quote. After a closing quote it is just whitespace,
  but after an opening quote it tags the string, so a parsed value shows whether it was a string.
* The line is wrapped in an array, followed by an untagged sentinel that no tagged line can contain.
  The line is exactly one value if and only if the sentinel is parsed as the second element.

As in most JSON libraries, duplicate keys resolve to the last value.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StructField,
    StructType,
)

from orderlift.schemas import BOOLEAN, STRING, struct

_STRING_TAG = " "
_SENTINEL_KEY = "end"
_TAGGED_STRING_PATTERN = rf'"{_STRING_TAG}((?:[^"\\]++|\\.)*+")'


def parse_fields(line: Column, names: Sequence[str], allow_nan: bool = False) -> Column:
    """Parse the named top-level fields of a line, for use with ``is_object`` and ``raw``."""
    fields = struct(
        **{_STRING_TAG + name: STRING for name in names}, **{_SENTINEL_KEY: STRING}
    )
    return _parse_tagged(line, fields, allow_nan)


def parse_entries(line: Column, allow_nan: bool = False) -> Column:
    """Parse all top-level fields of a line, for use with ``is_object`` and ``entries``."""
    return _parse_tagged(line, MapType(STRING, STRING), allow_nan)


def parse_record(line: Column, inferred_schema: StructType) -> Column:
    """Parse a line with the schema inferred from all lines; null unless it is one JSON object.

    An inferred schema uses strings wherever types are mixed, so no tagging is needed and one parse
    types every field, including nested ones. The wrapper array and sentinel use random keys instead,
    so the input cannot collide with them. Only lines that fail this parse (e.g. an empty string in
    a numeric field) fall back to field-by-field parsing.
    """
    array_key = uuid.uuid4().hex
    sentinel_key = uuid.uuid4().hex

    def extract_typed_record(parsed: Column) -> Column:
        values = (
            F.get(parsed[array_key], 0)[name].alias(name)
            for name in inferred_schema.names
        )
        return F.when(
            _is_wrapped_object(parsed, array_key, sentinel_key), F.struct(*values)
        )

    def cast_raw_fields(parsed: Column) -> Column:
        values = (
            cast_json_value_or_text(raw(parsed, x.name), x.dataType).alias(x.name)
            for x in inferred_schema
        )
        return F.when(is_object(parsed), F.struct(*values))

    untagged = _parse_wrapped(
        line,
        array_key,
        sentinel_key,
        StructType([*inferred_schema, StructField(sentinel_key, STRING)]),
    )
    # Bind each parse with ``transform`` so it is evaluated once, however many fields are accessed.
    return F.coalesce(
        F.transform(F.array(untagged), extract_typed_record)[0],
        F.transform(
            F.array(parse_fields(line, inferred_schema.names)), cast_raw_fields
        )[0],
    )


def is_object(parsed: Column) -> Column:
    """Return whether the parsed line was exactly one JSON object."""
    return _is_wrapped_object(parsed, "values", _SENTINEL_KEY)


def is_json(line: Column) -> Column:
    """Return whether a line is exactly one JSON value of any type."""
    parsed = _parse_tagged(line, STRING)
    return parsed["error"].isNull() & F.get(parsed["values"], 1).eqNullSafe(
        _build_sentinel(_SENTINEL_KEY)
    )


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only JSON whitespace."""
    return line.rlike(r"\A[ \t\r\n]*+\z")


def raw(parsed: Column, name: str) -> Column:
    """Return a field's raw value, or null if it is absent or JSON null.

    Decode the result with ``cast_json_value`` or ``json_value_to_text``.
    """
    return F.get(parsed["values"], 0)[_STRING_TAG + name]


def entries(parsed: Column) -> Column:
    """Return the object's fields as an array of raw ``key``/``value`` pairs, deduplicated by key."""
    record = F.get(parsed["values"], 0)
    keys = F.map_keys(record)
    pairs = F.map_entries(record)

    def is_last_occurrence(pair: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), pair["key"])

    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicate_keys, F.filter(pairs, is_last_occurrence)).otherwise(
        pairs
    )


def entries_to_map(parsed: Column) -> Column:
    """Return ``entries`` as a map of field name to raw value; null if the line is not an object."""
    pairs = F.transform(
        entries(parsed), lambda x: F.struct(json_value_to_text(x["key"]), x["value"])
    )
    return F.when(is_object(parsed), F.map_from_entries(pairs))


def extract_other_fields(fields: Column, names: Sequence[str]) -> Column:
    """Map the non-null ``entries_to_map`` fields not in ``names`` to ``json_type`` and ``text``."""

    def to_typed_struct(_: Column, value: Column) -> Column:
        type_name = json_type(value)
        text = F.when(type_name == "number", _strip_quotes(value)).otherwise(
            json_value_to_text(value)
        )
        return F.struct(type_name.alias("json_type"), text.alias("text"))

    other_fields = F.map_filter(
        fields, lambda name, value: value.isNotNull() & ~name.isin(list(names))
    )
    return F.transform_values(other_fields, to_typed_struct)


def json_type(value: Column) -> Column:
    """Return a raw value's JSON type: string, number, boolean, null, array or object."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def cast_json_value(value: Column, kind: DataType) -> Column:
    """Cast a raw value to the given type; null on a JSON type mismatch or a failed cast."""
    is_string = value.startswith(_STRING_TAG)
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return F.when(~is_string, F.from_json(_restore_json(value), kind))
    if isinstance(kind, NumericType):
        return F.when(~is_string, _strip_quotes(value).try_cast(kind))
    if kind == BOOLEAN:
        return F.when(value.isin("true", "false"), value == "true")
    return F.when(is_string, _strip_tag(value).try_cast(kind))


def json_value_to_text(value: Column) -> Column:
    """Convert a raw value to text: the content of a string, or JSON for any other type."""
    return F.when(value.startswith(_STRING_TAG), _strip_tag(value)).otherwise(
        _restore_json(value)
    )


def cast_json_value_or_text(value: Column, kind: DataType) -> Column:
    """Like ``cast_json_value``, but a string target accepts non-string values as JSON text."""
    return json_value_to_text(value) if kind == STRING else cast_json_value(value, kind)


def _parse_tagged(
    line: Column, element_type: DataType, allow_nan: bool = False
) -> Column:
    all_quotes_tagged = F.replace(line, F.lit('"'), F.lit(f'"{_STRING_TAG}'))
    tagged = F.replace(all_quotes_tagged, F.lit(rf"\"{_STRING_TAG}"), F.lit(r"\""))
    return _parse_wrapped(tagged, "values", _SENTINEL_KEY, element_type, allow_nan)


def _parse_wrapped(
    text: Column,
    array_key: str,
    end: str,
    element_type: DataType,
    allow_nan: bool = False,
) -> Column:
    return F.from_json(
        F.concat(
            F.lit(f'{{"{array_key}":['), text, F.lit(f",{_build_sentinel(end)}]}}")
        ),
        struct(**{array_key: ArrayType(element_type)}, error=STRING),
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": str(allow_nan).lower(),
            "columnNameOfCorruptRecord": "error",
        },
    )


def _build_sentinel(end: str) -> str:
    return f'{{"{end}":""}}'


def _is_wrapped_object(parsed: Column, array_key: str, end: str) -> Column:
    record, sentinel = (F.get(parsed[array_key], index) for index in (0, 1))
    return parsed["error"].isNull() & record.isNotNull() & sentinel[end].isNotNull()


def _strip_quotes(number: Column) -> Column:
    # Spark returns NaN and numbers that overflow a double as quoted strings.
    return F.btrim(number, F.lit('"'))


def _strip_tag(value: Column) -> Column:
    return F.substr(value, F.lit(len(_STRING_TAG) + 1))


def _restore_json(value: Column) -> Column:
    return F.regexp_replace(value, _TAGGED_STRING_PATTERN, '"$1')
