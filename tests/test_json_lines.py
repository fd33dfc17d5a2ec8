"""Test JSON Lines parsing against Python's json module. Malformed lines are synthetic."""

from __future__ import annotations

import gzip
import json
import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderlift.functions import strict_json
from orderlift.jobs.load_check import check_load
from orderlift.queries.ingest import order_load_check
from orderlift.schemas import (
    DOUBLE,
    BOOLEAN,
    INT,
    ORDER_FEED_SCHEMA,
    ORDER_JSON_SCHEMA,
    STRING,
    struct,
)
from orderlift.sources import json_lines
from tests.compare import assert_same_rows
from tests.odd_data import EDGE_CASE_LINES
from tests.support import parse_timestamp, get_physical_plan, settings, table

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
MALFORMED = object()


def strict_loads(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return MALFORMED


def value_if_type(value, *types):
    return value if type(value) in types else None


@pytest.fixture(scope="module")
def mangled_lines():
    """Return numbered seed lines and fuzzed copies with up to two insertions, deletions or replacements."""
    rng = random.Random(1)
    seed_lines = [
        '{"a":"x\\"y\\\\","n":-1.5e2,"b":true,"z":[1,{"a":null,"a":"\\u00e9"}]}',
        '{"a":1,"n":"2","a":"last","b":"true"}',
        '{"a":"","n":0,"b":false}',
        '{"n":123456789012345678901234567890,"a":{"n":1}}',
        *EDGE_CASE_LINES,
    ]
    tokens = [
        *"\"\\{}[],:' \t\r\f0.e-+#é\0",
        "",
        "",
        "",
        "null",
        "NaN",
        '"end"',
        "/**/",
    ]
    lines = list(seed_lines)
    for _ in range(6000):
        line = rng.choice(seed_lines)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(line))
            line = (
                line[:position]
                + rng.choice(tokens)
                + line[position + rng.randint(0, 1) :]
            )
        lines.append(line)
    return list(enumerate(lines))


def test_parse_lines_matches_python_json(spark, mangled_lines):
    feed_df = table(spark, mangled_lines, ORDER_FEED_SCHEMA)
    expected = []
    for line_no, line in mangled_lines:
        if isinstance(record := strict_loads(line), dict):
            amount = value_if_type(record.get("n"), int, float)
            amount = amount if amount is None else float(amount)
            text = value_if_type(record.get("a"), str)
            flag = value_if_type(record.get("b"), bool)
            expected.append((line_no, text, amount, flag))
    assert_same_rows(
        json_lines.parse_lines(feed_df, struct(a=STRING, n=DOUBLE, b=BOOLEAN)), expected
    )


def test_parse_record_matches_python_json(spark, mangled_lines):
    expected = []
    for line_no, line in mangled_lines:
        if isinstance(record := strict_loads(line), dict):
            amount = value_if_type(record.get("n"), int, float)
            amount = amount if amount is None else float(amount)
            expected.append((line_no, amount, value_if_type(record.get("b"), bool)))
    record_col = strict_json.parse_record(
        F.col("line_text"), struct(n=DOUBLE, b=BOOLEAN)
    )
    records_df = table(spark, mangled_lines, ORDER_FEED_SCHEMA).select(
        "line_no", record_col.alias("record")
    )
    assert_same_rows(records_df.dropna().select("line_no", "record.*"), expected)


def test_bad_line_detection_matches_python_json(spark, mangled_lines):
    def get_rejection_reason(line):
        if not line.strip(" \t\r\n"):
            return "blank"
        return "malformed" if strict_loads(line) is MALFORMED else "not_object"

    feed_df = table(spark, mangled_lines, ORDER_FEED_SCHEMA)
    bad_lines = [
        row for row in mangled_lines if not isinstance(strict_loads(row[1]), dict)
    ]
    expected = [
        (line_no, get_rejection_reason(line), line) for line_no, line in bad_lines
    ]
    assert_same_rows(json_lines.find_bad_lines(feed_df), expected)
    validated_df = json_lines.parse_and_validate_orders(feed_df)
    assert_same_rows(
        validated_df.select("line_no", "reason", "line_text").dropna(), expected
    )
    assert validated_df.filter("reason IS NOT NULL AND order_id IS NOT NULL").isEmpty()


def test_field_profile_matches_python_json(spark, mangled_lines):
    expected_counts = Counter(
        (name, JSON_TYPES[type(value)])
        for _, line in mangled_lines
        if isinstance(record := strict_loads(line), dict)
        for name, value in record.items()
    )
    profile_df = json_lines.profile_json_fields(
        table(spark, mangled_lines, ORDER_FEED_SCHEMA)
    )
    assert_same_rows(
        profile_df.drop("first_line_no"),
        [(*key, n) for key, n in expected_counts.items()],
    )


def test_parses_valid_timestamps_and_flags_invalid_ones(spark):
    timestamp_cases = {
        "2025-01-05T23:10:04Z": "2025-01-05 23:10:04",
        "2025-01-05T23:10:04.123456-03:00": "2025-01-06 02:10:04.123456",
        "2024-03-10T02:30:00.5Z": "2024-03-10 02:30:00.5",
        "2024-02-29T00:10:00+23:59": "2024-02-28 00:11:00",
        "2025-02-29T00:00:00Z": None,
        "2025-01-05T24:00:00Z": None,
        "2025-01-05T23:59:60Z": None,
        "2025-01-05T23:10:04.1234567Z": None,
        "2025-01-05T23:10:04": None,
        "2025-01-05 23:10:04Z": None,
        "2025-01-05T23:10:04+0300": None,
        "2025-01-05T23:10:04Z\n": None,
        "0000-01-01T00:00:00Z": None,
        "": None,
        20250105: None,
        None: None,
    }
    lines = [json.dumps({"order_created_at": raw_ts}) for raw_ts in timestamp_cases]
    parsed_df = json_lines.parse_orders(
        table(spark, enumerate(lines), ORDER_FEED_SCHEMA)
    )
    assert_same_rows(
        parsed_df.select("line_no", "order_ts", "bad_time"),
        [
            (
                line_no,
                parse_timestamp(expected_ts),
                expected_ts is None and raw_ts is not None,
            )
            for line_no, (raw_ts, expected_ts) in enumerate(timestamp_cases.items())
        ],
    )


def test_preserves_nested_fields_and_long_strings(spark):
    note = '#"\\\n é' * 200_000
    items = [{"product": "#1", "quantity": 2, "price": 1.5, "note": note}]
    line = json.dumps({"items": items, "cpf": note})
    feed_df = table(spark, [(1, line), (2, line[:-5])], ORDER_FEED_SCHEMA)
    (row,) = json_lines.parse_lines(feed_df, ORDER_JSON_SCHEMA).collect()
    assert row.cpf == note
    assert [item.asDict() for item in row["items"]] == items


def test_parses_each_line_once_without_python_udfs(spark):
    feed_df = spark.range(3).selectExpr("id AS line_no", "string(id) AS line_text")
    plan = get_physical_plan(
        json_lines.parse_orders(feed_df).filter("customer_id IS NOT NULL")
    )
    assert plan.count("from_json") == 1
    assert "Python" not in plan


@pytest.fixture
def dirty_file(tmp_path):
    path = tmp_path / "orders.json.gz"
    path.write_bytes(
        gzip.compress(b'{"id":"a","n":1}\n{"id":\n\n{"id":7,"n":"x","more":true}\n')
    )
    return str(path)


@pytest.mark.parametrize("schema", [None, struct(id=STRING, n=INT)])
def test_strict_read_fails_on_bad_line(spark, dirty_file, schema):
    with pytest.raises(PySparkException, match="not one JSON object"):
        json_lines.read_json_lines(spark, dirty_file, schema).count()


def test_lenient_read_skips_bad_lines_and_nulls_mistyped_fields(spark, dirty_file):
    records_df = json_lines.read_json_lines(
        spark, dirty_file, struct(id=STRING, n=INT), "skip"
    )
    assert_same_rows(records_df, [("a", 1), (None, None)])


def test_inferred_schema_is_union_of_keys(spark, dirty_file):
    records_df = json_lines.read_json_lines(
        spark, dirty_file, on_bad_line="skip", partitions=5
    )
    assert records_df.rdd.getNumPartitions() == 5
    assert records_df.columns == ["id", "more", "n"]
    assert_same_rows(records_df, [("a", None, "1"), ("7", True, "x")])


def test_lines_matching_inferred_schema_are_parsed_once(spark, tmp_path, monkeypatch):
    def failing_parse_fields(line, names, allow_nan=False):
        return original_parse_fields(F.raise_error(line).cast(STRING), names, allow_nan)

    original_parse_fields = strict_json.parse_fields
    monkeypatch.setattr(strict_json, "parse_fields", failing_parse_fields)
    records = [
        {"id": ' "a"', "items": [{"price": 1.5}], "end": ""},
        {"id": [7], "a.b": 2},
    ]
    (tmp_path / "a.json").write_text("\n".join(map(json.dumps, records)))
    rows = json_lines.read_json_lines(spark, str(tmp_path)).orderBy("id").collect()
    assert rows == [(None, "", ' "a"', [(1.5,)]), (2, None, "[7]", None)]


def test_inferred_type_mismatch_nulls_only_affected_field(spark, tmp_path):
    records = [
        {"id": "a", "n": 1, "at": {"x": 2}},
        {"id": "b", "n": "", "at": {"x": "", "y": "c"}},
    ]
    (tmp_path / "a.json").write_text("\n".join(map(json.dumps, records)))
    records_df = json_lines.read_json_lines(spark, str(tmp_path))
    expected = [("a", 1, 2, None), ("b", None, None, "c")]
    assert_same_rows(records_df.select("id", "n", "at.*"), expected)


def test_rejects_lines_with_trailing_text_under_inferred_schema(spark, tmp_path):
    suffixes = [
        "",
        " x",
        ',{"n":9}',
        ',{"end":""}]}',
        '],"values":[{"n":9}',
        '],"error":null,"x":[9',
    ]
    lines = [json.dumps({"n": i}) + suffix for i, suffix in enumerate(suffixes)]
    (tmp_path / "a.json").write_text("\n".join(lines))
    assert_same_rows(
        json_lines.read_json_lines(spark, str(tmp_path), on_bad_line="skip"), [(0,)]
    )


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(900)]
    (tmp_path / "a.json").write_text("\n".join(lines[:500]))
    (tmp_path / "b.json.gz").write_bytes(
        gzip.compress("\n".join(lines[500:890]).encode())
    )
    (tmp_path / "c.json").write_text("\n".join(lines[890:]))
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, split_conf):
        numbered_df = json_lines.read_numbered_lines(spark, str(tmp_path))
    assert_same_rows(numbered_df, enumerate(lines, start=1))


def reference_load_counts(lines):
    def lenient_loads(line):
        try:
            return value_if_type(json.loads(line), dict) or {}
        except ValueError:
            return {}

    records = [lenient_loads(line) for line in lines if line.strip()]
    quantities = [value_if_type(record.get("quantity"), int) for record in records]
    return (
        len(records),
        sum(record.get("order_id") is not None for record in records),
        sum(record.get("product") is not None for record in records),
        sum(value is not None and -(2**31) <= value < 2**31 for value in quantities),
        sum(
            value_if_type(record.get("price"), int, float) is not None
            for record in records
        ),
    )


def test_load_check_on_edge_case_lines(spark, tmp_path, capsys):
    values = [1, -(2**31), 2**31, 1.0, "3", "NaN", True, None, [1], {"a": 1}, math.nan]
    fields = ("order_id", "product", "quantity", "price")
    lines = [
        *EDGE_CASE_LINES,
        *(json.dumps(dict.fromkeys(fields, value)) for value in values),
    ]
    (tmp_path / "lines.json.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    assert_same_rows(check_load(spark, str(tmp_path)), [reference_load_counts(lines)])
    assert "only showing top 5 rows" in capsys.readouterr().out


def test_load_check_on_standard_feed(spark, data_dir):
    lines = pq.read_table(f"{data_dir}/order_feed.parquet")["line_text"].to_pylist()
    counts_df = order_load_check(spark, data_dir)
    assert "RoundRobinPartitioning(200)" in get_physical_plan(counts_df)
    assert_same_rows(counts_df, [reference_load_counts(lines)])
