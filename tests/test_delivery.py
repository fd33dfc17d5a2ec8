"""Tests for source file validation and ingestion. All data, valid or corrupt, is synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import json
import random
import tarfile
import zlib
from datetime import date, datetime, timezone
from pathlib import Path, PurePosixPath

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlift.functions.text import NULL_TOKENS
from orderlift.jobs.ingest import ingest_delivery, read_delivery
from orderlift.queries import experiment, ingest, sql
from orderlift.schemas import RETAINED_ORDER_JSON_SCHEMA, SOURCE_FILES_SCHEMA
from orderlift.sources import delivery, unpack
from orderlift.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.support import (
    parse_timestamp,
    get_physical_plan,
    settings,
    table,
    create_tar_gz,
    write_data_folder,
)

CSV = b"customer_id,is_target\nc1,target\nc2,control\n"
LONG_CSV = CSV + b"".join(b"c%d,target\n" % (i * 7919) for i in range(20_000))
LONG_TAR = gzip.decompress(create_tar_gz({"a.csv": LONG_CSV}))
LINES = b'{"order_id":"o1"}\n{"order_id":"o2"}\n'
NON_UTF8_CSV = CSV.decode().encode("utf-16")

FILE_VALIDATION_CASES = {
    "plain.csv": (CSV, "ok", 2),
    "no_final_break.csv": (CSV.rstrip(), "ok", 2),
    "empty_lines.csv": (b"\n\r\n" + CSV + b"\r\n\n", "ok", 2),
    "quoted.csv": (b'a,b\n"x\n\ny",""""\n""\n \n', "ok", 3),
    "header_only.csv": (b"a,b\n", "ok", 0),
    "nothing.csv": (b"", "ok", 0),
    "long.csv.gz": (gzip.compress(LONG_CSV), "ok", 20_002),
    "two_streams.csv.gz": (gzip.compress(CSV) + gzip.compress(b"c3,target\n"), "ok", 3),
    "nested.tar.gz": (
        create_tar_gz({"d": None, "d/._a.csv": b"\xff\0", "d/a.txt": CSV}),
        "ok",
        2,
    ),
    "lines.json.gz": (gzip.compress(LINES), "ok", 2),
    "returns.json.gz": (gzip.compress('{"a":\r1}\r\n{"b":"\u2028"}'.encode()), "ok", 2),
    "no_lines.json.gz": (gzip.compress(b""), "ok", 0),
    "unfinished.csv.tmp": (CSV, "unknown_format", None),
    "upper.CSV": (CSV, "unknown_format", None),
    "cut.csv.gz": (gzip.compress(LONG_CSV)[:-3], "corrupt", None),
    "zero_bytes.csv.gz": (b"", "corrupt", None),
    "not_gzip.csv.gz": (CSV, "corrupt", None),
    "bad_checksum.csv.gz": (gzip.compress(CSV)[:-8] + bytes(8), "corrupt", None),
    "cut_and_not_utf8.csv.gz": (
        gzip.compress(NON_UTF8_CSV + LONG_CSV)[:-9],
        "corrupt",
        None,
    ),
    "cut_and_bad_line.json.gz": (
        gzip.compress(b"{\n" + LINES * 9000)[:-9],
        "corrupt",
        None,
    ),
    "cut_trailer.tar.gz": (create_tar_gz({"a.csv": CSV})[:-2], "corrupt", None),
    "cut_tar.tar.gz": (gzip.compress(LONG_TAR[:2048]), "corrupt", None),
    "not_tar.tar.gz": (gzip.compress(LONG_CSV), "corrupt", None),
    "companion_only.tar.gz": (
        create_tar_gz({"d": None, "._a.csv": CSV}),
        "no_member",
        None,
    ),
    "two.tar.gz": (
        create_tar_gz({"a.csv": NON_UTF8_CSV, "b.csv": CSV}),
        "many_members",
        None,
    ),
    "wide.csv": (NON_UTF8_CSV, "bad_encoding", None),
    "late_byte.tar.gz": (
        create_tar_gz({"a.csv": LONG_CSV + b"\xe9"}),
        "bad_encoding",
        None,
    ),
    "both.json.gz": (
        gzip.compress(b"{\n" + LINES * 9000 + b"\xff"),
        "bad_encoding",
        None,
    ),
    "blank.json.gz": (gzip.compress(LINES + b"\n"), "bad_line", None),
    "array.json.gz": (gzip.compress(LINES + b"[]"), "bad_line", None),
    "nan.json.gz": (gzip.compress(b'{"a":NaN}'), "bad_line", None),
}


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.mark.usefixtures("either_size")
def test_manifest_reports_first_error_or_record_count_per_file(spark):
    rows = [
        (path, "orders", content)
        for path, (content, *_) in FILE_VALIDATION_CASES.items()
    ]
    records_df = delivery.parse_records(
        delivery.unpack_files(table(spark, rows, SOURCE_FILES_SCHEMA))
    )
    assert_same_rows(
        delivery.build_manifest(records_df).select("file_path", "status", "n_records"),
        [
            (path, status, count)
            for path, (_, status, count) in FILE_VALIDATION_CASES.items()
        ],
    )


@pytest.mark.usefixtures("either_size")
def test_invalid_files_yield_no_rows_and_are_reported(spark, out):
    rows = [
        (path, "assignments", content)
        for path, (content, *_) in FILE_VALIDATION_CASES.items()
    ]
    datasets = read_delivery(table(spark, rows, SOURCE_FILES_SCHEMA), out)
    assert_same_rows(
        datasets.assignments.select("file_path", "row_no"),
        [
            (path, index + 1)
            for path, (_, _, count) in FILE_VALIDATION_CASES.items()
            for index in range(0 if "json" in path else count or 0)
        ],
    )
    assert_same_rows(
        out.read("reports/rejected_files").select("file_path", "status"),
        [
            (path, "wrong_format" if status == "ok" else status)
            for path, (_, status, _) in FILE_VALIDATION_CASES.items()
            if status != "ok" or "json" in path
        ],
    )


@pytest.mark.parametrize("scheme", ["file", "viewfs"])
def test_files_are_streamed_through_hadoop_regardless_of_size(spark, tmp_path, scheme):
    landing_dir = tmp_path / "landing 100%"
    landing_dir.mkdir()
    non_empty_cases = {
        path: case for path, case in FILE_VALIDATION_CASES.items() if case[0]
    }
    for path, (content, *_) in non_empty_cases.items():
        (landing_dir / path).write_bytes(content)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.own.link./in", tmp_path.as_uri()
    )
    path = (
        str(landing_dir) if scheme == "file" else f"viewfs://own/in/{landing_dir.name}"
    )
    blocks_df = delivery.unpack_files(delivery.read_delivery(spark, orders=path))
    manifest_df = delivery.build_manifest(delivery.parse_records(blocks_df))
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "30"}):
        assert_same_rows(
            manifest_df.selectExpr(
                "substring_index(file_path, '/', -1)", "status", "n_records"
            ),
            [
                (path, status, count)
                for path, (_, status, count) in non_empty_cases.items()
            ],
        )


def test_unpacking_corrupt_files_never_raises():
    rng = random.Random(10)
    archive = gzip.decompress(create_tar_gz({"d": None, "d/" + "é" * 120: CSV}))
    for _ in range(3000):
        file_format, content = rng.choice(
            [("csv", CSV), ("json.gz", LINES), ("tar.gz", archive)]
        )
        content = corrupt_bytes(rng, content)
        if file_format != "csv":
            content = rng.choice(
                [gzip.compress(content), corrupt_bytes(rng, gzip.compress(content))]
            )
        file = {
            "file_path": "f",
            "dataset": "d",
            "file_format": file_format,
            "file_bytes": content,
        }
        (blocks,) = unpack.unpack_batches([pa.RecordBatch.from_pylist([file])])
        assert blocks["records"].null_count == 1


def corrupt_bytes(rng: random.Random, content: bytes) -> bytes:
    offset = rng.randrange(min(len(content), 2500))
    return (
        content[:offset] + rng.randbytes(1) + rng.choice([b"", content[offset + 1 :]])
    )


def test_csv_values_do_not_depend_on_compression_format(spark, out):
    csv_bytes = (
        "\ufeffcustomer_name,extra,created_at,active\r\n"
        '" Zé, ""Z""\r\nII ",x,2024-01-01T00:30:00.25+01:00,TRUE\r\n'
        'NA,x,2024-02-30T00:00:00Z,yes\r\n"null",x,2024-01-01T00:00:00,False\r\n'
        "bare\rreturn\n"
    ).encode()
    content_by_path = {
        "a.csv": csv_bytes,
        "b.csv.gz": gzip.compress(csv_bytes),
        "c.tar.gz": create_tar_gz({"d/e": csv_bytes}),
    }
    rows = [(path, "consumers", content) for path, content in content_by_path.items()]
    files_df = table(spark, rows, SOURCE_FILES_SCHEMA)
    expected_records = [
        (None, True, parse_timestamp("2023-12-31 23:30:00.25"), ' Zé, "Z"\r\nII '),
        (None, None, None, None),
        (None, False, None, None),
        (None, None, None, "bare\rreturn"),
    ]
    assert_same_rows(
        read_delivery(files_df, out, drop=()).consumers,
        [
            (path, row_no, "d/e" if "tar" in path else None, *record)
            for path in content_by_path
            for row_no, record in enumerate(expected_records, start=1)
        ],
    )


def test_ingest_keeps_undeclared_order_fields_and_drops_pii(spark, out):
    lines = (
        b'{"customer_id":"c1","order_id":"x","order_id":"o1","cpf":"1","coupon":"A","arm":2.5}\n'
        b'{"customer_id":"c2","order_id":"o2","items":[{"note":"n"}],"coupon":null}\n'
    )
    rows = [
        ("c.csv", "consumers", b"customer_id\nc1\nc2\n"),
        ("a.csv", "assignments", CSV),
        ("o.json.gz", "orders", gzip.compress(lines)),
        ("bad.json.gz", "orders", gzip.compress(lines + b"[]\n")),
    ]
    joined_df = ingest_delivery(
        table(spark, rows, SOURCE_FILES_SCHEMA), out, date(2025, 3, 1)
    )
    assert {
        row.order_id: (row.arm, row.other_fields) for row in joined_df.collect()
    } == {
        "o1": ("target", {"coupon": ("string", "A"), "arm": ("number", "2.5")}),
        "o2": ("control", {}),
    }


@pytest.mark.parametrize("all_but", [None, ["cpf"]])
def test_json_lines_are_parsed_once(spark, small_dir, all_but):
    blocks_df = delivery.unpack_files(read_table(spark, small_dir, "source_files"))
    records_df = delivery.parse_records(
        blocks_df, ["customer_id"], RETAINED_ORDER_JSON_SCHEMA.fields, all_but
    )
    plan = get_physical_plan(records_df)
    assert plan.count("from_json") == plan.count("FileScan") == 1
    assert plan.index("from_json") < plan.index("Exchange") < plan.index("MapInArrow")


@pytest.mark.usefixtures("as_if_large")
def test_single_csv_is_parsed_in_parallel_and_matches_csv_module(spark):
    rng = random.Random(11)
    text = "a,b\n" + "".join(
        rng.choices(["x", "é", ",", '"', '""', "\n", "\r\n", " "], k=20_000)
    )
    text += 'x"x\n'
    blocks_df = delivery.unpack_files(
        table(spark, [("f.csv", "d", text.encode())], SOURCE_FILES_SCHEMA)
    )
    records_df = delivery.parse_records(blocks_df, ["a", "b"]).dropna(subset="row_no")
    actual = records_df.select(
        "row_no", "csv_a", "csv_b", F.spark_partition_id()
    ).collect()
    reader = csv.DictReader(io.StringIO(text, newline=""))
    expected = [
        (row_no, row["a"] or None, row["b"] or None)
        for row_no, row in enumerate(reader, 1)
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert len({row[3] for row in actual}) > 4


def reference_read_file(
    path: str, content: bytes
) -> tuple[str | None, list[dict]] | None:
    """Parse a file using only the standard library.

    Return its archive member name and records, or None if the file is invalid.
    """
    member = None
    try:
        content = gzip.decompress(content) if path.endswith(".gz") else content
        if path.endswith(".tar.gz"):
            with tarfile.open(fileobj=io.BytesIO(content)) as archive:
                file_names = [entry.name for entry in archive if entry.isfile()]
                (member,) = (
                    name for name in file_names if PurePosixPath(name).name[:2] != "._"
                )
                content = archive.extractfile(member).read()
        if path.endswith(".json.gz"):
            return member, [json.loads(line.decode()) for line in io.BytesIO(content)]
        records = list(csv.DictReader(io.StringIO(content.decode(), newline="")))
    except (EOFError, OSError, ValueError, zlib.error):
        return None
    cleaned = [
        {k: None if v in NULL_TOKENS else v for k, v in row.items()} for row in records
    ]
    return (member, cleaned) if path.endswith((".csv", ".gz")) else None


def parse_utc_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text).astimezone(timezone.utc).replace(
        tzinfo=None
    )


@pytest.fixture(scope="module")
def plainly_read(data_dir):
    """Return the expected record counts and dataset rows, parsed by the reference reader."""
    expected = {"counts": [], "consumers": [], "assignments": [], "orders": []}
    for file in pq.read_table(Path(data_dir) / "source_files.parquet").to_pylist():
        path = file["file_path"]
        member, records = reference_read_file(path, file["file_bytes"]) or (None, None)
        expected["counts"].append((path, None if records is None else len(records)))
        for row_no, record in enumerate(records or [], start=1):
            if file["dataset"] == "consumers":
                active = {"true": True, "false": False}.get(
                    str(record["active"]).lower()
                )
                created_at = parse_utc_timestamp(record["created_at"])
                values = (
                    record["customer_id"],
                    active,
                    created_at,
                    record["customer_name"],
                )
            elif file["dataset"] == "assignments":
                values = member, record["customer_id"], record["is_target"]
            else:
                values = map(record.get, RETAINED_ORDER_JSON_SCHEMA.names)
            expected[file["dataset"]].append((path, row_no, *values))
    return expected


def test_standard_delivery_scans_match_reference(spark, data_dir, plainly_read):
    manifest_df = ingest.source_file_manifest(spark, data_dir)
    assert_same_rows(
        manifest_df.select("file_path", "n_records"), plainly_read["counts"]
    )
    assert_same_rows(
        ingest.scan_consumer_files(spark, data_dir), plainly_read["consumers"]
    )
    assert_same_rows(
        ingest.scan_assignment_files(spark, data_dir), plainly_read["assignments"]
    )
    assert_same_rows(ingest.scan_order_files(spark, data_dir), plainly_read["orders"])


@pytest.mark.usefixtures("either_size")
def test_standard_delivery_ingest_matches_reference(spark, data_dir, plainly_read):
    expected = [
        (
            customer_id,
            arm,
            active,
            created_at,
            order_id,
            merchant_id,
            order_time,
            amount,
            parse_timestamp("2025-03-01").date(),
        )
        for _, _, order_id, customer_id, merchant_id, order_time, amount in plainly_read[
            "orders"
        ]
        for _, _, consumer_id, active, created_at, _ in plainly_read["consumers"]
        if customer_id is not None and consumer_id == customer_id
        for arm in [
            row[4] for row in plainly_read["assignments"] if row[3] == customer_id
        ]
        or [None]
    ]
    assert_same_rows(ingest.ingest_source_files(spark, data_dir), expected)


def test_standard_delivery_lift_matches_reference(
    spark, data_dir, plainly_read, tmp_path
):
    reference_dir = write_data_folder(
        tmp_path,
        consumers=[row[2:] for row in plainly_read["consumers"]],
        ab_assignments=[row[3:] for row in plainly_read["assignments"]],
        delivery_orders=[
            (record_no, *row[2:5], parse_utc_timestamp(row[5]), row[6])
            for record_no, row in enumerate(plainly_read["orders"])
        ],
    )
    lift_df = experiment.files_to_verdict(spark, data_dir)
    assert_matches_sql(lift_df, sql.load_sql("ab_lift"), reference_dir)
