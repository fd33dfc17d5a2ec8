"""Tests for batch job outputs, idempotency and crash recovery. All data is synthetic."""

from __future__ import annotations

import gzip
import json
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException

from orderlift import filesystem, schemas, workspace
from orderlift.jobs import extract, ingest, load_check, refresh, upsert
from orderlift.jobs.end_to_end import run_pipeline
from orderlift.jobs.folder import JobFolder
from orderlift.plans.audience import build_joined_orders
from orderlift.queries import sql
from orderlift.queries.catalog import QUERIES
from orderlift.sources.keyed_table import KeyedTable
from orderlift.sources.tables import read_inputs, read_table
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.odd_data import write_edge_case_folder
from tests.support import (
    SimulatedCrash,
    get_physical_plan,
    stopped_before_marker,
    table,
    write_data_folder,
)

DAY = date(2025, 3, 1)


def list_data_files(directory):
    return {path for path in Path(directory).rglob("part-*")}


def test_pipeline_resumes_after_crash(spark, small_dir, tmp_path):
    files_df = read_table(spark, small_dir, "source_files")
    baseline_store, crashed_store = (
        JobFolder(spark, str(tmp_path / name)) for name in ("whole", "broken")
    )
    expected_df = run_pipeline(files_df, baseline_store.path, DAY)

    with stopped_before_marker("/audience_orders/"), pytest.raises(SimulatedCrash):
        run_pipeline(files_df, crashed_store.path, DAY)
    uncommitted_files = list_data_files(crashed_store.path_of("audience_orders"))
    committed_files = list_data_files(crashed_store.path) - uncommitted_files
    for path in uncommitted_files:
        path.write_bytes(b"half a file")

    assert_same_rows(run_pipeline(files_df, crashed_store.path, DAY), expected_df)
    assert committed_files <= list_data_files(crashed_store.path)
    for name in (
        "audience",
        "orders",
        "audience_orders",
        "enriched_orders",
        "cohort_ids",
    ):
        assert_same_rows(crashed_store.read(name), baseline_store.read(name))

    files_before_rerun = list_data_files(crashed_store.path)
    run_pipeline(files_df, crashed_store.path, DAY)
    assert list_data_files(crashed_store.path) == files_before_rerun
    no_orders_result_df = run_pipeline(
        files_df.filter("dataset <> 'orders'"), crashed_store.path, DAY
    )
    assert not list_data_files(crashed_store.path) & files_before_rerun
    assert_same_rows(
        no_orders_result_df.select("n_target", "significant"), [(0, False)] * 2
    )


def test_pipeline_fails_on_unparseable_order_timestamp(spark, out):
    order = json.dumps({"customer_id": "c1", "order_created_at": "yesterday"}).encode()
    rows = [
        ("c.csv", "consumers", b"customer_id\nc1"),
        ("o.json.gz", "orders", gzip.compress(order)),
    ]
    with pytest.raises(PySparkException, match="not an ISO 8601 instant: yesterday"):
        run_pipeline(table(spark, rows, schemas.SOURCE_FILES_SCHEMA), out.path, DAY)


@pytest.fixture
def feed(spark):
    """Return ten orders and a truncated line. Even lines belong to the allowlisted customer."""
    common_fields = {"cpf": "000", "origin_platform": "WEB"}
    orders = (
        {"customer_id": f"c{line_no % 2}", **common_fields} for line_no in range(1, 11)
    )
    return table(
        spark,
        enumerate([*map(json.dumps, orders), '{"cut'], start=1),
        schemas.ORDER_FEED_SCHEMA,
    )


@pytest.fixture
def allowed(spark):
    return table(spark, [("c0",), ("c0",), (None,)], "customer_id string")


def test_extract_filters_before_applying_row_limit(feed, allowed, out):
    extract.extract_orders(feed, allowed, out, DAY, cap=None)
    saved_df = extract.extract_orders(
        feed, allowed, out, DAY, drop=["cpf", "customer_id"], cap=4
    )
    assert not {"cpf", "customer_id"} & set(saved_df.columns)
    assert_same_rows(
        out.read(extract.EXTRACT).select(
            "line_no", "origin_platform", "ingestion_date"
        ),
        [(line_no, "WEB", "2025-03-01") for line_no in (2, 4, 6, 8)],
    )


def test_extract_writes_nothing_when_no_rows_match(feed, allowed, out):
    assert extract.extract_orders(
        feed, allowed.filter("customer_id IS NULL"), out, DAY
    ).isEmpty()
    assert not Path(out.path).exists()


def test_strict_load_applies_line_limit_before_validating_and_filtering(
    feed, allowed, out
):
    loaded_df = extract.load_orders(feed, allowed, out, DAY, max_lines=4)
    assert_same_rows(
        loaded_df.select("line_no", "ingestion_date"), [(2, DAY), (4, DAY)]
    )
    with pytest.raises(PySparkException, match="not one JSON object"):
        extract.load_orders(feed, allowed, out, DAY)


def test_load_and_extract_keep_undeclared_fields(spark, allowed, out):
    orders = [
        {"cpf": "000", "record_no": 7, "price": 1, "coupon": "A", "Line_no": 9},
        {"price": 2.5, "coupon": {"code": "B"}, "gift.wrap": True, "unfilled": None},
    ]
    lines = (json.dumps({"customer_id": "c0"} | order) for order in orders)
    feed_df = table(spark, enumerate(lines, start=1), schemas.ORDER_FEED_SCHEMA)
    for load in (extract.load_orders, extract.extract_orders):
        saved_df = load(feed_df, allowed, out, DAY).drop(
            *schemas.RETAINED_ORDER_JSON_SCHEMA.names, extract.INGESTION_DATE_COLUMN
        )
        assert saved_df.columns[1:] == [
            "other_fields",
            "coupon",
            "gift.wrap",
            "price",
            "record_no",
        ]
        assert sorted(map(tuple, saved_df.collect())) == [
            (1, {"Line_no": ("number", "9")}, "A", None, 1.0, 7),
            (2, {}, '{"code":"B"}', True, 2.5, None),
        ]


def test_feed_fields_are_saved_with_their_json_types(spark, data_dir):
    known_customers_query = f"FROM ({sql.load_sql('parse_order_feed')}) SEMI JOIN consumers USING (customer_id)"
    expected_line_nos = {row[0] for row in run_sql(known_customers_query, data_dir)[1]}
    json_types = {str: "string", bool: "boolean", list: "array", dict: "object"}
    expected = {
        (line_no, name): (json_types.get(type(value), "number"), value)
        for line_no, line in read_table(spark, data_dir, "order_feed").collect()
        if line_no in expected_line_nos
        for name, value in json.loads(line).items()
        if value is not None and name not in schemas.PII_OR_UNUSED_FIELDS
    }
    actual = {}
    fields_df = QUERIES["ingest_all_fields"](spark, data_dir)
    for line_no, name, json_type, *values, ingestion_date in fields_df.collect():
        (value,) = (value for value in values if value is not None)
        assert ingestion_date == DAY and (line_no, name) not in actual
        actual[line_no, name] = json_type, (
            value if json_type in ("string", "number") else json.loads(value)
        )
    assert actual == expected


def test_load_check_repartitions_before_parsing(spark, tmp_path):
    (tmp_path / "a.json.gz").write_bytes(gzip.compress(b'{"price":NaN}\n'))
    counts_df = load_check.check_load(spark, str(tmp_path), partitions=3)
    plan = get_physical_plan(counts_df)
    assert plan.index("from_json") < plan.index("RoundRobinPartitioning(3)")
    assert_same_rows(counts_df, [(1, 0, 0, 0, 1)])


def test_key_violations_report_source_file_and_row(spark, tmp_path):
    order = {
        "customer_id": "c1",
        "merchant_id": "m",
        "order_id": "o",
        "order_created_at": "t",
    }
    orders = [
        order,
        order | {"cpf": "000"},
        order | {"order_id": None},
        {"customer_id": "c9"},
    ]
    files = [
        (
            "c.csv",
            "consumers",
            b"customer_id,active,created_at\nc1,true,2024-01-01T00:00Z\n",
        ),
        ("a.csv", "assignments", b"customer_id,is_target\nc1,target\n,\n,\n"),
        ("b.csv", "assignments", b"is_target,customer_id\ncontrol,c1\ntarget,c1\n"),
        (
            "o.json.gz",
            "orders",
            gzip.compress("\n".join(map(json.dumps, orders)).encode()),
        ),
    ]
    assert_same_rows(
        QUERIES["ingest_key_violations"](
            spark, write_data_folder(tmp_path, source_files=files)
        ),
        [
            ("assignments", "a.csv", 1, "c1", "duplicates", None, 2),
            ("assignments", "b.csv", 2, "c1", "duplicates", None, 2),
            ("assignments", "a.csv", 2, None, "nulls", "customer_id,is_target", None),
            ("assignments", "a.csv", 3, None, "nulls", "customer_id,is_target", None),
            ("orders", "o.json.gz", 1, "c1", "duplicates", None, 2),
            ("orders", "o.json.gz", 2, "c1", "duplicates", None, 2),
            ("orders", "o.json.gz", 3, "c1", "nulls", "order_id", None),
        ],
    )


def test_upsert_recovers_from_crash_and_is_idempotent(spark, out, tmp_path):
    input_dir = write_edge_case_folder(tmp_path / "odd")
    orders_df, feed_df = (
        read_table(spark, input_dir, name) for name in ("delivery_orders", "order_feed")
    )
    upsert.initialize_orders_table(orders_df, out)
    with stopped_before_marker("version=1"), pytest.raises(SimulatedCrash):
        upsert.upsert_feed(feed_df, out)

    merged_df = upsert.upsert_feed(feed_df, out)
    assert_matches_sql(merged_df, sql.load_sql("upsert_orders"), input_dir)
    quarantine_query = f"""
        SELECT line_no, reason FROM ({sql.load_sql("order_feed_quarantine")})
        UNION ALL
        SELECT line_no, 'no_order_id' FROM ({sql.load_sql("feed_orders")}) WHERE order_id IS NULL
    """
    quarantined_df = out.read("set_aside/feed").select("line_no", "reason")
    assert_matches_sql(quarantined_df, quarantine_query, input_dir)
    assert (
        out.read("set_aside/stored").count()
        == orders_df.filter("order_id IS NULL").count()
    )

    rerun_df = upsert.upsert_feed(feed_df, out)
    assert_same_rows(rerun_df.drop("outcome"), merged_df.drop("outcome"))
    assert_same_rows(
        rerun_df.select("outcome").distinct(), [("unchanged",), ("untouched",)]
    )


def test_refresh_rewrites_only_affected_customers_and_is_idempotent(
    spark, out, small_dir
):
    joined_df = build_joined_orders(read_inputs(spark, small_dir), DAY)
    history_df, delivery_df = (
        joined_df.filter(f"hash(record_no) % 9 {condition}")
        for condition in ("<> 0", "= 0")
    )
    refresh.apply_delivery(history_df, out)
    with stopped_before_marker("version=1"), pytest.raises(SimulatedCrash):
        refresh.apply_delivery(delivery_df, out)
    for _ in range(2):
        refreshed_df = refresh.apply_delivery(delivery_df, out)
        assert_matches_sql(
            refreshed_df.drop("refreshed"), sql.load_sql("enrich_orders"), small_dir
        )
    rewritten_df = out.read("enriched_history/kind=changes/version=2")
    assert_same_rows(
        *(df.select("customer_id").distinct() for df in (rewritten_df, delivery_df))
    )


def test_keyed_table_preserves_upserts_across_compaction(spark, tmp_path):
    schema = schemas.struct(k=schemas.STRING, v=schemas.LONG)
    keyed_table = KeyedTable(spark, str(tmp_path), ["k"], schema, max_folders=4)
    assert keyed_table.read().isEmpty()
    expected = []
    for version, keys in enumerate(
        [["a", "a", "b"], [None, "a"], [], ["c", "c"], [None, "b"]]
    ):
        rows = [(key, version) for key in keys]
        keyed_table.upsert(table(spark, rows, schema), version)
        keyed_table.upsert(table(spark, [("repeat", -1)], schema), version)
        expected = [row for row in expected if row[0] not in keys] + rows
        assert_same_rows(keyed_table.read(), expected)
    version_dirs = {Path(file).parent.name for file in keyed_table.read().inputFiles()}
    assert version_dirs == {"version=3", "version=4"}


def test_small_deltas_are_compacted_without_rewriting_large_base(spark, tmp_path):
    base_df = spark.range(50_000).selectExpr("id AS k", "xxhash64(id) AS v")
    writer = KeyedTable(spark, str(tmp_path), ["k"], base_df.schema, max_folders=3)
    writer.replace(base_df)
    for version in range(1, 5):
        writer.upsert(
            table(spark, [(0, version), (version, version)], base_df.schema), version
        )
    current_df = KeyedTable(spark, str(tmp_path), ["k"], base_df.schema).read()
    version_dirs = {
        str(Path(file).parent).split("kind=")[1] for file in current_df.inputFiles()
    }
    assert version_dirs == {"full/version=0", "since_1/version=4"}
    assert_same_rows(
        current_df.filter("k < 5"), [(0, 4), (1, 1), (2, 2), (3, 3), (4, 4)]
    )
    assert current_df.count() == 50_000


def test_temp_directory_is_registered_for_deletion_on_exit(spark):
    temp_dir = Path(workspace.new_temp_path(spark, "copies")).parent
    fs, hadoop_path = filesystem._get_filesystem_and_path(spark, str(temp_dir))
    assert not list(temp_dir.iterdir())
    assert fs.cancelDeleteOnExit(hadoop_path)


def test_materialize_writes_to_checkpoint_directory(spark):
    (file,) = workspace.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local[2]"])
def test_only_local_mode_falls_back_to_temp_directory(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    if master == "local[2]":
        workspace.get_shared_folder(session)
        session.sparkContext.setCheckpointDir.assert_called_once()
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_shared_folder(session)
