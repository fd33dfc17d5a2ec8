"""Test the CLI end to end against files on disk."""

from __future__ import annotations

import gzip

import pyarrow.parquet as pq
import pytest

from orderlift import cli
from orderlift.queries import experiment, sql
from tests.compare import assert_matches_sql, assert_same_rows, run_sql


@pytest.fixture
def run(spark, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main([*map(str, args), "--out", out.path])


@pytest.fixture
def feed_file(small_dir, tmp_path):
    lines = pq.read_table(f"{small_dir}/order_feed.parquet").sort_by("line_no")[
        "line_text"
    ]
    path = tmp_path / "feed.json.gz"
    path.write_bytes(gzip.compress("\n".join(lines.to_pylist()).encode()))
    return path


def test_run_produces_verdict_from_source_files(
    spark, run, out, small_dir, tmp_path, caplog
):
    for file in pq.read_table(f"{small_dir}/source_files.parquet").to_pylist():
        path = tmp_path / file["dataset"] / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_bytes"])
    # Simulate an interrupted upload.
    (tmp_path / "consumers" / "upload.csv.tmp").write_text("customer_id\nunfinish")
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("consumers", "assignments", "orders")
    ]

    run("run", *path_args, "--reports", "arm_balance")
    run("cohort-orders")

    assert "unknown_format" in caplog.text
    assert_same_rows(
        out.read("reports/verdict"), experiment.files_to_verdict(spark, small_dir)
    )
    cohort_df = out.read("cohort_orders").select("customer_id").distinct()
    assert_same_rows(cohort_df, out.read("cohort_ids"))


def test_analyse_with_swapped_arms_and_sorted_output(run, out, small_dir):
    run("ingest-tables", "--data-dir", small_dir)
    run("analyse", "--control=target", "--target=control", "--sorted", "--reports")
    orders = pq.read_table(
        out.path_of("enriched_orders"), columns=["customer_id", "order_ts"]
    )
    assert orders == orders.sort_by(
        [("customer_id", "descending"), ("order_ts", "ascending")]
    )
    swapped_df = out.read("reports/verdict").selectExpr(
        "metric", "n_control AS n", "-t_stat AS t"
    )
    statement = (
        f"SELECT metric, n_target AS n, t_stat AS t FROM ({sql.load_sql('ab_lift')})"
    )
    assert_matches_sql(swapped_df, statement, small_dir)


def test_extract(run, out, small_dir, feed_file):
    allowlist_path = f"{small_dir}/consumers.parquet"
    run("extract", "--input", feed_file, "--allowed-ids", allowlist_path, "--cap", 25)
    statement = f"""
        SELECT order_id, order_total_amount
        FROM ({sql.load_sql("feed_orders")}) SEMI JOIN consumers USING (customer_id)
        ORDER BY line_no LIMIT 25
    """
    extract_df = out.read("orders_extract").select("order_id", "order_total_amount")
    assert_matches_sql(extract_df, statement, small_dir)


def test_strict_load_and_load_check(run, out, tmp_path, capsys):
    orders_path = tmp_path / "orders.json"
    allowlist_path = tmp_path / "allowed.csv"
    orders_path.write_text(
        '{"order_id":"a","customer_id":7}\n{"order_id":"b","customer_id":"8"}\n'
    )
    allowlist_path.write_text("customer_id\n7\n")
    run("load-orders", "--input", orders_path, "--allowed-ids", allowlist_path)
    assert_same_rows(out.read("orders").select("order_id", "customer_id"), [("a", "7")])

    cli.main(["load-check", "--input", str(orders_path), "--schema", "customer_id int"])
    assert "|2|1|" in capsys.readouterr().out.replace(" ", "")


def test_refresh(run, small_dir, capsys):
    run("refresh", "--data-dir", small_dir)
    _, expected_rows = run_sql(sql.load_sql("audience_orders"), small_dir)
    assert f"|true|{len(expected_rows)}|" in capsys.readouterr().out.replace(" ", "")


def test_upsert(run, small_dir, feed_file, capsys):
    run("upsert", "--input", feed_file, "--start-from", small_dir)
    assert "inserted" in capsys.readouterr().out


def test_stream(spark, run, out, small_dir, tmp_path):
    orders_df = spark.read.parquet(f"{small_dir}/delivery_orders.parquet")
    orders_df.repartition(2).write.parquet(str(tmp_path / "inbox"))
    run("stream", "recency", "--inbox", tmp_path / "inbox", "--max-files", 1)
    recency_df = cli.CustomerRecency(out).result()
    assert_matches_sql(recency_df, sql.load_sql("stream_customer_recency"), small_dir)


def test_stream_lift_requires_data_dir(spark, run, out, small_dir, tmp_path):
    inbox = tmp_path / "inbox"
    spark.read.parquet(f"{small_dir}/delivery_orders.parquet").write.parquet(str(inbox))
    with pytest.raises(SystemExit, match="needs --data-dir"):
        run("stream", "lift", "--inbox", inbox)
    run("stream", "lift", "--inbox", inbox, "--data-dir", small_dir)
    verdict_df = out.read("verdict").drop("kind", "version")
    assert_matches_sql(verdict_df, sql.load_sql("ab_lift"), small_dir)


def test_query(run, out, small_dir):
    run("query", "migration_matrix", "--data-dir", small_dir)
    assert_matches_sql(
        out.read("migration_matrix"), sql.load_sql("migration_matrix"), small_dir
    )


def test_query_parameters(run, out, small_dir):
    run("query", "ab_lift", "--data-dir", small_dir, "--set", "metrics=avg_ticket")
    assert_same_rows(out.read("ab_lift").select("metric"), [("avg_ticket",)])
    statement = f"SELECT min(customer_id) FROM ({sql.load_sql('known_orders')})"
    customer_id = run_sql(statement, small_dir)[1][0][0]
    run(
        "query",
        "lookup_customer",
        "--data-dir",
        small_dir,
        f"--set=customer_id={customer_id}",
    )
    assert_same_rows(
        out.read("lookup_customer").select("customer_id").distinct(), [(customer_id,)]
    )
    with pytest.raises(SystemExit, match="takes customer_id, not id"):
        run("query", "lookup_customer", "--data-dir", small_dir, "--set=id=7")


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "bootstrap_lift_interval" in capsys.readouterr().out
