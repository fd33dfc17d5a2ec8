"""Test helpers for building inputs and inspecting results."""

from __future__ import annotations

import gzip
import io
import json
import tarfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlift import filesystem
from orderlift.sources.tables import SCHEMAS


def parse_timestamp(text: str | None) -> datetime | None:
    """Parse an ISO 8601 timestamp, passing ``None`` through."""
    return None if text is None else datetime.fromisoformat(text)


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Create an Arrow table from rows, padding short rows with nulls."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from rows and a DDL string or ``StructType`` schema."""
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, parsed_schema), parsed_schema)


def write_data_folder(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to ``folder`` as Parquet; unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def create_tar_gz(members: Mapping[str, bytes | None]) -> bytes:
    """Build a tar.gz archive from a name-to-content mapping; ``None`` creates a directory."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in members.items():
            member = tarfile.TarInfo(name)
            member.type = tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            member.size = len(content or b"")
            archive.addfile(member, io.BytesIO(content or b""))
    return gzip.compress(buffer.getvalue())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string (the initial plan if ``df`` has not been executed)."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> list[dict]:
    """Run ``action`` with a dedicated event log and return its per-task metrics."""
    log_dir.mkdir()
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "step", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    (log_file,) = log_dir.rglob("events_*")
    task_metrics = (
        event.get("Task Metrics")
        for event in map(json.loads, log_file.read_text().splitlines())
    )
    return [metrics for metrics in task_metrics if metrics]


def count_rows_read(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Run ``action`` and return the total number of rows read by its scans."""
    task_metrics = collect_task_metrics(spark, action, log_dir)
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def paths_for_large_data(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small tables: no broadcast joins, many blocks, hot keys."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with (
        mock.patch.multiple(
            "orderlift.operators.skew", SAMPLE_FRACTION=1.0, MIN_HOT_ROWS=3
        ),
        mock.patch.multiple(
            "orderlift.sources.tables", LINES_PER_TASK=1, FILES_PER_TASK=1
        ),
        mock.patch("orderlift.sources.unpack.BLOCK_CHARS", 100),
        settings(spark, conf_overrides),
    ):
        yield


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_marker(path_part: str) -> Iterator[None]:
    """Simulate a crash after a job writes its data but before it writes the completion marker."""
    original_touch = filesystem.touch

    def touch_or_crash(spark: SparkSession, path: str) -> None:
        if path_part in path:
            raise SimulatedCrash(path)
        original_touch(spark, path)

    with mock.patch.object(filesystem, "touch", touch_or_crash):
        yield
