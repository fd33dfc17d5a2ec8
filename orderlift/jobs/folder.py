"""Storage for a job's stage outputs, with support for resuming a run."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlift import filesystem
from orderlift.sources.sinks import write_csv, write_parquet

log = logging.getLogger(__name__)

StageBuilder = Callable[[], DataFrame]
Sink = Callable[[DataFrame, str, str], str]

MAX_LOGGED_ROWS = 20


@dataclass(frozen=True)
class JobFolder:
    """Writes each stage of a job under its name, overwriting the output of previous runs.

    If ``run_id`` is set, stages already completed by a run with the same id are reused instead.
    A stage is complete only if its marker file exists, which is written after the data is
    committed. Stages are passed as callables because even building a plan can trigger Spark jobs.
    """

    spark: SparkSession
    path: str
    run_id: str | None = None

    def table(self, name: str, build: StageBuilder) -> DataFrame:
        """Write a stage as Parquet and return the written table."""
        stage_df = self._save(name, build, write_parquet)
        reader = (
            self.spark.read
            if stage_df is None
            else self.spark.read.schema(stage_df.schema)
        )
        return reader.parquet(self.path_of(name))

    def report(self, name: str, build: StageBuilder) -> DataFrame:
        """Write a stage under ``reports/`` and log its first rows."""
        report_df = self.table(f"reports/{name}", build)
        if log.isEnabledFor(logging.INFO):
            rows = [f"  {row.asDict()}" for row in report_df.take(MAX_LOGGED_ROWS)]
            log.info(
                "%s, up to %d rows:\n%s",
                name,
                MAX_LOGGED_ROWS,
                "\n".join(rows) or "  none",
            )
        return report_df

    def export(self, name: str, build: StageBuilder) -> str:
        """Write a stage as CSV with a header and return its path."""
        self._save(name, build, write_csv)
        return self.path_of(name)

    def read(self, name: str) -> DataFrame:
        """Read a table written by this run or a previous one."""
        return self.spark.read.parquet(self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the output path of a stage."""
        return filesystem.join(self.path, name)

    def _save(self, name: str, build: StageBuilder, write: Sink) -> DataFrame | None:
        marker_path = filesystem.join(self.path_of(name), f"_FINISHED_{self.run_id}")
        if self.run_id and filesystem.exists(self.spark, marker_path):
            log.info("keeping the finished stage %s", name)
            return None
        stage_df = build()
        path = write(stage_df, self.path, name)
        if self.run_id:
            filesystem.touch(self.spark, marker_path)
        log.info("wrote %s", path)
        return stage_df


def compute_run_id(files: DataFrame, *settings: object) -> str:
    """Hash the job settings and all columns of ``files``, independent of row order."""
    checksum = F.bit_xor(F.xxhash64(*files.columns))
    files_summary = tuple(files.agg(F.count("*"), checksum).first())
    return hashlib.sha256(repr((files_summary, *settings)).encode()).hexdigest()[:16]
