"""Store intermediate tables in the cluster's shared directory, so they survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from orderlift import filesystem

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlift-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory that is deleted when the application exits."""
    parent_dir = filesystem.join(get_shared_folder(spark), "orderlift")
    return filesystem.join(filesystem.create_temp_dir(spark, parent_dir), label)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    This truncates the lineage, freezes any values that depend on partitioning, and gives the
    optimizer accurate size statistics. The files are deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, "scratch")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
