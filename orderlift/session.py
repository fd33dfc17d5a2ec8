"""SparkSession setup for the CLI. Library functions use the session passed to them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(app_name: str) -> SparkSession:
    """Get or create a SparkSession with the Spark UI disabled."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    apply_defaults(spark, {"spark.sql.session.timeZone": "UTC"})
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Set each config default unless the caller or the cluster has already set that key."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
