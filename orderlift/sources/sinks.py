"""Writers for tables and reports. Each output has its own folder, which a rerun overwrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderlift import filesystem


def write_parquet(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> str:
    """Write a table as Parquet to ``folder/name`` and return the path."""
    path = _table_path(folder, name)
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return path


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write a report as CSV with a header, preserving strings exactly, and return the path."""
    path = _table_path(folder, name)
    df.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return path


def write_gzipped_lines(lines: DataFrame, folder: str, name: str) -> str:
    """Write a single string column verbatim as gzipped text and return the path."""
    path = _table_path(folder, name)
    lines.write.mode("overwrite").text(path, compression="gzip", lineSep="\n")
    return path


def _table_path(folder: str, name: str) -> str:
    # Overwrite mode deletes the target, so the name must not resolve to the folder or escape it.
    if any(part in ("", ".", "..") for part in name.split("/")):
        raise ValueError(f"not a table name: {name!r}")
    return filesystem.join(folder, name)
