"""Idempotent upserts on plain Parquet that write only the changed rows."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from orderlift import filesystem
from orderlift.operators.joins import join_lookup, semi_join, prefilter_by_keys
from orderlift.schemas import LONG
from orderlift.sources.sinks import write_parquet

_COMMIT_MARKER = "_FINISHED"
_COMMIT_MARKER_PATTERN = re.compile(
    rf"/kind=(?P<kind>\w+)/version=(?P<version>\d+)/{_COMMIT_MARKER}$"
)


def _version_folder(kind: str, version: int | str) -> str:
    return f"kind={kind}/version={version}"


def _first_version(kind: str, version: int) -> int:
    """Return the earliest version that a folder covers."""
    return int({"full": 0, "changes": version}.get(kind, kind.removeprefix("since_")))


def _update_active_folders(
    active_folders: dict[int, str], kind: str, version: int
) -> dict[int, str]:
    """Return the active folders after adding a new one and dropping those it supersedes."""
    start_version = _first_version(kind, version)
    return {
        v: folder_kind for v, folder_kind in active_folders.items() if v < start_version
    } | {version: kind}


@dataclass
class KeyedTable:
    """A merge-on-read table in which each upsert replaces all rows for the keys it contains.

    An upsert writes a ``kind=changes/version=N`` folder followed by a commit marker. Readers ignore
    uncommitted folders and take each key from its latest version. An interrupted upsert therefore
    has no effect, and a retry of a committed version is skipped.

    Once ``max_folders`` are active, the newest are compacted. An older folder is included only if
    their combined size is comparable to its own. Superseded folders are no longer read and can be
    left to the storage retention policy.

    Only one writer is supported at a time, which allows it to cache the folder listing.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType
    max_folders: int = 32
    _writers_view: dict[int, str] | None = field(default=None, init=False, repr=False)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max(self._in_use(), default=-1) + 1

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally limited to the keys in ``matching``."""
        folders = self._paths(self._in_use())
        if matching is None or not folders:
            return self._merged(folders)
        candidate_df = prefilter_by_keys(self._scan(folders), matching, self.keys)
        latest_df = (
            self._newest(candidate_df, candidate_df)
            if len(folders) > 1
            else candidate_df
        )
        matched_df = semi_join(latest_df, matching, self.keys, match_nulls=True)
        return matched_df.select(*self.schema.names)

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by the upsert with the given version."""
        return self._merged(self._paths({version: "changes"}))

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert rows by key, unless this version is already committed."""
        if version >= self.next_version():
            self._write(df, "changes", version)
        if len(self._in_use()) >= max(self.max_folders, 2):
            self._compact()

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the whole table, unless ``version`` is given and already committed."""
        next_version = self.next_version()
        if version is None or version >= next_version:
            self._write(df, "full", version or next_version)

    def _compact(self) -> None:
        active_folders = self._in_use()
        folders = self._paths(active_folders)
        sizes = [filesystem.size(self.spark, folder) for folder in folders]
        start = len(folders) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        kind = f"since_{list(active_folders)[start - 1] + 1}" if start else "full"
        self._write(self._merged(folders[start:]), kind, max(active_folders))

    def _merged(self, folders: Sequence[str]) -> DataFrame:
        # Rows in the last folder are never superseded, so only earlier folders need the join.
        df = self._scan(folders[-1:])
        if len(folders) > 1:
            earlier_df = self._newest(self._scan(folders[:-1]), self._scan(folders[1:]))
            df = earlier_df.select(*df.columns).union(df)
        return df.select(*self.schema.names)

    def _newest(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_versions = changes_df.groupBy(*self.keys).agg(
            F.max("version").alias("_newest")
        )
        df = join_lookup(df, latest_versions, self.keys, "left", match_nulls=True)
        return df.filter(F.col("version") == F.coalesce("_newest", "version"))

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        active_folders = self._in_use()
        typed_df = df.select(
            *(F.col(column.name).cast(column.dataType) for column in self.schema)
        )
        folder = write_parquet(typed_df, self.path, _version_folder(kind, version))
        filesystem.touch(self.spark, filesystem.join(folder, _COMMIT_MARKER))
        self._writers_view = _update_active_folders(active_folders, kind, version)

    def _in_use(self) -> dict[int, str]:
        """Map version to kind for each committed, non-superseded folder, in version order."""
        if self._writers_view is not None:
            return self._writers_view
        marker_glob = filesystem.join(
            self.path, _version_folder("*", "*"), _COMMIT_MARKER
        )
        matches = map(
            _COMMIT_MARKER_PATTERN.search, filesystem.glob(self.spark, marker_glob)
        )
        commits = [(match["kind"], int(match["version"])) for match in matches]
        active_folders: dict[int, str] = {}
        # Within a version, the folder covering the widest version range was written last.
        for kind, version in sorted(
            commits, key=lambda commit: (commit[1], -_first_version(*commit))
        ):
            active_folders = _update_active_folders(active_folders, kind, version)
        return active_folders

    def _paths(self, kind_by_version: dict[int, str]) -> list[str]:
        return [
            filesystem.join(self.path, _version_folder(kind, v))
            for v, kind in kind_by_version.items()
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("version", LONG)])
        if not folders:
            null_cols = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
