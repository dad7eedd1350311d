"""A versioned, merge-on-read Parquet table that supports incremental writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hazardloom.errors import DataValidationError
from hazardloom.operators.records import first_row_per_key
from hazardloom.sources import storage

VERSION_COLUMN = "version"

MergeFunction = Callable[[DataFrame], DataFrame]


class Commit(NamedTuple):
    version: int
    is_snapshot: bool
    label: str


def merge_latest_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return an upsert merge function that keeps the latest row for each key."""
    return lambda df: first_row_per_key(
        df.withColumn(VERSION_COLUMN, -col(VERSION_COLUMN)), keys, VERSION_COLUMN
    )


class VersionedTable:
    """A table that writes each commit to its own version partition and publishes it with an empty marker file.

    An interrupted write leaves the table unchanged, and a regular commit writes only the changed rows. Reads apply
    ``merge`` to the committed rows, including their ``version`` column; without ``merge`` the table is append-only.
    Every ``compact_every`` versions, compaction writes a merged snapshot and earlier versions are no longer read.
    Concurrent writers are not supported. Old versions are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: MergeFunction | None = None,
        compact_every: int = 16,
    ) -> None:
        self._spark = spark
        self._path = str(path)
        self._merge = merge
        self._compact_every = compact_every

    def commits(self) -> list[Commit]:
        marker_parts = (
            name.split("-", 2)
            for name in storage.list_names(
                self._spark, storage.join(self._path, "_commits")
            )
        )
        return [
            Commit(int(version), commit_type == "snapshot", unquote(label))
            for version, commit_type, label in marker_parts
        ]

    def read(self) -> DataFrame:
        active_commits = self._since_snapshot(self.commits())
        if not active_commits:
            raise DataValidationError(f"Nothing has been stored at {self._path} yet.")
        df = self._read_versions(active_commits)
        return (
            self._merge(df) if self._merge and len(active_commits) > 1 else df
        ).drop(VERSION_COLUMN)

    def obsolete_folders(self) -> list[str]:
        """Return superseded version directories, which a retention job can delete once their readers have finished."""
        commits = self.commits()
        return [
            self._folder(commit)
            for commit in commits[: len(commits) - len(self._since_snapshot(commits))]
        ]

    def commit(
        self, changes_df: DataFrame, version: int | None = None, label: str = ""
    ) -> bool:
        """Commit a batch of pre-merged changes. Return False without writing if ``version`` is not the newest."""
        commits = self.commits()
        active_commits = self._since_snapshot(commits)
        version = self._next_version(commits) if version is None else version
        should_compact = (
            self._merge is not None and len(active_commits) >= self._compact_every
        )
        if should_compact:
            combined_df = self._read_versions(active_commits).unionByName(
                changes_df.withColumn(VERSION_COLUMN, lit(version))
            )
            changes_df = self._merge(combined_df).select(*changes_df.columns)
        return self._write(changes_df, Commit(version, should_compact, label), commits)

    def _write(
        self, df: DataFrame, commit: Commit, previous_commits: Sequence[Commit]
    ) -> bool:
        if commit.version < self._next_version(previous_commits):
            return False
        df.write.mode("overwrite").parquet(self._folder(commit))
        commit_type = "snapshot" if commit.is_snapshot else "changes"
        marker = f"{commit.version:012d}-{commit_type}-{quote(commit.label, safe='')}"
        storage.write_bytes(self._spark, storage.join(self._path, "_commits", marker))
        return True

    def _folder(self, commit: Commit) -> str:
        return storage.join(self._path, f"{VERSION_COLUMN}={commit.version}")

    def _read_versions(self, commits: Sequence[Commit]) -> DataFrame:
        return self._spark.read.option("basePath", self._path).parquet(
            *map(self._folder, commits)
        )

    @staticmethod
    def _next_version(commits: Sequence[Commit]) -> int:
        return commits[-1].version + 1 if commits else 0

    @staticmethod
    def _since_snapshot(commits: list[Commit]) -> list[Commit]:
        return commits[
            max(
                (index for index, commit in enumerate(commits) if commit.is_snapshot),
                default=0,
            ) :
        ]
