"""Parquet tables with atomic commits.

Every write goes to new ``commit=<number>`` folders and becomes visible only once its empty marker
file exists in ``_commits``. Files are never overwritten or deleted, so readers never see a partial
write and an interrupted write leaves the table unchanged. A write may have a label, such as a
micro-batch ID; repeating a label is a no-op, which makes replays idempotent. A table supports only
one writer at a time.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from feedflow.operators.joins import anti_join_stored
from feedflow.operators.pick import last_by
from feedflow.storage import files, hours


class Commit(NamedTuple):
    """A completed write that supersedes all earlier commits numbered ``since`` or higher."""

    number: int
    since: int
    times_merged: int
    label: str

    @classmethod
    def named(cls, marker_name: str) -> Commit:
        *numbers, label = marker_name.split("_", 3)
        return cls(*map(int, numbers), label)

    @property
    def is_append(self) -> bool:
        return self.since == self.number


def _get_active_commits(commits: Sequence[Commit]) -> list[Commit]:
    """Return the commits that have not been superseded."""
    active_commits: list[Commit] = []
    for commit in sorted(commits):
        while active_commits and active_commits[-1].number >= commit.since:
            active_commits.pop()
        active_commits.append(commit)
    return active_commits


def _find_commit_by_label(commits: Sequence[Commit], label: str) -> Commit | None:
    return next((commit for commit in commits if label and commit.label == label), None)


class Table:
    """A table that supports appends and full overwrites.

    Consecutive small commits are merged using tiered compaction, so a table that receives a batch
    every minute for a year is still read from fewer than a hundred folders.
    """

    COMMITS_PER_MERGE = 24

    def __init__(self, spark: SparkSession, root: str, schema: str | StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return sorted(
            map(Commit.named, files.list_names(self.spark, f"{self.root}/_commits"))
        )

    def find(self, label: str) -> Commit | None:
        """Return the commit with the given ``label``, if any."""
        return _find_commit_by_label(self.commits(), label) if label else None

    def append(self, rows: DataFrame, label: str = "") -> Commit:
        """Append ``rows`` to the table."""
        commits = self.commits()
        return _find_commit_by_label(commits, label) or self._commit(
            rows, self._merged(commits), label
        )

    def append_unseen(
        self,
        rows: DataFrame,
        key: Sequence[str],
        time_column: str | None = None,
        label: str = "",
    ) -> DataFrame:
        """Append and return the rows whose key is not in the table. ``rows`` must be distinct.

        Pass a ``time_column`` whose value is the same across duplicates to scan only the matching
        time range of the table.
        """
        commit = self.find(label) or self.append(
            anti_join_stored(rows, self.read(), key, time_column), label
        )
        return self.read_commit(commit)

    def replace(self, rows: DataFrame, label: str = "") -> Commit:
        """Overwrite the table with ``rows``."""
        commits = self.commits()
        return _find_commit_by_label(commits, label) or self._commit(
            rows, commits, label, since=0
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._combine(_get_active_commits(self.commits()))

    def read_commit(self, commit: Commit) -> DataFrame:
        """Read the rows written by one commit."""
        return self._combine([commit])

    def superseded(self) -> list[str]:
        """Return the folders of superseded or interrupted writes, for a retention job to delete.

        Readers of older snapshots may still be using them.
        """
        commits, folders = self.commits(), self._folders()
        latest_number = commits[-1].number if commits else 0
        candidates = {
            folder
            for folder in folders
            if _parse_commit_number(folder) <= latest_number
        }
        return sorted(candidates - set(_get_active_folders(folders, commits)))

    def _commit(
        self,
        rows: DataFrame,
        history: Sequence[Commit],
        label: str = "",
        since: int | None = None,
        times_merged: int = 0,
    ) -> Commit:
        # Commit numbers are timestamp-based, so an interrupted write's folders are never reused.
        number = max(time.time_ns() // 1000, history[-1].number + 1 if history else 0)
        self._write(rows.select(*self.schema.names).to(self.schema), number)
        commit = Commit(number, number if since is None else since, times_merged, label)
        files.create_marker(
            self.spark, f"{self.root}/_commits/{'_'.join(map(str, commit))}"
        )
        return commit

    def _merged(self, commits: list[Commit]) -> list[Commit]:
        """Run any pending compactions and return the updated list of all commits."""
        while True:
            deltas = [commit for commit in _get_active_commits(commits) if commit.since]
            group = deltas[-self.COMMITS_PER_MERGE :]
            if (
                len(group) < self.COMMITS_PER_MERGE
                or group[0].times_merged != group[-1].times_merged
            ):
                return commits
            compacted_df = self._combine(group).hint("rebalance")
            since = group[0].since
            commits = [
                *commits,
                self._commit(
                    compacted_df, commits, "", since, group[0].times_merged + 1
                ),
            ]

    def _write(self, rows: DataFrame, number: int) -> None:
        rows.write.parquet(f"{self.root}/commit={number}")

    def _folders(self) -> list[str]:
        return files.glob(self.spark, f"{self.root}/commit=*")

    def _combine(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan(commits).drop("commit")

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        folders = [f"{self.root}/commit={commit.number}" for commit in commits]
        return self._read_folders(folders, list(self.schema))

    def _read_folders(
        self, folders: Sequence[str], fields: Sequence[StructField]
    ) -> DataFrame:
        schema = StructType([*fields, StructField("commit", LongType())])
        if not folders:
            return files.create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.root)
            .parquet(*folders)
        )


class KeyedTable(Table):
    """A merge-on-read table. Writes store only changed rows; reads return the latest per key."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: Sequence[str]):
        super().__init__(spark, root, f"{schema}, _removed boolean")
        self.key = list(key)

    def upsert(
        self, rows: DataFrame, label: str = "", remove: DataFrame | None = None
    ) -> Commit:
        """Atomically upsert ``rows`` and delete the keys in ``remove``. Keys must not overlap."""
        changes_df = rows.withColumn("_removed", F.lit(False))
        if remove is not None:
            tombstones_df = remove.select(*self.key, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return self.append(changes_df, label)

    def replace(self, rows: DataFrame, label: str = "") -> Commit:
        return super().replace(rows.withColumn("_removed", F.lit(False)), label)

    def read(self) -> DataFrame:
        return super().read().where("_removed IS NOT TRUE").drop("_removed")

    def _combine(self, commits: Sequence[Commit]) -> DataFrame:
        versions_df = self._scan(commits)
        latest_df = (
            last_by(versions_df, self.key, ["commit"])
            if len(commits) > 1
            else versions_df
        )
        return latest_df.drop("commit")


class HourlyTable(Table):
    """A table partitioned by hour, where ``replace`` acts as a dynamic partition overwrite.

    Rows must include ``hour_path`` and the outer partition columns listed in ``above``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | StructType,
        above: Sequence[str] = (),
    ):
        super().__init__(spark, root, schema)
        self.above = list(above)

    def read(self, hour_paths: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot. Pass ``hour_paths`` to list and read only those partitions."""
        return self._scan(self.commits(), hour_paths).select(*self.schema.names)

    def read_commit(
        self, commit: Commit, hour_paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read one commit's rows. Pass its ``hour_paths`` to avoid listing other partitions."""
        return self._scan([commit], hour_paths).select(*self.schema.names)

    def _merged(self, commits: list[Commit]) -> list[Commit]:
        """Skip compaction, since each hourly partition receives few commits."""
        return commits

    def _write(self, rows: DataFrame, number: int) -> None:
        versioned_df = rows.withColumn("commit", F.lit(number))
        hours.create_hourly_writer(versioned_df, self.above, ["commit"]).parquet(
            self.root
        )

    def _folders(self, hour_paths: Sequence[str] | None = None) -> list[str]:
        outer_globs = [f"{name}=*" for name in self.above]
        pattern = "/".join(
            [self.root, *outer_globs, hours.build_hours_glob(hour_paths), "commit=*"]
        )
        return [] if hour_paths == [] else files.glob(self.spark, pattern)

    def _scan(
        self, commits: Sequence[Commit], hour_paths: Sequence[str] | None = None
    ) -> DataFrame:
        fields = [field for field in self.schema if field.name != "hour_path"]
        fields += [
            StructField(name, StringType()) for name in hours.HOUR_PARTITION_COLUMNS
        ]
        folders = _get_active_folders(self._folders(hour_paths), commits)
        return hours.with_hour_path(self._read_folders(folders, fields), self.above)


def _parse_commit_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _get_active_folders(folders: Sequence[str], commits: Sequence[Commit]) -> list[str]:
    """Return the committed folders that have not been superseded within their parent folder."""
    commits_by_number = {commit.number: commit for commit in commits}
    commits_by_parent: dict[str, list[Commit]] = {}
    for folder in folders:
        if _parse_commit_number(folder) in commits_by_number:
            commits_by_parent.setdefault(folder.rpartition("/")[0], []).append(
                commits_by_number[_parse_commit_number(folder)]
            )
    return [
        f"{parent}/commit={commit.number}"
        for parent, partition_commits in commits_by_parent.items()
        for commit in _get_active_commits(partition_commits)
    ]
