"""Merge-on-read Parquet tables that support atomic appends and upserts without rewriting existing data."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from escrutinio.cluster import sorted_writer, run_concurrently
from escrutinio.file_system import list_directory, exists, get_content_summary
from escrutinio.operators.versions import get_latest_records
from escrutinio.sources.tables import create_empty_table

log = logging.getLogger(__name__)

_COMMIT_PREFIX = "commit="
# Merge and snapshot commits sort after the change commit with the same number.
_ADDITION = "addition"
_CHANGE = "change"
_MERGE = "merge"
_SNAPSHOT = "snapshot"


def _parse_commit_number(commit: str) -> int:
    return int(commit.removeprefix(_COMMIT_PREFIX).partition("-")[0])


def _parse_first_covered_commit(commit: str) -> int:
    """Return the earliest commit number covered by this commit."""
    if _SNAPSHOT in commit:
        return 0
    return (
        int(commit.split("-")[2]) if _MERGE in commit else _parse_commit_number(commit)
    )


@dataclass(frozen=True)
class StoredTable:
    """A directory of numbered commits, one per Spark write. Only one job may write to it at a time.

    A commit becomes visible once Spark writes its `_SUCCESS` marker, so readers never see partial
    writes. Commits are never modified or deleted.

    Without a `key`, commits append rows. With a `key`, a commit replaces all earlier rows for the keys
    it contains. If `newest_by` is also set, each key keeps only the row with the highest values in those
    columns, regardless of commit order. Files are sorted by `sorted_by` to speed up selective
    lookups. When a keyed or sorted table exceeds `compact_after` commits, recent commits are
    compacted. An older commit is rewritten only once the newer ones together reach its size.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str] = ()
    newest_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sorted_by: str | None = None
    compact_after: int = 32

    def commits(self, before: int | None = None) -> list[str]:
        """List the completed commits that are not superseded, optionally as of just before commit number `before`."""
        active_commits = []
        for commit in reversed(list_directory(self.spark, self.folder)):
            is_in_range = commit.startswith(_COMMIT_PREFIX) and (
                before is None or _parse_commit_number(commit) < before
            )
            if is_in_range and self._is_finished(commit):
                active_commits.append(commit)
                before = _parse_first_covered_commit(commit)
        return active_commits[::-1]

    def read(self, before: int | None = None, only: Column | None = None) -> DataFrame:
        """Read the table, optionally as of just before commit number `before`. `only` is a filter on key columns."""
        return self._resolve(
            self.commits(before), F.lit(True) if only is None else only
        )

    def commit(self, df: DataFrame, commit_number: int | None = None) -> DataFrame:
        """Append or upsert `df` and return only the rows stored by this commit.

        Streaming jobs pass their batch ID as `commit_number`, which makes replaying a batch idempotent.
        """
        return self._scan([self._commit(df, commit_number, _CHANGE)]).drop("commit")

    def replace(self, df: DataFrame, commit_number: int | None = None) -> DataFrame:
        """Overwrite the entire table with `df`. Otherwise behaves like `commit`."""
        return self._scan([self._commit(df, commit_number, _SNAPSHOT)]).drop("commit")

    def commit_in_parts(self, parts: Sequence[DataFrame], mode: str) -> DataFrame:
        """Commit each part separately, so completed parts survive an interruption, and return all written rows.

        Parts must have disjoint keys. `mode` is `upsert`, `replace`, or `add` if all keys are new to the table.
        Writes are submitted concurrently and are queued if the cluster is busy.
        """
        commit_type = {"upsert": _CHANGE, "replace": _ADDITION, "add": _ADDITION}[mode]
        next_number, new_commits = self._next_number(), []
        if mode == "replace" and next_number:
            new_commits.append(self._write(parts[0], next_number, _SNAPSHOT))
        writes = [
            partial(self._write, part, commit_number, commit_type)
            for commit_number, part in enumerate(parts, next_number)
        ]
        return self._scan(
            new_commits + run_concurrently(self.spark, *writes[len(new_commits) :])
        ).drop("commit")

    def _is_finished(self, commit: str) -> bool:
        return exists(self.spark, f"{self.folder}/{commit}/_SUCCESS")

    def _next_number(self) -> int:
        return max(map(_parse_commit_number, self.commits()), default=-1) + 1

    def _commit(
        self, df: DataFrame, commit_number: int | None, commit_type: str
    ) -> str:
        next_number = self._next_number()
        if commit_number is None or commit_number >= next_number:
            new_commit = self._write(
                df, next_number if commit_number is None else commit_number, commit_type
            )
            if (self.key or self.sorted_by) and len(
                commits := self.commits()
            ) > self.compact_after:
                self._merge_recent(commits)
            return new_commit
        if commit_number < next_number - 1:
            raise ValueError(
                f"{self.folder} is ahead of batch {commit_number}; it belongs to another stream's progress"
            )
        matching_commits = (
            name
            for name in list_directory(self.spark, self.folder)
            if name.startswith(f"{_COMMIT_PREFIX}{commit_number:010d}-{commit_type}")
        )
        return next(filter(self._is_finished, matching_commits))

    def _merge_recent(self, commits: list[str]) -> None:
        sizes = [
            get_content_summary(self.spark, f"{self.folder}/{commit}").n_bytes
            for commit in commits
        ]
        start = (len(commits) - 1) // 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        commit_type = (
            f"{_MERGE}-{_parse_first_covered_commit(commits[start])}"
            if start
            else _SNAPSHOT
        )
        self._write(
            self._resolve(commits[start:], F.lit(True)),
            _parse_commit_number(commits[-1]),
            commit_type,
        )

    def _resolve(self, commits: Sequence[str], only: Column) -> DataFrame:
        df = self._scan(commits).filter(only)
        upsert_commits = [commit for commit in commits[1:] if _ADDITION not in commit]
        if self.newest_by and upsert_commits:
            df = get_latest_records(df, self.key, self.newest_by)
        elif self.key and upsert_commits:
            latest_commit_per_key = (
                self._scan(upsert_commits)
                .filter(only)
                .groupBy(*self.key)
                .agg(F.max("commit").alias("commit"))
            )
            key_condition = " AND ".join(
                f"earlier.{name} <=> later.{name}" for name in self.key
            )
            is_superseded = F.expr(f"{key_condition} AND earlier.commit < later.commit")
            df = df.alias("earlier").join(
                latest_commit_per_key.alias("later"), is_superseded, "left_anti"
            )
        return df.drop("commit")

    def _write(self, df: DataFrame, commit_number: int, commit_type: str) -> str:
        df = df.select(StructType.fromDDL(self.schema).names)
        commit = f"{_COMMIT_PREFIX}{commit_number:010d}-{commit_type}-{uuid.uuid4().hex[:12]}"
        writer = sorted_writer(df, self.sorted_by).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.folder}/{commit}", partitionBy=list(self.partition_by))
        log.info("Wrote %s/%s", self.folder, commit)
        return commit

    def _scan(self, commits: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, commit string"
        if not commits:
            return create_empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        df = reader.parquet(*(f"{self.folder}/{commit}" for commit in commits))
        return df.fillna("", list(self.partition_by)) if self.partition_by else df
