"""Crash-safe outputs based on atomic commits.

An output is a directory of numbered commits, each an ordinary directory written by Spark. A commit is
visible only once its marker file exists, so readers never see a partial write, and a failed job leaves
the previous data intact. Nothing is ever deleted here: expire superseded commits with the storage
system's retention policy. Each output supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from ticketmill.errors import InputError, MissingArtifactsError
from ticketmill.operators.ranking import first_per_key
from ticketmill.sources import files
from ticketmill.workspace import concurrently

_COMMIT_MARKER = "_COMMITTED"
REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
MIN_COMMITS_TO_COMPACT = 256
DEFAULT_LABEL = "run"


class Commit(NamedTuple):
    """A completed write. `label` identifies the unit of work it stores, such as a batch."""

    number: int
    kind: str
    label: str
    folder: str


def list_commits(spark: SparkSession, path: str) -> list[Commit]:
    """List an output's commits, oldest first."""
    commits = []
    for marker in files.glob(spark, path, f"*/{_COMMIT_MARKER}"):
        folder = marker.removesuffix(f"/{_COMMIT_MARKER}")
        number, kind, _, label = folder.rpartition("/")[2].split("-", 3)
        commits.append(Commit(int(number), kind, label, folder))
    return sorted(commits)


def _commits_since_overwrite(commits: list[Commit]) -> list[Commit]:
    """Return the latest overwrite commit and all later commits."""
    start = max(
        (commit.number for commit in commits if commit.kind == REPLACE), default=0
    )
    return [commit for commit in commits if commit.number >= start]


def has_commits(spark: SparkSession, path: str) -> bool:
    """Return whether an output has any commits."""
    return bool(list_commits(spark, path))


def write_and_commit(
    spark: SparkSession,
    path: str,
    write: Callable[[str], None],
    kind: str = REPLACE,
    label: str | None = None,
) -> str:
    """Call `write` on a new directory, commit it and return its path. Skip the write if `label` is already committed."""
    commits = list_commits(spark, path)
    for commit in commits:
        if commit.label == label:
            return commit.folder
    number = commits[-1].number + 1 if commits else 1
    folder = (
        f"{path}/{number:08d}-{kind}-{uuid.uuid4().hex[:8]}-{label or DEFAULT_LABEL}"
    )
    write(folder)
    files.write_file(spark, f"{folder}/{_COMMIT_MARKER}", b"")
    return folder


def _write_parquet(rows: DataFrame, folder: str) -> None:
    """Write Parquet, coalescing driver-local DataFrames (a few fitted values or counters) into one file."""
    (rows.coalesce(1) if rows.isLocal() else rows).write.parquet(folder)


class StoredTable:
    """A Parquet table that supports overwrite, append and, given a `key`, upsert.

    Write cost depends only on the rows written. Upserts are merged on read. The table is compacted whenever
    its commit count doubles, so a long run of equally sized writes copies each row about twice.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._schema = None

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return has_commits(self.spark, self.path)

    def version(self) -> str:
        """Return a version identifier that changes with every commit."""
        return self._live_commits()[-1].folder.rpartition("/")[2]

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return any(
            commit.label == label for commit in list_commits(self.spark, self.path)
        )

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        check: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return them as stored.

        `check` validates the written rows before the commit; if it raises, the table is unchanged.
        """
        return self._write(rows, REPLACE, label, check)

    def create(self, rows: DataFrame) -> None:
        """Create the table from `rows` if it does not exist."""
        if not self.exists():
            self.replace(rows)

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append `rows` and return them as stored."""
        self._compact_if_due()
        return self._write(rows, APPEND, label)

    def upsert(
        self,
        rows: DataFrame,
        label: str | None = None,
        check: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Upsert `rows`, which must be unique by key, and return them as stored.

        See `replace` for `check`.
        """
        self._require_key()
        self._compact_if_due()
        return self._write(rows, UPSERT, label, check)

    def compact(self) -> None:
        """Compact the live commits into one to speed up reads."""
        self.replace(self.read())

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        live_commits = self._live_commits()
        base_paths = [commit.folder for commit in live_commits if commit.kind != UPSERT]
        upsert_paths = [
            commit.folder for commit in live_commits if commit.kind == UPSERT
        ]
        if not upsert_paths:
            return self._scan(base_paths)
        self._require_key()
        upserts_df = self._scan(upsert_paths)
        latest_df = upserts_df
        if len(upsert_paths) > 1:
            versioned_df = upserts_df.withColumn("_file", col("_metadata.file_path"))
            latest_df = first_per_key(versioned_df, self.key, [desc("_file")]).drop(
                "_file"
            )
        if not base_paths:
            return latest_df
        return latest_df.unionByName(
            self._scan(base_paths).join(
                upserts_df.select(self.key), self.key, "left_anti"
            )
        )

    def _live_commits(self) -> list[Commit]:
        if not (
            live_commits := _commits_since_overwrite(
                list_commits(self.spark, self.path)
            )
        ):
            raise InputError(f"No table has been stored at {self.path}")
        return live_commits

    def _compact_if_due(self) -> None:
        live_commits = _commits_since_overwrite(list_commits(self.spark, self.path))
        if live_commits and len(live_commits) >= max(
            MIN_COMMITS_TO_COMPACT, live_commits[0].number
        ):
            self.compact()

    def _require_key(self) -> None:
        if not self.key:
            raise InputError(
                f"Upserts need a key, but the table at {self.path} was opened without one"
            )

    def _write(
        self, rows: DataFrame, kind: str, label: str | None = None, check=None
    ) -> DataFrame:
        def write(folder: str) -> None:
            _write_parquet(rows, folder)
            if check:
                check(self._scan([folder]))

        self._schema = rows.schema
        return self._scan([write_and_commit(self.spark, self.path, write, kind, label)])

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*map(files.escape_glob, folders))


def save_artifacts(
    spark: SparkSession, path: str, artifacts: Mapping[str, DataFrame]
) -> None:
    """Save a fitted model's tables in a single commit, so that versions are never mixed."""

    def write(folder: str) -> None:
        concurrently(
            spark,
            *[
                partial(_write_parquet, table, f"{folder}/{name}")
                for name, table in artifacts.items()
            ],
        )

    write_and_commit(spark, path, write)


def load_artifacts(
    spark: SparkSession, path: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Load the latest version of a model's artifacts, or raise an error listing all missing tables."""
    names = list(names)
    commits = list_commits(spark, path)
    if not commits:
        raise MissingArtifactsError(path, names)
    folder = commits[-1].folder
    missing = [name for name in names if not files.exists(spark, f"{folder}/{name}")]
    if missing:
        raise MissingArtifactsError(folder, missing)
    read_tasks = [
        partial(spark.read.parquet, files.escape_glob(f"{folder}/{name}"))
        for name in names
    ]
    return dict(zip(names, concurrently(spark, *read_tasks), strict=True))
