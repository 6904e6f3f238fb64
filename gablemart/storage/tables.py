"""Parquet tables that an interrupted write cannot corrupt.

Every write goes to a new numbered folder, such as ``000002_2023-01-01_06-00-00``, and is committed
only once Spark has written its ``_SUCCESS`` marker. Nothing is overwritten or deleted, so readers
never see a partial write. A ``Table`` is a plain Parquet folder holding its latest commit. The other
table types consist of multiple commits and are read through ``open_table``. Each table supports
only one writer at a time.
"""

import json
import re
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gablemart.errors import UnreadableTableError
from gablemart.operators.ordering import first_per_key
from gablemart.storage import files

TIME_LABEL_FORMAT = "%Y-%m-%d_%H-%M-%S"

_COMMIT_FOLDER_PATTERN = re.compile(r".*/([0-9]{6,})_([^/]+)")
_SUCCESS_MARKER = "/_SUCCESS"
_DEFINITION_FILE = "_definition.json"


class Commit(NamedTuple):
    """One write to a table."""

    number: int
    label: str
    path: str


def list_commits(spark: SparkSession, folder: str, marker: str = "") -> list[Commit]:
    """List commit folders, oldest first, optionally only those with a marker like ``/_SUCCESS``."""
    paths = files.glob_paths(spark, f"{folder}/[0-9]*_*{marker}")
    matches = filter(
        None, (_COMMIT_FOLDER_PATTERN.fullmatch(p.removesuffix(marker)) for p in paths)
    )
    return sorted(Commit(int(match[1]), match[2], match[0]) for match in matches)


def next_commit(spark: SparkSession, folder: str, label: str) -> Commit:
    """Return a commit numbered after all existing ones, including incomplete writes."""
    number = 1 + max(
        (attempt.number for attempt in list_commits(spark, folder)), default=0
    )
    return Commit(number, label, f"{folder}/{number:06d}_{label}")


def _write_with_success_marker(
    df: DataFrame, path: str, folder_by: Sequence[str] = ()
) -> None:
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(path, partitionBy=list(folder_by))


class Table:
    """A table that every write replaces, and that any Parquet reader can open at its ``path``.

    Writes are staged in ``_versions/<name>`` next to the table. On success, the previous version is
    moved there and the new one is renamed into place. A crash between these two renames leaves the
    table missing, rather than inconsistent, until the job is rerun.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        parent, slash, name = self.path.rpartition("/")
        self.versions_path = f"{parent}{slash}_versions/{name}"
        self._schema = None

    def exists(self) -> bool:
        """Return whether a committed version exists at the table's path."""
        return files.exists(self.spark, self.path + _SUCCESS_MARKER)

    def write(self, df: DataFrame, folder_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table, partitioned by the ``folder_by`` columns, and read it back."""
        label = datetime.now(timezone.utc).strftime(TIME_LABEL_FORMAT)
        staging_path = next_commit(self.spark, self.versions_path, label).path
        _write_with_success_marker(df, staging_path, folder_by)
        files.replace_path(self.spark, staging_path, self.path)
        self._schema = df.schema
        return self.read()

    def write_if_absent(
        self, build: Callable[[], DataFrame], force: bool = False
    ) -> bool:
        """Build and write the table if it is missing or ``force`` is set; return True if written."""
        if self.exists() and not force:
            return False
        self.write(build())
        return True

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame is valid only until the next write."""
        if not self.exists():
            raise UnreadableTableError(f"no finished write in {self.path}")
        reader = self.spark.read
        return (reader.schema(self._schema) if self._schema else reader).parquet(
            self.path
        )


class CommitFolder:
    """A table made of numbered commits. If ``schema`` is omitted, it is inferred from the files."""

    kind: str

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType | None = None
    ):
        self.spark = spark
        self.path = str(path)
        self._schema = schema

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        return list_commits(self.spark, self.path, _SUCCESS_MARKER)

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return bool(self.commits())

    def labels(self) -> list[str]:
        """Return the labels of the completed commits, oldest first."""
        return [commit.label for commit in self.commits()]

    def live_paths(self) -> list[str]:
        """Return the commit paths that make up the table's current state."""
        return [commit.path for commit in self._live(self.commits())]

    def read(self) -> DataFrame:
        """Read all rows of the table."""
        return self._read(self.live_paths())

    def _live(self, commits: list[Commit]) -> list[Commit]:
        return commits

    def _definition(self) -> dict:
        """Return the metadata that ``open_table`` needs to reopen the table."""
        return {"kind": self.kind}

    def _next_commit(self, label: str) -> Commit:
        return next_commit(self.spark, self.path, label)

    def _write(
        self, df: DataFrame, commit: Commit, folder_by: Sequence[str] = ()
    ) -> None:
        definition_path = f"{self.path}/{_DEFINITION_FILE}"
        if not (files.exists(self.spark, definition_path) and self.exists()):
            files.write_text_file(
                self.spark, definition_path, json.dumps(self._definition())
            )
        _write_with_success_marker(df, commit.path, folder_by)
        self._schema = df.drop(*folder_by).schema

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            raise UnreadableTableError(f"no finished write in {self.path}")
        reader = self.spark.read.options(
            recursiveFileLookup=True, ignoreCorruptFiles=False
        )
        return (reader.schema(self._schema) if self._schema else reader).parquet(*paths)


class SnapshotTable(CommitFolder):
    """A table that keeps one snapshot per run, labelled with the run time."""

    kind = "snapshots"

    def write(self, df: DataFrame, run_time: datetime) -> None:
        """Write a snapshot. Reusing a ``run_time`` replaces only that snapshot."""
        label = run_time.strftime(TIME_LABEL_FORMAT)
        snapshot_df = df.select(F.lit(label).alias("snapshot_label"), "*")
        self._write(snapshot_df, self._next_commit(label))

    def read_latest(self) -> DataFrame:
        """Read the snapshot with the latest run time."""
        return self._read(self.live_paths()[-1:]).drop("snapshot_label")

    def read_history(self) -> DataFrame:
        """Read all snapshots, with ``snapshot_label`` and ``is_latest`` columns."""
        snapshots = self._live(self.commits())
        df = self._read([snapshot.path for snapshot in snapshots])
        return df.withColumn(
            "is_latest", F.col("snapshot_label") == snapshots[-1].label
        )

    def _live(self, commits: list[Commit]) -> list[Commit]:
        latest_by_label = {commit.label: commit for commit in commits}
        return [latest_by_label[label] for label in sorted(latest_by_label)]


class AppendTable(CommitFolder):
    """An append-only table of labelled loads, each written exactly once."""

    kind = "append"

    def append(self, df: DataFrame, label: str, folder_by: Sequence[str] = ()) -> None:
        """Append a load unless its label is already committed.

        The ``folder_by`` columns only partition the files and are not returned by ``read``.
        """
        if label not in self.labels():
            self._write(df, self._next_commit(label), folder_by)

    def read_load(self, label: str) -> DataFrame:
        """Read the load with the given label."""
        return self._read(
            [commit.path for commit in self.commits() if commit.label == label]
        )

    def read_other_loads(self, label: str, partition_schema: str) -> DataFrame:
        """Read all loads except ``label``, with the ``folder_by`` columns for partition pruning."""
        other_paths = [
            commit.path for commit in self.commits() if commit.label != label
        ]
        data_schema = self._schema or self._read(other_paths).schema
        reader = self.spark.read.schema(
            StructType([*data_schema, *StructType.fromDDL(partition_schema)])
        )
        # Each load has its own base path, and by default partition discovery allows only one.
        return reader.option("ignoreInvalidPartitionPaths", True).parquet(*other_paths)


class KeyedTable(CommitFolder):
    """A merge-on-read table with one row per key, where upsert cost scales with the changed rows.

    An upsert writes only its own rows. Reads deduplicate by key, keeping the row with the highest
    values in the ``precedence`` columns and breaking ties by latest commit. Once there are more than
    ``max_upserts`` live commits, they are compacted into one so reads do not slow down over time.
    """

    kind = "keyed"

    REMOVED = "_removed"
    _FOLDED = "folded"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        max_upserts: int = 12,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.max_upserts = max_upserts

    def upsert(self, changes: DataFrame, label: str) -> None:
        """Insert or replace rows, one per key. A row whose ``REMOVED`` is true deletes its key."""
        self._store(changes, label)
        if len(self.live_paths()) > self.max_upserts:
            self._store(self.read(), self._FOLDED)

    def labels(self) -> list[str]:
        """Return the labels of the committed upserts, oldest first, excluding compactions."""
        return [label for label in super().labels() if label != self._FOLDED]

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``only`` on the shared key columns."""
        paths = self.live_paths()
        df = self._read(paths)
        if only is not None:
            join_keys = [key for key in self.keys if key in only.columns]
            df = df.join(only.select(join_keys), join_keys, "semi").select(df.columns)
        if len(paths) > 1:
            order_by = [F.desc(name) for name in (*self.precedence, "_commit")]
            df = first_per_key(df, self.keys, order_by)
        return df.filter(f"NOT {self.REMOVED}").drop("_commit", self.REMOVED)

    def read_all_writes(self) -> DataFrame:
        """Read the stored rows, including superseded ones. Unlike ``read``, this needs no shuffle."""
        return self._read(self.live_paths()).drop("_commit", self.REMOVED)

    def _store(self, df: DataFrame, label: str) -> None:
        commit = self._next_commit(label)
        if self.REMOVED not in df.columns:
            df = df.withColumn(self.REMOVED, F.lit(False))
        self._write(df.withColumn("_commit", F.lit(commit.number)), commit)

    def _live(self, commits: list[Commit]) -> list[Commit]:
        last_compaction = max(
            (c.number for c in commits if c.label == self._FOLDED), default=0
        )
        return [commit for commit in commits if commit.number >= last_compaction]

    def _definition(self) -> dict:
        return {"kind": self.kind, "keys": self.keys, "precedence": self.precedence}


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of any table type, or all files in a plain Parquet folder."""
    if not files.exists(spark, f"{path}/{_DEFINITION_FILE}"):
        return spark.read.options(mergeSchema=True, ignoreCorruptFiles=False).parquet(
            str(path)
        )
    definition = json.loads(files.read_text_file(spark, f"{path}/{_DEFINITION_FILE}"))
    table_classes = {cls.kind: cls for cls in (SnapshotTable, AppendTable, KeyedTable)}
    return table_classes[definition.pop("kind")](spark, path, **definition).read()
