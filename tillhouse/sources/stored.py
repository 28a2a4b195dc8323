"""Parquet tables with atomic commits.

``mode("overwrite")`` deletes the old rows before writing the new ones, so a failed job loses the
table. Here every write goes to a new folder instead, and becomes visible when a small commit file
marks that folder as current. A write never modifies or deletes committed data, so it can read
the rows it replaces, and running queries keep a consistent snapshot.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, trunc
from pyspark.sql.types import StructType

from tillhouse.sources.files import Folder, OwnFolder, escape_glob

UNDATED_PARTITION = "undated"
WHOLE_TABLE_PARTITION = ""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema, with all fields nullable."""
    return spark.range(0).to(schema.toNullable())


def read_parquet_recursive(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read all Parquet files under a folder, whether current or not. Columns missing from a file are null."""
    reader = spark.read.schema(schema).options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return reader.parquet(escape_glob(path))


@dataclass(frozen=True)
class Partitioning:
    """Partition spec that writes each row to the folder ``<name>=<label>``.

    ``label`` computes the partition value. Its cardinality must be low enough to list all values in a commit file.
    A write first shuffles by partition value, unless ``rebalanced`` indicates that the caller already has.
    """

    name: str
    label: Column
    rebalanced: bool = False


def partition_by_month(date_col: str) -> Partitioning:
    """Partition by the first day of each calendar month, with a separate partition for null dates."""
    return Partitioning(
        "month",
        coalesce(trunc(date_col, "month").cast("string"), lit(UNDATED_PARTITION)),
    )


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its schema and the folder of each partition."""

    number: int
    schema: dict
    partitioned_by: str | None
    folders: dict[str, str]
    batch_id: int | None

    @property
    def file_name(self) -> str:
        """The commit file name, zero-padded so that names sort in commit order."""
        return f"{self.number:012d}.json"

    @property
    def writes(self) -> set[str]:
        """The names of the write folders that this commit references."""
        return {name.split("/")[0] for name in self.folders.values()}


class StoredTable:
    """A table stored under ``path``. Supports a single writer and any number of concurrent readers.

    Reading before the first write returns an empty DataFrame if ``schema`` is given, and raises otherwise.
    Instances that share an ``own_writes`` list can expire each other's writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        schema: str | None = None,
        own_writes: list[OwnFolder] | None = None,
    ):
        self.spark = spark
        self.partitioning = partitioning
        self._schema = schema
        self._folder = Folder(spark, path)
        self._commits = Folder(spark, f"{path}/_commits")
        self._own_writes = [] if own_writes is None else own_writes
        self.path = self._folder.path

    @property
    def label(self) -> Column:
        """The expression that computes a row's partition value."""
        return (
            self.partitioning.label if self.partitioning else lit(WHOLE_TABLE_PARTITION)
        )

    def last_commit(self) -> Commit | None:
        """Return the latest commit, or None if the table has never been written."""
        return next(iter(self._latest_commits(1)), None)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.last_commit() is not None

    def folders(self) -> dict[str, str]:
        """Return the current path of each partition, keyed by partition value."""
        return {
            partition: f"{self.path}/{name}"
            for partition, name in self._current().folders.items()
        }

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        commit = self._current()
        schema = StructType.fromJson(commit.schema)
        selected_partitions = (
            commit.folders.keys()
            if partitions is None
            else commit.folders.keys() & set(partitions)
        )
        if not selected_partitions:
            return create_empty_df(self.spark, schema)
        paths = [
            f"{self.path}/{commit.folders[partition]}"
            for partition in sorted(selected_partitions)
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def touched_by(self, partition_values_df: DataFrame) -> list[str]:
        """Return the partitions to rewrite for the given values. An unpartitioned table is rewritten in full."""
        if self.partitioning is None:
            return [WHOLE_TABLE_PARTITION]
        return sorted(
            partition for (partition,) in partition_values_df.distinct().collect()
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        *,
        check: Callable[[], None] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically overwrite the whole table, or only the given ``partitions``, with ``df``.

        A listed partition that receives no rows is dropped. ``check`` runs between the write and the commit,
        and can raise to abort the write. ``batch_id`` is stored in the commit so a stream can track its progress.
        """
        previous_commit = self.last_commit()
        partitions = None if partitions is None else set(partitions)
        partitioned_by = self.partitioning.name if self.partitioning else None
        retained_folders = {}
        if previous_commit and partitions is not None:
            if previous_commit.partitioned_by != partitioned_by:
                raise ValueError(
                    f"{self.path} is partitioned by {previous_commit.partitioned_by}, not {partitioned_by}."
                )
            retained_folders = {
                key: name
                for key, name in previous_commit.folders.items()
                if key not in partitions
            }

        commit_number = previous_commit.number + 1 if previous_commit else 1
        write_folder = self._folder.new_folder(f"write-{commit_number:06d}")
        try:
            new_folders = self._write(df, write_folder.name)
            if partitions is not None and not new_folders.keys() <= partitions:
                raise ValueError(
                    f"Rows lie outside the replaced partitions: {sorted(new_folders.keys() - partitions)}"
                )
            if check:
                check()
        except Exception:
            write_folder.remove()
            raise
        commit = Commit(
            commit_number,
            df.schema.jsonValue(),
            partitioned_by,
            retained_folders | new_folders,
            batch_id,
        )
        try:
            self._own_writes.append(
                self._commits.create_text(commit.file_name, json.dumps(asdict(commit)))
            )
        finally:
            self._own_writes.append(write_folder)

    def expire_own_writes(self, commits_kept: int) -> list[str]:
        """Delete this run's writes that the last ``commits_kept`` commits do not reference, and return their paths.

        Writes from earlier runs and in-progress writes are never deleted.
        """
        # Copy the list before reading the commits, or a write that completes in between would look unreferenced.
        completed_writes = list(self._own_writes)
        in_use = {
            name
            for commit in self._latest_commits(commits_kept)
            for name in (commit.file_name, *commit.writes)
        }
        expired_writes = [
            write for write in completed_writes if write.name not in in_use
        ]
        for write in expired_writes:
            write.remove()
            self._own_writes.remove(write)
        return [write.path for write in expired_writes]

    def superseded_folders(self) -> list[str]:
        """Return earlier write folders that hold no current partition, for a retention policy to expire."""
        commit = self._current()
        unreferenced = sorted(
            {name for name in self._folder.names() if name.startswith("write-")}
            - commit.writes
        )
        return [
            f"{self.path}/{name}"
            for name in unreferenced
            if int(name.split("-")[1]) <= commit.number
        ]

    def _latest_commits(self, count: int) -> list[Commit]:
        commit_files = [
            name for name in self._commits.names() if name.endswith(".json")
        ]
        return [
            Commit(**json.loads(self._commits.read_text(name)))
            for name in commit_files[-count:]
        ]

    def _current(self) -> Commit:
        if commit := self.last_commit():
            return commit
        if self._schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        return Commit(0, StructType.fromDDL(self._schema).jsonValue(), None, {}, None)

    def _write(self, df: DataFrame, folder_name: str) -> dict[str, str]:
        path = f"{self.path}/{folder_name}"
        if self.partitioning is None:
            df.write.parquet(path)
            return {WHOLE_TABLE_PARTITION: folder_name}
        partition_column = self.partitioning.name
        output_df = df.withColumn(partition_column, self.partitioning.label)
        if not self.partitioning.rebalanced:
            # Rebalance so that a small partition gets one file and a large one is split across many tasks.
            output_df = output_df.hint("rebalance", partition_column)
        output_df.write.partitionBy(partition_column).parquet(path)
        partition_dirs = [
            name
            for name in self._folder.names(folder_name)
            if name.startswith(f"{partition_column}=")
        ]
        return {
            name.removeprefix(f"{partition_column}="): f"{folder_name}/{name}"
            for name in partition_dirs
        }
