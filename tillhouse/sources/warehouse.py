"""The warehouse's SQL interface: tables and views registered as ``<layer>.<name>`` in the Spark catalog."""

from collections.abc import Callable, Iterable
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.schemas import RAW_LAYER, RAW_TABLES, SCHEMAS
from tillhouse.sources.files import Folder, OwnFolder
from tillhouse.sources.scratch import is_scratch, location_or_scratch
from tillhouse.sources.stored import (
    WHOLE_TABLE_PARTITION,
    Partitioning,
    StoredTable,
    create_empty_df,
)
from tillhouse.sources.tables import require_table_path

DEFAULT_LAYER = "marts"
_OWNER_COMMENT_PREFIX = "Published by the warehouse at "
# Each application's writes, keyed by table path. An application may only expire its own writes.
_own_writes: WeakKeyDictionary[SparkContext, dict[str, list[OwnFolder]]] = (
    WeakKeyDictionary()
)


class NameTaken(RuntimeError):
    """Raised when a catalog name refers to a table owned by another warehouse."""


def qualify_name(layer: str | None, name: str) -> str:
    """Return the qualified catalog name of a table or view. The layer is lower-cased and not prefixed."""
    return f"{(layer or DEFAULT_LAYER).lower()}.{name}"


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


class Warehouse:
    """Publishes tables and views to the session's catalog. A catalog holds a single warehouse.

    Data is stored under ``location``; without one, it is deleted when the application exits. All tables
    are external: the catalog only references their folders, so catalog changes never delete data.

    A warehouse with a persistent location records its ownership in each table's comment. Another warehouse
    raises :class:`NameTaken` instead of repointing those tables, unless ``take_over`` is set.
    """

    def __init__(
        self, spark: SparkSession, location: str | None = None, take_over: bool = False
    ):
        self.spark = spark
        self.location = Folder(spark, location_or_scratch(spark, location)).path
        self._mark = (
            ""
            if is_scratch(spark, self.location)
            else _OWNER_COMMENT_PREFIX + self.location
        )
        self._take_over = take_over

    def has(self, name: str) -> bool:
        """Return whether the table or view exists in the catalog."""
        return self.spark.catalog.tableExists(name)

    def table(self, name: str) -> DataFrame:
        """Return a snapshot of a published table or view. Later refreshes do not affect the result."""
        return self.spark.table(name)

    def storage(
        self, name: str, partitioning: Partitioning | None = None
    ) -> StoredTable:
        """Return the :class:`StoredTable` that backs a catalog table."""
        path = f"{self.location}/{name.replace('.', '/')}"
        own_writes = _own_writes.setdefault(self.spark.sparkContext, {}).setdefault(
            path, []
        )
        return StoredTable(self.spark, path, partitioning, own_writes=own_writes)

    def attach_raw(self, data_dir: str, tables: Iterable[str] = RAW_TABLES) -> None:
        """Register the Parquet tables in ``data_dir`` as the raw layer, without copying or modifying them.

        If any table is missing, this raises ``FileNotFoundError`` and leaves the catalog unchanged.
        """
        for table, path in {
            table: require_table_path(self.spark, data_dir, table) for table in tables
        }.items():
            name = qualify_name(RAW_LAYER, table)
            try:
                self._point(name, SCHEMAS[table], path)
            except NameTaken:
                if not self._points_at(name, path):
                    raise

    def stored_names(self) -> list[str]:
        """Return the qualified names of the tables stored under the warehouse location."""
        root = Folder(self.spark, self.location)
        names = (
            f"{layer}.{table}" for layer in root.names() for table in root.names(layer)
        )
        return [name for name in names if self.storage(name).exists()]

    def attach_stored(self) -> None:
        """Register the current snapshot of every table under the warehouse location in the catalog."""
        for name in self.stored_names():
            self._point_at_storage(name)

    def ensure_table(self, name: str, schema: StructType) -> None:
        """Register a table and its layer if not in the catalog, creating an empty table if none is stored."""
        if self.has(name):
            return
        storage = self.storage(name)
        if not storage.exists():
            storage.replace(create_empty_df(self.spark, schema))
        self._point_at_storage(name)

    def replace_table(
        self, name: str, df: DataFrame, check: Callable[[], None] | None = None
    ) -> DataFrame:
        """Overwrite a table and return its new contents. If the write or ``check`` fails, the table is unchanged."""
        self._replaceable_mark(name)
        self.storage(name).replace(df, check=check)
        self._point_at_storage(name)
        return self.table(name)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partitioning: Partitioning,
        partitions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Overwrite some or all partitions and return the table, with the partition column last."""
        self._replaceable_mark(name)
        self.storage(name, partitioning).replace(df, partitions)
        self._point_at_storage(name)
        return self.table(name)

    def replace_view(self, name: str, query: str) -> None:
        """Create or replace a view."""
        self._ensure_layer(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    def _ensure_layer(self, name: str) -> None:
        layer = name.split(".")[0]
        if not self.spark.catalog.databaseExists(layer):
            # Dropping a database deletes its folder, so use an empty one that is separate from the table data.
            path = f"{self.location}/_catalog/{layer}"
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION :path",
                args={"path": path},
            )

    def _replaceable_mark(self, name: str) -> str | None:
        """Return the table's ownership comment, or None if there is no such table. Raise if it must not be replaced."""
        if not self.has(name):
            return None
        table = self.spark.catalog.getTable(name)
        if table.tableType != "EXTERNAL":
            raise ValueError(
                f"{name} exists but is no external table; replacing it could lose its rows."
            )
        comment = table.description or ""
        if (
            comment.startswith(_OWNER_COMMENT_PREFIX)
            and comment != self._mark
            and not self._take_over
        ):
            owner = comment.removeprefix(_OWNER_COMMENT_PREFIX)
            raise NameTaken(
                f"{name} belongs to the warehouse at {owner}. Use that location, or another catalog."
            )
        return comment

    def _points_at(self, name: str, path: str) -> bool:
        details = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        return unquote(details["Location"]) == unquote(path)

    def _point_at_storage(self, name: str) -> None:
        storage = self.storage(name)
        commit = storage.last_commit()
        schema = StructType.fromJson(commit.schema)
        partition_column = commit.partitioned_by
        partition_paths = {
            partition: f"{storage.path}/{folder}"
            for partition, folder in commit.folders.items()
        }
        if partition_column is None:
            self._point(name, schema, partition_paths[WHOLE_TABLE_PARTITION])
            return

        self._point(
            name, schema.add(partition_column, "string"), storage.path, partition_column
        )
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        existing_partitions = {
            row[0].removeprefix(f"{partition_column}=") for row in partition_rows
        }
        for partition, path in partition_paths.items():
            spec = f"PARTITION ({partition_column} = '{partition}')"
            alter_clause = (
                f"{spec} SET LOCATION"
                if partition in existing_partitions
                else f"ADD {spec} LOCATION"
            )
            self.spark.sql(
                f"ALTER TABLE {name} {alter_clause} :path", args={"path": path}
            )
        for partition in existing_partitions - partition_paths.keys():
            self.spark.sql(
                f"ALTER TABLE {name} DROP PARTITION ({partition_column} = '{partition}')"
            )

    def _point(
        self,
        name: str,
        schema: StructType,
        path: str,
        partition_column: str | None = None,
    ) -> None:
        columns_ddl = _schema_to_ddl(schema)
        existing_comment = self._replaceable_mark(name)
        if existing_comment is not None:
            if (
                existing_comment == self._mark
                and _schema_to_ddl(self.table(name).schema) == columns_ddl
            ):
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION :path", args={"path": path}
                )
                return
            self.spark.sql(f"DROP TABLE {name}")
        self._ensure_layer(name)
        partition_clause = (
            f"PARTITIONED BY ({partition_column})" if partition_column else ""
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION :path COMMENT :mark",
            args={"path": path, "mark": self._mark},
        )
