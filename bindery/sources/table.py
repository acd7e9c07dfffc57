"""A copy-on-write Parquet table: reads are plain scans, and updates rewrite affected partitions."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field
from typing import TYPE_CHECKING, Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import DataType, StructType

from bindery.functions.columns import ColumnLike
from bindery.operators import merge
from bindery.operators.key_set import KeySet
from bindery.operators.keys import with_surrogate_key
from bindery.operators.merge import BEFORE_COL, REMOVED_COL
from bindery.sources.files import Folder
from bindery.sources.partitioning import (
    MAX_FILES_PER_PARTITION,
    PARTITION_COLUMN,
    Partitioning,
    get_file_partition,
)
from bindery.sources.scratch import WriteResult, stage, write_parquet

if TYPE_CHECKING:
    from bindery.sources.warehouse import Warehouse

MAX_FOLDERS_PER_PARTITION = 32
# IDs and timestamps are not dictionary-encoded, and Snappy compresses them poorly.
COMPRESSION = "zstd"


@dataclass
class TableManifest:
    """Committed table metadata: the table definition and the data folders of each partition."""

    schema: dict[str, Any]
    key: list[str]
    partitioning: Sequence[str | None]
    partitions: dict[str, list[str]] = field(default_factory=dict)
    highest_surrogate: int = 0


@dataclass(frozen=True)
class Table:
    """A partitioned Parquet table in a warehouse.

    ``key`` lists the non-null primary key columns, and ``surrogate`` names a generated surrogate
    key column whose values are never reused. Without ``partitioning``, a new table is
    range-partitioned by its key. Columns whose names start with an underscore are passed
    through a write without becoming part of the table schema.
    """

    warehouse: Warehouse
    name: str
    key: list[str]
    surrogate: str | None
    partitioning: Partitioning | None

    @property
    def schema(self) -> StructType:
        """The table schema."""
        return StructType.fromJson(self._files.schema)

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self.name in self.warehouse.files

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._scan(self._files.partitions)

    def near(self, df: DataFrame) -> DataFrame:
        """Read the table, pruning partitions by the full or partial keys in ``df``."""
        spec = Partitioning(*self._files.partitioning)
        partitions = self._files.partitions
        if len(partitions) > 1 and spec.column in set(df.columns) & set(self.key):
            partitions = [
                part_id for (part_id,) in df.select(spec.number).distinct().collect()
            ]
        return self._scan(partitions)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the existing rows that match a row of ``keys_df`` on all of its columns."""
        return merge.among(self.near(keys_df), keys_df)

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        return (
            merge.filter_new_keys(df, self.near(df), self.key) if self.exists() else df
        )

    def newer(self, df: DataFrame, order_by: Sequence[ColumnLike]) -> DataFrame:
        """Return the latest record per key by ``order_by``, if newer than any existing row.

        The result includes the existing row, if any, in the ``_before`` struct.
        """
        latest_df = merge.get_latest_records(df, self.key, order_by)
        if not self.exists():
            return latest_df.withColumn(BEFORE_COL, lit(None).cast(latest_df.schema))
        existing_df = self.matching(df.select(self.key).distinct())
        return merge.filter_newer_records(latest_df, existing_df, self.key, order_by)

    def overwrite(self, df: DataFrame) -> WriteResult:
        """Replace the table's data and schema with those of ``df``."""
        with self.warehouse.transaction():
            if self.exists():
                self._files.schema, self._files.partitions = (
                    _stored(df).schema.jsonValue(),
                    {},
                )
            return self.append(df)

    def append(self, df: DataFrame, scattered: bool = True) -> WriteResult:
        """Append rows. If the table has a primary key, their keys must not already exist.

        Pass ``scattered=False`` to skip the shuffle for rows read from a co-partitioned table.
        """
        with self.warehouse.transaction():
            df = self._numbered(df)
            return self._write(self.declare(df).assign(df, scattered))

    def insert_missing(self, df: DataFrame) -> WriteResult:
        """Insert the rows whose key is not in the table. ``df`` must have one row per key."""
        return self.append(self.missing(df))

    def upsert(self, df: DataFrame, initial: DataFrame | None = None) -> WriteResult:
        """Upsert ``df`` (one row per key) and return the changes; ``_removed`` marks a delete.

        If the table does not exist, it is seeded from ``initial``. Unchanged rows are copied by
        the task that reads them, and are shuffled only if they are spread over too many files.
        """
        if not self.exists() and initial is None and REMOVED_COL not in df.columns:
            return self.append(df)
        is_initial_load = initial is not None and not self.exists()
        with self.warehouse.transaction():
            df = self._numbered(df)
            spec = self.declare(df)
            if not spec.follows(self.key):
                raise ValueError(
                    f"table {self.name} has no key that decides its partitions"
                )
            changes = stage(df, touched=collect_set(spec.number))
            if (affected_partitions := changes.metrics["touched"]) or is_initial_load:
                if is_initial_load:
                    existing_df, needs_shuffle = initial, spec.is_scattered(initial)
                else:
                    existing_df = self._scan(affected_partitions)
                    needs_shuffle = (
                        len(existing_df.inputFiles())
                        > len(affected_partitions) * MAX_FILES_PER_PARTITION
                    )
                passthrough_df, shuffle_df = KeySet(
                    changes.rows.select(self.key), changes.count
                ).others(existing_df)
                shuffle_df = shuffle_df.unionByName(
                    merge.drop_removed(changes.rows).select(existing_df.columns)
                )
                merged_df = spec.assign(passthrough_df, needs_shuffle).unionByName(
                    spec.assign(shuffle_df)
                )
                self._write(merged_df, affected_partitions)
        return changes

    def advance(self, df: DataFrame, order_by: Sequence[ColumnLike]) -> WriteResult:
        """Upsert only the :meth:`newer` rows, so duplicate and out-of-order records are safe."""
        return self.upsert(self.newer(df, order_by).drop(BEFORE_COL))

    def sync(self, df: DataFrame, scope: DataFrame | None = None) -> WriteResult:
        """Make the table match ``df`` by upserting the differences, preserving surrogate keys.

        If ``scope`` is given, only the existing rows that match one of its rows are compared.
        """
        if not self.exists():
            return self.append(df)
        existing_df = self.read() if scope is None else self.matching(scope)
        preserved_columns = [self.surrogate] if self.surrogate else []
        return self.upsert(
            merge.compute_changes(existing_df, df, self.key, preserved_columns).drop(
                BEFORE_COL
            )
        )

    def delete_where(self, condition: Column) -> int:
        """Delete the rows matching ``condition`` and return the number deleted."""
        counts = dict(
            self.read().where(condition).groupBy(get_file_partition()).count().collect()
        )
        self._rewrite(counts, without=condition)
        return sum(counts.values())

    def add_column(self, name: str, data_type: DataType) -> None:
        """Add a column if it is missing, without rewriting data. It is null for existing rows."""
        if name not in self.schema.names:
            with self.warehouse.transaction():
                self._files.schema = self.schema.add(name, data_type).jsonValue()

    def declare(self, df: DataFrame) -> Partitioning:
        """Create the table if needed, validate the schema of ``df`` and return the partitioning."""
        input_schema = _stored(df).schema
        spec = self.partitioning or Partitioning.by_key(df, self.key)
        self.warehouse.files.setdefault(
            self.name, TableManifest(input_schema.jsonValue(), self.key, spec)
        )
        if {c.simpleString() for c in input_schema} != {
            c.simpleString() for c in self.schema
        }:
            expected_schema = self.schema.simpleString()
            raise ValueError(
                f"table {self.name} holds {expected_schema}, not {input_schema.simpleString()}"
            )
        return Partitioning(*self._files.partitioning)

    def attach(self, path: str, replaced_partitions: Iterable[str] = ()) -> None:
        """Drop ``replaced_partitions`` and register the partition folders under ``path``."""
        partitions = self._files.partitions
        relative_path = path.removeprefix(f"{self.warehouse.root}/")
        for part_id in replaced_partitions:
            partitions.pop(part_id, None)
        for folder in Folder(self.warehouse.spark, path).find(f"{PARTITION_COLUMN}=*"):
            partitions.setdefault(folder.partition("=")[2], []).append(
                f"{relative_path}/{folder}"
            )
        self._rewrite(
            [p for p in partitions if len(partitions[p]) > MAX_FOLDERS_PER_PARTITION]
        )

    @property
    def _files(self) -> TableManifest:
        if not self.exists():
            raise LookupError(f"{self.warehouse.root} has no table {self.name}")
        return self.warehouse.files[self.name]

    def _scan(self, partitions: Iterable[str]) -> DataFrame:
        folders = (
            folder for p in partitions for folder in self._files.partitions.get(p, ())
        )
        paths = [f"{self.warehouse.root}/{folder}" for folder in folders]
        reader = self.warehouse.spark.read.schema(self.schema)
        return reader.parquet(*paths) if paths else reader.parquet().limit(0)

    def _numbered(self, df: DataFrame) -> DataFrame:
        if self.surrogate is None:
            return df
        max_surrogate = self._files.highest_surrogate if self.exists() else 0
        return with_surrogate_key(df, self.surrogate, self.key, above=max_surrogate)

    def _rewrite(
        self, partitions: Collection[str], without: Column | None = None
    ) -> None:
        if partitions:
            df = self._scan(partitions).withColumn(
                PARTITION_COLUMN, get_file_partition()
            )
            self._write(
                df if without is None else merge.delete_where(df, without), partitions
            )

    def _write(
        self, df: DataFrame, replaced_partitions: Iterable[str] = ()
    ) -> WriteResult:
        metrics = {"highest": F.max(self.surrogate)} if self.surrogate else {}
        path = self.warehouse.new_path(self.name)
        result = write_parquet(
            df, path, metrics, [PARTITION_COLUMN], compression=COMPRESSION
        )
        with self.warehouse.transaction():
            max_surrogate = result.metrics.get("highest") or 0
            self._files.highest_surrogate = max(
                self._files.highest_surrogate, max_surrogate
            )
            self.attach(result.path, replaced_partitions)
        return result


def _stored(df: DataFrame) -> DataFrame:
    return df.drop(*(name for name in df.columns if name.startswith("_")))
