"""A folder of Parquet tables with atomic multi-table commits.

Plain Parquet cannot commit two tables together or replace one atomically. Each load therefore
writes new folders, followed by a small JSON manifest listing the folders of each table. Readers
use the latest manifest, so they never see a partial load, and a failed load leaves the tables
unchanged. A warehouse supports one writer at a time and never deletes a folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from bindery.session import apply_required_settings, run_in_parallel
from bindery.sources.files import Folder
from bindery.sources.partitioning import BY_LOAD_DAY, PARTITION_COLUMN, Partitioning
from bindery.sources.scratch import WriteResult, new_scratch_path, write_parquet
from bindery.sources.table import COMPRESSION, Table, TableManifest


def _get_version_path(version: int) -> str:
    return f"_versions/{version:012d}.json"


class Warehouse:
    """The tables under ``root`` and their progress markers (``marks``), as of when it is opened.

    If ``root`` is omitted, this is a scratch warehouse that lasts until the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        apply_required_settings(spark)
        self.spark = spark
        self._folder = Folder(spark, root or new_scratch_path(spark))
        self.root = self._folder.path
        self.version = int(
            (self._folder.last("_versions/*.json") or "0").removesuffix(".json")
        )
        self._in_transaction = False
        self._after_rollback: list[Callable[[Exception], Any]] = []
        self._restore(
            self._folder.read_text(_get_version_path(self.version))
            if self.version
            else "{}"
        )

    def table(
        self,
        name: str,
        key: Sequence[str] = (),
        surrogate: str | None = None,
        partitioning: Partitioning | None = None,
    ) -> Table:
        """Return a :class:`Table` handle. The table is created on the first write."""
        existing_key = self.files[name].key if name in self.files else ()
        return Table(self, name, list(key or existing_key), surrogate, partitioning)

    def create_views(self) -> None:
        """Register the current snapshot of each table as a temporary view of the same name."""
        for name in self.files:
            self.table(name).read().createOrReplaceTempView(name)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Atomically commit the block's changes to tables and ``marks``, or roll back on error."""
        if self._in_transaction:
            yield
            return
        self._in_transaction, committed_json = True, self._as_json()
        self._after_rollback = callbacks = []
        try:
            yield
            if (manifest_json := self._as_json()) != committed_json:
                self._folder.publish_text(
                    _get_version_path(self.version + 1), manifest_json
                )
                self.version += 1
        except BaseException as error:
            self._in_transaction = False
            self._restore(committed_json)
            if isinstance(error, Exception):
                for callback in callbacks:
                    callback(error)
            raise
        self._in_transaction = False

    def after_rollback(self, callback: Callable[[Exception], Any]) -> None:
        """Register a callback to run outside the current transaction if an error rolls it back."""
        self._after_rollback.append(callback)

    def together(self, *writes: Callable[[], Any]) -> list[Any]:
        """Run writes to different tables in parallel, in a single transaction."""
        with self.transaction():
            return run_in_parallel(self.spark, *writes)

    def append_split(
        self,
        name: str,
        df: DataFrame,
        by: str,
        tables: Mapping[str, Table],
        **metrics: Column,
    ) -> WriteResult:
        """Append rows to ``tables`` in a single pass, routing each on its ``by`` column.

        The tables must be partitioned by load day. New files go in a folder under ``name``.
        """
        routed_df = BY_LOAD_DAY.assign(df.withColumn("_table", col(by)))
        with self.transaction():
            if any(table.declare(df) != BY_LOAD_DAY for table in tables.values()):
                raise ValueError(
                    f"the tables of {name} must be partitioned by load day"
                )
            path = self.new_path(name)
            partition_by = ["_table", PARTITION_COLUMN]
            result = write_parquet(
                routed_df, path, metrics, partition_by, compression=COMPRESSION
            )
            for value, table in tables.items():
                table.attach(f"{result.path}/_table={value}")
        return result

    def new_path(self, name: str) -> str:
        """Return a unique path for a new data folder under ``name``."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def _as_json(self) -> str:
        return json.dumps({"tables": self.files, "marks": self.marks}, default=asdict)

    def _restore(self, manifest_json: str) -> None:
        manifest = json.loads(manifest_json)
        self.files = {
            name: TableManifest(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self.marks: dict[str, Any] = manifest.get("marks", {})
