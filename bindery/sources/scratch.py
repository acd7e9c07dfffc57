"""Intermediate results, stored in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from bindery.session import run_in_parallel
from bindery.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_DICTIONARY_OPTION = "parquet.enable.dictionary"
_HIGH_CARDINALITY_TYPES = ("bigint", "timestamp")

_application_folders: dict[tuple[str, str], str] = {}
_application_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    with _application_folders_lock:
        if cache_key not in _application_folders:
            _application_folders[cache_key] = Folder(
                spark, shared_folder
            ).child_until_exit("bindery")
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up when the application or :func:`scratch_scope` exits."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this block on exit, so they do not accumulate.

    DataFrames that read these tables must not be used after the block exits.
    """
    with Folder(spark, _get_application_folder(spark)).temporary_child(
        "scope"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@dataclass(frozen=True)
class WriteResult:
    """The output of a Parquet write and the metrics observed during it."""

    spark: SparkSession
    path: str
    schema: StructType
    metrics: dict[str, Any]
    partition_by: Sequence[str] = ()

    @property
    def count(self) -> int:
        """The number of rows written."""
        return self.metrics["count"]

    @cached_property
    def rows(self) -> DataFrame:
        """The written rows, read back from ``path`` without the partition columns."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .drop(*self.partition_by)
        )


def write_parquet(
    rows: DataFrame,
    path: str,
    metrics: Mapping[str, Column],
    partition_by: Sequence[str] = (),
    dictionaries: bool = True,
    compression: str | None = None,
) -> WriteResult:
    """Write a new Parquet folder, computing the row count and ``metrics`` in the same pass.

    Dictionary encoding is always disabled for bigint (ID) and timestamp columns, where it would
    take a third of the write time and save little space.
    """
    plain_columns = (
        name for name, dtype in rows.dtypes if dtype in _HIGH_CARDINALITY_TYPES
    )
    options = {_DICTIONARY_OPTION: dictionaries}
    options |= {f"{_DICTIONARY_OPTION}#{name}": False for name in plain_columns}
    observation = Observation()
    aggregates = {"count": F.count(lit(1)), **metrics}
    observed_df = rows.observe(
        observation, *(agg.alias(name) for name, agg in aggregates.items())
    )
    writer = observed_df.write.options(**options)
    writer.parquet(
        path, partitionBy=list(partition_by) or None, compression=compression
    )
    return WriteResult(
        rows.sparkSession, path, rows.schema, observation.get, partition_by
    )


def stage(rows: DataFrame, **metrics: Column) -> WriteResult:
    """Write ``rows`` to a scratch table, computing ``metrics`` in the same pass.

    Dictionary encoding is disabled because it would make Spark underestimate the broadcast size.
    """
    return write_parquet(
        rows, new_scratch_path(rows.sparkSession), metrics, dictionaries=False
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, truncating the lineage.

    Downstream steps read only the columns they need. In a join, the result is broadcast exactly
    when its actual size allows it. Otherwise Spark can split skewed keys on the other side,
    which it cannot do against an aggregate or join that is already partitioned by the join key.
    """
    return stage(rows).rows


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames in parallel."""
    return run_in_parallel(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )
