"""Helpers for building small input tables from Python rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from bindery.sources.inputs import SCHEMAS, schema_of

Rows = Sequence[Mapping[str, object]]


def at(iso_string: str) -> datetime:
    """Parse an ISO date or datetime string as a UTC timestamp."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def _to_arrow(table_name: str, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema_of(table_name)))


def make_input_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling omitted columns with null."""
    return spark.createDataFrame(_to_arrow(table_name, rows), schema_of(table_name))


def write_file(path: Path, table_name: str, rows: Rows) -> None:
    """Write rows of an input table as one Parquet file."""
    pq.write_table(_to_arrow(table_name, rows), path)


def write_tables(folder: Path, files: int = 1, **tables: Rows) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for table_name in SCHEMAS:
        table_dir = folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(files):
            rows = tables.get(table_name, [])[part::files]
            write_file(table_dir / f"part-{part}.parquet", table_name, rows)
    return str(folder)
