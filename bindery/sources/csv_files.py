"""Read and write CSV files with headers, using a dialect that round-trips values losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bindery.sources.warehouse import Warehouse

# RFC 4180 quoting with no trimming. Null is written as an empty field, an empty string as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timeZone": "UTC",
}
# Values may contain line breaks, which makes files unsplittable on read, so keep files small.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with the given DDL schema, or infer the schema in an extra pass.

    Set ``multi_line`` if values can contain line breaks. Each file is then read by a single task.
    """
    # The default null marker is the empty string, which would also turn "" into null.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, nullValue=uuid.uuid4().hex
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return reader.csv(path, schema=schema)


def publish_csv(warehouse: Warehouse, name: str, df: DataFrame) -> str:
    """Export ``df``, atomically replacing the previous export of that name; return the path."""
    path = warehouse.new_path(f"_exports/{name}")
    write_csv(df, path)
    with warehouse.transaction():
        warehouse.marks[f"export.{name}"] = path
    return path


def get_published_csv_path(warehouse: Warehouse, name: str) -> str:
    """Return the directory of the current export with the given name."""
    return warehouse.marks[f"export.{name}"]
