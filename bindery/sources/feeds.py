"""Read change feeds from files or Kafka, and split archived feeds into batches."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
    xxhash64,
    zeroifnull,
)

from bindery.sources.inputs import SCHEMAS

_SPLIT_ACCURACY = 100
# By default Spark ignores new files that are more than a week older than the latest file.
_MAX_FILE_AGE = "36500d"


class FileListing(NamedTuple):
    """A summary of the files at a path. The digests cover paths, sizes and modification times.

    ``newest`` is the latest mtime in epoch milliseconds. ``is_folder`` is false if no files exist.
    """

    files: int
    is_folder: bool
    newest: int
    digest: int
    earlier_digest: int

    @classmethod
    def of(cls, spark: SparkSession, path: str, earlier_until: int) -> FileListing:
        """Summarize ``path``; ``earlier_digest`` covers files modified up to ``earlier_until``."""
        modified_at = unix_millis("modificationTime")
        digest = xxhash64("path", "length", modified_at)
        summary_df = (
            spark.read.format("binaryFile")
            .load(path)
            .agg(
                count("*"),
                count_if(col("path").contains(f"/{path.rpartition('/')[2]}/")) > 0,
                zeroifnull(F.max(modified_at)),
                zeroifnull(bit_xor(digest)),
                zeroifnull(bit_xor(when(modified_at <= earlier_until, digest))),
            )
        )
        return cls(*summary_df.first())


def stream_files(
    spark: SparkSession,
    path: str,
    table: str,
    file_format: str = "parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that land in ``path``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).format(file_format)
    reader = reader.option("maxFileAge", _MAX_FILE_AGE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.load(path)


def to_topic_messages(kafka_df: DataFrame) -> DataFrame:
    """Map batch or streaming Kafka source records to the ``customer_topic`` schema."""
    return kafka_df.selectExpr(
        "offset AS topic_offset",
        "partition AS topic_partition",
        "string(key) AS message_key",
        "string(value) AS message_value",
        "timestamp AS received_at",
    )


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive, roughly equal batches by the non-null ``arrival_col``.

    Returns fewer than ``num_batches`` if there are too few distinct timestamps.
    """
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = percentile_approx(unix_micros(arrival_col), fractions, _SPLIT_ACCURACY)
    boundaries = sorted(set((df.agg(quantiles).first()[0] or [])[:-1]))

    def filter_time_range(lower: int | None, upper: int | None) -> DataFrame:
        batch_df = df
        if lower is not None:
            batch_df = batch_df.where(col(arrival_col) > timestamp_micros(lit(lower)))
        if upper is not None:
            batch_df = batch_df.where(col(arrival_col) <= timestamp_micros(lit(upper)))
        return batch_df

    return [
        filter_time_range(lower, upper)
        for lower, upper in pairwise([None, *boundaries, None])
    ]
