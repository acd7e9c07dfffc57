"""Corpus table schemas and helpers for joining results back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, to_json, xxhash64

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_key(*extra_columns: str) -> Column:
    """Build a join key from ``doc_id`` and a hash of ``text`` and ``extra_columns``.

    The key handles null and duplicate ids. Its type matches the one read back from Parquet;
    otherwise a join would cast it and trigger another shuffle.
    """
    key = struct("doc_id", xxhash64("text", *extra_columns))
    return key.cast("struct<doc_id bigint, digest bigint>").alias("document")


def pack_rows(docs_df: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and pack all columns into a ``row`` struct to avoid name clashes in joins."""
    return docs_df.select(key, struct("*").alias("row"))


def deduplicate_documents(packed_df: DataFrame) -> DataFrame:
    """Keep one :func:`pack_rows` row per ``document``, deduplicating within each task first.

    The row whose non-text columns sort first as JSON is kept, regardless of partitioning.
    """
    tiebreaker = to_json(col("row").dropFields("text"), {"ignoreNullFields": "false"})
    row_number = F.row_number().over(Window.partitionBy("document").orderBy(tiebreaker))
    return packed_df.withColumn("place", row_number).where("place = 1").drop("place")
