"""Corpus pipeline: language ID, near-deduplication, decontamination, mixing and tokenization.

Each stage is a function ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output.
All but the last return the ``documents`` schema. Stages handle the same edge cases as their
operators: nulls, empty and very long texts, duplicates, extra columns and empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, zeroifnull

from bindery.llm.corpus import read_corpus
from bindery.llm.decontamination import BenchmarkIndex
from bindery.llm.mixing import MixPlan
from bindery.llm.queries import (
    MIX_SETTINGS,
    SOURCE_WEIGHTS,
    train_language_identifier,
    write_and_index,
)
from bindery.llm.simhash import drop_near_duplicates
from bindery.session import build_session
from bindery.sources.files import Folder
from bindery.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no corpus language, including null texts and texts with no letters."""
    return train_language_identifier(docs).drop_rejected(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item; null and empty texts are kept."""
    return BenchmarkIndex.of(read_corpus(spark, sf_dir, "benchmark")).drop_contaminated(
        docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to match their target weights.

    A document appears once per epoch that samples it, with its original ID and its text truncated
    to the sampled words. Documents with no words are never sampled.
    """
    mixed_df = MixPlan.plan(docs, SOURCE_WEIGHTS, MIX_SETTINGS).documents()
    return mixed_df.withColumn("n_chars", length("text").cast("bigint"))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, as token shards and return the shard index."""
    return write_and_index(docs, target)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing intermediate results as Parquet.

    Shards are written to ``target``, which must not exist yet. If it is omitted, the shards are
    temporary and last only for the lifetime of the Spark application.
    """
    docs = read_corpus(spark, sf_dir)
    *filter_stages, (_, write_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, target)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on the directories in ``argv``, defaulting to the command-line arguments."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token shards."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents and benchmark"
    )
    parser.add_argument("target", help="a new folder for the shards")
    args = parser.parse_args(argv)
    spark = build_session("bindery corpus pipeline")
    # Fail fast: Spark would also reject an existing target, but not until the last stage.
    if Folder(spark, args.target).exists():
        raise SystemExit(f"{args.target} already exists")
    index_df = run(spark, args.data_dir, args.target)
    doc_count, token_count = index_df.agg(
        count("*"), zeroifnull(F.sum("n_tokens"))
    ).first()
    print(f"{doc_count} documents and {token_count} tokens in {args.target}")


if __name__ == "__main__":
    main()
