"""Queries that run the operators with production settings on the corpus tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    expr,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from bindery.llm.corpus import in_fold, read_corpus
from bindery.llm.decontamination import BenchmarkIndex
from bindery.llm.language import LanguageIdentifier
from bindery.llm.license_templates import MENTION
from bindery.llm.licenses import scan_licenses
from bindery.llm.mixing import MixPlan, MixSettings
from bindery.llm.quality import score_quality
from bindery.llm.secrets import BASE_PATTERNS, EXAMPLE, LIVE, scan_secrets
from bindery.llm.simhash import group_near_duplicates
from bindery.llm.suffix_tree import SuffixTree
from bindery.llm.token_shards import get_tokenizer_path, write_token_shards
from bindery.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls, contains_spam_words
from bindery.sources.scratch import new_scratch_path

# (number of folds, held-out fold) for each model.
SCORING_HOLDOUT = (7, 2)
LANGUAGE_HOLDOUT = (5, 0)

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = MixSettings(total_share=1.5, max_epochs=2)
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans and its counts of live and example secrets.

    Each document is treated as a repository and its source as the owner. A span covers the full
    match, including the keyword of an assignment. ``base_sha256`` hashes the spans matched by the
    high-confidence patterns.
    """

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def count_secrets(field: str, value: str) -> Column:
        return size(filter_secrets(field, value)).cast("bigint").alias(f"n_{value}")

    def format_spans(secrets: Column) -> Column:
        def format_span(secret: Column) -> Column:
            return format_string(
                "%s:%d:%d", secret["kind"], secret["start"], secret["end"]
            )

        return array_join(transform(secrets, format_span), ",")

    base_kinds = [pattern.kind for pattern in BASE_PATTERNS]
    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in base_kinds),
        sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        *(count_secrets("verdict", verdict) for verdict in (LIVE, EXAMPLE)),
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree fit on six of seven folds."""
    docs = read_corpus(spark, data_dir)
    is_held_out = in_fold(*SCORING_HOLDOUT)
    tree = SuffixTree.fit(docs.where(~is_held_out))
    return tree.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    return MixPlan.plan(
        read_corpus(spark, data_dir), SOURCE_WEIGHTS, MIX_SETTINGS
    ).usage()


def token_shard_index(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all documents as token shards and return a per-document index of the files."""
    return write_and_index(read_corpus(spark, data_dir), target)


def write_and_index(docs: DataFrame, target: str | None = None) -> DataFrame:
    """Write token shards, then read back each document's position, length and checksum.

    ``target`` must be a new directory. If omitted, the shards go to a scratch path that exists for
    the lifetime of the application.
    """
    path = target or new_scratch_path(docs.sparkSession)
    shards = write_token_shards(docs, path, get_tokenizer_path(TOKENIZER), END_ID)
    return shards.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain 80% of a benchmark item's five-word shingles."""
    index = BenchmarkIndex.of(read_corpus(spark, data_dir, "benchmark"))
    return index.flag(read_corpus(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents to keep by the rules' votes, always rejecting short or repetitive ones."""
    fails_base_filter = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return score_quality(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        fails_base_filter.alias("base_failed"),
        (~fails_base_filter & col("good")).alias("kept"),
        "quality",
        array_join("objections", ",").alias("objections"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document by name, notice or license text.

    The base columns cover mentions only. ``score`` is the strongest evidence found, or 0 if none.
    """

    def format_labels(licenses: Column) -> Column:
        return array_join(sort_array(array_distinct(licenses["label"])), ",")

    matches = col("licenses")
    mentions = F.filter(matches, lambda match: match["evidence"] == MENTION)
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(mentions).cast("bigint").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(matches).alias("labels"),
        zeroifnull(array_max(matches["evidence"])).alias("score"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its connected component.

    Fingerprints are connected if their Hamming distance is at most 2.
    """
    groups = group_near_duplicates(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its template's spam rate."""
    return filter_urls(
        read_corpus(spark, data_dir, "pages"), contains_spam_words("html"), URL_RULES
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained with one of five folds held out."""
    docs = read_corpus(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_HOLDOUT).alias("held_out")
    predictions = train_language_identifier(docs).identify(docs)
    return predictions.select(
        "doc_id", is_held_out, "lang_pred", "score", "rejected", "bits"
    )


def train_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Train a language identifier on the documents outside the held-out fold."""
    return LanguageIdentifier.fit(docs.where(~in_fold(*LANGUAGE_HOLDOUT)))
