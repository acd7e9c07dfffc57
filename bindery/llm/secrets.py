"""Detect credentials in text and separate live secrets from examples by how widely they appear.

A key from a tutorial is copied by many owners, while a leaked key belongs to a single owner, no
matter how many of their repositories contain it. Candidates are compared by a hash of their value,
so plaintext values are never shuffled or written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from bindery.functions.columns import ColumnLike, as_column, let
from bindery.llm.joins import lookup_join
from bindery.llm.text import extract_matches
from bindery.sources.scratch import materialize, stage

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule based on the leftmost non-overlapping matches of ``pattern``.

    The value is capture group ``value_group`` and must match ``value_pattern``. A match that fails
    this check still consumes its text. Unless ``certain`` is set, a match is reported only if it
    is classified as live.
    """

    kind: str
    pattern: str
    value_group: int = 0
    value_pattern: str = ""
    certain: bool = False


BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        value_pattern="^.{6}",
        certain=True,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", certain=True),
    SecretPattern("hex", "[0-9a-f]{24,}", certain=True),
)
SPECULATIVE_PATTERNS = (
    SecretPattern("bearer", r"Bearer\x20+([A-Za-z0-9+/_.=-]{16,})", value_group=1),
    SecretPattern("login", r"://[^\s:/@]{1,64}:([^\s/@]{6,128})@", value_group=1),
    SecretPattern(
        "random", "[A-Za-z0-9+_-]{24,}", value_pattern=r"^(?=.*[a-z])(?=.*[A-Z]).*\d"
    ),
)

# Words commonly used as placeholders for real credentials.
_PLACEHOLDER_WORDS = (
    r"(?i)changeme|dummy|example|password|placeholder|redacted|sample|xxxx|your"
)
_MIN_ENTROPY_BITS = 2.5


def scan_secrets(
    docs: DataFrame,
    repository: ColumnLike = "doc_id",
    owner: ColumnLike = "source",
    patterns: Sequence[SecretPattern] = BASE_PATTERNS + SPECULATIVE_PATTERNS,
    min_example_owners: int = 3,
    min_example_repositories: int = 10,
) -> DataFrame:
    """Return ``doc_id`` and a ``secrets`` array for each row, sorted by start and then by pattern.

    Each secret has a ``kind``, ``start`` and ``end`` (code points, end exclusive), ``value_hash``,
    the counts of ``repositories`` and ``owners`` that contain the value, and a ``verdict``:

    * ``example`` if the value has at least ``min_example_owners`` owners, or appears in at least
      ``min_example_repositories`` repositories across multiple owners;
    * otherwise ``live`` if it looks randomly generated, and ``placeholder`` if it does not.

    Null and empty texts have no secrets. All null owners count as one, as do an owner's null
    repositories. Rows with a null or duplicate ID each get a result, but duplicates are counted
    once. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    candidates = concat(
        *(
            _extract_candidates(col("text"), *ranked_pattern)
            for ranked_pattern in enumerate(patterns)
        )
    )
    scanned = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            as_column(repository).alias("repository"),
            as_column(owner).alias("owner"),
            candidates.alias("candidates"),
        )
    )
    matches = materialize(_locate_matches(scanned))
    is_example = (col("owners") >= min_example_owners) | (
        (col("owners") > 1) & (col("repositories") >= min_example_repositories)
    )
    verdict = (
        when(is_example, EXAMPLE).when(col("generated"), LIVE).otherwise(PLACEHOLDER)
    )
    secret = struct(
        "kind", "start", "end", "value_hash", "repositories", "owners", "verdict"
    )
    sorted_secrets = sort_array(
        collect_list(struct("start", "rank", secret.alias("secret")))
    )
    secrets_by_row = (
        lookup_join(
            matches, stage(count_repositories_and_owners(matches)), ["value_hash"]
        )
        .withColumn("verdict", verdict)
        .where(col("certain") | (col("verdict") == LIVE))
        .groupBy("row")
        .agg(sorted_secrets["secret"].alias("secrets"))
    )
    df = scanned.select("row", "doc_id").join(secrets_by_row, "row", "left")
    return df.select("doc_id", coalesce("secrets", array()).alias("secrets"))


def count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count the distinct ``repositories`` and ``owners`` for each ``value_hash``.

    Each step uses map-side aggregation, so a value found in most documents is not a hot key.
    """
    occurrences = candidates.select("value_hash", "owner", "repository").distinct()
    repos_per_owner = occurrences.groupBy("value_hash", "owner").count()
    return repos_per_owner.groupBy("value_hash").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )


def _extract_candidates(text: Column, rank: int, pattern: SecretPattern) -> Column:
    """Extract a pattern's matches, each with its end offset relative to the previous match's end."""

    def build_candidate(match: Column, gap: Column) -> Column:
        return let(
            regexp_extract(match, pattern.pattern, pattern.value_group),
            lambda value: struct(
                lit(rank).alias("rank"),
                lit(pattern.kind).alias("kind"),
                lit(pattern.certain).alias("certain"),
                length(match).alias("length"),
                (length(gap) + length(match)).alias("advance"),
                value.rlike(pattern.value_pattern).alias("fits"),
                sha2(value, 256).alias("value_hash"),
                _looks_generated(value).alias("generated"),
            ),
        )

    def build_candidates(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern.pattern), 1, size(matches))
        return when(
            size(matches) > 0, zip_with(matches, gaps, build_candidate)
        ).otherwise(array())

    return let(extract_matches(text, pattern.pattern), build_candidates)


def _looks_generated(value: Column) -> Column:
    """Check for mixed character classes, sufficient Shannon entropy and no placeholder words."""

    def add_entropy(acc: Column, character: Column) -> Column:
        frequency = 1 - length(replace(value, character)) / length(value)
        return acc - let(frequency, lambda p: p * log2(p))

    entropy = aggregate(
        array_distinct(extract_matches(value, "(?s).")), lit(0.0), add_entropy
    )
    has_mixed_chars = value.rlike("[A-Za-z]") & value.rlike("[0-9+/=]|^[A-Z]{20}")
    return (
        has_mixed_chars
        & ~value.rlike(_PLACEHOLDER_WORDS)
        & (entropy >= _MIN_ENTROPY_BITS)
    )


def _locate_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per valid match with its offsets. Each window partition covers one text."""
    exploded = scanned.select("row", "repository", "owner", posexplode("candidates"))
    end = F.sum("advance").over(Window.partitionBy("row", "rank").orderBy("pos"))
    matches = exploded.select("*", "col.*").drop("col").withColumn("end", end)
    return matches.where("fits").withColumn("start", col("end") - col("length"))
