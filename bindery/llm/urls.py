"""Allow or block web pages by URL, using explicit rules first and learned templates as a fallback.

Each host's paths form a tree, with numbers and ids replaced by placeholders. Level by level, a
branch keeps its literal segment only if its bad-page rate differs significantly from its siblings'.
The other branches are merged into the wildcard ``*``, along with their subtrees. The leaves are
templates such as ``/shop/*/page-{n}``, which are blocked if their smoothed bad-page rate is high.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from bindery.functions.columns import ColumnLike, as_column
from bindery.llm.joins import lookup_join
from bindery.llm.text import ascii_lower, null_to_empty
from bindery.sources.scratch import materialize, stage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = (
    r"(?<![0-9A-Za-z-])(?=[a-fA-F-]*[0-9])[0-9a-fA-F-]{16,}(?![0-9A-Za-z])"
)
_COUNT_COLUMNS = ("pages", "labelled", "bad")

# Keywords that flag a page as gambling, adult or pharmaceutical spam.
SPAM_WORDS = "adult bets betting casino escort jackpot payday pills poker porn viagra xxx".split()


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for ``host`` and its subdomains, matching on the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.net/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for learning path templates.

    A segment with fewer than ``min_pages`` pages becomes a wildcard. At any depth, a branch is
    split from its siblings if its absolute z-score is at least ``min_z``. A template is blocked if
    its add-one smoothed bad-page rate is at least ``min_purity``.
    """

    min_pages: int = 3
    min_z: float = 3.0
    min_purity: float = 0.8


def filter_urls(
    pages: DataFrame,
    is_bad: ColumnLike,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Return each page's ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    The longest matching rule sets the verdict and the training label, with ties broken by list
    order. If no rule matches, the template sets the verdict and ``is_bad`` (null if unknown) is the
    label. Templates without labels are allowed. A ``url`` that is null or lacks ``://`` has an
    empty host and path. Every row is counted and returned with its ``page_id``, even if that is
    null or duplicated. URL length is unlimited, other columns are ignored, and empty input
    returns no rows.
    """
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = materialize(
        pages.select("page_id", "url", as_column(is_bad).alias("is_bad"))
        .withColumns({"host": ascii_lower(host), "path": path})
        .withColumns(
            {"rule": _match_longest_rule(rules), "shape": _normalize_path("path")}
        )
        .withColumn("is_bad", coalesce(col("rule.verdict") == BLOCK, "is_bad"))
        .drop("url")
    )

    template_verdict = when(col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    return lookup_join(
        parsed, stage(learn_path_templates(parsed, settings)), ["host", "shape"]
    ).select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def contains_spam_words(html: ColumnLike) -> Column:
    """Flag pages containing any of ``SPAM_WORDS``. The label is noisy, and null for null input."""
    return as_column(html).rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b")


def learn_path_templates(pages: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Map each ``host`` and ``shape`` to a ``template`` and its smoothed ``is_bad`` rate.

    Nodes are only aggregated and joined, so a single host can have any number of paths.
    """
    path_counts = pages.groupBy("host", "shape").agg(
        count("*").alias("pages"),
        count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    )
    initial_columns = {
        "id": monotonically_increasing_id(),
        "template": lit(""),
        "rest": col("shape"),
    }
    is_pending = size("rest") > 0
    iterations = [
        stage(path_counts.withColumns(initial_columns), growing=count_if(is_pending))
    ]
    while iterations[-1].metrics["growing"]:
        extended = _extend_templates(iterations[-1].rows.where(is_pending), settings)
        iterations.append(stage(extended, growing=count_if(is_pending)))
    completed = (
        result.rows.where(~is_pending).drop("id", "rest") for result in iterations
    )
    paths = reduce(lambda left, right: left.unionByName(right), completed)

    purity = (F.sum("bad") + 1) / (F.sum("labelled") + 2)
    templates = stage(paths.groupBy("host", "template").agg(purity.alias("purity")))
    return lookup_join(paths.drop(*_COUNT_COLUMNS), templates, ["host", "template"])


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    rule_matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(
        *rule_matches, lit(None).cast("struct<name string, verdict string>")
    )


def _normalize_path(path: ColumnLike) -> Column:
    """Split a path into segments, replacing ids and numbers with placeholders."""
    normalized = regexp_replace(
        regexp_replace(path, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return regexp_extract_all(normalized, lit("/([^/]*)"))


def _extend_templates(paths: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Move segments, or wildcards, from ``rest`` to the template, up to and including the next split.

    A node's paths stay grouped until a branch differs from its siblings, so all levels down to that
    split are evaluated at once. The number of iterations depends on the splits, not on path length.
    """
    node_keys = ["host", "template"]
    level_keys = [*node_keys, "place"]
    branch_keys = [*level_keys, "segment"]
    segments = paths.select(
        "id", *node_keys, *_COUNT_COLUMNS, posexplode("rest").alias("place", "segment")
    )
    branch_sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    branches = materialize(segments.groupBy(branch_keys).agg(*branch_sums))
    level_sums = (F.sum(name).alias(f"all_{name}") for name in _COUNT_COLUMNS)
    level_totals = stage(branches.groupBy(level_keys).agg(*level_sums))

    is_only_child = col("pages") == col("all_pages")
    literal_branches = stage(
        lookup_join(
            branches.where(col("pages") >= settings.min_pages), level_totals, level_keys
        )
        .where(is_only_child | (F.abs(_sibling_z_score()) >= settings.min_z))
        .select(*branch_keys, (~is_only_child).alias("forks"))
    )
    splits = stage(
        literal_branches.rows.where("forks")
        .groupBy(node_keys)
        .agg(F.min("place").alias("fork"))
    )

    template_segment = (
        when(isnotnull("forks"), col("segment")).otherwise("*").alias("step")
    )
    ordered_segments = sort_array(collect_list(struct("place", template_segment)))[
        "step"
    ].alias("steps")
    extensions = (
        lookup_join(
            segments.drop(*_COUNT_COLUMNS), literal_branches, branch_keys, "left"
        )
        .groupBy("id")
        .agg(ordered_segments)
    )
    joined = lookup_join(paths, splits, node_keys, "left").join(extensions, "id")
    num_consumed = coalesce(col("fork") + 1, size("rest"))
    updated_columns = {
        "template": concat_ws("/", "template", F.slice("steps", 1, num_consumed)),
        "rest": F.slice("rest", num_consumed + 1, size("rest")),
    }
    return joined.withColumns(updated_columns).drop("fork", "steps")


def _sibling_z_score() -> Column:
    """Return the two-proportion z-score of a branch's bad-page rate; null if a side has no labels."""
    branch_count = col("labelled")
    sibling_count = col("all_labelled") - col("labelled")
    pooled_rate = try_divide("all_bad", "all_labelled")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * branch_count
        * try_divide(sibling_count, "all_labelled")
    )
    return try_divide(col("bad") - pooled_rate * branch_count, sqrt(variance))
