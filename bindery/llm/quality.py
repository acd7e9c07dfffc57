"""Text quality scoring with weak supervision (Dawid and Skene, 1979).

Each labeling rule votes for a text, votes against it, or abstains. Rule accuracies are estimated
without labels, from the agreement between rules across the corpus. Texts are then filtered on
their posterior probability of being good, so a single unreliable rule cannot reject a text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    col,
    concat,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    length,
    lit,
    octet_length,
    replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from bindery.functions.columns import let
from bindery.llm.text import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    count_matches,
    extract_matches,
    null_to_empty,
)
from bindery.sources.scratch import materialize

AGAINST, ABSTAIN, FOR = range(3)

_MAX_VOTE_PATTERNS = 200_000
_MAX_ITERATIONS = 100_000
_TOLERANCE = 1e-9
# The prior assumes that a rule abstains on most texts and is 75% accurate when it votes.
_PRIOR_VOTES_ON_BAD = (0.3, 0.6, 0.1)

# The most common function words in English, French, German and Spanish.
_STOP_WORDS = """
    the of and to in is that with
    le la les de des et un une
    der die das und den von mit ist
    el los las y en que del con""".split()


@dataclass(frozen=True)
class LabelingRule:
    """A rule defined by SQL predicates on :func:`compute_text_metrics`; ``against`` has priority."""

    name: str
    against: str
    in_favour: str | None = None

    @property
    def vote(self) -> Column:
        """The rule's vote on each row."""
        votes_for = expr(self.in_favour or "false")
        return when(expr(self.against), AGAINST).when(votes_for, FOR).otherwise(ABSTAIN)


RULES = (
    LabelingRule("length", "n_words < 50"),
    LabelingRule(
        "word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"
    ),
    LabelingRule("symbols", "n_symbols > 0.1 * n_words"),
    LabelingRule(
        "letters",
        "n_non_letters > 0.12 * word_chars",
        "n_non_letters < 0.08 * word_chars",
    ),
    LabelingRule("letterless_words", "n_letterless_words > 0.2 * n_words"),
    LabelingRule("capitals", "n_capitals > 0.3 * word_chars"),
    LabelingRule("exclamations", "n_exclamations > 0.2 * n_words"),
    LabelingRule(
        "repeated_phrases",
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    LabelingRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    LabelingRule("vocabulary", "n_distinct_words < 0.6 * pow(n_words, 0.85)"),
    LabelingRule(
        "line_ends", "n_closed_lines < 0.3 * n_lines", "n_closed_lines > 0.7 * n_lines"
    ),
    LabelingRule("stop_words", "n_stop_words = 0", "n_stop_words >= 3"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior ``good_share`` and per-class vote likelihoods ``chances[good, rule, vote]``."""

    rules: tuple[LabelingRule, ...]
    good_share: float
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        metrics: DataFrame,
        rules: Sequence[LabelingRule] = RULES,
        prior_share: float = 0.01,
    ) -> LabelModel:
        """Fit the model to the votes on all rows using expectation-maximisation.

        Spark counts the rows per vote pattern, and the number of patterns is bounded by the rules.
        Each class is smoothed with pseudo-counts weighted at ``prior_share`` of the corpus, which
        prevents a corpus with no bad texts from being split into two classes.
        """
        valid_vote_mask = np.array(
            [[True, True, bool(rule.in_favour)] for rule in rules]
        )
        if valid_vote_mask.sum(axis=1).prod(dtype=float) > _MAX_VOTE_PATTERNS:
            raise ValueError("these rules can vote in too many patterns")
        by_pattern = metrics.groupBy(array(*(rule.vote for rule in rules)))
        pattern_counts = sorted(by_pattern.count().collect())
        votes = np.array([pattern for pattern, _ in pattern_counts], int).reshape(
            -1, len(rules)
        )
        counts = np.array([count for _, count in pattern_counts], float)

        pseudo_count = 1 + prior_share * counts.sum()
        prior = (
            valid_vote_mask
            * np.array([_PRIOR_VOTES_ON_BAD, _PRIOR_VOTES_ON_BAD[::-1]])[:, None]
        )
        prior *= pseudo_count / prior.sum(axis=2, keepdims=True)
        one_hot_votes = np.eye(3)[votes]
        p_good = 0.25 ** (votes == AGAINST).sum(axis=1)
        for _ in range(_MAX_ITERATIONS):
            expected_counts = counts * np.array([1 - p_good, p_good])
            class_totals = expected_counts.sum(axis=1) + pseudo_count
            likelihoods = (
                np.einsum("kp,prv->krv", expected_counts, one_hot_votes) + prior
            ) / class_totals[:, None, None]
            model = cls(
                tuple(rules), float(class_totals[1] / class_totals.sum()), likelihoods
            )
            log_odds = model.prior_log_odds + np.einsum(
                "prv,rv->p", one_hot_votes, model.evidence
            )
            p_good, prev_p_good = 1 / (1 + np.exp(-log_odds)), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=_TOLERANCE):
                return model
        raise ArithmeticError("the rules' accuracies did not converge")

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a text is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def evidence(self) -> np.ndarray:
        """The log-likelihood ratio for each rule and vote."""
        return np.log(
            self.chances[1].clip(min=1e-300) / self.chances[0].clip(min=1e-300)
        )

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each rule, excluding abstentions."""
        joint_bad = (1 - self.good_share) * self.chances[0]
        joint_good = self.good_share * self.chances[1]
        correct = joint_bad[:, AGAINST] + joint_good[:, FOR]
        incorrect = joint_bad[:, FOR] + joint_good[:, AGAINST]
        return {
            rule.name: float(accuracy)
            for rule, accuracy in zip(self.rules, correct / (correct + incorrect))
        }

    @property
    def posterior(self) -> Column:
        """The posterior probability that a row of :func:`compute_text_metrics` is good."""
        rule_evidence = zip(self.rules, self.evidence.tolist())
        log_ratios = (get(lit(evidence), rule.vote) for rule, evidence in rule_evidence)
        return 1 / (1 + exp(-sum(log_ratios, lit(self.prior_log_odds))))


def score_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return each row's :func:`compute_text_metrics`, posterior ``quality`` and ``good`` flag.

    ``objections`` lists the rules that voted against the row. Duplicate rows each count towards
    the fit and get the same result regardless of ID. Empty input produces empty output. Null text
    is treated as empty, with all metrics 0, and long texts are not truncated. Other columns are
    ignored.
    """
    metrics = materialize(compute_text_metrics(docs))
    failed_rules = array(*(when(rule.vote == AGAINST, rule.name) for rule in rules))
    quality = LabelModel.fit(metrics, rules).posterior
    scored = metrics.withColumns(
        {"objections": array_compact(failed_rules), "quality": quality}
    )
    return scored.withColumn("good", col("quality") >= min_quality)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the metrics the rules use, from the full ``text`` without a shuffle.

    Only lines containing a word are counted. ``n_dup_lines`` counts duplicates of an earlier line,
    and ``n_repeat_words`` counts words within a repeated trigram. All metrics are 0 for null text.
    """
    text = null_to_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = docs.select(
        "doc_id",
        let(extract_matches(text), _word_metrics).alias("words"),
        let(lines, _line_metrics).alias("lines"),
        _counts_struct(
            n_symbols=count_matches(text, "[#*$%&|<>]"),
            n_non_letters=count_matches(text, rf"[^\p{{L}}{WHITESPACE_CHARS}\p{{M}}]"),
            n_capitals=count_matches(text, r"\p{Lu}"),
            n_exclamations=octet_length(text) - octet_length(replace(text, lit("!"))),
        ).alias("characters"),
    )
    return metrics.select("doc_id", "words.*", "lines.*", "characters.*")


def _counts_struct(**counts: Column) -> Column:
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _word_metrics(words: Column) -> Column:
    return let(
        array_distinct(words),
        lambda distinct_words: _counts_struct(
            n_words=size(words),
            word_chars=length(array_join(words, "")),
            n_distinct_words=size(distinct_words),
            n_stop_words=size(array_intersect(distinct_words, lit(_STOP_WORDS))),
            n_letterless_words=size(
                F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
            ),
            n_repeat_words=when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        ),
    )


def _line_metrics(lines: Column) -> Column:
    punctuated_lines = F.filter(
        lines, lambda line: right(line, lit(4)).rlike(r"[.?…。][\"'”»)\s]*$")
    )
    return _counts_struct(
        n_lines=size(lines),
        n_dup_lines=size(lines) - size(array_distinct(lines)),
        n_closed_lines=size(punctuated_lines),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Each trigram is encoded as a string ending in its position, so sorting makes duplicates adjacent.
    """

    def encode_trigram(pos: Column) -> Column:
        return concat_ws(
            " ", words[pos], words[pos + 1], words[pos + 2], pos.cast("string")
        )

    def count_covered_words(trigrams: Column) -> Column:
        def get_text(i: Column) -> Column:
            return substring_index(trigrams[i], " ", 3)

        def get_positions(i: Column) -> Column:
            start = substring_index(trigrams[i], " ", -1).cast("int")
            return let(start, lambda pos: sequence(pos, pos + 2))

        pair_indexes = sequence(lit(0), size(trigrams) - 2)
        duplicate_indexes = F.filter(
            pair_indexes, lambda i: get_text(i) == get_text(i + 1)
        )
        positions = transform(
            duplicate_indexes, lambda i: concat(get_positions(i), get_positions(i + 1))
        )
        return size(array_distinct(flatten(positions)))

    return let(
        sort_array(transform(sequence(lit(0), size(words) - 3), encode_trigram)),
        count_covered_words,
    )
