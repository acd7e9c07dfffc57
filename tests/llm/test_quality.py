from collections import Counter

import pytest

from bindery.llm.quality import LabelingRule, LabelModel, score_quality
from bindery.llm.queries import quality_verdicts
from tests.comparison import assert_same_rows
from tests.llm.corpora import prose, stored_rows, make_documents_df, split_words


def base_result(row):
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = [pos for pos, trigram in enumerate(trigrams) if counts[trigram] > 1]
    n_repeated_words = len({pos + n for pos in repeat_starts for n in range(3)})
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 50 or 2 * n_repeated_words > len(words),
    )


def test_metrics_match_reference_and_verdicts_match_labels(spark, corpus):
    verdicts = quality_verdicts(spark, corpus).toArrow()
    assert_same_rows(verdicts.select(range(7)), map(base_result, stored_rows(corpus)))
    labels = {row["doc_id"]: row["quality"] for row in stored_rows(corpus, "labels")}
    rows = verdicts.to_pylist()
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    eval_rows = [
        row for row in rows if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(row["kept"] != labels[row["doc_id"]] for row in eval_rows) <= 0.01 * len(
        eval_rows
    )


def test_label_model_estimates_rule_accuracies_without_labels(spark):
    accuracies = {"sharp": 0.95, "fair": 0.8, "weak": 0.65, "blind": 0.5}
    vote_exprs = (
        f"if(rand({n + 10}) < 0.3, 0, if(good = (rand({n + 20}) < {accuracy}), 1, -1)) AS {name}"
        for n, (name, accuracy) in enumerate(accuracies.items())
    )
    ground_truth_df = spark.range(0, 200_000, numPartitions=2).selectExpr(
        "id % 10 < 7 AS good"
    )
    rules = [LabelingRule(name, f"{name} < 0", f"{name} > 0") for name in accuracies]
    model = LabelModel.fit(
        ground_truth_df.selectExpr(*vote_exprs), rules, prior_share=0
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_rejection_requires_multiple_rule_violations(spark):
    # Deliberately degrade the text to mimic navigation menus, spam and all-caps content.
    low_quality = [" | ".join(prose(n).replace(".", "").split()) for n in range(5)]
    low_quality += [prose(n).upper().replace(" ", "!! ") for n in range(5)]
    unpunctuated = prose(7).replace(".", "")
    texts = [unpunctuated, None, *low_quality, *map(prose, range(100, 200))]
    rows_by_id = {
        row.doc_id: row
        for row in score_quality(make_documents_df(spark, *texts)).collect()
    }
    assert rows_by_id[0].objections == ["line_ends"]
    assert [n for n, row in sorted(rows_by_id.items()) if not row.good] == list(
        range(1, 12)
    )


def test_high_quality_corpus_has_no_rejections(spark):
    assert (
        score_quality(make_documents_df(spark, *map(prose, range(50))))
        .where("NOT good")
        .isEmpty()
    )
