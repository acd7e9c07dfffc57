import math
import re
from collections import Counter
from zlib import crc32

import pytest

from bindery.llm.language import LanguageIdentifier, LanguageSettings
from bindery.llm.queries import language_predictions
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    SYLLABLES,
    document,
    make_corpus_df,
    prose,
    stored_rows,
    make_documents_df,
)


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        document(n, prose(n, lang=lang), lang) for lang in SYLLABLES for n in range(40)
    ]
    return make_corpus_df(spark, rows)


def extract_ngrams(text, order):
    normalized = "^" * (order - 1) + re.sub(r"[\W\d_]+", " ", f"{text.lower()} ")
    return [normalized[i : i + order] for i in range(len(normalized) - order + 1)]


def reference_bits_per_char(train_texts, text, order):
    """Compute bits per character directly from the interpolated Kneser-Ney formula."""
    counts = {
        order: Counter(
            ngram
            for train_text in train_texts
            for ngram in extract_ngrams(train_text, order)
        )
    }
    for length in reversed(range(1, order)):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def compute_probability(ngram):
        if not ngram:
            return 1 / 150_000
        order_counts = counts[len(ngram)]
        lower_order_prob = compute_probability(ngram[1:])
        context_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        n1, n2 = (
            list(order_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        smoothed_count = (
            max(order_counts[ngram] - discount, 0)
            + discount * len(context_counts) * lower_order_prob
        )
        return (
            smoothed_count / sum(context_counts) if context_counts else lower_order_prob
        )

    ngrams = extract_ngrams(text, order)
    return -sum(math.log2(compute_probability(ngram)) for ngram in ngrams) / len(ngrams)


def test_cross_entropy_matches_reference_when_text_is_chunked(spark, monkeypatch):
    monkeypatch.setattr("bindery.llm.language._GRAMS_PER_STEP", 50)
    train_texts = [prose(1), prose(2), prose(3)]
    test_texts = [prose(4, 30), " 12 Ünseen, TARI", "a"]
    identifier = LanguageIdentifier.fit(make_documents_df(spark, *train_texts))
    predictions_df = identifier.identify(make_documents_df(spark, *test_texts))
    expected = [
        (n, reference_bits_per_char(train_texts, text, 4))
        for n, text in enumerate(test_texts)
    ]
    assert_same_rows(predictions_df.select("doc_id", "bits"), expected)


def test_predicts_held_out_languages_and_und_for_texts_without_letters(spark, corpus):
    rows = stored_rows(corpus)
    predictions = language_predictions(spark, corpus).collect()
    assert Counter(pred.doc_id for pred in predictions) == Counter(
        row["doc_id"] for row in rows
    )
    docs_by_id = {row["doc_id"]: row for row in rows}
    pred_doc_pairs = [
        (pred, docs_by_id[pred.doc_id])
        for pred in predictions
        if pred.doc_id is not None
    ]
    for pred, doc in pred_doc_pairs:
        assert (
            pred.held_out == (crc32(str(pred.doc_id).encode()) % 5 == 0)
            and 0 <= pred.score <= 1
        )
        assert (pred.lang_pred != "und") == any(map(str.isalpha, doc["text"] or ""))
    held_out = [
        (pred, doc["lang"])
        for pred, doc in pred_doc_pairs
        if pred.held_out and doc["lang"]
    ]
    correct_count = sum(
        pred.lang_pred == lang and not pred.rejected for pred, lang in held_out
    )
    assert correct_count >= 0.99 * len(held_out)


def test_rejects_texts_in_unknown_languages(spark, training):
    known = [
        prose(500, 20_000, "bb"),
        prose(501, 3, "cc"),
        f"{prose(502)} Quixotic jumping fox.",
    ]
    unknown = [
        "Quixotic jumping foxes vex my dwarf's wizard. " * 9,
        "这是一个编造的句子" * 9,
    ]
    unknown += ["42", "", None]
    docs = make_documents_df(spark, *known, *unknown)
    identifier = LanguageIdentifier.fit(training)
    assert_same_rows(identifier.drop_rejected(docs), docs.where("doc_id < 3"))
    predictions = identifier.identify(docs).orderBy("doc_id").collect()
    assert [pred.lang_pred for pred in predictions[:3] + predictions[5:]] == [
        "bb",
        "cc",
        "aa",
        *["und"] * 3,
    ]
    assert all((pred.score < 0.5) == pred.rejected for pred in predictions)


def test_pruned_models_respect_max_grams_and_distinguish_languages(spark, training):
    identifier = LanguageIdentifier.fit(
        training, LanguageSettings(sample_rows=8, max_grams=600)
    )
    assert 100 < sum(len(model.shares.keys) for model in identifier.models) <= 600
    predictions_df = identifier.identify(
        make_documents_df(spark, *(prose(600, lang=lang) for lang in SYLLABLES))
    )
    assert_same_rows(predictions_df.select("doc_id", "lang_pred"), enumerate(SYLLABLES))


def test_breaks_ties_alphabetically_and_predicts_und_without_labels(spark):
    for languages, expected in ((["zz", "yy"], ("yy", False)), ([None], ("und", True))):
        docs = make_corpus_df(
            spark, [document(1, prose(1), lang) for lang in languages]
        )
        predictions_df = LanguageIdentifier.fit(docs).identify(docs)
        assert_same_rows(
            predictions_df.select("lang_pred", "rejected").distinct(), [expected]
        )


def test_training_sample_ignores_duplicates_and_texts_without_letters(spark):
    settings = LanguageSettings(sample_rows=8)
    rows = [
        document(n, prose(n, lang=lang), lang) for lang in SYLLABLES for n in range(8)
    ]
    noise_rows = [document(n, prose(0, lang="bb"), "bb") for n in range(3_000)]
    noise_rows += [document(n, str(n), "cc") for n in range(3_000)]
    test_df = make_documents_df(spark, *(prose(600, lang=lang) for lang in SYLLABLES))
    predictions_df = LanguageIdentifier.fit(
        make_corpus_df(spark, rows + noise_rows), settings
    ).identify(test_df)
    assert_same_rows(predictions_df.select("doc_id", "lang_pred"), enumerate(SYLLABLES))
    assert_same_rows(
        predictions_df,
        LanguageIdentifier.fit(make_corpus_df(spark, rows), settings).identify(test_df),
    )
