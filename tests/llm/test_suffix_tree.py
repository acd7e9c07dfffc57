import json
import math
import tracemalloc
from collections import Counter, defaultdict
from functools import cache
from random import Random
from uuid import uuid4
from zlib import crc32

import pytest
from pyspark import cloudpickle

from bindery.llm.joins import MAX_BROADCAST_ROWS_SETTING
from bindery.llm.queries import suffix_tree_scores
from bindery.llm.suffix_tree import MAX_HOT_ENTRIES_SETTING, SuffixTree, TreeSettings
from tests.comparison import assert_same_rows
from tests.llm.corpora import prose, stored_rows, make_documents_df, split_words
from tests.shuffles import measure_shuffle_bytes

END = ""


def tokens_of(text):
    return (*split_words(text, lower=True), END)


class ReferenceSuffixTree:
    """Dict-based reference model that scores each token using its longest retained context."""

    def __init__(self, texts, settings):
        self.settings, self.counts = settings, Counter()
        for tokens in map(tokens_of, texts):
            for length in range(1, settings.depth + 2):
                self.counts.update(zip(*(tokens[offset:] for offset in range(length))))
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.distinct = len(unigram_counts)
        self.listed = defaultdict(set)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= settings.min_count:
                self.listed[ngram[:-1]].add(ngram[-1])
        self.probability, self.rest = cache(self._probability), cache(self._rest)
        divergent = [context for context in list(self.listed) if self._differs(context)]
        self.contexts = {
            context[offset:] for context in divergent for offset in range(len(context))
        }

    def _rest(self, context, given_context):
        return 1 - sum(
            self.probability(given_context, token) for token in self.listed[context]
        )

    def _probability(self, context, token):
        if not context:
            return (self.counts[token,] + 1) / (self.tokens + self.distinct + 1)
        backoff_prob = self.probability(context[1:], token)
        prior = self.settings.prior_weight
        if token not in self.listed[context]:
            return (
                backoff_prob
                * self.rest(context, context)
                / self.rest(context, context[1:])
            )
        count = self.counts[*context, token] - self.settings.discount
        return (count + prior * backoff_prob) / (self.counts[context] + prior)

    def _differs(self, context):
        contexts = (context, context[1:])
        probs = [
            [self.probability(c, token) for c in contexts]
            for token in self.listed[context]
        ]
        probs.append([self.rest(context, given_context) for given_context in contexts])
        divergence = sum(
            prob * math.log(prob / backoff_prob) for prob, backoff_prob in probs
        )
        return self.counts[context] * divergence > self.settings.min_divergence * (
            len(probs) - 1
        )

    def scores(self, text):
        tokens = tokens_of(text)
        base_score = 0.0
        score = 0.0
        for pos, token in enumerate(tokens):
            context = tokens[max(0, pos - self.settings.depth) : pos]
            while context and context not in self.contexts:
                context = context[1:]
            base_score += math.log10(self.probability((), token))
            score += math.log10(self.probability(context, token))
        return (
            len(tokens),
            sum((token,) in self.counts for token in tokens),
            base_score,
            score,
        )


def test_scores_match_reference_tree(spark, corpus):
    def is_held_out(row):
        return row["doc_id"] is not None and crc32(str(row["doc_id"]).encode()) % 7 == 2

    rows = stored_rows(corpus)
    reference = ReferenceSuffixTree(
        [row["text"] for row in rows if not is_held_out(row)], TreeSettings()
    )
    expected = [
        (r["doc_id"], is_held_out(r), reference.tokens, *reference.scores(r["text"]))
        for r in rows
    ]
    columns = (
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    assert_same_rows(suffix_tree_scores(spark, corpus).select(*columns), expected)
    if len(rows) > 500:
        assert (
            sum(
                score - base_score
                for _, held_out, *_, base_score, score in expected
                if held_out
            )
            > 0
        )


def test_context_length_adapts_to_data_and_distributions_sum_to_one(spark):
    rng = Random(3)
    phrases = ["a b c", "d b e", "f", "g", "h"]
    texts = [" ".join([*rng.choices(phrases, k=60), f"rare{n}"]) for n in range(50)]
    n_tokens = sum(len(tokens_of(text)) for text in texts)
    settings = TreeSettings(min_count=math.ceil(0.002 * n_tokens), min_divergence=4.0)
    reference = ReferenceSuffixTree(texts, settings)
    assert ("a", "b") in reference.contexts and ("f", "g") not in reference.contexts
    vocabulary = [*{token for text in texts for token in tokens_of(text)}, "unseen"]
    for context in reference.contexts:
        assert sum(
            reference.probability(context, token) for token in vocabulary
        ) == pytest.approx(1)

    eval_texts = ["a b c", "a b e", "D B E rare3 unseen", None]
    scored_df = SuffixTree.fit(make_documents_df(spark, *texts), settings).score(
        make_documents_df(spark, *eval_texts)
    )
    assert_same_rows(
        scored_df, [(n, *reference.scores(text)) for n, text in enumerate(eval_texts)]
    )


def test_contexts_seen_three_times_are_retained_in_large_corpus(spark):
    passage = "p q r s"
    texts = ["x " * 100_000] * 31 + [passage] * 3
    *counts, base_score, score = ReferenceSuffixTree(texts, TreeSettings()).scores(
        passage
    )
    assert score > base_score + 10
    scored_df = SuffixTree.fit(make_documents_df(spark, *texts)).score(
        make_documents_df(spark, passage)
    )
    assert_same_rows(scored_df, [(0, *counts, base_score, score)])


def test_oversized_tree_is_joined_instead_of_collected(spark, configure, monkeypatch):
    configure(MAX_HOT_ENTRIES_SETTING, 20)
    configure(MAX_BROADCAST_ROWS_SETTING, -1)
    texts = [prose(n % 12) for n in range(60)]
    eval_texts = [*texts[:12], prose(99), f"{prose(1, 30)} {prose(2, 30)}", None]
    docs_df = make_documents_df(spark, *texts)
    reference = ReferenceSuffixTree(texts, TreeSettings())
    collected = []

    def spy_to_arrow(df, original=type(docs_df).toArrow):
        collected.append(original(df))
        return collected[-1]

    monkeypatch.setattr(type(docs_df), "toArrow", spy_to_arrow)
    scored_df = SuffixTree.fit(docs_df).score(make_documents_df(spark, *eval_texts))
    assert sum(len(table) for table in collected if "key" in table.column_names) <= 20
    assert len(reference.contexts) > 200
    assert_same_rows(
        scored_df, [(n, *reference.scores(text)) for n, text in enumerate(eval_texts)]
    )


def test_saturated_key_filter_does_not_change_scores(spark, monkeypatch):
    monkeypatch.setattr("bindery.llm.key_filter._MAX_CELLS", 1)
    texts = [prose(n % 12) for n in range(30)]
    docs_df = make_documents_df(spark, *texts)
    reference = ReferenceSuffixTree(texts, TreeSettings())
    scored_df = SuffixTree.fit(docs_df).score(docs_df)
    assert_same_rows(
        scored_df, [(n, *reference.scores(text)) for n, text in enumerate(texts)]
    )


def test_tree_fit_on_empty_corpus_has_no_known_tokens(spark):
    scored_df = SuffixTree.fit(make_documents_df(spark)).score(
        make_documents_df(spark, "some words")
    )
    assert_same_rows(scored_df, [(0, 3, 0, 0.0, 0.0)])


def test_rare_keys_are_not_exploded_and_fit_leaves_no_shuffle_files(
    spark, configure, capsys
):
    configure(MAX_HOT_ENTRIES_SETTING, 0)
    texts = [prose(n % 12) for n in range(60)]
    trees = []
    docs_df = make_documents_df(spark, *texts)
    reference = ReferenceSuffixTree(texts, TreeSettings())
    assert (
        measure_shuffle_bytes(spark, lambda: trees.append(SuffixTree.fit(docs_df)))
        < 10_000
    )

    scored_df = trees[0].score(docs_df)
    scored_df.explain()
    assert "explode" not in capsys.readouterr().out
    assert_same_rows(
        scored_df, [(n, *reference.scores(text)) for n, text in enumerate(texts)]
    )


def test_words_differing_by_one_byte_are_distinct_tokens_at_any_length(spark):
    # Synthetic words that differ at a single position by a letter or a control character.
    lengths, chars = range(1, 20), "bé\x00\x1f"
    words = [
        "a" * pos + c + "a" * (n - pos - 1)
        for n in lengths
        for pos in range(n)
        for c in chars
    ]
    texts = [" ".join(words), "\t\n\x0b\x0c\r".join(words).replace("a", "A"), "", None]
    tree = SuffixTree.fit(make_documents_df(spark, *texts), TreeSettings(depth=0))
    assert (tree.train_tokens, tree.distinct_tokens) == (
        2 * len(words) + 4,
        len(words) + 1,
    )


def test_task_batch_size_and_peak_memory_are_bounded(
    spark, configure, monkeypatch, tmp_path
):
    batch_setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure(batch_setting, "64m")
    configure(MAX_HOT_ENTRIES_SETTING, 12)
    texts = ["some frequent words " * (200 + n) + f"ending{n}" for n in range(7)]
    text_expr = "concat(repeat('some frequent words ', int(200 + id % 7)), 'ending', id % 7) AS text"
    docs_df = spark.range(4200, numPartitions=1).selectExpr("id AS doc_id", text_expr)

    def spy_map_in_arrow(df, function, schema, original=type(docs_df).mapInArrow):
        def profile_memory(batches):
            batch_sizes = []
            tracemalloc.start()
            yield from function(
                batch_sizes.append(batch.nbytes) or batch for batch in batches
            )
            metrics = {
                "batch": max(batch_sizes),
                "peak": tracemalloc.get_traced_memory()[1],
            }
            tracemalloc.stop()
            (tmp_path / f"{step}-{uuid4()}").write_text(json.dumps(metrics))

        step = "score" if "doc_id" in df.columns else "fit"
        return original(
            df, profile_memory if "text" in df.columns else function, schema
        )

    def get_max_metric(step, metric):
        return max(
            json.loads(file.read_text())[metric] for file in tmp_path.glob(f"{step}-*")
        )

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    settings = TreeSettings(depth=1)
    scored_df = SuffixTree.fit(docs_df, settings).score(docs_df)
    assert get_max_metric("score", "peak") < 20 << 20
    assert (
        get_max_metric("score", "batch") < 5 << 20
        and get_max_metric("fit", "batch") < 5 << 20
    )
    assert spark.conf.get(batch_setting) == "64m"
    expected = list(map(ReferenceSuffixTree(texts * 600, settings).scores, texts))
    assert_same_rows(scored_df, [(n, *expected[n % 7]) for n in range(4200)])


def test_hot_entries_are_not_serialized_in_task_closure(spark, monkeypatch):
    docs_df = spark.range(50_000).selectExpr("id AS doc_id", "string(id) AS text")
    closure_sizes = []
    tree = SuffixTree.fit(docs_df, TreeSettings(depth=0))

    def spy_map_in_arrow(df, function, schema, original=type(docs_df).mapInArrow):
        closure_sizes.append(len(cloudpickle.dumps(function)))
        return original(df, function, schema)

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    assert tree.score(docs_df).where("n_known = 2").count() == 50_000
    assert max(closure_sizes) < 100_000


def test_scoring_row_count_does_not_grow_with_text_length(
    spark, configure, monkeypatch
):
    configure(MAX_HOT_ENTRIES_SETTING, 0)
    texts = [prose(n % 12) for n in range(60)]
    settings = TreeSettings(depth=1)
    docs_df = make_documents_df(spark, *texts)
    reference = ReferenceSuffixTree(texts, settings)
    tree = SuffixTree.fit(docs_df, settings)
    emitted_rows = spark.sparkContext.accumulator(0)
    row_counts = []

    def spy_map_in_arrow(df, function, schema, original=type(docs_df).mapInArrow):
        def count_output_rows(batches):
            return (
                emitted_rows.add(len(batch)) or batch for batch in function(batches)
            )

        return original(df, count_output_rows, schema)

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    for repeats in (2, 10):
        eval_texts, emitted_rows.value = [f"{text} " * repeats for text in texts], 0
        scored_df = tree.score(make_documents_df(spark, *eval_texts))
        assert_same_rows(
            scored_df,
            [(n, *reference.scores(text)) for n, text in enumerate(eval_texts)],
        )
        row_counts.append(emitted_rows.value)
    assert 0 < row_counts[1] <= row_counts[0]


def test_flushing_partial_sums_produces_identical_scores(spark, configure, monkeypatch):
    configure(MAX_HOT_ENTRIES_SETTING, 0)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    docs_df = make_documents_df(
        spark, *(prose(n % 12) for n in range(60)), "unseen", None
    )
    tree = SuffixTree.fit(docs_df, TreeSettings(depth=1))
    expected = sorted(tree.score(docs_df).collect())
    monkeypatch.setattr("bindery.llm.suffix_tree._SUMS_HELD", 4)
    assert sorted(tree.score(docs_df).collect()) == expected
