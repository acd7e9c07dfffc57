from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, transform

from bindery.llm.mixing import (
    MixPlan,
    MixSettings,
    sample_capped_multinomial,
    permute_index,
)
from bindery.llm.queries import source_mix
from bindery.operators.slicing import MIN_SLICE_ROWS_SETTING
from tests.comparison import assert_same_rows
from tests.llm.corpora import document, make_corpus_df, stored_rows, split_words


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if weights[source] * scale > 2 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_sources_meet_targets_with_at_most_two_epochs_per_document(spark, corpus):
    rows = [
        (r["doc_id"], len(split_words(r["text"])), r["source"])
        for r in stored_rows(corpus)
    ]
    sizes, sampled_words = Counter(), Counter()
    for _, size, source in rows:
        sizes[source] += size
    targets = reference_targets(sizes)
    mix = source_mix(spark, corpus).toArrow()
    expected = [
        (n, size, sizes[source], float(targets[source])) for n, size, source in rows
    ]
    assert_same_rows(mix.select(["doc_id", "size", "source_size", "target"]), expected)
    for row in mix.to_pylist():
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_mix_outputs_are_consistent_and_independent_of_partitioning(
    spark, configure, monkeypatch
):
    monkeypatch.setattr("bindery.llm.mixing._SHARDS_PER_STRETCH", 3)
    sources = ["big", "big", "small", None, "unwanted"]
    texts = (" ".join(f"{n}/{word}" for word in range(n % 23)) for n in range(120))
    rows = [document(n, text, source=sources[n % 5]) for n, text in enumerate(texts)]
    docs_df = make_corpus_df(spark, rows)
    weights = {"big": 1, "small": 4, None: 0.7}
    settings = MixSettings(
        total_share=0.9, max_epochs=2, block_words=8, shard_blocks=16
    )
    plan = MixPlan.plan(docs_df, weights, settings)
    blocks = plan.blocks().toArrow()
    mixed_df = plan.documents()

    word_counts = Counter(
        word for words in blocks["words"].to_pylist() for word in words
    )
    assert mixed_df.columns == docs_df.columns
    assert word_counts == Counter(
        word for row in mixed_df.collect() for word in row.text.split()
    )
    words_per_doc = Counter(int(word.split("/")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter(
        {row.doc_id: row.taken for row in plan.usage().collect()}
    )
    assert (
        max(word_counts.values()) == 2
        and "unwanted" not in blocks["source"].to_pylist()
    )

    assert sum(len(words) != 8 for words in blocks["words"].to_pylist()) <= 2 * len(
        weights
    )
    shards = blocks.group_by("shard").aggregate([("slot", "list"), ("source", "list")])
    for shard in shards.to_pylist():
        assert sorted(shard["slot_list"]) == list(range(len(shard["slot_list"])))
        assert (
            10 <= len(shard["slot_list"]) <= 17 and len(set(shard["source_list"])) > 1
        )

    configure(MIN_SLICE_ROWS_SETTING, 5)
    assert_same_rows(
        MixPlan.plan(docs_df.repartition(3), weights, settings).blocks(), blocks
    )


def test_oversized_mix_is_capped_at_max_epochs(spark):
    docs_df = make_corpus_df(
        spark, [document(1, "a b c"), document(2, "d", source="other")]
    )
    usage_df = MixPlan.plan(
        docs_df, [1], MixSettings(total_share=5, max_epochs=2)
    ).usage()
    assert_same_rows(
        usage_df.select("doc_id", "target", "taken"), [(1, 6.0, 6), (2, 2.0, 2)]
    )


def test_duplicate_documents_resolve_to_same_row_regardless_of_input_order(spark):
    rows = [document(1, "a b c", lang) for lang in ("aa", "bb")]
    for input_rows in (rows, rows[::-1]):
        mixed_df = MixPlan.plan(make_corpus_df(spark, input_rows), [1]).documents()
        assert_same_rows(mixed_df, make_corpus_df(spark, [rows[0]] * 2))


def test_permute_index_is_bijective_and_uncorrelated_across_keys(spark):
    sizes_df = spark.sql("SELECT explode(array(1L, 2L, 7L, 500L)) AS size")

    def permute_range(key):
        indexes = expr("sequence(0, size - 1)")
        return transform(indexes, lambda n: permute_index(n, col("size"), lit(key)))

    for size, perm_a, perm_b in sizes_df.select(
        "size", permute_range(1), permute_range(2)
    ).collect():
        assert sorted(perm_a) == sorted(perm_b) == list(range(size))
    assert (
        abs(np.corrcoef([range(500), perm_a, perm_b])[np.triu_indices(3, 1)]).max()
        < 0.15
    )


def test_shard_counts_are_multinomial_and_capped_at_remaining_counts():
    rng = np.random.default_rng(0)
    remaining = np.array([60_000, 30_000, 10_000, 0])
    samples = np.array(
        [sample_capped_multinomial(rng, 100, remaining) for _ in range(2_000)]
    )
    assert samples.mean(axis=0) == pytest.approx([60, 30, 10, 0], rel=0.03)
    assert samples.var(axis=0) == pytest.approx([24, 21, 9, 0], rel=0.15)
    assert sample_capped_multinomial(rng, 7, np.array([5, 1, 1])).tolist() == [5, 1, 1]
