import re
from random import Random

import pytest

from bindery.llm.decontamination import BenchmarkIndex
from bindery.llm.joins import MAX_BROADCAST_ROWS_SETTING
from bindery.llm.queries import benchmark_contamination
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_corpus_df, prose, stored_rows, make_documents_df


def shingles_of(text, width=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def compute_containment_scores(text, item_shingles):
    doc_shingles = set().union(*(shingles_of(text, width) for width in range(1, 6)))
    scores = {
        n: len(doc_shingles & shingles) / len(shingles)
        for n, shingles in enumerate(item_shingles)
        if shingles
    }
    return {n: score for n, score in scores.items() if score >= 0.8}


def build_benchmark_index(spark, *texts):
    items = [{"item_id": n, "text": text} for n, text in enumerate(texts)]
    return BenchmarkIndex.of(make_corpus_df(spark, items, "benchmark"))


def test_contamination_flags_match_brute_force_comparison(spark, corpus):
    distinct_items = {tuple(item.values()) for item in stored_rows(corpus, "benchmark")}
    item_shingles = [shingles_of(text) for _, text in distinct_items]
    doc_scores = [
        (row["doc_id"], compute_containment_scores(row["text"], item_shingles))
        for row in stored_rows(corpus)
    ]
    expected = [
        (doc_id, bool(scores), len(scores), max(scores.values(), default=0.0))
        for doc_id, scores in doc_scores
    ]
    assert any(scores for _, scores in doc_scores)
    assert_same_rows(benchmark_contamination(spark, corpus), expected)


@pytest.mark.parametrize("broadcast_rows", [10**6, -1], ids=["broadcast", "shuffled"])
def test_no_false_negatives_near_threshold_for_any_item_length(
    spark, configure, broadcast_rows
):
    configure(MAX_BROADCAST_ROWS_SETTING, broadcast_rows)
    rng = Random(1)
    items = [
        prose(1_000 + n, size)
        for n, size in enumerate([5, 9, 14, 20, 21, 37, 69, 300] * 4)
    ]
    texts = []
    for n in range(150):
        words = rng.choice(items).upper().split()
        excerpt = words[: 4 + round((len(words) - 4) * rng.uniform(0.7, 0.9))]
        prefix = prose(n, 20_000 if n == 0 else n)
        suffix = prose(n + 500, n)
        texts.append(f"{prefix} «{', '.join(excerpt)}» {suffix}")
    item_shingles = list(map(shingles_of, items))
    doc_scores = (compute_containment_scores(text, item_shingles) for text in texts)
    expected = [
        (n, *leak) for n, leaks in enumerate(doc_scores) for leak in leaks.items()
    ]

    index = build_benchmark_index(spark, *items)
    docs = make_documents_df(spark, *texts)
    assert len(index.partitions) > 4 and 40 < len(expected) < 110
    assert_same_rows(index.leaks(docs), expected)
    assert index.candidates(docs).count() <= len(texts)


@pytest.mark.parametrize("broadcast_rows", [10**6, -1], ids=["broadcast", "shuffled"])
def test_detects_items_shorter_than_shingle_width(spark, configure, broadcast_rows):
    configure(MAX_BROADCAST_ROWS_SETTING, broadcast_rows)
    # These benchmark items are synthetic.
    items = [
        "Zorvak",
        "blue quill",
        "who fed it?",
        "name the third moon",
        "青い羽はどこ",
        prose(3, 20),
    ]
    contaminated_texts = [f"{prose(1)} «{item.upper()}» {prose(2)}" for item in items]
    boundary_text = f"blue quill {prose(4)} who fed it"
    near_miss_text = f"{prose(5)} zorvaks quill blue who fed name the third"
    docs = make_documents_df(spark, *contaminated_texts, boundary_text, near_miss_text)
    index = build_benchmark_index(spark, *items)
    expected = [(n, n, 1.0) for n in range(6)] + [(6, 1, 1.0), (6, 2, 1.0)]
    assert_same_rows(index.leaks(docs), expected)
    assert_same_rows(index.drop_contaminated(docs).select("doc_id"), [(7,)])


def test_drops_only_contaminated_rows_and_none_for_empty_benchmark(spark):
    docs = make_documents_df(spark, prose(1), f"{prose(2)} {prose(3, 20)}", None, "")
    clean_df = build_benchmark_index(spark, prose(3, 20)).drop_contaminated(docs)
    assert_same_rows(clean_df, docs.where("doc_id <> 1"))
    assert_same_rows(build_benchmark_index(spark).drop_contaminated(docs), docs)


def test_shared_boilerplate_does_not_inflate_candidate_pairs(spark):
    preamble = prose(700, 30)
    items = [
        {"item_id": n, "text": f"{preamble} {prose(800 + n, 30)}"} for n in range(40)
    ]
    clean_texts = (f"{preamble} {prose(n)}" for n in range(30))
    docs = make_documents_df(spark, f"{prose(50)} {items[7]['text']}", *clean_texts)
    index = BenchmarkIndex.of(make_corpus_df(spark, items, "benchmark"))
    assert index.candidates(docs).count() == 1
    assert_same_rows(index.leaks(docs), [(0, 7, 1.0)])
