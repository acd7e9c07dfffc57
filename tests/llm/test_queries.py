from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from bindery.llm.__main__ import JOBS
from tests.llm.corpora import document, write_corpus


def run_jobs(spark, corpus, jobs=JOBS):
    with ThreadPoolExecutor(5) as pool:
        results = pool.map(lambda job: job(spark, corpus).collect(), jobs)
    return {job.__name__: rows for job, rows in zip(jobs, results)}


def test_empty_tables_produce_empty_results(spark, empty_corpus):
    assert list(run_jobs(spark, empty_corpus).values()) == [[]] * 10


def test_all_null_tables_produce_one_result_per_row(spark, tmp_path):
    corpus = write_corpus(
        tmp_path, documents=[{}] * 3, pages=[{}] * 3, benchmark=[{}] * 3
    )
    expected = {
        "language_predictions": {"held_out": False, "lang_pred": "und", "score": 0},
        "url_verdicts": {"host": "", "path": "", "rule": None, "verdict": "allow"},
        "quality_verdicts": {"n_words": 0, "base_failed": True, "kept": False},
        "suffix_tree_scores": {"n_tokens": 1, "n_known": 1, "train_tokens": 3},
        "secret_spans": {"n_assign": 0, "spans": ""},
        "license_labels": {"n_words": 0, "first_word": None, "labels": "", "score": 0},
        "simhash_components": {"fingerprint": "0" * 16, "component_id": None},
        "benchmark_contamination": {"contaminated": False},
        "source_mix": {"size": 0, "source_size": 0, "target": 0, "taken": 0},
        "token_shard_index": {"n_tokens": 1},
    }
    results = run_jobs(spark, corpus, (corpus_pipeline.run, *JOBS))
    assert results.pop("run") == []
    for name, rows in results.items():
        actual = [{column: row[column] for column in expected[name]} for row in rows]
        assert actual == [expected[name]] * 3, name


def test_all_operators_and_stages_handle_single_word_corpus(spark, tmp_path):
    # This doc_id is not in either model's holdout set.
    corpus = write_corpus(
        tmp_path, documents=[document(2, "a")], pages=[{"url": "://a"}]
    )
    results = run_jobs(spark, corpus, (corpus_pipeline.run, *JOBS))
    assert [(row.doc_id, row.n_tokens) for row in results.pop("run")] == [(2, 2)] * 2
    assert all(len(rows) == 1 for rows in results.values())
    [prediction], [scores] = (
        results["language_predictions"],
        results["suffix_tree_scores"],
    )
    assert (prediction.lang_pred, prediction.rejected) == ("aa", False)
    assert 10**scores.score == pytest.approx((2 / 5) ** 2)
