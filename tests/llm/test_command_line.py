import inspect

import pytest

import corpus_pipeline
from bindery.llm import __main__ as command_line
from bindery.llm import queries
from bindery.llm.token_shards import TokenShards
from tests.comparison import assert_same_rows
from tests.llm.corpora import document, prose, write_corpus


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    for module in (command_line, corpus_pipeline):
        monkeypatch.setattr(module, "build_session", lambda _name: spark)


@pytest.fixture
def small_corpus(tmp_path) -> str:
    return write_corpus(
        tmp_path / "corpus", documents=[document(n, prose(n)) for n in range(5)]
    )


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    functions = inspect.getmembers(queries, inspect.isfunction)
    module_functions = {
        name: fn for name, fn in functions if fn.__module__ == queries.__name__
    }
    query_names = {
        name
        for name, fn in module_functions.items()
        if "data_dir" in inspect.signature(fn).parameters
    }
    assert query_names and query_names <= set(capsys.readouterr().out.split())


def test_previews_result_when_no_output_path_is_given(small_corpus, capsys):
    command_line.main(["license_labels", small_corpus])
    assert "base_labels" in capsys.readouterr().out


def test_writes_shards_and_index_to_given_paths(spark, small_corpus, tmp_path):
    target = str(tmp_path / "shards")
    output = str(tmp_path / "index")
    command_line.main(
        ["token_shard_index", small_corpus, "--target", target, "--output", output]
    )
    stored_df = TokenShards(spark, target).documents().drop("ids")
    assert_same_rows(spark.read.parquet(output).drop("ids_crc32"), stored_df)
    assert stored_df.count() == 5


def test_pipeline_rejects_existing_target_before_reading_input(tmp_path):
    with pytest.raises(SystemExit, match="already exists"):
        corpus_pipeline.main([str(tmp_path / "no_corpus"), str(tmp_path)])
