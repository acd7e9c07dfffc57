import pytest

from tests.llm.corpora import make_edge_case_documents, prose, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write edge-case documents and a benchmark that contains a passage from one of them."""
    leaked_text = " ".join(prose(9).split()[10:40])
    items = [
        (1, leaked_text),
        (1, leaked_text),
        (None, prose(900, 30)),
        (2, None),
        (3, ""),
        (4, "two words"),
    ]
    benchmark = [{"item_id": item_id, "text": text} for item_id, text in items]
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    return write_corpus(
        corpus_dir, documents=make_edge_case_documents(), benchmark=benchmark
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["odd_corpus", "sample_dir"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
