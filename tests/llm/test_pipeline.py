from collections import Counter
from itertools import accumulate

import corpus_pipeline
from bindery.sources.scratch import materialize
from tests.llm.corpora import (
    document,
    make_corpus_df,
    make_edge_case_documents,
    prose,
    split_words,
)


def test_each_stage_processes_previous_stage_output(spark, odd_corpus):
    unknown_language_doc = document(300, "这是一个编造的句子" * 9, None)
    near_duplicate = document(301, f"{prose(1, 30_000)} tari")
    docs_df = make_corpus_df(
        spark, [*make_edge_case_documents(), unknown_language_doc, near_duplicate]
    )
    outputs = []
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, odd_corpus))
        outputs.append(docs_df.collect())
    known_language, deduplicated, decontaminated, mixed, indexed = (
        Counter(row.doc_id for row in rows) for rows in outputs
    )

    assert not {
        100,
        101,
        102,
        105,
        300,
    } & known_language.keys() and known_language.keys() >= {*range(60), 301}
    assert known_language - deduplicated >= Counter({3: 2, 301: 1, 2**63 - 1: 1})
    assert deduplicated.keys() >= {*range(60)}
    assert 9 in deduplicated - decontaminated and (
        deduplicated - decontaminated
    ).keys() <= {9, 104}
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in outputs[2:4]
    )
    assert (
        abs(words_after - 1.5 * words_before) <= 3
        and mixed <= decontaminated + decontaminated
    )
    assert indexed == mixed
    starts, lengths = zip(*sorted((row.start, row.n_tokens) for row in outputs[-1]))
    assert starts == tuple(accumulate(lengths[:-1], initial=0))


def test_empty_corpus_produces_empty_token_index(spark, empty_corpus):
    index_df = corpus_pipeline.run(spark, empty_corpus)
    assert (
        index_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and index_df.isEmpty()
    )
