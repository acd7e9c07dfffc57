from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bindery.llm.encoding import TextEncoder
from bindery.llm.queries import END_ID, TOKENIZER, token_shard_index
from bindery.llm.token_shards import TokenShards, get_tokenizer_path, write_token_shards
from bindery.llm.wavelet import WaveletMatrix
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    document,
    make_corpus_df,
    prose,
    stored_rows,
    make_documents_df,
)

FRAGMENTS = [*" \n\t\r\x1c\x85  　aé7'!<あ😀"]
FRAGMENTS += ["  ", "\n\n", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER)))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(get_tokenizer_path(TOKENIZER).read_text(), END_ID)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    tokens, ends = encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in np.split(tokens, ends[:-1])] == list(
        map(plain_ids, texts)
    )


def test_full_word_cache_does_not_change_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr("bindery.llm.encoding._MAX_REMEMBERED_BYTES", 100)
    encoder = TextEncoder(get_tokenizer_path(TOKENIZER).read_text(), END_ID)
    for text in map(prose, range(3)):
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_tokenizer_without_whitespace_splitting_encodes_full_text():
    path = get_tokenizer_path("word_bpe_49k.json")
    text = "Two  Lines\nof text"
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert TextEncoder(path.read_text(), 0).encode(pa.array([text]))[0].tolist() == [
        *expected,
        0,
    ]


@pytest.mark.parametrize(
    ("size", "distinct"), [(1, 1), (64, 2), (129, 5), (4_000, 256), (200_000, 90_000)]
)
def test_wavelet_matrix_queries_match_source_sequence(size, distinct):
    tokens = 3 * np.random.default_rng(size).integers(distinct, size=size)
    original = WaveletMatrix.of(tokens)
    matrix = WaveletMatrix(original.alphabet, bytes(original.planes), size)
    assert np.array_equal(matrix.tokens(), tokens)
    assert np.array_equal(matrix.access(np.arange(size)), tokens)
    for token in (tokens[0], tokens[-1], matrix.alphabet[-1], 1):
        assert np.array_equal(
            matrix.occurrences(token), np.flatnonzero(tokens == token)
        )
        assert np.array_equal(
            matrix.rank(token, np.arange(size) + 1), np.cumsum(tokens == token)
        )


def test_shards_contain_all_documents_in_order(spark, corpus, plain_ids):
    def sort_key(row):
        return row["doc_id"] is not None, row["doc_id"], (row["text"] or "").encode()

    rows = sorted(stored_rows(corpus), key=sort_key)
    token_ids = [np.array(plain_ids(row["text"]), "<u4") for row in rows]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (r["doc_id"], start, len(ids), crc32(ids))
        for r, start, ids in zip(rows, starts, token_ids)
    ]
    assert_same_rows(token_shard_index(spark, corpus), expected)


def test_token_lookup_counts_and_occurrences_span_shards(spark, tmp_path, plain_ids):
    texts = [None, *map(prose, range(20))]
    path = str(tmp_path / "shards")
    write_token_shards(
        make_documents_df(spark, *texts),
        path,
        get_tokenizer_path(TOKENIZER),
        END_ID,
        2_000,
    )
    shards = TokenShards(spark, path)
    stream = [
        (n, *entry)
        for n, text in enumerate(texts)
        for entry in enumerate(plain_ids(text))
    ]
    assert len(list((tmp_path / "shards").glob("*.zstd.parquet"))) > 4

    positions_df = spark.range(-1, len(stream) + 2).toDF("position")
    assert_same_rows(
        shards.tokens_at(positions_df), enumerate(token for *_, token in stream)
    )
    target_id, _ = plain_ids(" the")
    occurrences = [
        (pos, n, offset)
        for pos, (n, offset, token) in enumerate(stream)
        if token == target_id
    ]
    assert_same_rows(shards.occurrences(target_id), occurrences)
    counts = Counter(
        (token, n) for n, _, token in stream if token in (target_id, END_ID)
    )
    assert_same_rows(
        shards.count([target_id, END_ID, 50_000]),
        [(*key, n) for key, n in counts.items()],
    )


def test_rows_with_same_id_are_distributed_across_tasks_in_order(
    spark, tmp_path, plain_ids, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = [prose(n, 20) for n in range(200)]
    docs_df = make_corpus_df(spark, [document(None, text) for text in texts])
    shards = write_token_shards(
        docs_df, str(tmp_path / "shards"), get_tokenizer_path(TOKENIZER), END_ID
    )
    assert len(list((tmp_path / "shards").glob("*.zstd.parquet"))) > 4
    written = [
        np.frombuffer(row.ids, "<u4")
        for row in shards.documents().sort("start").collect()
    ]
    assert [ids.tolist() for ids in written] == list(map(plain_ids, sorted(texts)))
