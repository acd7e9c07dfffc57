"""Turning the texts of a task into token ids with the ``tokenizers`` library."""

from __future__ import annotations

import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from bindery.llm.batches import sizes_to_offsets, split_batches_by_bytes

_MAX_REMEMBERED_BYTES = 32 << 20
_BYTES_PER_CALL = 16 << 10
_ID_LIST_TYPE = pa.list_(pa.int32())
# The bytes that a white space character of Unicode can start with in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


class TextEncoder:
    """Gives the ids that the tokenizer gives, but asks it only once about each word.

    A byte-level tokenizer never merges across the blank before a word, so texts are cut there and
    the pieces' ids are remembered, up to a fixed size. Other tokenizers get whole texts.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._end_id = end_id
        self._by_word = _splits_on_whitespace(tokenizer)
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], _ID_LIST_TYPE)

        # A byte-level vocabulary spells each byte with one character.
        spellings = map(
            tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)
        )
        self._token_bytes = np.array([len(spelling or "") for spelling in spellings])
        added = tokenizer.get_added_tokens_decoder().values()
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.content.encode()[0] for token in added)]
        ] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text's followed by the end id, and where each text ends."""
        texts = texts.fill_null("")
        if self._by_word:
            pieces, last_pieces = self._cut(texts)
            ids = self._ids_of(pieces.dictionary).take(pieces.indices)
            ends = ids.offsets.to_numpy()[last_pieces]
        else:
            ids = pa.array(self._ask(texts.to_pylist()), _ID_LIST_TYPE)
            ends = ids.offsets.to_numpy()[1:]
        tokens = np.insert(ids.flatten().to_numpy(), ends, self._end_id)
        return tokens, ends + np.arange(1, len(texts) + 1)

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The texts' pieces, and how many there are through each text.

        A space joins the word after it; a line break before a word stands alone.
        """
        data, text_bounds = _joined(texts)
        is_bound = self._blanks_before_words(" ", data, text_bounds)
        line_breaks = np.flatnonzero(self._blanks_before_words("\n", data, text_bounds))
        is_bound[np.concatenate([text_bounds, line_breaks, line_breaks + 1])] = True
        bounds = np.flatnonzero(is_bound)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers)
        return pieces.dictionary_encode(), np.searchsorted(bounds, text_bounds[1:])

    def _blanks_before_words(
        self, blank: str, data: bytes, bounds: np.ndarray
    ) -> np.ndarray:
        """For each position, whether it has ``blank`` and then, before any bound, surely a word."""
        codes = np.frombuffer(data, np.uint8)
        found = np.zeros(len(data) + 1, bool)
        blanks = np.flatnonzero(codes[:-1] == ord(blank))
        found[blanks] = self._starts_word[codes[blanks + 1]]
        found[bounds - 1] = False
        return found

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """The ids of distinct pieces."""
        asked_at = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        places = np.full(len(pieces), -1)
        places[asked_at[asked_at >= 0]] = np.flatnonzero(asked_at >= 0)
        unseen = pieces.filter(places < 0)
        places[places < 0] = len(self._pieces) + np.arange(len(unseen))

        calls = split_batches_by_bytes(
            [pa.record_batch({"text": unseen})], _BYTES_PER_CALL
        )
        ids = pa.concat_arrays(
            [self._ids, *(self._tokenize(call["text"]) for call in calls)]
        )
        if self._pieces.nbytes + self._ids.nbytes < _MAX_REMEMBERED_BYTES:
            self._pieces, self._ids = pa.concat_arrays([self._pieces, unseen]), ids
        return ids.take(places)

    def _tokenize(self, pieces: pa.Array) -> pa.ListArray:
        """The library is twice as fast on running text, so words with their space go together."""
        data, bounds = _joined(pieces)
        runs = bounds[~self._blanks_before_words(" ", data, bounds)[bounds]]
        answers = self._ask(
            [data[start:end].decode() for start, end in pairwise([0, *runs])]
        )
        ids = np.fromiter(chain.from_iterable(answers), np.int32)
        firsts = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), bounds)
        return pa.ListArray.from_arrays(firsts, ids)

    def _ask(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _splits_on_whitespace(tokenizer: Tokenizer) -> bool:
    """Whether the tokens spell out a text's bytes, and none reaches back over a word's blank."""
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and isinstance(model, models.BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and None not in map(tokenizer.token_to_id, splitter.alphabet())
        and all(
            re.fullmatch("[!-~]+", token.content) and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _joined(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The texts end to end in UTF-8, and their bounds."""
    texts = texts.cast(pa.binary())
    [whole] = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts), b""
    ).to_pylist()
    return whole, sizes_to_offsets(pc.binary_length(texts).to_numpy())
