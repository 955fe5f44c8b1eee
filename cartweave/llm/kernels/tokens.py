"""Batch encoding of texts to token ids."""

import re
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cartweave.llm.kernels.arrays import to_list_array, lengths_to_offsets

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# The word cache is cleared when it exceeds this size.
_CACHE_BYTES = 48 * 1024 * 1024
_TEXT_BATCH_SIZE = 50
_PLAIN_WORD_PATTERN = "^[A-Za-z]+[.,]?$"


class TokenEncoder:
    """Encodes texts without special tokens, using a tokenizer serialized as JSON.

    Two fast paths make encoding several times faster without changing any ids. Each is enabled
    only if a probe shows that the tokenizer supports it. If the tokenizer discards whitespace, it
    encodes words independently, so only distinct words are encoded. If it only lowercases a plain
    word and splits off a trailing comma or period, such words are passed directly to its model.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        probe_text = " It's  a\ttest:\r\n1\v2\f(née) "
        self._by_word = (
            self._encode([probe_text]).flatten()
            == self._encode(probe_text.split()).flatten()
        )
        probe_words = ["a", "McIntosh,", "TESTS.", "zyxqvjk" * 20]
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._has_plain_words = self._encode_plain(
            pa.array(probe_words)
        ) == self._encode(probe_words)
        self._has_plain_words &= not any(
            re.fullmatch("[A-Za-z.,]+", token) for token in added_tokens
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's token count. Texts must not be null."""
        if not self._by_word:
            ids = self._encode(texts.to_pylist())
            return ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy())
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().cast(pa.string()).dictionary_encode()
        ids = self._recall(dict_array.dictionary).take(dict_array.indices)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[words.offsets.to_numpy()]
        )

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        matches_pattern = pc.match_substring_regex(
            distinct_words.take(misses), _PLAIN_WORD_PATTERN
        )
        is_plain = np.asarray(matches_pattern) & self._has_plain_words
        cache_indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._words
        ) + np.arange(len(misses))
        plain_words = distinct_words.take(misses[is_plain])
        other_words = distinct_words.take(misses[~is_plain])
        encoded = self._encode_plain(plain_words), self._encode(
            np.asarray(other_words).tolist()
        )
        self._words = pa.concat_arrays([self._words, plain_words, other_words])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        spaced = pc.replace_substring(pc.replace_substring(words, ".", " ."), ",", " ,")
        parts = pc.ascii_split_whitespace(pc.ascii_lower(spaced))
        dict_array = parts.flatten().dictionary_encode()
        tokenize = self._tokenizer.model.tokenize
        ids_by_part = _to_token_id_array(
            [t.id for t in tokenize(part)] for part in np.asarray(dict_array.dictionary)
        )
        ids = ids_by_part.take(dict_array.indices)
        return to_list_array(
            ids.flatten(), ids.offsets.to_numpy()[parts.offsets.to_numpy()]
        )

    def _encode(self, texts: list[str]) -> pa.Array:
        batches = (
            texts[i : i + _TEXT_BATCH_SIZE]
            for i in range(0, len(texts), _TEXT_BATCH_SIZE)
        )
        return _to_token_id_array(
            encoding.ids
            for batch in batches
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        )


def _to_token_id_array(id_lists: Iterable[list[int]]) -> pa.Array:
    lengths = []

    def record_length(ids: list[int]) -> list[int]:
        lengths.append(len(ids))
        return ids

    flat_ids = np.fromiter(chain.from_iterable(map(record_length, id_lists)), np.uint32)
    return to_list_array(flat_ids, lengths_to_offsets(np.array(lengths, np.int64)))
