"""Tokenization with a ``tokenizers`` file, caching ids per word when the result is identical."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

TOKEN_TYPE = np.dtype("<u4")
CACHE_BYTES = 64 * 1024 * 1024
WORDS_PER_CALL = 256
# Detects tokenizers that preserve whitespace or allow tokens to span it.
PROBE_TEXT = " It's  a\tfine day ,\n\nin New York\r\n1 000 .\x0b\x0c\u0301e ( x )  "
SEPARATOR = "\n"


class WordEncoder:
    """Encodes batches of texts into little-endian 32-bit token ids, without special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Most
    words in a corpus repeat, so their ids are cached, and the cache is cleared when full. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: bytes, cache_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ids(PROBE_TEXT) == [
            *chain(*map(self._ids, PROBE_TEXT.split()))
        ]
        if self._by_word:
            self._tokenizer.add_tokens([AddedToken(SEPARATOR, normalized=False)])
        self._cache_bytes = cache_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        if not self._by_word:
            return [
                np.array(self._ids(text.as_py()), TOKEN_TYPE).tobytes()
                for text in texts
            ]
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._word_ids.nbytes > self._cache_bytes:
            self._forget()
        input_indices = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        new_ids = [
            self._encode_words(new_words[start : start + WORDS_PER_CALL].to_pylist())
            for start in range(0, len(new_words), WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode a batch of words in one tokenizer call and split the ids at the separators."""
        ids = np.array(self._ids(SEPARATOR.join(["", *words, ""])), TOKEN_TYPE)
        sep_indices = np.flatnonzero(ids == self._tokenizer.token_to_id(SEPARATOR))
        offsets = (sep_indices - np.arange(len(sep_indices))) * TOKEN_TYPE.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(np.delete(ids, sep_indices)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: bytes) -> WordEncoder:
    """Return this worker's encoder, whose cache is reused across tasks."""
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(definition)
