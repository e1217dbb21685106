"""Byte-level BPE encoding and decoding with tiktoken and a local rank file, without shuffles."""

import base64
import re
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.llm.texts import split_into_chunks, sanitized_text
from cowatch.llm.workers import broadcast_vocabulary, prepare_workers

# Pre-tokenization pattern for the rank files. Tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Positions that always end a match: between non-whitespace and whitespace, and between a letter
# or digit and punctuation. The second rule handles scripts without spaces, and lists only
# characters whose category is stable across Unicode versions.
SAFE_BOUNDARY = re.compile(
    r"(?<=\S)[ \t\r\n]|(?<=[0-9A-Za-z\u3041-\u3093\u4e00-\u9fa5])[!-/:-@\u3001\u3002\uff0c]"
)
CHUNK_CHARS = 32 * 1024


class Codec:
    """BPE encoder and decoder for text of any length, matching tiktoken's unchunked output."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._splitting = self._encoding(SPLIT_PATTERN)

    def encode(self, text: str, chunk_chars: int = CHUNK_CHARS) -> np.ndarray:
        """Encode text as token ids, treating special-token strings as ordinary text."""
        encoded_chunks = []
        for chunk in split_into_chunks(text, SAFE_BOUNDARY, chunk_chars):
            if len(chunk) <= 2 * chunk_chars:
                ids = self._splitting.encode_ordinary(chunk)
            else:
                # A chunk this long could overflow the stack of tiktoken's regex engine.
                matches = regex.finditer(SPLIT_PATTERN, chunk)
                ids = [
                    i
                    for match in matches
                    for i in self._unsplit.encode_ordinary(match[0])
                ]
            encoded_chunks.append(np.fromiter(ids, np.int32, len(ids)))
        return np.concatenate(encoded_chunks)

    def decode(self, ids: pa.Array | None) -> bytes | None:
        """Decode token ids to raw bytes, or return None for null or out-of-vocabulary ids."""
        if ids is None or ids.null_count:
            return None
        id_array = ids.to_numpy()
        chunks = (
            id_array[start : start + CHUNK_CHARS]
            for start in range(0, len(id_array), CHUNK_CHARS)
        )
        try:
            return b"".join(
                self._splitting.decode_bytes(chunk.tolist()) for chunk in chunks
            )
        except (KeyError, OverflowError):
            return None

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def with_token_ids(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Add a ``token_ids`` array column, which is empty for null or empty text."""
    prepare_workers(documents.sparkSession)
    rank_file = broadcast_vocabulary(documents.sparkSession, ranks_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _get_worker_codec(rank_file.value)
        return pa.array(
            [codec.encode(text.as_py()) for text in texts], pa.list_(pa.int32())
        )

    # Mark as nondeterministic, or Spark would re-encode for each Python UDF that reads the ids.
    return documents.withColumn(
        "token_ids", encode.asNondeterministic()(sanitized_text())
    )


def with_decoded_bytes(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add a ``decoded`` column with the bytes of ``token_ids``; null if any id is null or unknown.

    The bytes are not decoded as UTF-8, because a slice of a document's ids may end mid-character.
    """
    prepare_workers(encoded.sparkSession)
    rank_file = broadcast_vocabulary(encoded.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        codec = _get_worker_codec(rank_file.value)
        return pa.array([codec.decode(ids.values) for ids in id_lists], pa.binary())

    return encoded.withColumn("decoded", decode("token_ids"))


@lru_cache(maxsize=1)
def _get_worker_codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)
