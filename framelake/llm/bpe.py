"""Byte-level BPE with tiktoken and a local rank file. Encoding and decoding need no shuffle."""

import base64
import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.llm import columns

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# The split pattern that the public 50k rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a SPLIT_PATTERN match ends regardless of context: before the whitespace that
# follows a word, and at the end of a run of letters or digits.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[A-Za-z])(?=[!-@])|(?<=[0-9])(?=[!-/:-~])"
)

PIECE_CHARS = 2**15
MAX_RANK_FILE_BYTES = 64 * 2**20


class Tokenizer:
    """BPE tokenizer built from a rank file, by default ``DEFAULT_RANK_FILE`` in ``$TOKENIZER_DIR``.

    The file is read at construction and the tokenizer is broadcast, so executors need neither the
    file nor network access. There are no special tokens; their strings are encoded as plain text.
    """

    def __init__(
        self, rank_file: str | None = None, piece_chars: int = PIECE_CHARS
    ) -> None:
        path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        if path.stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large for a rank file.")
        lines = map(bytes.split, filter(None, path.read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            path.name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._piece_chars = piece_chars

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate(
            [self._encode_piece(piece) for piece in self.pieces(text)]
        )

    def decode(self, ids: list[int]) -> bytes | None:
        """Return the raw bytes, or None if an id is unknown."""
        try:
            return self._encoding.decode_bytes(ids)
        except (KeyError, OverflowError):
            return None

    def pieces(self, text: str) -> Iterator[str]:
        """Split long text at boundaries that do not affect tokenization."""
        start = 0
        while boundary := _SAFE_BOUNDARY.search(text, start + self._piece_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _encode_piece(self, piece: str) -> np.ndarray:
        if len(piece) <= 4 * self._piece_chars:
            return self._encoding.encode_to_numpy(piece, disallowed_special=())
        # A very long run with no safe boundary would overflow the stack in tiktoken's regex engine.
        matches = (match[0] for match in regex.finditer(SPLIT_PATTERN, piece))
        ids = (
            token
            for match in matches
            for token in self._encoding._encode_single_piece(match)
        )
        return np.fromiter(ids, np.uint32)


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` for each document's full text. Null or empty text gives an empty array.

    Rows are encoded independently, and other columns are preserved.
    """
    spark = docs.sparkSession
    encoder = partial(_encode_texts, spark.sparkContext.broadcast(tokenizer))
    ids = columns.map_texts(spark, encoder, "array<int>", "row.text")
    return columns.unpack_with_fields(
        columns.packed(docs), F.struct(ids.alias("token_ids"))
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is raw bytes because a token slice may end mid-character. It is null if the array
    is null or contains a null or unknown id.
    """
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode_lists(broadcast_tokenizer, id_lists)

    decoder = columns.make_arrow_udf(df.sparkSession, decode_ids, "binary")
    return df.withColumn("decoded", decoder("token_ids"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine ``encode`` and ``decode``, using one Python worker per task instead of two."""
    spark = docs.sparkSession
    round_trip_fn = partial(_encode_and_decode, spark.sparkContext.broadcast(tokenizer))
    result_type = "struct<token_ids array<int>, decoded binary>"
    result = columns.map_texts(spark, round_trip_fn, result_type, "row.text")
    return columns.unpack_with_fields(columns.packed(docs), result)


def _encode_and_decode(tokenizer: Broadcast, texts: pa.Array) -> pa.Array:
    ids = _encode_texts(tokenizer, texts)
    decoded = _decode_lists(tokenizer, ids)
    return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])


def _decode_lists(tokenizer: Broadcast, id_lists: pa.Array) -> pa.Array:
    decoded = [
        (
            tokenizer.value.decode(ids.values.to_numpy().tolist())
            if ids.is_valid and not ids.values.null_count
            else None
        )
        for ids in id_lists
    ]
    return pa.array(decoded, pa.binary())


def _encode_texts(tokenizer: Broadcast, texts: pa.Array) -> pa.Array:
    ids = [tokenizer.value.encode(text).view(np.int32) for text in texts.to_pylist()]
    return pa.array(ids, pa.list_(pa.int32()))
