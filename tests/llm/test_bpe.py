import base64
import hashlib
import os
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from framelake.llm import bpe, queries
from tests.llm.corpus import collect_by_id


@pytest.fixture(scope="module")
def whole():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def in_tiny_pieces():
    return bpe.Tokenizer(piece_chars=2)


@given(st.text("the'srl 19.,-_\n\t\r\x1c\x85 é漢😀", max_size=60))
@settings(deadline=None, max_examples=1000)
def test_chunking_does_not_change_tokens(whole, in_tiny_pieces, text):
    assert in_tiny_pieces.encode(text).tolist() == whole.encode_ordinary(text)


def test_long_character_runs_round_trip():
    tokenizer = bpe.Tokenizer()
    text = " " * 1_200_000 + "ab" * 200_000
    assert tokenizer.decode(tokenizer.encode(text).tolist()) == text.encode()


def test_token_round_trip_query_matches_tiktoken(spark, tables, texts, whole):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = collect_by_id(queries.token_round_trip(spark, tables))
    for doc_id, text in texts.items():
        token_ids = whole.encode_ordinary(text)
        assert rows[doc_id][1:] == (
            len(token_ids),
            sha256_hex(" ".join(map(str, token_ids))),
            sha256_hex(text),
        )


def test_decode_returns_raw_bytes_or_null(spark, whole):
    partial_char_ids = whole.encode_ordinary("😀")[:1]
    token_id_lists = [partial_char_ids, [], None, [1, None], [-1], [10**6]]
    df = spark.createDataFrame(
        enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    decoded = [
        row.decoded
        for row in bpe.decode(df, bpe.Tokenizer()).orderBy("doc_id").collect()
    ]
    assert decoded == ["😀".encode()[:3], b"", None, None, None, None]
