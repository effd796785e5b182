import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from framelake.llm import columns
from framelake.llm.words import Words


@given(st.lists(st.text("ab\x00é😀 \n\x0b ", max_size=40), min_size=2))
@settings(deadline=None)
def test_hashes_match_iff_words_are_equal(texts):
    hashes = Words(pa.array(texts)[1:]).hashes()
    word_lists = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts[1:]]
    assert hashes.lengths.tolist() == [len(words) for words in word_lists]
    word_hash_pairs = set(zip(sum(word_lists, []), hashes.values))
    assert len(word_hash_pairs) == len(dict(word_hash_pairs)) == len(set(hashes.values))


def test_plain_words_ignore_case_and_punctuation():
    hashes = Words.plain(pa.array(["“Ça—va?” 42!", "ça va 42"])).hashes()
    assert hashes[0].tolist() == hashes[1].tolist()


def test_blocks_contain_each_text_exactly_once():
    texts = ["", "x" * 3 * columns.BLOCK_BYTES, *["y" * 500_000] * 9]
    blocks = [block.to_pylist() for block in columns.blocks(pa.array(texts))]
    assert len(blocks) > 2 and sum(blocks, []) == texts
