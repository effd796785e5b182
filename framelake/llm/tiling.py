"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from typing import NamedTuple

import numpy as np

from framelake.llm.words import GOLDEN_RATIO_64

_BASE = GOLDEN_RATIO_64
_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


class _Tokens:
    """A sequence of 64-bit tokens with constant-time window hashes and a mask of marked tokens."""

    def __init__(self, values: np.ndarray) -> None:
        self.marked = np.zeros(len(values), bool)
        self._powers = np.cumprod(np.full(len(values), _BASE))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), _INVERSE)), out=self._sums[1:]
        )

    def unmarked_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and Karp-Rabin hashes of windows with no marked tokens."""
        marked_counts = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._powers[starts],
        )


def tile(item: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Tile ``item`` with matches of at least ``min_match`` tokens from ``text``, longest first.

    Tiles never overlap on either side and may appear in any order. Ties in length are broken by
    the earliest position in the item, then in the text.
    """
    item_tokens = _Tokens(item)
    text_tokens = _Tokens(text)
    tiles, length = [], min(len(item), len(text)) + 1
    while length := _longest_match(item_tokens, text_tokens, min_match, length - 1):
        item_starts, item_hashes = item_tokens.unmarked_windows(length)
        text_starts, text_hashes = text_tokens.unmarked_windows(length)
        has_match = np.isin(item_hashes, text_hashes)
        for item_start, item_hash in zip(
            item_starts[has_match], item_hashes[has_match]
        ):
            item_span = slice(item_start, item_start + length)
            if item_tokens.marked[item_span].any():
                continue
            for text_start in text_starts[text_hashes == item_hash]:
                text_span = slice(text_start, text_start + length)
                if (
                    not text_tokens.marked[text_span].any()
                    and (item[item_span] == text[text_span]).all()
                ):
                    item_tokens.marked[item_span] = text_tokens.marked[text_span] = True
                    tiles.append(Tile(int(item_start), int(text_start), length))
                    break
    return tiles


def _longest_match(
    item: _Tokens, text: _Tokens, min_length: int, max_length: int
) -> int:
    """Binary search for the longest unmarked hash match. Return its length, or 0 if none exists."""
    best_length, length = 0, max_length
    while min_length <= max_length:
        if np.isin(
            item.unmarked_windows(length)[1], text.unmarked_windows(length)[1]
        ).any():
            best_length, min_length = length, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return best_length
