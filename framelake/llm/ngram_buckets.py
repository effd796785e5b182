"""Partition corpus tokens into buckets so that all occurrences of an n-gram are co-located.

Each token is shuffled once, in a window with its preceding words that represents all n-grams ending
at that token. The partition key is the shortest of these n-grams that is not a hot key. As a
result, only the few hot n-grams span multiple buckets, and they do not cause skew.

The most frequent words are encoded by frequency rank in one to three bytes, and the rest by hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.llm.words import GOLDEN_RATIO_64, Sequences, Words, mix

# Sentinels for the end of a text, and for a context word too rare to be part of a longer n-gram.
END, RARE = 0, 1

WINDOWS_SCHEMA = "bucket long, ranks binary, unranked array<long>"

# Rank 0 marks a word encoded by its hash. Rank 1 is reserved for ``RARE``.
_UNRANKED, _FIRST_RANK = 0, 2

_CHUNK_BYTES = 2**19


@dataclass
class BloomFilter:
    """A blocked Bloom filter that sets three bits of one cell per key, with no false negatives."""

    cells: np.ndarray

    _SHIFTS = (46, 52, 58)

    @classmethod
    def of(cls, table: DataFrame, num_rows: int, max_cells: int) -> Self:
        cells = np.zeros(min(max_cells, 1 << (num_rows // 4).bit_length()), np.int64)
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in cls._SHIFTS
        )
        cell_index = F.col("key").bitwiseAND(len(cells) - 1).cast("int")
        cell_masks = (
            table.groupBy(cell_index).agg(F.bit_or(F.expr(bitmask_sql))).toArrow()
        )
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(cells)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        masks = reduce(
            np.bitwise_or, (1 << (keys >> shift & 63) for shift in self._SHIFTS)
        )
        return self.cells[keys & (len(self.cells) - 1)] & masks == masks


@dataclass
class BucketLayout:
    """Partitioning and encoding of ``order``-word windows. Does not affect counts or scores.

    ``ranked`` holds the counts of the most frequent words by key, in descending order. ``frequent``
    is a Bloom filter containing every word that may be part of a longer n-gram.
    """

    order: int
    buckets: int
    crowded: pd.Index
    ranked: pd.Series
    frequent: BloomFilter

    def is_crowded(self, keys: np.ndarray) -> np.ndarray:
        return self.crowded.get_indexer(keys) >= 0

    def homes(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's bucket id, salting tokens whose n-grams are all hot to avoid skew."""
        partition_keys = tokens.copy()
        hot_positions = np.flatnonzero(self.is_crowded(tokens))
        for length in range(2, self.order + 1):
            *_, (keys, _) = iter_suffix_keys(windows_at(tokens, hot_positions, length))
            partition_keys[hot_positions] = keys
            hot_positions = hot_positions[self.is_crowded(keys)]
        partition_keys[hot_positions] += hot_positions
        return (partition_keys % self.buckets).astype(np.min_scalar_type(self.buckets))

    def deal(
        self, tokens: np.ndarray
    ) -> tuple[dict[str, pa.Array], Sequences, np.ndarray]:
        """Partition a block of tokens into one ``WINDOWS_SCHEMA`` row per non-empty bucket.

        Return the rows, each row's token positions, and each token's count (0 if unranked).
        """
        bucket_ids = self.homes(tokens)
        positions = np.argsort(bucket_ids, kind="stable")
        bucket_sizes = np.bincount(bucket_ids)
        nonempty_buckets = np.flatnonzero(bucket_sizes)
        bounds = np.append(0, np.cumsum(bucket_sizes[nonempty_buckets]))

        vocab_indices = self.ranked.index.get_indexer(tokens)
        token_ranks = np.where(
            vocab_indices < 0, _UNRANKED, vocab_indices + _FIRST_RANK
        ).astype(np.int32)
        windows = windows_at(
            np.where(self.frequent.passes(tokens), token_ranks, RARE),
            positions,
            self.order,
        )
        # No n-gram extends past a rare word, so each preceding word can be encoded in one byte.
        for later, earlier in pairwise(windows[::-1]):
            earlier[later == RARE] = RARE
        windows[-1] = token_ranks[positions]
        ranks = Sequences(windows.T.ravel(), self.order * bounds)

        unranked_indices = np.flatnonzero(ranks.values == _UNRANKED)
        source_positions = (
            positions[unranked_indices // self.order]
            + unranked_indices % self.order
            + 1
            - self.order
        )
        unranked = Sequences(
            tokens.take(source_positions, mode="wrap"),
            np.searchsorted(unranked_indices, ranks.bounds),
        )
        rows = {
            "bucket": pa.array(nonempty_buckets),
            "ranks": ranks.pack(),
            "unranked": unranked.to_arrow(),
        }
        return (
            rows,
            Sequences(positions, bounds),
            np.append(self.ranked.to_numpy(), 0)[vocab_indices],
        )

    def unpack(self, batch: pa.RecordBatch) -> tuple[np.ndarray, Sequences]:
        """Decode ``WINDOWS_SCHEMA`` rows into windows and a per-row mask of unranked tokens."""
        ranks = Sequences.unpack(batch["ranks"])
        words = np.append([_UNRANKED, RARE], self.ranked.index.to_numpy())[ranks.values]
        is_unranked = ranks.values == _UNRANKED
        words[is_unranked] = batch["unranked"].flatten().to_numpy()
        unranked_token_mask = Sequences(
            is_unranked[self.order - 1 :: self.order], ranks.bounds // self.order
        )
        return (
            np.ascontiguousarray(words.reshape(-1, self.order).T),
            unranked_token_mask,
        )


def tokenize(texts: pa.Array) -> Sequences:
    """Return the hashes of each text's ASCII-lowercased words, followed by an ``END`` token."""
    tokens = Words(pc.ascii_lower(texts)).hashes().padded(1, END)
    return tokens.holding(tokens.values.view(np.int64))


def windows_at(tokens: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Return the window ending at each position as a column, wrapping to the block's last END."""
    return tokens.take(positions + np.arange(1 - length, 1)[:, None], mode="wrap")


def iter_suffix_keys(
    windows: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """Yield the n-gram keys and context keys for window suffixes of length 1, 2, and so on.

    An n-gram's key combines the hashes of its context (all but the last token) and its suffix.
    """
    yield windows[-1], None
    while len(windows) > 1:
        contexts, suffixes = windows[:-1], windows[1:]
        mixed_contexts = (contexts.view(np.uint64) + GOLDEN_RATIO_64) * GOLDEN_RATIO_64
        windows = mix(mixed_contexts + suffixes.view(np.uint64)).view(np.int64)
        yield windows[-1], contexts[-1]


def max_suffix_lengths(windows: np.ndarray) -> np.ndarray:
    """Return each window's longest suffix length, bounded by its text's start or a rare word."""
    lengths = np.ones(windows.shape[1], np.int64)
    can_extend = True
    for words in windows[-2::-1]:
        can_extend = can_extend & (words != RARE)
        lengths += can_extend
        can_extend &= words != END
    return lengths


def pieces(rows: pa.Table) -> list[pa.RecordBatch]:
    """Split a bucket's rows into batches that stay small after decoding."""
    batch_size = max(1, len(rows) * _CHUNK_BYTES // max(1, rows.nbytes))
    return [
        batch for batch in rows.combine_chunks().to_batches(batch_size) if len(batch)
    ]
