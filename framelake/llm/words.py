"""Vectorized tokenization of text batches into flat arrays of 64-bit word hashes."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from framelake.llm.columns import WHITE_SPACE

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
_SPACE = ord(" ")
_BLANK_WHITE_SPACE = bytes(
    _SPACE if chr(byte) in WHITE_SPACE else byte for byte in range(256)
)
_BLANK_PUNCTUATION = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else _SPACE for byte in range(256)
)


@dataclass(frozen=True)
class Sequences:
    """A ragged array of numbers. Sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def counting(cls, lengths: np.ndarray) -> Self:
        """Return the sequence ``range(length)`` for each of the given lengths."""
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        return cls(np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths), bounds)

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> Self:
        bounds = list_array.offsets.to_numpy().astype(np.int64)
        return cls(list_array.flatten().to_numpy(), bounds - bounds[0])

    def to_arrow(self) -> pa.Array:
        """Return lists of ``bigint``. Spark has no unsigned type, so hashes may be negative."""
        return pa.ListArray.from_arrays(self.bounds, self.values.view(np.int64))

    @classmethod
    def unpack(cls, packed: pa.Array) -> Self:
        """Decode the varint-encoded sequences produced by ``pack``."""
        _, offsets, data_buffer = packed.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(packed) + 1, 4 * packed.offset)
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        starts = np.flatnonzero(data < 128)
        values = data[starts].astype(np.int64)
        sizes = np.diff(starts, append=len(data))
        pending, pos = np.flatnonzero(sizes > 1), 1
        while len(pending):
            values[pending] |= (data[starts[pending] + pos] & 127).astype(
                np.int64
            ) << 7 * pos
            pos += 1
            pending = pending[sizes[pending] > pos]
        return cls(values, np.searchsorted(starts, offsets - offsets[0]))

    def pack(self) -> pa.Array:
        """Encode each sequence as ``binary`` using 7-bit varints. Values must be non-negative."""
        sizes = np.ones(len(self.values), np.uint8)
        for bits in range(7, int(self.values.max(initial=0)).bit_length(), 7):
            sizes += self.values >= 1 << bits
        offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))
        data = np.empty(offsets[-1], np.uint8)
        data[offsets[:-1]] = self.values & 127
        pending, pos = np.flatnonzero(sizes > 1), 1
        while len(pending):
            data[offsets[pending] + pos] = self.values[pending] >> 7 * pos & 127 | 128
            pos += 1
            pending = pending[sizes[pending] > pos]
        buffers = [
            None,
            pa.py_buffer(offsets[self.bounds].astype(np.int32)),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.bounds[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spread(self, per_sequence: np.ndarray) -> np.ndarray:
        """Repeat each per-sequence item once for every value in that sequence."""
        return np.repeat(per_sequence, self.lengths, axis=0)

    def holding(self, values: np.ndarray) -> "Sequences":
        """Return sequences with the same bounds and the given values."""
        return Sequences(values, self.bounds)

    def where(self, mask: np.ndarray) -> "Sequences":
        indices = np.flatnonzero(mask)
        return Sequences(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, indices: np.ndarray) -> "Sequences":
        offsets = Sequences.counting(self.bounds[indices + 1] - self.bounds[indices])
        return offsets.holding(
            self.values[offsets.spread(self.bounds[indices]) + offsets.values]
        )

    def padded(self, counts: np.ndarray | int, fill_value: int) -> "Sequences":
        """Right-pad each sequence with ``counts`` copies of ``fill_value``."""
        counts = np.broadcast_to(counts, len(self))
        values = np.insert(self.values, np.repeat(self.bounds[1:], counts), fill_value)
        return Sequences(values, self.bounds + np.concatenate([[0], np.cumsum(counts)]))

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each sequence with ``ufunc``, returning 0 for empty sequences."""
        non_empty = self.lengths > 0
        reduced = ufunc.reduceat(self.values, self.starts[non_empty])
        result = np.zeros((len(self), *self.values.shape[1:]), reduced.dtype)
        result[non_empty] = reduced
        return result


class Words:
    """Byte offsets of the words in a batch of texts. Every word has a space on both sides.

    ``delimiter_table`` is a translation table that maps every delimiter byte to a space.
    """

    def __init__(
        self, texts: pa.Array, delimiter_table: bytes = _BLANK_WHITE_SPACE
    ) -> None:
        # Padding separates the texts and keeps an 8-byte read in bounds at any offset in a text.
        padding, empty = (pa.scalar(text, pa.large_string()) for text in (" " * 8, ""))
        padded = pc.binary_join_element_wise(
            padding, texts.cast(pa.large_string()), padding, empty
        )
        _, offsets, data_buffer = padded.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        data = data_buffer.to_pybytes()[: offsets[-1]].translate(delimiter_table)

        boundaries = (
            np.flatnonzero(np.diff(np.frombuffer(data, np.uint8) != _SPACE)) + 1
        )
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self._bounds = np.searchsorted(self.starts, offsets)
        self._eight_bytes = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    @classmethod
    def plain(cls, texts: pa.Array) -> Self:
        """Tokenize the texts into lowercase alphanumeric words."""
        lowercased = pc.utf8_lower(texts)
        cleaned = pc.replace_substring_regex(lowercased, r"[^\x00-\x7f\pL\pM\pN]", " ")
        return cls(cleaned, _BLANK_PUNCTUATION)

    def read(self, offsets: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each offset as a little-endian integer."""
        return self._eight_bytes[offsets] & _LOW_BYTE_MASKS[num_bytes]

    def hashes(self) -> Sequences:
        """Hash the words of each text in 8-byte chunks."""
        sizes = self.ends - self.starts
        chunks = Sequences.counting((sizes + 7) >> 3)
        remaining = chunks.spread(sizes) - 8 * chunks.values
        chunk_data = self.read(
            chunks.spread(self.ends) - remaining, np.minimum(remaining, 8)
        )
        chunk_hashes = mix(
            mix(chunk_data) + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )
        return Sequences(np.add.reduceat(chunk_hashes, chunks.starts), self._bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(words: Sequences, width: int) -> tuple[Sequences, np.ndarray]:
    """Hash the n-gram of ``width`` words starting at each word.

    Also return a mask of the n-grams that lie entirely within one text.
    """
    num_words = len(words.values)
    values = np.append(words.values, np.zeros(width, np.uint64))
    hashes = np.zeros(num_words, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += values[offset : offset + num_words]
    is_complete = np.arange(width, num_words + width) <= words.spread(words.bounds[1:])
    return words.holding(mix(hashes)), is_complete
