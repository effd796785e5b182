"""Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019) over word shingles."""

import numpy as np
import pandas as pd

from framelake.llm.words import GOLDEN_RATIO_64, Sequences, mix, window_hashes

_POSITION_MASK = np.uint64(2**30 - 1)


def labelled_shingles(words: Sequences, shingle_size: int) -> Sequences:
    """Hash each shingle of ``shingle_size`` words together with its occurrence index in the text.

    The index makes repeated shingles distinct, so repetition affects similarity. A text with fewer
    than ``shingle_size`` words, including an empty text, produces one shingle.
    """
    windows, is_full_window = window_hashes(
        words.padded(np.maximum(shingle_size - words.lengths, 0), 0), shingle_size
    )
    shingles = windows.where(is_full_window)

    per_text_keys = shingles.values + shingles.spread(
        np.arange(len(shingles), dtype=np.uint64)
    )
    sorted_keys = np.sort(per_text_keys)
    duplicate_keys = pd.Index(
        np.unique(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    )
    group_ids = duplicate_keys.get_indexer(per_text_keys)
    positions = np.flatnonzero(group_ids >= 0)
    positions = positions[np.argsort(group_ids[positions], kind="stable")]
    occurrence_indices = Sequences.counting(np.bincount(group_ids[positions])).values
    shingles.values[positions] += mix(occurrence_indices.astype(np.uint64))
    return shingles


def signatures(
    shingles: Sequences, num_signatures: int, signature_length: int
) -> np.ndarray:
    """Return ``num_signatures`` Order MinHash signatures per text.

    Each signature selects the first ``signature_length`` shingles under a random permutation and
    hashes them in text order. Signatures match only if the texts contain those shingles in the same
    order, so unlike plain MinHash, the collision probability reflects edit similarity.
    """
    positions = np.arange(len(shingles.values), dtype=np.uint64)
    result = np.empty((len(shingles), num_signatures), np.uint64)
    for column, multiplier in enumerate(
        mix(np.arange(1, num_signatures + 1, dtype=np.uint64)) | 1
    ):
        ranks = (shingles.values * multiplier & ~_POSITION_MASK) | positions
        selected_positions = []
        for _ in range(signature_length):
            min_positions = (
                np.minimum.reduceat(ranks, shingles.starts) & _POSITION_MASK
            ).view(np.int64)
            ranks[min_positions] |= ~_POSITION_MASK
            selected_positions.append(min_positions)
        signature = np.full(len(shingles), multiplier)
        for shingle_positions in np.sort(selected_positions, axis=0):
            signature = mix(
                signature * GOLDEN_RATIO_64 + shingles.values[shingle_positions]
            )
        result[:, column] = signature
    return result
