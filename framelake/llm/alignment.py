"""Banded alignment of two token sequences (Ukkonen, 1985)."""

import numpy as np

_UNREACHED = -(2**40)
_COMPARISON_BATCH_SIZE = 2**20


def edit_distance_within(a: np.ndarray, b: np.ndarray, max_edits: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``max_edits``.

    Only the band of diagonals that can lie on a path of at most ``max_edits`` edits is visited. The
    band widens by one with each edit, and each diagonal tracks its furthest offset in ``a``.
    Similar sequences therefore take roughly linear time, regardless of length.
    """
    target_diagonal = len(b) - len(a)
    if abs(target_diagonal) > max_edits:
        return None
    diagonals = np.zeros(1, np.int64)
    offsets = np.zeros(1, np.int64)
    for edits in range(max_edits + 1):
        if edits:
            diagonals = np.arange(diagonals[0] - 1, diagonals[-1] + 2)
            previous = np.concatenate([[_UNREACHED] * 2, offsets, [_UNREACHED] * 2])
            offsets = np.maximum(
                previous[:-2], np.maximum(previous[1:-1], previous[2:]) + 1
            )
            in_band = np.abs(diagonals - target_diagonal) <= max_edits - edits
            in_band &= (-len(a) <= diagonals) & (diagonals <= len(b))
            diagonals = diagonals[in_band]
            offsets = offsets[in_band]
        offsets = _extend_diagonals(a, b, diagonals, offsets)
        if (offsets[diagonals == target_diagonal] == len(a)).any():
            return edits
    return None


def _extend_diagonals(
    a: np.ndarray, b: np.ndarray, diagonals: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Advance each diagonal past matching tokens, using increasing step sizes."""
    ends = np.minimum(len(a), len(b) - diagonals)
    offsets = np.minimum(offsets, ends)
    active, step = np.flatnonzero(offsets < ends), 1
    while len(active):
        idx = offsets[active, None] + np.arange(step)
        matches = a.take(idx, mode="clip") == b.take(
            idx + diagonals[active, None], mode="clip"
        )
        matches &= idx < ends[active, None]
        all_match = matches.all(1)
        offsets[active] += np.where(all_match, step, matches.argmin(1))
        active = active[all_match]
        step = min(64 * step, 1 + _COMPARISON_BATCH_SIZE // max(1, len(active)))
    return offsets
