"""A model-free detector for footage on a black background and for smoke tests."""

from collections.abc import Sequence

import numpy as np

_PERSON, _CAR = 0, 2


class ForegroundDetector:
    """Detects a single tight bounding box around a frame's non-black pixels.

    Confidence is the fraction of pixels in the box that are non-black. A box is classified as a
    person if it is taller than it is wide, and as a car otherwise.
    """

    model_id = "foreground-1"
    class_names = {_PERSON: "person", _CAR: "car"}

    def __call__(self, frames: Sequence[np.ndarray]) -> list[np.ndarray | None]:
        return [_foreground_box(frame) for frame in frames]


def _foreground_box(frame: np.ndarray) -> np.ndarray | None:
    mask = frame[:, :, 0] | frame[:, :, 1] | frame[:, :, 2]
    (rows,), (columns,) = mask.any(axis=1).nonzero(), mask.any(axis=0).nonzero()
    if not rows.size:
        return None
    x_min = columns[0]
    y_min = rows[0]
    x_max = columns[-1] + 1
    y_max = rows[-1] + 1
    width, height = x_max - x_min, y_max - y_min
    confidence = np.count_nonzero(mask) / (width * height)
    return np.array(
        [[_PERSON if height > width else _CAR, confidence, x_min, y_min, x_max, y_max]]
    )
