"""Plugin interface for object detectors."""

from collections.abc import Mapping, Sequence
from typing import Protocol

import numpy as np


class Detector(Protocol):
    """A picklable object detector that runs on executors.

    Keep instances lightweight and load any weights lazily, once per worker process.
    """

    @property
    def model_id(self) -> str:
        """Return an identifier for the model and its settings. Detection ids depend on it."""

    @property
    def class_names(self) -> Mapping[int, str]:
        """Return the mapping from class id to class name."""

    def __call__(self, frames: Sequence[np.ndarray]) -> Sequence[np.ndarray | None]:
        """Return the bounding boxes, or None, for each BGR frame (height x width x 3).

        Each box is a row of class id, confidence, x_min, y_min, x_max and y_max, with coordinates
        in pixels.
        """
