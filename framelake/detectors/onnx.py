"""Inference with pretrained object-detection models exported to ONNX."""

import hashlib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched
from typing import Any

import numpy as np

from framelake.detectors.greedy import KEPT, find_suppressors
from framelake.sources.folders import open_file

# Grey letterbox fill value, matching the padding these models are trained with.
_PADDING = 114

# Activations use hundreds of bytes per pixel, so limit the pixels per inference batch.
MAX_BATCH_PIXELS = 2**15


@dataclass(frozen=True)
class _OnnxModel:
    """An ONNX model identified by the SHA-256 digest of its file.

    ``location`` is a fully qualified path on shared storage.
    """

    location: str
    class_names: Mapping[int, str]
    digest: str = field(init=False)

    def __post_init__(self) -> None:
        with open_file(self.location) as file:
            object.__setattr__(
                self, "digest", hashlib.file_digest(file, "sha256").hexdigest()
            )

    def _run(self, frames: np.ndarray) -> np.ndarray:
        """Run inference on same-sized frames, converted to NCHW RGB and scaled to [0, 1]."""
        session = _get_session(self.location, self.digest)
        input_tensor = np.ascontiguousarray(
            frames[..., ::-1].transpose(0, 3, 1, 2), np.float32
        )
        return session.run(None, {session.get_inputs()[0].name: input_tensor / 255})[0]


@dataclass(frozen=True)
class EndToEndDetector(_OnnxModel):
    """Detector for models that accept any frame size and return post-processed boxes.

    The model outputs one row per box: batch index, x_min, y_min, x_max, y_max, confidence and
    class. Small frames of the same size are batched up to ``MAX_BATCH_PIXELS``; larger frames
    run one at a time at full size.
    """

    @property
    def model_id(self) -> str:
        return self.digest

    def __call__(self, frames: Sequence[np.ndarray]) -> list[np.ndarray]:
        indices_by_shape = defaultdict(list)
        boxes_by_frame = {}
        for idx, frame in enumerate(frames):
            indices_by_shape[frame.shape].append(idx)
        batches = (
            batch_indices
            for (height, width, _), indices in indices_by_shape.items()
            for batch_indices in batched(
                indices, max(1, MAX_BATCH_PIXELS // max(1, height * width))
            )
        )
        for batch_indices in batches:
            boxes = self._run(np.stack([frames[idx] for idx in batch_indices])).astype(
                np.float64
            )
            boxes = boxes[np.argsort(boxes[:, 0], kind="stable")]
            offsets = np.searchsorted(boxes[:, 0], np.arange(1, len(batch_indices)))
            boxes_by_frame.update(
                zip(batch_indices, np.split(boxes[:, [6, 5, 1, 2, 3, 4]], offsets))
            )
        return [boxes_by_frame[idx] for idx in range(len(frames))]


@dataclass(frozen=True)
class OnnxDetector(_OnnxModel):
    """Detector that runs a fixed-input-size, single-stage model, then filters by score and NMS.

    The model takes 1 x 3 x size x size (RGB, scaled to [0, 1]) and returns
    1 x (4 + classes) x candidates: centre, width and height in input pixels, then class scores.
    """

    input_size: int = 640
    min_confidence: float = 0.25
    max_overlap: float = 0.7

    @property
    def model_id(self) -> str:
        return (
            f"{self.digest}:{self.input_size}:{self.min_confidence}:{self.max_overlap}"
        )

    def __call__(self, frames: Sequence[np.ndarray]) -> list[np.ndarray]:
        return [self._detect(frame) for frame in frames]

    def _detect(self, frame: np.ndarray) -> np.ndarray:
        size = np.array(frame.shape[1::-1])
        new_size = np.maximum(1, np.rint(size * self.input_size / size.max())).astype(
            int
        )
        left, top = padding = (self.input_size - new_size) // 2
        letterboxed = np.full(
            (self.input_size, self.input_size, 3), _PADDING, np.float32
        )
        letterboxed[top : top + new_size[1], left : left + new_size[0]] = _resize(
            frame, *new_size
        )
        candidates = self._run(letterboxed[None])[0].T

        candidates = candidates[candidates[:, 4:].max(axis=1) > self.min_confidence]
        classes = candidates[:, 4:].argmax(axis=1)
        scores = candidates[:, 4:].max(axis=1)
        centers = candidates[:, :2] - padding
        half_sizes = candidates[:, 2:4] / 2
        corners = np.hstack([centers - half_sizes, centers + half_sizes]) * np.tile(
            size / new_size, 2
        )

        order = np.lexsort((-scores, classes))
        keep = order[
            find_suppressors(corners[order], classes[order], self.max_overlap) == KEPT
        ]
        keep = keep[np.argsort(-scores[keep], kind="stable")]
        return np.column_stack([classes, scores, corners.clip(0, np.tile(size, 2))])[
            keep
        ]


@lru_cache(maxsize=2)
def _get_session(location: str, digest: str) -> Any:
    """Load a model once per worker, single-threaded because Spark runs one worker per core."""
    try:
        import onnxruntime
    except ImportError as error:
        raise ImportError("ONNX models need onnxruntime on every executor.") from error
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    # Avoid caching a memory pattern for every input shape the worker has seen.
    options.enable_mem_pattern = False
    preferred = ("CUDAExecutionProvider", "CPUExecutionProvider")
    providers = [
        name for name in preferred if name in onnxruntime.get_available_providers()
    ]
    with open_file(location) as file:
        model_bytes = file.read()
    if hashlib.sha256(model_bytes).hexdigest() != digest:
        raise OSError(f"{location} has changed since the detector was made.")
    return onnxruntime.InferenceSession(model_bytes, options, providers=providers)


def _resize(pixels: np.ndarray, width: int, height: int) -> np.ndarray:
    """Resize with bilinear interpolation, one axis at a time: height first, then width."""
    for dst_size in (height, width):
        src_size = len(pixels)
        centers = ((np.arange(dst_size) + 0.5) * src_size / dst_size - 0.5).clip(
            0, src_size - 1
        )
        lower = centers.astype(int)
        weight = (centers - lower).astype(np.float32)[:, None, None]
        upper = np.minimum(lower + 1, src_size - 1)
        pixels = (pixels[lower] * (1 - weight) + pixels[upper] * weight).swapaxes(0, 1)
    return pixels
