"""Greedy non-maximum suppression on arrays, for use within a task."""

import math

import numpy as np

KEPT = -1

# A group of more boxes than this gets a spatial index.
_SMALL_GROUP = 256
_LEAF_BOXES = 64


def find_suppressors(
    corners: np.ndarray, groups: np.ndarray, max_overlap: float
) -> np.ndarray:
    """Return for each box the index of the kept box that suppresses it, or ``KEPT``.

    ``corners`` has a row of x_min, y_min, x_max, y_max per box. The boxes of a group lie together,
    the best first. A box is suppressed by the first kept box of its group with which it shares
    more than ``max_overlap`` of their union.
    """
    verdicts = np.full(len(corners), KEPT)
    sides = np.ascontiguousarray(corners.T)
    bounds = np.concatenate(
        [[0], np.flatnonzero(groups[1:] != groups[:-1]) + 1, [len(groups)]]
    )
    sizes = np.diff(bounds)
    for group in np.flatnonzero(sizes > _SMALL_GROUP):
        _suppress_with_spatial_index(
            sides, np.arange(*bounds[group : group + 2]), max_overlap, verdicts
        )

    # Each step keeps the best open box of every small group at once.
    open_boxes = np.flatnonzero(np.repeat(sizes <= _SMALL_GROUP, sizes))
    groups = groups[open_boxes]
    sides = sides[:, open_boxes]
    while open_boxes.size:
        leads = np.concatenate([[True], groups[1:] != groups[:-1]])
        leader = np.flatnonzero(leads)[leads.cumsum() - 1]
        beaten = ~leads & _exceeds_iou(sides, sides[:, leader], max_overlap)
        verdicts[open_boxes[beaten]] = open_boxes[leader[beaten]]
        undecided = ~(leads | beaten)
        open_boxes = open_boxes[undecided]
        groups = groups[undecided]
        sides = sides[:, undecided]
    return verdicts


def _suppress_with_spatial_index(
    sides: np.ndarray, boxes: np.ndarray, max_overlap: float, verdicts: np.ndarray
) -> None:
    """Pack neighbouring boxes into leaves, so that a kept box meets only the leaves it touches."""
    across, down = sides[:2, boxes] + sides[2:, boxes]
    strip_boxes = _LEAF_BOXES * math.isqrt(1 + len(boxes) // _LEAF_BOXES)
    strips = np.argsort(np.argsort(across)) // strip_boxes
    packed = boxes[np.lexsort([across, down, strips])]
    leaves = np.pad(packed, (0, -len(boxes) % _LEAF_BOXES), "edge").reshape(
        -1, _LEAF_BOXES
    )
    (left, top), (right, bottom) = sides[:2, leaves].min(2), sides[2:, leaves].max(2)
    for box in boxes.tolist():
        if verdicts[box] == KEPT:
            x_min, y_min, x_max, y_max = sides[:, box]
            near = leaves[
                (left < x_max) & (x_min < right) & (top < y_max) & (y_min < bottom)
            ]
            near = near[(near > box) & (verdicts[near] == KEPT)]
            verdicts[
                near[_exceeds_iou(sides[:, near], sides[:, box, None], max_overlap)]
            ] = box


def _exceeds_iou(a: np.ndarray, b: np.ndarray, max_overlap: float) -> np.ndarray:
    width, height = (np.minimum(a[2:], b[2:]) - np.maximum(a[:2], b[:2])).clip(min=0)
    areas = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1])
    return width * height > max_overlap * (areas - width * height)
