"""A k-d tree over bounding box corners, for use within a single task.

Each node stores the outermost and innermost edges of its boxes. A query box that passes the
overlap test against the innermost edges overlaps every box in the node, so the node is counted
without being traversed. The outermost edges give an upper bound on intersection area, so most
nodes can be pruned from a search. Both bounds hold under floating-point rounding, so the results
match a brute-force pairwise comparison.
"""

import numpy as np

NONE = -1

_LEAF_BOXES = 32


class BoxTree:
    """A spatial index of one or more (x_min, y_min, x_max, y_max) boxes with weights and ids."""

    def __init__(
        self, corners: np.ndarray, weights: np.ndarray, ids: np.ndarray
    ) -> None:
        mins, maxs = corners.min(0), corners.max(0)
        self._outer = np.concatenate([mins[:2], maxs[2:]])
        self._inner = np.concatenate([maxs[:2], mins[2:]])
        self._weight = weights.sum()
        self._first = ids.min()
        self._halves: list[BoxTree] = []
        if len(corners) > _LEAF_BOXES:
            splits = np.array_split(np.argsort(corners[:, np.argmax(maxs - mins)]), 2)
            children = (
                BoxTree(corners[split], weights[split], ids[split]) for split in splits
            )
            self._halves = sorted(children, key=lambda child: child._first)
        else:
            order = np.argsort(ids)
            self._corners = corners[order]
            self._weights = weights[order]
            self._numbers = ids[order]

    def overlapping_weight(self, boxes: np.ndarray) -> np.ndarray:
        """For each query box, sum the weights of the boxes it intersects with positive area."""
        overlaps_all = _overlap(boxes, self._inner)
        sums = np.where(overlaps_all, self._weight, 0)
        pending = np.flatnonzero(~overlaps_all & _overlap(boxes, self._outer))
        if not self._halves:
            sums[pending] = (
                _overlap(boxes[pending, None], self._corners) @ self._weights
            )
        elif pending.size:
            sums[pending] = sum(
                child.overlapping_weight(boxes[pending]) for child in self._halves
            )
        return sums

    def largest_overlaps(self, boxes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query box's largest intersection area and the id of the matching box.

        Ties are broken by the lowest id. The id is ``NONE`` if no box overlaps.
        """
        best_areas = np.full(len(boxes), -1.0)
        best_ids = np.full(len(boxes), NONE)

        def is_better(
            idx: np.ndarray, area: np.ndarray, box_id: np.ndarray
        ) -> np.ndarray:
            return (area > best_areas[idx]) | (
                (area == best_areas[idx]) & (box_id < best_ids[idx])
            )

        def search(node: BoxTree, idx: np.ndarray, greedy: bool) -> None:
            if not node._halves:
                intersections = _shared_area(boxes[idx, None], node._corners)
                area = intersections.max(1)
                box_id = node._numbers[intersections.argmax(1)]
                better = is_better(idx, area, box_id)
                best_areas[idx[better]], best_ids[idx[better]] = (
                    area[better],
                    box_id[better],
                )
            elif idx.size:
                bounds = np.stack(
                    [_shared_area(boxes[idx], child._outer) for child in node._halves]
                )
                for child_idx, child in enumerate(node._halves):
                    can_improve = is_better(idx, bounds[child_idx], child._first)
                    if greedy:
                        can_improve &= bounds.argmax(0) == child_idx
                    search(child, idx[can_improve], greedy)

        # A greedy descent to the most promising leaf gives a lower bound to prune the full search.
        for greedy in (True, False):
            search(self, np.arange(len(boxes)), greedy)
        return best_areas.clip(min=0), best_ids


def _overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    overlaps_x = (a[..., 0] < b[..., 2]) & (b[..., 0] < a[..., 2])
    return overlaps_x & (a[..., 1] < b[..., 3]) & (b[..., 1] < a[..., 3])


def _shared_area(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the intersection area, or -1 so disjoint boxes rank below an area rounded to 0."""
    width = np.minimum(a[..., 2], b[..., 2]) - np.maximum(a[..., 0], b[..., 0])
    height = np.minimum(a[..., 3], b[..., 3]) - np.maximum(a[..., 1], b[..., 1])
    return np.where((width > 0) & (height > 0), width * height, -1.0)
