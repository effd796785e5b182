"""Compare two detectors on the same frames before replacing one with the other."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.detectors import Detector
from framelake.functions.geometry import Box
from framelake.schema import BOX_SCHEMA, CORNER_COLUMNS, to_ddl
from framelake.sources.frames import Frame, FrameSource

_NAMED_BOXES_SCHEMA = f"array<struct<class_name string, {to_ddl(dict.fromkeys(CORNER_COLUMNS, 'double'))}>>"


def compare_detectors(
    source: FrameSource, old: Detector, new: Detector, min_overlap: float = 0.5
) -> DataFrame:
    """Count each detector's boxes, and those ``lost`` and ``gained``, per class name.

    Two boxes match if they have the same frame and class name and an intersection over union (IoU)
    of at least ``min_overlap``. Class ids without a name are grouped under null. Each frame is
    decoded once and compared within a single row, so only the counts are shuffled.
    """

    def detect(frames: Sequence[Frame]) -> dict[str, pa.Array]:
        images = [frame.pixels for frame in frames]
        return {
            "old": _detect_named_boxes(old, images),
            "new": _detect_named_boxes(new, images),
        }

    def flag_matches(boxes_col: str, other_col: str) -> Column:
        def flag_box(box: Column) -> Column:
            matched = F.exists(
                other_col, lambda other: _boxes_match(box, other, min_overlap)
            )
            is_old = F.lit(boxes_col == "old").alias("is_old")
            return F.struct(
                box["class_name"].alias("class_name"), is_old, matched.alias("agreed")
            )

        return F.transform(boxes_col, flag_box)

    frames = source.map(
        detect, {"old": _NAMED_BOXES_SCHEMA, "new": _NAMED_BOXES_SCHEMA}
    )
    boxes = frames.select(
        F.inline(F.concat(flag_matches("old", "new"), flag_matches("new", "old")))
    )
    is_old = F.col("is_old")
    is_unmatched = ~F.col("agreed")
    return boxes.groupBy("class_name").agg(
        F.count_if(is_old).alias("old_boxes"),
        F.count_if(~is_old).alias("new_boxes"),
        F.count_if(is_old & is_unmatched).alias("lost"),
        F.count_if(~is_old & is_unmatched).alias("gained"),
    )


def _boxes_match(left: Column, right: Column, min_overlap: float) -> Column:
    a, b = (Box(*(box[corner] for corner in CORNER_COLUMNS)) for box in (left, right))
    meets_iou = a.overlaps(b) & (
        a.intersection(b).area >= min_overlap * a.union_area(b)
    )
    return left["class_name"].eqNullSafe(right["class_name"]) & meets_iou


def _detect_named_boxes(detector: Detector, images: Sequence[np.ndarray]) -> pa.Array:
    detections = [
        np.reshape([] if b is None else b, (-1, len(BOX_SCHEMA)))
        for b in detector(images)
    ]
    class_ids, _, *corners = np.concatenate(detections).astype(np.float64).T
    names = pa.array(
        [detector.class_names.get(int(class_id)) for class_id in class_ids], pa.utf8()
    )
    boxes = pa.StructArray.from_arrays(
        [names, *corners], ["class_name", *CORNER_COLUMNS]
    )
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, detections)]), boxes)
