"""Brute-force reference implementations of the jobs, using Python loops over lists of dicts."""

import csv
import io
import math
from collections import defaultdict
from itertools import combinations

import numpy as np

from framelake.schema import CORNER_COLUMNS, FRAME_KEY, RECORD_SCHEMA
from tests.support import media
from tests.support.rows import stored

SUFFIXES = {"image": (".jpg", ".jpeg", ".png"), "video": (".mp4", ".avi", ".mov")}


def group_by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def intersection_area(a, b):
    overlap_width = min(a["x_max"], b["x_max"]) - max(a["x_min"], b["x_min"])
    overlap_height = min(a["y_max"], b["y_max"]) - max(a["y_min"], b["y_min"])
    return max(overlap_width, 0) * max(overlap_height, 0)


def intersection_over_union(a, b):
    return intersection_area(a, b) / (
        intersection_area(a, a) + intersection_area(b, b) - intersection_area(a, b)
    )


def connected(items, has_edge):
    """Return the connected components of ``items``, with edges defined by ``has_edge``."""
    component_of = [[index] for index in range(len(items))]
    for i, j in combinations(range(len(items)), 2):
        if component_of[i] is not component_of[j] and has_edge(items[i], items[j]):
            merged = component_of[i] + component_of[j]
            for member in merged:
                component_of[member] = merged
    return [
        [items[index] for index in component]
        for component in {id(c): c for c in component_of}.values()
    ]


def filter_video_rows(detections):
    return [
        r
        for r in detections
        if r["source_type"] == "video" and r["source_id"] is not None
    ]


def group_by_frame(detections):
    return group_by(
        (r for r in detections if r["source_id"] is not None), *FRAME_KEY
    ).values()


def tracks(rows, *keys):
    def has_edge(a, b):
        return (
            1 <= abs(a["frame_number"] - b["frame_number"]) <= 3
            and intersection_over_union(a, b) >= 0.5
        )

    groups = group_by(filter_video_rows(rows), *keys).values()
    return [track for group in groups for track in connected(group, has_edge)]


def object_tracks(detections):
    for track in tracks(detections, "source_id", "class_id"):
        track_id = min(row["detection_id"] for row in track)
        yield from (
            row | {"track_id": track_id, "track_size": len(track)} for row in track
        )


def crowd_groups(detections):
    for frame_rows in group_by_frame(
        r for r in detections if r["class_name"] == "person"
    ):
        for group in connected(frame_rows, lambda a, b: intersection_area(a, b) > 0):
            person_count = len(group_by(group, *CORNER_COLUMNS))
            if person_count >= 3:
                bounding_box = {
                    c: (min if "min" in c else max)(r[c] for r in group)
                    for c in CORNER_COLUMNS
                }
                group_id = min(row["detection_id"] for row in group)
                yield group[0] | bounding_box | {
                    "group_id": group_id,
                    "persons": person_count,
                }


def non_max_suppression(detections):
    null_source_groups = [[row] for row in detections if row["source_id"] is None]
    for frame_rows in [*group_by_frame(detections), *null_source_groups]:
        kept_boxes = []
        for row in sorted(
            frame_rows, key=lambda r: (-r["confidence"], r["detection_id"])
        ):
            suppressed_by = next(
                (
                    box["detection_id"]
                    for box in kept_boxes
                    if intersection_over_union(box, row) > 0.5
                ),
                None,
            )
            if suppressed_by is None:
                kept_boxes.append(row)
            yield row | {"kept": suppressed_by is None, "suppressed_by": suppressed_by}


def parse_csv(file):
    """Return a staging file's header and its typed rows."""

    def cast_value(text, data_type):
        if data_type == "string":
            return text or None
        try:
            number = float(text)
        except ValueError:
            return None
        if not math.isfinite(number):
            return None
        return number if data_type == "double" else int(number)

    lines = [
        line
        for line in csv.reader(io.StringIO(file["content"].decode(), newline=""))
        if line
    ]
    header, *data = lines or [[]]
    rows = []
    for line_no, line in enumerate(data, 1):
        fields = dict(zip(header, line))
        row = {
            name: cast_value(fields.get(name, ""), data_type)
            for name, data_type in RECORD_SCHEMA.items()
        }
        lineage = {"file_name": file["file_name"], "line_no": line_no}
        rows.append(row | lineage | {"is_short": len(line) < len(header)})
    return header, rows


def is_valid(row):
    if any(
        row[name] is None for name in ("detection_id", "confidence", *CORNER_COLUMNS)
    ):
        return False
    has_positive_size = row["x_max"] > row["x_min"] and row["y_max"] > row["y_min"]
    return 0 <= row["confidence"] <= 1 and has_positive_size


def is_blocking(row):
    return is_valid(row) and None in (
        row["frame_number"],
        row["class_id"],
        row["timestamp_sec"],
    )


def load_staging_rows(data_dir):
    """Yield the valid, deduplicated staging rows that should be appended to the detections table."""
    seen_ids = {
        (row["detection_id"] or "").strip() for row in stored(data_dir, "processed_ids")
    }
    seen_ids |= {row["detection_id"] for row in stored(data_dir, "detections")}
    files = stored(data_dir, "staging_files")
    for file in sorted(
        files, key=lambda file: (file["modified_at"], file["file_name"])
    ):
        _, rows = parse_csv(file)
        for row in [] if any(map(is_blocking, rows)) else filter(is_valid, rows):
            has_valid_source = row["source_type"] == "image" or filter_video_rows([row])
            if has_valid_source and row["detection_id"] not in seen_ids:
                yield row | {"window_10s": math.floor(row["timestamp_sec"] / 10)}
            seen_ids.add(row["detection_id"])


def is_eligible_media_file(file, source_type):
    name = file["file_name"]
    return "/" not in name and name.lower().endswith(SUFFIXES[source_type])


def decode(file, source_type):
    """Return a media file's frame rate, declared frame count and decoded frames."""
    if source_type == "video":
        return media.read_avi(file["content"])
    pixels = media.read_png(file["content"])
    return None, 1, [] if pixels is None else [pixels]


def media_frames(data_dir, source_type):
    for file in stored(data_dir, f"{source_type}_files"):
        fps, _, frames = (
            decode(file, source_type)
            if is_eligible_media_file(file, source_type)
            else (0, 0, [])
        )
        for frame_number, pixels in enumerate(frames):
            yield {
                "source_type": source_type,
                "source_id": file["file_name"],
                "frame_number": frame_number,
                "fps": fps,
                "timestamp_sec": frame_number / fps if fps else 0.0,
                "frame_height": pixels.shape[0],
                "frame_width": pixels.shape[1],
                "pixels": pixels,
            }


def color_name(r, g, b):
    matches = {
        "red": r > 150 and max(g, b) < 100,
        "green": r < 100 and g > 150,
        "blue": r < 100 and b > 150,
        "white": min(r, g, b) > 200,
        "black": max(r, g, b) < 50,
    }
    return next(filter(matches.get, matches), "other")


def foreground_records(frames):
    """Yield a detection record for the bounding box of each frame's non-black pixels."""
    for frame in frames:
        ys, xs = (axis.tolist() for axis in np.nonzero(frame["pixels"].max(axis=2)))
        if not xs:
            continue
        x_min = min(xs)
        y_min = min(ys)
        x_max = max(xs) + 1
        y_max = max(ys) + 1
        width, height = x_max - x_min, y_max - y_min
        x_norm = (x_min + x_max) / 2 / frame["frame_width"]
        y_norm = (y_min + y_max) / 2 / frame["frame_height"]
        grid_row = ("top", "middle", "bottom")[(y_norm >= 0.33) + (y_norm >= 0.66)]
        grid_column = ("left", "center", "right")[(x_norm >= 0.33) + (x_norm >= 0.66)]
        mean_bgr = frame["pixels"][y_min:y_max, x_min:x_max].reshape(-1, 3).mean(axis=0)
        yield frame | {
            **dict(zip(CORNER_COLUMNS, (x_min, y_min, x_max, y_max))),
            **dict(zip(("dom_b", "dom_g", "dom_r"), map(int, mean_bgr))),
            "dominant_color_name": color_name(*mean_bgr[::-1]),
            "box_index": 0,
            "class_id": 0 if height > width else 2,
            "class_name": "person" if height > width else "car",
            "confidence": len(xs) / (width * height),
            "width": width,
            "height": height,
            "area_pixels": width * height,
            "bbox_area_ratio": width
            * height
            / frame["frame_width"]
            / frame["frame_height"],
            "center_x": (x_min + x_max) / 2,
            "center_y": (y_min + y_max) / 2,
            "center_x_norm": x_norm,
            "center_y_norm": y_norm,
            "position_region": f"{grid_row}-{grid_column}",
            "window_10s": math.floor(frame["timestamp_sec"] / 10),
        }


def media_records(data_dir, *source_types):
    frames = (
        frame
        for source_type in source_types
        for frame in media_frames(data_dir, source_type)
    )
    return list(foreground_records(frames))
