"""Test that inference jobs using a stored model match frame-by-frame inference."""

import tracemalloc
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import onnxruntime
import pyarrow as pa
import pytest
from framelake.detectors.onnx import EndToEndDetector
from framelake.schema import CORNER_COLUMNS
from framelake.sources.frames import _iter_rows
from tests.support import brute_force
from tests.support.plans import parametrize_queries
from tests.support.rows import assert_same_rows, stored, values


def load_models(folder):
    """Return the oldest and the newest model, each as a function from pixels to boxes."""

    def load_model(model):
        session = onnxruntime.InferenceSession(model["content"])
        class_names = dict(enumerate(model["class_names"]))

        def detect(pixels):
            tensor = (
                pixels[None, :, :, ::-1].transpose(0, 3, 1, 2).astype(np.float32) / 255
            )
            boxes = session.run(None, {"images": tensor})[0].tolist()
            return [
                dict(zip([*CORNER_COLUMNS, "confidence", "class_id"], box[1:]))
                | {"box_index": index, "class_name": class_names.get(box[-1])}
                for index, box in enumerate(boxes)
            ]

        return detect

    models = sorted(stored(folder, "model_files"), key=lambda model: model["version"])
    return load_model(models[0]), load_model(models[-1])


def detect_boxes_in_file(file, source_type, detect):
    frames = brute_force.decode(file, source_type)[2]
    return [
        box
        | {
            "source_type": source_type,
            "source_id": file["file_name"],
            "frame_number": number,
        }
        for number, pixels in enumerate(
            frames if brute_force.is_eligible_media_file(file, source_type) else []
        )
        for box in detect(pixels)
    ]


@parametrize_queries("detect_objects_pretrained", datasets=["data_dir"])
def test_pretrained_detections_match_latest_model(answer, folder):
    _, detect = load_models(folder)
    expected = [
        box | {"folder": f"{source_type}_files"}
        for source_type in ("image", "video")
        for file in stored(folder, f"{source_type}_files")
        for box in detect_boxes_in_file(file, source_type, detect)
    ]
    lossless = [row for row in answer.rows if row.folder != "photo_files"]
    assert len(lossless) < len(answer.rows)
    assert_same_rows(answer._replace(rows=lossless), expected)


@parametrize_queries("compare_model_versions", datasets=["data_dir"])
def test_model_comparison_counts_lost_and_gained_boxes(answer, folder):
    models = load_models(folder)
    counts = defaultdict(Counter)
    for frame in stored(folder, "detector_frames"):
        pixels = np.frombuffer(frame["pixels"], np.uint8).reshape(
            -1, frame["frame_width"], 3
        )
        old, new = (detect(pixels) for detect in models)
        comparisons = (old, new, "old_boxes", "lost"), (new, old, "new_boxes", "gained")
        for boxes, other_boxes, total_column, unmatched_column in comparisons:
            for box in boxes:
                same_class = (
                    other
                    for other in other_boxes
                    if other["class_name"] == box["class_name"]
                )
                has_match = any(
                    brute_force.intersection_over_union(box, other) >= 0.5
                    for other in same_class
                )
                counts[box["class_name"]].update(
                    {total_column: 1, unmatched_column: not has_match}
                )
    for class_name, count in counts.items():
        count["class_name"] = class_name
    assert_same_rows(answer, counts.values())


@parametrize_queries("redetect_changed_media", datasets=["data_dir"])
def test_detection_reruns_only_when_file_or_model_changes(answer, folder):
    def read_files(suffix):
        source_types = ("image", "video")
        return {
            (t, f["file_name"]): f["content"]
            for t in source_types
            for f in stored(folder, t + suffix)
        }

    (old, new), initial = load_models(folder), read_files("_files")
    updated = initial | read_files("_updates")
    runs = [({}, None), (initial, old), (updated, old), (updated, new)]
    boxes_by_file = {}
    expected = []
    for run, ((previous_files, previous_model), (files, model)) in enumerate(
        pairwise(runs), 1
    ):
        for key, content in files.items():
            if model is not previous_model or previous_files.get(key) != content:
                boxes = detect_boxes_in_file(
                    {"file_name": key[1], "content": content}, key[0], model
                )
                boxes_by_file[key] = [box | {"detected_in": run} for box in boxes]
        expected += [
            box | {"run_no": run} for boxes in boxes_by_file.values() for box in boxes
        ]
    assert_same_rows(answer, expected, ignore=["detection_id"])
    assert len(set(values(answer, "run_no", "detection_id"))) == len(expected)


@pytest.fixture
def cramped_network(tmp_path):
    """Return a fake detector with memory for only one default-size ``make_solid_frames`` frame."""

    class MemoryLimitedDetector(EndToEndDetector):
        def _run(self, frames):
            if len(frames) > 1 and frames.size > 3 * 256 * 256:
                raise MemoryError(f"{len(frames)} frames at once")
            return np.array(
                [[n, 0, 0, frame.max(), 1, 0.5, 0] for n, frame in enumerate(frames)]
            )

    (tmp_path / "weights").write_bytes(b"none")
    return MemoryLimitedDetector(f"file:{tmp_path}/weights", {0: "person"})


def make_solid_frames(size=256, count=3):
    return [
        np.full((size, size, 3), intensity, np.uint8)
        for intensity in range(1, count + 1)
    ]


def test_inference_batches_are_limited_by_pixel_count(cramped_network):
    frames = [
        *make_solid_frames(32, 100),
        *make_solid_frames(),
        *make_solid_frames(32, 5),
    ]
    actual = cramped_network(frames)
    assert [boxes.tolist() for boxes in actual] == [
        [[0, 0.5, 0, 0, f.max(), 1]] for f in frames
    ]


def test_iter_rows_limits_peak_memory():
    batch = pa.record_batch({"number": range(500), "pixels": [bytes(2**16)] * 500})
    tracemalloc.start()
    try:
        numbers = [row["number"] for row in _iter_rows([batch[:0], batch])]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert numbers == list(range(500))
    assert peak < batch.nbytes / 8
