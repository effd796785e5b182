"""Tests for converting frames to detection records with pluggable detectors."""

from datetime import datetime

import numpy as np
import pytest

from framelake.detectors.foreground import ForegroundDetector
from framelake.detectors.onnx import OnnxDetector
from framelake.jobs.detect import detect_records
from framelake.operators.detection import crop_color
from framelake.operators.records import count_unknown_classes
from framelake.schema import RECORD_SCHEMA
from framelake.sources.dataset import TABLE_SCHEMAS, read_table
from framelake.sources.frames import frame_source_from_table
from framelake.sources.images import read_images
from tests.support import media
from tests.support.rows import collect_dicts, make_df, stored, values

BLUE, RED = (250, 10, 20), (0, 0, 255)


def make_frames_df(spark, *images):
    rows = [
        {
            "source_type": "video",
            "source_id": "clip.mp4",
            "frame_number": 50 + index,
            "fps": 20.0,
            "frame_height": pixels.shape[0],
            "frame_width": pixels.shape[1],
            "pixels": pixels.tobytes(),
        }
        for index, pixels in enumerate(images)
    ]
    return frame_source_from_table(
        make_df(spark, rows, TABLE_SCHEMAS["detector_frames"])
    )


def make_stub_detector(boxes, model="fixed"):
    class StubDetector:
        model_id = model
        class_names = {7: "kite"}

        def __call__(self, frames):
            return [boxes] * len(frames)

    return StubDetector()


def test_detect_records_populates_all_columns(spark):
    frames = make_frames_df(spark, media.make_image(40, 80, (48, 4, 72, 12, BLUE)))
    detector = make_stub_detector(np.float32([[7, 0.75, 48, 4, 72.5, 12]]))
    (detection,) = collect_dicts(
        detect_records(frames, detector, datetime(2025, 3, 3, 9, 44, 33))
    )
    assert list(detection) == list(RECORD_SCHEMA)
    assert list(detection.values())[1:] == [
        *("2025-03-03T09:44:33.000000", "video", "clip.mp4", 50, 7, "kite", 0.75),
        *(48, 4, 72.5, 12, 24.5, 8, 196, 40, 80, 196 / 3200),
        *(60.25, 8, 60.25 / 80, 0.2, "top-right", "blue", 20, 10, 250, 2.5),
    ]


@pytest.mark.parametrize(
    "nothing", [None, [], np.empty((0, 6))], ids=["none", "list", "array"]
)
def test_frame_without_boxes_produces_no_records(spark, nothing):
    frames = make_frames_df(spark, media.make_image(4, 4))
    assert detect_records(frames, make_stub_detector(nothing)).collect() == []


def test_unknown_class_id_raises(spark):
    detector = make_stub_detector([[8, 0.5, 0, 0, 1, 1]])
    with pytest.raises(Exception, match="no class_id 8"):
        detect_records(
            make_frames_df(spark, media.make_image(4, 4)), detector
        ).collect()


def test_unknown_classes_are_counted(spark, awkward_dir):
    boxes = [
        box
        for row in stored(awkward_dir, "detector_frames")
        for box in row["boxes"] or []
    ]
    tables = (
        read_table(spark, awkward_dir, n) for n in ("detector_frames", "object_classes")
    )
    assert values(count_unknown_classes(*tables), "*") == [
        (9, sum(b["class_id"] == 9 for b in boxes))
    ]


def test_detection_ids_are_deterministic_for_content_and_model(spark):
    def get_detection_ids(color, model="fixed", confidence=0.5):
        frames = make_frames_df(spark, media.make_image(4, 4, (0, 0, 1, 1, color)))
        detector = make_stub_detector([[7, confidence, 2, 2, 3, 3]] * 2, model)
        return set(values(detect_records(frames, detector), "detection_id"))

    baseline_ids = get_detection_ids(RED)
    assert len(baseline_ids) == 2
    assert get_detection_ids(RED, confidence=0.5000001) == baseline_ids
    assert not baseline_ids & (
        get_detection_ids(BLUE) | get_detection_ids(RED, model="newer")
    )


@pytest.mark.parametrize(
    ("corners", "expected"),
    [
        ((0, 0, 4, 2), (8, 127.5, 0, 0)),
        ((-5, -5, 2.9, 2.9), (4, 255, 0, 0)),
        ((1, 1, 1e18, 99), (9, 255 / 9, 0, 0)),
        ((1.2, 1.2, 1.8, 1.8), (0, 0, 0, 0)),
        ((2, 2, 0, 0), (0, 0, 0, 0)),
        ((-3, 0, -1, 2), (0, 0, 0, 0)),
    ],
)
def test_crops_are_truncated_and_clamped(corners, expected):
    assert crop_color(media.make_image(4, 4, (0, 0, 2, 2, RED)), corners) == expected


def test_foreground_detector_classifies_square_as_car():
    square_image = media.make_image(9, 9, (1, 2, 2, 3, (1, 0, 0)), (4, 5, 5, 6, RED))
    square_boxes, blank_boxes = ForegroundDetector()(
        [square_image, media.make_image(9, 9)]
    )
    assert square_boxes.tolist() == [[2, 2 / 16, 1, 2, 5, 6]]
    assert blank_boxes is None


def encode_protobuf(*fields):
    def encode_varint(number):
        high, low = divmod(number, 128)
        return bytes([low + 128]) + encode_varint(high) if high else bytes([low])

    return b"".join(
        (
            encode_varint(tag << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(tag << 3 | 2) + encode_varint(len(value)) + value
        )
        for tag, value in fields
    )


def make_linear_onnx_model(weights, bias):
    """Return a serialized ONNX model that computes ``input @ weights + bias``."""

    def encode_tensor(name, array):
        data_type = {"float32": 1, "int64": 7}[array.dtype.name]
        shape = [(1, size) for size in array.shape]
        return 5, encode_protobuf(
            *shape, (2, data_type), (8, name), (9, array.tobytes())
        )

    def encode_node(operator, inputs, output):
        return 1, encode_protobuf(
            *((1, name) for name in inputs), (2, output), (4, operator)
        )

    def encode_float_value_info(name):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, 1)))))
        )

    graph = encode_protobuf(
        encode_node(b"Flatten", [b"images"], b"flat"),
        encode_node(b"Gemm", [b"flat", b"weights", b"bias"], b"sums"),
        encode_node(b"Reshape", [b"sums", b"shape"], b"output"),
        (2, b"linear"),
        encode_tensor(b"weights", np.float32(weights).reshape(-1, bias.size)),
        encode_tensor(b"bias", np.float32(bias).ravel()),
        encode_tensor(b"shape", np.int64([1, *bias.shape])),
        (11, encode_float_value_info(b"images")),
        (12, encode_float_value_info(b"output")),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def test_onnx_detector_runs_on_image_folder(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    candidates = np.array(
        [
            [2, 4, 4, 4, 0.0, 0.0],
            [2, 4, 4, 3.8, 0.6, 0.0],
            [2, 4, 4, 3.8, 0.0, 0.5],
            [7, 4, 4, 8, 0.3, 0.0],
            [6, 4, 1, 1, 0.2, 0.1],
        ]
    ).T
    # The first candidate's score is the red channel of one input pixel. That pixel is red only
    # if the 16 x 32 frame was resized to 4 x 8, centered, and converted from BGR to RGB.
    weights = np.zeros((3, 8, 8, *candidates.shape))
    weights[0, 5, 3, 4, 0] = 1
    (tmp_path / "model.onnx").write_bytes(make_linear_onnx_model(weights, candidates))
    detector = OnnxDetector(
        f"file:{tmp_path}/model.onnx", {0: "kite", 1: "bird"}, input_size=8
    )

    png_bytes = media.png(media.make_image(16, 32, (0, 8, 16, 16, RED)))
    detections_df = detect_records(
        read_images(spark, media.write_files(tmp_path, {"a.png": png_bytes})), detector
    )
    boxes = values(
        detections_df, "confidence", "class_id", "x_min", "y_min", "x_max", "y_max"
    )
    expected = [
        (0.3, 0, 20, 0, 32, 16),
        (0.5, 1, 0, 0.4, 16, 15.6),
        (1, 0, 0, 0, 16, 16),
    ]
    np.testing.assert_allclose(boxes, expected, atol=1e-5)


def test_model_id_depends_on_weights_not_file_name(tmp_path):
    def get_model_id(name, weight):
        (tmp_path / name).write_bytes(
            make_linear_onnx_model(np.full(3, weight), np.zeros(1))
        )
        return OnnxDetector(f"file:{tmp_path}/{name}", {}).model_id

    assert (
        get_model_id("best.onnx", 1)
        != get_model_id("best.onnx", 2)
        == get_model_id("copy.onnx", 2)
    )
