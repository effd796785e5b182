"""Minimal examples of each core pipeline step, using DataFrames with only the required columns."""

import pytest
from framelake.jobs.load import load_rows
from framelake.operators import cleaning
from framelake.operators.detection import measure_boxes
from framelake.operators.records import build_records
from framelake.schema import CORNER_COLUMNS
from framelake.sources.dataset import STAGED_ORDER, TABLE_SCHEMAS
from framelake.sources.window_batches import WindowBatches
from tests.support import media
from tests.support.rows import collect_dicts, make_df, record, make_staged_df, values


@pytest.mark.parametrize(
    ("frame", "corners", "expected"),
    [
        (
            {},
            (20, 10, 60, 50),
            {"area_pixels": 1600, "bbox_area_ratio": 0.16, "dom_r": 255},
        ),
        (
            {},
            (20, 10, 60, 50),
            {"dominant_color_name": "red", "position_region": "top-center"},
        ),
        (
            {},
            (90, 90, 90, 90),
            {"dominant_color_name": "black", "dom_r": 0, "timestamp_sec": 0},
        ),
        (
            {"source_type": "video", "frame_number": 30},
            (10, 10, 30, 30),
            {"timestamp_sec": 3},
        ),
    ],
)
def test_computes_box_features_for_frame_with_red_patch(
    spark, frame, corners, expected
):
    base_row = {
        "source_type": "image",
        "source_id": "patch",
        "frame_number": 0,
        "fps": 10.0,
        "frame_height": 100,
        "frame_width": 100,
        "pixels": media.make_image(100, 100, (20, 10, 60, 50, (0, 0, 255))).tobytes(),
        "boxes": [
            {"class_id": 0, "confidence": 0.95, **dict(zip(CORNER_COLUMNS, corners))}
        ],
    }
    measured_df = measure_boxes(
        make_df(spark, [base_row | frame], TABLE_SCHEMAS["detector_frames"])
    )
    classes_df = spark.sql("SELECT 0L AS class_id, 'person' AS class_name")
    (actual,) = collect_dicts(build_records(measured_df, classes_df, "by hand"))
    assert actual.items() >= (expected | {"class_name": "person"}).items()


def test_cleaning_drops_invalid_rows(spark):
    staged_df = spark.sql(
        """VALUES ('a', 0.9, 0, 10, 0, 10), ('b', 1.2, 0, 10, 0, 10), (NULL, 0.5, 0, 10, 0, 10),
                  ('d', -0.1, 0, 10, 0, 10), ('e', 0.8, 10, 5, 10, 5)
           AS staged(detection_id, confidence, x_min, x_max, y_min, y_max)"""
    )
    assert values(cleaning.valid_rows(staged_df), "detection_id") == ["a"]


def test_deduplication_drops_already_loaded_and_duplicate_ids(spark):
    staged_df = spark.sql(
        "VALUES ('a', 1), ('b', 3), ('b', 2), ('c', 4) AS staged(detection_id, line)"
    )
    new_df = cleaning.exclude_ids(staged_df, spark.sql("SELECT 'a' AS detection_id"))
    assert values(cleaning.keep_first(new_df, ["line"]), "*") == [("b", 2), ("c", 4)]


def test_incremental_load_appends_only_new_rows_to_window_batches(
    spark, ledger, tmp_path
):
    batches = WindowBatches(spark, str(tmp_path / "batches"))
    initial_rows = [
        record("1", source_type="image", source_id="img1.jpg"),
        record("2", source_id="video 1.mp4", timestamp_sec=5),
        record("3", source_id="video 1.mp4", timestamp_sec=12),
    ]
    for rows in (initial_rows, [*initial_rows, record("4", source_id="video 1.mp4")]):
        load_rows(make_staged_df(spark, rows), STAGED_ORDER, batches, ledger)
    assert values(batches.read(), "detection_id", "batch_name") == [
        ("1", "images_batch"),
        ("2", "video_1.mp4_window_0"),
        ("3", "video_1.mp4_window_1"),
        ("4", "video_1.mp4_window_0"),
    ]
