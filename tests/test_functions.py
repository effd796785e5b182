"""Boundary-value tests for the column expressions."""

import sys
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from framelake.functions import naming, timing, validity
from framelake.functions.geometry import position_region
from tests.support.rows import make_df

NAN, INF = float("nan"), float("inf")


def check(spark, expression, cases, **columns):
    """Assert that ``expression`` gives the expected value for each ``(*inputs, expected)`` case."""
    input_df = make_df(spark, (dict(zip(columns, case)) for case in cases), columns)
    assert [row[0] for row in input_df.select(expression).collect()] == [
        case[-1] for case in cases
    ]


def test_position_region_splits_at_33_and_66_percent(spark):
    cases = [
        (0.329, 0.329, "top-left"),
        (0.33, 0.33, "middle-center"),
        (0.66, 0.66, "bottom-right"),
        (0.9, 0.1, "top-right"),
        (-1, 2, "bottom-left"),
        (None, 0.5, None),
    ]
    check(spark, position_region(F.col("x"), F.col("y")), cases, x="double", y="double")


def test_frame_timestamp_is_zero_for_images_and_videos_without_fps(spark):
    cases = [
        ("video", 45, 18, 2.5),
        ("video", 45, 0, 0),
        ("video", 45, None, 0),
        ("image", 45, 18, 0),
    ]
    columns = {"source_type": "string", "frame_number": "bigint", "fps": "double"}
    check(spark, timing.frame_timestamp(), cases, **columns)


def test_window_index_rounds_down(spark):
    cases = [(0, 0), (9.999, 0), (10, 1), (3599.9, 359), (-0.5, -1), (-10, -1)]
    check(spark, timing.window_index(F.col("seconds")), cases, seconds="double")


def test_ingestion_timestamp_is_converted_to_utc(spark):
    noon_in_lima = datetime(2025, 3, 3, 12, tzinfo=timezone(timedelta(hours=-5)))
    check(
        spark,
        timing.ingestion_timestamp(noon_in_lima),
        [(0, "2025-03-03T17:00:00.000000")],
        n="int",
    )


def test_ingestion_day_parses_only_valid_iso_dates(spark):
    invalid_dates = [
        "2025-02-29T10",
        "0000-01-01",
        "2025-3-3T1",
        "28/04/2025 10:15",
        "2025",
        "",
        None,
    ]
    cases = [
        ("2024-02-29 junk", date(2024, 2, 29)),
        *((text, None) for text in invalid_dates),
    ]
    check(spark, timing.ingestion_day(F.col("stamp")), cases, stamp="string")


def test_validation_reports_first_failed_rule(spark):
    cases = [
        ("a", 0, 0, 0, 1, 1, "valid"),
        (" ", 1, -INF, -9, INF, 1, "valid"),
        (None, 0.5, 0, 0, 1, 1, "missing_key"),
        ("", 7, 0, 0, 0, 0, "missing_key"),
        ("a", NAN, 0, 0, 1, 1, "missing_key"),
        ("a", 1.01, 0, 0, 0, 0, "bad_confidence"),
        ("a", -0.01, 0, 0, 1, 1, "bad_confidence"),
        ("a", 0.5, 1, 0, 1, 1, "bad_box"),
        ("a", 0.5, 0, 2, 1, 1, "bad_box"),
        ("a", 0.5, 0, 0, NAN, 1, "bad_box"),
        ("a", 0.5, 0, NAN, 1, 1, "bad_box"),
        ("a", 0.5, 0, 0, 1, None, "bad_box"),
    ]
    numeric_columns = dict.fromkeys(
        ["confidence", "x_min", "y_min", "x_max", "y_max"], "double"
    )
    check(spark, validity.verdict(), cases, detection_id="string", **numeric_columns)


def test_batch_names(spark):
    cases = [
        ("image", "a b.jpg", 0, "images_batch"),
        ("video", "Gate 1\t.mp4", -1, "Gate_1\t.mp4_window_-1"),
    ]
    columns = {"source_type": "string", "source_id": "string", "window_10s": "bigint"}
    check(spark, naming.batch_name(F.col("source_id")), cases, **columns)


def test_all_unicode_whitespace_is_stripped(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = "".join(
        set(filter(str.isspace, map(chr, range(sys.maxunicode)))) - set(separators)
    )
    cases = [
        (f"{spaces}a b{spaces}", "a b"),
        ("\N{ZERO WIDTH SPACE}a", "\N{ZERO WIDTH SPACE}a"),
    ]
    check(spark, naming.strip_white_space(F.col("line")), cases, line="string")
