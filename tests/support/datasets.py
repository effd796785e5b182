"""Builders for complete test datasets. All data is synthetic, including the corrupt records and files."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq

from framelake.schema import CORNER_COLUMNS, RECORD_SCHEMA
from framelake.sources.dataset import TABLE_SCHEMAS
from tests.support import media
from tests.support.rows import make_arrow_table, to_csv_bytes, record

NAN, INF = float("nan"), float("inf")

# This local time falls in the daylight saving time gap in much of Europe.
START = datetime(2025, 3, 30, 2, 30)

SOURCES = [
    "a b.mp4",
    "a_b.mp4",
    "A B.mp4",
    'x,"y".avi',
    "倉" * 120,
    "50%=#/:",
    "007",
    "",
    None,
]
CLASS_NAMES = ["person"] * 5 + [
    "Person",
    "person ",
    "car",
    "car",
    "é",
    "😀",
    "ｚ",
    "",
    None,
]
CLASS_NAMES += ["e\N{COMBINING ACUTE ACCENT}"]
DATES = [
    "2025-03-03T09:44:33.6",
    "2025-03-09",
    "2025-03-10 1",
    "2025-03-24T00",
    "2025-02-30T01",
]
DATES += ["28/04/2025 10:15", "2025-3-3", " 2025-03-03", "", None]
TEXTS = [
    "red",
    "other",
    " padded ",
    'say ""hi"",',
    "two\nlines",
    "a\r\n\r\nb",
    "\r",
    "#",
    "",
    None,
]
TEXTS += [f"not a character: {chr(0xFFFF)}!", "back\\slash\\"]


def write(output_dir, tables):
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=100)
    return str(output_dir)


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    detections = [_make_detection(rng, f"{n:03}") for n in range(500)]
    detections += [
        row | {"detection_id": f"copy {n}"} for n, row in enumerate(detections[::4] * 2)
    ]
    staged = [
        _make_staged_row(rng)
        | {
            "batch_id": n % 5,
            "line_no": n,
            "staged_at": START + timedelta(n // 200, minutes=n),
        }
        for n in range(1, 600)
    ]
    padding_formats = ["{}", "{}", " {}", "{}\r", "\t{}\xa0", "\N{IDEOGRAPHIC SPACE}{}"]
    processed_ids = [
        rng.choice(padding_formats).format(f"{rng.randrange(380, 600):03}")
        for _ in range(200)
    ]
    return {
        "detections": detections,
        "staged_detections": rng.sample(
            staged + staged[::9], len(staged + staged[::9])
        ),
        "processed_ids": [
            {"detection_id": raw_id} for raw_id in [*processed_ids, "", " ", None]
        ],
        "object_classes": [
            {"class_id": 0, "class_name": "person"},
            {"class_id": 2, "class_name": "car"},
        ],
        "detector_frames": _make_detector_frames(rng),
        "staging_files": _make_file_rows(rng, _make_staging_files(rng)),
        "image_files": _make_file_rows(rng, _make_image_files()),
        "video_files": _make_file_rows(rng, _make_video_files()),
    }


def _make_detection(rng, detection_id):
    x = rng.randrange(0, 24, 2)
    y = rng.randrange(0, 8, 4)
    width = rng.choice([4, 8, 12])
    height = rng.choice([4, 8])
    timestamp_sec = rng.choice([-10.5, -0.5, 0.0, 9.999, 10.0, 35.0, 95.0])
    frame_number = rng.choice(
        [0, 0, 0, 1, 2, 15, 16, 19, 49, 80, -3, 2**18 - 1, 2**18, 2**18 + 30]
    )
    return record(
        detection_id,
        (x, y, x + width, y + height),
        ingestion_date=rng.choice(DATES),
        source_type=rng.choice(["video"] * 4 + ["image"]),
        source_id=rng.choice(SOURCES[:1] * 6 + SOURCES),
        frame_number=frame_number,
        class_id=rng.choice([0, 0, 0, 2, 2**40]),
        class_name=rng.choice(CLASS_NAMES),
        confidence=rng.choice([0.0, 0.15, 0.35, 0.55, 0.7, 1.0]),
        width=rng.choice([width, width, width + 1e-7, width + 1e-5, None]),
        height=height,
        area_pixels=rng.choice([width * height, rng.randrange(999) / 4, None]),
        frame_height=rng.choice([16, 16, 0, None]),
        frame_width=rng.choice([50, 50, -50]),
        bbox_area_ratio=width * height / 800,
        center_x_norm=rng.choice([-0.2, 0.0, 0.0625, 0.33, 1.0, 7.0, None]),
        center_y_norm=rng.choice([0.5, 0.66, None]),
        position_region=rng.choice(["top-left", "middle-center", "Top-Left", None]),
        dominant_color_name=rng.choice(TEXTS),
        dom_r=rng.choice([0, 120, 255, None]),
        dom_g=rng.choice([10, 200]),
        dom_b=rng.randrange(8),
        timestamp_sec=timestamp_sec,
        window_10s=math.floor(timestamp_sec / 10),
    )


def _make_staged_row(rng):
    row = _make_detection(rng, f"{rng.randrange(450, 800):03}")
    edge_cases = [{"detection_id": value} for value in (None, "", " 590", "0590")]
    edge_cases += [{"confidence": value} for value in (None, NAN, -0.1, 1.1, INF)]
    edge_cases += [
        {corner: value} for corner in CORNER_COLUMNS for value in (None, NAN)
    ]
    edge_cases += [{"source_type": value} for value in ("audio", "Video", None)]
    edge_cases += [
        {"x_max": row["x_min"]},
        {"y_max": -1.0},
        {"x_max": INF},
        {"area_pixels": NAN},
    ]
    return row | (rng.choice(edge_cases) if rng.random() < 0.3 else {})


def _make_detector_frames(rng):
    def make_box():
        corners = {
            corner: rng.choice([-5.0, -0.5, 0.0, 1.2, 1.8, 3.0, 9.0])
            for corner in CORNER_COLUMNS
        }
        return {"class_id": rng.choice([0, 2, 9]), "confidence": 0.5, **corners}

    return [
        {
            "source_type": source_type,
            "source_id": "a b.mp4",
            "frame_number": frame_number,
            "fps": rng.choice([None, 0.0, 29.97]),
            "frame_height": 4,
            "frame_width": 5,
            "pixels": bytes(rng.choices([0, 49, 99, 151, 201, 255], k=3) * 19)
            + rng.randbytes(3),
            "boxes": rng.choice(
                [None, [], [], [make_box()], [make_box() for _ in range(9)]]
            ),
        }
        for source_type in ("video", "image", "Video")
        for frame_number in [*range(20), *range(2**18 - 6, 2**18 + 6)]
    ]


def _make_staging_files(rng):
    def make_rows(count):
        return [_make_staged_row(rng) for _ in range(count)]

    columns = list(RECORD_SCHEMA)
    numeric_overrides = [
        {"frame_number": "1.0"},
        {"dom_r": "-7.9"},
        {"dom_g": "1e2"},
        {"x_min": "n/a"},
    ]
    files = {
        "plain.csv": to_csv_bytes(make_rows(60)),
        "crlf reversed.csv": to_csv_bytes(make_rows(60), columns[::-1], "\r\n"),
        "_extra 10:15.csv": to_csv_bytes(
            make_rows(30), ["note, free", *columns[:20], columns[-1]]
        ),
        "late/numbers%20+.csv": to_csv_bytes(
            [
                row | override
                for row, override in zip(make_rows(8), numeric_overrides * 2)
            ]
        ),
        "blank lines.csv": b"\n\r\n"
        + to_csv_bytes(map(record, "bcde"), columns, "\n\n"),
        "cut.csv": to_csv_bytes([record("whole")]) + b'cut,,video,"shop, ais',
        "refused.csv": to_csv_bytes(
            [*make_rows(5), record("no time", timestamp_sec=INF)]
        ),
        "header only.csv": to_csv_bytes([]),
        "header twice.csv": to_csv_bytes([])
        + to_csv_bytes([record("after the header")]),
        "line break.csv": b"\n",
        "empty.csv": b"",
    }
    return files | {"sent again.csv": files["plain.csv"]}


def _make_image_files():
    tall_image = media.make_image(
        12, 10, (2, 1, 5, 9, (0, 0, 255)), (4, 9, 6, 11, (9, 9, 9))
    )
    transparent_image = np.dstack([tall_image, np.zeros((12, 10), np.uint8)])
    names = ["a.png", "A.JPG", "_DSC1.jpeg", ".b.png", "at 10:15 %3A.png"]
    names += ["[x]{y}*+%20.Png", "写.png"]
    return dict.fromkeys(
        [*names, "lane=2/a.png", "a.png.bak"], media.png(tall_image)
    ) | {
        "grey.png": media.png(tall_image[:, :, 2].T),
        "clear.png": media.png(transparent_image),
        "black.png": media.png(media.make_image(3, 3)),
        "no end.png": media.png(tall_image)[:-12],
        "cut.png": media.png(tall_image)[:50],
        "junk.jpg": b"not a picture",
        "empty.png": b"",
    }


def _make_video_files():
    patches = ((n % 5, 1, n % 5 + n % 3, 3, (n % 256, 9, 9)) for n in range(600))
    frames = [media.make_image(6, 7, patch) for patch in patches]
    short_video = media.avi(frames[:5])
    return dict.fromkeys(
        ["a b.mp4", "a_b.MOV", "_c 10:15.avi", "old/a.avi", "a.txt"], short_video
    ) | {
        "long.avi": media.avi(frames, rate=30000, scale=1001),
        "no rate.avi": media.avi(frames[:5], rate=0),
        "cut.mp4": short_video[:-10],
        "cut in first frame.mp4": short_video[:240],
        "cut in header.mp4": short_video[:120],
        "junk.mov": b"not a video",
        "empty.avi": b"",
    }


def _make_file_rows(rng, files):
    return [
        {
            "file_name": name,
            "modified_at": START + timedelta(microseconds=rng.randrange(4)),
            "content": content,
        }
        for name, content in files.items()
    ]
