"""Test that jobs decode images without per-file code generation, using synthetic images."""

import hashlib
from dataclasses import replace

import pytest
from pyspark import TaskContext

from framelake.detectors.foreground import ForegroundDetector
from framelake.jobs.detect import stage_detections
from framelake.plans import media as queries
from framelake.sources.images import read_images
from framelake.streaming.ingest import start_detection
from tests.support import datasets, media
from tests.support.rows import values

CODEGEN_MODE_KEY = "spark.sql.codegen.factoryMode"

PIXELS = media.make_image(4, 4, (0, 0, 2, 2, (1, 1, 1)))
PNG_BYTES = media.png(PIXELS)


@pytest.fixture
def images(tmp_path):
    png_bytes = media.png(media.make_image(4, 4, (0, 0, 2, 2, (1, 1, 1))))
    return media.write_files(tmp_path / "images", {"a.png": png_bytes})


@pytest.fixture
def odd_dir(tmp_path):
    # The corrupt files are synthetic. Every row is duplicated, and none has a timestamp.
    corrupt = {
        "null.png": None,
        "empty.png": b"",
        "junk.jpg": b"junk",
        "no end.png": PNG_BYTES[:-12],
    }
    intact = dict.fromkeys(["a.png", "_b.JPG", "old/a.png", "a.txt"], PNG_BYTES)
    videos = {"cut.avi": media.avi([PIXELS] * 3)[:-10], "null.avi": None}
    tables = {
        table: [
            {"file_name": name, "content": content} for name, content in files.items()
        ]
        * 2
        for table, files in (("image_files", corrupt | intact), ("video_files", videos))
    }
    return datasets.write(tmp_path, tables)


@pytest.fixture
def detector():
    class CodegenCheckingDetector(ForegroundDetector):
        def __call__(self, frames):
            if TaskContext.get().getLocalProperty(CODEGEN_MODE_KEY) != "NO_CODEGEN":
                raise RuntimeError("This task generates code for each image.")
            return super().__call__(frames)

    return CodegenCheckingDetector()


def read_images_watchfully(spark, folder):
    source = read_images(spark, folder)
    decode = source.decode

    def decode_with_codegen_check(image):
        if TaskContext.get().getLocalProperty(CODEGEN_MODE_KEY) != "NO_CODEGEN":
            raise RuntimeError("This task generates code for each image.")
        return decode(image)

    return replace(source, decode=decode_with_codegen_check)


def test_pipeline_handles_corrupt_and_duplicate_files(spark, odd_dir):
    assert values(queries.media_to_table(spark, odd_dir), "*") == [
        ("image", "_b.JPG", 0, "car", 1, 4.0, 1.0),
        ("image", "a.png", 0, "car", 1, 4.0, 1.0),
        ("video", "cut.avi", 0, "car", 2, 4.0, 1.0),
    ]


def test_image_digests_avoid_per_image_codegen(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(queries, "read_images", read_images_watchfully)
    digest = hashlib.sha256(PIXELS.tobytes()).hexdigest()
    decoded = queries.decode_images(spark, odd_dir)
    assert spark.conf.get(CODEGEN_MODE_KEY, None) is None
    assert values(decoded, "*") == [("_b.JPG", 4, 4, digest), ("a.png", 4, 4, digest)]


def test_empty_folder_has_no_digests(spark, empty_dir):
    assert queries.decode_images(spark, empty_dir).collect() == []


def test_skipped_files_query_avoids_per_image_codegen(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("framelake.jobs.detect.read_images", read_images_watchfully)
    skipped = queries.skipped_media_files(spark, odd_dir)
    assert spark.conf.get(CODEGEN_MODE_KEY, None) is None
    assert values(skipped, "file_name", "reason", "frames_read") == [
        ("a.txt", "suffix", 0),
        ("cut.avi", "cut_short", 2),
        ("empty.png", "empty", 0),
        ("junk.jpg", "unreadable", 0),
        ("no end.png", "unreadable", 0),
        ("null.avi", "empty", 0),
        ("null.png", "empty", 0),
        ("old/a.png", "subfolder", 0),
    ]


def test_empty_folders_have_no_skipped_files(spark, empty_dir):
    assert queries.skipped_media_files(spark, empty_dir).collect() == []
