"""Test reading image and video folders. All files, including corrupt ones, are synthetic."""

import sys

import numpy as np
import pytest
from pyspark import TaskContext

from framelake import storage
from framelake.jobs.detect import detect_records, find_skipped_files
from framelake.plans.media import decode_phone_photos
from framelake.sources.dataset import PACKED_FILE_SCHEMA
from framelake.sources.folders import list_files, unpack_files
from framelake.sources.images import read_images
from tests.support import datasets, media
from tests.support.rows import make_df, values

UPRIGHT_IMAGE = media.make_image(32, 64, (0, 0, 32, 16, (200, 200, 200)))

# How a camera stores an upright image for each EXIF orientation.
IMAGES_BY_ORIENTATION = {
    1: UPRIGHT_IMAGE,
    2: UPRIGHT_IMAGE[:, ::-1],
    3: UPRIGHT_IMAGE[::-1, ::-1],
    4: UPRIGHT_IMAGE[::-1],
    5: UPRIGHT_IMAGE.swapaxes(0, 1),
    6: UPRIGHT_IMAGE[:, ::-1].swapaxes(0, 1),
    7: UPRIGHT_IMAGE[::-1, ::-1].swapaxes(0, 1),
    8: UPRIGHT_IMAGE[::-1].swapaxes(0, 1),
}


def test_photo_decoding_applies_exif_orientation(spark, tmp_path):
    files = {
        f"{orientation} {name}.JPG": media.jpeg(spark, pixels, orientation, byte_order)
        for orientation, pixels in IMAGES_BY_ORIENTATION.items()
        for name, byte_order in (("little", "<"), ("big", ">"))
    }
    files["1 untagged grey.jpeg"] = media.jpeg(spark, UPRIGHT_IMAGE[:, :, 0])
    files["1 damaged tags.jpg"] = files["1 big.JPG"].replace(
        b"MM\0*\0\0\0\x08", b"MM\0*\0\0\x7f\0"
    )
    truncated = {"cut in the scan.jpg": files["1 big.JPG"][:-8]}
    packed = [
        {"file_name": name, "content": data}
        for name, data in (files | truncated).items()
    ]

    photos = decode_phone_photos(
        spark, datasets.write(tmp_path, {"photo_files": packed})
    ).collect()
    assert sorted(photo.source_id for photo in photos) == sorted(files)
    for photo in photos:
        assert photo[1:4] == (int(photo.source_id[0]), 32, 64)
        assert photo[4:] == pytest.approx((200, 200, 200), abs=2)


def test_photo_table_contains_upright_pixels(spark, tmp_path):
    files = {
        f"{tag}.jpg": media.jpeg(spark, pixels, tag)
        for tag, pixels in IMAGES_BY_ORIENTATION.items()
    }
    files["6 with a trailer.jpg"] = files["6.jpg"] + bytes(10_000)
    photos = read_images(spark, media.write_files(tmp_path, files)).to_table().collect()
    assert len(photos) == len(files)
    for photo in photos:
        pixels = np.frombuffer(photo.pixels, np.uint8).reshape(
            photo.frame_height, -1, 3
        )
        np.testing.assert_allclose(pixels.astype(int), UPRIGHT_IMAGE, atol=3)


def test_reads_paths_with_special_characters(spark, tmp_path):
    names = ["a.png", "_b%41.png"]
    folder = media.write_files(
        tmp_path / "día 1+%20", dict.fromkeys(names, media.png(UPRIGHT_IMAGE))
    )
    assert values(read_images(spark, folder + "/").headers(), "source_id") == sorted(
        names
    )


def test_ascii_only_jvm_reads_non_ascii_file_names_via_mirror(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "is_ascii_only", lambda *_: True)
    names = ["a.png", "jardín 50%.png", "写真.png"]
    images = read_images(
        spark,
        media.write_files(tmp_path, dict.fromkeys(names, media.png(UPRIGHT_IMAGE))),
    )
    assert all(map(str.isascii, values(images.items, "location")))
    assert values(images.headers(), "source_id") == names


def test_listing_includes_hidden_and_empty_files(spark, tmp_path):
    folder = media.write_files(
        tmp_path, {"_a": b"1", ".b": b"22", "empty": b"", "sub/c": b"333"}
    )
    top_level_files = [(".b", 2), ("_a", 1), ("empty", 0)]
    assert (
        values(list_files(spark, folder), "file_name", "size_bytes") == top_level_files
    )
    assert list_files(spark, folder, recursive=True).count() == 4


def test_flat_folder_file_metadata_is_read_in_parallel(spark, tmp_path):
    folder = media.write_files(
        tmp_path, {f"{size}.png": b"x" * size for size in range(200)}
    )
    mtime_expr = "unix_micros(timestamp(modified_at))"
    listing = list_files(spark, folder)
    rows = listing.selectExpr(
        "file_name", "size_bytes", mtime_expr, "spark_partition_id()"
    ).collect()
    file_stats = {file.name: file.stat() for file in tmp_path.iterdir()}
    expected = [
        (name, stat.st_size, stat.st_mtime_ns // 1000)
        for name, stat in file_stats.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert len({row[3] for row in rows}) >= min(
        2, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("name", ["../outside", "/absolute"])
def test_unpack_files_rejects_path_traversal(spark, tmp_path, name):
    files = make_df(spark, [{"file_name": name, "content": b""}], PACKED_FILE_SCHEMA)
    with pytest.raises(Exception, match="not a path within a folder"):
        unpack_files(files, str(tmp_path / "folder"))


def make_numbered_frames(count):
    return [
        media.make_image(2, 3, (0, 0, 1, 1, (number, 0, 0))) for number in range(count)
    ]


def test_unpack_files_processes_one_file_per_batch(spark, tmp_path):
    batch_size_key = "spark.sql.parquet.columnarReaderBatchSize"
    file_size = 2 * 2**20

    def check_batch_size(batches):
        for batch in batches:
            if (
                len(batch) > 1
                or TaskContext.get().getLocalProperty(batch_size_key) != "1"
            ):
                raise MemoryError("This task holds several files at once.")
            yield batch

    packed = spark.range(5, numPartitions=1).selectExpr(
        "string(id) AS file_name", f"binary(repeat(string(id), {file_size})) AS content"
    )
    packed.write.parquet(str(tmp_path / "packed"))
    files = spark.read.parquet(str(tmp_path / "packed"))
    unpack_files(
        files.mapInArrow(check_batch_size, files.schema), str(tmp_path / "folder")
    )
    written = {file.name: file.read_bytes() for file in (tmp_path / "folder").iterdir()}
    assert written == {str(n): str(n).encode() * file_size for n in range(5)}
    assert spark.conf.get(batch_size_key, None) is None
