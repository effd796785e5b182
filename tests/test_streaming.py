"""Tests for incremental streaming updates and failure recovery without data loss or duplicates."""

import os
import time
from datetime import datetime

import pytest
from framelake.jobs.stored_reports import PersonIntervals
from framelake.schema import to_ddl
from framelake.sources.dataset import STAGED_SCHEMA
from framelake.streaming import ingest, reports
from framelake.streaming.runner import await_queries
from tests.support import media
from tests.support.failures import fail_once_after
from tests.support.rows import to_csv_bytes, make_df, record, make_staged_df, values

COUNTS_SCHEMA = {"name": "string", "total": "bigint"}


def make_counts_df(spark, *pairs):
    return make_df(
        spark, (dict(zip(COUNTS_SCHEMA, pair)) for pair in pairs), COUNTS_SCHEMA
    )


@pytest.fixture
def deliver(spark, tmp_path):
    def append_to_stream(*rows, batch_id=1):
        make_staged_df(spark, rows, batch_id).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        return spark.readStream.schema(to_ddl(STAGED_SCHEMA)).parquet(
            str(tmp_path / "inbox")
        )

    return append_to_stream


def test_late_frame_merges_two_intervals_in_running_stream(spark, tmp_path, deliver):
    def append_frames(*frame_numbers):
        return deliver(
            *(record("any", frame_number=number) for number in frame_numbers)
        )

    report = PersonIntervals(spark, str(tmp_path / "report"))
    query = reports.start_person_intervals(
        append_frames(10, 70, 101), report, str(tmp_path), "1 second"
    )
    try:
        query.processAllAvailable()
        assert values(report.read(), "first_frame") == [10, 70, 101]
        append_frames(40, 70, 0)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(report.read(), "*") == [
        ("clip.mp4", 0, 70, 4),
        ("clip.mp4", 101, 101, 1),
    ]


def test_new_frames_affect_only_nearby_intervals(spark, tmp_path):
    def make_frames_df(*frame_numbers):
        rows = (
            {"source_id": "long.mp4", "frame_number": number}
            for number in frame_numbers
        )
        return make_df(spark, rows, {"source_id": "string", "frame_number": "bigint"})

    report = PersonIntervals(spark, str(tmp_path))
    report.merge(0, make_frames_df(0, 60, 121, 70_000, 200_000))
    report.merge(1, make_frames_df(30))
    affected_df = report.within_reach(make_frames_df(90, 199_970))
    assert values(affected_df, "first_frame", "last_frame") == [
        (0, 60),
        (200_000, 200_000),
    ]
    assert values(report.read(), "first_frame") == [0, 121, 70_000, 200_000]


def test_load_reports_rejections_and_resumes_after_failure(
    spark, tmp_path, table, ledger, monkeypatch
):
    def ingest_files(files, modified_at=None):
        input_dir = media.write_files(tmp_path / "inbox", files)
        for name in files if modified_at else []:
            os.utime(f"{input_dir}/{name}", (0, modified_at.timestamp()))
        await_queries(
            spark,
            [ingest.start_load(input_dir, table, ledger, str(tmp_path / "progress"))],
        )

    fail_once_after(monkeypatch, type(table), "append")
    with pytest.raises(Exception, match="lights out"):
        ingest_files(
            {
                "1.csv": to_csv_bytes([record("a")]),
                "2.csv": to_csv_bytes([record("b", class_id=None)]),
            }
        )
    assert ledger.read().isEmpty()
    ingest_files(
        {"3.csv": to_csv_bytes([record("a"), record("c")])},
        modified_at=datetime(2001, 1, 1),
    )
    assert values(table.read(), "detection_id") == ["a", "c"]
    assert values(ledger.read(), "detection_id") == ["a", "c"]
    rejected_df = spark.read.parquet(str(tmp_path / "progress/refused"))
    assert values(rejected_df, "file_name", "column_name") == [("2.csv", "class_id")]


def write_file_atomically(directory, name, content):
    """Write to a temporary file and rename it, since the stream must never see a partial file."""
    temp_file = directory.parent / "unfinished"
    temp_file.write_bytes(content)
    temp_file.rename(directory / name)


def wait_until(condition, queries):
    deadline = time.monotonic() + 120
    try:
        while not condition():
            assert time.monotonic() < deadline and all(
                query.isActive for query in queries
            )
            time.sleep(0.5)
    finally:
        for query in queries:
            query.processAllAvailable()
            query.stop()


@pytest.mark.parametrize(
    ("oldest", "batch_bytes", "batches"), [("z", 1, 2), ("_z", 2**20, 1)]
)
def test_loads_backlog_oldest_first(
    table, ledger, tmp_path, oldest, batch_bytes, batches
):
    files = {
        name: to_csv_bytes([record("a", source_id=name)]) for name in (oldest, "A")
    }
    input_dir = media.write_files(tmp_path / "inbox", files)
    for mtime_offset, name in enumerate(files):
        os.utime(f"{input_dir}/{name}", (0, 1_700_000_000 + mtime_offset))
    query = ingest.start_load(
        input_dir, table, ledger, f"{tmp_path}/progress", batch_bytes=batch_bytes
    )
    await_queries(table.spark, [query])
    assert query.lastProgress["batchId"] == batches - 1
    assert values(table.read(), "source_id") == [oldest]
