"""End-to-end CLI tests, from media ingestion to reporting."""

import pytest

from framelake import cli
from tests.support import media
from tests.support.rows import to_csv_bytes, record, values

DETECTOR_OPTION = "--detector framelake.detectors.foreground:ForegroundDetector"
DECODER_OPTION = "--decoder framelake.sources.decoders:RawAviDecoder"
FOLDERS = ("images", "videos", "staging", "table", "ledger", "progress")


@pytest.fixture
def run(spark, tmp_path):
    """Write sample media and return a CLI runner.

    The runner expands ``@name`` to ``--name ~/name`` and ``~`` to ``tmp_path``.
    """

    def run_command(command):
        for name in FOLDERS:
            command = command.replace(f"@{name}", f"--{name} ~/{name}")
        return cli.main(
            [arg.replace("~", str(tmp_path)) for arg in command.split()], spark
        )

    person_image = media.make_image(8, 8, (1, 1, 3, 7, (9, 9, 9)))
    media.write_files(
        tmp_path / "images", {"a.png": media.png(person_image), "notes.txt": b"retake"}
    )
    media.write_files(
        tmp_path / "videos", {"b.avi": media.avi([person_image] * 25, rate=2)}
    )
    return run_command


def test_pipeline_runs_end_to_end(spark, run, tmp_path, capsys):
    options = (
        f"@images @videos @staging @table @ledger {DETECTOR_OPTION} {DECODER_OPTION}"
    )
    assert run(f"run-all {options} --database cli") == 0
    assert "rows_appended=26" in capsys.readouterr().out
    assert spark.table("cli.detections").count() == 26
    run("sql-report persons_per_video --database cli")
    assert "|b.avi    |25 " in capsys.readouterr().out

    run("export-windows @table --target ~/windows")
    run("compact --source ~/windows --target ~/compacted")
    run("report objects_per_window --table ~/compacted --output ~/report")
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert values(report_df, "*") == [("b.avi", 0, 20), ("b.avi", 1, 5)]

    run(f"skipped @images @videos {DECODER_OPTION}")
    assert "notes.txt|suffix" in capsys.readouterr().out


def test_failed_stage_skips_downstream_stages(spark, run, tmp_path):
    options = f"--images ~/missing @videos @staging @table @ledger {DETECTOR_OPTION} {DECODER_OPTION}"
    with pytest.raises(Exception, match="missing"):
        run(f"run-all {options} --database never")
    assert not (tmp_path / "table").exists()
    assert not spark.catalog.databaseExists("never")


def test_staging_stream_loads_media_stream_output(run, capsys):
    run(
        f"watch-media @images @videos @staging {DETECTOR_OPTION} {DECODER_OPTION} @progress"
    )
    run("watch-staging @staging @table @ledger @progress")
    run("report detections_by_class @table")
    assert "|person    |26 " in capsys.readouterr().out


def test_load_reports_rejected_files_and_deduplicates_against_imported_ledger(
    run, tmp_path, capsys
):
    files = {
        "a.csv": to_csv_bytes([record("a")]),
        "b.csv": to_csv_bytes([record("b", class_id=None)]),
    }
    media.write_files(tmp_path / "staging", files)
    media.write_files(tmp_path, {"ids.txt": b"a\n"})
    run("import-ledger --source ~/ids.txt @ledger")
    assert run("load @staging @table @ledger") == 1
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "removed_by_deduplication=1" in stdout
    assert "|b.csv|class_id|1|" in stdout
    with pytest.raises(SystemExit, match="no detection table"):
        run("report detections_by_class @table")


def test_sync_then_load_single_file(run, tmp_path, capsys):
    run(f"sync @images @videos @table {DETECTOR_OPTION} {DECODER_OPTION}")
    media.write_files(
        tmp_path / "staging",
        {"a.csv": to_csv_bytes([record("a")]), "b.csv._COPYING_": b"x"},
    )
    assert run("load --staging ~/staging/a.csv @table @ledger") == 0
    run("leftovers @staging")
    run("report detections_by_class @table")
    stdout = capsys.readouterr().out
    assert all(
        part in stdout for part in ("2 files", "|b.csv._COPYING_", "|person    |27 ")
    )
