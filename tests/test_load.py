"""Test that incremental loads write each row once despite duplicates, late data or interruptions."""

import os
import shutil

import pytest

from framelake.jobs.load import (
    LoadReport,
    UnloadableRowsError,
    load_file,
    load_folder,
    load_rows,
    prepare_load,
)
from framelake.operators import cleaning, joins
from framelake.sources.dataset import STAGED_ORDER
from framelake.sources.ledger import read_text_ledger
from tests.support import media
from tests.support.rows import to_csv_bytes, make_df, record, make_staged_df, values


def load(table, ledger, *rows):
    return load_rows(make_staged_df(table.spark, rows), STAGED_ORDER, table, ledger)


def ids(store):
    return values(store.read(), "detection_id")


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_load_report_accounts_for_every_row(
    table, ledger, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    load(table, ledger, record("old"))
    report = load(
        table,
        ledger,
        record("old", confidence=0.9),
        record("late", confidence=2.0),
        record("late", confidence=0.7),
        record("late", confidence=0.8),
        record("sound", source_type="audio"),
        record("unnamed", source_id=None),
        record("photo", source_type="image", source_id=None),
    )
    assert report == LoadReport(7, 1, 2, ids_recorded=4, rows_appended=2)
    stored = values(table.read(), "detection_id", "confidence")
    assert stored == [("late", 0.7), ("old", 0.5), ("photo", 0.5)]
    assert ids(ledger) == ["late", "old", "photo", "sound", "unnamed"]


def test_load_is_idempotent(table, ledger, tmp_path):
    load(table, ledger, record("a"))
    paths_before = set(tmp_path.rglob("*"))
    assert load(table, ledger, record("a")).ids_recorded == 0
    assert set(tmp_path.rglob("*")) == paths_before


def test_load_recovers_from_interruption_before_ledger_write(spark, table, ledger):
    prepare_load(
        make_staged_df(spark, [record("a")]), STAGED_ORDER, table, ledger
    ).write_rows()
    assert (ids(table), ids(ledger)) == (["a"], [])
    report = load(table, ledger, record("a"), record("b"))
    assert (report.rows_appended, report.ids_recorded) == (1, 2)
    assert ids(table) == ids(ledger) == ["a", "b"]


def test_uncommitted_files_from_aborted_write_are_not_visible(table, ledger, tmp_path):
    load(table, ledger, record("a"))
    table_dir = tmp_path / "the table"
    task_output_dir = table_dir / "_temporary/0/task_202501010000000000_0001_m_000000"
    shutil.copytree(
        table_dir / "source_type=video", task_output_dir / "source_type=image"
    )
    load(table, ledger, record("b"))
    assert ids(table) == ["a", "b"]


@pytest.mark.parametrize(
    "fault",
    [{"frame_number": None}, {"class_id": None}, {"timestamp_sec": float("inf")}],
    ids=str,
)
def test_unloadable_row_fails_load_before_any_write(table, ledger, tmp_path, fault):
    with pytest.raises(UnloadableRowsError, match=next(iter(fault))):
        load(table, ledger, record("a"), record("a", **fault))
    assert not list(tmp_path.iterdir())


def test_files_load_oldest_first_and_invalid_files_are_fully_rejected(
    table, ledger, tmp_path
):
    files = {
        "oldest.csv": to_csv_bytes(
            [record("a", confidence=0.1), record("b", class_id=None)]
        ),
        "older 10:15.csv": to_csv_bytes(
            [record("a", confidence=0.2), record(None, class_id=None)]
        ),
        "newest.csv": to_csv_bytes([record("a", confidence=0.3)]),
    }
    folder = media.write_files(tmp_path / "staging", files)
    for mtime_offset, name in enumerate(files):
        os.utime(f"{folder}/{name}", (0, 1_700_000_000 + mtime_offset))
    report = load_folder(folder, table, ledger)
    assert report == LoadReport(
        5, 1, 1, ids_recorded=1, rows_appended=1, rows_refused=2
    )
    assert values(report.refusals, "*") == [("oldest.csv", "class_id", 1)]
    assert values(table.read(), "detection_id", "confidence") == [("a", 0.2)]


def test_text_ledger_import_is_idempotent(spark, ledger, tmp_path):
    assert read_text_ledger(spark, str(tmp_path / "missing.txt")).collect() == []
    (tmp_path / "ids.txt").write_bytes(" a\r\n\n007\t\na\n\xa0\n7".encode())
    for _ in range(2):
        ledger.add(read_text_ledger(spark, str(tmp_path / "ids.txt")))
    assert ids(ledger) == ["007", "7", "a"]


def test_normalize_requires_only_columns_it_uses(spark):
    schema = {"frame_number": "double", "class_id": "string", "timestamp_sec": "double"}
    rows = [{"frame_number": 3.0, "class_id": "4.0", "timestamp_sec": 19.9}]
    result = cleaning.normalize(make_df(spark, rows, schema | {"note": "string"}))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "double",
        "string",
        "bigint",
    ]
    assert values(result, "*") == [(3, 4, 19.9, None, 1)]

    rows[0]["timestamp_sec"] = float("nan")
    with pytest.raises(Exception, match="no finite timestamp_sec"):
        cleaning.normalize(make_df(spark, rows, schema)).collect()


@pytest.mark.parametrize("name", ["new[1].csv", "_at 10:15.csv"])
def test_single_file_is_reloaded_after_each_overwrite(table, ledger, tmp_path, name):
    def write_and_load(*rows):
        files = {
            name: to_csv_bytes(rows),
            "new1.csv": to_csv_bytes([record("beside it")]),
        }
        return load_file(
            f"{media.write_files(tmp_path / 'staging', files)}/{name}", table, ledger
        )

    assert write_and_load(record("a")) == LoadReport(
        1, 0, 0, ids_recorded=1, rows_appended=1
    )
    assert write_and_load(record("a"), record("b")).removed_by_deduplication == 1
    with pytest.raises(UnloadableRowsError):
        write_and_load(record("c"), record("d", class_id=None))
    assert ids(table) == ids(ledger) == ["a", "b"]
