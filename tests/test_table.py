"""Tests for detection table layout, catalog registration, window batches and maintenance."""

import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from framelake import storage
from framelake.jobs import maintenance
from framelake.operators import reports, sql_reports
from framelake.schema import DETECTION_SCHEMA
from framelake.sources import folders
from framelake.sources.catalog import register_table
from framelake.sources.dataset import STAGED_ORDER, read_table
from framelake.sources.table import DetectionTable
from framelake.sources.window_batches import WindowBatches
from tests.support.failures import fail_once_after
from tests.support.rows import (
    make_arrow_table,
    assert_same_rows,
    make_detections_df,
    record,
    make_staged_df,
    stored,
    values,
)


@pytest.fixture
def database():
    return f"test_{uuid.uuid4().hex}"


def make_hourly_records(count):
    return [
        record(f"{hour}", timestamp_sec=3600 * hour, window_10s=360 * hour)
        for hour in range(count)
    ]


def test_long_video_is_partitioned_using_original_bucket_count(spark, tmp_path):
    DetectionTable(spark, str(tmp_path), 3).append(
        make_detections_df(spark, make_hourly_records(1))
    )
    DetectionTable(spark, str(tmp_path), 50).append(
        make_detections_df(spark, make_hourly_records(40))
    )
    assert len(list(tmp_path.glob("source_type=video/bucket=*"))) == 3


def test_append_rejects_directory_with_unrelated_files(spark, table):
    make_detections_df(spark, [record("a")]).write.parquet(table.location)
    with pytest.raises(FileExistsError, match="no table"):
        table.append(make_detections_df(spark, [record("b")]))


def test_registered_table_is_external_and_reflects_later_appends(
    spark, table, database
):
    table_name = register_table(spark, database, table.location)
    assert set(spark.table(table_name).dtypes) >= set(DETECTION_SCHEMA.items())
    for expected_count, row in enumerate(
        [record("a"), record("b"), record("c", source_type="image")], 1
    ):
        table.append(make_detections_df(spark, [row]))
        assert (
            spark.table(register_table(spark, database, table.location)).count()
            == expected_count
        )
    spark.sql(f"DROP TABLE {table_name}")
    assert table.read().count() == 3


def test_register_table_rejects_conflicting_location(spark, tmp_path, database):
    register_table(spark, database, str(tmp_path / "it's here"))
    with pytest.raises(ValueError, match="already exists"):
        register_table(spark, database, str(tmp_path / "there"))


def test_window_batch_is_readable_as_standalone_parquet(spark, tmp_path):
    rows = [record(name, source_id=name) for name in ("a b.mp4", "a_b.mp4")]
    rows += [record("later", window_10s=4), record("photo", source_type="image")]
    WindowBatches(spark, str(tmp_path)).append(make_detections_df(spark, rows))
    batches = {
        batch_dir.name: pq.read_table(batch_dir)
        for batch_dir in tmp_path.glob("batch_name=*")
    }
    assert {name: batch.num_rows for name, batch in batches.items()} == {
        "batch_name=a_b.mp4_window_0": 2,
        "batch_name=clip.mp4_window_4": 1,
        "batch_name=images_batch": 1,
    }
    assert all(
        batch.column_names == list(DETECTION_SCHEMA) for batch in batches.values()
    )


def test_compaction_preserves_data_in_fewer_sorted_files(spark, awkward_dir, tmp_path):
    batches = WindowBatches(spark, str(tmp_path / "batches"))
    batches.append(read_table(spark, awkward_dir, "detections"))
    result = maintenance.compact(batches.read(), str(tmp_path / "table"))
    assert_same_rows(result.table.read(), stored(awkward_dir, "detections"))
    files = list((tmp_path / "table").rglob("*.parquet"))
    assert result.files_before == len(list((tmp_path / "batches").rglob("*.parquet")))
    assert result.files_after == len(files) < result.files_before / 4
    for file in files:
        rows = (
            pq.ParquetFile(file)
            .read(["source_id", "window_10s"])
            .drop_null()
            .to_pylist()
        )
        assert rows == sorted(rows, key=lambda row: tuple(row.values()))


def test_compacts_standalone_files_with_wider_integer_types(spark, tmp_path):
    widened_schema = {
        name: "bigint" if dtype == "int" else dtype
        for name, dtype in DETECTION_SCHEMA.items()
    }
    (tmp_path / "loose").mkdir()
    for name in ("a", "b"):
        pq.write_table(
            make_arrow_table([record(name, dom_r=7)], widened_schema),
            tmp_path / "loose" / name,
        )
    result = maintenance.compact(
        spark.read.parquet(f"{tmp_path}/loose"), f"{tmp_path}/table"
    )
    assert values(result.table.read(), "detection_id", "dom_r") == [("a", 7), ("b", 7)]


def test_compaction_aborts_on_row_count_mismatch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def lossy_write(table, rows, row_count):
        table.append(rows.limit(1))

    monkeypatch.setattr(DetectionTable, "append_compacted", lossy_write)
    with pytest.raises(RuntimeError, match="1 rows instead of"):
        maintenance.compact(
            read_table(spark, awkward_dir, "detections"), str(tmp_path / "table")
        )
    assert not (tmp_path / "table").exists()


def test_replace_windows_rewrites_one_file_and_is_idempotent(spark, table):
    table.append(make_detections_df(spark, make_hourly_records(40)))
    table.append(make_detections_df(spark, [record("same bucket", window_10s=361)]))
    staged_df = make_staged_df(
        spark, [record(name, timestamp_sec=3601) for name in ("new", "newer")]
    )
    for _ in range(2):
        files_before = set(values(table.files(), "file"))
        maintenance.replace_windows(staged_df, STAGED_ORDER, table)
        assert len(files_before - set(values(table.files(), "file"))) == 1
        expected_ids = {f"{hour}" for hour in range(40)} - {"1"} | {
            "new",
            "newer",
            "same bucket",
        }
        assert values(table.read(), "detection_id") == sorted(expected_ids)


def test_restore_lost_rows_is_idempotent(spark, table):
    table.append(make_detections_df(spark, [record("kept")]))
    ledger_df = spark.sql("VALUES ('kept'), ('lost'), ('gone') AS ledger(detection_id)")
    staged_df = make_staged_df(
        spark, [record(name) for name in ("kept", "lost", "never loaded")]
    )
    assert maintenance.restore_lost_rows(staged_df, STAGED_ORDER, table, ledger_df) == (
        1,
        1,
    )
    assert maintenance.restore_lost_rows(staged_df, STAGED_ORDER, table, ledger_df) == (
        0,
        1,
    )
    assert values(table.read(), "detection_id") == ["kept", "lost"]


def test_repair_class_names_preserves_other_columns(spark, awkward_dir, table):
    input_dfs = [
        read_table(spark, awkward_dir, name)
        for name in ("detections", "object_classes")
    ]
    maintenance.repair_class_names(*input_dfs, table.location)
    class_names = {0: "person", 2: "car"}
    expected = [
        row | {"class_name": class_names.get(row["class_id"], row["class_name"])}
        for row in stored(awkward_dir, "detections")
    ]
    assert_same_rows(table.read(), expected)
    with pytest.raises(FileExistsError):
        maintenance.repair_class_names(*input_dfs, table.location)


def test_reprocessed_rows_are_removed_in_one_run(spark, awkward_dir, table, tmp_path):
    detections_df = read_table(spark, awkward_dir, "detections")
    removed_counts = values(
        maintenance.remove_reprocessed(detections_df, table.location), "copies_removed"
    )
    assert table.read().count() + sum(removed_counts) == detections_df.count()
    assert table.read().exceptAll(detections_df).isEmpty()
    assert maintenance.remove_reprocessed(
        table.read(), str(tmp_path / "again")
    ).isEmpty()


@pytest.mark.parametrize("renames_done", range(4))
def test_interrupted_window_replacement_loses_no_rows(
    spark, table, monkeypatch, renames_done
):
    table.append(
        make_detections_df(spark, [record("old"), record("neighbour", window_10s=1)])
    )
    staged_df = make_staged_df(spark, [record("new")])
    original_publish = storage.publish
    completed_renames = []

    def failing_publish(*args):
        if len(completed_renames) == renames_done:
            raise RuntimeError("lights out")
        completed_renames.append(original_publish(*args))

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="lights out"
    ):
        patch.setattr(storage, "publish", failing_publish)
        maintenance.replace_windows(staged_df, STAGED_ORDER, table)
    ids_after_failure = set(values(table.read(), "detection_id"))
    assert "neighbour" in ids_after_failure and ids_after_failure & {"old", "new"}
    maintenance.replace_windows(staged_df, STAGED_ORDER, table)
    assert values(table.read(), "detection_id") == ["neighbour", "new"]


@pytest.mark.parametrize("video", ["plain.mp4", "50%=[x]:.mp4", "倉" * 120])
def test_reads_batch_by_name(spark, tmp_path, video):
    batches = WindowBatches(spark, str(tmp_path))
    batches.append(
        make_detections_df(spark, [record("wanted", source_id=video), record("other")])
    )
    assert values(batches.read_batch(f"{video}_window_0"), "detection_id") == ["wanted"]
    assert batches.read_batch(f"{video}_window_1").isEmpty()


def test_sorted_sql_reports_on_catalog_table_match_dataframe_reports(
    spark, awkward_dir, table, database
):
    table.append(read_table(spark, awkward_dir, "detections"))
    table_name = register_table(spark, database, table.location)
    for report_name in sql_reports.SORTED_REPORTS:
        actual_df, report_fn = (
            sql_reports.run_sorted_report(spark, table_name, report_name),
            vars(reports)[report_name],
        )
        assert actual_df.columns == report_fn(table.read()).columns
        assert actual_df.collect() == report_fn(table.read()).collect()


def test_compaction_defers_window_file_access_to_tasks(spark, tmp_path):
    rows = [record(str(n), window_10s=n % 20) for n in range(40)]
    batches = WindowBatches(spark, str(tmp_path / "batches"))
    batches.append(make_detections_df(spark, rows))
    batches_df = batches.read()
    assert not batches_df.inputFiles()
    result = maintenance.compact(batches_df, str(tmp_path / "table"))
    assert (result.rows, result.files_before) == (40, 20)


def test_row_index_is_contiguous_across_large_window_file(spark, tmp_path):
    detections_df = make_detections_df(
        spark, [record(str(n)) for n in range(25_000)]
    ).coalesce(1)
    batches = WindowBatches(spark, str(tmp_path))
    batches.append(detections_df.withColumn("dom_r", detections_df.frame_number + 7))
    assert values(batches.read(), "row_index", "dom_r") == [
        (n, 7) for n in range(25_000)
    ]


def test_windows_are_written_once_after_failure_and_repeated_publish(
    spark, tmp_path, monkeypatch
):
    batches = WindowBatches(spark, str(tmp_path))
    original_publish = folders.publish_files
    detections_df = make_detections_df(spark, [record("a"), record("b", window_10s=1)])
    fail_once_after(monkeypatch, storage, "materialize")
    with pytest.raises(RuntimeError, match="lights out"):
        batches.append(detections_df)
    assert not list(tmp_path.glob("batch_name=*"))
    monkeypatch.setattr(
        folders,
        "publish_files",
        lambda *args: (original_publish(*args), original_publish(*args)),
    )
    batches.append(detections_df)
    assert values(batches.read(), "detection_id") == ["a", "b"]


def test_task_writer_matches_spark_partition_layout(spark, tmp_path, monkeypatch):
    source_ids = [
        "a b.mp4",
        "50%41=[x]:+/.mp4",
        "line\nbreak",
        "倉" * 120,
        "jardín",
        "",
        None,
    ]
    rows = [
        record(str(n), source_id=source_id) for n, source_id in enumerate(source_ids)
    ]
    rows += [record("photo", source_type="image"), record("timeless", window_10s=None)]

    def write_and_read_batches(root):
        batches = WindowBatches(spark, str(root))
        batches.append(make_detections_df(spark, rows))
        return {batch_dir.name for batch_dir in root.glob("batch_name=*")}, values(
            batches.read(), "*"
        )

    task_output = write_and_read_batches(tmp_path / "tasks")
    monkeypatch.setattr(folders, "tasks_can_open", lambda _: False)
    assert write_and_read_batches(tmp_path / "spark") == task_output


def test_tasks_cannot_open_unsupported_filesystem_scheme():
    assert folders.tasks_can_open("file:/batches")
    assert not folders.tasks_can_open("madeup://store/batches")


def test_large_multi_partition_input_writes_one_file_per_window(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    column_overrides = {
        "detection_id": F.expr("sha2(string(id), 256)"),
        "window_10s": F.col("id") % 200,
    }
    detections_df = session.range(120_000, numPartitions=6).crossJoin(
        F.broadcast(make_detections_df(session, [record("any")]))
    )
    WindowBatches(session, str(tmp_path)).append(
        detections_df.withColumns(column_overrides)
    )
    files = tmp_path.glob("batch_name=*/*.parquet")
    assert [pq.read_metadata(file).num_rows for file in files] == [600] * 200


def test_window_read_prunes_unselected_columns(spark, tmp_path):
    batches = WindowBatches(spark, str(tmp_path))
    source_id = "long " * 60
    batches.append(make_detections_df(spark, [record("a", source_id=source_id)]))
    (file,) = tmp_path.glob("batch_name=*/*.parquet")
    pruned_column = (
        pq.read_metadata(file)
        .row_group(0)
        .column(list(DETECTION_SCHEMA).index("x_min"))
    )
    # Deliberately corrupt this column chunk so that any attempt to decode it fails.
    with file.open("r+b") as handle:
        handle.seek(pruned_column.data_page_offset)
        handle.write(b"\xff" * pruned_column.total_compressed_size)
    batch_name = f"{source_id.replace(' ', '_')}_window_0"
    assert batches.read(["detection_id"]).collect() == [("a", batch_name, 0)]
