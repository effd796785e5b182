"""Tests for reading and writing staging CSV. All data, including malformed lines, is synthetic."""

import random
from collections import Counter

import pytest

from framelake.schema import RECORD_SCHEMA
from framelake.sources.staging import (
    list_writer_artifacts,
    list_staging_files,
    read_staging,
    write_staging,
)
from tests.support import brute_force, media
from tests.support.rows import (
    assert_same_rows,
    to_csv_bytes,
    make_detections_df,
    collect_dicts,
    record,
    values,
)


@pytest.mark.parametrize("block_bytes", [301, 4096])
@pytest.mark.parametrize("name", ["plain.mp4", 'a "b",\n\n"c"\r\nd' + "\nand on" * 60])
def test_read_preserves_records_across_file_splits(spark, tmp_path, block_bytes, name):
    rows = [record(f"{n:03}", source_id=name if n % 3 else "short") for n in range(60)]
    content = b"\n" * 400 + to_csv_bytes(rows, list(RECORD_SCHEMA)[::-1], "\r\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    staged_df = read_staging(
        session, media.write_files(tmp_path, {"big.csv": content})
    ).rows
    _, expected = brute_force.parse_csv({"file_name": "big.csv", "content": content})
    assert_same_rows(staged_df, expected, ignore=["modified_at"])


def make_fuzzed_records(count):
    rng = random.Random(2)
    alphabet = ['"', '"', ",", "\n", "\r", "\\", " ", "\t", "#", "\0", "a", "😀"]
    alphabet += [chr(0x85), chr(0x2028), chr(0xFEFF), chr(0xFFFF)]
    generators = {
        "string": lambda: "".join(rng.choices(alphabet, k=rng.randrange(5))) or None,
        "double": lambda: rng.uniform(-1, 1) * 10.0 ** rng.randrange(-320, 308),
        "bigint": lambda: rng.randrange(-(2**63), 2**63),
        "int": lambda: rng.randrange(-(2**31), 2**31),
    }
    return [
        {name: generators[dtype]() for name, dtype in RECORD_SCHEMA.items()}
        for _ in range(count)
    ]


def test_fuzzed_records_round_trip(spark, tmp_path):
    rows = make_fuzzed_records(3000)
    write_staging(make_detections_df(spark, rows), str(tmp_path))
    actual_rows = (
        read_staging(spark, str(tmp_path)).rows.select(*RECORD_SCHEMA).collect()
    )
    assert Counter(map(tuple, actual_rows)) == Counter(
        tuple(row.values()) for row in rows
    )


def test_reads_fuzzed_records_from_external_writer(spark, tmp_path):
    rows = make_fuzzed_records(3000)
    staging_dir = media.write_files(
        tmp_path, {"a.csv": to_csv_bytes(rows, list(RECORD_SCHEMA)[::-1], "\r\n")}
    )
    staged_df = (
        read_staging(spark, staging_dir).rows.orderBy("line_no").select(*RECORD_SCHEMA)
    )
    assert collect_dicts(staged_df) == rows


def test_casts_numeric_values_to_column_types(spark, tmp_path):
    content = (
        '\N{BYTE ORDER MARK}"dom_r",frame_number,x_min,detection_id,Class_id\n'
        "1.9,9007199254740993,1e-3,007,1\n"
        "3000000000,-1.9,inf,1.0,1\n"
        "NaN,1e30,n/a,NaN,1\n"
        " \t\n"
        '"4",1e2,-Infinity,""\n'
    )
    staged_df = read_staging(
        spark, media.write_files(tmp_path, {"a.csv": content.encode()})
    ).rows
    columns = ("line_no", "dom_r", "frame_number", "x_min", "detection_id", "class_id")
    assert values(staged_df, *columns) == [
        (1, 1, 9007199254740993, 0.001, "007", None),
        (2, None, -1, None, "1.0", None),
        (3, None, None, None, "NaN", None),
        (4, 4, 100, None, None, None),
    ]


def test_write_overwrites_previous_export(spark, tmp_path):
    staging_dir = tmp_path / "new" / "staging"
    for detection_id in ("first", "second"):
        write_staging(
            make_detections_df(spark, [record(detection_id, source_id='a,"b"')]),
            str(staging_dir),
        )
    (file,) = staging_dir.glob("*.csv")
    header, line = file.read_text().splitlines()
    assert header == ",".join(RECORD_SCHEMA)
    assert line.startswith('second,,video,"a,""b""",0,0,person,0.5,')


def test_empty_export_preserves_schema(spark, tmp_path):
    write_staging(make_detections_df(spark, []), str(tmp_path))
    staged_df = read_staging(spark, str(tmp_path)).rows.select(*RECORD_SCHEMA)
    assert staged_df.dtypes == list(RECORD_SCHEMA.items())
    assert staged_df.isEmpty()


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    staging_dir = media.write_files(tmp_path, {"precious.csv": b"a,b\n"})
    with pytest.raises(FileExistsError):
        write_staging(make_detections_df(spark, [record("a")]), staging_dir)
    assert (tmp_path / "precious.csv").exists()


def test_read_skips_uncommitted_files(spark, tmp_path):
    content = to_csv_bytes([record("a")])
    files = dict.fromkeys(
        ["_temporary/0/part-0.csv", ".a.csv.part", "day/_b.csv"], content
    )
    staged_df = read_staging(spark, media.write_files(tmp_path, files)).rows
    assert values(staged_df, "file_name") == ["day/_b.csv"]


def test_quote_in_unquoted_field_does_not_merge_records(spark, tmp_path):
    content = b'detection_id,class_name,class_id\na,5" nail,1\n\nb,"nut, ""big""",2\nc,2" bolt,3\n'
    staged_df = read_staging(
        spark, media.write_files(tmp_path, {"a.csv": content})
    ).rows
    expected = [(1, '5" nail', 1), (2, 'nut, "big"', 2), (3, '2" bolt', 3)]
    assert values(staged_df, "line_no", "class_name", "class_id") == expected


@pytest.mark.parametrize("block_bytes", [64, 2**20])
def test_reads_unescaped_quotes_mixed_with_multiline_fields(
    spark, tmp_path, block_bytes
):
    rng = random.Random(4)
    fields = [
        '5" nail',
        '"two\nlines"',
        '"a ""b""\n,""\n"',
        '"\n"',
        'x""y"',
        "plain",
        '"c,\n\nd"',
    ]
    lines = (f"{n},{rng.choice(fields)},{rng.choice(fields)}\n" for n in range(103))
    content = f"detection_id,class_name,source_id\n{''.join(lines)}".encode()
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    staged_df = read_staging(
        session, media.write_files(tmp_path, {"a.csv": content})
    ).rows
    _, expected = brute_force.parse_csv({"file_name": "a.csv", "content": content})
    assert len(expected) == 103
    assert_same_rows(staged_df, expected, ignore=["modified_at"])


def test_unterminated_quote_does_not_merge_records(spark, tmp_path):
    content = b'detection_id,class_name\na,"open\nb,nut\nc,bolt\n'
    staged_df = read_staging(
        spark, media.write_files(tmp_path, {"a.csv": content})
    ).rows
    assert values(staged_df, "line_no", "class_name") == [
        (1, "open"),
        (2, "nut"),
        (3, "bolt"),
    ]


def test_correctly_quoted_record_has_no_size_limit(spark, tmp_path):
    class_name = "\n".join(['a "b", ' + "c" * 1000] * 1500)
    content = to_csv_bytes(
        [record("a", class_name=class_name), record("b", class_name="nut")]
    )
    staged_df = read_staging(
        spark, media.write_files(tmp_path, {"a.csv": content})
    ).rows
    assert staged_df.count() == 2
    assert values(staged_df, "line_no", "class_name") == [(1, class_name), (2, "nut")]


def test_unterminated_quote_is_not_closed_by_distant_quoted_field(spark, tmp_path):
    filler_lines = f"b,{'c' * 1000}\n" * 1500
    content = f'detection_id,class_name\na,"open\n{filler_lines}d,"nut"\n'.encode()
    assert (
        read_staging(
            spark, media.write_files(tmp_path, {"a.csv": content})
        ).rows.count()
        == 1502
    )


def test_skips_and_reports_only_writer_artifacts(spark, tmp_path):
    data_files = [
        ".e/f.csv",
        "_c.txt",
        "_d",
        "_day=1/a.csv",
        "_late/b.csv",
        "t 10:15/g.csv",
    ]
    artifacts = [".a.csv.crc", "_SUCCESS", "_temporary/0/a.csv", "e.csv._COPYING_"]
    staging_dir = media.write_files(
        tmp_path, dict.fromkeys(data_files + artifacts, to_csv_bytes([record("a")]))
    )
    assert values(read_staging(spark, staging_dir).rows, "file_name") == data_files
    assert values(list_staging_files(spark, staging_dir), "file_name") == data_files
    assert values(list_writer_artifacts(spark, staging_dir), "file_name") == artifacts
    unfiltered_df = read_staging(spark, staging_dir, with_leftovers=True).rows
    assert values(unfiltered_df, "file_name") == sorted(data_files + artifacts)


def test_directory_name_is_not_treated_as_glob(spark, tmp_path):
    media.write_files(
        tmp_path,
        {f"{name}/a.csv": to_csv_bytes([record(name)]) for name in ("c[1]", "c1")},
    )
    assert values(read_staging(spark, f"{tmp_path}/c[1]").rows, "detection_id") == [
        "c[1]"
    ]
