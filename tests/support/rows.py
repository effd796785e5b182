"""Helpers for building test records and comparing DataFrame results."""

import csv
import io
import math

import pyarrow as pa
import pyarrow.parquet as pq

from framelake.schema import BOX_SCHEMA, DETECTION_SCHEMA, RECORD_SCHEMA
from framelake.sources.dataset import STAGED_SCHEMA, TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.utf8(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.utf8()),
    "timestamp_ntz": pa.timestamp("us"),
}
_ARROW_TYPES[TABLE_SCHEMAS["detector_frames"]["boxes"]] = pa.list_(
    pa.struct([(name, _ARROW_TYPES[dtype]) for name, dtype in BOX_SCHEMA.items()])
)


def record(detection_id, box=(0, 0, 10, 20), **values):
    """Return a valid video detection record, with ``values`` overriding the defaults."""
    x_min, y_min, x_max, y_max = box
    defaults = {
        "detection_id": detection_id,
        "source_type": "video",
        "source_id": "clip.mp4",
        "frame_number": 0,
        "class_id": 0,
        "class_name": "person",
        "confidence": 0.5,
        "x_min": x_min,
        "y_min": y_min,
        "x_max": x_max,
        "y_max": y_max,
        "timestamp_sec": 0.0,
        "window_10s": 0,
    }
    return defaults | values


def make_arrow_table(rows, column_types):
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, rows, column_types):
    return spark.createDataFrame(make_arrow_table(rows, column_types))


def make_detections_df(spark, rows):
    return make_df(spark, rows, DETECTION_SCHEMA)


def make_staged_df(spark, rows, batch_id=1):
    """Build a DataFrame for one staged batch, assigning ``line_no`` in input order."""
    numbered_rows = (
        {"batch_id": batch_id, "line_no": n} | row for n, row in enumerate(rows, 1)
    )
    return make_df(spark, numbered_rows, STAGED_SCHEMA)


def to_csv_bytes(rows, columns=tuple(RECORD_SCHEMA), line_end="\n"):
    buffer = io.StringIO(newline="")
    writer = csv.DictWriter(
        buffer, columns, extrasaction="ignore", lineterminator=line_end
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().encode()


def stored(data_dir, table_name):
    """Read one table of a dataset as dictionaries, without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df):
    return [row.asDict() for row in df.collect()]


def values(df, *columns):
    """Collect one column as sorted values, or multiple columns (``*`` for all) as sorted tuples."""
    if columns == ("*",):
        return _sorted_tuples(df.collect(), df.columns)
    rows = _sorted_tuples(df.collect(), columns)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(df, expected, ignore=()):
    """Assert that ``df`` matches the expected dictionaries, ignoring row order.

    Only columns of ``df`` not listed in ``ignore`` are compared. Floats use a tolerance of 1e-9.
    """
    columns = [name for name in df.columns if name not in ignore]
    actual_rows = _sorted_tuples(df.collect(), columns)
    expected_rows = _sorted_tuples(expected, columns)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}: {actual_row} instead of {expected_row}"


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sorted_tuples(rows, columns):
    def sort_key(value):
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, round(value, 7) if isinstance(value, float) else value)

    tuples = (tuple(row[name] for name in columns) for row in rows)
    return sorted(tuples, key=lambda row: tuple(map(sort_key, row)))
