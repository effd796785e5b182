"""Validate, normalize, deduplicate and route staged rows before loading them into the table.

Each step requires only the columns it uses and passes all others through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelake.functions.timing import window_index
from framelake.functions.validity import (
    REQUIRED_NUMERIC_COLUMNS,
    is_finite,
    is_image,
    is_named_video,
    is_valid,
    null_if_missing,
)
from framelake.schema import RECORD_SCHEMA


def valid_rows(df: DataFrame) -> DataFrame:
    """Keep rows with an id, a confidence between 0 and 1 and correctly ordered box corners."""
    return df.filter(is_valid())


def normalize(df: DataFrame) -> DataFrame:
    """Cast frame and class to 64-bit integers, replace NaN with null and add ``window_10s``.

    A missing or infinite frame, class or timestamp fails the job. Otherwise Spark would silently
    assign a NaN timestamp to window 0.
    """
    dtypes = dict(df.dtypes)

    def cast_required(name: str) -> Column:
        value = (
            F.col(name).try_cast("double") if dtypes[name] == "string" else F.col(name)
        )
        error = F.raise_error(f"A valid row has no finite {name}.")
        return (
            F.when(is_finite(value), value).otherwise(error).cast(RECORD_SCHEMA[name])
        )

    double_cols = [name for name in RECORD_SCHEMA if dtypes.get(name) == "double"]
    columns = {name: null_if_missing(F.col(name), "double") for name in double_cols}
    columns |= {name: cast_required(name) for name in REQUIRED_NUMERIC_COLUMNS}
    return df.withColumns(
        {**columns, "window_10s": window_index(columns["timestamp_sec"])}
    )


def keep_first(
    df: DataFrame,
    order: Sequence[Column | str],
    keys: Sequence[str] = ("detection_id",),
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order``.

    Spark applies the rank limit both before and after the shuffle, so even a hot key shuffles
    only one row per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def first_valid_rows(staged: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Return the first valid row for each id, normalized.

    Validation runs before deduplication, so an invalid row never displaces a later valid one.
    """
    return normalize(keep_first(valid_rows(staged), order))


def exclude_ids(df: DataFrame, *id_tables: DataFrame) -> DataFrame:
    """Drop the rows whose ``detection_id`` appears in any of ``id_tables``."""
    for table in id_tables:
        df = df.join(table.select("detection_id"), "detection_id", "left_anti")
    return df


def split_by_source(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into image rows and named video rows. Others have no destination and are dropped."""
    return df.filter(is_image()), df.filter(is_named_video())


def with_destination(df: DataFrame) -> DataFrame:
    """Return both outputs of ``split_by_source`` in one scan, with a ``destination`` column."""
    destination = F.when(is_image(), "images").otherwise("videos").alias("destination")
    return df.filter(is_image() | is_named_video()).select(destination, "*")
