"""Join strategies selected from measured data sizes."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from framelake import storage

BROADCAST_LIMIT_BYTES = 64 * 2**20

# Per-row and per-column overhead in a broadcast hash table, excluding variable-length data.
_ROW_BYTES, _COLUMN_BYTES = 48, 16

# Skewed groups are split into salt buckets, sized so _SLICES_PER_PARTITION fill an average partition.
_SLICES_PER_PARTITION, _MAX_SLICES = 8, 2**14


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Return an expression that estimates each row's broadcast size in bytes."""
    length_exprs = [
        f"coalesce(octet_length(string({field.name})), 0)"
        for field in rows.schema
        if isinstance(field.dataType, StringType | ArrayType | StructType)
    ]
    return F.expr(
        " + ".join([str(_ROW_BYTES + _COLUMN_BYTES * len(rows.columns)), *length_exprs])
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``size_bytes`` is within the limit, or a sort-merge join if not."""
    return F.broadcast(df) if size_bytes <= BROADCAST_LIMIT_BYTES else df.hint("merge")


def materialize_join_side(
    rows: DataFrame, **aggs: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint the smaller side of a join and return it with a size-based hint and its metrics.

    Checkpointing also helps when that side is too large to broadcast: Spark's skew join handling
    applies only if both sides come directly from a shuffle, which an aggregate's output does not.
    """
    checkpointed, metrics = storage.checkpoint_with_metrics(
        rows, bytes=F.sum(estimate_row_bytes(rows)), **aggs
    )
    return broadcast_if_small(checkpointed, metrics["bytes"]), metrics


def join_skewed_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's single row in ``groups``, salting skewed join keys.

    The ``members`` column of ``groups`` holds the number of rows with those ``keys``. Groups large
    enough to skew a partition are salted with the hash of the ``salt_by`` column.
    """
    groups, metrics = storage.materialize_with_metrics(
        groups, members=F.sum("members"), largest=F.max("members")
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = max(
        100,
        metrics["members"] / min(_SLICES_PER_PARTITION * num_partitions, _MAX_SLICES),
    )
    if metrics["largest"] <= rows_per_salt:
        return rows.join(groups, list(keys), how)

    num_salts = _salt_count_by_key(groups, keys, rows_per_salt)
    salted_rows = rows.withColumn("salt", F.pmod(F.hash(salt_by), num_salts))
    salted_groups = groups.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(salted_groups, [*keys, "salt"], how).drop("salt")


def _salt_count_by_key(
    groups: DataFrame, keys: Sequence[str], rows_per_salt: float
) -> Column:
    """Return an expression for the number of salt buckets per key, always a power of two.

    It inlines the groups that need multiple buckets, of which there are fewer than ``_MAX_SLICES``.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    exponent = F.ceil(F.log2(F.col("members") / rows_per_salt))
    skewed = groups.filter(F.col("members") > rows_per_salt).select(
        exponent, F.expr(key_hash)
    )
    cases = (
        f"WHEN {key_hash} IN ({', '.join(f'{row[1]}L' for row in key_rows)}) THEN {2**power}"
        for power, key_rows in groupby(
            sorted(skewed.collect(), reverse=True), key=lambda row: row[0]
        )
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")
