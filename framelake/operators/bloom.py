"""A Bloom filter of ids, stored as a table.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each id sets one bit in each of
the eight words of a single row. Building the filter is an aggregation and probing it is a join,
so it scales to any size and runs entirely in the JVM.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.operators import joins

WORDS = [f"word_{index}" for index in range(8)]
SCHEMA = ", ".join(f"{name} bigint" for name in ["block", *WORDS])

# Ids per block for false positive rates of about 1 in a million and 1 in 6, respectively.
_SPARSE_BLOCK_IDS, _CRAMMED_BLOCK_IDS = 8, 100
BROADCAST_BLOCK_BYTES = 104


def block_index(num_blocks: int | Column, key: str = "detection_id") -> Column:
    """Hash each id to one of ``num_blocks`` blocks."""
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def build_entries(
    ids: DataFrame, block: Column, key: str = "detection_id"
) -> DataFrame:
    """Return one filter row per id, containing the bits that the id sets in its ``block``."""
    word_exprs = (
        f"{_bit_mask_sql(index)} AS {word}" for index, word in enumerate(WORDS)
    )
    return _with_hashes(ids, block, key).selectExpr("block", *word_exprs)


def combine(filters: DataFrame) -> DataFrame:
    """Merge per-id entries or equally sized filters into one row per block using bitwise OR."""
    return filters.groupBy("block").agg(
        *(F.expr(f"bit_or({word}) AS {word}") for word in WORDS)
    )


def probe(
    df: DataFrame,
    bloom_filter: DataFrame,
    block: Column,
    flag_col: str,
    key: str = "detection_id",
) -> DataFrame:
    """Add ``flag_col``, which is true for every id in the filter. False positives are possible."""
    all_bits_set = " AND ".join(
        f"({word} & {_bit_mask_sql(index)}) != 0" for index, word in enumerate(WORDS)
    )
    joined = _with_hashes(df, block, key).join(bloom_filter, "block", "left")
    return joined.selectExpr(
        *df.columns, f"coalesce({all_bits_set}, false) AS {flag_col}"
    )


def prefilter_by_ids(
    history: DataFrame, ids: DataFrame, id_count: int, key: str = "detection_id"
) -> DataFrame:
    """Drop most non-matching rows from a much larger table before an exact join with ``ids``.

    For up to about 60 million ids, the history's ids are scanned but very few are shuffled. Above
    that, an effective filter is too large to broadcast, so ``history`` is returned unfiltered.
    """
    max_blocks = joins.BROADCAST_LIMIT_BYTES // BROADCAST_BLOCK_BYTES
    if id_count >= max_blocks * _CRAMMED_BLOCK_IDS:
        return history
    block = block_index(
        min(max_blocks, math.ceil(id_count / _SPARSE_BLOCK_IDS) + 1), key
    )
    bloom_filter = F.broadcast(combine(build_entries(ids, block, key)))
    probed = probe(history, bloom_filter, block, "may_match", key)
    return probed.filter("may_match").drop("may_match")


def _with_hashes(df: DataFrame, block: Column, key: str) -> DataFrame:
    return df.withColumns({"block": block, "bits": F.xxhash64(F.lit("bits"), key)})


def _bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(bits, {6 * word_index}) & 63))"
