"""Deduplicate lines that recur across documents, such as menus, notices and licence lines."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake import storage
from framelake.llm import columns
from framelake.operators.joins import join_skewed_groups


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 2, min_chars: int = 10
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, and add ``n_lines`` and ``n_dropped``.

    Lines are trimmed and ASCII-lowercased for comparison. A line of at least ``min_chars`` code
    points that occurs in at least ``min_documents`` documents is kept only in the document with
    the smallest id, which retains all its occurrences.

    A null or empty text counts as one empty line and is returned as an empty string. Rows with the
    same id count as one document. Rows with a null id do not count towards ``min_documents``, but
    their duplicate lines are still removed. All rows and their other columns are preserved.

    Lines are shuffled as 128-bit hashes and positions, and full texts are shuffled at most once.
    """
    occurrences = storage.materialize(_line_occurrences(docs, min_chars))
    line_stats = occurrences.groupBy("line_hash", "line_check").agg(
        F.count("*").alias("members"),
        F.count_distinct("row_key.doc_id").alias("documents"),
        F.min("row_key.doc_id").alias("owner"),
    )
    line_stats = line_stats.filter(F.col("documents") >= min_documents)
    dropped_positions = (
        join_skewed_groups(
            occurrences, line_stats, ["line_hash", "line_check"], "row_key"
        )
        .filter(~F.col("row_key.doc_id").eqNullSafe(F.col("owner")))
        .groupBy("row_key")
        .agg(F.collect_set("position").alias("dropped"))
    )

    rows = columns.packed(docs, columns.row_key()).join(
        dropped_positions, "row_key", "left"
    )
    empty_array = F.array().cast("array<int>")
    rows = rows.withColumns(
        {
            "lines": _split_lines("row.text"),
            "dropped": F.coalesce("dropped", empty_array),
        }
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return columns.unpack_rows(
        rows,
        text=F.array_join(
            F.transform(retained_positions, lambda position: F.get("lines", position)),
            "\n",
        ),
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.size("dropped").cast("long"),
    )


def _split_lines(column: str) -> Column:
    return F.split(columns.sanitize_text(column), "\n")


def _line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select(columns.row_key(), _split_lines("text").alias("lines"))
    lines = lines.select("row_key", F.posexplode("lines").alias("position", "line"))
    trimmed = F.btrim("line", F.lit(columns.WHITE_SPACE))
    normalised = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    return lines.filter(F.length(trimmed) >= min_chars).select(
        "row_key",
        "position",
        F.xxhash64(normalised).alias("line_hash"),
        F.xxhash64(F.lit("check"), normalised).alias("line_check"),
    )
