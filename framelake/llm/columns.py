"""How operators read a table of documents, and how they add their results to it."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.session import ship_package

WHITE_SPACE = " \t\n\x0b\x0c\r"

# So much text is worked on at a time, which bounds the arrays that a task holds.
BLOCK_BYTES = 2 * 2**20


def sanitize_text(column: str = "text") -> Column:
    """Return a text column without nulls and without bytes that are not UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def row_key() -> Column:
    """Identify a document by id and text. Unlike the id alone, this may be joined on safely."""
    # The hash is nullable, as it is once stored. A cast between the two would cost a shuffle.
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return F.struct("doc_id", text_hash.alias("text_hash")).alias("row_key")


def packed(docs: DataFrame, *columns: Column) -> DataFrame:
    """Put all columns into the struct ``row``, so that no working column can clash with them."""
    return docs.select(F.struct("*").alias("row"), *columns)


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Undo ``packed``: return the columns in ``row``, followed by the results."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    computed = rows.select(
        "row", *(result.alias(name) for name, result in results.items())
    )
    return computed.select(
        *(computed["row"][name].alias(name) for name in names), *results
    )


def unpack_with_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Undo ``packed``, and add the fields of the struct ``result`` as columns.

    A generator spreads the fields. The optimizer pushes no filter through it, which would
    evaluate the costly expression behind it once more for every mention.
    """
    fields = rows.select(result).schema[0].dataType.names
    spread = rows.select("row", F.inline(F.array(result)))
    return unpack_rows(spread, **{name: F.col(name) for name in fields})


def blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut a batch into runs of whole texts of about ``BLOCK_BYTES``."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    starts = np.flatnonzero(np.diff(ends // BLOCK_BYTES, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def map_texts(
    spark: SparkSession,
    compute: partial[pa.Array],
    result_type: str,
    column: str = "text",
) -> Column:
    """Apply a function from an Arrow array of texts to an array of results, block by block."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(block) for block in blocks(texts)])

    apply.__name__ = compute.func.__name__
    return make_arrow_udf(spark, apply, result_type)(sanitize_text(column))


def make_arrow_udf(
    spark: SparkSession, compute: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Make a column function of a function on Arrow arrays that needs this package."""
    ship_package(spark)
    return F.arrow_udf(compute, result_type)
