"""Merge runs of frame numbers into intervals without sorting a whole video in one task.

Frames are first merged within fixed-size chunks. Only intervals near a chunk boundary can extend
into an adjacent chunk, so at most two intervals per chunk enter the second merge.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelake.functions.timing import round_down

CHUNK_FRAMES = 2**18

Measures = Mapping[str, Callable[[str], Column]]


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    measures: Measures,
    chunk_frames: int = CHUNK_FRAMES,
) -> DataFrame:
    """Merge spans with equal ``keys`` that overlap or are at most ``max_gap`` frames apart.

    A span runs from ``first_frame`` to ``last_frame``. ``measures`` maps additional columns to
    their aggregate functions: ``sum``, ``min`` or ``max``.
    """
    if max_gap < 1:
        raise ValueError(
            "max_gap must be at least 1, the distance of consecutive frames."
        )
    first = F.col("first_frame")
    last = F.col("last_frame")
    chunk_start = F.col("chunk")
    chunk_end = chunk_start + (chunk_frames - 1)
    spanned_chunks = F.sequence(
        round_down(first, chunk_frames),
        round_down(last, chunk_frames),
        F.lit(chunk_frames),
    )
    # Split spans at chunk boundaries. Only the first segment keeps the measures.
    segments = spans.withColumn("chunk", F.explode(spanned_chunks)).select(
        *keys,
        chunk_start,
        F.greatest(first, chunk_start).alias("first_frame"),
        F.least(last, chunk_end).alias("last_frame"),
        *(F.when(first >= chunk_start, F.col(name)).alias(name) for name in measures),
    )
    chunk_spans = _merge_sorted(segments, [*keys, "chunk"], max_gap, measures)
    near_boundary = (first - chunk_start < max_gap) | (chunk_end - last < max_gap)
    boundary_spans = _merge_sorted(
        chunk_spans.filter(near_boundary), keys, max_gap, measures
    )
    return chunk_spans.filter(~near_boundary).drop("chunk").unionByName(boundary_spans)


def _merge_sorted(
    spans: DataFrame, keys: Sequence[str], max_gap: int, measures: Measures
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_frame")
    prev_max_frame = F.max("last_frame").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_interval = prev_max_frame.isNull() | (
        F.col("first_frame") - prev_max_frame > max_gap
    )
    return (
        spans.withColumn("opens", starts_interval)
        .withColumn("interval", F.count_if("opens").over(window))
        .groupBy(*keys, "interval")
        .agg(
            F.min("first_frame").alias("first_frame"),
            F.max("last_frame").alias("last_frame"),
            *(agg_fn(name).alias(name) for name, agg_fn in measures.items()),
        )
        .drop("interval")
    )
