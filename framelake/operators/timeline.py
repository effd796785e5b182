"""Time-series aggregations per video.

A single video may account for much of the table. To limit skew, rows are pre-aggregated by frame
or window, which distributes the work across the cluster, before the final aggregation by video.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelake.functions.timing import round_down
from framelake.functions.validity import is_named_video, is_person
from framelake.operators.reports import count_by
from framelake.operators.spans import merge_spans
from framelake.schema import CORNER_COLUMNS, SOURCE_KEY, WINDOW_KEY

# Maximum gap, in frames, between detections of a class within one presence interval.
PRESENCE_GAP = 30

_SERIES_CHUNK_WINDOWS = 4096
_MASK_FRAMES = 64


def video_summary(detections: DataFrame) -> DataFrame:
    """Return one row per video with its counts, time range and most frequent class.

    Grouping sets aggregate by class, frame bucket and window in a single scan.
    """
    frame_bucket = round_down(F.col("frame_number"), _MASK_FRAMES)
    videos = detections.filter(is_named_video()).withColumn("stretch", frame_bucket)
    dims = ("class_name", "stretch", "window_10s")
    groups = videos.groupingSets(
        [["source_id", dim] for dim in dims], "source_id", *dims
    ).agg(
        (F.grouping("class_name") == 0).alias("by_class"),
        F.count("*").alias("boxes"),
        _count_distinct_frames().alias("frames"),
        F.min("timestamp_sec").alias("first_sec"),
        F.max("timestamp_sec").alias("last_sec"),
    )
    class_rank = F.when(
        F.col("class_name").isNotNull(), F.struct(-F.col("boxes"), "class_name")
    )
    return groups.groupBy("source_id").agg(
        F.sum(F.when(F.col("by_class"), F.col("boxes"))).alias("total"),
        F.sum(F.when(is_person(), F.col("boxes")).otherwise(0)).alias("persons"),
        F.sum(F.when(F.col("stretch").isNotNull(), F.col("frames"))).alias("frames"),
        F.count("window_10s").alias("windows"),
        F.count("class_name").alias("classes"),
        F.min("first_sec").alias("first_sec"),
        F.max("last_sec").alias("last_sec"),
        F.min(class_rank)["class_name"].alias("top_class"),
    )


def window_timeline(detections: DataFrame, average_over: int = 6) -> DataFrame:
    """Return each video's gap-filled window counts, with their delta and moving average.

    Each count is exploded to the windows that depend on it, so no task holds a whole series.
    """
    counts = count_by(detections.filter(is_named_video()), *WINDOW_KEY)
    window = F.col("window_10s")
    first = F.col("first")
    last = F.col("last")
    bounds = counts.groupBy("source_id").agg(
        F.min(window).alias("first"), F.max(window).alias("last")
    )
    chunk_start = F.explode(F.sequence(first, last, F.lit(_SERIES_CHUNK_WINDOWS)))
    chunk_windows = F.sequence(
        "chunk", F.least(F.col("chunk") + (_SERIES_CHUNK_WINDOWS - 1), last)
    )
    series = (
        bounds.withColumn("chunk", chunk_start)
        .repartition("source_id", "chunk")
        .select("source_id", first, F.explode(chunk_windows).alias("window_10s"))
    )

    lag, total = F.col("age"), F.col("total")
    lagged_counts = (
        counts.withColumn("age", F.explode(F.lit(list(range(max(2, average_over))))))
        .groupBy("source_id", (window + lag).alias("window_10s"))
        .agg(
            F.sum(F.when(lag == 0, total)).alias("total"),
            F.sum(F.when(lag == 1, total)).alias("previous"),
            F.sum(F.when(lag < average_over, total)).alias("recent"),
        )
    )
    dense_series = series.join(lagged_counts, list(WINDOW_KEY), "left")
    return dense_series.fillna(0, ["total", "previous", "recent"]).select(
        *WINDOW_KEY,
        total,
        F.when(window > first, total - F.col("previous")).alias("delta"),
        (F.col("recent") / F.least(window - first + 1, F.lit(average_over))).alias(
            "moving_avg"
        ),
    )


def busiest_windows(detections: DataFrame, limit: int = 3) -> DataFrame:
    """Return each video's top windows by count, with their share. Ties rank earliest first."""
    videos = detections.filter(is_named_video())
    rank_spec = Window.partitionBy("source_id").orderBy(F.desc("total"), "window_10s")
    return (
        count_by(videos, *WINDOW_KEY)
        .withColumn("window_rank", F.row_number().over(rank_spec))
        .filter(F.col("window_rank") <= limit)
        .join(count_by(videos, "source_id", name="of_video"), "source_id")
        .withColumn("share", F.col("total") / F.col("of_video"))
        .select("source_id", "window_rank", "window_10s", "total", "share")
    )


def peak_persons(detections: DataFrame) -> DataFrame:
    """Return the peak per-frame person count in each window. Duplicate boxes count once."""
    persons = detections.filter(is_named_video() & is_person())
    frame_counts = persons.groupBy(*WINDOW_KEY, "frame_number").agg(
        F.count_distinct(*CORNER_COLUMNS).alias("heads")
    )
    peak = F.min(F.struct(-F.col("heads"), "frame_number"))
    return frame_counts.groupBy(*WINDOW_KEY).agg(
        F.max("heads").alias("peak_persons"),
        peak["frame_number"].alias("peak_frame"),
        F.count("*").alias("person_frames"),
        F.avg("heads").alias("mean_persons"),
    )


def presence_intervals(detections: DataFrame, max_gap: int = PRESENCE_GAP) -> DataFrame:
    """Return presence intervals per video and class, merging across gaps up to ``max_gap``."""
    keys = ["source_id", "class_name"]
    labeled = detections.filter(is_named_video() & F.col("class_name").isNotNull())
    # Frames in a bucket this small always share an interval, so they can be merged without sorting.
    bucket = round_down(F.col("frame_number"), min(max_gap + 1, _MASK_FRAMES)).alias(
        "stretch"
    )
    spans = labeled.groupBy(*keys, bucket).agg(
        F.min("frame_number").alias("first_frame"),
        F.max("frame_number").alias("last_frame"),
        F.min("timestamp_sec").alias("start_sec"),
        F.max("timestamp_sec").alias("end_sec"),
        _count_distinct_frames().alias("frames"),
        F.count("*").alias("total"),
    )
    aggregations = {
        "start_sec": F.min,
        "end_sec": F.max,
        "frames": F.sum,
        "total": F.sum,
    }
    return merge_spans(spans, keys, max_gap, aggregations)


def single_frame_spans(frames: DataFrame, *keys: str) -> DataFrame:
    """Convert each row to a span covering only its ``frame_number``, with ``frames`` set to 1."""
    frame = F.col("frame_number")
    frame_count = F.lit(1).cast("bigint").alias("frames")
    return frames.select(
        *keys, frame.alias("first_frame"), frame.alias("last_frame"), frame_count
    )


def detection_yield(frames: DataFrame) -> DataFrame:
    """Compute box counts and empty-frame statistics per file from raw detector output."""
    box_count = F.coalesce(F.array_size("boxes.class_id"), F.lit(0)).cast("bigint")
    frame_counts = frames.select(*SOURCE_KEY, "frame_number", box_count.alias("boxes"))
    is_empty = F.col("boxes") == 0
    file_stats = frame_counts.groupBy(*SOURCE_KEY).agg(
        F.count("*").alias("frames"),
        F.count_if(is_empty).alias("empty_frames"),
        F.sum("boxes").alias("total_boxes"),
        F.max("boxes").alias("max_boxes"),
    )
    empty_spans = single_frame_spans(frame_counts.filter(is_empty), *SOURCE_KEY)
    empty_runs = merge_spans(empty_spans, SOURCE_KEY, 1, {"frames": F.sum})
    longest_runs = empty_runs.groupBy(*SOURCE_KEY).agg(
        F.max("frames").alias("longest_empty_run")
    )
    return file_stats.join(longest_runs, list(SOURCE_KEY), "left").fillna(
        {"longest_empty_run": 0}
    )


def _count_distinct_frames() -> Column:
    """Count distinct frames in a group spanning at most 64, using a bitmask to reduce shuffle."""
    return F.expr(
        f"bit_count(bit_or(shiftleft(1L, int(pmod(frame_number, {_MASK_FRAMES})))))"
    )
