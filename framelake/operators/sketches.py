"""Approximate aggregates from mergeable sketches. Each scans once and shuffles only sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.schema import SOURCE_KEY

PERCENTILES = (5, 25, 50, 75, 95, 99)

# A single task merges all of a group's sketches, so their number must not grow with the table.
MAX_SCAN_TASKS = 10_000


def box_quantiles(
    detections: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate confidence and area percentiles for each class.

    Each estimate is an observed value whose rank is off by at most ``rank_error`` times the count.
    """
    fractions = [pct / 100 for pct in percentiles]
    summaries = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("n"),
            F.percentile_approx(metric, fractions, round(1 / rank_error)).alias(
                "estimates"
            ),
        )
        for metric in ("confidence", "area_pixels")
    ]
    return (
        detections.coalesce(MAX_SCAN_TASKS)
        .groupBy("class_name")
        .agg(F.array(summaries).alias("summaries"))
        .select("class_name", F.inline("summaries"))
        .select(
            "class_name",
            "metric",
            "n",
            F.posexplode("estimates").alias("place", "estimate"),
        )
        .withColumn("pct", F.get(F.lit(list(percentiles)), "place"))
        .select("class_name", "metric", "pct", "n", "estimate")
    )


def class_reach(detections: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimate the number of distinct files, windows and frames in which each class appears.

    A theta sketch keeps the smallest ``2 ** log_entries`` hashes. It is exact up to that
    cardinality and, at the default size, accurate to about one percent above it. Duplicates and
    row order do not affect the result.
    """

    def estimate_distinct(*columns: str) -> Column:
        sketch = F.theta_sketch_agg(F.xxhash64(*SOURCE_KEY, *columns), log_entries)
        return F.theta_sketch_estimate(sketch)

    return (
        detections.filter(F.col("source_id").isNotNull())
        .coalesce(MAX_SCAN_TASKS)
        .groupBy("class_name")
        .agg(
            F.count("*").alias("total"),
            estimate_distinct().alias("sources"),
            estimate_distinct("window_10s").alias("windows"),
            estimate_distinct("frame_number").alias("frames"),
        )
    )


def find_heavy_hitters(staged: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the (file, class) pairs that account for at least ``min_share`` of the rows.

    Pairs below half of that share are never reported. The underlying frequent-items sketch is
    sized to keep its error under a quarter of that share.
    """
    # The sketch takes a single string. A length prefix keeps the composite key unambiguous.
    composite_key = F.concat_ws(
        ":", F.length("source_id"), F.concat("source_id", "class_name")
    )
    k = F.lit(round(2 / min_share))
    max_items_tracked = F.lit(round(16 / min_share))
    valid_detections = staged.dropna(subset=["source_id", "class_name"]).coalesce(
        MAX_SCAN_TASKS
    )
    top_k = valid_detections.agg(
        F.count("*").alias("all_rows"),
        F.call_function("approx_top_k", composite_key, k, max_items_tracked).alias(
            "top"
        ),
    )
    heavy_hitters = top_k.select("all_rows", F.inline("top")).filter(
        F.col("count") >= 0.75 * min_share * F.col("all_rows")
    )
    key_parts = F.split("item", ":", 2)
    source_id_length = key_parts[0].cast("int")
    source_and_class = key_parts[1]
    return heavy_hitters.select(
        F.left(source_and_class, source_id_length).alias("source_id"),
        F.substr(source_and_class, source_id_length + 1).alias("class_name"),
        F.col("count").alias("estimate"),
    )
