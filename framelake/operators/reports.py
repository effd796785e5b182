"""Counts and averages over the detection table.

All reports use partial aggregation before the shuffle, so a skewed class or video that holds a
third of the table costs no more than any other. The five standard reports keep the Spanish column
names their consumers expect, and break sort ties by the grouping key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.functions.validity import is_person
from framelake.schema import SOURCE_KEY, VIDEO, WINDOW_KEY

CUBE_DIMENSIONS = (
    "source_type",
    "class_name",
    "position_region",
    "dominant_color_name",
)


def count_by(rows: DataFrame, *keys: Column | str, name: str = "total") -> DataFrame:
    return rows.groupBy(*keys).agg(F.count("*").alias(name))


def detections_by_class(detections: DataFrame) -> DataFrame:
    """Count boxes per class, in descending order. An object counts once per frame it appears in."""
    counts = count_by(detections, "class_name", name="total_detecciones")
    return counts.orderBy(F.desc("total_detecciones"), "class_name")


def persons_per_video(detections: DataFrame) -> DataFrame:
    """Count person boxes per video, in descending order."""
    persons = detections.filter((F.col("source_type") == VIDEO) & is_person())
    counts = count_by(persons, "source_id", name="total_personas")
    return counts.orderBy(F.desc("total_personas"), "source_id")


def avg_area_by_class(detections: DataFrame) -> DataFrame:
    """Compute the mean box area per class, in descending order."""
    means = detections.groupBy("class_name").agg(
        F.avg("area_pixels").alias("area_promedio")
    )
    return means.orderBy(F.desc("area_promedio"), "class_name")


def colors_by_class(detections: DataFrame) -> DataFrame:
    """Count boxes by dominant colour within each class, most frequent first."""
    counts = count_by(detections, "class_name", "dominant_color_name")
    return counts.orderBy("class_name", F.desc("total"), "dominant_color_name")


def objects_per_window(detections: DataFrame) -> DataFrame:
    """Count boxes per 10-second window of each video, in chronological order."""
    videos = detections.filter(F.col("source_type") == VIDEO)
    return count_by(videos, *WINDOW_KEY, name="total_objetos").orderBy(*WINDOW_KEY)


def detections_by_source(detections: DataFrame) -> DataFrame:
    return count_by(detections, *SOURCE_KEY)


def detections_by_source_type(detections: DataFrame) -> DataFrame:
    """Count boxes and files per source type (image or video), with its share of all boxes."""
    counts = (
        detections_by_source(detections)
        .groupBy("source_type")
        .agg(F.sum("total").alias("total"), F.count("source_id").alias("sources"))
    )
    return counts.select("source_type", "total", _share_of_total(detections), "sources")


def detections_by_region(detections: DataFrame) -> DataFrame:
    return count_by(detections, "position_region").select(
        "*", _share_of_total(detections)
    )


def detection_cube(detections: DataFrame) -> DataFrame:
    """Aggregate over every subset of the cube dimensions.

    ``rolled_up`` is the grouping id, with a bit set for each omitted dimension. Pre-aggregating at
    the finest grain avoids expanding every input row 16 times.
    """
    pre_aggregated = detections.groupBy(*CUBE_DIMENSIONS).agg(
        F.count("*").alias("boxes"),
        F.sum("confidence").alias("confidence"),
        F.sum("area_pixels").alias("area"),
        F.count("area_pixels").alias("areas"),
    )
    cube = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("boxes").alias("total"),
        (F.sum("confidence") / F.sum("boxes")).alias("mean_confidence"),
        F.try_divide(F.sum("area"), F.sum("areas")).alias("mean_area"),
    )
    return cube.select(
        "rolled_up", *CUBE_DIMENSIONS, "total", "mean_confidence", "mean_area"
    )


def _share_of_total(detections: DataFrame) -> Column:
    # Counting a whole Parquet table reads only the file footers, not the column data.
    return (F.col("total") / detections.agg(F.count("*")).scalar()).alias("share")
