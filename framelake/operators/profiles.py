"""Per-class profiles: box sizes, positions, confidence scores and top detections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelake.operators.cleaning import keep_first
from framelake.operators.reports import count_by
from framelake.operators.selection import exact_median
from framelake.schema import FRAME_KEY, SOURCE_KEY


def box_metrics(detections: DataFrame) -> DataFrame:
    """Compute box area statistics, mean frame coverage and mean position for each class."""
    medians = exact_median(detections, "class_name", "area_pixels").toDF(
        "of", "median_area"
    )
    metrics = detections.groupBy("class_name").agg(
        F.count("*").alias("total"),
        F.min("area_pixels").alias("min_area"),
        F.max("area_pixels").alias("max_area"),
        F.stddev_pop("area_pixels").alias("stddev_area"),
        F.avg("bbox_area_ratio").alias("mean_area_ratio"),
        F.avg("center_x_norm").alias("mean_x_norm"),
        F.avg("center_y_norm").alias("mean_y_norm"),
    )
    columns = metrics.columns
    columns.insert(columns.index("max_area"), "median_area")
    same_class = F.col("class_name").eqNullSafe(F.col("of"))
    return metrics.join(medians, same_class, "left").select(columns)


def center_heatmap(detections: DataFrame, cells: int = 16) -> DataFrame:
    """Count box centres per class on a square grid, clamping out-of-frame centres to the edge."""

    def get_cell_index(axis: str) -> Column:
        index = F.floor(F.col(f"center_{axis}_norm") * cells)
        clamped = F.greatest(F.lit(0), F.least(index, F.lit(cells - 1)))
        return clamped.cast("int").alias(f"cell_{axis}")

    valid_detections = detections.dropna(subset=["center_x_norm", "center_y_norm"])
    counts = count_by(
        valid_detections, "class_name", get_cell_index("x"), get_cell_index("y")
    )
    class_total = F.sum("total").over(Window.partitionBy("class_name"))
    return counts.withColumn("share", F.col("total") / class_total)


def threshold_sweep(detections: DataFrame, step_pct: int = 5) -> DataFrame:
    """Count the boxes and files retained per class at each confidence threshold."""
    thresholds = range(0, 101, step_pct)
    per_file = detections.groupBy("class_name", "source_id").agg(
        *(
            F.count_if(F.col("confidence") >= pct / 100).alias(f"at_{pct}")
            for pct in thresholds
        )
    )
    threshold_stats = [
        F.struct(
            F.lit(pct).alias("threshold_pct"),
            F.sum(f"at_{pct}").alias("kept"),
            (F.sum(f"at_{pct}") / F.sum("at_0")).alias("kept_share"),
            F.count(F.when(F.col(f"at_{pct}") > 0, F.col("source_id"))).alias(
                "sources"
            ),
        )
        for pct in thresholds
    ]
    per_class = per_file.groupBy("class_name").agg(
        F.array(threshold_stats).alias("lines")
    )
    return per_class.select("class_name", F.inline("lines"))


def top_detections(detections: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` detections per class by confidence, at most one per file."""
    sort_order = [F.desc("confidence"), "detection_id"]
    valid_detections = detections.dropna(subset=["class_name", "source_id"])
    per_file = keep_first(valid_detections, sort_order, ["class_name", *SOURCE_KEY])
    rank = F.row_number().over(Window.partitionBy("class_name").orderBy(*sort_order))
    detail_columns = ("detection_id", *FRAME_KEY, "timestamp_sec", "confidence")
    ranked = per_file.select("class_name", rank.alias("class_rank"), *detail_columns)
    return ranked.filter(F.col("class_rank") <= limit)
