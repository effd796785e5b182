"""Daily ingestion volume and weekly class drift.

Window functions here run on daily or weekly aggregates, never on individual detections.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framelake.functions.timing import ingestion_day, week_start
from framelake.operators.reports import count_by
from framelake.schema import SOURCE_KEY


def daily_ingestion(detections: DataFrame) -> DataFrame:
    """Count boxes and files per day and source type, with a running total excluding null dates."""
    day = ingestion_day(F.col("ingestion_date")).alias("ingestion_day")
    daily_counts = (
        count_by(detections, day, *SOURCE_KEY)
        .groupBy("ingestion_day", "source_type")
        .agg(F.sum("total").alias("total"), F.count("source_id").alias("sources"))
    )
    dated_total = F.when(F.col("ingestion_day").isNotNull(), F.col("total"))
    cumulative_spec = Window.partitionBy("source_type").orderBy(
        F.asc_nulls_first("ingestion_day")
    )
    return daily_counts.withColumn(
        "running_total", F.sum(dated_total).over(cumulative_spec)
    )


def weekly_class_drift(detections: DataFrame) -> DataFrame:
    """Compare each class's share and mean confidence week over week."""
    # Group by the date string first, so each date is parsed once per class instead of per row.
    date_text = F.substring("ingestion_date", 1, 10).alias("date_text")
    daily_totals = detections.groupBy(date_text, "class_name").agg(
        F.count("*").alias("boxes"), F.sum("confidence").alias("confidence")
    )
    # Each day contributes to its own week and to the following week's "previous" totals.
    is_previous = F.col("is_previous")
    week = week_start(ingestion_day(F.col("date_text"))) + F.when(
        is_previous, 7
    ).otherwise(0)
    weekly_totals = (
        daily_totals.withColumn("is_previous", F.explode(F.lit([False, True])))
        .withColumn("week_start", week)
        .groupBy("week_start", "class_name")
        .agg(
            F.sum(F.when(~is_previous, F.col("boxes"))).alias("total"),
            F.sum(F.when(~is_previous, F.col("confidence"))).alias("confidence"),
            F.sum(F.when(is_previous, F.col("boxes"))).alias("total_before"),
            F.sum(F.when(is_previous, F.col("confidence"))).alias("confidence_before"),
        )
    )
    total = F.col("total")
    prev_total = F.col("total_before")
    week_spec = Window.partitionBy("week_start")
    drift = weekly_totals.select(
        "week_start",
        "class_name",
        total,
        (total / F.sum(total).over(week_spec)).alias("share"),
        (F.col("confidence") / total).alias("mean_confidence"),
        (F.coalesce(prev_total, F.lit(0)) / F.sum(prev_total).over(week_spec)).alias(
            "previous_share"
        ),
        (F.col("confidence_before") / prev_total).alias("previous_confidence"),
    )
    return drift.dropna(subset=["week_start", "total"])
