"""A palette fitted to mean box colours, covering colours that the six predefined names miss."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake import storage
from framelake.operators.reports import count_by

CHANNELS = ["dom_r", "dom_g", "dom_b"]
CENTER = ["center_r", "center_g", "center_b"]

_PALETTE_SCHEMA = "color_id int, center_r double, center_g double, center_b double"


def color_counts(detections: DataFrame) -> DataFrame:
    """Count boxes per RGB colour. Returns at most 256 ** 3 rows regardless of table size."""
    return count_by(detections.dropna(subset=CHANNELS), *CHANNELS, name="boxes")


def fit_palette(counts: DataFrame, max_colors: int = 12, seed: int = 0) -> DataFrame:
    """Fit at most ``max_colors`` centroids to :func:`color_counts` using weighted k-means."""
    spark = counts.sparkSession
    if counts.isEmpty():
        return storage.empty(spark, _PALETTE_SCHEMA)
    points = counts.withColumn("features", array_to_vector(F.array(CHANNELS)))
    model = KMeans(k=max_colors, weightCol="boxes", tol=1.0, seed=seed).fit(points)
    centers = F.lit([center.clip(0, 255).tolist() for center in model.clusterCenters()])
    palette = spark.range(1, numPartitions=1).select(
        F.posexplode(centers).alias("color_id", "rgb")
    )
    return palette.select(
        "color_id", *(F.col("rgb")[i].alias(c) for i, c in enumerate(CENTER))
    )


def assign_colors(df: DataFrame, palette: DataFrame) -> DataFrame:
    """Add the nearest ``color_id`` and its ``squared_error``, breaking ties by lowest id.

    Both are null for rows without a colour. The palette is small, so it is collected and inlined
    as a single expression.
    """
    candidates = [
        F.struct(
            sum(
                (F.col(channel) - color[center]) ** 2
                for channel, center in zip(CHANNELS, CENTER)
            ),
            F.lit(color["color_id"]),
        )
        for color in palette.collect()
    ]
    distances = F.array(candidates).cast(
        "array<struct<squared_error double, color_id int>>"
    )
    nearest = F.when(sum(map(F.col, CHANNELS)).isNotNull(), F.array_min(distances))
    assigned = df.withColumn("nearest", nearest)
    return assigned.select(*df.columns, "nearest.color_id", "nearest.squared_error")


def palette_usage(counts: DataFrame, palette: DataFrame) -> DataFrame:
    """Return the box count and sum of squared errors for each palette colour in use."""
    assigned = assign_colors(counts, palette)
    usage = assigned.groupBy("color_id").agg(
        F.sum("boxes").alias("total"),
        F.sum(F.col("boxes") * F.col("squared_error")).alias("squared_error"),
    )
    return palette.join(usage, "color_id")
