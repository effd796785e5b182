"""Cluster videos into scene types by their distribution of detected classes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake import storage
from framelake.functions.validity import is_named_video
from framelake.operators.reports import count_by


def cluster_videos(detections: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Assign each video a ``cluster_id`` using k-means on its proportion of boxes per class.

    Proportions make the features independent of video length, and every video has equal weight.
    """
    per_class = count_by(
        detections.filter(is_named_video()), "source_id", "class_id", name="boxes"
    )
    videos = storage.checkpoint(
        per_class.groupBy("source_id").agg(
            F.sum("boxes").alias("total"),
            F.map_from_entries(F.collect_list(F.struct("class_id", "boxes"))).alias(
                "boxes"
            ),
        )
    )
    # The feature vector has one dimension per detected class.
    distinct_classes = videos.select(F.explode(F.map_keys("boxes"))).distinct()
    class_ids = sorted(row[0] for row in distinct_classes.collect())
    if not class_ids:
        return videos.select("source_id", "total", F.lit(0).alias("cluster_id"))

    proportions = F.transform(
        F.lit(class_ids).cast("array<bigint>"),
        lambda class_id: F.coalesce(F.try_element_at("boxes", class_id), F.lit(0))
        / F.col("total"),
    )
    features_df = videos.withColumn("features", array_to_vector(proportions))
    model = KMeans(k=k, maxIter=100, seed=seed, predictionCol="cluster_id").fit(
        features_df
    )
    return model.transform(features_df).select("source_id", "total", "cluster_id")
