"""Sketch and ML queries. Their results are approximate, so they have no reference SQL."""

import json
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake import storage
from framelake.functions.validity import is_valid
from framelake.learning import palette, plausibility
from framelake.learning.association import mine_class_rules
from framelake.learning.video_clusters import cluster_videos
from framelake.operators import sketches
from framelake.plans.workspace import Workspace
from framelake.sources.dataset import STAGED_ORDER, read_table
from framelake.sources.ledger import clean_lines
from framelake.sources.ledger_summary import LedgerSummary

logger = logging.getLogger(__name__)


def approx_box_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence and box area percentiles per class, for choosing thresholds."""
    return sketches.box_quantiles(read_table(spark, data_dir, "detections"))


def approx_class_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct files, windows and frames per class."""
    return sketches.class_reach(read_table(spark, data_dir, "detections"))


def approx_heavy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter (file, class) pairs in staging, such as a camera facing a parked car."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "staged_detections"))


def approx_ledger_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag staged ids that may already be processed, using a persisted ledger summary."""
    workspace = Workspace(spark, data_dir)
    summary = LedgerSummary.build(
        clean_lines(workspace.read("processed_ids")), workspace.path("summary")
    )
    staged_ids = workspace.read("staged_detections").select("detection_id")
    return summary.screen(staged_ids.filter(F.col("detection_id") != ""))


def extend_ledger_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day's ids against a persisted summary of the ledger and earlier valid ids."""
    workspace = Workspace(spark, data_dir)
    summary = LedgerSummary.build(
        clean_lines(workspace.read("processed_ids")), workspace.path("summary")
    )
    staged = workspace.read("staged_detections").filter(F.col("detection_id") != "")
    delivery_date = F.to_date("staged_at").alias("delivery_date")
    ids = staged.select("detection_id", is_valid().alias("valid"), delivery_date)
    # Partition by date so that each daily batch scans only its own ids.
    writer = ids.hint("rebalance", "delivery_date").write.partitionBy("delivery_date")
    writer.parquet(workspace.path("deliveries"))
    ids = spark.read.schema(ids.schema).parquet(
        storage.escape_glob(workspace.path("deliveries"))
    )

    # Write each batch's results immediately so the query plan does not grow with each day.
    output_path = workspace.path("screened")
    for (date,) in sorted(ids.select("delivery_date").distinct().collect()):
        batch = ids.filter(F.col("delivery_date") == date)
        results = summary.screen(batch.select("delivery_date", "detection_id"))
        storage.create_append_writer(results).parquet(output_path)
        summary = summary.extend(
            batch.filter("valid"), workspace.path(f"summary-{date}")
        )
    schema = "delivery_date date, detection_id string, maybe_processed boolean"
    return storage.read_parquet_or_empty(spark, output_path, schema)


def learn_color_palette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a palette of up to twelve colours, and report how well each fits its boxes."""
    workspace = Workspace(spark, data_dir)
    counts = storage.checkpoint(palette.color_counts(workspace.read("detections")))
    fitted_palette = palette.fit_palette(counts)
    fitted_palette.write.parquet(workspace.path("palette"))
    saved_palette = spark.read.schema(fitted_palette.schema).parquet(
        workspace.path("palette")
    )
    return palette.palette_usage(counts, saved_palette)


def cluster_videos_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each video to one of six clusters based on its content."""
    return cluster_videos(read_table(spark, data_dir, "detections"))


def class_plausibility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the detections table and predict the class of each staged box."""
    workspace = Workspace(spark, data_dir)
    detections = workspace.read("detections")
    plausibility.train(detections).save(workspace.path("model"))
    model = PipelineModel.load(workspace.path("model"))
    scored = plausibility.score(workspace.read("staged_detections"), model)
    accuracy = plausibility.held_out_accuracy(scored, model, detections)
    logger.info("On unseen files: %s", accuracy)
    storage.write_bytes(
        spark, workspace.path("accuracy.json"), json.dumps(accuracy._asdict()).encode()
    )
    return scored.select(
        *STAGED_ORDER, "class_id", "predicted_class_id", "doubtful"
    ).distinct()


def class_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between classes that co-occur in a video window."""
    return mine_class_rules(read_table(spark, data_dir, "detections"))
