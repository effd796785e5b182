"""Non-maximum suppression (NMS): keep the highest-ranked box for each object in a frame.

Whether a box is kept depends on all higher-ranked boxes in its frame, so each frame is processed
in one task. That is safe for normal detector output, but a repeatedly reused file name can put an
unbounded number of boxes under one frame key. Such skewed frames are split into independent
clusters of overlapping boxes. Clusters that are still too large are processed iteratively: each
pass runs NMS on a bounded set of top-ranked boxes (the head), suppresses the remaining boxes by
joining them to the kept ones, and leaves the unsuppressed remainder for the next pass.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelake import storage
from framelake.detectors.greedy import KEPT, find_suppressors
from framelake.operators.components import connected_components, with_node_ids
from framelake.operators.joins import materialize_join_side
from framelake.operators.overlap import matching_pairs, build_overlap_edges
from framelake.schema import CORNER_COLUMNS, FRAME_KEY
from framelake.session import ship_package

HEAD_BOXES = 2**19

_SAMPLE_STRIDE = 32
_FRAME = list(reversed(FRAME_KEY))
_CLUSTER = [*_FRAME, "cluster"]
_RANKED_BY = ("confidence", "detection_id")
_VERDICT = ("detection_id", "suppressed_by")


def suppress_duplicates(
    detections: DataFrame, max_overlap: float = 0.5, head_boxes: int = HEAD_BOXES
) -> DataFrame:
    """Run NMS and return a ``kept`` flag and a ``suppressed_by`` id for each detection.

    Rows rank by confidence, then id. A row is suppressed by the highest-ranked kept row, of any
    class, whose IoU with it exceeds ``max_overlap``. Rows with a null ``source_id`` are all kept.
    """
    has_source = F.col("source_id").isNotNull()
    null_suppressor = F.lit(None).cast("string").alias("suppressed_by")
    results = [detections.filter(~has_source).select("detection_id", null_suppressor)]
    default_cluster = F.lit(0).cast("bigint").alias("cluster")
    pending = detections.filter(has_source).select(
        *_FRAME, default_cluster, *_RANKED_BY, *CORNER_COLUMNS
    )
    if (cutoffs := _estimate_rank_cutoffs(pending, head_boxes, seed=0)) is not None:
        pending = _assign_clusters(pending, cutoffs)
        cutoffs = _estimate_rank_cutoffs(pending, head_boxes, seed=1)
    while cutoffs is not None:
        bounded = _apply_suppression(
            pending.join(cutoffs, _CLUSTER, "left_anti"), max_overlap
        )
        oversized = storage.checkpoint(pending.join(cutoffs, _CLUSTER))
        in_head = _rank() <= F.col("cut")
        head = storage.checkpoint(
            _apply_suppression(oversized.filter(in_head).drop("cut"), max_overlap)
        )
        tail = oversized.filter(~in_head).drop("cut")
        kept_boxes = head.filter(F.col("suppressed_by").isNull())
        suppressed = storage.checkpoint(_beaten(tail, kept_boxes, max_overlap))
        results += [bounded.select(*_VERDICT), head.select(*_VERDICT), suppressed]
        pending = storage.checkpoint(tail.join(suppressed, "detection_id", "left_anti"))
        cutoffs = _estimate_rank_cutoffs(pending, head_boxes, seed=len(results))
    results.append(_apply_suppression(pending, max_overlap).select(*_VERDICT))
    is_kept = F.col("suppressed_by").isNull().alias("kept")
    return reduce(DataFrame.unionByName, results).select(
        "detection_id", is_kept, "suppressed_by"
    )


def _assign_clusters(boxes: DataFrame, oversized_frames: DataFrame) -> DataFrame:
    """Split oversized frames into connected components. Each isolated box is its own cluster."""
    nodes = with_node_ids(boxes.join(oversized_frames, _FRAME, "left_semi"))
    components = connected_components(
        build_overlap_edges(nodes.select(*_FRAME, "node", *CORNER_COLUMNS), _FRAME)
    )
    clustered = nodes.join(components, "node", "left").withColumn(
        "cluster", F.coalesce("component", "node")
    )
    bounded = boxes.join(oversized_frames, _FRAME, "left_anti")
    return bounded.unionByName(storage.checkpoint(clustered.select(boxes.columns)))


def _rank(prefix: str = "") -> Column:
    """Return a sort key that orders boxes by descending confidence, then ascending id."""
    negated_confidence = (-F.col(f"{prefix}confidence")).alias("doubt")
    return F.struct(negated_confidence, F.col(f"{prefix}detection_id").alias("id"))


def _estimate_rank_cutoffs(
    boxes: DataFrame, head_boxes: int, seed: int
) -> DataFrame | None:
    """Estimate the head's rank cutoff per oversized cluster, or return None if there are none.

    The cutoff does not affect the NMS result, so it is safe to choose it from a sample.
    """
    sample = boxes.sample(1 / _SAMPLE_STRIDE, seed=seed)
    row_number = F.row_number().over(Window.partitionBy(_CLUSTER).orderBy("cut"))
    ranked = sample.select(*_CLUSTER, _rank().alias("cut")).withColumn(
        "place", row_number
    )
    cutoff_rows = ranked.filter(F.col("place") == max(1, head_boxes // _SAMPLE_STRIDE))
    cutoffs, stats = materialize_join_side(cutoff_rows.drop("place"))
    return cutoffs if stats["rows"] else None


def _apply_suppression(boxes: DataFrame, max_overlap: float) -> DataFrame:
    """Run NMS per cluster and add ``suppressed_by``. All clusters must be of bounded size."""
    ship_package(boxes.sparkSession)
    sorted_boxes = boxes.repartition(*_CLUSTER).sortWithinPartitions(*_CLUSTER, _rank())
    schema = boxes.withColumn("suppressed_by", F.lit(None).cast("string")).schema
    return sorted_boxes.mapInArrow(
        partial(_suppress_in_batches, max_overlap=max_overlap), schema
    )


def _beaten(boxes: DataFrame, kept_boxes: DataFrame, max_overlap: float) -> DataFrame:
    return (
        matching_pairs(boxes, kept_boxes, _CLUSTER, max_overlap, strict=True)
        .groupBy(F.col("a.detection_id").alias("detection_id"))
        .agg(F.min(_rank("b."))["id"].alias("suppressed_by"))
    )


def _suppress_in_batches(
    batches: Iterator[pa.RecordBatch], max_overlap: float
) -> Iterator[pa.RecordBatch]:
    for boxes, cluster_ids in _rebatch_by_cluster(batches):
        corners = np.column_stack(
            [boxes[corner].to_numpy() for corner in CORNER_COLUMNS]
        )
        suppressors = find_suppressors(corners, cluster_ids, max_overlap)
        suppressor_ids = boxes["detection_id"].take(
            pa.array(suppressors, mask=suppressors == KEPT)
        )
        yield from boxes.append_column("suppressed_by", suppressor_ids).to_batches()


def _rebatch_by_cluster(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Align sorted batches to cluster boundaries and yield each with its per-row cluster ids."""
    buffered = []
    for batch in batches:
        boxes = pa.Table.from_batches([*buffered, batch])
        key_changes = [
            pc.not_equal(boxes[key][1:], boxes[key][:-1]).to_numpy() for key in _CLUSTER
        ]
        cluster_ids = np.concatenate([[0], np.any(key_changes, axis=0).cumsum()])
        last_cluster_start = np.searchsorted(cluster_ids, cluster_ids[-1])
        yield boxes[:last_cluster_start], cluster_ids[:last_cluster_start]
        buffered = boxes[last_cluster_start:].to_batches()
    if buffered:
        boxes = pa.Table.from_batches(buffered)
        yield boxes, np.zeros(len(boxes), int)
