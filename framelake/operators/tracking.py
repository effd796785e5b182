"""Object tracking: assign one id to detections of the same object across frames.

Two boxes in a video are linked if they are a few frames apart and meet an IoU threshold. A track
is a connected component of the resulting graph, so it may branch and may span an entire video.
An unlinked row forms a singleton track.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake import storage
from framelake.functions.timing import round_down
from framelake.functions.validity import is_named_video, is_person
from framelake.operators import overlap, piles
from framelake.operators.components import connected_components, with_node_ids
from framelake.operators.joins import materialize_join_side
from framelake.schema import CORNER_COLUMNS

_SOURCE_CLASS_KEY = ("source_id", "class_id")
_FRAMES_PER_BUCKET = 16
_CROWDED_FRAME_BOXES = 256


@dataclass(frozen=True)
class LinkRule:
    """Thresholds for linking boxes: 1 to ``max_gap`` frames apart, with IoU >= ``min_overlap``."""

    max_gap: int = 3
    min_overlap: float = 0.5


def object_tracks(detections: DataFrame, rule: LinkRule = LinkRule()) -> DataFrame:
    """Assign each video row a ``track_id`` (the track's lowest detection id) and ``track_size``."""
    videos = detections.filter(is_named_video())
    aggregations = [
        F.min("detection_id").alias("detection_id"),
        F.count("*").alias("copies"),
    ]
    boxes = storage.checkpoint(
        _assign_box_tracks(videos, _SOURCE_CLASS_KEY, aggregations, rule)
    )
    tracks, _ = materialize_join_side(
        boxes.groupBy("track").agg(
            F.min("detection_id").alias("track_id"), F.sum("copies").alias("track_size")
        )
    )
    # Most boxes map to a single row. Only duplicates need a join to recover their original rows.
    box_key = [*CORNER_COLUMNS, "frame_number", *_SOURCE_CLASS_KEY]
    duplicates, _ = materialize_join_side(
        boxes.filter(F.col("copies") > 1).select(*box_key, "track")
    )
    columns = ("detection_id", "source_id", "frame_number")
    unique_rows = boxes.filter(F.col("copies") == 1).select(*columns, "track")
    members = unique_rows.union(
        videos.join(duplicates, box_key).select(*columns, "track")
    )
    linked = members.join(tracks, "track").select(*columns, "track_id", "track_size")
    unlinked = members.filter(F.col("track").isNull())
    return linked.union(
        unlinked.selectExpr(*columns, "detection_id AS track_id", "1L AS track_size")
    )


def unique_persons(detections: DataFrame, rule: LinkRule = LinkRule()) -> DataFrame:
    """Count person tracks per video and compute their mean and maximum dwell time."""
    aggregations = [
        F.count("*").alias("copies"),
        F.min("timestamp_sec").alias("start"),
        F.max("timestamp_sec").alias("end"),
    ]
    persons = detections.filter(is_named_video() & is_person())
    is_linked = F.col("track").isNotNull()
    # A video's unlinked rows share the null-track group, but each counts as a separate track.
    track_stats = (
        _assign_box_tracks(persons, ["source_id"], aggregations, rule)
        .groupBy("source_id", "track")
        .agg(
            F.sum("copies").alias("boxes"),
            F.when(is_linked, 1).otherwise(F.sum("copies")).alias("tracks"),
            F.when(is_linked, F.max("end") - F.min("start"))
            .otherwise(0.0)
            .alias("dwell"),
        )
    )
    return track_stats.groupBy("source_id").agg(
        F.sum("boxes").alias("person_detections"),
        F.sum("tracks").alias("unique_persons"),
        (F.sum("dwell") / F.sum("tracks")).alias("mean_dwell_sec"),
        F.max("dwell").alias("max_dwell_sec"),
    )


def region_flows(detections: DataFrame, rule: LinkRule = LinkRule()) -> DataFrame:
    """Count tracks by class, start region and end region, excluding unlinked rows."""
    observation = F.struct("frame_number", "detection_id", "position_region")
    aggregations = [F.min(observation).alias("first"), F.max(observation).alias("last")]
    tracks = (
        _assign_box_tracks(
            detections.filter(is_named_video()), _SOURCE_CLASS_KEY, aggregations, rule
        )
        .dropna(subset="track")
        .groupBy("class_id", "track")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    duration_frames = F.col("last.frame_number") - F.col("first.frame_number") + 1
    return tracks.groupBy(
        "class_id",
        F.col("first.position_region").alias("from_region"),
        F.col("last.position_region").alias("to_region"),
    ).agg(F.count("*").alias("tracks"), F.avg(duration_frames).alias("mean_frames"))


def _assign_box_tracks(
    df: DataFrame, keys: Sequence[str], aggregations: Sequence[Column], rule: LinkRule
) -> DataFrame:
    """Aggregate rows by distinct box and add a ``track`` column, which is null if unlinked.

    Duplicate boxes have identical edges, so they are collapsed into one graph node.
    """
    boxes = with_node_ids(
        df.groupBy(*CORNER_COLUMNS, "frame_number", *keys).agg(*aggregations)
    )
    tracks = connected_components(build_track_edges(boxes, keys, rule)).toDF(
        "node", "track"
    )
    return boxes.join(tracks, "node", "left")


def build_track_edges(
    boxes: DataFrame, keys: Sequence[str], rule: LinkRule
) -> DataFrame:
    """Build edges whose connected components are tracks, using ``piles`` if any frame is skewed."""
    frame_key = [*keys, "frame_number"]
    nodes = boxes.select(*frame_key, "node", *CORNER_COLUMNS)
    if overlap.find_skewed_groups(nodes, frame_key, _CROWDED_FRAME_BOXES).isEmpty():
        find_matches = partial(overlap.matching_pairs, min_overlap=rule.min_overlap)
        pairs = _join_nearby_frames(find_matches, keys, rule, nodes)
        return pairs.selectExpr("a.node AS src", "b.node AS dst")
    find_overlaps = partial(_join_nearby_frames, overlap.overlapping_pairs, keys, rule)
    return piles.build_match_edges(nodes, frame_key, rule.min_overlap, find_overlaps)


def _join_nearby_frames(
    join: Callable[..., DataFrame],
    keys: Sequence[str],
    rule: LinkRule,
    boxes: DataFrame,
) -> DataFrame:
    """Self-join boxes by frame bucket to distribute long videos across tasks.

    Boxes near the end of a bucket are replicated to the next. Each task then holds many
    consecutive edges of a track and can merge them locally before the next shuffle.
    """
    frame = F.col("frame_number")
    frame_bucket = round_down(frame, _FRAMES_PER_BUCKET)
    candidate_buckets = F.sequence(
        round_down(frame + 1, _FRAMES_PER_BUCKET),
        round_down(frame + rule.max_gap, _FRAMES_PER_BUCKET),
        F.lit(_FRAMES_PER_BUCKET),
    )
    earlier_boxes = boxes.withColumn("stretch", F.explode(candidate_buckets))
    pairs = join(
        earlier_boxes, boxes.withColumn("stretch", frame_bucket), [*keys, "stretch"]
    )
    gap = F.col("b.frame_number") - F.col("a.frame_number")
    return pairs.filter(gap.between(1, rule.max_gap))
