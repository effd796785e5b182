"""Frame-level scene analysis: class co-occurrence, person-object overlaps and crowds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake import storage
from framelake.functions.geometry import Box
from framelake.functions.validity import is_person
from framelake.operators.components import connected_components, with_node_ids
from framelake.operators.overlap import find_best_covers, build_overlap_edges
from framelake.operators.reports import count_by
from framelake.schema import CORNER_COLUMNS, FRAME_KEY

# Sorts are fastest when the first key has high cardinality.
_FRAME_JOIN_KEY = list(reversed(FRAME_KEY))
_BOX_KEY = [*_FRAME_JOIN_KEY, *CORNER_COLUMNS]


def class_cooccurrence(detections: DataFrame) -> DataFrame:
    """Count the frames in which each pair of classes co-occurs, and compute the lift.

    Each frame is reduced to its set of class names, whose size is bounded by the class dictionary
    regardless of box count. Pairs are generated once per distinct set rather than once per frame.
    """
    frames = (
        detections.dropna(subset=["source_id", "class_name"])
        .groupBy(*FRAME_KEY)
        .agg(F.sort_array(F.collect_set("class_name")).alias("classes"))
    )
    class_sets, metrics = storage.checkpoint_with_metrics(
        count_by(frames, "classes", name="frames"), frames=F.sum("frames")
    )
    exploded = class_sets.select("*", F.posexplode("classes").alias("place", "class_a"))
    remaining_classes = F.slice("classes", F.col("place") + 2, F.size("classes"))
    grouped_pairs = exploded.withColumn(
        "class_b", F.explode(remaining_classes)
    ).groupBy("class_a", "class_b")
    class_counts = exploded.groupBy("class_a").agg(F.sum("frames").alias("frames_a"))
    marginal_product = F.col("frames_a").cast("double") * F.col("frames_b")
    return (
        grouped_pairs.agg(F.sum("frames").alias("frames_both"))
        .join(class_counts, "class_a")
        .join(class_counts.toDF("class_b", "frames_b"), "class_b")
        .withColumn(
            "lift", F.col("frames_both") * float(metrics["frames"]) / marginal_product
        )
        .select("class_a", "class_b", "frames_both", "frames_a", "frames_b", "lift")
    )


def person_object_overlaps(detections: DataFrame) -> DataFrame:
    """Match each object to the person with the largest overlap, and count overlapping persons."""
    non_persons = detections.filter(F.col("source_id").isNotNull() & ~is_person())
    objects = non_persons.select(*_BOX_KEY, "detection_id", "class_name")
    persons = storage.checkpoint(_distinct_person_boxes(detections)).withColumnRenamed(
        "person_id", "cover_id"
    )
    return find_best_covers(objects, persons, _FRAME_JOIN_KEY).select(
        *("detection_id", "source_id", "frame_number", "class_name"),
        F.col("cover_id").alias("person_id"),
        F.try_divide("shared", Box.of().area).alias("covered"),
        F.col("copies").alias("persons"),
    )


def crowd_groups(detections: DataFrame, min_persons: int = 3) -> DataFrame:
    """Find crowds in each frame as connected components of overlapping person boxes."""
    persons = with_node_ids(_distinct_person_boxes(detections))
    components = connected_components(
        build_overlap_edges(persons.select(*_BOX_KEY, "node"), _FRAME_JOIN_KEY)
    )
    return (
        persons.join(components, "node")
        .groupBy(*FRAME_KEY, "component")
        .agg(
            F.min("person_id").alias("group_id"),
            F.count("*").alias("persons"),
            *(F.min(corner).alias(corner) for corner in ("x_min", "y_min")),
            *(F.max(corner).alias(corner) for corner in ("x_max", "y_max")),
        )
        .filter(F.col("persons") >= min_persons)
        .select("group_id", *FRAME_KEY, "persons", *CORNER_COLUMNS)
    )


def _distinct_person_boxes(detections: DataFrame) -> DataFrame:
    """Deduplicate person boxes, returning each with its smallest detection id and row count."""
    persons = detections.filter(F.col("source_id").isNotNull() & is_person())
    return persons.groupBy(_BOX_KEY).agg(
        F.min("detection_id").alias("person_id"), F.count("*").alias("copies")
    )
