"""Spatial join of overlapping bounding boxes.

A frame normally has a few dozen boxes, which are compared directly. A group with more than
``DIRECT_JOIN_LIMIT`` boxes is partitioned by a grid, and only boxes in the same cell are compared
(the partition-based spatial merge join of Patel and DeWitt, 1996). Cells that are still too large
are salted on both sides. This bounds the number of boxes per join key without losing any pairs.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelake import storage
from framelake.functions.geometry import Box
from framelake.operators.box_tree import BoxTree
from framelake.operators.joins import materialize_join_side
from framelake.schema import CORNER_COLUMNS
from framelake.session import ship_package

DIRECT_JOIN_LIMIT = 1024
MAX_BOXES_PER_TREE = 2**17

# Cell width for tree searches, in box widths. Large enough that few boxes span multiple cells.
_TREE_CELL_BOXES = 32

_SAMPLED_AT_LIMIT = 64
_CELL = ("cell_x", "cell_y")


def overlapping_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    inset: float = 0.0,
    direct_limit: int = DIRECT_JOIN_LIMIT,
) -> DataFrame:
    """Join axis-aligned boxes that have equal ``keys`` and a positive intersection area.

    ``inset`` is the fraction of each right box to ignore on each of its sides. Returns the keys,
    plus the remaining columns of each side as the structs ``a`` and ``b``. Deduplicate boxes on
    at least one side first, since every duplicate produces its own pairs.
    """
    keys = list(keys)
    a = _prefix_columns(left, keys, "a")
    b = _prefix_columns(right, keys, "b")
    box_a = Box.of("a_")
    box_b = Box.of("b_").shrunk(inset)
    overlaps = box_a.overlaps(box_b)
    output_columns = [*keys, _pack_side(left, keys, "a"), _pack_side(right, keys, "b")]
    box_sizes = a.select(*keys, *_box_dimensions(box_a)).union(
        b.select(*keys, *_box_dimensions(box_b))
    )
    skewed_keys, metrics = materialize_join_side(
        find_skewed_groups(box_sizes, keys, direct_limit)
    )
    if not metrics["rows"]:
        return a.join(b, keys).filter(overlaps).select(output_columns)

    cell_sizes, _ = materialize_join_side(
        _compute_cell_sizes(box_sizes.join(skewed_keys, keys, "left_semi"), keys)
    )
    a = _explode_to_cells(a.join(cell_sizes, keys, "left"), box_a)
    b = _explode_to_cells(b.join(cell_sizes, keys, "left"), box_b).drop(
        "cell_width", "cell_height"
    )
    a, b, tile_keys = _partition_by_tile(a, b, [*keys, *_CELL], direct_limit)
    candidates = a.join(b.hint("merge"), tile_keys)
    # A pair can match in several cells. Deduplicate by keeping only the cell that contains the
    # minimum corner of the intersection.
    intersection = box_a.intersection(box_b)
    in_column = F.col("cell_x") == _cell_index(intersection.x_min, "cell_width")
    in_row = F.col("cell_y") == _cell_index(intersection.y_min, "cell_height")
    return candidates.filter(overlaps & in_column & in_row).select(output_columns)


def matching_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    min_overlap: float,
    strict: bool = False,
) -> DataFrame:
    """Join boxes whose intersection over union (IoU) is at least ``min_overlap``.

    If ``strict``, the IoU must exceed the threshold. Any match must overlap a box's central
    region, so only that region is searched, which leaves far fewer candidates in dense frames.
    """
    pairs = overlapping_pairs(left, right, keys, inset=0.9 * min(min_overlap, 0.5))
    a, b = Box.of("a."), Box.of("b.")
    intersection_area = a.intersection(b).area
    min_area = min_overlap * a.union_area(b)
    return pairs.filter(
        intersection_area > min_area if strict else intersection_area >= min_area
    )


def build_overlap_edges(
    boxes: DataFrame, keys: Sequence[str], direct_limit: int = DIRECT_JOIN_LIMIT
) -> DataFrame:
    """Return ``src``/``dst`` edges with the same connected components as the full overlap graph.

    In a skewed group, boxes that contain a common point form a cluster (``pile``). Each box is
    linked to its cluster's leader. Only boxes on the cluster's outline can add further
    connections, so few boxes enter the join even when clusters are large.
    """
    keys = list(keys)
    skewed_keys, metrics = materialize_join_side(
        find_skewed_groups(boxes, keys, direct_limit)
    )
    leader_edges = storage.empty(boxes.sparkSession, "src bigint, dst bigint")
    if metrics["rows"]:
        clustered = storage.checkpoint(
            _assign_piles(boxes.join(skewed_keys, keys, "left_semi"), keys)
        )
        leader_edges = clustered.filter("node != leader").selectExpr(
            "node AS src", "leader AS dst"
        )
        outline_boxes = clustered.filter("on_outline").select(boxes.columns)
        boxes = boxes.join(skewed_keys, keys, "left_anti").unionByName(outline_boxes)
    pairs = overlapping_pairs(boxes, boxes, keys, direct_limit=direct_limit)
    return leader_edges.union(
        pairs.filter("a.node < b.node").select("a.node", "b.node")
    )


def find_best_covers(
    boxes: DataFrame,
    covers: DataFrame,
    keys: Sequence[str],
    direct_limit: int = DIRECT_JOIN_LIMIT,
    tree_boxes: int = MAX_BOXES_PER_TREE,
) -> DataFrame:
    """For each box, find the cover with equal ``keys`` and the largest intersection area.

    ``boxes`` must be distinct, and ``covers`` must have a ``cover_id`` and a ``copies`` count.
    Each box with an overlap is returned with the best ``cover_id`` (the smallest on a tie), the
    intersection area as ``shared``, and the total ``copies`` of all overlapping covers.

    Groups with many covers skip the pairwise join. Their covers are indexed in trees of up to
    roughly ``tree_boxes`` boxes, each of which returns at most one row per box.
    """
    keys, box_columns = list(keys), boxes.columns

    def join_covers(boxes: DataFrame, covers: DataFrame) -> DataFrame:
        intersection_area = Box.of("a.").intersection(Box.of("b.")).area.alias("shared")
        pairs = overlapping_pairs(boxes, covers, keys, direct_limit=direct_limit)
        return pairs.select(*keys, "a.*", "b.cover_id", intersection_area, "b.copies")

    skewed_keys, metrics = materialize_join_side(
        find_skewed_groups(covers, keys, direct_limit)
    )
    if metrics["rows"]:
        sparse, dense = (
            [side.join(skewed_keys, keys, how) for side in (boxes, covers)]
            for how in ("anti", "semi")
        )
        matches = join_covers(*sparse).unionByName(
            _search_trees(*dense, keys, tree_boxes)
        )
    else:
        matches = join_covers(boxes, covers)
    return matches.groupBy(box_columns).agg(
        F.min(F.struct(-F.col("shared"), "cover_id"))["cover_id"].alias("cover_id"),
        F.max("shared").alias("shared"),
        F.sum("copies").alias("copies"),
    )


def _search_trees(
    boxes: DataFrame, covers: DataFrame, keys: list[str], tree_boxes: int
) -> DataFrame:
    """Return each box with its best cover from every tree that contains an overlapping cover.

    To avoid double counting, a pair counts in a cell only if one of the boxes starts in its column
    and one starts in its row. A cell's covers are partitioned by these two flags, and a box that
    starts in an earlier column or row is compared only with covers that start in the current one.
    """
    box = Box.of()
    box_sizes = boxes.select(*keys, *_box_dimensions(box)).union(
        covers.select(*keys, *_box_dimensions(box))
    )
    scaled_sizes = {
        size: F.col(size) * _TREE_CELL_BOXES for size in ("cell_width", "cell_height")
    }
    cell_sizes, _ = materialize_join_side(
        _compute_cell_sizes(box_sizes, keys).withColumns(scaled_sizes)
    )
    a, b = (
        _explode_to_cells(side.join(cell_sizes, keys), box) for side in (boxes, covers)
    )
    start_flags = {
        "begins_in_column": F.col("cell_x") == _cell_index(box.x_min, "cell_width"),
        "begins_in_row": F.col("cell_y") == _cell_index(box.y_min, "cell_height"),
    }
    for name, flag in start_flags.items():
        a = a.withColumn(name, F.explode(F.array_distinct(F.array(F.lit(True), ~flag))))
        b = b.withColumn(name, flag)
    cell_keys = [*keys, *_CELL, *start_flags]
    a, b, tile_keys = _partition_by_tile(
        a.drop(*scaled_sizes), b.drop(*scaled_sizes), cell_keys, tree_boxes
    )

    box_columns = boxes.columns
    output_fields = [
        *boxes.dtypes,
        *covers.select("cover_id", "copies").dtypes,
        ("shared", "double"),
    ]

    def search_tile(boxes: pa.Table, covers: pa.Table) -> pa.Table:
        return _search_tile(boxes.select(box_columns), covers.sort_by("cover_id"))

    ship_package(boxes.sparkSession)
    # Both sides may derive from the same table. Re-alias the columns to avoid self-join ambiguity.
    a, b = (side.toDF(*side.columns).groupBy(tile_keys) for side in (a, b))
    return a.cogroup(b).applyInArrow(
        search_tile, ", ".join(map(" ".join, output_fields))
    )


def _search_tile(boxes: pa.Table, covers: pa.Table) -> pa.Table:
    query_coords, cover_coords = (
        np.column_stack([side[name] for name in CORNER_COLUMNS])
        for side in (boxes, covers)
    )
    copies = best_indices = np.zeros(len(boxes), np.int64)
    intersection_areas = np.zeros(len(boxes))
    if len(boxes) and len(covers):
        tree = BoxTree(
            cover_coords, covers["copies"].to_numpy(), np.arange(len(covers))
        )
        copies, (intersection_areas, best_indices) = tree.overlapping_weight(
            query_coords
        ), tree.largest_overlaps(query_coords)
    matched = np.flatnonzero(copies)
    results = [
        covers["cover_id"].take(best_indices[matched]),
        copies[matched],
        intersection_areas[matched],
    ]
    column_names = [*boxes.column_names, "cover_id", "copies", "shared"]
    return pa.table([*boxes.take(matched).columns, *results], column_names)


def _assign_piles(boxes: DataFrame, keys: list[str]) -> DataFrame:
    """Add each box's cluster (``pile``), the cluster's ``leader`` and an ``on_outline`` flag."""

    def snap_to_grid(start: Column, extent: Column) -> Column:
        step = F.pow(2.0, F.floor(F.log2(0.99 * extent)))
        return (F.floor(start / step) + 1) * step

    box = Box.of()
    interior_point = (
        snap_to_grid(box.x_min, box.width),
        snap_to_grid(box.y_min, box.height),
    )
    # Node ids are unique, so keying on their high bits caps a cluster at about a million boxes.
    clustered = boxes.withColumn(
        "pile", F.struct(*interior_point, F.shiftright("node", 20))
    )
    cluster_window = Window.partitionBy(*keys, "pile")
    on_outline = F.lit(False)
    for x, y in product((-box.x_min, box.x_max), (-box.y_min, box.y_max)):
        outermost_first = cluster_window.orderBy(x.desc(), y.desc(), "node")
        prev_max_y = F.max(y).over(
            outermost_first.rowsBetween(Window.unboundedPreceding, -1)
        )
        on_outline |= prev_max_y.isNull() | (y > prev_max_y)
    return clustered.withColumns(
        {"leader": F.min("node").over(cluster_window), "on_outline": on_outline}
    )


def _prefix_columns(boxes: DataFrame, keys: list[str], side: str) -> DataFrame:
    return boxes.toDF(
        *(name if name in keys else f"{side}_{name}" for name in boxes.columns)
    )


def _pack_side(boxes: DataFrame, keys: list[str], side: str) -> Column:
    """Pack one side's columns into a struct after the join.

    Spark optimises away the struct access, so comparisons still use the flat columns.
    """
    fields = ", ".join(
        f"{side}_{name} AS {name}" for name in boxes.columns if name not in keys
    )
    return F.expr(f"struct({fields}) AS {side}")


def _box_dimensions(box: Box) -> tuple[Column, Column]:
    return box.width.alias("width"), box.height.alias("height")


def find_skewed_groups(boxes: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Return the keys of groups with more than approximately ``limit`` boxes.

    A group near the limit is joined correctly either way, so counting a sample is enough.
    """
    fraction = min(1.0, _SAMPLED_AT_LIMIT / limit)
    counts = boxes.sample(fraction, seed=0).groupBy(keys).count()
    return counts.filter(F.col("count") > limit * fraction).select(keys)


def _compute_cell_sizes(box_sizes: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the grid cell size for each group.

    Using the root mean square of the box dimensions, a box covers at most nine cells on average,
    even if a few boxes are far larger than the rest.
    """
    return box_sizes.groupBy(keys).agg(
        F.expr("sqrt(avg(width * width)) AS cell_width"),
        F.expr("sqrt(avg(height * height)) AS cell_height"),
    )


def _cell_index(coordinate: Column, size_column: str) -> Column:
    """Return the grid cell index of a coordinate, or 0 if the group has no grid."""
    return F.coalesce(F.floor(F.try_divide(coordinate, size_column)), F.lit(0))


def _explode_to_cells(boxes: DataFrame, box: Box) -> DataFrame:
    x_cells = F.sequence(
        _cell_index(box.x_min, "cell_width"), _cell_index(box.x_max, "cell_width")
    )
    y_cells = F.sequence(
        _cell_index(box.y_min, "cell_height"), _cell_index(box.y_max, "cell_height")
    )
    return boxes.withColumn("cell_x", F.explode(x_cells)).withColumn(
        "cell_y", F.explode(y_cells)
    )


def _partition_by_tile(
    a: DataFrame, b: DataFrame, cell_keys: list[str], limit: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides repartitioned by tile (a salted cell), and the tile key columns.

    Each side of an oversized cell is hashed into salt buckets and replicated so that every pair
    of buckets is joined in exactly one tile.
    """
    sides = a.select(*cell_keys, F.lit("a").alias("side")).union(
        b.select(*cell_keys, F.lit("b"))
    )
    bucket_counts = [
        F.ceil(F.count_if(F.col("side") == name) / limit).alias(f"slices_{name}")
        for name in "ab"
    ]
    skewed_cells = (
        sides.groupBy(cell_keys)
        .agg(*bucket_counts)
        .filter(F.greatest("slices_a", "slices_b") > 1)
    )
    skewed_cells, _ = materialize_join_side(skewed_cells)
    tile_keys = [*cell_keys, "slice_a", "slice_b"]
    # The input is small but expensive to process, so Spark must not coalesce partitions by size.
    spark = a.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)

    def salt_side(boxes: DataFrame, side: str, other_side: str) -> DataFrame:
        with_counts = boxes.join(skewed_cells, cell_keys, "left").fillna(
            1, ["slices_a", "slices_b"]
        )
        return (
            with_counts.filter(F.col(f"slices_{other_side}") > 0)
            .withColumn(
                f"slice_{side}",
                F.pmod(F.xxhash64(*boxes.columns), f"slices_{side}") + 1,
            )
            .withColumn(
                f"slice_{other_side}",
                F.explode(F.sequence(F.lit(1), f"slices_{other_side}")),
            )
            .drop("slices_a", "slices_b")
            .repartition(num_partitions, *tile_keys)
        )

    return salt_side(a, "a", "b"), salt_side(b, "b", "a"), tile_keys
