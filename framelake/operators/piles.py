"""Link clusters (piles) of near-duplicate boxes without an all-pairs comparison.

Every box in a cluster lies between the cluster's inner and outer bounding boxes. For most pairs of
clusters, these bounds prove that either all of their box pairs match or none do. If all match, an
edge between the two leaders plus an edge from each box to its leader gives the same connectivity.
Only ambiguous cluster pairs are compared box by box.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake import storage
from framelake.functions.geometry import Box
from framelake.operators.joins import join_skewed_groups, materialize_join_side
from framelake.operators.overlap import matching_pairs
from framelake.schema import CORNER_COLUMNS

# Box coordinates within a cluster differ by less than this fraction of the box width or height.
_TOLERANCE = 1 / 16

# Safety margin so that floating-point rounding cannot decide a bounds check.
_MARGIN = 1e-9


def build_match_edges(
    boxes: DataFrame,
    keys: Sequence[str],
    min_overlap: float,
    find_candidate_pairs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``src``/``dst`` edges with the same connected components as the full match graph.

    Boxes in a cluster have equal ``keys``. ``find_candidate_pairs`` takes boxes with those keys and
    returns the overlapping pairs eligible for linking, as ``a`` and ``b``. It must never pair
    boxes with equal keys.
    """
    clustered = boxes.select("*", F.struct(*keys, *_grid_cell_columns()).alias("pile"))
    clusters = storage.materialize(_bounds(clustered))
    leaders = clusters.select("pile", "members", "leader")
    members = join_skewed_groups(clustered, leaders, ["pile"], "node").select(
        "node", "leader", *CORNER_COLUMNS
    )
    members = storage.materialize(members)

    pairs = find_candidate_pairs(
        clusters.select("pile.*", "leader", "inner", *CORNER_COLUMNS)
    )
    pairs = pairs.filter(
        _meets_overlap_threshold(
            min_overlap * (1 - _MARGIN), shared="", covered="inner."
        )
    )
    all_match = _meets_overlap_threshold(
        min_overlap * (1 + _MARGIN), shared="inner.", covered=""
    )
    endpoints = F.col("a.leader").alias("src"), F.col("b.leader").alias("dst")
    pairs = storage.materialize(pairs.select(*endpoints, all_match.alias("certain")))

    inter_cluster_edges = pairs.filter("certain").select("src", "dst")
    linked_leaders = inter_cluster_edges.select(
        F.explode(F.array("src", "dst")).alias("leader")
    ).distinct()
    intra_cluster_edges = members.join(
        materialize_join_side(linked_leaders)[0], "leader", "semi"
    ).select("node", "leader")
    ambiguous_pairs, _ = materialize_join_side(
        pairs.filter("NOT certain").select("src", "dst")
    )
    sides = (
        members.join(ambiguous_pairs, F.col("leader") == F.col(endpoint))
        for endpoint in ("src", "dst")
    )
    pairwise_edges = matching_pairs(*sides, ["src", "dst"], min_overlap).select(
        "a.node", "b.node"
    )
    return inter_cluster_edges.union(intra_cluster_edges).union(pairwise_edges)


def _grid_cell_columns() -> list[Column]:
    box = Box.of()
    steps = [
        F.pow(2.0, F.floor(F.log2(extent))) * _TOLERANCE
        for extent in (box.width, box.height)
    ]
    return [
        *steps,
        *(F.floor(coordinate / step) for coordinate, step in zip(box, 2 * steps)),
    ]


def _bounds(clustered: DataFrame) -> DataFrame:
    """Return each cluster's ``leader``, member count, ``inner`` box and outer box coordinates."""
    outer = [
        agg_fn(name).alias(name)
        for agg_fn, name in zip((F.min, F.min, F.max, F.max), CORNER_COLUMNS)
    ]
    inner = [
        agg_fn(name).alias(name)
        for agg_fn, name in zip((F.max, F.max, F.min, F.min), CORNER_COLUMNS)
    ]
    leader = F.min("node").alias("leader")
    member_count = F.count("*").alias("members")
    return clustered.groupBy("pile").agg(
        leader, member_count, F.struct(*inner).alias("inner"), *outer
    )


def _meets_overlap_threshold(threshold: float, shared: str, covered: str) -> Column:
    """Check whether a bound on two clusters' intersection over union reaches ``threshold``.

    ``shared`` and ``covered`` are the column prefixes of the boxes (inner or outer) used for the
    intersection and the union, respectively.
    """
    a = Box.of(f"a.{shared}")
    b = Box.of(f"b.{shared}")
    intersection_area = a.intersection(b).area
    union_area = (
        Box.of(f"a.{covered}").area + Box.of(f"b.{covered}").area - intersection_area
    )
    return a.overlaps(b) & (intersection_area >= threshold * union_area)
