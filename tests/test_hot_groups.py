"""Test code paths for skewed groups by lowering size limits and comparing with brute force."""

import random
from collections import Counter
from statistics import median

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from framelake.detectors.greedy import KEPT, find_suppressors
from framelake.operators import box_tree, joins, suppression
from framelake.operators.components import connected_components
from framelake.operators.overlap import (
    find_best_covers,
    overlapping_pairs,
    build_overlap_edges,
)
from framelake.operators.scenes import crowd_groups, person_object_overlaps
from framelake.operators.selection import exact_median
from framelake.operators.spans import merge_spans
from framelake.operators.suppression import suppress_duplicates
from framelake.operators.timeline import window_timeline
from framelake.operators.tracking import LinkRule, object_tracks, build_track_edges
from framelake.schema import CORNER_COLUMNS
from tests.support import brute_force
from tests.support.rows import (
    assert_same_rows,
    make_detections_df,
    make_df,
    record,
    values,
)


def make_skewed_boxes(count, extent, seed=0):
    """Yield random detection records, most of them in the same frame."""
    rng = random.Random(seed)
    for i in range(count):
        x = rng.randrange(-10, extent)
        y = rng.randrange(-10, extent)
        box = (x, y, x + rng.randrange(8, 14), y + rng.randrange(8, 14))
        frame = rng.choice([0] * 20 + [1, 2, 3])
        yield record(
            f"{i:05}", box, frame_number=frame, confidence=rng.randrange(9) / 8
        )


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_skewed_frame_yields_each_overlapping_pair_once(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rows = [*make_skewed_boxes(300, 150), *make_skewed_boxes(120, -7, seed=1)]
    rows = [row | {"detection_id": f"{n}"} for n, row in enumerate(rows)]
    rows.append(record("giant", (-50, -50, 300, 300)))
    left, right = rows[::2], rows[::3]
    input_dfs = (make_detections_df(spark, side) for side in (left, right))
    pairs = overlapping_pairs(*input_dfs, ["frame_number"], direct_limit=20)
    assert values(
        pairs.selectExpr("a.detection_id AS a", "b.detection_id AS b"), "*"
    ) == sorted(
        (a["detection_id"], b["detection_id"])
        for a in left
        for b in right
        if a["frame_number"] == b["frame_number"]
        and brute_force.intersection_area(a, b) > 0
    )


def test_best_covers_from_tree_search_match_brute_force(spark):
    rows = [*make_skewed_boxes(700, 90), *make_skewed_boxes(200, -7, seed=1)]
    rows += [
        record("giant", (-900, -900, 1, 900)),
        record("giant", (-900, -3, 900, 900)),
    ]
    rows = [
        row | {"cover_id": f"{n}", "copies": 1 + n % 3} for n, row in enumerate(rows)
    ]
    boxes, covers = [row | {"name": row["cover_id"]} for row in rows[::2]], rows[1::2]
    expected = []
    for box in boxes:
        candidates = (
            cover for cover in covers if cover["frame_number"] == box["frame_number"]
        )
        overlaps = [
            (-brute_force.intersection_area(box, c), c["cover_id"], c["copies"])
            for c in candidates
        ]
        if overlaps := [cover for cover in overlaps if cover[0] < 0]:
            expected.append(
                (
                    box["name"],
                    min(overlaps)[1],
                    -min(overlaps)[0],
                    sum(n for *_, n in overlaps),
                )
            )

    box_schema = {"frame_number": "bigint", **dict.fromkeys(CORNER_COLUMNS, "double")}
    boxes = make_df(spark, boxes, box_schema | {"name": "string"})
    covers = make_df(
        spark, covers, box_schema | {"cover_id": "string", "copies": "bigint"}
    )
    result = find_best_covers(
        boxes, covers, ["frame_number"], direct_limit=60, tree_boxes=100
    )
    assert values(result, "name", "cover_id", "shared", "copies") == sorted(expected)


def test_box_tree_comparisons_scale_subquadratically_on_dense_cluster(monkeypatch):
    comparisons = Counter()
    overlap = box_tree._overlap
    shared_area = box_tree._shared_area

    def count_comparisons(compare):
        def wrapper(a, b):
            comparisons[count] += np.broadcast(a, b).size // len(CORNER_COLUMNS)
            return compare(a, b)

        return wrapper

    monkeypatch.setattr(box_tree, "_overlap", count_comparisons(overlap))
    monkeypatch.setattr(box_tree, "_shared_area", count_comparisons(shared_area))
    for count in (4096, 16_384):
        covers, boxes = np.random.default_rng(0).uniform(-1, 1, (2, count, 4)) + [
            0,
            0,
            40,
            80,
        ]
        tree = box_tree.BoxTree(covers, np.ones(count, int), np.arange(count))
        assert (tree.overlapping_weight(boxes) == count).all()
        assert (tree.largest_overlaps(boxes)[1] != box_tree.NONE).all()
    assert comparisons[16_384] < 8 * comparisons[4096] < 16_384**2 / 10


def test_objects_are_matched_to_persons_in_frame_with_billions_of_overlaps(spark):
    detections = spark.range(100_000).selectExpr(
        "format_string('%05d', id) AS detection_id",
        "'image' AS source_type",
        "'crowd.png' AS source_id",
        "0L AS frame_number",
        "if(id < 50000, 'person', 'bag') AS class_name",
        "if(id < 50000, 0d, 30d) AS x_min",
        "id / 1e6 AS y_min",
        "if(id < 50000, 40 + id / 1e4, 50d) AS x_max",
        "80d AS y_max",
    )
    match_counts = (
        person_object_overlaps(detections).groupBy("person_id", "persons").count()
    )
    assert values(match_counts, "*") == [("49999", 50_000, 50_000)]


def test_connected_components_span_many_small_batches(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-(2**62), 2**62, 2**40), 700)
    path = list(zip(nodes[:300], nodes[1:300]))
    star = [(nodes[300], leaf) for leaf in nodes[301:500]]
    sparse = [(rng.choice(nodes[500:]), rng.choice(nodes[500:])) for _ in range(110)]
    edges = rng.sample(path + star + sparse, len(path + star + sparse))
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    rows = ({"src": src, "dst": dst} for src, dst in edges)
    graph = make_df(session, rows, {"src": "bigint", "dst": "bigint"})

    labelled = connected_components(graph, batch_edges=100).collect()
    actual = brute_force.group_by(labelled, "component").values()
    edge_set = set(map(frozenset, edges))
    expected = brute_force.connected(
        list(frozenset().union(*edge_set)), lambda *e: set(e) in edge_set
    )
    assert sorted(sorted(r.node for r in group) for group in actual) == sorted(
        map(sorted, expected)
    )


def test_tracks_span_long_video(spark):
    detections = spark.range(30_000).selectExpr(
        "format_string('%05d', 29999 - id) AS detection_id",
        "'video' AS source_type",
        "'long.mp4' AS source_id",
        "id * 3 + if(id < 20000, 0, 1) AS frame_number",
        "0L AS class_id",
        "inline(array(named_struct('x_min', id * 1d, 'y_min', 0d, 'x_max', id + 3d, 'y_max', 1d)))",
    )
    tracks = object_tracks(detections).groupBy("track_id", "track_size").count()
    assert values(tracks, "*") == [("00000", 10_000, 10_000), ("10000", 20_000, 20_000)]


def test_duplicate_boxes_share_track_only_via_another_frame(spark):
    frames = {"a": 0, "b": 0, "c": 40, "d": 40, "e": 41}
    detections = make_detections_df(
        spark, [record(name, frame_number=n) for name, n in frames.items()]
    )
    assert values(object_tracks(detections), "track_id") == ["a", "b", "c", "c", "c"]
    assert (
        values(object_tracks(detections, LinkRule(max_gap=40)), "track_id") == ["a"] * 5
    )


def test_long_overlap_chain_forms_one_crowd_group(spark):
    chain = [record(f"{n:04}", (9 * n, 0, 9 * n + 10, 20)) for n in range(3000)]
    touching_edges = [
        record(f"edge {n}", (10 * n, 20, 10 * n + 10, 40)) for n in range(5)
    ]
    groups = crowd_groups(make_detections_df(spark, chain + touching_edges))
    assert values(groups, "group_id", "persons", "x_max", "y_max") == [
        ("0000", 3000, 27001, 20)
    ]


def test_sparse_overlap_edges_preserve_components_of_dense_clusters(spark):
    rng = random.Random(11)
    boxes = []
    for node in range(1500):
        # Clusters 40 apart overlap only through their widest boxes; those 41 apart never overlap.
        x, y = rng.choices([0, 40, 81], k=2)
        left, up, right, down = (rng.uniform(17, 20.025) for _ in CORNER_COLUMNS)
        boxes.append(record("any", (x - left, y - up, x + right, y + down), node=node))
    schema = {
        "frame_number": "bigint",
        "node": "bigint",
        **dict.fromkeys(CORNER_COLUMNS, "double"),
    }
    edges = build_overlap_edges(
        make_df(spark, boxes, schema), ["frame_number"], direct_limit=500
    )

    actual = brute_force.group_by(
        connected_components(edges).collect(), "component"
    ).values()
    expected = brute_force.connected(
        boxes, lambda a, b: brute_force.intersection_area(a, b) > 0
    )
    members = [
        {frozenset(box["node"] for box in group) for group in g}
        for g in (actual, expected)
    ]
    assert 1 < len(expected) < 9
    assert members[0] == members[1]
    assert edges.count() < 5 * len(boxes)


def test_oversized_frame_is_suppressed_in_batches(spark):
    rows = list(make_skewed_boxes(900, 40))
    result = suppress_duplicates(make_detections_df(spark, rows), head_boxes=160)
    assert_same_rows(result, brute_force.non_max_suppression(rows))


def test_suppression_of_disjoint_boxes_takes_one_pass(spark, monkeypatch):
    monkeypatch.setattr(suppression, "_beaten", None)
    rows = [
        record(f"{n}", (n % 70, n // 70, n % 70 + 1, n // 70 + 1)) for n in range(5000)
    ]
    result = suppress_duplicates(make_detections_df(spark, rows), head_boxes=160)
    assert result.filter("kept").count() == len(rows)


def test_indexed_suppression_of_large_group_matches_brute_force(spark):
    rows = [*make_skewed_boxes(1500, 150), record("giant", (-50, -50, 300, 300))]
    assert_same_rows(
        suppress_duplicates(make_detections_df(spark, rows)),
        brute_force.non_max_suppression(rows),
    )


def make_jittered_boxes(rng, count, frames, base_boxes):
    for i in range(count):
        box = [coord + rng.uniform(-0.2, 0.2) for coord in rng.choice(base_boxes)]
        yield record(f"{i:05}", box, frame_number=rng.choice(frames), node=i)


def test_track_edges_scale_linearly_on_dense_cluster(spark):
    rows = list(
        make_jittered_boxes(random.Random(1), 20_000, [15, 16], [(0, 0, 40, 80)])
    )
    schema = {
        "frame_number": "bigint",
        "node": "bigint",
        **dict.fromkeys(CORNER_COLUMNS, "double"),
    }
    assert build_track_edges(
        make_df(spark, rows, schema), [], LinkRule()
    ).count() < 1.1 * len(rows)


def test_tracks_in_dense_clusters_match_brute_force(spark):
    rng = random.Random(2)
    # Boxes offset by a third of their width have an IoU of about 0.5.
    rows = list(
        make_jittered_boxes(
            rng, 700, [15], [(0.5, 0.5, 30.5, 30.5), (100.5, 0.5, 130.5, 30.5)]
        )
    )
    shifted_boxes = [
        (10.5, 0.5, 40.5, 30.5),
        (102.5, 0.5, 132.5, 30.5),
        (20.5, 0.5, 50.5, 30.5),
    ]
    rows += [
        row | {"detection_id": f"b{row['node']}"}
        for row in make_jittered_boxes(rng, 9, [17, 19], shifted_boxes)
    ]
    expected = list(brute_force.object_tracks(rows))
    assert 10 < len({row["track_id"] for row in expected}) < 340
    assert_same_rows(object_tracks(make_detections_df(spark, rows)), expected)


def test_suppressed_box_does_not_suppress_others_in_chain(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    chains = [
        record(f"{frame} {n:03}", (2 * n, 0, 2 * n + 10, 10), frame_number=frame)
        for frame, length in enumerate([500, 1, 69, 70, 3])
        for n in range(length)
    ]
    result = suppress_duplicates(make_detections_df(session, chains))
    assert_same_rows(result, brute_force.non_max_suppression(chains))
    assert result.filter("kept").count() == 250 + 1 + 35 + 35 + 2


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(0, 2)] * 3, *[st.integers(1, 5)] * 2), max_size=40)
)
def test_find_suppressors_matches_brute_force(boxes):
    rows = [
        record(f"{n:02}", (x, y, x + width, y + height), frame_number=frame)
        for n, (frame, x, y, width, height) in enumerate(
            sorted(boxes, key=lambda box: box[0])
        )
    ]
    corners = np.array(
        [[row[corner] for corner in CORNER_COLUMNS] for row in rows]
    ).reshape(-1, 4)
    actual = find_suppressors(
        corners, np.array([row["frame_number"] for row in rows]), 0.5
    )
    expected = [
        int(row["suppressed_by"] or KEPT)
        for row in brute_force.non_max_suppression(rows)
    ]
    assert actual.tolist() == expected


def test_median_is_exact_after_range_narrowing(spark):
    rng = random.Random(5)
    groups = {
        "long tail": [rng.lognormvariate(0, 3) for _ in range(2000)],
        "mostly equal": [7.0] * 900 + [rng.uniform(0, 20) for _ in range(301)],
        "two halves": [-1e300] * 50 + [1e300] * 50,
        "single": [3.0],
        None: [0.0, -0.0, 1.0, 4.0],
    }
    rows = [{"name": name, "x": x} for name, xs in groups.items() for x in [*xs, None]]
    df = make_df(
        spark, [*rows, {"name": "no values"}], {"name": "string", "x": "double"}
    )
    result = exact_median(df, "name", "x", sortable_rows=10, bins=32)
    assert dict(result.collect()) == {name: median(xs) for name, xs in groups.items()}


@pytest.mark.parametrize(("max_gap", "chunk_frames"), [(1, 16), (5, 16), (30, 8)])
def test_spans_merge_across_chunks(spark, max_gap, chunk_frames):
    rng = random.Random(max_gap)
    spans = []
    for _ in range(300):
        first = rng.randrange(-300, 300 + 90 * max_gap)
        last = first + rng.choice([0] * 20 + [3, 40])
        spans.append(
            {"key": rng.choice("ab"), "first_frame": first, "last_frame": last, "n": 1}
        )
    expected = []
    for span in sorted(spans, key=lambda span: (span["key"], span["first_frame"])):
        previous = (
            expected[-1] if expected and expected[-1]["key"] == span["key"] else None
        )
        if previous and span["first_frame"] - previous["last_frame"] <= max_gap:
            previous["last_frame"] = max(previous["last_frame"], span["last_frame"])
            previous["n"] += 1
        else:
            expected.append(dict(span))
    schema = {
        "key": "string",
        "first_frame": "bigint",
        "last_frame": "bigint",
        "n": "bigint",
    }
    df = make_df(spark, spans, schema)
    assert len(expected) > 20
    assert_same_rows(
        merge_spans(df, ["key"], max_gap, {"n": F.sum}, chunk_frames), expected
    )


def test_timeline_fills_long_gaps_with_zeros(spark):
    windows = [-1, 4094, 4094, 4095, 9000]
    rows = [record(f"{n}", window_10s=window) for n, window in enumerate(windows)]
    series = values(
        window_timeline(make_detections_df(spark, rows)), "window_10s", "total", "delta"
    )
    counts = Counter(windows)
    assert series[0] == (-1, 1, None)
    assert series[1:] == [
        (w, counts[w], counts[w] - counts[w - 1]) for w in range(9001)
    ]
