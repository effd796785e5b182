"""Test that physical plans have the structure needed to scale to large tables."""

import re
from types import SimpleNamespace

import pytest

from framelake import storage
from framelake.operators import joins
from framelake.operators.bloom import prefilter_by_ids
from framelake.operators.reports import detection_cube
from framelake.sources.dataset import read_table
from tests.support.plans import QUERIES
from tests.support.rows import values

UNPARTITIONED_WINDOW_PATTERN = re.compile(
    r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )"
)


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain_query(query):
        (QUERIES[query](spark, data_dir) if isinstance(query, str) else query).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain_query


def parse_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.M)


def test_report_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("persons_per_video")
    assert (
        "ReadSchema: struct<source_type:string,source_id:string,class_name:string>"
        in plan
    )
    assert "EqualTo(source_type,video), EqualTo(class_name,person)" in plan
    assert "partial_count" in plan


@pytest.mark.parametrize("query", ["box_size", "class_names", "frame_detection_yield"])
def test_box_queries_avoid_pixel_reads_and_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert "pixels:binary" not in plan
    assert not re.search("Python|Arrow", plan)


@pytest.mark.parametrize(
    "query", ["detection_records", "image_detections", "video_detections"]
)
def test_detection_uses_one_map_in_arrow_with_no_downstream_shuffle(plan_of, query):
    operators = parse_operators(plan_of(query))
    assert operators.count("MapInArrow") == 1
    assert "Exchange" not in operators[operators.index("MapInArrow") :]
    assert operators.count("Exchange") == (query == "video_detections")


def test_staging_csv_is_parsed_once_without_shuffle(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["read_staging_csv"](spark, data_dir).filter("x_max > x_min"))
    assert plan.count("from_csv") == 1
    assert "Exchange" not in parse_operators(plan)


@pytest.mark.parametrize("query", ["top_detections_by_class", "batch_manifest"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    operators = parse_operators(plan_of(query))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_video_summary_uses_one_scan_and_no_join(plan_of):
    operators = parse_operators(plan_of("video_summary"))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 2)
    assert not any("Join" in operator for operator in operators)


def test_cube_aggregates_before_expand(spark, data_dir, plan_of):
    operators = parse_operators(
        plan_of(detection_cube(read_table(spark, data_dir, "detections")))
    )
    assert operators.index("Exchange") < operators.index("Expand")


@pytest.mark.parametrize(
    "query",
    [
        "box_metrics_by_class",
        "class_cooccurrence",
        "confidence_threshold_sweep",
        "detections_by_region",
        "etl_metrics",
        "person_object_overlaps",
        "presence_intervals",
        "weekly_class_drift",
        "window_timeline",
    ],
)
def test_joins_have_keys_and_windows_are_partitioned(plan_of, query):
    plan = plan_of(query)
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        parse_operators(plan)
    )
    assert not UNPARTITIONED_WINDOW_PATTERN.search(plan)


@pytest.mark.parametrize("window", ["()", "(ORDER BY id)"])
def test_pattern_detects_unpartitioned_window(spark, plan_of, window):
    assert UNPARTITIONED_WINDOW_PATTERN.search(
        plan_of(spark.range(9).selectExpr(f"sum(id) OVER {window}"))
    )


def test_bloom_filter_prunes_most_history_before_join(spark):
    history = spark.range(200_000).selectExpr("string(id) AS detection_id")
    incoming = spark.range(199_000, 209_000).selectExpr("string(id) AS detection_id")
    candidate_ids = set(
        values(prefilter_by_ids(history, incoming, 10_000), "detection_id")
    )
    assert candidate_ids >= set(map(str, range(199_000, 200_000)))
    assert len(candidate_ids) < 1_020
    assert prefilter_by_ids(history, incoming, 10**9) is history


def test_join_side_over_size_limit_is_not_broadcast(spark, plan_of):
    right = joins.broadcast_if_small(spark.range(1), joins.BROADCAST_LIMIT_BYTES + 1)
    assert "SortMergeJoin" in parse_operators(plan_of(spark.range(9).join(right, "id")))


@pytest.mark.parametrize(
    ("query", "key"),
    [
        ("detections_by_class", lambda name, total: -total),
        ("persons_per_video", lambda video, total: -total),
        ("avg_area_by_class", lambda name, area: (area is None, -(area or 0))),
        (
            "colors_by_class",
            lambda name, color, total: (name is not None, name or "", -total),
        ),
        (
            "objects_per_window",
            lambda video, window, _: (video is not None, video or "", window),
        ),
    ],
)
def test_standard_reports_are_sorted(spark, awkward_dir, query, key):
    keys = [key(*row) for row in QUERIES[query](spark, awkward_dir).collect()]
    assert keys == sorted(keys)


def test_shared_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={storage.CHECKPOINT_SETTING: str(tmp_path)},
        sparkContext=spark.sparkContext,
    )
    assert storage.shared_folder(session) == str(tmp_path)


def test_shared_folder_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
