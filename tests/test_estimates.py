"""Tests that sketches stay within their error bounds and models outperform their baselines."""

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from framelake.learning import palette, plausibility
from framelake.operators import sketches
from framelake.plans.estimates import extend_ledger_screen
from framelake.sources.dataset import read_table
from framelake.sources.ledger_summary import LedgerSummary
from tests.support.brute_force import group_by, is_valid, filter_video_rows
from tests.support.plans import parametrize_queries
from tests.support.rows import make_detections_df, collect_dicts, record, stored, values


def check_quantiles(result, rows):
    expected_groups = 0
    quantiles_by_group = group_by(
        sorted(collect_dicts(result), key=lambda row: row["pct"]),
        "class_name",
        "metric",
    )
    for (class_name,), class_rows in group_by(rows, "class_name").items():
        for metric in ("confidence", "area_pixels"):
            sorted_values = sorted(
                row[metric] for row in class_rows if row[metric] is not None
            )
            expected_groups += bool(sorted_values)
            for quantile in quantiles_by_group.get((class_name, metric), []):
                n, estimate = len(sorted_values), quantile["estimate"]
                ranks = range(
                    bisect_left(sorted_values, estimate),
                    bisect_right(sorted_values, estimate),
                )
                assert quantile["n"] == n
                assert (
                    min(abs(rank + 1 - n * quantile["pct"] / 100) for rank in ranks)
                    <= 0.005 * n + 1
                )
    assert [len(quantiles) for quantiles in quantiles_by_group.values()] == [
        6
    ] * expected_groups
    for quantiles in quantiles_by_group.values():
        assert quantiles == sorted(quantiles, key=lambda row: row["estimate"])


@parametrize_queries("approx_box_quantiles")
def test_box_quantiles_are_within_error_bounds(answer, folder):
    check_quantiles(answer, stored(folder, "detections"))


def test_box_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    df = spark.range(60_000, numPartitions=12).selectExpr(
        "'car' AS class_name",
        "id / 60000 AS confidence",
        "exp(id * 7919 % 1009 / 99) area_pixels",
    )
    check_quantiles(sketches.box_quantiles(df), collect_dicts(df))


@parametrize_queries("approx_class_reach")
def test_distinct_counts_are_exact_for_small_classes(answer, folder):
    rows = [row for row in stored(folder, "detections") if row["source_id"] is not None]
    extra_keys = ((), ("window_10s",), ("frame_number",))
    expected = {
        (
            *class_key,
            len(boxes),
            *(
                len(group_by(boxes, "source_type", "source_id", *keys))
                for keys in extra_keys
            ),
        )
        for class_key, boxes in group_by(rows, "class_name").items()
    }
    assert set(values(answer, "*")) == expected


def test_large_class_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(400_000, numPartitions=5).selectExpr(
        "'car' AS class_name",
        "'video' AS source_type",
        "string(id % 50000) AS source_id",
        "id div 200000 AS window_10s",
        "id AS frame_number",
    )
    baseline = sketches.class_reach(df).first()
    with_duplicates = sketches.class_reach(
        df.filter("frame_number > 99999").union(df)
    ).first()
    assert baseline[2:] == pytest.approx((50_000, 100_000, 400_000), rel=0.05)
    assert with_duplicates[2:] == baseline[2:]


def check_heavy_hitters(result, rows):
    pairs = [(row["source_id"], row["class_name"]) for row in rows]
    counts = Counter(pair for pair in pairs if None not in pair)
    error_bound = counts.total() / 1000
    estimates = {
        (source, name): estimate for source, name, estimate in result.collect()
    }
    assert estimates.keys() >= {
        pair for pair, n in counts.items() if n >= 2 * error_bound
    }
    for pair, estimate in estimates.items():
        assert counts[pair] >= error_bound
        assert abs(estimate - counts[pair]) <= error_bound


@parametrize_queries("approx_heavy_sources")
def test_heavy_hitters_are_within_error_bounds(answer, folder):
    check_heavy_hitters(answer, stored(folder, "staged_detections"))


def test_heavy_hitters_stay_accurate_beyond_sketch_capacity(spark):
    df = spark.range(120_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, '1:' || floor(sqrt(id * 7919 % 40000)), string(id)) AS source_id",
        "':car' AS class_name",
    )
    check_heavy_hitters(sketches.find_heavy_hitters(df), collect_dicts(df))


@parametrize_queries("approx_ledger_screen")
def test_ledger_screen_has_no_false_negatives_and_few_false_positives(answer, folder):
    ledger_ids = {
        (row["detection_id"] or "").strip() for row in stored(folder, "processed_ids")
    }
    staged_ids = {
        row["detection_id"] for row in stored(folder, "staged_detections")
    } - {None, ""}
    result = answer.collect()
    flagged_ids = {
        detection_id for detection_id, maybe_processed in result if maybe_processed
    }
    assert sorted(row[0] for row in result) == sorted(staged_ids)
    assert flagged_ids >= staged_ids & ledger_ids
    assert len(flagged_ids - ledger_ids) <= 0.02 * len(staged_ids - ledger_ids) + 5


def test_ledger_summary_meets_size_and_error_bounds_after_100x_growth(spark, tmp_path):
    def make_ids_df(start, stop):
        return spark.range(start, stop).select(
            F.col("id").cast("string").alias("detection_id")
        )

    summary = LedgerSummary.open(spark, str(tmp_path / "missing"))
    assert summary.screen(make_ids_df(0, 10)).filter("maybe_processed").isEmpty()
    for total in (
        20_000,
        20_001,
        26_000,
        33_000,
        200_000,
        200_100,
        400_000,
        2_000_000,
        2_000_100,
    ):
        folder = tmp_path / str(total)
        summary.extend(make_ids_df(summary.ids, total), str(folder))
        summary = LedgerSummary.open(spark, str(folder))
        assert (
            sum(file.stat().st_size for file in folder.iterdir()) <= 4 * total + 64_000
        )
    assert summary.screen(make_ids_df(0, total)).filter("NOT maybe_processed").isEmpty()
    assert (
        summary.screen(make_ids_df(-100_000, 0)).filter("maybe_processed").count()
        <= 200
    )


@parametrize_queries("extend_ledger_screen", datasets=["awkward_dir"])
def test_daily_batches_are_checked_against_all_previously_processed_ids(answer, folder):
    processed_ids = {
        (row["detection_id"] or "").strip() for row in stored(folder, "processed_ids")
    }
    staged_rows = [
        row for row in stored(folder, "staged_detections") if row["detection_id"]
    ]
    days = sorted({row["staged_at"].date() for row in staged_rows})
    assert len(days) > 2
    for day in days:
        batch = [row for row in staged_rows if row["staged_at"].date() == day]
        batch_ids, rows = {row["detection_id"] for row in batch}, answer.collect()
        assert sorted(row[1] for row in rows if row[0] == day) == sorted(batch_ids)
        flagged_ids = {row[1] for row in rows if row[0] == day and row[2]}
        assert (
            flagged_ids >= batch_ids & processed_ids
            and len(flagged_ids - processed_ids) <= 5
        )
        processed_ids |= {row["detection_id"] for row in batch if is_valid(row)}


def test_ledger_summary_is_not_broadcast(spark, tmp_path, capsys):
    ids_df = spark.range(10).selectExpr("string(id) AS detection_id")
    LedgerSummary.build(ids_df, str(tmp_path / "summary")).screen(ids_df).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_extend_ledger_screen_plan_has_no_summary_joins(spark, awkward_dir, capsys):
    extend_ledger_screen(spark, awkward_dir).explain()
    assert "Join" not in capsys.readouterr().out


def spread(points):
    return float(((points - np.mean(points, axis=0)) ** 2).sum())


@parametrize_queries("learn_color_palette")
def test_learned_palette_halves_squared_error_of_named_colors(answer, folder):
    def to_rgb_array(rows):
        return np.array(
            [[row[channel] for channel in palette.CHANNELS] for row in rows]
        )

    rows = stored(folder, "detections")
    rows = [
        row
        for row in rows
        if all(row[channel] is not None for channel in palette.CHANNELS)
    ]
    colors = np.array(values(answer, "*"))
    errors = ((to_rgb_array(rows)[:, None] - colors[None, :, 1:4]) ** 2).sum(axis=2)
    nearest = errors.argmin(axis=1)
    assert len(colors) <= 12
    assert colors[:, 4].tolist() == np.bincount(nearest).tolist()
    assert colors[:, 5] == pytest.approx(np.bincount(nearest, errors.min(axis=1)))
    color_groups = group_by(rows, "dominant_color_name").values()
    assert (
        colors[:, 5].sum()
        <= sum(spread(to_rgb_array(group)) for group in color_groups) / 2
    )


def test_assign_colors_breaks_ties_by_lowest_color_id(spark):
    centers_df = spark.sql(
        "VALUES (7, 0d, 0d, 0d), (3, 2d, 0d, 0d) AS t(color_id, center_r, center_g, center_b)"
    )
    rows = [
        record("tie", dom_r=1, dom_g=0, dom_b=0),
        record("unknown", dom_r=1, dom_g=0),
    ]
    assigned_df = palette.assign_colors(make_detections_df(spark, rows), centers_df)
    assert values(assigned_df, "detection_id", "color_id") == [
        ("tie", 3),
        ("unknown", None),
    ]


@parametrize_queries("cluster_videos_by_content")
def test_video_clusters_are_compact_and_converged(answer, folder):
    rows = filter_video_rows(stored(folder, "detections"))
    classes = sorted({row["class_id"] for row in rows})
    by_video = group_by(rows, "source_id")
    result = values(answer, "*")
    assert [result_row[:2] for result_row in result] == sorted(
        (*v, len(r)) for v, r in by_video.items()
    )

    class_counts = [
        Counter(row["class_id"] for row in by_video[result_row[:1]])
        for result_row in result
    ]
    features = np.array(
        [[counts[c] / counts.total() for c in classes] for counts in class_counts]
    )
    cluster_ids, labels = np.unique(
        [result_row[2] for result_row in result], return_inverse=True
    )
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in range(len(cluster_ids))]
    )
    distances = ((features[:, None] - centroids[None]) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert set(cluster_ids) <= set(range(6))
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert assigned_distances.sum() <= 0.85 * spread(features)


@parametrize_queries("class_plausibility_model", datasets=["data_dir"])
def test_plausibility_model_beats_majority_baseline_on_unseen_files(answer, folder):
    train_rows = stored(folder, "detections")
    staged_rows = stored(folder, "staged_detections")
    seen_sources = {row["source_id"] for row in train_rows} | {None}
    held_out_keys = {
        (row["batch_id"], row["line_no"])
        for row in staged_rows
        if row["source_id"] not in seen_sources
    }
    ((majority_class, _),) = Counter(row["class_id"] for row in train_rows).most_common(
        1
    )

    result = collect_dicts(answer)
    held_out = [
        row for row in result if (row["batch_id"], row["line_no"]) in held_out_keys
    ]
    accuracy = np.mean(
        [row["predicted_class_id"] == row["class_id"] for row in held_out]
    )
    assert len(group_by(result, "batch_id", "line_no")) == len(result)
    assert all(
        row["doubtful"] == (row["predicted_class_id"] != row["class_id"])
        for row in result
    )
    assert (
        accuracy
        >= np.mean([row["class_id"] == majority_class for row in held_out]) + 0.10
    )


def test_plausibility_model_scores_only_rows_with_valid_features(spark, awkward_dir):
    train_df = read_table(spark, awkward_dir, "detections")
    model = plausibility.train(train_df)
    valid_features = {
        "width": 4,
        "height": 8,
        "bbox_area_ratio": 0.1,
        "dom_r": 1,
        "dom_g": 2,
        "dom_b": 3,
    }
    invalid_overrides = [
        {"width": 0},
        {"height": float("nan")},
        {"width": float("inf")},
        {"dom_g": None},
    ]
    rows = [record("usable", source_id="new.mp4", **valid_features)]
    rows += [
        record("unusable", **valid_features | override)
        for override in invalid_overrides
    ]
    scored_df = plausibility.score(make_detections_df(spark, rows), model)
    assert values(scored_df, "detection_id") == ["usable"]
    assert values(scored_df, "predicted_class_id")[0] in (0, 2, 2**40)
    assert plausibility.held_out_accuracy(scored_df, model, train_df)[::2] == (1, 1.0)


def test_plausibility_model_raises_without_valid_training_rows(spark):
    with pytest.raises(ValueError, match="learns from"):
        plausibility.train(make_detections_df(spark, [record("without sizes")]))
