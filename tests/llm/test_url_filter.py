import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

from framelake.llm.url_filter import (
    ACTIONS,
    classify_captures,
    build_interval_index,
    validity_intervals,
)
from tests.llm.corpus import collect_by_id

ENTRY_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp"
CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp"


def timestamp_at_hour(hour):
    return datetime(2024, 1, 1) + timedelta(hours=hour)


def test_converts_entries_to_validity_intervals(spark):
    entries = [
        ("spam", "*.A.example", "block", timestamp_at_hour(1)),
        ("spam", "a.example", "block", timestamp_at_hour(1)),
        ("spam", "a.example.", "allow", timestamp_at_hour(1)),
        ("spam", "http://a.example/", "Remove", timestamp_at_hour(5)),
        ("spam", "a.example", "allow", timestamp_at_hour(9)),
        (None, "b.example/x/", "block", None),
        ("spam", None, "block", timestamp_at_hour(1)),
        ("spam", "c.example", None, timestamp_at_hour(1)),
    ]
    intervals_df = validity_intervals(spark.createDataFrame(entries, ENTRY_SCHEMA))
    assert set(map(tuple, intervals_df.collect())) == {
        ("spam", "a.example", "block", timestamp_at_hour(1), timestamp_at_hour(5)),
        ("spam", "a.example", "allow", timestamp_at_hour(9), None),
        (None, "b.example/x", "block", None, None),
    }


def test_classification_matches_sequential_replay_of_entries(spark):
    rng = random.Random(5)
    hosts = ["a.example", "w.a.example", "wa.example", "v.w.a.example"]
    paths = ["", "/p", "/p/q", "/pq"]

    def sample_host_path_time():
        return (
            rng.choice(hosts),
            rng.choice(paths),
            timestamp_at_hour(rng.randrange(0, 200, 5)),
        )

    entries = [
        (rng.choice("xy"), rng.choice(ACTIONS), *sample_host_path_time())
        for _ in range(80)
    ]
    sorted_entries = sorted(
        entries, key=lambda entry: (entry[4], ACTIONS.index(entry[1]))
    )
    captures = [sample_host_path_time() for _ in range(2000)]

    def replay_entries(host, path, fetched_at):
        active_entries = {}
        for name, action, domain, prefix, effective_at in sorted_entries:
            matches = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
                f"{prefix}/"
            )
            if matches and effective_at <= fetched_at:
                entry = len(domain), len(prefix), action == "block", domain + prefix
                active_entries[name, domain, prefix] = (
                    None if action == "remove" else entry
                )
        return max(filter(None, active_entries.values()), default=(0, 0, False, None))[
            2:
        ]

    capture_rows = [
        (i, f"https://{host}{path}?q", time)
        for i, (host, path, time) in enumerate(captures)
    ]
    entry_rows = [
        (name, host + path, action, time) for name, action, host, path, time in entries
    ]
    result_df = classify_captures(
        spark.createDataFrame(capture_rows, CAPTURE_SCHEMA),
        spark.createDataFrame(entry_rows, ENTRY_SCHEMA),
    )
    actual = {row.page_id: (row.blocked, row.pattern) for row in result_df.collect()}
    assert actual == {i: replay_entries(*capture) for i, capture in enumerate(captures)}


def test_index_rows_stay_bounded_for_long_change_history(spark):
    # The action alternates over 30,000 updates around the Unix epoch, from months to a microsecond apart.
    entries_df = spark.range(-15_000, 15_000).selectExpr(
        "'l' AS list_name",
        "'a.example' AS pattern",
        "if(id % 2 = 0, 'block', 'allow') AS action",
        "timestamp_micros(id * id * id * abs(id)) AS effective_at",
        "id",
    )
    assert (
        build_interval_index(validity_intervals(entries_df))
        .selectExpr("max(size(held))")
        .first()[0]
        <= 17
    )

    at_change_df = entries_df.selectExpr(
        "id AS page_id", "pattern AS url", "effective_at AS fetched_at"
    )
    before_change_df = at_change_df.selectExpr(
        "page_id - 1", "url", "fetched_at - INTERVAL 1 MICROSECOND"
    )
    captures_df = at_change_df.union(before_change_df).distinct()
    result_df = classify_captures(captures_df, entries_df)
    assert (
        result_df.filter("blocked = (page_id % 2 = 0)").count() == captures_df.count()
    )


def test_interval_ends_at_next_entry_regardless_of_gap(spark):
    rng = random.Random(3)
    burst_centers = [0, 2**20, -(2**20), 2**40, 2**41 + 2**20, -(2**50)]
    timestamps = {
        center + rng.randint(-(2**bits), 2**bits)
        for center in burst_centers
        for bits in [*range(44)] * 3
    }
    history = [None, *sorted(timestamps)]
    rows = [(name, timestamp) for name in ("l", None) for timestamp in history]
    entries_df = spark.createDataFrame(rows, "list_name string, at long").selectExpr(
        "*",
        "'a.example' AS pattern",
        "'block' AS action",
        "timestamp_micros(at) AS effective_at",
    )
    intervals_df = validity_intervals(entries_df)
    actual = intervals_df.selectExpr(
        "unix_micros(valid_from)", "unix_micros(valid_to)"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter([*pairwise([*history, None])] * 2)


def test_handles_edge_case_captures(spark):
    entries_df = spark.createDataFrame(
        [("l", "a.example/x y", "block", None)], ENTRY_SCHEMA
    )
    # The credentials in the URL are dummy test values.
    rows = [
        (0, " HTTP://user:pw@W.A.Example.:80//x%20y/z#f", timestamp_at_hour(0)),
        (None, "a.example/x y" + "/z" * 100_000, timestamp_at_hour(0)),
        (2, "http://b.example/a.example/x y%", timestamp_at_hour(0)),
        (3, "a.example/x y", None),
        (4, None, timestamp_at_hour(0)),
        *[(5, "", timestamp_at_hour(0))] * 2,
    ]
    captures_df = spark.createDataFrame(rows, CAPTURE_SCHEMA).selectExpr(
        "*", "1 AS pattern", "1 AS day"
    )
    result_df = classify_captures(captures_df, entries_df)
    assert result_df.count() == 6
    assert {
        i for i, row in collect_by_id(result_df, "page_id").items() if row.blocked
    } == {0, None}
    assert not any(
        row.blocked
        for row in classify_captures(captures_df, entries_df.limit(0)).collect()
    )
    assert classify_captures(captures_df.limit(0), entries_df).isEmpty()
