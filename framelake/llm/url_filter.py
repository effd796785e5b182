"""Point-in-time filtering of captured pages against blocklists and allowlists as of fetch time.

Domains change owners and lists get corrected, so the current list says little about a page fetched
years ago. A crawl is reproducible only against the list that was in effect at the time.

A list is a table of dated entries: ``list_name``, ``pattern``, ``action`` and ``effective_at``.
A pattern is a domain with an optional path, and also matches their subdomains and subpaths.
The action is ``block``, ``allow``, or ``remove`` to expire an earlier entry.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelake import storage
from framelake.llm import urls
from framelake.operators.joins import join_skewed_groups

# In ascending priority, to break ties between a list's entries with the same timestamp.
ACTIONS = ("remove", "allow", "block")

# A time cell spans 2 ** level microseconds. The top level has one cell, for open-ended intervals.
_LEVEL_STEP, _ALL_TIME = 4, 64

# Change history is sorted within time buckets of 2 ** level microseconds, from fine to coarse.
_TIME_BUCKET_LEVELS = (20, 40)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to``.

    An entry is valid from its timestamp (inclusive) to the list's next entry for the same pattern
    (exclusive). The latest entry has a null end, and an undated entry has a null start, meaning no
    lower bound. Entries with no host or an unknown action are ignored, and duplicates are dropped.
    """
    actions = F.array(*map(F.lit, ACTIONS))
    host = urls.host(F.col("pattern"))
    path = urls.path_segments(F.col("pattern"))
    domain = F.regexp_replace(host, r"^\*\.", "")
    changes = entries.filter(domain != "").select(
        "list_name",
        F.concat_ws("/", domain, path).alias("pattern"),
        F.col("effective_at").cast("timestamp").alias("valid_from"),
        F.array_position(actions, F.lower(F.trim("action")))
        .cast("int")
        .alias("strength"),
    )
    changes = changes.filter(F.col("strength") > 0).groupBy(
        "list_name", "pattern", "valid_from"
    )
    changes = changes.agg(F.element_at(actions, F.max("strength")).alias("action"))
    intervals = _with_valid_to(
        changes.select("list_name", "pattern", "action", "valid_from")
    )
    return intervals.filter(F.col("action") != "remove")


def build_interval_index(intervals: DataFrame) -> DataFrame:
    """Index validity intervals by ``pattern``, ``level`` and ``cell`` into a ``held`` array column.

    Each interval maps to one or two cells at the lowest level whose cells are longer than it. It
    is therefore at least 1/16 of a cell long. A list's intervals do not overlap, so a cell holds at
    most 17 per list, regardless of history length or change frequency.
    """
    duration = F.try_subtract(F.unix_micros("valid_to"), F.unix_micros("valid_from"))
    level = F.least(
        F.ceil(F.length(F.bin(duration)) / _LEVEL_STEP) * _LEVEL_STEP, F.lit(_ALL_TIME)
    )
    overlapping_cells = F.array_distinct(
        F.array(_time_cell("valid_from"), _time_cell("valid_to"))
    )
    entry = F.struct("list_name", "action", "valid_from", "valid_to")
    return (
        intervals.withColumn("level", level.cast("int"))
        .withColumn("cell", F.explode(overlapping_cells))
        .groupBy("pattern", "level", "cell")
        .agg(F.collect_list(entry).alias("held"))
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return a block decision for each distinct ``page_id``, ``url`` and ``fetched_at``.

    ``blocked`` is followed by the columns of the deciding validity interval. The most specific
    entry active at fetch time takes precedence: longest domain, then longest path. Ties go to block
    over allow, then to the last list by name. Captures with no matching entry, or a null URL or
    fetch time, are not blocked and have null interval columns. Other columns are not read.
    """
    parts = F.split("pattern", "/")
    intervals, max_depths = storage.materialize_with_metrics(
        validity_intervals(entries),
        labels=F.max(F.size(F.split(parts[0], r"\."))),
        segments=F.max(F.size(parts) - 1),
    )
    patterns = _covering_patterns(max_depths["labels"], max_depths["segments"])
    lookups = captures.select(
        F.struct("page_id", "url", "fetched_at").alias("capture"),
        F.col("fetched_at").cast("timestamp").alias("time"),
        F.split(urls.host(F.col("url")), r"\.").alias("labels"),
        urls.path_segments(F.col("url")).alias("segments"),
    ).select("capture", "time", F.explode(patterns).alias("pattern"))

    active_matches = _join_as_of(lookups, intervals)
    precedence = F.struct(
        F.length(parts[0]),
        F.size(parts),
        F.col("action") == "block",
        F.struct(*intervals.columns).alias("entry"),
    )
    all_captures = captures.select(
        F.struct("page_id", "url", "fetched_at").alias("capture")
    )
    decisions = (
        active_matches.select("capture", precedence.alias("precedence"))
        .unionByName(all_captures, allowMissingColumns=True)
        .groupBy("capture")
        .agg(F.max("precedence")["entry"].alias("entry"))
    )
    is_blocked = F.col("entry.action").eqNullSafe("block")
    return decisions.select("capture.*", is_blocked.alias("blocked"), "entry.*")


def _with_valid_to(changes: DataFrame) -> DataFrame:
    """Add ``valid_to``, the next change's timestamp, without sorting a full history in one task.

    Only the first and last changes in a time bucket move on to the next coarser bucket. This caps
    window partitions at about two million rows, even if a pattern changes every microsecond.
    """
    start = F.col("valid_from")
    is_inner = F.col("is_inner")
    time_buckets = [
        F.shiftright(F.unix_micros(start), level) for level in _TIME_BUCKET_LEVELS
    ]
    null_timestamp = F.lit(None).cast("timestamp")
    intervals = changes.withColumns(
        {"valid_to": null_timestamp, "is_inner": F.lit(False)}
    )
    for time_bucket in [*time_buckets, F.lit(0)]:
        resolved_key = F.when(is_inner, start)
        window = Window.partitionBy(
            "list_name", "pattern", time_bucket, resolved_key
        ).orderBy(start)
        prev_start = F.lag(start).over(window)
        next_start = F.lead(start).over(window)
        intervals = intervals.withColumns(
            {
                "valid_to": F.coalesce("valid_to", next_start),
                "is_inner": is_inner
                | (prev_start.isNotNull() & next_start.isNotNull()),
            }
        )
    return intervals.drop("is_inner")


def _join_as_of(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each lookup to the intervals that match its pattern and contain its timestamp.

    A lookup reads one time cell per level indexed for its pattern, never the full history.
    """
    interval_index = storage.materialize(build_interval_index(intervals))
    levels = interval_index.groupBy("pattern").agg(
        F.collect_set("level").alias("levels")
    )
    matched_lookups = _join_lookup(lookups.dropna(subset="time"), levels, ["pattern"])
    probes = matched_lookups.select(
        *lookups.columns, F.explode("levels").alias("level")
    )
    probes = storage.materialize(probes.withColumn("cell", _time_cell("time")))
    return (
        _join_lookup(probes, interval_index, ["pattern", "level", "cell"])
        .select(*lookups.columns, F.inline("held"))
        .filter(F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("time")))
        .filter(F.col("valid_to").isNull() | (F.col("time") < F.col("valid_to")))
    )


def _join_lookup(
    lookups: DataFrame, table: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join a table with one row per key, salting hot keys from frequently fetched sites."""
    key_counts = lookups.groupBy(join_keys).agg(F.count("*").alias("members"))
    return join_skewed_groups(
        lookups, key_counts.join(table, join_keys), join_keys, "capture"
    )


def _time_cell(column: str) -> Column:
    return F.expr(
        f"IF(level < {_ALL_TIME}, shiftright(unix_micros({column}), level), 0)"
    )


def _covering_patterns(max_labels: int, max_segments: int) -> Column:
    """Combine a URL's domain suffixes and path prefixes, up to the maximum list entry depth."""
    labels = F.col("labels")
    segments = F.col("segments")
    label_counts = F.sequence(
        F.lit(1), F.least(F.size(labels), F.lit(max(1, max_labels)))
    )
    segment_counts = F.sequence(
        F.lit(0), F.least(F.size(segments), F.lit(max_segments))
    )

    def build_domain_patterns(label_count: Column) -> Column:
        domain = F.array_join(F.slice(labels, -label_count, label_count), ".")
        return F.transform(
            segment_counts,
            lambda count: F.concat_ws("/", domain, F.slice(segments, 1, count)),
        )

    return F.flatten(F.transform(label_counts, build_domain_patterns))
