"""Pre- and post-load reports on which rows a load keeps, drops and writes, and why."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.functions.naming import window_batch_name
from framelake.functions.validity import (
    REJECTION_REASONS,
    REQUIRED_NUMERIC_COLUMNS,
    VALID,
    has_destination,
    is_finite,
    is_named_video,
    is_valid,
    null_if_missing,
    verdict,
)
from framelake.operators.cleaning import exclude_ids, keep_first, valid_rows
from framelake.schema import RECORD_SCHEMA, WINDOW_KEY


def validation_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions used to validate a load's input.

    ``blocking_rows`` counts valid rows with a missing or non-finite required numeric value;
    ``lacking_<column>`` gives the same count per column.
    """
    valid = is_valid()
    non_finite = {name: ~is_finite(F.col(name)) for name in REQUIRED_NUMERIC_COLUMNS}
    return {
        "data_rows": F.count("*"),
        "valid_rows": F.count_if(valid),
        "blocking_rows": F.count_if(valid & reduce(or_, non_finite.values())),
        **{
            f"lacking_{name}": F.count_if(valid & cond)
            for name, cond in non_finite.items()
        },
    }


def file_validation_counts(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return validation counts and a ``refused`` flag for each staging file with data rows."""
    aggs = [agg.alias(name) for name, agg in validation_aggregates().items()]
    file_counts = df.groupBy("file_name").agg(*aggs, *extra_aggs)
    return file_counts.withColumn("refused", F.col("blocking_rows") > 0)


def refusals(file_counts: DataFrame) -> DataFrame:
    """Unpivot file counts to one row per rejected ``file_name`` and failing ``column_name``."""
    count_cols = [
        F.col(f"lacking_{name}").alias(name) for name in REQUIRED_NUMERIC_COLUMNS
    ]
    unpivoted = file_counts.unpivot(
        "file_name", count_cols, "column_name", "blocking_rows"
    )
    return unpivoted.filter(F.col("blocking_rows") > 0)


def preflight(listing: DataFrame, headers: DataFrame, staged: DataFrame) -> DataFrame:
    """Return pre-load validation results for every listed staging file, including empty ones."""
    count_cols = ("data_rows", "short_rows", "valid_rows", "blocking_rows")
    return (
        listing.select("file_name")
        .join(headers, "file_name", "left")
        .join(
            file_validation_counts(staged, F.count_if("is_short").alias("short_rows")),
            "file_name",
            "left",
        )
        .select("file_name", "missing_columns", *count_cols, "refused")
        .fillna(
            {
                "missing_columns": len(RECORD_SCHEMA),
                **dict.fromkeys(count_cols, 0),
                "refused": False,
            }
        )
    )


def stage_metrics(
    staged: DataFrame, order: Sequence[str], ledger: DataFrame
) -> DataFrame:
    """Count the rows that each stage of a load would keep and remove."""
    input_counts = staged.agg(
        F.count("*").alias("extract"), F.count_if(is_valid()).alias("clean")
    )
    output_counts = exclude_ids(keep_first(valid_rows(staged), order), ledger).agg(
        F.count("*").alias("deduplicate"), F.count_if(has_destination()).alias("load")
    )
    stages = input_counts.columns + output_counts.columns
    counts = input_counts.unionByName(output_counts, allowMissingColumns=True).agg(
        *(F.max(stage).alias(stage) for stage in stages)
    )
    stage_structs = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.col(stage).alias("rows_out"),
            (F.col(prev_stage) - F.col(stage)).alias("rows_removed"),
        )
        for prev_stage, stage in zip([stages[0], *stages], stages)
    ]
    return counts.select(F.inline(F.array(stage_structs)))


def summarize_duplicates(
    staged: DataFrame, order: Sequence[str], ledger: DataFrame
) -> DataFrame:
    """Return the first row and duplicate statistics for each id that is not in the ledger.

    ``copies`` counts distinct input positions; ``conflicting`` is true if confidences differ.
    """
    confidence = null_if_missing(F.col("confidence"), "double").alias("confidence")
    occurrences = (
        staged.filter(F.col("detection_id") != "")
        .select("detection_id", *order, "source_id", confidence)
        .distinct()
    )
    partly_missing = F.count("confidence").between(1, F.count("*") - 1)
    values_differ = ~F.min("confidence").eqNullSafe(F.max("confidence"))
    summary = occurrences.groupBy("detection_id").agg(
        F.min(F.struct(*order, "source_id", "confidence")).alias("first"),
        F.count("*").alias("copies"),
        (partly_missing | values_differ).alias("conflicting"),
    )
    return exclude_ids(summary, ledger).select(
        "detection_id", "first.*", "copies", "conflicting"
    )


def batch_manifest(new_rows: DataFrame, detections: DataFrame) -> DataFrame:
    """List the video windows receiving new rows, with row counts and batch name collisions."""

    def count_by_window(df: DataFrame, alias: str) -> DataFrame:
        return (
            df.filter(is_named_video())
            .groupBy(*WINDOW_KEY)
            .agg(F.count("*").alias(alias))
        )

    new_counts = count_by_window(new_rows, "new_rows")
    manifest = new_counts.join(
        count_by_window(detections, "loaded_rows"), list(WINDOW_KEY), "left"
    ).select(
        *WINDOW_KEY,
        window_batch_name(F.col("source_id")).alias("batch_name"),
        "new_rows",
        F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"),
    )
    return manifest.withColumn(
        "name_clash", F.expr("count(*) OVER (PARTITION BY batch_name) > 1")
    )


def reconcile(ledger_entries: DataFrame, detections: DataFrame) -> DataFrame:
    """Return the ids that appear in either the ledger or the table, but not both."""
    ledger_counts = ledger_entries.groupBy("detection_id").agg(
        F.count("*").alias("ledger_lines")
    )
    table_ids = detections.select(
        "detection_id", *WINDOW_KEY, F.lit(True).alias("stored")
    )
    in_table = F.col("stored").isNotNull()
    in_ledger = F.col("ledger_lines").isNotNull()
    return (
        ledger_counts.join(table_ids, "detection_id", "full")
        .filter(in_table != in_ledger)
        .select(
            "detection_id",
            F.when(in_table, "table_only").otherwise("ledger_only").alias("status"),
            F.coalesce("ledger_lines", F.lit(0)).alias("ledger_lines"),
            *WINDOW_KEY,
        )
    )


def column_profile(staged: DataFrame) -> DataFrame:
    """Count each record column's missing values among all rows and among valid ones."""
    valid = F.col("valid")
    column_stats = []
    for name, data_type in RECORD_SCHEMA.items():
        missing = null_if_missing(F.col(name), data_type).isNull()
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("total_rows"),
                F.count_if(missing).alias("missing_rows"),
                F.count_if(valid).alias("valid_rows"),
                F.count_if(valid & missing).alias("missing_in_valid"),
            )
        )
    profile = staged.withColumn("valid", is_valid()).agg(
        F.array(column_stats).alias("lines")
    )
    return profile.select(F.inline("lines"))


def hourly_quality(staged: DataFrame) -> DataFrame:
    """Count validation results per hour of ``staged_at``. Also supports streaming input."""
    staged_at = F.col("staged_at")
    # Build the timestamp from its parts because date_trunc would apply the session time zone.
    parts = (F.year(staged_at), F.month(staged_at), F.day(staged_at), F.hour(staged_at))
    hour_start = F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0)).alias("hour_start")
    validated = staged.select(hour_start, verdict().alias("verdict"))
    return validated.groupBy("hour_start").agg(
        F.count("*").alias("total"),
        *(
            F.count_if(F.col("verdict") == reason).alias(reason)
            for reason in REJECTION_REASONS
        ),
        F.count_if(F.col("verdict") == VALID).alias("valid_rows"),
        (F.count_if(F.col("verdict") != VALID) / F.count("*")).alias("reject_share"),
    )
