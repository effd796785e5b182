"""Command-line interface. Run with ``python -m framelake <command>`` or through spark-submit."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from framelake import storage
from framelake.jobs import detect, end_to_end, load, maintenance, sync
from framelake.operators import (
    accounting,
    audit,
    profiles,
    reports,
    scenes,
    sketches,
    sql_reports,
    suppression,
    timeline,
    tracking,
    trends,
)
from framelake.session import build_session
from framelake.sources.catalog import register_table, table_name
from framelake.sources.ledger import Ledger, read_text_ledger
from framelake.sources.staging import (
    list_writer_artifacts,
    list_staging_files,
    read_staging,
)
from framelake.sources.table import MIN_BUCKETS, DetectionTable
from framelake.sources.window_batches import WindowBatches
from framelake.streaming import ingest
from framelake.streaming.runner import await_queries

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    report.__name__: report
    for report in (
        reports.detections_by_class,
        reports.persons_per_video,
        reports.avg_area_by_class,
        reports.colors_by_class,
        reports.objects_per_window,
        reports.detections_by_source,
        reports.detections_by_source_type,
        reports.detections_by_region,
        reports.detection_cube,
        profiles.box_metrics,
        profiles.center_heatmap,
        profiles.threshold_sweep,
        profiles.top_detections,
        trends.daily_ingestion,
        trends.weekly_class_drift,
        timeline.video_summary,
        timeline.window_timeline,
        timeline.busiest_windows,
        timeline.peak_persons,
        timeline.presence_intervals,
        scenes.class_cooccurrence,
        scenes.person_object_overlaps,
        scenes.crowd_groups,
        suppression.suppress_duplicates,
        tracking.object_tracks,
        tracking.unique_persons,
        tracking.region_flows,
        sketches.box_quantiles,
        sketches.class_reach,
        audit.derived_column_problems,
    )
}


def plug_in(name: str) -> Any:
    """Build a detector or decoder by importing and calling a ``module:factory`` reference."""
    module_name, _, factory_name = name.partition(":")
    try:
        factory = getattr(importlib.import_module(module_name), factory_name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"{name} is no module:factory ({error})"
        ) from error
    return factory()


OPTIONS: dict[str, dict[str, Any]] = {
    "--images": {"required": True, "help": "folder of image files"},
    "--videos": {"required": True, "help": "folder of video files"},
    "--staging": {
        "required": True,
        "help": "folder of staging CSV files, or one file to load",
    },
    "--table": {"required": True, "help": "location of the detection table"},
    "--ledger": {"required": True, "help": "location of the ledger of processed ids"},
    "--database": {
        "required": True,
        "help": "catalog database for the table 'detections'",
    },
    "--source": {"required": True, "help": "what to read"},
    "--target": {"required": True, "help": "new folder to write"},
    "--progress": {
        "required": True,
        "help": "folder in which the stream saves its progress",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; else drain and stop"
    },
    "--buckets": {
        "type": int,
        "default": MIN_BUCKETS,
        "help": "buckets of a new table; allow one per 100 million rows",
    },
    "--as-windows": {"action": "store_true", "help": "store window batches at --table"},
    "--detector": {
        "type": plug_in,
        "required": True,
        "help": "module:factory, such as framelake.detectors.foreground:ForegroundDetector",
    },
    "--decoder": {
        "type": plug_in,
        "default": "framelake.sources.decoders:OpenCvDecoder",
        "help": "module:factory (default: %(default)s)",
    },
    "name": {"choices": REPORTS, "metavar": "name", "help": "one of: %(choices)s"},
    "report": {"choices": sql_reports.SORTED_REPORTS},
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--show": {"type": int, "default": 50, "help": "rows to print without --output"},
}

_DETECTION_OPTIONS = ("--images", "--videos", "--staging", "--detector", "--decoder")
_STORAGE_OPTIONS = ("--table", "--ledger", "--buckets")
_OUTPUT_OPTIONS = ("--output", "--show")
_STREAM_OPTIONS = ("--progress", "--every")


def _detect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Detect objects in the media folders and overwrite the staging CSV."""
    detect.stage_detections(
        spark, args.images, args.videos, args.staging, args.detector, args.decoder
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load new rows from the staging CSV. Exits with status 1 if any files were rejected."""
    job = load.load_file if storage.is_file(spark, args.staging) else load.load_folder
    return _print_load(job(args.staging, *_open_stores(spark, args)))


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh detections for media files that are new or whose content or model has changed."""
    table = DetectionTable(spark, args.table, args.buckets)
    result = sync.sync_media(
        args.images, args.videos, table, args.detector, args.decoder
    )
    print(f"{result.changed_files} files were detected anew")


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the table and its partitions in the catalog."""
    print(register_table(spark, args.database, args.table))


def _run_all(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the detect, load and register stages."""
    folders = (args.images, args.videos, args.staging)
    plugins = (args.detector, args.decoder)
    result = end_to_end.run_pipeline(
        *folders, *_open_stores(spark, args), args.database, *plugins
    )
    return _print_load(result.load)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on the table."""
    _write_or_show(REPORTS[args.name](_read_existing_table(spark, args.table)), args)


def _sql_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a standard SQL report on the table registered in a database."""
    _write_or_show(
        sql_reports.run_sorted_report(spark, table_name(args.database), args.report),
        args,
    )


def _leftovers(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the marker, checksum and incomplete files in staging that the load job ignores."""
    _write_or_show(list_writer_artifacts(spark, args.staging), args)


def _skipped(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the media files that detection skips or only partially reads."""
    _write_or_show(
        detect.find_skipped_files(spark, args.images, args.videos, args.decoder), args
    )


def _preflight(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the staging files without loading them."""
    files = read_staging(spark, args.staging)
    listing_df = list_staging_files(spark, args.staging)
    _write_or_show(accounting.preflight(listing_df, files.headers, files.rows), args)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table, window batches or any Parquet detections into a table of large files."""
    if storage.count_children(spark, args.source, "batch_name=*"):
        source_df = WindowBatches(spark, args.source).read()
    else:
        source_df = spark.read.parquet(storage.escape_glob(args.source))
    result = maintenance.compact(source_df, args.target)
    print(
        f"{result.rows} rows: {result.files_before} files before, {result.files_after} after"
    )


def _export_windows(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the table as one batch for all images and one batch per video window."""
    if storage.exists(spark, args.target):
        raise SystemExit(f"{args.target} exists already.")
    WindowBatches(spark, args.target).append(_read_existing_table(spark, args.table))


def _import_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import ids into the ledger from a text file with one id per line."""
    Ledger(spark, args.ledger).add(read_text_ledger(spark, args.source))


def _watch_media(spark: SparkSession, args: argparse.Namespace) -> None:
    """Detect objects in media files as they arrive."""
    folders = (args.images, args.videos, args.staging)
    plugins = (args.detector, args.decoder)
    await_queries(
        spark,
        ingest.start_detection(spark, *folders, *plugins, args.progress, args.every),
    )


def _watch_staging(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load staging files as they arrive."""
    query = ingest.start_load(
        args.staging, *_open_stores(spark, args), args.progress, args.every
    )
    await_queries(spark, [query])


COMMANDS = {
    "detect": (_detect, _DETECTION_OPTIONS),
    "load": (_load, ("--staging", *_STORAGE_OPTIONS, "--as-windows")),
    "register": (_register, ("--database", "--table")),
    "run-all": (_run_all, (*_DETECTION_OPTIONS, *_STORAGE_OPTIONS, "--database")),
    "report": (_report, ("name", "--table", *_OUTPUT_OPTIONS)),
    "sql-report": (_sql_report, ("report", "--database", *_OUTPUT_OPTIONS)),
    "sync": (
        _sync,
        ("--images", "--videos", "--detector", "--decoder", "--table", "--buckets"),
    ),
    "leftovers": (_leftovers, ("--staging", *_OUTPUT_OPTIONS)),
    "skipped": (_skipped, ("--images", "--videos", "--decoder", *_OUTPUT_OPTIONS)),
    "preflight": (_preflight, ("--staging", *_OUTPUT_OPTIONS)),
    "compact": (_compact, ("--source", "--target")),
    "export-windows": (_export_windows, ("--table", "--target")),
    "import-ledger": (_import_ledger, ("--source", "--ledger")),
    "watch-media": (_watch_media, (*_DETECTION_OPTIONS, *_STREAM_OPTIONS)),
    "watch-staging": (
        _watch_staging,
        ("--staging", *_STORAGE_OPTIONS, "--as-windows", *_STREAM_OPTIONS),
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="framelake", description="Object-detection analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("framelake").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    return handler(spark or build_session(f"framelake {args.command}"), args) or 0


def _open_stores(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[load.Destination, Ledger]:
    ledger = Ledger(spark, args.ledger)
    if getattr(args, "as_windows", False):
        return WindowBatches(spark, args.table), ledger
    return DetectionTable(spark, args.table, args.buckets), ledger


def _read_existing_table(spark: SparkSession, location: str) -> DataFrame:
    table = DetectionTable(spark, location)
    if not table.exists():
        raise SystemExit(f"There is no detection table at {location}.")
    return table.read()


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _print_load(report: load.LoadReport) -> int:
    print(report)
    if report.rows_refused:
        print("Some of the refused files; the command preflight lists them all:")
        report.refusals.show(truncate=False)
    return 1 if report.rows_refused else 0
