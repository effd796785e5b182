"""End-to-end pipeline that runs detect, load and register in one Spark application."""

from typing import NamedTuple

from framelake.detectors import Detector
from framelake.jobs.detect import stage_detections
from framelake.jobs.load import LoadReport, load_folder
from framelake.sources.catalog import register_table
from framelake.sources.decoders import VideoDecoder
from framelake.sources.ledger import Ledger
from framelake.sources.table import DetectionTable


class PipelineResult(NamedTuple):
    table_name: str
    load: LoadReport


def run_pipeline(
    images_dir: str,
    videos_dir: str,
    staging_dir: str,
    table: DetectionTable,
    ledger: Ledger,
    database: str,
    detector: Detector,
    decoder: VideoDecoder,
    database_location: str | None = None,
) -> PipelineResult:
    """Run the detect, load and register stages in order, stopping at the first failure.

    Reruns are idempotent: unchanged media produces the same ids, so no rows are added.
    """
    stage_detections(
        table.spark, images_dir, videos_dir, staging_dir, detector, decoder
    )
    report = load_folder(staging_dir, table, ledger)
    table_name = register_table(
        table.spark, database, table.location, database_location
    )
    return PipelineResult(table_name, report)
