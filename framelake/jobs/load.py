"""Incremental load of staged rows into the detection table and the ledger.

A load appends rows first and records their ids afterwards. It skips ids already in the ledger and
does not append those already in the table, so retrying an interrupted run writes only the missing
data. Rows are deduplicated by id and never filtered by age, so late data is always accepted.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake import storage
from framelake.functions.validity import REQUIRED_NUMERIC_COLUMNS, has_destination
from framelake.operators.accounting import (
    validation_aggregates,
    file_validation_counts,
    refusals,
)
from framelake.operators.bloom import prefilter_by_ids
from framelake.operators.cleaning import first_valid_rows, keep_first, valid_rows
from framelake.operators.joins import broadcast_if_small, estimate_row_bytes
from framelake.schema import DETECTION_SCHEMA, RECORD_SCHEMA
from framelake.sources.ledger import Ledger
from framelake.sources.staging import StagingFiles, read_staging
from framelake.sources.table import DetectionTable
from framelake.sources.window_batches import WindowBatches

logger = logging.getLogger(__name__)

FILE_ORDER = ("modified_at", "file_name", "line_no")

Destination = DetectionTable | WindowBatches


class UnloadableRowsError(ValueError):
    """Raised before any write when valid rows are missing a frame number, class or timestamp."""


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a single load.

    ``rows_read`` is the sum of ``rows_refused``, both ``removed_by_*`` counts and ``ids_recorded``.
    ``rows_appended`` is lower than ``ids_recorded`` when rows have no destination or were already
    written by an interrupted run.
    """

    rows_read: int
    removed_by_cleaning: int
    removed_by_deduplication: int
    ids_recorded: int
    rows_appended: int
    rows_refused: int = 0
    # One row per rejected file and failing column: file_name, column_name, blocking_rows.
    refusals: DataFrame | None = field(default=None, repr=False, compare=False)


@dataclass(frozen=True)
class PreparedLoad:
    """A load with its new ids checkpointed to shared storage and both writes still pending."""

    new_ids: DataFrame
    new_rows: DataFrame
    table: Destination
    ledger: Ledger
    report: LoadReport

    def write_rows(self) -> None:
        if self.report.rows_appended:
            self.table.append(self.new_rows)

    def record_ids(self) -> None:
        if self.report.ids_recorded:
            self.ledger.append(self.new_ids)

    def commit(self) -> LoadReport:
        self.write_rows()
        self.record_ids()
        logger.info("Loaded %s: %s", self.table.location, self.report)
        return self.report


def load_folder(
    staging: str, table: Destination, ledger: Ledger, manifest: DataFrame | None = None
) -> LoadReport:
    """Load new rows from all CSV files under the ``staging`` folder, recursively.

    A ``manifest`` of ``file_name`` and ``modified_at`` overrides the file modification times.
    """
    return load_files(read_staging(table.spark, staging, manifest), table, ledger)


def load_file(path: str, table: Destination, ledger: Ledger) -> LoadReport:
    """Load new rows from one CSV file, or raise :class:`UnloadableRowsError` before any write."""
    if not storage.is_file(table.spark, path):
        raise FileNotFoundError(f"There is no file at {path}.")
    rows = read_staging(table.spark, path, with_leftovers=True).rows
    return load_rows(storage.materialize(rows), ["line_no"], table, ledger)


def load_files(files: StagingFiles, table: Destination, ledger: Ledger) -> LoadReport:
    """Load CSV files, oldest first. A file with any unloadable row is rejected entirely."""
    # Materializing the parsed rows is cheaper than reparsing them on every subsequent pass.
    rows = storage.materialize(files.rows.select(*FILE_ORDER, *RECORD_SCHEMA))
    is_rejected = F.col("refused")
    file_counts = file_validation_counts(rows)
    file_counts, totals = storage.checkpoint_with_metrics(
        file_counts,
        **{
            name: F.sum(F.when(~is_rejected, F.col(name)))
            for name in validation_aggregates()
        },
        refused_files=F.count_if(is_rejected),
        refused_rows=F.sum(F.when(is_rejected, F.col("data_rows"))),
        refused_bytes=F.sum(F.when(is_rejected, estimate_row_bytes(file_counts))),
    )
    if totals["refused_rows"]:
        logger.warning(
            "Refused %(refused_files)d files with %(refused_rows)d rows.", totals
        )
        rejected = file_counts.filter(is_rejected).select("file_name")
        rows = rows.join(
            broadcast_if_small(rejected, totals["refused_bytes"]), "file_name", "anti"
        )

    prepared = _prepare(rows, FILE_ORDER, table, ledger, totals)
    report = replace(
        prepared.report,
        rows_read=totals["data_rows"] + totals["refused_rows"],
        rows_refused=totals["refused_rows"],
        refusals=refusals(file_counts),
    )
    return replace(prepared, report=report).commit()


def load_rows(
    staged: DataFrame, order: Sequence[str], table: Destination, ledger: Ledger
) -> LoadReport:
    """Load parsed rows, deduplicating by id and keeping the first valid row by ``order``."""
    return prepare_load(staged, order, table, ledger).commit()


def prepare_load(
    staged: DataFrame, order: Sequence[str], table: Destination, ledger: Ledger
) -> PreparedLoad:
    """Compute the rows and ids to write, without modifying the table or the ledger."""
    return _prepare(staged, order, table, ledger, require_loadable(staged))


def require_loadable(staged: DataFrame) -> dict[str, int]:
    """Return validation counts for the staged rows, or raise :class:`UnloadableRowsError`."""
    totals = (
        staged.agg(
            *(expr.alias(name) for name, expr in validation_aggregates().items())
        )
        .first()
        .asDict()
    )
    invalid_columns = [
        name for name in REQUIRED_NUMERIC_COLUMNS if totals[f"lacking_{name}"]
    ]
    if invalid_columns:
        raise UnloadableRowsError(
            f"{totals['blocking_rows']} valid rows have no finite {' or '.join(invalid_columns)}."
        )
    return totals


def _prepare(
    staged: DataFrame,
    order: Sequence[str],
    table: Destination,
    ledger: Ledger,
    totals: Mapping[str, int],
) -> PreparedLoad:
    ledger_ids = ledger.read().withColumn("recorded", F.lit(True))
    table_ids = table.read().select("detection_id", F.lit(False).alias("recorded"))
    staged_ids = valid_rows(staged).select("detection_id")
    history = prefilter_by_ids(
        ledger_ids.unionByName(table_ids), staged_ids, totals["valid_rows"]
    )
    existing_ids = history.groupBy("detection_id").agg(
        F.bool_or("recorded").alias("recorded")
    )

    is_unseen = F.col("recorded").isNull()
    new_ids = (
        keep_first(valid_rows(staged), order)
        .join(existing_ids, "detection_id", "left")
        .filter(is_unseen | ~F.col("recorded"))
        .select("detection_id", (is_unseen & has_destination()).alias("to_append"))
    )
    # Checkpoint the ids: the writes change which ids are new, so they must not be recomputed.
    new_ids, metrics = storage.checkpoint_with_metrics(
        new_ids,
        to_append=F.count_if("to_append"),
        bytes=F.sum(estimate_row_bytes(new_ids)),
    )
    append_ids = broadcast_if_small(new_ids.filter("to_append"), metrics["bytes"])
    new_rows = first_valid_rows(
        valid_rows(staged).join(append_ids, "detection_id", "semi"), order
    )
    report = LoadReport(
        rows_read=totals["data_rows"],
        removed_by_cleaning=totals["data_rows"] - totals["valid_rows"],
        removed_by_deduplication=totals["valid_rows"] - metrics["rows"],
        ids_recorded=metrics["rows"],
        rows_appended=metrics["to_append"],
    )
    return PreparedLoad(
        new_ids, new_rows.select(*DETECTION_SCHEMA), table, ledger, report
    )
