"""A scratch workspace for running jobs without modifying the input dataset."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake import storage
from framelake.detectors.onnx import EndToEndDetector
from framelake.sources import catalog
from framelake.sources.dataset import read_table
from framelake.sources.folders import unpack_files
from framelake.sources.ledger import Ledger, extract_ledger_ids
from framelake.sources.table import DetectionTable, compute_bucket_count


class Workspace:
    """A new scratch folder on shared storage with its own table, ledger and database."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._data_dir = data_dir
        self._root = storage.new_scratch_path(spark, "work")
        self.database = f"framelake_{uuid.uuid4().hex}"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self._data_dir, name)

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def unpack(self, name: str) -> str:
        """Extract one of the dataset's packed file tables and return the output folder."""
        return unpack_files(self.read(name), self.path(name))

    def oldest_and_newest_model(self) -> list[EndToEndDetector]:
        """Extract the lowest and highest versions in ``model_files`` and return their detectors.

        Returns an empty list if the table is empty.
        """
        models_df = self.read("model_files")
        model_info = F.struct("version", "class_names")
        min_max_models = list(
            filter(None, models_df.agg(F.min(model_info), F.max(model_info)).first())
        )
        selected_df = models_df.filter(
            F.col("version").isin([version for version, _ in min_max_models])
        )
        files_df = selected_df.select(
            F.col("version").cast("string").alias("file_name"), "content"
        )
        folder = unpack_files(files_df, self.path("models"))
        return [
            EndToEndDetector(f"{folder}/{version}", dict(enumerate(names)))
            for version, names in min_max_models
        ]

    def empty_table(self, expected_rows: int = 0) -> DetectionTable:
        return DetectionTable(
            self.spark, self.path("table"), compute_bucket_count(expected_rows)
        )

    def empty_ledger(self) -> Ledger:
        return Ledger(self.spark, self.path("ledger"))

    def copy_of_table(self) -> DetectionTable:
        detections_df = self.read("detections")
        table = self.empty_table(detections_df.count())
        table.append(detections_df)
        return table

    def copy_of_ledger(self) -> Ledger:
        ledger = self.empty_ledger()
        ledger.append(extract_ledger_ids(self.read("processed_ids")))
        return ledger

    def register(self, table: DetectionTable) -> str:
        return catalog.register_table(
            self.spark, self.database, table.location, self.path("db")
        )
