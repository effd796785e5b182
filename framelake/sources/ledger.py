"""Ledger of detection ids processed by previous loads, whether or not their rows were stored."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake import storage
from framelake.functions.naming import strip_white_space

_SCHEMA = "detection_id string"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Trim whitespace from text ledger lines and drop blank ones. Duplicates are kept."""
    stripped = lines.select(
        strip_white_space(F.col("detection_id")).alias("detection_id")
    )
    return stripped.filter(F.col("detection_id") != "")


def extract_ledger_ids(lines: DataFrame) -> DataFrame:
    """Return the distinct ids from text ledger lines."""
    return clean_lines(lines).distinct()


def read_text_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Read distinct ids from a text file or folder. A missing path returns an empty DataFrame."""
    if not storage.exists(spark, location):
        return storage.empty(spark, _SCHEMA)
    lines = spark.read.text(storage.escape_glob(location), lineSep="\n")
    return extract_ledger_ids(lines.toDF("detection_id"))


@dataclass(frozen=True)
class Ledger:
    """An append-only Parquet table of unique ids, stored exactly as they were staged."""

    spark: SparkSession
    location: str

    def read(self) -> DataFrame:
        return storage.read_parquet_or_empty(self.spark, self.location, _SCHEMA)

    def append(self, new_ids: DataFrame) -> None:
        """Append ids. The caller must ensure they are distinct and not already in the ledger."""
        storage.create_append_writer(new_ids.select("detection_id")).parquet(
            self.location
        )

    def add(self, ids: DataFrame) -> None:
        """Deduplicate ``ids`` and append those not already in the ledger."""
        distinct_ids = ids.select("detection_id").distinct()
        self.append(distinct_ids.join(self.read(), "detection_id", "left_anti"))
