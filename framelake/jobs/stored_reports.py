"""Materialized reports that are updated incrementally from new rows.

``merge`` takes a version, which must increase with each load, and rows not included in any earlier
version. It is idempotent: merging the same version again is a no-op.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake import storage
from framelake.functions.timing import round_down
from framelake.functions.validity import is_named_video
from framelake.operators.joins import materialize_join_side
from framelake.operators.reports import count_by
from framelake.operators.spans import merge_spans
from framelake.operators.timeline import PRESENCE_GAP, single_frame_spans
from framelake.schema import WINDOW_KEY
from framelake.sources.report_table import ReportTable

# New frames are aggregated into one range per chunk of this many frames.
_FRAMES_PER_CHUNK = 2**16


class WindowReport:
    """Detection counts per video and window."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        schema = {
            "source_id": "string",
            "window_10s": "bigint",
            "total_objetos": "bigint",
        }
        self._table = ReportTable(spark, location, schema, WINDOW_KEY)

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, version: int, new_rows: DataFrame) -> None:
        counts = count_by(
            new_rows.filter(is_named_video()), *WINDOW_KEY, name="total_objetos"
        )
        self._table.add(version, counts)

    def compared_with(self, snapshot: DataFrame) -> DataFrame:
        """Read the report with each window's ``merge_action`` since an earlier ``snapshot``."""
        previous_count = F.col("before")
        action = (
            F.when(previous_count.isNull(), "inserted")
            .when(previous_count < F.col("total_objetos"), "updated")
            .otherwise("unchanged")
        )
        joined = self.read().join(
            snapshot.toDF(*WINDOW_KEY, "before"), list(WINDOW_KEY), "left"
        )
        return joined.withColumn("merge_action", action).drop("before")


class ClassReport:
    """Detection count, mean area and most frequent colour per class.

    Means and modes are not additive, so sums per class and colour are stored alongside the report.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        key_schema = {"class_name": "string", "dominant_color_name": "string"}
        sums_schema = {
            **key_schema,
            "boxes": "bigint",
            "area": "double",
            "areas": "bigint",
        }
        report_schema = {
            "class_name": "string",
            "total_detecciones": "bigint",
            "area_promedio": "double",
            "top_color": "string",
        }
        self._sums = ReportTable(
            spark, f"{location}/sums", sums_schema, list(key_schema)
        )
        self._report = ReportTable(
            spark, f"{location}/report", report_schema, ["class_name"]
        )

    def read(self) -> DataFrame:
        return self._report.read()

    def merge(self, version: int, new_rows: DataFrame) -> None:
        increments = new_rows.groupBy(*self._sums.keys).agg(
            F.count("*").alias("boxes"),
            F.sum("area_pixels").alias("area"),
            F.count("area_pixels").alias("areas"),
        )
        self._sums.add(version, increments)
        color = F.col("dominant_color_name")
        color_sort_key = F.when(color.isNotNull(), F.struct(-F.col("boxes"), color))
        per_class = self._sums.read().groupBy("class_name")
        report = per_class.agg(
            F.sum("boxes").alias("total_detecciones"),
            F.try_divide(F.sum("area"), F.sum("areas")).alias("area_promedio"),
            F.min(color_sort_key)["dominant_color_name"].alias("top_color"),
        )
        self._report.replace(version, report)


class PersonIntervals:
    """The frame intervals of each video in which people are detected."""

    def __init__(
        self, spark: SparkSession, location: str, max_gap: int = PRESENCE_GAP
    ) -> None:
        numeric_columns = dict.fromkeys(
            ["first_frame", "last_frame", "frames"], "bigint"
        )
        schema = {"source_id": "string", **numeric_columns}
        self._table = ReportTable(spark, location, schema, ["source_id", "first_frame"])
        self._max_gap = max_gap

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, version: int, new_frames: DataFrame) -> None:
        """Add distinct ``source_id`` and ``frame_number`` pairs, merging intervals they connect."""
        existing = storage.checkpoint(self.within_reach(new_frames))
        spans = existing.unionByName(single_frame_spans(new_frames, "source_id"))
        merged = merge_spans(spans, ["source_id"], self._max_gap, {"frames": F.sum})
        updated = storage.checkpoint(merged)
        changed = updated.join(existing, updated.columns, "left_anti")
        superseded = existing.join(updated, list(self._table.keys), "left_anti")
        self._table.upsert(version, changed, deleted=superseded)

    def within_reach(self, frames: DataFrame) -> DataFrame:
        """Read only the intervals near ``frames``, skipping the rest of a long video.

        Intervals only grow, so if an old version matches the range filter, so does the latest.
        """
        chunk = round_down(F.col("frame_number"), _FRAMES_PER_CHUNK).alias("stretch")
        first = F.min("frame_number")
        last = F.max("frame_number")
        gap = F.lit(self._max_gap)
        search_ranges = frames.groupBy("source_id", chunk).agg(
            F.coalesce(F.try_subtract(first, gap), F.lit(-(2**63))).alias("reach_from"),
            F.coalesce(F.try_add(last, gap), F.lit(2**63 - 1)).alias("reach_to"),
        )
        return self._table.read(
            materialize_join_side(search_ranges)[0],
            F.col("last_frame") >= F.col("reach_from"),
            F.col("first_frame") <= F.col("reach_to"),
        )
