"""The five standard reports as SQL queries on the catalog table, run individually or combined."""

from pyspark.sql import DataFrame, SparkSession

SORTED_REPORTS = {
    "detections_by_class": """
        SELECT class_name, count(*) AS total_detecciones FROM IDENTIFIER(:table)
        GROUP BY ALL ORDER BY 2 DESC, 1""",
    "persons_per_video": """
        SELECT source_id, count(*) AS total_personas FROM IDENTIFIER(:table)
        WHERE source_type = 'video' AND class_name = 'person'
        GROUP BY ALL ORDER BY 2 DESC, 1""",
    "avg_area_by_class": """
        SELECT class_name, avg(area_pixels) AS area_promedio FROM IDENTIFIER(:table)
        GROUP BY ALL ORDER BY 2 DESC, 1""",
    "colors_by_class": """
        SELECT class_name, dominant_color_name, count(*) AS total FROM IDENTIFIER(:table)
        GROUP BY ALL ORDER BY 1, 3 DESC, 2""",
    "objects_per_window": """
        SELECT source_id, window_10s, count(*) AS total_objetos FROM IDENTIFIER(:table)
        WHERE source_type = 'video'
        GROUP BY ALL ORDER BY 1, 2""",
}

# Compute all five reports in two scans: the class reports are rolled up from counts per class and
# colour, and the video reports from counts per window.
STANDARD_REPORTS = """
    WITH per_color AS (
        SELECT class_name, dominant_color_name, count(*) AS boxes,
               sum(area_pixels) AS area, count(area_pixels) AS areas
        FROM IDENTIFIER(:table)
        GROUP BY ALL
    ), per_window AS (
        SELECT source_id, window_10s, count(*) AS boxes, count_if(class_name = 'person') AS persons
        FROM IDENTIFIER(:table)
        WHERE source_type = 'video'
        GROUP BY ALL
    ), measures AS (
        SELECT class_name AS group_1, dominant_color_name AS group_2,
               if(grouping(dominant_color_name) = 0,
                  map('colors', double(sum(boxes))),
                  map('by_class', sum(boxes), 'avg_area', try_divide(sum(area), sum(areas)))
               ) AS by_report
        FROM per_color
        GROUP BY class_name, ROLLUP (dominant_color_name)
        UNION ALL
        SELECT source_id, string(window_10s),
               if(grouping(window_10s) = 0,
                  map('windows', double(sum(boxes))),
                  if(sum(persons) > 0, map('persons', double(sum(persons))), NULL))
        FROM per_window
        GROUP BY source_id, ROLLUP (window_10s)
    )
    SELECT report, group_1, group_2, measure
    FROM measures LATERAL VIEW explode(by_report) AS report, measure
"""


def run_sorted_report(spark: SparkSession, table_name: str, report: str) -> DataFrame:
    """Run one of the ``SORTED_REPORTS`` against a catalog table."""
    return spark.sql(SORTED_REPORTS[report], args={"table": table_name})


def run_standard_reports(spark: SparkSession, table_name: str) -> DataFrame:
    """Return one row per ``report`` and group, with string grouping keys and one ``measure``."""
    return spark.sql(STANDARD_REPORTS, args={"table": table_name})
