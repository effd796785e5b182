"""Column expressions for detection ids, batch names and media file names."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from framelake.schema import IMAGE, VIDEO

# File extensions supported by the detection job.
MEDIA_SUFFIXES = {IMAGE: (".jpg", ".jpeg", ".png"), VIDEO: (".mp4", ".avi", ".mov")}

# The batch name for all image rows, and the separator between video name and window index.
IMAGE_BATCH = "images_batch"
WINDOW_INFIX = "_window_"

NON_ASCII = r"[^\x00-\x7F]"

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def stable_id(columns: Sequence[Column | str]) -> Column:
    """Hash named columns into a deterministic 128-bit id, so a box keeps its id across reruns."""
    return F.substring(F.sha2(F.to_json(F.struct(*columns)), 256), 1, 32)


def strip_white_space(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def window_batch_name(source_id: Column) -> Column:
    """Return the batch name for a video window, such as ``clip_1.mp4_window_0``."""
    video_name = F.replace(source_id, F.lit(" "), F.lit("_"))
    return F.concat(video_name, F.lit(WINDOW_INFIX), F.col("window_10s").cast("string"))


def batch_name(source_id: Column) -> Column:
    """Return a row's batch name. All images share one batch; each video window has its own."""
    image_case = F.when(F.col("source_type") == IMAGE, IMAGE_BATCH)
    return image_case.otherwise(window_batch_name(source_id))


def unescape_path(path: Column) -> Column:
    """Percent-decode a path reported by Spark, preserving literal plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def in_subfolder(file_name: Column) -> Column:
    return file_name.contains("/")


def has_suffix(file_name: Column, suffixes: Sequence[str]) -> Column:
    """Check whether a file name ends with one of the suffixes (case-insensitive)."""
    return file_name.rlike(rf"(?i)({'|'.join(map(re.escape, suffixes))})\z")


def is_media_file(source_type: str) -> Column:
    """Check whether ``file_name`` is a top-level file with an extension supported for detection."""
    file_name = F.col("file_name")
    return ~in_subfolder(file_name) & has_suffix(file_name, MEDIA_SUFFIXES[source_type])
