"""Size, position and overlap of boxes."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from framelake.schema import CORNER_COLUMNS

# The 3 x 3 grid of frame regions: where each axis is cut, and the names of its parts.
REGION_THRESHOLDS = (0.33, 0.66)
ROW_NAMES = ("top", "middle", "bottom")
COLUMN_NAMES = ("left", "center", "right")


class Box(NamedTuple):
    """The corners of a box, as columns."""

    x_min: Column
    y_min: Column
    x_max: Column
    y_max: Column

    @classmethod
    def of(cls, prefix: str = "") -> "Box":
        """Take the corner columns whose names follow a prefix, such as ``a.`` for a struct's."""
        return cls(*(F.col(prefix + corner) for corner in CORNER_COLUMNS))

    @property
    def width(self) -> Column:
        return self.x_max - self.x_min

    @property
    def height(self) -> Column:
        return self.y_max - self.y_min

    @property
    def area(self) -> Column:
        return self.width * self.height

    @property
    def center_x(self) -> Column:
        return (self.x_min + self.x_max) / 2

    @property
    def center_y(self) -> Column:
        return (self.y_min + self.y_max) / 2

    def shrunk(self, inset: float) -> "Box":
        """Move each edge inwards by a fraction of the box's extent."""
        if not inset:
            return self
        dx, dy = inset * self.width, inset * self.height
        return Box(self.x_min + dx, self.y_min + dy, self.x_max - dx, self.y_max - dy)

    def overlaps(self, other: "Box") -> Column:
        """Tell whether two upright boxes share a positive area. Touching edges do not count."""
        across = (self.x_min < other.x_max) & (other.x_min < self.x_max)
        down = (self.y_min < other.y_max) & (other.y_min < self.y_max)
        return across & down

    def intersection(self, other: "Box") -> "Box":
        """Return the box that two overlapping boxes share."""
        return Box(
            F.greatest(self.x_min, other.x_min),
            F.greatest(self.y_min, other.y_min),
            F.least(self.x_max, other.x_max),
            F.least(self.y_max, other.y_max),
        )

    def union_area(self, other: "Box") -> Column:
        """Return the area that two overlapping boxes cover together."""
        return self.area + other.area - self.intersection(other).area


def position_region(
    x_norm: Column, y_norm: Column, cuts: tuple[float, float] = REGION_THRESHOLDS
) -> Column:
    """Name the grid cell of a point, such as ``top-left``. A cut belongs to the later cell."""

    def part(fraction: Column, names: tuple[str, str, str]) -> Column:
        before_last = F.when(fraction < cuts[0], names[0]).when(
            fraction < cuts[1], names[1]
        )
        return before_last.when(fraction >= cuts[1], names[2])

    return F.concat(part(y_norm, ROW_NAMES), F.lit("-"), part(x_norm, COLUMN_NAMES))


def box_geometry_columns() -> dict[str, Column]:
    """Derive the nine geometry columns of a record from its corners and frame size.

    Those that relate the box to its frame are null unless both frame sides are positive.
    """
    box = Box.of()
    has_frame = (F.col("frame_width") > 0) & (F.col("frame_height") > 0)
    frame_width = F.when(has_frame, F.col("frame_width").cast("bigint"))
    frame_height = F.when(has_frame, F.col("frame_height").cast("bigint"))
    x_norm = box.center_x / frame_width
    y_norm = box.center_y / frame_height
    return {
        "width": box.width,
        "height": box.height,
        "area_pixels": box.area,
        "bbox_area_ratio": box.area / (frame_width * frame_height),
        "center_x": box.center_x,
        "center_y": box.center_y,
        "center_x_norm": x_norm,
        "center_y_norm": y_norm,
        "position_region": position_region(x_norm, y_norm),
    }
