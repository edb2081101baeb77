"""Geospatial column expressions based on a spherical Earth model."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, floor, radians, sin, sqrt

EARTH_RADIUS_METRES = 6_371_000.0


class Point(NamedTuple):
    """A pair of latitude and longitude columns, in degrees."""

    latitude: Column
    longitude: Column

    def is_valid(self) -> Column:
        """Check that both coordinates are in range, excluding (0, 0), which devices report without a GPS fix."""
        in_range = self.latitude.between(-90, 90) & self.longitude.between(-180, 180)
        has_coordinates = self.latitude.isNotNull() & self.longitude.isNotNull()
        return (
            has_coordinates & in_range & ((self.latitude != 0) | (self.longitude != 0))
        )

    def cell(
        self, cells_per_degree: Column | float, prefix: str = "cell"
    ) -> list[Column]:
        """Return the indexes `<prefix>_y` and `<prefix>_x` of the grid cell containing a valid point."""
        return [
            floor(self.latitude * cells_per_degree)
            .try_cast("int")
            .alias(f"{prefix}_y"),
            floor(self.longitude * cells_per_degree)
            .try_cast("int")
            .alias(f"{prefix}_x"),
        ]

    def metres_to(self, other: "Point") -> Column:
        """Compute the great-circle distance with the haversine formula; exactly 0 for identical points."""
        sin_half_dlat = sin(radians(other.latitude - self.latitude) / 2)
        sin_half_dlon = sin(radians(other.longitude - self.longitude) / 2)
        cos_lat_product = cos(radians(self.latitude)) * cos(radians(other.latitude))
        haversine = F.abs(
            sin_half_dlat * sin_half_dlat
            + cos_lat_product * sin_half_dlon * sin_half_dlon
        )
        return (
            2 * EARTH_RADIUS_METRES * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))
        )

    def in_space(self) -> list[Column]:
        """Convert to Earth-centred Cartesian coordinates in metres, avoiding pole and antimeridian edge cases."""
        latitude = radians(self.latitude)
        longitude = radians(self.longitude)
        return [
            EARTH_RADIUS_METRES * cos(latitude) * cos(longitude),
            EARTH_RADIUS_METRES * cos(latitude) * sin(longitude),
            EARTH_RADIUS_METRES * sin(latitude),
        ]


def point(prefix: str = "") -> Point:
    """Build a point from the columns `<prefix>latitude` and `<prefix>longitude`."""
    return Point(col(f"{prefix}latitude"), col(f"{prefix}longitude"))


def begin_point() -> Point:
    """Return the start point of a stored activity."""
    return point("activity_begin_")


def end_point() -> Point:
    """Return the end point of a stored activity."""
    return point("activity_end_")


def cell_centre(cells_per_degree: float, prefix: str = "cell") -> Point:
    """Return the centre of the grid cell indexed by the columns `<prefix>_y` and `<prefix>_x`."""
    return Point(
        (col(f"{prefix}_y") + 0.5) / cells_per_degree,
        (col(f"{prefix}_x") + 0.5) / cells_per_degree,
    )
