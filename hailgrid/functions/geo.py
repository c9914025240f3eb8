"""Geospatial helpers: the city bounding box, spatial grids, and planar distance and bearing."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    degrees,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    when,
)

from hailgrid.functions import ColumnOrName, as_column, floor_div

# Kilometres per degree at latitude 40.75, the centre of the default city.
KM_PER_DEGREE_LON = 84.237
KM_PER_DEGREE_LAT = 111.195


def _as_double(value: ColumnOrName) -> Column:
    return as_column(value).cast("double")


@dataclass(frozen=True)
class CityGrid:
    """An inclusive bounding box in degrees, with a fine grid of cells and a coarse grid of blocks.

    The defaults are binary fractions, so every cell edge and centre is exactly representable as a float.
    """

    west: float = -74.25
    south: float = 40.5
    east: float = -73.625
    north: float = 41.0
    cells_per_degree: float = 512
    blocks_per_degree: float = 32

    def __post_init__(self):
        if not (self.west < self.east and self.south < self.north):
            raise ValueError("a city needs west < east and south < north")

    def contains(self, lon: ColumnOrName, lat: ColumnOrName) -> Column:
        """Check whether a point is in the bounding box. NaN yields false; nulls follow SQL three-valued logic."""
        return as_column(lon).between(self.west, self.east) & as_column(lat).between(
            self.south, self.north
        )

    @property
    def cells(self) -> "Grid":
        return Grid(self, self.cells_per_degree)

    @property
    def blocks(self) -> "Grid":
        return Grid(self, self.blocks_per_degree)


@dataclass(frozen=True)
class Grid:
    """A uniform grid with row-major cell IDs from the south-west. The last column and row include the city boundary."""

    city: CityGrid
    per_degree: float

    @property
    def width(self) -> int:
        return math.ceil((self.city.east - self.city.west) * self.per_degree)

    @property
    def height(self) -> int:
        return math.ceil((self.city.north - self.city.south) * self.per_degree)

    @property
    def size(self) -> int:
        return self.width * self.height

    def locate(self, lon: ColumnOrName, lat: ColumnOrName) -> Column:
        """Return the ID of the grid cell containing the point, or null if it is outside the city."""
        x = least(
            floor((_as_double(lon) - self.city.west) * self.per_degree),
            lit(self.width - 1),
        )
        y = least(
            floor((_as_double(lat) - self.city.south) * self.per_degree),
            lit(self.height - 1),
        )
        return when(self.city.contains(lon, lat), (y * self.width + x).cast("int"))

    def x(self, cell_id: ColumnOrName) -> Column:
        return as_column(cell_id) % self.width

    def y(self, cell_id: ColumnOrName) -> Column:
        return floor_div(cell_id, self.width).cast("int")

    def lon_at(self, x: Column) -> Column:
        """Return the longitude ``x`` grid cells east of the western boundary."""
        return (x / self.per_degree + self.city.west).cast("float")

    def lat_at(self, y: Column) -> Column:
        """Return the latitude ``y`` grid cells north of the southern boundary."""
        return (y / self.per_degree + self.city.south).cast("float")


def is_finite_point(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Return false if either coordinate is null, NaN or infinite."""
    return coalesce((F.abs(lon) < math.inf) & (F.abs(lat) < math.inf), lit(False))


def _offsets_km(*coords: ColumnOrName) -> tuple[Column, Column]:
    from_lon, from_lat, to_lon, to_lat = map(_as_double, coords)
    return (to_lon - from_lon) * KM_PER_DEGREE_LON, (
        to_lat - from_lat
    ) * KM_PER_DEGREE_LAT


def distance_km(
    lon: ColumnOrName, lat: ColumnOrName, to_lon: ColumnOrName, to_lat: ColumnOrName
) -> Column:
    east_km, north_km = _offsets_km(lon, lat, to_lon, to_lat)
    return sqrt(east_km * east_km + north_km * north_km)


def bearing(
    lon: ColumnOrName, lat: ColumnOrName, to_lon: ColumnOrName, to_lat: ColumnOrName
) -> Column:
    """Return the bearing in integer degrees clockwise from north (0 to 359), or 0 for identical points."""
    east_km, north_km = _offsets_km(lon, lat, to_lon, to_lat)
    return pmod(floor(degrees(atan2(east_km, north_km))), 360).cast("int")


def bounding_box(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Aggregate a group of points into a ``(west, south, east, north)`` bounding box struct."""
    return struct(
        F.min(lon).alias("west"),
        F.min(lat).alias("south"),
        F.max(lon).alias("east"),
        F.max(lat).alias("north"),
    )


def merge_bounding_boxes(box: ColumnOrName) -> Column:
    """Aggregate a group of bounding boxes into the smallest box that encloses them all."""
    edge_aggs = {"west": F.min, "south": F.min, "east": F.max, "north": F.max}
    return struct(
        *(
            agg_func(as_column(box)[edge]).alias(edge)
            for edge, agg_func in edge_aggs.items()
        )
    )


def distance_to_box_km(
    lon: ColumnOrName, lat: ColumnOrName, box: ColumnOrName
) -> Column:
    """Return the minimum distance to a bounding box, a lower bound on the distance to any point inside it."""
    box = as_column(box)
    nearest_lon = greatest(box["west"], least(box["east"], lon))
    nearest_lat = greatest(box["south"], least(box["north"], lat))
    return distance_km(lon, lat, nearest_lon, nearest_lat)
