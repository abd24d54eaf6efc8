"""Joining places that lie close to each other.

The sphere is cut into bands as high as the search radius, and each band into columns
at least as wide. A place looks for others in the cells that its circle can touch: few
in its own band and the two beside it, and all around close to a pole. Columns are
counted around the globe, so the date line is a border like any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.skew import spread_join

EARTH_KM = 6371.0
#: Room for rounding at the borders of cells.
_SLACK = 1 + 1e-9


def is_place(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Whether the coordinates are those of a place: null, NaN, values out of range and 0/0 aren't."""
    lat, lon = F.col(latitude), F.col(longitude)
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)), F.lit(False))


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance by the haversine formula; the same in both directions."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), F.lit(2))
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


class _Grid:
    """Cells for searches within ``radius_km``."""

    def __init__(self, radius_km: float):
        self.angle = radius_km / EARTH_KM
        self.height = math.degrees(self.angle) * _SLACK

    def band(self, latitude: Column) -> Column:
        return F.floor((latitude + 90) / self.height).cast("int")

    def _narrowest(self, band: Column) -> Column:
        """Cosine of the latitude of the band's edge that is nearer to a pole."""
        edge = F.greatest(F.abs(band * self.height - 90), F.abs((band + 1) * self.height - 90))
        return F.greatest(F.cos(F.radians(F.least(edge, F.lit(90.0)))), F.lit(1e-12))

    def columns(self, band: Column) -> Column:
        """How many columns the band has."""
        return F.greatest(F.floor(360 * self._narrowest(band) / self.height), F.lit(1)).cast("int")

    def column(self, longitude: Column, band: Column) -> Column:
        """Columns to the east of the date line, not yet wrapped around the globe."""
        return F.floor((longitude + 180) / 360 * self.columns(band)).cast("int")

    def cell(self, latitude: Column, longitude: Column) -> Column:
        band = self.band(latitude)
        return F.struct(band.alias("band"), F.pmod(self.column(longitude, band), self.columns(band)).alias("column"))

    def touched(self, latitude: Column, longitude: Column) -> Column:
        """All cells that may hold a place within the radius."""
        def of_band(band: Column) -> Column:
            sine = math.sin(self.angle / 2) / F.sqrt(F.greatest(F.cos(F.radians(latitude)), F.lit(1e-12)) * self._narrowest(band))
            reach = F.degrees(2 * F.asin(F.least(F.lit(1.0), sine))) * _SLACK
            first, last = self.column(longitude - reach, band), self.column(longitude + reach, band)
            return F.transform(F.sequence(first, F.least(last, first + self.columns(band) - 1)), lambda c: F.struct(
                band.alias("band"), F.pmod(c, self.columns(band)).alias("column")))

        return F.flatten(F.transform(F.sequence(F.lit(-1), F.lit(1)), lambda step: of_band(self.band(latitude) + step)))


def near_pairs(places: DataFrame, others: DataFrame, radius_km: float, also: Sequence[str] = ()) -> DataFrame:
    """Pairs (a, b) of rows of ``places`` and ``others`` at most ``radius_km`` apart, as structs.

    Both have latitude and longitude, which must be those of places. Rows also have to
    agree in the columns ``also``. Each pair comes once; rows of a crowded cell are
    spread over several tasks.
    """
    grid, keys = _Grid(radius_km), ["_cell", *also]
    lat, lon = F.col("latitude"), F.col("longitude")
    a = places.select(*also, F.struct("*").alias("a"), F.explode(grid.touched(lat, lon)).alias("_cell"))
    b = others.select(*also, F.struct("*").alias("b"), grid.cell(lat, lon).alias("_cell"))
    return spread_join(a, b, keys, "a").where(distance_km(
        F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude")) <= radius_km).select("a", "b")
