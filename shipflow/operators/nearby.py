"""Exact nearest neighbour on a sphere, found by joining cells.

The sphere is cut into bands of latitude, each band into cells of about the
search radius. A point asks only the cells that its radius touches, so the
join is by equality. The search starts with a small radius and widens it only
for points that have found nothing yet: where points are dense, few are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipflow.session import materialize

EARTH_KM = 6371.0
STEPS = 4  # radii tried, each this many times the one before
_SLACK_KM = 0.002


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance of two points given in degrees (haversine formula)."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(x) for x in (lat_a, lon_a, lat_b, lon_b))
    chord = F.sin((lat_b - lat_a) / 2) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(chord), F.lit(1.0)))


class _Cells:
    """Cells whose sides are at least a radius long."""

    def __init__(self, radius_km: float) -> None:
        self.reach = math.degrees(radius_km / EARTH_KM)
        self.bands = max(1, math.floor(180 / self.reach))

    def band(self, lat: Column) -> Column:
        return F.floor((F.least(F.greatest(lat, F.lit(-90.0)), F.lit(90.0)) + 90) * (self.bands / 180)).cast("int")

    def per_band(self, band: Column) -> Column:
        """Cells around a band: fewer toward the poles, where a degree of longitude is short."""
        edge = F.least(F.abs(band * (180 / self.bands) - 90), F.abs((band + 1) * (180 / self.bands) - 90))
        return F.greatest(F.floor(F.cos(F.radians(edge)) * (360 / self.reach)), F.lit(1)).cast("int")

    def cell(self, lon: Column, count: Column) -> Column:
        return F.floor((lon + 180) * count / 360).cast("int")

    def lent(self, points: DataFrame) -> DataFrame:
        """Each point in its own cell."""
        band = self.band(F.col("from_lat"))
        count = self.per_band(band)
        return points.withColumns({"band": band, "cell": F.pmod(self.cell(F.col("from_lon"), count), count)})

    def asked(self, points: DataFrame) -> DataFrame:
        """Each point in every cell that its radius touches, across the 180-degree meridian too."""
        band = F.explode(F.sequence(self.band(F.col("lat") - self.reach), self.band(F.col("lat") + self.reach)))
        # How far the radius reaches east and west; around a pole, everywhere.
        sine = F.sin(F.radians(F.lit(self.reach))) / F.cos(F.radians("lat"))
        polar = F.abs("lat") + self.reach >= 90
        spread = F.when(polar, F.lit(180.0)).otherwise(F.degrees(F.asin(F.least(sine, F.lit(1.0)))))
        count = self.per_band(F.col("band"))
        first, last = (self.cell(F.col("lon") + side, count) for side in (-spread, spread))
        cells = F.transform(F.sequence(first, F.least(last, first + count - 1)), lambda cell: F.pmod(cell, count))
        return points.withColumn("band", band).withColumn("cell", F.explode(cells))


def nearest(points: DataFrame, lenders: DataFrame, max_km: float) -> DataFrame:
    """For each point (lat, lon) the nearest lender (from_lat, from_lon) at most `max_km` away, and distance_km.

    Distances equal to the metre are ties: the lower from_lat wins, then the
    lower from_lon. Points without a lender in reach give no row.
    """
    left, found = points.select("lat", "lon").distinct(), None
    lenders = lenders.select("from_lat", "from_lon").distinct()
    for step in reversed(range(STEPS)):
        radius = max_km / STEPS**step
        cells = _Cells(radius + _SLACK_KM)
        pairs = cells.asked(left).join(cells.lent(lenders), ["band", "cell"])
        distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("from_lat"), F.col("from_lon"))
        pairs = pairs.withColumn("distance_km", distance).filter(F.col("distance_km") <= min(radius + _SLACK_KM, max_km))
        best = F.min(F.struct(F.round(F.col("distance_km") * 1000).alias("metres"), "from_lat", "from_lon", "distance_km"))
        # What lies farther than the radius could tie with points that were not looked at.
        near = pairs.groupBy("lat", "lon").agg(best.alias("best")).filter((F.col("best.metres") <= radius * 1000) | F.lit(step == 0))
        near = materialize(near.select("lat", "lon", "best.from_lat", "best.from_lon", "best.distance_km"), "nearby")
        found = near if found is None else found.unionByName(near)
        left = left.join(near, ["lat", "lon"], "left_anti")
    return found
