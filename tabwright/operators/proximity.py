"""Neighbours within a distance on the globe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.geo import EARTH_RADIUS_KM, haversine_km


def _in_space(radius: float) -> list[Column]:
    """The place of (lat, lon) in kilometres from the earth's centre along three axes."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return [radius * F.cos(lat) * F.cos(lon), radius * F.cos(lat) * F.sin(lon), radius * F.sin(lat)]


def close_cell(km: float, radius: float = EARTH_RADIUS_KM) -> Column:
    """The cube of space that holds (lat, lon), so small that any two places in it are at most ``km`` apart."""
    side = km * (1 - 1e-3) / 3**0.5
    return F.struct(*[F.floor(x / side).alias(f"c{i}") for i, x in enumerate(_in_space(radius))])


def spots_within(
    spots: DataFrame, km: float, radius: float = EARTH_RADIUS_KM, own: Sequence[str] = ()
) -> DataFrame:
    """Pairs of places at most ``km`` apart, each way round, without pairs of a place with itself.

    ``spots`` has distinct ``lat`` and ``lon``; its other columns come along. The result holds
    ``lat``, ``lon`` and the columns ``own`` of one place, ``near`` (all columns of the other) and
    ``distance_km``.

    Space is cut into cubes two distances wide. A place lies in one cube and looks for others in
    those its surroundings touch, at most eight, so nothing but neighbours meet, at the poles and
    at the date line too. The places are merged cube by cube and never broadcast.
    """
    side = 2 * km
    reach = km * (1 + 1e-6)  # a little more than the distance, against rounding
    cube = F.struct(*[F.floor(x / side).alias(f"c{i}") for i, x in enumerate(_in_space(radius))])
    homes = spots.select(cube.alias("cube"), F.struct(*spots.columns).alias("near"))
    looking = spots.select("lat", "lon", *own, *[x.alias(f"x{i}") for i, x in enumerate(_in_space(radius))])
    for i in range(3):
        touched = F.sequence(F.floor((F.col(f"x{i}") - reach) / side), F.floor((F.col(f"x{i}") + reach) / side))
        looking = looking.withColumn(f"c{i}", F.explode(touched))
    looking = looking.select("lat", "lon", *own, F.struct("c0", "c1", "c2").alias("cube"))
    apart = (F.col("lat") != F.col("near.lat")) | (F.col("lon") != F.col("near.lon"))
    return (
        looking.join(homes.hint("merge"), "cube")
        .where(apart)
        .select("lat", "lon", *own, "near", haversine_km("lon", "lat", F.col("near.lon"), F.col("near.lat"), radius).alias("distance_km"))
        .where(F.col("distance_km") <= km)
    )
