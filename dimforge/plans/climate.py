"""The climate at each airport, from the nearest city that has temperature readings.

Distances are looked up in a grid of cubes around the globe.  A point meets only the places in the
cubes next to its own, and those without a place that near try again in larger cubes, and at last among
all places.  Cubes have no trouble with the poles or the date line, where a grid of degrees does.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions import signed_coordinate, to_number
from dimforge.plans.immigration import COUNTRY

EARTH_KM = 6371.0

# Edges of the cubes in earth radii: some 20 km, 80 km and 320 km.
CUBES = (0.003, 0.0125, 0.05)
# Edge of the blocks that places further away are looked up in: some 130 km.
BLOCK = 0.02


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cube(latitude: Column, longitude: Column, edge: float) -> list[Column]:
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.floor(v / edge) for v in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _nearest(pairs: DataFrame) -> DataFrame:
    """The nearest place of each point among the ones it is paired with."""
    away = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    return pairs.groupBy("latitude", "longitude").agg(F.min(F.struct(
        away.alias("distance_km"), "city", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))).alias("nearest"))


def _spread(points: DataFrame) -> DataFrame:
    """Points dealt to many tasks: they are small themselves, but each meets many places."""
    return points.repartition(int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")), "latitude", "longitude")


def _nearest_far(points: DataFrame, places: DataFrame) -> DataFrame:
    """The nearest place of each point, however far.

    Points are compared with one place of each block first.  Only blocks that can hold a place as near as the
    nearest of these are searched.  The number of blocks depends on the area that places cover, not on how many there are.
    """
    block = ["c0", "c1", "c2"]
    stored = places.select("*", *[c.alias(n) for n, c in zip(block, _cube(F.col("lat"), F.col("lon"), BLOCK))])
    one = stored.groupBy(*block).agg(F.min(F.struct("lat", "lon")).alias("one")).select(*block, "one.*")
    # Places of a block are at most its diagonal apart; the rest allows for rounding.
    across = 2 * EARTH_KM * math.asin(math.sqrt(3) * BLOCK / 2) + 0.001
    away = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    seen = _spread(points).crossJoin(F.broadcast(one)).withColumn("away", away)
    bound = seen.groupBy("latitude", "longitude").agg(F.min("away").alias("bound"))
    near = (bound.crossJoin(F.broadcast(one)).where(away <= F.col("bound") + across)
                 .select("latitude", "longitude", *block))
    return _nearest(near.join(stored, block))


def nearest_place(points: DataFrame, places: DataFrame) -> DataFrame:
    """Each distinct ``latitude`` and ``longitude`` of ``points`` with the nearest row of ``places``, as ``nearest``.

    ``nearest`` holds ``distance_km``, ``city``, ``latitude`` and ``longitude``; ties go to the smallest
    in that order.  Points and places that lack a coordinate are left out.
    """
    known = "latitude is not null and longitude is not null"
    left = points.where(known).select("latitude", "longitude").distinct()
    places = places.where(known).select("city", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).checkpoint()
    found = None
    for edge in CUBES:
        own = _cube(F.col("latitude"), F.col("longitude"), edge)
        around = F.transform(F.sequence(F.lit(0), F.lit(26)), lambda i: F.struct(
            *[(c + F.floor(i / 3 ** k) % 3 - 1).alias(f"c{k}") for k, c in enumerate(own)]))
        asked = _spread(left).select("latitude", "longitude", F.explode(around).alias("cube")).select("latitude", "longitude", "cube.*")
        stored = places.select("*", *[c.alias(f"c{k}") for k, c in enumerate(_cube(F.col("lat"), F.col("lon"), edge))])
        tried = left.join(_nearest(asked.join(stored, ["c0", "c1", "c2"])), ["latitude", "longitude"], "left").checkpoint()
        # Places outside the cubes looked at are at least one edge away.
        sure = F.coalesce(2 * EARTH_KM * F.sin(F.col("nearest.distance_km") / (2 * EARTH_KM)) < edge * EARTH_KM, F.lit(False))
        found = tried.where(sure) if found is None else found.unionByName(tried.where(sure))
        left = tried.where(~sure).select("latitude", "longitude")
    return found.unionByName(_nearest_far(left, places))


def airport_climate_nearest(airports: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Every US airport with its nearest temperature city, the distance, and that city's mean temperature.

    Names play no part: cities that share one are told apart by their coordinates.  An airport without
    readable coordinates keeps its row, with nothing beside it.  Repeated readings count once.
    """
    finite = lambda c: F.when(F.abs(c) < float("inf"), c)
    comma = F.instr("coordinates", ",")
    part = lambda start, length: F.when(comma > 0, F.substring(F.col("coordinates"), start, length))
    usa = airports.where(F.col("iso_country") == "US").select(
        "ident", finite(to_number(part(comma + 1, F.length("coordinates")))).alias("latitude"),
        finite(to_number(part(F.lit(1), comma - 1))).alias("longitude"))
    climate = (temperatures.where(F.col("Country") == COUNTRY).distinct()
               .groupBy(F.upper("City").alias("city"), signed_coordinate("Latitude").alias("latitude"),
                        signed_coordinate("Longitude").alias("longitude"))
               .agg(F.avg(to_number("AverageTemperature")).alias("mean_temp")))
    near = nearest_place(usa, climate).withColumnsRenamed({"latitude": "at_lat", "longitude": "at_lon"})
    placed = usa.join(near, (usa["latitude"] == near["at_lat"]) & (usa["longitude"] == near["at_lon"]), "left").select("ident", "nearest.*")
    means = climate.withColumnsRenamed({c: f"of_{c}" for c in ("city", "latitude", "longitude")})
    same = [placed[c].eqNullSafe(means[f"of_{c}"]) for c in ("city", "latitude", "longitude")]
    return (placed.join(means.where("of_latitude is not null"), same, "left")
                  .select("ident", "city", "latitude", "longitude", "distance_km", "mean_temp"))
