"""The nearest other places of every place, and stand-ins for missing forecasts, through a grid in space.

Places are points on a unit sphere in three dimensions, where neither the date
line nor the poles are special. With cells as wide as a search radius, all points
within that radius lie in a cell or its 26 neighbours. Places that don't find
enough neighbours within the radius look again in wider cells, so crowded
regions are searched in small cells and only lonely places in large ones.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintager.session import fresh_folder

EARTH_KM = 6371.0
WIDEN = 4.0  # factor from one cell width to the next
ON_EARTH = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
FORECAST = ("weather_code_def", "temperature_2m_max_c", "temperature_2m_min_c", "rain_sum_mm")


def listed_places(locations: DataFrame) -> DataFrame:
    """Distinct coordinates that exist on Earth, each with its first name by code point."""
    return locations.where(ON_EARTH).groupBy("lat", "lon").agg(F.min("city").alias("city"))


def distance_km(lat, lon, other_lat, other_lon) -> F.Column:
    """Great-circle distance, rounded to metres."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = lambda x: F.pow(F.sin(x / 2), F.lit(2))
    chord = half(b - a) + F.cos(a) * F.cos(b) * half(F.radians(other_lon) - F.radians(lon))
    return F.round(2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord))), 3)


def _stored(rows: DataFrame) -> DataFrame:
    path = fresh_folder(rows.sparkSession, "places")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _nearest(asking: DataFrame, others: DataFrame, k: int, ties: list[str], same: tuple[str, ...] = (), apart: bool = False) -> DataFrame:
    """Each row of `asking` with its `k` nearest rows of `others`, by distance_km and then by `ties`.

    Rows of `asking` are distinct and have lat and lon; `others` have near_lat and
    near_lon. Only rows that agree in the columns `same` meet, and with `apart` only those at different coordinates.
    """
    key = asking.columns

    def on_sphere(rows: DataFrame, lat: str, lon: str) -> DataFrame:
        a, b = F.radians(lat), F.radians(lon)
        return _stored(rows.withColumns({"x": F.cos(a) * F.cos(b), "y": F.cos(a) * F.sin(b), "z": F.sin(a)}))

    left, others = on_sphere(asking, "lat", "lon"), on_sphere(others, "near_lat", "near_lon")
    in_cells = lambda rows, width: rows.withColumns({f"c{c}": F.floor(F.col(c) / width) for c in "xyz"}).drop(*"xyz")
    places = others.select("near_lat", "near_lon").distinct().count()
    width = min(2.0, math.sqrt(4 * math.pi * (k + 1) / max(1, places)) / WIDEN**3)
    steps = F.array(*(F.lit(n) for n in (-1, 0, 1)))
    nearest_first = Window.partitionBy(*key).orderBy("distance_km", *ties)
    found = []
    while True:
        asks = in_cells(left, width)
        for c in "xyz":
            asks = asks.withColumn("step", F.explode(steps)).withColumn(f"c{c}", F.col(f"c{c}") + F.col("step")).drop("step")
        near = asks.join(in_cells(others, width), ["cx", "cy", "cz", *same]).drop("cx", "cy", "cz")
        if apart:
            near = near.where("NOT (lat = near_lat AND lon = near_lon)")
        near = near.withColumn("distance_km", distance_km("lat", "lon", "near_lat", "near_lon"))
        near = _stored(near.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k))
        if width >= 2:  # these cells hold the whole sphere
            found.append(near)
            break
        reach = 2 * EARTH_KM * math.asin(width / 2) - 0.001  # nothing nearer than this can have been missed
        done = _stored(near.where((F.col("rank") == k) & (F.col("distance_km") < reach)).select(*key))
        found.append(near.join(done, key, "left_semi"))
        left = _stored(left.join(done, key, "left_anti"))
        if left.isEmpty():
            break
        width = min(2.0, width * WIDEN)
    return functools.reduce(DataFrame.unionByName, found)


def nearest_locations(locations: DataFrame, k: int = 3) -> DataFrame:
    """Each listed place with its `k` nearest other places, by distance and then by latitude and longitude."""
    places = _stored(listed_places(locations))
    others = places.select(F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), F.col("city").alias("near_city"))
    near = _nearest(places.select("lat", "lon"), others, k, ["near_lat", "near_lon"], apart=True)
    return near.select("lat", "lon", "rank", "near_lat", "near_lon", "near_city", "distance_km")


def gap_stand_ins(gaps: DataFrame, mart: DataFrame, locations: DataFrame) -> DataFrame:
    """For every missing (cdate, city), that day's forecast at the nearest listed city that has one.

    Equal distances go to the first city by code point, and a city listed at several
    places counts with the nearest of them. A gap keeps its row, with NULLs, when its city has no
    coordinates or nobody has a forecast for the day.
    """
    gaps = _stored(gaps)
    places = _stored(locations.where(ON_EARTH).where("city IS NOT NULL").select("city", "lat", "lon").distinct())
    there = places.select(F.col("city").alias("near_city"), F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"))
    days = gaps.select("cdate").distinct()
    forecasts = mart.select(F.col("forecast_date").alias("cdate"), F.col("city").alias("near_city"), *FORECAST)
    others = forecasts.join(days, "cdate", "left_semi").join(there, "near_city")
    near = _nearest(gaps.join(places, "city"), others, 1, ["near_city"], same=("cdate",))
    chosen = F.min_by(F.struct("near_city", "distance_km", *FORECAST), F.struct("distance_km", "near_city")).alias("chosen")
    return gaps.join(near.groupBy("cdate", "city").agg(chosen), ["cdate", "city"], "left").select("cdate", "city", "chosen.*")


GAP_STAND_INS_SQL = """
WITH g AS ({gaps}), m AS ({mart}),
p AS (SELECT DISTINCT city, lat, lon, radians(lat) AS a, radians(lon) AS o FROM locations
      WHERE city IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
d AS (SELECT g.cdate, g.city, m.city AS near_city, m.weather_code_def, m.temperature_2m_max_c, m.temperature_2m_min_c, m.rain_sum_mm,
        round(2 * 6371 * asin(least(1, sqrt(pow(sin((q.a - p.a) / 2), 2) + cos(p.a) * cos(q.a) * pow(sin((q.o - p.o) / 2), 2)))), 3) AS distance_km
      FROM g JOIN p ON p.city = g.city JOIN m ON m.forecast_date = g.cdate JOIN p q ON q.city = m.city),
b AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY cdate, city ORDER BY distance_km, near_city) = 1)
SELECT g.cdate, g.city, b.near_city, b.distance_km, b.weather_code_def, b.temperature_2m_max_c, b.temperature_2m_min_c, b.rain_sum_mm
FROM g LEFT JOIN b ON b.cdate = g.cdate AND b.city = g.city
"""
