"""The nearest other points of every point on the earth.

Points are cut into tiles of equally many points: strips from south to north,
and each strip from west to east. A dense town gets many small tiles, so no
task holds more than a tile. A first visit to its own tile gives each place a
distance within which its neighbours lie; it then visits just the tiles that
reach into that distance.

Points at one place are searched for once, and only the first few of them can
be anyone's neighbours, so a place with very many points costs no more than
another.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import global_row_number, top_k_per_group
from quarry.session import fresh_dir, ship_by_value

ship_by_value(sys.modules[__name__])

EARTH_MM = 6_371_000_000
#: Least points in a tile. Tiles grow beyond MOST_TILES of them, since the edges of all tiles are sent to every task.
TILE_POINTS = 2048
MOST_TILES = 1_000_000
#: Places that are compared with a tile at a time.
BLOCK = 512
#: Degrees added to every reach, far above the rounding of its terms.
SLACK = 1e-6

FOUND = "lat double, lon double, distance long, id long, value double"


def _closest(places: pd.DataFrame, tile: pd.DataFrame, k: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For blocks of places, the ``k`` closest points of a tile sorted by id: their distances in mm, and their rows."""
    lat, lon = np.radians(tile["lat"].to_numpy()), np.radians(tile["lon"].to_numpy())
    for start in range(0, len(places), BLOCK):
        block = slice(start, start + BLOCK)
        here_lat, here_lon = (np.radians(places[c].to_numpy()[block])[:, None] for c in ("lat", "lon"))
        half = np.sin((here_lat - lat) / 2) ** 2 + np.cos(here_lat) * np.cos(lat) * np.sin((here_lon - lon) / 2) ** 2
        distance = np.rint(2 * EARTH_MM * np.arcsin(np.sqrt(np.clip(half, 0, 1)))).astype(np.int64)
        order = distance * len(tile) + np.arange(len(tile))  # ties go to the smaller id
        if len(tile) > k:
            order = np.partition(order, k - 1, axis=1)[:, :k]
        yield block, order // len(tile), order % len(tile)


def _reach(k: int):
    """Places of a tile with an angle, in degrees, that holds at least ``k`` points (all the earth if the tile has fewer)."""

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("id", ignore_index=True)
        places = tile[tile["first"]].reset_index(drop=True)
        angle = np.full(len(places), 180.0)
        if len(tile) >= k:
            for block, distance, _ in _closest(places, tile, k):
                angle[block] = np.degrees((distance.max(axis=1) + 1) / EARTH_MM)
        return places[["lat", "lon", "y", "x"]].assign(angle=angle)

    return run


def _visits(edges: pd.DataFrame):
    """Rows (tile, lat, lon) for every tile that a place's angle reaches."""
    strips = [strip.sort_values("tile") for _, strip in edges.groupby("strip")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for places in batches:
            y, x, angle = (places[c].to_numpy() for c in ("y", "x", "angle"))
            angle = angle + SLACK
            # Meridians come together at the poles: a circle around one, or nearly so, crosses them all.
            polar = np.abs(y) + angle >= 90
            ratio = np.sin(np.radians(np.minimum(angle, 90))) / np.cos(np.radians(np.where(polar, 0, y)))
            width = np.where(polar, 360, np.degrees(np.arcsin(np.minimum(ratio, 1))) + SLACK)
            for strip in strips:
                near = np.flatnonzero((y - angle <= strip["north"].max()) & (y + angle >= strip["south"].min()))
                west, east, number = (strip[c].to_numpy() for c in ("west", "east", "tile"))
                spans = []
                for turn in (-360, 0, 360):
                    low = np.searchsorted(east, x[near] + turn - width[near], "left")
                    high = np.searchsorted(west, x[near] + turn + width[near], "right")
                    n = np.maximum(high - low, 0)
                    place = np.repeat(near, n)
                    spans.append(pd.DataFrame({"place": place, "tile": number[np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)]}))
                met = pd.concat(spans).drop_duplicates()
                yield places[["lat", "lon"]].iloc[met["place"]].assign(tile=met["tile"].to_numpy())[["tile", "lat", "lon"]]

    return run


def _found(k: int):
    def run(places: pd.DataFrame, tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("id", ignore_index=True)
        out = [pd.DataFrame({"lat": [], "lon": [], "distance": [], "id": [], "value": []})]
        for block, distance, row in _closest(places, tile, k) if len(tile) else ():
            n = distance.shape[1]
            lat, lon = (np.repeat(places[c].to_numpy()[block], n) for c in ("lat", "lon"))
            point = tile.iloc[row.ravel()]
            out.append(pd.DataFrame({"lat": lat, "lon": lon, "distance": distance.ravel(), "id": point["id"].to_numpy(), "value": point["value"].to_numpy()}))
        return pd.concat(out[1:] or out)

    return run


def nearest_others(points: DataFrame, k: int, tile_points: int = TILE_POINTS) -> DataFrame:
    """``points`` with ``neighbours``: the ``k`` nearest other points, nearest first.

    ``points`` has the columns id (each once), lat and lon in degrees, and
    value. Nearness is the great-circle distance in whole millimetres; ties go
    to the smaller id. A neighbour is a struct of distance, id and value. With
    fewer than ``k`` other points, all are neighbours. Coordinates must be
    finite numbers.
    """
    spark = points.sparkSession
    points = points.select(F.col("id").cast("long").alias("id"), *(F.col(c).cast("double").alias(c) for c in ("lat", "lon", "value")))
    kept = top_k_per_group(points, ["lat", "lon"], [F.col("id")], k + 1, "nth")
    # y and x say where a point lies even if its coordinates go past a pole or around the earth.
    lat, lon = F.radians("lat"), F.radians("lon")
    kept = kept.select(
        "id", "lat", "lon", "value", (F.col("nth") == 1).alias("first"),
        F.degrees(F.atan2(F.sin(lat), F.abs(F.cos(lat)))).alias("y"),
        F.degrees(F.atan2(F.cos(lat) * F.sin(lon), F.cos(lat) * F.cos(lon))).alias("x"),
    )
    northward = global_row_number(kept, [F.col("y"), F.col("id")], "nth")
    count = northward.count()
    size = max(tile_points, -(-count // MOST_TILES))
    tiles = max(1, -(-count // size))
    strip = size * round(tiles**0.5)
    northward = northward.withColumn("strip", F.floor((F.col("nth") - 1) / strip)).drop("nth")
    eastward = global_row_number(northward, [F.col("strip"), F.col("x"), F.col("id")], "nth")
    eastward.withColumn("tile", F.floor((F.col("nth") - 1) / size)).drop("nth").write.parquet(path := fresh_dir(spark, "tiles"))
    tiled = spark.read.parquet(path)

    edges = tiled.groupBy("strip", "tile").agg(
        F.min("y").alias("south"), F.max("y").alias("north"), F.min("x").alias("west"), F.max("x").alias("east")
    )
    reach = tiled.groupBy("tile").applyInPandas(_reach(k + 1), "lat double, lon double, y double, x double, angle double")
    visits = reach.mapInPandas(_visits(edges.toPandas()), "tile long, lat double, lon double")
    found = visits.groupBy("tile").cogroup(tiled.select("tile", "id", "lat", "lon", "value").groupBy("tile")).applyInPandas(_found(k + 1), FOUND)
    best = top_k_per_group(found, ["lat", "lon"], [F.col("distance"), F.col("id")], k + 1, "nth")
    around = best.groupBy(F.col("lat").alias("_lat"), F.col("lon").alias("_lon")).agg(
        F.array_sort(F.collect_list(F.struct("distance", "id", "value"))).alias("around")
    )
    joined = points.join(around, (F.col("lat") == F.col("_lat")) & (F.col("lon") == F.col("_lon")))
    others = F.slice(F.filter("around", lambda p: p["id"] != F.col("id")), 1, k)
    return joined.select(*points.columns, others.alias("neighbours"))
