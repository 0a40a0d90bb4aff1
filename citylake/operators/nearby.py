"""Places and moments close to others: the nearest station of a point, and the latest observation before an instant."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.operators.ranking import first_per_group
from citylake.session import ensure_checkpoint_dir

CELL_SIZES = tuple(2.5 / 4**k for k in range(11, -1, -1))
"""Cell widths to search in turn, in earth radii, from a few metres up; the last one covers the globe."""
CROWDED = 32
"""The search begins with the widest cells of which none holds more stations than this."""


def _on_sphere(lon: Column, lat: Column) -> list[Column]:
    """The point on a sphere of radius 1."""
    around, up = F.radians(lon), F.radians(lat)
    return [F.cos(up) * F.cos(around), F.cos(up) * F.sin(around), F.sin(up)]


def _cells(axes: list[str], width: float) -> Column:
    return F.array(*[F.floor(F.col(a) / width) for a in axes])


def _search_widths(placed: DataFrame, axes: list[str]) -> tuple[float, ...]:
    """The widths to search for these stations, from the first uncrowded one up."""
    cells = F.array(*[F.struct(F.lit(k).alias("level"), _cells(axes, width).alias("cell")) for k, width in enumerate(CELL_SIZES)])
    filled = placed.select(F.explode(cells).alias("_at")).groupBy("_at").agg(F.count(F.lit(1)).alias("_n"))
    crowded = filled.where(F.col("_n") > CROWDED).agg(F.min("_at.level")).first()[0]
    return CELL_SIZES[-1:] if crowded is None else CELL_SIZES[max(crowded - 1, 0):]


def nearest_station(points: DataFrame, stations: DataFrame) -> DataFrame:
    """(lon, lat, station_id) of each distinct point: the station at the smallest great-circle distance, ties to the smallest id.

    Both sides have numbers ``lon`` and ``lat``. The sphere is cut into cells; a point meets
    the stations of its own and the adjoining cells, and is settled when one of them is no
    farther than a cell is wide. The others go on to wider cells. The first cells are so small that
    none is crowded, so the stations that a point meets don't grow with their number.
    """
    ensure_checkpoint_dir(points.sparkSession)
    axes = ["_x", "_y", "_z"]
    single = stations.groupBy("lon", "lat").agg(F.min("station_id").alias("station_id"))
    placed = single.select("station_id", *[c.alias(f"_s{a}") for a, c in zip(axes, _on_sphere(F.col("lon"), F.col("lat")))]).checkpoint()
    open_points = points.select("lon", "lat").where("lon is not null and lat is not null").distinct()
    open_points = open_points.select("lon", "lat", *[c.alias(a) for a, c in zip(axes, _on_sphere(F.col("lon"), F.col("lat")))]).checkpoint()
    settled = []
    for width in _search_widths(placed, [f"_s{a}" for a in axes]):
        own = placed.withColumn("_cell", _cells([f"_s{a}" for a in axes], width))
        around = [F.array(*[F.floor(F.col(a) / width) + step for a, step in zip(axes, steps)]) for steps in product((-1, 0, 1), repeat=3)]
        met = open_points.withColumn("_cell", F.explode(F.array(*around))).join(own, "_cell")
        distance = sum(((F.col(a) - F.col(f"_s{a}")) ** 2 for a in axes), F.lit(0.0))
        best = first_per_group(met.withColumn("_d", distance), ["lon", "lat"], [F.col("_d"), F.col("station_id")])
        found = (best if width == CELL_SIZES[-1] else best.where(F.col("_d") <= width**2)).select("lon", "lat", "station_id").checkpoint()
        settled.append(found)
        open_points = open_points.join(found, ["lon", "lat"], "left_anti").checkpoint()
        if open_points.isEmpty():
            break
    out = settled[0]
    for more in settled[1:]:
        out = out.union(more)
    return out


def latest_before(rows: DataFrame, observations: DataFrame, key: str, at: str, value: str, within: int) -> DataFrame:
    """Add ``value`` of the latest observation of ``key`` at or before ``at`` (epoch seconds) and at most ``within`` seconds earlier.

    ``observations`` has ``key``, ``dt`` and ``value``; of those at the same ``dt`` the greatest
    value counts. They are gathered per stretch of ``within`` seconds, each stretch with the one
    before it, so a row meets exactly one list, however long the history is. Rows without
    such an observation get NULL.
    """
    single = observations.groupBy(key, "dt").agg(F.max(value).alias("_value"))
    stretch = F.floor(F.col("dt") / within)
    lists = single.withColumn("_stretch", F.explode(F.array(stretch, stretch + 1))).groupBy(key, "_stretch").agg(
        F.array_sort(F.collect_list(F.struct("dt", "_value"))).alias("_seen")
    )
    joined = rows.withColumn("_stretch", F.floor(F.col(at) / within)).join(lists, [key, "_stretch"], "left")
    past = F.filter("_seen", lambda o: (o["dt"] <= F.col(at)) & (o["dt"] >= F.col(at) - within))
    return joined.withColumn(value, F.try_element_at(past, F.lit(-1))["_value"]).drop("_stretch", "_seen")
