"""Station lookups: by exact name, by position, and nearest to a point.

The nearest-station search is exact without comparing every point with
every station. Positions are divided into a fixed number of cells; for each
point, only cells whose bounding box could hold the nearest position are
opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationclimate.functions.exprs import degree_distance, round_half_even

def station_at_location(stations: DataFrame) -> DataFrame:
    """One row per distinct position: the smallest station text there and the station count."""
    return (stations.groupBy("lat", "lon")
            .agg(F.min("station").alias("station"), F.count(F.lit(1)).alias("n_stations")))


def station_by_name(stations: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests naming a station, resolved by exact, case-sensitive station text."""
    named = requests.filter(F.col("station").isNotNull()).select("request_id", "station")
    return named.join(stations.select("station", "lat", "lon"), "station", "inner").select(
        "request_id", "station", "lat", "lon")


def request_points(requests: DataFrame) -> DataFrame:
    """Requests by position: a null station and both coordinates present."""
    return (requests.filter(F.col("station").isNull() & F.col("lat").isNotNull()
                            & F.col("lon").isNotNull())
            .select("request_id", "lat", "lon"))


def location_distances(points: DataFrame, stations: DataFrame) -> DataFrame:
    """Every point against every distinct station position, with the rounded distance.

    The result has one row per point and position, so its size is their
    product; it is meant for inspecting a few points, not for search.
    """
    positions = stations.select("lat", "lon").distinct()
    p = points.select("request_id", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    return (p.crossJoin(positions)
            .select("request_id", "lat", "lon",
                    degree_distance("lat", "lon", "p_lat", "p_lon").alias("dist2")))


def _in_cells(positions: DataFrame, cells: int) -> DataFrame:
    """Number the cell of each position in a grid of ``cells`` by ``cells``.

    The grid spans all but the outermost hundredths, so that a few misplaced
    stations don't stretch it; they go to its edge.
    """
    spans = positions.agg(*[F.percentile_approx(c, [0.01, 0.99]) for c in ("lat", "lon")]).first()
    steps = []
    for name, span in zip(("lat", "lon"), spans):
        low, high = span or (0.0, 0.0)
        step = (F.col(name) - low) / ((high - low) / cells or 1.0)
        steps.append(F.floor(F.greatest(F.lit(0.0), F.least(F.lit(cells - 1.0), step))))
    return positions.withColumn("cell", steps[0] * cells + steps[1])


def _boxes(positions: DataFrame, *group: str) -> DataFrame:
    """The bounding boxes of all cells that hold positions, in one row per group."""
    return (positions.groupBy(*group, "cell").agg(
                F.min("lat").alias("south"), F.max("lat").alias("north"),
                F.min("lon").alias("west"), F.max("lon").alias("east"))
            .groupBy(*group).agg(F.collect_list(F.struct("cell", "south", "north", "west", "east")).alias("boxes")))


def _least(box: Column) -> Column:
    """The rounded distance from a point to the nearest corner or edge of a box."""
    lat = F.greatest(box["south"] - F.col("p_lat"), F.col("p_lat") - box["north"], F.lit(0.0))
    lon = F.greatest(box["west"] - F.col("p_lon"), F.col("p_lon") - box["east"], F.lit(0.0))
    return round_half_even(lat * lat + lon * lon, 4)


def _most(box: Column) -> Column:
    """The rounded distance from a point to the farthest corner of a box."""
    lat = F.greatest(F.abs(box["south"] - F.col("p_lat")), F.abs(box["north"] - F.col("p_lat")))
    lon = F.greatest(F.abs(box["west"] - F.col("p_lon")), F.abs(box["east"] - F.col("p_lon")))
    return round_half_even(lat * lat + lon * lon, 4)


def nearest_station(points: DataFrame, stations: DataFrame, cells: int = 64) -> DataFrame:
    """For every point, the position with the smallest rounded squared distance.

    Ties go to the smaller lat, then the smaller lon; ``station`` is the
    smallest station text at the chosen position. Returns
    ``(request_id, station, lat, lon, dist2)``.

    The bounding boxes of the cells, at most ``cells`` squared, go to every
    point. A cell is opened if its nearest corner or edge is no farther than
    the farthest corner of any cell, both rounded as the distances are.
    """
    positions = _in_cells(station_at_location(stations), cells)
    boxes = _boxes(positions)

    asked = points.select(F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon")).distinct()
    opened = (asked.crossJoin(boxes)
              .withColumn("limit", F.array_min(F.transform("boxes", _most)))
              .select("p_lat", "p_lon", "limit", F.explode("boxes").alias("box"))
              .filter(_least(F.col("box")) <= F.col("limit"))
              .select("p_lat", "p_lon", "box.cell"))
    best = (opened.join(positions, "cell")
            .withColumn("dist2", degree_distance("lat", "lon", "p_lat", "p_lon"))
            .groupBy("p_lat", "p_lon")
            .agg(F.min(F.struct("dist2", "lat", "lon", "station")).alias("best")))
    named = points.select("request_id", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    return named.join(best, ["p_lat", "p_lon"]).select(
        "request_id", "best.station", "best.lat", "best.lon", "best.dist2")


def nearest_in_group(points: DataFrame, candidates: DataFrame, group: str, cells: int = 16) -> DataFrame:
    """For every point, the nearest of the candidates that belong to the same group, such as a day.

    ``points`` has ``group, p_lat, p_lon`` and ``candidates`` has ``group, lat, lon``
    and any other columns. The result has one row per different point whose group has
    candidates, with the chosen one in ``nearest``: its rounded ``dist2``, ``lat``,
    ``lon`` and the other columns in their order, which is also the order for ties.

    Each group has its own bounding boxes, at most ``cells`` squared, so only
    candidates of the few cells that could be nearest are compared. ``candidates``
    is read several times and should be a stored table.
    """
    others = [c for c in candidates.columns if c not in (group, "lat", "lon")]
    placed = _in_cells(candidates, cells)
    opened = (points.select(group, "p_lat", "p_lon").distinct().join(_boxes(placed, group), group)
              .withColumn("limit", F.array_min(F.transform("boxes", _most)))
              .select(group, "p_lat", "p_lon", F.explode(F.filter(
                  "boxes", lambda box: _least(box) <= F.col("limit"))["cell"]).alias("cell")))
    return (opened.join(placed, [group, "cell"])
            .withColumn("dist2", degree_distance("lat", "lon", "p_lat", "p_lon"))
            .groupBy(group, "p_lat", "p_lon")
            .agg(F.min(F.struct("dist2", "lat", "lon", *others)).alias("nearest")))
