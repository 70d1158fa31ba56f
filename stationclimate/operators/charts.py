"""Chart and map tables: the numbers behind each plot, ready to draw."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationclimate.functions.exprs import round_half_even

DEFAULT_YEARS = (2011, 2012, 2013, 2014)

# Marker colours of cluster labels 1, 2, 3 and 4 on the cluster map.
CLUSTER_COLORS = ["red", "blue", "green", "purple"]


def daily_max_series(daily: DataFrame, by: Sequence[str] = ("lat", "lon")) -> DataFrame:
    """The daily maximum on a date axis; the daily minimum is not shown."""
    return daily.select(*by, F.to_date("ymd", "yyyy/MM/dd").alias("date"),
                        round_half_even("tmp_max", 2).alias("tmp_max"))


def quarterly_by_year(quarterly: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                      by: Sequence[str] = ("lat", "lon")) -> DataFrame:
    """One row per group and quarter, one column ``yYYYY`` of mean temperature per year."""
    shown = quarterly.filter(F.col("year").isin(list(years)))
    return shown.groupBy(*by, "quarter").agg(
        *[F.max(F.when(F.col("year") == y, F.col("tmp_mean"))).alias(f"y{y}") for y in years])


def monthly_by_year(monthly: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                    by: Sequence[str] = ("lat", "lon")) -> DataFrame:
    """One row per group and month, with ``yYYYY_max`` and ``yYYYY_min`` per year."""
    shown = monthly.filter(F.col("year").isin(list(years)))
    cols = []
    for y in years:
        cols.append(F.max(F.when(F.col("year") == y, F.col("tmp_max"))).alias(f"y{y}_max"))
        cols.append(F.min(F.when(F.col("year") == y, F.col("tmp_min"))).alias(f"y{y}_min"))
    return shown.groupBy(*by, "month").agg(*cols)


def wind_rose_grid(rose: DataFrame, by: Sequence[str] = ("lat", "lon")) -> DataFrame:
    """All 4 x 8 quarter and sector cells per group, 0 where no reading fell.

    ``theta`` is the polar angle ``sector * pi / 4`` of the cell.
    """
    cell = F.struct(F.col("quarter").cast("int").alias("quarter"), F.col("sector").cast("int").alias("sector"))
    # A group has one count for each cell, so its map is small.
    counts = rose.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct(cell.alias("cell"), "n"))).alias("counts"))
    cells = (counts.withColumn("quarter", F.explode(F.sequence(F.lit(1), F.lit(4))))
             .withColumn("sector", F.explode(F.sequence(F.lit(1), F.lit(8)))))
    return cells.select(*by, "quarter", "sector",
                        F.coalesce(F.try_element_at("counts", cell), F.lit(0)).cast("bigint").alias("n"),
                        (F.col("sector") * F.lit(math.pi / 4)).alias("theta"))


def snapshot_markers(snapshot: DataFrame) -> DataFrame:
    """Map markers: position and readings rounded to 2 decimals; wind copied unrounded."""
    return snapshot.select(
        "request_id", "time", "station",
        round_half_even("lon", 2).alias("lon"), round_half_even("lat", 2).alias("lat"),
        round_half_even("temperature", 2).alias("temperature"),
        round_half_even("relative_humidity", 2).alias("relative_humidity"),
        "wind_direction", "wind_speed",
        round_half_even("visibility", 2).alias("visibility"))


def heat_points(snapshot: DataFrame) -> DataFrame:
    """Heat-map points: position weighted by the unrounded temperature."""
    return snapshot.select("request_id", "station", "lat", "lon",
                           F.col("temperature").alias("weight"))


def cluster_markers(clustered: DataFrame) -> DataFrame:
    """One marker per clustered station, coloured by its label; labels past 4 get null."""
    palette = F.array(*[F.lit(c) for c in CLUSTER_COLORS])
    return clustered.select("request_id", "cluster", "station", "lon", "lat",
                            F.when(F.col("cluster").between(1, len(CLUSTER_COLORS)),
                                   F.element_at(palette, F.col("cluster"))).alias("color"))


def cluster_scatter(clustered: DataFrame) -> DataFrame:
    """Mean temperature against mean humidity per clustered station."""
    return clustered.select("request_id", "cluster", "station", "lon", "lat",
                            "tmp_mean", "relh_mean")
