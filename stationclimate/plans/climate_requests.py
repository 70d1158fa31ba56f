"""Climate-history requests: resolve each request to a station position and answer it.

A request names a station (exact, case-sensitive text) or gives a point, in
which case the nearest station position answers it. Observations are then
matched by position, not by name, so a co-located station's rows count.

Aggregates are computed once per requested position, after a semi-join
keeps only observations at those positions, and only then joined to the
requests, so many requests for one busy station do not repeat its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationclimate.functions.exprs import micro_units, quarter_of, wind_sector
from stationclimate.operators import clean, climate, lookup
from stationclimate.plans import common
from stationclimate.sources import store

REPORT_COLUMNS = ["request_id", "station", "series", "ymd", "year", "quarter", "month",
                  "sector", "tmp_max", "tmp_min", "tmp_mean", "n"]


def resolve_requests(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """``request_id, station, lat, lon, year`` for every request that resolves."""
    by_name = lookup.station_by_name(stations, requests)
    by_point = lookup.nearest_station(lookup.request_points(requests), stations).select(
        "request_id", "station", "lat", "lon")
    resolved = by_name.unionByName(by_point)
    return resolved.join(requests.select("request_id", "year"), "request_id")


def _resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    # One row per resolved request, written once so that every series reads
    # the same small table instead of repeating the search.
    store.ensure_checkpoint_dir(spark)
    return resolve_requests(common.table(spark, data_dir, "report_requests"),
                            common.stations(spark, data_dir)).checkpoint(eager=True)


def _obs_at(obs: DataFrame, resolved: DataFrame) -> DataFrame:
    return obs.join(resolved.select("lat", "lon").distinct(), ["lat", "lon"], "left_semi")


def _requested_obs(spark: SparkSession, data_dir: str, resolved: DataFrame) -> DataFrame:
    # The position is part of the key, so other positions are left out before
    # repeated keys are resolved.
    return clean.obs_by_station(_obs_at(common.valid_lines(spark, data_dir), resolved))


def resolve_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests naming a station, with that station's position."""
    return lookup.station_by_name(common.stations(spark, data_dir),
                                  common.table(spark, data_dir, "report_requests"))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every requested point, the nearest station position and its distance."""
    points = lookup.request_points(common.table(spark, data_dir, "report_requests"))
    return lookup.nearest_station(points, common.stations(spark, data_dir))


def location_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from every requested point to every distinct station position."""
    points = lookup.request_points(common.table(spark, data_dir, "report_requests"))
    return lookup.location_distances(points, common.stations(spark, data_dir))


def station_at_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station position: the station it resolves to and how many share it."""
    return lookup.station_at_location(common.stations(spark, data_dir))


def request_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation at each resolved request's position, all years."""
    resolved = _resolved(spark, data_dir).select("request_id", "lat", "lon")
    obs = _requested_obs(spark, data_dir, resolved)
    return (obs.join(resolved, ["lat", "lon"])
            .select("request_id", "time", "station", "tmp", "relh", "drct", "sknt"))


def _daily(obs: DataFrame, resolved: DataFrame) -> DataFrame:
    daily = climate.daily_extremes(obs, by=["lat", "lon", "year"])
    return (resolved.join(daily, ["lat", "lon", "year"])
            .select("request_id", "station", "ymd", "tmp_max", "tmp_min"))


def _quarterly(obs: DataFrame, resolved: DataFrame) -> DataFrame:
    q = climate.quarterly_means(obs)
    return (resolved.drop("year").join(q, ["lat", "lon"])
            .select("request_id", "station", "year", "quarter", "tmp_mean"))


def _monthly(obs: DataFrame, resolved: DataFrame) -> DataFrame:
    m = climate.monthly_extremes(obs)
    return (resolved.drop("year").join(m, ["lat", "lon"])
            .select("request_id", "station", "year", "month", "tmp_max", "tmp_min"))


def _wind(obs: DataFrame, resolved: DataFrame) -> DataFrame:
    w = climate.wind_rose(obs)
    return (resolved.drop("year").join(w, ["lat", "lon"])
            .select("request_id", "station", "quarter", "sector", "n"))


def request_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily extremes of the requested year at each resolved position."""
    resolved = _resolved(spark, data_dir)
    return _daily(_requested_obs(spark, data_dir, resolved), resolved).orderBy(
        "request_id", "ymd")


def request_quarterly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly means over all years at each resolved position."""
    resolved = _resolved(spark, data_dir)
    return _quarterly(_requested_obs(spark, data_dir, resolved), resolved).orderBy(
        "request_id", "year", "quarter")


def request_monthly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly extremes over all years at each resolved position."""
    resolved = _resolved(spark, data_dir)
    return _monthly(_requested_obs(spark, data_dir, resolved), resolved).orderBy(
        "request_id", "year", "month")


def request_wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind-rose counts over all years at each resolved position."""
    resolved = _resolved(spark, data_dir)
    return _wind(_requested_obs(spark, data_dir, resolved), resolved).orderBy(
        "request_id", "quarter", "sector")


def _tagged(df: DataFrame, series: str) -> DataFrame:
    types = {"ymd": "string", "year": "int", "quarter": "int", "month": "int", "sector": "int",
             "tmp_max": "double", "tmp_min": "double", "tmp_mean": "double", "n": "bigint"}
    cols = []
    for c in REPORT_COLUMNS:
        if c == "series":
            cols.append(F.lit(series).alias("series"))
        elif c in df.columns:
            cols.append(F.col(c).cast(types[c]) if c in types else F.col(c))
        else:
            cols.append(F.lit(None).cast(types[c]).alias(c))
    return df.select(*cols)


def report_series(obs: DataFrame, resolved: DataFrame) -> DataFrame:
    """Daily, quarterly, monthly and wind-rose series of resolved requests in one long table.

    ``obs`` has at least the observations at the resolved positions, one for each key.
    They are aggregated once, by position, day and wind sector; that roll-up is
    written to the checkpoint folder and the four series are derived from it, so
    no series repeats the scan or the shuffle of the observations. Only the
    daily series is limited to the request's year.
    """
    store.ensure_checkpoint_dir(obs.sparkSession)
    cells = (obs.withColumn("sector", wind_sector("drct"))
             .groupBy("lat", "lon", "year", "month", "day", "sector")
             .agg(F.max("tmp").alias("tmp_max"), F.min("tmp").alias("tmp_min"),
                  F.sum(micro_units("tmp")).alias("tmp_s"), F.count(F.lit(1)).alias("n"))
             .checkpoint(eager=True))
    roll = cells.groupBy("lat", "lon", "year", "month", "day").agg(
        F.max("tmp_max").alias("tmp_max"), F.min("tmp_min").alias("tmp_min"),
        F.sum("tmp_s").alias("tmp_s"), F.sum("n").alias("n"))
    wind = (cells.withColumn("quarter", quarter_of("month"))
            .groupBy("lat", "lon", "quarter", "sector").agg(F.sum("n").alias("n")))
    daily = climate.daily_from_rollup(roll, by=["lat", "lon", "year"])
    daily = (resolved.join(daily, ["lat", "lon", "year"])
             .select("request_id", "station", "ymd", "tmp_max", "tmp_min"))
    quarterly = (resolved.drop("year").join(climate.quarterly_from_rollup(roll), ["lat", "lon"])
                 .select("request_id", "station", "year", "quarter", "tmp_mean"))
    monthly = (resolved.drop("year").join(climate.monthly_from_rollup(roll), ["lat", "lon"])
               .select("request_id", "station", "year", "month", "tmp_max", "tmp_min"))
    wind = (resolved.drop("year").join(wind, ["lat", "lon"])
            .select("request_id", "station", "quarter", "sector", "n"))
    parts = [_tagged(daily, "daily"), _tagged(quarterly, "quarterly"),
             _tagged(monthly, "monthly"), _tagged(wind, "wind")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def climate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The climate history of every request; the answers are stored in a folder of this run and read from there."""
    resolved = _resolved(spark, data_dir)
    out = report_series(_requested_obs(spark, data_dir, resolved), resolved)
    path = store.run_dir(spark, "climate_report") + "/series"
    store.write_table(out, path)
    return store.read_like(spark, path, out)


def nearest_quarterly_mean(spark: SparkSession, data_dir: str, lat: float = 42.0,
                           lon: float = 13.0) -> DataFrame:
    """Quarterly mean temperature history at the station nearest to one point."""
    point = spark.createDataFrame([(0, float(lat), float(lon))],
                                  "request_id bigint, lat double, lon double")
    chosen = lookup.nearest_station(point, common.stations(spark, data_dir))
    q = climate.quarterly_means(_requested_obs(spark, data_dir, chosen))
    return (q.join(chosen.select("lat", "lon", "station"), ["lat", "lon"])
            .select("station", "year", "quarter", "tmp_mean").orderBy("year", "quarter"))
