"""What every station reported at one instant, for a table of requested instants.

Instants read like observation times. The join carries ``year`` and
``date`` with ``time`` so that a stored table partitioned by year is pruned
to the partitions that can match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationclimate.functions.parsing import parse_time
from stationclimate.operators import charts, clean, lookup
from stationclimate.plans import common
from stationclimate.sources import store

SNAPSHOT_COLUMNS = ["request_id", "time", "station", "lon", "lat", "temperature",
                    "relative_humidity", "wind_direction", "wind_speed", "visibility"]


def snapshot(obs: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows of ``obs`` at exactly each readable requested minute, renamed for display.

    The requested years (a handful of calendar values) are read first and
    applied as a literal filter, so a stored table partitioned by year is
    only read in those partitions.
    """
    wanted = (requests.select("request_id", parse_time("instant").alias("time"))
              .filter(F.col("time").isNotNull())
              .withColumn("year", F.year("time")).withColumn("date", F.to_date("time")))
    years = [r[0] for r in wanted.select("year").distinct().collect()]
    obs = obs.filter(F.col("year").isin(years))
    return (obs.join(wanted, ["year", "date", "time"])
            .select("request_id", "time", "station", "lon", "lat",
                    F.col("tmp").alias("temperature"), F.col("relh").alias("relative_humidity"),
                    F.col("drct").alias("wind_direction"), F.col("sknt").alias("wind_speed"),
                    F.col("vsby").alias("visibility")))


def weather_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time-keyed observation at each requested instant.

    Time is part of the key, so lines of other times are left out before
    repeated keys are resolved.
    """
    requests = common.table(spark, data_dir, "snapshot_requests")
    times = requests.select(parse_time("instant").alias("time")).distinct()
    lines = common.valid_lines(spark, data_dir).join(times, "time", "left_semi")
    return snapshot(clean.obs_by_time(lines), requests)


def snapshot_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map markers of each requested instant, rounded for display."""
    return charts.snapshot_markers(weather_snapshot(spark, data_dir))


def heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-map points of each requested instant, weighted by temperature."""
    return charts.heat_points(weather_snapshot(spark, data_dir))


def latest_at(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """For each readable requested minute, the latest row of every station up to then.

    ``lines`` are kept report lines with ``seq``. Of several positions at that
    time the smallest ``lat``, then ``lon`` counts, and of repeated keys the line
    delivered last. Lines are first reduced to the last one of each station before
    each requested minute of their day, or before the day's end.
    """
    wanted = requests.select("request_id", parse_time("instant").alias("instant")).filter(
        F.col("instant").isNotNull())
    instants = wanted.select("instant", F.to_date("instant").alias("date")).distinct()
    report = F.struct("time", (-F.col("lat")).alias("south"), (-F.col("lon")).alias("west"), "seq",
                      "lon", "lat", "tmp", "relh", "drct", "sknt", "vsby")
    of_day = instants.groupBy("date").agg(F.collect_set("instant").alias("instants"))
    next_asked = F.array_min(F.filter("instants", lambda instant: instant >= F.col("time")))
    midnight = F.date_add("date", 1).cast("timestamp_ntz")
    reduced = (lines.join(of_day, "date", "left")
               .groupBy("station", F.coalesce(next_asked, midnight).alias("instant"))
               .agg(F.max(report).alias("report")).withColumn("asked", F.lit(False)))

    asked = reduced.select("station").distinct().join(
        instants.agg(F.collect_set("instant").alias("instants")), how="cross").select(
        "station", F.explode("instants").alias("instant"), F.lit(True).alias("asked"))
    # A station has one row a day here, and two for each requested minute.
    until = Window.partitionBy("station").orderBy("instant").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    latest = (reduced.unionByName(asked, allowMissingColumns=True)
              .withColumn("r", F.max("report").over(until)).filter(F.col("asked") & F.col("r").isNotNull()))
    age = (F.datediff(F.to_date("instant"), F.to_date("r.time")) * 1440
           + (F.hour("instant") - F.hour("r.time")) * 60 + F.minute("instant") - F.minute("r.time"))
    return latest.join(wanted, "instant").select(
        "request_id", "station", "r.time", age.cast("bigint").alias("age_minutes"), "r.lon", "r.lat",
        F.col("r.tmp").alias("temperature"), F.col("r.relh").alias("relative_humidity"),
        F.col("r.drct").alias("wind_direction"), F.col("r.sknt").alias("wind_speed"),
        F.col("r.vsby").alias("visibility"))


def latest_reports_at_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest report of every station up to each requested instant, with its age."""
    return latest_at(common.valid_lines(spark, data_dir), common.table(spark, data_dir, "snapshot_requests"))


def at_places(lines: DataFrame, places: DataFrame, instants: DataFrame, max_age: int = 60) -> DataFrame:
    """For each place and readable requested minute, the nearest station with a recent report.

    ``places`` are requests by position. A report counts if it is at most ``max_age``
    minutes old. An instant without such reports has no rows.
    """
    store.ensure_checkpoint_dir(lines.sparkSession)
    times = instants.select("request_id", "instant", parse_time("instant").alias("at")).filter(F.col("at").isNotNull())
    different = times.groupBy(F.col("at").alias("request_id")).agg(F.min("instant").alias("instant"))
    recent = latest_at(lines, different).filter(F.col("age_minutes") <= max_age).select(
        F.col("request_id").alias("at"), "lat", "lon", "station", "time", "age_minutes", *SNAPSHOT_COLUMNS[5:],
    ).checkpoint(eager=True)
    finite = (F.abs("lat") < float("inf")) & (F.abs("lon") < float("inf"))
    points = lookup.request_points(places).filter(finite).select(
        F.col("request_id").alias("place_id"), F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    # Every place is asked at every instant, so the result has their product as rows.
    asked = points.select("p_lat", "p_lon").distinct().crossJoin(recent.select("at").distinct())
    found = lookup.nearest_in_group(asked, recent, "at")
    return (found.join(points, ["p_lat", "p_lon"])
            .join(times.select(F.col("request_id").alias("instant_id"), "at"), "at")
            .select("place_id", "instant_id", *[F.col("nearest")[c].alias(c) for c in (
                "station", "time", "age_minutes", "lon", "lat", "dist2", *SNAPSHOT_COLUMNS[5:])]))


def weather_at_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the nearest station reported within the hour, for every requested place and instant."""
    return at_places(common.valid_lines(spark, data_dir), common.table(spark, data_dir, "report_requests"),
                     common.table(spark, data_dir, "snapshot_requests"))
