"""Loading raw deliveries into the stored tables, and upserting later deliveries.

Stored tables:

* ``stations``: one row per station text;
* ``obs_by_time``: one row per (time, station, lon, lat), partitioned by year
  and sorted by time within files, for instant and period questions;
* ``obs_by_station``: one row per (lat, lon, time), partitioned by year and
  sorted by position then time, for station-history questions.

The observation tables keep ``seq`` so that later deliveries can be merged:
for every key the line with the largest ``seq`` wins, so merging is order
independent and applying a delivery twice changes nothing. Every job stores
its tables in a new folder, so results of earlier runs stay readable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationclimate.functions.exprs import ymd_label
from stationclimate.operators import audit, clean, climate
from stationclimate.plans import common
from stationclimate.sources import raw, store

BY_TIME_SORT = ["time", "station"]
BY_STATION_SORT = ["lat", "lon", "time"]


def write_obs_by_time(valid: DataFrame, path: str) -> None:
    """Store the time-keyed observations (with ``seq``) partitioned by year."""
    store.write_years(valid, path, BY_TIME_SORT, key=clean.KEY_BY_TIME)


def write_obs_by_station(valid: DataFrame, path: str) -> None:
    """Store the place-keyed observations (with ``seq``) partitioned by year."""
    store.write_years(valid, path, BY_STATION_SORT, key=clean.KEY_BY_STATION)


def read_obs(spark: SparkSession, path: str) -> DataFrame:
    """A stored observation table in the stored column order, without ``seq``."""
    return read_obs_lines(spark, path).select(*clean.OBS_COLUMNS)


def read_obs_lines(spark: SparkSession, path: str) -> DataFrame:
    """A stored observation table with ``seq``; one without any line has no rows."""
    nothing = spark.createDataFrame([], ", ".join(
        f"{name} string" for name in ["seq", *raw.REPORT_FIELDS])).withColumn("seq", F.col("seq").cast("bigint"))
    return store.read_years(spark, path, clean.obs_by_time(clean.valid_reports(nothing), keep_seq=True))


def store_deliveries(stations: DataFrame, lines: DataFrame, out_dir: str, since: int | None = None) -> None:
    """Put a station file and report lines into ``stations``, ``obs_by_time`` and ``obs_by_station``.

    The station file is replaced, observations are added to the stored ones. Where
    ``lines`` all have a ``seq`` of ``since`` or more, older ones are not looked at again.
    """
    spark = lines.sparkSession
    store.write_table(clean.load_stations(stations), f"{out_dir}/stations", sort_by=["station"])
    store.upsert_years(clean.valid_reports(lines), f"{out_dir}/obs_by_time", clean.KEY_BY_TIME, BY_TIME_SORT)
    # The place-keyed table is derived from the stored time-keyed one: every
    # place-keyed winner is also the winner of its time key.
    by_time = read_obs_lines(spark, f"{out_dir}/obs_by_time")
    fresh = by_time if since is None else by_time.filter(F.col("seq") >= since)
    store.upsert_years(fresh, f"{out_dir}/obs_by_station", clean.KEY_BY_STATION, BY_STATION_SORT)


def ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Build ``stations``, ``obs_by_time`` and ``obs_by_station`` under ``out_dir``.

    Returns ``(table, n_rows)`` for each written table, counted from the
    written files.
    """
    store_deliveries(raw.read_stations(spark, data_dir), common.reports(spark, data_dir), out_dir)
    counts = [("stations", read_stations(spark, f"{out_dir}/stations").count())]
    counts += [(name, read_obs_lines(spark, f"{out_dir}/{name}").count())
               for name in ("obs_by_time", "obs_by_station")]
    return spark.createDataFrame(counts, "table string, n_rows bigint")


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """The stored station table."""
    return spark.read.schema("station string, lon double, lat double").parquet(path)


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw station file and report lines of ``data_dir`` into the stored tables."""
    return ingest(spark, data_dir, store.run_dir(spark, "ingest"))


def load_csv_deliveries(spark: SparkSession, stations: str, deliveries: dict[int, str], out_dir: str) -> DataFrame:
    """Load CSV files into the stored tables under ``out_dir`` and return the time-keyed one.

    ``stations`` is the path of the station file. ``deliveries`` has the path of each
    report delivery, a file or a folder, under its number: lines of a larger number
    are later, whatever the files are called. Deliveries may be loaded one by
    one or together, and again.
    """
    lines = [raw.read_reports_csv(spark, path, number) for number, path in deliveries.items()]
    store_deliveries(raw.read_stations_csv(spark, stations), reduce(DataFrame.unionByName, lines), out_dir,
                     raw.delivery_start(min(deliveries)))
    return read_obs(spark, f"{out_dir}/obs_by_time")


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the station file into the stored ``stations`` table and return it."""
    path = store.run_dir(spark, "load_stations") + "/stations"
    store.write_table(common.stations(spark, data_dir), path, sort_by=["station"])
    return spark.read.parquet(path).select("station", "lon", "lat")


def load_obs_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and de-duplicate report lines into the stored time-keyed table and return it."""
    path = store.run_dir(spark, "load_obs_by_time") + "/obs_by_time"
    write_obs_by_time(common.valid_lines(spark, data_dir), path)
    return read_obs(spark, path)


def load_obs_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean report lines into the stored place-keyed table and return it."""
    path = store.run_dir(spark, "load_obs_by_station") + "/obs_by_station"
    write_obs_by_station(common.valid_lines(spark, data_dir), path)
    return read_obs(spark, path)


def quarantine_bad_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected report lines, with their first failing check, and return them."""
    path = store.run_dir(spark, "quarantine_reports") + "/rejected"
    store.write_table(clean.rejected_reports(common.reports(spark, data_dir)), path, sort_by=["seq"])
    return spark.read.parquet(path)


def quarantine_bad_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dropped station-file lines, with the reason, and return them."""
    path = store.run_dir(spark, "quarantine_stations") + "/rejected"
    store.write_table(clean.rejected_stations(raw.read_stations(spark, data_dir)), path,
                      sort_by=["seq"])
    return spark.read.parquet(path)


def stage_counts(lines: DataFrame) -> DataFrame:
    """Lines surviving each load stage: raw, time layout, real time, complete, by time, by station."""
    parsed = clean.parse_reports(lines)
    kept = clean.valid_reports(lines)
    store.ensure_checkpoint_dir(lines.sparkSession)
    # Both counts come from the same winners, of which only the keys matter.
    by_time = clean.obs_by_time(kept, keep_seq=True).select("seq", *clean.KEY_BY_TIME).checkpoint()
    n_time = by_time.count()
    n_station = clean.obs_by_station(by_time, keep_seq=True).count()
    counts = parsed.agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count(F.when(F.col("time_matched"), 1)).alias("n_time_matched"),
        F.count(F.when(F.col("time").isNotNull(), 1)).alias("n_time_valid"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_complete"))
    return counts.select("*", F.lit(n_time).cast("bigint").alias("n_by_time"),
                         F.lit(n_station).cast("bigint").alias("n_by_station"))


def load_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation summary of one delivery: lines surviving each load stage."""
    return stage_counts(common.reports(spark, data_dir))


def merge_updates(spark: SparkSession, table_path: str, updates: DataFrame, key: list[str],
                  sort_by: list[str]) -> None:
    """Upsert the valid lines of a later delivery into a stored observation table."""
    store.upsert_years(clean.valid_reports(updates), table_path, key, sort_by)


def merge_updates_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reports, upsert the later delivery into the time-keyed table, return it."""
    path = store.run_dir(spark, "merge_by_time") + "/obs_by_time"
    write_obs_by_time(common.valid_lines(spark, data_dir), path)
    merge_updates(spark, path, common.reports(spark, data_dir, "obs_updates"),
                  clean.KEY_BY_TIME, BY_TIME_SORT)
    return read_obs(spark, path)


def merge_updates_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reports, upsert the later delivery into the place-keyed table, return it."""
    path = store.run_dir(spark, "merge_by_station") + "/obs_by_station"
    write_obs_by_station(common.valid_lines(spark, data_dir), path)
    merge_updates(spark, path, common.reports(spark, data_dir, "obs_updates"),
                  clean.KEY_BY_STATION, BY_STATION_SORT)
    return read_obs(spark, path)


def refresh_daily_extremes(spark: SparkSession, obs_path: str, extremes_path: str,
                           updates: DataFrame) -> None:
    """Upsert a delivery into the place-keyed table, then recompute only the changed days.

    The days to recompute are the positions and dates of the delivery's
    valid lines; their extremes are rebuilt from the merged table and
    replace the stored ones, year partition by year partition.
    """
    valid = clean.valid_reports(updates)
    store.upsert_years(valid, obs_path, clean.KEY_BY_STATION, BY_STATION_SORT)
    touched = valid.select("lat", "lon", "year", "month", "day").distinct()
    obs = read_obs_lines(spark, obs_path)
    fresh = _daily_with_year(obs.join(touched, ["lat", "lon", "year", "month", "day"], "left_semi"))
    affected = touched.select("lat", "lon", "year", ymd_label("year", "month", "day").alias("ymd"))
    store.replace_groups(fresh, extremes_path, ["lat", "lon", "ymd"], affected, ["lat", "lon", "ymd"])


def _daily_with_year(obs: DataFrame) -> DataFrame:
    return climate.daily_extremes(obs, by=["lat", "lon", "year"]).select(
        "lat", "lon", "ymd", "tmp_max", "tmp_min", "year")


def refresh_daily_extremes_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily extremes per position after a correction delivery has been merged."""
    base = store.run_dir(spark, "refresh_daily")
    obs_path, ext_path = f"{base}/obs_by_station", f"{base}/daily_extremes"
    write_obs_by_station(common.valid_lines(spark, data_dir), obs_path)
    store.write_years(_daily_with_year(read_obs_lines(spark, obs_path)), ext_path, ["lat", "lon", "ymd"])
    refresh_daily_extremes(spark, obs_path, ext_path, common.reports(spark, data_dir, "obs_updates"))
    shape = _daily_with_year(read_obs_lines(spark, obs_path))
    return store.read_years(spark, ext_path, shape).select("lat", "lon", "ymd", "tmp_max", "tmp_min")


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered more than once, the winning line and whether the copies disagree."""
    return audit.duplicate_key_audit(common.valid_lines(spark, data_dir))


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the later delivery changes in the stored observations, value by value."""
    return audit.delivery_changes(common.valid_lines(spark, data_dir),
                                  common.valid_lines(spark, data_dir, "obs_updates"))


def station_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station codes listed more than once, and the position the load keeps."""
    return audit.station_name_conflicts(clean.readable_stations(raw.read_stations(spark, data_dir)))


def shared_location_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions shared by several stations and the rows the place-keyed table hides."""
    by_time = clean.obs_by_time(common.valid_lines(spark, data_dir), keep_seq=True)
    return audit.shared_location_collisions(by_time, clean.obs_by_station(by_time))


def unlisted_report_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting stations and positions that the cleaned station file does not list."""
    return audit.unlisted_report_stations(common.obs_by_time(spark, data_dir),
                                          common.stations(spark, data_dir))
