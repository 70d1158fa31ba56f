"""Streaming jobs over the report deliveries of a data folder.

Each job streams the delivery files of ``data_dir`` (``obs_reports`` and,
for merges, ``obs_updates``) through the streaming loaders, with its
tables and checkpoint in a job folder under the shared work folder. A
rerun resumes from the checkpoint and finds nothing new, so it returns the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationclimate.plans import common
from stationclimate.sources import store
from stationclimate.streaming import loaders

# A pattern, since a stream opens a plain path only if it is a folder.
REPORTS = "obs_reports.parque[t]"
REPORTS_THEN_UPDATES = "obs_{reports,updates}.parquet"


def stream_obs_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously load report lines into the time-keyed table."""
    out = store.job_dir(spark, "stream_obs_by_time", data_dir)
    return loaders.load_stream(spark, data_dir, out, "time", REPORTS)


def stream_obs_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously load report lines into the place-keyed table."""
    out = store.job_dir(spark, "stream_obs_by_station", data_dir)
    return loaders.load_stream(spark, data_dir, out, "station", REPORTS)


def stream_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the original lines, then the later corrections, into the time-keyed table."""
    out = store.job_dir(spark, "stream_merge_updates", data_dir)
    return loaders.load_stream(spark, data_dir, out, "time", REPORTS_THEN_UPDATES)


def stream_quarantine_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously divert invalid report lines, with their reason."""
    out = store.job_dir(spark, "stream_quarantine_reports", data_dir)
    return loaders.quarantine_stream(spark, data_dir, out, REPORTS)


def stream_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily extremes per position, kept current while report lines stream in."""
    out = store.job_dir(spark, "stream_daily_extremes", data_dir)
    return loaders.daily_extremes_stream(spark, data_dir, out, REPORTS)


def stream_wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind-rose counts per position, kept current while report lines stream in."""
    out = store.job_dir(spark, "stream_wind_rose", data_dir)
    return loaders.wind_rose_stream(spark, data_dir, out, REPORTS)


def stream_station_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station yearly coverage, kept current while report lines stream in."""
    out = store.job_dir(spark, "stream_station_year_coverage", data_dir)
    return loaders.station_year_coverage_stream(spark, data_dir, out, REPORTS)


def stream_weather_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instant requests answered against report lines as they stream in."""
    out = store.job_dir(spark, "stream_weather_snapshot", data_dir)
    requests = common.table(spark, data_dir, "snapshot_requests")
    return loaders.snapshot_stream(spark, data_dir, requests, out, REPORTS)
