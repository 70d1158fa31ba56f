"""Shared first steps of the jobs: cleaning the raw tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationclimate.operators import clean
from stationclimate.sources import raw


def reports(spark: SparkSession, data_dir: str, name: str = "obs_reports") -> DataFrame:
    return raw.read_reports(spark, data_dir, name)


def valid_lines(spark: SparkSession, data_dir: str, name: str = "obs_reports") -> DataFrame:
    """Kept report lines before de-duplication, with ``seq``."""
    return clean.valid_reports(reports(spark, data_dir, name))


def obs_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.obs_by_time(valid_lines(spark, data_dir))


def obs_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.obs_by_station(valid_lines(spark, data_dir))


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.load_stations(raw.read_stations(spark, data_dir))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return raw.read_table(spark, data_dir, name)
