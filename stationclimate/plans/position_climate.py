"""Climate series at every station position, and their chart tables.

All of these read the place-keyed observations (one row per position and
minute) and group by ``lat, lon``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationclimate.operators import audit, charts, climate
from stationclimate.plans import common


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily highest and lowest temperature per position, all years."""
    return climate.daily_extremes(common.obs_by_station(spark, data_dir))


def quarterly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean temperature per position, year and quarter."""
    return climate.quarterly_means(common.obs_by_station(spark, data_dir))


def monthly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest temperature per position, year and month."""
    return climate.monthly_extremes(common.obs_by_station(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind-direction counts per position, quarter and sector, years pooled."""
    return climate.wind_rose(common.obs_by_station(spark, data_dir))


def wind_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind-direction counts per position and sector."""
    return climate.wind_totals(common.obs_by_station(spark, data_dir))


def monthly_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact monthly box-plot numbers per position, years pooled."""
    return climate.monthly_box_stats(common.obs_by_station(spark, data_dir))


def approx_monthly_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly quartiles per position from a bounded-error sketch."""
    return climate.approx_monthly_box_stats(common.obs_by_station(spark, data_dir))


def daily_max_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maximum on a date axis per position."""
    return charts.daily_max_series(daily_extremes(spark, data_dir))


def quarterly_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly means with one column per year 2011 to 2014."""
    return charts.quarterly_by_year(quarterly_means(spark, data_dir))


def monthly_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly extremes with two columns per year 2011 to 2014."""
    return charts.monthly_by_year(monthly_extremes(spark, data_dir))


def wind_rose_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled 4 x 8 wind-rose grid with polar angles per position."""
    return charts.wind_rose_grid(wind_rose(spark, data_dir))


def enrich_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each time-keyed observation with day label, quarter and wind sector."""
    return climate.enrich_observations(common.obs_by_time(spark, data_dir))


def station_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation count, days with data, first and last time per station and year."""
    return climate.station_year_coverage(common.obs_by_time(spark, data_dir))


def station_data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with and without data, and the longest gap, per station and year."""
    return audit.station_data_gaps(common.obs_by_time(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three or more consecutive days that reach 90 degrees Fahrenheit, per position."""
    return climate.heat_waves(daily_extremes(spark, data_dir))


def monthly_climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal temperature of every calendar month per position, over 2011 to 2014."""
    return climate.monthly_normals(climate.monthly_means(common.obs_by_station(spark, data_dir)))


def monthly_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much warmer or colder than normal each month was, per position."""
    return climate.monthly_anomalies(climate.monthly_means(common.obs_by_station(spark, data_dir)))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings that are physically impossible."""
    return audit.implausible_readings(common.obs_by_time(spark, data_dir))


def station_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each station stood and when."""
    return audit.station_position_history(common.obs_by_time(spark, data_dir))


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature, humidity, pressure, wind and kinds of weather of every position and day."""
    return climate.daily_weather(common.obs_by_station(spark, data_dir))


def complete_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily extremes from 2011 to 2014 without gaps, filled from the nearest position."""
    return climate.complete_days(common.obs_by_station(spark, data_dir))
