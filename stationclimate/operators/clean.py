"""Cleaning of raw report lines and station-file lines.

A report line is kept when its time reads, its station and position are
present and readable, and all eight measures (``tmpf``, ``dwpf``, ``relh``,
``drct``, ``sknt``, ``alti``, ``vsby``, ``feel``) are present and readable.
Text fields ``skyc1``, ``wxcodes`` and ``metar`` may be missing.

Two keyed views of the kept lines exist, one per access path:

* by time: one row per ``(time, station, lon, lat)``;
* by station position: one row per ``(lat, lon, time)``, where co-located
  stations overwrite each other.

In both, the line delivered last (largest ``seq``) wins whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationclimate.functions.parsing import (
    has_number_chars,
    parse_number,
    parse_time,
    text_or_null,
    time_matches,
)
from stationclimate.sources.store import first_per_key, latest_per_key

# Raw measure fields and the names they are stored under.
MEASURES = [
    ("tmpf", "tmp"), ("dwpf", "dwp"), ("relh", "relh"), ("drct", "drct"),
    ("sknt", "sknt"), ("alti", "alti"), ("vsby", "vsby"), ("feel", "feel"),
]
MEASURE_COLUMNS = [m for _, m in MEASURES]
NUMBERS = [("lon", "lon"), ("lat", "lat"), *MEASURES]
TEXT_COLUMNS = ["skyc1", "wxcodes", "metar"]

# Column order of both stored observation tables.
OBS_COLUMNS = [
    "station", "time", "date", "year", "month", "day", "hour", "minute",
    "lon", "lat", *MEASURE_COLUMNS, *TEXT_COLUMNS,
]

KEY_BY_TIME = ["time", "station", "lon", "lat"]
KEY_BY_STATION = ["lat", "lon", "time"]


def parse_fields(raw: DataFrame, number: Callable[[str], F.Column] = parse_number) -> DataFrame:
    """Typed columns of every report line, before any check.

    Time and numbers come out of one struct, so that later checks read them
    instead of parsing the text once more. ``number`` reads a number field.
    """
    parsed = F.struct(
        parse_time("valid").alias("time"),
        *[number(src).alias(dst) for src, dst in NUMBERS])
    return raw.select(
        "seq",
        text_or_null("station").alias("station"),
        F.col("station").alias("station_text"),
        "valid",
        *[text_or_null(c).alias(c) for c in TEXT_COLUMNS],
        F.inline(F.array(parsed)),
    )


def kept_condition() -> F.Column:
    """A line is kept when its time, station, position and eight measures all read.

    Written as a chain of simple null checks so Spark evaluates it conjunct
    by conjunct and stops at the first failure.
    """
    cond = F.col("time").isNotNull() & F.col("station").isNotNull()
    for c in ["lon", "lat", *MEASURE_COLUMNS]:
        cond = cond & F.col(c).isNotNull()
    return cond


def parse_reports(raw: DataFrame) -> DataFrame:
    """Parse every report line; adds the first failing check as ``reason``.

    ``reason`` is ``'time'``, ``'position'``, ``'measure'`` or null for a
    line that is kept. ``time_matched`` tells whether ``valid`` had the
    year-month-day hour:minute layout, before the calendar check.

    Most lines have plain numbers only, so the characters of all fields are
    checked together first, and field by field only where that fails.
    """
    plain = F.coalesce(has_number_chars(F.concat(*[src for src, _ in NUMBERS])), F.lit(False))
    parsed = parse_fields(raw.withColumn("plain", plain), lambda c: F.when(
        F.col("plain") | has_number_chars(c), F.col(c).try_cast("double"))).withColumn("time_matched", time_matches("valid"))
    measure_ok = F.lit(True)
    for m in MEASURE_COLUMNS:
        measure_ok = measure_ok & F.col(m).isNotNull()
    reason = (
        F.when(F.col("time").isNull(), F.lit("time"))
        .when(F.col("station").isNull() | F.col("lon").isNull() | F.col("lat").isNull(),
              F.lit("position"))
        .when(~measure_ok, F.lit("measure"))
    )
    return parsed.withColumn("reason", reason)


def with_calendar(df: DataFrame) -> DataFrame:
    """Derive ``date, year, month, day, hour, minute`` from ``time``."""
    t = F.col("time")
    return (df.withColumn("date", F.to_date(t))
              .withColumn("year", F.year(t))
              .withColumn("month", F.month(t))
              .withColumn("day", F.dayofmonth(t))
              .withColumn("hour", F.hour(t))
              .withColumn("minute", F.minute(t)))


def valid_reports(raw: DataFrame) -> DataFrame:
    """Kept report lines before de-duplication, with ``seq`` and the stored columns.

    A kept line has all its numbers, so their characters are checked together first.
    """
    plain = raw.filter(has_number_chars(F.concat(*[src for src, _ in NUMBERS])))
    parsed = parse_fields(plain, lambda c: F.col(c).try_cast("double")).filter(kept_condition())
    return with_calendar(parsed).select("seq", *OBS_COLUMNS)


def rejected_reports(raw: DataFrame) -> DataFrame:
    """Report lines rejected for their content, with the first failing check."""
    return (parse_reports(raw).filter(F.col("reason").isNotNull())
            .select("seq", F.col("station_text").alias("station"), "valid", "reason"))


def checked_reports(raw: DataFrame) -> DataFrame:
    """All report lines with ``seq`` and the stored columns; ``reason`` is null for those of ``valid_reports``.

    ``rejected`` has the station and time of other lines as delivered.
    """
    as_delivered = F.struct(F.col("station_text").alias("station"), "valid")
    return with_calendar(parse_reports(raw)).select(
        "seq", *OBS_COLUMNS, "reason", F.when(F.col("reason").isNotNull(), as_delivered).alias("rejected"))


def obs_by_time(valid: DataFrame, keep_seq: bool = False) -> DataFrame:
    """One observation per ``(time, station, lon, lat)``; the latest line wins."""
    out = latest_per_key(valid, KEY_BY_TIME)
    return out if keep_seq else out.select(*OBS_COLUMNS)


def obs_by_station(valid: DataFrame, keep_seq: bool = False) -> DataFrame:
    """One observation per ``(lat, lon, time)``; the latest line wins, whatever its station."""
    out = latest_per_key(valid, KEY_BY_STATION)
    return out if keep_seq else out.select(*OBS_COLUMNS)


def parse_stations(raw: DataFrame) -> DataFrame:
    """Parse station-file lines; ``reason`` is ``'station'``, ``'position'`` or null."""
    parsed = raw.select(
        "seq",
        text_or_null("station").alias("station"),
        F.col("station").alias("station_text"),
        parse_number("lon").alias("lon_num"),
        parse_number("lat").alias("lat_num"),
        F.col("lon").alias("lon_text"),
        F.col("lat").alias("lat_text"),
    )
    reason = (F.when(F.col("station").isNull(), F.lit("station"))
               .when(F.col("lon_num").isNull() | F.col("lat_num").isNull(), F.lit("position")))
    return parsed.withColumn("reason", reason)


def readable_stations(raw: DataFrame) -> DataFrame:
    """Station-file lines that are not dropped for a missing or unreadable field."""
    return (parse_stations(raw).filter(F.col("reason").isNull())
            .select("seq", "station", F.col("lon_num").alias("lon"), F.col("lat_num").alias("lat")))


def load_stations(raw: DataFrame) -> DataFrame:
    """One row per exact station text: the readable line with the smallest ``seq``."""
    ok = readable_stations(raw)
    return first_per_key(ok, ["station"], "seq").select("station", "lon", "lat")


def rejected_stations(raw: DataFrame) -> DataFrame:
    """Station-file lines dropped for their content, with the reason; fields as text."""
    return (parse_stations(raw).filter(F.col("reason").isNotNull())
            .select("seq", F.col("station_text").alias("station"), F.col("lon_text").alias("lon"),
                    F.col("lat_text").alias("lat"), "reason"))
