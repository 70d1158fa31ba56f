"""The whole service: deliveries are loaded once, then every question is answered from the stored tables.

Requests say which parts of the tables they need. These bounds reach the scans as
literals, so years are left out by their folders, and files and row groups by
the ranges of positions or days that they hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationclimate.functions.parsing import parse_time
from stationclimate.operators import features
from stationclimate.plans import clustering, climate_requests, common, load, snapshot
from stationclimate.sources import raw, store

ANSWER_SCHEMA = (
    "question string, request_id bigint, station string, lon double, lat double, series string, ymd string, "
    "year int, quarter int, month int, sector int, tmp_max double, tmp_min double, tmp_mean double, n bigint, "
    "time timestamp_ntz, temperature double, relative_humidity double, wind_direction double, wind_speed double, "
    "visibility double, cluster int, tmp_std double, relh_mean double, relh_std double, relh_min double, relh_max double")


def within(column: str, wanted: DataFrame, bucket: Column) -> Column:
    """A filter that ``column`` passes if it may lie in one of the ``wanted`` ranges ``low`` to ``high``.

    Ranges of a ``bucket`` are taken together, so there should be few of these,
    whatever the number of ranges.
    """
    ranges = wanted.groupBy(bucket.alias("bucket")).agg(F.min("low").alias("low"), F.max("high").alias("high")).collect()
    return reduce(Column.__or__, [F.col(column).between(r.low, r.high) for r in ranges], F.lit(False))


def at_positions(obs: DataFrame, resolved: DataFrame) -> DataFrame:
    """Observations at the resolved positions; bounds go by whole degree of latitude."""
    positions = resolved.select("lat", "lon").distinct()
    bounds = within("lat", positions.select(F.col("lat").alias("low"), F.col("lat").alias("high")), F.floor("low"))
    return obs.filter(bounds).join(positions, ["lat", "lon"], "left_semi")


def on_days(obs: DataFrame, days: DataFrame) -> DataFrame:
    """Observations on days from ``low`` to ``high``, or near them; bounds go by month."""
    months = days.filter("low <= high").select("low", "high", F.explode(F.sequence(
        F.trunc("low", "month"), F.trunc("high", "month"), F.expr("interval 1 month"))).alias("month")).select(
        F.greatest("low", "month").alias("low"), F.least("high", F.last_day("month")).alias("high"), "month")
    years = [r.year for r in months.select(F.year("month").alias("year")).distinct().collect()]
    return obs.filter(F.col("year").isin(years) & within("date", months, F.col("month")))


def answer(spark: SparkSession, tables: str, reports: DataFrame, instants: DataFrame, periods: DataFrame) -> DataFrame:
    """Answers to climate, instant and period requests from the stored ``tables``, in one long table.

    ``question`` says which kind of request a row answers; columns of other kinds are null.
    """
    store.ensure_checkpoint_dir(spark)
    by_time, by_station = (load.read_obs(spark, f"{tables}/obs_by_{key}") for key in ("time", "station"))
    resolved = climate_requests.resolve_requests(reports, load.read_stations(spark, f"{tables}/stations")).checkpoint()
    day = F.to_date(parse_time("instant"))
    spans = features.parse_periods(periods).select(F.to_date("start_t").alias("low"), F.to_date("end_t").alias("high"))
    answers = {
        "climate": climate_requests.report_series(at_positions(by_station, resolved), resolved),
        "snapshot": snapshot.snapshot(on_days(by_time, instants.select(day.alias("low"), day.alias("high"))), instants),
        "clusters": clustering.cluster_periods(on_days(by_time, spans), periods),
    }
    columns = dict(c.split() for c in ANSWER_SCHEMA.split(", "))
    return reduce(DataFrame.unionByName, [
        rows.withColumn("question", F.lit(question)).select(*[
            (F.col(c) if c in ("question", *rows.columns) else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()])
        for question, rows in answers.items()])


def answer_all_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station file, the reports and their corrections once, and answer all requests of ``data_dir``."""
    tables = store.run_dir(spark, "service")
    lines = common.reports(spark, data_dir).unionByName(common.reports(spark, data_dir, "obs_updates"))
    load.store_deliveries(raw.read_stations(spark, data_dir), lines, tables)
    return answer(spark, tables, *[common.table(spark, data_dir, f"{kind}_requests")
                                   for kind in ("report", "snapshot", "period")])
