"""Climate aggregates over observation rows, for every group at once.

Each aggregate takes grouping columns ``by`` (default: the position
``lat, lon``) so one job serves every station. All of them aggregate with
partial (map-side) aggregation before the shuffle, so a station holding a
large share of the rows does not overload one task. Means are exact: sums
run over whole numbers of micro-units and are rounded half to even on
integers, so the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationclimate.functions.exprs import (
    micro_units,
    quarter_of,
    ratio_half_even,
    round_half_even,
    wind_sector,
    ymd_label,
)
from stationclimate.operators.lookup import nearest_in_group
from stationclimate.sources.store import ensure_checkpoint_dir

POSITION = ("lat", "lon")


def daily_extremes(obs: DataFrame, by: Sequence[str] = POSITION) -> DataFrame:
    """Highest and lowest ``tmp`` per group and calendar day, to 2 decimals.

    ``ymd`` is the day as ``YYYY/MM/DD``; days without rows are absent.
    """
    by = list(by)
    agg = obs.groupBy(*by, "year", "month", "day").agg(
        F.max("tmp").alias("tmp_max"), F.min("tmp").alias("tmp_min"))
    return agg.select(*by, ymd_label("year", "month", "day").alias("ymd"),
                      round_half_even("tmp_max", 2).alias("tmp_max"),
                      round_half_even("tmp_min", 2).alias("tmp_min"))


def quarterly_means(obs: DataFrame, by: Sequence[str] = POSITION) -> DataFrame:
    """Exact mean of every ``tmp`` reading per group, year and quarter, to 2 decimals."""
    by = list(by)
    agg = (obs.withColumn("quarter", quarter_of("month"))
           .groupBy(*by, "year", "quarter")
           .agg(F.sum(micro_units("tmp")).alias("_s"), F.count(F.lit(1)).alias("_n")))
    return agg.select(*by, "year", "quarter",
                      ratio_half_even("_s", "_n", 2).alias("tmp_mean"))


def daily_from_rollup(roll: DataFrame, by: Sequence[str] = POSITION) -> DataFrame:
    """Daily extremes (2 decimals) from a daily roll-up."""
    return roll.select(*by, ymd_label("year", "month", "day").alias("ymd"),
                       round_half_even("tmp_max", 2).alias("tmp_max"),
                       round_half_even("tmp_min", 2).alias("tmp_min"))


def quarterly_from_rollup(roll: DataFrame, by: Sequence[str] = POSITION) -> DataFrame:
    """Exact quarterly means from a daily roll-up."""
    agg = (roll.withColumn("quarter", quarter_of("month"))
           .groupBy(*by, "year", "quarter")
           .agg(F.sum("tmp_s").alias("_s"), F.sum("n").alias("_n")))
    return agg.select(*by, "year", "quarter", ratio_half_even("_s", "_n", 2).alias("tmp_mean"))


def monthly_from_rollup(roll: DataFrame, by: Sequence[str] = POSITION) -> DataFrame:
    """Monthly extremes from a daily roll-up."""
    return roll.groupBy(*by, "year", "month").agg(
        F.max("tmp_max").alias("tmp_max"), F.min("tmp_min").alias("tmp_min"))


def monthly_extremes(obs: DataFrame, by: Sequence[str] = POSITION) -> DataFrame:
    """Highest and lowest ``tmp`` per group, year and month, not rounded."""
    return obs.groupBy(*by, "year", "month").agg(
        F.max("tmp").alias("tmp_max"), F.min("tmp").alias("tmp_min"))


def wind_rose(obs: DataFrame, by: Sequence[str] = POSITION) -> DataFrame:
    """Count of readings per group, quarter and 45-degree wind sector, years pooled."""
    return (obs.select(*by, quarter_of("month").alias("quarter"),
                       wind_sector("drct").alias("sector"))
            .groupBy(*by, "quarter", "sector").agg(F.count(F.lit(1)).alias("n")))


def wind_totals(obs: DataFrame, by: Sequence[str] = POSITION) -> DataFrame:
    """Count of readings per group and 45-degree wind sector, quarters pooled."""
    return (obs.select(*by, wind_sector("drct").alias("sector"))
            .groupBy(*by, "sector").agg(F.count(F.lit(1)).alias("n")))


def monthly_box_stats(obs: DataFrame, by: Sequence[str] = POSITION) -> DataFrame:
    """Exact box-plot numbers of ``tmp`` per group and calendar month, years pooled.

    Quartiles interpolate linearly at position ``p * (n - 1)`` of the sorted
    values. Whiskers are the most extreme values within 1.5 IQR of the box;
    ``n_outliers`` counts values beyond them.

    Values are first counted per distinct ``tmp`` (a partial aggregate that
    shrinks a large group to its distinct readings). Running counts, the
    quartiles and the fences are then window values over the same
    partitioning by group, and the final aggregate reuses it: two shuffles
    in all, and no group ever holds more than its distinct readings.
    """
    g = [*by, "month"]
    counts = obs.groupBy(*g, "tmp").agg(F.count(F.lit(1)).alias("cnt"))
    w_all = Window.partitionBy(*g)
    w_run = Window.partitionBy(*g).orderBy("tmp").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (counts.withColumn("cum", F.sum("cnt").over(w_run))
              .withColumn("n", F.sum("cnt").over(w_all)))

    def value_at(pos: F.Column) -> F.Column:
        # The value at zero-based position ``pos`` is the first with cum > pos.
        return F.min(F.when(F.col("cum") > pos, F.col("tmp"))).over(w_all)

    def quantile(p: float) -> F.Column:
        x = F.lit(p) * (F.col("n") - 1)
        lo, hi = value_at(F.floor(x)), value_at(F.ceil(x))
        return lo + (x - F.floor(x)) * (hi - lo)

    boxed = (ranked.withColumn("q1", quantile(0.25))
             .withColumn("median", quantile(0.5))
             .withColumn("q3", quantile(0.75)))
    iqr = F.col("q3") - F.col("q1")
    inside = ((F.col("tmp") >= F.col("q1") - F.lit(1.5) * iqr)
              & (F.col("tmp") <= F.col("q3") + F.lit(1.5) * iqr))
    return boxed.groupBy(*g).agg(
        F.first("n").cast("bigint").alias("n"), F.first("q1").alias("q1"),
        F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(inside, F.col("tmp"))).alias("whisker_lo"),
        F.max(F.when(inside, F.col("tmp"))).alias("whisker_hi"),
        F.sum(F.when(~inside, F.col("cnt")).otherwise(F.lit(0))).cast("bigint").alias("n_outliers"))


def approx_monthly_box_stats(obs: DataFrame, by: Sequence[str] = POSITION,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of ``tmp`` per group and calendar month, years pooled.

    Uses a mergeable quantile sketch whose rank error is at most
    ``n / accuracy``; every returned quartile is a value of the group.
    """
    g = [*by, "month"]
    agg = obs.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("tmp", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return agg.select(*g, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"))


def station_year_coverage(obs: DataFrame) -> DataFrame:
    """Per station text and year: rows, distinct days with rows, first and last time."""
    return obs.groupBy("station", "year").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.countDistinct("date").alias("n_days"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"))


def enrich_observations(obs: DataFrame) -> DataFrame:
    """Each observation with its day label, calendar quarter and wind sector."""
    return obs.select("station", "time", "lon", "lat",
                      ymd_label("year", "month", "day").alias("ymd"),
                      quarter_of("month").alias("quarter"),
                      wind_sector("drct").alias("sector"))


def heat_waves(daily: DataFrame, least_tmp: float = 90.0, min_days: int = 3) -> DataFrame:
    """Unbroken runs of at least ``min_days`` calendar days that reach ``least_tmp``, per position.

    Takes the rows of ``daily_extremes``. A day without data ends a run, as a
    cooler one does. A position has one row a day, so its window stays small.
    """
    hot = daily.filter(F.col("tmp_max") >= least_tmp).select(
        "lat", "lon", "tmp_max", F.regexp_replace("ymd", "/", "-").cast("date").alias("day"))
    # Consecutive days keep the same distance to their rank.
    rank = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("day"))
    return (hot.withColumn("run", F.date_sub("day", rank)).groupBy("lat", "lon", "run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count(F.lit(1)).alias("n_days"), F.max("tmp_max").alias("tmp_peak"))
            .filter(F.col("n_days") >= min_days).drop("run"))


def monthly_means(obs: DataFrame) -> DataFrame:
    """Exact mean of every ``tmp`` reading per position, year and month, to 2 decimals."""
    return (obs.groupBy(*POSITION, "year", "month")
            .agg(F.sum(micro_units("tmp")).alias("_s"), F.count(F.lit(1)).alias("_n"))
            .select(*POSITION, "year", "month", ratio_half_even("_s", "_n", 2).alias("tmp_mean")))


def monthly_normals(means: DataFrame, first_year: int = 2011, last_year: int = 2014) -> DataFrame:
    """Mean of the monthly means of the given years per position and calendar month.

    Every year weighs the same, however many readings it has.
    """
    return (means.filter(F.col("year").between(first_year, last_year)).groupBy(*POSITION, "month")
            .agg(F.count(F.lit(1)).alias("n_years"), F.sum(micro_units("tmp_mean", 2)).alias("_s"))
            .select(*POSITION, "month", "n_years",
                    ratio_half_even("_s", "n_years", 2, scale=2).alias("tmp_normal")))


def monthly_anomalies(means: DataFrame, first_year: int = 2011, last_year: int = 2014) -> DataFrame:
    """Each monthly mean with the normal of its position and calendar month, and the difference.

    Both are null beyond the mean where the given years have no reading of the month.
    """
    normals = monthly_normals(means, first_year, last_year).drop("n_years")
    return means.join(normals, [*POSITION, "month"], "left").select(
        *POSITION, "year", "month", "tmp_mean", "tmp_normal",
        round_half_even(F.col("tmp_mean") - F.col("tmp_normal"), 2).alias("anomaly"))


#: Present-weather codes that tell of each kind of weather.
WEATHER_CODES = {"rain": ("RA", "DZ"), "snow": ("SN",), "thunder": ("TS",), "fog": ("FG",)}


def daily_weather(obs: DataFrame) -> DataFrame:
    """The weather record of each position and day with readings, rounded to 2 decimals.

    ``sector`` is the most frequent wind sector, the smallest of several, and null if
    no direction lies within 0 to 360. Weather in the vicinity (codes that begin
    with ``VC``) doesn't count as rain, snow, thunder or fog.
    """
    means = {"tmp": "tmp_mean", "dwp": "dwp_mean", "relh": "relh_mean", "alti": "alti_mean", "sknt": "sknt_mean"}
    sectors = range(1, 9)

    def seen(codes: tuple[str, ...]) -> F.Column:
        here = F.col("wxcodes").rlike(rf"(?<!\S)(?!VC)\S*(?:{'|'.join(codes)})")
        return F.coalesce(F.bool_or(here), F.lit(False))

    days = obs.withColumn("sector", wind_sector("drct")).groupBy(*POSITION, "date").agg(
        F.count(F.lit(1)).alias("n_obs"),
        *[F.sum(micro_units(c)).alias(c) for c in means],
        F.max("tmp").alias("tmp_max"), F.min("tmp").alias("tmp_min"),
        F.min("vsby").alias("vsby_min"), F.max("sknt").alias("sknt_max"),
        F.array(*[F.count_if(F.col("sector") == i) for i in sectors]).alias("sectors"),
        *[seen(codes).alias(name) for name, codes in WEATHER_CODES.items()])
    most = F.array_max("sectors")
    exact = {name: ratio_half_even(c, "n_obs", 2).alias(name) for c, name in means.items()}
    ends = {c: round_half_even(c, 2).alias(c) for c in ("tmp_max", "tmp_min", "vsby_min", "sknt_max")}
    return days.select(
        *POSITION, "date", "n_obs", exact["tmp_mean"], ends["tmp_max"], ends["tmp_min"], exact["dwp_mean"],
        exact["relh_mean"], exact["alti_mean"], ends["vsby_min"], exact["sknt_mean"], ends["sknt_max"],
        F.when(most > 0, F.array_position("sectors", most)).cast("int").alias("sector"), *WEATHER_CODES)


def complete_days(obs: DataFrame, first_year: int = 2011, last_year: int = 2014) -> DataFrame:
    """Daily extremes of every position on every day of the given years, gaps filled from nearby.

    A day without readings takes those of the nearest position that has some
    (``donor_lat, donor_lon``), shifted by the difference between the normal
    temperatures of both positions in that month. It stays ``missing`` if no position
    has readings that day, or the position never has any in that month.

    Observations are read once, into a stored table of days.
    """
    ensure_checkpoint_dir(obs.sparkSession)
    days = (obs.filter(F.col("year").between(first_year, last_year))
            .groupBy(*POSITION, "date", "year", "month").agg(
                F.max("tmp").alias("tmp_max"), F.min("tmp").alias("tmp_min"),
                F.sum(micro_units("tmp")).alias("tmp_s"), F.count(F.lit(1)).alias("n"))
            .checkpoint(eager=True))
    means = days.groupBy(*POSITION, "year", "month").agg(
        ratio_half_even(F.sum("tmp_s"), F.sum("n"), 2).alias("tmp_mean"))
    normals = monthly_normals(means, first_year, last_year).drop("n_years")
    every_day = F.explode(F.sequence(F.make_date(F.lit(first_year), F.lit(1), F.lit(1)),
                                     F.make_date(F.lit(last_year), F.lit(12), F.lit(31)))).alias("date")
    known = days.select(*POSITION, "date", round_half_even("tmp_max", 2).alias("tmp_max"),
                        round_half_even("tmp_min", 2).alias("tmp_min"))
    series = (days.select(*POSITION).distinct().select(*POSITION, every_day).withColumn("month", F.month("date"))
              .join(known, [*POSITION, "date"], "left").join(normals, [*POSITION, "month"], "left")
              .drop("month").checkpoint(eager=True))

    observed = F.col("tmp_max").isNotNull()
    gaps = series.filter(~observed & F.col("tmp_normal").isNotNull()).select(
        "date", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    donors = nearest_in_group(gaps, series.filter(observed), "date").select(
        "date", F.col("p_lat").alias("lat"), F.col("p_lon").alias("lon"), "nearest")

    def filled(c: str) -> F.Column:
        moved = F.col(f"nearest.{c}") + F.col("tmp_normal") - F.col("nearest.tmp_normal")
        return F.coalesce(c, round_half_even(moved, 2)).alias(c)

    source = F.when(observed, "observed").when(F.col("nearest").isNotNull(), "filled").otherwise("missing")
    return series.join(donors, [*POSITION, "date"], "left").select(
        *POSITION, "date", filled("tmp_max"), filled("tmp_min"), source.alias("source"),
        F.col("nearest.lat").alias("donor_lat"), F.col("nearest.lon").alias("donor_lon"))
