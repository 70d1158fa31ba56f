"""Hand-made rows that pin boundaries, ties, rounding and parsing rules."""

import datetime as dt
import random

from pyspark.sql import functions as F

from stationclimate.functions.exprs import ratio_half_even, round_half_even, wind_sector
from stationclimate.operators import charts, climate, clean, lookup
from stationclimate.plans.snapshot import snapshot

FIELDS = ["seq", "station", "valid", "lon", "lat", "tmpf", "dwpf", "relh", "drct", "sknt",
          "alti", "vsby", "skyc1", "wxcodes", "feel", "metar"]

# Made-up report lines; the last field says what each one tests.
LINES = [
    (1, "AAAA", "2011-01-01 00:20", "12.0", "42.0", "40.0", "35.0", "80.0", "0", "0", "30.0", "6.21", "FEW", "null", "40.0", "zero degrees"),
    (2, "AAAA", "2011-01-01 12:55", "12.0", "42.0", "99.0", "35.0", "10.0", "200", "5", "30.0", "6.21", "FEW", "null", "99.0", "overwritten"),
    (3, "AAAA", "2011-01-01 12:55", "12.0", "42.0", "50.0", "35.0", "60.0", "45", "5", "30.0", "6.21", "null", "null", "50.0", "top of sector 1"),
    (4, "AAAA", "2011-03-31 23:50:30", " 12.0 ", "42.00", "46.0", "35.0", "70.0", "46", "5", "30.0", "6.21", "BKN", "-RA", "44.0", "seconds"),
    (5, "AAAA", "2011-04-01 00:20", "12.0", "42.0", "60.5", "40.0", "50.5", "360", "8", "30.0", "6.21", "SCT", "null", "60.5", "360 degrees"),
    (6, "AAAA", "2011-04-02 00:20", "12.0", "42.0", "90.0", "40.0", "20.0", "90", "8", "null", "6.21", "SCT", "null", "90.0", "missing alti"),
    (7, "AAAA", "unknown", "12.0", "42.0", "90.0", "40.0", "20.0", "90", "8", "30.0", "6.21", "SCT", "null", "90.0", "bad time"),
    (8, "AAAA", "2011-13-01 00:20", "12.0", "42.0", "90.0", "40.0", "20.0", "90", "8", "30.0", "6.21", "SCT", "null", "90.0", "month 13"),
    (9, "AAAA", "2014-6-15 12:55", "12.0", "42.0", "80.5", "55.0", "41.5", "180", "10", "29.9", "6.21", "FEW", "null", "80.5", "unpadded"),
    (10, "BBBB", "2014-06-15 12:55", "14.0", "42.0", "71.6", "55.0", "55.0", "270", "12", "29.9", "6.214", "OVC", "BR", "71.6", "one row"),
    (11, "BBBB", "2014-02-30 10:00", "14.0", "42.0", "71.6", "55.0", "55.0", "270", "12", "29.9", "6.2", "OVC", "BR", "71.6", "february 30"),
    (12, "BBBB", "2014-03-01T10:00", "14.0", "42.0", "71.6", "55.0", "55.0", "270", "12", "29.9", "6.2", "OVC", "BR", "71.6", "T separator"),
    (13, "BBBB", "2014-03-01 10:00", "14,0", "42.0", "71.6", "55.0", "55.0", "270", "12", "29.9", "6.2", "OVC", "BR", "71.6", "decimal comma"),
    (14, "null", "2014-03-01 10:00", "14.0", "42.0", "71.6", "55.0", "55.0", "270", "12", "29.9", "6.2", "OVC", "BR", "71.6", "no station"),
    (15, "BBBB", "2014-03-01 10:00", "14.0", "42.0", "M", "55.0", "55.0", "270", "12", "29.9", "6.2", "OVC", "BR", "71.6", "M temperature"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, ", ".join(
        f"{f} {'bigint' if f == 'seq' else 'string'}" for f in FIELDS))


def test_stage_counts_and_reasons(spark):
    raw = _lines(spark)
    reasons = {r.seq: r.reason for r in clean.rejected_reports(raw).collect()}
    assert reasons == {6: "measure", 7: "time", 8: "time", 11: "time", 12: "time",
                       13: "position", 14: "position", 15: "measure"}
    valid = clean.valid_reports(raw)
    assert valid.count() == 7
    by_time = clean.obs_by_time(valid)
    assert by_time.count() == 6
    assert by_time.filter(F.col("time") == dt.datetime(2011, 1, 1, 12, 55)).first().tmp == 50.0


def test_climate_series(spark):
    obs = clean.obs_by_station(clean.valid_reports(_lines(spark)))
    aaaa = obs.filter(F.col("station") == "AAAA")
    daily = sorted((r.ymd, r.tmp_max, r.tmp_min) for r in climate.daily_extremes(aaaa)
                   .filter(F.col("ymd") < "2012").collect())
    assert daily == [("2011/01/01", 50.0, 40.0), ("2011/03/31", 46.0, 46.0), ("2011/04/01", 60.5, 60.5)]
    quarterly = sorted((r.year, r.quarter, r.tmp_mean) for r in climate.quarterly_means(aaaa).collect())
    assert quarterly == [(2011, 1, 45.33), (2011, 2, 60.5), (2014, 2, 80.5)]
    rose = sorted((r.quarter, r.sector, r.n) for r in climate.wind_rose(aaaa).collect())
    assert rose == [(1, 1, 1), (1, 2, 1), (1, 8, 1), (2, 4, 1), (2, 8, 1)]
    grid = charts.wind_rose_grid(climate.wind_rose(aaaa)).agg(F.count("*"), F.sum("n")).first()
    assert tuple(grid) == (32, 5)


def test_snapshot_and_markers(spark):
    obs = clean.obs_by_time(clean.valid_reports(_lines(spark)))
    req = spark.createDataFrame([(1, "2014-6-15 12:55"), (2, "bad"), (3, None)],
                                "request_id bigint, instant string")
    markers = charts.snapshot_markers(snapshot(obs, req))
    got = sorted((r.station, r.temperature, r.visibility) for r in markers.collect())
    assert got == [("AAAA", 80.5, 6.21), ("BBBB", 71.6, 6.21)]


def test_nearest_station_ties_and_shared_places(spark):
    stations = spark.createDataFrame(
        [("AAAA", 12.0, 42.0), ("BBBB", 14.0, 42.0), ("CCCC", 9.25, 45.5), ("ABCD", 9.25, 45.5)],
        "station string, lon double, lat double")
    points = spark.createDataFrame([(1, 42.0, 13.0), (2, 45.0, 9.0), (3, -40.0, 170.0)],
                                   "request_id bigint, lat double, lon double")
    got = {r.request_id: (r.station, r.lat, r.lon, r.dist2)
           for r in lookup.nearest_station(points, stations).collect()}
    assert got[1] == ("AAAA", 42.0, 12.0, 1.0)
    assert got[2] == ("ABCD", 45.5, 9.25, 0.3125)
    # A far point is still answered exactly, by widening the search.
    brute = {r.request_id: r.dist2 for r in lookup.location_distances(points, stations)
             .groupBy("request_id").agg(F.min("dist2").alias("dist2")).collect()}
    assert got[3][3] == brute[3]


def test_rounding_rules(spark):
    df = spark.createDataFrame([(0.375, 0.0, 350, 0), (0.125, 45.0, 1, 2), (-0.125, 45.5, 3, 5)],
                               "x double, d double, s bigint, n bigint")
    rows = df.select(round_half_even("x", 2).alias("r"), wind_sector("d").alias("w"),
                     ratio_half_even(F.col("s") * 10000, "n", 2).alias("m")).collect()
    assert [r.r for r in rows] == [0.38, 0.12, -0.12]
    assert [r.w for r in rows] == [8, 1, 2]
    # 350 / 0 has no mean; 1/2 = 0.005 ties to 0.0; 3/5 = 0.006 rounds to 0.01.
    assert [r.m for r in rows] == [None, 0.0, 0.01]


def test_station_data_gaps(spark):
    from stationclimate.operators import audit
    # Made-up observation days: two in 2011 and every day of 2012.
    days = [dt.datetime(2011, 1, 1, 10, 20), dt.datetime(2011, 1, 5, 10, 20)]
    days += [dt.datetime(2012, 1, 1, 0, 20) + dt.timedelta(days=i) for i in range(366)]
    obs = spark.createDataFrame([("AAAA", t) for t in days], "station string, time timestamp_ntz")
    obs = obs.withColumn("year", F.year("time")).withColumn("date", F.to_date("time"))
    got = {r.year: (r.n_days, r.missing_days, r.longest_gap, r.longest_gap_start)
           for r in audit.station_data_gaps(obs).collect()}
    assert got[2011] == (2, 363, 360, dt.date(2011, 1, 6))
    assert got[2012] == (366, 0, 0, None)


def test_nearest_station_equals_plain_comparison(spark):
    # Made-up positions on a coarse raster, so that ties occur, and one far from all others.
    rng = random.Random(5)
    places = [(f"S{i:04d}", rng.randrange(600) / 40, rng.randrange(400) / 40 + 36) for i in range(3000)]
    places.append(("FAR", 4000.0, -900.0))
    asked = [(i, rng.uniform(34, 48), rng.uniform(-2, 17)) for i in range(60)]
    asked += [(60, 12.5, 42.0), (61, -5000.0, 9000.0), (62, 40.0125, 7.0125), (63, -900.0, 3999.0)]
    stations = spark.createDataFrame(places, "station string, lon double, lat double")
    points = spark.createDataFrame(asked, "request_id bigint, lat double, lon double")
    got = {r.request_id: (r.dist2, r.lat, r.lon, r.station)
           for r in lookup.nearest_station(points, stations).collect()}
    for number, lat, lon in asked:
        assert got[number] == min(
            (round(((y - lat) * (y - lat) + (x - lon) * (x - lon)) * 1e4) / 1e4, y, x, name)
            for name, x, y in places)
