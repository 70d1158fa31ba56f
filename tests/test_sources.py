"""CSV deliveries are read by field name, in file order."""

import csv
import os

from pyspark.sql import functions as F

from stationclimate.operators import clean
from stationclimate.plans import load
from stationclimate.sources import raw, store
from test_golden import FIELDS, LINES


def test_csv_reports_round_trip(spark, scratch_dir):
    # The made-up golden lines, written with shuffled columns and an extra one.
    names = [f for f in FIELDS if f != "seq"]
    order = list(reversed(names)) + ["extra"]
    path = os.path.join(scratch_dir, "asos.csv")
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(order)
        for line in LINES:
            row = dict(zip(FIELDS, line))
            w.writerow([row[c] if c in row else "x" for c in order])
    lines = raw.read_reports_csv(spark, path)
    assert lines.columns == ["seq", *raw.REPORT_FIELDS]
    assert lines.count() == len(LINES)
    valid = clean.valid_reports(lines)
    assert valid.count() == 7
    # File order is kept: the later of two lines with one key wins.
    winner = clean.obs_by_time(valid).filter(F.col("tmp").isin(50.0, 99.0)).collect()
    assert [r.tmp for r in winner] == [50.0]


def test_csv_stations_first_line_wins(spark, scratch_dir):
    # Made-up station file: a repeated code and a decimal comma.
    path = os.path.join(scratch_dir, "stations.csv")
    with open(path, "w") as fh:
        fh.write("lat,station,lon\n42.0,AAAA,12.0\n42.0,BBBB,14.0\n42.5,AAAA,12.5\n45.5,CCCC,\"9,25\"\n")
    stations = clean.load_stations(raw.read_stations_csv(spark, path))
    got = sorted(tuple(r) for r in stations.collect())
    assert got == [("AAAA", 12.0, 42.0), ("BBBB", 14.0, 42.0)]


def test_csv_deliveries_in_any_order_of_names(spark, scratch_dir):
    # Made up for the test: texts that a careless reader changes, in files of two deliveries.
    texts = ['a "quoted" word', " outer, spaces ", "two\nlines", "", '"', "back\\", "cr\r\nlf"]
    base = dict.fromkeys(raw.REPORT_FIELDS, "1") | {"station": "AAAA", "skyc1": "null"}

    def write(name, lines, columns):
        os.makedirs(os.path.dirname(f"{scratch_dir}/{name}"), exist_ok=True)
        with open(f"{scratch_dir}/{name}", "w", newline="") as fh:
            w = csv.writer(fh, quoting=csv.QUOTE_ALL, lineterminator="\n")
            w.writerows([columns, *[[({"extra": "x"} | base | line)[c] for c in columns] for line in lines]])

    minute = lambda i: f"2012-03-04 10:{i:02}"
    write("z/2.csv", [{"valid": minute(1), "metar": "later file"}], raw.REPORT_FIELDS)
    write("z/1.csv", [{"valid": minute(i), "metar": t} for i, t in enumerate(texts)], raw.REPORT_FIELDS)
    write("a.csv", [{"valid": minute(0), "metar": "first"}, {"valid": minute(0), "metar": "corrected"}],
          ["extra", *reversed(raw.REPORT_FIELDS)])
    write("stations.csv", [{}], raw.STATION_FIELDS)
    want = {minute(i): t for i, t in enumerate(texts)} | {minute(0): "corrected", minute(1): "later file"}
    for _ in range(2):
        got = load.load_csv_deliveries(spark, f"{scratch_dir}/stations.csv", {1: f"{scratch_dir}/z", 2: f"{scratch_dir}/a.csv"},
                                       f"{scratch_dir}/tables")
        assert {r.time.strftime("%Y-%m-%d %H:%M"): r.metar for r in got.collect()} == want
        assert got.filter("skyc1 is not null").count() == 0
        assert load.read_obs(spark, f"{scratch_dir}/tables/obs_by_station").count() == len(texts)
        assert load.read_stations(spark, f"{scratch_dir}/tables/stations").count() == 1
    assert store.version(spark, f"{scratch_dir}/tables/obs_by_time").number == 1
