"""Stored-table loads: reruns, repeated deliveries and upserts leave the right tables."""

import datetime as dt
import glob

import pytest

from compare import counted, diff_rows
from stationclimate.operators import clean
from stationclimate.plans import common, load, streams
from stationclimate.sources import raw, store


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_ingest_rerun_writes_the_same_tables(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    first = sorted(_rows(load.ingest(spark, data_dir, scratch_dir)))
    before = _rows(load.read_obs(spark, f"{scratch_dir}/obs_by_time"))
    second = sorted(_rows(load.ingest(spark, data_dir, scratch_dir)))
    after = _rows(load.read_obs(spark, f"{scratch_dir}/obs_by_time"))
    assert first == second
    assert diff_rows(before, after) == []
    # Every place-keyed row is a time-keyed row.
    by_station = load.read_obs(spark, f"{scratch_dir}/obs_by_station")
    assert by_station.subtract(load.read_obs(spark, f"{scratch_dir}/obs_by_time")).count() == 0


def test_merging_a_delivery_twice_changes_nothing(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    path = f"{scratch_dir}/obs_by_time"
    load.write_obs_by_time(common.valid_lines(spark, data_dir), path)
    updates = raw.read_reports(spark, data_dir, "obs_updates")
    load.merge_updates(spark, path, updates, clean.KEY_BY_TIME, load.BY_TIME_SORT)
    once = _rows(load.read_obs(spark, path))
    load.merge_updates(spark, path, updates, clean.KEY_BY_TIME, load.BY_TIME_SORT)
    twice = _rows(load.read_obs(spark, path))
    assert diff_rows(once, twice) == []
    # The merged table equals a load of both deliveries together.
    both = raw.read_reports(spark, data_dir).unionByName(updates)
    want = _rows(clean.obs_by_time(clean.valid_reports(both)))
    assert diff_rows(once, want) == []


def test_merge_rewrites_only_touched_years(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    path = f"{scratch_dir}/obs_by_station"
    load.write_obs_by_station(common.valid_lines(spark, data_dir), path)
    lines = raw.read_reports(spark, data_dir, "obs_updates")
    valid = clean.valid_reports(lines)
    years = {r.year for r in valid.select("year").distinct().collect()}
    one_year = sorted(years)[0]
    # A delivery limited to one year leaves the other year partitions' files untouched.
    jvm = spark.sparkContext._jvm
    fs_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def listing():
        return {str(s.getPath().getName()): [str(f.getPath().getName()) for f in
                                             fs.listStatus(s.getPath())]
                for s in fs.listStatus(fs_path) if s.getPath().getName().startswith("year=")}

    before = listing()
    only = lines.join(valid.filter(valid.year == one_year).select("seq"), "seq", "left_semi")
    load.merge_updates(spark, path, only, clean.KEY_BY_STATION, load.BY_STATION_SORT)
    after = listing()
    for part, files in before.items():
        if part != f"year={one_year}":
            assert after[part] == files


def _store_reports(spark, folder, rows):
    fields = ", ".join(f"{f} string" for f in raw.REPORT_FIELDS)
    spark.createDataFrame(rows, f"seq bigint, {fields}").write.mode("overwrite").parquet(
        f"{folder}/obs_reports.parquet")


def _line(seq, tmpf="50", valid="2012-03-04 10:20"):
    # Made up for the test: one complete report.
    values = dict.fromkeys(raw.REPORT_FIELDS, "1") | {"station": "AAAA", "valid": valid, "tmpf": tmpf}
    return (seq, *[values[f] for f in raw.REPORT_FIELDS])


def test_a_new_delivery_is_read_in_the_same_session(spark, scratch_dir):
    for lines in (1, 3):
        _store_reports(spark, scratch_dir, [_line(i, valid=f"2012-03-04 10:{i + 10}") for i in range(lines)])
        assert common.valid_lines(spark, scratch_dir).count() == lines


def test_a_delivery_without_valid_lines_gives_empty_tables(spark, scratch_dir):
    _store_reports(spark, scratch_dir, [_line(1, valid="never")])
    assert load.load_obs_by_time(spark, scratch_dir).count() == 0
    assert load.load_obs_by_station(spark, scratch_dir).count() == 0
    assert streams.stream_obs_by_time(spark, scratch_dir).count() == 0


def test_a_stream_reads_a_folder_of_part_files(spark, scratch_dir):
    _store_reports(spark, scratch_dir, [_line(i, valid=f"2012-03-04 10:{i + 10}") for i in range(5)])
    assert streams.stream_obs_by_time(spark, scratch_dir).count() == 5


@pytest.mark.parametrize("key, sort_by", [(clean.KEY_BY_TIME, load.BY_TIME_SORT), (clean.KEY_BY_STATION, load.BY_STATION_SORT)])
def test_storing_the_latest_lines_shuffles_them_once(spark, data_root, key, sort_by):
    valid = common.valid_lines(spark, f"{data_root}/odd")
    plan = store._in_ranges(valid, sort_by, key, "seq")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("key, sort_by", [(clean.KEY_BY_TIME, load.BY_TIME_SORT), (clean.KEY_BY_STATION, load.BY_STATION_SORT)])
def test_storing_the_latest_lines_sorts_them_once(spark, data_root, scratch_dir, monkeypatch, key, sort_by):
    valid, written = common.valid_lines(spark, f"{data_root}/odd"), []
    real = type(valid).write
    monkeypatch.setattr(type(valid), "write", property(lambda df: written.append(df) or real.fget(df)))
    store.write_years(valid, scratch_dir, sort_by, key=key)
    assert written[0]._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    for file in glob.glob(f"{scratch_dir}/year=*/batch=*/*.parquet"):
        rows = [tuple(r) for r in spark.read.parquet(file).select(*sort_by).collect()]
        assert rows == sorted(rows)



def test_stage_counts_clean_the_lines_once_for_both_keys(spark, data_root):
    reports = common.reports(spark, f"{data_root}/odd")
    lines, read = counted(reports)
    load.stage_counts(lines).collect()
    # Once for the keys, once for the checks.
    assert read.value == 2 * reports.count()


def test_only_a_delivery_with_older_lines_is_compared_with_the_stored_ones(spark, scratch_dir, monkeypatch):
    def lines(*rows):
        _store_reports(spark, f"{scratch_dir}/{rows[0][0]}-{len(rows)}", rows)
        return raw.read_reports(spark, f"{scratch_dir}/{rows[0][0]}-{len(rows)}")

    path, kept = f"{scratch_dir}/obs_by_time", []
    frame = type(spark.range(1))
    real = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df: kept.append(df) or real(df))

    def merged(delivery):
        kept.clear()
        load.merge_updates(spark, path, delivery, clean.KEY_BY_TIME, load.BY_TIME_SORT)
        compared = "Join" in kept[0]._jdf.queryExecution().optimizedPlan().toString() if kept else None
        return compared, sorted(r.tmp for r in load.read_obs(spark, path).collect())

    other = "2013-01-01 00:00"
    assert merged(lines(_line(9, "M"))) == (None, [])
    assert merged(lines(_line(10), _line(14, "51"), _line(12, "52", other))) == (True, [51, 52])
    newer = lines(_line(15, "53"), _line(16, "54"), _line(17, "M", other))
    assert merged(newer) == (False, [52, 54])
    assert merged(newer) == (True, [52, 54])
    # Lines may come late or, in a faulty delivery, without a number.
    assert merged(lines(_line(13, "55", other), _line(11, "56"), _line(20, "M"), _line(21, "M"))) == (True, [54, 55])
    assert merged(lines(_line(None, "57"), _line(None, "58", "2014-01-01 00:00"))) == (True, [54, 55, 58])
    assert merged(lines(_line(18, "59", other))) == (False, [54, 58, 59])
