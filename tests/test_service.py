"""Answers from stored tables equal those computed from the deliveries, and read only what is asked for."""

import re
import shutil

from compare import diff_rows
from stationclimate.operators import clean
from stationclimate.plans import climate_requests, common, load, service, snapshot
from stationclimate.sources import raw, store


def _rows(df, columns=None):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_only_requested_parts_are_read(spark, data_root, scratch_dir):
    valid = common.valid_lines(spark, f"{data_root}/sf0.01")
    load.write_obs_by_time(valid, f"{scratch_dir}/time")
    load.write_obs_by_station(valid, f"{scratch_dir}/station")
    by_time, by_station = (load.read_obs(spark, f"{scratch_dir}/{name}") for name in ("time", "station"))
    place = by_station.select("lat", "lon").first()
    days = spark.sql("select date'2012-03-04' as low, date'2012-03-05' as high")

    def scanned(df):
        """Rows and files that the scan of the table gave out, and its filters."""
        df.select("tmp").collect()
        plan = df.select("tmp")._jdf.queryExecution()
        plan.executedPlan().executeCollect()
        leaves = plan.executedPlan().collectLeaves()
        text = plan.toString()
        for i in range(leaves.size()):
            metrics = leaves.apply(i).metrics()
            if metrics.contains("numFiles") and "year" in leaves.apply(i).toString():
                return metrics.apply("numOutputRows").value(), metrics.apply("numFiles").value(), text
        raise AssertionError(text)

    wanted = service.on_days(by_time, days)
    rows, files, plan = scanned(wanted)
    assert re.search(r"PartitionFilters: [^\n]*2012", plan) and re.search(r"PushedFilters: [^\n]*GreaterThanOrEqual\(date", plan)
    assert files < len(by_time.inputFiles()) and rows < by_time.count() / 3
    asked = spark.createDataFrame([(1, place.lat, place.lon)], "request_id bigint, lat double, lon double")
    plan = service.at_positions(by_station, asked)._jdf.queryExecution().toString()
    assert re.search(r"PushedFilters: [^\n]*GreaterThanOrEqual\(lat", plan)
    assert service.at_positions(by_station, asked).count() == by_station.filter(
        (by_station.lat == place.lat) & (by_station.lon == place.lon)).count()


def test_no_requests_give_no_answers(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    load.ingest(spark, data_dir, scratch_dir)
    nothing = [common.table(spark, data_dir, f"{kind}_requests").limit(0) for kind in ("report", "snapshot", "period")]
    assert service.answer(spark, scratch_dir, *nothing).count() == 0


def test_results_stay_readable_after_a_second_run(spark, data_root):
    data_dir = f"{data_root}/odd"
    for job in (climate_requests.climate_report, load.merge_updates_by_time, load.load_stations):
        first = job(spark, data_dir)
        n = job(spark, data_dir).count()
        assert first.count() == n > 0


def test_a_stored_table_survives_a_stop_while_it_is_merged(spark, data_root, scratch_dir, monkeypatch):
    data_dir, path = f"{data_root}/odd", f"{scratch_dir}/obs_by_time"
    load.write_obs_by_time(common.valid_lines(spark, data_dir), path)
    before, open_before = _rows(load.read_obs(spark, path)), load.read_obs(spark, path)
    updates = raw.read_reports(spark, data_dir, "obs_updates")
    merge = lambda: load.merge_updates(spark, path, updates, clean.KEY_BY_TIME, load.BY_TIME_SORT)
    # Stops after the new files are written and before the new version is.
    with monkeypatch.context() as stop:
        stop.setattr(store, "_folders", lambda spark, pattern, real=store._folders: 1 / 0 if "batch=" in pattern else real(spark, pattern))
        try:
            merge()
        except ZeroDivisionError:
            pass
    assert diff_rows(_rows(load.read_obs(spark, path)), before) == []
    merge()
    after = store.version(spark, path)
    assert diff_rows(_rows(load.read_obs(spark, path)), before) != []
    # What was read before the merge is still there, and a repeated delivery writes nothing.
    assert diff_rows(_rows(open_before), before) == []
    merge()
    assert store.version(spark, path) == after
