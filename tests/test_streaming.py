"""Streaming loads in several batches end at the same tables as the batch loads."""

import glob
import os

import pytest

from compare import counted, diff_rows
from stationclimate.operators import clean
from stationclimate.plans import load, position_climate, streams
from stationclimate.sources import raw, store
from stationclimate.streaming import loaders


def _land_in_batches(spark, data_dir, landing, n_files):
    # Split the delivery into files by seq ranges, so the stream sees it in order.
    lines = raw.read_reports(spark, data_dir)
    (lines.repartitionByRange(n_files, "seq").sortWithinPartitions("seq")
     .write.mode("overwrite").parquet(landing))


def test_stream_in_batches_equals_batch_load(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    landing = f"{scratch_dir}/landing"
    _land_in_batches(spark, data_dir, landing, 4)
    got = loaders.load_stream(spark, landing, f"{scratch_dir}/out", "time", files_per_batch=1)
    want = load.load_obs_by_time(spark, data_dir)
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) == []
    # A restart finds nothing new and leaves the same table.
    again = loaders.load_stream(spark, landing, f"{scratch_dir}/out", "time", files_per_batch=1)
    assert again.count() == want.count()
    rejected = spark.read.parquet(f"{scratch_dir}/out/quarantine")
    assert rejected.count() == clean.rejected_reports(raw.read_reports(spark, data_dir)).count()


def test_stream_aggregates_in_batches(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    landing = f"{scratch_dir}/landing"
    _land_in_batches(spark, data_dir, landing, 3)
    daily = loaders.daily_extremes_stream(spark, landing, f"{scratch_dir}/daily")
    want = position_climate.daily_extremes(spark, data_dir)
    assert diff_rows([tuple(r) for r in daily.collect()], [tuple(r) for r in want.collect()]) == []
    rose = loaders.wind_rose_stream(spark, landing, f"{scratch_dir}/rose")
    want = position_climate.wind_rose(spark, data_dir)
    assert diff_rows([tuple(r) for r in rose.collect()], [tuple(r) for r in want.collect()]) == []


def test_snapshot_stream_in_batches(spark, data_root, scratch_dir):
    from stationclimate.plans import snapshot
    data_dir = f"{data_root}/odd"
    landing = f"{scratch_dir}/landing"
    _land_in_batches(spark, data_dir, landing, 3)
    requests = spark.read.parquet(f"{data_dir}/snapshot_requests.parquet")
    got = loaders.snapshot_stream(spark, landing, requests, f"{scratch_dir}/snap")
    want = snapshot.weather_snapshot(spark, data_dir)
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) == []
    coverage = loaders.station_year_coverage_stream(spark, landing, f"{scratch_dir}/cov")
    want = position_climate.station_year_coverage(spark, data_dir)
    assert diff_rows([tuple(r) for r in coverage.collect()], [tuple(r) for r in want.collect()]) == []


def test_quarantine_once_and_order_independent_merge(spark, data_root, scratch_dir):
    from stationclimate.plans import load
    data_dir = f"{data_root}/odd"
    reports = raw.read_reports(spark, data_dir)
    updates = raw.read_reports(spark, data_dir, "obs_updates")
    files = f"{scratch_dir}/files"
    updates.coalesce(1).write.mode("overwrite").parquet(f"{files}/updates")
    reports.coalesce(1).write.mode("overwrite").parquet(f"{files}/reports")
    # The corrections arrive first and the original lines later: seq decides, not arrival.
    out = f"{scratch_dir}/one"
    first = loaders.load_stream(spark, f"{files}/updates", out, "time")
    assert first.count() > 0
    table = loaders.StreamedTable(spark, out, "time")
    loaders.BatchSink(table.waiting, table.key)(spark.read.parquet(f"{files}/reports"), 1)
    got = table.merge().select(*clean.OBS_COLUMNS)
    want = load.merge_updates_by_time(spark, data_dir)
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) == []
    # The quarantine sink keeps every rejected line once, also when restarted.
    q1 = loaders.quarantine_stream(spark, f"{files}/reports", f"{scratch_dir}/q").count()
    q2 = loaders.quarantine_stream(spark, f"{files}/reports", f"{scratch_dir}/q").count()
    assert q1 == q2 == clean.rejected_reports(reports).count()


def test_a_stop_between_any_two_steps_loses_nothing(spark, data_root, scratch_dir, monkeypatch):
    data_dir, landing, out = f"{data_root}/odd", f"{scratch_dir}/landing", f"{scratch_dir}/out"
    _land_in_batches(spark, data_dir, landing, 3)
    want = [tuple(r) for r in position_climate.daily_extremes(spark, data_dir).collect()]
    real, calls = store.write_years, []

    def stops(*args, **kwargs):
        # The first write of each table stops after its files are there, but before they count.
        calls.append(args[1])
        if calls.count(args[1]) == 1:
            monkeypatch.setattr(spark, "createDataFrame", None)
        try:
            real(*args, **kwargs)
        finally:
            monkeypatch.undo()
            monkeypatch.setattr(store, "write_years", stops)

    monkeypatch.setattr(store, "write_years", stops)
    for _ in range(2):
        with pytest.raises(TypeError):
            loaders.daily_extremes_stream(spark, landing, out)
    got = loaders.daily_extremes_stream(spark, landing, out)
    assert diff_rows([tuple(r) for r in got.collect()], want) == []
    # Three files were merged at once: one write for each table that stopped, and one that went through.
    assert len(calls) == 4
    # A run without new files writes nothing.
    assert loaders.daily_extremes_stream(spark, landing, out).count() == len(want) and len(calls) == 4


@pytest.mark.parametrize("job", [
    "stream_daily_extremes",
    "stream_merge_updates",
    "stream_obs_by_station",
    "stream_obs_by_time",
    "stream_station_year_coverage",
    "stream_weather_snapshot",
    "stream_wind_rose",
    "stream_quarantine_reports",
])
def test_a_batch_takes_all_waiting_files(spark, data_root, scratch_dir, job):
    data_dir = f"{scratch_dir}/data"
    for name in ("obs_reports", "obs_updates", "snapshot_requests"):
        few = spark.read.parquet(f"{data_root}/odd/{name}.parquet").limit(60)
        few.repartition(3).write.parquet(f"{data_dir}/{name}.parquet")
    getattr(streams, job)(spark, data_dir)
    commits = os.listdir(f"{store.job_dir(spark, job, data_dir)}/checkpoint/commits")
    assert [c for c in commits if not c.startswith(".")] == ["0"]


def test_a_batch_keeps_its_lines_for_the_merge(spark, scratch_dir):
    line = ("A", "2012-03-04 05:50", "1", "2", *["50"] * 8, "", "", "")
    fields = loaders.RAW_SCHEMA.replace("seq bigint, ", "").replace(" string", "").split(", ")
    values = dict(zip(("station", "valid", "lon", "lat", "tmpf", "dwpf", "relh", "drct", "sknt", "alti", "vsby", "feel",
                       "skyc1", "wxcodes", "metar"), line))
    batch = spark.createDataFrame([(seq, *[values[f] for f in fields]) for seq in (1, 2)], loaders.RAW_SCHEMA)
    table = loaders.StreamedTable(spark, scratch_dir, "time")
    loaders.BatchSink(table.waiting)(batch, 0)
    assert table.new_lines(table.path)[0].count() == 2
    assert [r.seq for r in table.merge().collect()] == [2]


def _invented_lines(spark, readings):
    """Made-up report lines ``(seq, tmpf)`` of one station, a minute apart."""
    fields = dict.fromkeys(raw.REPORT_FIELDS, "1") | {"station": "A"}
    rows = [(seq, *(fields | {"valid": f"2012-03-04 05:{seq:02}", "tmpf": tmpf}).values()) for seq, tmpf in readings]
    return spark.createDataFrame(rows, loaders.RAW_SCHEMA)


def test_a_batch_is_read_once_for_valid_and_rejected_lines(spark, scratch_dir):
    lines, read = counted(_invented_lines(spark, [(1, "50"), (2, "M"), (3, "51"), (4, "null")]))
    table = loaders.StreamedTable(spark, scratch_dir, "time")
    loaders.BatchSink(table.waiting, quarantine=f"{scratch_dir}/quarantine")(lines, 0)
    assert read.value == 4
    rejected = spark.read.parquet(f"{scratch_dir}/quarantine").select("seq", "station", "valid", "reason").collect()
    assert sorted(tuple(r) for r in rejected) == [(i, "A", f"2012-03-04 05:0{i}", "measure") for i in (2, 4)]
    assert sorted((r.seq, r.tmp) for r in table.merge().collect()) == [(1, 50), (3, 51)]


@pytest.mark.parametrize("job, table", [("daily_extremes", "station"), ("wind_rose", "station"), ("station_year_coverage", "time"), ("snapshot", "time")])
def test_a_derived_table_stores_only_what_it_needs(spark, scratch_dir, job, table):
    _invented_lines(spark, [(1, "50"), (2, "51")]).write.parquet(f"{scratch_dir}/landing")
    requests = [spark.createDataFrame([(1, "2012-3-4 5:01")], "request_id bigint, instant string")] if job == "snapshot" else []
    assert getattr(loaders, f"{job}_stream")(spark, f"{scratch_dir}/landing", *requests, f"{scratch_dir}/out").count() == 1
    for stored in ("batches", f"obs_by_{table}"):
        columns = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "part-*").parquet(
            *glob.glob(f"{scratch_dir}/out/{stored}/[by]*")).columns
        assert "seq" in columns and "metar" not in columns and "alti" not in columns
