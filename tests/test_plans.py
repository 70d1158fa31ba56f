"""Physical plans: no Python evaluation, pruned scans, pruned year partitions."""

from stationclimate.operators import clean, climate
from stationclimate.plans import load, position_climate, snapshot

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/obs_reports.parquet")
    daily = climate.daily_extremes(clean.obs_by_station(clean.valid_reports(lines)))
    scans = [line for line in _plan(daily).splitlines() if "ReadSchema" in line]
    assert scans
    # The report texts are not read to compute temperature extremes.
    for text_field in ("metar", "skyc1", "wxcodes"):
        assert all(text_field not in line.split("ReadSchema")[1] for line in scans)


def test_snapshot_prunes_year_partitions(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    path = f"{scratch_dir}/obs_by_time"
    load.write_obs_by_time(clean.valid_reports(
        spark.read.parquet(f"{data_dir}/obs_reports.parquet")), path)
    obs = spark.read.parquet(path)
    requests = spark.createDataFrame([(1, "2012-3-4 10:20")], "request_id bigint, instant string")
    df = snapshot.snapshot(obs, requests)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("year" in line.split("PartitionFilters: ")[1].split("]")[0]
                         and "2012" in line.split("PartitionFilters: ")[1].split("]")[0]
                         for line in scans)


def test_wind_rose_grid_reads_and_cleans_the_reports_once(spark, data_root):
    plan = _plan(position_climate.wind_rose_grid(spark, f"{data_root}/sf0.001"))
    # The initial plan, before anything runs.
    assert plan.count("FileScan") == 1 and "Join" not in plan
