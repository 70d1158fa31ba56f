"""Properties that hold whatever the data: counts add up, grids are full, partitioning does not matter."""

from pyspark.sql import functions as F

from stationclimate.operators import charts, climate
from stationclimate.plans import common


def test_wind_counts_add_up(spark, data_root):
    obs = common.obs_by_station(spark, f"{data_root}/odd")
    per_position = {(r.lat, r.lon): r.n for r in obs.groupBy("lat", "lon").count()
                    .withColumnRenamed("count", "n").collect()}
    rose = climate.wind_rose(obs)
    sums = {(r.lat, r.lon): r.n for r in rose.groupBy("lat", "lon").agg(F.sum("n").alias("n")).collect()}
    assert sums == per_position
    totals = {(r.lat, r.lon, r.sector): r.n for r in climate.wind_totals(obs).collect()}
    pooled = {(r.lat, r.lon, r.sector): r.n for r in rose.groupBy("lat", "lon", "sector")
              .agg(F.sum("n").alias("n")).collect()}
    assert totals == pooled
    grid = charts.wind_rose_grid(rose).groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("n").alias("n")).collect()
    assert all(r.cells == 32 for r in grid)
    # Directions above 360 degrees fall in sectors past 8, outside the 4 x 8 grid.
    in_grid = {(r.lat, r.lon): r.n for r in rose.filter(F.col("sector").between(1, 8))
               .groupBy("lat", "lon").agg(F.sum("n").alias("n")).collect()}
    assert {(r.lat, r.lon): r.n for r in grid} == in_grid


def test_aggregates_do_not_depend_on_partitioning(spark, data_root):
    data_dir = f"{data_root}/odd"

    def run():
        obs = common.obs_by_station(spark, data_dir)
        return (sorted(map(tuple, climate.quarterly_means(obs).collect())),
                sorted(map(tuple, climate.monthly_box_stats(obs).collect())))

    base = run()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_box_stats_are_ordered(spark, data_root):
    obs = common.obs_by_station(spark, f"{data_root}/odd")
    for r in climate.monthly_box_stats(obs).collect():
        assert r.whisker_lo <= r.q1 <= r.median <= r.q3 <= r.whisker_hi
        assert 0 <= r.n_outliers < r.n
    for r in climate.approx_monthly_box_stats(obs).collect():
        assert r.q1 <= r.median <= r.q3
