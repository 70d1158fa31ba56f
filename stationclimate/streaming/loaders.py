"""Structured Streaming jobs over report lines arriving as Parquet files.

Every stream reads the report fields by name from a landing folder. Each
micro-batch goes through ``foreachBatch`` into a folder of its own, named by the
batch id, so a replay writes it again instead of adding to it. Once the stream
has caught up, all waiting batches are merged into the stored tables at once:

* observations by upsert, where the largest ``seq`` wins each key, so the order
  of batches does not matter and late lines are never dropped;
* derived tables by recomputing the groups that the batches touched from the
  stored observations, so a replaced reading moves a count or lowers an
  extreme instead of adding to it.

Every table remembers the last batch that it has taken in. A stop at any point
neither loses nor repeats lines: the next run goes on with what is waiting.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationclimate.functions.exprs import quarter_of, wind_sector, ymd_label
from stationclimate.operators import clean, climate
from stationclimate.plans.load import BY_STATION_SORT, BY_TIME_SORT, read_obs_lines
from stationclimate.plans.snapshot import snapshot
from stationclimate.sources import raw, store

#: Valid lines as batches keep them.
LINE_SCHEMA = ("seq bigint, station string, time timestamp_ntz, date date, year int, month int, day int, hour int, "
               "minute int, lon double, lat double, "
               + ", ".join(f"{m} double" for m in clean.MEASURE_COLUMNS) + ", "
               + ", ".join(f"{t} string" for t in clean.TEXT_COLUMNS))
RAW_SCHEMA = "seq bigint, " + ", ".join(f"{f} string" for f in raw.REPORT_FIELDS)


def report_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """A stream of report lines from the Parquet tables in ``source_dir`` that match a pattern.

    A table may be one file or a folder of part files. A batch takes all files that
    wait, so that all tasks have work, or ``files_per_batch`` of them at most.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}")
    return stream.select("seq", *raw.REPORT_FIELDS)


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str) -> None:
    """Apply every available file batch by batch, then stop; progress lives in ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


class BatchSink:
    """Batch handler that keeps ``seq`` and some ``columns`` of the valid lines of each batch in ``folder``.

    With a ``key``, only the latest line of each is kept; without one, the merge of
    the batches settles repeated keys. Rejected lines go to ``quarantine`` when given.
    """

    def __init__(self, folder: str, key: list[str] | None = None, quarantine: str | None = None,
                 columns: Sequence[str] = clean.OBS_COLUMNS):
        self.folder, self.key, self.quarantine, self.columns = folder, key, quarantine, ["seq", *columns]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        path = f"{self.folder}/batch={batch_id}"
        if not self.quarantine:
            store.write_table(self._settled(clean.valid_reports(batch)).select(*self.columns), path)
            return
        # Rejected lines are stored beside the valid ones first, so that the batch is read and parsed once.
        lines = clean.checked_reports(batch)
        if self.key:
            lines = self._settled(lines.filter("reason is null")).unionByName(lines.filter("reason is not null"))
        lines = lines.select(*self.columns, "reason", "rejected")
        store.write_table(lines, path)
        rejected = store.read_like(batch.sparkSession, path, lines).filter("reason is not null")
        store.write_table(rejected.select("seq", "rejected.*", "reason"), f"{self.quarantine}/batch={batch_id}", sort_by=["seq"])

    def _settled(self, valid: DataFrame) -> DataFrame:
        return store.latest_per_key(valid, self.key) if self.key else valid


class StreamedTable:
    """The stored observations of a stream under ``out_dir``, keyed by ``'time'`` or ``'station'``.

    Of each observation, ``seq`` and the ``columns`` are stored; they include the key and ``year``.
    """

    def __init__(self, spark: SparkSession, out_dir: str, keyed: str, columns: Sequence[str] = clean.OBS_COLUMNS):
        self.spark, self.out_dir, self.columns = spark, out_dir, columns
        self.path, self.waiting = f"{out_dir}/obs_by_{keyed}", f"{out_dir}/batches"
        self.key = clean.KEY_BY_TIME if keyed == "time" else clean.KEY_BY_STATION
        self.sort = BY_TIME_SORT if keyed == "time" else BY_STATION_SORT

    def collect(self, source_dir: str, file_glob: str, files_per_batch: int | None, quarantine: bool = False) -> None:
        """Keep all new lines of the landing folder as batches."""
        sink = BatchSink(self.waiting, quarantine=f"{self.out_dir}/quarantine" if quarantine else None,
                         columns=self.columns)
        run_until_caught_up(report_stream(self.spark, source_dir, file_glob, files_per_batch), sink,
                            f"{self.out_dir}/checkpoint")

    def new_lines(self, path: str) -> tuple[DataFrame | None, int]:
        """The lines of all batches that the table at ``path`` has not taken in, and the last batch."""
        if not store.table_exists(self.spark, self.waiting):
            return None, -1
        batches = self.spark.read.schema(f"{LINE_SCHEMA}, reason string, batch bigint").parquet(self.waiting).filter(
            (F.col("batch") > store.version(self.spark, path).through) & F.col("reason").isNull())
        last = batches.agg(F.max("batch")).first()[0]
        return (None, -1) if last is None else (batches.select("seq", *self.columns), last)

    def merge(self) -> DataFrame:
        """Merge the waiting batches into the stored observations, and return these with ``seq``."""
        lines, last = self.new_lines(self.path)
        if lines is not None:
            store.upsert_years(lines, self.path, self.key, self.sort, through=last)
        return read_obs_lines(self.spark, self.path).select("seq", *self.columns)


def load_stream(spark: SparkSession, source_dir: str, out_dir: str, keyed: str = "time",
                file_glob: str = "*.parquet", files_per_batch: int | None = None,
                quarantine: bool = True) -> DataFrame:
    """Continuously load report lines into ``out_dir/obs_by_<keyed>``; returns the table."""
    table = StreamedTable(spark, out_dir, keyed)
    table.collect(source_dir, file_glob, files_per_batch, quarantine)
    return table.merge().select(*clean.OBS_COLUMNS)


def quarantine_stream(spark: SparkSession, source_dir: str, out_dir: str,
                      file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Continuously append rejected lines, with their reason, to ``out_dir/quarantine``.

    The file sink commits each batch once, through its own log, so the
    quarantine holds every rejected line exactly once, even across restarts.
    """
    rejected = clean.rejected_reports(report_stream(spark, source_dir, file_glob, files_per_batch))
    query = (rejected.writeStream.format("parquet")
             .option("path", f"{out_dir}/quarantine")
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/quarantine")


SNAPSHOT_SCHEMA = ("request_id bigint, time timestamp_ntz, station string, lon double, lat double, "
                   "temperature double, relative_humidity double, wind_direction double, "
                   "wind_speed double, visibility double")


def _maintained(spark: SparkSession, source_dir: str, out_dir: str, keyed: str, columns: list[str], name: str, schema: str,
                group: list[str], touched_by: Callable[[DataFrame], DataFrame],
                recompute: Callable[[DataFrame, DataFrame], DataFrame], file_glob: str,
                files_per_batch: int | None) -> DataFrame:
    """Keep a table derived from streamed observations current, and return it with the columns of ``schema``.

    ``columns`` are those of the observations that it needs; only these are stored.
    ``touched_by`` gives the groups, with their ``year``, that some lines belong to;
    ``recompute`` makes the rows of such groups from the stored observations.
    """
    table, result = StreamedTable(spark, out_dir, keyed, columns), f"{out_dir}/{name}"
    table.collect(source_dir, file_glob, files_per_batch)
    obs = table.merge()
    lines, last = table.new_lines(result)
    if lines is not None:
        store.ensure_checkpoint_dir(spark)
        touched = touched_by(lines).distinct().checkpoint()
        years = [r.year for r in touched.select("year").distinct().collect()]
        fresh = recompute(obs.filter(F.col("year").isin(years)), touched)
        store.replace_groups(fresh, result, group, touched, group, through=last)
    stored = spark.createDataFrame([], schema if "year int" in schema else f"{schema}, year int")
    return store.read_years(spark, result, stored).select(*spark.createDataFrame([], schema).columns)


def daily_extremes_stream(spark: SparkSession, source_dir: str, out_dir: str,
                          file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Keep daily extremes per position current; changed days are recomputed from the table."""
    def touched_by(lines: DataFrame) -> DataFrame:
        return lines.select("lat", "lon", "year", ymd_label("year", "month", "day").alias("ymd"))

    def recompute(obs: DataFrame, touched: DataFrame) -> DataFrame:
        rows = obs.withColumn("ymd", ymd_label("year", "month", "day")).join(touched, ["lat", "lon", "year", "ymd"], "left_semi")
        return climate.daily_extremes(rows.drop("ymd"), by=["lat", "lon", "year"]).select(
            "lat", "lon", "ymd", "tmp_max", "tmp_min", "year")

    return _maintained(spark, source_dir, out_dir, "station", ["lat", "lon", "time", "year", "month", "day", "tmp"], "daily_extremes",
                       "lat double, lon double, ymd string, tmp_max double, tmp_min double",
                       ["lat", "lon", "ymd"], touched_by, recompute, file_glob, files_per_batch)


def wind_rose_stream(spark: SparkSession, source_dir: str, out_dir: str,
                     file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Keep wind-rose counts per position current.

    Counts are kept per year (partial counts) and recomputed for the
    position, year and quarter groups that new lines touch; the answer sums the
    years.
    """
    group = ["lat", "lon", "year", "quarter"]

    def touched_by(lines: DataFrame) -> DataFrame:
        return lines.select("lat", "lon", "year", quarter_of("month").alias("quarter"))

    def recompute(obs: DataFrame, touched: DataFrame) -> DataFrame:
        rows = obs.withColumn("quarter", quarter_of("month")).join(touched, group, "left_semi")
        return (rows.groupBy(*group, wind_sector("drct").alias("sector")).agg(F.count(F.lit(1)).alias("n"))
                .select("lat", "lon", "quarter", "sector", "n", "year"))

    counts = _maintained(spark, source_dir, out_dir, "station", ["lat", "lon", "time", "year", "month", "drct"], "wind_by_year",
                         "lat double, lon double, quarter int, sector int, n bigint",
                         group, touched_by, recompute, file_glob, files_per_batch)
    return (counts.groupBy("lat", "lon", "quarter", "sector")
            .agg(F.sum("n").cast("bigint").alias("n")))


def station_year_coverage_stream(spark: SparkSession, source_dir: str, out_dir: str,
                                 file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Keep per-station yearly coverage current; touched station-years are recomputed."""
    def recompute(obs: DataFrame, touched: DataFrame) -> DataFrame:
        return climate.station_year_coverage(obs.join(touched, ["station", "year"], "left_semi"))

    return _maintained(spark, source_dir, out_dir, "time", ["time", "station", "lon", "lat", "year", "date"], "coverage",
                       "station string, year int, n_obs bigint, n_days bigint, "
                       "first_time timestamp_ntz, last_time timestamp_ntz",
                       ["station", "year"], lambda lines: lines.select("station", "year"), recompute,
                       file_glob, files_per_batch)


def snapshot_stream(spark: SparkSession, source_dir: str, requests: DataFrame, out_dir: str,
                    file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Answer fixed instant requests while lines stream in; touched instants are recomputed."""
    requests = requests.select("request_id", "instant")

    def touched_by(lines: DataFrame) -> DataFrame:
        # Requests whose instant one of the lines falls on.
        return snapshot(lines, requests).select("request_id", F.year("time").alias("year"))

    def recompute(obs: DataFrame, touched: DataFrame) -> DataFrame:
        wanted = requests.join(touched, "request_id", "left_semi")
        return snapshot(obs, wanted).withColumn("year", F.year("time"))

    columns = ["time", "station", "lon", "lat", "year", "date", "tmp", "relh", "drct", "sknt", "vsby"]
    return _maintained(spark, source_dir, out_dir, "time", columns, "snapshot", SNAPSHOT_SCHEMA, ["request_id"],
                       touched_by, recompute, file_glob, files_per_batch)
