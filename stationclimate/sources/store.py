"""Stored tables: where they live, how they are written and upserted.

Tables live under the shared folder the cluster names in
``spark.checkpoint.dir`` (or, when that is unset, the SQL warehouse folder),
never on a machine-local path.

Tables that change are kept by year. A write only ever adds files, in folders
``year=.../batch=...``, and then a small version that names the current batch
of every year. So a stop at any point leaves the last complete version, and
rows read before a later write stay readable. One writer at a time may change
a table. Superseded batches stay until an operator of the cluster removes them.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def work_root(spark: SparkSession) -> str:
    """Shared folder for the tables and stream checkpoints this package writes."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = _context_checkpoint_dir(spark)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/stationclimate"


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext keep their checkpoint folder server-side.
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when nothing else set it."""
    try:
        context = spark.sparkContext
    except Exception:
        return
    if context.getCheckpointDir() is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(base or work_root(spark) + "/checkpoints")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder of a job that goes on where it stopped; the same inputs give the same folder."""
    full = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(full.encode()).hexdigest()[:12]
    return f"{work_root(spark)}/{job}/{tag}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, so that results of earlier runs stay readable."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> None:
    """Write the table at ``path``, sorted within its files; one that is there is replaced."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode("overwrite").parquet(path)


def read_like(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """The stored table with the columns of ``rows``; a folder without files is an empty table."""
    return spark.read.schema(rows.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    return bool(_folders(spark, path))


_VERSION = "year int, batch string, through bigint, newest bigint"


@dataclass(frozen=True)
class Version:
    """The current batch of every year, and the last delivery that the table has taken in.

    No stored row of a table with a key has a larger ``order`` than ``newest``; None if that is unknown.
    """

    number: int = 0
    batches: dict[int, str] = field(default_factory=dict)
    through: int = -1
    newest: int | None = None


def _folders(spark: SparkSession, pattern: str) -> list:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath() for f in found or []]


def version(spark: SparkSession, path: str) -> Version:
    """The last complete version of a table kept by year."""
    complete = [int(f.getParent().getName()) for f in _folders(spark, f"{path}/_versions/*/_SUCCESS")]
    if not complete:
        return Version()
    rows = spark.read.schema(_VERSION).parquet(f"{path}/_versions/{max(complete)}").collect()
    return Version(max(complete), {r.year: r.batch for r in rows if r.batch}, max(r.through for r in rows), rows[0].newest)


def read_years(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """The current rows of a table kept by year, with the columns of ``rows``; none if it was never written."""
    now = version(spark, path)
    if not now.batches:
        return spark.createDataFrame([], rows.schema)
    stored = spark.read.schema(StructType([*rows.schema, StructField("batch", StringType())])).parquet(path)
    current = F.concat_ws("/", "year", "batch").isin([f"{year}/{batch}" for year, batch in now.batches.items()])
    return stored.filter(current).select(*rows.columns)


def _in_ranges(rows: DataFrame, sort_by: Sequence[str], key: Sequence[str] | None, order: str) -> DataFrame:
    """The rows in separate sorted ranges of year and sort columns; with a ``key``, only the latest row of each.

    The sort columns are part of the key, so one shuffle and one sort serve both.
    Ranges of decimals are those of whole millionths, as 0.0 and -0.0 are the same key.
    """
    if key is None:
        return rows.repartitionByRange("year", *sort_by).sortWithinPartitions("year", *sort_by)
    kinds = dict(rows.dtypes)
    ranges = {f"_{c}": F.rint(F.col(c) * 1e6).try_cast("bigint") for c in sort_by if kinds[c] == "double"}
    by = ["year", *[f"_{c}" if f"_{c}" in ranges else c for c in sort_by]]
    ranged = rows.select("*", *[column.alias(name) for name, column in ranges.items()]).repartitionByRange(*by)
    # The latest rows already come in this order, so Spark does not sort them again.
    return latest_per_key(ranged, list(dict.fromkeys([*by, *key])), order).sortWithinPartitions(*by).select(*rows.columns)


def write_years(rows: DataFrame, path: str, sort_by: Sequence[str], replaced: Iterable[int] | None = None,
                through: int | None = None, key: Sequence[str] | None = None, order: str = "seq") -> None:
    """Make ``rows`` the content of the ``replaced`` years or, without these, of the whole table.

    The files of a year hold separate ranges of the sort columns, so a lookup by
    them opens few files. ``through`` goes into the new version. With a ``key``, which
    includes the sort columns and settles the year, only the row with the largest ``order`` of each is stored.
    """
    spark, batch = rows.sparkSession, uuid.uuid4().hex
    before = version(spark, path)
    ranged, seen = _in_ranges(rows, sort_by, key, order), Observation()
    if key is not None:
        ranged = ranged.observe(seen, F.max(order).alias("newest"))
    ranged.withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("year", "batch").parquet(path)
    written = [int(f.getParent().getName().split("=")[1]) for f in _folders(spark, f"{path}/year=*/batch={batch}")]
    gone = set(before.batches if replaced is None else replaced)
    batches = {year: b for year, b in before.batches.items() if year not in gone} | dict.fromkeys(written, batch)
    through = before.through if through is None else through
    newest = before.newest if key is not None else None
    if key is not None and written:
        added = seen.get["newest"]
        if not before.batches:
            newest = added
        elif None not in (newest, added):
            newest = max(newest, added)
    # A stopped write may have left the next number behind.
    used = [int(f.getName()) for f in _folders(spark, f"{path}/_versions/*")]
    entries = [(year, b, through, newest) for year, b in batches.items()] or [(None, None, through, newest)]
    (spark.createDataFrame(entries, _VERSION).coalesce(1)
     .write.parquet(f"{path}/_versions/{max(used, default=0) + 1}"))


def _years(rows: DataFrame) -> list[int]:
    # A calendar handful of values.
    return [r.year for r in rows.select("year").distinct().collect()]


def _all_newer(rows: DataFrame, order: str, newest: int | None) -> bool:
    """Whether every row has a larger ``order`` than ``newest``."""
    return newest is not None and rows.filter(F.col(order).isNull() | (F.col(order) <= newest)).isEmpty()


def upsert_years(new_rows: DataFrame, path: str, key: Sequence[str], sort_by: Sequence[str], order: str = "seq",
                 through: int | None = None) -> None:
    """Put ``new_rows`` into a table kept by year; the largest ``order`` wins each ``key``.

    Rows that do not beat the stored one are dropped first, and only years with
    others are written anew. So deliveries may come in any order, and one that
    comes twice changes nothing. Rows that are all newer than the whole table beat
    every stored one, so they are not compared with it.
    """
    spark = new_rows.sparkSession
    now = version(spark, path)
    if not now.number:
        write_years(new_rows, path, sort_by, through=through, key=key, order=order)
        return
    ensure_checkpoint_dir(spark)
    stored = read_years(spark, path, new_rows)
    changes = new_rows
    if not _all_newer(new_rows, order, now.newest):
        known = stored.select(*key, F.col(order).alias("_stored"))
        changes = (new_rows.join(known, list(key), "left")
                   .filter(F.col("_stored").isNull() | (F.col(order) > F.col("_stored"))).select(*new_rows.columns))
    changes = changes.checkpoint()
    years = _years(changes)
    if years or (through is not None and through != now.through):
        write_years(stored.filter(F.col("year").isin(years)).unionByName(changes), path, sort_by, years, through, key, order)


def replace_groups(fresh: DataFrame, path: str, group: Sequence[str], affected: DataFrame, sort_by: Sequence[str],
                   through: int | None = None) -> None:
    """Replace the rows of the ``affected`` groups in a derived table kept by year by ``fresh`` rows.

    ``affected`` lists the ``group`` and ``year`` of those whose source rows changed.
    Groups that vanished are removed, and only their years are written anew.
    """
    years = _years(affected)
    old = read_years(fresh.sparkSession, path, fresh).filter(F.col("year").isin(years))
    kept = old.join(affected.select(*group).distinct(), list(group), "left_anti").select(*fresh.columns)
    write_years(kept.unionByName(fresh), path, sort_by, years, through)


def latest_per_key(df: DataFrame, key: Sequence[str], order: str = "seq") -> DataFrame:
    """Keep, for each ``key``, the whole row with the largest ``order``.

    Spark plans this as a partial top-1 per key before the shuffle and a
    final one after it, so repeated keys are thinned out map-side.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def first_per_key(df: DataFrame, key: Sequence[str], order: str = "seq") -> DataFrame:
    """Keep, for each ``key``, the whole row with the smallest ``order``."""
    w = Window.partitionBy(*key).orderBy(F.col(order).asc())
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
