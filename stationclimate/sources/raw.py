"""Raw inputs: report lines and the station file.

Fields are picked by name, so column order and extra columns do not matter.
Every field stays text until the cleaning operators parse it. ``seq`` is the
delivery position of a line; a larger value was delivered later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The fifteen fields of a delivered report line, as named in the delivery.
REPORT_FIELDS = [
    "station", "valid", "lon", "lat", "tmpf", "dwpf", "relh", "drct",
    "sknt", "alti", "vsby", "skyc1", "wxcodes", "feel", "metar",
]

# The fields of a station-file line.
STATION_FIELDS = ["station", "lon", "lat"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _select_raw(df: DataFrame, fields: list[str]) -> DataFrame:
    cols = [F.col("seq").cast("bigint").alias("seq")]
    cols += [F.col(f).cast("string").alias(f) for f in fields]
    return df.select(*cols)


def read_reports(spark: SparkSession, data_dir: str, name: str = "obs_reports") -> DataFrame:
    """Report lines of a delivery table: ``seq`` and the fifteen text fields."""
    return _select_raw(read_table(spark, data_dir, name), REPORT_FIELDS)


def read_stations(spark: SparkSession, data_dir: str, name: str = "station_list") -> DataFrame:
    """Station-file lines: ``seq``, ``station``, ``lon`` and ``lat`` as text."""
    return _select_raw(read_table(spark, data_dir, name), STATION_FIELDS)


#: A line of a CSV delivery is numbered by its delivery, the file in it and the place in the file.
LINE_BITS, FILE_BITS, DELIVERY_BITS = 31, 16, 16


def delivery_start(delivery: int) -> int:
    """The number before the first line of a CSV delivery."""
    if not 0 <= delivery < 1 << DELIVERY_BITS:
        raise ValueError(f"delivery numbers go from 0 to {(1 << DELIVERY_BITS) - 1}, not {delivery}")
    return delivery << (FILE_BITS + LINE_BITS)


def _read_csv(spark: SparkSession, path: str, fields: list[str], delivery: int) -> DataFrame:
    """Lines of CSV files with a header. Text may hold commas, quotes (doubled) and line breaks.

    A missing value is delivered as the word ``null``, so an empty field is empty text.
    """
    lines = (spark.read.option("header", True).option("enforceSchema", False).option("multiLine", True)
             .option("escape", '"').option("lineSep", "\n").csv(path))
    files = sorted(lines.inputFiles())
    if len(files) > 1 << FILE_BITS:
        raise ValueError(f"{path} has {len(files)} files; a delivery has {1 << FILE_BITS} at most")
    numbered = F.broadcast(spark.createDataFrame(list(zip(files, range(len(files)))), "_file string, _number bigint"))
    # A task reads a file from start to end, and counts its lines in the lower bits.
    line = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    lines = lines.select(*[F.coalesce(F.col(f), F.lit("")).alias(f) for f in fields],
                         F.input_file_name().alias("_file"), line.alias("_line"))
    fits = F.when(F.col("_line") < 1 << LINE_BITS, F.col("_line")).otherwise(F.raise_error("too many lines in a file").cast("bigint"))
    seq = F.lit(delivery_start(delivery)) + F.shiftleft("_number", LINE_BITS) + fits
    return lines.join(numbered, "_file").select(seq.alias("seq"), *fields)


def read_reports_csv(spark: SparkSession, path: str, delivery: int = 0) -> DataFrame:
    """Report lines from CSV files with a header, read as text by field name.

    ``seq`` grows with ``delivery``, then with the names of its files, then with
    the lines in a file. One task reads a file, so a large delivery should come in many.
    """
    return _read_csv(spark, path, REPORT_FIELDS, delivery)


def read_stations_csv(spark: SparkSession, path: str, delivery: int = 0) -> DataFrame:
    """Station-file lines from CSV files with a header; ``seq`` as for reports."""
    return _read_csv(spark, path, STATION_FIELDS, delivery)
