"""Data-quality audits of the load: repeated keys, conflicting lines, unreachable stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationclimate.operators.clean import KEY_BY_TIME, MEASURE_COLUMNS, TEXT_COLUMNS
from stationclimate.sources.store import latest_per_key


def duplicate_key_audit(valid: DataFrame) -> DataFrame:
    """Keys held by two or more kept lines, the winning ``seq`` and whether the copies differ.

    Copies differ when a measure differs as a number or a text field differs
    as text (two missing values are equal): a key conflicts exactly when some
    field has more than one distinct value, a missing text counting as a
    value of its own.

    Repeated keys are found first with a hash aggregate over fixed-width
    columns; only the lines of those keys, a small share of all lines, are
    then aggregated over their text fields, so long report texts are never
    sorted for keys that occur once.
    """
    repeated = (valid.groupBy(*KEY_BY_TIME)
                .agg(F.count(F.lit(1)).alias("n_lines"), F.max("seq").alias("winner_seq"))
                .filter(F.col("n_lines") >= 2))
    copies = valid.join(repeated.select(*KEY_BY_TIME), KEY_BY_TIME, "left_semi")
    spread = []
    for m in MEASURE_COLUMNS:
        spread.append(F.max(m) != F.min(m))
    for t in TEXT_COLUMNS:
        # Missing text compares as its own value: map it outside the text range.
        v = F.coalesce(F.concat(F.lit("v"), F.col(t)), F.lit("n"))
        spread.append(F.max(v) != F.min(v))
    conflict = spread[0]
    for c in spread[1:]:
        conflict = conflict | c
    differs = copies.groupBy(*KEY_BY_TIME).agg(conflict.alias("conflicting"))
    return (repeated.join(differs, KEY_BY_TIME)
            .select(*KEY_BY_TIME, "n_lines", "winner_seq", "conflicting"))


def station_name_conflicts(readable: DataFrame) -> DataFrame:
    """Station texts on two or more readable lines, and the position the load keeps."""
    return (readable.groupBy("station").agg(
                F.count(F.lit(1)).alias("n_lines"),
                F.countDistinct("lon", "lat").alias("n_positions"),
                F.min(F.struct("seq", "lon", "lat")).alias("_first"))
            .filter(F.col("n_lines") >= 2)
            .select("station", "n_lines", F.col("n_positions").cast("bigint").alias("n_positions"),
                    F.col("_first.lon").alias("kept_lon"), F.col("_first.lat").alias("kept_lat")))


def shared_location_collisions(by_time: DataFrame, by_station: DataFrame) -> DataFrame:
    """Positions with several station texts, and the rows the place-keyed table hides there."""
    t = by_time.groupBy("lat", "lon").agg(
        F.countDistinct("station").alias("n_stations"), F.count(F.lit(1)).alias("n_by_time"))
    s = by_station.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n_by_station"))
    return (t.filter(F.col("n_stations") >= 2).join(s, ["lat", "lon"], "left")
            .select("lat", "lon", F.col("n_stations").cast("bigint").alias("n_stations"),
                    "n_by_time", F.coalesce("n_by_station", F.lit(0)).alias("n_by_station"))
            .withColumn("lost", F.col("n_by_time") - F.col("n_by_station")))


def unlisted_report_stations(by_time: DataFrame, stations: DataFrame) -> DataFrame:
    """Reporting station texts and positions that the station table does not list there.

    ``listed`` tells whether the station text is listed at another position.
    """
    reported = by_time.groupBy("station", "lat", "lon").agg(F.count(F.lit(1)).alias("n_obs"))
    exact = stations.select("station", "lat", "lon")
    missing = reported.join(exact, ["station", "lat", "lon"], "left_anti")
    names = stations.select("station").distinct().withColumn("listed", F.lit(True))
    return (missing.join(names, "station", "left")
            .select("station", "lat", "lon", F.coalesce("listed", F.lit(False)).alias("listed"),
                    "n_obs"))


def station_data_gaps(by_time: DataFrame) -> DataFrame:
    """Per station text and year: days with data, days without, and the longest gap.

    A gap is a run of calendar days of the year without any observation of
    the station, including runs at the start or end of the year.
    ``longest_gap_start`` is the first day of the longest gap (the earliest
    one on a tie), null when the station reported every day.

    Distinct report days are at most 366 per station and year, so the window
    that orders them holds a bounded group whatever the number of rows.
    """
    days = by_time.select("station", "year", "date").distinct()
    # Sentinel days just outside the year close the leading and trailing gaps.
    edges = (days.select("station", "year").distinct()
             .withColumn("date", F.explode(F.array(
                 F.date_sub(F.make_date("year", F.lit(1), F.lit(1)), 1),
                 F.date_add(F.make_date("year", F.lit(12), F.lit(31)), 1)))))
    w = Window.partitionBy("station", "year").orderBy("date")
    steps = (days.unionByName(edges)
             .withColumn("prev", F.lag("date").over(w))
             .withColumn("gap", F.datediff("date", "prev") - 1)
             .filter(F.col("gap") > 0)
             .groupBy("station", "year")
             .agg(F.min(F.struct((-F.col("gap")).alias("neg"),
                                 F.date_add("prev", 1).alias("start"))).alias("_longest")))
    counts = days.groupBy("station", "year").agg(F.count(F.lit(1)).alias("n_days"))
    year_len = F.datediff(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)),
                          F.make_date("year", F.lit(1), F.lit(1)))
    return (counts.join(steps, ["station", "year"], "left")
            .select("station", "year", "n_days",
                    (year_len - F.col("n_days")).cast("bigint").alias("missing_days"),
                    F.coalesce(-F.col("_longest.neg"), F.lit(0)).cast("int").alias("longest_gap"),
                    F.col("_longest.start").alias("longest_gap_start")))


#: Lowest and highest possible reading of each measure; None leaves a side open.
POSSIBLE = {"tmp": (-130, 135), "relh": (0, 100), "drct": (0, 360), "sknt": (0, 220),
            "alti": (25, 33), "vsby": (0, None)}


def implausible_readings(by_time: DataFrame) -> DataFrame:
    """One row for each stored reading that is physically impossible.

    Readings outside ``POSSIBLE`` are, and dew points above the temperature.
    """
    broken = {"dwp": F.col("dwp") > F.col("tmp")}
    for measure, (low, high) in POSSIBLE.items():
        broken[measure] = F.col(measure) < low
        if high is not None:
            broken[measure] |= F.col(measure) > high
    found = F.array_compact(F.array(*[
        F.when(rule, F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")))
        for m, rule in broken.items()]))
    return by_time.select("time", "station", "lon", "lat", F.explode(found).alias("_r")).select(
        "time", "station", "lon", "lat", "_r.measure", "_r.value")


def _stays(rows: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    """Join neighbouring rows of one position into stays, inside each ``within`` group."""
    w = Window.partitionBy(*within).orderBy(*order)
    same = (F.lag("lat").over(w) == F.col("lat")) & (F.lag("lon").over(w) == F.col("lon"))
    marked = rows.withColumn("_new", F.when(same, 0).otherwise(1))
    return (marked.withColumn("stay", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*within, "stay")
            .agg(F.first("lat").alias("lat"), F.first("lon").alias("lon"),
                 F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
                 F.sum("n_obs").alias("n_obs")))


def station_position_history(by_time: DataFrame) -> DataFrame:
    """Where each station stood and when: one row per unbroken run of rows at a position.

    Stays are found within each day first, then across days, so no task orders
    all rows of a busy station.
    """
    rows = by_time.select("station", "date", "lat", "lon", F.col("time").alias("first_time"),
                          F.col("time").alias("last_time"), F.lit(1).cast("bigint").alias("n_obs"))
    days = _stays(rows, ["station", "date"], ["first_time", "lat", "lon"]).withColumnRenamed("stay", "part")
    return _stays(days, ["station"], ["date", "part"]).select(
        "station", "lat", "lon", "first_time", "last_time", "n_obs")


def delivery_changes(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Every value that a later delivery changes in the time-keyed observations.

    Both are kept report lines with ``seq``. ``change`` is ``corrected`` where the key
    was stored before, else ``added``. Only stored lines whose key is
    delivered again are de-duplicated and compared.
    """
    new = latest_per_key(delivered, KEY_BY_TIME)
    old = latest_per_key(stored.join(new.select(*KEY_BY_TIME), KEY_BY_TIME, "left_semi"), KEY_BY_TIME)
    values = [*MEASURE_COLUMNS, *TEXT_COLUMNS]
    both = (new.select(*KEY_BY_TIME, "seq", F.struct(*values).alias("new"))
            .join(old.select(*KEY_BY_TIME, F.col("seq").alias("old_seq"), F.struct(*values).alias("old")),
                  KEY_BY_TIME, "left")
            .filter(F.col("old_seq").isNull() | (F.col("seq") > F.col("old_seq"))))

    def field(name: str) -> F.Column:
        number = name in MEASURE_COLUMNS
        nothing = F.lit(None).cast("string" if number else "double")
        sides = [F.col(f"{side}.{name}") for side in ("old", "new")]
        numbers, texts = (sides, [nothing] * 2) if number else ([nothing] * 2, sides)
        return F.struct(F.lit(name).alias("field"), numbers[0].alias("old_number"), numbers[1].alias("new_number"),
                        texts[0].alias("old_text"), texts[1].alias("new_text"))

    change = F.when(F.col("old_seq").isNull(), "added").otherwise("corrected")
    return (both.select(*KEY_BY_TIME, change.alias("change"), F.inline(F.array(*map(field, values))))
            .filter(~(F.col("old_number").eqNullSafe(F.col("new_number"))
                      & F.col("old_text").eqNullSafe(F.col("new_text"))))
            .select(*KEY_BY_TIME, "field", "change", "old_number", "new_number", "old_text", "new_text"))
