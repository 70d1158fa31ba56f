"""The nearest neighbour of every station by its climate statistics.

Stations are sorted into groups of similar ones. The best match in its own group
bounds how far the match of a station can be, so only groups whose box of
statistics comes that close are searched.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationclimate.operators.features import FEATURE_NAMES, GROUP
from stationclimate.sources.store import ensure_checkpoint_dir

#: Stations in a group, as long as there are no more than ``MAX_GROUPS``.
GROUP_SIZE, MAX_GROUPS = 64, 4096
#: Bits of each statistic that order the stations.
_BITS = 6


def _distance(a: list[Column], b: list[Column]) -> Column:
    """Exact squared distance of statistics in hundredths."""
    return reduce(add, [(x - y) * (x - y) for x, y in zip(a, b)]).cast("decimal(38,0)")


def _to_box(prefix: str) -> Column:
    """Exact squared distance of a row to the box of a group."""
    outside = [F.greatest(F.col(f"{prefix}low_{c}") - F.col(c), F.col(c) - F.col(f"{prefix}high_{c}"), F.lit(0).cast("decimal(18,0)"))
               for c in FEATURE_NAMES]
    return reduce(add, [x * x for x in outside]).cast("decimal(38,0)")


def _grouped(rows: DataFrame) -> DataFrame:
    """Add ``place``, the group: the statistics' leading bits, taken in turns, order the rows."""
    bounds = rows.agg(F.count("*").alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for c in FEATURE_NAMES for f in (F.min, F.max)]).first()
    bits = []
    for c in FEATURE_NAMES:
        low, high = float(bounds[f"min_{c}"] or 0), float(bounds[f"max_{c}"] or 0)
        bits.append(F.floor((F.col(c) - low) / max(high - low, 1.0) * ((1 << _BITS) - 1)).cast("bigint"))
    order = reduce(add, [F.shiftleft(F.shiftright(x, bit).bitwiseAND(1), bit * len(bits) + i)
                         for bit in range(_BITS) for i, x in enumerate(bits)])
    groups = min(max(math.ceil(bounds.n / GROUP_SIZE), 1), MAX_GROUPS)
    return (rows.withColumn("order", order).repartitionByRange(groups, "order", *GROUP)
            .withColumn("place", F.spark_partition_id()).drop("order").checkpoint())


def most_similar(features: DataFrame) -> DataFrame:
    """``station, lon, lat`` of every feature row with ``match_station, match_lon, match_lat`` and ``distance``.

    The match is the row of another station with the smallest squared Euclidean
    distance over the eight statistics; ties go to the smallest station, then
    lon, then lat. Statistics have two decimals at most, and distances are exact.
    Without a second station there are no rows.
    """
    ensure_checkpoint_dir(features.sparkSession)
    # Bounds, ranges and groups are taken from the same rows, so these are made once.
    rows = _grouped(features.select(
        *GROUP, *[F.round(F.col(c) * 100).cast("decimal(18,0)").alias(c) for c in FEATURE_NAMES]).checkpoint())
    other = rows.select(F.struct(*GROUP).alias("other"), F.col("place").alias("other_place"),
                        *[F.col(c).alias(f"other_{c}") for c in FEATURE_NAMES])
    mine, theirs = [F.col(c) for c in FEATURE_NAMES], [F.col(f"other_{c}") for c in FEATURE_NAMES]
    differs = F.col("station") != F.col("other.station")
    match = F.min(F.struct(_distance(mine, theirs).alias("distance"), "other")).alias("match")
    # The first and the last station are never both the one asked for, so everyone has a match to start with.
    ends = rows.agg(*[F.struct(f(F.struct(*GROUP, "place", *FEATURE_NAMES)).alias("row")).alias(f.__name__) for f in (F.min, F.max)])
    ends = ends.select(F.explode(F.array("min.row", "max.row")).alias("row")).select(
        F.struct(*[F.col(f"row.{c}").alias(c) for c in GROUP]).alias("other"), F.col("row.place").alias("other_place"),
        *[F.col(f"row.{c}").alias(f"other_{c}") for c in FEATURE_NAMES])
    near = (rows.join(other, F.col("place") == F.col("other_place")).filter(differs)
            .unionByName(rows.crossJoin(F.broadcast(ends)).filter(differs)))
    known = near.groupBy(*GROUP, "place", *FEATURE_NAMES).agg(match).checkpoint()

    boxes = rows.groupBy(F.col("place").alias("box")).agg(
        *[f(c).alias(f"{name}_{c}") for c in FEATURE_NAMES for f, name in ((F.min, "low"), (F.max, "high"))])
    # Each row asks the groups that could hold a match as good; there are at most MAX_GROUPS boxes.
    asking = known.join(F.broadcast(boxes), (F.col("place") != F.col("box")) & (_to_box("") <= F.col("match.distance"))).select(
        *GROUP, *FEATURE_NAMES, "box")
    far = (asking.join(other, F.col("box") == F.col("other_place")).filter(differs).groupBy(*GROUP).agg(match))
    best = known.select(*GROUP, "match").unionByName(far).groupBy(*GROUP).agg(F.min("match").alias("match"))
    return best.select(*GROUP, *[F.col(f"match.other.{c}").alias(f"match_{c}") for c in GROUP],
                       (F.col("match.distance").cast("double") / 10_000).alias("distance"))
