"""Connected components of a graph of document pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationclimate.llm.storage import keep


def _stars(edges: DataFrame) -> DataFrame:
    """One round: everything next to a node moves to the smallest id around that node."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("least")).select(
        "high", F.least("high", "least").alias("least"))
    # A node and all its neighbours hang on to the smallest id, so every path gets shorter.
    moved = both.join(smallest, "high").select(F.explode(F.array(
        F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
        F.struct(F.col("high"), F.col("least").alias("low")))).alias("edge"))
    return moved.select("edge.*").where("high > low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest id of the component of every node that has an edge: ``node``, ``root``.

    ``edges`` has columns ``high`` and ``low`` with ``high > low``. Groups of any
    size work, since a node only ever keeps the smallest id it knows of.
    """
    current = keep(edges.select("high", "low").distinct())
    state = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
        current = keep(_stars(current))
    roots = current.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
