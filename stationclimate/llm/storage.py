"""Where intermediate results go: the shared folder that the session names."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep(df: DataFrame) -> DataFrame:
    """Write a result to the shared checkpoint folder and continue from there.

    Lost executors can read it again. A session without a checkpoint folder,
    as in local tests, gets a temporary one.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None)
                                 or tempfile.mkdtemp(prefix="checkpoints-"))
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark a table of narrow rows for broadcasting if it has at most ``max_rows``.

    A larger one is joined by shuffling, as Spark sees fit.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
