"""Mixing sources to target weights by iterative proportional fitting.

Token counts are summed to cells of source, language and topic. Raking scales
the cells to the target of each marginal in turn until all hold. A stated part
of all tokens is drawn. A cell gives at most all it has, and the others of its
source, language and topic make up for what it lacks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationclimate.llm.storage import broadcast_if_small, keep

MARGINALS = ("source", "lang", "topic")


def text_form(text: Column) -> Column:
    """A stand-in for a topic where documents have none: the form of the text."""
    words, lines = F.regexp_count(text, F.lit(r"\S+")), F.regexp_count(text, F.lit("\n")) + 1
    return (F.when(words < 50, "note").when(words < 12 * lines, "list")
            .when(words < 1000, "article").otherwise("long"))


def _scaled(rows: DataFrame, group: list[str], target: Column, names: list[str]) -> DataFrame:
    """Scale ``weight`` in each group until the weights, each cut at ``most``, sum to the target.

    Rows reach their ``most`` in the order of ``most / weight``. With the first of
    them held there, the others need a certain factor; the right one is the
    largest of these. ``names`` tell rows apart.
    """
    reach = F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).otherwise(float("inf"))
    first = Window.partitionBy(*group).orderBy(reach, *names).rowsBetween(Window.unboundedPreceding, -1)
    last = Window.partitionBy(*group).orderBy(*[F.desc(x) for x in (reach, *names)]).rowsBetween(
        Window.unboundedPreceding, 0)
    factor = F.try_divide(target - F.coalesce(F.sum("most").over(first), F.lit(0.0)), F.sum("weight").over(last))
    return rows.withColumn("factor", factor).withColumn("weight", F.col("weight") * F.coalesce(
        F.max("factor").over(Window.partitionBy(*group)), F.lit(0.0))).drop("factor")


def flattened(cells: DataFrame, name: str, power: float, wanted: float) -> DataFrame:
    """Target shares of a marginal: its present shares to a power below 1, which lifts rare values.

    No value is to give more of the ``wanted`` tokens than it has.
    """
    sums = cells.groupBy(name).agg((F.sum("tokens") ** power).alias("weight"),
                                   (F.sum("tokens") / wanted).alias("most"))
    return _scaled(sums, [], F.lit(1.0), [name]).select(name, F.least("weight", "most").alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-4,
         max_rounds: int = 60, wanted: float | None = None) -> DataFrame:
    """Weights of the cells, with sum 1, whose marginals meet the target shares.

    ``targets`` has for each marginal a table of its values and ``target``; a
    value without one gets no weight. Targets that contradict each other end
    where further rounds change little, or after ``max_rounds``. With a number of tokens
    ``wanted``, no weight exceeds what the tokens of its cell are of them.
    """
    known = cells
    for name, target in targets.items():
        known = known.join(target.select(F.col(name).alias("_value"), F.col("target").alias(f"target_{name}")),
                           F.col(name).eqNullSafe(F.col("_value")), "left").drop("_value").fillna(0.0, f"target_{name}")
    most = F.lit(float("inf")) if wanted is None else F.col("tokens") / wanted
    known = keep(known.withColumn("weight", F.col("tokens").cast("double")).withColumn("most", most))
    weight = F.least("weight", "most")
    off = [F.max(F.abs(F.col(f"sum_{n}") - F.col(f"target_{n}"))).alias(n) for n in targets]
    before = 0.0
    for _ in range(max_rounds):
        for name in targets:
            known = _scaled(known, [name], F.col(f"target_{name}"), list(targets))
        known = keep(known)
        sums = known.withColumns({f"sum_{n}": F.sum(weight).over(Window.partitionBy(n)) for n in targets})
        far = max(x or 0.0 for x in sums.agg(*off).first())
        if far <= tolerance or abs(before - far) <= 1e-3 * far:
            break
        before = far
    return known.select(*cells.columns, weight.alias("weight"))


def mix_documents(docs: DataFrame, topic: Callable[[Column], Column] | None = None, source_power: float = 0.7,
                  lang_power: float = 0.8, topic_power: float = 0.9, seed: int = 11,
                  share: float = 0.5) -> DataFrame:
    """Sampling chance of every document and whether it is drawn.

    Returns ``row`` (all columns of the document), ``topic``, ``n_tokens``,
    ``chance`` and ``drawn``. The chance is the same within a cell. The expected
    tokens drawn are the ``share`` of all and have the target marginals, as far as
    the cells have the tokens for it; scarce cells have a chance of 1. Drawing depends only on ``doc_id`` and ``seed``. Nulls are values
    of their own. Cells without any word keep all their documents.
    """
    text = F.coalesce("row.text", F.lit(""))
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.col("row.source").alias("source"), F.col("row.lang").alias("lang"),
        (text_form(text) if topic is None else topic(F.col("row"))).alias("topic"),
        F.regexp_count(text, F.lit(r"\S+")).cast("bigint").alias("n_tokens"))
    cells = keep(rows.groupBy(*MARGINALS).agg(F.sum("n_tokens").alias("tokens")))
    powers = zip(MARGINALS, (source_power, lang_power, topic_power))
    wanted = share * (cells.agg(F.sum("tokens")).first()[0] or 1)
    raked = rake(cells, {name: flattened(cells, name, power, wanted) for name, power in powers}, wanted=wanted)
    chance = F.least(F.col("weight") * wanted / F.col("tokens"), F.lit(1.0))
    chances = broadcast_if_small(keep(raked.select(
        *[F.col(name).alias(f"of_{name}") for name in MARGINALS],
        F.when(F.col("tokens") > 0, chance).otherwise(1.0).alias("chance"))))
    same = F.lit(True)
    for name in MARGINALS:
        same &= F.col(name).eqNullSafe(F.col(f"of_{name}"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id"), 11) / float(1 << 53)
    return rows.join(chances, same).select("row", "topic", "n_tokens", "chance",
                                           (draw < F.col("chance")).alias("drawn"))


def draw_documents(docs: DataFrame) -> DataFrame:
    """The documents drawn by ``mix_documents``, with their own columns."""
    return mix_documents(docs).where("drawn").select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling chances of the stored documents for flatter sources, languages and forms."""
    mixed = mix_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("row.doc_id", "row.source", "row.lang", "topic", "n_tokens", "chance", "drawn")
