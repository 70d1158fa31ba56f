"""Repeated lines across documents, equal or a few edits apart.

Two lines at most ``e`` edits apart, of which one is cut in ``e + 1`` segments,
have one of these segments in common, shifted by no more than the edits allow.
Every different line is therefore listed under its segments and looks up the
segments that lines of its length, or a little shorter, could share with it.
What meets is verified with a banded edit distance and joined to classes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationclimate.llm.components import components
from stationclimate.llm.storage import keep

#: Draws of a line to compare with all that share its segments before pairs are taken one by one.
MAX_DRAWS = 6


def _places(edits: int) -> list[tuple[int, int, int]]:
    """Where a line has segments to list and to look up: ``(shorter, i, shift)``.

    Each is segment ``i`` of a line that is ``shorter`` by so many characters,
    moved by ``shift``. With ``i`` segments before it, a shared segment has moved
    by at most ``i`` from the front and by at most ``edits - i`` from the back.
    The first ``edits + 1`` are the segments of the line itself, which it lists.
    """
    listed = [(0, i, 0) for i in range(edits + 1)]
    return listed + [(shorter, i, shift) for shorter in range(edits + 1) for i in range(edits + 1)
                     for shift in range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1)
                     if shorter or shift]


def _segments(lines: DataFrame, edits: int) -> DataFrame:
    """``key, check, segment, listed`` for all segments that each line lists or looks up."""
    places = F.array(*[F.struct(*[F.lit(x).alias(n) for n, x in zip(("shorter", "i", "shift"), place)])
                       for place in _places(edits)])
    # With four bytes for every character, a segment is found without reading the line up to it.
    each = lines.select("key", "check", F.encode("line", "UTF-32").alias("line")).select(
        "key", "check", "line", F.inline(places))
    other, i, parts = F.shiftright(F.octet_length("line"), 2) - F.col("shorter"), F.col("i"), edits + 1
    start, end = F.floor(other * i / parts), F.floor(other * (i + 1) / parts)
    return each.select(
        "key", "check", F.xxhash64(other, i, F.substring("line", (start + F.col("shift")) * 4 + 1, (end - start) * 4)).alias("segment"),
        ((F.col("shorter") == 0) & (F.col("shift") == 0)).alias("listed"))


def _odd(parts: Column) -> Column:
    """64 bits for the parts that stand an odd number of times in a line, each at a bit of its hash."""
    return F.aggregate(parts, F.lit(0).cast("bigint"), lambda bits, part: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.hash(part).bitwiseAND(63))))


def _may_match(other: str, edits: int) -> Column:
    """Whether a line could be within ``edits`` of another one.

    An edit changes two characters at most, and three words: a space more or
    less turns one word into two, or two into one.
    """
    def changed(column: str) -> Column:
        return F.bit_count(F.col(column).bitwiseXOR(F.col(other + column)))

    return (changed("characters") <= 2 * edits) & (changed("words") <= 3 * edits)


def _meeting_lines(lines: DataFrame, edits: int) -> DataFrame:
    """The different lines that share a segment with another one, and these segments."""
    # This asks for every column, so that segments and texts use one shuffle of the lines.
    known = lines.where(F.col("place").isNotNull() & F.col("line").isNotNull())
    # A line that only looks a segment up meets those listed there, not others that look it up.
    together = Window.partitionBy("segment")
    met = (_segments(known, edits).withColumn("n", F.count("*").over(together))
           .withColumn("any_listed", F.max("listed").over(together)).where("n > 1 and any_listed")
           .groupBy("key", "check").agg(F.collect_list(F.struct("segment", "listed")).alias("segments")))
    return known.join(met, ["key", "check"]).select(
        F.struct("place", "key", "check").alias("node"), "line", "segments",
        _odd(F.split("line", " ")).alias("words"), _odd(F.split("line", "")).alias("characters"))


def _linked(links: DataFrame | None, pairs: DataFrame, lines: DataFrame, edits: int) -> tuple[DataFrame, DataFrame]:
    """All links so far with those among new pairs, and the class of each linked line."""
    found = pairs.select(F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low")).distinct()
    for side in ("high", "low"):
        found = found.join(lines.select(F.col("node").alias(side), F.col("line").alias(f"{side}_line")), side)
    found = keep(found.where(F.levenshtein(F.col("high_line"), F.col("low_line"), edits) >= 0).select("high", "low"))
    links = found if links is None else links.unionByName(found)
    return links, keep(components(links))


def _near_lines(different: DataFrame, edits: int) -> DataFrame:
    """For each different line within ``edits`` of others, the place of the first line of its class.

    Of the lines listed under a segment, one drawn at random is compared with all
    that meet there, so many variants of a line take one comparison each. After
    some draws, those that are still in different classes are compared in pairs.
    """
    lines = keep(_meeting_lines(different, edits))
    members = lines.select("node", "words", "characters", F.explode("segments").alias("at")).select(
        "at.*", "node", "words", "characters")
    n_lines, links, left = lines.count(), None, None
    placed = members.withColumn("root", F.col("node"))
    for draw in range(MAX_DRAWS):
        drawn = placed.where("listed").groupBy("segment").agg(F.min(F.struct(
            F.xxhash64(F.lit(draw), "node").alias("order"), "node", "root", "words", "characters")).alias("drawn"))
        pairs = placed.join(drawn, "segment").where(
            (F.col("root") != F.col("drawn.root")) & _may_match("drawn.", edits))
        links, roots = _linked(links, pairs.select("node", F.col("drawn.node").alias("other")), lines, edits)
        placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        mixed = placed.groupBy("segment").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a < b")
        placed = keep(placed.join(mixed.select("segment"), "segment", "left_semi"))
        before, left = left or float("inf"), placed.groupBy("segment").count().agg(F.sum(F.col("count") ** 2)).first()[0] or 0
        if left <= n_lines or left > 0.9 * before:
            break
    if left:
        others = placed.where("listed").select("segment", F.col("node").alias("other"), *[
            F.col(c).alias(f"other_{c}") for c in ("root", "words", "characters")])
        pairs = placed.join(others, "segment").where(
            (F.col("root") != F.col("other_root")) & _may_match("other_", edits))
        links, roots = _linked(links, pairs.select("node", "other"), lines, edits)
    return roots.where("root < node").select("node.key", "node.check", F.col("root.place").alias("near"))


def repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 40) -> DataFrame:
    """Every line that repeats an earlier one: ``doc_id``, ``line_no``, ``key`` and ``like_doc_id``.

    Lines that are equal, or connected by steps of at most ``edits``, are a class.
    The earliest of a class is no repetition, and ``like_doc_id`` is its document.
    Lines are compared without white space around them; earlier means a smaller
    document id, then a smaller line number (from 0). ``key`` is a hash of the line.
    Lines shorter than ``min_chars`` are edits apart by chance, so they only count
    where they are equal and hold a letter or digit.

    Documents without an id come last: their lines count, but repeat nothing that
    has an id. Rows that share an id are one document: at equal line numbers, neither repeats the other.
    """
    long = F.length("line") >= min_chars
    lines = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                         F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .withColumn("line", F.btrim("line", F.lit(" \t\r"))).where(long | F.col("line").rlike(r"[\p{L}\p{N}]"))
             .withColumn("key", F.xxhash64("line")).withColumn("check", F.hash("line"))
             .withColumn("place", F.struct(F.col("doc_id").isNull().alias("unnamed"),
                                           F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "line_no")))
    different = lines.where(long).groupBy("key", "check").agg(F.min("place").alias("place"), F.first("line").alias("line"))
    near = _near_lines(different, edits)
    copies = (lines.groupBy("key", "check").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    marked = copies.join(near, ["key", "check"], "full_outer").select(
        "key", "check", F.coalesce("near", "first").alias("first"))
    return (lines.select("key", "check", "place").join(marked, ["key", "check"])
            .where((F.col("place") > F.col("first")) & ~F.col("place.unnamed"))
            .select("place.doc_id", "place.line_no", "key", F.col("first.doc_id").alias("like_doc_id")))


def drop_repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 40) -> DataFrame:
    """The documents without lines that repeat an earlier one; all columns stay.

    Of equal or nearly equal lines, the first stays. A document that loses all
    its words goes; one that had none stays as it is, and so does one without an id.
    """
    def mark(number: Column, key: Column) -> Column:
        return F.xxhash64(number, key)

    gone = repeated_lines(docs, edits, min_chars).groupBy("doc_id").agg(
        F.collect_set(mark(F.col("line_no"), F.col("key"))).alias("gone"))
    rows = docs.select(F.struct("*").alias("row"))
    # The hash of the line is part of the mark, as rows that share an id may have other texts.
    left = F.array_join(F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains(
        "gone", mark(i, F.xxhash64(F.btrim(line, F.lit(" \t\r")))))), "\n")
    cleaned = (rows.join(gone, F.col("row.doc_id").cast("bigint") == F.col("doc_id"), "left")
               .withColumn("left", F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(left)))
    return cleaned.where(F.col("gone").isNull() | F.col("left").rlike(r"\S")).select(
        *[F.col("left").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored document, its repeated lines, the document each repeats, and its class.

    A class is connected by equal or nearly equal lines; its id is the smallest
    document id in it. ``like_doc_ids`` goes with ``repeated_lines``, place by place:
    it has the document with the first line of the line's class. ``n_links`` counts
    the different other documents among them.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    repeated = keep(repeated_lines(docs))
    classes = components(repeated.select(F.col("doc_id").alias("high"), F.col("like_doc_id").alias("low")).where("high > low"))
    found = repeated.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("line_no", "like_doc_id"))).alias("lines"))
    everyone = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"))
    classes = classes.select(F.col("node").alias("doc_id"), "root")
    return everyone.join(found, "doc_id", "left").join(classes, "doc_id", "left").select(
        "doc_id", F.coalesce("root", "doc_id").alias("class_id"),
        F.coalesce(F.size(F.array_remove(F.array_distinct("lines.like_doc_id"), F.col("doc_id"))), F.lit(0))
        .cast("bigint").alias("n_links"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("bigint").alias("n_repeated"),
        F.coalesce("lines.line_no", F.array().cast("array<int>")).alias("repeated_lines"),
        F.coalesce("lines.like_doc_id", F.array().cast("array<bigint>")).alias("like_doc_ids"))
