"""URL filters: rules are found by their rarest literal token before they are tried.

A rule names tokens that every matching URL holds. It is listed under the one
that the fewest URLs have. The tokens of a URL fetch the rules listed under
them, and only those are checked against its host, path and text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TOKEN = "[^a-z0-9]+"

#: Site and start of the path, with the verdict for what lies below.
SITE_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
              ("com/fr/", "allow"), ("com/de/", "block")]

#: Literal token, pattern and verdict for URLs that no site rule covers.
PATTERN_RULES = [(word, rf"[/.-]{word}([/?#.-]|$)", "block") for word in (
    "casino", "poker", "bets", "adult", "xxx", "porn", "escort", "pills", "viagra", "spam", "ads",
    "login", "signup", "cart", "checkout", "torrent", "warez")]


def host_and_path(url) -> tuple[F.Column, F.Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    known = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(known > 0, F.substring(url, known + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def rule_table(spark: SparkSession, sites: Sequence[tuple[str, str]],
               patterns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules as rows: ``rule``, ``host``, ``start`` of the path, ``pattern``, ``verdict``, ``tokens``."""
    rows = spark.createDataFrame(
        [(s, None, v, s) for s, v in sites] + [(None, p, v, t) for t, p, v in patterns],
        "rule string, pattern string, verdict string, literal string")
    slash = F.instr("rule", "/")
    # A path may go on after the rule, so its last token counts only if it is closed.
    closed = F.when(F.col("rule").isNull(), F.col("literal")).otherwise(
        F.regexp_replace("literal", "[A-Za-z0-9]+$", ""))
    return rows.select(
        "rule", F.substring(F.col("rule"), F.lit(1), slash - 1).alias("host"),
        F.substring(F.col("rule"), slash, F.length("rule")).alias("start"), "pattern", "verdict",
        F.array_distinct(F.array_remove(F.split(F.lower(closed), _TOKEN), "")).alias("tokens"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Host, path, rule and verdict of every page: the longest site rule, else a pattern, else ``default``.

    A site rule covers its host and all subdomains where the path starts as it
    does. Among patterns that match, ``block`` wins. Rules have at least one
    token. A null URL has an empty host and path and gets ``default``.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("url").where("url is not null").distinct()
    tokens = urls.select("url", F.explode(F.array_distinct(F.split(F.lower("url"), _TOKEN))).alias("token"))
    numbered = rules.withColumn("rule_no", F.monotonically_increasing_id())
    by_token = numbered.select("*", F.explode("tokens").alias("token"))
    seen = (tokens.join(by_token.select("token").distinct(), "token", "left_semi")
            .groupBy("token").agg(F.count("*").alias("n")))
    rarest = Window.partitionBy("rule_no").orderBy(F.coalesce("n", F.lit(0)), "token")
    listed = (by_token.join(seen, "token", "left").withColumn("place", F.row_number().over(rarest))
              .where("place = 1").withColumnsRenamed({"host": "rule_host"}).drop("n", "place", "tokens"))
    tried = tokens.join(listed, "token").withColumns({"host": host, "path": path})
    covers = (F.concat(F.lit("."), "host").endswith(F.concat(F.lit("."), "rule_host"))
              & F.col("path").startswith(F.col("start")))
    hit = F.when(F.col("rule").isNotNull(), covers).otherwise(F.expr("lower(url) rlike pattern"))
    best = tried.where(hit).groupBy("url").agg(F.max(F.struct(
        F.coalesce(F.length("rule"), F.lit(0)).alias("size"), F.col("verdict").alias("verdict"),
        F.col("rule").alias("rule"))).alias("best"))
    return pages.select("page_id", "url").join(best, "url", "left").select(
        "page_id", host.alias("host"), path.alias("path"), "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every stored page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"),
                      rule_table(spark, SITE_RULES, PATTERN_RULES))
