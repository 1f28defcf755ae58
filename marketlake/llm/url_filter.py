"""Which pages may be used, by URL rules and by the company their hosts keep.

Rules name a host and the beginning of a path (``example.com/de/``); they hold for the
host and its subdomains, and the longest rule that fits decides. Every other page
is judged by its host's place in the link graph:

* *Trust* is a PageRank that restarts at hosts with allowed pages: it flows along links.
* *Distrust* restarts at hosts that a rule blocks as a whole and flows against the
  links: who links to bad hosts is suspicious.

A host with more distrust than ``tolerance`` times its trust is blocked, ties and
hosts without links are allowed. Null URLs and such without ``://`` have an empty host and
path and are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketlake.sources.scratch import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAMPING = 0.85
ROUNDS = 15
ROUNDS_STORED = 5
TOLERANCE = 1.0
#: The rules of this corpus: verdict by host and path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block",
         "org/fr/": "allow"}
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """After the first ``://`` up to the path; A-Z become lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        own = (host == name) | host.endswith(f".{name}")
        found = F.when(own & path.startswith(f"/{start}"), F.lit(rule)).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target): hosts of a page and of the absolute links in its ``html``."""
    links = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    target = F.regexp_replace("link", "^//", "http://")
    return (pages.select(host_of(F.col("url")).alias("source"), links.alias("link"))
            .select("source", host_of(target).alias("target")))


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, trust, distrust) from ``seeds`` (host, allowed, blocked).

    Both walks run in one table, the second over reversed links.
    """
    links = (links.where("source <> target and source <> '' and target <> ''")
             .groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))
    walks = links.select("n", F.explode(F.array(
        F.struct(F.lit("trust").alias("walk"), F.col("source").alias("host"), F.col("target").alias("to")),
        F.struct(F.lit("distrust").alias("walk"), F.col("target").alias("host"), F.col("source").alias("to")),
    )).alias("w")).select("w.*", "n")
    walks = stored(walks, "url-walks")
    total = walks.groupBy("walk", "host").agg(F.sum("n").alias("total"))
    edges = stored(walks.join(total, ["walk", "host"])
                   .select("walk", "host", "to", (F.col("n") / F.col("total")).alias("share")),
                   "url-edges")

    marks = seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), "allowed", F.lit("distrust"), "blocked")).alias("walk", "n")).where("n > 0")
    sums = marks.groupBy("walk").agg(F.sum("n").alias("total"))
    restart = stored(marks.join(F.broadcast(sums), "walk")
                     .select("walk", "host", (F.col("n") / F.col("total")).alias("score")),
                     "url-seeds")

    scores = restart
    for k in range(1, ROUNDS + 1):
        moved = (edges.join(scores, ["walk", "host"])
                 .select("walk", F.col("to").alias("host"),
                         (DAMPING * F.col("share") * F.col("score")).alias("score")))
        scores = (moved.union(restart.withColumn("score", (1 - DAMPING) * F.col("score")))
                  .groupBy("walk", "host").agg(F.sum("score").alias("score")))
        if k % ROUNDS_STORED == 0:
            scores = stored(scores, "url-scores")
    of = lambda walk: F.coalesce(F.sum(F.when(F.col("walk") == walk, F.col("score"))), F.lit(0.0))
    return scores.groupBy("host").agg(of("trust").alias("trust"), of("distrust").alias("distrust"))


def judge_pages(pages: DataFrame, links: DataFrame, rules: dict[str, str],
                tolerance: float = TOLERANCE) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust``, ``distrust``."""
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    judged = (pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
              .withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
              .withColumn("ruled", F.element_at(verdicts, F.coalesce("rule", F.lit("")))))
    whole_host = F.col("rule").endswith("/") & (F.instr("rule", "/") == F.length("rule"))
    seeds = judged.groupBy("host").agg(
        F.count_if(F.col("ruled") == "allow").alias("allowed"),
        F.count_if((F.col("ruled") == "block") & whole_host).alias("blocked"))
    suspicious = F.coalesce(F.col("distrust") > tolerance * F.col("trust"), F.lit(False))
    return (judged.join(propagate(links, seeds), "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", F.when(suspicious, "block").otherwise("allow")).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"),
                    F.coalesce("distrust", F.lit(0.0)).alias("distrust")))


def run_url_filter(spark, source_dir: str) -> DataFrame:
    """The verdict on every page, from its own links."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return judge_pages(pages, page_links(pages), RULES)
