"""URL filter: rules for known hosts, and trust along the links between hosts for all others.

Trust spreads from hosts that the rules allow along the links they set. Distrust spreads from hosts
that the rules block against the links: whoever links to a blocked host shares in its bad name. A host
takes the damped mean over its own links, so neither the number of judged hosts nor the number of
other hosts with the same links changes what reaches it. A host that no rule judges is blocked if
clearly more distrust than trust reaches it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.tables import corpus_table, join_small
from logwarden.llm.url_parts import url_host, url_path
from logwarden.session import ensure_checkpoint_dir

DAMPING = 0.85
ROUNDS = 10
#: Rounds between checkpoints, which keep the plans short.
CHECKPOINT_ROUNDS = 3
#: By how much distrust must exceed trust, both from 0 to 1. One link to a blocked host among 40 is enough.
MARGIN = 0.02

_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """``where`` is a host and the start of a path, such as ``example.com/en/``; subdomains are included."""

    verdict: str
    where: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.where.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


RULES = [UrlRule("allow", "com/"), UrlRule("block", "example.com/en/"), UrlRule("allow", "www.example.com/en/"),
         UrlRule("block", "net/es/"), UrlRule("block", "net/fr/")]


def longest_rule(rules: list[UrlRule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``where`` and ``verdict``; null if none does."""
    rules = sorted(rules, key=lambda r: -len(r.where))
    return F.coalesce(*[F.when(r.fits(host, path), F.struct(F.lit(r.where).alias("where"), F.lit(r.verdict).alias("verdict")))
                        for r in rules], F.lit(None).cast("struct<where:string,verdict:string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target)``: distinct links between different hosts in ``pages(host, html)``."""
    found = pages.select(F.col("host").alias("source"),
                         F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), 1))).alias("link"))
    target = url_host(F.concat(F.lit("x:"), F.regexp_replace("link", "(?i)^https?:", "")))
    return (found.select("source", target.alias("target"))
            .where("source <> '' and target <> '' and source <> target").distinct())


def propagate(links: DataFrame, seeds: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Spread the ranks of ``seeds(kind, host, rank)`` along ``links(kind, source, target)``.

    Both kinds of rank run side by side. Seeds keep their rank, 0 included; any other host takes the
    damped mean of the hosts that link to it. Returns ``(kind, host, rank)`` for hosts that are reached.
    """
    ensure_checkpoint_dir(links.sparkSession)
    seeds = seeds.checkpoint()
    degree = links.groupBy("kind", "target").agg(F.count("*").alias("degree"))
    links = (links.join(degree, ["kind", "target"])
             .join(seeds.select("kind", F.col("host").alias("target")), ["kind", "target"], "left_anti").checkpoint())
    start = seeds.where("rank > 0")
    rank = start
    for turn in range(1, rounds + 1):
        passed = (links.join(rank.withColumnRenamed("host", "source"), ["kind", "source"])
                  .groupBy("kind", F.col("target").alias("host"))
                  .agg(F.sum(DAMPING * F.col("rank") / F.col("degree")).alias("rank")))
        rank = passed.unionByName(start)
        if turn % CHECKPOINT_ROUNDS == 0:
            rank = rank.checkpoint()
    return rank


def distrusted_hosts(judged: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``(host)`` to block by link propagation, from ``judged(host, html, verdict)`` pages."""
    ensure_checkpoint_dir(judged.sparkSession)
    links = host_links(judged).checkpoint()
    if links.isEmpty():  # nothing to spread along
        return links.select(F.col("source").alias("host"))
    by_host = judged.where("host <> '' and verdict is not null").groupBy("host").agg(
        F.avg((F.col("verdict") == "allow").cast("double")).alias("trust"),
        F.avg((F.col("verdict") == "block").cast("double")).alias("distrust"))
    seeds = by_host.select(F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust"))
                           .alias("kind", "rank"), "host")
    both = links.select(F.lit("trust").alias("kind"), "source", "target").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target")))
    ranks = propagate(both, seeds, rounds).groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
          for kind in ("trust", "distrust")])
    return ranks.where(F.col("distrust") > F.col("trust") + MARGIN).select("host")


def judge_urls(pages: DataFrame, rules: list[UrlRule], rounds: int = ROUNDS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages(page_id, url, html, ...)``.

    The longest rule that fits decides; ``rule`` is null where the host's links decide. Pages without
    a host are allowed. Null pages have no links. ``rules`` are compiled into the plan, so they should
    number hundreds at most.
    """
    url = F.col("url").cast("string")
    named = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), F.col("html").cast("string"))
    judged = named.withColumn("found", longest_rule(rules, F.col("host"), F.col("path")))
    blocked = distrusted_hosts(judged.select("host", "html", F.col("found.verdict").alias("verdict")), rounds)
    rows = join_small(judged.drop("html"), blocked.withColumn("distrusted", F.lit(True)), "host", "left")
    verdict = F.coalesce("found.verdict", F.when(F.col("distrusted"), "block"), F.lit("allow"))
    return rows.select("page_id", "host", "path", F.col("found.where").alias("rule"), verdict.alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(corpus_table(spark, data_dir, "pages"), RULES)
