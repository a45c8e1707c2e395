"""Judging URLs by host rules and, where no rule speaks, by trust and distrust along links.

Hosts that rules mostly allow are trusted seeds, hosts that they mostly block are distrusted seeds. Trust flows
from a page's host to the hosts it links to, as in personalised PageRank. A host's trust is the share of its visitors who
started at a trusted seed, if surfers start everywhere. Distrust flows backwards, from a blocked host to those that link to it: a
host's distrust is the chance that a surfer who starts there comes to a distrusted seed, by following the host's own links and
those behind them. Both are shares, so they can be compared, and neither depends on how many others link to the same seed. A host
is blocked if its distrust is above its trust and above a quarter. All of it is joins and sums in Spark.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Only anchors are links; images, scripts and styles often come from hosts that a page doesn't recommend.
_LINKED_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""


def host_of(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return _lower(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")))


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", html: str | None = "html",
               damping: float = 0.85, negligible: float = 0.001, seed_share: float = 0.5,
               least_distrust: float = 0.25) -> DataFrame:
    """``(key, host, path, rule, verdict, trust, distrust)`` for every row of ``pages``.

    ``rules`` has a ``rule`` such as ``example.com/de/`` and its ``verdict``, ``allow`` or ``block``. A rule fits its
    host and all subdomains if the URL's path starts with the rule's; the longest wins. Elsewhere ``rule`` is
    null and the verdict is ``block`` if the host's distrust is above its trust and at least ``least_distrust``, else
    ``allow``. Null and malformed URLs have an empty host and are allowed. Without ``html`` there are no links. Repeated rows stay repeated.
    """
    parts = pages.select(F.col(key).alias("key"), host_of(url).alias("host"), path_of(url).alias("path"))
    # Checkpointed, so that Spark can split the rows of a very common host in each join.
    ruled = _with_rule(parts, rules).checkpoint()
    shares = ruled.groupBy("host").agg(
        F.avg((F.coalesce("verdict", F.lit("")) == "allow").cast("double")).alias("trust"),
        F.avg((F.coalesce("verdict", F.lit("")) == "block").cast("double")).alias("distrust"), F.lit(1.0).alias("visits"))
    seeds = shares.select("host", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("share")) for kind in ("trust", "distrust", "visits")])).alias("s"))
    seeds = seeds.where(F.col("s.share") > seed_share).select("s.kind", "host", F.lit(1.0).alias("flow"))
    flow = propagated(seeds, host_links(pages, url, html), damping, negligible) if html else seeds
    sums = flow.groupBy("host").agg(*(
        F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("flow"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust", "visits")))
    scores = sums.select("host", F.when(F.col("visits") > 0, F.col("trust") / F.col("visits")).alias("trust"), "distrust")
    scored = ruled.join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    learned = F.when((F.col("distrust") > F.col("trust")) & (F.col("distrust") >= least_distrust), "block").otherwise("allow")
    return scored.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"),
                         "trust", "distrust")


def _with_rule(parts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest fitting rule and its verdict; rules meet each distinct host once, under all its parent domains."""
    split = F.split("rule", "/", 2)
    named = rules.select("rule", "verdict", _lower(split[0]).alias("domain"),
                         F.concat(F.lit("/"), F.coalesce(F.get(split, F.lit(1)), F.lit(""))).alias("start"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = parts.select("host").distinct().withColumn("domain", F.explode(domains))
    by_host = hosts.join(named, "domain").groupBy("host").agg(F.collect_list(F.struct(
        F.length("rule").alias("length"), "rule", "verdict", "start")).alias("fitting"))
    best = F.array_max(F.filter("fitting", lambda r: F.startswith(F.col("path"), r.start)))
    return (parts.join(by_host, "host", "left").withColumn("best", best)
            .select("key", "host", "path", "best.rule", "best.verdict"))


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(source, target, links)``: pages of one host that link to another host."""
    targets = F.array_distinct(F.transform(F.regexp_extract_all(html, F.lit(_LINKED_HOST), F.lit(1)), _lower))
    return (pages.select(host_of(url).alias("source"), F.explode(targets).alias("target"))
            .where("source != target and source != ''").groupBy("source", "target").agg(F.count("*").alias("links")))


def propagated(seeds: DataFrame, links: DataFrame, damping: float = 0.85, negligible: float = 0.001) -> DataFrame:
    """All flow ``(kind, host, flow)`` that starts at the seeds, round by round.

    A surfer follows a host's links by their number, ``damping`` of the time. In each round trust and visits go from a host to the
    next with the surfer, and a host takes over the distrust of the next as far as the surfer goes there; a distrusted seed itself takes over none, so that
    distrust is a chance. It ends when all trust and visits still under way, and the distrust that any host still receives, are ``negligible``
    shares of what they began with. Each round loses at least what ``damping`` takes, so that comes within about 40 rounds. Every round is checkpointed.
    """
    totals = links.groupBy("source").agg(F.sum("links").alias("total"))
    steps = links.join(totals, "source").withColumn("part", damping * F.col("links") / F.col("total"))
    ahead = steps.select(F.explode(F.array(F.lit("trust"), F.lit("visits"))).alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "part")
    blocked = seeds.where("kind = 'distrust'").select(F.col("host").alias("source"))
    back = steps.join(blocked, "source", "left_anti").select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"), "part")
    edges = ahead.unionByName(back).checkpoint()
    rounds = [seeds.checkpoint()]

    def under_way() -> dict[str, float]:
        found = rounds[-1].groupBy("kind").agg(F.sum("flow").alias("all"), F.max("flow").alias("most")).collect()
        return {r.kind: r.most if r.kind == "distrust" else r.all for r in found}

    start = under_way()
    while any(flow > negligible * start[kind] for kind, flow in under_way().items()):
        rounds.append(rounds[-1].join(edges, ["kind", "host"]).groupBy("kind", F.col("next").alias("host"))
                      .agg(F.sum(F.col("flow") * F.col("part")).alias("flow")).checkpoint())
    return reduce(DataFrame.unionByName, rounds)
