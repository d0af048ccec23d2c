"""Allows or blocks page addresses by rules, and hosts without a rule by whom they link to."""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from callcorpus.session import store
from callcorpus.sources.tables import read_table


DAMPING = 0.5
#: A host without rules whose links all go to blocked hosts gets DAMPING * (1 - DAMPING); half such links are enough.
THRESHOLD = DAMPING * (1 - DAMPING) / 2


class UrlRule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""
    verdict: str  # allow or block
    host: str
    path: str


RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_address(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of an address; both '' without a ``://``."""
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return _lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def matching_rule(rules: tuple[UrlRule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + rule.host)) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """source, target, share: each host's links to other hosts, as shares of all its links to others."""
    target = "(?i)<a\\s[^>]*?href\\s*=\\s*[\"']?\\s*(?:https?:)?//([^/?#\"'\\s>]+)"
    links = (pages.where(F.contains("html", F.lit("//")))
             .select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(target), F.lit(1))).alias("target"))
             .select("source", _lower(F.col("target")).alias("target")).where("source <> '' and source <> target")
             .groupBy("source", "target").agg(F.count("*").alias("n")))
    sums = links.groupBy("source").agg(F.sum("n").alias("all"))
    return links.join(sums, "source").select("source", "target", (F.col("n") / F.col("all")).alias("share"))


def spread_scores(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = 1e-4) -> DataFrame:
    """host, trust, distrust: personalised PageRank from ``seeds`` (host, trust, distrust).

    Trust follows links: a host passes ``damping`` of its score on, by the links' shares. Distrust
    runs against them, to the hosts that link to a distrusted one. A host keeps 1 - damping of its own seed.
    Rounds go on until no score changes by more than ``tolerance``; as each round shrinks the
    changes by the damping, that always happens.
    """
    keep = 1 - damping
    own = store(seeds.select("host", (keep * F.col("trust")).alias("trust"), (keep * F.col("distrust")).alias("distrust")), "host-scores")
    if links.isEmpty():
        return own
    scores = own
    while True:
        forward = links.join(scores.select(F.col("host").alias("source"), "trust"), "source").select(
            F.col("target").alias("host"), (damping * F.col("share") * F.col("trust")).alias("trust"), F.lit(0.0).alias("distrust"))
        back = links.join(scores.select(F.col("host").alias("target"), "distrust"), "target").select(
            F.col("source").alias("host"), F.lit(0.0).alias("trust"), (damping * F.col("share") * F.col("distrust")).alias("distrust"))
        new = store(own.union(forward).union(back).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")),
                    "host-scores")
        old = scores.select("host", F.col("trust").alias("t"), F.col("distrust").alias("d"))
        change = new.join(old, "host", "left").agg(F.max(F.greatest(
            F.abs(F.col("trust") - F.coalesce("t", F.lit(0.0))), F.abs(F.col("distrust") - F.coalesce("d", F.lit(0.0)))))).first()[0]
        scores = new
        if change is None or change <= tolerance:
            return scores


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, threshold: float = THRESHOLD) -> DataFrame:
    """page_id, host, path, rule, verdict for every row of ``pages`` (page_id, url, html).

    The longest rule that fits an address decides; ``rule`` names it. Without one, ``rule`` is null and
    the page's host decides. Hosts start with the shares of their pages that rules allow (trust) and
    block (distrust), both spread over the links between hosts, and a host is blocked if its
    distrust exceeds its trust by ``threshold`` or more. Pages without a host are allowed.
    """
    host, path = split_address(F.col("url"))
    named = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    judged = named.withColumn("found", matching_rule(rules, F.col("host"), F.col("path")))
    seeds = judged.where("host <> ''").groupBy("host").agg(
        F.avg(F.when(F.col("found.verdict") == "allow", 1.0).otherwise(0.0)).alias("trust"),
        F.avg(F.when(F.col("found.verdict") == "block", 1.0).otherwise(0.0)).alias("distrust"))
    scores = spread_scores(seeds, store(host_links(named), "host-links"))
    bad = scores.where(F.col("distrust") - F.col("trust") >= threshold).select("host", F.lit("block").alias("by_links"))
    return judged.drop("html").join(bad, "host", "left").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", "by_links", F.lit("allow")).alias("verdict"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(read_table(spark, data_dir, "pages"))
