"""URL filtering by rules and by trust that spreads along the links between hosts.

A URL that a rule fits gets the rule's verdict.  For all others the host
decides: trust starts at hosts whose pages the rules allow and follows the
links, distrust starts at hosts whose pages the rules block and follows the
links backwards, since who links to a bad host is suspect.  A host starts with the
share of its own pages that the rules allow or block.  Trust is a personalised
PageRank; distrust is the mean over a host's links to other hosts, so it stays the
same however many hosts link to a bad one.  A host whose distrust exceeds its
trust by ``THRESHOLD`` is blocked.

Defined results: a null URL, or one without ``://``, has an empty host and path,
which no rule fits, and is allowed; null pages link nowhere; repeated pages are
judged one by one and count as often as they stand there; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.graph import inherit, propagate
from logtide.session import materialize

DAMPING = 0.85
ROUNDS = 15
THRESHOLD = 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)<a\s(?:[^>]*?\s)?href\s*=\s*["']?\s*([^"'\s>]*)"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, without ASCII case."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits: same host or a subdomain of it, and a path that starts alike."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        same = (host == name) | host.endswith("." + name)
        fits.append(F.when(same & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """``src, dst, n``: how many links lead from one host's pages to another's (or back to its own)."""
    target = F.regexp_replace(F.col("href"), "^//", "http://")
    dst = (
        F.when(F.col("href").rlike(r"(?i)^(https?:)?//"), url_host(target))
        .when(F.col("href").rlike(r"(?i)^[a-z][a-z0-9+.-]*:"), F.lit(""))  # mail addresses, scripts
        .otherwise(F.col("host"))
    )
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("href"))
    return (
        links.select(F.col("host").alias("src"), dst.alias("dst"))
        .where("src != '' AND dst != ''")
        .groupBy("src", "dst")
        .agg(F.count("*").alias("n"))
    )


def host_scores(pages: DataFrame) -> DataFrame:
    """``host, trust, distrust`` from pages with ``host``, ``html`` and the rules' ``ruled`` verdict."""
    links = materialize(host_links(pages), "host-links")
    hosts = pages.where("host != ''").groupBy(F.col("host").alias("node")).agg(
        F.avg((F.col("ruled") == "allow").cast("double")).alias("allowed"),
        F.avg((F.col("ruled") == "block").cast("double")).alias("blocked"),
    )
    hosts = materialize(hosts, "seeds")
    allowed = hosts.select(F.lit("trust").alias("kind"), "node", F.col("allowed").alias("seed"))
    edges = materialize(_weighted(links).select(F.lit("trust").alias("kind"), "src", "dst", "weight"), "host-edges")
    trust = propagate(edges, allowed, DAMPING, ROUNDS).select("node", F.col("score").alias("trust"))
    outward = materialize(_weighted(links.where("src != dst")), "outward-links")
    distrust = inherit(outward, hosts.select("node", F.col("blocked").alias("seed")), DAMPING, ROUNDS)
    # Trust adds up over all hosts that link here; like distrust it has to stay below one.
    bounded = F.greatest(F.col("trust") / (1 + F.col("trust")), "allowed")
    # What its own pages show of a host stands, whoever links to it.
    shown = F.col("blocked") - F.col("allowed") >= THRESHOLD
    return (
        hosts.join(trust, "node", "left")
        .join(distrust.withColumnRenamed("score", "distrust"), "node")
        .select(F.col("node").alias("host"), F.when(shown, F.col("allowed")).otherwise(bounded).alias("trust"), "distrust")
    )


def _weighted(links: DataFrame) -> DataFrame:
    """``src, dst, weight``: the share of a host's links that lead to each other host."""
    totals = links.groupBy("src").agg(F.sum("n").alias("total"))
    return links.join(totals, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("weight"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every page; ``rules`` maps ``host/path`` to allow or block."""
    named = pages.select("page_id", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    named = named.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdicts = [F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()]
    named = named.withColumn("ruled", F.coalesce(*verdicts, F.lit("none")))
    host_blocked = F.coalesce(F.col("distrust") - F.col("trust") >= THRESHOLD, F.lit(False))
    return (
        named.drop("html")
        .join(host_scores(named), "host", "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            F.when(F.col("ruled") != "none", F.col("ruled")).when(host_blocked, "block").otherwise("allow").alias("verdict"),
            "trust",
            "distrust",
        )
    )
