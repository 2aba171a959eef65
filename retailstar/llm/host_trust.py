"""URL filters: path rules, and trust spread over the links between hosts.

A url is first judged by the longest rule that fits its host and path.  Hosts without a
fitting rule are judged by the link graph: trust flows along links from hosts with
explicitly allowed pages (personalised PageRank), distrust flows against the links from
hosts blocked as a whole, as a page that links to a blocked host is itself suspect.

Trust counts as a share of the rank that the host has if all hosts are trusted.  Distrust is
the share of a host's links that lead to blocked hosts, at once or over others, and fades with each
link.  So one stray link among many weighs little.  A host is blocked if most of its links are
distrusted and its distrust exceeds its trust by a factor.

Defined results for odd input: a null url, or one without ``://``, has an empty host and
path, no rule, and is allowed; null html has no links; repeated rows each get their own
row; hosts that no link and no rule touches are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.storage import stored

LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:https?:)?//[^\s"'>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    return _lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest fitting rule as written, else null.  ``rules`` maps ``host/path`` to allow or block."""
    choice = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        choice = F.when(fits, F.lit(rule)).otherwise(choice)
    return choice


def rule_verdict(rule: Column, rules: dict[str, str]) -> Column:
    return F.when(rule.isin([r for r, v in rules.items() if v == "allow"]), "allow").when(rule.isNotNull(), "block")


def _seed_flags(rule: Column, rules: dict[str, str]) -> list[Column]:
    """Whether the rule blocks the host as a whole, and whether it allows a page, as 0 or 1."""
    whole = rule.isin([r for r, v in rules.items() if v == "block" and r.endswith("/") and r.count("/") == 1])
    allowed = rule_verdict(rule, rules) == "allow"
    return [F.coalesce(flag.cast("int"), F.lit(0)).alias(name) for flag, name in ((whole, "blocked"), (allowed, "allowed"))]


def host_links(pages: DataFrame, rules: dict[str, str], url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links between hosts: ``source``, ``target``, their number ``n``, and what the rules say of the linked urls.

    Links within a host and from pages without one are there too.
    """
    links = pages.select(url_host(F.col(url_col)).alias("source"),
                         F.explode(F.regexp_extract_all(F.col(html_col), F.lit(LINK), 1)).alias("link"))
    url = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    return links.select("source", url_host(url).alias("target"), url_path(url).alias("path")).filter("target != ''") \
        .select("source", "target", *_seed_flags(fitting_rule(F.col("target"), F.col("path"), rules), rules)) \
        .groupBy("source", "target").agg(F.count("*").alias("n"), F.max("blocked").alias("blocked"), F.max("allowed").alias("allowed"))


def propagate(links: DataFrame, seeds: DataFrame, rounds: int = 12, damping: float = 0.85) -> DataFrame:
    """Trust and distrust per host, each from 0 to 1: ``host``, ``trust``, ``distrust``.

    ``seeds`` has ``host`` and the 0-or-1 columns ``trusted`` and ``blocked``.  All flows run in one
    loop over edges marked with their direction; each round is stored, so no round is
    computed twice.
    """
    seeds = stored(seeds.select("host", "trusted", "blocked"))
    blocked = seeds.filter("blocked = 1").select("host", F.lit(1.0).alias("distrust"))
    if links.isEmpty():
        return seeds.select("host", F.col("trusted").cast("double").alias("trust"), F.col("blocked").cast("double").alias("distrust"))
    out = links.groupBy("source").agg(F.sum("n").alias("total"))
    parts = stored(links.join(out, "source").select("source", "target", (damping * F.col("n") / F.col("total")).alias("part")))
    forward = parts.select(F.explode(F.array(F.lit("trust"), F.lit("rank"))).alias("flow"), F.col("source").alias("host"), F.col("target").alias("to"), "part")
    # Blocked hosts keep their full distrust, whatever they link to.
    against = parts.join(blocked.select(F.col("host").alias("source")), "source", "left_anti") \
        .select(F.lit("distrust").alias("flow"), F.col("target").alias("host"), F.col("source").alias("to"), "part")
    edges = stored(forward.unionByName(against))
    every = parts.select(F.explode(F.array("source", "target")).alias("host")).unionByName(seeds.select("host")).distinct()
    start = stored(
        every.select(F.lit("rank").alias("flow"), "host", F.lit(1 - damping).alias("score"))
        .unionByName(seeds.filter("trusted = 1").select(F.lit("trust").alias("flow"), "host", F.lit(1 - damping).alias("score")))
        .unionByName(blocked.select(F.lit("distrust").alias("flow"), "host", F.col("distrust").alias("score"))))
    scores = start
    for _ in range(rounds):
        moved = scores.join(edges, ["flow", "host"]).select("flow", F.col("to").alias("host"), (F.col("score") * F.col("part")).alias("score"))
        scores = stored(moved.unionByName(start).groupBy("flow", "host").agg(F.sum("score").alias("score")))
    of = lambda flow: F.coalesce(F.sum(F.when(F.col("flow") == flow, F.col("score"))), F.lit(0.0))
    return scores.groupBy("host").agg((of("trust") / of("rank")).alias("trust"), of("distrust").alias("distrust"))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", factor: float = 2.0, least: float = 0.5) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``."""
    urls = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")) \
        .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    links = stored(host_links(pages, rules, url_col, html_col))
    # Hosts that are only linked to count as well: most link targets have no page in the table.
    seeds = urls.filter("host != ''").select("host", *_seed_flags(F.col("rule"), rules)) \
        .unionByName(links.select(F.col("target").alias("host"), "blocked", "allowed")) \
        .groupBy("host").agg(F.max("blocked").alias("blocked"), F.max("allowed").alias("allowed")) \
        .select("host", "blocked", F.when(F.col("blocked") == 0, F.col("allowed")).otherwise(0).alias("trusted"))
    bad = propagate(links.filter("source != '' AND source != target"), seeds) \
        .filter((F.col("distrust") > least) & (F.col("distrust") > factor * F.col("trust"))).select("host", F.lit(True).alias("distrusted"))
    return urls.join(bad, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce(rule_verdict(F.col("rule"), rules), F.when(F.col("distrusted"), "block"), F.lit("allow")).alias("verdict"))
