"""URL filtering by rules, and by trust that spreads over the links between hosts.

Rules name a host and a path and hold for all subdomains; the longest one that
fits decides. Other pages are judged by their host: trust starts from hosts whose
pages are allowed by rule and follows their links; distrust starts from hosts
with blocked pages and follows links backwards, to those who link there. Both are
personalised PageRanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.common import broadcast_if_small, checkpointed

LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Iterations between two checkpoints.
STRIDE = 4


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column) -> Column:
    """A host and all domains above it."""
    labels = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source, target, weight``, the number of pages that link.

    ``pages`` has ``host, html``. A host and the domain above it, if that has pages too,
    belong together and count as linked once in both directions.
    """
    links = (
        pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("target"))
        .withColumn("target", F.translate("target", UPPER, LOWER)).where("source != target and source != ''")
        .groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
    hosts = pages.where("host != ''").select("host").distinct()
    above = F.expr("substring_index(host, '.', -greatest(1, length(host) - length(replace(host, '.', ''))))")
    family = hosts.withColumn("above", above).where("above != host").join(hosts.withColumnRenamed("host", "above"), "above").select(
        F.explode(F.array(F.struct(F.col("host").alias("source"), F.col("above").alias("target")),
                          F.struct(F.col("above").alias("source"), F.col("host").alias("target")))).alias("e")).select("e.*", F.lit(1).cast("long").alias("weight"))
    return links.union(family).groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, iterations: int = 12) -> DataFrame:
    """Personalised PageRank of both kinds: ``host, kind, rank``.

    ``seeds`` has ``host, kind, weight``; kind ``trust`` follows links and kind
    ``distrust`` goes against them. The ranks of a kind sum up to 1 at most.
    """
    both = links.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "weight"),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "weight"))).alias("e")).select("e.*")
    out = both.groupBy("kind", "host").agg(F.sum("weight").alias("out"))
    edges = checkpointed(both.join(out, ["kind", "host"]).select("kind", "host", "to", (damping * F.col("weight") / F.col("out")).alias("share")))
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = checkpointed(seeds.join(F.broadcast(total), "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("rank")))
    ranks = start
    for k in range(1, iterations + 1):
        moved = ranks.join(edges, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("rank") * F.col("share")).alias("rank"))
        ranks = moved.union(start.select("kind", "host", (1 - damping) * F.col("rank"))).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if k % STRIDE == 0:
            ranks = checkpointed(ranks)
    return ranks


def judged(pages: DataFrame, rules: DataFrame, tolerance: float = 4.0) -> DataFrame:
    """Verdict on every page: ``page_id, host, path, rule, verdict, trust, distrust``.

    ``pages`` has ``page_id, url, html``; ``rules`` has ``host, path, verdict`` (allow or
    block), and the longest that fits a page decides. ``rule`` is its host and path, or
    null. A page without a rule is blocked if its host's distrust exceeds
    ``tolerance`` times its trust. A url that is null or has no ``://`` has an empty host
    and path and no rule, and is allowed; so is a page of a host without links.
    """
    located = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    hosts = located.select("host").distinct()
    rule = F.struct(F.length(F.concat("rule_host", "rule_path")).alias("size"), F.concat("rule_host", "rule_path").alias("rule"), "rule_path", "rule_verdict")
    named = rules.select(*(F.col(c).alias(f"rule_{c}") for c in ("host", "path", "verdict")))
    fitting = checkpointed(
        hosts.select("host", F.explode(host_suffixes(F.col("host"))).alias("rule_host")).join(broadcast_if_small(named), "rule_host")
        .groupBy("host").agg(F.sort_array(F.collect_set(rule), asc=False).alias("rules")))
    best = F.expr("get(filter(rules, r -> startswith(path, r.rule_path)), 0)")

    def ruled(rows: DataFrame) -> DataFrame:
        return rows.join(broadcast_if_small(fitting), "host", "left").withColumn("best", best).drop("rules")

    seeds = (
        ruled(located.select("host", "path")).where("best is not null")
        .groupBy("host", F.when(F.col("best.rule_verdict") == "allow", "trust").otherwise("distrust").alias("kind")).agg(F.count("*").alias("weight"))
    )
    ranks = spread(host_links(located), seeds).groupBy("host").agg(
        *(F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind) for kind in ("trust", "distrust")))
    known = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    own = F.when(known[1] > tolerance * known[0], "block").otherwise("allow")
    return ruled(located.drop("html")).join(broadcast_if_small(checkpointed(ranks)), "host", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce(F.col("best.rule_verdict"), own).alias("verdict"),
        known[0].alias("trust"), known[1].alias("distrust"))
