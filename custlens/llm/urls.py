"""URL filtering by host rules and by a labelled tree of path templates.

The paths of a host are generalised level by level. A segment stays literal
only where it is frequent and where its share of bad labelled pages differs
clearly from that of its siblings; variable segments (ids, slugs) and branches
that behave alike merge into the wildcard `*`. Each template then has a share
of bad pages, smoothed towards its host's and that towards the overall one,
and templates above a limit are rejected.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.session import materialize

LEVELS = 4
MIN_PAGES = 20
SIMILAR_Z = 2.58
PRIOR_PAGES = 10.0
MAX_BAD_SHARE = 0.5


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of a URL; both empty for null or text without `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"^(?s).*?://", "")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def match_rules(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null where none fits.

    A rule (verdict, "host/path") fits its host and all subdomains where the
    path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda rule: len(rule[1])):
        domain, _, start = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def _segment(level: int) -> Column:
    """Segment of a path at a level, null below its end; the last level takes all that is left."""
    parts = F.split("path", "/", LEVELS + 1)
    return F.get(parts, F.lit(level + 1))


def _sums(*keys: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in ("pages", "labelled", "bad")]


def path_templates(paths: DataFrame) -> DataFrame:
    """Add `template` to (host, path, pages, labelled, bad), one row per distinct path."""
    tree = paths.withColumn("template", F.lit(""))
    for level in range(LEVELS):
        segment = _segment(level)
        branches = (
            tree.withColumn("segment", segment)
            .where("segment is not null")
            .groupBy("host", "template", "segment")
            .agg(*_sums())
        )
        parents = branches.groupBy("host", "template").agg(
            *[F.sum(name).alias(f"all_{name}") for name in ("pages", "labelled", "bad")]
        )
        others = F.col("all_labelled") - F.col("labelled")
        share = F.col("all_bad") / F.col("all_labelled")
        spread = F.sqrt(share * (1 - share) * (1 / F.col("labelled") + 1 / others))
        apart = F.abs(F.col("bad") / F.col("labelled") - (F.col("all_bad") - F.col("bad")) / others)
        literal = (
            branches.where((F.col("pages") >= MIN_PAGES) & (F.col("labelled") > 0))
            .join(parents, ["host", "template"])
            .where((others > 0) & (apart > SIMILAR_Z * spread))
            .select("host", "template", "segment", F.lit(True).alias("literal"))
        )
        step = F.when(F.col("segment").isNull(), "").when(F.col("literal"), F.concat(F.lit("/"), "segment"))
        tree = (
            tree.withColumn("segment", segment)
            .join(literal, ["host", "template", "segment"], "left")
            .withColumn("template", F.concat("template", step.otherwise("/*")))
            .drop("segment", "literal")
        )
        tree = materialize(tree, f"path_templates_{level}")
    return tree


def judge(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Decide for every page of (page_id, url) whether to allow or block it.

    `labels` holds (page_id, bad) with bad 1 or 0; null labels count as none,
    several labels of a page all count. Returns page_id, host, path, rule,
    verdict, template and bad_share (the template's smoothed share). Rules win
    over templates; pages without a host are judged like any other host.
    Repeated pages stay repeated; further columns are left out.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = (
        labels.where("bad is not null")
        .groupBy("page_id")
        .agg(F.count("bad").alias("labelled"), F.sum(F.col("bad").cast("long")).alias("bad"))
    )
    paths = (
        parts.join(known, "page_id", "left")
        .groupBy("host", "path")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.coalesce(F.sum("labelled"), F.lit(0)).alias("labelled"),
            F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"),
        )
    )
    tree = path_templates(paths)
    templates = tree.groupBy("host", "template").agg(*_sums())
    hosts = templates.groupBy("host").agg(F.sum("labelled").alias("host_labelled"), F.sum("bad").alias("host_bad"))
    overall = hosts.agg(F.sum("host_labelled").alias("n"), F.sum("host_bad").alias("bad")).first()
    base = (overall["bad"] or 0) / overall["n"] if overall["n"] else 0.0
    host_share = (F.col("host_bad") + PRIOR_PAGES * base) / (F.col("host_labelled") + PRIOR_PAGES)
    scored = templates.join(hosts, "host").select(
        "host",
        "template",
        ((F.col("bad") + PRIOR_PAGES * host_share) / (F.col("labelled") + PRIOR_PAGES)).alias("bad_share"),
    )
    judged = tree.select("host", "path", "template").join(scored, ["host", "template"])
    rule, verdict = match_rules(F.col("host"), F.col("path"), rules)
    by_template = F.when(F.col("bad_share") > MAX_BAD_SHARE, "block").otherwise("allow")
    return parts.join(judged, ["host", "path"]).select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        F.coalesce(verdict, by_template).alias("verdict"),
        "template",
        "bad_share",
    )
