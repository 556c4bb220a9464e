"""Filtering urls by rules, and by what labelled urls say about their place on a site.

The urls of each host form a tree of path segments. A segment that many urls
share is a branch; those that hardly repeat, such as article numbers, become one
wildcard. A url's way through the tree is its template. Where a template has few
labels, those of the same template on other hosts count, too. A host's templates
that are wanted about equally often are merged, and those under which few urls are
wanted are rejected. All of it is DataFrame functions.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.samples import checkpointed

# The last level of the tree holds all that remains of a path.
LEVELS = 3
# A segment is a branch if it has this share of its parent's urls, and so many at least.
BRANCH_SHARE, BRANCH_URLS = 0.02, 5
# Templates are merged if their shares of wanted urls differ by less than this, and by less than so many standard errors.
NEAR, APART = 0.1, 2.0
# How many labelled urls the same template on other hosts counts for.
ELSEWHERE = 4.0
ALLOW, BLOCK, WILDCARD = "allow", "block", "*"


def url_host(url: str) -> Column:
    """What stands between the first `://` and the path, in lower case; empty for null and without `://`."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: str) -> Column:
    """The path, up to a question mark or number sign; empty for null and without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: Mapping[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits `host` and `path`, and its verdict; null if none does.

    A rule is a host and the beginning of a path, such as `example.com/old/`. It fits that
    host and all below it. Rules are part of the plan, so this is for hundreds of them at most.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        same = (F.col("host") == host) | F.endswith("host", F.lit("." + host))
        fits.append((same & F.startswith("path", F.lit(slash + path)), rule))
    none = F.lit(None).cast("string")
    return (F.coalesce(*[F.when(fit, F.lit(rule)) for fit, rule in fits], none),
            F.coalesce(*[F.when(fit, F.lit(rules[rule])) for fit, rule in fits], none))


def _branches(rows: DataFrame) -> DataFrame:
    """The segments that are branches of their node; no node has more than 1 / BRANCH_SHARE, whatever its number of urls."""
    node = ["host", "template"]
    segments = rows.where("segment is not null").groupBy(*node, "segment").agg(F.count("*").alias("urls"))
    parents = segments.groupBy(*node).agg((BRANCH_SHARE * F.sum("urls")).alias("least"))
    return segments.where(F.col("urls") >= BRANCH_URLS).join(parents, node).where("urls >= least").select(
        *node, "segment", F.col("segment").alias("branch"))


def url_templates(urls: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Add `template` to urls with `host` and `path`: their segments, with a wildcard for those that vary."""
    parts = F.filter(F.split("path", "/"), lambda part: part != "")
    rest = F.when(F.size("_parts") >= levels, F.array_join(F.slice("_parts", levels, F.greatest(F.size("_parts"), F.lit(1))), "/"))
    rows = checkpointed(urls.withColumn("_parts", parts).withColumn("template", F.lit("")).withColumn(
        "_parts", F.concat(F.slice("_parts", 1, levels - 1), F.array_compact(F.array(rest)))))
    for level in range(levels):
        rows = rows.withColumn("segment", F.get("_parts", level))
        below = F.concat("template", F.lit("/"), F.coalesce("branch", F.lit(WILDCARD)))
        rows = checkpointed(rows.join(_branches(rows), ["host", "template", "segment"], "left").withColumn(
            "template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(below)).drop("branch", "segment"))
    return rows.drop("_parts")


def template_purity(templated: DataFrame) -> DataFrame:
    """The smoothed share of wanted urls under each template: `host`, `template`, `purity`.

    `templated` has `wanted`, a boolean label or null. Every host with labels for a template has
    one voice in what it is worth elsewhere; a template without any labels is worth one half.
    """
    counts = templated.groupBy("host", "template").agg(
        F.count_if(F.col("wanted")).alias("good"), F.count_if(F.col("wanted").isNotNull()).alias("known"))
    elsewhere = counts.where("known > 0").groupBy("template").agg(((F.sum(F.col("good") / F.col("known")) + 0.5) / (F.count("*") + 1)).alias("prior"))
    purity = (F.sum("good").over(Window.partitionBy("host", "depth", "merged"))
              + ELSEWHERE * F.avg("prior").over(Window.partitionBy("host", "depth", "merged"))) / (
        F.sum("known").over(Window.partitionBy("host", "depth", "merged")) + ELSEWHERE)
    # A host's windows hold its templates, whose number its urls don't raise.
    side_by_side = Window.partitionBy("host", "depth").orderBy("share", "template")
    gap = F.col("share") - F.lag("share").over(side_by_side)
    error = F.sqrt(F.col("variance") + F.lag("variance").over(side_by_side))
    return (
        counts.join(elsewhere, "template", "left").withColumn("prior", F.coalesce("prior", F.lit(0.5)))
        .withColumn("depth", F.size(F.split("template", "/")))
        .withColumn("share", (F.col("good") + ELSEWHERE * F.col("prior")) / (F.col("known") + ELSEWHERE))
        .withColumn("variance", F.col("share") * (1 - F.col("share")) / (F.col("known") + ELSEWHERE))
        .withColumn("apart", F.coalesce(gap > F.least(APART * error, F.lit(NEAR)), F.lit(False)).cast("int"))
        .withColumn("merged", F.sum("apart").over(side_by_side))
        .select("host", "template", purity.alias("purity")))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], key: str = "page_id", labels: str | None = None,
               least_purity: float = 0.2) -> DataFrame:
    """Allow or block every url: by the longest rule that fits, else by its template.

    `pages` has `key` and `url`. Urls that a rule fits are labelled by its verdict; `labels`
    may name a boolean column that says of others whether they are wanted. Templates with a
    smoothed share of wanted urls under `least_purity` are blocked.

    Returns one row per row of `pages`: `key`, `host`, `path`, `rule`, `verdict`, `template`
    and `purity`. Null urls and those without `://` have an empty host and path and are judged
    together. Repeated urls count as often as they occur, and repeated rows stay.
    """
    placed = pages.select(F.col(key).alias("key"), url_host("url").alias("host"), url_path("url").alias("path"),
                          (F.col(labels) if labels else F.lit(None)).cast("boolean").alias("wanted"))
    rule, verdict = longest_rule(rules)
    placed = placed.withColumn("rule", rule).withColumn("stated", verdict).withColumn(
        "wanted", F.coalesce(F.col("stated") == ALLOW, "wanted"))
    templated = url_templates(placed)
    judged = templated.join(template_purity(templated), ["host", "template"])
    learned = F.when(F.col("purity") < least_purity, BLOCK).otherwise(ALLOW)
    return judged.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("stated", learned).alias("verdict"), "template", "purity")
