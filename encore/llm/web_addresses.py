"""Allow and block rules for web addresses, carried over redirects.

A rule names a host and the beginning of a path, and fits the host's subdomains too; the
longest fitting rule decides.  An address without a rule is blocked if another name of the
same page is: names of one page are those that differ only in scheme, ``www.`` or ``m.``,
closing slash, tracking parameters and fragment, and those that redirects and canonical
links connect, however long the chain.  An allow rule protects its addresses from that,
but not their other names, so nobody gets off a block list by pointing at an allowed page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import components

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
QUERY = r"(?s)^[^?#]*\?([^#]*)"
SAME_SITE = r"^(www|m)\."
TRACKING = r"^(utm_\w*|ref|fbclid|gclid)(=|$)"
CANONICAL = r"""(?i)<link\b(?=[^<>]*\brel\s*=\s*["']?canonical\b)[^<>]*?\bhref\s*=\s*["']?([^"'\s<>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl\s*=\s*["']?([^"'\s<>]+)"""

RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def host(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty if there is no ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, UPPER.lower()), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def page_name(url: Column) -> Column:
    """One name for all variants of an address; null without a host."""
    kept = F.filter(F.split(F.regexp_extract(url, QUERY, 1), "&"), lambda p: (p != "") & ~p.rlike(TRACKING))
    query = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    name = F.concat(F.regexp_replace(host(url), SAME_SITE, ""), F.rtrim(path(url), F.lit("/")), query)
    return F.when(host(url) != "", name)


def declared_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``target`` of the canonical links and immediate redirects in the column ``html``."""
    url, target = F.col("url"), F.col("target")
    found = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))
    links = pages.select("url", F.explode(found).alias("target")).where("target != ''")
    links = links.withColumn("target", F.replace(target, F.lit("&amp;"), F.lit("&")))
    site = F.concat(F.lit("http://"), host(url))
    full = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.rlike("^[?#]"), F.concat(site, path(url), target))
        .otherwise(F.concat(site, F.coalesce(F.nullif(F.regexp_extract(path(url), r"(?s)^.*/", 0), F.lit("")), F.lit("/")), target))
    )
    return links.select("url", full.alias("target"))


def _ruled(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the rule that decides, as a struct, to rows with the columns ``host`` and ``path``.

    Rules are looked up once per distinct host, so a host with many pages costs no more.
    """
    labels, own = F.split("host", r"\."), F.split("rule_host", r"\.")
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    deepest = rules.agg(F.max(F.size(own))).first()[0] or 1
    first = F.greatest(F.lit(1), F.size(labels) - deepest + 1)
    parents = F.transform(F.sequence(first, F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"),
        F.length("rule_host").alias("depth"),
        (F.col("rule_verdict") == "allow").alias("allow"),
        F.concat("rule_host", "rule_path").alias("rule"),
        F.col("rule_path").alias("path"),
    )
    fitting = addresses.select("host").distinct().select("host", F.explode(parents).alias("rule_host")).join(rules, "rule_host")
    fitting = fitting.groupBy("host").agg(F.collect_set(rule).alias("rules"))
    best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])))
    return addresses.join(fitting, "host", "left").withColumn("found", best).drop("rules")


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a column ``url``.

    ``rules`` has host, path and verdict (allow or block); ``links`` has url and target.
    ``rule`` is the rule that decided, or null.  Addresses that are null or have no host
    are allowed.  Repeated pages each get a row; columns of the same names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    url = F.col("url")
    pages = pages.select(F.struct(*kept).alias("page"), host(url).alias("host"), path(url).alias("path"), page_name(url).alias("name"))
    judged = _ruled(pages, rules)
    blocked = judged.where("not found.allow").select("name")
    if links is not None:
        target = F.col("target")
        ends = _ruled(links.select(host(target).alias("host"), path(target).alias("path"), page_name(target).alias("name")), rules)
        groups = components(links.select(page_name(url).alias("a"), page_name(target).alias("b")))
        blocked = blocked.union(ends.where("not found.allow").select("name")).distinct()
        bad = groups.join(blocked, F.col("node") == F.col("name")).select("component").distinct()
        blocked = blocked.union(groups.join(bad, "component").select("node"))
    blocked = blocked.distinct().withColumn("blocked", F.lit(True))
    ruled = F.when(F.col("found.allow"), "allow").when(F.col("found.rule").isNotNull(), "block")
    verdict = F.coalesce(ruled, F.when(F.col("blocked"), "block"), F.lit("allow"))
    return judged.join(blocked, "name", "left").select("page.*", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge(pages.select("page_id", "url"), rules, declared_links(pages)).drop("url")
