"""Allow and block rules for urls, spread to the aliases that pages themselves declare.

A page names another url as its own by a canonical link or by redirecting to it. Urls
connected by such links are one page under several names. A url that no rule fits is blocked
when a rule blocks one of its aliases, unless another rule explicitly allows one.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet.llm.components import connected_components
from smartfleet.llm.tables import join_side, read_pages
from smartfleet.storage import checkpoint


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0),
                        string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def page_name(url: Column) -> Column:
    """Host, path and query, by which pages are told apart; empty without ``://``."""
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    return F.concat(host, path, F.coalesce(query, F.lit("")))


def rule_for(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits; null if none does.

    A rule fits its host and all subdomains, where the path starts with the rule's. Of rules
    equally long, one that allows wins.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "allow")):
        fits = (((host == rule.host) | host.endswith("." + rule.host))
                & path.startswith(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def alias_links(pages: DataFrame) -> DataFrame:
    """``a, b``: the names of each page and of its canonical link or redirect target.

    ``pages`` needs ``url`` and ``html``. A name is host, path and query. Targets may be
    relative to the page; only a scheme at a target's start makes it a whole url. Urls without
    a name take no part.
    """
    tags = F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))
    host, path = host_and_path(F.col("url"))
    declared = (pages.where(F.col("html").rlike(r"(?i)canonical|refresh"))
                .select(host.alias("host"), path.alias("path"),
                        page_name(F.col("url")).alias("name"), F.explode(tags).alias("tag")))
    link = F.when(F.col("tag").rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b"),
                  F.regexp_extract("tag", r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1))
    move = F.when(F.col("tag").rlike(r"(?i)\bhttp-equiv\s*=\s*[\"']?refresh\b"),
                  F.regexp_extract("tag", r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1))
    target = F.col("target")
    folder = F.regexp_extract("path", r"(?s)^(.*/)?", 0)
    full = (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.startswith("//"), F.concat(F.lit(":"), target))
            .when(target.startswith("/"), F.concat(F.lit("://"), "host", target))
            .when(target.startswith("?"), F.concat(F.lit("://"), "host", "path", target))
            .otherwise(F.concat(F.lit("://"), "host",
                                F.when(folder == "", F.lit("/")).otherwise(folder), target)))
    return (declared.withColumn("target", F.coalesce(link, move)).where("target != ''")
            .select(F.col("name").alias("a"), page_name(full).alias("b"))
            .where("a != '' and b != ''"))


def blocked_aliases(links: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``name``: all urls connected to a blocked one and to no explicitly allowed one."""
    roots = connected_components(links)
    names = checkpoint(roots.unionByName(
        roots.select(F.col("root").alias("node"), "root").distinct()))
    host, path = host_and_path(F.concat(F.lit("://"), "node"))
    verdict = rule_for(host, path, rules)["verdict"]
    blocked = (names.groupBy("root")
               .agg(F.coalesce(F.bool_or(verdict == "block"), F.lit(False)).alias("block"),
                    F.coalesce(F.bool_or(verdict == "allow"), F.lit(False)).alias("allow"))
               .where("block and not allow").select("root"))
    return names.join(blocked, "root").select(F.col("node").alias("name"))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Where no
    rule fits, ``rule`` is null and the aliases decide, else the page is allowed. A url that
    is null or has no ``://`` has an empty host and path, and a null html no aliases.
    """
    spread = join_side(checkpoint(blocked_aliases(alias_links(pages), rules)))
    host, path = host_and_path(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"),
                           page_name(F.col("url")).alias("page"))
              .withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
              .withColumn("open", F.when(F.col("found").isNull(), F.col("page"))))
    return judged.join(spread, F.col("open") == F.col("name"), "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("name").isNotNull(), "block"),
                   F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each row of ``pages`` may be used, by the standing rules."""
    return judge_pages(read_pages(spark, folder))
