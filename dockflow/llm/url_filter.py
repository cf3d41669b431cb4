"""Judge URLs by allow and block rules, also through their aliases.

Pages name other addresses of themselves in canonical links and redirects.
Addresses joined that way, over any number of steps, form a group; if a rule
blocks one address of a group, the addresses that no rule covers are blocked as well.
An address with a rule of its own keeps that rule's verdict, so an explicit
allow always holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.components import connected_components
from dockflow.llm.shared import Scratch

#: (verdict, host, path): a host with all its subdomains, and how paths begin.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

_TAG = re.compile(r"<(?:link|meta)\b[^>]*>", re.I)
_ATTRIBUTE = re.compile(r"""([\w:-]+)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
_REFRESH = re.compile(r"""^\s*[\d.]*\s*[;,]?\s*url\s*=\s*['"]?([^'"]+)""", re.I)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without "://"."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def page_links(url: str | None, html: str) -> list[str]:
    """Addresses that a page gives for itself: canonical links and redirects."""
    found = []
    for tag in _TAG.findall(html):
        at = {k.lower(): unescape(v.strip("\"'")).strip() for k, v in _ATTRIBUTE.findall(tag)}
        if "canonical" in at.get("rel", "").lower().split():
            found.append(at.get("href", ""))
        elif at.get("http-equiv", "").lower() == "refresh" and (to := _REFRESH.match(at.get("content", ""))):
            found.append(to[1])
    out = []
    for link in filter(None, found):
        try:
            out.append(urljoin(url or "", link))
        except ValueError:  # not an address, such as an unclosed [ in the host
            continue
    return out


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Decide for every page whether it is allowed or blocked.

    ``pages`` has page_id, url and html; ``rules`` verdict, host and path; ``redirects``,
    if a crawl log has them, from_url and to_url.  The rule with the most characters
    that fits wins, and allow before block if the same rule says both.

    Returns page_id, url, host, path, rule (host and path of the winning rule, or
    NULL) and verdict.  A NULL url, or one without "://", fits no rule and has
    no aliases: it is allowed.  Fragments don't tell addresses apart.
    """
    scratch = Scratch(pages.sparkSession)
    links = _links(pages)
    if redirects is not None:
        links = links.union(redirects.select("from_url", "to_url"))
    links = scratch.save(links.where("instr(a, '://') > 0 and instr(b, '://') > 0").distinct())
    groups = connected_components(scratch, links.select(_node("a").alias("a"), _node("b").alias("b")))
    aliases = links.select(F.explode(F.array("a", "b")).alias("url")).distinct()
    urls = scratch.save(_ruled(pages.select("url").union(aliases).where("url is not null").distinct(), rules))
    grouped = urls.withColumn("node", _node("url")).join(groups, "node")
    blocked = grouped.where("ruled = 'block'").select("component").distinct()
    tainted = (grouped.where("ruled is null").join(blocked, "component", "left_semi")
               .select("url", F.lit("block").alias("inherited")))
    judged = urls.join(tainted, "url", "left").select(
        F.col("url").alias("_url"), "rule", F.coalesce("ruled", "inherited").alias("_verdict"))
    host, path = host_and_path(F.col("url"))
    return (pages.select("page_id", "url").join(judged, F.col("url") == F.col("_url"), "left")
            .select("page_id", "url", host.alias("host"), path.alias("path"), "rule",
                    F.coalesce("_verdict", F.lit("allow")).alias("verdict")))


def _node(url: str) -> Column:
    """A URL without its fragment and with its host in lower case, hashed."""
    host, path = host_and_path(F.col(url))
    return F.xxhash64(host, path, F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1))


def _links(pages: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(url, to) for url, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                     for to in page_links(url, html)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[i] for p in pairs], pa.string()) for i in (0, 1)], ["a", "b"])

    # Most pages name no other address; only those that may do go to Python.
    return (pages.select("url", "html").where("url is not null")
            .where(F.col("html").rlike(r"(?i)canonical|http-equiv")).mapInArrow(run, "a string, b string"))


def _ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """rule and ruled (its verdict) of every URL, NULL where no rule fits.

    Hosts are looked up with each of their parents, so any number of rules is an
    ordinary join.
    """
    host, path = host_and_path(F.col("url"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    listed = rules.select(F.col("host").alias("parent"), F.col("path").alias("begins"),
                          F.concat("host", "path").alias("rule"), F.col("verdict").alias("ruled"))
    best = F.max(F.struct(F.length("rule"), F.col("ruled") == "allow", "rule", "ruled"))
    fits = (urls.select("url", host.alias("host"), path.alias("path")).where("host != ''")
            .select("url", "path", F.explode(parents).alias("parent"))
            .join(listed, "parent").where(F.startswith("path", "begins"))
            .groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.ruled"))
    return urls.join(fits, "url", "left")


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on every page in ``base`` by the standing rules."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(f"{base}/pages.parquet"), rules)
