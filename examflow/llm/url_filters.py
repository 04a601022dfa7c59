"""Allow and block rules for URLs, matched with a trie over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host, path and verdict of the standing crawl rules.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class HostTrie:
    """Rules by reversed host labels; under each host, by path segments.

    A rule's last segment is a prefix of a URL's segment: ``/en/`` ends in an empty one, which any fits.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root: dict = {}
        for host, path, verdict in rules:
            node = self.root
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            *segments, last = path.split("/")
            node = node.setdefault(None, {})
            for segment in segments:
                node = node.setdefault(segment, {})
            ends = node.setdefault(None, {})
            # the same rule both ways: block is the safe reading
            ends[last] = ("block" if ends.get(last, ("",))[0] == "block" else verdict, host + path)

    @staticmethod
    def _longest_path(node: dict, path: str) -> tuple[str, str] | None:
        found = None
        for segment in path.split("/"):
            ends = node.get(None)
            if ends:
                fitting = [last for last in ends if segment.startswith(last)] if len(ends) <= len(segment) else \
                    [segment[:n] for n in range(len(segment) + 1) if segment[:n] in ends]
                if fitting:
                    found = ends[max(fitting, key=len)]
            node = node.get(segment)
            if node is None:
                break
        return found

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """Verdict and name of the rule with the longest host, then the longest path."""
        node, found = self.root, None
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if None in node:
                found = self._longest_path(node[None], path) or found
        return found


def _by_trie(spark: SparkSession, rules: list):
    trie = spark.sparkContext.broadcast(HostTrie(map(tuple, rules)))

    @F.pandas_udf("verdict string, rule string")
    def best(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        match = trie.value.match
        return pd.DataFrame([match(*x) or (None, None) for x in zip(host, path)], columns=["verdict", "rule"])

    return best


def _by_join(parts: DataFrame, rules: DataFrame) -> DataFrame:
    """The same choice for rule sets too large to broadcast: each host suffix meets the rules of that host."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rules = rules.select(F.col("host").alias("_host"), F.col("path").alias("_path"), F.col("verdict").alias("_verdict"))
    rank = F.struct(F.size(F.split("_host", r"\.")).alias("labels"), F.length("_path").alias("length"),
                    (F.col("_verdict") == "block").alias("block"), F.concat("_host", "_path").alias("rule"))
    urls = parts.select("host", "path").distinct()
    fits = (urls.withColumn("_host", F.explode(suffixes)).join(rules, "_host").where(F.startswith("path", "_path"))
            .groupBy("host", "path").agg(F.max(rank).alias("_rule")))
    verdict = F.when(F.col("_rule.block"), "block").otherwise("allow")
    fits = fits.select("host", "path", F.struct(verdict.alias("verdict"), F.col("_rule.rule").alias("rule")).alias("_best"))
    return parts.join(fits, ["host", "path"], "left")


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow",
               max_trie_rules: int = 200_000) -> DataFrame:
    """Allow or block every URL by the most specific of ``rules`` (columns host, path, verdict).

    A rule fits its host and all subdomains where the URL's path starts with the rule's; the longest host
    wins, then the longest path, then block. Where none fits, ``rule`` is null and ``default`` decides.
    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end (A-Z lower-cased), the
    path from there to ``?``, ``#`` or the end; a URL that is null or has no ``://`` has neither. Returns one
    row per page with its key, host, path, rule and verdict; other columns are ignored. The trie is
    broadcast up to ``max_trie_rules`` rules; larger sets are joined.
    """
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    parts = pages.select(F.col(key), F.translate(part(1), _UPPER, _LOWER).alias("host"), part(2).alias("path"))
    known = rules.select("host", "path", "verdict").limit(max_trie_rules + 1).collect()
    if len(known) > max_trie_rules:
        judged = _by_join(parts, rules)
    else:
        judged = parts.withColumn("_best", _by_trie(pages.sparkSession, known)("host", "path"))
    return judged.select(key, "host", "path", F.col("_best.rule").alias("rule"),
                         F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every crawled page's URL by the standing crawl rules."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), rules)
