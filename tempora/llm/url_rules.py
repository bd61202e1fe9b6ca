"""Allow and block rules for page addresses.

A rule is a host and the start of a path, written ``example.net/en/``; it
fits its host and every subdomain, when the address's path starts with the
rule's.  The longest fitting rule decides.

Rules are held in a trie over host labels from the last to the first, then
over path segments, so an address costs one short walk whatever the number
of rules.  The trie is sent to every task, which is why ``judge_urls`` only
builds it for at most ``max_trie_rules`` rules and joins larger rule sets on
their keys instead; both ways give the same verdicts.

Odd input: a NULL address, or one without ``://``, has an empty host and
path, which no rule fits; it gets the default verdict.  If the same text is
both allowed and blocked, the block wins.  Rows are judged one by one, other
columns pass through, and output columns replace input columns of their name.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.llm.text import free_name, lower_ascii

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """``verdict`` for the addresses under ``address``, such as ``net/en/``."""

    verdict: str
    address: str

    @property
    def host(self) -> str:
        return self.address.partition("/")[0]

    @property
    def path(self) -> str:
        return self.address[len(self.host) :]


def url_host(url: Column) -> Column:
    """Host as sent, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Path with its first slash, up to ``?`` or ``#``; may be empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _segments(path: str) -> list[str]:
    """``/en/a`` as ``/``, ``en/``, ``a``: every part but the last ends in a slash."""
    return [s for s in path.replace("/", "/\0").split("\0") if s]


def _rank(rule: UrlRule) -> tuple[int, bool, str]:
    """The fitting rule that ranks highest wins: the longest, then a block, then by address."""
    return len(rule.address), rule.verdict == BLOCK, rule.address


class RuleTrie:
    """Longest-match lookup of rules by host labels and path segments."""

    def __init__(self, rules: Iterable[UrlRule]):
        self.hosts: dict = {}
        for rule in sorted(set(rules), key=lambda r: r.verdict == BLOCK):
            node = self.hosts
            for label in reversed(rule.host.split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault("/", {})
            *whole, last = _segments(rule.path) or [""]
            if last.endswith("/"):
                whole, last = [*whole, last], ""
            for segment in whole:
                node = node.setdefault(segment, {})
            node.setdefault("", {})[last] = rule

    def find(self, host: str, path: str) -> UrlRule | None:
        best: UrlRule | None = None
        segments = _segments(path)
        node = self.hosts
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            below = node.get("/")
            depth = 0
            while below is not None:
                rest = segments[depth] if depth < len(segments) else ""
                for start, rule in below.get("", {}).items():
                    if rest.startswith(start) and (best is None or _rank(rule) > _rank(best)):
                        best = rule
                below = below.get(rest) if rest else None
                depth += 1
        return best


def _by_trie(urls: DataFrame, rules: list[UrlRule]) -> Column:
    trie = urls.sparkSession.sparkContext.broadcast(RuleTrie(rules))
    kind = T.StructType().add("rule", "string").add("verdict", "string")

    @F.pandas_udf(kind)
    def find(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [trie.value.find(h, p) for h, p in zip(hosts, paths)]
        return pd.DataFrame(
            {"rule": [r and r.address for r in found], "verdict": [r and r.verdict for r in found]}, dtype=object
        )

    return find("host", "path")


def _by_join(urls: DataFrame, rules: DataFrame, found: str) -> DataFrame:
    """Distinct (host, path) pairs meet the rules on every key a rule could have."""
    rules = rules.distinct().select(
        "verdict",
        "address",
        F.substring_index("address", "/", 1).alias("rule_host"),
        F.regexp_extract("address", r"(?s)^[^/]*((?:.*/)?)", 1).alias("folder"),
    )
    labels = F.split("host", r"\.")
    parts = F.split("path", "/")
    pairs = urls.select("host", "path").distinct()
    keys = (
        pairs.withColumn("folder_parts", F.explode(F.sequence(F.lit(0), F.size(parts) - 1)))
        .withColumn("from_label", F.explode(F.sequence(F.lit(1), F.size(labels))))
        .select(
            "host",
            "path",
            F.array_join(F.slice(labels, F.col("from_label"), F.size(labels)), ".").alias("rule_host"),
            F.when(F.col("folder_parts") == 0, "")
            .otherwise(F.concat(F.array_join(F.slice(parts, F.lit(1), F.col("folder_parts")), "/"), F.lit("/")))
            .alias("folder"),
        )
    )
    # The order of _rank.
    rank = F.struct(F.length("address"), F.col("verdict") == BLOCK, "address")
    best = (
        keys.join(rules, ["rule_host", "folder"])
        .filter(F.expr("startswith(path, substring(address, length(rule_host) + 1))"))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct(F.col("address").alias("rule"), "verdict"), rank).alias(found))
    )
    return urls.join(best, ["host", "path"], "left")


def judge_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule] | DataFrame,
    url_col: str = "url",
    default: str = ALLOW,
    max_trie_rules: int = 200_000,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (NULL if none fits) and ``verdict``.

    ``rules`` are ``UrlRule`` rows, or a DataFrame with the same columns.
    """
    spark = pages.sparkSession
    urls = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    found = free_name(urls.columns, "found")
    if isinstance(rules, DataFrame):
        few = rules.select("verdict", "address").limit(max_trie_rules + 1).collect()
        small = len(few) <= max_trie_rules
        listed = [UrlRule(*r) for r in few]
    else:
        listed = list(rules)
        small = len(listed) <= max_trie_rules
        if not small:
            rules = spark.createDataFrame(listed, "verdict string, address string")
    judged = urls.withColumn(found, _by_trie(urls, listed)) if small else _by_join(urls, rules, found)
    return judged.withColumns(
        {"rule": F.col(found)["rule"], "verdict": F.coalesce(F.col(found)["verdict"], F.lit(default))}
    ).drop(found)
