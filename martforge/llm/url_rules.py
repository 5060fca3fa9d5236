"""Allow and block lists for URLs, looked up in a trie.

The trie is keyed by the labels of a host from the last to the first, then by the
segments of a path.  One walk along a URL's host and path meets every rule that
fits it, however many rules there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most rules that are sent to every executor, at a few hundred bytes each.
MOST_RULES = 500_000

_PATHS, _RULES = "/paths", "/rules"


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """A trie of (verdict, host, path) rules.

    A host's entry has the key ``/paths`` for the trie of path segments.  The last
    segment of a rule's path is a prefix, so it is kept in ``/rules`` of its parent.
    Of an allow and a block rule for the same place, block counts.
    """
    trie: dict = {}
    for count, (verdict, host, path) in enumerate(rules):
        if count == MOST_RULES:
            raise ValueError(f"more than {MOST_RULES} URL rules")
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule allows or blocks, it can't {verdict!r}")
        node = trie
        for label in reversed(host.split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(_PATHS, {})
        *segments, last = path.split("/")
        for segment in segments:
            node = node.setdefault(segment, {})
        known = node.setdefault(_RULES, {})
        if known.get(last, ("allow",))[0] == "allow":
            known[last] = (verdict, host + path)
    return trie


def longest_rule(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Verdict and text of the longest rule that fits, or None."""
    best = None
    node = trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        below = node.get(_PATHS)
        for segment in path.split("/"):
            if below is None:
                break
            # segments hold no slash, so "/rules" can't be one
            for prefix, rule in below.get(_RULES, {}).items():
                if segment.startswith(prefix) and (best is None or len(rule[1]) > len(best[1])):
                    best = rule
            below = below.get(segment)
    return best


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """Judge ``page_id``, ``url`` rows by (verdict, host, path) rules.

    A rule fits its host and all subdomains if the path of the URL starts with the
    rule's path.  The longest rule that fits decides; without one, ``default`` does.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the rule, or null)
    and ``verdict``.  A null URL, or one without ``://``, has an empty host and path.
    """
    trie = build_trie(rules)

    def decide(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = [longest_rule(trie, h, p) or (default, None) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(found, columns=["verdict", "rule"])

    judge = F.pandas_udf(decide, "verdict string, rule string")
    return (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
            .withColumn("found", judge("host", "path"))
            .select("page_id", "host", "path", "found.rule", "found.verdict"))
