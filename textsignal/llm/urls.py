"""URL filters: allow and block entries for hosts, subdomains and paths.

The entries form a trie over the host's labels, last one first, and then the
path's segments.  A URL follows its own labels and segments through it and meets
exactly the entries that fit; the longest decides.
"""

from __future__ import annotations

import math
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from textsignal.llm.tables import map_text_batches, written

ENTRIES_AT_ONCE = 50_000
URLS_AT_ONCE = 4096
_FOUND = StructType(
    [StructField("size", IntegerType()), StructField("host_size", IntegerType()), StructField("verdict", StringType()), StructField("rule", StringType())]
)


class UrlTrie:
    """Finds the entry ``(size, host_size, verdict, rule)`` that decides on a URL."""

    def __init__(self, entries: tuple[tuple[str, str, str], ...]):
        self.next: dict[tuple[int, str | None], int] = {}
        self.ends: dict[tuple[int, str], tuple] = {}
        self.end_sizes: dict[int, set[int]] = {}
        for host, path, verdict in entries:
            # What follows the last slash may be the beginning of a segment only.
            *segments, end = path.split("/")
            node = 0
            for step in [*(reversed(host.split(".")) if host else []), None, *segments]:
                node = self.next.setdefault((node, step), len(self.next) + 1)
            entry = (len(host + path), len(host), verdict, host + path)
            self.ends[node, end] = max(self.ends.get((node, end), entry), entry)
            self.end_sizes.setdefault(node, set()).add(len(end))

    def _on_path(self, node: int | None, segments: list[str]) -> list[tuple]:
        found = []
        for segment in segments:
            if node is None:
                break
            found += [self.ends[node, segment[:n]] for n in self.end_sizes.get(node, ()) if (node, segment[:n]) in self.ends]
            node = self.next.get((node, segment))
        return found

    def longest(self, host: str, path: str) -> tuple | None:
        segments, node = path.split("/"), 0
        found = self._on_path(self.next.get((node, None)), segments)
        for label in reversed(host.split(".")):
            node = self.next.get((node, label))
            if node is None:
                break
            found += self._on_path(self.next.get((node, None)), segments)
        return max(found, default=None)


@lru_cache(maxsize=1)
def _trie(entries: tuple[tuple[str, str, str], ...]) -> UrlTrie:
    return UrlTrie(entries)


def _lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.char_length(url))).otherwise("")
    return _lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame, entries: DataFrame, keep: list[str], url: str = "url", default: str = "allow", entries_at_once: int = ENTRIES_AT_ONCE
) -> DataFrame:
    """The columns ``keep``, ``host``, ``path``, ``rule`` and ``verdict`` of each page.

    ``entries`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  An
    entry fits its host and all subdomains, where the URL's path starts with its
    own; one without a host fits all.  The longest entry decides, of equally long
    ones that with the longer host, and of equal ones the blocking one.  ``rule`` is
    its host and path.  Where none fits, ``rule`` is null and ``default`` the
    verdict; this also holds for null and malformed URLs.

    The trie is broadcast.  Entries beyond ``entries_at_once`` are taken in blocks,
    one pass over the hosts and paths for each, so that its size stays bounded.
    """
    entries = entries.select(_lower(F.coalesce("host", F.lit(""))).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict").distinct()
    blocks = max(1, math.ceil(entries.count() / entries_at_once))
    host, path = host_and_path(F.coalesce(F.col(url), F.lit("")))
    judged = pages.select(F.struct(*keep).alias("kept"), F.struct(host.alias("host"), path.alias("path")).alias("place"), F.lit(None).cast(_FOUND).alias("best"))
    for block in range(blocks):
        rows = entries.where(F.pmod(F.xxhash64("host", "path"), F.lit(blocks)) == block).collect()
        shared = pages.sparkSession.sparkContext.broadcast(tuple(tuple(r) for r in rows))

        def make(shared=shared):
            trie = _trie(shared.value)

            def find(places):
                found = [trie.longest(p["host"], p["path"]) for p in places.to_pylist()]
                return ([f and dict(zip(_FOUND.names, f)) for f in found],)

            return find

        found = map_text_batches(judged.select("kept", "place", "best"), ["kept", "place", "best"], "place", [StructField("found", _FOUND)], make, cast=None, at_once=URLS_AT_ONCE)
        judged = found.select("kept", "place", F.greatest("best", "found").alias("best"))
        if blocks > 1:
            judged = written(judged, "judged-urls")
    return judged.select("kept.*", "place.*", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
