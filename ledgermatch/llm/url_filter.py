"""Allow or block urls by host and path, the most specific rule first.

Rules lie in a trie whose branches are host labels from the right and then path
segments from the left, so ``com/`` covers every host under com.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


class UrlTrie:
    """Rules such as ``example.com/en/`` with their verdicts. A rule holds for its host
    and all hosts below it, where the path starts with the rule's."""

    #: A trie is sent to every executor whole, so its rules may hold this much text.
    LIMIT = 64 << 20

    def __init__(self, rules: Iterable[tuple[str, str]], default: str = ALLOW):
        self.default, self.root, held = default, {}, 0
        for verdict, rule in rules:
            held += len(rule)
            if held > self.LIMIT:
                raise ValueError("the rules are too large to be sent to every executor")
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.translate(_LOWER).split(".")):
                node = node.setdefault(("host", label), {})
            *whole, rest = (slash + path).split("/")
            for segment in whole:
                node = node.setdefault(("path", segment), {})
            # ``rest`` may be the beginning of a segment; block wins between equal rules.
            if node.setdefault("ends", {}).get(rest, ("", ALLOW))[1] != BLOCK:
                node["ends"][rest] = rule, verdict

    def judge(self, host: str, path: str) -> tuple[str | None, str]:
        """The rule that decides and its verdict. The longest host wins, then the
        longest path; without a rule, None and the default."""
        best, node, segments = (None, self.default), self.root, path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            best = self._longest(node, segments) or best
        return best

    @staticmethod
    def _longest(node: dict, segments: list[str]) -> tuple[str, str] | None:
        found = None
        for segment in segments:
            ends = node.get("ends", {})
            found = next((ends[segment[:n]] for n in range(len(segment), -1, -1) if segment[:n] in ends), found) if ends else found
            node = node.get(("path", segment))
            if node is None:
                break
        return found


def filter_urls(pages: DataFrame, trie: UrlTrie) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row. A null url
    and one without ``://`` have an empty host and path and get the default verdict."""
    shared = pages.sparkSession.sparkContext.broadcast(trie)

    def run(batches):
        for batch in batches:
            rows = [(*parts, *shared.value.judge(*parts)) for parts in map(split_url, batch.column(1).to_pylist())]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.string()) for c in columns)], ["page_id", "host", "path", "rule", "verdict"])

    return pages.select(F.col("page_id").cast("long"), "url").mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")
