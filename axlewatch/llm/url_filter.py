"""Match URLs against allowlists and blocklists using a broadcast trie of reversed host labels and path segments."""

from __future__ import annotations

import string
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, translate

from axlewatch.llm.frames import Columns, map_batches, broadcast_worker_singleton

ALLOW, BLOCK = "allow", "block"
# The rules are broadcast, so their total size is capped.
MAX_RULE_BYTES = 64 * 2**20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class RuleTrie:
    """Trie of URL rules, indexed by host labels in reverse order and then by complete path segments.

    Each node is a dict keyed by labels with a trailing dot and segments with a trailing slash. The ``None`` key
    holds the rules ending at that node, indexed by their remaining path, which is prefix-matched against the
    next segment.
    """

    def __init__(self, allow: Collection[str], block: Collection[str]):
        self._root: dict = {}
        for verdict, rules in ((ALLOW, allow), (BLOCK, block)):
            for rule in rules:
                host, slash, path = rule.partition("/")
                labels = host.translate(_ASCII_LOWERCASE_TABLE).split(".")
                *segments, prefix = (slash + path).split("/")
                node = self._root
                for key in [f"{label}." for label in reversed(labels)] + [
                    f"{segment}/" for segment in segments
                ]:
                    node = node.setdefault(key, {})
                node.setdefault(None, {}).setdefault(len(prefix), {})[prefix] = (
                    len(rule),
                    verdict,
                    rule,
                )

    def longest_match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """Return the verdict and text of the longest matching rule. Block rules take precedence on ties."""
        return max(self._matches(host, path.split("/")), default=(0, None, None))[1:]

    def _matches(
        self, host: str, segments: list[str]
    ) -> Iterator[tuple[int, str, str]]:
        host_node = self._root
        for label in reversed(host.split(".")):
            if (host_node := host_node.get(f"{label}.")) is None:
                return
            node = host_node
            for segment in segments:
                for length, rules_by_prefix in node.get(None, {}).items():
                    if match := rules_by_prefix.get(segment[:length]):
                        yield match
                if (node := node.get(f"{segment}/")) is None:
                    break


def classify_urls(
    pages: DataFrame,
    allow: Collection[str],
    block: Collection[str],
    default: str = ALLOW,
) -> DataFrame:
    """Classify each row's ``url`` and return its ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    A rule is a host with an optional path prefix, such as ``example.org/en/``, and also matches all subdomains.
    The longest matching rule applies, and block rules take precedence on ties. If no rule matches, ``rule`` is
    null and the verdict is ``default``. Null URLs and URLs without ``://`` get an empty host and path. No other
    columns are read, no shuffle is required, and empty input produces empty output.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}")
    if any(not rule.partition("/")[0] for rule in (*allow, *block)):
        raise ValueError("a rule must begin with a host")
    if sum(len(rule.encode()) for rule in (*allow, *block)) > MAX_RULE_BYTES:
        raise ValueError(f"more than {MAX_RULE_BYTES:,} bytes of rules")
    get_trie = broadcast_worker_singleton(
        pages.sparkSession, RuleTrie, list(allow), list(block)
    )

    def match_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            matches = list(
                map(
                    get_trie().longest_match,
                    batch["host"].to_pylist(),
                    batch["path"].to_pylist(),
                )
            )
            yield dict(zip(batch.column_names, batch.columns)) | {
                "rule": [rule for _, rule in matches],
                "verdict": [verdict or default for verdict, _ in matches],
            }

    url = coalesce(col("url").cast("string"), lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed_urls = pages.select(
        col("page_id").cast("bigint"),
        host.alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    return map_batches(
        parsed_urls,
        match_rules,
        "page_id bigint, host string, path string, rule string, verdict string",
    )
