"""Allow or block URLs by host and path, using a trie that is broadcast to the executors.

The trie is keyed by host labels from right to left and then by path segments, so lookup time is proportional to the
length of the URL, regardless of the number of rules.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.frames import with_struct_fields
from curbcast.llm.kernels import map_chunks
from curbcast.session import register_module_by_value

register_module_by_value(__name__)

ALLOW, BLOCK = "allow", "block"

# Maximum total characters across all rules. Limits the broadcast size.
MAX_RULE_CHARS = 20_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Reserved keys for a node's path trie, its rules, and the lengths of their last segments.
# They are integers, so they cannot collide with a label or segment.
_PATHS, _RULES, _LENGTHS = range(3)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str = ""


def build_trie(rules: Iterable[UrlRule], max_chars: int = MAX_RULE_CHARS) -> dict:
    """Build a trie of nested dictionaries. If two rules have the same host and path, blocking takes precedence."""
    trie, total_chars = {}, 0
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK) or not host or path is None:
            raise ValueError(
                f"A URL rule needs a verdict, a host and a path, not {(verdict, host, path)}."
            )
        if (total_chars := total_chars + len(host) + len(path)) > max_chars:
            raise ValueError(
                f"The URL rules have more than {max_chars} characters, too many to broadcast."
            )
        host = host.encode().lower().decode()
        *segments, last_segment = path.split("/")
        node = trie
        for key in (*reversed(host.split(".")), _PATHS, *segments):
            node = node.setdefault(key, {})
        node_rules = node.setdefault(_RULES, {})
        if verdict == BLOCK or last_segment not in node_rules:
            node_rules[last_segment] = (host + path, verdict)
        node[_LENGTHS] = sorted({len(last_segment), *node.get(_LENGTHS, ())})
    return trie


def find_matching_rules(trie: dict, host: str, path: str) -> Iterator[tuple[str, str]]:
    """Yield the matching (rule, verdict) pairs in ascending order of host length, then path length."""
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (trie := trie.get(label)) is None:
            return
        node = trie.get(_PATHS)
        for segment in segments:
            if node is None:
                break
            for length in node.get(_LENGTHS, ()):
                if length <= len(segment) and (
                    matched_rule := node[_RULES].get(segment[:length])
                ):
                    yield matched_rule
            node = node.get(segment)


def apply_url_rules(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the longest matching `rule`, and its `verdict`.

    Precedence goes to the longer host, then the longer path, then blocking. If no rule matches, the rule is null and
    the verdict is `default`. The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased; the
    path runs from there to `?` or `#`. Both are empty for a null URL or one without `://`.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        longest_matches = [
            [(None, default), *find_matching_rules(trie.value, host, path)][-1]
            for host, path in urls
        ]
        return pa.array(
            longest_matches,
            pa.struct([("rule", pa.string()), ("verdict", pa.string())]),
        )

    host, path = (
        F.regexp_extract(
            F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group_index
        )
        for group_index in (1, 2)
    )
    parsed_pages = pages.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    return with_struct_fields(
        parsed_pages,
        map_chunks(
            match_urls, "rule string, verdict string", F.col("host"), F.col("path")
        ),
    )
