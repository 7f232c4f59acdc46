"""Tests for URL trie matching against a linear scan of the rules. All URLs are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.llm.queries import URL_RULES
from curbcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_trie,
    find_matching_rules,
    apply_url_rules,
)
from curbcast.session import create_local_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows

HOSTS = st.text("a.b", min_size=1, max_size=4)
PATHS = st.text("/ab", max_size=4)


@given(
    st.lists(
        st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS), min_size=1
    ),
    HOSTS,
    PATHS,
)
@settings(deadline=None, database=None, max_examples=500)
def test_trie_returns_matching_rules_from_shortest_to_longest(
    rules, subdomain, path_suffix
):
    host = subdomain + rules[0].host
    path = rules[0].path + path_suffix
    matches = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    ranked = {
        rule[1:]: rule
        for rule in sorted(
            matches, key=lambda r: (len(r.host), len(r.path), r.verdict == BLOCK)
        )
    }
    assert list(find_matching_rules(build_trie(rules), host, path)) == [
        (r.host + r.path, r.verdict) for r in ranked.values()
    ]


def test_handles_edge_case_urls(spark):
    cases = [
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        ("://", "", "", None, ALLOW),
        ("http://example.org", "example.org", "", None, ALLOW),
        ("http://example.org?x=/es/", "example.org", "", None, ALLOW),
        (
            "http://É.Example.ORG/en/19#a://b",
            "É.example.org",
            "/en/19",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://badexample.org/es/\nx", "badexample.org", "/es/\nx", "org/", ALLOW),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://a.com/de", "a.com", "/de", None, ALLOW),
        (
            "http://a.com/de" + "/x" * 100_000,
            "a.com",
            "/de" + "/x" * 100_000,
            "com/de/",
            BLOCK,
        ),
    ]
    pages = add_conflicting_columns(
        create_local_dataframe(spark, [case[:1] for case in cases], "url string"),
        "host",
        "Verdict",
    )
    result_df = apply_url_rules(pages, URL_RULES)
    assert "Exchange" not in get_query_plan(result_df)
    table = result_df.toArrow()
    assert_same_rows(
        collect_rows(table.select(["url", "host", "path", "rule", "verdict"])), cases
    )
    assert_conflicting_columns_preserved(table)
    assert apply_url_rules(pages, [], default=BLOCK).select(
        "verdict"
    ).distinct().collect() == [(BLOCK,)]
    assert apply_url_rules(pages.limit(0), URL_RULES).isEmpty()


def test_rejects_invalid_rules_and_oversized_rule_sets():
    with pytest.raises(ValueError, match="needs a verdict"):
        build_trie([UrlRule("maybe", "org")])
    with pytest.raises(ValueError, match="too many to broadcast"):
        build_trie(URL_RULES, max_chars=20)
