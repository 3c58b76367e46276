"""Tests for trie-based URL rule matching against a linear scan of all rules."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from axlewatch.llm.jobs import ALLOWED_URLS, BLOCKED_URLS
from axlewatch.llm.url_filter import RuleTrie, classify_urls
from tests.llm.support import collect_sorted_by_id, table

HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.just("") | st.text("ab/.", max_size=4).map("/".__add__)
RULES = st.lists(st.tuples(HOSTS, PATHS), max_size=12)


@settings(deadline=None, database=None, derandomize=True)
@given(RULES, RULES, HOSTS, PATHS)
def test_trie_returns_longest_matching_rule(allow_rules, block_rules, host, path):
    matches = [
        (len(domain + prefix), verdict, domain + prefix)
        for verdict, rules in (("allow", allow_rules), ("block", block_rules))
        for domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    trie = RuleTrie(list(map("".join, allow_rules)), list(map("".join, block_rules)))
    assert trie.longest_match(host, path) == max(matches, default=(0, None, None))[1:]


def test_parses_and_classifies_urls(spark):
    cases = {
        "HTTP://WWW.Example.ORG/en/17?x=/es/#y": (
            "www.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://É.com/DE/a\nb": ("É.com", "/DE/a\nb", None, "allow"),
        "ftp://a.org?next=http://b.com/de/": ("a.org", "", None, "allow"),
        "://com/de/": ("com", "/de/", "com/de/", "block"),
        f"http://{'a.' * 5_000}com/fr/": (
            f"{'a.' * 5_000}com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = table(spark, "pages", [*enumerate(cases), (None, None), (None, None)])
    actual = collect_sorted_by_id(classify_urls(pages_df, ALLOWED_URLS, BLOCKED_URLS))
    assert [row[1:] for row in actual] == [*cases.values(), cases[None], cases[None]]


def test_block_rule_wins_ties_and_default_is_configurable(spark):
    pages_df = table(spark, "pages", [(0, "http://a.net"), (1, "http://b.net")])
    actual = collect_sorted_by_id(
        classify_urls(pages_df, ["a.net"], ["A.net"], default="block")
    )
    assert [(row.rule, row.verdict) for row in actual] == [
        ("A.net", "block"),
        (None, "block"),
    ]
    with pytest.raises(ValueError, match="begin with a host"):
        classify_urls(pages_df, ["/path"], [])
