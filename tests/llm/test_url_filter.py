"""All URLs in these tests are synthetic, including the embedded username and password."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, create_df, get_executed_plan
from tributary.llm.jobs import URL_RULES, apply_url_rules
from tributary.llm.sql import URL_VERDICTS
from tributary.llm.url_filter import RuleTrie, drop_blocked, classify_urls

RULES = [
    *URL_RULES.items(),
    ("Ads.Test", "block"),
    ("/cgi-bin/", "block"),
    ("shop.test/Cart", "block"),
    ("shop.test/Cart", "allow"),
    ("a.test/", "allow"),
    ("test/ab", "block"),
    ("", "block"),
    (None, "block"),
]
LONG_PATH = "/en" + "/x" * 100_000
# Each case is (URL, expected host, expected path, expected matching rule).
CASES = [
    (
        "http://WWW.Example.NET/en/1?a=/b#c",
        "www.example.net",
        "/en/1",
        "example.net/en/",
    ),
    ("http://example.net/en", "example.net", "/en", "net/"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/"),
    ("http://example.net.evil/en/", "example.net.evil", "/en/", None),
    ("http://example.net?to=/en/", "example.net", "", None),
    ("x://net/a://example.com/de/", "net", "/a://example.com/de/", "net/"),
    ("://É.org/fr/\né", "É.org", "/fr/\né", "org/fr/"),
    (f"https://example.net{LONG_PATH}", "example.net", LONG_PATH, "example.net/en/"),
    ("https://me:secret@example.net.:8080", "me:secret@example.net.:8080", "", None),
    ("https://x.ads.test", "x.ads.test", "", "ads.test"),
    ("file:///cgi-bin/run", "", "/cgi-bin/run", "/cgi-bin/"),
    ("https://shop.test/Cartoons", "shop.test", "/Cartoons", "shop.test/Cart"),
    ("https://a.test/ab", "a.test", "/ab", "a.test/"),
    ("example.net/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
    (None, "", "", None),
]


def create_pages_df(spark, urls):
    rows = [(url, "own host", "own rule", "own page") for url in urls]
    schema = "url string, host string, rule string, page string"
    return with_conflicting_columns(create_df(spark, schema, rows))


def create_rules_df(spark, rules):
    return with_conflicting_columns(
        create_df(spark, "entry string, verdict string", rules)
    )


@settings(deadline=None)
@given(
    st.sets(st.text("ab./", min_size=1, max_size=6)),
    st.text("ab.", max_size=6),
    st.text("a./"),
)
def test_trie_lookup_matches_linear_scan(entries, host, raw_path):
    path = raw_path and f"/{raw_path[1:]}"

    def matches_url(entry):
        domain, slash, path_prefix = entry.partition("/")
        return (not domain or f".{host}".endswith(f".{domain}")) and path.startswith(
            slash + path_prefix
        )

    trie = RuleTrie.of((entry, "block") for entry in entries)
    assert {match[2] for match in trie.matches(host, path)} == set(
        filter(matches_url, entries)
    )


@pytest.mark.parametrize(
    "max_trie_bytes", [1 << 20, 3000], ids=["one trie", "several tries"]
)
def test_longest_matching_rule_takes_precedence(spark, max_trie_bytes):
    pages_df = create_pages_df(spark, [url for url, *_ in CASES])
    classified_df = classify_urls(
        pages_df, create_rules_df(spark, RULES), max_trie_bytes=max_trie_bytes
    )
    allow_rules = (None, "example.net/en/", "org/fr/", "a.test/")
    expected = [
        (*case, "allow" if case[-1] in allow_rules else "block") for case in CASES
    ]
    assert_rows(
        classified_df.select("page.url", "host", "path", "rule", "verdict"), expected
    )


def test_url_canonicalization_prevents_rule_bypass(spark):
    urls = ["https://me:secret@example.net.:8080", "https://example.net@good.test/"]
    allowed_df = drop_blocked(
        create_pages_df(spark, urls), create_rules_df(spark, RULES), canonical=True
    )
    assert_rows(
        allowed_df,
        [(urls[1], "own host", "own rule", "own page", *CONFLICTING_COLUMNS)],
    )
    assert "Exchange" not in get_executed_plan(allowed_df)


def test_handles_empty_inputs_and_rejects_invalid_verdicts(spark):
    pages_df = create_pages_df(spark, ["https://a.test/"])
    empty_rules_df = create_rules_df(spark, [])
    assert drop_blocked(pages_df, empty_rules_df).count() == 1
    assert drop_blocked(pages_df, empty_rules_df, default="block").count() == 0
    assert (
        classify_urls(create_pages_df(spark, []), create_rules_df(spark, RULES)).count()
        == 0
    )
    for verdict in ("deny", None):
        with pytest.raises(ValueError, match="allow or block"):
            classify_urls(pages_df, create_rules_df(spark, [("test", verdict)]))


def test_job_matches_reference_sql_and_prunes_html_column(spark, corpus):
    classified_df = apply_url_rules(spark, corpus)
    assert_matches_sql(classified_df, URL_VERDICTS, corpus)
    assert "html" not in get_executed_plan(classified_df)
