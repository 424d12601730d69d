import pytest

from varweave.llm.url_filter import filter_urls

CASES = [
    ("https://WWW.Example.com/en/1?x#y", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://blog.example.com/en/2", "blog.example.com", "/en/2", "example.com/en/", "block"),
    ("http://notexample.com/en/2", "notexample.com", "/en/2", "com/", "allow"),
    ("http://a.net/fr/x", "a.net", "/fr/x", "net/fr/", "block"),
    ("http://a.net/FR/x", "a.net", "/FR/x", None, "allow"),
    ("http://a.com", "a.com", "", None, "allow"),
    ("http://a.org?u=/en/", "a.org", "", None, "allow"),
    ("http://free-casino.org/", "free-casino.org", "/", None, "block"),
    ("http://free.org/free", "free.org", "/free", None, "allow"),
    ("http://x.org/xxx", "x.org", "/xxx", None, "block"),
    ("http://essex.org/adulthood", "essex.org", "/adulthood", None, "allow"),
    ("a.com/en/", "", "", None, "allow"),
    ("x://ÄB.net/\npath", "Äb.net", "/\npath", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_hosts_paths_rules_and_terms(spark):
    table = spark.createDataFrame([(i, c[0], "old") for i, c in enumerate(CASES)], "page_id long, url string, verdict string")
    found = {r.page_id: (r.url, r.host, r.path, r.rule, r.verdict) for r in filter_urls(table).collect()}
    assert found == dict(enumerate(CASES))


@pytest.mark.parametrize("limit", [0])
def test_empty_table(spark, limit):
    assert filter_urls(spark.createDataFrame([], "url string").limit(limit)).count() == 0
