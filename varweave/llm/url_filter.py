"""URL filter: host and path rules first, then a weighted vocabulary of URL terms.

The vocabulary is searched with an Aho-Corasick automaton, one pass over each
url for all terms.  A term counts only where no letter or digit touches it on
either side.  A url is blocked on one strict term or on several distinct soft
terms.  A null url, or one without `://`, has empty host and path.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host, path): applies to the host and all its subdomains, where the url's path starts with the path.
HOST_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Terms of which one is enough to block a url.
STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "nsfw", "escorts", "camgirls", "viagra", "cialis", "adult", "warez", "malware", "phishing", "spam")
#: Terms that are also found in harmless urls; several distinct ones block a url.
SOFT_TERMS = ("sex", "nude", "dating", "casino", "poker", "betting", "jackpot", "pills", "pharmacy", "cheap", "discount", "free", "win", "bonus", "loan", "crypto", "click", "download", "crack", "torrent", "replica", "farm")


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add `host` (A-Z lower-cased) and `path`; both are empty without a `://`."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.substring(F.col("url"), at + 3, F.length("url"))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return urls.withColumns({"host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": path})


def longest_rule(rules: tuple[tuple[str, str, str], ...] = HOST_RULES) -> Column:
    """The longest rule that fits `host` and `path`, as a struct (length, rule, verdict); null if none fits."""

    def fits(host: str, path: str) -> Column:
        return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)

    found = [F.when(fits(h, p), F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for v, h, p in rules]
    return F.array_max(F.array(*found))


def filter_urls(urls: DataFrame, rules=HOST_RULES, strict=STRICT_TERMS, soft=SOFT_TERMS, max_soft: int = 1) -> DataFrame:
    """Add to `urls` (any columns with `url`) `host`, `path`, `rule`, `strict_hits`, `soft_hits` and `verdict`.

    The hits count distinct terms.  The verdict is that of the longest fitting
    rule; without one, `block` on any strict term or on more than `max_soft`
    soft terms, else `allow`.  Columns of these names in the input are replaced.
    """
    weight = {**dict.fromkeys(soft, 0), **dict.fromkeys(strict, 1)}

    @F.pandas_udf("array<int>")
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = ahocorasick.Automaton()
        for term in weight:
            terms.add_word(term, term)
        terms.make_automaton()

        def count(url: str | None) -> list[int]:
            url = (url or "").lower()
            found = {t for end, t in terms.iter(url) if not url[end + 1 : end + 2].isalnum() and not url[: end + 1 - len(t)][-1:].isalnum()}
            strict_hits = sum(weight[t] for t in found)
            return [strict_hits, len(found) - strict_hits]

        for urls in batches:
            yield urls.map(count, na_action=None)

    found = with_host_and_path(urls).withColumns({"rule": longest_rule(rules), "strict_hits": hits("url")})
    found = found.withColumns({"soft_hits": F.col("strict_hits")[1], "strict_hits": F.col("strict_hits")[0]})
    by_terms = F.when((F.col("strict_hits") > 0) | (F.col("soft_hits") > max_soft), "block").otherwise("allow")
    return found.withColumns({"verdict": F.coalesce("rule.verdict", by_terms), "rule": F.col("rule.rule")})
