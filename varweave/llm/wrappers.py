"""Main text of web pages, through wrappers inferred from the pages of each host.

Pages of one host come from few templates.  A page's tags and texts form a
token stream; neighbouring equal runs fold into repeated groups.  The streams of
a host are aligned one after the other.  What only some pages have becomes
optional, and a text that differs between pages becomes a slot; texts that are
the same on different pages belong to the template.  The result is the host's
wrapper: a regular expression without alternatives.

Each page is then read with its host's wrapper.  Where elements are marked as
the article, by their names or by the words in their class, id and role, the
best marked ones of the page are taken.  On other pages the main text is what
fills the slots and the optional parts, without the template's texts.  Elements
whose names or words mark them as something else are left out of both.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varweave.llm.url_filter import with_host_and_path
from varweave.session import materialize

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)|([^<]+|<)", re.S | re.I)
LABEL = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements within a line of text; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
#: Elements without content or whose end tag may be left out; they hold no region.
OPEN_ENDED = frozenset("p li dt dd br hr tr td th thead tbody tfoot option input meta link base col source track embed area param img wbr".split())
#: Elements and label words that mark the article, best first.
ARTICLE = ("articlebody", "article", "main")
#: Elements and label words that mark what isn't part of an article.
OTHER_ELEMENTS = frozenset("nav header footer aside form button select dialog menu head".split())
OTHER_WORDS = frozenset("ad ads advert adverts advertisement advertising banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside widget cookie cookies consent notice notices alert popup modal comment comments disqus reply replies share sharing social related recommended newsletter subscribe signup login search contentinfo complementary".split())
_SALT = 32


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name, rest) of each token: `open` with the element's labels, `close`, or `text`."""
    for m in TOKEN.finditer(page):
        if m[5]:
            yield "text", "", m[5]
        elif m[3]:
            name = m[3].lower()
            if m[2]:
                yield "close", name, ""
            else:
                labels = " ".join(sorted(next(filter(None, x[1:]), "").lower() for x in LABEL.findall(m[4]))) if "=" in m[4] else ""
                yield "open", name, f"{name} {re.sub(r'\d+', '0', labels)}".strip()


def fold(stream: list, sizes: list[int] | None = None) -> list:
    """Turn neighbouring equal runs into repeated groups, shortest runs first; `sizes`, the tokens behind each item, follows."""
    sizes = [1] * len(stream) if sizes is None else sizes
    for size in range(1, 13):
        out, behind, i = [], [], 0
        while i < len(stream):
            unit = stream[i : i + size]
            j = i + size
            while stream[j : j + size] == unit:
                j += size
            if j > i + size:
                out.append(("+", *unit) if size > 1 or unit[0][0] != "+" else unit[0])
            else:
                j = i + 1
                out.append(stream[i])
            behind.append(sum(sizes[i:j]))
            i = j
        stream, sizes[:] = out, behind
    return stream


def starts_block(kind: str, name: str) -> bool:
    """Whether a tag ends the text before it."""
    return name not in INLINE and not (kind == "close" and name in OPEN_ENDED)


def page_items(page: str) -> tuple[list, list[list[int]]]:
    """A page's folded token stream, and the checksums of the texts behind each item."""
    stream, texts = [], []
    for kind, name, rest in tokens(page):
        if kind == "text":
            if rest.strip():
                if stream[-1:] != ["#"]:
                    stream.append("#")
                    texts.append(0)
                texts[-1] = zlib.crc32(rest.strip().encode("utf-8", "replace"), texts[-1])
        elif starts_block(kind, name):
            stream.append(rest if kind == "open" else f"/{name}")
    before = [0]
    for item in stream:
        before.append(before[-1] + (item == "#"))
    sizes = [1] * len(stream)
    folded, behind, at = fold(stream, sizes), [], 0
    for size in sizes:
        behind.append(texts[before[at] : before[at + size]])
        at += size
    return folded, behind


def page_stream(page: str) -> list:
    """A page's folded token stream: block elements by their labels, and `#` for text."""
    return page_items(page)[0]


def checksum(texts: list[int]) -> int:
    return zlib.crc32(repr(texts).encode())


def page_wrapper(page: str) -> list:
    """The wrapper of one page, a list of (item, optional, text).

    `text` is None for an item without text and 0 for a slot.  Else it is the
    text's checksum with the smallest and largest checksum of the pages that
    have it, which tell copies of a page from different pages.
    """
    whole = zlib.crc32(page.encode("utf-8", "replace"))
    return [(item, False, [checksum(texts), whole, whole] if texts else None) for item, texts in zip(*page_items(page), strict=True)]


def same_text(one: list | int | None, two: list | int | None) -> list | int | None:
    """What two pages' texts at one place have in common; a slot if they differ."""
    if one and two and one[0] == two[0]:
        return [one[0], min(one[1], two[1]), max(one[2], two[2])]
    return None if one is None and two is None else 0


def both(one: list, two: list) -> list:
    """The wrapper of two wrappers with the same items."""
    return [(x, p or q, *map(same_text, s, t)) for (x, p, *s), (_, q, *t) in zip(one, two, strict=True)]


def _unit(item: list | tuple | str) -> tuple | str:
    return tuple(map(_unit, item)) if isinstance(item, (list, tuple)) else item


def align(wrapper: list, stream: list) -> list:
    """Widen a wrapper, a list of (item, optional) or (item, optional, text), so that it also fits another one."""
    a, b = [x[0] for x in wrapper], [x[0] for x in stream]
    out = []
    for same, i, i2, j, j2 in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if same == "equal":
            out += both(wrapper[i:i2], stream[j:j2])
            continue
        one, two = wrapper[i:i2], stream[j:j2]
        for single, repeated in ((one, two), (two, one)):
            if len(repeated) == 1 and repeated[0][0][0] == "+" and tuple(x[0] for x in single) == repeated[0][0][1:]:
                item, optional, *texts = repeated[0]  # met once here, several times there
                out.append((item, optional, *(None if t is None else 0 for t in texts)))
                break
        else:
            out += [(x, True, *texts) for x, _, *texts in [*one, *two]]
    return out


def infer(wrappers: pd.Series) -> str:
    """The wrapper of several wrappers, as JSON."""
    alike: dict[tuple, list] = {}
    for text in sorted(wrappers):
        more = [(_unit(x), optional, words) for x, optional, words in json.loads(text)]
        items = tuple(x[0] for x in more)
        alike[items] = both(alike[items], more) if items in alike else more
    first, *rest = alike.values()
    for more in rest:
        first = align(first, more)
    return json.dumps(first)


def regions(wrapper: str) -> tuple[dict[str, int], set[str], set[int]]:
    """The labelled elements of a wrapper that hold the article, with a bit for the kind of mark; those that hold other things; and the template's texts."""

    def flat(item: list | str) -> Iterator[str]:
        if isinstance(item, str):
            yield item
        else:
            for x in item[1:]:
                yield from flat(x)

    found = json.loads(wrapper)
    elements = {e for item, _, _ in found for e in flat(item) if e != "#" and e[0] != "/"}
    words = {e: set(re.findall(r"[a-z]+", e)) for e in elements}
    other = {e for e in elements if e.split()[0] in OTHER_ELEMENTS or (words[e] - {e.split()[0]}) & OTHER_WORDS and e.split()[0] not in ("html", "body")}
    article = {e: 1 << k for k, kind in reversed([*enumerate(ARTICLE)]) for e in elements - other if kind in words[e]}
    texts = [text for _, _, text in found if text is not None]
    # without any slot, the pages are too alike to tell template from content
    fixed = {text[0] for text in texts if text and text[1] != text[2]} if 0 in texts else set()
    return article, other, fixed


def template_blocks(page: str, fixed: set[int]) -> set[int]:
    """Which of a page's texts, counted from 1, belong to the template."""
    found, n = set(), 0
    for texts in page_items(page)[1] if fixed else ():
        if texts and checksum(texts) in fixed:
            found.update(range(n + 1, n + len(texts) + 1))
        n += len(texts)
    return found


def main_text(page: str, article: dict[str, int], other: set[str], fixed: set[int]) -> str:
    """Text of a page's best marked article regions; without any, all that isn't the template's.  Other regions are left out."""
    stack: list[tuple[str, int, int]] = []  # element, the marks it stands in, and how many other regions are open
    parts: list[tuple[int, int, str]] = []  # marks, number of the text, text
    inside = outside = block = 0
    new = True
    for kind, name, rest in tokens(page):
        if kind == "text":
            if new and rest.strip():
                block, new = block + 1, False
            if not outside:
                parts.append((inside, block, html.unescape(rest)))
            continue
        new = new or starts_block(kind, name)
        if name not in INLINE:
            parts.append((-1, 0, " "))
        if name in OPEN_ENDED or name in INLINE:
            continue
        if kind == "open":
            stack.append((name, inside, outside))
            # the article's own header holds its title
            outside += rest in other and not (inside and name == "header")
            inside |= article.get(rest, 0)
        elif any(name == x for x, _, _ in stack):
            while (last := stack.pop())[0] != name:
                pass
            _, inside, outside = last
    for k in range(len(ARTICLE)) if article else ():
        if text := " ".join("".join(t for marks, _, t in parts if marks >> k & 1).split()):
            return text
    left_out = template_blocks(page, fixed)
    return " ".join("".join(t for _, n, t in parts if n not in left_out).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the main text, to pages (any columns with url and html).

    A null or empty page has an empty text.  Pages without a host share a wrapper.
    """
    pages = pages.drop("text", "wrapper")
    columns = pages.columns
    hosted = with_host_and_path(pages.select("url", "html")).select("host", "html")

    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, str], list] = {}
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
                more = page_wrapper(page or "")
                key = host, repr([x[0] for x in more])
                found[key] = both(found[key], more) if key in found else more
            columns = [[host for host, _ in found], [zlib.crc32(items.encode("utf-8", "replace")) % _SALT for _, items in found], [json.dumps(w) for w in found.values()]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.string()), strict=True)], ["host", "part", "wrapper"])

    merge = lambda key, rows: pd.DataFrame([[key[0], infer(rows.wrapper)]], columns=["host", "wrapper"])
    # each batch sends a template once; a host's templates are first aligned in several groups
    templates = hosted.mapInArrow(streams, "host string, part int, wrapper string")
    parts = templates.groupBy("host", "part").applyInPandas(merge, "host string, wrapper string")
    wrappers = materialize(parts.groupBy("host").applyInPandas(merge, "host string, wrapper string"), "wrappers")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple] = {}
        for batch in batches:
            texts = []
            for page, wrapper in zip(batch["html"].to_pylist(), batch["wrapper"].to_pylist(), strict=True):
                if wrapper not in known:
                    known = {**(known if len(known) < 1000 else {}), wrapper: regions(wrapper)}
                texts.append(main_text(page or "", *known[wrapper]))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(texts, pa.string())], [*columns, "text"])

    wrappers = wrappers.withColumnRenamed("host", "wrapper_host")
    own = with_host_and_path(pages.select("url", F.struct(*columns).alias("page"))).join(wrappers, F.col("host") == F.col("wrapper_host"))
    joined = own.select("page.*", "wrapper")
    return joined.mapInArrow(read, pages.withColumn("text", F.lit("")).schema)
