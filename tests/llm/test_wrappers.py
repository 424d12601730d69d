"""Article texts of pages in three made-up templates."""

from varweave.llm.wrappers import align, extract_main_text, fold, page_stream

NEWS = '<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul>{menu}</ul></nav><div class="ad">Buy</div><article><h1>Head &amp; line</h1><p>One <b>bo</b>ld.<p>Two\n  lines<br>here.{more}</article><aside>Side</aside><footer>&copy;</footer></body></html>'
DIVS = '<body><div id="top-menu"><a href="/">Home</a></div><div role="main"><div class="post">Body &lt;x&gt; text.</div><form>Mail <input></form><script>var a="</div>";</script><section class="comments"><p>First!</p></section></div><div class="sidebar">Side</div></body>'


def test_pages_of_several_hosts(spark):
    menu = lambda n: "".join(f"<li><a href='/{i}'>M{i}</a></li>" for i in range(n))
    pages = [(i, "http://news.org/a", NEWS.replace("{menu}", menu(i)).replace("{more}", "<p>More.</p>" * i)) for i in range(5)]
    pages += [(10, "http://divs.org/", DIVS), (11, "http://plain.org", "<p>Just</p><!-- no --><p>text</p><nav>Menu</nav>"), (12, "http://news.org/b", pages[2][2][: pages[2][2].index("Two") + 3])]
    pages += [(20, None, None), (21, "http://news.org/c", ""), (22, "no host", "a < b &am"), (22, "no host", "a < b &am")]
    table = spark.createDataFrame([(*p, "kept") for p in pages], "page_id long, url string, html string, host string")
    rows = extract_main_text(table).collect()
    found = {r.page_id: r.text for r in rows}
    assert len(rows) == len(pages) and {r.host for r in rows} == {"kept"}
    for i in range(5):
        assert found[i] == "Head & line One bold. Two lines here." + " More." * i
    assert found[10] == "Body <x> text."
    assert found[11] == "Just text"
    assert found[12] == "Head & line One bold. Two"
    assert (found[20], found[21], found[22]) == ("", "", "a < b &am")
    assert extract_main_text(table.limit(0)).count() == 0


def test_wrappers_hold_repeated_and_optional_parts():
    assert fold(["ul", "li", "#", "li", "#", "li", "#", "/ul"]) == ["ul", ("+", "li", "#"), "/ul"]
    one, two = ([(x, False) for x in page_stream(p)] for p in ("<div><p>a<p>b</div>", "<div><p>a</div><hr>"))
    assert align(one, two) == [("div", False), (("+", "p", "#"), False), ("/div", False), ("hr", True)]


def test_template_texts_are_told_from_content_without_marks(spark):
    page = '<body><div class="topbar">Welcome to our pages</div><ul class="links"><li>Home<li>Shop<li>Help</ul><div class="x1"><p>Story {0}.</p>{1}</div><div class="end">All rights reserved</div></body>'
    pages = [(i, "http://a.org/", page.format(i, "<p>More.</p>" * (i % 3))) for i in range(6)]
    pages += [(10, "http://b.org/", "<body><div>Top</div><article>One</article></body>"), (11, "http://b.org/", "<body><div>Top</div><main>Two</main></body>")]
    # copies of a page don't make its texts the template's
    pages += [(20 + i, "http://c.org/", "<p>Same</p><div>text</div>") for i in range(3)] + [(30, "http://c.org/", "<p>Other</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    found = {r.page_id: r.text for r in extract_main_text(table).collect()}
    assert [found[i] for i in range(6)] == [f"Story {i}." + " More." * (i % 3) for i in range(6)]
    assert (found[10], found[11]) == ("One", "Two")
    assert [found[i] for i in (20, 21, 22, 30)] == ["Same text"] * 3 + ["Other"]
