"""Articles of web pages.  All pages and URLs are made up for the test."""

import random
from html.parser import HTMLParser

import pytest

from lograft.llm import html_text as H


def longest(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(400):
        a, b = ([rng.randrange(rng.choice((2, 6, 30))) for _ in range(rng.randrange(25))] for _ in "ab")
        found = H.shared_lines(a, b)
        assert found == sorted(set(found)) and len(found) == longest(a, b)
        rest = iter(b)
        assert all(a[i] in rest for i in found)


@pytest.mark.parametrize(
    "html,text",
    [
        ("", ""),
        ("<p>a &lt; b &amp;amp; c&nbsp;d<br>e <i>f</i>g</p> tail", "a < b &amp; c d e fg\ntail"),
        ("<nav>Home</nav><article class='post comments-open'><header><h1>T</h1></header><p>one<p>two</article><footer>f</footer>", "T\none\ntwo"),
        ("<p>before</p><article><p>x</p><div class='ad-box'>buy</div><aside>s</aside><form>f</form><p>y", "x\ny"),
        ("<article>real</article><div id=comments><article>I agree</article></div><article class=comment>me too</article>", "real"),
        ("<header>Site</header><main><h1>M</h1><p>text</p></main><p>after</p>", "M\ntext"),
        ("<body class='has-sidebar'><div class='cookie notice'>OK?</div><div class='page with-sidebar'><p>text<script>var a='</p>'</script></p>", "text"),
        ("<article><p><b>open <br><p>next</p><ul><li>1<li>2</ul><span hidden>no</span>&am", "open\nnext\n1\n2\n&am"),
        ("<p>" * 5000 + "deep" + "</div></p>", "deep"),
    ],
)
def test_article_of_a_single_page(html, text):
    lines, kinds = H.page_lines(html)
    assert "\n".join(lines[i] for i in H.article_lines(kinds)[0]) == text


PIECES = """<p> </p> <P> <div> </div> <div_class="ad_box"> <div_CLASS='ad'> <div_id=nav> <div_hidden> <div_class=""> <a_href="/x?a=1&amp;b"> </a>
<a_title="1>2"> <a_title="<p>"> <article_class="post"_id="p"> </article> </article_> <br> <br/> <li_class="menu"/> <script> </script> <style> </style>
<title> </title> <textarea> </textarea> <iframe> </iframe> <xmp> </xmp> <!-- --> <!doctype_html> <?php_?> < > </ </> </1> <div_class="open <p_a="1"b="2">
<div_id="a"_id="ad"> <div_class="a&amp;d"> <h1\tid="x"> <my-tag> <svg:a> <main> </main> &lt; &am text other_words " ' = / &""".split()


def test_tags_are_read_as_html_parser_reads_them():
    class Reference(H.PageLines):
        updatepos, parse_starttag, parse_endtag = HTMLParser.updatepos, HTMLParser.parse_starttag, HTMLParser.parse_endtag

    def lines(parser, html):
        parser.feed(html)
        parser.close()
        parser.end_line()
        return parser.lines, parser.kinds

    rng = random.Random(6)
    for _ in range(5000):
        html = "".join(rng.choice(PIECES).replace("_", " ") + rng.choice(("", " ", "w")) for _ in range(rng.randrange(1, 25)))
        assert H.page_lines(html) == lines(Reference(), html), html


def test_usual_tags_are_read_in_one_step(monkeypatch):
    left = []
    for name in ("parse_starttag", "parse_endtag"):
        read = getattr(HTMLParser, name)
        monkeypatch.setattr(HTMLParser, name, lambda self, i, read=read: left.append(self.rawdata[i : i + 7]) or read(self, i))
    H.page_lines('<div class="a" id="b"><p>one</p><script>x</script><a href=x>two</a></div>')
    assert left == ["<script", "</scrip", "<a href"]


def test_neighbours_lose_what_they_share(spark):
    page = lambda *lines: "".join(f"<div>{line}</div>" for line in lines)
    rows = [
        (1, "http://a.example/news/1", page("Menu", "first story", "Imprint"), 0),
        (2, "http://a.example/news/2?x=1", page("Menu", "second story", "Menu", "Imprint"), 0),
        (3, "http://a.example/news/2/", page("Menu", "second story", "Menu", "Imprint"), 0),
        (4, "http://b.example/news/1", page("Menu", "alone on its host"), 0),
        (5, None, page("Menu", "no address"), 0),
        (6, "http://[", None, 0),
        (7, "http://a.example/about", "<article>Menu</article>", 0),
    ]
    df = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string, host int")
    found = sorted((r.page_id, r.text, r.n_shared) for r in H.extract_articles(df, ["page_id"]).collect())
    assert found == [
        (1, "first story", 2),
        (1, "first story", 2),
        (2, "second story\nMenu", 2),
        (3, "second story\nMenu", 2),
        (4, "Menu\nalone on its host", 0),
        (5, "Menu\nno address", 0),
        (6, "", 0),
        (7, "Menu", 1),
    ]
    assert H.extract_articles(df.limit(0)).collect() == []


def test_nearest_paths_agree_with_comparing_all(spark):
    rng = random.Random(4)
    urls = {(rng.choice("xxy"), "/" + "/".join(rng.choice("abc") * rng.randrange(1, 3) for _ in range(rng.randrange(1, 4)))) for _ in range(200)}
    alike = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    found = {(r.host, r.path): r.near for r in H.nearest_paths(spark.createDataFrame(sorted(urls), "host string, path string")).collect()}
    assert found.keys() == urls
    for host, path in urls:
        others = [p for h, p in urls if h == host and p != path]
        assert found[host, path] in others
        assert alike(path, found[host, path]) == max(alike(path, p) for p in others)
