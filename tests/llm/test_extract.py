"""Main text of made-up pages."""

import re

from wayfare.llm.extract import extract_text, page_blocks

# Made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p><p>x";</script></head>
<body><header>Site</header><nav><ul><li><a href="/a">Menu</a></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">Accept</div><div class='top'>{note}</div>
<article><h1>Head &amp; {n}</h1><p><b>First  line<br>{n}<p title="a>b">Sec<i>ond</i>&nbsp;&eacute;
</p><aside>see also</aside><form>mail <input name=x></form></article>
<div>{body}</div><section id="comments"><p>Nice!</p></section><footer>&copy; x</footer></body></html>"""


def test_blocks_of_a_page():
    kept = [text for _, aside, _, text in page_blocks(PAGE.format(note="N", n=1, body="B")) if not aside]
    assert kept == ["N", "Head & 1", "First line 1", "Second é", "B"]
    assert page_blocks("") == []
    assert [text for *_, text in page_blocks("a < b <p>x &lt;p> y<script>never closed <p>z")] == ["a < b", "x <p> y"]


def kept_blocks(source):
    return [text for _, aside, _, text in page_blocks(source) if not aside]


def test_labels_around_the_main_part_do_not_count():
    article = "<article class='post tag-social'><p>The article.</p></article>"
    related = "<div class=related><article>Else</article></div>"
    for page in (
        f'<html class="has-header"><body class="single no-sidebar">{article}{related}<footer>f</footer>',
        f'<div class="content with-header"><nav>menu</nav>{article}{related}</div>',
        f'<form id=page><div class="with-sidebar">{article}</div></form>',
        '<div class="content with-header"><main class="no-sidebar"><p>The article.</p></main></div>',
        '<div class="with-header"><div role="main"><p>The article.</p></div></div>',
        '<div class="content with-header"><p>The article.</p></div><footer>A longer footer of the site</footer>',
    ):
        assert kept_blocks(page) == ["The article."], page
    comment = "<div id=comments><ol class=comment-list><li><article>Nice!</article></ol></div>"
    assert kept_blocks(f"<div><p>A text without an article element.</p></div>{comment}") == ["A text without an article element."]
    assert kept_blocks("<nav>menu</nav><footer>f</footer>") == []


def test_repeated_branches_of_a_site_go(spark):
    pages = [(i, f"http://A.example/{i}", PAGE.format(note="Same note", n=i, body=f"own {i}")) for i in range(12)]
    pages += [(100, "http://b.example/", PAGE.format(note="Same note", n=0, body="b")), (101, None, None), (102, "x", "")]
    frame = spark.createDataFrame([(*p, "t") for p in pages], "page_id long, url string, html string, text string")
    rows = {row.page_id: row for row in extract_text(frame.repartition(3)).collect()}
    assert len(rows) == len(pages)
    assert rows[3].text == "Head & 3\nFirst line 3\nSecond é\nown 3"
    assert rows[100].text.startswith("Same note\n")  # one page tells nothing about its site
    assert (rows[101].text, rows[102].text, rows[101].n_chars) == ("", "", 0)
    assert rows[3].n_chars == len(rows[3].text)
    assert extract_text(frame.limit(0)).collect() == []


def test_copies_of_a_page_do_not_make_its_text_a_menu(spark):
    page = "<html><head><link href='/{i}'></head><body><div class='top'>Same note</div><div><p>{text}</p></div></body></html>"
    texts = ["copied"] * 80 + [f"own {i}" for i in range(20)]
    pages = [(i, f"http://a.example/{i}", page.format(i=i % 7, text=text)) for i, text in enumerate(texts)]
    rows = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)).collect()
    assert {row.page_id: row.text for row in rows} == dict(enumerate(texts))


def test_articles_of_the_test_tables(spark, sf_small):
    pages = spark.read.parquet(f"{sf_small}/pages.parquet")
    rows = extract_text(pages).join(pages.select("page_id", "html"), "page_id").collect()
    for row in rows:
        article = re.search(r"<article>(.*?)</article>", row.html, re.S)[1]
        blocks = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>|<br>", " ", article))
        if "<" not in "".join(blocks) and "&" not in article:
            assert row.text == "\n".join(" ".join(b.split()) for b in blocks if b.strip())


def test_articles_keep_their_header_and_labelled_sections():
    source = """<body><header>Site</header><article><header><h1>Title</h1></header><p>First part.</p>
        <section class="related-work"><p>Earlier studies.</p></section><div class="social-policy">Pensions.</div>
        <div class="wide share">Send to a friend</div><footer>Imprint</footer></article></body>"""
    assert [text for _, aside, _, text in page_blocks(source) if not aside] == [
        "Title", "First part.", "Earlier studies.", "Pensions."
    ]


def test_unnamed_menus_go_also_in_articles_and_below_ids(spark):
    # Made-up pages: no tag or label says what the menu and the offer are.
    page = """<body><div id="post-{i}" class="box item-{i}"><div><span>Home</span> <span>Topics</span></div></div>
        <article id="a{i}"><h1>Daily news</h1><p>Own text number {i}, long enough.</p><div>Get our app</div></article></body>"""
    pages = [(i, f"http://a.example/{i}", page.format(i=i)) for i in range(20)]
    # Near copies: only their last words differ.
    copy = "<body><article><h1>Same</h1><p>A long text that all copies share.</p><div>Copy {i}</div></article></body>"
    pages += [(100 + i, f"http://b.example/{i}", copy.format(i=i)) for i in range(20)]
    rows = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)).collect()
    texts = {row.page_id: row.text for row in rows}
    assert texts == {i: f"Daily news\nOwn text number {i}, long enough." for i in range(20)} | {
        100 + i: f"Same\nA long text that all copies share.\nCopy {i}" for i in range(20)
    }
