from logtally.llm.page_text import main_text, page_blocks

from .helpers import prose


def test_article_without_layout(spark):
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body class="page sidebar">
      <header><p>Site</p></header><nav><ul><li>Home<li>News</ul></nav><!-- <p>old</p> --><div class="cookie-notice">We use cookies</div>
      <article><header><h1>Title &amp; more</h1></header><p>One  <b>bold</b>
      line&nbsp;here<p title="a > b">caf&#233; &lt;x&gt;<br><div class="ad box">Buy</div><p>End.</p>
      <form>Name <input></form><section id="comments"><p>First!</p></section></article>
      <aside>Related</aside><footer>&copy; me</footer></body></html>"""
    rows = [(1, "http://a.example/x", html), (2, None, None), (3, "x", ""), (4, "http://a.example/y", "<p>just <i>text"), (4, "http://a.example/y", "<p>just <i>text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS host", "2 AS text")
    got = sorted((r["page_id"], r["text"], r["n_chars"]) for r in main_text(pages).collect())
    text = "Title & more\nOne bold line here\ncafé <x>\nEnd."
    assert got == [(1, text, len(text)), (2, "", 0), (3, "", 0), (4, "just text", 9), (4, "just text", 9)]
    assert main_text(pages.limit(0)).count() == 0


def test_site_style_tree_finds_unmarked_layout(spark):
    def page(i):
        return f'<body><div class="top">Welcome to the site</div><div class="body"><p>{prose(i, 30)}</p></div><div class="end">Contact</div>'

    rows = [(i, f"https://b.example/{i}", page(i)) for i in range(40)] + [(99, "https://c.example/", page(99))]
    texts = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(texts[i] == prose(i, 30) for i in range(40))
    assert texts[99] == f"Welcome to the site\n{prose(99, 30)}\nContact"  # one page alone shows no layout


def test_broken_markup():
    assert page_blocks("a < b <p") == [(0, 0.5, "a < b")]
    assert page_blocks("<script>x") == []
    assert page_blocks('<div title="open>text</div>') == [(0, 0.5, "text")]
    assert len(page_blocks("<div>" * 3000 + "deep")) == 1
    assert [b[2] for b in page_blocks("<div class='x'>" * 50_000 + "deep" + "<p>" + "long " * 200_000)] == ["deep", "long " * 199_999 + "long"]


def test_names_and_repeated_blocks_inside_articles(spark):
    """A wrapper that has a sidebar is no sidebar; what every article repeats is no article."""
    def page(i):
        return (f'<body><div class="content has-sidebar"><article class="post no-comments"><h1>{prose(i, 4)}</h1><p>{prose(900 + i, 30)}</p>'
                f'<p>Subscribe to our letter</p></article><div class="sidebar">{prose(i // 2, 5)}</div></div>')

    rows = [(i, f"https://d.example/{i}", page(i)) for i in range(30)] + [(i, f"https://e.example/{i}", page(i)) for i in range(40, 43)]
    texts = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(texts[i] == f"{prose(i, 4)}\n{prose(900 + i, 30)}" for i in range(30))
    # Three pages are too few to overrule that the block stands in an article.
    assert all(texts[i] == f"{prose(i, 4)}\n{prose(900 + i, 30)}\nSubscribe to our letter" for i in range(40, 43))
