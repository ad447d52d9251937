"""Page texts. All pages are made up for the tests."""

from matchframe.llm import html_text, jobs

PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><header>Site</header><nav>Menu</nav>
<div class="ad">Buy</div><article><h1>Head &amp; toe</h1><p>One <b>bold</b>
 word&nbsp;here<p>Two</p><div class="comments"><p>First!</p></div><form>Name</form></article><footer>Foot</footer></body></html>"""


def test_article():
    assert html_text.main_text(PAGE) == "Head & toe\nOne bold word here\nTwo"


def test_names_that_only_mention_boilerplate():
    for page in ("<body class='no-sidebar'>{}</body>", "<div class='with-sidebar'>{}</div>", "<div class='sidebar'>{}</div>",
                 "<form>{}</form>", "<main class='menu'>{}</main>"):
        for article in ("<article class='post has-comments'><p>Text</p></article>", "<article class='share'>Text</article>"):
            assert html_text.main_text(page.format(article)) == "Text"
    assert html_text.main_text("<body class='sidebar'><p>Text</p><div class='comments-area'>First!</div></body>") == "Text"
    assert html_text.main_text("<aside><article>Teaser</article></aside><article>Text</article>") == "Text"


def test_parts_that_are_no_article_text():
    assert html_text.main_text("<header>Site name</header><p>Text</p>") == "Text"
    assert html_text.main_text("<article><header><h1>Title</h1></header><p>Text</p><article class='comment'>First!</article></article>") == "Title\nText"
    for names in ("class='user-comments'", "class='newsletter-signup'", "id='disqus_thread'", "class='google-ads'", "class='related-articles'"):
        assert html_text.main_text(f"<article><p>Text</p><div {names}>Other</div></article>") == "Text"
    for name in ("site-header", "main-nav", "sidebar-right", "masthead"):
        assert html_text.main_text(f"<div class='{name}'>Other</div><p>Text</p>") == "Text"


def test_counting_alone_finds_the_template(spark):
    """Menus, headers and footers of a site go, also where no tag or name tells what they are."""
    page = "<x-top>Our site</x-top><x-list><i>Home</i> <i>News</i></x-list><x-text>Story {0}</x-text><x-end>All rights kept</x-end>"
    rows = [(i, "http://a.test/x", page.format(i)) for i in range(30)]
    texts = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row["page_id"]: row["text"] for row in texts} == {i: f"Story {i}" for i in range(30)}
    templates = html_text.page_subtrees("<nav>Menu</nav><article>Text</article><footer>End</footer>")[1]
    assert len(templates) == 2


def test_odd_pages():
    for html in (None, "", "   ", "<", "<p", "<script>x"):
        assert html_text.main_text(html) in ("", "<", "<p")
    assert html_text.main_text("plain &lt;text&gt;") == "plain <text>"
    assert html_text.main_text("<div>" * 5000 + "deep") == "deep"
    assert html_text.main_text("<article><p>cut &am") == "cut &am"


def test_hosts(spark):
    urls = {"https://User@Www.Example.test:80/a?b": "www.example.test", "//x.test": "x.test", "nothing": "", None: ""}
    df = spark.createDataFrame([(url,) for url in urls], "url string")
    assert {row[0]: row[1] for row in df.select("url", html_text.page_host(df["url"])).collect()} == urls


def test_templates_go_and_quotes_stay(spark):
    """Blocks without telling names that a site repeats go; what its articles repeat stays."""
    page = "<body><div>Welcome to our site</div><div><p>Story {0}</p></div><p>All rights kept</p></body>"
    article = "<body><div>Top</div><article><p>Story {0}</p><p>The licence line</p></article></body>"
    rows = [(i, "http://a.test/x", page.format(i), "clash") for i in range(10)]
    rows += [(10 + i, "http://b.test/x", article.format(i), "clash") for i in range(10)]
    rows += [(20, "http://c.test/", page.format(20), "clash"), (21, None, None, "clash"), (21, None, None, "clash")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    texts = sorted((row["page_id"], row["text"]) for row in html_text.extract_main_text(df).collect())
    assert texts == ([(i, f"Story {i}") for i in range(10)] + [(10 + i, f"Story {i}\nThe licence line") for i in range(10)]
                     + [(20, "Welcome to our site\nStory 20\nAll rights kept"), (21, ""), (21, "")])
    assert html_text.extract_main_text(df.limit(0)).count() == 0


def test_template_within_articles(spark):
    """Containers that recur in a site's articles go; quotes, and articles found under many addresses, stay."""
    page = ("<body><article><div class='x1'><p>Story {0}</p><blockquote><div>A quote</div></blockquote></div><p>The licence line</p>"
            "<div class='x2'><b>Jo Roe</b><p>Jo writes here</p></div></article><p>Visit {1}</p></body>")
    rows = [(i, "http://a.test/x", page.format(min(i, 10), i)) for i in range(30)]
    texts = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row["page_id"]: row["text"] for row in texts} == {i: f"Story {min(i, 10)}\nA quote\nThe licence line" for i in range(30)}


def test_templates_of_many_sections(spark):
    """The menu of one section goes, though it is on few of a host's pages; short sentences stay."""
    page = "<div><a>News {0}</a><a>Archive {0}</a><a>Team {0}</a><a>Contact {0}</a></div><div>Story {1}</div><div>Thank you {0}.</div>"
    rows = [(i, "http://a.test/x", page.format(i % 10, i)) for i in range(300)]
    texts = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row["page_id"]: row["text"] for row in texts} == {i: f"Story {i}\nThank you {i % 10}." for i in range(300)}


def test_job(spark, odd_dir):
    rows = jobs.extract_page_text(spark, odd_dir).collect()
    assert len(rows) == spark.read.parquet(f"{odd_dir}/pages.parquet").count()
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
