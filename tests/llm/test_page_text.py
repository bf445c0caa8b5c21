import random

import pytest

from epiroll.llm import page_text


def longest_common(one, other):
    table = [[0] * (len(other) + 1)]
    for a in one:
        row = [0]
        for k, b in enumerate(other):
            row.append(table[-1][k] + 1 if a == b else max(table[-1][k + 1], row[k]))
        table.append(row)
    return table[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(1)
    for _ in range(500):
        one, other = ([draw.choice("abcd") for _ in range(draw.randrange(9))] for _ in range(2))
        found = sorted(page_text.shared_lines(one, other))
        rest = iter(other)
        assert len(found) == longest_common(one, other) and all(one[k] in rest for k in found)


# Made-up pages: markup that names its parts, markup that doesn't, broken markup.
MARKED = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Home</li></ul></nav>
<div class="cookie-notice">We use cookies</div><article><header><h1>A &amp; B</h1></header><p>One<br>two  <b>three</b>
four<p>Caf&eacute; &#8364;5<div class="ad">Buy</div><script>var t="</p>";</script><form>Mail</form></article>
<aside>More</aside><section id="comments"><p>First!</p></section><footer>&copy; Site</footer>"""
PLAIN = "<body><div>Our site</div><div>Menu</div><p>{}</p><p>{}</p><div>Imprint</div></body>"


def test_marked_frames_are_left_out():
    assert [line for line, main in page_text.lines_of(MARKED) if main] == ["A & B", "One two three four", "Café €5"]


@pytest.fixture(params=[1, 8])
def partitions(spark, request):
    """Runs a test with pages in one partition and in eight that stay apart."""
    settings = {"spark.sql.shuffle.partitions": str(request.param), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield request.param
    for name, value in before.items():
        spark.conf.set(name, value)


# Made-up pages whose ids come from headings, whose readers comment in articles, and that share a passage within articles.
@pytest.mark.parametrize("html, text", [
    ('<article><h2 id="search">Search engines</h2><p>a</p><section id="related-work"><h3>Related work</h3><p id="menu">b</p></section></article>',
     "Search engines\na\nRelated work\nb"),
    ('<div id="sidebar">x</div><div><h2 id="newsletter">News</h2><p id="share">c</p></div>', "News\nc"),
    ('<article>Text<article class="comment">First!</article></article><article class="comment odd">Me too</article>', "Text"),
    ('<article class="post has-sidebar"><div class="entry-header"><h1>T</h1></div>d<div class="share-buttons">Like</div></article>', "T\nd"),
])
def test_ids_keep_text_and_comments_go(spark, partitions, html, text):
    pages = spark.createDataFrame([(k, f"http://h{k}.example/", html) for k in range(3)], "page_id long, url string, html string")
    assert {r.text for r in page_text.main_texts(pages).collect()} == {text}


def test_text_does_not_depend_on_partitions(spark, partitions):
    pages = spark.createDataFrame([(k, f"http://h{k % 40}.example/{k}", PLAIN.format(f"one {k}", f"uno {k}")) for k in range(120)],
                                  "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.main_texts(pages).collect()} == {k: f"one {k}\nuno {k}" for k in range(120)}


def test_pages_lose_what_they_share_with_their_neighbour(spark):
    rows = [
        (1, "http://h.example/a/1", PLAIN.format("one", "uno"), 0), (2, "http://h.example/a/2", PLAIN.format("two", "dos"), 0),
        (3, "http://other.example/a", PLAIN.format("three", "tres"), 0), (4, None, None, 0), (5, "http://h.example/m", MARKED, 0),
        (6, "http://h.example/m?again", MARKED, 0), (7, "::bad//[", "", 0), (7, "::bad//[", "", 0),
        (None, "http://h.example/a/3", "<p>" * 5_000 + "deep", 0),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int").coalesce(1)
    got = [(r.page_id, r.text) for r in page_text.main_texts(pages).coalesce(1).collect()]
    assert len(got) == len(rows)
    texts = dict(got)
    assert (texts[1], texts[2]) == ("one\nuno", "two\ndos")
    assert texts[3] == "Our site\nMenu\nthree\ntres\nImprint"
    assert texts[5] == texts[6] == "A & B\nOne two three four\nCafé €5"
    assert texts[4] == texts[7] == "" and texts[None] == "deep"
    assert page_text.main_texts(pages.where("false")).count() == 0


# Made-up pages: each article ends with the site's call to subscribe, and two of them quote the same passage.
def test_articles_lose_the_line_that_most_pages_of_the_site_share(spark, partitions):
    article = "<article><h1>Title {0}</h1><p>First {0}</p><p>{1}</p><p>Last {0}</p><p>Get our letter</p></article>"
    passage = {k: "A quoted passage" if k in (110, 111) else f"Middle {k}" for k in range(100, 130)}
    pages = spark.createDataFrame([(k, f"http://h.example/{k}", article.format(k, passage[k])) for k in passage] +
                                  [(k, f"http://small.example/{k}", article.format(k, "Middle")) for k in (1, 2)],
                                  "page_id long, url string, html string")
    own = {k: f"Title {k}\nFirst {k}\n{text}\nLast {k}" for k, text in passage.items()}
    small = {k: f"Title {k}\nFirst {k}\nMiddle\nLast {k}\nGet our letter" for k in (1, 2)}  # too few pages to tell
    assert {r.page_id: r.text for r in page_text.main_texts(pages).collect()} == own | small
