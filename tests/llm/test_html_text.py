import time

from tessera.llm.html_text import extract_text, main_text

LONG = "A long sentence, with commas, that goes on; and ends here. Another one follows, as it should."


def page(body, head=""):
    return f"<!DOCTYPE html><html><head><title>Some title</title>{head}</head><body>{body}</body></html>"


def test_furniture_goes_and_the_whole_article_stays():
    """Made-up pages."""
    article = f"<h1>Head &amp; line</h1><p>{LONG}<br>New\n  line<p>Sh<b>or</b>t.</p><ul><li>One<li>Two</ul>"
    want = f"Head & line {LONG} New line Short. One Two"
    furniture = ('<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy, buy, buy! ' + LONG + "</div>"
                 '<aside>Side, ' + LONG + '</aside><form><p>Your name, please.</p></form><!-- p --><div id="cookie-notice">'
                 + LONG + "</div>")
    after = f'<section class="comments"><p>First! {LONG}</p></section><footer>&copy; us. {LONG}</footer>'
    script = '<script>var t="</p>";</script><style>p{margin:0}</style>'
    for open_, close in (("<article>", "</article>"), ("<main>", "</main>"), ('<div class="post">', "</div>")):
        assert main_text(page(f"<header>Site, {LONG}</header>{furniture}{open_}{article}{script}{close}{after}", script)) == want
    assert main_text(page(f"<article><header><h1>T</h1></header><p><b>{LONG}<br></article><footer>x</footer>")) == f"T {LONG}"


def test_a_furniture_word_on_a_wrapper_keeps_the_article():
    """Made-up pages."""
    text, side = f"<h1>Head</h1><p>{LONG}</p><p>{LONG}</p>", f'<div class="sidebar"><p>Side, {LONG}</p></div>'
    want = f"Head{LONG}{LONG}"
    for body in (f'<div class="content has-sidebar"><article>{text}</article>{side}</div>',
                 f'<div id="page" class="no-comments"><article>{text}</article></div>',
                 f'<div id="page" class="no-comments"><div class="post">{text}</div>{side}</div>',
                 f'<main><div class="content has-sidebar">{text}</div>{side}</main>',
                 f'<main>{text}<section class="comments"><article>{LONG * 2}</article><article>{LONG}</article></section></main>'):
        assert main_text(page(body)).replace(" ", "") == want.replace(" ", ""), body


def test_menus_go_and_names_that_only_sound_like_furniture_stay():
    """Made-up pages."""
    menu = '<ul class="links"><li><a href="/a">One</a><li><a href="/b">Two</a><li><a href="/c">Three</a></ul>'
    text = f'<p>{LONG}</p><p>{LONG}</p>'
    parts = ('<section id="search-methods"><h2>Search</h2><p>We looked for it.</p></section><div class="share-price">12 pounds</div>'
             '<p>See <a href="/x">this</a>, <a href="/y">that</a> and <a href="/z">more</a> of it.</p>')
    want = f"{LONG} {LONG} Search We looked for it. 12 pounds See this, that and more of it."
    for body in (f"<article>{menu}{text}{parts}</article>", f"{menu}<div>{text}{menu}{parts}</div>", f"<div><div>{menu}{text}{parts}</div>{menu}</div>"):
        for name in ("share-buttons", "siteHeader", "related posts", "comments-1"):
            assert main_text(page(body + f'<div class="{name}"><p>{LONG}</p></div>')) == want, (name, body)


def test_time_grows_with_the_length_of_a_page():
    """Made-up pages of tags that are never closed, or never opened."""
    start = time.process_time()
    for tags in ("<div>", "<div class=ad>", "<p><b>", "</i>", "<ul><li><a>", "<a>x"):
        main_text(tags * 8000 + "deep." + "</section>" * 8000)
    assert time.process_time() - start < 6


def test_odd_pages(spark):
    rows = [(None, ""), ("", ""), ("plain text", "plain text"), ("<p>a</p", "a"), (page(""), ""), ("<p>a&nbsp;&#233;&lt;b", "a é<b"),
            (page("<article>" + "<p>word, word.</p>" * 20_000 + "</article>"), " ".join(["word, word."] * 20_000)),
            ("<div>" * 3000 + "deep.", "deep.")]
    frame = spark.createDataFrame([(i, h) for i, (h, _) in enumerate(rows)], "i int, html string")
    got = {r.i: r.t for r in frame.select("i", extract_text("html").alias("t")).collect()}
    assert got == {i: t for i, (_, t) in enumerate(rows)}
