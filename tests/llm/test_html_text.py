import random

from ledgerflow.llm import html_text

LONG = "This is the first paragraph of the article, and it is long enough to be told from a menu by its words."
PAGE = f"""<!DOCTYPE html><html><head><title>Not this</title><style>p{{margin:0}}</style><script>var t="</p><p>no</p>";</script></head>
<body><header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>hidden</p> -->
<div class="ad">Buy the best of all of the things that there are in the world, and be happy with it for a year.</div>
<article><h1>Title &amp;amp; more</h1><p><b>Lead
  in.<br><p>{LONG}</p><p>Oh.</p><p>A <a title="x > y" href="#">link</a>&nbsp;here</p><form><p>Your mail</p><button>Go</button></form>
<div class="share-buttons"><p>Share this</p></div><p>End.</p><section id="comments"><p>{LONG}</p></section></article>
<aside><p>{LONG}</p></aside><footer>&copy; 2024</footer></body></html>"""


def test_article_only():
    assert html_text.main_text(PAGE).split("\n") == ["Title &amp; more", "Lead in.", LONG, "Oh.", "A link here", "End."]


def test_pages_without_an_article_element():
    page = PAGE.replace("<article>", "<div id=content>").replace("</article>", "</div>").replace("<header>Site name</header>", "<p><a href=/>Site name</a></p>")
    assert html_text.main_text(page).split("\n") == ["Title &amp; more", "Lead in.", LONG, "Oh.", "A link here", "End."]


def test_open_blocks_follow_their_neighbours():
    links = "<p><a href=x>One link of many</a></p>"
    assert html_text.main_text(f"{links}{links}<p>More</p>{links}<h2>Head</h2><p>{LONG}</p><p>So.</p>{links}") == f"Head\n{LONG}\nSo."


def test_odd_pages(spark):
    rng = random.Random(2)
    pieces = ["<p>", "</p>", "<div", ">", "<a href='", '"', "text ", "<!--", "-->", "<script>", "</script>", "&amp", "<article>", "</div>", "<", "é"]
    pages = [None, "", "   ", "<", "plain words", "<p class='ad'>x<p>" + LONG, "<br>" * 2000] + ["".join(rng.choice(pieces) for _ in range(60)) for _ in range(300)]
    out = html_text.extract(spark.createDataFrame([(i, p, 7) for i, p in enumerate(pages)], "page_id int, html string, n_chars int")).collect()
    assert len(out) == len(pages) and all(r.n_chars == len(r.text) for r in out)
    assert [r.text for r in out[:4]] == ["", "", "", ""] or out[3].text == "<"
    assert out[5].text == LONG
    assert html_text.extract(spark.createDataFrame([], "html string")).count() == 0


def test_names_that_only_contain_a_boilerplate_word():
    for opening, closing in (
        ('<div class="content has-sidebar">', "</div>"), ('<article class="post category-social">', "</article>"), ('<main id="search-page">', "</main>"), ('<div id="search-page">', "</div>"),
        ('<article class="promo">', "</article>"), ('<div class="widget"><article>', "</article></div>"), ('<div title="the hidden gem" data-x=\'class="ad"\'>', "</div>"),
    ):
        assert html_text.main_text(f"<p><a href=/>Home</a></p>{opening}<p>{LONG}</p>{closing}") == LONG, opening
    for opening in ('<div class="x share-buttons">', "<div id=sidebar2>", "<div title='a b' hidden>", '<div class="site-header">'):
        assert html_text.main_text(f"<p>{LONG}</p>{opening}<p>{LONG}</p></div>") == LONG, opening


def test_languages_without_known_function_words():
    menu = "<ul><li><a href=/>Etusivu</a></li><li><a href=/b>Uutiset</a></li></ul>"
    for text in (
        "Kaupungin kirjasto avaa ovensa maanantaina, ja lapset saavat lainata kirjoja ilman korttia.",
        "Городская библиотека откроется в понедельник, и дети смогут брать книги без билета.",
        "市立図書館は月曜日に開館し、子どもたちはカードなしで本を借りることができます。",
    ):
        assert html_text.main_text(f"{menu}<p>{text}</p><p>{text}</p>{menu}") == f"{text}\n{text}"


def test_menu_within_an_article():
    menu = "<ul><li><a href=/1>Part one</a></li><li><a href=/2>Part two</a></li><li><a href=/3>Part three</a></li></ul>"
    # The words of the first paragraph are made up: no known function word is among them.
    invented = "Blorga tendi mulvaro, kesto rimalu vendora patish molgren tuvari. " * 2
    page = f"<main><h1>Title</h1>{menu}<p>Short.</p><p>{invented}</p><p><a href=/x>One link</a></p><p>{LONG}</p>{menu}<p>Last.</p></main>"
    assert html_text.main_text(page).split("\n") == ["Title", "Short.", invented.strip(), "One link", LONG, "Last."]
