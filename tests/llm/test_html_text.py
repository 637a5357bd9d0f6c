"""Main text of made-up pages."""

from __future__ import annotations

import time

from starloom.llm.html_text import main_text, with_main_text

LONG = "The morning train to the coast was late and the people on the platform were talking of the weather."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
    <header><h1>Site</h1></header><nav><ul><li><a href=/a>A</a></li></ul></nav><div class="ad">{LONG}</div>
    <article><header><h1>A day &amp; a night</h1></header><p>{LONG}<br>Second&nbsp;line<p>Short one.</p><b>Bold
    ending</b><aside>{LONG}</aside><form>Name <input></form><p>{LONG}</p><p><a href="#">Read this other story</a></p></article>
    <section id="comments"><p>{LONG}</p></section><footer>&copy; someone</footer></body></html>"""
    assert main_text(page) == f"A day & a night\n{LONG} Second line\nShort one.\nBold ending\n{LONG}"


def test_short_blocks_follow_their_nearest_decided_neighbour():
    links = "<div><a href=/x>one link and another link</a></div>"
    page = f"<body>{links}<div>Near links</div>{links}<div>{LONG}</div><div>Near text</div></body>"
    assert main_text(page) == f"{LONG}\nNear text"


def test_broken_and_empty_pages(spark):
    assert main_text(None) == main_text("") == main_text("<nav>menu</nav>") == ""
    assert main_text("<article>Only words") == "Only words"
    assert main_text(f"<div class=ad>never closed <article><p>{LONG}") == LONG
    assert main_text("a < b and <!-- open comment") == "a < b and"
    rows = [(1, None, "x"), (1, None, "x"), (2, "<p>" * 20_000 + LONG, "y")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert sorted(r["text"] for r in with_main_text(pages).collect()) == ["", "", LONG]
    assert with_main_text(pages.limit(0)).count() == 0


def test_missing_end_tags_do_not_cut_off_the_page():
    assert main_text(f"<html><head><title>T</title><meta charset=utf-8><body><p>{LONG}</p>") == LONG
    assert main_text(f"<head><title>T</title><noscript><img src=x></noscript><script>'<p>'</script><p>{LONG}") == LONG
    assert main_text(f"<head><title>T</title>{LONG}") == LONG
    for name in ("select", "svg", "noscript", "template"):
        assert main_text(f"<body><div><{name}><b>inside</b></div>{LONG}</body>") == LONG
        assert main_text(f"<body><{name}><b>inside</b><p>{LONG}</p><{name}>x</{name}></body>") == LONG
        assert main_text(f"<p>{LONG} <{name}><p>inside</p></{name}>More.</p>") == f"{LONG} More."


def test_names_never_empty_a_page():
    for page in ('<body class="has-sidebar page">{}</body>', '<html class="no-js cookie-ok"><body>{}</body></html>',
                 '<article class="post social">{}</article>', '<div class="layout-with-sidebar">{}</div>'):
        assert main_text(page.format(f"<p>{LONG}</p><p>Short end.</p>")) == f"{LONG}\nShort end."
    for name in ("site-footer", "comment-12", "cookie-notice", "sidebar", "comments-area", "ad box"):
        assert main_text(f'<p>{LONG}</p><div class="{name}"><p>{LONG}</p></div>') == LONG


def test_articles_in_any_language():
    polish = "Poranny pociąg nad morze spóźnił się znowu, a ludzie na peronie rozmawiali głównie o pogodzie i cenach biletów."
    chinese = "早晨开往海边的火车又晚点了，站台上的人们主要在谈论天气和车票的价格。"
    for text in (polish, chinese):
        page = f"<body><div><a href=/>{text[:12]}</a></div><p>{text}</p><p>{text}</p></body>"
        assert main_text(page) == f"{text}\n{text}"
        assert main_text(f"<article><p>{text}</p><p><a href=/>{text[:9]}</a></p></article>") == text


def test_links_inside_an_article():
    linked = f'<p>He wrote: <a href="/x">{LONG}</a></p>'
    page = f'<article><h1><a href="/self">A linked title</a></h1><p>{LONG}</p>{linked}<p><a href=/y>More stories</a></p><p>The end.</p></article>'
    assert main_text(page) == f"A linked title\n{LONG}\nHe wrote: {LONG}\nThe end."


def test_time_grows_with_the_length_alone():
    started = time.perf_counter()
    for part in ("<p>a", "<b>a</i>", "<div>a", "<select><p>a</div>", "<li>a</ul>", "</p>"):
        main_text("<div><p>" + part * 60_000)
    assert time.perf_counter() - started < 60
