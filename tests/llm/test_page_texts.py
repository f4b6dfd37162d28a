import time
import pytest

from tablesync.llm.page_texts import extract_main_texts, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="home"><header><h1>Site</h1></header><div class="topMenu"><ul><li><a href="/">Home</a></li></ul></div>
<div id="wrap"><div id="content"><h1>A  Title</h1><div class="text"><p>First &amp; long, with <i>in</i>line&nbsp;text;
and more words.<p>Short.</p><ul><li>one<li>two</ul><p>Another paragraph, with commas, and with words.</p></div></div>
<div class="links"><a href="1">One two</a> <a href="2">Three four</a></div></div>
<div class="ad-slot">Buy this, now!</div><form><p>Your name, please.</p></form>
<section id="comments"><p>I love this, great. Really, truly!</p></section><footer>&copy; all.</footer></body></html>"""
TEXT = ("A Title\nFirst & long, with inline text; and more words.\nShort.\none\ntwo\n"
        "Another paragraph, with commas, and with words.")


@pytest.mark.parametrize("html, text", [
    (PAGE, TEXT),
    (PAGE.replace('<div id="content">', "<article>").replace("</div></div>\n<div class=\"links", "</div></article>\n<div class=\"links"), TEXT),
    ("<nav>a</nav><article><p>Hi", "Hi"),
    ("plain text, no tags < 3", "plain text, no tags < 3"),
    ("<nav>only a menu</nav>", ""),
    ("<p>x</p><!-- never closed <p>y</p>", "x"),
    ("", ""), (None, ""),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_link_lists_inside_an_article_go():
    prose = "<p>A paragraph of the text, with <a href='x'>a link</a>, and with more words.</p>"
    links = "<div><ul>" + "".join(f"<li><a href='{i}'>Another page {i}</a></li>" for i in range(5)) + "</ul></div>"
    html = f"<article><h1>Title</h1>{prose}<h2><a href='#a'>Part</a></h2>{links}<p>Short.</p><ul><li>one</li></ul>{prose}</article>"
    text = "A paragraph of the text, with a link, and with more words."
    assert main_text(html) == f"Title\n{text}\nPart\nShort.\none\n{text}"


@pytest.mark.parametrize("wrapper", ["form id='aspnetForm'", "div class='has-sidebar'", "div class='no-sidebar'"])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_wrappers_around_the_page_keep_its_text(wrapper, inner):
    prose = "A paragraph of the text, with commas, and with more words."
    comments = "<div id='comments'>" + f"<article class='comment'><p>{prose}</p></article>" * 9 + "</div>"
    body = f"<{inner}><h1>Title</h1>" + f"<p>{prose}</p>" * 3 + f"</{inner}>"
    html = f"<{wrapper}><div class='menu'>Home, and more</div>{body}%s<div class='sidebar'><p>{prose}</p></div></{wrapper.split()[0]}><p>(c) all</p>"
    text = "\n".join(["Title", *[prose] * 3])
    assert main_text(html % "") == main_text(html % comments) == text
    assert main_text(body + comments) == text
    assert main_text(body.replace(f"</{inner}>", f"{comments}</{inner}>")) == text


def test_every_page_has_a_row(spark):
    rows = [(1, "u", PAGE, 0), (1, "u", PAGE, 0), (None, None, None, 1), (3, "v", "<p>" * 3000 + "deep", 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted(extract_main_texts(pages).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, "u", TEXT), (1, "u", TEXT), (3, "v", "deep"), (None, None, "")]
    assert extract_main_texts(pages.limit(0)).count() == 0


def test_unclosed_elements_take_linear_time():
    rows = 50_000
    began = time.process_time()
    table = main_text("<article><h1>Prices</h1><table>" + "<tr><td>A cell, with text.<td>Another one." * rows)
    nested = main_text("<article>" + "<div>Some text, nested." * rows)
    assert (table.count("\n"), nested.count("\n")) == (2 * rows, rows - 1)
    assert time.process_time() - began < 60
