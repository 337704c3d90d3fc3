import pytest

from duesight.llm.html_text import extract_text, main_text

# Pages made up for the tests.
PAGE = """<html><head><title>No</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies, sorry.</div>
<article><h1>A heading</h1><p>First&nbsp;part, with <b>bold</b>ness &amp; more,
 of a longer text that goes on for a while, as texts do.<br>Same block.<p>Ok.</p><!-- no --><form>Name</form></article>
<div id="comments"><p>I disagree, at length, and with many words, as readers do.</p></div><aside>Side</aside>
<footer>&copy; footer</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == ("A heading First part, with boldness & more, of a longer text that goes on for a while, "
                               "as texts do. Same block. Ok.")


def test_plain_divisions_are_told_apart_by_ratio():
    menu = "".join(f"<li><a href='/{i}'>Link {i}</a></li>" for i in range(20))
    prose = "A sentence with some words, and a few more of them. " * 5
    assert main_text(f"<div><ul>{menu}</ul></div><div><div><p>{prose}</p><p>{prose}</p></div></div>") == (prose * 2).strip()


@pytest.mark.parametrize("page", [
    '<div class="content-sidebar-wrap"><main><p>{}</p></main></div>', '<div class="layout has-sidebar"><article><p>{}</p></article></div>',
    '<div class="content-sidebar-wrap"><div><p>{}</p></div></div>', '<div id="page" class="sidebar-right"><article><p>{}</p></article></div>',
    '<form id="form"><main><p>{}</p></main></form>',
    '<article><p>{}</p></article><div id="comments"><article><p>I disagree, at length, as readers do.</p></article></div>'])
def test_article_in_a_wrapper_named_after_other_parts(page):
    assert main_text(page.format("The text, as it is.")) == "The text, as it is."


@pytest.mark.parametrize("home", ["article", "main", "div"])
def test_tables_and_nested_lists_stay(home):
    prose = "A sentence with some words, and a few more, of them. " * 6
    cells = "".join(f"<tr><td>Cell {i}</td><td>{i}</td></tr>" for i in range(9))
    page = (f"<body><{home}><p>{prose}</p><p>{prose}</p><table><tbody>{cells}</tbody></table><ul><li>One<ul><li>Inner</li></ul></li></ul>"
            f"<ol><li><a href='/'>Linked</a></li></ol></{home}></body>")
    linked = " Linked" if home == "article" else ""  # elsewhere a list of links may be a menu
    assert main_text(page) == prose * 2 + " ".join(f"Cell {i} {i}" for i in range(9)) + " One Inner" + linked


@pytest.mark.parametrize("part, text", [
    ('<h1><a href="/p">The Title</a></h1>', "The Title"), ('<header class="entry-header"><h1>The Title</h1></header>', "The Title"),
    ('<section id="search-algorithms"><h2>Search</h2><p>They find things.</p></section>', "Search They find things."),
    ('<section id="search"><p>On search.</p></section>', "On search."), ('<h2 id="header-files">Header files</h2>', "Header files"),
    ('<ul><li><a href="/1">One</a></li><li><a href="/2">Two</a></li></ul>', "One Two"),
    ('<blockquote><a href="/q">A linked quote.</a></blockquote>', "A linked quote."), ('<h2 class="search">Search</h2>', "Search"),
    ('<div class="share-buttons">Share</div>', ""), ('<div class="related-posts"><a href="/">More</a></div>', ""),
    ('<section id="comments"><p>I disagree.</p></section>', ""), ('<div class="ad">Buy</div>', "")])
def test_parts_of_an_article(part, text):
    prose = "A sentence with some words, and a few more, of them. " * 6
    assert main_text(f"<body><article>{part}<p>{prose}</p></article></body>") == f"{text} {prose}".strip()


def test_odd_pages(spark):
    pages = [(1, "u", None, 0), (2, None, "", 0), (None, "u", "<p", 0), (4, "u", "plain text", 0), (4, "u", "plain text", 0),
             (5, "u", "<!-- open", 0), (6, "u", "<div><p>a " * 3000, 0)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, text int")
    got = sorted((str(r["page_id"]), r["text"][:20], r["n_chars"]) for r in extract_text(frame).collect())
    assert got == [("1", "", 0), ("2", "", 0), ("4", "plain text", 10), ("4", "plain text", 10), ("5", "", 0),
                   ("6", "a a a a a a a a a a ", 5999), ("None", "<p", 2)]
