"""Main text of web pages by tag-path ratios.

Text blocks that a page's template puts in the same role share the path of tags from the root.
For every path the length and punctuation of its texts are summed and divided by its blocks.
Running prose scores high, menus and captions low.  Each path's ratios are smoothed over the
paths beside it and over the article around it, so that a heading, a table cell or an item of a nested
list counts with the article it stands in,
length and punctuation are fused into one score, and paths below a share of the page's typical
score are dropped.  Elements that by their tag, role or class hold something other than the
article never count.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.llm.tables import read
from duesight.session import ship_package

# Elements whose content is never text of the page.
_RAW = "script|style|template|noscript|textarea|select|svg|math|iframe|object|canvas|video|audio|title"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>"
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>""", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements within a line of text: they don't end a block.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track".split())
_OTHER_TAGS = frozenset("nav footer aside form dialog menu button head".split())
_ARTICLE = frozenset("article main body html".split())
_HOMES = frozenset(("article", "main"))
# Words in a class, id or role that mark something other than the article.
_OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer form gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice notification outbrain pagination popup promo promotion related replies reply search share sharing "
    "sidebar signup social sponsor sponsored subscribe taboola toolbar widget".split())
# Those of them whose articles are other content too: reader comments, teasers, advertisements.
_OTHER_ARTICLES = frozenset(
    "ad ads advert adverts advertisement advertising comment comments complementary disqus outbrain promo promotion related "
    "replies reply sponsor sponsored taboola widget".split())
# Beside one of these a word tells how a wrapper is laid out, as in "has-sidebar".
_LAYOUT = frozenset("has with without no layout enabled disabled open closed".split())
# Words that, in a name within an article, leave it standing for the other content: "share-buttons", not "search-algorithms".
_PARTS_OF_PAGES = frozenset(
    "area bar block box button buttons container content inner item items label link links list outer post posts row section "
    "slot text title top bottom left right wrap wrapper unit js the".split())
# Within an article these name parts of the article.
_OWN_PARTS = frozenset("header masthead".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# What an opening tag closes if it is still open.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
           "th": ("td", "th"), "option": ("option",)}
_HOLDS = {"li": ("ul", "ol", "menu"), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "dt": ("dl",),
          "dd": ("dl",)}

_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
_THRESHOLD = 0.1


def _named(attributes: str, in_article: bool) -> set[str]:
    """Words for other content in the names of an element, without those that describe a layout.

    Within an article a name counts only if it stands for the element itself.  An id there is mostly the
    place a link leads to, such as a section about search.
    """
    words = set()
    for attribute, *found in _NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            parts = re.split("[_-]+", name)
            if not _LAYOUT.isdisjoint(parts) or parts[:2] == ["content", "sidebar"]:
                continue
            own = _OTHER_NAMES.intersection(parts)
            if in_article:
                own = own - _OWN_PARTS if _PARTS_OF_PAGES.union(own).issuperset(parts) else set()
                own = own & _OTHER_ARTICLES if attribute.lower() == "id" else own
            words.update(own)
    return words


def _other(tag: str, attributes: str, around: int, in_article: bool) -> int:
    """0 for the article's content, 1 for other content that may hold the article, 2 for other content throughout.

    ``around`` is the value of the element around this one.
    """
    if tag == "main" or tag == "article" and around < 2:
        return 0
    if around == 2 or tag in _ARTICLE:
        return around
    if tag in _OTHER_TAGS or tag == "header" and not in_article:
        return 1 if tag == "form" else 2
    words = _named(attributes, in_article) if "=" in attributes and not (in_article and tag in _HEADINGS) else ()
    return max(around, (1 if _OTHER_ARTICLES.isdisjoint(words) else 2) if words else 0)


def blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """(tag path, text, characters of it in links) of every text block outside other elements."""
    found: list[tuple[tuple[str, ...], str, int]] = []
    stack: list[tuple[str, int]] = []
    parts: list[str] = []
    linked, in_link = 0, False

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text and not (stack and stack[-1][1]):
                found.append((tuple(tag for tag, _ in stack), text, linked))
            parts.clear()
        linked = 0

    def close(tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in tags:
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            parts.append(text := unescape(html[at:token.start()]))
            linked += len(text) if in_link else 0
        at = token.end()
        if not token[3]:
            continue
        tag, ends = token[3].lower(), bool(token[2])
        if tag in _INLINE:
            in_link = not ends if tag == "a" else in_link
        elif tag in _VOID:
            parts.append(" ")
        else:
            end_block()
            if ends:
                close((tag,))
                continue
            if stack and stack[-1][0] == "p":
                stack.pop()
            close(_CLOSES.get(tag, ()), _HOLDS.get(tag, ()))
            other = _other(tag, token[4], stack[-1][1] if stack else 0, any(t in _HOMES for t, _ in stack))
            if not token[4].endswith("/"):
                stack.append((tag, other))
    if at < len(html):
        parts.append(unescape(html[at:]))
    end_block()
    return found


def _home(path: tuple[str, ...], best: tuple[str, ...]) -> tuple[str, ...]:
    """The innermost article or main element around a path, else ``best`` if the path lies in it, else nothing."""
    for size in range(len(path), 0, -1):
        if path[size - 1] in _HOMES:
            return path[:size]
    return best if path[:len(best)] == best else ()


def _scores(found: list[tuple[tuple[str, ...], str, int]]) -> dict[tuple[str, ...], float]:
    """Smoothed and fused ratio of every path, less the share of its text that is links.

    Links take nothing from an article's own text, nor from headings beside it.
    """
    length, marks, count, whole = defaultdict(int), defaultdict(int), defaultdict(int), defaultdict(int)
    for path, text, linked in found:
        length[path] += max(0, len(text) - linked)
        marks[path] += len(_PUNCTUATION.findall(text))
        count[path] += 1
        whole[path] += len(text)
    fused = {path: length[path] / count[path] * (1 + marks[path] / count[path]) for path in count}
    best = max(count, key=lambda path: length[path] * fused[path], default=())[:-1]
    homes = {path: _home(path, best) for path in count}
    weight, level, home_weight, home_level = (defaultdict(float) for _ in range(4))
    for path in count:
        for above in (path, path[:-1], path[:-2]):
            weight[above] += length[path]
            level[above] += length[path] * fused[path]
        home_weight[homes[path]] += length[path]
        home_level[homes[path]] += length[path] * fused[path]
    mean = {path: level[path] / weight[path] if weight[path] else 0.0 for path in weight}
    home_mean = {home: home_level[home] / home_weight[home] if home and home_weight[home] else 0.0 for home in home_weight}
    kept = {path: 1.0 if homes[path][-1:] == ("article",) or homes[path] and path[-1] in _HEADINGS else length[path] / whole[path]
            for path in count}
    return {path: max(mean[path], mean[path[:-1]], mean[path[:-2]] / 2, home_mean[homes[path]]) * kept[path] for path in count}


def main_text(html: str) -> str:
    """Text of the blocks on content paths, in page order, joined by single spaces."""
    found = blocks(html)
    scores = _scores(found)
    total = sum(len(text) for _, text, _ in found)
    typical = sum(len(text) * scores[path] for path, text, _ in found) / total if total else 0.0
    return " ".join(text for path, text, _ in found if scores[path] >= _THRESHOLD * typical)


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=[*batch.schema.names[:-1], "text", "n_chars"])


def extract_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html_column: str = "html") -> DataFrame:
    """The ``keep`` columns, text and n_chars (code points) of every page.

    A null or empty page, or one without an article, has an empty text.  Repeated rows each get
    a row; columns not in ``keep`` are left out.
    """
    ship_package(pages.sparkSession)
    pages = pages.select(*keep, F.col(html_column).cast("string"))
    kept = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pages.schema[:-1])
    return pages.mapInArrow(_text_batches, f"{kept}, text string, n_chars bigint")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_text(read(spark, sf_dir, "pages"))
