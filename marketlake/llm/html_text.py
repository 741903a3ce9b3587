"""Extract the main text of web pages after removing what a site repeats.

Each page is parsed into elements.  The subtrees of its containers are hashed and counted per host
with Spark; text in a subtree found on many pages of a host is part of that site's template and is deleted.
Menus, footers, forms and the like are deleted by their tags and names, also where they differ from
page to page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import staged

#: A comment, a declaration, a tag or a cut-off last tag.  Quotes count only after an equals sign.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|"""
                    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>|<[/a-zA-Z][^<]*\Z""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Their content is no markup and ends only at their own end tag.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "xmp", "noembed"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that start a line of their own.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
          "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td",
          "tfoot", "th", "thead", "tr", "ul"}
#: An element of the first kind ends when one of the second kind starts in the same container.
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
               "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "option": {"option"}}
#: Elements that never belong to an article's text.
ASIDE = {"head", "nav", "footer", "aside", "form", "menu", "button", "select", "dialog", "svg", "object", "audio",
         "video", "canvas", "template", "datalist", *RAW}
#: Words in class, id and role that mark such parts, alone or with words about layout.
ASIDE_WORDS = set("""
    ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice alert
    popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead comment comments disqus
    replies reply respond related recommended share sharing social newsletter subscribe subscription signup login search
    pagination pager toolbar widget contentinfo complementary""".split())
LAYOUT_WORDS = set("""
    area article bar block blog bottom box button buttons center col column container content fixed footer form global group
    header holder icons inner item items left link links list main mobile outer page panel post posts primary right row
    secondary section site skip slot sticky text title top unit wrap wrapper""".split())
#: Words that mark boxes whose articles and headings are not those of the page.
OTHER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo|cookies?|consent|gdpr|popup|modal|"
    r"comments?(?!-open|-closed)|disqus|replies|reply|respond|related|recommended|newsletter|subscribe|subscription|signup)"
    r"(?:$|[\s_-])", re.I)
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "article", "main", "body", "html"}
DATA = {"table", "ul", "ol", "dl", "figure"}
ITEMS = {"li", "dt", "dd", "tr", "td", "th", "tbody", "thead", "tfoot", "figcaption", "summary"}


@dataclass
class Element:
    """An element: its tag, names (class, id, role), place in the source and content in order."""

    tag: str
    names: str = ""
    start: int = 0
    end: int = 0
    content: list[Element | str] = field(default_factory=list)


def parse(source: str) -> Element:
    """The elements of a page.  Missing end tags are supplied; a cut-off last tag is dropped."""
    root = Element("html", end=len(source))
    open_, at = [root], 0

    def close(down_to: int, end: int) -> None:
        for element in open_[down_to:]:
            element.end = end
        del open_[down_to:]

    while found := MARKUP.search(source, at):
        if found.start() > at:
            open_[-1].content.append(source[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            for k in range(len(open_) - 1, 0, -1):
                if open_[k].tag == tag:
                    close(k, at)
                    break
            continue
        for k in range(len(open_) - 1, 0, -1):
            above = open_[k].tag
            if above == "p" and tag in BLOCKS or tag in ENDS_BEFORE.get(above, ()):
                close(k, found.start())
            elif above in BLOCKS and above not in ENDS_BEFORE:
                break
        names = " ".join(a or b or c for a, b, c in NAMES.findall(found[3])) if found[3] else ""
        element = Element(tag, names, found.start(), at)
        open_[-1].content.append(element)
        if tag in RAW:
            last = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
            at = element.end = last.end() if last else len(source)
        elif tag not in VOID and not found[3].endswith("/"):
            open_.append(element)
    if at < len(source):
        open_[-1].content.append(source[at:])
    close(0, len(source))
    return root


def walk(element: Element) -> Iterator[Element]:
    """An element and all below it, in page order."""
    waiting = [element]
    while waiting:
        element = waiting.pop()
        yield element
        waiting.extend(x for x in reversed(element.content) if not isinstance(x, str))


def text_hash(text: str) -> int:
    """A signed 64-bit hash of a text with its white space evened out."""
    code = xxhash.xxh3_64_intdigest(" ".join(text.split()).encode())
    return code - (1 << 64) if code >> 63 else code


def subtree_hash(source: str, element: Element) -> int:
    """The hash of an element's source."""
    return text_hash(source[element.start:element.end])


def holders(order: list[Element], wanted: Callable[[Element], bool],
            closed: Callable[[Element], bool] = lambda e: False) -> set[int]:
    """The wanted elements and all that hold one, by ``id``; nothing inside a closed element counts."""
    found: set[int] = set()
    for element in reversed(order):
        if wanted(element) or any(id(x) in found for x in element.content if not isinstance(x, str)) and not closed(element):
            found.add(id(element))
    return found


def is_main(element: Element) -> bool:
    return element.tag == "main" or element.names.lower() == "main"


def is_other(element: Element) -> bool:
    """Whether an element is a box for other content than the page's own, such as comments or teasers."""
    return element.tag in ("aside", "dialog", "template") or bool(element.names and OTHER_NAMES.search(element.names))


def own_content(top: Element) -> set[int]:
    """Elements below ``top`` that hold the page's own article, main element or main heading, by ``id``.

    An article in a box for other content is the page's own only if it has a main heading.
    """
    order = list(walk(top))[1:]
    headings = holders(order, lambda e: e.tag == "h1", is_other)
    if top.tag == "article":
        return headings
    article = lambda e: e.tag == "article" and "comment" not in e.names.lower()
    titled = holders(order, lambda e: e.tag == "h1")
    return headings | holders(order, article, is_other) | holders(order, lambda e: is_main(e) or article(e) and id(e) in titled)


def containers(source: str, root: Element) -> Iterator[Element]:
    """Elements that may be part of a template: containers that hold no article and no main heading.

    Lists, tables and their parts count only as links outside articles, since equal values, and even whole
    tables, stand in many articles of a site.
    """
    order = list(walk(root))
    holds = holders(order, lambda e: e.tag in ("article", "main", "h1"))
    article_end = -1
    for e in order:
        if e.tag in ("article", "main"):
            article_end = max(article_end, e.end)
        if e.tag in BLOCKS and e.tag not in PROSE and id(e) not in holds and (
                e.tag not in DATA and e.tag not in ITEMS or e.start >= article_end and "<a " in source[e.start:e.end].lower()):
            yield e


def named_aside(element: Element) -> bool:
    """Whether one of an element's names consists of words for asides and layout only, such as ``footer-links``."""
    for name in element.names.lower().split():
        words = {w for w in re.split(r"[-_\d]+", name) if w}
        if words & ASIDE_WORDS and words <= ASIDE_WORDS | LAYOUT_WORDS:
            return not (name == "menu" and element.tag in ("table", "dl"))  # a list of dishes
    return False


def is_aside(element: Element, in_article: bool) -> bool:
    """Whether an element's tag or names show that it is not part of the main text."""
    return (element.tag in ASIDE or element.tag == "header" and not in_article
            or element.tag not in ("html", "body", "article", "main") and bool(element.names) and named_aside(element)
            or element.tag == "article" and "comment" in element.names.lower())


def main_text(source: str, template: set[int]) -> str:
    """The main text of a page: one line per block, without those in a subtree of ``template``."""
    return "\n".join(line for line, inside in main_lines(source) if template.isdisjoint(inside))


def main_lines(source: str) -> list[tuple[str, list[int]]]:
    """The lines of a page's main text, each with the hashes of the containers around it that may be template.

    Articles are taken where the page marks any, else its ``main`` element, else the body.  Where all of
    these stand in a part that looks like an aside, such as a form around the whole page, that part is
    kept and only the asides in it are deleted.
    """
    root = parse(source)
    possible = {id(e) for e in containers(source, root)}

    def visible(top: Element, in_article: bool) -> Iterator[Element]:
        waiting = [top]
        while waiting:
            element = waiting.pop()
            if is_aside(element, in_article):
                continue
            yield element
            waiting.extend(x for x in reversed(element.content) if not isinstance(x, str))

    seen = list(visible(root, False))
    tops = [e for e in seen if e.tag == "article"] or [e for e in seen if is_main(e)] or [root]
    outer, end = [], -1
    for top in tops:
        if top.start >= end:
            outer.append(top)
            end = top.end

    lines: list[tuple[str, list[int]]] = []
    words: list[str] = []
    around: list[Element] = []  # the open containers that may be template
    hashes: dict[int, int] = {}

    def finish() -> None:
        if line := " ".join(html.unescape("".join(words)).split()):
            for e in around:
                if id(e) not in hashes:
                    hashes[id(e)] = subtree_hash(source, e)
            lines.append((line, [hashes[id(e)] for e in around]))
        words.clear()

    for top in outer:
        own: set[int] | None = None  # found at the first aside, as many articles have none
        waiting: list[Element | str | None] = [top]
        ends: list[bool] = []  # for each open block, whether it may be template
        while waiting:
            part = waiting.pop()
            if part is None:
                finish()
                if ends.pop():
                    around.pop()
            elif isinstance(part, str):
                words.append(part)
            else:
                if part is not top and is_aside(part, top.tag != "html"):
                    own = own_content(top) if own is None else own
                    if id(part) not in own:
                        continue
                if part.tag in BLOCKS:
                    finish()
                    waiting.append(None)
                    ends.append(id(part) in possible)
                    if ends[-1]:
                        around.append(part)
                elif part.tag == "br":
                    words.append(" ")
                waiting.extend(reversed(part.content))
    finish()
    return lines


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                 least_pages: int = 5) -> DataFrame:
    """Main text of every page: ``page_id, url, text``.

    A subtree is part of a host's template when it stands on at least ``least_pages`` of its pages,
    however many pages the host has.  Pages with the same main text count as one, so that copies of a
    page never make its own text a template.  Null and empty pages have an empty text; pages without an
    address share one nameless host.  Repeated rows are kept; other columns are ignored.

    Pages are parsed once.  From then on only their main text is kept, and only pages with a subtree that
    could be template are joined with the templates.
    """
    @F.pandas_udf("array<struct<text: string, inside: array<bigint>>>")
    def lines(sources: pd.Series) -> pd.Series:
        return pd.Series([[{"text": text, "inside": inside} for text, inside in main_lines(s)] for s in sources], dtype=object)

    host = F.lower(F.regexp_extract(F.coalesce(url_column, F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    parsed = staged(pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.xxhash64(host).alias("host"),
                                 lines(F.coalesce(html_column, F.lit(""))).alias("lines")), "page-lines")
    parsed = parsed.withColumn("subtrees", F.array_distinct(F.flatten("lines.inside")))
    plain, framed = parsed.where("size(subtrees) = 0"), parsed.where("size(subtrees) > 0")
    framed = framed.withColumn("content", F.xxhash64("lines.text")).withColumn("page", F.xxhash64("host", "content", "subtrees"))

    found = staged(framed.select("host", "page", "content", F.explode("subtrees").alias("subtree")).distinct(), "subtrees")
    repeated = found.groupBy("host", "subtree").agg(F.count_distinct("content").alias("n")).where(F.col("n") >= least_pages)
    # Each page gets its own part of the template, so no row grows with the number of a host's pages.
    templates = found.join(repeated.drop("n"), ["host", "subtree"], "left_semi").groupBy("page").agg(
        F.collect_set("subtree").alias("template"))
    kept = F.filter("lines", lambda line: ~F.coalesce(F.arrays_overlap(line["inside"], F.col("template")), F.lit(False)))
    cleaned = framed.join(templates, "page", "left").withColumn("lines", kept)
    return plain.select("page_id", "url", "lines").unionAll(cleaned.select("page_id", "url", "lines")).select(
        "page_id", "url", F.array_join("lines.text", "\n").alias("text"))
