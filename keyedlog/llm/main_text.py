"""Main text of a web page by tree scoring.

Elements that never hold an article (menus, scripts, forms, adverts, ...) are
left out of the page's element tree.  Every paragraph then earns points for
its length and commas and passes them to its ancestors, halved at each level;
an element's total is discounted by the share of its text that lies in links.
Everything around the best container is kept but blocks that are mostly links,
up to the page's main element, or the parent of its article element.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from keyedlog.llm.common import table

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^\s>\"'][^\s>]*)?)*+)(>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"?|'([^']*)'?|(\S+)))?")
_RAW = {t: re.compile(rf"</{t}(?=[\s/>])", re.I) for t in ("script", "style", "textarea", "title", "iframe", "noscript", "template")}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = set("""address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
_LEFT_OUT = set("""aside button dialog footer form head iframe input label menu nav noscript object option script
    select style svg template textarea title""".split())
_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
#: Words in a class or id that mark an element as surroundings of the article.
_SURROUNDINGS = set("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices
    pagination pager popup promo promoted promotion related recommended replies respond share sharing sidebar
    skyscraper social sponsor sponsored sponsors subscribe toolbar widget""".split())
#: Class names that start so describe the page around an element, as in no-sidebar or has-comments.
_ABOUT = re.compile("(no|has|with|without|is|hide|show)[-_]")
#: What an opening tag ends if it is still open, and which elements stop the search.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "option": ({"option"}, {"select"})}
_NO_PARAGRAPH = {"td", "th", "table", "button", "object"}
_CLOSES_P = _BLOCK - {"html", "body", "td", "th", "tr", "li", "dd", "dt", "tbody", "thead", "tfoot", "summary", "figcaption"}


class Element:
    """An element with its texts and child elements in page order."""

    __slots__ = ("tag", "parent", "parts", "left_out", "points", "chars", "linked", "in_article", "paragraph")

    def __init__(self, tag: str, parent: "Element | None", left_out: bool = False):
        self.tag, self.parent, self.parts, self.left_out = tag, parent, [], left_out
        self.points, self.chars, self.linked = 0.0, 0, 0
        # whether an article is open here, and the paragraph that is
        self.in_article = tag in ("article", "main") or (parent is not None and parent.in_article)
        self.paragraph = self if tag == "p" else None if parent is None or tag in _NO_PARAGRAPH else parent.paragraph


def _is_surroundings(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in _LEFT_OUT or (tag == "header" and not inside_article):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "role" and value in _ROLES:
            return True
        if name in ("class", "id"):
            words = {w for one in value.split() if not _ABOUT.match(one) for w in re.split(r"[^a-z]+", one)}
            if not _SURROUNDINGS.isdisjoint(words):
                return True
    return False


def parse(html: str) -> Element:
    """The element tree, forgiving unclosed, crossed and cut-off tags."""
    root = here = Element("html", None)
    at = 0
    while at < len(html):
        start = html.find("<", at)
        tag = _TOKEN.match(html, start) if start >= 0 else None
        if start < 0 or tag is None:
            end = len(html) if start < 0 else start + 1
            here.parts.append(html[at:end])
            at = end
            continue
        if start > at:
            here.parts.append(html[at:start])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name or not tag[4]:
            continue
        if tag[1]:
            node = here
            while node is not None and node.tag != name:
                node = None if node.tag in ("td", "th", "table") and name not in ("table", "tr", "tbody", "body", "html") else node.parent
            if node is not None and node.parent is not None:
                here = node.parent
            continue
        if name in ("html", "body"):
            continue
        ends, stops = _ENDS.get(name, (set(), set()))
        node = here
        while node is not None and ends and node.tag not in stops:
            if node.tag in ends and node.parent is not None:
                here = node.parent
            node = node.parent
        if name in _CLOSES_P and here.paragraph is not None:
            here = here.paragraph.parent
        child = Element(name, here, _is_surroundings(name, tag[3], here.in_article))
        here.parts.append(child)
        if name in _RAW:
            end = _RAW[name].search(html, at)
            close = html.find(">", end.end()) if end else -1
            at = len(html) if close < 0 else close + 1
        elif name not in _VOID and not (tag[3].endswith("/") and name in ("path", "circle", "rect", "use")):
            here = child
    return root


def _walk(root: Element) -> Iterator[Element]:
    """Kept elements, parents before children; a stack, as pages nest deeply."""
    stack = [root]
    while stack:
        node = stack.pop()
        yield node
        stack.extend(p for p in reversed(node.parts) if isinstance(p, Element) and not p.left_out)


def blocks(root: Element) -> list[str]:
    """The texts of the blocks below ``root``, in page order."""
    found, line = [], []

    def end_line():
        text = " ".join(unescape("".join(line)).split())
        if text:
            found.append(text)
        line.clear()

    stack: list = [root]
    while stack:
        part = stack.pop()
        if part is None:
            end_line()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not part.left_out or part is root:
            if part.tag in _BLOCK:
                end_line()
                stack.append(None)
            stack.extend(reversed(part.parts))
    end_line()
    return found


def _without_link_lists(node: Element, inner: Element) -> list:
    """The parts of ``node`` but for blocks and lines that are mostly links; ``inner`` stays.

    Text and inline elements in a row form a line, which stays or goes whole.
    """
    kept, line = [], []
    for part in [*node.parts, None]:
        if isinstance(part, str) or (part is not None and part is not inner and part.tag not in _BLOCK):
            line.append(part)
            continue
        chars = sum(len(p.strip()) if isinstance(p, str) else p.chars for p in line)
        if 2 * sum(p.linked for p in line if isinstance(p, Element)) <= chars:
            kept += line
        line = []
        if part is inner or (part is not None and 2 * part.linked <= part.chars):
            kept.append(part)
    return kept


def best_part(root: Element) -> Element:
    """The element that holds the main text, without its lists of links."""
    nodes = list(_walk(root))
    for node in reversed(nodes):
        text = "".join(p for p in node.parts if isinstance(p, str))
        own = len(text.strip())
        kept = [p for p in node.parts if isinstance(p, Element) and not p.left_out]
        node.chars = own + sum(c.chars for c in kept)
        node.linked = node.chars if node.tag == "a" else sum(c.linked for c in kept)
    for node in nodes:
        direct = "".join(p if isinstance(p, str) else " " for p in node.parts).strip()
        paragraph = node.tag in ("p", "pre", "blockquote") or (node.tag in _BLOCK and direct)
        if not paragraph or not node.chars:
            continue
        text = " ".join(blocks(node)) if node.tag == "p" else direct
        gain, up = 1 + text.count(",") + min(len(text) / 100, 3), node.parent or node
        while up is not None and gain > 0.01:
            up.points += gain
            gain, up = gain / 2, up.parent

    def score(node: Element) -> float:
        return node.points * (1 - node.linked / node.chars) if node.chars else 0.0

    best = node = max(nodes, key=score)
    while node is not None and node.tag not in ("article", "main"):
        node = node.parent
    # the text may go on around the article, as far as the main element or the article's parent
    best = top = node or best
    while top is not None and top.tag != "main":
        top = top.parent
    if top is None:
        top = root if node is None else best.parent or best
    while best is not top:
        best.parent.parts = _without_link_lists(best.parent, best)
        best = best.parent
    return best


def main_text(html: str | None) -> str:
    """The article's text, one block per line; empty if there is none."""
    root = parse(html or "")
    return "\n".join(blocks(best_part(root)))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; each page is read whole."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts = [main_text(page) for page in rows["html"]]
            yield pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    # ids as text: pandas would turn a column with nulls into floating point
    rows = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", F.col(html).alias("html"))
    return (rows.mapInPandas(extract, "page_id string, url string, text string, n_chars long")
            .withColumn("page_id", F.col("page_id").cast("long")))


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of ``pages``: ``page_id, url, text, n_chars``."""
    return extract_main_text(table(spark, folder, "pages"))
