"""Main text of web pages.

A site repeats its template on every page. Each page's elements are hashed with
everything below them, Spark counts on how many pages of a host every such
subtree stands, and subtrees on many of them are deleted. Pages are parsed twice, for
their hashes and for their text, so that nothing of a page but hashes is kept or
shuffled. Elements whose tag says
that they are no content (menus, forms) and containers whose name does (adverts,
comments) go as well, which also covers hosts with few pages.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pelage.session import checkpointed, ship_library

#: A subtree is template text if it stands on so many different pages of its
#: host, and on this share of them.
MIN_PAGES = 5
MIN_SHARE = 0.05

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Elements whose content is text, not markup.
_RAW = {"script", "style", "title", "textarea", "xmp", "iframe", "noembed", "noframes"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em",
           "font", "i", "ins", "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small",
           "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "br", "wbr", "img"}
#: Elements that hold no article text.
_NO_TEXT = {"head", "script", "style", "title", "template", "noscript", "nav", "footer", "aside", "form",
            "button", "select", "textarea", "iframe", "svg", "canvas", "object", "audio", "video", "dialog",
            "menu", "noembed", "noframes", "xmp"}
#: Elements that group others. Only these are judged by their names: an article,
#: a heading or a paragraph is text whatever it is called.
_CONTAINERS = {"div", "section", "ul", "ol", "dl", "table", "center", "fieldset", "details"}
#: Whole class, id or role names of containers that are none of the article.
#: Parts of a name say nothing: "no-sidebar" and "social-history" are content.
_NO_ARTICLE = {"ad", "ads", "ad-banner", "ad-container", "ad-slot", "ad-wrapper", "advert", "adverts",
               "advertisement", "advertising", "adsbygoogle", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "comment-list", "commentlist", "comments-area", "comment-respond", "complementary",
               "consent", "contentinfo", "cookie", "cookies", "cookie-banner", "cookie-consent", "cookie-notice",
               "disqus", "disqus_thread", "footer", "site-footer", "page-footer", "gdpr", "masthead", "menu",
               "main-menu", "nav-menu", "modal", "nav", "navbar", "navigation", "main-nav", "site-nav",
               "post-navigation", "newsletter", "newsletter-signup", "pagination", "popup", "promo", "related",
               "related-articles", "related-posts", "replies", "search", "search-form", "share", "share-buttons",
               "sharing", "sidebar", "signup", "social", "social-links", "social-share", "sponsor", "sponsored",
               "subscribe", "toolbar", "widget", "widget-area"}
#: Start tags that end an open element of these kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
#: Texts an article is made of; a repeated one is a quotation, not template.
_PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "dt", "dd", "td", "th",
          "figcaption", "tr", "tbody", "thead"}

#: Template subtrees of all hosts together that are sent to every executor.
BROADCAST_SUBTREES = 2_000_000


class _Element:
    __slots__ = ("tag", "hash", "dropped", "article", "id", "prose", "size", "parent")

    def __init__(self, tag: str, marks: dict[str, str], parent: _Element | None):
        self.tag = tag
        self.hash = xxhash.xxh64(f"<{tag} {' '.join(marks.values())}>")
        self.id = 0
        self.parent = parent
        self.prose = tag in _PROSE      # whether it is or holds article text
        self.size = 0                   # characters of paragraphs inside
        self.article = tag in ("article", "main") or parent is not None and parent.article
        header = tag == "header" and not (parent is not None and parent.article)
        self.dropped = parent is not None and parent.dropped or tag in _NO_TEXT or header or (
            tag in _CONTAINERS and _no_article(tag, marks))


def _marks(attributes: str) -> dict[str, str]:
    """Class, id and role of a start tag, in lower case."""
    if "=" not in attributes:
        return {}
    return {name.lower(): value.strip("\"'").lower() for name, value in _NAMED.findall(attributes)}


def _no_article(tag: str, marks: dict[str, str]) -> bool:
    """Whether a container's names say that it is none of the article.

    The id of a section is the anchor of its heading, so it may be any word.
    """
    names = marks.get("class", "").split()
    if tag != "section" and "section" not in names:
        names.append(marks.get("id", ""))
    return not _NO_ARTICLE.isdisjoint(names + marks.get("role", "").split())


def parse_page(html: str) -> dict:
    """Text blocks with the subtrees they stand in, and all subtrees.

    If the page has an article or main element, only what is inside counts.
    """
    stack = [_Element("", {}, None)]
    blocks: list[tuple[str, list[_Element], bool]] = []
    subtrees: list[_Element] = []
    text: list[str] = []

    def flush() -> None:
        joined = " ".join(unescape("".join(text)).split())
        text.clear()
        if joined:
            blocks.append((joined, stack[1:], stack[-1].article))
            if any(e.tag == "p" for e in stack):
                stack[-1].size += len(joined)

    def say(part: str) -> None:
        if part:
            stack[-1].hash.update(part)
            if not stack[-1].dropped:
                text.append(part)

    def close(n: int) -> None:
        """Close open elements until n are left."""
        while len(stack) > n:
            if stack[-1].tag not in _INLINE:
                flush()
            done = stack.pop()
            stack[-1].prose |= done.prose
            stack[-1].size += done.size
            done.id = done.hash.intdigest() - (1 << 63)
            stack[-1].hash.update(done.hash.digest())
            if done.tag not in _INLINE:
                subtrees.append(done)

    at = 0
    while m := _TAG.search(html, at):
        say(html[at:m.start()])
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if m[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    close(i)
                    break
            continue
        if tag in _VOID:
            if tag in _INLINE:
                text.append(" " if tag == "br" else "")
            else:
                flush()
            continue
        if tag not in _INLINE:
            ends = _ENDS.get(tag, {"p"})
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in ends:
                    close(i)
                    break
                if stack[i].tag not in _INLINE and stack[i].tag not in ("p", "td", "th", "dd", "dt"):
                    break
            flush()
        stack.append(_Element(tag, _marks(m[3]), stack[-1]))
        if tag in _RAW:
            end = re.compile(rf"</{tag}\b", re.I).search(html, at)
            stop = end.start() if end else len(html)
            say(html[at:stop])
            at = stop
    say(html[at:])
    close(1)
    flush()
    if any(inside for *_, inside in blocks):
        blocks = [b for b in blocks if b[2]]
    else:
        # Without an article element, the smallest one with most of the paragraphs is it.
        body = next((e for e in subtrees if e.tag not in _PROSE and 2 * e.size > stack[0].size), None)
        for e in reversed(subtrees):
            e.article = e is body or e.parent.article
    # Inside the article, only what holds no prose can be template text.
    subtrees = [e for e in subtrees if not (e.article and (e.prose or not e.parent.article))]
    found = {id(e) for e in subtrees}
    return {"blocks": [{"text": t, "within": [e.id for e in own if id(e) in found]} for t, own, _ in blocks],
            "subtrees": sorted({e.id for e in subtrees}),
            "page": xxhash.xxh64_intdigest("\n".join(t for t, *_ in blocks)) - (1 << 63)}


def page_subtrees(html: Column) -> Column:
    """The hashes of a page's ``subtrees`` and of its text, ``page``; a null page is empty."""
    kind = pa.struct([("subtrees", pa.list_(pa.int64())), ("page", pa.int64())])

    def batch(pages: pa.Array) -> pa.Array:
        found = (parse_page(p.as_py() or "") for p in pages)
        return pa.array([{"subtrees": x["subtrees"], "page": x["page"]} for x in found], kind)

    return F.arrow_udf(batch, "subtrees array<long>, page long")(html)


def page_text(html: Column, template: Column) -> Column:
    """The text blocks of a page that stand in no ``template`` subtree."""
    def batch(pages: pa.Array, templates: pa.Array) -> pa.Array:
        out = []
        for page, own in zip(pages, templates):
            gone = set(own.as_py() or ())
            out.append("\n\n".join(b["text"] for b in parse_page(page.as_py() or "")["blocks"]
                                   if gone.isdisjoint(b["within"])))
        return pa.array(out, pa.string())

    return F.arrow_udf(batch, "string")(html, template)


def host(url: Column) -> Column:
    """The lower-case host of a URL, empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)),
                      F.lit(""))


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """The template subtrees of every host: columns ``host`` and ``template``.

    ``pages`` has ``host``, ``page`` (a hash of the page's text) and
    ``subtrees``. Copies of a page count once, or their text would look like a
    template. As a template subtree stands on at least ``min_share`` of a host's
    pages, a host has no more of them than one page's subtrees over that share.
    """
    different = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    seen = pages.select("host", "page", F.explode("subtrees").alias("subtree")).distinct()
    counts = seen.groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    return counts.join(different, "host").where(F.col("n") >= F.col("pages") * min_share).groupBy(
        "host").agg(F.collect_list("subtree").alias("template"))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
              min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """The article text of every page: the id, the URL and ``text``.

    Blocks (headings, paragraphs, list items, cells) are joined by an empty
    line, white space inside them is one space, and character references are
    decoded. Inside an article, headings and paragraphs are never taken for
    template text. A null or empty page gives an empty text; pages without a
    host share one. Repeated rows are returned as often as they occur. Other
    columns are not read.
    """
    ship_library(pages.sparkSession)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host(F.col(url_col)).alias("host"),
                        F.col(html_col).alias("html"))
    hashes = rows.select("host", page_subtrees(F.col("html")).alias("p")).select("host", "p.*")
    templates = checkpointed(site_templates(checkpointed(hashes), min_pages, min_share))
    # Where all templates are few, pages stay where they are; else they are dealt by host.
    few = (templates.agg(F.sum(F.size("template"))).first()[0] or 0) <= BROADCAST_SUBTREES
    marked = rows.join(F.broadcast(templates) if few else templates, "host", "left")
    return marked.select(F.col("id").alias(id_col), F.col("url").alias(url_col),
                         page_text(F.col("html"), F.col("template")).alias("text"))
