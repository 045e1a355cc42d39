"""Extracts the main text of web pages, with a consensus per host on where it is.

Pages of a host share a layout. Each page scores its containers by the text that stands in
them, links counting against it, and the scores are summed in Spark by host and generalised
path: the tags from the root down with their classes, digits left out. A second pass takes
the text from the path that won. Pages without that path use their own best container, so
no page is left empty for being unusual.

Elements, roles and names tell what is beside the main text, such as menus and comments. They
are only believed of containers that hold neither an article or main element nor most of the
page's text: layouts put whole pages into forms and into containers named after a sidebar.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.tables import saved

_TAG = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>", re.S | re.I
)
_ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?(?=[\s/]|$)", re.I)

#: Elements whose content is not markup, and isn't text for a reader either.
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "xmp", "svg", "math", "object"}
_CONTAINERS = {
    "html", "body", "main", "article", "section", "div", "td", "th", "tr", "table", "tbody", "thead", "tfoot", "ul",
    "ol", "dl", "blockquote", "figure", "details", "center", "fieldset", "form", "nav", "header", "footer", "aside",
    "dialog", "menu", "select", "button", "hgroup", "address",
}
_BLOCKS = _CONTAINERS | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "hr", "figcaption", "summary", "caption",
    "option", "legend",
}
#: Beside the main text. A header isn't, inside an article: it holds the headline.
_ASIDE = {"nav", "footer", "aside", "form", "dialog", "menu", "select", "button", "header"}
_ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "form"}
_ASIDE_NAMES = {
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "masthead", "banner",
    "cookie", "cookies", "consent", "gdpr", "notice", "notices", "notification", "alert", "popup", "modal", "overlay",
    "ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo",
    "promotion", "comment", "comments", "respond", "disqus", "share", "sharing", "social", "related", "recommended",
    "subscribe", "newsletter", "signup", "login", "search", "pagination", "pager", "widget", "toolbar", "aside",
}
#: Words that change nothing about the names above, as in "site-footer" and "comment-list".
_FILLERS = {
    "site", "page", "main", "primary", "secondary", "left", "right", "top", "bottom", "area", "list", "box", "bar",
    "block", "section", "container", "wrapper", "inner", "posts", "links", "buttons", "form", "unit", "slot",
}


@dataclass
class _Container:
    path: str
    parent: int
    aside: bool
    tag: str
    score: float = 0.0
    inside_article: bool = False
    hidden: bool = False
    holds_article: bool = False
    n_chars: int = 0  # of text outside links, in all of the container


@dataclass
class Page:
    """Containers of a page, and its blocks of text as (container, text) in page order."""

    containers: list[_Container] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """Reads a page, however badly closed its elements are."""
    page = Page([_Container("", -1, False, "")])
    stack, parts, links, in_link, at, worths = [0], [], 0, False, 0, []

    def flush() -> None:
        nonlocal links
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                linked = min(links, len(text))
                page.blocks.append((stack[-1], text))
                worths.append(len(text) - 2 * linked)
                page.containers[stack[-1]].n_chars += len(text) - linked
        links = 0

    while m := _TAG.search(source, at):
        if m.start() > at:
            parts.append(source[at : m.start()])
            links += (m.start() - at) * in_link
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not m[1]
        elif tag == "br":
            parts.append(" ")
        elif tag in _RAW and not m[1] and not (tag in ("svg", "math") and m[3].endswith("/")):
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            parts.append(" ")
        elif tag in _BLOCKS:
            flush()
            if tag not in _CONTAINERS:
                continue
            if not m[1]:
                stack.append(_open(page, stack[-1], tag, m[3]))
            else:
                for depth in range(len(stack) - 1, 0, -1):
                    if page.containers[stack[depth]].tag == tag:
                        del stack[depth:]
                        break
    parts.append("" if re.match("</?[a-z!?]", source[at:], re.I) else source[at:])  # unless a tag breaks off
    flush()
    _leave_asides(page)
    for (where, _), worth in zip(page.blocks, worths):
        here = page.containers[where]
        if not here.aside:
            here.score += worth
            if here.parent >= 0:
                page.containers[here.parent].score += worth / 2
    page.blocks = [b for b in page.blocks if not page.containers[b[0]].aside]
    return page


def _leave_asides(page: Page) -> None:
    """Decides which of the containers that look like asides are, now that all is read."""
    for c in reversed(page.containers[1:]):
        above = page.containers[c.parent]
        above.n_chars += c.n_chars
        above.holds_article |= c.holds_article or c.tag in ("article", "main")
    for c in page.containers[1:]:
        # Articles inside an article are comments on it.
        needed = c.holds_article and not c.inside_article and not c.hidden
        most = 3 * c.n_chars > 2 * page.containers[0].n_chars
        c.aside = page.containers[c.parent].aside or (c.aside and not needed and not most)


def _names_aside(name: str) -> bool:
    """Whether a class or id as a whole names an aside: "site-footer" does, "has-sidebar" doesn't."""
    words = set(re.findall("[a-z]+", name))
    return bool(words & _ASIDE_NAMES) and words <= _ASIDE_NAMES | _FILLERS


def _open(page: Page, parent: int, tag: str, attributes: str) -> int:
    above, names, role, hidden = page.containers[parent], [], "", False
    classes = ""
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name in ("class", "id"):
            names += value.split()
            classes = value if name == "class" else classes
        elif name == "role":
            role = value
        elif name == "style":
            hidden |= "display:none" in value.replace(" ", "")
        else:
            hidden |= name == "hidden" or value == "true"
    article = above.inside_article or tag == "article"
    named = any(map(_names_aside, names)) and tag not in ("html", "body", "main", "article")
    aside = hidden or role in _ASIDE_ROLES or named or (tag in _ASIDE and not (tag == "header" and article))
    general = ".".join([tag, *sorted(set(re.sub("[0-9]+", "", classes).split()))])
    page.containers.append(_Container(f"{above.path}/{general}", parent, aside, tag, inside_article=article, hidden=hidden))
    return len(page.containers) - 1


#: Containers that may hold an article. Lists, tables and quotations are parts of one.
_WHOLES = {"", "html", "body", "main", "article", "section", "div", "td", "center"}


def best_path(page: Page) -> str:
    """Path of the container that holds the main text as a whole.

    That is the nearest ``article`` or ``main`` element around the container with the highest
    score, as a headline or a second section may stand beside the longest part. On pages with
    neither, it is that container itself, the first of equals.
    """
    best = max(range(len(page.containers)), key=lambda i: (page.containers[i].tag in _WHOLES, page.containers[i].score))
    around = best
    while around > 0 and page.containers[around].tag not in ("article", "main"):
        around = page.containers[around].parent
    return page.containers[around if around > 0 else best].path


def text_at(page: Page, path: str) -> str | None:
    """Blocks under the containers with this path, joined by line feeds; None without one."""
    inside = []
    for c in page.containers:
        inside.append((c.path == path and not c.aside) or (c.parent >= 0 and inside[c.parent]))
    if not any(inside):
        return None
    return "\n".join(text for where, text in page.blocks if inside[where])


def consensus_paths(pages: DataFrame) -> DataFrame:
    """``host`` and ``path``: for each host the path with most votes, ties to the smaller path.

    The path that wins over all hosts has host ``*``; hosts that agree with it are left out.
    ``pages`` needs ``host`` and ``html``.
    """

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = [best_path(parse(source)) for source in batch["html"]]
            yield pd.DataFrame({"host": batch["host"], "path": paths})

    votes = pages.where(F.length("html") > 0).select("host", "html").mapInPandas(vote, "host string, path string")
    votes = saved(votes.groupBy("host", "path").count(), "path-votes")
    # The smallest of these structs has the most votes, then the smallest path.
    best = F.min(F.struct((-F.col("n")).alias("n"), "path"))["path"].alias("path")
    overall = votes.groupBy("path").agg(F.sum("count").alias("n")).agg(best).first()["path"]
    own = votes.withColumnRenamed("count", "n").groupBy("host").agg(best).where(F.col("path") != F.lit(overall or ""))
    return own.unionByName(pages.sparkSession.createDataFrame([("*", overall or "")], "host string, path string"))


TEXTS = "page_id long, url string, text string, n_chars long, path string"


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text, n_chars and the path used, for every page.

    White space within a block becomes one blank, character references are decoded, and
    blocks are joined by line feeds. Null and empty pages have an empty text. Null urls, and
    urls without a host, count as one host. Repeated rows each give a row.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
    paths = saved(consensus_paths(pages), "host-paths")
    common = paths.where("host = '*'").first()["path"]

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, used = [], []
            for source, path in zip(batch["html"], batch["path"]):
                page, path = parse(source or ""), path if isinstance(path, str) else common
                text = text_at(page, path)
                if not text:
                    path = best_path(page)
                    text = text_at(page, path)
                texts.append(text or "")
                used.append(path)
            yield pd.DataFrame(
                {"page_id": batch["page_id"].array, "url": batch["url"], "text": texts, "n_chars": list(map(len, texts)), "path": used}
            )

    # Few hosts differ from the rest, so Spark usually broadcasts this side, by its size.
    placed = pages.join(paths.where("host != '*'"), "host", "left").select("page_id", "url", "html", "path")
    return placed.mapInPandas(extract, TEXTS)
