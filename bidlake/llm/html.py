"""Main text of web pages, by the container path that the pages of a host agree on."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm.storage import written
from bidlake.llm.urlrules import url_host
from bidlake.session import table_path

BROADCAST_HOSTS = 200_000

TAG = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
STOP = re.compile(r"[>\"']")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template iframe textarea title svg".split())
SKIPPED = RAW | frozenset("nav footer aside form button select dialog menu head".split())
CONTAINERS = frozenset("body main article section div td".split())
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd table thead tbody tfoot tr th blockquote pre figure figcaption header "
    "address details summary hr html footer nav aside form".split())
#: A new element of the first kind ends an open one of the second kinds.
ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}} | {t: {"p"} for t in BLOCKS - {
            "p", "li", "dt", "dd", "tr", "td", "th", "html", "body"}}
#: Words in class, id or role that hint at what is not the article.
ASIDE = frozenset(
    "ad ads advert advertisement advertising adsense sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar side footer masthead topbar cookie cookies consent gdpr notice notices alert popup "
    "modal overlay newsletter subscribe signup share sharing social related recommended widget login search pagination "
    "pager toolbar complementary contentinfo".split())
REMARKS = frozenset("comment comments disqus reply replies respond".split())
#: A name that begins so tells how something looks or what it is about, as in with-sidebar.
ABOUT = frozenset("with without has no is category tag topic format layout page".split())


@dataclass
class Element:
    tag: str
    skip: bool
    container: int
    hint: int


@dataclass
class Hint:
    """An element that may not belong to the article, and what its inside says about that."""
    kind: str
    outer: int
    container: int
    worth: int = 0
    headed: bool = False
    menu: bool = False
    article: bool = False
    drop: bool = True


@dataclass
class Page:
    """Containers, by the number of the one around them, and text blocks in page order."""
    outer: list[int] = field(default_factory=list)
    names: list[str] = field(default_factory=list)
    blocks: list[tuple[int, str, int]] = field(default_factory=list)

    def path(self, number: int) -> str:
        names = []
        while number >= 0:
            names.append(self.names[number])
            number = self.outer[number]
        return ">".join(reversed(names))


def hint_kind(tag: str, attributes: str) -> str:
    """What an element's names hint at: `aside`, `remarks` of readers, the `header` of a page or article, or nothing."""
    if tag in ("html", "body", "article", "main"):
        return ""
    names = [re.split(r"[^a-z]+", name) for value in NAMED.findall(attributes) for name in value.strip("\"'").lower().split()]
    words = {word for name in names if name[0] not in ABOUT for word in name}
    return "remarks" if words & REMARKS else "aside" if words & ASIDE else "header" if tag == "header" else ""


def general_name(tag: str, attributes: str) -> str:
    """Tag and classes without digits, so that numbered classes of one template agree."""
    found = CLASS.search(attributes) if attributes else None
    names = sorted({re.sub(r"\d+", "", c) for c in found[1].strip("\"'").split()} - {""}) if found else []
    # a path joins names by >
    return ".".join([tag, *names]).replace(">", "")


def tag_end(html: str, at: int) -> int:
    """Where the tag that is open at `at` ends; a > in quotes does not end it.  -1 if nothing does."""
    while stop := STOP.search(html, at):
        if stop[0] == ">":
            return stop.start()
        at = html.find(stop[0], stop.end()) + 1
        if not at:
            break
    return -1


def judge_hints(hints: list[Hint], busy: set[int], articles: int) -> None:
    """Decide which hints hold, from the inside out.

    An element with most of the page's running text is the article whatever it is
    called, unless another element is marked as the article.  What readers wrote
    goes, however long.  A header stays if it has a headline of its own and stands
    with neither menus nor footers.
    """
    total = sum(h.worth for h in hints if h.kind != "remarks")
    for h in reversed(hints[1:]):
        if h.kind == "header":
            h.drop = not h.headed or h.menu or h.container in busy
        elif h.kind == "aside":
            h.drop = 2 * h.worth < total or not (h.article or articles == 0)
        outer = hints[h.outer]
        outer.menu |= h.menu
        if not h.drop:
            outer.worth += h.worth
            outer.headed |= h.headed
            outer.article |= h.article


def parse_page(html: str) -> Page:
    """Cut a page into text blocks; menus, adverts, forms, comments and the like are left out.

    Takes time in proportion to the page's length, however deep its elements are nested.
    """
    page = Page()
    stack = [Element("", False, -1, 0)]
    opened: Counter[str] = Counter()
    hints = [Hint("", 0, -1, drop=False)]
    blocks: list[tuple[int, str, int, int]] = []
    busy = {-1}
    words: list[str] = []
    linked = articles = 0
    quotes = True

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(words)).split())
        if text:
            top = stack[-1]
            worth = max(len(text) - 2 * linked, 0)
            blocks.append((top.container, text, linked, top.hint))
            hints[top.hint].worth += worth
            hints[top.hint].headed |= worth > 0 and bool(opened["h1"] or opened["h2"] or opened["h3"])
        words.clear()
        linked = 0

    def leave(depth: int) -> None:
        opened.subtract(e.tag for e in stack[depth:])
        del stack[depth:]

    at, end = 0, len(html)
    while at < end:
        tag = TAG.search(html, at)
        stop = tag.start() if tag else end
        if stop > at and not stack[-1].skip:
            words.append(html[at:stop])
            linked += (stop - at) * (opened["a"] > 0)
        if not tag:
            break
        if tag[1]:
            close = html.find("-->", tag.end())
            at = close + 3 if close >= 0 else end
            continue
        close = tag_end(html, tag.end()) if quotes and tag[3] else html.find(">", tag.end())
        if close < 0 and quotes:
            # a quote that is never closed: from here on quotes mean nothing
            quotes = False
            close = html.find(">", tag.end())
        if close < 0:
            # the last tag is cut off
            break
        at, name, attributes = close + 1, (tag[3] or "").lower(), html[tag.end():close]
        if not name:
            continue
        if tag[2]:
            if name in BLOCKS and not stack[-1].skip:
                close_block()
            if opened[name]:
                leave(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == name))
            continue
        if name in RAW:
            close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = close.end() if close else end
            continue
        if name in BLOCKS:
            if not stack[-1].skip:
                close_block()
            if any(opened[t] for t in ENDS.get(name, ())):
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].tag in ENDS[name]:
                        leave(i)
                        break
                    if stack[i].tag in CONTAINERS or stack[i].tag in ("table", "ul", "ol"):
                        break
        if name in VOID:
            if name == "br" and not stack[-1].skip:
                words.append(" ")
            continue
        outer = stack[-1]
        element = Element(name, outer.skip or name in SKIPPED, outer.container, outer.hint)
        if name in ("nav", "footer", "form"):
            busy.add(outer.container)
            hints[outer.hint].menu = True
        if not element.skip:
            kind = hint_kind(name, attributes)
            if kind == "header" and (opened["article"] or opened["main"]):
                kind = ""
            if kind:
                element.hint = len(hints)
                hints.append(Hint(kind, outer.hint, outer.container))
            if name in ("article", "main"):
                hints[outer.hint].article = True
                articles += outer.hint == 0
            if name in CONTAINERS:
                element.container = len(page.names)
                page.names.append(general_name(name, attributes))
                page.outer.append(outer.container)
                if name == "body":
                    busy.add(element.container)
        stack.append(element)
        opened[name] += 1
    if not stack[-1].skip:
        close_block()
    judge_hints(hints, busy, articles)
    for h in hints[1:]:
        h.drop |= hints[h.outer].drop
    page.blocks = [(container, text, linked) for container, text, linked, hint in blocks if not hints[hint].drop]
    return page


def best_container(page: Page) -> tuple[str, float]:
    """Path of the article around the most running text, and that text's score.

    A block counts fully for the container it stands in, half for the next one
    outside and so on; linked text does not count.  The headline and lead often
    stand outside the container that wins, so the path is that of the nearest
    article or main around it, or else of the outermost container around it that
    has running text of its own.
    """
    if not page.names:
        return "", 0.0
    own = [0] * len(page.names)
    for container, text, linked in page.blocks:
        if container >= 0:
            own[container] += max(len(text) - 2 * linked, 0)
    scores = [float(worth) for worth in own]
    for number in reversed(range(len(scores))):
        if page.outer[number] >= 0:
            scores[page.outer[number]] += scores[number] / 2
    best = whole = max(range(len(scores)), key=scores.__getitem__)
    around = best
    while around >= 0:
        if page.names[around].partition(".")[0] in ("article", "main"):
            whole = around
            break
        if own[around]:
            whole = around
        around = page.outer[around]
    return page.path(whole), scores[best]


def text_at(page: Page, path: str) -> str:
    """All blocks inside containers of a path, in page order, joined by line feeds."""
    names = path.split(">") if path else []
    # how many names of the path lead to each container; all of them also inside it, -1 beside the path
    led: list[int] = []
    for number, name in enumerate(page.names):
        before = led[page.outer[number]] if page.outer[number] >= 0 else 0
        led.append(before if before in (-1, len(names)) else before + 1 if names[before] == name else -1)
    return "\n".join(text for container, text, _ in page.blocks
                     if not names or container >= 0 and led[container] == len(names))


def page_paths(pages: DataFrame) -> DataFrame:
    """(host, path, score) of each page's best container."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [best_container(parse_page(h.as_py() or "")) for h in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array([p for p, _ in found], pa.string()),
                                              pa.array([s for _, s in found], pa.float64())], ["host", "path", "score"])

    return pages.select("host", "html").mapInArrow(score, "host string, path string, score double")


def extract_main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Main text of pages of (page_id, url, html): page_id, url, text, n_chars.

    Each page names the article around most of its running text.  The
    pages of a host vote on the container's path of tags and classes, and the
    winner (more votes, then more text) is used on all of them.  A page that has
    no such container, or no text in it, uses its own best one.

    Blocks are joined by one line feed, white space inside a block becomes one
    space.  Null or empty html gives an empty text; pages without a host vote
    together; no rows give no rows; other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html", url_host("url").alias("host"))
    votes = (page_paths(pages).filter("path != ''").groupBy("host", "path")
             .agg(F.count("*").alias("votes"), F.sum("score").alias("score"))
             .groupBy("host").agg(F.max(F.struct("votes", "score", "path")).alias("_best"))
             .select("host", F.col("_best.path").alias("path")))
    votes = written(spark, votes, "paths")
    if votes.count() <= BROADCAST_HOSTS:
        votes = F.broadcast(votes)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, path in zip(batch["html"], batch["path"]):
                page = parse_page(html.as_py() or "")
                texts.append(path.is_valid and text_at(page, path.as_py()) or text_at(page, best_container(page)[0]))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return (pages.join(votes, "host", "left").select("page_id", "url", "html", "path")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all `pages`."""
    return extract_main_text(spark, spark.read.parquet(table_path(data_dir, "pages")))
