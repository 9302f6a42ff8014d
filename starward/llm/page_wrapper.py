"""Main-text extraction with wrappers learned from each host's pages.

Pages of one host come from a few templates. A wrapper describes them as a union-free expression:
a tree of elements that are required, optional ``(...)?`` or repeated ``(...)+``, with text slots. It
is inferred by aligning the host's pages with it one after another. Where a page's next element
doesn't match the wrapper's, an earlier match means a repeated group, a later one means that what
lies between is optional, and none means a new optional element. Every page is then matched with its
host's wrapper, which gives each of its blocks a slot. Slots whose text never changes belong to the
template, the others hold content.

Wrappers merge like the pages they come from, so each task aligns its own pages and only one
small tree per task and host is shuffled.

The main text of a page is the text of its blocks, less those inside menus, headers, footers,
sidebars, notices, adverts, forms and reader comments, less template text, and less lists of links.
If the host's text lies mostly in ``article`` or ``main`` elements, only theirs counts.

Null and empty html gives an empty text. Broken html is read as far as it goes. Every row is
extracted by itself, repeated rows too; a page without a host shares the wrapper of all such pages.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starward.llm.common import join_small, stored

TAG_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
TAG_PART = re.compile(r"=\s*([\"'])|>")
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")

#: Elements nested deeper than this share the slot of the last one that isn't.
DEEPEST = 100

#: The label of a heading.
HEADING = re.compile(r"h[1-6](\.|$)")

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on inside a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt rtc s samp small span strike strong sub sup time tt u var".split())
#: Elements whose content is not text.
RAW = frozenset("script style noscript template iframe svg math object video audio canvas textarea select title xmp noembed noframes".split())
#: Elements that are never part of the article.
OUTSIDE = frozenset("head nav footer aside form button dialog menu fieldset".split())
#: Words in class, id and role that mark what surrounds an article.
OUTSIDE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising adsense adslot sponsor sponsored sponsors promo promos promotion banner banners
    menu menus nav navbar navigation breadcrumb breadcrumbs toolbar pager pagination masthead footer foot sidebar sidebars aside complementary contentinfo
    comment comments commentlist disqus replies reply respond cookie cookies consent gdpr notice notices notification notifications alert alerts warning
    popup modal overlay dialog newsletter subscribe subscription signup signin login register search searchbox social share sharing sharebar
    related recommended recommendations widget widgets copyright legal disclaimer paywall toc skip form""".split()
)
COMMENT_WORDS = frozenset("comment comments commentlist disqus replies reply respond".split())
#: Start tags that end an open element of the first kind, unless one of the second kind lies between.
ENDS = {
    "li": ("li", ("ul", "ol", "menu")), "dt": ("dt dd", ("dl",)), "dd": ("dt dd", ("dl",)), "tr": ("tr td th", ("table",)), "td": ("td th", ("table", "tr")),
    "th": ("td th", ("table", "tr")), "option": ("option", ("select",)),
}


@dataclass
class Element:
    """An element of a page, or of a wrapper that stands for many pages."""

    label: str
    seen: int = 1
    optional: bool = False
    repeated: bool = False
    children: list[Element] = field(default_factory=list)
    texts: int = 0  # pages, or parts of one, with text here
    chars: int = 0
    low: int = 0  # smallest and largest hash of the text: equal if it never changes
    high: int = 0
    blocks: list[int] = field(default_factory=list)  # in the tree of one page: which of its blocks are here

    def add_text(self, digest: int, chars: int) -> None:
        self.low, self.high = (min(self.low, digest), max(self.high, digest)) if self.texts else (digest, digest)
        self.texts += 1
        self.chars += chars

    def to_list(self) -> list:
        return [self.label, self.seen, int(self.optional), int(self.repeated), self.texts, self.chars, self.low, self.high, [c.to_list() for c in self.children]]

    @staticmethod
    def from_list(x: list) -> Element:
        return Element(x[0], x[1], bool(x[2]), bool(x[3]), [Element.from_list(c) for c in x[8]], x[4], x[5], x[6], x[7])

    @staticmethod
    def of_slots(x: list) -> Element:
        """The tree of ``template_slots``; ``texts`` is 1 for template text."""
        return Element(x[0], texts=x[1], children=[Element.of_slots(c) for c in x[2]])

    def expression(self) -> str:
        """The wrapper as a union-free expression."""
        inner = " ".join(([("#text" if self.low != self.high else "text")] if self.texts else []) + [c.expression() for c in self.children])
        body = f"<{self.label}>{inner}</>"
        return f"({body})+" if self.repeated and not self.optional else f"({body})*" if self.repeated else f"({body})?" if self.optional else body


def _counterpart(children: list[Element], label: str, at: int) -> int | None:
    """The child that an element with ``label`` matches after child ``at``: the next one, else the nearest before."""
    ahead = (i for i in range(at, len(children)) if children[i].label == label)
    behind = (i for i in range(min(at, len(children)) - 1, -1, -1) if children[i].label == label)
    return next(ahead, next(behind, None))


def align(wrapper: Element, page: Element) -> None:
    """Widen ``wrapper`` so that it also describes ``page``, which may itself be a wrapper."""
    before = wrapper.seen
    wrapper.seen += page.seen
    wrapper.repeated |= page.repeated
    wrapper.optional |= page.optional
    if page.texts:
        wrapper.low, wrapper.high = (min(wrapper.low, page.low), max(wrapper.high, page.high)) if wrapper.texts else (page.low, page.high)
        wrapper.texts += page.texts
        wrapper.chars += page.chars
    if not before:  # the first page is the first wrapper
        wrapper.children = page.children
        return
    at, matched, children = 0, set(), wrapper.children
    for part in page.children:
        found = _counterpart(children, part.label, at)
        if found is not None and found < at:  # the page went back: what lies between comes again
            for again in children[found : at + 1]:
                again.repeated = True
        if found is None:
            new = Element.from_list(part.to_list())
            new.optional = True
            found = min(at + 1, len(children)) if children else 0
            children.insert(found, new)
            matched = {i + (i >= found) for i in matched}
        else:
            if found in matched:
                children[found].repeated = True
            align(children[found], part)
        matched.add(found)
        at = found
    for i, child in enumerate(children):
        child.optional |= i not in matched


def template_slots(wrapper: Element, least_pages: int) -> list:
    """The wrapper's slots as nested ``[label, whether it is template text, children]``.

    Template text is the same on all of at least ``least_pages`` pages. Headings never are, since
    articles of one kind share them, nor is anything in a repeated group: its number varies by page.
    """

    def slots(node: Element, heading: bool, repeated: bool) -> list:
        heading |= bool(HEADING.match(node.label))
        repeated |= node.repeated
        fixed = node.texts >= least_pages and node.low == node.high and not heading and not repeated
        return [node.label, int(fixed), [slots(c, heading, repeated) for c in node.children]]

    return slots(wrapper, False, False)


def template_blocks(slots: list, page: Element) -> set[int]:
    """The blocks of ``page`` that its match with the wrapper's ``slots`` puts in template slots."""
    found: set[int] = set()
    todo = [(Element.of_slots(slots), page)]
    while todo:
        wrapper, node = todo.pop()
        if wrapper.texts:
            found.update(node.blocks)
        at = 0
        for part in node.children:
            place = _counterpart(wrapper.children, part.label, at)
            if place is not None:  # a page's own element that the wrapper lacks holds content
                todo.append((wrapper.children[place], part))
                at = place
    return found


def read_tokens(source: str) -> Iterator[tuple[str | None, bool, str]]:
    """Tags as (name, whether it is an end tag, attributes) and texts as (none, false, text), in one pass.

    Comments and elements whose content is not text are left out. Such an element runs to its own end
    tag, whatever else it holds.
    """
    at, size = 0, len(source)
    last_quote = {quote: source.rfind(quote) for quote in "\"'"}

    def after(mark: str, start: int) -> int:
        end = source.find(mark, start)
        return size if end < 0 else end + len(mark)

    while at < size:
        if source[at] != "<":
            end = source.find("<", at)
            end = size if end < 0 else end
            yield None, False, source[at:end]
            at = end
            continue
        name = TAG_NAME.match(source, at)
        if name is None:
            if source.startswith("<!--", at):
                at = after("-->", at + 4)
            elif source.startswith("<![CDATA[", at):
                at = after("]]>", at)
            elif source[at + 1 : at + 2] in ("!", "?", "/"):
                at = after(">", at)
            else:
                yield None, False, "<"
                at += 1
            continue
        at = name.end()
        while part := TAG_PART.search(source, at):
            at = part.end()
            if part[1] is None:
                break
            if at <= last_quote[part[1]]:  # a quote that is never closed doesn't hide the rest of the page
                at = source.index(part[1], at) + 1
        else:
            at = size
        tag, attributes = name[2].lower(), source[name.end() : at].removesuffix(">")
        if tag not in RAW or name[1]:
            yield tag, bool(name[1]), attributes
        elif not (attributes.endswith("/") and tag in ("svg", "math")):
            end = re.compile(rf"</{re.escape(tag)}(?![^\s/>])", re.I).search(source, at)
            at = after(">", end.end()) if end else size


def _label(tag: str, attributes: str) -> tuple[str, set[str], bool]:
    """An element's label, the words of its class, id and role, and whether it is hidden."""
    if not attributes.strip(" /"):
        return tag, set(), False
    found = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)}
    names = " ".join(found.get(k, "") for k in ("class", "id", "role"))
    words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)]
    hidden = "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "").lower()
    return ".".join([tag, *dict.fromkeys(words)]), set(words), hidden


@dataclass
class Block:
    path: str
    text: str
    outside: bool
    in_article: bool
    linked: int


def read_blocks(source: str) -> list[Block]:
    """The text blocks of a page in order, each with the path of labels that leads to it."""
    blocks: list[Block] = []
    # Open elements: tag, label path, outside the article, inside an article element, in a link.
    stack: list[tuple[str, str, bool, bool, bool]] = [("", "", False, False, False)]
    still_open = Counter()  # how many open elements each tag has
    text: list[str] = []
    place, linked = stack[0], 0

    def end_block() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split()) if text else ""
        if joined:
            blocks.append(Block(place[1], joined, place[2], place[3], linked))
        text.clear()
        linked = 0

    def close_from(i: int) -> None:
        still_open.subtract(e[0] for e in stack[i:])
        del stack[i:]

    for tag, ends, content in read_tokens(source):
        if tag is None:
            if stack[-1][2] or not text:
                block = next(e for e in reversed(stack) if e[0] not in INLINE)
                if stack[-1][2] and (text or not block[2]):  # only this piece is outside the article
                    continue
                place = block
            text.append(content)
            if stack[-1][4]:
                linked += len(content)
            continue
        if ends:
            if still_open[tag] > 0:
                if tag not in INLINE:
                    end_block()
                close_from(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
            elif tag == "p":
                end_block()
            continue
        if tag in VOID:
            if tag == "hr":
                end_block()
            elif tag in ("br", "wbr"):
                text.append(" " if tag == "br" and text else "")
            continue
        if tag not in INLINE:
            end_block()
            closes, limits = ENDS.get(tag, ("", ()))
            closed = {"p", *closes.split()}
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in limits or not any(still_open[t] > 0 for t in closed):
                    break
                if stack[i][0] in closed:
                    close_from(i)
        label, words, hidden = _label(tag, content)
        _, path, outside, in_article, in_link = stack[-1]
        root = tag in ("html", "body", "main", "article")
        marks = words & (COMMENT_WORDS if root else OUTSIDE_WORDS) if not words & {"with", "has", "no"} else set()
        outside = outside or hidden or bool(marks) or tag in OUTSIDE or (tag == "header" or "header" in words and not root) and not in_article
        if tag in INLINE:
            stack.append((tag, path, outside, in_article, in_link or tag == "a"))
        else:
            path = f"{path}/{label}" if len(stack) <= DEEPEST else path
            stack.append((tag, path, outside, in_article or tag in ("article", "main") or "main" in words and not outside, in_link))
        still_open[tag] += 1
    end_block()
    return blocks


def page_tree(blocks: list[Block]) -> Element:
    """The elements of one page that lead to text. Neighbours with one label become one repeated element."""
    root = Element("")
    for i, block in enumerate(blocks):
        node = root
        for label in block.path.split("/")[1:]:
            if not node.children or node.children[-1].label != label:
                node.children.append(Element(label))
            node = node.children[-1]
        node.repeated |= node.texts > 0
        node.add_text(zlib.crc32(block.text.encode()), len(block.text))
        node.blocks.append(i)
    return root


def _chars(node: Element, in_article: bool = False) -> tuple[int, int]:
    """Characters of text below ``node``: those in article or main elements, and all."""
    in_article |= bool(re.match(r"(article|main)\b", node.label))
    parts = [_chars(c, in_article) for c in node.children]
    return node.chars * in_article + sum(p[0] for p in parts), node.chars + sum(p[1] for p in parts)


def main_text(blocks: list[Block], article_only: bool = False, template: Collection[int] = ()) -> str:
    """The article's blocks. ``template`` holds the positions of template text."""
    inside = [b for i, b in enumerate(blocks) if not b.outside and i not in template]
    if any(b.in_article for b in inside) and (article_only or sum(len(b.text) for b in inside if b.in_article) * 2 > sum(len(b.text) for b in inside)):
        inside = [b for b in inside if b.in_article]
    return "\n\n".join(b.text for b in inside if b.in_article or b.linked < 0.8 * len(b.text))


def _host(url_col: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url_col}`"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html", least_pages: int = 5) -> DataFrame:
    """One wrapper per host: ``host``, ``expression``, ``slots`` (see ``template_slots``), ``article_only``.

    ``slots`` is null if the host has no template text. Equal pages say nothing about a template, and count once.
    """

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, Element] = {}
        for batch in batches:
            for host, source in zip(batch["host"], batch["html"]):
                align(wrappers.setdefault(host, Element("", seen=0)), page_tree(read_blocks(source)))
        yield pd.DataFrame({"host": list(wrappers), "tree": [json.dumps(w.to_list()) for w in wrappers.values()]}, dtype=object)

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        wrapper = Element("", seen=0)
        for tree in sorted(parts["tree"]):
            align(wrapper, Element.from_list(json.loads(tree)))
        slots = json.dumps(template_slots(wrapper, least_pages))
        inside, every = _chars(wrapper)
        return pd.DataFrame({"host": [parts["host"].iloc[0]], "expression": [wrapper.expression()], "slots": [slots if ", 1, [" in slots else None], "article_only": [2 * inside > every]})

    source = F.coalesce(F.col(f"`{html_col}`"), F.lit(""))
    rows = pages.select(_host(url_col).alias("host"), source.alias("html")).withColumn("digest", F.md5("html"))
    # Only pages with copies are shuffled to drop those.
    copied = stored(rows.groupBy("host", "digest").count().filter("count > 1").select(F.col("host").alias("copied_host"), F.col("digest").alias("copied_digest")), "copied-pages")
    marked = join_small(rows, copied, (F.col("host") == F.col("copied_host")) & (F.col("digest") == F.col("copied_digest")), "left")
    once = marked.filter("copied_host is not null").groupBy("host", "digest").agg(F.first("html").alias("html")).select("host", "html")
    distinct = marked.filter("copied_host is null").select("host", "html").unionByName(once)
    trees = distinct.mapInPandas(learn, "host string, tree string")
    return trees.groupBy("host").applyInPandas(merge, "host string, expression string, slots string, article_only boolean")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page; blocks are joined by blank lines."""
    wrappers = stored(infer_wrappers(pages, url_col, html_col), "page-wrappers").select(F.col("host").alias("wrapper_host"), "slots", "article_only")

    def text_of(source: str, slots: str | None, article_only: bool) -> str:
        blocks = read_blocks(source)
        return main_text(blocks, bool(article_only), template_blocks(json.loads(slots), page_tree(blocks)) if slots else ())

    def extract(source: pd.Series, slots: pd.Series, article_only: pd.Series) -> pd.Series:
        return pd.Series([text_of(*row) for row in zip(source, slots, article_only)], dtype=object)

    rows = pages.select(F.col(f"`{id_col}`").alias("page_id"), F.col(f"`{url_col}`").alias("url"), _host(url_col).alias("host"), F.coalesce(F.col(f"`{html_col}`"), F.lit("")).alias("html"))
    return join_small(rows, wrappers, F.col("host") == F.col("wrapper_host"), "left").select("page_id", "url", F.pandas_udf(extract, "string")("html", "slots", "article_only").alias("text"))
