"""Main text of web pages by wrapper induction over the pages of a host.

Pages of one host come from one template.  Their DOM trees are aligned by simple
tree matching: equal labels may match, children match in order, and the matching
with the most nodes wins.  The merged tree records for every node how many pages
have it, whether its text is always the same and how much of it is link text.
Nodes with constant text belong to the template; the others are slots.

The slot that holds the article is the page's ``article`` or ``main`` element, or
else the smallest node with most of the varying text.  It is chosen for each page
among the nodes that the page has, as a host may use several layouts.  Within it, menus, forms,
adverts, comments and the like are left out by their elements, names and share of
links; what remains is the page's text.

Each task first merges the trees of its own pages, so a host with a third of all
pages sends one small tree per task.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Elements without content, elements whose content is not markup, and elements never shown as text.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe svg math template".split())
HIDDEN = frozenset("nav footer aside menu dialog button select option datalist object audio video canvas head".split()) | RAW
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that end an open paragraph.
ENDS_P = frozenset(
    "address article aside blockquote center details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
#: Classes, ids and roles of things beside the article, also as the last word of a longer name.
BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "discussion disqus footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice notices notification pagination pager popup promo "
    "promotion related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those for what readers write, which may be longer than the article.
REPLIES = frozenset("comment comments discussion disqus replies reply respond".split())
#: Last words that only say which part of the named thing an element is.
PARTS = frozenset("area block body bottom box container content inner item items left list outer right section top wrap wrapper".split())
#: First words of names that tell a state of the page, as in "has-sidebar".
STATES = frozenset("has hide is no not with without".split())
#: Nesting kept in a tree; deeper elements count as part of the last one, or are left out if hidden.
DEPTH = 48
#: Stands for the deep elements that are left out.
NOWHERE = -1
#: Pages that must agree before constant text counts as template.
AGREE = 5

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
_NAME = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[a-z]+")

# A tree node is a list: label, pages, text checksum (-1 once it varies), characters, characters in links, children.
LABEL, PAGES, TEXT, CHARS, LINKED, CHILDREN = range(6)


class Page:
    """Elements of a page in document order, and its text pieces."""

    def __init__(self, html: str) -> None:
        self.tags, self.labels, self.parents = ["html"], ["html"], [-1]
        #: (element, text), or (element, None) where a block begins or ends
        self.pieces: list[tuple[int, str | None]] = []
        #: open elements as (element, tag), where those below ``DEPTH`` share the last element, and their number by tag
        stack, at = [(0, "html")], 0
        self.open: Counter[str] = Counter()
        for token in _TOKEN.finditer(html):
            if token.start() < at:
                continue
            if token.start() > at and stack[-1][0] != NOWHERE:
                self.pieces.append((stack[-1][0], html[at : token.start()]))
            at = token.end()
            tag = token[2]
            if tag is None:
                continue
            tag = tag.lower()
            if token[1]:
                self._close(stack, tag)
            elif tag == "br":
                if stack[-1][0] != NOWHERE:
                    self.pieces.append((stack[-1][0], " "))
            elif tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif tag not in ("html", "body"):
                self._open(stack, tag, token[3])
        if at < len(html) and stack[-1][0] != NOWHERE:
            self.pieces.append((stack[-1][0], html[at:]))

    def _open(self, stack: list[tuple[int, str]], tag: str, attributes: str) -> None:
        if tag in ENDS_P and self.open["p"]:
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = stack[depth][1]
                if open_tag == "p":
                    self._end(stack, depth)
                    break
                if open_tag not in INLINE:
                    break
        elif tag in ("li", "dt", "dd", "tr", "td", "th", "option") and self.open[tag]:
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = stack[depth][1]
                if open_tag == tag:
                    self._end(stack, depth)
                    break
                if open_tag in ("ul", "ol", "dl", "table", "select", "tr") and tag != "tr":
                    break
        if tag not in INLINE:
            self.pieces.append((stack[-1][0], None))
        if tag in VOID:
            return
        self.open[tag] += 1
        if len(stack) > DEPTH:
            stack.append((NOWHERE if tag in HIDDEN else stack[-1][0], tag))
            return
        given = [n for m in _NAME.finditer(attributes) for n in (m[2] or m[3] or m[4] or "").lower().split()] if attributes else []
        names = sorted({"-".join(_WORDS.findall(n)) for n in given} - {""})
        self.tags.append(tag)
        self.labels.append(" ".join([tag, *names]))
        self.parents.append(stack[-1][0])
        stack.append((len(self.tags) - 1, tag))

    def _close(self, stack: list[tuple[int, str]], tag: str) -> None:
        if tag not in INLINE:
            self.pieces.append((stack[-1][0], None))
        if not self.open[tag]:
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][1] == tag:
                self._end(stack, depth)
                return
            if tag in INLINE and stack[depth][1] not in INLINE:
                return

    def _end(self, stack: list[tuple[int, str]], depth: int) -> None:
        self.open.subtract(tag for _, tag in stack[depth:])
        del stack[depth:]

    def tree(self) -> tuple[list, list[list]]:
        """The page as a tree of its block elements, and each element's node.

        Inline elements belong to the block around them, and neighbours with the same
        label (paragraphs, list items) are one node.
        """
        nodes = [["html", 1, 0, 0, 0, []]]
        for k in range(1, len(self.tags)):
            above = nodes[self.parents[k]]
            if self.tags[k] in INLINE:
                nodes.append(above)
            elif above[CHILDREN] and above[CHILDREN][-1][LABEL] == self.labels[k]:
                nodes.append(above[CHILDREN][-1])
            else:
                nodes.append([self.labels[k], 1, 0, 0, 0, []])
                above[CHILDREN].append(nodes[-1])
        for element, text in self.pieces:
            if text and not text.isspace():
                node = nodes[element]
                node[TEXT] = crc32(text.strip().encode("utf-8", "replace"), node[TEXT])
                node[CHARS] += len(text)
                if self._linked(element):
                    node[LINKED] += len(text)
        return nodes[0], nodes

    def _linked(self, element: int) -> bool:
        while element > 0 and self.tags[element] in INLINE:
            if self.tags[element] == "a":
                return True
            element = self.parents[element]
        return False


def match(one: list, other: list, known: dict[tuple[int, int], tuple[int, list]]) -> int:
    """Nodes in the best simple tree matching; ``known`` gets the matched children of each pair."""
    if one[LABEL] != other[LABEL]:
        return 0
    a, b = one[CHILDREN], other[CHILDREN]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    weight = [[match(x, y, known) for y in b] for x in a]
    for i in range(len(a)):
        for j in range(len(b)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + weight[i][j])
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    known[id(one), id(other)] = pairs[::-1]
    return best[-1][-1] + 1


def merge(template: list, tree: list) -> list:
    """Add the nodes of ``tree`` to the aligned nodes of ``template``, in order."""
    known: dict = {}
    match(template, tree, known)

    def join(one: list, other: list) -> None:
        if one[TEXT] != other[TEXT]:
            one[TEXT] = -1
        for field in (PAGES, CHARS, LINKED):
            one[field] += other[field]
        children, i, j = [], 0, 0
        for a, b in [*known[id(one), id(other)], (len(one[CHILDREN]), len(other[CHILDREN]))]:
            children += one[CHILDREN][i:a] + other[CHILDREN][j:b]
            if a < len(one[CHILDREN]):
                join(one[CHILDREN][a], other[CHILDREN][b])
                children.append(one[CHILDREN][a])
            i, j = a + 1, b + 1
        one[CHILDREN] = children

    join(template, tree)
    return template


def _beside(name: str) -> str | None:
    """The word by which a class, id or role names something beside the article."""
    words = name.split("-")
    while len(words) > 1 and words[-1] in PARTS:
        words.pop()
    return words[-1] if words[-1] in BESIDE and words[0] not in STATES else None


def _totals(node: list) -> tuple[int, int]:
    """Characters, and those in links, of a node and all below."""
    below = [_totals(c) for c in node[CHILDREN]]
    return node[CHARS] + sum(b[0] for b in below), node[LINKED] + sum(b[1] for b in below)


def _constant(node: list, pages: int) -> bool:
    return node[PAGES] >= AGREE and 2 * node[PAGES] > pages and node[TEXT] != -1 and all(_constant(c, pages) for c in node[CHILDREN])


def content(template: list, page: dict[int, list]) -> set[int]:
    """Identities of the template's nodes whose text belongs to the article of one page.

    ``page`` has the page's own node for the identity of each template node it matches.
    """
    pages = template[PAGES]
    varying = not _constant(template, pages)
    #: varying characters of the page in and below a node, and the article and main elements with any
    held: dict[int, tuple[float, int]] = {}

    def hold(node: list) -> tuple[float, int]:
        tag = node[LABEL].split(" ")[0]
        if id(node) not in page or tag in HIDDEN:
            return 0, 0
        below = [hold(c) for c in node[CHILDREN]]
        same = node[PAGES] >= AGREE and node[TEXT] != -1
        chars = (0 if same else page[id(node)][CHARS]) + sum(b[0] for b in below)
        held[id(node)] = chars, sum(b[1] for b in below) + (chars > 0 and tag in ("article", "main"))
        return held[id(node)]

    most, works = hold(template)

    def outside(node: list, in_article: bool) -> bool:
        tag, *names = node[LABEL].split(" ")
        if tag in HIDDEN or (tag == "header" and not in_article):
            return True
        found = {_beside(n) for n in names} - {None} | ({tag} if tag == "form" else set())
        if found and tag not in ("article", "main"):
            # a name alone does not rule out what holds the article, nor does a form around the page
            chars, inside = held[id(node)]
            if chars <= (0.5 if REPLIES.isdisjoint(found) else 0.9) * most or inside < works:
                return True
        chars, linked = _totals(node)
        if not in_article and tag not in ("p", "article", "main", "html", "h1") and chars and linked > 0.6 * chars:
            return True
        return varying and chars > 0 and tag in ("div", "section", "ul", "ol", "table", "p", "header") and _constant(node, pages)

    #: characters that pages with these nodes usually have there
    kept: dict[int, float] = {}

    def weigh(node: list, in_article: bool) -> float:
        if id(node) not in page or outside(node, in_article):
            return 0
        inside = in_article or node[LABEL].split(" ")[0] in ("article", "main")
        usual = node[CHARS] / node[PAGES] if page[id(node)][CHARS] else 0
        kept[id(node)] = usual + sum(weigh(c, inside) for c in node[CHILDREN])
        return kept[id(node)]

    weigh(template, False)

    def named(node: list) -> list[list]:
        if not kept.get(id(node)):
            return []
        if node[LABEL].split(" ")[0] == "article" or (node[LABEL].split(" ")[0] == "main" and not any(map(named, node[CHILDREN]))):
            return [node]
        return [n for c in node[CHILDREN] for n in named(c)]

    roots = named(template)
    if not roots:
        root = template
        while (inner := max(root[CHILDREN], key=lambda c: kept.get(id(c), 0), default=None)) is not None:
            if inner[LABEL].split(" ")[0] in ("p", "li", "pre") or kept.get(id(inner), 0) * 10 < kept.get(id(root), 0) * 7:
                break
            root = inner
        roots = [root]
    chosen: set[int] = set()

    def choose(node: list) -> None:
        if id(node) in kept:
            chosen.add(id(node))
            for c in node[CHILDREN]:
                choose(c)

    for root in roots:
        choose(root)
    return chosen


def main_text(html: str | None, template: list | None = None) -> str:
    """Blocks of the article, one per line; without a template the page is judged alone."""
    if not html:
        return ""
    page = Page(html)
    tree, nodes = page.tree()
    if template is None:
        template = json.loads(json.dumps(tree))
    known: dict = {}
    match(template, tree, known)
    matched, pending = {}, [(template, tree)]
    while pending:
        one, other = pending.pop()
        matched[id(one)] = other
        pending += [(one[CHILDREN][a], other[CHILDREN][b]) for a, b in known[id(one), id(other)]]
    inside = {id(matched[k]) for k in content(template, matched)}
    blocks, block = [], []
    for element, text in [*page.pieces, (0, None)]:
        if text is None:
            blocks.append(" ".join(unescape("".join(block)).split()))
            block = []
        elif id(nodes[element]) in inside:
            block.append(text)
    return "\n".join(b for b in blocks if b)


def _merged(trees: Iterator[tuple[str | None, list]]) -> dict[str | None, list]:
    hosts: dict[str | None, list] = {}
    for host, tree in trees:
        hosts[host] = merge(hosts[host], tree) if host in hosts else tree
    return hosts


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch.column("host").to_pylist(), batch.column("html").to_pylist())
        hosts = _merged((host, Page(html).tree()[0]) for host, html in pages if html)
        columns = [pa.array(list(hosts), pa.string()), pa.array([json.dumps(t) for t in hosts.values()], pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["host", "template"])


def _join_trees(table: pa.Table) -> pa.Table:
    host = table.column("host")[0].as_py()
    merged = _merged((host, json.loads(t)) for t in sorted(table.column("template").to_pylist()))
    return pa.table({"host": pa.array([host], pa.string()), "template": pa.array([json.dumps(merged[host])], pa.string())})


def _host(url: str):
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` and its merged tree, from the columns ``url`` and ``html``."""
    trees = pages.select(_host("url").alias("host"), "html").mapInArrow(_trees, "host string, template string")
    return trees.groupBy("host").applyInArrow(_join_trees, "host string, template string")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article of each page, to the columns of ``pages`` but ``html``.

    White space inside a block becomes one space, blocks are joined by line breaks in
    page order, and character references are decoded.  Null and empty pages give an
    empty text; pages without a URL count as one host.  A column ``text`` is replaced.
    """
    others = [c for c in pages.columns if c not in ("html", "text")]
    left = pages.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), _host("url").alias("host"), "html")
    both = left.join(host_templates(pages), "host", "left").select("row", "html", "template")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                main_text(html, None if template is None else json.loads(template))
                for html, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.string())], names=["row", "text"])

    schema = StructType([both.schema["row"], StructField("text", StringType())])
    return both.mapInArrow(extracted, schema).select("row.*", "text")
