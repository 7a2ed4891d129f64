"""Main text of web pages: gradient-boosted trees over DOM nodes, decoded down the tree."""

from __future__ import annotations

import functools
import html
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.common import read_table, text_chunks

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                   r"|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
ATTRIBUTE = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr br".split())
#: A new element of the first kind ends an open one of the second.
IMPLIED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
TAGS = "p h1 h2 h3 ul li a div section article main nav header footer aside form button table blockquote pre body".split()
#: Words in class, id and role attributes, by what they tell.
HINTS = ("ad ads advert advertisement sponsor sponsored promo banner", "nav menu breadcrumb breadcrumbs pagination toolbar navigation",
         "footer foot copyright legal contentinfo", "header masthead top logo", "sidebar side aside widget related complementary",
         "comment comments reply replies disqus discussion respond", "cookie notice consent alert popup modal newsletter subscribe share social login search",
         "content article post entry story main body text")
HINT_OF = {word: i for i, words in enumerate(HINTS) for word in words.split()}
FEATURES = len(TAGS) + 2 * len(HINTS) + 12


class Node:
    __slots__ = ("tag", "parent", "hints", "depth", "children", "parts", "text", "linked", "below", "stops", "label")

    def __init__(self, tag: str, parent: Node | None, attributes: str):
        self.tag, self.parent, self.children, self.parts = tag, parent, [], []
        self.hints = 0
        for groups in ATTRIBUTE.findall(attributes) if attributes else ():
            for word in re.split(r"[^a-z]+", "".join(groups).lower()):
                if word in HINT_OF:
                    self.hints |= 1 << HINT_OF[word]
        self.depth = parent.depth + 1 if parent else 0
        self.text = self.linked = self.below = self.stops = 0
        self.label = "data-main" in attributes


def parse(page: str) -> list[Node]:
    """The page's block elements and links in order; ``parts`` holds a node's text and inner breaks.

    Scripts, styles, comments and titles are left out. Inline elements other than links belong to
    their block. Unclosed paragraphs and list items end where the next begins.
    """
    root = Node("html", None, "")
    nodes, here, last = [root], root, 0
    for found in TOKEN.finditer(page):
        if found.start() > last:
            here.parts.append(page[last:found.start()])
        last = found.end()
        if not (tag := found[3]):
            continue
        tag = tag.lower()
        if tag in ("br", "wbr"):
            here.parts.append(" " if tag == "br" else "")
        elif tag in VOID or tag in INLINE and tag != "a" or tag == "html":
            continue
        elif found[2]:
            up = here
            while up and up.tag != tag:
                up = up.parent
            if up and up.parent:
                here = up.parent
        else:
            closing = {"p"} if tag != "a" else set()
            closing |= IMPLIED.get(tag, set())
            while here.tag in closing or here.tag == "a" and tag != "a":
                here = here.parent
            node = Node(tag, here, found[4])
            here.children.append(node)
            here.parts.append(node)
            nodes.append(node)
            here = node
    if last < len(page):
        here.parts.append(page[last:])
    for node in reversed(nodes):
        for part in node.parts:
            if isinstance(part, str):
                node.text += len(part.strip())
                node.stops += part.count(".") + part.count(",")
        if node.tag == "a":
            node.linked = node.text
        if node.parent:
            up = node.parent
            up.text, up.linked, up.stops = up.text + node.text, up.linked + node.linked, up.stops + node.stops
            up.below += node.below + 1
    return nodes


def describe(nodes: list[Node]) -> np.ndarray:
    """Tag, attribute words (own and inherited), subtree density, depth and sibling statistics."""
    out = np.zeros((len(nodes), FEATURES), dtype=np.float32)
    whole = max(nodes[0].text, 1)
    inherited: dict[int, int] = {}
    places: dict[int, int] = {}
    for row, node in zip(out, nodes):
        if node.tag in TAGS:
            row[TAGS.index(node.tag)] = 1
        up = node.parent
        above = inherited[id(up)] if up else 0
        inherited[id(node)] = above | node.hints
        for i in range(len(HINTS)):
            row[len(TAGS) + i] = node.hints >> i & 1
            row[len(TAGS) + len(HINTS) + i] = above >> i & 1
        place = places[id(up)] = places.get(id(up), -1) + 1
        siblings = up.children if up else [node]
        row[-12:] = (node.depth, np.log1p(node.text), node.linked / max(node.text, 1), node.text / (node.below + 1),
                     np.log1p(node.below), node.stops / max(node.text, 1) * 20, node.text / whole, len(siblings),
                     place / len(siblings), node.text / max(up.text, 1) if up else 1,
                     up.linked / max(up.text, 1) if up else 0, up.below if up else 0)
    return out


class BoostedTrees:
    """Logistic gradient boosting with small symmetric trees on quantile thresholds."""

    def __init__(self, rounds: int = 60, depth: int = 4, rate: float = 0.3):
        self.rounds, self.depth, self.rate, self.trees = rounds, depth, rate, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        tests = [(f, t) for f in range(x.shape[1]) for t in np.unique(np.quantile(x[:, f], np.linspace(0.04, 0.96, 12)))]
        passed = np.stack([x[:, f] > t for f, t in tests]).astype(np.int64)
        total = np.zeros(len(y))
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-total))
            slope, bend = y - p, p * (1 - p)
            leaf, chosen = np.zeros(len(y), dtype=np.int64), []
            for level in range(self.depth):
                gains = np.empty(len(tests))
                for i, side in enumerate(passed):
                    at = leaf * 2 + side
                    g, h = (np.bincount(at, weights=w, minlength=2 << level) for w in (slope, bend))
                    gains[i] = (g * g / (h + 1)).sum()
                best = int(gains.argmax())
                chosen.append(tests[best])
                leaf = leaf * 2 + passed[best]
            g, h = (np.bincount(leaf, weights=w, minlength=1 << self.depth) for w in (slope, bend))
            values = self.rate * g / (h + 1)
            total += values[leaf]
            self.trees.append((chosen, values))
        return self

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for tests, values in self.trees:
            leaf = np.zeros(len(x), dtype=np.int64)
            for f, t in tests:
                leaf = leaf * 2 + (x[:, f] > t)
            total += values[leaf]
        return total


def example_page(draw: random.Random) -> str:
    """A made-up page to learn from; elements of the main text carry ``data-main``."""
    words = lambda a, b: " ".join("".join(draw.choices("aeiourstnl", k=draw.randint(2, 9))) for _ in range(draw.randint(a, b)))
    prose = lambda a, b: ". ".join(words(4, 14).capitalize() for _ in range(draw.randint(a, b))) + "."
    pick, own = draw.choice, " data-main=1"
    links = lambda: "<ul>" + "".join(f"<li><a href=x>{words(1, 3)}</a></li>" for _ in range(draw.randint(2, 12))) + "</ul>"
    named = lambda kind, inner: f'<{pick(["div", "section", "div"])} {pick(["class", "id"])}="{pick(HINTS[kind].split())}">{inner}</div></section>'
    clutter = [
        lambda: f"<nav>{links()}</nav>", lambda: named(1, links()), lambda: named(0, pick(["", "<p>"]) + prose(1, 3)),
        lambda: f"<aside>{pick([links, lambda: '<p>' + prose(1, 4)])()}</aside>", lambda: named(4, links() + f"<p>{prose(1, 3)}</p>"),
        lambda: named(5, "".join(f"<div class=comment><p>{prose(1, 4)}</p></div>" for _ in range(draw.randint(1, 6)))),
        lambda: named(6, f"<p>{prose(1, 2)}</p>"), lambda: f"<form><label>{words(1, 3)}</label><button>{words(1, 2)}</button></form>"]
    short = draw.random() < 0.25  # an article of a few words a block
    brief = lambda: f"<p{own}>{words(1, 4).capitalize()}{pick(['.', '.', ''])}</p>"
    table = lambda: f"<table{own}>" + "".join(
        f"<tr{own}><th{own}>{words(1, 2)}</th><td{own}>{draw.randint(1, 9999)}</td></tr>"
        for _ in range(draw.randint(2, 6))) + "</table>"
    blocks = [f"<h1{own}>{words(1, 3) if short else words(3, 10)}</h1>"]
    for _ in range(draw.choice([1, 1, 2, 3] if short else [1, 2, 3, 6, 12, 25])):
        if draw.random() < (0.8 if short else 0.04):
            blocks.append(brief())
            continue
        if draw.random() < 0.06:
            blocks.append(table())
            continue
        kind = draw.random()
        blocks.append(f"<p{own}>{prose(1, draw.choice([1, 2, 8]))}{pick(['</p>', '</p>', ''])}" if kind < 0.8 else f"<h2{own}>{words(1, 8)}</h2>"
                      if kind < 0.87 else f"<ul{own}>" + f"<li{own}>{words(2, 14)}</li>" * draw.randint(2, 6) + "</ul>"
                      if kind < 0.94 else f"<blockquote{own}><p{own}>{prose(1, 3)}</p></blockquote>")
        if draw.random() < 0.05:
            blocks.append(pick(clutter)())
    if draw.random() < 0.2:
        blocks.append(clutter[5]())
    tag, hint = pick([("article", ""), ("article", ""), ("main", ""), ("div", f' class="{pick(HINTS[7].split())}"'), ("div", "")])
    body = f"<{tag}{hint}{own}>{''.join(blocks)}</{tag}>"
    if draw.random() < 0.3:
        body = f"<div id={pick(['page', 'wrapper', 'content'])}{own}>{body}{pick(clutter)() if draw.random() < 0.4 else ''}</div>"
    before = "".join(pick(clutter)() for _ in range(draw.randint(0, 3)))
    after = "".join(pick(clutter)() for _ in range(draw.randint(0, 3)))
    head = pick(["", f"<header><a href=x>{words(1, 3)}</a><p>{words(1, 8)}</p></header>", named(3, words(1, 4))])
    foot = pick(["", f"<footer>&copy; {prose(1, 2)}</footer>", f"<footer><p>{words(2, 12)}</p>{links()}</footer>", named(2, prose(1, 2))])
    return f"<html><body{own}>{head}{before}{body}{after}{foot}</body></html>"


@functools.lru_cache(maxsize=1)
def node_model(pages: int = 500, seed: int = 11) -> BoostedTrees:
    """Trees fitted to ``pages`` made-up pages; the same for the same arguments."""
    draw = random.Random(seed)
    parsed = [parse(example_page(draw)) for _ in range(pages)]
    return BoostedTrees().fit(np.concatenate([describe(nodes)[1:] for nodes in parsed]),
                              np.array([node.label for nodes in parsed for node in nodes[1:]], dtype=float))


def decode(nodes: list[Node], odds: np.ndarray) -> str:
    """The text of the most likely set of main nodes that is closed upwards.

    A node is either dropped with all below it, or kept while its children choose; so nothing
    inside a dropped node is ever main text. Links follow their block.
    """
    index = {id(node): i for i, node in enumerate(nodes)}
    keep, drop = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    link = np.array([node.tag == "a" for node in nodes])
    keep[link] = drop[link] = 0
    keep[0] = 0
    for i in range(len(nodes) - 1, 0, -1):
        up = index[id(nodes[i].parent)]
        keep[up] += max(keep[i], drop[i])
        drop[up] += drop[i]
    blocks: list[list[str]] = [[]]
    stack = [(iter(nodes[0].parts), False)]
    while stack:
        parts, is_link = stack[-1]
        part = next(parts, None)
        if part is None:
            stack.pop()
            if not is_link:
                blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif link[i := index[id(part)]] or keep[i] > drop[i]:
            if not link[i]:
                blocks.append([])
            stack.append((iter(part.parts), link[i]))
    texts = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n\n".join(text for text in texts if text)


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with ``text`` (the main text of the whole ``html``) and ``n_chars``.

    Blocks follow page order with an empty line between them; white space inside a block is one
    blank. NULL, empty and markup-free pages without main text give an empty string.
    """
    model = node_model()
    rest = pages.drop("text", "n_chars")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches, column, limit=1 << 20):
            parsed = [parse(page or "") for page in part.column(column).to_pylist()]
            ends = np.cumsum([len(nodes) for nodes in parsed])
            odds = np.split(model.log_odds(np.concatenate([describe(nodes) for nodes in parsed])), ends[:-1])
            texts = [decode(nodes, own) for nodes, own in zip(parsed, odds)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                [*part.schema.names, "text", "n_chars"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return rest.mapInArrow(extract, fields + ", text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
