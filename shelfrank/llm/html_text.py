"""Main text of web pages, by boosted trees over the nodes of each page.

A page becomes a tree of its block elements. Trees learnt from pages whose
markup names its parts (``article``, ``nav`` and so on), and from variations of
those pages, score each node. A decoder picks the best set of nodes in which
none is kept without its parent.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.boosted_trees import Tree, fit_trees, log_odds
from shelfrank.session import ship_package

#: Most pages that are learnt from, chosen by a hash of their id.
SAMPLE_PAGES = 1_000
#: Longer pages are not learnt from, so that the sample fits in memory.
SAMPLE_PAGE_BYTES = 100_000
#: Varied versions of each page that is learnt from.
VERSIONS = 3
#: Most class, id and role names that the trees see one by one.
KNOWN_NAMES = 32

#: Elements without text of the page; they go with all they hold.
_UNSEEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|canvas|title|textarea|select|button)\b"
    r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>",
    re.S | re.I,
)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>")
_MARKS = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_MARK_WORDS = re.compile(r"[a-z]+")
#: Elements that stand inside a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q ruby rt rp s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base col embed hr link meta param source track".split())
#: Its end may be left out. All it can hold is unseen or void, so other content is the body's.
_HEAD = "head"
#: Elements that end when the next of their kind begins, up to the container that may hold both.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
_MAIN_TAGS = frozenset(("article", "main"))
_OTHER_TAGS = frozenset(("nav", "footer", "aside", "form", "dialog", "menu"))
#: Words in class, id and role attributes that hint at main text, at comments, and at other parts of a page.
_MAIN_WORDS = frozenset("article articlebody content entry main post story".split())
_COMMENT_WORDS = frozenset("comment comments discussion disqus replies reply respond responses".split())
_OTHER_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs consent cookie copyright dropdown footer header "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted "
    "recommended related search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar "
    "widget".split()
)
#: Words that say nothing about what an element holds.
_FRAME_WORDS = frozenset("area block body box container group inner list section site thread wrap wrapper".split())
_HINTS = (_MAIN_WORDS, _COMMENT_WORDS, _OTHER_WORDS)
_PLAIN_WORDS = _FRAME_WORDS.union(*_HINTS)


class Page(NamedTuple):
    """Block elements in page order, and the blocks of text between them.

    ``names`` holds the names in the elements' attributes.
    """

    parents: list[int]
    tags: list[str]
    names: dict[int, set[str]]
    blocks: list[tuple[int, str, int]]


def parse(html: str) -> Page:
    """Read a page as browsers do where markup is incomplete.

    Each block is its node, its text with references decoded and white space
    made single blanks, and its characters inside links.
    """
    parents, tags = [-1], ["#page"]
    blocks: list[tuple[int, str, int]] = []
    names: dict[int, set[str]] = {}
    stack, linked, line, links = [0], 0, [], 0
    parts = _TAG.split(_UNSEEN.sub(" ", html))

    def end_line() -> None:
        nonlocal line, links
        if line:
            text = " ".join(unescape("".join(line)).split())
            if text:
                blocks.append((stack[-1], text, links))
            line, links = [], 0

    for i in range(0, len(parts), 4):
        if parts[i]:
            line.append(parts[i])
            links += len(parts[i]) if linked else 0
        if i + 1 >= len(parts):
            break
        closing, tag, attributes = parts[i + 1], parts[i + 2].lower(), parts[i + 3]
        if tag in _INLINE:
            if tag == "a":
                linked = 0 if closing else 1
            elif tag == "br":
                line.append(" ")
            continue
        end_line()
        if tag in _VOID or tag == _HEAD:
            continue
        if closing:
            for at in range(len(stack) - 1, 0, -1):
                if tags[stack[at]] == tag:
                    del stack[at:]
                    break
            continue
        if tags[stack[-1]] == "p":
            stack.pop()
        ends, within = _CLOSES.get(tag, ((), ()))
        for at in range(len(stack) - 1, 0, -1) if ends else ():
            if tags[stack[at]] in within:
                break
            if tags[stack[at]] in ends:
                del stack[at:]
                break
        if "=" in attributes:
            for values in _MARKS.findall(attributes):
                names.setdefault(len(tags), set()).update("".join(values).lower().split())
        parents.append(stack[-1])
        tags.append(tag)
        stack.append(len(tags) - 1)
    end_line()
    return Page(parents, tags, names, blocks)


_KINDS = {t: i for i, ts in enumerate(("p blockquote pre", "h1 h2 h3 h4 h5 h6", "li dt dd td th", "div section"), 1) for t in ts.split()}


@lru_cache(100_000)
def _hints(name: str) -> tuple[int, ...]:
    """How far a name hints at main text, comments and other parts.

    2: by all its words, as in ``comment-list``; 1: by one among unrelated
    words, as in ``market-share``; 0: not at all.
    """
    words = _MARK_WORDS.findall(name)
    strength = 2 if _PLAIN_WORDS.issuperset(words) else 1
    return tuple(0 if hint.isdisjoint(words) else strength for hint in _HINTS)


def _inherited(page: Page, chars: np.ndarray) -> np.ndarray:
    """For each node, what its tag and names and those around it say.

    Columns: 1 inside main text by tag, -1 inside another part by tag; then the
    strongest hint at main text, comments and other parts. What stands around
    the article with the most text (``comments-open``) says nothing about it,
    and names of the whole page say nothing about its parts.
    """
    rows = [(0, 0, 0, 0)]
    top = max((i for i, tag in enumerate(page.tags) if tag in _MAIN_TAGS), key=lambda i: chars[i], default=0)
    for i in range(1, len(page.tags)):
        tag = page.tags[i]
        by_tag, *hints = rows[page.parents[i]] if i != top else rows[0]
        if by_tag >= 0 and (tag in _OTHER_TAGS or (tag == "header" and not by_tag)):
            by_tag = -1
        elif tag in _MAIN_TAGS and not by_tag:
            by_tag = 1
        if i in page.names and tag not in ("html", "body"):
            hints = map(max, hints, *map(_hints, page.names[i]))
        rows.append((by_tag, *hints))
    return np.array(rows, float)


def node_features(page: Page, known: Sequence[str] = ()) -> np.ndarray:
    """One row for each node: what its subtree, its place and its attributes look like.

    The first four columns are what tags and names say. At the end, a column for
    each of the ``known`` names is 1 inside elements that have it.
    """
    n = len(page.parents)
    parents = np.array(page.parents)
    depth, last, order = np.zeros(n), np.arange(n), np.zeros(n)
    children = np.zeros(n)
    for i in range(1, n):
        p = page.parents[i]
        depth[i] = depth[p] + 1
        order[i] = children[p]
        children[p] += 1
    for i in range(n - 1, 0, -1):
        last[page.parents[i]] = max(last[page.parents[i]], last[i])
    own = np.zeros((n, 4))
    for node, text, links in page.blocks:
        own[node] += (len(text), links, 1, text.count(".") + text.count(","))
    sums = np.concatenate([np.zeros((1, 4)), own.cumsum(axis=0)])
    chars, links, blocks, stops = (sums[last + 1] - sums[:-1]).T
    inside = np.zeros((len(known), n))
    for node, names in page.names.items() if known else ():
        for at, name in enumerate(known):
            if name in names:
                inside[at, node : last[node] + 1] = 1
    size = last - np.arange(n) + 1
    siblings = np.where(parents >= 0, children[parents], 1)
    beside = np.where(parents >= 0, chars[parents], chars[0])
    return np.stack(
        [
            *_inherited(page, chars).T,
            np.log1p(chars),
            chars / size,
            links / np.maximum(chars, 1),
            chars / np.maximum(blocks, 1),
            stops / np.maximum(chars, 1),
            chars / max(chars[0], 1),
            chars / np.maximum(beside, 1),
            depth,
            siblings,
            order / siblings,
            np.array([_KINDS.get(t, 0) for t in page.tags], float),
            *inside,
        ],
        axis=1,
    )


def _says_main(features: np.ndarray) -> np.ndarray:
    """Whether a page's own markup calls each node main text."""
    by_tag, main, comments, other = features.T[:4]
    return (by_tag >= 0) & (by_tag + main > 0) & (comments < 2) & (other < 2)


def _known_nodes(page: Page) -> list[bool]:
    """Nodes that hold main text by the page's own markup, and those around them."""
    wanted = _says_main(node_features(page)).tolist()
    for i in range(len(wanted) - 1, 0, -1):
        if wanted[i]:
            wanted[page.parents[i]] = True
    return wanted


def _insert(page: Page, wanted: list[bool], at: int, more: Page) -> tuple[Page, list[bool]]:
    """The page with the nodes of ``more``, none of them main text, placed before node ``at``."""
    n = len(more.tags)

    def moved(i: int) -> int:
        return i + n if i >= at else i

    parents = [moved(p) for p in page.parents]
    blocks = [(moved(node), *rest) for node, *rest in page.blocks] + more.blocks
    names = {moved(node): found for node, found in page.names.items()} | more.names
    changed = Page(
        parents[:at] + more.parents + parents[at:], page.tags[:at] + more.tags + page.tags[at:], names, sorted(blocks)
    )
    return changed, wanted[:at] + [False] * n + wanted[at:]


def _wrap(page: Page, wanted: list[bool], at: int, name: str) -> tuple[Page, list[bool]]:
    """The page with an element of that name around node ``at``."""
    page, wanted = _insert(page, wanted, at, Page([page.parents[at]], ["section"], {at: {name}}, []))
    page.parents[at + 1] = at
    wanted[at] = wanted[at + 1]
    return page, wanted


def _vary(page: Page, wanted: list[bool], draw: random.Random) -> tuple[Page, list[bool]]:
    """The page as another site might mark it up, most often with readers' comments.

    Parts lose their telling tags and have other names or none; names inside the
    main text may hold a word that usually stands for something else.
    """
    hints = [sorted(words) for words in _HINTS]

    def misleading() -> str:
        unrelated = "".join(draw.choices("abcdefghij", k=6))
        return "-".join(draw.sample([unrelated, draw.choice(draw.choice(hints))], 2))

    def name(kind: int) -> set[str]:
        return {draw.choice([draw.choice(hints[kind]), draw.choice(hints[kind]) + "-list", misleading(), "x"])}

    tags, names = list(page.tags), dict(page.names) if draw.random() < 0.5 else {}
    plain = draw.random() < 0.6
    for i in range(1, len(tags)):
        special = tags[i] in _MAIN_TAGS or tags[i] in _OTHER_TAGS or tags[i] == "header"
        if special and plain:
            tags[i] = draw.choice(("div", "section"))
            names[i] = name(0 if wanted[i] else 2)
        elif wanted[i] and draw.random() < 0.15:
            names[i] = {misleading()}
    texts = [text for node, text, _ in page.blocks if wanted[node]]
    top = next((i for i, tag in enumerate(page.tags) if tag in _MAIN_TAGS), 0)
    page = Page(page.parents, tags, names, page.blocks)
    if not texts or not top:
        return page, wanted
    inner = [i for i in range(top + 1, len(tags)) if wanted[i]]
    if inner and draw.random() < 0.5:
        page, wanted = _wrap(page, wanted, draw.choice(inner), misleading())
    if draw.random() < 0.3:
        page, wanted = _wrap(page, wanted, top, misleading())
        top += 1
    if draw.random() < 0.3:
        return page, wanted
    at = top + 1
    while at < len(page.tags) and page.parents[at] >= top:
        at += 1
    parent = draw.choice((top, page.parents[top]))
    more = Page([parent], [draw.choice(("div", "section", "ol"))], {at: {draw.choice(hints[1])}}, [])
    if draw.random() < 0.3:
        more.names[at] = {draw.choice(hints[1]) + "-" + draw.choice(sorted(_FRAME_WORDS))}
    for _ in range(draw.randint(1, 8)):
        text = draw.choice(texts)[: draw.randint(5, 400)]
        more.parents.extend((at, at + len(more.tags)))
        more.tags.extend((draw.choice(("div", "li")), "p"))
        more.blocks.append((at + len(more.tags) - 1, text, 0))
    return _insert(page, wanted, at, more)


class Model(NamedTuple):
    """Trees, and the names in attributes that they see."""

    trees: list[Tree]
    known: list[str]


def learn(pages: list[str]) -> Model:
    """Trees from the pages whose markup names their main text.

    Each page is shown as it is and in ``VERSIONS`` variations, so that the trees
    also know main text by its shape and by other names. No such page: no trees.
    """
    rows, wanted, draw = [], [], random.Random(1)
    parsed = [page for page in map(parse, pages) if not _MAIN_TAGS.isdisjoint(page.tags)]
    seen = Counter(name for page in parsed for name in set().union(*page.names.values()))
    known = sorted(seen, key=lambda name: (-seen[name], name))[:KNOWN_NAMES]
    for page in parsed:
        nodes = _known_nodes(page)
        for shown, main in [(page, nodes), *(_vary(page, nodes, draw) for _ in range(VERSIONS))]:
            rows.append(node_features(shown, known))
            wanted.append(np.array(main, float))
    return Model(fit_trees(np.concatenate(rows), np.concatenate(wanted)) if rows else [], known)


def keep_nodes(parents: list[int], odds: np.ndarray) -> list[bool]:
    """The set of nodes with the largest sum of log-odds in which every node's parent is kept too."""
    worth = odds.tolist()
    for i in range(len(parents) - 1, 0, -1):
        if worth[i] > 0:
            worth[parents[i]] += worth[i]
    keep = [worth[0] > 0]
    for i in range(1, len(parents)):
        keep.append(keep[parents[i]] and worth[i] > 0)
    return keep


def main_texts(pages: list[str | None], model: Model) -> list[str]:
    """The main text of each page: kept blocks in page order, one a line."""
    parsed = [parse(html or "") for html in pages]
    if not parsed:
        return []
    features = [node_features(page, model.known) for page in parsed]
    table = np.concatenate(features)
    odds = log_odds(model.trees, table) if model.trees else np.where(_says_main(table), 1.0, -0.5)
    out, at = [], 0
    for page in parsed:
        keep = keep_nodes(page.parents, odds[at : at + len(page.parents)])
        at += len(page.parents)
        out.append("\n".join(text for node, text, _ in page.blocks if keep[node]))
    return out


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page in ``pages``.

    Reads ``page_id``, ``url`` and ``html``; returns ``page_id``, ``url``,
    ``text`` and ``n_chars``. Null and empty pages, and pages without main
    text, have an empty text. Repeated rows are learnt from and extracted alike.
    If no page has an ``article`` or ``main`` element, names in attributes decide.
    """
    ship_package(pages.sparkSession)
    short = pages.where(F.octet_length("html").between(1, SAMPLE_PAGE_BYTES))
    sample = short.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    chosen = short.join(F.broadcast(sample), "page_id").select("html")
    model = learn([r.html for r in chosen.limit(2 * SAMPLE_PAGES).collect()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                texts = main_texts(part["html"].to_pylist(), model)
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"],
                )

    narrow = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return narrow.mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet"))
