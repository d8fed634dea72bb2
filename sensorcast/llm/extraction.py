"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Their DOM trees are aligned by simple
tree matching into one outline per host: parts that read the same on every
page belong to the template, parts that vary are slots.  The container that
holds most of the varying text is the host's content region, and its text is
what a page gives, without menus, adverts, forms and the like inside it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import stored
from sensorcast.llm.urls import host_of
from sensorcast.operators.modelling import ship_package

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer "
             "form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
CONTAINERS = set("article body center div html main section table tbody td tr".split())
# Elements that never hold the article, and words in class, id and role that say the same.
SKIPPED = set("aside audio button canvas dialog footer form head iframe input menu nav noscript object script select style "
              "svg template textarea title video".split())
SKIPPED_NAMES = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
                    "contentinfo cookie cookies consent disqus footer menu modal nav navbar navigation newsletter notice "
                    "popup promo related replies responses share sharing sidebar social sponsor sponsored subscribe toolbar "
                    "widget".split())
# Words that may stand beside those in a compound name such as "site-footer".
PLACE_NAMES = set("area bar block bottom box container content inner item items left links list main outer page panel post primary "
                  "reader right secondary section site slot text top unit user wrap wrapper".split())
# What holds the article is never hidden by its names.
NEVER_HIDDEN = {"html", "body", "main", "article"}
# An element that starts one of these ends an open one of the second kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>|"
                   r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@lru_cache(100_000)
def names_hide(names: str) -> bool:
    """Whether a whole name says that an element is no part of the article; "share-price" and "no-sidebar" do not."""
    parts = [set(re.split("[-_]+", name.strip("-_"))) for name in names.split()]
    return any(p & SKIPPED_NAMES and p <= SKIPPED_NAMES | PLACE_NAMES for p in parts)


class Node:
    """An element: its tag, the names it carries, and its texts and elements in order."""
    __slots__ = ("tag", "names", "items", "hidden")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.items = tag, []
        self.names = " ".join(next(filter(None, m), "") for m in NAMED.findall(attributes)).lower() if "=" in attributes else ""
        self.hidden = tag in SKIPPED or tag not in NEVER_HIDDEN and names_hide(self.names)


def parse(html: str) -> Node:
    """The page as a tree; unclosed and stray tags are mended the way browsers do in the common cases."""
    root = Node("html")
    open_nodes = [root]
    at = 0
    while m := TOKEN.search(html, at):
        if m.start() > at:
            open_nodes[-1].items.append(html[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            for i in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[i].tag == tag:
                    del open_nodes[i:]
                    break
            continue
        if tag in ("html", "body") and any(n.tag == tag for n in open_nodes):
            continue
        if tag in BLOCKS:
            ended = CLOSES.get(tag, set()) | {"p"}
            for i in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[i].tag in ended:
                    del open_nodes[i:]
                    break
                if open_nodes[i].tag in CONTAINERS or open_nodes[i].tag in ("ul", "ol", "dl"):
                    break
        node = Node(tag, m[3])
        open_nodes[-1].items.append(node)
        if tag in ("script", "style", "textarea", "title"):
            end = re.compile(f"</{tag}", re.I).search(html, at)
            node.items.append(html[at:end.start() if end else len(html)])
            at = end.start() if end else len(html)
            open_nodes.append(node)
        elif tag not in VOID and not m[3].endswith("/"):
            open_nodes.append(node)
    open_nodes[-1].items.append(html[at:])
    return root


# An outline node: [label, text digest or None if it varies, characters, pages, children].
LABEL, TEXT, CHARS, PAGES, KIDS = range(5)


def outline(nodes: list[Node]) -> list:
    """The outline of an element, or of adjacent elements of one kind, which count as one repeated slot."""
    items = [item for node in nodes for item in node.items]
    text = " ".join(" ".join(x for x in items if isinstance(x, str)).split())
    kids: list[list[Node]] = []
    for node in (x for x in items if isinstance(x, Node) and not x.hidden):
        if kids and (kids[-1][0].tag, kids[-1][0].names) == (node.tag, node.names):
            kids[-1].append(node)
        else:
            kids.append([node])
    return [f"{nodes[0].tag} {nodes[0].names}", crc32(text.encode("utf-8", "replace")), len(text), 1,
            [outline(group) for group in kids]]


def match(a: list, b: list) -> int:
    """Simple tree matching: the most nodes that two outlines share in order, with equal labels."""
    return 0 if a[LABEL] != b[LABEL] else 1 + (align(a[KIDS], b[KIDS])[0] if a[KIDS] and b[KIDS] else 0)


def align(a: list, b: list) -> tuple[int, list[tuple[int, int]]]:
    """The best ordered pairing of two lists of outlines: its size and the pairs of places."""
    if [x[LABEL] for x in a] == [y[LABEL] for y in b] and len({x[LABEL] for x in a}) == len(a):
        return sum(match(x, y) for x, y in zip(a, b)), [(i, i) for i in range(len(a))]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    gain = [[match(x, y) for y in b] for x in a]
    for i in range(len(a)):
        for j in range(len(b)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + gain[i][j])
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return best[-1][-1], pairs[::-1]


def merge(a: list, b: list) -> list:
    """One outline of all pages of both: texts that differ become varying, unmatched children stay as optional."""
    kids, i, j = [], 0, 0
    for x, y in [*align(a[KIDS], b[KIDS])[1], (len(a[KIDS]), len(b[KIDS]))]:
        for kid in (*a[KIDS][i:x], *b[KIDS][j:y]):
            # The same optional part in both orders must not pile up.
            twin = next((k for k, other in enumerate(kids) if other[LABEL] == kid[LABEL]), None)
            if twin is None:
                kids.append(kid)
            else:
                kids[twin] = merge(kids[twin], kid)
        if x < len(a[KIDS]) and y < len(b[KIDS]):
            kids.append(merge(a[KIDS][x], b[KIDS][y]))
        i, j = x + 1, y + 1
    return [a[LABEL], a[TEXT] if a[TEXT] == b[TEXT] else None, a[CHARS] + b[CHARS], a[PAGES] + b[PAGES], kids]


def slot_text(node: list) -> int:
    """Characters in the varying slots of an outline; on a single page everything varies."""
    own = node[CHARS] if node[TEXT] is None or node[PAGES] == 1 else 0
    return own + sum(map(slot_text, node[KIDS]))


def content_region(wrapper: list) -> list[str]:
    """Labels from the root down to the container that holds most of the varying text.

    An article or main element with text is taken whole.
    """
    path, node = [wrapper[LABEL]], wrapper
    while not node[LABEL].startswith(("article ", "main ")):
        kids = [k for k in node[KIDS] if k[LABEL].split(" ")[0] in CONTAINERS]
        best = max(kids, key=slot_text, default=None)
        if best is None or 2 * slot_text(best) <= slot_text(node):
            best = next((k for k in kids if k[LABEL].startswith(("article ", "main "))), None)
            if best is None:
                break
        path.append(best[LABEL])
        node = best
    return path


def template_texts(wrapper: list, region: list[str]) -> list[int]:
    """Digests of the region's texts that all of three or more pages share; none for an article or main element."""
    node = wrapper
    for label in region[1:]:
        node = next(k for k in node[KIDS] if k[LABEL] == label)
    if region[-1].startswith(("article ", "main ")):
        return []
    found, todo = [], [node]
    while todo:
        node = todo.pop()
        if node[TEXT] is not None and node[PAGES] >= 3 and node[CHARS]:
            found.append(node[TEXT])
        todo += node[KIDS]
    return found


def main_text(html: str | None, region: list[str], template: list[int]) -> str:
    """The text of the page's content region: one line for each block, white space as single spaces.

    A page without the region gives the text of its own largest container.
    """
    root = parse(html or "")

    def locate(path: list[str]) -> list[Node]:
        level = [root]
        for label in path[1:]:
            level = [x for n in level for x in n.items
                     if isinstance(x, Node) and not x.hidden and f"{x.tag} {x.names}" == label]
        return level

    # An empty path, or one that this page lacks, is replaced by the page's own.
    nodes = locate(region) if region else []
    if not nodes:
        nodes, template = locate(content_region(outline([root]))), []
    known = set(template)
    lines, line = [], []

    def end() -> None:
        text = " ".join(unescape("".join(line)).split())
        if text and not (known and crc32(text.encode("utf-8", "replace")) in known):
            lines.append(text)
        line.clear()

    todo: list = [x for n in reversed(nodes) for x in (None, *reversed(n.items))]
    while todo:
        item = todo.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            line.append(item)
        elif item.tag == "br":
            line.append(" ")
        elif not item.hidden:
            if item.tag in BLOCKS:
                end()
                todo.append(None)
            todo.extend(reversed(item.items))
    end()
    return "\n".join(lines)


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, region, template)`` from ``(host, html)``, one row per host.

    Every task folds its pages into one outline per host, so a host with a
    third of all pages sends only as many outlines as there are tasks; these
    are merged in two steps.
    """
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, list] = {}
        for batch in batches:
            for host, html in zip(batch["host"], batch["html"]):
                page = outline([parse(html or "")])
                wrappers[host] = merge(wrappers[host], page) if host in wrappers else page
            if len(wrappers) > 10_000:
                yield pd.DataFrame({"host": list(wrappers), "wrapper": [json.dumps(w) for w in wrappers.values()]})
                wrappers = {}
        yield pd.DataFrame({"host": list(wrappers), "wrapper": [json.dumps(w) for w in wrappers.values()]}, dtype=object)

    def combine(rows: pd.DataFrame) -> list:
        wrapper = None
        for text in rows["wrapper"].sort_values():
            wrapper = merge(wrapper, json.loads(text)) if wrapper else json.loads(text)
        return wrapper

    def some(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [key[0]], "wrapper": [json.dumps(combine(rows))]})

    def finish(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        wrapper = combine(rows)
        region = content_region(wrapper)
        return pd.DataFrame({"host": [key[0]], "region": [region], "template": [template_texts(wrapper, region)]})

    folded = pages.mapInPandas(fold, "host string, wrapper string")
    part = F.pmod(F.xxhash64("wrapper"), F.lit(64)).alias("part")
    return folded.groupBy("host", part).applyInPandas(some, "host string, wrapper string").groupBy("host").applyInPandas(
        finish, "host string, region array<string>, template array<bigint>")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``.

    Null and empty html give an empty text.  Pages without a host in their url
    share one wrapper.  Repeated rows give repeated results.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        host_of(F.col(url_col)).alias("host"))
    wrappers = stored(induce_wrappers(rows.select("host", "html")), "wrappers")

    @F.pandas_udf("string")
    def text(html: pd.Series, region: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, list(r) if r is not None else [], list(t) if t is not None else [])
                          for h, r, t in zip(html, region, template)], dtype=object)

    return rows.join(wrappers, "host", "left").select("page_id", "url", text("html", "region", "template").alias("text")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
