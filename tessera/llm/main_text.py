"""Main text of web pages by minimum cut.

A page is cut into text blocks.  A small classifier (element names, class and id
words, link share, length) prices each block: what it costs to call it
boilerplate, or to call it content.  Neighbouring blocks are tied to each other,
stronger the closer they stand in the DOM.  The minimum cut of that graph is the
cheapest labelling of the page as a whole: a line of links between two paragraphs
stays with them, and a stray word between two link lists goes with those.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.runtime import ship_package

#: Elements that stand on lines of their own, so their text is a block.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
#: Elements whose text readers never see, or which only hold controls.
UNSEEN = frozenset("button canvas head iframe noscript object option script select style svg template textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE = frozenset("aside dialog footer form menu nav".split())
#: Words in class, id and role that name parts around the main text.
AROUND = frozenset("""ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment
comments complementary consent contentinfo cookie cookies discussion disqus feedback footer form gdpr login menu menubar modal
nav navbar navigation newsletter notice notification pager pagination popup promo promoted promotion recommended related replies
reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split())
#: Words that name the main text.  The last known word of a name decides: "post-comments" are comments.
INSIDE = frozenset("article content entry main post story text".split())
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
#: Elements that may stand in a head; any other start tag ends a head without an end tag.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Start tags that end an open element of these names, whose end tags may be left out.
ENDED_BY = {"p": ("p",), "li": ("li",), "option": ("option",), "optgroup": ("option", "optgroup")}
AROUND_COST, INSIDE_GAIN = 8.0, 4.0
#: What it costs to label two blocks differently, were no element between them.
TIE = 3.0


@dataclass
class Block:
    """Text of one block, where it stands, and what the elements around it say (positive: content)."""

    parent: int  # the element around the block's own one
    apart: int  # elements to leave and enter on the way from the block before
    hint: float
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, int, float, bool]] = []  # name, id, hint, inside an article
        self._count: Counter[str] = Counter()  # open elements by name
        self._around: list[int] = []  # ids of the open elements that make blocks
        self._depth, self._lowest = 0, 0  # of the last block, and the least since then
        self._next, self._unseen, self._links, self._new = 0, 0, 0, True

    def _hint(self, tag: str, attrs: list[tuple[str, str | None]], hint: float, inside: bool) -> tuple[float, bool]:
        named = {k: v or "" for k, v in attrs}
        names = [n for k in ("class", "id", "role") for n in named.get(k, "").split()] + [named.get("aria-label", "")]
        parts = [[w.lower() for w in NAME_WORD.findall(name)] for name in names]
        words = {w for name in parts for w in name}
        last = {next((w for w in reversed(name) if w in AROUND or w in INSIDE), "") for name in parts}
        if tag in ("html", "body"):
            return hint, inside
        hidden = "hidden" in named or re.search(r"display:\s*none", named.get("style", "")) is not None
        header = (tag == "header" or words & {"header", "masthead", "topbar"}) and not inside
        if tag in BOILERPLATE or hidden or header or last & AROUND and not last & INSIDE:
            return hint - AROUND_COST, inside
        if tag in ("article", "main") or words & {"article", "main"}:
            return hint + (0 if inside else INSIDE_GAIN), True
        return hint, inside

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._open and self._open[-1][0] == "head" and tag not in IN_HEAD:
            self._close()
        if tag == "br":
            self.handle_data(" ")
        if tag in BLOCKS:
            self._new = True
        if tag in VOID:
            return
        while self._open and self._open[-1][0] in ENDED_BY.get(tag, ()):
            self._close()
        _, _, hint, inside = self._open[-1] if self._open else ("", 0, 0.0, False)
        if tag in BLOCKS:
            hint, inside = self._hint(tag, attrs, hint, inside)
        self._next += 1
        self._open.append((tag, self._next, hint, inside))
        if tag in BLOCKS:
            self._around.append(self._next)
        self._count[tag] += 1
        self._unseen += tag in UNSEEN
        self._links += tag == "a"

    def _close(self) -> None:
        tag = self._open.pop()[0]
        if tag in BLOCKS:
            self._around.pop()
            self._lowest = min(self._lowest, len(self._around))
        self._count[tag] -= 1
        self._unseen -= tag in UNSEEN
        self._links -= tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._new = True
        if self._count[tag]:
            while self._open[-1][0] != tag:
                self._close()
            self._close()

    def handle_data(self, data: str) -> None:
        if self._unseen:
            return
        if self._new:
            if not data.strip():
                return
            depth = len(self._around)
            self.blocks.append(Block(self._around[-2] if depth > 1 else 0, self._depth + depth - 2 * self._lowest,
                                     self._open[-1][2] if self._open else 0.0))
            self._depth = self._lowest = depth
            self._new = False
        self.blocks[-1].parts.append(data)
        if self._links:
            self.blocks[-1].linked += len(data)


def parse_blocks(html: str) -> list[Block]:
    """Visible text blocks in page order; broken markup is read as far as it makes sense."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    for block in parser.blocks:
        block.text = " ".join("".join(block.parts).split())
    return [b for b in parser.blocks if b.text]


def preference(block: Block) -> float:
    """Positive: what it costs to call the block boilerplate; negative: to call it content."""
    words = block.text.count(" ") + 1
    linked = min(1.0, block.linked / len(block.text))
    return block.hint + 1.0 + min(words / 8, 3.0) - 6 * linked


def minimum_cut(prefer: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for the nodes on the content side of a minimum cut; ties go to boilerplate.

    A positive preference is an arc from the content terminal, a negative one an
    arc to the other.  Flow goes along shortest paths from nodes with a surplus
    to nodes with a lack; what a surplus still reaches in the end is content.
    """
    left = list(prefer)
    room: list[dict[int, float]] = [{} for _ in prefer]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    content = [False] * len(prefer)
    for start in range(len(prefer)):
        while left[start] > 1e-9 and not content[start]:
            came, queue, end = {start: start}, deque([start]), -1
            while queue and end < 0:
                u = queue.popleft()
                for v, free in room[u].items():
                    if free > 1e-9 and v not in came and not content[v]:
                        came[v] = u
                        if left[v] < -1e-9:
                            end = v
                            break
                        queue.append(v)
            if end < 0:  # nothing it reaches can take more: all of it stays content
                for v in came:
                    content[v] = True
                break
            path, v = [], end
            while v != start:
                path.append((came[v], v))
                v = came[v]
            amount = min(left[start], -left[end], *(room[u][v] for u, v in path))
            left[start] -= amount
            left[end] += amount
            for u, v in path:
                room[u][v] -= amount
                room[v][u] += amount
    return content


def main_text(html: str | None) -> str:
    """The page's main text, blocks joined by one space; empty for null, empty or text-free pages."""
    blocks = parse_blocks(html) if html else []
    edges = [(i - 1, i, TIE / (1 + b.apart)) for i, b in enumerate(blocks) if i]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):  # the previous child of the same element, however much stands between
        if last.get(block.parent, i) < i - 1:
            edges.append((last[block.parent], i, TIE / 6))
        last[block.parent] = i
    content = minimum_cut([preference(b) for b in blocks], edges)
    return " ".join(b.text for b, keep in zip(blocks, content, strict=True) if keep)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "main_text") -> DataFrame:
    """``pages`` with the main text of every row; other columns pass through.

    Null and empty pages, and pages without text, get an empty text.  Repeated
    rows stay.  A column already named ``text_col`` is replaced.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None).astype(object)

    return pages.withColumn(text_col, texts(F.col(html_col)))


def run_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", F.col("main_text").alias("text"),
                                           F.char_length("main_text").cast("long").alias("n_chars"))
