"""Movie cards from stored list pages.

Each stored page is parsed on the executors with the standard library HTML
parser (inside ``mapInPandas``, one Arrow batch of pages at a time).  A small
element tree is built so that nested and unclosed tags resolve the way a
browser-independent parser would: an end tag closes the nearest open element
of that name, script and style bodies are text, and void elements never nest.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.runtime import cut_lineage, rows_per_batch, ship_package

#: Pages that a Python worker holds at a time.
PAGES_AT_ONCE = 32

CARD_CLASS = "lister-item mode-detail"
YEAR_CLASS = "lister-item-year text-muted unbold"
RATING_CLASS = "ipl-rating-star small"

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

CARD_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("genre_text", T.StringType()),
        T.StructField("year_text", T.StringType()),
        T.StructField("runtime_text", T.StringType()),
        T.StructField("rating_text", T.StringType()),
        T.StructField("metascore_text", T.StringType()),
        T.StructField("votes_text", T.StringType()),
        T.StructField("description_text", T.StringType()),
    ]
)


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def text(self) -> str:
        out = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def iter(self):
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, _Node):
                yield node
                stack.extend(reversed(node.children))

    def find(self, tag, pred=None):
        for n in self.iter():
            if n.tag == tag and (pred is None or pred(n)):
                return n
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in _VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(_Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def _has_class(node, name):
    return name in node.attrs.get("class", "").split()


def _class_is(node, value):
    return node.attrs.get("class") == value


def parse_cards(html: str | None) -> list[dict]:
    """Raw text fields of every card of one page, in document order."""
    if not html:
        return []
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    cards = []
    for card in builder.root.iter():
        if card.tag != "div" or not _class_is(card, CARD_CLASS):
            continue
        h3 = card.find("h3")
        link = h3.find("a") if h3 is not None else None
        first_p = card.find("p")
        genre = first_p.find("span", lambda n: _has_class(n, "genre")) if first_p is not None else None
        runtime = first_p.find("span", lambda n: _has_class(n, "runtime")) if first_p is not None else None
        year = card.find("span", lambda n: _class_is(n, YEAR_CLASS))
        rating = card.find("div", lambda n: _class_is(n, RATING_CLASS))
        meta = card.find("span", lambda n: _has_class(n, "metascore"))
        votes = card.find("span", lambda n: n.attrs.get("name") == "nv")
        desc = card.find("p", lambda n: n.attrs.get("class", "").strip() == "")
        cards.append(
            {
                "name": link.text() if link is not None else None,
                "genre_text": genre.text() if genre is not None else None,
                "year_text": year.text() if year is not None else None,
                "runtime_text": runtime.text() if runtime is not None else None,
                "rating_text": rating.text() if rating is not None else None,
                "metascore_text": meta.text() if meta is not None else None,
                "votes_text": votes.text() if votes is not None else None,
                "description_text": desc.text() if desc is not None else None,
            }
        )
    return cards


def _cards_batches(batches):
    for pdf in batches:
        rows = []
        for page_id, url, html in zip(pdf["page_id"], pdf["url"], pdf["html"]):
            for pos, card in enumerate(parse_cards(html)):
                rows.append({"page_id": int(page_id), "url": url, "pos": pos, **card})
        if rows:
            yield pd.DataFrame(rows, columns=[f.name for f in CARD_SCHEMA.fields])


def extract_cards(pages: DataFrame) -> DataFrame:
    """One row of raw card texts per card of ``pages(page_id, url, html)``, parsed at once."""
    ship_package(pages.sparkSession)
    with rows_per_batch(pages.sparkSession, PAGES_AT_ONCE):
        return cut_lineage(pages.select("page_id", "url", "html").mapInPandas(_cards_batches, CARD_SCHEMA))
