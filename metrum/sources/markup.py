"""The readable text of web pages.

A page is parsed by the standard library, one row at a time in Arrow batches, as no
Spark function reads markup with open elements and entities.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

# Tags that end a line wherever they open or close.
LINE_TAGS = frozenset("article p br div li blockquote h1 h2 h3 h4 h5 h6".split())
SILENT_TAGS = frozenset(("script", "style"))


class _Reader(HTMLParser):
    """Collects the text of the article elements and that of the body."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.article: list[str] = []
        self.body: list[str] = []
        self.articles = 0
        self.found_article = self.silent = False
        self.in_body = True  # of a page without a body tag, all but the head counts

    def _write(self, text: str) -> None:
        if self.articles:
            self.article.append(text)
        if self.in_body:
            self.body.append(text)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "article":
            self.found_article = True
            self.articles += 1
        elif tag == "head":
            self.in_body = False
        elif tag == "body":
            self.in_body, self.body = True, []
        self.silent = self.silent or tag in SILENT_TAGS
        if tag in LINE_TAGS:
            self._write("\n")

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in SILENT_TAGS:  # a slash does not close an element of a page
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in LINE_TAGS:
            self._write("\n")
        if tag == "article":
            self.articles = max(0, self.articles - 1)
        elif tag in ("head", "body"):
            self.in_body = tag == "head"
        elif tag in SILENT_TAGS:
            self.silent = False

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self._write(data.replace("\r", " ").replace("\n", " "))


def page_text(html: str) -> str:
    """The lines inside the article elements of a page, or inside its body if it has none.

    An element left open runs to the page's end.  Line breaks of the source are
    spaces, and lines of only white space are dropped.
    """
    reader = _Reader()
    reader.feed(html)
    if not reader.rawdata.startswith("<!--"):  # a comment left open hides the rest of the page
        reader.close()
    text = "".join(reader.article if reader.found_article else reader.body)
    return "\n".join(line for line in text.split("\n") if line.strip())


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` of every page; a page without markup (null) has no row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = pa.array([page_text(html.as_py()) for html in b["html"]], pa.string())
            yield pa.record_batch([b["page_id"], b["url"], texts], ["page_id", "url", "text"])

    rows = pages.where("html is not null").selectExpr("cast(page_id as long) page_id", "url", "html")
    return rows.mapInArrow(read, "page_id bigint, url string, text string")
