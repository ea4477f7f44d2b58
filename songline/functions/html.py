"""Lyric text extraction from fetched HTML pages.

Pages are not XML, and a regex cannot balance nested ``div`` elements, so extraction runs the
standard library's lenient ``html.parser`` inside an Arrow-batched pandas UDF on the executors.
The parser keeps only the state it needs: whether it is inside a lyrics container and how many
``div`` elements are open there.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from songline.constants import CONTAINER_ATTR, CONTAINER_TAG, CONTAINER_VALUE

# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements whose content is code, not text.
SKIPPED_ELEMENTS = ("script", "style")


class _ContainerText(HTMLParser):
    """Collects the text nodes inside lyrics containers.

    A text node is a maximal run of character data between two markup items; entity and
    character references are decoded. Comments and script or style content are left out.
    """

    def __init__(self, tag: str, attr: str, value: str, all_containers: bool):
        super().__init__(convert_charrefs=True)
        self.tag = tag
        self.attr = attr
        self.value = value
        self.all_containers = all_containers
        self.depth = 0  # open container-tag elements, counting the container itself
        self.found = False
        self.done = False
        self.skip = 0
        self.nodes: list[str] = []
        self.starts: list[int] = []  # per container, how many nodes stood before it
        self.pending: list[str] = []

    def _flush(self):
        if self.pending:
            self.nodes.append("".join(self.pending))
            self.pending = []

    def handle_starttag(self, tag, attrs):
        self._flush()
        if self.done:
            return
        if self.depth == 0:
            if tag == self.tag and any(k == self.attr and v == self.value for k, v in attrs):
                self.depth = 1
                self.found = True
                self.starts.append(len(self.nodes))
            return
        if tag == self.tag:
            self.depth += 1
        elif tag in SKIPPED_ELEMENTS:
            self.skip += 1

    def handle_startendtag(self, tag, attrs):
        self._flush()
        if self.done:
            return
        if self.depth == 0 and tag == self.tag and any(k == self.attr and v == self.value for k, v in attrs):
            # An empty self-closed container: found, but it holds no text.
            self.found = True
            self.starts.append(len(self.nodes))
            if not self.all_containers:
                self.done = True

    def handle_endtag(self, tag):
        self._flush()
        if self.done or self.depth == 0:
            return
        if tag == self.tag:
            self.depth -= 1
            if self.depth == 0:
                self.skip = 0
                if not self.all_containers:
                    self.done = True
        elif tag in SKIPPED_ELEMENTS and self.skip:
            self.skip -= 1

    def handle_data(self, data):
        if self.depth > 0 and not self.done and not self.skip:
            self.pending.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()

    def parse_marked_section(self, i, report=1):
        """Sections other than CDATA are comments up to the next '>', as browsers read them."""
        if self.rawdata.startswith("<![CDATA[", i):
            return super().parse_marked_section(i, report)
        end = self.rawdata.find(">", i)
        if end < 0:
            return -1
        self._flush()
        return end + 1


def container_text(html: str | None, tag: str = CONTAINER_TAG, attr: str = CONTAINER_ATTR,
                   value: str = CONTAINER_VALUE, sep: str = "\n", all_containers: bool = False) -> str | None:
    """Text of the first (or every) lyrics container of one page; None without a container."""
    if html is None:
        return None
    parser = _parsed(html, tag, attr, value, all_containers)
    if not parser.found:
        return None
    return sep.join(parser.nodes).strip()


def _parsed(html: str, tag: str, attr: str, value: str, all_containers: bool) -> _ContainerText:
    parser = _ContainerText(tag, attr, value, all_containers)
    parser.feed(html)
    parser.close()
    parser._flush()
    return parser


def later_text(html: str | None, tag: str = CONTAINER_TAG, attr: str = CONTAINER_ATTR, value: str = CONTAINER_VALUE,
               sep: str = "\n") -> tuple[int, str]:
    """How many lyrics containers a page has, and the text of all after the first."""
    parser = _parsed(html or "", tag, attr, value, True)
    return len(parser.starts), sep.join(parser.nodes[parser.starts[1]:] if len(parser.starts) > 1 else []).strip()


def page_splits(html) -> Column:
    """Struct column ``(containers, lost_text)`` of what reading only the first container leaves out."""

    @F.pandas_udf("containers int, lost_text string")
    def _split(pages: pd.Series) -> pd.DataFrame:
        found = [later_text(h if isinstance(h, str) else None) for h in pages]
        return pd.DataFrame(found, columns=["containers", "lost_text"])

    return _split(F.col(html) if isinstance(html, str) else html)


def page_text(html, all_containers: bool = False, tag: str = CONTAINER_TAG, attr: str = CONTAINER_ATTR,
              value: str = CONTAINER_VALUE, sep: str = "\n") -> Column:
    """Column of container text per page, computed in Arrow batches on the executors."""

    @F.pandas_udf(StringType())
    def _extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda h: container_text(h, tag, attr, value, sep, all_containers)
                         if isinstance(h, str) else None)

    c = F.col(html) if isinstance(html, str) else html
    return _extract(c)
