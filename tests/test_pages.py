"""Lyrics-container text extraction and page outcome labels."""

from __future__ import annotations

import html as html_lib
import re

import pytest

from songline.functions.html import container_text
from songline.operators.pages import extract_page_text, label_page_outcomes

C = '<div data-lyrics-container="true">'


@pytest.mark.parametrize("html,expected", [
    (f"<html><body>{C}a<br>b <i>c</i></div></body></html>", "a\nb \nc"),
    (f"{C}a<div>b</div>c &amp; d</div>", "a\nb\nc & d"),
    (f"{C}x<!-- note --><script>var s = '</div>';</script><style>p{{}}</style>y</div>", "x\ny"),
    (f"{C}first</div><p>between</p>{C}second</div>", "first"),
    ("<div class='other'>no container</div>", None),
    (f"{C}  &quot;q&quot; &#233; &amp co  </div>", "\"q\" é & co"),
    (f"<div>{C}<p>open <b>bold</div>after", "open \nbold"),
    (f"{C}unclosed to the end <p>still", "unclosed to the end \nstill"),
])
def test_first_container(html, expected):
    assert container_text(html) == expected


def test_all_containers_in_document_order():
    html = f"{C}one</div><p>skip</p>{C}two<div data-lyrics-container=\"true\">inner</div></div>"
    assert container_text(html, all_containers=True) == "one\ntwo\ninner"
    assert container_text(f"{C}only</div>", all_containers=True) == container_text(f"{C}only</div>")


def test_extract_and_label(spark):
    rows = [
        ("u1", 200, None, f"{C}la la</div>", "2025-01-01 00:00:00"),
        ("u2", 200, None, "<p>nothing</p>", "2025-01-01 00:00:00"),
        ("u3", 404, "404 Client Error", None, "2025-01-01 00:00:00"),
        ("u4", None, "Read timed out.", None, "2025-01-01 00:00:00"),
        ("u5", 200, None, None, "2025-01-01 00:00:00"),
    ]
    pages = spark.createDataFrame(rows, "url string, status int, error string, html string, fetched_at string") \
                 .selectExpr("url", "status", "error", "html", "CAST(fetched_at AS TIMESTAMP) AS fetched_at")
    got = {r.url: (r.lyrics, r.outcome) for r in label_page_outcomes(pages).collect()}
    assert got == {
        "u1": ("la la", "ok"),
        "u2": ("Could not find lyrics container on page.", "no_container"),
        "u3": ("HTTP error occurred while scraping: 404 Client Error", "http_error"),
        "u4": ("An error occurred while scraping: Read timed out.", "error"),
        "u5": ("Could not find lyrics container on page.", "no_container"),
    }
    assert {r.url for r in extract_page_text(pages).collect()} == {"u1", "u2"}


def test_all_containers_equals_first_on_single_container_pages(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/fetched_pages.parquet").filter("html IS NOT NULL")
    first = {(r.url, r.fetched_at): r.page_text for r in extract_page_text(pages).collect()}
    every = {(r.url, r.fetched_at): r.page_text for r in extract_page_text(pages, all_containers=True).collect()}
    assert first.keys() == every.keys()
    htmls = {(r.url, r.fetched_at): r.html for r in pages.collect()}
    single = [k for k, h in htmls.items() if h.count('data-lyrics-container="true"') == 1]
    assert single and all(first[k] == every[k] for k in single)
    multi = [k for k, h in htmls.items() if h.count('data-lyrics-container="true"') > 1]
    assert all(every[k] is not None and first[k] is not None and len(every[k]) >= len(first[k]) for k in multi)


_TOKENS = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[^>]*>|[^<]+", re.S | re.I)
_OPEN_CONTAINER = re.compile(r'<div\b[^>]*\sdata-lyrics-container="true"', re.I)


def _brute_force_text(html: str, all_containers: bool = False):
    """A second, independent extractor: a regex tokenizer that tracks div depth."""
    depth, found, nodes, pending = 0, False, [], []
    for m in _TOKENS.finditer(html):
        tok = m.group(0)
        is_text = not tok.startswith("<")
        if is_text:
            if depth:
                pending.append(tok)
            continue
        if pending:
            nodes.append(html_lib.unescape("".join(pending)))
            pending = []
        low = tok.lower()
        if depth == 0:
            if _OPEN_CONTAINER.match(tok):
                depth, found = 1, True
            continue
        if low.startswith("<div") and not low.endswith("/>"):
            depth += 1
        elif low.startswith("</div"):
            depth -= 1
            if depth == 0 and not all_containers:
                break
    if pending:
        nodes.append(html_lib.unescape("".join(pending)))
    return "\n".join(nodes).strip() if found else None


@pytest.mark.parametrize("every", [False, True])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_extraction_matches_brute_force_on_real_pages(spark, data_root, scale, every):
    pages = spark.read.parquet(f"{data_root}/{scale}/fetched_pages.parquet").filter("html IS NOT NULL")
    got = {(r.url, r.fetched_at): r.page_text for r in extract_page_text(pages, all_containers=every).collect()}
    want = {(r.url, r.fetched_at): _brute_force_text(r.html, every) for r in pages.collect()}
    assert got == want


def test_text_after_an_unknown_section_is_kept():
    page = '<div data-lyrics-container="true">a<![foo[x]]>b<![if x]>c</div>'
    assert container_text(page) == "a\nb\nc"
