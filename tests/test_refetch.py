"""Retried pages, split containers, sections, scripts and histories on hand-made rows (all made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from songline.operators import refetch as RF
from songline.operators import sections as SC
from songline.plans import etl
from songline.sources.logs import latest_by_key
from tests.test_ingest import T0, C, _hits, _inputs

PAGE = "url string, status int, error string, html string, fetched_at timestamp"


def page(spark, *rows):
    return spark.createDataFrame([(u, s, None, h, T0 + dt.timedelta(hours=t)) for u, s, h, t in rows], PAGE)


@pytest.fixture()
def inputs(spark):
    tracks = [{"id": f"t{i}", "name": f"S{i}"} for i in range(5)]
    songs = [(f"S{i} Ana", 200, _hits(("Ana", f"u{i}")), 0) for i in range(4)] + [("S4 Ana", 500, None, 0)]
    return _inputs(spark, [("ana", "Kite"), ("ana", "Kite"), ("bo", None), ("cy", "Sun")],
                   [("ana", 200, {"artists": {"items": [{"id": "A1", "name": "Ana"}]}}, 0), ("bo", 200, "{broken", 0),
                    ("cy", 200, {"artists": {"items": [{"id": "C1", "name": "Cy"}]}}, 0)],
                   [("A1", 200, {"items": [{"id": "K", "name": "Kite"}]}, 0)],
                   [("K", 200, {"items": tracks}, 0)], songs)


def test_failed_pages_and_what_later_runs_recovered(spark, inputs):
    first = page(spark, ("u0", 200, f"{C}[V] a</div>", 0), ("u1", 404, None, 9), ("u2", 200, "<p>no container</p>", 0))
    again = page(spark, ("u0", 200, f"{C}other</div>", 5), ("u1", 200, f"{C}[V] b</div>", 1), ("u1", 200, f"{C}[V] c</div>", 3),
                 ("u1", 503, None, 4), ("u1", 503, None, 4), ("u2", 403, None, 2), ("u9", 200, f"{C}x</div>", 2))
    rows = RF.repair_failed_lyrics(inputs.matches(), latest_by_key(first, "url"), again).collect()
    assert {r.track_title: (r.lyrics, r.repaired) for r in rows} == {
        "S0": ("[V] a", False), "S1": ("[V] c", True), "S2": ("Could not find lyrics container on page.", False),
        "S3": ("An error occurred while scraping: ", False), "S4": ("Not found", False)}

    fetches = RF.all_fetches(first, again)
    stale = RF.stale_page_refetch_list(inputs.matches(), fetches).collect()
    assert [(r.url, r.outcome, r.failed_at, r.last_ok_at) for r in stale] == [
        ("u1", "http_error", T0 + dt.timedelta(hours=9), T0 + dt.timedelta(hours=3))]

    needed = RF.next_ingest_requests(inputs, fetches).collect()
    assert {(r.source, r.request_key): (r.reason, r.targets) for r in needed} == {
        ("artist_search_responses", "bo"): ("failed", 1), ("album_list_responses", "C1"): ("missing", 1),
        ("song_search_responses", "S4 Ana"): ("failed", 1), ("fetched_pages", "u1"): ("failed", 1),
        ("fetched_pages", "u2"): ("failed", 1), ("fetched_pages", "u3"): ("missing", 1)}


def test_equal_times_go_to_the_later_log(spark, inputs):
    both = RF.all_fetches(page(spark, ("u0", 200, f"{C}a</div>", 1)), page(spark, ("u0", 500, None, 1)))
    assert [r.outcome for r in RF.stale_page_refetch_list(inputs.matches(), both).collect()] == ["http_error"]


def test_text_of_later_containers(spark):
    pages = page(spark, ("one", 200, f"{C}a<div>b</div></div>c", 0), ("two", 200, f"{C}a{C}in</div></div>x{C}b<br>c</div>{C}</div>", 0),
                 ("empty", 200, f"{C}a</div>{C} </div>", 0), ("failed", 500, f"{C}a</div>{C}b</div>", 0))
    assert [(r.url, r.containers, r.lost_text) for r in RF.page_container_splits(pages).collect()] == [("two", 3, "b\nc")]


def test_sections_and_scripts(spark):
    text = "Intro [Verse 1:\n A ]Red,  kite [x [Chorus]\nДа!\n[open"
    raw = spark.createDataFrame([("Ana", "K", "t", "u", text), ("Ana", "K", "t2", "u", "a [open é"), (None, None, None, None, "[v] Ελλ 12")],
                                "artist string, album string, track_title string, genius_url string, lyrics string")
    rows = sorted((r.track_title or "", r.section, r.tag, r.lyrics) for r in SC.split_lyrics_sections(raw).collect())
    assert rows == [("", 1, "v", "12"), ("t", 1, "Verse 1: A", "red kite"), ("t", 2, "x [Chorus", "open"), ("t2", 1, None, "open")]
    mix = {(r.artist, r.script): (r.letters, round(r.share, 3), round(r.non_ascii_share, 3)) for r in SC.lyrics_language_mix(raw).collect()}
    assert mix == {("Ana", "Latin"): (16, 0.889, 0.167), ("Ana", "Cyrillic"): (2, 0.111, 0.167), (None, "Greek"): (3, 1.0, 1.0)}


def test_history_is_the_same_however_files_land(spark, scratch):
    texts = ["a", "a", "b", "a", "c"]
    rows = [("A", None, "t", "u", text, T0 + dt.timedelta(days=i)) for i, text in enumerate(texts)] + [("A", None, "t", "u", "z", T0)]
    df = spark.createDataFrame(rows, "artist_name string, album_name string, track_title string, genius_url string, lyrics string, landed_at timestamp")
    for i in (3, 0, 4, 5, 2, 1, 2):
        history = etl.extend_history(spark, f"{scratch}/history", spark.createDataFrame([rows[i]], df.schema))
    found = [(r.version, r.lyrics, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.orderBy("version").collect()]
    assert found == [(1, "a", 1, 3), (2, "b", 3, 4), (3, "a", 4, 5), (4, "c", 5, None)]
