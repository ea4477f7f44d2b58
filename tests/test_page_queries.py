"""Page-dependent jobs against a brute-force pipeline: DuckDB for the joins, Python for page text."""

from __future__ import annotations

import collections
import datetime as dt
import re

import pandas as pd
import pytest

from songline.operators import ingest as I
from songline.plans import jobs
from songline.streaming import jobs as stream_jobs
from tests.compare import duckdb_result
from tests.test_pages import _brute_force_text


def _outcome(status, error, html):
    if status is None:
        return "An error occurred while scraping: " + (error or ""), "error"
    if status >= 400:
        return "HTTP error occurred while scraping: " + (error or ""), "http_error"
    text = _brute_force_text(html) if isinstance(html, str) else None
    return (text, "ok") if text is not None else ("Could not find lyrics container on page.", "no_container")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    d = f"{data_root}/{request.param}"
    pages = duckdb_result(d, "SELECT url, CAST(status AS INTEGER) AS status, error, html, fetched_at FROM fetched_pages")
    latest = {}
    for r in pages.itertuples(index=False):
        if r.url not in latest or r.fetched_at > latest[r.url].fetched_at:
            latest[r.url] = r
    labels = {u: _outcome(_none(r.status), _none(r.error), _none(r.html)) for u, r in latest.items()}
    matches = duckdb_result(d, I.MATCH_TRACK_URLS_SQL)
    return d, pages, latest, labels, matches


def _none(v):
    return None if v is None or pd.isna(v) else v


def test_label_page_outcomes(spark, data):
    d, _, latest, labels, _ = data
    got = {r.url: (r.lyrics, r.outcome) for r in jobs.label_page_outcomes(spark, d).collect()}
    assert got == labels


def test_ingest_tracks(spark, data):
    d, _, _, labels, matches = data
    want = collections.Counter()
    for m in matches.itertuples(index=False):
        url = _none(m.url)
        lyrics = "Not found" if url is None else labels.get(url, ("An error occurred while scraping: ",))[0]
        want[(m.artist_name, m.album, m.track_title, m.genius_url, lyrics)] += 1
    got = collections.Counter(tuple(r) for r in jobs.ingest_tracks(spark, d).collect())
    assert got == want


def test_page_coverage(spark, data):
    d, pages, _, labels, matches = data
    fetches = collections.Counter(pages["url"])
    chosen = {u for u in matches["url"] if _none(u) is not None}
    want = {u: (u in chosen, u in fetches, fetches.get(u, 0), labels[u][1] if u in labels else None)
            for u in chosen | set(fetches)}
    got = {r.url: (r.chosen, r.fetched, r.fetches, r.outcome) for r in jobs.page_coverage(spark, d).collect()}
    assert got == want


def test_hourly_outcomes(spark, data, scratch):
    d, pages, _, _, _ = data
    want = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    names = {"ok": 1, "no_container": 2, "http_error": 3, "error": 4}
    for r in pages.itertuples(index=False):
        hour = r.fetched_at.to_pydatetime().replace(minute=0, second=0, microsecond=0)
        want[hour][0] += 1
        want[hour][names[_outcome(_none(r.status), _none(r.error), _none(r.html))[1]]] += 1
    landing = f"{scratch}/landing"
    spark.read.parquet(f"{d}/fetched_pages.parquet").repartition(4).write.parquet(landing)
    got = stream_jobs.hourly_fetch_outcomes(spark, landing, f"{scratch}/out", f"{scratch}/ckpt")
    assert {r.window_start: [r.fetches, r.ok, r.no_container, r.http_error, r.no_answer]
            for r in got.collect()} == dict(want)
    assert all(isinstance(k, dt.datetime) for k in want)


_TAG = re.compile(r"\[[^\]]*\]")
_DELETE = re.compile(r"[^A-Za-z0-9_'\t\n\x0b\x0c\r ]")
_SPACES = re.compile(r"[\t\n\x0b\x0c\r ]+")


def _clean_text(text):
    body = text[text.index("["):][:100_000].lower()
    return _SPACES.sub(" ", _DELETE.sub("", _TAG.sub("", body))).strip(" ")


def _expected_records(labels, matches):
    out = collections.Counter()
    for m in matches.itertuples(index=False):
        url = _none(m.url)
        lyrics = "Not found" if url is None else labels.get(url, ("An error occurred while scraping: ",))[0]
        out[(m.artist_name, m.album, m.track_title, m.genius_url, lyrics)] += 1
    return out


def test_end_to_end_table(spark, data):
    d, _, _, labels, matches = data
    want = collections.Counter()
    for (artist, album, title, url, lyrics), n in _expected_records(labels, matches).items():
        if lyrics is not None and "[" in lyrics:
            want[(artist, album, title, url, _clean_text(lyrics))] += n
    got = collections.Counter(tuple(r) for r in jobs.lyrics_etl_end_to_end(spark, d).collect())
    assert got == want


def test_outcome_by_target(spark, data):
    d, _, _, labels, matches = data
    targets = duckdb_result(d, "SELECT DISTINCT artist_query, album FROM ingest_targets")
    resolved = duckdb_result(d, I.RESOLVE_TARGET_ARTISTS_SQL)
    selected = duckdb_result(d, I.SELECT_TARGET_ALBUMS_SQL)
    ok_artist = {r.artist_query for r in resolved.itertuples(index=False) if r.resolved}
    has_album = {(r.artist_query, r.album) for r in selected.itertuples(index=False)}
    counts = collections.defaultdict(lambda: [0, 0, 0])
    for m in matches.itertuples(index=False):
        c = counts[(m.artist_query, m.album)]
        url = _none(m.url)
        c[0] += 1
        c[1] += url is not None
        c[2] += url is not None and url in labels and labels[url][1] == "ok"
    want = {}
    for t in targets.itertuples(index=False):
        key = (t.artist_query, _none(t.album))
        stage = ("no_artist" if t.artist_query not in ok_artist else "no_album" if key not in has_album
                 else "no_tracks" if key not in counts else "done")
        want[key] = (stage, *counts.get(key, [0, 0, 0]))
    got = {(r.artist_query, r.album): (r.stage, r.tracks, r.matched, r.with_text)
           for r in jobs.ingest_outcome_by_target(spark, d).collect()}
    assert got == want


def test_stream_page_text(spark, data, scratch):
    d, _, latest, labels, _ = data
    landing = f"{scratch}/landing"
    spark.read.parquet(f"{d}/fetched_pages.parquet").repartition(5).write.parquet(landing)
    got = stream_jobs.stream_page_text(spark, landing, f"{scratch}/out", f"{scratch}/ckpt", files_per_batch=1)
    assert {r.url: (r.lyrics, r.outcome) for r in got.collect()} == labels
