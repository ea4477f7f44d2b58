"""Ingest steps on hand-made answers (all names, ids and pages are made up for the test)."""

from __future__ import annotations

import datetime as dt
import glob
import json

from pyspark.sql import functions as F

from songline.operators import ingest as I
from songline.operators.reports import ingest_outcome_by_target
from songline.plans import etl
from songline.schemas import INGEST_RECORD
from songline.sources.logs import latest_by_key

T0 = dt.datetime(2025, 1, 1)
C = '<div data-lyrics-container="true">'


def _log(spark, rows):
    """rows: (key, status, body_obj_or_text, minutes)."""
    data = [(k, s, b if isinstance(b, str) or b is None else json.dumps(b), T0 + dt.timedelta(minutes=m))
            for k, s, b, m in rows]
    df = spark.createDataFrame(data, "request_key string, status int, body string, fetched_at timestamp")
    return latest_by_key(df, "request_key")


def _inputs(spark, targets, artists, albums, tracks, songs, pages=()):
    t = spark.createDataFrame(targets, "artist_query string, album string")
    p = spark.createDataFrame([(u, s, e, h, T0) for u, s, e, h in pages],
                              "url string, status int, error string, html string, fetched_at timestamp")
    return I.IngestInputs(t, _log(spark, artists), _log(spark, albums), _log(spark, tracks), _log(spark, songs),
                          latest_by_key(p, "url"))


def _hits(*pairs):
    return {"response": {"hits": [{"result": {"title": "x", "url": u, "primary_artist": ({"name": a} if a else {})}}
                                  for a, u in pairs]}}


def test_first_artist_taken_unchecked_and_failed_latest_answer_wins(spark):
    inp = _inputs(spark, [("ana", "Kite"), ("bo", "Kite")],
                  [("ana", 200, {"artists": {"items": [{"id": "B1", "name": "Bo"}, {"id": "A1", "name": "Ana"}]}}, 0),
                   ("bo", 200, {"artists": {"items": [{"id": "B1", "name": "Bo"}]}}, 0),
                   ("bo", 503, None, 5)], [], [], [])
    got = {r.artist_query: (r.artist_id, r.resolved) for r in inp.resolved().collect()}
    assert got == {"ana": ("B1", True), "bo": (None, False)}


def test_album_choice_exact_name_group_and_listing_limit(spark):
    items = [{"id": "x0", "name": "kite"}, {"id": "x1", "name": "Kite", "release_group": "single"},
             {"id": "x2", "name": "Kite"}, {"id": "x3", "name": "Kite"}]
    many = [{"id": f"m{i}", "name": f"n{i}", "release_group": "album"} for i in range(50)] + [{"id": "late", "name": "Late"}]
    inp = _inputs(spark, [("ana", "Kite"), ("ana", "Late"), ("ana", None), ("zed", "Late")],
                  [("ana", 200, {"artists": {"items": [{"id": "A1", "name": "Ana"}]}}, 0),
                   ("zed", 200, {"artists": {"items": [{"id": "Z1", "name": "Zed"}]}}, 0)],
                  [("A1", 200, {"items": items}, 0), ("Z1", 200, {"items": many}, 0)], [], [])
    got = {(r.artist_query, r.album): (r.album_id, r.album_pos) for r in inp.selected().collect()}
    assert got == {("ana", "Kite"): ("x2", 2)}


def test_track_walk_rules_and_sentinels(spark):
    tracks = [{"id": f"t{i}", "name": n} for i, n in enumerate(["Same", "Same", "Stop", "Empty", "None", "Miss"])]
    songs = [("Same Ana", 200, _hits(("Bo", "u-bo"), ("BANANA Club", "u-banana"), ("Ana", "u-ana")), 0),
             ("Stop Ana", 200, _hits((None, "u-null"), ("Ana", "u-late")), 0),
             ("Empty Ana", 200, _hits(("ana", "")), 0),
             ("None Ana", 200, {"response": {"hits": []}}, 0),
             ("Miss Ana", 404, None, 0)]
    inp = _inputs(spark, [("ana", "Kite")],
                  [("ana", 200, {"artists": {"items": [{"id": "A1", "name": "Ana"}]}}, 0)],
                  [("A1", 200, {"items": [{"id": "K", "name": "Kite"}]}, 0)],
                  [("K", 200, {"items": tracks}, 0)], songs,
                  pages=[("u-banana", 200, None, f"{C}[Verse]\nla</div>")])
    m = {r.pos: (r.url, r.genius_url, r.hit_pos, r.reason) for r in inp.matches().collect()}
    assert m == {0: ("u-banana", "u-banana", 1, None), 1: ("u-banana", "u-banana", 1, None),
                 2: (None, "Not Found", None, "null_artist"), 3: (None, "Not Found", None, "empty_url"),
                 4: (None, "Not Found", None, "no_hits"), 5: (None, "Not Found", None, "no_answer")}
    recs = sorted((r.track_title, r.genius_url, r.lyrics) for r in inp.records().collect())
    assert recs == [("Empty", "Not Found", "Not found"), ("Miss", "Not Found", "Not found"),
                    ("None", "Not Found", "Not found"), ("Same", "u-banana", "[Verse]\nla"),
                    ("Same", "u-banana", "[Verse]\nla"), ("Stop", "Not Found", "Not found")]
    stages = {r.album: (r.stage, r.tracks, r.matched, r.with_text) for r in ingest_outcome_by_target(inp).collect()}
    assert stages == {"Kite": ("done", 6, 2, 2)}


def test_unfetched_page_gives_scrape_error_sentinel(spark):
    inp = _inputs(spark, [("ana", "Kite")],
                  [("ana", 200, {"artists": {"items": [{"id": "A1", "name": "Ana"}]}}, 0)],
                  [("A1", 200, {"items": [{"id": "K", "name": "Kite"}]}, 0)],
                  [("K", 200, {"items": [{"id": "t", "name": "Song"}]}, 0)],
                  [("Song Ana", 200, _hits(("Ana", "u-missing")), 0)])
    assert [r.lyrics for r in inp.records().collect()] == ["An error occurred while scraping: "]


def test_resume_after_stop_lands_each_target_once(spark, scratch):
    targets = [(f"a{i}", "Kite") for i in range(8)]
    artists = [(f"a{i}", 200, {"artists": {"items": [{"id": f"A{i}", "name": f"a{i}"}]}}, 0) for i in range(8)]
    albums = [(f"A{i}", 200, {"items": [{"id": f"K{i}", "name": "Kite"}]}, 0) for i in range(8)]
    tracks = [(f"K{i}", 200, {"items": [{"id": "t", "name": "Song"}, {"id": "u", "name": "Song"}]}, 0) for i in range(8)]
    inp = _inputs(spark, targets, artists, albums, tracks, [])
    one_shot = sorted(map(tuple, inp.records().collect()))
    raw, state = f"{scratch}/raw", f"{scratch}/state"
    etl.resume_ingest(spark, inp, raw, state, n_batches=4, max_batches=2)
    resumed = etl.resume_ingest(spark, inp, raw, state, n_batches=4)
    assert sorted(map(tuple, resumed.collect())) == one_shot
    assert resumed.columns == [f.name for f in INGEST_RECORD.fields]


def test_resume_with_other_batches_and_more_targets(spark, scratch, monkeypatch):
    artists = [(f"a{i}", 200, {"artists": {"items": [{"id": f"A{i}", "name": f"a{i}"}]}}, 0) for i in range(12)]
    albums = [(f"A{i}", 200, {"items": [{"id": f"K{i}", "name": "Kite"}]}, 0) for i in range(12)]
    tracks = [(f"K{i}", 200, {"items": [{"id": "t", "name": f"Song {i}"}]}, 0) for i in range(12)]
    part = _inputs(spark, [(f"a{i}", "Kite") for i in range(6)], artists, albums, tracks, [])
    full = part.with_targets(spark.createDataFrame([(f"a{i}", "Kite") for i in range(12)] + [("a1", None)], "artist_query string, album string"))
    raw, state = f"{scratch}/raw", f"{scratch}/state"
    etl.resume_ingest(spark, part, raw, state, n_batches=4, max_batches=2)

    # A stop after a batch has landed and before its targets are recorded.
    lit = F.lit
    with monkeypatch.context() as stopped:
        stopped.setattr(etl.F, "lit", lambda x: 1 / 0 if isinstance(x, str) and len(x) == 32 else lit(x))
        try:
            etl.resume_ingest(spark, part, raw, state, n_batches=3)
        except ZeroDivisionError:
            pass
    resumed = etl.resume_ingest(spark, full, raw, state, n_batches=2)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, full.records().collect()))


def test_upsert_keeps_its_buckets_and_splits_full_ones(spark, scratch):
    rows = [(f"A{i % 3}", "K", f"t{i}", f"u{i}", f"x{i}", T0) for i in range(60)]
    df = spark.createDataFrame(rows, "artist_name string, album_name string, track_title string, genius_url string, "
                                     "lyrics string, landed_at timestamp")
    etl.upsert_lyrics(spark, f"{scratch}/table", df, buckets=2, rows_per_file=10)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    table = etl.upsert_lyrics(spark, f"{scratch}/table", df, buckets=7, rows_per_file=10)
    spark.conf.set(key, before)
    assert table.count() == 60
    assert len(glob.glob(f"{scratch}/table/buckets=2/bucket=0/*.parquet")) > 1
    assert glob.glob(f"{scratch}/table/buckets=*") == [f"{scratch}/table/buckets=2"]


def test_upsert_in_parts_equals_one_merge(spark, scratch):
    rows = [("A", "K", "t1", "u1", "old", T0), ("A", "K", "t1", "u1", "new", T0 + dt.timedelta(days=1)),
            ("A", "K", "t1", "u1", "b-tie", T0 + dt.timedelta(days=1)), (None, "K", "t2", None, "x", T0),
            ("A", "K", "t3", "u3", "only", T0)]
    df = spark.createDataFrame(rows, "artist_name string, album_name string, track_title string, genius_url string, "
                                     "lyrics string, landed_at timestamp")
    whole = etl.upsert_lyrics(spark, f"{scratch}/whole", df)
    for i in (3, 0, 4, 1, 2):  # one row at a time, in another order
        parts = etl.upsert_lyrics(spark, f"{scratch}/parts", df.filter(df.lyrics == rows[i][4]))
    assert sorted(map(tuple, whole.collect()), key=str) == sorted(map(tuple, parts.collect()), key=str)
    assert {r.track_title: r.lyrics for r in whole.collect()} == {"t1": "b-tie", "t2": "x", "t3": "only"}


def test_listing_truncation_report(spark):
    from songline.operators.reports import listing_truncation_report
    albums = [{"id": f"a{i}", "name": f"n{i}", "release_group": "album" if i % 3 else "single"} for i in range(80)]
    albums += [{"id": f"x{i}", "name": f"x{i}"} for i in range(5)]            # no group counts as album
    tracks = [{"id": f"t{i}", "name": "Same"} for i in range(51)]
    inp = _inputs(spark, [], [], [("A1", 200, {"items": albums}, 0), ("A2", 200, {"items": albums[:40]}, 0)],
                  [("K1", 200, {"items": tracks}, 0), ("K2", 200, {"items": tracks[:50]}, 0),
                   ("K3", 200, {"items": tracks}, 0), ("K3", 500, None, 9)], [])
    got = {(r.kind, r.parent_id): (r.items, r.beyond) for r in listing_truncation_report(inp).collect()}
    assert got == {("albums", "A1"): (58, 8), ("tracks", "K1"): (51, 1)}
