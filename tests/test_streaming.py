"""Streaming jobs: files arrive in waves, late and out of order; a restart resumes from the checkpoint."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from songline.operators.clean import clean_lyrics
from songline.schemas import RAW_ZONE
from songline.streaming import jobs
from songline.streaming.jobs import PAGE_LOG_SCHEMA

C = '<div data-lyrics-container="true">'


def _raw_rows(day: int, n: int):
    t = dt.datetime(2025, 1, day, 12, 0, 0)
    return [("Ana", "Kite", None, None, f"t{day}-{i}", f"https://example.com/{day}/{i}",
             ["[V] Red kite!", "Not found", None, "", "[C] la-la"][i % 5], f"raw/2025-01-0{day}/x.jsonl", t)
            for i in range(n)]


def test_stream_clean_resumes_without_loss_or_duplicates(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/processed", f"{scratch}/ckpt"
    first = spark.createDataFrame(_raw_rows(1, 7) + _raw_rows(2, 5), RAW_ZONE)
    first.write.mode("append").parquet(landing)
    jobs.stream_clean_lyrics(spark, landing, out, ckpt, files_per_batch=1)
    # Files landing later, one of them repeating rows of an earlier day.
    later = spark.createDataFrame(_raw_rows(3, 6) + _raw_rows(1, 3), RAW_ZONE)
    later.write.mode("append").parquet(landing)
    result = jobs.stream_clean_lyrics(spark, landing, out, ckpt, files_per_batch=1)
    again = jobs.stream_clean_lyrics(spark, landing, out, ckpt, files_per_batch=1)
    expected = sorted(map(tuple, clean_lyrics(first.unionByName(later)).collect()), key=str)
    assert sorted(map(tuple, result.collect()), key=str) == expected
    assert sorted(map(tuple, again.collect()), key=str) == expected


def test_sentinel_rates_count_each_file_once(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    spark.createDataFrame(_raw_rows(1, 10), RAW_ZONE).write.mode("append").parquet(landing)
    jobs.stream_sentinel_rates(spark, landing, out, ckpt, files_per_batch=1)
    spark.createDataFrame(_raw_rows(2, 5), RAW_ZONE).write.mode("append").parquet(landing)
    got = {(str(r.day), r.outcome): r.records for r in jobs.stream_sentinel_rates(spark, landing, out, ckpt).collect()}
    assert got == {("2025-01-01", "text"): 4, ("2025-01-01", "not_found"): 2, ("2025-01-01", "null"): 2,
                   ("2025-01-01", "empty"): 2, ("2025-01-02", "text"): 2, ("2025-01-02", "not_found"): 1,
                   ("2025-01-02", "null"): 1, ("2025-01-02", "empty"): 1}


def _pages(rows):
    return SparkSession.getActiveSession().createDataFrame(rows, PAGE_LOG_SCHEMA)


def test_page_text_keeps_newest_fetch_despite_late_arrivals(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    t = dt.datetime(2025, 1, 1, 10, 0, 0)
    wave1 = [("u1", 200, None, f"{C}new text</div>", t + dt.timedelta(hours=2)),
             ("u2", None, "Read timed out.", None, t)]
    wave2 = [("u1", 200, None, f"{C}old text</div>", t),          # late and older: must not win
             ("u2", 200, None, "<p>no container</p>", t + dt.timedelta(minutes=5))]
    _pages(wave1).write.mode("append").parquet(landing)
    jobs.stream_page_text(spark, landing, out, ckpt, files_per_batch=1)
    _pages(wave2).write.mode("append").parquet(landing)
    got = {r.url: (r.lyrics, r.outcome, r.status) for r in jobs.stream_page_text(spark, landing, out, ckpt).collect()}
    assert got == {"u1": ("new text", "ok", 200),
                   "u2": ("Could not find lyrics container on page.", "no_container", 200)}


def test_hourly_outcomes_count_late_rows(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    t = dt.datetime(2025, 1, 1, 10, 15, 0)
    _pages([("a", 200, None, f"{C}x</div>", t), ("b", 404, "nf", None, t)]).write.mode("append").parquet(landing)
    jobs.hourly_fetch_outcomes(spark, landing, out, ckpt, files_per_batch=1)
    _pages([("c", None, "timeout", None, t - dt.timedelta(hours=5)),
            ("a", 200, None, "<p>none</p>", t)]).write.mode("append").parquet(landing)
    got = {r.window_start: (r.fetches, r.ok, r.no_container, r.http_error, r.no_answer)
           for r in jobs.hourly_fetch_outcomes(spark, landing, out, ckpt).collect()}
    assert got == {dt.datetime(2025, 1, 1, 10, 0): (3, 1, 1, 1, 0), dt.datetime(2025, 1, 1, 5, 0): (1, 0, 0, 0, 1)}


def test_replayed_batch_replaces_its_own_output(spark, scratch):
    out = f"{scratch}/changes"
    write = jobs._append_batch(out)
    t = dt.datetime(2025, 1, 1)
    first = spark.createDataFrame([("u1", "a", "ok", 200, t)], "url string, lyrics string, outcome string, status int, fetched_at timestamp_ntz")
    write(first, 7)
    write(first, 7)  # the same batch again, as after a failure between the write and the commit
    write(first.selectExpr("'u2' AS url", "lyrics", "outcome", "status", "fetched_at"), 8)
    got = sorted(r.url for r in spark.read.parquet(out).collect())
    assert got == ["u1", "u2"]
