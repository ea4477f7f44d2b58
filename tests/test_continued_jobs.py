"""Jobs that take up an earlier run: each second run must show in the result."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from songline.operators.ingest import IngestInputs
from songline.operators.reports import artist_resolution_mismatch
from songline.operators.sections import split_lyrics_sections
from songline.plans import jobs
from songline.schemas import RAW_ZONE
from songline.session import zone_folder


@pytest.fixture()
def landed(spark, scratch):
    """Writes made-up raw records as a data folder."""

    def write(name, rows):
        raw = [("Ana", "Kite", None, None, title, f"https://example.com/{title}", f"[V] {text}", "raw/x.jsonl", dt.datetime(2025, 1, day))
               for title, text, day in rows]
        spark.createDataFrame(raw, RAW_ZONE).write.parquet(f"{scratch}/{name}/raw_lyrics.parquet")
        return f"{scratch}/{name}"

    return write


def test_table_is_updated_by_later_and_not_by_late_files(spark, scratch, landed):
    first = landed("first", [("a", "one", 5), ("b", "two", 6), ("c", "old", 7)])
    second = landed("second", [("a", "late", 1), ("c", "new", 9), ("d", "more", 8)])
    jobs.upsert_lyrics_table(spark, first, f"{scratch}/run")
    table = jobs.upsert_lyrics_table(spark, second, f"{scratch}/run")
    assert sorted((r.track_title, r.lyrics) for r in table.collect()) == [("a", "one"), ("b", "two"), ("c", "new"), ("d", "more")]


def test_history_is_extended_by_late_files(spark, scratch, landed):
    first = landed("first", [("a", "one", 5), ("a", "two", 7)])
    second = landed("second", [("a", "zero", 1), ("a", "two", 9)])
    jobs.lyrics_version_history(spark, first, f"{scratch}/run")
    history = jobs.lyrics_version_history(spark, second, f"{scratch}/run").orderBy("version")
    assert [(r.version, r.lyrics, r.valid_from.day) for r in history.collect()] == [(1, "zero", 1), (2, "one", 5), (3, "two", 7)]


def test_finished_targets_are_not_landed_again(spark, scratch, data_root):
    data_dir = f"{data_root}/sf0.001"
    once = sorted(map(tuple, jobs.resume_ingest_targets(spark, data_dir, f"{scratch}/run").collect()), key=str)
    folders = sorted(os.listdir(f"{scratch}/run/raw"))
    again = sorted(map(tuple, jobs.resume_ingest_targets(spark, data_dir, f"{scratch}/run").collect()), key=str)
    assert once and again == once and sorted(os.listdir(f"{scratch}/run/raw")) == folders


@pytest.mark.parametrize("n_files", [1, 3])
def test_compaction_keeps_to_its_number_of_files(spark, data_root, n_files):
    data_dir = f"{data_root}/sf0.01"
    rows = jobs.compact_processed_zone(spark, data_dir, n_files).count()
    folder = zone_folder(spark, "compact_processed_zone", data_dir).removeprefix("file:")
    files = [name for name in os.listdir(f"{folder}/processed") if name.endswith(".parquet")]
    assert rows == jobs.clean_lyrics(spark, data_dir).count() and 1 <= len(files) <= n_files


def test_white_space_around_a_search_term_makes_no_mismatch(spark):
    body = '{"artists": {"items": [{"id": "1", "name": "Ana Bee"}]}}'
    terms = ["ana bee\t", "  Ana Bee\n", "ana  bee", "Bee"]
    answers = spark.createDataFrame([(t, 200, body, dt.datetime(2025, 1, 1)) for t in terms],
                                    "request_key string, status int, body string, fetched_at timestamp_ntz")
    targets = spark.createDataFrame([(t, "x") for t in terms], "artist_query string, album string")
    found = artist_resolution_mismatch(IngestInputs(targets, answers, answers, answers, answers))
    assert {r.artist_query for r in found.collect()} == {"ana  bee", "Bee"}


def test_sections_of_unclosed_brackets_take_no_time(spark):
    def sections(n):
        text = "[x] hey [y: [z] la ] li" + "[" * n
        raw = spark.createDataFrame([("a", "b", "t", "u", text)], "artist string, album string, track_title string, genius_url string, lyrics string")
        start = time.perf_counter()
        return [(r.section, r.tag, r.lyrics) for r in split_lyrics_sections(raw).collect()], time.perf_counter() - start

    sections(10)
    few, short = sections(10)
    many, long = sections(90_000)
    assert few == many == [(1, "x", "hey"), (2, "y: [z", "la li")] and long < short + 1
