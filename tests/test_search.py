"""Ranked search against BM25 scores of every track."""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from itertools import combinations, islice
from math import log

import pytest

from songline.operators import search
from songline.operators.clean import clean_lyrics
from songline.operators.records import latest_track_versions
from songline.plans import jobs
from songline.schemas import CLEAN_RECORD, RAW_ZONE_COLUMNS


def scored(searches, tracks, n=10):
    texts = {url: (artist, title, lyrics.split(" ")) for artist, _, title, url, lyrics in tracks if lyrics}
    mean = sum(len(words) for *_, words in texts.values()) / max(1, len(texts))
    counts = {url: Counter(words) for url, (*_, words) in texts.items()}
    df = Counter(word for words in counts.values() for word in words)
    found = []
    for text in searches:
        terms = set(re.sub(r"\s+", " ", re.sub(r"[^\w\s']", "", text.lower(), flags=re.A), flags=re.A).strip(" ").split(" ")) - {""}
        scores = [(-round(sum(log(1 + (len(texts) - df[t] + 0.5) / (df[t] + 0.5)) * tf[t] * 2.2
                              / (tf[t] + 1.2 * (0.25 + 0.75 * len(texts[url][2]) / mean)) for t in terms), 6), url)
                  for url, tf in counts.items() if terms & tf.keys()]
        found += [(text, rank, url, *texts[url][:2], pytest.approx(-score, abs=2e-6))
                  for rank, (score, url) in enumerate(sorted(scores)[:n], 1)]
    return sorted(found, key=lambda row: row[:2])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_full_scoring(spark, data_root, scale, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_TRACKS", 8)
    data_dir = f"{data_root}/{scale}"
    raw = spark.read.parquet(f"{data_dir}/raw_lyrics.parquet")
    tracks = clean_lyrics(latest_track_versions(raw).select(*RAW_ZONE_COLUMNS)).collect()
    searches = {r.search_text for r in spark.read.parquet(f"{data_dir}/lyric_searches.parquet").collect()}
    got = sorted(map(tuple, jobs.ranked_lyrics_search(spark, data_dir).collect()))
    assert got == scored(searches, tracks)


def test_ties_and_searches_without_words(spark):
    tracks = [("Ana", "Kite", f"t{i}", f"u{i:03d}", "red kite" if i % 2 else "blue kite kite") for i in range(300)] + [("B", "b", "b", "v", "")]
    texts = ["KITE!", "red", "Red", "green", "", "...", "blue red"]
    clean = spark.createDataFrame(tracks, CLEAN_RECORD)
    got = search.ranked_lyrics_search(spark.createDataFrame([(t,) for t in texts * 2], "search_text string"), clean)
    assert sorted(map(tuple, got.collect())) == scored(texts, tracks)
    assert search.ranked_lyrics_search(spark.createDataFrame([("a",)], "search_text string"), clean.limit(0)).count() == 0


def test_null_names_repeated_pages_and_unknown_words(spark):
    tracks = [(None, None, None, "u2", "red kite"), ("Ana", "Kite", "t", "u1", "red kite"), ("Ana", "Kite", "t", "u1", "red kite"),
              ("Ana", "Kite", "t", None, "kite"), ("Ana", "Kite", "t", "u3", None), ("Ana", "Kite", "t", "u4", "")]
    got = search.ranked_lyrics_search(spark.createDataFrame([("red zebra",), ("zebra",), (None,)], "search_text string"),
                                      spark.createDataFrame(tracks, CLEAN_RECORD)).orderBy("rank").collect()
    assert [tuple(row)[:5] for row in got] == [("red zebra", 1, "u1", "Ana", "t"), ("red zebra", 2, "u1", "Ana", "t"), ("red zebra", 3, "u2", None, None)]


def test_texts_are_not_sorted(spark, monkeypatch):
    plans = []
    number = search.numbered_tracks

    def numbered(*tables):
        plans.append(number(*tables))
        return plans[-1]

    monkeypatch.setattr(search, "numbered_tracks", numbered)
    clean = spark.createDataFrame([("Ana", "Kite", "t", "u", "red kite")], CLEAN_RECORD)
    assert search.ranked_lyrics_search(spark.createDataFrame([("kite",)], "search_text string"), clean).count() == 1
    assert not {"lyrics", "words"} & set(plans[0].columns)


def test_many_searches_of_common_words(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_TRACKS", 1000)
    monkeypatch.setattr(search, "PART_SEARCHES", 6000, raising=False)
    draw = random.Random(3)
    vocabulary = [a + b for a in "bdfgklmn" for b in "aeiou"]
    tracks = [("Ana", "Kite", f"t{i}", f"u{i:05d}", " ".join(draw.choices(vocabulary, k=draw.randint(5, 40)))) for i in range(20_000)]
    texts = [" ".join(words) for words in islice(combinations(vocabulary, 5), 20_000)]
    start = time.monotonic()
    found = search.ranked_lyrics_search(spark.createDataFrame([(t,) for t in texts], "search_text string"),
                                        spark.createDataFrame(tracks, CLEAN_RECORD))
    assert found.count() == 10 * len(texts)
    assert time.monotonic() - start < 90
    some = texts[::2000]
    assert sorted(map(tuple, found.filter(found.search_text.isin(some)).collect())) == scored(some, tracks)
