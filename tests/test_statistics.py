"""Approximate statistics and sampling, checked against exact counts computed in Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from songline.operators.clean import clean_lyrics
from songline.operators.sketches import approx_top_words
from songline.operators.words import (approx_distinct_words_per_artist, lyrics_length_quantiles,
                                      sample_tracks_for_review)
from songline.session import read_table


@pytest.fixture(scope="module")
def cleaned(spark, data_root):
    df = clean_lyrics(read_table(spark, f"{data_root}/sf0.01", "raw_lyrics"))
    return df, df.collect()


def _words(text):
    return text.split(" ") if text else []


def test_heavy_hitters_within_bounds(cleaned):
    df, rows = cleaned
    exact = Counter(w for r in rows for w in _words(r.lyrics))
    total = sum(exact.values())
    got = {r.word: r.estimated_count for r in approx_top_words(df).collect()}
    assert {w for w, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[w] >= 0.005 * total for w in got)
    assert all(abs(exact[w] - c) <= 0.001 * total for w, c in got.items())


def test_heavy_hitters_with_tiny_summaries_keep_the_guarantee(cleaned):
    df, rows = cleaned
    exact = Counter(w for r in rows for w in _words(r.lyrics))
    total = sum(exact.values())
    got = {r.word: r.estimated_count for r in approx_top_words(df.repartition(5), counters=200).collect()}
    assert {w for w, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[w] - total / 201 <= c <= exact[w] for w, c in got.items())


def test_distinct_words_error(cleaned):
    df, rows = cleaned
    exact = defaultdict(set)
    records = Counter()
    for r in rows:
        exact[r.artist_name].update(_words(r.lyrics))
        records[r.artist_name] += 1
    got = {r.artist_name: r for r in approx_distinct_words_per_artist(df).collect()}
    assert set(got) == set(records)
    errors = []
    for a, r in got.items():
        assert r.records == records[a]
        n = len(exact[a])
        errors.append(abs(r.distinct_words - n) / n if n else r.distinct_words)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantile_ranks(cleaned):
    df, rows = cleaned
    lengths = defaultdict(list)
    for r in rows:
        lengths[r.artist_name].append(len(r.lyrics))
    for r in lyrics_length_quantiles(df).collect():
        values = sorted(lengths[r.artist_name])
        n = len(values)
        assert r.records == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - (0.01 * n + 1) <= q * n <= hi + (0.01 * n + 1)


def test_sample_sizes_and_membership(cleaned):
    df, rows = cleaned
    per_artist = Counter(r.artist_name for r in rows)
    all_rows = Counter(tuple(r) for r in rows)
    sample = sample_tracks_for_review(df, n=5).collect()
    got = Counter(r.artist_name for r in sample)
    assert got == Counter({a: min(5, c) for a, c in per_artist.items()})
    for row, k in Counter(tuple(r) for r in sample).items():
        assert k <= all_rows[row]
