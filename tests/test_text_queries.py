"""Phrase search, preview and emotion labels on rows built here (all text made up for the test)."""

from __future__ import annotations

from collections import Counter

import pytest

from songline.operators.emotion import classify_lyrics_emotion
from songline.operators.words import search_lyrics_phrase
from songline.plans import jobs
from songline.schemas import CLEAN_RECORD


def _clean(spark, texts):
    rows = [("Ana", "Kite", f"t{i}", f"u{i}", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, CLEAN_RECORD)


@pytest.mark.parametrize("phrase,expected", [
    ("la la", {"t0": (3, 1), "t2": (1, 2)}),          # overlaps count
    ("La-La, LA!", {"t1": (1, 1)}),                    # normalised like lyrics: 'lala la'
    ("kite", {"t3": (1, 3)}),
    ("  ", {}),                                        # empty after normalising matches nothing
    ("lala", {"t1": (1, 1)}),
    ("a", {}),                                         # whole words only
])
def test_phrase_search(spark, phrase, expected):
    texts = ["la la la la", "lala la", "x la la", "red paper kite", ""]
    got = {r.track_title: (r.occurrences, r.first_word) for r in search_lyrics_phrase(_clean(spark, texts), phrase).collect()}
    assert got == expected


def test_preview_rows_come_from_the_table(spark, data_root):
    d = f"{data_root}/sf0.01"
    table = Counter(tuple(r) for r in jobs.load_lyrics_table(spark, d).collect())
    preview = Counter(tuple(r) for r in jobs.preview_lyrics_table(spark, d).collect())
    assert sum(preview.values()) == min(10, sum(table.values()))
    assert all(table[row] >= n for row, n in preview.items())


def test_emotion_labels(spark):
    texts = ["i cry tears alone tonight", "love you baby hold my heart", "dance and smile in the sunshine",
             "plain words only", "", "fear the dark love"]
    got = {r.track_title: (r.emotion, r.matched_words) for r in classify_lyrics_emotion(_clean(spark, texts)).collect()}
    assert got == {"t0": ("sadness", 3), "t1": ("love", 4), "t2": ("joy", 3), "t3": ("neutral", 0),
                   "t4": ("neutral", 0), "t5": ("fear", 3)}
