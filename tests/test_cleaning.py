"""Cleaning rules on hand-made records, including the awkward ones."""

from __future__ import annotations

import pytest
from songline.operators.clean import clean_lyrics, clean_lyrics_unicode, quarantine_unclean_records
from songline.schemas import RAW_ZONE

# Made-up lyric texts for the test; none comes from a real song.
GOLDEN = [
    (None, None),
    ("", None),
    ("Not found", None),
    ("no marker here", None),
    ("7 Contributors\nPaper Kite Lyrics\n[Verse 1]\nRed KITE, high!\n[Chorus]\nDon't fall", "red kite high don't fall"),
    ("[Intro: Ana & \nBo\n]\nHello", "hello"),
    ("note [cut... \nRead More\n[Intro]\nHello", "hello"),
    ("about [sic] this song\n[Verse]\nHello", "this song hello"),
    ("[Instrumental]", ""),
    ("x [never closed", "never closed"),
    ("[a [b] c] d", "c d"),
    ("[V]one[x]two", "onetwo"),
    ("[V] well-known\u2014fact", "wellknownfact"),
    ("[V] red\u2005kite\u205fflies\u00a0high", "redkiteflieshigh"),
    ("[V] don\u2019t don't", "dont don't"),
    ("[V] Caf\u00e9 h\u0435llo", "caf hllo"),
    ("[V] a_b 9:30 $5", "a_b 930 5"),
    ("[V] a\t\r\n\u000bb , c", "a b c"),
    ("\U0001F600[V] hi \U0001F600 there", "hi there"),
    ("An error occurred while scraping: [Errno 111] refused", "refused"),
    ("[V] \u0130 \u212a", "i k"),
    ("[V]" + "a" * 100_005, "a" * 99_997),
]


def _raw(spark, texts):
    rows = [("Ana Vale", "Paper Weather", 2016, 2018, f"t{i}", f"https://example.com/t/{i}", t,
             "raw/2025-01-01/a.jsonl", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, RAW_ZONE)


@pytest.mark.parametrize("text,expected", GOLDEN)
def test_golden_case(spark, text, expected):
    out = clean_lyrics(_raw(spark, [text])).collect()
    if expected is None:
        assert out == []
    else:
        assert [r.lyrics for r in out] == [expected]


def test_repeated_rows_stay_repeated_and_columns_renamed(spark):
    out = clean_lyrics(_raw(spark, ["[V] Hi", "[V] Hi"]))
    assert out.columns == ["artist_name", "album_name", "track_title", "genius_url", "lyrics"]
    assert [r.lyrics for r in out.collect()] == ["hi", "hi"]


def test_cleaning_plan_has_no_exchange_and_no_python(spark, scratch):
    path = f"{scratch}/raw"
    _raw(spark, ["[V] a", "b"]).write.parquet(path)
    plan = clean_lyrics(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    assert "IsNotNull(lyrics)" in plan


def test_unicode_variant_keeps_letters_and_splits_on_unicode_spaces(spark):
    texts = ["[V] Caf\u00e9 red\u2005kite don\u2019t \u0436\u0443\u043a"]
    assert [r.lyrics for r in clean_lyrics_unicode(_raw(spark, texts)).collect()] == ["caf\u00e9 red kite dont \u0436\u0443\u043a"]


def test_quarantine_reasons(spark):
    texts = [None, "", "Not found", "[V] fine", "x" * 10 + "[" + "a" * 100_000]
    rows = {(r.reason, r.marker_position, r.text_length)
            for r in quarantine_unclean_records(_raw(spark, texts)).collect()}
    assert rows == {("null_lyrics", None, None), ("no_marker", 0, 0), ("no_marker", 0, 9),
                    ("truncated", 11, 100_011)}


def test_normalised_text_alphabet(spark):
    texts = ["[V] A-b!c d\u2019e\n\n f\tg  ", "[x]  [y] Z_9 '", "[q]\u00e9\u00e8"]
    for r in clean_lyrics(_raw(spark, texts)).collect():
        assert set(r.lyrics) <= set("abcdefghijklmnopqrstuvwxyz0123456789_' ")
        assert "  " not in r.lyrics and r.lyrics == r.lyrics.strip()


def test_cleaning_is_idempotent_after_the_marker_step(spark):
    from songline.functions import text as T
    df = spark.createDataFrame([("a-b  C\u2005d",), ("x y",)], "s string")
    once = df.select(T.normalise_body(T.lowercase_text("s")).alias("s"))
    twice = once.select(T.normalise_body(T.lowercase_text("s")).alias("s"))
    assert once.collect() == twice.collect()
