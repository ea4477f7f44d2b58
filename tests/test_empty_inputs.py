"""Every operator on inputs with no usable rows: no error, no invented rows."""

from __future__ import annotations

import pytest

from songline.operators import clean as C
from songline.operators import emotion as E
from songline.operators import records as R
from songline.operators import similarity as S
from songline.operators import sketches as K
from songline.operators import tags as TG
from songline.operators import words as W
from songline.schemas import RAW_ZONE

# Made-up raw rows that the cleaner drops: null text, empty text and a sentinel without '['.
DROPPED = [("Ana", "Kite", None, None, "t", "Not Found", None, "raw/2025-01-01/a.jsonl", None),
           ("Ana", "Kite", None, None, "t", "Not Found", "", "raw/2025-01-01/a.jsonl", None),
           ("Ana", "Kite", None, None, "t", "Not Found", "Not found", "raw/2025-01-01/a.jsonl", None)]

ON_CLEAN = [W.word_counts_per_track, W.top_words_per_artist, W.top_bigrams_per_artist,
            W.vocabulary_richness_per_album, W.word_document_frequency, W.tfidf_keywords_per_album,
            W.lyrics_length_quantiles, W.approx_distinct_words_per_artist, W.sample_tracks_for_review,
            W.tracks_per_album, K.approx_top_words, S.artist_similarity, E.classify_lyrics_emotion,
            lambda df: W.search_lyrics_phrase(df, "kite")]
ON_RAW = [TG.section_tag_counts, TG.section_credits, TG.repeated_lines_per_track, TG.cleaning_loss_report,
          R.preamble_lengths, S.near_duplicate_lyrics, C.clean_lyrics, C.clean_lyrics_unicode]


@pytest.mark.parametrize("rows", [[], DROPPED], ids=["no_rows", "dropped_rows"])
@pytest.mark.parametrize("op", ON_CLEAN + ON_RAW)
def test_operator_on_unusable_input(spark, op, rows):
    raw = spark.createDataFrame(rows, RAW_ZONE)
    df = op(C.clean_lyrics(raw)) if op in ON_CLEAN else op(raw)
    assert df.collect() == []


def test_cluster_of_pages_without_text(spark):
    raw = spark.createDataFrame([r[:5] + ("https://example.com/1",) + r[6:] for r in DROPPED], RAW_ZONE)
    got = [tuple(r) for r in S.cluster_duplicate_tracks(raw).collect()]
    assert got == [("https://example.com/1", "https://example.com/1", 1)]
