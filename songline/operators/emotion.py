"""Lexicon-based emotion labels for cleaned lyrics.

A lyric is labelled with the emotion whose word list it uses most often; ``neutral`` when it
uses none. Matching runs in-row against literal word sets (Spark turns a long ``isin`` into a
hash-set lookup), so labelling is one projection with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songline.functions import text as T

# Word lists per emotion, in the order used to break ties. Cleaned lyrics are lower case.
EMOTION_LEXICON = {
    "joy": ["happy", "joy", "smile", "laugh", "sunshine", "dance", "celebrate", "glad", "bright", "fun",
            "delight", "cheer", "shine", "alive", "free"],
    "love": ["love", "lover", "darling", "baby", "kiss", "heart", "hold", "together", "forever", "sweet",
             "honey", "embrace", "adore", "tender", "romance"],
    "sadness": ["sad", "cry", "tears", "lonely", "alone", "broken", "lost", "pain", "sorrow", "miss",
                "gone", "goodbye", "empty", "blue", "grief"],
    "anger": ["angry", "hate", "rage", "fight", "fire", "burn", "mad", "scream", "kill", "war", "enemy",
              "fury", "blood", "revenge", "damn"],
    "fear": ["fear", "afraid", "scared", "dark", "darkness", "nightmare", "danger", "hide", "run", "panic",
             "shadow", "terror", "worry", "tremble", "ghost"],
}
NEUTRAL = "neutral"


def _in_list(ws: list[str]):
    return lambda x: x.isin(ws)


def classify_lyrics_emotion(clean: DataFrame) -> DataFrame:
    """Per cleaned row: emotion, the number of lexicon words it matched, and that emotion's share."""
    with_words = clean.select("artist_name", "album_name", "track_title", "genius_url",
                              T.words("lyrics").alias("_w"))
    w = F.col("_w")
    scores = [F.size(F.filter(w, _in_list(ws))).alias(name) for name, ws in EMOTION_LEXICON.items()]
    scored = with_words.select("artist_name", "album_name", "track_title", "genius_url",
                               F.size(w).alias("_n"), *scores)
    names = list(EMOTION_LEXICON)
    best = F.greatest(*[F.col(n) for n in names])
    label = F.lit(NEUTRAL)
    for n in reversed(names):
        label = F.when((F.col(n) == best) & (best > 0), F.lit(n)).otherwise(label)
    matched = sum((F.col(n) for n in names), F.lit(0))
    return scored.select("artist_name", "album_name", "track_title", "genius_url",
                         label.alias("emotion"), matched.cast("int").alias("matched_words"),
                         F.when(matched > 0, best / matched).alias("confidence"))
