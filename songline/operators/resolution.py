"""Artist names as people type them, matched to listed artists despite typing errors.

Two names at most two edits apart have a string in common that each becomes by deleting at most two
characters. Listed names and typed ones are joined on such strings, so each meets only the few that may
be close, and the edit distance is computed for these alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songline.functions import text as T
from songline.session import cut_lineage

MAX_DISTANCE = 2
# Characters at the front of a name that join keys are made of. Only these are varied, so the number of
# keys has a bound however long the name is.
KEY_CHARS = 14


def comparable(name) -> Column:
    """A name in lower case, with single spaces and none at its ends."""
    return F.lower(T.trim_text(T.collapse_whitespace(name, unicode=True)))


def deletion_keys(name: str) -> Column:
    """What the front of a name can become by deleting up to two characters, cut to equal length.

    If two names share a string after deletions, they share its first ``KEY_CHARS - 2`` characters,
    which stem from the first ``KEY_CHARS`` of each.
    """
    front = F.left(name, F.lit(KEY_CHARS))
    without = lambda s: F.transform(F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
                                    lambda i: F.concat(F.left(s, i - 1), F.substring(s, i + 1, F.lit(KEY_CHARS))))
    once = without(front)
    twice = F.flatten(F.transform(once, without))
    return F.array_distinct(F.transform(F.concat(F.array(front), once, twice), lambda s: F.left(s, F.lit(KEY_CHARS - MAX_DISTANCE))))


def resolve_typed_artists(requests: DataFrame, listed: DataFrame) -> DataFrame:
    """``(artist_typed, artist_id, artist_name, distance, requests)``: the closest listed artist per typed name.

    ``listed`` has ``artist_id`` and ``artist_name``. Case and white space apart, up to two characters
    may be missing, surplus or wrong; ties go to the smaller name, then id. A name with no artist that
    close has nulls. Names that differ only in case or white space are looked up once.
    """
    terms = cut_lineage(requests.groupBy("artist_typed").agg(F.count(F.lit(1)).alias("requests"))
                                .withColumn("wanted", comparable("artist_typed")))
    artist = F.struct("artist_name", "artist_id")
    names = cut_lineage(listed.dropna(subset=["artist_id", "artist_name"]).groupBy(comparable("artist_name").alias("name"))
                              .agg(F.min(artist).alias("artist")))
    exact = terms.select("wanted").distinct().join(names, F.col("wanted") == F.col("name"), "left")
    exact = cut_lineage(exact.select("wanted", F.when(F.col("artist").isNotNull(), F.struct(F.lit(0).alias("distance"), "artist")).alias("best")))
    index = names.withColumn("key", F.explode(deletion_keys("name")))
    asked = exact.filter("best is null").select("wanted", F.explode(deletion_keys("wanted")).alias("key"))
    distance = F.levenshtein("wanted", "name", MAX_DISTANCE)
    close = (asked.join(index, "key").withColumn("distance", distance).filter("distance >= 0")
                  .groupBy("wanted").agg(F.min(F.struct("distance", "artist")).alias("best")))
    best = exact.filter("best is not null").unionByName(close)
    return terms.join(best, "wanted", "left").select("artist_typed", "best.artist.artist_id", "best.artist.artist_name",
                                                     "best.distance", "requests")
