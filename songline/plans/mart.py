"""Linked artist, album and track tables for dashboards, with keys that outlast every later run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songline.operators.clean import clean_lyrics
from songline.operators.words import word_counts_per_track
from songline.plans.etl import UPSERT_KEY, path_exists, upsert_lyrics
from songline.session import cut_lineage

ARTIST = ["artist_name"]
ALBUM = ["artist_name", "album_name"]
TRACK = list(UPSERT_KEY)

# Reference SQL (DuckDB) for the dashboard tables without their keys.
LYRICS_MART_SQL = r"""
WITH c AS (SELECT artist AS artist_name, album AS album_name, track_title, genius_url, landed_at,
             trim(regexp_replace(regexp_replace(regexp_replace(lower(substr(lyrics, instr(lyrics, '['), 100000)),
                  '\[[^\]]*\]', '', 'g'), '[^\w\s\x0B'']', '', 'g'), '[\s\x0B]+', ' ', 'g')) AS lyrics
           FROM raw_lyrics WHERE instr(lyrics, '[') > 0),
t AS (SELECT *, CASE WHEN lyrics = '' THEN [] ELSE string_split(lyrics, ' ') END AS w FROM c
      QUALIFY row_number() OVER (PARTITION BY artist_name, album_name, track_title, genius_url ORDER BY landed_at DESC, lyrics) = 1)
SELECT artist_name, album_name, track_title, genius_url,
       (SELECT min(album_release_year) FROM raw_lyrics r WHERE r.artist IS NOT DISTINCT FROM t.artist_name
          AND r.album IS NOT DISTINCT FROM t.album_name) AS release_year,
       CAST(len(w) AS INTEGER) AS words, CAST(len(list_distinct(w)) AS INTEGER) AS distinct_words
FROM t
"""


def matched(a: DataFrame, b: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Rows of both that agree in all columns, null with null; these columns appear once."""
    on = reduce(Column.__and__, (a[name].eqNullSafe(b[name]) for name in columns))
    joined = a.join(b, on, how)
    return joined if how == "left_anti" else joined.drop(*(b[name] for name in columns))


def keyed(rows: DataFrame, path: str, identity: list[str], key: str) -> DataFrame:
    """The rows, one per ``identity``, with their number ``key``.

    Numbers are kept at ``path``. Rows that have none yet get numbers above all others, so a number once
    given stays with its row.
    """
    members = rows.select(*identity).distinct()
    base = 0
    if path_exists(rows.sparkSession, path):
        known = rows.sparkSession.read.parquet(path)
        members = matched(members, known, identity, "left_anti")
        base = (known.agg(F.max(key)).first()[0] or 0) + 1
    cut_lineage(members).withColumn(key, F.monotonically_increasing_id() + base).write.mode("append").parquet(path)
    return matched(rows, rows.sparkSession.read.parquet(path), identity)


def publish_mart(spark: SparkSession, folder: str, raw: DataFrame) -> DataFrame:
    """Add raw records to the lyrics kept in ``folder`` and publish the tables ``artists``, ``albums`` and ``tracks``.

    Returns their rows put together, one per track. An album's release year is the earliest that any of
    its records gives, also those without usable lyrics.
    """
    lyrics = upsert_lyrics(spark, f"{folder}/lyrics", clean_lyrics(raw, extra_columns=("landed_at",)))
    dated = raw.groupBy(F.col("artist").alias("artist_name"), F.col("album").alias("album_name"))
    dated.agg(F.min("album_release_year").alias("release_year")).write.mode("append").parquet(f"{folder}/years")
    years = spark.read.parquet(f"{folder}/years").groupBy(*ALBUM).agg(F.min("release_year").alias("release_year"))

    def publish(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    artists = publish(keyed(lyrics.select(*ARTIST).distinct(), f"{folder}/artist_keys", ARTIST, "artist_key"), "artists")
    albums = keyed(lyrics.select(*ALBUM).distinct(), f"{folder}/album_keys", ALBUM, "album_key")
    albums = publish(matched(matched(albums, artists, ARTIST), years, ALBUM, "left"), "albums")
    tracks = keyed(word_counts_per_track(lyrics).drop("chars"), f"{folder}/track_keys", TRACK, "track_key")
    tracks = publish(matched(tracks, albums.drop("artist_key", "release_year"), ALBUM).drop(*ALBUM), "tracks")
    return (tracks.join(albums, "album_key").select("artist_key", "album_key", "track_key", *TRACK, "release_year", "words", "distinct_words"))
