"""Lyrics split at their section tags, scripts of their letters, and their history over landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songline.constants import ASCII_SPACE_RUN
from songline.functions import text as T

# A tag with the text up to the next one, where every '[' closes.
TAG_AND_TEXT = r"\[[^\]]*+\][^\[]*+"

SPLIT_LYRICS_SECTIONS_SQL = r"""
WITH k AS (SELECT row_number() OVER () AS rid, *, substr(lyrics, instr(lyrics, '['), 100000) AS t
           FROM raw_lyrics WHERE instr(lyrics, '[') > 0),
s AS (SELECT *, regexp_extract_all(t, '\[[^\]]*\]') AS tags, string_split_regex(t, '\[[^\]]*\]') AS parts FROM k),
r AS (SELECT artist, album, track_title, genius_url, unnest(range(1, greatest(len(tags), 1) + 1)) AS i, tags, parts, t FROM s)
SELECT artist, album, track_title, genius_url, CAST(i AS INTEGER) AS section,
       trim(regexp_replace(tags[i][2:-2], '[\s\x0B]+', ' ', 'g')) AS tag,
       trim(regexp_replace(regexp_replace(lower(CASE WHEN len(tags) = 0 THEN t ELSE parts[i + 1] END),
            '[^\w\s\x0B'']', '', 'g'), '[\s\x0B]+', ' ', 'g')) AS lyrics
FROM r
"""

LYRICS_VERSION_HISTORY_SQL = r"""
WITH c AS (SELECT artist AS artist_name, album AS album_name, track_title, genius_url, landed_at, min(
             trim(regexp_replace(regexp_replace(regexp_replace(
                lower(substr(lyrics, instr(lyrics, '['), 100000)),
                '\[[^\]]*\]', '', 'g'), '[^\w\s\x0B'']', '', 'g'), '[\s\x0B]+', ' ', 'g'))) AS lyrics
           FROM raw_lyrics WHERE instr(lyrics, '[') > 0 GROUP BY ALL),
l AS (SELECT *, lag(lyrics) OVER w AS before, row_number() OVER w AS n FROM c
      WINDOW w AS (PARTITION BY artist_name, album_name, track_title, genius_url ORDER BY landed_at))
SELECT artist_name, album_name, track_title, genius_url, CAST(row_number() OVER w AS INTEGER) AS version, lyrics,
       landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM l WHERE n = 1 OR lyrics <> before
WINDOW w AS (PARTITION BY artist_name, album_name, track_title, genius_url ORDER BY landed_at)
"""


def split_lyrics_sections(raw: DataFrame) -> DataFrame:
    """One row per tag of each kept record: its number, its content and the cleaned text up to the next tag.

    A record without a complete tag gives one row with a null tag and its whole cleaned text. What
    follows the last ']' is set aside, so that every '[' in the rest closes, and joins the last section.
    """
    body = T.strip_preamble("lyrics")
    tail = F.substring_index("body", "]", -1)
    closed = F.left("body", F.length("body") - F.length(tail))
    found = F.regexp_extract_all(closed, F.lit(TAG_AND_TEXT), 0)
    pieces = F.when(F.size("found") > 0, F.concat(F.slice("found", 1, F.size("found") - 1),
                                                  F.array(F.concat(F.element_at("found", -1), "tail"))))
    end = lambda piece: F.instr(piece, "]")
    tidy = lambda tag: F.trim(F.regexp_replace(tag, ASCII_SPACE_RUN, " "))
    sections = F.transform(pieces, lambda p, i: F.struct(
        (i + 1).cast("int").alias("section"), tidy(F.substring(p, F.lit(2), end(p) - 2)).alias("tag"),
        F.substring(p, end(p) + 1, F.length(p)).alias("text")))
    whole = F.array(F.struct(F.lit(1).alias("section"), F.lit(None).cast("string").alias("tag"), F.col("body").alias("text")))
    columns = ["artist", "album", "track_title", "genius_url"]
    return (raw.filter(T.has_marker("lyrics")).select(*columns, body.alias("body"))
               .select(*columns, "body", found.alias("found"), tail.alias("tail"))
               .select(*columns, F.inline(F.coalesce(sections, whole)))
               .select(*columns, "section", "tag", T.normalise_phrase("text").alias("lyrics")))


def lyrics_language_mix(raw: DataFrame) -> DataFrame:
    """Per artist and Unicode script: letters, their share of the artist's, and the artist's non-ASCII share.

    Letters are counted by character first, so the script is looked up once for each character and
    artist.
    """
    letters = F.regexp_extract_all(T.tagged_body("lyrics"), F.lit(r"\p{L}"), 0)
    counted = (raw.filter(T.has_marker("lyrics")).select("artist", F.explode(letters).alias("letter"))
                  .groupBy("artist", "letter").agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("code", F.ascii("letter")))
    name = F.expr("reflect('java.lang.Character$UnicodeScript', 'of', code)")
    long_name = F.replace(F.initcap(F.replace(name, F.lit("_"), F.lit(" "))), F.lit(" "), F.lit("_"))
    by_script = counted.groupBy("artist", long_name.alias("script")).agg(
        F.sum("n").alias("letters"), F.sum(F.when(F.col("code") > 0x7F, F.col("n")).otherwise(0)).alias("beyond"))
    of_artist = Window.partitionBy("artist")
    return by_script.select("artist", "script", "letters", (F.col("letters") / F.sum("letters").over(of_artist)).alias("share"),
                            (F.sum("beyond").over(of_artist) / F.sum("letters").over(of_artist)).alias("non_ascii_share"))


def lyrics_version_history(clean: DataFrame) -> DataFrame:
    """One row per version of each track's text, with the time from and up to which it held.

    ``clean`` holds cleaned records with ``landed_at``. Of several texts that landed together the
    smallest counts; landings with an unchanged text continue a version.
    """
    track = ["artist_name", "album_name", "track_title", "genius_url"]
    landed = clean.groupBy(*track, "landed_at").agg(F.min("lyrics").alias("lyrics"))
    by_time = Window.partitionBy(*track).orderBy("landed_at")
    changed = landed.withColumn("before", F.lag("lyrics").over(by_time)).filter("before is null or before != lyrics")
    return changed.select(*track, F.row_number().over(by_time).cast("int").alias("version"), "lyrics",
                          F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(by_time).alias("valid_to"))
