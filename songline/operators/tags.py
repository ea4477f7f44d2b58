"""Section tags, credits, repeated lines and what the ASCII cleaner deletes.

All work happens on arrays inside each row (regex extraction, ``transform``, ``filter``), so
the only shuffle is the final small aggregation.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songline.constants import ASCII_SPACE_RUN
from songline.functions import text as T
from songline.session import cut_lineage

# Least share of tracks that make an order of sections a pattern; patterns may have any length.
MIN_SHARE = 0.1
MAX_PATTERN = 2**31 - 1
# A complete tag '[...]' or an unclosed tail '[...' (matched once so the scan stays linear).
TAG_OR_TAIL = r"\[[^\]]*+\]|\[[^\]]*+\z"
# Code points counted by the cleaning-loss report (Java regex classes).
NON_ASCII_LETTER = r"[\p{L}&&[^\x00-\x7F]]"
NON_ASCII_SPACE = r"[\p{IsWhite_Space}&&[^\x00-\x7F]]"
CURLY_APOSTROPHE = "’"
ASTRAL = r"[\x{10000}-\x{10FFFF}]"

# Reference SQL (DuckDB). RE2's \s lacks the vertical tab, so it is added by hand.
_BODY = r"regexp_replace(lower(substr(lyrics, instr(lyrics, '['), 100000)), '\[[^\]]*\]', '', 'g')"

CLEANING_LOSS_REPORT_SQL = r"""
WITH b AS (SELECT artist, album, track_title, genius_url, """ + _BODY + r""" AS t
           FROM raw_lyrics WHERE instr(lyrics, '[') > 0)
SELECT artist, album, track_title, genius_url,
       CAST((length(t) - length(regexp_replace(t, '\pL', '', 'g')))
            - (length(t) - length(regexp_replace(t, '[A-Za-z]', '', 'g'))) AS INTEGER) AS non_ascii_letters,
       CAST(length(t) - length(regexp_replace(t, '[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g')) AS INTEGER) AS unicode_spaces,
       CAST(length(t) - length(replace(t, chr(8217), '')) AS INTEGER) AS curly_apostrophes,
       CAST(length(t) - length(regexp_replace(t, '[\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS emoji
FROM b
"""

SECTION_TAG_COUNTS_SQL = r"""
WITH r AS (SELECT row_number() OVER () AS rid, lower(substr(lyrics, instr(lyrics, '['), 100000)) AS t
           FROM raw_lyrics WHERE instr(lyrics, '[') > 0),
c AS (SELECT rid, unnest(regexp_extract_all(t, '\[([^\]]*)\]', 1)) AS content FROM r),
n AS (SELECT rid, regexp_replace(trim(regexp_replace(split_part(content, ':', 1), '[\s\x0B]+', ' ', 'g')), ' [0-9]+$', '') AS tag FROM c)
SELECT tag, count(*) AS occurrences, count(DISTINCT rid) AS records FROM n GROUP BY tag
"""

SECTION_CREDITS_SQL = r"""
WITH r AS (SELECT artist, substr(lyrics, instr(lyrics, '['), 100000) AS t FROM raw_lyrics WHERE instr(lyrics, '[') > 0),
c AS (SELECT artist, unnest(regexp_extract_all(t, '\[([^\]]*)\]', 1)) AS content FROM r),
k AS (SELECT artist, substr(content, instr(content, ':') + 1) AS credit FROM c WHERE instr(content, ':') > 0),
p AS (SELECT artist, trim(regexp_replace(unnest(regexp_split_to_array(credit, '[&,]')), '[\s\x0B]+', ' ', 'g')) AS credited FROM k)
SELECT artist, credited, count(*) AS occurrences FROM p WHERE credited <> '' GROUP BY ALL
"""

REPEATED_LINES_PER_TRACK_SQL = r"""
WITH d AS (SELECT DISTINCT artist, album, track_title, genius_url, lyrics FROM raw_lyrics WHERE instr(lyrics, '[') > 0),
l AS (SELECT artist, album, track_title, genius_url, lyrics,
             trim(regexp_replace(regexp_replace(unnest(string_split(""" + _BODY + r""", chr(10))),
                  '[^\w\s\x0B'']', '', 'g'), '[\s\x0B]+', ' ', 'g')) AS line FROM d)
SELECT artist, album, track_title, genius_url, line, CAST(count(*) AS INTEGER) AS repeats
FROM l WHERE line <> '' GROUP BY artist, album, track_title, genius_url, lyrics, line HAVING count(*) >= 2
"""


def _kept(raw: DataFrame) -> DataFrame:
    return raw.filter(T.has_marker("lyrics"))


def _tag_contents(text) -> "F.Column":
    """Contents of every closed '[...]' tag, in order; an unclosed tail is not a tag."""
    found = F.regexp_extract_all(text, F.lit(TAG_OR_TAIL), 0)
    closed = F.filter(found, lambda m: m.endswith("]"))
    return F.transform(closed, lambda m: F.substring(m, F.lit(2), F.length(m) - 2))


def _collapse_trim(c) -> "F.Column":
    return F.trim(F.regexp_replace(c, ASCII_SPACE_RUN, " "))


def tag_names(text) -> "F.Column":
    """Names of a text's tags in order, without credits and numbers ('[Verse 2: A]' gives 'verse')."""
    return F.transform(_tag_contents(T.lowercase_text(T.strip_preamble(text))), lambda c: F.regexp_replace(
        _collapse_trim(F.substring_index(c, ":", 1)), r" [0-9]+$", ""))


def section_tag_counts(raw: DataFrame) -> DataFrame:
    """Occurrences and records per tag name ('verse 2' counts as 'verse')."""
    tagged = (_kept(raw).select(F.array_sort(tag_names("lyrics")).alias("_s"))
                        .select(F.explode(T.first_occurrence_flags("_s")).alias("t")))
    return (tagged.groupBy(F.col("t.word").alias("tag"))
                  .agg(F.count(F.lit(1)).alias("occurrences"), F.sum("t.first").cast("bigint").alias("records")))


def section_credits(raw: DataFrame) -> DataFrame:
    """Per artist, how often each name is credited after the ':' of a section tag."""
    body = T.strip_preamble("lyrics")
    credits = F.transform(
        F.filter(_tag_contents(body), lambda c: F.instr(c, ":") > 0),
        lambda c: F.substring(c, F.instr(c, ":") + 1, F.length(c)))
    parts = F.flatten(F.transform(credits, lambda c: F.transform(F.split(c, "[&,]"), lambda p: _collapse_trim(p))))
    return (_kept(raw).select("artist", F.explode(F.filter(parts, lambda p: p != "")).alias("credited"))
                      .groupBy("artist", "credited").agg(F.count(F.lit(1)).alias("occurrences")))


def section_order_patterns(raw: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``(pattern, tracks, share)``: orders of two or more tag names that at least ``min_share`` of all tracks follow.

    ``raw`` has one record per track. Other tags may stand between those of a pattern, and a track without
    tags counts as one that follows none.
    """
    tracks = cut_lineage(_kept(raw).select(F.transform(tag_names("lyrics"), lambda name: F.array(name)).alias("sequence")))
    n = tracks.count()
    if n == 0:
        return tracks.select(F.flatten("sequence").alias("pattern"), F.lit(0).cast("long").alias("tracks"), F.lit(0.0).alias("share"))
    # The search gets a slightly lower bound, as its own product with the number of tracks is rounded.
    search = PrefixSpan(minSupport=min_share * (1 - 1e-9), maxPatternLength=MAX_PATTERN, sequenceCol="sequence")
    found = search.findFrequentSequentialPatterns(tracks).select(F.flatten("sequence").alias("pattern"), F.col("freq").alias("tracks"))
    return found.filter(F.size("pattern") > 1).withColumn("share", F.col("tracks") / n)


def repeated_lines_per_track(raw: DataFrame) -> DataFrame:
    """Lines occurring at least twice within one record, after cleaning each line.

    A record is told by its columns and a 128-bit hash of its text, so whole texts aren't shuffled.
    Identical records hold the same lines at the same places, so distinct places are counted.
    """
    lines = F.transform(F.split(T.tagged_body("lyrics"), "\n"), lambda l: T.normalise_body(l))
    record = ["artist", "album", "track_title", "genius_url"]
    placed = _kept(raw).select(*record, F.xxhash64("lyrics").alias("_h1"), F.xxhash64(F.lit("second"), "lyrics").alias("_h2"),
                               F.posexplode(lines).alias("place", "line"))
    return (placed.filter(F.col("line") != "").groupBy(*record, "_h1", "_h2", "line")
                  .agg(F.countDistinct("place").cast("int").alias("repeats")).filter(F.col("repeats") >= 2)
                  .select(*record, "line", "repeats"))


def _count_matches(text, pattern: str) -> "F.Column":
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("int")


def cleaning_loss_report(raw: DataFrame) -> DataFrame:
    """Per kept record: non-ASCII letters, Unicode spaces, curly apostrophes and emoji the cleaner deletes."""
    body = T.tagged_body("lyrics")
    return (_kept(raw).select("artist", "album", "track_title", "genius_url", body.alias("_b"))
                      .select("artist", "album", "track_title", "genius_url",
                              _count_matches(F.col("_b"), NON_ASCII_LETTER).alias("non_ascii_letters"),
                              _count_matches(F.col("_b"), NON_ASCII_SPACE).alias("unicode_spaces"),
                              _count_matches(F.col("_b"), CURLY_APOSTROPHE).alias("curly_apostrophes"),
                              _count_matches(F.col("_b"), ASTRAL).alias("emoji")))
