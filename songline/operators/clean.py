"""Cleaning raw lyric records into normalised lyrics.

The cleaner keeps records whose text contains a section marker '[' and normalises the text
from the first marker on. Filter and projection are native expressions, so the job is one scan
with pushed-down ``IsNotNull`` and a single codegen stage: no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songline.functions import text as T

# Reference SQL (DuckDB, over a view named raw_lyrics) for the ASCII cleaner. RE2's \s lacks
# the vertical tab, so it is added by hand; the plain tag pattern is equivalent to the linear one.
CLEAN_LYRICS_SQL = r"""
SELECT artist AS artist_name, album AS album_name, track_title, genius_url,
       trim(regexp_replace(regexp_replace(regexp_replace(
           lower(substr(lyrics, instr(lyrics, '['), 100000)),
           '\[[^\]]*\]', '', 'g'), '[^\w\s\x0B'']', '', 'g'), '[\s\x0B]+', ' ', 'g')) AS lyrics
FROM raw_lyrics
WHERE lyrics IS NOT NULL AND instr(lyrics, '[') > 0
"""

# Reference SQL (DuckDB) for the Unicode cleaner: word characters are letters, letter numbers,
# marks, decimal digits, connector punctuation and join controls; White_Space is listed by hand.
UNICODE_SPACE = r"\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
CLEAN_LYRICS_UNICODE_SQL = r"""
SELECT artist AS artist_name, album AS album_name, track_title, genius_url,
       trim(regexp_replace(regexp_replace(regexp_replace(
           lower(substr(lyrics, instr(lyrics, '['), 100000)),
           '\[[^\]]*\]', '', 'g'),
           '[^\pL\p{Nl}\p{Mn}\p{Me}\p{Mc}\p{Nd}\p{Pc}\x{200C}\x{200D}''""" + UNICODE_SPACE + r"""]', '', 'g'),
           '[""" + UNICODE_SPACE + r"""]+', ' ', 'g')) AS lyrics
FROM raw_lyrics
WHERE lyrics IS NOT NULL AND instr(lyrics, '[') > 0
"""



def over_clean_lyrics(sql: str) -> str:
    """Reference SQL over the cleaned records: prefixes ``sql`` with them as CTE ``clean_lyrics``."""
    cte = f"clean_lyrics AS ({CLEAN_LYRICS_SQL})"
    body = sql.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {cte}, {body[5:]}"
    return f"WITH {cte} {body}"


# Reference SQL for the row count of the loaded lyrics table (DuckDB).
COUNT_LYRICS_ROWS_SQL = """
SELECT count(*) AS row_count FROM raw_lyrics WHERE lyrics IS NOT NULL AND instr(lyrics, '[') > 0
"""

# Reference SQL for the quarantine list (DuckDB).
QUARANTINE_SQL = r"""
SELECT artist, album, track_title, genius_url, source_file, landed_at,
       CASE WHEN lyrics IS NULL THEN 'null_lyrics'
            WHEN instr(lyrics, '[') = 0 THEN 'no_marker'
            ELSE 'truncated' END AS reason,
       CAST(instr(lyrics, '[') AS INTEGER) AS marker_position,
       CAST(length(lyrics) AS INTEGER) AS text_length
FROM raw_lyrics
WHERE lyrics IS NULL OR instr(lyrics, '[') = 0
   OR length(lyrics) - instr(lyrics, '[') + 1 > 100000
"""


def clean_lyrics(raw: DataFrame, max_chars: int = T.MAX_LYRICS_CHARS, unicode: bool = False,
                 extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned records ``(artist_name, album_name, track_title, genius_url, lyrics)``.

    Rows with null text or without '[' are dropped; repeated rows stay repeated; an empty
    cleaned text is kept. ``unicode=True`` keeps non-ASCII letters and treats Unicode spaces as
    spaces. ``extra_columns`` are carried through unchanged (for example ``landed_at``).
    """
    return (raw.filter(F.col("lyrics").isNotNull() & (T.marker_position("lyrics") > 0))
               .select(F.col("artist").alias("artist_name"),
                       F.col("album").alias("album_name"),
                       "track_title",
                       "genius_url",
                       T.normalise_lyrics("lyrics", max_chars, unicode).alias("lyrics"),
                       *extra_columns))


def clean_lyrics_unicode(raw: DataFrame, max_chars: int = T.MAX_LYRICS_CHARS) -> DataFrame:
    """Cleaner variant that keeps Unicode letters and splits words at Unicode spaces."""
    return clean_lyrics(raw, max_chars, unicode=True)


def quarantine_unclean_records(raw: DataFrame, max_chars: int = T.MAX_LYRICS_CHARS) -> DataFrame:
    """Raw records the cleaner drops or truncates, with the reason.

    ``null_lyrics``, ``no_marker`` (empty text and sentinels without '['), or ``truncated`` when
    the text from the first '[' on is longer than the cap.
    """
    pos = T.marker_position("lyrics")
    n = F.length("lyrics")
    reason = (F.when(F.col("lyrics").isNull(), "null_lyrics")
               .when(pos == 0, "no_marker")
               .when(n - pos + 1 > max_chars, "truncated"))
    return (raw.select("artist", "album", "track_title", "genius_url", "source_file", "landed_at",
                       reason.alias("reason"), pos.cast("int").alias("marker_position"),
                       n.cast("int").alias("text_length"))
               .filter(F.col("reason").isNotNull()))
