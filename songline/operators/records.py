"""Raw-zone housekeeping and profiles: repeats, versions, consistency, batch shapes, outcomes.

All of these are hash aggregates over ``raw_lyrics``; partial aggregation combines rows inside
each map task before the shuffle, so an artist or file that holds a large share of the rows
does not end up as one oversized task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songline.constants import (HTTP_ERROR_PREFIX, LYRICS_NOT_FOUND, NO_CONTAINER, SCRAPE_ERROR_PREFIX,
                                URL_NOT_FOUND)
from songline.functions import text as T
from songline.schemas import RAW_ZONE
from songline.session import epoch_micros

RAW_COLUMNS = [f.name for f in RAW_ZONE.fields]

DEDUPE_RAW_RECORDS_SQL = """
SELECT DISTINCT artist, album, album_recorded_year, album_release_year, track_title, genius_url,
       lyrics, source_file, landed_at
FROM raw_lyrics
"""

DUPLICATE_RAW_RECORDS_SQL = """
SELECT artist, album, album_recorded_year, album_release_year, track_title, genius_url, lyrics,
       source_file, landed_at, count(*) AS copies
FROM raw_lyrics
GROUP BY ALL
HAVING count(*) > 1
"""

LATEST_TRACK_VERSIONS_SQL = """
SELECT genius_url, artist, album, album_recorded_year, album_release_year, track_title, lyrics,
       source_file, landed_at, versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY genius_url
                               ORDER BY landed_at DESC, lyrics ASC NULLS LAST, source_file ASC,
                                        track_title NULLS FIRST, artist NULLS FIRST, album NULLS FIRST,
                                        album_recorded_year NULLS FIRST, album_release_year NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY genius_url) AS versions
  FROM raw_lyrics
  WHERE genius_url IS NOT NULL AND genius_url <> 'Not Found')
WHERE rn = 1
"""

RAW_RECORD_CONSISTENCY_SQL = """
SELECT artist, album, track_title, genius_url, source_file, landed_at, problems
FROM (
  SELECT *, list_filter([
      CASE WHEN genius_url = 'Not Found' AND lyrics IS DISTINCT FROM 'Not found' THEN 'url_not_found_with_text' END,
      CASE WHEN lyrics = 'Not found' AND genius_url IS DISTINCT FROM 'Not Found' THEN 'text_not_found_with_url' END,
      CASE WHEN genius_url IS NULL OR (genius_url <> 'Not Found' AND NOT starts_with(genius_url, 'http://')
                                       AND NOT starts_with(genius_url, 'https://')) THEN 'url_not_http' END,
      CASE WHEN album_release_year < album_recorded_year THEN 'release_before_recording' END,
      CASE WHEN (album_recorded_year IS NULL) <> (album_release_year IS NULL) THEN 'year_half_missing' END
    ], lambda x: x IS NOT NULL) AS problems
  FROM raw_lyrics)
WHERE len(problems) > 0
"""

RAW_BATCH_SHAPES_SQL = """
SELECT source_file, count(*) AS records,
       count(*) FILTER (WHERE album_recorded_year IS NOT NULL AND album_release_year IS NOT NULL) AS with_years,
       CASE WHEN count(*) FILTER (WHERE album_recorded_year IS NOT NULL AND album_release_year IS NOT NULL) = count(*) THEN 'seven'
            WHEN count(*) FILTER (WHERE album_recorded_year IS NOT NULL AND album_release_year IS NOT NULL) = 0 THEN 'five'
            ELSE 'mixed' END AS shape,
       min(landed_at) AS landed_at, count(DISTINCT artist) AS artists, count(DISTINCT album) AS albums
FROM raw_lyrics
GROUP BY source_file
"""

RAW_ZONE_SENTINEL_SUMMARY_SQL = """
SELECT artist,
       CASE WHEN lyrics IS NULL THEN 'null'
            WHEN lyrics = '' THEN 'empty'
            WHEN lyrics = 'Not found' THEN 'not_found'
            WHEN lyrics = 'Could not find lyrics container on page.' THEN 'no_container'
            WHEN starts_with(lyrics, 'HTTP error occurred while scraping: ') THEN 'http_error'
            WHEN starts_with(lyrics, 'An error occurred while scraping: ') THEN 'scrape_error'
            ELSE 'text' END AS outcome,
       count(*) AS records, count(DISTINCT genius_url) AS urls
FROM raw_lyrics
GROUP BY ALL
"""

ALBUM_RELEASE_LAG_SQL = """
SELECT artist, album, min(album_recorded_year) AS recorded_year, min(album_release_year) AS release_year,
       min(album_release_year) - min(album_recorded_year) AS lag_years,
       count(DISTINCT (album_recorded_year, album_release_year)) AS year_variants
FROM raw_lyrics
WHERE album_recorded_year IS NOT NULL AND album_release_year IS NOT NULL
GROUP BY artist, album
"""

PREAMBLE_LENGTHS_SQL = """
SELECT artist, count(*) AS records, avg(instr(lyrics, '[') - 1) AS avg_preamble,
       CAST(max(instr(lyrics, '[') - 1) AS INTEGER) AS max_preamble,
       count(*) FILTER (WHERE contains(substr(lyrics, 1, instr(lyrics, '[') - 1), 'Read More')) AS with_read_more
FROM raw_lyrics
WHERE instr(lyrics, '[') > 0
GROUP BY artist
"""

RAW_ZONE_PROFILE_SQL = "WITH cols AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS v, {str(t).lower()} AS t FROM raw_lyrics"
    for c, t in [("artist", True), ("album", True), ("album_recorded_year", False), ("album_release_year", False),
                 ("track_title", True), ("genius_url", True), ("lyrics", True), ("source_file", True),
                 ("landed_at", False)]) + """)
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
       CASE WHEN bool_and(t) THEN count(*) FILTER (WHERE v = '') END AS empties,
       count(DISTINCT v) AS distinct_values,
       CASE WHEN bool_and(t) THEN CAST(min(length(v)) AS INTEGER) END AS min_length,
       CASE WHEN bool_and(t) THEN CAST(max(length(v)) AS INTEGER) END AS max_length
FROM cols GROUP BY column_name
"""

# Streaming count per landing day and outcome, as a batch query.
STREAM_SENTINEL_RATES_SQL = """
SELECT CAST(landed_at AS DATE) AS day,
       CASE WHEN lyrics IS NULL THEN 'null'
            WHEN lyrics = '' THEN 'empty'
            WHEN lyrics = 'Not found' THEN 'not_found'
            WHEN lyrics = 'Could not find lyrics container on page.' THEN 'no_container'
            WHEN starts_with(lyrics, 'HTTP error occurred while scraping: ') THEN 'http_error'
            WHEN starts_with(lyrics, 'An error occurred while scraping: ') THEN 'scrape_error'
            ELSE 'text' END AS outcome,
       count(*) AS records
FROM raw_lyrics GROUP BY ALL
"""


def dedupe_raw_records(raw: DataFrame) -> DataFrame:
    """One row per distinct record over all nine columns (null equals null, exact text)."""
    return raw.select(*RAW_COLUMNS).distinct()


def duplicate_raw_records(raw: DataFrame) -> DataFrame:
    """Records that occur more than once, with their number of copies."""
    return (raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
               .filter(F.col("copies") > 1))


def latest_track_versions(raw: DataFrame) -> DataFrame:
    """Newest landed record per page URL, with the number of versions of that URL.

    Ties on ``landed_at`` go to the smallest lyrics (null last), then the smallest source file;
    any remaining tie goes to the smallest title, artist, album and years (nulls first), so the
    choice never depends on task order.
    """
    keep = F.min_by(F.struct(*[c for c in RAW_COLUMNS if c != "genius_url"]),
                    F.struct((-epoch_micros(raw, "landed_at")).alias("t"), F.col("lyrics").isNull().alias("n"),
                             F.col("lyrics"), F.col("source_file"), F.col("track_title"), F.col("artist"),
                             F.col("album"), F.col("album_recorded_year"), F.col("album_release_year")))
    return (raw.filter(F.col("genius_url").isNotNull() & (F.col("genius_url") != URL_NOT_FOUND))
               .groupBy("genius_url")
               .agg(keep.alias("r"), F.count(F.lit(1)).alias("versions"))
               .select("genius_url", "r.artist", "r.album", "r.album_recorded_year", "r.album_release_year",
                       "r.track_title", "r.lyrics", "r.source_file", "r.landed_at", "versions"))


def raw_record_consistency(raw: DataFrame) -> DataFrame:
    """Records whose URL and lyrics sentinels contradict each other, or whose years are impossible."""
    url, lyr = F.col("genius_url"), F.col("lyrics")
    rec, rel = F.col("album_recorded_year"), F.col("album_release_year")
    checks = [
        ((url == URL_NOT_FOUND) & ~lyr.eqNullSafe(LYRICS_NOT_FOUND), "url_not_found_with_text"),
        ((lyr == LYRICS_NOT_FOUND) & ~url.eqNullSafe(URL_NOT_FOUND), "text_not_found_with_url"),
        (url.isNull() | ((url != URL_NOT_FOUND) & ~url.startswith("http://") & ~url.startswith("https://")),
         "url_not_http"),
        (rel < rec, "release_before_recording"),
        (rec.isNull() != rel.isNull(), "year_half_missing"),
    ]
    problems = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in checks]))
    return (raw.select("artist", "album", "track_title", "genius_url", "source_file", "landed_at",
                       problems.alias("problems"))
               .filter(F.size("problems") > 0))


def raw_batch_shapes(raw: DataFrame) -> DataFrame:
    """Per landed file: records, records with both years, five/seven/mixed shape, landing time."""
    both = F.col("album_recorded_year").isNotNull() & F.col("album_release_year").isNotNull()
    agg = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(both, 1)).alias("with_years"),
        F.min("landed_at").alias("landed_at"),
        F.countDistinct("artist").alias("artists"),
        F.countDistinct("album").alias("albums"))
    shape = (F.when(F.col("with_years") == F.col("records"), "seven")
              .when(F.col("with_years") == 0, "five").otherwise("mixed"))
    return agg.select("source_file", "records", "with_years", shape.alias("shape"), "landed_at", "artists", "albums")


def raw_zone_profile(raw: DataFrame, fingerprint_over: int = 64) -> DataFrame:
    """Per raw column: rows, nulls, empty strings, exact distinct values and string lengths.

    The table is unpivoted once into (column, value) pairs, so distinct counting is one
    two-level aggregation for all columns rather than one distinct aggregate per column.
    Values longer than ``fingerprint_over`` characters travel as SHA-256 fingerprints, so the
    shuffle carries 65 characters per lyric text instead of the whole text.
    """
    fields = [f for f in raw.schema.fields if f.name in RAW_COLUMNS]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString() == "string").alias("is_text"),
                 F.col(f.name).cast("string").alias("value"))
        for f in fields]))
    long = raw.select(pairs.alias("p")).select("p.*")
    length = F.length("value")
    key = F.when(length > fingerprint_over, F.concat(F.lit("#"), F.sha2("value", 256))) \
           .otherwise(F.concat(F.lit("="), F.col("value")))
    per_value = (long.select("column_name", "is_text", key.alias("k"), length.alias("len"))
                     .groupBy("column_name", "is_text", "k")
                     .agg(F.count(F.lit(1)).alias("n"), F.max("len").alias("len")))
    prof = per_value.groupBy("column_name", "is_text").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("k").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("k") == "=", F.col("n")).otherwise(0)).alias("empties"),
        F.count("k").alias("distinct_values"),
        F.min("len").alias("min_length"),
        F.max("len").alias("max_length"))
    text = F.col("is_text")
    return prof.select(
        "column_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"),
        F.when(text, F.col("empties")).cast("bigint").alias("empties"),
        F.col("distinct_values").cast("bigint"),
        F.when(text, F.col("min_length")).cast("int").alias("min_length"),
        F.when(text, F.col("max_length")).cast("int").alias("max_length"))


def lyrics_outcome(lyrics: Column) -> Column:
    """What a raw lyrics value is: null, empty, one of the ingest sentinels, or text."""
    return (F.when(lyrics.isNull(), "null")
             .when(lyrics == "", "empty")
             .when(lyrics == LYRICS_NOT_FOUND, "not_found")
             .when(lyrics == NO_CONTAINER, "no_container")
             .when(lyrics.startswith(HTTP_ERROR_PREFIX), "http_error")
             .when(lyrics.startswith(SCRAPE_ERROR_PREFIX), "scrape_error")
             .otherwise("text"))


def raw_zone_sentinel_summary(raw: DataFrame) -> DataFrame:
    """Records and distinct URLs per artist and lyrics outcome."""
    return (raw.groupBy("artist", lyrics_outcome(F.col("lyrics")).alias("outcome"))
               .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("genius_url").alias("urls")))


def album_release_lag(raw: DataFrame) -> DataFrame:
    """Years from recording to release per album, from records that carry both years."""
    rec, rel = F.col("album_recorded_year"), F.col("album_release_year")
    return (raw.filter(rec.isNotNull() & rel.isNotNull())
               .groupBy("artist", "album")
               .agg(F.min(rec).alias("recorded_year"), F.min(rel).alias("release_year"),
                    F.countDistinct(rec, rel).alias("year_variants"))
               .select("artist", "album", "recorded_year", "release_year",
                       (F.col("release_year") - F.col("recorded_year")).alias("lag_years"), "year_variants"))


def preamble_lengths(raw: DataFrame) -> DataFrame:
    """Per artist: length of the text before the first '[' that the cleaner cuts."""
    pos = T.marker_position("lyrics")
    preamble = F.substring(F.col("lyrics"), F.lit(1), pos - 1)
    return (raw.filter(F.col("lyrics").isNotNull() & (pos > 0))
               .groupBy("artist")
               .agg(F.count(F.lit(1)).alias("records"),
                    F.avg(pos - 1).alias("avg_preamble"),
                    F.max(pos - 1).cast("int").alias("max_preamble"),
                    F.count(F.when(preamble.contains("Read More"), 1)).alias("with_read_more")))
