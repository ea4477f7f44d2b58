"""Ingest as joins: from stored catalogue and search answers to one raw record per track.

The single-item lookups of an interactive fetcher become whole-table steps:

1. resolve each artist search term to the first artist of its current answer;
2. pick, per target, the first album-group release among the first 50 listed whose name matches;
3. list the first 50 tracks of that album;
4. match each track to the first search hit whose artist contains the artist's name;
5. attach the current page fetch of the chosen URL and label it.

"First N" and "first match" are computed on the answer's array inside one row (``transform``,
``filter``, ``slice``), so no window or shuffle is needed for list positions, and a hot artist
with many targets costs a join, not a sort of its whole group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songline.constants import (ALBUM_GROUP, LISTING_LIMIT, LYRICS_NOT_FOUND, SCRAPE_ERROR_PREFIX,
                                URL_NOT_FOUND)
from songline.functions.json import parse_body, variant_list
from songline.functions.text import build_search_key
from songline.operators.clean import UNICODE_SPACE
from songline.operators.pages import label_page_outcomes
from songline.session import cut_lineage, read_table
from songline.sources.logs import current_answers, latest_page_fetch


def _ok_status() -> Column:
    return F.col("status").isNotNull() & (F.col("status") < 400)


def _positioned(items: Column, fields: dict[str, tuple[str, str]]) -> Column:
    """array<variant> -> array<struct<pos int, field...>> keeping each item's 0-based position."""
    return F.transform(items, lambda x, i: F.struct(
        i.cast("int").alias("pos"),
        *[F.try_variant_get(x, path, type_).alias(name) for name, (path, type_) in fields.items()]))


ARTIST_FIELDS = {"artist_id": ("$.id", "string"), "artist_name": ("$.name", "string")}
ALBUM_FIELDS = {"album_id": ("$.id", "string"), "album_name": ("$.name", "string"),
                "release_group": ("$.release_group", "string")}
TRACK_FIELDS = {"track_id": ("$.id", "string"), "track_title": ("$.name", "string"),
                "track_number": ("$.track_number", "bigint")}
HIT_FIELDS = {"hit_artist": ("$.result.primary_artist.name", "string"), "url": ("$.result.url", "string"),
              "hit_title": ("$.result.title", "string")}


def artist_items(answers: DataFrame) -> DataFrame:
    """``(request_key, items)``: ranked artists of usable current artist-search answers."""
    items = _positioned(variant_list(parse_body("body"), "$.artists.items"), ARTIST_FIELDS)
    return answers.filter(_ok_status()).select("request_key", items.alias("items"))


def album_items(answers: DataFrame) -> DataFrame:
    """``(artist_id, items)``: listed releases, a missing release group read as 'album'."""
    raw = _positioned(variant_list(parse_body("body"), "$.items"), ALBUM_FIELDS)
    items = F.transform(raw, lambda a: a.withField("release_group", F.coalesce(a["release_group"], F.lit(ALBUM_GROUP))))
    return answers.filter(_ok_status()).select(F.col("request_key").alias("artist_id"), items.alias("items"))


def track_items(answers: DataFrame) -> DataFrame:
    """``(album_id, items)``: listed tracks in album order."""
    items = _positioned(variant_list(parse_body("body"), "$.items"), TRACK_FIELDS)
    return answers.filter(_ok_status()).select(F.col("request_key").alias("album_id"), items.alias("items"))


def hit_items(answers: DataFrame) -> DataFrame:
    """``(search_key, hits)``: ranked song-search hits; ``hits`` is null unless the body holds a list."""
    hits = _positioned(variant_list(parse_body("body"), "$.response.hits"), HIT_FIELDS)
    return answers.filter(_ok_status()).select(F.col("request_key").alias("search_key"), hits.alias("hits"))


# ---------------------------------------------------------------- flattening

def flatten_artist_search(answers: DataFrame) -> DataFrame:
    """One row per listed artist of each usable current answer, with its rank."""
    return artist_items(answers).select("request_key", F.inline("items"))


def flatten_album_listings(answers: DataFrame) -> DataFrame:
    """One row per listed release with its position among all items and its release group."""
    return album_items(answers).select("artist_id", F.inline("items"))


def flatten_track_listings(answers: DataFrame) -> DataFrame:
    """One row per listed track with its album position."""
    return track_items(answers).select("album_id", F.inline("items"))


def flatten_song_search_hits(answers: DataFrame) -> DataFrame:
    """One row per ranked hit with its primary artist and page URL."""
    return hit_items(answers).select("search_key", F.inline("hits"))


# ---------------------------------------------------------------- ingest steps

def resolve_target_artists(targets: DataFrame, artist_answers: DataFrame) -> DataFrame:
    """First artist of the current search answer per distinct search term, name unchecked."""
    queries = targets.select("artist_query").distinct()
    first = artist_items(artist_answers).select(
        F.col("request_key").alias("artist_query"),
        F.get("items", 0).getField("artist_id").alias("artist_id"),
        F.get("items", 0).getField("artist_name").alias("artist_name"))
    return (queries.join(first, "artist_query", "left")
                   .select("artist_query", "artist_id", "artist_name",
                           F.col("artist_id").isNotNull().alias("resolved")))


def album_candidates(album_answers: DataFrame, limit: int = LISTING_LIMIT, group: str = ALBUM_GROUP) -> DataFrame:
    """``(artist_id, pos, album_id, album_name)``: the first ``limit`` releases of the group per artist."""
    cands = F.slice(F.filter("items", lambda a: a["release_group"] == group), 1, limit)
    return (album_items(album_answers).select("artist_id", F.inline(cands))
                                      .select("artist_id", "pos", "album_id", "album_name"))


def select_target_albums(targets: DataFrame, resolved: DataFrame, album_answers: DataFrame,
                         limit: int = LISTING_LIMIT) -> DataFrame:
    """Per distinct target, the first candidate release whose name equals the target album exactly."""
    t = targets.select("artist_query", "album").distinct()
    r = resolved.filter("resolved").select("artist_query", "artist_id", "artist_name")
    c = album_candidates(album_answers, limit).withColumnRenamed("artist_id", "candidate_artist")
    tr = t.join(r, "artist_query")
    joined = (tr.join(c, (tr["artist_id"] == c["candidate_artist"]) & (tr["album"] == c["album_name"]))
                .select("artist_query", "album", "artist_id", "artist_name", "album_id", "pos"))
    best = F.min_by(F.struct("artist_id", "artist_name", "album_id", "pos"), F.col("pos"))
    return (joined.groupBy("artist_query", "album").agg(best.alias("b"))
                  .select("artist_query", "album", "b.artist_id", "b.artist_name", "b.album_id",
                          F.col("b.pos").alias("album_pos")))


def list_target_tracks(selected: DataFrame, track_answers: DataFrame, limit: int = LISTING_LIMIT) -> DataFrame:
    """The first ``limit`` tracks of each chosen album, one row per target and track item."""
    tracks = track_items(track_answers).select("album_id", F.inline(F.slice("items", 1, limit)))
    return (selected.join(tracks, "album_id")
                    .select("artist_query", "album", "artist_id", "artist_name", "album_id", "pos",
                            "track_title", build_search_key("track_title", "artist_name").alias("search_key")))


def track_matches(tracks: DataFrame, song_answers: DataFrame) -> DataFrame:
    """Each target track with its hits, the chosen hit and the reason when none is chosen.

    Walking the ranked hits stops at the first hit whose artist is null (no match) or whose
    artist, lower-cased, contains the lower-cased artist name (the match).
    """
    hits = hit_items(song_answers)
    j = tracks.join(hits, "search_key", "left")
    artist = F.lower(F.col("artist_name"))
    j = j.withColumn("_stop", F.get(F.filter(
        "hits", lambda h: h["hit_artist"].isNull() | F.lower(h["hit_artist"]).contains(artist)), 0))
    stop = F.col("_stop")
    is_match = stop.isNotNull() & stop["hit_artist"].isNotNull()
    url = F.when(is_match & (stop["url"] != ""), stop["url"])
    reason = (F.when(F.col("hits").isNull(), "no_answer")
               .when(F.size("hits") == 0, "no_hits")
               .when(stop.isNotNull() & stop["hit_artist"].isNull(), "null_artist")
               .when(is_match & url.isNull(), "empty_url")
               .when(url.isNull(), "no_match"))
    return j.select(
        "artist_query", "album", "artist_id", "artist_name", "album_id", "pos", "track_title", "search_key",
        url.alias("url"),
        F.coalesce(url, F.lit(URL_NOT_FOUND)).alias("genius_url"),
        F.when(url.isNotNull(), stop["pos"]).alias("hit_pos"),
        url.isNotNull().alias("matched"),
        reason.alias("reason"),
        F.coalesce(F.transform("hits", lambda h: h["hit_artist"]), F.array().cast("array<string>")).alias("hit_artists"))


def match_track_urls(matches: DataFrame) -> DataFrame:
    """Public columns of the URL choice per target track."""
    return matches.select("artist_query", "album", "pos", "track_title", "artist_name", "url", "genius_url",
                          "hit_pos", "matched")


def attach_pages(matches: DataFrame, current_pages: DataFrame) -> DataFrame:
    """Raw records: the page outcome of each matched URL, or the not-found sentinels.

    Pages are semi-joined to the chosen URLs first, so only needed HTML is parsed, and the
    join back carries text instead of HTML. The matches are computed once for both.
    """
    matches = cut_lineage(matches)
    chosen = matches.filter(F.col("url").isNotNull()).select("url").distinct()
    labelled = label_page_outcomes(current_pages.join(chosen, "url", "left_semi")).select(
        "url", F.col("lyrics").alias("page_lyrics"))
    lyrics = (F.when(F.col("url").isNull(), F.lit(LYRICS_NOT_FOUND))
               .otherwise(F.coalesce("page_lyrics", F.lit(SCRAPE_ERROR_PREFIX))))
    return (matches.join(labelled, "url", "left")
                   .select(F.col("artist_name").alias("artist"), "album", "track_title", "genius_url",
                           lyrics.alias("lyrics")))


# ---------------------------------------------------------------- inputs bundle

@dataclass
class IngestInputs:
    """Targets and the current answer per key of every log the ingest reads."""

    targets: DataFrame
    artists: DataFrame
    albums: DataFrame
    tracks: DataFrame
    songs: DataFrame
    pages: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, with_pages: bool = True) -> "IngestInputs":
        return cls(
            targets=read_table(spark, data_dir, "ingest_targets").select("artist_query", "album"),
            artists=current_answers(spark, data_dir, "artist_search_responses"),
            albums=current_answers(spark, data_dir, "album_list_responses"),
            tracks=current_answers(spark, data_dir, "track_list_responses"),
            songs=current_answers(spark, data_dir, "song_search_responses"),
            pages=latest_page_fetch(spark, data_dir) if with_pages else None,
        )

    def with_targets(self, targets: DataFrame) -> "IngestInputs":
        return IngestInputs(targets, self.artists, self.albums, self.tracks, self.songs, self.pages)

    def resolved(self) -> DataFrame:
        return resolve_target_artists(self.targets, self.artists)

    def selected(self) -> DataFrame:
        return select_target_albums(self.targets, self.resolved(), self.albums)

    def target_tracks(self) -> DataFrame:
        return list_target_tracks(self.selected(), self.tracks)

    def matches(self) -> DataFrame:
        return track_matches(self.target_tracks(), self.songs)

    def records(self) -> DataFrame:
        """One five-field raw record per selected track of every target."""
        return attach_pages(self.matches(), self.pages)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _current_sql(table: str) -> str:
    return (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC) AS rn "
            f"FROM {table}) WHERE rn = 1 AND status IS NOT NULL AND status < 400 AND json_valid(body))")


def _flat_sql(table: str, path: str, key: str, fields: dict[str, tuple[str, str]]) -> str:
    cols = ", ".join(
        f"{'CAST' if t == 'string' else 'TRY_CAST'}(json_extract{'_string' if t == 'string' else ''}(items, '$[' || i || ']{p[1:]}') AS "
        f"{'VARCHAR' if t == 'string' else 'BIGINT'}) AS {n}"
        for n, (p, t) in fields.items())
    return (f"(SELECT {key}, CAST(i AS INTEGER) AS pos, {cols} FROM ("
            f"SELECT request_key AS {key}, items, unnest(range(CAST(json_array_length(items) AS BIGINT))) AS i FROM ("
            f"SELECT request_key, json_extract(body, '{path}') AS items FROM {_current_sql(table)}) "
            f"WHERE json_type(items) = 'ARRAY'))")


# Common table expressions of the whole ingest chain over the response logs and targets.
INGEST_CTES_SQL = f"""
WITH artists AS {_flat_sql('artist_search_responses', '$.artists.items', 'request_key', ARTIST_FIELDS)},
albums_raw AS {_flat_sql('album_list_responses', '$.items', 'artist_id', ALBUM_FIELDS)},
albums AS (SELECT artist_id, pos, album_id, album_name, coalesce(release_group, 'album') AS release_group FROM albums_raw),
tracks_all AS {_flat_sql('track_list_responses', '$.items', 'album_id', TRACK_FIELDS)},
hits AS {_flat_sql('song_search_responses', '$.response.hits', 'search_key', HIT_FIELDS)},
hit_answers AS (SELECT request_key AS search_key, json_extract(body, '$.response.hits') AS h
                FROM {_current_sql('song_search_responses')} WHERE json_type(json_extract(body, '$.response.hits')) = 'ARRAY'),
queries AS (SELECT DISTINCT artist_query FROM ingest_targets),
first_artist AS (SELECT request_key, artist_id, artist_name FROM artists WHERE pos = 0),
resolved AS (SELECT q.artist_query, f.artist_id, f.artist_name, f.artist_id IS NOT NULL AS resolved
             FROM queries q LEFT JOIN first_artist f ON f.request_key = q.artist_query),
targets AS (SELECT DISTINCT artist_query, album FROM ingest_targets),
candidates AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY pos) AS k
                              FROM albums WHERE release_group = 'album') WHERE k <= 50),
chosen AS (SELECT t.artist_query, t.album, r.artist_id, r.artist_name, c.album_id, CAST(c.pos AS INTEGER) AS album_pos,
                  row_number() OVER (PARTITION BY t.artist_query, t.album ORDER BY c.pos) AS k
           FROM targets t JOIN resolved r ON r.artist_query = t.artist_query AND r.resolved
           JOIN candidates c ON c.artist_id = r.artist_id AND c.album_name = t.album),
selected AS (SELECT artist_query, album, artist_id, artist_name, album_id, album_pos FROM chosen WHERE k = 1),
target_tracks AS (SELECT s.artist_query, s.album, s.artist_id, s.artist_name, s.album_id, tr.pos, tr.track_title,
                         tr.track_title || ' ' || s.artist_name AS search_key
                  FROM selected s JOIN tracks_all tr ON tr.album_id = s.album_id AND tr.pos < 50),
stops AS (SELECT t.artist_query, t.album, t.pos, min(h.pos) AS spos
          FROM target_tracks t JOIN hits h ON h.search_key = t.search_key
          WHERE h.hit_artist IS NULL OR contains(lower(h.hit_artist), lower(t.artist_name))
          GROUP BY ALL),
walked AS (SELECT t.*, h.hit_artist AS s_artist, h.url AS s_url, h.pos AS s_pos,
                  ha.h IS NOT NULL AS answered, coalesce(json_array_length(ha.h), 0) AS n_hits
           FROM target_tracks t LEFT JOIN stops s USING (artist_query, album, pos)
           LEFT JOIN hits h ON h.search_key = t.search_key AND h.pos = s.spos
           LEFT JOIN hit_answers ha ON ha.search_key = t.search_key),
matches AS (SELECT *, CASE WHEN s_artist IS NOT NULL AND s_url <> '' THEN s_url END AS url FROM walked)
"""

FLATTEN_ARTIST_SEARCH_SQL = INGEST_CTES_SQL + "SELECT request_key, pos, artist_id, artist_name FROM artists"
FLATTEN_ALBUM_LISTINGS_SQL = INGEST_CTES_SQL + "SELECT artist_id, pos, album_id, album_name, release_group FROM albums"
FLATTEN_TRACK_LISTINGS_SQL = INGEST_CTES_SQL + "SELECT album_id, pos, track_id, track_title, track_number FROM tracks_all"
FLATTEN_SONG_SEARCH_HITS_SQL = INGEST_CTES_SQL + "SELECT search_key, pos, hit_artist, url, hit_title FROM hits"
RESOLVE_TARGET_ARTISTS_SQL = INGEST_CTES_SQL + "SELECT artist_query, artist_id, artist_name, resolved FROM resolved"
SELECT_TARGET_ALBUMS_SQL = INGEST_CTES_SQL + "SELECT * FROM selected"
LIST_TARGET_TRACKS_SQL = INGEST_CTES_SQL + "SELECT * FROM target_tracks"
MATCH_TRACK_URLS_SQL = INGEST_CTES_SQL + """
SELECT artist_query, album, pos, track_title, artist_name, url, coalesce(url, 'Not Found') AS genius_url,
       CASE WHEN url IS NOT NULL THEN CAST(s_pos AS INTEGER) END AS hit_pos, url IS NOT NULL AS matched
FROM matches
"""
UNMATCHED_TRACK_SEARCHES_SQL = INGEST_CTES_SQL + """
SELECT m.artist_query, m.album, m.pos, m.track_title, m.artist_name,
       CASE WHEN NOT m.answered THEN 'no_answer' WHEN m.n_hits = 0 THEN 'no_hits'
            WHEN m.s_pos IS NOT NULL AND m.s_artist IS NULL THEN 'null_artist'
            WHEN m.s_artist IS NOT NULL THEN 'empty_url' ELSE 'no_match' END AS reason,
       coalesce((SELECT list(h.hit_artist ORDER BY h.pos) FROM hits h WHERE h.search_key = m.search_key),
                []::VARCHAR[]) AS hit_artists
FROM matches m WHERE m.url IS NULL
"""
MATCH_POSITION_HISTOGRAM_SQL = INGEST_CTES_SQL + """
SELECT CAST(s_pos AS INTEGER) AS hit_pos, count(*) AS tracks FROM matches WHERE url IS NOT NULL GROUP BY 1
"""
ARTIST_RESOLUTION_MISMATCH_SQL = INGEST_CTES_SQL + """
SELECT r.artist_query, r.artist_id, r.artist_name, (SELECT count(*) FROM ingest_targets t WHERE t.artist_query = r.artist_query) AS targets
FROM resolved r WHERE r.resolved AND lower(regexp_replace(r.artist_query,
     '^[""" + UNICODE_SPACE + "]+|[" + UNICODE_SPACE + """]+$', '', 'g')) <> lower(r.artist_name)
"""
LISTING_TRUNCATION_REPORT_SQL = INGEST_CTES_SQL + """
SELECT 'albums' AS kind, artist_id AS parent_id, count(*) AS items, count(*) - 50 AS beyond
FROM albums WHERE release_group = 'album' GROUP BY artist_id HAVING count(*) > 50
UNION ALL
SELECT 'tracks', album_id, count(*), count(*) - 50 FROM tracks_all GROUP BY album_id HAVING count(*) > 50
"""
