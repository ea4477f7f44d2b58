"""Ingest reports: how far each target got, where matching failed, what was fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songline.constants import ALBUM_GROUP, LISTING_LIMIT
from songline.functions import text as T
from songline.functions.json import parse_body
from songline.operators.ingest import (IngestInputs, album_items, flatten_track_listings, list_target_tracks,
                                       match_track_urls, select_target_albums, track_matches)
from songline.operators.pages import label_page_outcomes
from songline.session import cut_lineage
from songline.sources.logs import PAGE_LOG, RESPONSE_LOGS

# Reference SQL (DuckDB): answers per log and status, current and superseded.
RESPONSE_FAILURE_SUMMARY_SQL = "WITH logs AS (" + " UNION ALL ".join(
    [f"SELECT '{n}' AS source, request_key AS k, status, body, fetched_at, true AS js FROM {n}" for n in RESPONSE_LOGS]
    + [f"SELECT '{PAGE_LOG}', url, status, html, fetched_at, false FROM {PAGE_LOG}"]) + """),
cur AS (SELECT source, k, status FROM (
          SELECT *, row_number() OVER (PARTITION BY source, k ORDER BY fetched_at DESC) AS rn FROM logs) WHERE rn = 1)
SELECT source, CAST(status AS INTEGER) AS status, count(*) AS rows, count(DISTINCT k) AS keys,
       (SELECT count(*) FROM cur WHERE cur.source = l.source AND cur.status IS NOT DISTINCT FROM l.status) AS current,
       count(*) FILTER (WHERE body IS NULL OR (js AND NOT coalesce(json_valid(body), false))) AS bad_body
FROM logs l GROUP BY source, status
"""


def ingest_outcome_by_target(inputs: IngestInputs) -> DataFrame:
    """Per distinct target: the first failing step and counts of tracks, matches and usable pages."""
    targets = inputs.targets.select("artist_query", "album").distinct()
    # Each step is computed once: the next ones and the report read its stored result.
    resolved = cut_lineage(inputs.resolved())
    selected = cut_lineage(select_target_albums(inputs.targets, resolved, inputs.albums))
    matches = cut_lineage(track_matches(list_target_tracks(selected, inputs.tracks), inputs.songs))
    chosen = matches.filter(F.col("url").isNotNull()).select("url").distinct()
    ok_urls = (label_page_outcomes(inputs.pages.join(chosen, "url", "left_semi"))
               .filter(F.col("outcome") == "ok").select("url", F.lit(True).alias("page_ok")))
    per_target = (matches.join(ok_urls, "url", "left")
                         .groupBy("artist_query", "album")
                         .agg(F.count(F.lit(1)).alias("tracks"),
                              F.count(F.when(F.col("matched"), 1)).alias("matched"),
                              F.count(F.when(F.col("matched") & F.col("page_ok"), 1)).alias("with_text")))
    sel = selected.select("artist_query", "album", F.lit(True).alias("has_album"))
    j = (targets.join(resolved.select("artist_query", "resolved"), "artist_query", "left")
                .join(sel, ["artist_query", "album"], "left")
                .join(per_target, ["artist_query", "album"], "left"))
    stage = (F.when(~F.coalesce(F.col("resolved"), F.lit(False)), "no_artist")
              .when(F.col("has_album").isNull(), "no_album")
              .when(F.col("tracks").isNull(), "no_tracks")
              .otherwise("done"))
    return j.select("artist_query", "album", stage.alias("stage"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("tracks", "matched", "with_text")])


def artist_resolution_mismatch(inputs: IngestInputs) -> DataFrame:
    """Resolved search terms whose first artist's name differs from the term, white space around it and case apart."""
    counts = inputs.targets.groupBy("artist_query").agg(F.count(F.lit(1)).alias("targets"))
    r = inputs.resolved().filter("resolved")
    differs = F.lower(T.strip_whitespace("artist_query")) != F.lower(F.col("artist_name"))
    return (r.filter(differs)
             .join(counts, "artist_query")
             .select("artist_query", "artist_id", "artist_name", "targets"))


def listing_truncation_report(inputs: IngestInputs, limit: int = LISTING_LIMIT) -> DataFrame:
    """Artists with more than ``limit`` album-group releases and albums with more than ``limit`` tracks."""
    albums = (album_items(inputs.albums)
              .select(F.lit("albums").alias("kind"), F.col("artist_id").alias("parent_id"),
                      F.size(F.filter("items", lambda a: a["release_group"] == ALBUM_GROUP)).cast("bigint").alias("items")))
    tracks = (flatten_track_listings(inputs.tracks).groupBy("album_id").agg(F.count(F.lit(1)).alias("items"))
              .select(F.lit("tracks").alias("kind"), F.col("album_id").alias("parent_id"), "items"))
    return (albums.unionByName(tracks).filter(F.col("items") > limit)
                  .withColumn("beyond", F.col("items") - F.lit(limit)))


def unmatched_track_searches(inputs: IngestInputs) -> DataFrame:
    """Target tracks without a chosen page, with the reason and the hit artists seen."""
    return (inputs.matches().filter(~F.col("matched"))
                  .select("artist_query", "album", "pos", "track_title", "artist_name", "reason", "hit_artists"))


def match_position_histogram(inputs: IngestInputs) -> DataFrame:
    """Number of matched tracks per rank of the chosen hit."""
    return (match_track_urls(inputs.matches()).filter("matched")
            .groupBy("hit_pos").agg(F.count(F.lit(1)).alias("tracks")))


def page_coverage(inputs: IngestInputs) -> DataFrame:
    """URLs chosen by the ingest versus pages fetched, with fetch counts and current outcomes."""
    chosen = inputs.matches().filter(F.col("url").isNotNull()).select("url").distinct() \
                   .withColumn("chosen", F.lit(True))
    fetched = label_page_outcomes(inputs.pages).select("url", "fetches", "outcome")
    return (chosen.join(fetched, "url", "full")
                  .select("url", F.coalesce("chosen", F.lit(False)).alias("chosen"),
                          F.col("fetches").isNotNull().alias("fetched"),
                          F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches"), "outcome"))


def response_failure_summary(logs: dict[str, DataFrame]) -> DataFrame:
    """Per log and status: rows, keys, keys currently at that status, and rows with unusable bodies.

    ``logs`` maps a source name to ``(log, json_body)``: the raw log with columns ``key``,
    ``status``, ``body`` and ``fetched_at``, and whether bodies that are not valid JSON count as bad.
    """
    parts = []
    for source, (log, json_body) in logs.items():
        bad = F.col("body").isNull()
        if json_body:
            bad = bad | parse_body("body").isNull()
        rows = log.select("key", "status", "fetched_at", bad.alias("bad"))
        per_status = rows.groupBy("status").agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct("key").alias("keys"),
            F.count(F.when(F.col("bad"), 1)).alias("bad_body"))
        current = (rows.groupBy("key").agg(F.max_by("status", "fetched_at").alias("status"))
                       .groupBy("status").agg(F.count(F.lit(1)).alias("current")))
        parts.append(per_status.join(current, per_status["status"].eqNullSafe(current["status"]), "left")
                               .select(F.lit(source).alias("source"), per_status["status"].cast("int").alias("status"),
                                       "rows", "keys", F.coalesce("current", F.lit(0)).cast("bigint").alias("current"),
                                       "bad_body"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
