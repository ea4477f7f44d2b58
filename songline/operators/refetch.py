"""Pages fetched again: what to request next, what a later run recovered, what went stale."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songline.constants import LYRICS_NOT_FOUND, SCRAPE_ERROR_PREFIX
from songline.functions.html import page_splits
from songline.functions.json import parse_body
from songline.operators.ingest import IngestInputs, list_target_tracks, select_target_albums, track_matches
from songline.operators.pages import label_page_outcomes
from songline.session import cut_lineage

def answered() -> Column:
    """Whether a fetch got an answer below status 400."""
    return F.col("status").isNotNull() & (F.col("status") < 400)


def all_fetches(pages: DataFrame, refetches: DataFrame) -> DataFrame:
    """The rows of both page logs once each, with ``turn``: the order in time, the later log last at equal times."""
    columns = ["url", "status", "error", "html", "fetched_at"]
    both = pages.select(*columns, F.lit(0).alias("log")).union(refetches.select(*columns, F.lit(1).alias("log")))
    return both.dropDuplicates(["url", "fetched_at", "log"]).withColumn("turn", F.struct("fetched_at", "log"))


def page_container_splits(current_pages: DataFrame) -> DataFrame:
    """Pages with text in containers after the first, which reading only the first one loses."""
    split = current_pages.filter(answered()).select("url", "fetched_at", page_splits("html").alias("s"))
    return split.select("url", "fetched_at", "s.containers", "s.lost_text").filter(F.col("lost_text") != "")


def stale_page_refetch_list(matches: DataFrame, fetches: DataFrame) -> DataFrame:
    """Chosen URLs whose current fetch is not usable although another one is."""
    chosen = matches.filter(F.col("url").isNotNull()).select("url").distinct()
    wanted = fetches.join(chosen, "url", "left_semi")
    labelled = label_page_outcomes(wanted.withColumnRenamed("turn", "fetches"))
    ok = F.when(F.col("outcome") == "ok", F.col("fetched_at"))
    return (labelled.groupBy("url")
                    .agg(F.max_by(F.struct("outcome", "fetched_at"), "fetches").alias("now"), F.max(ok).alias("last_ok_at"))
                    .filter((F.col("now.outcome") != "ok") & F.col("last_ok_at").isNotNull())
                    .select("url", "now.outcome", F.col("now.fetched_at").alias("failed_at"), "last_ok_at"))


def next_ingest_requests(inputs: IngestInputs, fetches: DataFrame) -> DataFrame:
    """Keys that targets need and that have no usable current answer, with the number of targets."""
    targets = inputs.targets.select("artist_query", "album").distinct()
    resolved = cut_lineage(inputs.resolved())
    selected = cut_lineage(select_target_albums(inputs.targets, resolved, inputs.albums))
    matches = cut_lineage(track_matches(list_target_tracks(selected, inputs.tracks), inputs.songs))
    bodies = {"artist_search_responses": (targets, "artist_query", inputs.artists),
              "album_list_responses": (targets.join(resolved, "artist_query"), "artist_id", inputs.albums),
              "track_list_responses": (selected, "album_id", inputs.tracks),
              "song_search_responses": (matches, "search_key", inputs.songs)}
    current_pages = fetches.groupBy("url").agg(F.max_by("status", "turn").alias("status"))
    parts = []
    for source, (needs, key, answers) in bodies.items():
        usable = answered() & parse_body("body").isNotNull()
        parts.append((source, needs, key, answers.select("request_key", usable.alias("usable"))))
    usable_pages = current_pages.select(F.col("url").alias("request_key"), answered().alias("usable"))
    parts.append(("fetched_pages", matches, "url", usable_pages))
    rows = []
    for source, needs, key, known in parts:
        needed = (needs.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("request_key"))
                       .agg(F.countDistinct(F.struct("artist_query", "album")).alias("targets")))
        rows.append(needed.join(known, "request_key", "left").filter(~F.coalesce("usable", F.lit(False)))
                          .select(F.lit(source).alias("source"), "request_key",
                                  F.when(F.col("usable").isNull(), "missing").otherwise("failed").alias("reason"), "targets"))
    return reduce(DataFrame.unionByName, rows)


def repair_failed_lyrics(matches: DataFrame, current_pages: DataFrame, refetches: DataFrame) -> DataFrame:
    """Ingested records with the text of a later usable fetch where their own page fetch had failed."""
    matches = cut_lineage(matches)
    chosen = matches.filter(F.col("url").isNotNull()).select("url").distinct()
    first = label_page_outcomes(current_pages.join(chosen, "url", "left_semi")).select(
        "url", F.col("lyrics").alias("page_lyrics"), (F.col("outcome") == "ok").alias("usable"))
    first = cut_lineage(chosen.join(first, "url", "left"))
    failed = first.filter(~F.coalesce("usable", F.lit(False))).select("url")
    again = (label_page_outcomes(refetches.join(failed, "url", "left_semi")).filter(F.col("outcome") == "ok")
             .groupBy("url").agg(F.max_by("lyrics", "fetched_at").alias("recovered")))
    lyrics = (F.when(F.col("url").isNull(), F.lit(LYRICS_NOT_FOUND))
               .otherwise(F.coalesce("recovered", "page_lyrics", F.lit(SCRAPE_ERROR_PREFIX))))
    return (matches.join(first, "url", "left").join(again, "url", "left")
                   .select(F.col("artist_name").alias("artist"), "album", "track_title", "genius_url", lyrics.alias("lyrics"),
                           F.col("recovered").isNotNull().alias("repaired")))
