"""Runnable jobs: each takes a session and a folder of Parquet tables and returns a DataFrame.

Jobs that write zones keep them in one folder per job and data folder under the cluster's shared
checkpoint location, so a rerun replaces what the last run wrote; never on a machine-local path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songline.operators import clean as C
from songline.operators import credits as CR
from songline.operators import emotion as E
from songline.operators import ingest as I
from songline.operators import page_history as PH
from songline.operators import pages as P
from songline.operators import raw_lines as L
from songline.operators import records as R
from songline.operators import refetch as RF
from songline.operators import reports as RP
from songline.operators import resolution as RS
from songline.operators import search as SE
from songline.operators import sections as SC
from songline.operators import similarity as S
from songline.operators import sketches as K
from songline.operators import tags as TG
from songline.operators import vocabulary as V
from songline.operators import words as W
from songline.plans import etl, mart
from songline.schemas import RAW_RECORD, RAW_ZONE_COLUMNS
from songline.session import cut_lineage, read_table, run_folder, zone_folder
from songline.sources import logs, raw_zone, warehouse


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_lyrics").select(*RAW_ZONE_COLUMNS)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_lyrics(_raw(spark, data_dir))


def _inputs(spark: SparkSession, data_dir: str, with_pages: bool = True) -> I.IngestInputs:
    return I.IngestInputs.load(spark, data_dir, with_pages)


# ---------------------------------------------------------------- cleaning and zones

def clean_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw_lyrics and replace the processed zone with the result (read back)."""
    return etl.clean_to_processed(_raw(spark, data_dir), zone_folder(spark, "clean_lyrics", data_dir) + "/processed")


def clean_lyrics_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaner variant that keeps Unicode letters and spaces."""
    return C.clean_lyrics_unicode(_raw(spark, data_dir))


def quarantine_unclean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records the cleaner drops or truncates, written to a quarantine folder (read back)."""
    path = zone_folder(spark, "quarantine", data_dir) + "/quarantine"
    C.quarantine_unclean_records(_raw(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw_lyrics per source file as JSON Lines, then read the zone with the seven-field schema."""
    root = zone_folder(spark, "read_raw_zone", data_dir) + "/raw"
    raw_zone.land_by_source_file(_raw(spark, data_dir), root, RAW_RECORD)
    return raw_zone.read_raw_zone(spark, root, RAW_RECORD)


def malformed_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken lines of landed files, stored apart; the records of all good lines are landed in the raw zone."""
    root = zone_folder(spark, "malformed_raw_lines", data_dir)
    parsed = L.read_lines(read_table(spark, data_dir, "raw_file_lines"))
    raw_zone.land_by_source_file(L.line_records(parsed), root + "/raw")
    L.broken_lines(parsed).write.mode("overwrite").parquet(root + "/broken")
    return spark.read.parquet(root + "/broken")


def catalog_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw_lyrics per source file, discover the schema and register table raw_lyrics_data."""
    return etl.catalog_raw_zone(spark, _raw(spark, data_dir), zone_folder(spark, "catalog_raw_zone", data_dir) + "/raw")


def land_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw_lyrics rows as JSON Lines (null fields kept) and read them back."""
    raw = _raw(spark, data_dir)
    path = zone_folder(spark, "land_raw_records", data_dir) + "/raw"
    raw_zone.write_jsonl(raw, path, keep_nulls=True)
    return raw_zone.read_raw_zone(spark, path, raw.schema)


def load_lyrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean into the processed zone, then rebuild table lyrics_data from it."""
    root = zone_folder(spark, "load_lyrics_table", data_dir)
    etl.clean_to_processed(_raw(spark, data_dir), root + "/processed")
    return etl.load_lyrics_table(spark, root + "/processed", root + "/table")


def preview_lyrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten rows of the freshly loaded lyrics table."""
    load_lyrics_table(spark, data_dir)
    return warehouse.preview(spark, f"{warehouse.LYRICS_DATABASE}.{warehouse.LYRICS_TABLE}")


def count_lyrics_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the freshly loaded lyrics table."""
    load_lyrics_table(spark, data_dir)
    return warehouse.count_rows(spark, f"{warehouse.LYRICS_DATABASE}.{warehouse.LYRICS_TABLE}")


def compact_processed_zone(spark: SparkSession, data_dir: str, n_files: int = 1) -> DataFrame:
    """Clean into the processed zone, then rewrite it in place as at most ``n_files`` files."""
    path = zone_folder(spark, "compact_processed_zone", data_dir) + "/processed"
    etl.clean_to_processed(_raw(spark, data_dir), path)
    return warehouse.compact(spark, path, n_files)


def _landings(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Raw records in two parts: those that landed last, then the earlier ones, as late arrivals."""
    raw = _raw(spark, data_dir)
    middle = raw.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    return [raw] if middle is None else [raw.filter(F.col("landed_at") > middle), raw.filter(F.col("landed_at") <= middle)]


def _dated(raw: DataFrame) -> DataFrame:
    return C.clean_lyrics(raw, extra_columns=("landed_at",))


def upsert_lyrics_table(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge cleaned records into the current-lyrics table, newest landing per track winning.

    With the ``folder`` of an earlier run, its table is updated; otherwise a new one is started.
    """
    folder = folder or run_folder(spark, "upsert_lyrics_table")
    for raw in _landings(spark, data_dir):
        table = etl.upsert_lyrics(spark, folder + "/table", _dated(raw))
    return table


def build_lyrics_mart(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Artist, album and track tables with lasting keys, put together again; see ``publish_mart``.

    With the ``folder`` of an earlier run, its tables are extended and all their keys kept.
    """
    folder = folder or run_folder(spark, "build_lyrics_mart")
    for raw in _landings(spark, data_dir):
        tracks = mart.publish_mart(spark, folder, raw)
    return tracks


def lyrics_etl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, land, catalogue, clean and load; returns the analytics table."""
    return etl.etl_end_to_end(spark, _inputs(spark, data_dir), zone_folder(spark, "etl", data_dir)).table


# ---------------------------------------------------------------- fetch logs and ingest

def latest_response_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current answer per key of each response log, with its number of fetches."""
    return logs.latest_response_per_key(spark, data_dir)


def latest_page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current fetch per page URL, with its number of fetches."""
    return logs.latest_page_fetch(spark, data_dir)


def flatten_artist_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ranked artist of each usable current artist-search answer."""
    return I.flatten_artist_search(logs.current_answers(spark, data_dir, "artist_search_responses"))


def flatten_album_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed release of each usable current album list."""
    return I.flatten_album_listings(logs.current_answers(spark, data_dir, "album_list_responses")) \
            .select("artist_id", "pos", "album_id", "album_name", "release_group")


def flatten_track_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed track of each usable current track list."""
    return I.flatten_track_listings(logs.current_answers(spark, data_dir, "track_list_responses")) \
            .select("album_id", "pos", "track_id", "track_title", "track_number")


def flatten_song_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ranked hit of each usable current song-search answer."""
    return I.flatten_song_search_hits(logs.current_answers(spark, data_dir, "song_search_responses")) \
            .select("search_key", "pos", "hit_artist", "url", "hit_title")


def resolve_target_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """First artist of the current search answer per distinct search term."""
    return _inputs(spark, data_dir, False).resolved()


def fuzzy_artist_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest listed artist for every artist name that people typed."""
    return RS.resolve_typed_artists(read_table(spark, data_dir, "artist_requests"), flatten_artist_search(spark, data_dir))


def select_target_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """The album the ingest reads for each target."""
    return _inputs(spark, data_dir, False).selected()


def list_target_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 50 tracks of each chosen album, with their song-search keys."""
    return _inputs(spark, data_dir, False).target_tracks()


def match_track_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen lyric page URL (or the not-found sentinel) per target track."""
    return I.match_track_urls(_inputs(spark, data_dir, False).matches())


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of the first lyrics container of every fetched page."""
    return P.extract_page_text(read_table(spark, data_dir, logs.PAGE_LOG))


def extract_page_text_all_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every lyrics container of every fetched page."""
    return P.extract_page_text(read_table(spark, data_dir, logs.PAGE_LOG), all_containers=True)


def label_page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lyrics value and outcome of each URL's current page fetch."""
    return P.label_page_outcomes(logs.latest_page_fetch(spark, data_dir)).select("url", "status", "lyrics", "outcome")


def ingest_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build raw records for every target and land them in the raw zone as JSON Lines."""
    records, _ = etl.ingest_to_raw_zone(spark, _inputs(spark, data_dir),
                                        zone_folder(spark, "ingest_tracks", data_dir) + "/raw")
    return records


def resume_ingest_targets(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Ingest in batches, in two sittings: the second one takes up what the first has left.

    With the ``folder`` of an earlier run, the targets finished there are skipped and its records returned too.
    """
    folder = folder or run_folder(spark, "resume_ingest")
    for max_batches in (2, None):
        landed = etl.resume_ingest(spark, _inputs(spark, data_dir), folder + "/raw", folder + "/state", max_batches=max_batches)
    return landed


def page_container_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose lyrics span several containers, with the text after the first."""
    return RF.page_container_splits(logs.latest_page_fetch(spark, data_dir))


def _fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return RF.all_fetches(*(read_table(spark, data_dir, name) for name in (logs.PAGE_LOG, logs.REFETCH_LOG)))


def lyrics_as_of_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lyrics known at every fetch of a page, and whether it changed them."""
    logs_read = [read_table(spark, data_dir, name) for name in (logs.PAGE_LOG, logs.REFETCH_LOG)]
    return PH.lyrics_as_of_fetch(PH.fetch_outcomes(*logs_read))


def stale_page_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen pages whose current fetch failed although another one succeeded."""
    return RF.stale_page_refetch_list(_inputs(spark, data_dir, False).matches(), _fetches(spark, data_dir))


def next_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The searches, listings and pages that the targets need and nobody has a usable answer for."""
    return RF.next_ingest_requests(_inputs(spark, data_dir, False), _fetches(spark, data_dir))


def repair_failed_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested records with lyrics that a later retry run recovered, landed in the raw zone."""
    inputs = _inputs(spark, data_dir)
    refetches = read_table(spark, data_dir, logs.REFETCH_LOG)
    records = cut_lineage(RF.repair_failed_lyrics(inputs.matches(), inputs.pages, refetches))
    path = zone_folder(spark, "repair_failed_lyrics", data_dir) + "/raw"
    landed = raw_zone.write_jsonl(records, path)
    return raw_zone.read_raw_zone(spark, path, records.schema) if landed else records


# ---------------------------------------------------------------- reports

def response_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers per log and status, current and superseded, with unusable bodies."""
    sources = {name: (read_table(spark, data_dir, name).select(F.col("request_key").alias("key"), "status",
                                                               "body", "fetched_at"), True)
               for name in logs.RESPONSE_LOGS}
    sources[logs.PAGE_LOG] = (read_table(spark, data_dir, logs.PAGE_LOG).select(
        F.col("url").alias("key"), "status", F.col("html").alias("body"), "fetched_at"), False)
    return RP.response_failure_summary(sources)


def ingest_outcome_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each ingest target got, with track, match and page counts."""
    return RP.ingest_outcome_by_target(_inputs(spark, data_dir))


def artist_resolution_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search terms whose unchecked first artist has another name."""
    return RP.artist_resolution_mismatch(_inputs(spark, data_dir, False))


def listing_truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists and albums whose listings exceed what the ingest reads."""
    return RP.listing_truncation_report(_inputs(spark, data_dir, False))


def unmatched_track_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target tracks without a chosen page, with the reason and hit artists."""
    return RP.unmatched_track_searches(_inputs(spark, data_dir, False))


def match_position_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched tracks per rank of the chosen search hit."""
    return RP.match_position_histogram(_inputs(spark, data_dir, False))


def page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen URLs versus fetched pages, with fetch counts and outcomes."""
    return RP.page_coverage(_inputs(spark, data_dir))


# ---------------------------------------------------------------- raw zone profiles

def dedupe_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct raw record."""
    return R.dedupe_raw_records(_raw(spark, data_dir))


def duplicate_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records that occur more than once, with their copies."""
    return R.duplicate_raw_records(_raw(spark, data_dir))


def latest_track_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest landed raw record per page URL, with its number of versions."""
    return R.latest_track_versions(_raw(spark, data_dir))


def raw_record_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with contradictory sentinels or impossible years."""
    return R.raw_record_consistency(_raw(spark, data_dir))


def raw_batch_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: records, five- or seven-field shape and landing time."""
    return R.raw_batch_shapes(_raw(spark, data_dir))


def raw_zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, empties, distinct values and lengths of every raw column."""
    return R.raw_zone_profile(_raw(spark, data_dir))


def raw_zone_sentinel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records and URLs per artist and lyrics outcome."""
    return R.raw_zone_sentinel_summary(_raw(spark, data_dir))


def album_release_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years from recording to release per album."""
    return R.album_release_lag(_raw(spark, data_dir))


def preamble_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of the page preamble the cleaner cuts, per artist."""
    return R.preamble_lengths(_raw(spark, data_dir))


def section_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and records per section-tag name."""
    return TG.section_tag_counts(_raw(spark, data_dir))


def section_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names credited in section tags, per artist."""
    return TG.section_credits(_raw(spark, data_dir))


def credit_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists ranked by who credits them, directly and through further artists."""
    return CR.credit_network_rank(section_credits(spark, data_dir))


def section_order_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of verse, chorus and other sections that many tracks follow."""
    return TG.section_order_patterns(R.latest_track_versions(_raw(spark, data_dir)))


def repeated_lines_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeated within a record after cleaning each line."""
    return TG.repeated_lines_per_track(_raw(spark, data_dir))


def split_lyrics_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged sections of every kept record with their cleaned text."""
    return SC.split_lyrics_sections(_raw(spark, data_dir))


def lyrics_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of every script in each artist's raw lyrics, over both raw zones."""
    world = read_table(spark, data_dir, "raw_lyrics_world").select(*RAW_ZONE_COLUMNS)
    return SC.lyrics_language_mix(_raw(spark, data_dir).unionByName(world))


def lyrics_version_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Dated versions of each track's cleaned lyrics, kept as a table that later landings extend.

    With the ``folder`` of an earlier run, its history is extended; otherwise a new one is started.
    """
    folder = folder or run_folder(spark, "lyrics_version_history")
    for raw in _landings(spark, data_dir):
        history = etl.extend_history(spark, folder + "/history", _dated(raw))
    return history


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters the ASCII cleaner deletes, per kept record."""
    return TG.cleaning_loss_report(_raw(spark, data_dir))


# ---------------------------------------------------------------- text statistics

def tracks_per_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tracks, distinct titles and empty lyrics per album."""
    return W.tracks_per_album(_clean(spark, data_dir))


def word_counts_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, distinct words and characters of each cleaned lyric."""
    return W.word_counts_per_track(_clean(spark, data_dir))


def top_words_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent words per artist."""
    return W.top_words_per_artist(_clean(spark, data_dir))


def top_bigrams_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most frequent adjacent word pairs per artist."""
    return W.top_bigrams_per_artist(_clean(spark, data_dir))


def vocabulary_richness_per_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and distinct words per album and their ratio."""
    return W.vocabulary_richness_per_album(_clean(spark, data_dir))


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows containing each word and its total occurrences."""
    return W.word_document_frequency(_clean(spark, data_dir))


def tfidf_keywords_per_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest tf-idf words per album."""
    return W.tfidf_keywords_per_album(_clean(spark, data_dir))


def vocabulary_growth_per_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and accumulated words of each album over its artist's career."""
    return V.vocabulary_growth_per_album(_raw(spark, data_dir), _clean(spark, data_dir))


def vocabulary_by_period(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Estimated distinct words of the lyrics landed in any stretch of months, from stored daily summaries.

    With the ``folder`` of an earlier run, further summaries are added to its own.
    """
    path = (folder or run_folder(spark, "vocabulary_by_period")) + "/days"
    for raw in _landings(spark, data_dir):
        V.daily_vocabulary(_dated(raw)).write.mode("append").parquet(path)
    return V.vocabulary_by_period(spark.read.parquet(path))


def lyric_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring themes of the cleaned lyrics and their share of each album."""
    return V.lyric_themes(_clean(spark, data_dir))


def search_lyrics_phrase(spark: SparkSession, data_dir: str, phrase: str) -> DataFrame:
    """Cleaned rows containing a phrase as whole words."""
    return W.search_lyrics_phrase(_clean(spark, data_dir), phrase)


def ranked_lyrics_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten tracks that fit each remembered scrap of lyrics best."""
    current = R.latest_track_versions(_raw(spark, data_dir)).select(*RAW_ZONE_COLUMNS)
    return SE.ranked_lyrics_search(read_table(spark, data_dir, "lyric_searches"), C.clean_lyrics(current))


def lyrics_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of cleaned lyric length per artist."""
    return W.lyrics_length_quantiles(_clean(spark, data_dir))


def approx_distinct_words_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size per artist."""
    return W.approx_distinct_words_per_artist(_clean(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter words with bounded memory."""
    return K.approx_top_words(_clean(spark, data_dir))


def sample_tracks_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five cleaned tracks per artist, drawn at random."""
    return W.sample_tracks_for_review(_clean(spark, data_dir))


def classify_lyrics_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon emotion label per cleaned lyric."""
    return E.classify_lyrics_emotion(_clean(spark, data_dir))


def near_duplicate_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of pages whose cleaned word sets nearly coincide."""
    return S.near_duplicate_lyrics(R.latest_track_versions(_raw(spark, data_dir)).select(*RAW_ZONE_COLUMNS))


def cluster_duplicate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate-page clusters linked by equal titles or equal lyrics."""
    return S.cluster_duplicate_tracks(_raw(spark, data_dir))


def artist_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar artists per artist by cosine of word counts."""
    return S.artist_similarity(_clean(spark, data_dir))
