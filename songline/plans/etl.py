"""Multi-stage lyrics ETL: ingest, land, catalogue, clean, load, upsert and resume.

Each function takes the session, its inputs as DataFrames and the locations to write, so
callers decide where the zones live (normally under the cluster's shared checkpoint folder).
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songline.operators.clean import clean_lyrics
from songline.operators.ingest import IngestInputs
from songline.operators.sections import lyrics_version_history
from songline.schemas import CLEAN_RECORD, INGEST_RECORD, RAW_RECORD
from songline.session import cut_lineage, epoch_micros
from songline.sources import raw_zone, warehouse

log = logging.getLogger(__name__)

RAW_CATALOG_TABLE = "music_data_db.raw_lyrics_data"
UPSERT_KEY = ("artist_name", "album_name", "track_title", "genius_url")
UPSERT_BUCKETS = 64
ROWS_PER_TABLE_FILE = 1_000_000

# Reference SQL (DuckDB): one row per track, newest landing first, then smallest lyrics.
UPSERT_LYRICS_TABLE_SQL = r"""
SELECT artist_name, album_name, track_title, genius_url, lyrics, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_name, album_name, track_title, genius_url
                               ORDER BY landed_at DESC, lyrics) AS rn
  FROM (SELECT artist AS artist_name, album AS album_name, track_title, genius_url, landed_at,
               trim(regexp_replace(regexp_replace(regexp_replace(
                   lower(substr(lyrics, instr(lyrics, '['), 100000)),
                   '\[[^\]]*\]', '', 'g'), '[^\w\s\x0B'']', '', 'g'), '[\s\x0B]+', ' ', 'g')) AS lyrics
        FROM raw_lyrics WHERE lyrics IS NOT NULL AND instr(lyrics, '[') > 0))
WHERE rn = 1
"""

# Reference SQL for the discovered raw-zone schema (the seven record fields).
CATALOG_RAW_ZONE_SQL = """
SELECT * FROM (VALUES ('album', 'string'), ('album_recorded_year', 'bigint'), ('album_release_year', 'bigint'),
                      ('artist', 'string'), ('genius_url', 'string'), ('lyrics', 'string'), ('track_title', 'string'))
       AS t(column_name, data_type)
"""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file-system path exists (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_processed_zone(clean: DataFrame, path: str) -> DataFrame:
    """Replace the processed zone with ``clean`` as Parquet (parallel writers) and read it back."""
    clean.write.mode("overwrite").parquet(path)
    return clean.sparkSession.read.parquet(path)


def clean_to_processed(raw: DataFrame, path: str) -> DataFrame:
    """Clean raw records and replace the processed zone with the result."""
    return write_processed_zone(clean_lyrics(raw), path)


def ingest_to_raw_zone(spark: SparkSession, inputs: IngestInputs, path: str) -> tuple[DataFrame, int]:
    """Build raw records for every target and land them as JSON Lines; returns (records, count).

    Records are checkpointed once, so the emptiness check and the write read the same rows.
    Nothing is written when there are no records.
    """
    records = cut_lineage(inputs.records())
    written = raw_zone.write_jsonl(records, path, keep_nulls=True)
    log.info("ingest wrote %d raw records to %s", written, path)
    if written == 0:
        return spark.createDataFrame([], INGEST_RECORD), 0
    return raw_zone.read_raw_zone(spark, path, INGEST_RECORD), written


def catalog_raw_zone(spark: SparkSession, raw: DataFrame, root: str,
                     table: str = RAW_CATALOG_TABLE) -> DataFrame:
    """Land raw records per source file, discover their schema and register the folder as a table.

    Returns the discovered columns ``(column_name, data_type)``.
    """
    raw_zone.land_by_source_file(raw, root, RAW_RECORD)
    schema = raw_zone.infer_schema(spark, root)
    raw_zone.register_table(spark, table, root, schema)
    return raw_zone.schema_table(spark, schema)


def clean_catalogued(spark: SparkSession, source: str, processed_path: str) -> DataFrame:
    """Clean the raw records of a catalog table, or of a folder of JSON Lines, into the processed zone.

    ``source`` is ``database.table`` or a path; anything with a slash is a path.
    """
    raw = raw_zone.read_raw_zone(spark, source) if "/" in source else spark.table(source)
    return clean_to_processed(raw, processed_path)


@dataclass
class LoadResult:
    table: DataFrame
    raw_rows: int
    processed_rows: int
    loaded_rows: int


def load_lyrics_table(spark: SparkSession, processed_path: str, location: str,
                      table: str = warehouse.LYRICS_TABLE, database: str = warehouse.LYRICS_DATABASE) -> DataFrame:
    """Rebuild the analytics table from the processed zone, then preview and count it."""
    loaded = warehouse.load_table(spark, processed_path, location, table, database, CLEAN_RECORD)
    qualified = f"{database}.{table}"
    warehouse.preview(spark, qualified).collect()
    n = warehouse.count_rows(spark, qualified).first()["row_count"]
    log.info("table %s holds %d rows", qualified, n)
    return loaded


def etl_end_to_end(spark: SparkSession, inputs: IngestInputs, root: str) -> LoadResult:
    """Ingest -> raw zone (JSON Lines) -> catalog table -> clean -> processed zone -> analytics table."""
    raw_path, processed_path = f"{root}/raw", f"{root}/processed"
    _, raw_rows = ingest_to_raw_zone(spark, inputs, raw_path)
    if raw_rows:
        raw_zone.register_table(spark, RAW_CATALOG_TABLE, raw_path, INGEST_RECORD)
        raw = spark.table(RAW_CATALOG_TABLE)
    else:
        raw = spark.createDataFrame([], INGEST_RECORD)
    processed = clean_to_processed(raw, processed_path)
    processed_rows = processed.count()
    table = load_lyrics_table(spark, processed_path, f"{root}/table")
    loaded_rows = table.count()
    log.info("raw %d, processed %d, loaded %d rows", raw_rows, processed_rows, loaded_rows)
    return LoadResult(table, raw_rows, processed_rows, loaded_rows)


# ---------------------------------------------------------------- resumable ingest

def resume_ingest(spark: SparkSession, inputs: IngestInputs, raw_root: str, state_root: str,
                  n_batches: int = 4, max_batches: int | None = None) -> DataFrame:
    """Ingest the targets that aren't finished yet, in batches, and return all landed records.

    Each batch lands its records in a folder of its own and then records its targets, and that
    folder's name, as finished. A stop between the two leaves a folder that nothing refers to, and
    the batch is done again. A restart may use other targets and another number of batches: only
    recorded targets are skipped. ``max_batches`` stops after that many batches.
    """
    done_path = f"{state_root}/finished"
    known = path_exists(spark, done_path)
    targets = inputs.targets.select("artist_query", "album").distinct()
    if known:
        done = spark.read.parquet(done_path).select(F.col("artist_query").alias("q"), F.col("album").alias("a"))
        same = targets["artist_query"].eqNullSafe(done["q"]) & targets["album"].eqNullSafe(done["a"])
        targets = targets.join(done, same, "left_anti")
    batch = F.pmod(F.xxhash64("artist_query", "album"), F.lit(n_batches))
    targets = cut_lineage(targets.withColumn("batch", batch))
    # The current answer per key is reduced once and shared by every batch.
    inputs = IngestInputs(inputs.targets, cut_lineage(inputs.artists), cut_lineage(inputs.albums),
                          cut_lineage(inputs.tracks), cut_lineage(inputs.songs), cut_lineage(inputs.pages))
    waiting = [row[0] for row in targets.select("batch").distinct().orderBy("batch").collect()]
    for b in waiting[:max_batches]:
        own = targets.filter(F.col("batch") == b).drop("batch")
        folder = uuid.uuid4().hex
        landed = raw_zone.write_jsonl(cut_lineage(inputs.with_targets(own).records()), f"{raw_root}/{folder}")
        own.withColumn("folder", F.lit(folder if landed else None).cast("string")).write.mode("append").parquet(done_path)
        known = True
    folders = (spark.read.parquet(done_path).select("folder").distinct().dropna().collect() if known else [])
    if not folders:
        return spark.createDataFrame([], INGEST_RECORD)
    return spark.read.schema(INGEST_RECORD).json([f"{raw_root}/{row.folder}" for row in folders])


# ---------------------------------------------------------------- upsert

def newest_per_track(rows: DataFrame, key: tuple[str, ...] = UPSERT_KEY) -> DataFrame:
    """One row per track key: latest ``landed_at``, ties to the smallest lyrics (null keys match null)."""
    others = [c for c in rows.columns if c not in key]
    pick = F.min_by(F.struct(*others), F.struct((-epoch_micros(rows, "landed_at")).alias("t"), F.col("lyrics")))
    return rows.groupBy(*key).agg(pick.alias("r")).select(*key, *[F.col(f"r.{c}").alias(c) for c in others])


def upsert_lyrics(spark: SparkSession, path: str, updates: DataFrame, buckets: int = UPSERT_BUCKETS,
                  key: tuple[str, ...] = UPSERT_KEY, rows_per_file: int = ROWS_PER_TABLE_FILE) -> DataFrame:
    """Merge cleaned rows (with ``landed_at``) into the current-lyrics table at ``path``.

    The table is partitioned by a hash bucket of the track key. A merge reads only the buckets
    the updates touch, keeps the newest row per track and rewrites just those buckets with
    dynamic partition overwrite, so older landings never replace newer ones and untouched
    buckets are not rewritten. The number of buckets is set by the first merge and stored with the
    table as a partition column; later merges keep to it. A bucket is written by as many tasks as
    its rows need. Returns the table.
    """
    exists = path_exists(spark, path)
    if exists and (stored := spark.read.parquet(path).select("buckets").first()):
        buckets = stored[0]
    place = {"buckets": F.lit(buckets), "bucket": F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")}
    rows = updates.withColumns(place)
    if exists:
        touched = rows.select("bucket").distinct()
        rows = spark.read.parquet(path).join(touched, "bucket", "left_semi").unionByName(rows)
    merged = cut_lineage(newest_per_track(rows, (*key, *place)))
    sizes = merged.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
    dealt = merged.join(sizes, "bucket").withColumn("_file", F.pmod(F.xxhash64(*key, F.lit(1)), "_files"))
    (dealt.repartition("bucket", "_file").drop("_files", "_file").write.mode("overwrite")
          .option("partitionOverwriteMode", "dynamic").partitionBy(*place).parquet(path))
    return spark.read.parquet(path).drop(*place)


# ---------------------------------------------------------------- history

def extend_history(spark: SparkSession, path: str, landed: DataFrame) -> DataFrame:
    """Add cleaned rows (with ``landed_at``) to the history at ``path`` and return all versions.

    The table keeps one text per track and landing, so files may land late and in any order; which
    landings open a new version is worked out when it is read.
    """
    landed.groupBy(*UPSERT_KEY, "landed_at").agg(F.min("lyrics").alias("lyrics")).write.mode("append").parquet(path)
    return lyrics_version_history(spark.read.parquet(path))
