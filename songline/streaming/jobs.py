"""Structured Streaming jobs over landed raw files and fetched pages.

Sources are folders that files land in; every query keeps its progress in a checkpoint folder,
so a restarted query resumes where it stopped and no file is processed twice. Each run drains
what has landed (``availableNow``) and stops; scheduling it often gives a continuous job.

* ``stream_clean_lyrics``    -- append cleaned records to the processed zone (exactly-once file sink).
* ``stream_sentinel_rates``  -- records per landing day and lyrics outcome (stateful count).
* ``hourly_fetch_outcomes``  -- fetch outcomes per UTC hour; late rows still count (no watermark, the
  state is one row per hour).
* ``stream_page_text``       -- current lyrics outcome per URL; a late, older fetch never replaces a newer
  one. Each batch appends only the URLs it changed; readers reduce the change log to the newest row.
* ``stream_fetch_outcomes``  -- outcome of each fetch in several page logs, appended once. A fetch may arrive
  at any time after later ones, so nothing can be closed for good: retry sessions and failure alerts are
  worked out from the stored outcomes, where a late row joins sessions or ends a spell of failures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from songline.functions.html import page_text
from songline.operators.clean import clean_lyrics
from songline.operators.page_history import outcome_per_fetch
from songline.operators.pages import fetch_lyrics, fetch_outcome
from songline.operators.records import lyrics_outcome
from songline.schemas import RAW_ZONE

PAGE_LOG_SCHEMA = StructType([
    StructField("url", StringType()),
    StructField("status", IntegerType()),
    StructField("error", StringType()),
    StructField("html", StringType()),
    StructField("fetched_at", TimestampNTZType()),
])


def _source(spark: SparkSession, path: str, schema: StructType, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                 .option("recursiveFileLookup", "true").parquet(path))


def _run(query) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def stream_clean_lyrics(spark: SparkSession, raw_dir: str, processed_dir: str, checkpoint: str,
                        files_per_batch: int = 64) -> DataFrame:
    """Clean newly landed raw files into the processed zone; returns the zone's content."""
    raw = _source(spark, raw_dir, RAW_ZONE, files_per_batch)
    q = (clean_lyrics(raw).writeStream.format("parquet").option("checkpointLocation", checkpoint)
                          .trigger(availableNow=True).start(processed_dir))
    _run(q)
    return spark.read.parquet(processed_dir)


def _overwrite_with(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def stream_sentinel_rates(spark: SparkSession, raw_dir: str, out_dir: str, checkpoint: str,
                          files_per_batch: int = 64) -> DataFrame:
    """Records per (UTC landing day, lyrics outcome), kept in streaming state."""
    raw = _source(spark, raw_dir, RAW_ZONE, files_per_batch)
    counts = (raw.groupBy(F.to_date("landed_at").alias("day"), lyrics_outcome(F.col("lyrics")).alias("outcome"))
                 .agg(F.count(F.lit(1)).alias("records")))
    q = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
               .foreachBatch(_overwrite_with(out_dir)).trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(out_dir)


def _labelled_fetches(pages: DataFrame) -> DataFrame:
    ok = F.col("status").isNotNull() & (F.col("status") < 400)
    text = page_text(F.when(ok, F.col("html")))
    return pages.select("url", "status", "error", "fetched_at", F.when(ok, text).alias("_text"))


def stream_fetch_outcomes(spark: SparkSession, log_dirs: list[str], out_dir: str, checkpoint: str,
                          files_per_batch: int = 64) -> DataFrame:
    """``(url, fetched_at, outcome)`` of every fetch that has landed in any of the page logs.

    Where several logs hold a fetch of one page at one time, the last of them counts.
    """
    labelled = [_labelled_fetches(_source(spark, path, PAGE_LOG_SCHEMA, files_per_batch)).select(
        "url", "fetched_at", fetch_outcome(F.col("status"), F.col("_text")).alias("outcome"), F.lit(i).alias("log"))
        for i, path in enumerate(log_dirs)]
    q = (reduce(DataFrame.union, labelled).writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(out_dir))
    _run(q)
    return outcome_per_fetch(spark.read.parquet(out_dir))


def hourly_fetch_outcomes(spark: SparkSession, pages_dir: str, out_dir: str, checkpoint: str,
                          files_per_batch: int = 64) -> DataFrame:
    """Fetches per UTC hour split into ok, no_container, http_error and no_answer."""
    pages = _labelled_fetches(_source(spark, pages_dir, PAGE_LOG_SCHEMA, files_per_batch))
    outcome = fetch_outcome(F.col("status"), F.col("_text"))
    counts = (pages.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"))
                   .agg(F.count(F.lit(1)).alias("fetches"),
                        F.count(F.when(outcome == "ok", 1)).alias("ok"),
                        F.count(F.when(outcome == "no_container", 1)).alias("no_container"),
                        F.count(F.when(outcome == "http_error", 1)).alias("http_error"),
                        F.count(F.when(outcome == "error", 1)).alias("no_answer")))
    q = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
               .foreachBatch(_overwrite_with(out_dir)).trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(out_dir)


def _append_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch id: a batch replayed after a failure replaces its own output.
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def current_page_outcomes(changes: DataFrame) -> DataFrame:
    """Reduce the per-URL change log to the newest fetch of each URL."""
    newest = F.max_by(F.struct("lyrics", "outcome", "status", "fetched_at"), F.col("fetched_at"))
    return (changes.groupBy("url").agg(newest.alias("c"))
                   .select("url", "c.lyrics", "c.outcome", "c.status", "c.fetched_at"))


def stream_page_text(spark: SparkSession, pages_dir: str, out_dir: str, checkpoint: str,
                     files_per_batch: int = 64) -> DataFrame:
    """Current lyrics outcome per URL as fetches stream in, in any order of ``fetched_at``.

    Streaming state keeps the newest fetch's extracted text per URL (not its HTML); ``update``
    mode emits only URLs a batch changed, appended per batch id to a change log.
    """
    pages = _labelled_fetches(_source(spark, pages_dir, PAGE_LOG_SCHEMA, files_per_batch))
    labelled = pages.select("url", "status", "fetched_at",
                            fetch_lyrics(F.col("status"), F.col("error"), F.col("_text")).alias("lyrics"),
                            fetch_outcome(F.col("status"), F.col("_text")).alias("outcome"))
    newest = F.max_by(F.struct("lyrics", "outcome", "status", "fetched_at"), F.col("fetched_at"))
    state = (labelled.groupBy("url").agg(newest.alias("c"))
                     .select("url", "c.lyrics", "c.outcome", "c.status", "c.fetched_at"))
    q = (state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_append_batch(out_dir)).trigger(availableNow=True).start())
    _run(q)
    return current_page_outcomes(spark.read.parquet(out_dir).drop("batch"))
