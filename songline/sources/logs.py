"""Fetch logs: stored API answers and fetched pages, reduced to the current answer per key.

A key may be fetched many times; the current answer is its row with the latest ``fetched_at``.
The reduction is an aggregate with ``max_by``: each map task sorts its rows by key and keeps only the
latest of each before the shuffle, so a key holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songline.session import read_table

# The four response logs of the ingest, in the order the ingest calls them.
RESPONSE_LOGS = (
    "artist_search_responses",
    "album_list_responses",
    "track_list_responses",
    "song_search_responses",
)
PAGE_LOG = "fetched_pages"
# Later retry runs over the same pages.
REFETCH_LOG = "page_refetches"

# Reference SQL (DuckDB): current answer per (log, key) with the number of fetches.
LATEST_RESPONSE_PER_KEY_SQL = "SELECT source, request_key, CAST(status AS INTEGER) AS status, body, fetched_at, fetches FROM (" \
    "SELECT *, row_number() OVER (PARTITION BY source, request_key ORDER BY fetched_at DESC) AS rn, " \
    "count(*) OVER (PARTITION BY source, request_key) AS fetches FROM (" + " UNION ALL ".join(
        f"SELECT '{name}' AS source, request_key, status, body, fetched_at FROM {name}" for name in RESPONSE_LOGS) + \
    ")) WHERE rn = 1"

LATEST_PAGE_FETCH_SQL = """
SELECT url, CAST(status AS INTEGER) AS status, error, html, fetched_at, fetches FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS rn,
         count(*) OVER (PARTITION BY url) AS fetches
  FROM fetched_pages)
WHERE rn = 1
"""


def latest_by_key(log: DataFrame, key: str, order: str = "fetched_at") -> DataFrame:
    """One row per ``key``: the row with the latest ``order`` value, plus ``fetches``, all its rows."""
    others = [c for c in log.columns if c != key]
    return (log.groupBy(key)
               .agg(F.max_by(F.struct(*others), F.col(order)).alias("_cur"),
                    F.count(F.lit(1)).alias("fetches"))
               .select(key, *[F.col(f"_cur.{c}").alias(c) for c in others], "fetches"))


def current_answers(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    """Current answer per request key of one response log."""
    return latest_by_key(read_table(spark, data_dir, log).select("request_key", "status", "body", "fetched_at"),
                         "request_key")


def latest_response_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current answer per (log, request key) over all four response logs."""
    parts = [current_answers(spark, data_dir, name).select(F.lit(name).alias("source"), "*")
             for name in RESPONSE_LOGS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", "request_key", F.col("status").cast("int"), "body", "fetched_at",
                      F.col("fetches").cast("bigint"))


def latest_page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current fetch per URL of the page log."""
    pages = read_table(spark, data_dir, PAGE_LOG).select("url", "status", "error", "html", "fetched_at")
    return latest_by_key(pages, "url").select(
        "url", F.col("status").cast("int"), "error", "html", "fetched_at", F.col("fetches").cast("bigint"))
