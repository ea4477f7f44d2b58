"""Fetched lyric pages: container text and the lyrics value each fetch yields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songline.constants import HTTP_ERROR_PREFIX, NO_CONTAINER, SCRAPE_ERROR_PREFIX
from songline.functions.html import page_text


def extract_page_text(pages: DataFrame, all_containers: bool = False) -> DataFrame:
    """``(url, fetched_at, page_text)`` for every fetch with HTML; null text without a container."""
    return (pages.filter(F.col("html").isNotNull())
                 .select("url", "fetched_at", page_text("html", all_containers).alias("page_text")))


def fetch_outcome(status: Column, text: Column) -> Column:
    """Outcome of one fetch: error (no answer), http_error, no_container or ok."""
    return (F.when(status.isNull(), "error")
             .when(status >= 400, "http_error")
             .when(text.isNull(), "no_container")
             .otherwise("ok"))


def fetch_lyrics(status: Column, error: Column, text: Column) -> Column:
    """The lyrics value the ingest stores for one fetch: page text or a failure sentinel."""
    return (F.when(status.isNull(), F.concat(F.lit(SCRAPE_ERROR_PREFIX), F.coalesce(error, F.lit(""))))
             .when(status >= 400, F.concat(F.lit(HTTP_ERROR_PREFIX), F.coalesce(error, F.lit(""))))
             .otherwise(F.coalesce(text, F.lit(NO_CONTAINER))))


def label_page_outcomes(fetches: DataFrame, all_containers: bool = False) -> DataFrame:
    """``(url, status, lyrics, outcome, fetched_at)`` for each fetch, with its number of fetches if it is there.

    The HTML is parsed only for answered fetches below status 400.
    """
    ok = F.col("status").isNotNull() & (F.col("status") < 400)
    with_text = fetches.withColumn(
        "_text", F.when(ok, page_text(F.when(ok, F.col("html")), all_containers)))
    status, error, text = F.col("status"), F.col("error"), F.col("_text")
    return with_text.select("url", status.cast("int").alias("status"),
                            fetch_lyrics(status, error, text).alias("lyrics"),
                            fetch_outcome(status, text).alias("outcome"),
                            "fetched_at", *[c for c in fetches.columns if c == "fetches"])
