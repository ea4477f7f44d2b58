"""Heavy hitters over all cleaned lyrics with bounded memory.

Words are dealt by hash to shares, and each share keeps one frequent-items sketch, which Spark merges
from the map tasks' partial sketches. A word lies in one share only, so no task merges the sketches
of all words, and memory doesn't depend on the size of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songline.functions import text as T

HEAVY_SHARE = 0.01
SHARES = 64
# Items that a sketch tracks; an estimate is off by at most about 4 / COUNTERS of the share's words.
COUNTERS = 10_000


def approx_top_words(clean: DataFrame, share: float = HEAVY_SHARE, counters: int = COUNTERS) -> DataFrame:
    """Words whose share of all words is about ``share`` or more, with estimated counts.

    Every word at ``share`` or above is reported; none below nine tenths of it, less the sketch's
    error, can be.
    """
    most = min(counters, int(2 / share))
    words = clean.select(F.explode(T.words("lyrics")).alias("word"))
    sketched = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(SHARES)).alias("dealt")).agg(
        F.expr(f"approx_top_k(word, {most}, {counters})").alias("top"), F.count(F.lit(1)).alias("words"))
    # One row per share, so all of them fit one task.
    totalled = sketched.select("top", F.sum("words").over(Window.partitionBy(F.lit(0))).alias("total"))
    return (totalled.select("total", F.inline("top")).filter(F.col("count") >= 0.9 * share * F.col("total"))
                    .select(F.col("item").alias("word"), F.col("count").cast("bigint").alias("estimated_count")))
