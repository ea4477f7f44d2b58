"""Ranked lyric search: the tracks that fit each of many searches best, by BM25.

The lyrics are kept as an inverted index in blocks of tracks: for every searched word, the block's tracks
that hold it and the word's weight in each. One task scores a block for many searches at once, adding up
weights in arrays, and keeps the best tracks of each search. A share of the blocks comes first. The lowest
score on a search's list then is the least that tracks of the other blocks need.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from songline.functions import text as T
from songline.session import cut_lineage, stored_tables

# Executors get this module's functions with the job and need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULTS = 10
# Tracks and searches that a task handles at once, on average.
BLOCK_TRACKS = 32_768
PART_SEARCHES = 100_000
# One block in so many is scored first.
FIRST_BLOCKS = 16
# BM25's saturation of repeated words and its correction for long texts.
K1 = 1.2
B = 0.75
DECIMALS = 6


def numbered_tracks(pages: DataFrame) -> DataFrame:
    """``(page, length, id, genius_url, artist_name, track_title)`` of pages with words; ids follow the order of the URLs."""
    found = pages.select("page", "length", "genius_url", "artist_name", "track_title").filter(F.col("length") > 0)
    return found.orderBy("genius_url").withColumn("id", F.monotonically_increasing_id())


def blocked_index(pages: DataFrame, tracks: DataFrame, searched: DataFrame, mean: float | None, blocks: int) -> DataFrame:
    """``(word, block, df, ids, weights)``: a block's tracks that hold a searched word, how many, and its weight in each of them.

    Weights leave out how rare the word is, which is known only when all blocks are.
    """
    # A page's words are counted where the page is, so they are shuffled once, together. They are split before, as
    # Spark sizes tasks by the bytes shuffled: the plain text takes half of them and would give tasks twice as many words.
    counts = (pages.select("page", T.words("lyrics").alias("words")).repartition("page").select("page", F.explode("words").alias("word"))
                   .join(searched, "word", "left_semi").groupBy("page", "word").agg(F.count(F.lit(1)).alias("tf")))
    saturated = F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("length") / F.lit(mean)))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    # The tracks' short rows are hashed: a merge join would have to sort all counts.
    found = (counts.join(tracks.select("page", "id", "length").hint("shuffle_hash"), "page").groupBy("word", block.alias("block"))
                   .agg(F.count(F.lit(1)).alias("df"), F.collect_list(F.struct("id", saturated.alias("weight"))).alias("found")))
    return found.select("word", "block", "df", F.col("found.id").alias("ids"), F.col("found.weight").alias("weights"))


def weighted_terms(wanted: DataFrame, index: DataFrame, n: int) -> DataFrame:
    """``(search, terms, rarities)``: the words of each search that any of the ``n`` tracks holds, and how rare each one is."""
    df = index.groupBy("word").agg(F.sum("df").alias("df"))
    rarity = F.log(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    return (wanted.select("search", F.explode("terms").alias("word")).join(df.select("word", rarity.alias("rarity")), "word")
                  .groupBy("search").agg(F.array_sort(F.collect_list(F.struct("word", "rarity"))).alias("terms"))
                  .select("search", F.col("terms.word").alias("terms"), F.col("terms.rarity").alias("rarities")))


def best_tracks(index: DataFrame, blocks: DataFrame, wanted: DataFrame, parts: int, n: int) -> DataFrame:
    """``(search, id, score)``: up to ``n`` tracks of each block for each search, none that scores less than its ``least``.

    ``blocks`` has the numbers of the blocks to search, ``wanted`` has ``(search, terms, rarities, least)``.
    """

    def run(block: pa.Table, searches: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(block) and len(searches):
            ids, weights, terms = (table[name].combine_chunks() for table, name in ((block, "ids"), (block, "weights"), (searches, "terms")))
            lengths = ids.value_lengths().to_numpy()
            starts = np.append(0, np.cumsum(lengths))
            tracks, places = np.unique(ids.flatten().to_numpy(), return_inverse=True)
            # A word that the block lacks gets the last row, which is empty.
            rows = pc.index_in(terms.flatten(), value_set=block["word"].combine_chunks()).fill_null(len(block)).to_numpy()
            rarities = np.zeros(len(block) + 1)
            rarities[rows] = searches["rarities"].combine_chunks().flatten().to_numpy()
            weights = weights.flatten().to_numpy() * np.repeat(rarities[:-1], lengths)
            most = np.append(np.maximum.reduceat(weights, starts[:-1]), 0)
            starts = np.append(starts, starts[-1])
            ends = np.append(0, np.cumsum(terms.value_lengths().to_numpy()))
            least = searches["least"].to_numpy()
            bounds = np.add.reduceat(most[rows], ends[:-1])
            numbers = searches["search"].to_numpy()
            for i in np.flatnonzero((bounds > 0) & (bounds >= least)):
                own = [slice(starts[row], starts[row + 1]) for row in rows[ends[i]:ends[i + 1]]]
                sums = np.bincount(np.concatenate([places[part] for part in own]), np.concatenate([weights[part] for part in own]))
                near = np.flatnonzero((sums >= least[i]) if least[i] > 0 else (sums > 0))
                scores = sums[near].round(DECIMALS)
                if len(near) > n:
                    high = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
                    high = high[np.argsort(-scores[high], kind="stable")[:n]]
                    near, scores = near[high], scores[high]
                found.append((np.full(len(near), numbers[i]), tracks[near], scores))
        return pa.table(dict(zip(("search", "id", "score"), map(np.concatenate, zip(*found)))))

    part = F.pmod(F.xxhash64("search"), F.lit(parts)).alias("part")
    left = (index.join(F.broadcast(blocks), "block").select("block", "word", "ids", "weights")
                 .crossJoin(F.broadcast(index.sparkSession.range(parts).toDF("part"))).groupBy("block", "part"))
    right = wanted.select("*", part).crossJoin(F.broadcast(blocks)).groupBy("block", "part")
    return left.cogroup(right).applyInArrow(run, "search long, id long, score double")


def ranked(scores: DataFrame, n: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "id"))
    return scores.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= n)


def ranked_lyrics_search(searches: DataFrame, clean: DataFrame, n: int = RESULTS) -> DataFrame:
    """``(search_text, rank, genius_url, artist, track_title, score)``: up to ``n`` tracks for each distinct search.

    ``clean`` has one cleaned record per page. Searches are normalised like lyrics; their distinct words
    count, and a track needs to hold one of them. Ties go to the smaller URL. Searches without words or
    without matching tracks have no rows.
    """
    with stored_tables(clean.sparkSession, "lyrics-search") as store:
        # Texts are cleaned once and stay where they are; only the short columns are sorted.
        pages = store(clean.select("genius_url", "artist_name", "track_title", "lyrics", F.size(T.words("lyrics")).alias("length"))
                           .withColumn("page", F.monotonically_increasing_id()), "pages")
        lengths = Observation("tracks")
        tracks = store(numbered_tracks(pages).observe(lengths, F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean")), "tracks")
        n_tracks, mean = lengths.get["n"], lengths.get["mean"]
        n_blocks = -(-n_tracks // BLOCK_TRACKS) or 1
        texts = store(searches.select("search_text").distinct()
                              .withColumn("terms", F.array_sort(F.array_distinct(T.words(T.normalise_phrase("search_text")))))
                              .filter(F.size("terms") > 0), "texts")
        # Searches with the same words are one.
        wanted = store(texts.select("terms").distinct().withColumn("search", F.monotonically_increasing_id()), "wanted")
        parts = -(-wanted.count() // PART_SEARCHES) or 1
        searched = wanted.select(F.explode("terms").alias("word")).distinct()
        index = store(blocked_index(pages, tracks, searched, mean, n_blocks), "index")
        weighted = store(weighted_terms(wanted, index, n_tracks), "weighted")
        blocks = clean.sparkSession.range(n_blocks).toDF("block")
        is_first = F.col("block") % FIRST_BLOCKS == 0
        first = best_tracks(index, blocks.filter(is_first), weighted.withColumn("least", F.lit(0.0)), parts, n)
        found = store(ranked(first, n), "found")
        # A full list sets the least score that others need; sums may differ by rounding.
        least = found.filter(F.col("rank") == n).select("search", (F.col("score") - 10.0 ** -DECIMALS).alias("least"))
        more = best_tracks(index, blocks.filter(~is_first), weighted.join(least, "search", "left").fillna(0.0, "least"), parts, n)
        best = ranked(found.drop("rank").unionByName(more), n)
        return cut_lineage(best.join(tracks, "id").join(wanted, "search").join(texts, "terms")
                               .select("search_text", "rank", "genius_url", F.col("artist_name").alias("artist"), "track_title", "score"))
