"""Word statistics over cleaned lyrics.

Words are the cleaned text split on single spaces (the empty text has none). Counting is done
by exploding words and hash-aggregating with map-side combine; "top k per group" is a
``row_number`` filter, which Spark plans as a ``WindowGroupLimit`` that already trims each map
partition to k rows per group before the shuffle, so a very large artist sends only k
candidates per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songline.functions import text as T
from songline.operators.clean import over_clean_lyrics
from songline.session import cut_lineage

TOP_WORDS = 20
TOP_BIGRAMS = 10
TOP_KEYWORDS = 10

WORD_COUNTS_PER_TRACK_SQL = over_clean_lyrics("""
SELECT artist_name, album_name, track_title, genius_url,
       CAST(len(w) AS INTEGER) AS words, CAST(len(list_distinct(w)) AS INTEGER) AS distinct_words,
       CAST(length(lyrics) AS INTEGER) AS chars
FROM (SELECT *, CASE WHEN lyrics = '' THEN []::VARCHAR[] ELSE string_split(lyrics, ' ') END AS w FROM clean_lyrics)
""")

TOP_WORDS_PER_ARTIST_SQL = over_clean_lyrics("""
SELECT artist_name, CAST(rank AS INTEGER) AS rank, word, occurrences FROM (
  SELECT artist_name, word, count(*) AS occurrences,
         row_number() OVER (PARTITION BY artist_name ORDER BY count(*) DESC, word) AS rank
  FROM (SELECT artist_name, unnest(string_split(lyrics, ' ')) AS word FROM clean_lyrics WHERE lyrics <> '')
  GROUP BY artist_name, word)
WHERE rank <= 20
""")

TOP_BIGRAMS_PER_ARTIST_SQL = over_clean_lyrics("""
WITH w AS (SELECT artist_name, string_split(lyrics, ' ') AS ws FROM clean_lyrics WHERE lyrics <> ''),
b AS (SELECT artist_name, unnest(list_transform(range(1, len(ws)), lambda i: ws[i] || ' ' || ws[i + 1])) AS bigram
      FROM w WHERE len(ws) >= 2)
SELECT artist_name, CAST(rank AS INTEGER) AS rank, bigram, occurrences FROM (
  SELECT artist_name, bigram, count(*) AS occurrences,
         row_number() OVER (PARTITION BY artist_name ORDER BY count(*) DESC, bigram) AS rank
  FROM b GROUP BY artist_name, bigram)
WHERE rank <= 10
""")

VOCABULARY_RICHNESS_PER_ALBUM_SQL = over_clean_lyrics("""
WITH w AS (SELECT artist_name, album_name,
                  unnest(CASE WHEN lyrics = '' THEN [NULL]::VARCHAR[] ELSE string_split(lyrics, ' ') END) AS word
           FROM clean_lyrics)
SELECT artist_name, album_name, count(word) AS words, count(DISTINCT word) AS distinct_words,
       CASE WHEN count(word) = 0 THEN NULL ELSE count(DISTINCT word) / count(word) END AS richness
FROM w GROUP BY artist_name, album_name
""")

WORD_DOCUMENT_FREQUENCY_SQL = over_clean_lyrics("""
WITH r AS (SELECT row_number() OVER () AS rid, string_split(lyrics, ' ') AS ws FROM clean_lyrics WHERE lyrics <> ''),
w AS (SELECT rid, unnest(ws) AS word FROM r)
SELECT word, count(DISTINCT rid) AS tracks, count(*) AS occurrences FROM w GROUP BY word
""")

TFIDF_KEYWORDS_PER_ALBUM_SQL = over_clean_lyrics("""
WITH w AS (SELECT artist_name, album_name, unnest(string_split(lyrics, ' ')) AS word
           FROM clean_lyrics WHERE lyrics <> ''),
tf AS (SELECT artist_name, album_name, word, count(*) AS tf FROM w GROUP BY ALL),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT artist_name, album_name FROM tf))
SELECT artist_name, album_name, CAST(rank AS INTEGER) AS rank, word, score FROM (
  SELECT tf.artist_name, tf.album_name, tf.word, tf.tf * ln(n.n / df.df) AS score,
         row_number() OVER (PARTITION BY tf.artist_name, tf.album_name
                            ORDER BY tf.tf * ln(n.n / df.df) DESC, tf.word) AS rank
  FROM tf JOIN df USING (word) CROSS JOIN n)
WHERE rank <= 10
""")

TRACKS_PER_ALBUM_SQL = over_clean_lyrics("""
SELECT artist_name, album_name, count(*) AS tracks, count(DISTINCT track_title) AS distinct_titles,
       count(*) FILTER (WHERE lyrics = '') AS empty_lyrics
FROM clean_lyrics GROUP BY artist_name, album_name
""")


def _exploded(clean: DataFrame, *keys: str) -> DataFrame:
    return clean.select(*keys, F.explode(T.words("lyrics")).alias("word"))


def _top_k(counts: DataFrame, group: list[str], item: str, k: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(F.desc("occurrences"), F.asc(item))
    return (counts.withColumn("rank", F.row_number().over(w))
                  .filter(F.col("rank") <= k)
                  .select(*group, F.col("rank").cast("int"), item, "occurrences"))


def word_counts_per_track(clean: DataFrame) -> DataFrame:
    """Words, distinct words and characters of each cleaned lyric (one row per cleaned row)."""
    w = T.words("lyrics")
    return clean.select("artist_name", "album_name", "track_title", "genius_url",
                        F.size(w).cast("int").alias("words"),
                        F.size(F.array_distinct(w)).cast("int").alias("distinct_words"),
                        F.length("lyrics").cast("int").alias("chars"))


def top_words_per_artist(clean: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """The k most frequent words per artist, ties by word; rank from 1."""
    counts = _exploded(clean, "artist_name").groupBy("artist_name", "word").agg(
        F.count(F.lit(1)).alias("occurrences"))
    return _top_k(counts, ["artist_name"], "word", k)


def top_bigrams_per_artist(clean: DataFrame, k: int = TOP_BIGRAMS) -> DataFrame:
    """The k most frequent adjacent word pairs per artist, within rows only."""
    pairs = clean.select("artist_name", F.explode(T.bigrams(T.words("lyrics"))).alias("bigram"))
    counts = pairs.groupBy("artist_name", "bigram").agg(F.count(F.lit(1)).alias("occurrences"))
    return _top_k(counts, ["artist_name"], "bigram", k)


def vocabulary_richness_per_album(clean: DataFrame) -> DataFrame:
    """Total words, distinct words and their ratio per album (null ratio for albums without words)."""
    # Words leave a task once per record, so none holds the words of all its albums. The first one of a
    # record brings the number of all its words.
    size = F.when(F.col("place") == 0, F.col("size")).otherwise(0)
    per_word = (clean.select("artist_name", "album_name", T.words("lyrics").alias("all"))
                     .select("artist_name", "album_name", F.size("all").alias("size"),
                             F.posexplode_outer(F.array_distinct("all")).alias("place", "word"))
                     .select("artist_name", "album_name", "word", size.alias("n"))
                     .repartition("artist_name", "album_name", "word")
                     .groupBy("artist_name", "album_name", "word").agg(F.sum("n").alias("n")))
    agg = per_word.groupBy("artist_name", "album_name").agg(F.sum("n").cast("bigint").alias("words"),
                                                            F.count("word").cast("bigint").alias("distinct_words"))
    return agg.withColumn("richness", F.when(F.col("words") > 0, F.col("distinct_words") / F.col("words")))


def word_document_frequency(clean: DataFrame) -> DataFrame:
    """Per word: rows containing it and total occurrences, from one explode of flagged words."""
    flagged = (clean.select(F.array_sort(T.words("lyrics")).alias("_s"))
                    .select(F.explode(T.first_occurrence_flags("_s")).alias("w")))
    return (flagged.groupBy(F.col("w.word").alias("word"))
                   .agg(F.sum("w.first").cast("bigint").alias("tracks"),
                        F.count(F.lit(1)).alias("occurrences")))


def tracks_per_album(clean: DataFrame) -> DataFrame:
    """Cleaned tracks, distinct titles and empty lyrics per album."""
    return clean.groupBy("artist_name", "album_name").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.countDistinct("track_title").alias("distinct_titles"),
        F.count(F.when(F.col("lyrics") == "", 1)).alias("empty_lyrics"))


def tfidf_keywords_per_album(clean: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """The k words with the highest tf * ln(N / df) per album, ties by word.

    The term counts are checkpointed once and reused for df, N and the scores; N (albums with
    words) is one scalar; df joins back by word.
    """
    tf = cut_lineage(_exploded(clean, "artist_name", "album_name")
                     .groupBy("artist_name", "album_name", "word").agg(F.count(F.lit(1)).alias("tf")))
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_docs = tf.select("artist_name", "album_name").distinct().count()
    if n_docs == 0:
        return tf.select("artist_name", "album_name", F.lit(0).cast("int").alias("rank"), "word",
                         F.lit(0.0).alias("score")).limit(0)
    scored = tf.join(df, "word").withColumn(
        "score", F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("df")))
    w = Window.partitionBy("artist_name", "album_name").orderBy(F.desc("score"), F.asc("word"))
    return (scored.withColumn("rank", F.row_number().over(w))
                  .filter(F.col("rank") <= k)
                  .select("artist_name", "album_name", F.col("rank").cast("int"), "word", "score"))


def search_lyrics_phrase(clean: DataFrame, phrase: str) -> DataFrame:
    """Cleaned rows containing the normalised phrase as whole words, with occurrence count and first word.

    The phrase goes through the same column expressions as lyric bodies, so it is normalised
    exactly like the text it is matched against. Rows are selected with a plain substring test
    on space-padded text; word positions (overlaps counted) are computed only for those rows.
    The filter holds no lambda, so pushing it below the cleaning projection cannot copy the
    cleaning into a per-element lambda body.
    """
    norm = T.normalise_phrase(F.lit(phrase))
    p = T.words(norm)
    padded = F.concat(F.lit(" "), F.col("lyrics"), F.lit(" "))
    hit = (F.length(norm) > 0) & padded.contains(F.concat(F.lit(" "), norm, F.lit(" ")))
    w = F.col("_w")
    k = F.size(p)
    starts = F.filter(F.sequence(F.lit(1), F.size(w) - k + 1), lambda i: F.slice(w, i, k) == p)
    return (clean.filter(hit)
                 .select("artist_name", "album_name", "track_title", "genius_url", T.words("lyrics").alias("_w"))
                 .select("artist_name", "album_name", "track_title", "genius_url", starts.alias("_s"))
                 .select("artist_name", "album_name", "track_title", "genius_url",
                         F.size("_s").cast("int").alias("occurrences"),
                         F.array_min("_s").cast("int").alias("first_word")))


def lyrics_length_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of cleaned lyric length per artist with a mergeable quantile sketch.

    Each reported value occurs in the group; the rank error is at most n / accuracy.
    """
    q = F.percentile_approx(F.length("lyrics"), [0.5, 0.9, 0.99], accuracy)
    return (clean.groupBy("artist_name").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
                 .select("artist_name", "records", F.col("q")[0].cast("int").alias("p50"),
                         F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def approx_distinct_words_per_artist(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact record counts and HyperLogLog++ estimates of distinct words per artist."""
    ex = clean.select("artist_name", F.posexplode_outer(T.words("lyrics")).alias("pos", "word"))
    return ex.groupBy("artist_name").agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("records"),
        F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"))


def sample_tracks_for_review(clean: DataFrame, n: int = 5, seed: int = 17) -> DataFrame:
    """min(n, rows) cleaned rows per artist, drawn without replacement.

    The draw order is a seeded hash of the row and its position in its task, so a recomputed
    task after an executor loss draws the same rows; the per-artist limit is a
    ``WindowGroupLimit`` that keeps at most n rows per artist and task before the shuffle.
    """
    cols = clean.columns
    keyed = clean.withColumn("_draw", F.xxhash64(F.lit(seed), F.spark_partition_id(),
                                                 F.monotonically_increasing_id(), *cols))
    w = Window.partitionBy("artist_name").orderBy("_draw")
    return keyed.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).select(*cols)
