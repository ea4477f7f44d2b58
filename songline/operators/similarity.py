"""Duplicate and similarity detection between lyric pages and between artists."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songline.constants import URL_NOT_FOUND
from songline.functions import text as T
from songline.operators.clean import clean_lyrics, over_clean_lyrics
from songline.operators.components import connected_components
from songline.session import cut_lineage, stored_tables

# Ship this module's code with its pandas functions, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# MinHash LSH: BANDS bands of ROWS hashes. A pair with Jaccard 0.9 becomes a candidate with
# probability 1 - (1 - 0.9**5)**6 = 0.995; one with Jaccard 0.3 with probability 0.015.
LSH_BANDS = 6
LSH_ROWS = 5
NEAR_DUPLICATE_MIN_JACCARD = 0.8

# Suffix dropped from titles before comparing them ("Song (Remix)" links to "Song").
REMIX_SUFFIX = " (remix)"

SIMILAR_ARTISTS = 5
ARTIST_BLOCK_SIZE = 512
WORDS_PER_GROUP = 2048
# Most word counts in a block of artists, on average.
ENTRIES_PER_BLOCK = 2_000_000
# Cosines are ranked to this fraction.
COSINE_STEPS = 1e12

# Reference SQL (DuckDB): brute-force cosine over all artist pairs, zero for pairs sharing no word.
ARTIST_SIMILARITY_SQL = over_clean_lyrics("""
WITH w AS (SELECT artist_name, unnest(string_split(lyrics, ' ')) AS word
           FROM clean_lyrics WHERE lyrics <> '' AND artist_name IS NOT NULL),
c AS (SELECT artist_name, word, CAST(count(*) AS DOUBLE) AS n FROM w GROUP BY ALL),
nrm AS (SELECT artist_name, sqrt(sum(n * n)) AS norm FROM c GROUP BY artist_name),
dots AS (SELECT a.artist_name AS a, b.artist_name AS b, sum(a.n * b.n) AS d
         FROM c a JOIN c b ON a.word = b.word AND a.artist_name <> b.artist_name GROUP BY ALL),
pairs AS (SELECT x.artist_name AS a, y.artist_name AS b, coalesce(d.d, 0) / (x.norm * y.norm) AS cosine
          FROM nrm x JOIN nrm y ON x.artist_name <> y.artist_name
          LEFT JOIN dots d ON d.a = x.artist_name AND d.b = y.artist_name)
SELECT a AS artist_name, CAST(rank AS INTEGER) AS rank, b AS other_artist, cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY a ORDER BY round(cosine, 12) DESC, b) AS rank FROM pairs)
WHERE rank <= 5
""")


# ---------------------------------------------------------------- near duplicates

def near_duplicate_sets(sets: DataFrame, min_jaccard: float, bands: int, rows: int) -> DataFrame:
    """``(a, b, jaccard)``: pairs of ``(id, words)`` rows, a < b, with a Jaccard similarity of ``min_jaccard`` or more.

    Signatures are ``bands * rows`` minimum hashes of each set; sets that share all hashes of one
    band become candidates, and every candidate's similarity is then computed exactly.
    """
    sig = (sets.select("id", F.explode("words").alias("w")).groupBy("id")
               .agg(*[F.min(F.xxhash64(F.lit(i), "w")).alias(f"h{i}") for i in range(bands * rows)]))
    keyed = cut_lineage(sig.select("id", F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), F.xxhash64(*[F.col(f"h{b * rows + r}") for r in range(rows)]).alias("bucket"))
        for b in range(bands)])).alias("k")).select("id", "k.band", "k.bucket"))
    x, y = keyed.alias("x"), keyed.alias("y")
    pairs = (x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.bucket") == F.col("y.bucket"))
                    & (F.col("x.id") < F.col("y.id")))
              .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    left, right = (sets.select(F.col("id").alias(k), F.col("words").alias(f"{k}_words")) for k in ("a", "b"))
    shared = F.size(F.array_intersect("a_words", "b_words"))
    scored = pairs.join(left, "a").join(right, "b").select(
        "a", "b", (shared / (F.size("a_words") + F.size("b_words") - shared)).alias("jaccard"))
    return scored.filter(F.col("jaccard") >= min_jaccard)


def near_duplicate_lyrics(latest: DataFrame, min_jaccard: float = NEAR_DUPLICATE_MIN_JACCARD,
                          bands: int = LSH_BANDS, rows: int = LSH_ROWS) -> DataFrame:
    """Pairs of page URLs whose cleaned word sets have Jaccard similarity of at least ``min_jaccard``.

    ``latest`` holds one raw record per URL. Pages with the same set of words are compared as one;
    URLs are paired only in the end.
    """
    # Sets are stored and shuffled as text, which takes a fraction of the space of an array.
    words = F.concat_ws(" ", F.array_sort(F.array_distinct(T.words("lyrics"))))
    docs = cut_lineage(clean_lyrics(latest).filter(F.col("lyrics") != "")
                       .select(F.col("genius_url").alias("url"), words.alias("words")).withColumn("id", F.md5("words")))
    pages = docs.select("url", "id")
    sets = docs.groupBy("id").agg(F.first("words").alias("words")).withColumn("words", T.words("words"))
    similar = near_duplicate_sets(sets, min_jaccard, bands, rows)
    x, y = (pages.select(F.col("id").alias(k), F.col("url").alias(f"{k}_url")) for k in ("a", "b"))
    equal = (x.join(y, x["a"] == y["b"]).filter("a_url < b_url")
              .select(F.col("a_url").alias("url_a"), F.col("b_url").alias("url_b"), F.lit(1.0).alias("jaccard")))
    other = similar.join(x, "a").join(y, "b").select(F.least("a_url", "b_url"), F.greatest("a_url", "b_url"), "jaccard")
    return equal.union(other)


# ---------------------------------------------------------------- duplicate clusters

def _normalised_name(c):
    """Lower-case, white-space runs to one space, trim, then drop one trailing ' (remix)'."""
    s = F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))
    return F.regexp_replace(s, r" \(remix\)$", "")


def duplicate_links(raw: DataFrame) -> DataFrame:
    """``(url, key)``: each page URL with the keys that link it to others.

    Two URLs are linked when they share a key: the normalised (artist, title), or the
    non-empty cleaned lyrics (as a SHA-256 fingerprint, so the shuffle carries 64 characters
    instead of whole texts). Links are kept as URL-key stars, never as URL pairs.
    """
    pages = raw.filter(F.col("genius_url").isNotNull() & (F.col("genius_url") != URL_NOT_FOUND))
    title_key = F.when(F.col("artist").isNotNull() & F.col("track_title").isNotNull(),
                       F.concat(F.lit("t:"), _normalised_name(F.col("artist")), F.lit("\u0001"),
                                _normalised_name(F.col("track_title"))))
    cleaned = F.col("_cleaned")
    text_key = F.when(cleaned != "", F.concat(F.lit("l:"), F.sha2(cleaned, 256)))
    keys = (pages.select(F.col("genius_url").alias("url"), title_key.alias("_title"),
                         F.when(T.has_marker("lyrics"), T.normalise_lyrics("lyrics")).alias("_cleaned"))
                 .select("url", F.explode(F.array_compact(F.array(F.col("_title"), text_key))).alias("key")))
    return keys.distinct()


def cluster_duplicate_tracks(raw: DataFrame) -> DataFrame:
    """Per page URL: its duplicate cluster (smallest URL of the component) and the cluster size."""
    nodes = raw.filter(F.col("genius_url").isNotNull() & (F.col("genius_url") != URL_NOT_FOUND)) \
               .select(F.col("genius_url").alias("url")).distinct()
    links = cut_lineage(duplicate_links(raw))
    # All URLs of a key are linked through its smallest one.
    centres = links.groupBy("key").agg(F.min("url").alias("centre"))
    groups = connected_components(links.join(centres, "key").filter("url != centre").select("url", "centre"))
    comp = (nodes.join(groups, nodes["url"] == groups["node"], "left")
                 .select("url", F.coalesce("component", "url").alias("cluster_id")))
    sizes = comp.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "cluster_id").select(F.col("url").alias("genius_url"), "cluster_id", "cluster_size")


# ---------------------------------------------------------------- artist similarity

def _by_word(block: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(word, artist, count)`` of a block's vectors, by word; artists are places in the block."""
    words, counts = block.field("words"), block.field("counts").flatten().to_numpy()
    artist = np.repeat(np.arange(len(block)), pc.list_value_length(words).to_numpy())
    word = words.flatten().to_numpy()
    order = np.argsort(word, kind="stable")
    return word[order], artist[order], counts[order]


def _dot_products(left: pa.StructArray, right: pa.StructArray, words_at_once: int) -> np.ndarray:
    """Dot products of the word counts of every artist of one block and every artist of another."""
    sides = [(len(block), *_by_word(block)) for block in (left, right)]
    shared = np.intersect1d(*(np.unique(word) for _, word, _, _ in sides), assume_unique=True)
    dots = np.zeros((len(left), len(right)))
    for at in range(0, len(shared), words_at_once):
        own = shared[at:at + words_at_once]
        parts = []
        for size, word, artist, count in sides:
            inside = slice(np.searchsorted(word, own[0]), np.searchsorted(word, own[-1], "right"))
            place = np.searchsorted(own, word[inside])
            known = own[place] == word[inside]
            part = np.zeros((size, len(own)))
            part[artist[inside][known], place[known]] = count[inside][known]
            parts.append(part)
        # Whole numbers: exact in whatever order they are added, in single precision too while they are small.
        if parts[0].max() * parts[1].max() * len(own) < 2 ** 24:
            parts = [part.astype(np.float32) for part in parts]
        dots += parts[0] @ parts[1].T
    return dots


def nearest_by_block(blocks: DataFrame, k: int, words_at_once: int) -> DataFrame:
    """``(artist_name, other_artist, cosine)``: for each artist and block, the k most similar artists of that block.

    Every pair of blocks is compared once, for both sides. Only artists that share a word count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column("left"), batch.column("right")):
                left, right = a.values, b.values
                names, norms = zip(*((np.array(block.field("artist_name").to_pylist(), object),
                                      np.sqrt(block.field("square").to_numpy().astype(float))) for block in (left, right)))
                cosines = _dot_products(left, right, words_at_once) / (norms[0][:, None] * norms[1])
                same = names[0][0] == names[1][0]
                if same:
                    np.fill_diagonal(cosines, 0)
                for own, other, found in ((*names, cosines), *([] if same else [(*names[::-1], cosines.T)])):
                    # Artists are in the order of their names, which a stable sort keeps among equal cosines.
                    best = np.argsort(-np.rint(found * COSINE_STEPS), axis=1, kind="stable")[:, :k]
                    values = np.take_along_axis(found, best, axis=1)
                    i, j = np.nonzero(values > 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[i], pa.string()), pa.array(other[best[i, j]], pa.string()), pa.array(values[i, j])],
                        ["artist_name", "other_artist", "cosine"])

    left, right = (blocks.select(F.col("block").alias(f"{side}_block"), F.col("artists").alias(side)) for side in ("left", "right"))
    return (left.join(right, F.col("left_block") <= F.col("right_block")).select("left", "right")
                .mapInArrow(run, "artist_name string, other_artist string, cosine double"))


def artist_similarity(clean: DataFrame, k: int = SIMILAR_ARTISTS, block_size: int = ARTIST_BLOCK_SIZE,
                      words_per_group: int = WORDS_PER_GROUP) -> DataFrame:
    """For each artist, the k other artists with the most similar word-count vectors (cosine).

    Artists are dealt to blocks of about ``block_size``, fewer if they use many words, and every block is
    compared with every other one, ``words_per_group`` words at a time. A comparison keeps the k best of
    each artist, so what is left grows with the artists, not with their pairs. Dot products are whole
    numbers and are divided once by the norms, so equal cosines are equal to the last digit. They are
    ranked by the cosine to 12 decimals, then by name. Pairs with no shared word have cosine 0; they are
    filled from the globally smallest names, which is exact because a fill is needed only for artists
    with fewer than k positive partners.
    """
    with stored_tables(clean.sparkSession, "artist-similarity") as store:
        counts = store(clean.filter(F.col("artist_name").isNotNull())
                            .select("artist_name", F.explode(T.words("lyrics")).alias("word"))
                            .groupBy("artist_name", "word").agg(F.count(F.lit(1)).alias("c")), "counts")
        # Numbers for the words that artists share, frequent words first.
        words = store(counts.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").orderBy(F.desc("n"), "word")
                            .select("word", F.monotonically_increasing_id().alias("id")), "words")
        # Words of one artist only count for the norm; the list leaves out nulls.
        shared = F.when(F.col("id").isNotNull(), F.struct("id", "c"))
        vectors = store(counts.join(words, "word", "left").groupBy("artist_name")
                              .agg(F.sum(F.col("c") * F.col("c")).alias("square"), F.count(F.lit(1)).alias("n"), F.collect_list(shared).alias("e"))
                              .select("artist_name", "square", "n", F.col("e.id").alias("words"), F.col("e.c").alias("counts")), "vectors")
        n_artists, n_counts = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        n_blocks = max(1, -(-n_artists // block_size), -(-n_counts // ENTRIES_PER_BLOCK))
        blocks = store(vectors.groupBy(F.pmod(F.xxhash64("artist_name"), F.lit(n_blocks)).alias("block"))
                              .agg(F.array_sort(F.collect_list(F.struct("artist_name", "square", "words", "counts"))).alias("artists")), "blocks")
        smallest = [r[0] for r in vectors.select("artist_name").orderBy("artist_name").limit(2 * k + 1).collect()]
        fill = vectors.select("artist_name", F.explode(F.array(*[F.lit(s) for s in smallest]).cast("array<string>"))
                                     .alias("other_artist")) \
                      .filter(F.col("other_artist") != F.col("artist_name")).withColumn("cosine", F.lit(0.0))
        best = (nearest_by_block(blocks, k, words_per_group).unionByName(fill)
                .groupBy("artist_name", "other_artist").agg(F.max("cosine").alias("cosine")))
        w = Window.partitionBy("artist_name").orderBy(F.desc(F.rint(F.col("cosine") * COSINE_STEPS)), F.asc("other_artist"))
        return cut_lineage(best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
                               .select("artist_name", F.col("rank").cast("int"), "other_artist", "cosine"))
